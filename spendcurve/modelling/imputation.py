"""Imputation of missing ROI for campaign rows.

Revenue per dollar, ``1 + roi``, is modelled as a baseline level per advertiser and channel, times a
lift based on how far the row's cost and conversions deviate from that pair's average: higher spend
has diminishing returns, and more conversions mean more revenue. The lift's two elasticities are
shared by all advertisers. The level is a median, which minimises absolute error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expm1,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
    map_from_entries,
    percentile,
    regr_sxy,
    rint,
    struct,
    try_element_at,
    when,
)

from spendcurve.functions.columns import clip_non_negative, coalesce_zero
from spendcurve.operators.skew import attach, join_segments, compute_salt_counts
from spendcurve.sources.tables import ADVERTISER_KEYS
from spendcurve.sources.workspace import materialize

PAIR_KEY = (*ADVERTISER_KEYS, "channel")

# Log levels are clamped to a wide range and binned. This bounds the number of bins for any input,
# so neither joins nor median aggregation buffers grow with group size.
BINS_PER_UNIT = 1000
MAX_LOG_LEVEL = 300
# Ridge penalty that shrinks elasticities towards 0 when there is little data.
ELASTICITY_PENALTY = 20
# Cap on the absolute log lift, which limits the adjustment for outlier rows.
MAX_LOG_LIFT = 3


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``x`` (log cost), ``z`` (log conversions) and ``counted`` (conversions were tracked).

    Rows with and without tracked conversions get separate elasticities; credits get none.
    """
    return df.withColumns(
        {
            "x": ln("cost"),
            "z": ln(clip_non_negative("conversions") + 0.5),
            "counted": when(col("cost") > 0, expr("(conversions >= 0) IS TRUE")),
        }
    )


def _with_score(df: DataFrame, slopes: DataFrame) -> DataFrame:
    """Add the linear ``score`` of x and z. A row's log lift is its score minus its pair's mean."""
    joined = attach(df, slopes, ["counted"], [], "left", size=2)
    return joined.select(
        *df.columns, coalesce_zero(expr("slope_x * x + slope_z * z")).alias("score")
    )


def _clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``. Nulls become ``-limit``."""
    return least(greatest(value, lit(-limit)), lit(limit))


def _fit_lift_models(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the within-pair ridge slopes on x and z, and each pair's mean score (usual_score)."""
    products = ("xx", "xz", "zz", "xy", "zy")
    pair_stats = materialize(
        train_df.filter("cost > 0 AND roi > -1")
        .withColumn("y", log1p("roi"))
        .groupBy(*PAIR_KEY, "counted")
        .agg(
            avg("x").alias("x"),
            avg("z").alias("z"),
            *(regr_sxy(left, right).alias(left + right) for left, right in products),
        )
    )
    xx, xz, zz, xy, zy = map(F.sum, products)
    xx = xx + ELASTICITY_PENALTY
    zz = zz + ELASTICITY_PENALTY
    determinant = xx * zz - xz * xz
    slopes = materialize(
        pair_stats.groupBy("counted").agg(
            ((zz * xy - xz * zy) / determinant).alias("slope_x"),
            ((xx * zy - xz * xy) / determinant).alias("slope_z"),
        )
    )
    return slopes, _with_score(pair_stats, slopes).selectExpr(
        *PAIR_KEY, "counted", "score AS usual_score"
    )


def _weighted_medians(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's median ``bin``, weighted by ``count``, and its total count."""
    median = rint(percentile("bin", 0.5, col("count")))
    return bins.groupBy(*by).agg(median.alias("bin"), F.sum("count").alias("count"))


def predict_roi(df: DataFrame, train_df: DataFrame, spread: Sequence[str]) -> DataFrame:
    """Add predicted_roi to ``df`` using a model fitted only on ``train_df``.

    An unseen channel falls back to the median level of its advertiser's channels, and an unseen
    advertiser to the median across all channels. ``train_df`` is read twice and aggregated into a
    histogram per advertiser and channel before joining. ``df`` is salted on the ``spread`` columns,
    with the salt count based on each advertiser's size.
    """
    train_df = _with_features(train_df)
    slopes, mean_scores = _fit_lift_models(train_df)
    residual = _clamp(log1p("roi") - col("score"), MAX_LOG_LEVEL)
    histogram = (
        _with_score(train_df, slopes)
        .groupBy(*PAIR_KEY, "counted", rint(residual * BINS_PER_UNIT).alias("bin"))
        .count()
    )
    level_bin = col("bin") + rint(coalesce_zero("usual_score") * BINS_PER_UNIT)
    bins = attach(
        histogram, mean_scores, [*PAIR_KEY, "counted"], ["bin"], "left"
    ).withColumn("bin", level_bin)
    pair_medians = materialize(_weighted_medians(bins, PAIR_KEY))

    score_maps = mean_scores.groupBy(*PAIR_KEY).agg(
        map_from_entries(collect_list(struct("counted", "usual_score"))).alias(
            "usual_scores"
        )
    )
    lookups = {
        PAIR_KEY: join_segments(
            pair_medians.selectExpr(*PAIR_KEY, "bin AS pair_bin"),
            score_maps,
            PAIR_KEY,
            "left",
        ),
        ADVERTISER_KEYS: _weighted_medians(pair_medians, ADVERTISER_KEYS).selectExpr(
            *ADVERTISER_KEYS, "bin AS advertiser_bin"
        ),
        (): _weighted_medians(pair_medians, ()).selectExpr("bin AS overall_bin"),
    }
    scored = _with_score(_with_features(df), slopes)
    salt_counts = compute_salt_counts(df, ADVERTISER_KEYS)
    for join_keys, lookup in lookups.items():
        scored = attach(scored, lookup, join_keys, spread, "left", salts=salt_counts)
    log_lift = coalesce_zero(col("score") - try_element_at("usual_scores", "counted"))
    log_level = coalesce("pair_bin", "advertiser_bin", "overall_bin") / BINS_PER_UNIT
    # Round off floating-point differences in the lift caused by task completion order.
    predicted = F.round(
        coalesce_zero(expm1(log_level + _clamp(log_lift, MAX_LOG_LIFT))), 6
    )
    return scored.select(*df.columns, predicted.alias("predicted_roi"))
