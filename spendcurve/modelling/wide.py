"""Fit a single model with too many channels for a full channel-by-channel matrix.

Most coefficients of such a model end up at their lower bound of 0, so only a *working set* of
channels is fitted. A join and an aggregation check the remaining channels against the residuals.
Channels that would improve the fit are added to the set, and those with coefficient 0 are removed.
The loss decreases on every pass, and once no candidates remain, the model is the exact optimum over
all channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    lit,
    log1p,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from spendcurve import defaults
from spendcurve.functions.columns import coalesce_zero
from spendcurve.modelling.models import MODEL_COLUMNS, explode_coefficients, fit_models
from spendcurve.modelling.moments import ROUNDING_TOLERANCE
from spendcurve.modelling.scoring import score_periods
from spendcurve.operators.rollups import cell_totals
from spendcurve.operators.skew import attach, join_segments
from spendcurve.sources.workspace import materialize

# The matrix for this many channels takes 32 MB.
CHANNELS_PER_PASS = 2000
MAX_PASSES = 200

# Sentinel that groups the channels outside the working set. Cleaning never produces this name.
_EXCLUDED_CHANNEL = ""


def _restrict_to_working_set(cells: DataFrame, working_set: DataFrame) -> DataFrame:
    """Keep spend only for channels in ``working_set``, preserving all periods and revenue."""
    is_member = col("member")
    return (
        attach(
            cells,
            working_set.withColumn("member", lit(True)),
            ["channel"],
            ["period"],
            "left",
        )
        .withColumn(
            "channel", when(is_member, col("channel")).otherwise(_EXCLUDED_CHANNEL)
        )
        .withColumn("spend", when(is_member, col("spend")))
        .groupBy("period", "channel")
        .agg(*cell_totals())
    )


def _find_candidate_channels(cells: DataFrame, scored: DataFrame) -> DataFrame:
    """Find channels whose features correlate positively with the residuals, scored as ``pull``."""
    feature = log1p("spend")
    residual = col("residual")
    residuals = scored.selectExpr(
        "period", "revenue - fitted_revenue AS residual", "revenue AS size"
    )
    sums = (
        attach(cells, residuals, ["period"], spread=["channel"])
        .groupBy("channel")
        .agg(
            F.sum(feature * residual).alias("product"),
            F.sum(F.abs(feature * col("size"))).alias("size"),
            F.sum(feature * feature).alias("square"),
        )
    )
    above_tolerance = sums.filter(col("product") > ROUNDING_TOLERANCE * col("size"))
    return above_tolerance.select(
        "channel", expr("product / sqrt(square)").alias("pull")
    )


def _expand_to_all_channels(model: DataFrame, channels: DataFrame) -> DataFrame:
    coefs = channels.join(explode_coefficients(model), "channel", "left")
    entries = collect_list(struct("channel", coalesce_zero("coef")))
    all_coefs = coefs.agg(map_from_entries(sort_array(entries)).alias("coefs"))
    return join_segments(model.drop("coefs"), all_coefs, []).select(*MODEL_COLUMNS)


def fit_wide_model(
    cells: DataFrame,
    alpha: float = defaults.RIDGE_ALPHA,
    per_pass: int = CHANNELS_PER_PASS,
) -> DataFrame:
    """Fit the same model as ``fit_models(cells)``, adding at most ``per_pass`` channels at a time.

    Falls back to a single direct fit if there are no more than ``per_pass`` channels.
    """
    cells = materialize(cells)
    channels = cells.select("channel").distinct()
    n_channels, min_spend = cells.agg(count_distinct("channel"), F.min("spend")).first()
    if n_channels <= per_pass:
        return fit_models(cells, alpha=alpha)
    if min_spend <= -1:
        return fit_models(cells.filter(lit(False)), alpha=alpha)

    working_set = channels.filter(lit(False))
    for _ in range(MAX_PASSES):
        restricted = materialize(_restrict_to_working_set(cells, working_set))
        model = materialize(fit_models(restricted, alpha=alpha))
        correlated = _find_candidate_channels(cells, score_periods(restricted, model))
        candidates = correlated.join(working_set, "channel", "left_anti")
        to_add = materialize(
            candidates.orderBy(desc("pull"), "channel").limit(per_pass)
        )
        if to_add.isEmpty():
            return _expand_to_all_channels(model, channels)
        retained = explode_coefficients(model).filter("coef > 0")
        working_set = retained.select("channel").union(to_add.select("channel"))
    raise ArithmeticError(f"the wide model did not settle in {MAX_PASSES} passes")
