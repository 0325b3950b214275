"""Validate models by refitting them on subsets of their periods or channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    get,
    lit,
    map_keys,
    posexplode,
    rint,
    row_number,
    sign,
    size,
    sqrt,
    try_divide,
    when,
)

from spendcurve import defaults
from spendcurve.functions.dates import month_index, month_index_to_date
from spendcurve.modelling import moments, refits
from spendcurve.modelling.models import MODEL_COLUMNS
from spendcurve.modelling.refits import FULL_VARIANT, refit_models
from spendcurve.modelling.scoring import MIN_RESIDUAL
from spendcurve.operators.outcomes import filter_accepted
from spendcurve.operators.planning import plan_channels
from spendcurve.operators.rollups import with_period_position
from spendcurve.sources.workspace import materialize

# Minimum history required to validate a segment or report a window.
MIN_PERIODS = 10
MIN_MONTHS = 3
PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
# Penalties whose error is within this factor of the minimum are treated as tied for best.
ERROR_MARGIN = 1.000001


def _fit_with_holdout(
    cells: DataFrame, by: Sequence[str], fold: Column, alphas: Sequence[float]
) -> DataFrame:
    """Fit with each fold held out. ``fold`` is derived from a period's position and n_periods."""
    numbered = with_period_position(materialize(cells), by).filter(
        col("n_periods") >= MIN_PERIODS
    )
    fits = refit_models(numbered, by, refits.leave_each_part_out, fold, alphas)
    return filter_accepted(fits).filter(col("variant") != FULL_VARIANT)


def _prediction_errors(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fits.selectExpr(
        *keys,
        "n_periods AS n_train",
        "n_scored AS n_test",
        "r2 AS train_r2",
        "sqrt(sse / n_scored) AS test_rmse",
        "sqrt(baseline_sse / n_scored) AS baseline_rmse",
    )


def backtest(
    cells: DataFrame, by: Sequence[str] = (), alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Evaluate each segment's model with the latest 20% of its periods held out as a test set.

    test_rmse is the model's error on the test set. baseline_rmse is the error of always predicting
    the mean training revenue.
    """
    is_holdout = expr("position > n_periods - n_periods DIV 5")
    fits = _fit_with_holdout(cells, by, is_holdout, [alpha]).filter("variant = 1")
    return _prediction_errors(fits, by)


def walk_forward(
    cells: DataFrame, by: Sequence[str] = (), alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Compute the ``backtest`` metrics for each month_start, training on all earlier months."""
    fits = refit_models(
        cells, by, refits.predict_each_part, month_index("period"), [alpha]
    )
    months = filter_accepted(fits).withColumn(
        "month_start", month_index_to_date("variant")
    )
    return _prediction_errors(
        months.filter(col("n_periods") >= MIN_PERIODS), [*by, "month_start"]
    )


def cross_validate(
    cells: DataFrame,
    by: Sequence[str] = (),
    alphas: Sequence[float] = PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Compute cv_rmse per alpha over contiguous time folds; choose the smallest tied for best."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {n_folds}")
    fold = floor(n_folds * (col("position") - 1) / col("n_periods"))
    errors = (
        _fit_with_holdout(cells, by, fold, alphas)
        .groupBy(*by, "alpha")
        .agg(sqrt(F.sum("sse") / F.sum("n_scored")).alias("cv_rmse"))
    )
    segment_window = Window.partitionBy(*by)
    alpha_window = segment_window.orderBy("alpha")
    is_within_margin = col("cv_rmse") <= ERROR_MARGIN * F.min("cv_rmse").over(
        segment_window
    )
    return errors.withColumn("good", is_within_margin).select(
        *by,
        row_number().over(alpha_window).alias("alpha_no"),
        "alpha",
        "cv_rmse",
        (col("good") & (count_if("good").over(alpha_window) == 1)).alias("chosen"),
    )


def rolling_models(
    cells: DataFrame,
    by: Sequence[str] = (),
    n_months: int = 3,
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """For each month_start with facts, fit a model on the ``n_months`` ending with that month."""
    if n_months < 1:
        raise ValueError(f"a window must be at least one month long, got {n_months}")
    windows = refits.trailing_windows(n_months)
    fits = filter_accepted(
        refit_models(cells, by, windows, month_index("period"), [alpha])
    )
    return fits.filter(col("n_periods") >= MIN_PERIODS).select(
        *by, month_index_to_date("variant").alias("month_start"), *MODEL_COLUMNS
    )


def find_change_points(
    cells: DataFrame, by: Sequence[str] = (), alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Find the change_month with the strongest structural break in each segment.

    f_statistic is the Chow (1960) test statistic: the SSE reduction per extra parameter, divided by
    the remaining SSE per residual degree of freedom. Each side of the split needs at least
    ``MIN_PERIODS`` periods, and more periods than parameters.
    """
    fits = refit_models(
        cells, by, refits.split_at_each_part, month_index("period"), [alpha]
    )
    variant = col("variant")
    n_periods = col("n_periods")
    segment_window = Window.partitionBy(*by)
    splits = (
        filter_accepted(fits)
        .withColumn(
            "whole_sse",
            F.max(when(variant == FULL_VARIANT, col("sse"))).over(segment_window),
        )
        .withColumn("n_parameters", size("coefs") + 1)
        .filter(
            (variant != FULL_VARIANT)
            & (n_periods >= MIN_PERIODS)
            & (n_periods > col("n_parameters"))
        )
        .withColumn("change_month", month_index_to_date(floor(variant / 2)))
        .groupBy(*by, "change_month", "whole_sse", "n_parameters")
        .agg(
            F.max(when(variant % 2 == 0, n_periods)).alias("n_before"),
            F.max(when(variant % 2 == 1, n_periods)).alias("n_after"),
            F.sum("sse").alias("sse"),
        )
        .filter(expr("sqrt(sse / (n_before + n_after))") > MIN_RESIDUAL)
    )
    sse_reduction_per_param = expr("(whole_sse - sse) / n_parameters")
    residual_variance = expr("sse / (n_before + n_after - 2 * n_parameters)")
    rank_window = segment_window.orderBy(desc("f_statistic"), "change_month")
    return (
        splits.withColumn("f_statistic", sse_reduction_per_param / residual_variance)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(*by, "change_month", "n_before", "n_after", "f_statistic")
    )


def drop_channel_importance(
    cells: DataFrame, by: Sequence[str] = (), alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Return each model's r2 and its r2_without each channel, keeping the target revenue fixed."""
    fits = filter_accepted(
        refit_models(cells, by, refits.leave_each_channel_out, lit(0), [alpha])
    )
    full_r2 = F.max(when(col("variant") == FULL_VARIANT, col("r2"))).over(
        Window.partitionBy(*by)
    )
    comparison = fits.filter("n_periods > 1").select(
        *by,
        get(map_keys("coefs"), "variant").alias("channel"),
        full_r2.alias("r2"),
        col("r2").alias("r2_without"),
    )
    return comparison.filter("channel IS NOT NULL")


def plan_stability(
    cells: DataFrame,
    by: Sequence[str] = (),
    budget: float = defaults.BUDGET,
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """Return each channel's optimal_spend and its leave-one-month-out low_spend and high_spend."""
    fits = refit_models(
        cells, by, refits.leave_each_part_out, month_index("period"), [alpha]
    )
    is_full = col("variant") == FULL_VARIANT
    spend = col("optimal_spend")
    refitted_spend = when(~is_full, spend)
    return (
        plan_channels(filter_accepted(fits), budget)
        .groupBy(*by, "channel")
        .agg(
            count(refitted_spend).alias("n_months"),
            F.max(when(is_full, spend)).alias("optimal_spend"),
            F.min(refitted_spend).alias("low_spend"),
            F.max(refitted_spend).alias("high_spend"),
        )
        .filter(col("n_months") >= MIN_MONTHS)
    )


def channel_correlations(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute shared_periods and the feature correlation for each pair of channels in a model.

    Both metrics are derived from moment matrices, which avoids a self-join on period.
    The correlation is null if either feature is constant.
    """
    keys = [*by, "measure"]
    measures = (
        "stack(2, 'log_spend', log1p(spend), 'presence', 1D) AS (measure, measured)"
    )
    partials = moments.partial_moments(
        cells.selectExpr("*", measures), keys, feature="measured", target=lit(0)
    )
    matrices = moments.filter_fittable(moments.merge_moments(partials, keys))
    log_scatter = F.max(when(col("measure") == "log_spend", col("scatter")))
    combined = matrices.withColumn(
        "logs", log_scatter.over(Window.partitionBy(*by))
    ).filter("measure = 'presence' AND logs IS NOT NULL")

    a, b, mean = col("a"), col("b"), col("mean")

    def get_entry(matrix: str, row: Column, column: Column) -> Column:
        return get(matrix, row * size(mean) + column)

    shared_periods = get_entry("scatter", a, b) + col("n") * mean[a] * mean[b]
    corr = try_divide(
        get_entry("logs", a, b), sqrt(get_entry("logs", a, a) * get_entry("logs", b, b))
    )
    return (
        combined.select("*", posexplode("channels").alias("a", "channel_a"))
        .select("*", posexplode("channels").alias("b", "channel_b"))
        .filter(a < b)
        .select(
            *by,
            "channel_a",
            "channel_b",
            rint(shared_periods).cast("bigint").alias("shared_periods"),
            when(F.abs(corr) > 1, sign(corr)).otherwise(corr).alias("correlation"),
        )
    )
