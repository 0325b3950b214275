"""Model-based analysis of a segment's historical performance and current spend.

These operators take the cells and the models fitted to them. Segments without a model produce no
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    log1p,
    map_from_entries,
    struct,
    try_divide,
)

from spendcurve.functions.columns import clip_non_negative, coalesce_zero
from spendcurve.functions.dates import truncate_date
from spendcurve.functions.money import money_sum, normalize_negative_zero
from spendcurve.functions.response import marginal_return, incremental_revenue
from spendcurve.modelling.models import explode_coefficients
from spendcurve.modelling.scoring import score_cells
from spendcurve.operators.allocation import allocate_within_limits
from spendcurve.operators.planning import (
    with_optimal_revenue,
    explode_plans,
    plan_budgets,
)
from spendcurve.operators.rollups import cell_totals, count_periods
from spendcurve.operators.skew import attach, join_segments


def decompose_revenue(
    cells: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return spend, reported_revenue and the modelled ``contribution`` per month and channel.

    ``baseline`` is the intercept times the month's period count, repeated on each row of the month.
    """
    month_keys = [*by, "month_start"]
    cells_with_month = cells.withColumn("month_start", truncate_date("month", "period"))
    totals = cells_with_month.groupBy(*month_keys, "channel").agg(
        *cell_totals(), F.sum(log1p("spend")).alias("log_spend")
    )
    monthly_totals = join_segments(
        totals, count_periods(cells_with_month, month_keys), month_keys
    )
    coefs = explode_coefficients(models.select(*by, "coefs", "intercept"))
    return join_segments(monthly_totals, coefs, [*by, "channel"]).select(
        *month_keys,
        "channel",
        "spend",
        col("revenue").alias("reported_revenue"),
        normalize_negative_zero(expr("coef * log_spend")).alias("contribution"),
        expr("intercept * n_periods").alias("baseline"),
    )


def break_even_points(
    cells: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each channel's usual_spend, its current_mroi at that spend, and its break_even_spend.

    usual_spend is the mean over periods with positive spend. A channel is ``saturated`` when that
    exceeds break_even_spend, above which an extra dollar returns less than a dollar.
    """
    mean_spend = try_divide(
        money_sum(clip_non_negative("spend")), count_if(col("spend") > 0)
    )
    usual_spends = cells.groupBy(*by, "channel").agg(
        coalesce_zero(mean_spend).alias("usual_spend")
    )
    break_even = clip_non_negative(col("coef") - 1)
    return join_segments(
        explode_coefficients(models), usual_spends, [*by, "channel"]
    ).select(
        *by,
        "channel",
        "usual_spend",
        marginal_return("coef", "usual_spend").alias("current_mroi"),
        break_even.alias("break_even_spend"),
        (col("usual_spend") > break_even).alias("saturated"),
    )


def current_spends(
    cells: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each channel's coef and current_spend (mean over segment periods, floored at 0)."""
    totals = cells.groupBy(*by, "channel").agg(money_sum("spend").alias("total"))
    current_spend = clip_non_negative(expr("total / n_periods")).alias("current_spend")
    joined = join_segments(explode_coefficients(models), totals, [*by, "channel"])
    return joined.select(*by, "channel", "coef", current_spend)


def _replan_current_spend(
    cells: DataFrame, models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build per-channel plans using each segment's total current_spend per period as the budget."""
    totals = cells.groupBy(*by, "channel").agg(
        clip_non_negative(money_sum("spend")).alias("spend")
    )
    spends = totals.groupBy(*by).agg(
        map_from_entries(collect_list(struct("channel", "spend"))).alias("spends"),
        money_sum("spend").alias("total"),
    )
    budgeted = join_segments(models, spends, by).withColumn(
        "budget", expr("total / n_periods")
    )
    plans = explode_plans(plan_budgets(budgeted))
    return plans.withColumn("current_spend", expr("spends[channel] / n_periods"))


def reallocate(
    cells: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each channel's mean spend per period with its optimal share of the same total."""
    return _replan_current_spend(cells, models, by).select(
        *by,
        "channel",
        "current_spend",
        "optimal_spend",
        incremental_revenue("coef", "current_spend").alias("current_revenue"),
        incremental_revenue("coef", "optimal_spend").alias("optimal_revenue"),
    )


def reallocate_gradually(
    cells: DataFrame, models: DataFrame, by: Sequence[str], max_change: float
) -> DataFrame:
    """Like ``reallocate``, but cap each channel's change at ``max_change`` times its current spend.

    Budget is left unspent once every channel with a positive coef reaches its upper bound.
    """
    if not 0 <= max_change <= 1:
        raise ValueError(f"max_change must be between 0 and 1, got {max_change}")
    current_spend = col("current_spend")
    channel_bounds = _replan_current_spend(cells, models, by).select(
        *by,
        "channel",
        "coef",
        "budget",
        current_spend,
        (current_spend * (1 - max_change)).alias("lower"),
        (current_spend * (1 + max_change)).alias("upper"),
    )
    return allocate_within_limits(channel_bounds, by).select(
        *by,
        "channel",
        current_spend,
        col("spend").alias("planned_spend"),
        incremental_revenue("coef", current_spend).alias("current_revenue"),
        incremental_revenue("coef", "spend").alias("planned_revenue"),
    )


def allocation_regret(
    cells: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each period's modelled revenue with the optimal revenue for the same total spend.

    Credits are treated as zero spend. ``models`` is read twice.
    """
    scored_cells = score_cells(
        cells.withColumn("spend", clip_non_negative("spend")), models, by
    )
    periods = scored_cells.groupBy(*by, "period").agg(
        money_sum("spend").alias("budget"),
        F.sum("contribution").alias("actual_mix_revenue"),
    )
    return with_optimal_revenue(periods, models, by, spread=["period"]).select(
        *by,
        "period",
        col("budget").alias("total_spend"),
        "actual_mix_revenue",
        greatest("optimal_revenue", "actual_mix_revenue").alias("optimal_revenue"),
    )


def measure_extrapolation(
    lines: DataFrame, cells: DataFrame, by: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Compare plan lines with each channel's highest historical spend in a single period.

    Adds highest_spend, projected_revenue and untested_revenue, the portion that comes from spend
    above the range of the training data. See ``attach`` for ``spread``.
    """
    max_spend = clip_non_negative(F.max("spend"))
    max_spend_by_channel = cells.groupBy(*by, "channel").agg(
        max_spend.alias("highest_spend")
    )
    projected_revenue = incremental_revenue("coef", "optimal_spend")
    in_range_revenue = incremental_revenue(
        "coef", least("optimal_spend", "highest_spend")
    )
    return attach(lines, max_spend_by_channel, [*by, "channel"], spread).withColumns(
        {
            "projected_revenue": projected_revenue,
            "untested_revenue": projected_revenue - in_range_revenue,
        }
    )
