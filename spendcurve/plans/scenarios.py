"""What-if plans based on planners' assumed coefficients instead of a fitted model.

Missing or negative coefficients are treated as 0, and missing budgets use the default. Scenarios
with a negative budget or no channels produce no plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from spendcurve.functions.columns import ColumnOrName, clip_non_negative, coalesce_zero
from spendcurve.functions.response import incremental_revenue
from spendcurve.operators import allocation
from spendcurve.operators.planning import fill_budget
from spendcurve.operators.skew import attach
from spendcurve.sources.tables import SCENARIO_KEYS, read_table


def _join_scenario_channels(scenarios: DataFrame, data_dir: str) -> DataFrame:
    """Read the scenario channels, add a non-negative coef and join them to ``scenarios``."""
    channels = read_table(scenarios.sparkSession, data_dir, "scenario_channels")
    channel_coefs = channels.withColumn("coef", clip_non_negative("assumed_coef"))
    return attach(channel_coefs, scenarios, SCENARIO_KEYS, spread=["channel"])


def _read_budgeted_channels(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    scenarios = fill_budget(read_table(spark, data_dir, "scenarios")).filter(
        "budget >= 0"
    )
    channels = _join_scenario_channels(scenarios, data_dir)
    return channels.select(*SCENARIO_KEYS, "channel", "coef", "budget", *columns)


def scenario_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute optimal and even allocations of each scenario's budget across channels or placements.

    Returns one row per scenario and channel, unrounded. A scenario may have millions of placements.
    """
    plans = allocation.allocate(_read_budgeted_channels(spark, data_dir), SCENARIO_KEYS)
    return plans.select(*SCENARIO_KEYS, "channel", "optimal_spend", "even_spend")


def scenario_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal plan's gain over an even split and its funded channel count per scenario."""
    plans = allocation.allocate(_read_budgeted_channels(spark, data_dir), SCENARIO_KEYS)
    return allocation.compare_with_even_split(plans, SCENARIO_KEYS).drop("budget")


def budget_for_revenue_target(
    spark: SparkSession, data_dir: str, max_budget: float = 1e12
) -> DataFrame:
    """Find the minimum budget required to reach each scenario's revenue target.

    Returns one row per scenario with a target. A target is unreachable if it requires more than
    ``max_budget``.
    """
    scenarios = read_table(spark, data_dir, "scenarios").filter(
        "revenue_target IS NOT NULL"
    )
    targets = scenarios.select(*SCENARIO_KEYS, col("revenue_target").alias("target"))
    channels = _join_scenario_channels(targets.filter("target > 0"), data_dir)
    budgets = targets.join(
        allocation.find_required_budgets(channels, SCENARIO_KEYS),
        list(SCENARIO_KEYS),
        "left",
    )
    reachable = coalesce(col("required_budget") <= max_budget, col("target") <= 0)
    return budgets.select(
        *SCENARIO_KEYS,
        reachable.alias("reachable"),
        when(reachable, coalesce_zero("required_budget")).alias("required_budget"),
        when(reachable, coalesce_zero("n_funded")).alias("n_funded"),
    )


def min_max_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each scenario's budget subject to each channel's minimum and maximum spend.

    A scenario is infeasible, and has no spend values, if any minimum exceeds its maximum or the sum
    of the minimums exceeds the budget.
    """
    limits = clip_non_negative("min_spend").alias("lower"), col("max_spend").alias(
        "upper"
    )
    channels = _read_budgeted_channels(spark, data_dir, *limits)
    plans = allocation.allocate_within_limits(channels, SCENARIO_KEYS)
    return plans.select(*SCENARIO_KEYS, "channel", "feasible", "spend")


def group_capped_allocation(
    spark: SparkSession, data_dir: str, max_share: float = 0.4
) -> DataFrame:
    """Allocate each scenario's budget, capping each channel group's share at ``max_share``.

    If too few groups generate revenue, part of the budget remains unallocated.
    """
    channels = _read_budgeted_channels(spark, data_dir, "channel_group")
    plans = allocation.allocate_with_group_caps(
        channels, SCENARIO_KEYS, "channel_group", max_share
    )
    return plans.select(*SCENARIO_KEYS, "channel", "channel_group", "spend")


def whole_lot_allocation(
    spark: SparkSession, data_dir: str, lot_size: float = 100.0
) -> DataFrame:
    """Allocate each scenario's budget when media can only be bought in whole lots.

    Returns the exact integer optimum, which rounding the continuous solution does not guarantee.
    """
    plans = allocation.allocate_lots(
        _read_budgeted_channels(spark, data_dir), SCENARIO_KEYS, lot_size
    )
    revenue = incremental_revenue("coef", float(lot_size) * col("lots"))
    return plans.select(
        *SCENARIO_KEYS, "channel", "lots", revenue.alias("projected_revenue")
    )
