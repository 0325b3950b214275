"""Historical spend and revenue metrics that do not require a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    grouping_id,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from spendcurve import defaults
from spendcurve.functions.money import money_sum, net_roi
from spendcurve.operators.cleaning import blank_unusable
from spendcurve.operators.rollups import cell_totals, fact_totals


def summarise_rows(parsed_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each segment's n_rows, n_facts, n_periods, spend, revenue and net historical_roi.

    Takes parsed rows rather than facts so that segments with no valid rows are still reported.
    """
    counts = count("*").alias("n_rows"), count_distinct("period").alias("n_periods")
    return (
        blank_unusable(parsed_rows)
        .groupBy(*by)
        .agg(*counts, *fact_totals())
        .select(*by, "n_rows", "n_facts", "n_periods", "spend", "revenue")
        .withColumn("historical_roi", net_roi("revenue", "spend"))
    )


def subtotals(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up totals and net ROI by every prefix of ``keys``, labelling rolled-up keys ``all``.

    n_keys is the number of keys a row is grouped by, since ``all`` could also be a real label.
    """
    n_keys = len(keys) - bit_count(grouping_id())
    totals = cells.rollup(*keys).agg(n_keys.alias("n_keys"), *cell_totals())
    return totals.select(
        "n_keys",
        *(coalesce(key, lit("all")).alias(key) for key in keys),
        "n_facts",
        "spend",
        "revenue",
        net_roi("revenue", "spend").alias("historical_roi"),
    )


def trailing_returns(
    daily_cells: DataFrame, by: Sequence[str], n_days: int
) -> DataFrame:
    """Compute rolling totals and net ROI over ``n_days`` for each day a channel has facts.

    A window partition has at most one row per calendar day, regardless of skew in the facts.
    """
    if n_days < 1:
        raise ValueError(f"the window must be at least one day long, got {n_days}")
    trailing_window = (
        Window.partitionBy(*by, "channel")
        .orderBy(unix_date("period"))
        .rangeBetween(1 - n_days, Window.currentRow)
    )
    totals = daily_cells.select(
        *by,
        "channel",
        col("period").alias("spend_date"),
        count("*").over(trailing_window).cast("int").alias("active_days"),
        money_sum("spend", trailing_window).alias("spend"),
        money_sum("revenue", trailing_window).alias("revenue"),
    )
    return totals.withColumn("trailing_roi", net_roi("revenue", "spend"))


def most_profitable(
    facts: DataFrame, by: Sequence[str], item: Sequence[str], n_best: int
) -> DataFrame:
    """Return the top ``n_best`` items per segment by revenue minus spend.

    Ties are broken by ``item`` ascending. Spark applies the top-N limit within each task before
    shuffling for the ranking.
    """
    totals = facts.groupBy(*by, *item).agg(*fact_totals())
    profit = F.round(col("revenue") - col("spend"), defaults.RANK_DECIMALS)
    position = row_number().over(Window.partitionBy(*by).orderBy(profit.desc(), *item))
    ranked = totals.select(*by, position.alias("position"), *item, "spend", "revenue")
    return ranked.filter(col("position") <= n_best)


def unit_costs(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each segment's spend, impressions, conversions, cpm and cost_per_conversion.

    A count is valid if it is neither null nor negative. Each ratio includes only the cost of facts
    with a valid count, and is null if those counts sum to 0.
    """

    def sum_valid_counts(count_col: str) -> Column:
        return F.sum(greatest(count_col, lit(0)))

    def cost_per(count_col: str) -> Column:
        return try_divide(
            money_sum(when(col(count_col) >= 0, col("cost"))),
            sum_valid_counts(count_col),
        )

    return facts.groupBy(*by).agg(
        money_sum("cost").alias("spend"),
        sum_valid_counts("impressions").alias("impressions"),
        sum_valid_counts("conversions").alias("conversions"),
        (1000 * cost_per("impressions")).alias("cpm"),
        cost_per("conversions").alias("cost_per_conversion"),
    )
