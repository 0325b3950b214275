"""Aggregations of facts by period, channel and segment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, dense_rank, struct

from spendcurve.functions.columns import coalesce_zero
from spendcurve.functions.dates import truncate_date
from spendcurve.functions.money import money_sum, net_roi


@cache
def fact_totals() -> tuple[Column, ...]:
    """Return expressions that aggregate facts into n_facts, spend and revenue."""
    return (
        count("cost").alias("n_facts"),
        money_sum("cost").alias("spend"),
        money_sum("revenue").alias("revenue"),
    )


@cache
def cell_totals() -> tuple[Column, ...]:
    """Return expressions that sum pre-aggregated n_facts, spend and revenue columns."""
    return (
        coalesce_zero(F.sum("n_facts")).alias("n_facts"),
        money_sum("spend").alias("spend"),
        money_sum("revenue").alias("revenue"),
    )


def period_channel_cells(
    facts: DataFrame, by: Sequence[str] = (), per: str | None = None
) -> DataFrame:
    """Aggregate facts into cells: one row per segment, period and channel.

    A period is an exact timestamp unless ``per`` truncates it to a day, week or month. This is the
    only shuffle over raw rows. It uses map-side aggregation and includes period and channel in the
    key, so a skewed segment is distributed across all tasks.
    """
    period_facts = (
        facts.withColumn("period", truncate_date(per, "period")) if per else facts
    )
    return period_facts.groupBy(*by, "period", "channel").agg(*fact_totals())


def period_totals(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum n_facts, spend and revenue across channels for each period."""
    return cells.groupBy(*by, "period").agg(*cell_totals())


def summarise_history(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n_facts, spend, revenue and net historical_roi for each segment."""
    totals = cells.groupBy(*by).agg(*cell_totals())
    return totals.withColumn("historical_roi", net_roi("revenue", "spend"))


def count_periods(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct periods in each segment as n_periods."""
    return cells.groupBy(*by).agg(count_distinct("period").alias("n_periods"))


def with_period_position(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each period's 1-based chronological ``position`` and its segment's n_periods.

    Periods are ranked within their week and offset by the period count of earlier weeks, so no
    window partition holds more than a week of a segment's cells. ``cells`` is read twice.
    """
    with_week = cells.withColumn(
        "week", struct(*by, truncate_date("week", "period").alias("monday"))
    )
    segment_window = Window.partitionBy(*(f"week.{key}" for key in by))
    preceding_window = segment_window.orderBy("week.monday").rowsBetween(
        Window.unboundedPreceding, -1
    )
    week_offsets = count_periods(with_week, ["week"]).select(
        "week",
        coalesce_zero(F.sum("n_periods").over(preceding_window)).alias("earlier"),
        F.sum("n_periods").over(segment_window).alias("n_periods"),
    )
    rank_in_week = dense_rank().over(Window.partitionBy("week").orderBy("period"))
    ranked = with_week.join(week_offsets, "week").withColumn(
        "position", col("earlier") + rank_in_week
    )
    return ranked.drop("week", "earlier")


def spend_trend(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each period's position, total_spend and revenue. ``cells`` is read twice."""
    ranked = with_period_position(period_totals(cells, by), by)
    return ranked.selectExpr(
        *by, "period", "position", "spend AS total_spend", "revenue"
    )
