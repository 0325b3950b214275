"""Aggregation of daily totals over the possibly overlapping date ranges of budget requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from spendcurve.functions.dates import month_index
from spendcurve.functions.money import combine_money, money_sum, split_money
from spendcurve.operators.skew import attach
from spendcurve.sources.tables import ADVERTISER_KEYS, REQUEST_KEYS

# A budget is overrun once it is exceeded by more than half a cent.
OVERRUN_MARGIN = 0.005


def filter_valid_date_ranges(requests: DataFrame) -> DataFrame:
    """Return the requests where both dates are non-null and start_date <= end_date."""
    return requests.filter("start_date <= end_date")


def channel_totals_in_ranges(requests: DataFrame, daily_cells: DataFrame) -> DataFrame:
    """Sum spend and revenue per request for each channel with facts in the request's date range.

    A range total is the running total on end_date minus the running total on the day before
    start_date. Each request therefore needs two lookups per channel regardless of its length,
    whereas a range join would match it to every day. Each window partition has at most two rows
    per calendar day. ``daily_cells`` is read twice.
    """
    series_keys = [*ADVERTISER_KEYS, "channel"]
    measures = {"n_facts": col("n_facts")}
    for amount_col in ("spend", "revenue"):
        measures[f"{amount_col}_micros"], measures[f"{amount_col}_rest"] = split_money(
            amount_col
        )

    boundaries = filter_valid_date_ranges(requests).selectExpr(
        *REQUEST_KEYS,
        *ADVERTISER_KEYS,
        "stack(2, start_date - 1, -1, end_date, 1) AS (period, sign)",
    )
    # Probe rows have null measures and capture a channel's running total on a boundary date.
    boundary_dates = boundaries.select(*ADVERTISER_KEYS, "period").distinct()
    probes = attach(
        boundary_dates,
        daily_cells.select(series_keys).distinct(),
        ADVERTISER_KEYS,
        ["period"],
    )
    running_window = Window.partitionBy(series_keys).orderBy("period")
    running_totals = daily_cells.unionByName(probes, allowMissingColumns=True).select(
        *series_keys,
        "period",
        isnull("n_facts").alias("is_probe"),
        *(
            F.sum(measure).over(running_window).alias(name)
            for name, measure in measures.items()
        ),
    )

    range_totals = {name: F.sum(col("sign") * col(name)) for name in measures}
    return (
        attach(
            boundaries,
            running_totals.filter("is_probe"),
            [*ADVERTISER_KEYS, "period"],
            spread=REQUEST_KEYS,
        )
        .groupBy(*REQUEST_KEYS, "channel")
        .agg(
            range_totals["n_facts"].alias("n_facts"),
            combine_money(
                range_totals["spend_micros"], range_totals["spend_rest"]
            ).alias("spend"),
            combine_money(
                range_totals["revenue_micros"], range_totals["revenue_rest"]
            ).alias("revenue"),
        )
        .filter("n_facts > 0")
    )


def explode_months(requests: DataFrame, month_indices: Sequence[int]) -> DataFrame:
    """Explode requests with valid dates to a row per overlapping ``month`` in ``month_indices``."""
    start_month = month_index("start_date")
    end_month = month_index("end_date")
    month_array = lit(list(month_indices)).cast("array<int>")
    overlapping_months = F.filter(
        month_array, lambda month: month.between(start_month, end_month)
    )
    return filter_valid_date_ranges(requests).withColumn(
        "month", explode(overlapping_months)
    )


def compute_request_pacing(
    request_months: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Compute n_facts, spend and overrun_date for each request with facts in its date range.

    ``request_months`` comes from ``explode_months``, and ``daily_totals`` has n_facts and spend per
    advertiser, ``month`` and ``day``. Credits make the running cost non-monotonic, so every day in
    a range must be checked. Days are collected into monthly arrays so that a request joins only to
    the months it overlaps.
    """
    days_by_month = daily_totals.groupBy(*ADVERTISER_KEYS, "month").agg(
        collect_list(struct("day", "n_facts", "spend")).alias("days")
    )
    running_cost = money_sum("spend", Window.partitionBy(*REQUEST_KEYS).orderBy("day"))
    return (
        attach(
            request_months,
            days_by_month,
            [*ADVERTISER_KEYS, "month"],
            spread=REQUEST_KEYS,
        )
        .select(*REQUEST_KEYS, "budget", "start_date", "end_date", inline("days"))
        .filter("day BETWEEN start_date AND end_date")
        .withColumn("overrun", running_cost > col("budget") + OVERRUN_MARGIN)
        .groupBy(*REQUEST_KEYS, "budget")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            money_sum("spend").alias("spend"),
            F.min(when(col("overrun"), col("day"))).alias("overrun_date"),
        )
    )
