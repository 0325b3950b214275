"""Point-in-time backfill of the portfolio's recommendation as of each past month end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline_outer, lit

from spendcurve import defaults
from spendcurve.functions.dates import truncate_date
from spendcurve.operators.cleaning import RAW_FIELDS, screen_campaigns
from spendcurve.operators.planning import with_budget
from spendcurve.operators.reports import plan_segments
from spendcurve.operators.rollups import cell_totals, summarise_history
from spendcurve.sources.outputs import run_concurrently, read_or_empty
from spendcurve.sources.tables import read_table
from spendcurve.sources.workspace import glob_paths, materialize, new_run_dir

MONTH_KEYS = ("month_start",)
_SCHEMA = """
    month_start DATE, channel STRING, coef DOUBLE, optimal_spend DOUBLE, n_facts BIGINT,
    n_periods BIGINT, r2 DOUBLE, reason STRING"""
_RESULT_COLUMNS = ("channel", "coef", "optimal_spend", "n_facts", "n_periods", "r2")


def finished_months(spark: SparkSession, path: str) -> set[date]:
    """Return the months whose partition has already been written to ``path``."""
    files = glob_paths(spark, path, "month_start=*/*.parquet")
    return {date.fromisoformat(file.split("/")[-2].partition("=")[2]) for file in files}


def _plans_as_of(
    arrivals: DataFrame, months: Sequence[date], budget: float
) -> DataFrame:
    """Build each month's plan from the cells received in or before that month.

    A month without a plan gets a single row with the reason.
    """
    as_of_month = explode(lit(list(months))).alias("month_start")
    snapshots = arrivals.select("*", as_of_month).filter("received <= month_start")
    cells = materialize(
        snapshots.groupBy(*MONTH_KEYS, "period", "channel").agg(*cell_totals())
    )
    month_spine = arrivals.sparkSession.range(1, numPartitions=1).select(as_of_month)
    segments = month_spine.join(
        summarise_history(cells, MONTH_KEYS), list(MONTH_KEYS), "left"
    )
    plans = plan_segments(with_budget(segments, budget), cells, MONTH_KEYS)
    return plans.select("*", inline_outer("plan")).select(
        *MONTH_KEYS, *_RESULT_COLUMNS, "reason"
    )


def backfill_months(
    campaigns: DataFrame,
    path: str,
    budget: float = defaults.BUDGET,
    *,
    redo: Sequence[date] = (),
    months_per_write: int = 12,
) -> None:
    """Write a partition for each arrival month that is missing from ``path`` or listed in ``redo``.

    Campaigns are read once and aggregated into cells per arrival month, then the months are fitted
    and written in batches. Each month is one file and overwrites only its own partition, so an
    interrupted run keeps its completed months. Only the list of months is collected to the driver.
    """
    raw = campaigns.select(
        truncate_date("month", "received_at").alias("received"), *RAW_FIELDS
    )
    screened = screen_campaigns(raw, ["received"])
    months = {row.received for row in screened.segments.select("received").collect()}
    pending_months = sorted(
        months - (finished_months(campaigns.sparkSession, path) - set(redo))
    )

    def write_batch(batch: Sequence[date]) -> None:
        plans = _plans_as_of(screened.cells, batch, budget)
        writer = plans.repartition(*MONTH_KEYS).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(*MONTH_KEYS).parquet(path)

    batches = batched(pending_months, months_per_write)
    run_concurrently(
        campaigns.sparkSession, [partial(write_batch, batch) for batch in batches]
    )


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: float = defaults.BUDGET,
    redo: Sequence[str] = (),
) -> DataFrame:
    """Backfill the portfolio's plan as of each month end, using only the rows received by then.

    Returns one row per month and channel with the point-in-time recommendation. Months already in
    ``out_dir`` are not recomputed unless listed in ``redo`` as ``yyyy-MM``.
    """
    path = f"{out_dir or new_run_dir(spark, 'backfill')}/monthly_plans"
    redo_months = [date.fromisoformat(f"{month}-01") for month in redo]
    backfill_months(
        read_table(spark, data_dir, "campaigns"), path, budget, redo=redo_months
    )
    return (
        read_or_empty(spark, path, _SCHEMA)
        .filter("reason IS NULL")
        .select(*MONTH_KEYS, *_RESULT_COLUMNS)
    )
