"""Incrementally update per-advertiser models, plans and budget pacing from the campaign stream.

A row can arrive months late and affect any part of an advertiser's history, so these jobs persist
their aggregates in tables rather than in a state store. The tables are partitioned by month or by
advertiser bucket, and each micro-batch reads only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, to_date
from pyspark.sql.streaming import StreamingQuery

from spendcurve import defaults
from spendcurve.functions.dates import month_index
from spendcurve.modelling.models import fit_moments
from spendcurve.modelling.moments import MOMENT_FIELDS, partial_moments
from spendcurve.operators.cleaning import clean_facts
from spendcurve.operators.outcomes import filter_accepted
from spendcurve.operators.planning import fill_budget, plan_channels
from spendcurve.operators.ranges import (
    explode_months,
    filter_valid_date_ranges,
    compute_request_pacing,
)
from spendcurve.operators.rollups import fact_totals, period_channel_cells
from spendcurve.operators.skew import attach, semi_join_keys
from spendcurve.sources.tables import ADVERTISER_KEYS, REQUEST_KEYS, read_table
from spendcurve.sources.versioned import AdditiveTable, VersionedTable
from spendcurve.sources.workspace import materialize, new_run_dir
from spendcurve.streaming.feeds import await_all, for_each_batch, replay_campaigns

_MONTH_KEYS = (*ADVERTISER_KEYS, "month")
_CELLS_SCHEMA = """
    advertiser_id BIGINT, month INT, period TIMESTAMP_NTZ, channel STRING, spend DOUBLE,
    revenue DOUBLE"""
_MOMENTS_SCHEMA = f"bucket INT, advertiser_id BIGINT, month INT, {MOMENT_FIELDS}"
_PLANS_SCHEMA = """
    advertiser_id BIGINT, channel STRING, coef DOUBLE, optimal_spend DOUBLE, intercept DOUBLE,
    r2 DOUBLE, n_periods BIGINT"""
_DAILY_SPEND_SCHEMA = (
    "advertiser_id BIGINT, month INT, day DATE, n_facts BIGINT, spend DOUBLE"
)
_PACING_SCHEMA = (
    "request_id BIGINT, budget DOUBLE, n_facts BIGINT, spend DOUBLE, overrun_date DATE"
)


def get_plans_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the ``maintain_models`` output table: each advertiser's model and plan by channel."""
    return VersionedTable(spark, f"{out_dir}/plans", _PLANS_SCHEMA, ADVERTISER_KEYS)


def maintain_models(
    campaigns: DataFrame,
    out_dir: str,
    budget: float = defaults.BUDGET,
    interval: str | None = None,
    n_buckets: int = 16,
) -> StreamingQuery:
    """Refit the model and upsert the plan for every advertiser with facts in a micro-batch.

    Moments for changed months are recomputed from their period-channel aggregates and merged with
    the stored moments for the other months. Moments are hash-partitioned by advertiser into
    ``n_buckets``, which must not change for a given ``out_dir``.
    """
    spark = campaigns.sparkSession
    cell_key = [*_MONTH_KEYS, "period", "channel"]
    moment_key = ["bucket", *_MONTH_KEYS]
    cells_table = AdditiveTable(
        spark, f"{out_dir}/cells", _CELLS_SCHEMA, cell_key, partition="month"
    )
    moments_table = VersionedTable(
        spark, f"{out_dir}/moments", _MOMENTS_SCHEMA, moment_key, partition="bucket"
    )
    bucket = pmod(F.hash(*ADVERTISER_KEYS), lit(n_buckets))

    def refit_models(facts: DataFrame, version: int) -> None:
        dated_facts = facts.withColumn("month", month_index("period"))
        cells_table.add(period_channel_cells(dated_facts, _MONTH_KEYS), version)
        changed_keys = materialize(
            cells_table.changed_keys(since=version - 1).select(*_MONTH_KEYS).distinct()
        )
        months, buckets = changed_keys.agg(
            collect_set("month"), collect_set(bucket)
        ).first()
        affected_cells = semi_join_keys(
            cells_table.read(parts=months), changed_keys, spread=["period"]
        )
        moments_table.replace(
            partial_moments(affected_cells, _MONTH_KEYS).withColumn("bucket", bucket),
            version,
        )

        advertisers = changed_keys.select(*ADVERTISER_KEYS).distinct()
        monthly_moments = semi_join_keys(
            moments_table.read(parts=buckets), advertisers, spread=["month"]
        )
        models = filter_accepted(fit_moments(monthly_moments, ADVERTISER_KEYS))
        get_plans_table(spark, out_dir).replace(
            plan_channels(models, budget), version, advertisers
        )

    return for_each_batch(clean_facts(campaigns), refit_models, out_dir, interval)


def stream_model_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay campaigns as a stream and return each advertiser's model and budget allocation.

    Returns one row per advertiser and channel. The final result matches a batch fit on all rows.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_models")
    await_all(maintain_models(replay_campaigns(spark, data_dir, out_dir), out_dir))
    return get_plans_table(spark, out_dir).read()


def get_pacing_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the ``maintain_pacing`` output table."""
    return VersionedTable(spark, f"{out_dir}/pacing", _PACING_SCHEMA, REQUEST_KEYS)


def maintain_pacing(
    campaigns: DataFrame, requests: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update spend and overrun date for the requests whose date ranges overlap each micro-batch."""
    spark = campaigns.sparkSession
    daily_table = AdditiveTable(
        spark,
        f"{out_dir}/days",
        _DAILY_SPEND_SCHEMA,
        [*_MONTH_KEYS, "day"],
        partition="month",
    )
    pacing_table = get_pacing_table(spark, out_dir)
    valid_requests = filter_valid_date_ranges(fill_budget(requests)).filter(
        "budget >= 0"
    )
    initial_values = {"n_facts": lit(0), "spend": lit(0.0), "overrun_date": lit(None)}
    pacing_table.create(valid_requests.withColumns(initial_values))

    def update_pacing(facts: DataFrame, version: int) -> None:
        daily_table.add(facts.groupBy(*daily_table.key).agg(*fact_totals()), version)
        changed_ranges = (
            daily_table.changed_keys(since=version - 1)
            .groupBy(*_MONTH_KEYS)
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        )
        request_months = explode_months(valid_requests, daily_table.parts())
        overlaps = expr("start_date <= last_day AND first_day <= end_date")
        matches = attach(
            request_months,
            changed_ranges,
            _MONTH_KEYS,
            REQUEST_KEYS,
            "left_semi",
            overlaps,
        )
        affected_requests = materialize(
            request_months.join(
                matches.select(*REQUEST_KEYS), list(REQUEST_KEYS), "left_semi"
            )
        )
        months = affected_requests.agg(collect_set("month")).first()[0]
        daily_spend = semi_join_keys(
            daily_table.read(parts=months), affected_requests.select(*_MONTH_KEYS)
        )
        pacing_table.replace(
            compute_request_pacing(affected_requests, daily_spend), version
        )

    date_cols = {"month": month_index("period"), "day": to_date("period")}
    dated_facts = clean_facts(campaigns).withColumns(date_cols)
    return for_each_batch(dated_facts, update_pacing, out_dir, interval)


def stream_budget_pacing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay campaigns as a stream and return each budget request's spend and overrun date.

    Returns one row per request with a valid date range. Late facts are attributed to their event
    date, and a later credit does not clear an overrun.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_pacing")
    requests = read_table(spark, data_dir, "budget_requests")
    await_all(
        maintain_pacing(replay_campaigns(spark, data_dir, out_dir), requests, out_dir)
    )
    return get_pacing_table(spark, out_dir).read()
