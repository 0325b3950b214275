"""Running totals over the campaign stream.

State size grows with the date range covered, not with the number of rows or advertisers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, when
from pyspark.sql.streaming import StreamingQuery

from spendcurve.functions.money import money_sum
from spendcurve.operators import cleaning
from spendcurve.sources.outputs import run_concurrently, write_table
from spendcurve.sources.versioned import VersionedTable
from spendcurve.sources.workspace import new_run_dir
from spendcurve.streaming.feeds import (
    NUM_STATE_PARTITIONS,
    await_all,
    for_each_batch,
    replay_campaigns,
    create_stateful_session,
    upsert_into,
)

# A fact is late if it arrives more than this many days after its event date.
LATE_THRESHOLD_DAYS = 3


def get_totals_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the ``maintain_totals`` output table."""
    schema = """
        period TIMESTAMP_NTZ, channel STRING, n_facts BIGINT, total_spend DOUBLE,
        total_revenue DOUBLE, last_received_at TIMESTAMP_NTZ"""
    return VersionedTable(spark, f"{out_dir}/totals", schema, ["period", "channel"])


def maintain_totals(
    campaigns: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Keep spend and revenue per period and channel; quarantine rows with a malformed number.

    Both come from one pass over each batch, and a repeat of the batch changes neither.
    """
    table = get_totals_table(campaigns.sparkSession, out_dir)

    def upsert_totals(batch_df: DataFrame, version: int) -> None:
        last_received_at = F.max("received_at").alias("last_received_at")
        cells, malformed, _ = cleaning.screen_campaigns(
            batch_df, more_totals=[last_received_at]
        )
        incoming = cells.withColumnsRenamed(
            {"spend": "total_spend", "revenue": "total_revenue"}
        )
        existing = table.read().join(incoming, list(table.key), "left_semi")
        totals = (
            incoming.unionByName(existing)
            .groupBy(*table.key)
            .agg(
                F.sum("n_facts").alias("n_facts"),
                money_sum("total_spend").alias("total_spend"),
                money_sum("total_revenue").alias("total_revenue"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        write_quarantine = partial(
            write_table, malformed, f"{out_dir}/quarantine/batch={version}"
        )
        run_concurrently(
            table.spark, [partial(table.replace, totals, version), write_quarantine]
        )

    return for_each_batch(campaigns, upsert_totals, out_dir, interval)


def stream_period_channel_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay campaigns as a stream and return portfolio totals by period and channel.

    Each micro-batch upserts the totals that it changed. Late facts are attributed to their event
    period.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_totals")
    await_all(maintain_totals(replay_campaigns(spark, data_dir, out_dir), out_dir))
    return get_totals_table(spark, out_dir).read()


def get_feed_health_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the ``maintain_feed_health`` output table."""
    schema = """
        received_date DATE, n_rows BIGINT, n_facts BIGINT, n_malformed BIGINT, n_incomplete BIGINT,
        n_late BIGINT, late_spend DOUBLE"""
    return VersionedTable(spark, f"{out_dir}/health", schema, ["received_date"])


def maintain_feed_health(
    campaigns: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of usable, malformed, incomplete and late rows by arrival date.

    The counts are held in Spark's state store, so read ``campaigns`` with a session from
    ``create_stateful_session``.
    """
    is_usable = cleaning.is_usable()
    is_malformed = cleaning.has_malformed_number()
    is_late = is_usable & (
        datediff("received_date", to_date("period")) > LATE_THRESHOLD_DAYS
    )
    daily_metrics = (
        cleaning.parse_campaigns(campaigns)
        .withColumn("received_date", to_date("received_at"))
        .groupBy("received_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_usable).alias("n_facts"),
            count_if(is_malformed).alias("n_malformed"),
            count_if(~is_usable & ~is_malformed).alias("n_incomplete"),
            count_if(is_late).alias("n_late"),
            money_sum(when(is_late, col("cost"))).alias("late_spend"),
        )
    )
    return upsert_into(
        daily_metrics,
        get_feed_health_table(campaigns.sparkSession, out_dir),
        out_dir,
        interval,
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_stores: int = NUM_STATE_PARTITIONS,
) -> DataFrame:
    """Replay campaigns as a stream and count usable, malformed, incomplete and late rows.

    Returns one row per arrival date, to help detect a broken export before it reaches the models. A
    fact is late if it arrives more than three days after its event date.
    """
    out_dir = out_dir or new_run_dir(spark, "feed_health")
    campaigns = replay_campaigns(
        create_stateful_session(spark, n_stores), data_dir, out_dir
    )
    await_all(maintain_feed_health(campaigns, out_dir))
    return get_feed_health_table(spark, out_dir).read()
