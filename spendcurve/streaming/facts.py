"""Streaming deduplication of campaign facts.

Duplicates can arrive arbitrarily late, so a state store would have to retain every fact forever.
Instead, each micro-batch is deduplicated against the fact table itself. Duplicates share a period
and record ID, so the table is partitioned by month and sorted by day and record ID. A micro-batch
scans only the months, days and record ID ranges that it contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from spendcurve.functions.dates import year_month
from spendcurve.operators.audits import DEDUP_KEYS
from spendcurve.operators.cleaning import clean_facts
from spendcurve.operators.skew import MAX_BROADCAST_KEYS, attach
from spendcurve.sources.outputs import read_or_empty
from spendcurve.sources.workspace import materialize, new_run_dir
from spendcurve.streaming.feeds import await_all, for_each_batch, replay_campaigns

_FACTS_SCHEMA = """
    record_id BIGINT, advertiser_id BIGINT, period TIMESTAMP_NTZ, channel STRING, cost DOUBLE,
    roi DOUBLE, revenue DOUBLE, day DATE, batch BIGINT, month STRING"""


def read_stored_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``maintain_facts`` output table, including the ``batch`` that ingested each fact."""
    return read_or_empty(spark, f"{out_dir}/facts", _FACTS_SCHEMA)


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine ``predicates`` with OR, using a balanced tree to limit expression depth."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else lit(False)
    return _any_of(predicates[::2]) | _any_of(predicates[1::2])


def _find_duplicate_candidates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing facts in each incoming day's record ID range; small batches match exact IDs.

    The filter lets the scan skip partitions, row groups and pages, and the joins avoid a shuffle.
    """
    id_bounds = F.min("record_id").alias("low"), F.max("record_id").alias("high")
    month_stats = (
        incoming.groupBy("month")
        .agg(*id_bounds, collect_set("day"), F.count("*"))
        .collect()
    )
    predicates = [
        (col("month") == month)
        & col("day").isin(days)
        & col("record_id").between(low, high)
        for month, low, high, days, _ in month_stats
    ]
    candidates = existing.filter(_any_of(predicates))
    if sum(count for *_, count in month_stats) <= MAX_BROADCAST_KEYS:
        return candidates.join(
            broadcast(incoming.select("record_id")), "record_id", "left_semi"
        )
    n_days = sum(len(days) for *_, days, _ in month_stats)
    in_range = expr("record_id BETWEEN low AND high")
    id_ranges = incoming.groupBy("day").agg(*id_bounds)
    return attach(
        candidates,
        id_ranges,
        ["day"],
        ["record_id"],
        "left_semi",
        in_range,
        size=n_days,
    )


def maintain_facts(
    campaigns: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate incoming facts, and append the new ones to the ``facts`` table.

    Each micro-batch writes to its own partition, which is overwritten on retry.
    """

    def append_new_facts(facts: DataFrame, batch_number: int) -> None:
        date_cols = to_date("period").alias("day"), year_month("period").alias("month")
        incoming = materialize(
            facts.select(*DEDUP_KEYS, "revenue", *date_cols).distinct()
        )
        existing = read_stored_facts(facts.sparkSession, out_dir).filter(
            col("batch") < batch_number
        )
        candidates = _find_duplicate_candidates(existing, incoming).select(*DEDUP_KEYS)
        new_facts = incoming.join(candidates, list(DEDUP_KEYS), "left_anti").hint(
            "rebalance", "month"
        )
        writer = new_facts.sortWithinPartitions(
            "month", "day", "record_id"
        ).write.partitionBy("month")
        writer.mode("overwrite").parquet(f"{out_dir}/facts/batch={batch_number}")

    return for_each_batch(clean_facts(campaigns), append_new_facts, out_dir, interval)


def stream_deduplicated_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay campaigns as a stream and drop duplicate facts that would inflate spend and revenue.

    Facts are duplicates if they match on record ID, advertiser, period, channel, cost and ROI after
    cleaning, regardless of arrival time.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_facts")
    await_all(maintain_facts(replay_campaigns(spark, data_dir, out_dir), out_dir))
    return read_stored_facts(spark, out_dir).drop("day", "batch", "month")
