"""Exactly-once stream processing of uploaded CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, struct
from pyspark.sql.streaming import StreamingQuery

from spendcurve import defaults
from spendcurve.operators.cleaning import FACT_FIELDS
from spendcurve.operators.outcomes import filter_accepted, filter_rejected
from spendcurve.operators.reports import format_channel_plans
from spendcurve.operators.uploads import plan_uploads, upload_facts, validate_uploads
from spendcurve.sources.outputs import (
    run_concurrently,
    read_or_empty,
    write_table,
    write_tables,
)
from spendcurve.sources.tables import ADVERTISER_KEYS, FILE_KEYS, read_table
from spendcurve.sources.upload_folder import watch_upload_folder, write_upload_folder
from spendcurve.sources.versioned import VersionedTable
from spendcurve.sources.workspace import glob_paths, materialize, new_run_dir
from spendcurve.streaming.feeds import await_all, for_each_batch, replay_table

_FACTS_SCHEMA = """
    file_id BIGINT, record_no BIGINT, advertiser_id BIGINT, period TIMESTAMP_NTZ, channel STRING,
    cost DOUBLE, roi DOUBLE, revenue DOUBLE"""


def maintain_upload_facts(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    files_per_batch: int = 100_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a landing directory's CSV files into ``facts``; record rejects in ``quarantine``.

    Each micro-batch writes to its own partition of both tables, which is overwritten on retry. The
    ``arrivals`` table tracks the files discovered so far. ``folder`` is listed once, or polled
    every ``interval`` if set.
    """
    manifest_dir = f"{out_dir}/arrivals"
    if glob_paths(spark, f"{out_dir}/facts", "batch=*") and not glob_paths(
        spark, manifest_dir, "*"
    ):
        raise ValueError(
            f"{out_dir} has facts but no arrivals, so files would be loaded twice"
        )

    def ingest_batch(files: DataFrame, batch_number: int) -> None:
        validated = materialize(validate_uploads(files))
        source_cols = ("path", *FILE_KEYS, *ADVERTISER_KEYS)
        facts = upload_facts(validated).select(*source_cols, "record_no", *FACT_FIELDS)
        rejected = validated.filter("status != 'ok'").select(
            *source_cols, "status", "missing_columns"
        )
        tables = {"facts": facts, "quarantine": rejected}
        partitions = {
            f"{name}/batch={batch_number}": df.hint("rebalance")
            for name, df in tables.items()
        }
        write_tables(partitions, out_dir)

    def start_ingestion() -> StreamingQuery:
        files = watch_upload_folder(spark, folder, files_per_batch, manifest_dir)
        return for_each_batch(files, ingest_batch, out_dir)

    if not interval:
        return start_ingestion()
    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        trigger_stream,
        lambda *_: await_all(start_ingestion()),
        f"{out_dir}/clock",
        interval,
    )


def upload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the uploads to a landing directory and ingest them into a single cleaned fact table.

    Columns are resolved from each file's header, and a file that fails validation is rejected
    entirely. Returns one row per valid record, with its source ``file_id`` and ``record_no``.
    """
    out_dir = out_dir or new_run_dir(spark, "upload_ingest")
    upload_dir = write_upload_folder(
        read_table(spark, data_dir, "campaign_files"), f"{out_dir}/inbox"
    )
    await_all(maintain_upload_facts(spark, upload_dir, out_dir))
    return read_or_empty(spark, f"{out_dir}/facts", _FACTS_SCHEMA).drop("batch")


def get_latest_plans_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the ``maintain_latest_plans`` output table."""
    schema = """
        advertiser_id BIGINT, channel STRING, file_id BIGINT, mroi DOUBLE,
        recommended_budget DOUBLE, r2 DOUBLE, uploaded_at TIMESTAMP_NTZ"""
    return VersionedTable(spark, f"{out_dir}/recommendations", schema, ADVERTISER_KEYS)


def maintain_latest_plans(
    uploads: DataFrame,
    out_dir: str,
    budget: float = defaults.BUDGET,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each advertiser's recommendation from its latest usable file; quarantine bad files."""
    table = get_latest_plans_table(uploads.sparkSession, out_dir)
    ordering_key = struct("uploaded_at", "file_id")
    recency_rank = row_number().over(
        Window.partitionBy(*ADVERTISER_KEYS).orderBy(ordering_key.desc())
    )

    def upsert_plans(files: DataFrame, version: int) -> None:
        outcomes = materialize(
            plan_uploads(files, budget, keep=[*ADVERTISER_KEYS, "uploaded_at"])
        )
        latest = (
            filter_accepted(outcomes).withColumn("age", recency_rank).filter("age = 1")
        )
        existing = (
            table.read()
            .groupBy(*ADVERTISER_KEYS)
            .agg(F.max(ordering_key).alias("stored"))
        )
        joined = latest.join(existing, list(ADVERTISER_KEYS), "left")
        updates = joined.filter(isnull("stored") | (ordering_key > col("stored")))
        rejected = filter_rejected(outcomes, [*FILE_KEYS, *ADVERTISER_KEYS])
        writes = [
            partial(table.replace, format_channel_plans(updates), version),
            partial(write_table, rejected, f"{out_dir}/quarantine/batch={version}"),
        ]
        run_concurrently(table.spark, writes)

    return for_each_batch(uploads, upsert_plans, out_dir, interval)


def stream_latest_upload_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay uploads and return each advertiser's recommendation from its latest usable file.

    Returns one row per advertiser and channel in that file. A newer file replaces the entire
    recommendation. A file that produces no report is instead quarantined with the rejection reason.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_uploads")
    uploads = replay_table(spark, data_dir, "campaign_files", out_dir)
    await_all(maintain_latest_plans(uploads, out_dir))
    return get_latest_plans_table(spark, out_dir).read().drop("uploaded_at")
