"""Helpers for reading Parquet directories as streams and running streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendcurve.session import copy_session
from spendcurve.sources.tables import SCHEMAS, read_table, table_path
from spendcurve.sources.upload_folder import MAX_FILE_AGE
from spendcurve.sources.versioned import VersionedTable
from spendcurve.sources.workspace import glob_paths

REPLAY_BATCHES = 3
MAX_ROWS_PER_FILE = 2_000_000
CAMPAIGN_COLUMNS = (
    "record_id",
    "advertiser_id",
    "campaign_date",
    "channel_used",
    "acquisition_cost",
    "roi",
    "received_at",
)

# Every state partition is committed in every micro-batch, and state keyed by day needs only a few.
NUM_STATE_PARTITIONS = 4
# State is unbounded without a watermark, so store it on disk in RocksDB rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir``, using the schema of ``table``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[table]).parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    columns: Sequence[str] = ("*",),
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``n_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into files under
    ``out_dir``. This happens only once, so a restarted query sees the same files.
    """
    df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    n_files = len(df.inputFiles())
    if n_files < max(n_batches, 2):
        source_dir = f"{out_dir}/feed"
        if not glob_paths(spark, source_dir, "_SUCCESS"):
            n_tasks = n_batches * spark.sparkContext.defaultParallelism
            rows_per_file = min(math.ceil(df.count() / n_tasks), MAX_ROWS_PER_FILE)
            writer = df.select(*columns).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.mode("overwrite").parquet(source_dir)
        n_files = len(glob_paths(spark, source_dir, "*.parquet"))
    return read_feed(spark, source_dir, table, math.ceil(n_files / n_batches)).select(
        *columns
    )


def replay_campaigns(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Replay the campaigns table as a stream with only the columns the streaming jobs use."""
    return replay_table(spark, data_dir, "campaigns", out_dir, CAMPAIGN_COLUMNS)


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def create_stateful_session(
    spark: SparkSession, n_stores: int = NUM_STATE_PARTITIONS
) -> SparkSession:
    """Return a copy of the session configured for reading the source of a stateful query.

    State is stored on disk in ``n_stores`` partitions. The partition count cannot change after the
    query's first run.
    """
    state_conf = {
        key: spark.conf.get(key, None) or default
        for key, default in _ROCKSDB_STATE_CONF.items()
    }
    return copy_session(
        spark, state_conf | {"spark.sql.shuffle.partitions": str(n_stores)}
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its 1-based number.

    After a restart, the last micro-batch may be replayed with the same rows and number.
    """
    writer = stream_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    return _start_query(writer, f"{out_dir}/checkpoints/batches", interval)


def upsert_into(
    stream_df: DataFrame,
    table: VersionedTable,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation's updated rows into ``table``, one version per micro-batch."""

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        if not table.replace(batch_df, version):
            # The batch is already committed, but must still be consumed to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()

    return for_each_batch(stream_df, upsert_batch, out_dir, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, stopping the rest as soon as one fails."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
