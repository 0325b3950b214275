"""Read and write a landing directory of uploaded CSV files.

Metadata is encoded in the file name: ``upload-<file_id>_advertiser-<advertiser_id>.csv``, with
``_month-first`` before the extension if the file uses month-first dates. Files can be nested in
subdirectories at any depth, which allows a large directory to be listed in parallel.

Spark's writers cannot set file names, and its readers collect every file status on the driver.
Tasks therefore write, list and read the directory through pyarrow, which takes its credentials from
the executors' environment.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, batched, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    lit,
    regexp_extract,
    try_validate_utf8,
    when,
)

from spendcurve.sources.outputs import write_table
from spendcurve.sources.workspace import make_folder, passing_dir, qualify_path

log = logging.getLogger(__name__)

# The date_format value that marks an upload as using month-first dates.
MONTH_FIRST_FORMAT = "M/d/yyyy"
# A file stream ignores files much older than its newest one; copied files can be of any age.
MAX_FILE_AGE = "36500d"

IDS_PER_SHARD = 1000
MAX_CONCURRENT_WRITES = 8
MAX_CONCURRENT_READS = 8
NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 8 * 2**20

_FILE_NAME_PATTERN = r"upload-(-?[0-9]+)_advertiser-(-?[0-9]+)[^/]*\.csv$"
_MONTH_FIRST_SUFFIX = "_month-first.csv"
_HIDDEN_FILE_PATTERN = r"\.|_[^=]*$|.*\._COPYING_$"
# ``name`` is the path relative to the landing directory, with a leading slash.
_ARRIVALS_SCHEMA = "name STRING, size BIGINT"


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    uri = re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path))
    return quote(uri, safe="/:@")


def write_upload_folder(files: DataFrame, upload_dir: str) -> str:
    """Write each row's ``csv_text`` to a separate file in ``upload_dir``, from the executors.

    Files are sharded into subdirectories by ID range. For each Arrow batch, a task lists the target
    shards, skips existing files and writes the rest concurrently. A file is renamed to its final
    path only once complete, so task retries and reruns are idempotent.
    """
    make_folder(files.sparkSession, upload_dir)
    uri = _to_arrow_uri(files.sparkSession, upload_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def write_file(path: str, content: pa.BinaryScalar) -> None:
            temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as file:
                file.write(content.as_buffer())
            filesystem.move(temp_path, path)

        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            for batch in batches:
                paths = (f"{root}/{name}" for name in batch["name"].to_pylist())
                pending = dict(zip(paths, batch["content"]))
                for shard in {path.rpartition("/")[0] for path in pending}:
                    filesystem.create_dir(shard)
                    for existing in filesystem.get_file_info(fs.FileSelector(shard)):
                        pending.pop(existing.path, None)
                yield pa.record_batch(
                    {
                        "n_written": [
                            len(list(pool.map(write_file, pending, pending.values())))
                        ]
                    }
                )

    suffix = when(
        col("date_format") == MONTH_FIRST_FORMAT, _MONTH_FIRST_SUFFIX
    ).otherwise(".csv")
    name_parts = (
        floor(col("file_id") / IDS_PER_SHARD),
        "file_id",
        "advertiser_id",
        suffix,
    )
    name = format_string("shard-%d/upload-%d_advertiser-%d%s", *name_parts)
    # Spark skips zero-byte files. A blank line is equivalent and ensures the file is reported.
    text = when(col("csv_text") != "", col("csv_text")).otherwise("\n")
    named_files = files.select(name.alias("name"), text.cast("binary").alias("content"))
    n_written = (
        named_files.mapInArrow(write_partition, "n_written BIGINT")
        .agg(F.sum("n_written"))
        .first()[0]
    )
    log.info("put %d new files into %s", n_written or 0, upload_dir)
    return upload_dir


def _list_files(spark: SparkSession, upload_dir: str, scratch: str) -> DataFrame:
    """List the name and size of every non-hidden, non-empty file, traversing breadth-first."""
    uri = _to_arrow_uri(spark, upload_dir)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        entries = (
            (
                f"{parent}/{entry.base_name}",
                entry.size,
                entry.type == fs.FileType.Directory,
            )
            for batch in batches
            for parent in batch["name"].to_pylist()
            for entry in filesystem.get_file_info(
                fs.FileSelector(root + parent, allow_not_found=bool(parent))
            )
            if not re.match(_HIDDEN_FILE_PATTERN, entry.base_name)
        )
        schema = pa.schema(
            {"name": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
        )
        for chunk in batched(entries, NAMES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema)

    level_paths = []
    pending_dirs = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    while True:
        level_paths.append(f"{scratch}/level-{len(level_paths)}")
        listing = pending_dirs.mapInArrow(
            list_entries, f"{_ARRIVALS_SCHEMA}, is_folder BOOLEAN"
        )
        subdirs = (
            write_table(listing, level_paths[-1]).filter("is_folder").select("name")
        )
        if subdirs.isEmpty():
            entries = spark.read.schema(listing.schema).parquet(*level_paths)
            return entries.filter("NOT is_folder AND size > 0").drop("is_folder")
        pending_dirs = subdirs.repartition(spark.sparkContext.defaultParallelism)


def _register_new_files(
    spark: SparkSession, upload_dir: str, manifest_dir: str, files_per_manifest: int
) -> None:
    """Write Parquet manifests to ``manifest_dir`` for the files that are not yet registered.

    Each call writes to its own subdirectory, so uncommitted output from an interrupted call is
    never picked up.
    """
    make_folder(spark, manifest_dir)
    registered = spark.read.schema(_ARRIVALS_SCHEMA).parquet(
        manifest_dir, recursiveFileLookup=True
    )
    with passing_dir(spark, "listing") as scratch:
        unregistered = _list_files(spark, upload_dir, scratch).join(
            registered.hint("merge"), "name", "left_anti"
        )
        new_files = write_table(unregistered, f"{scratch}/new")
        if n_new := new_files.count():
            writer = new_files.repartition(math.ceil(n_new / files_per_manifest)).write
            writer.option("maxRecordsPerFile", files_per_manifest).parquet(
                f"{manifest_dir}/{uuid.uuid4()}"
            )
    log.info("found %d new files in %s", n_new, upload_dir)


def _read_files(manifest: DataFrame, upload_dir: str) -> DataFrame:
    """Return the name and content of each file in ``manifest``; deleted files have null content."""
    spark = manifest.sparkSession
    uri = _to_arrow_uri(spark, upload_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def read_file(name: str) -> bytes | None:
            try:
                with filesystem.open_input_file(root + name) as file:
                    return file.read()
            except FileNotFoundError:
                return None

        with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
            for batch in batches:
                cumulative_sizes = zip(
                    batch["name"].to_pylist(), accumulate(batch["size"].to_pylist())
                )
                for _, group in groupby(
                    cumulative_sizes, lambda pair: pair[1] // BYTES_PER_BATCH
                ):
                    names = [name for name, _ in group]
                    contents = pa.array(list(pool.map(read_file, names)), pa.binary())
                    yield pa.record_batch({"name": names, "content": contents})

    repartitioned = manifest.repartition(
        2 * spark.sparkContext.defaultParallelism, "name"
    )
    return repartitioned.mapInArrow(read_partition, "name STRING, content BINARY")


def watch_upload_folder(
    spark: SparkSession, upload_dir: str, files_per_batch: int, manifest_dir: str
) -> DataFrame:
    """Stream uploaded files as rows of path, file_id, advertiser_id, date_format and csv_text.

    Each call lists ``upload_dir`` once and registers new files in ``manifest_dir``, one manifest
    per micro-batch. The stream reads those manifests, so its checkpoint tracks them instead of
    every file. Concurrent callers are not supported.

    ``csv_text`` is null if the file is not valid UTF-8, and the IDs are null if the file name does
    not contain them.
    """
    _register_new_files(spark, upload_dir, manifest_dir, files_per_batch)
    options = {
        "maxFilesPerTrigger": 1,
        "maxFileAge": MAX_FILE_AGE,
        "recursiveFileLookup": True,
    }
    manifest = spark.readStream.load(
        manifest_dir, "parquet", _ARRIVALS_SCHEMA, **options
    )
    path = concat(lit(qualify_path(spark, upload_dir).rstrip("/")), "name")
    files = _read_files(manifest, upload_dir).withColumn("path", path)
    return files.select(
        "path",
        regexp_extract("path", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_id"),
        regexp_extract("path", _FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("advertiser_id"),
        when(col("path").endswith(_MONTH_FIRST_SUFFIX), MONTH_FIRST_FORMAT).alias(
            "date_format"
        ),
        try_validate_utf8(col("content").cast("string")).alias("csv_text"),
    )
