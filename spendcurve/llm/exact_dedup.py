"""Exact deduplication with an extendible-hash index on shared storage (Fagin et al. 1979).

A text's *key* is the leading bits of its SHA-256. A *bucket* holds the distinct texts whose keys
start with its prefix, as one Parquet folder. The *directory* maps the leading bits of a key to its
bucket. An overflowing bucket splits on its next bit, doubling the directory if needed.

Each insert task handles a key range made of whole buckets. Hash collisions are resolved by chaining
and comparing the text bytes. Files are immutable: an insert writes the affected buckets and then a
new directory, so a failed insert leaves the previous version intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    substring,
)

from spendcurve.llm.arrays import lengths_to_offsets, rebatch_by_key
from spendcurve.llm.rows import row_key, fetch_rows_by_key, text_or_empty
from spendcurve.operators.skew import join_summary, get_shuffle_partitions
from spendcurve.sources.outputs import create_empty_df
from spendcurve.sources.workspace import passing_dir, store

KEY_BITS = 60
# The directory has at most 2**MAX_DEPTH slots. A bucket that deep grows instead of splitting,
# which is safe because tasks stream their buckets.
MAX_DEPTH = 20
ENTRY_OVERHEAD = 96
MERGE_BATCH_BYTES = 4 << 20
ENTRY_SCHEMA = "hash_key BIGINT, text STRING, text_sha256 STRING, keep_id BIGINT, group_size BIGINT"


class Bucket(NamedTuple):
    """Entries whose keys start with the ``depth``-bit ``prefix``; ``folder`` is None if empty."""

    prefix: int
    depth: int
    folder: str | None = None

    def slots(self, depth: int) -> slice:
        """Return this bucket's slot range in a table indexed by ``depth`` leading bits."""
        return slice(
            self.prefix << (depth - self.depth),
            (self.prefix + 1) << (depth - self.depth),
        )


def normalized_text() -> Column:
    """Collapse ASCII whitespace runs to one space, skipping those that are already one space."""
    return regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def grow_directory(
    directory: Sequence[Bucket], prefix_bytes: np.ndarray, capacity: int
) -> list[Bucket]:
    """Split buckets until none exceeds ``capacity``, doubling the directory as needed.

    ``prefix_bytes`` holds the size per fixed-length key prefix; that length caps the split depth.
    """
    directory, cum_bytes = list(directory), lengths_to_offsets(prefix_bytes)
    depth = len(directory).bit_length() - 1
    max_depth = len(prefix_bytes).bit_length() - 1
    pending = list(dict.fromkeys(directory))
    while pending:
        bucket = pending.pop()
        span = bucket.slots(max_depth)
        if (
            cum_bytes[span.stop] - cum_bytes[span.start] <= capacity
            or bucket.depth == max_depth
        ):
            continue
        if bucket.depth == depth:
            directory, depth = [slot for slot in directory for _ in range(2)], depth + 1
        for bit in (0, 1):
            child = Bucket(2 * bucket.prefix + bit, bucket.depth + 1, bucket.folder)
            directory[child.slots(depth)] = [child] * (1 << (depth - child.depth))
            pending.append(child)
    return directory


def _merge_duplicate_entries(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Merge entries with byte-identical text, resolving hash collisions by chaining."""
    texts = entries["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    chains: dict[int, list[int]] = {}
    first_rows = np.empty(len(entries), np.int64)
    for row, key in enumerate(entries["hash_key"].to_numpy().tolist()):
        chain = chains.setdefault(key, [])
        first_rows[row] = next(
            (other for other in chain if texts[other] == texts[row]), row
        )
        if first_rows[row] == row:
            chain.append(row)
    counts = pa.table(
        {"head": first_rows, "id": entries["keep_id"], "size": entries["group_size"]}
    )
    merged = counts.group_by("head", use_threads=False).aggregate(
        [("id", "min"), ("size", "sum")]
    )
    return (
        entries.drop_columns(["keep_id", "group_size"])
        .take(merged["head"].combine_chunks())
        .append_column("keep_id", merged["id_min"].combine_chunks())
        .append_column("group_size", merged["size_sum"].combine_chunks())
    )


def _merge_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge duplicates before the shuffle, so a frequent text is shuffled only once per batch."""
    return map(_merge_duplicate_entries, filter(len, batches))


def _merge_reduce_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge duplicates after the shuffle, streaming a sorted partition a few keys at a time."""
    return map(
        _merge_duplicate_entries, rebatch_by_key(batches, "hash_key", MERGE_BATCH_BYTES)
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Materialise each row's key, id, and the digest and byte size of its normalised text."""
    texts = docs.select(
        row_key().alias("key"), "doc_id", normalized_text().alias("text")
    )
    digest = sha2("text", 256).alias("text_sha256")
    size = octet_length("text").alias("n_bytes")
    return store(texts.select("key", "doc_id", digest, size))


@dataclass(frozen=True)
class HashIndex:
    """One version of an index stored in ``folder``; empty by default.

    ``bucket_bytes`` is the bucket capacity. ``key_bits`` is the number of key bits used; fewer bits
    only lengthen the collision chains. ``version`` is the path ``open`` loads this version from.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 8 << 20
    key_bits: int = KEY_BITS
    directory: Sequence[Bucket] = (Bucket(0, 0),)
    version: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, version: str) -> HashIndex:
        """Load an index version written by ``insert``."""
        slots = sorted(spark.read.parquet(f"{version}/directory").collect())
        directory = [Bucket(slot.prefix, slot.depth, slot.folder) for slot in slots]
        folder = version.rpartition("/")[0]
        return cls(
            spark, folder, slots[0].bucket_bytes, slots[0].key_bits, directory, version
        )

    def entries(self, buckets: Sequence[Bucket] | None = None) -> DataFrame:
        """Read ``buckets`` (all by default), returning one row per distinct normalised text."""
        folders = {
            bucket.folder for bucket in (self.directory if buckets is None else buckets)
        }
        schema = f"{ENTRY_SCHEMA}, n_bytes INT"
        if folders <= {None}:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*sorted(folders - {None}))

    def lookup(self, fingerprints: DataFrame) -> DataFrame:
        """Add ``keep_id`` and ``group_size`` to ``fingerprints``; both null for unindexed texts."""
        indexed = self.entries().select("text_sha256", "keep_id", "group_size")
        return join_summary(fingerprints, indexed, ["text_sha256"], "left")

    def insert(
        self, docs: DataFrame, fingerprints: DataFrame | None = None
    ) -> HashIndex:
        """Write and return a new version with ``docs`` added, reusing ``fingerprints`` if given."""
        prefix_bytes, has_new_rows = self._loads(
            compute_fingerprints(docs) if fingerprints is None else fingerprints
        )
        max_depth = len(prefix_bytes).bit_length() - 1
        directory = grow_directory(self.directory, prefix_bytes, self.bucket_bytes)
        existing_buckets = set(self.directory)
        dirty_buckets = [
            bucket
            for bucket in dict.fromkeys(directory)
            if bucket not in existing_buckets
            or has_new_rows[bucket.slots(max_depth)].any()
        ]
        version = f"{self.folder}/{uuid.uuid4().hex}"
        if dirty_buckets:
            self._rewrite(
                docs,
                dirty_buckets,
                len(directory).bit_length() - 1,
                f"{version}/buckets",
            )

        written = {}
        for bucket_id, bucket in enumerate(dirty_buckets):
            has_entries = prefix_bytes[bucket.slots(max_depth)].any()
            folder = f"{version}/buckets/bucket={bucket_id}" if has_entries else None
            written[bucket] = bucket._replace(folder=folder)
        updated = replace(
            self, directory=[written.get(b, b) for b in directory], version=version
        )
        updated._save_directory()
        return updated

    def _key(self) -> Column:
        leading_bits = conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast(
            "long"
        )
        return leading_bits.bitwiseAND(-1 << (KEY_BITS - self.key_bits))

    def _loads(self, fingerprints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return each key prefix's size in bytes and whether it has incoming rows.

        Sizes cover the distinct stored and incoming texts. Prefixes are a few bits longer than
        evenly filled buckets would need, up to MAX_DEPTH.
        """
        existing = self.entries().select(
            "text_sha256", "n_bytes", lit(False).alias("new")
        )
        combined = existing.union(
            fingerprints.select("text_sha256", "n_bytes", lit(True))
        )
        total_bytes = F.sum(col("n_bytes") + ENTRY_OVERHEAD).alias("load")
        n_buckets = (combined.agg(total_bytes).first()[0] or 0) // self.bucket_bytes
        depth = min(
            max(n_buckets.bit_length() + 3, len(self.directory).bit_length()), MAX_DEPTH
        )
        stats = (
            combined.groupBy("text_sha256", "n_bytes")
            .agg(F.max("new").alias("new"))
            .groupBy(shiftright(self._key(), KEY_BITS - depth).alias("prefix"))
            .agg(total_bytes, F.max("new").alias("new"))
            .toArrow()
        )
        prefix_bytes = np.zeros(1 << depth, np.int64)
        has_new_rows = np.zeros(1 << depth, bool)
        prefixes = stats["prefix"].to_numpy()
        prefix_bytes[prefixes], has_new_rows[prefixes] = (
            stats["load"].to_numpy(),
            stats["new"].to_numpy(),
        )
        return prefix_bytes, has_new_rows

    def _rewrite(
        self, docs: DataFrame, dirty_buckets: Sequence[Bucket], depth: int, path: str
    ) -> None:
        """Merge ``docs`` with the entries of ``dirty_buckets`` and write the result to ``path``."""
        bucket_ids = np.zeros(1 << depth, np.int32)
        for bucket_id, bucket in enumerate(dirty_buckets):
            bucket_ids[bucket.slots(depth)] = bucket_id

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _merge_map_side(batches):
                slots = batch["hash_key"].to_numpy() >> (KEY_BITS - depth)
                yield batch.add_column(0, "bucket", pa.array(bucket_ids[slots]))

        new_entries = (
            docs.select(col("doc_id").cast("long"), normalized_text().alias("text"))
            .withColumn("text_sha256", sha2("text", 256))
            .select(self._key(), "text", "text_sha256", "doc_id", lit(1).cast("long"))
        )
        schema = f"bucket INT, {ENTRY_SCHEMA}"
        n_partitions = min(get_shuffle_partitions(docs), len(dirty_buckets))
        partition_id = floor(col("bucket") * (n_partitions / len(dirty_buckets))).cast(
            "int"
        )
        (
            self.entries(dirty_buckets)
            .drop("n_bytes")
            .union(new_entries)
            .mapInArrow(assign_buckets, schema)
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("hash_key")
            .mapInArrow(_merge_reduce_side, schema)
            .withColumn("n_bytes", octet_length("text"))
            .write.parquet(path, partitionBy="bucket", compression="zstd")
        )

    def _save_directory(self) -> None:
        prefixes, depths, folders = zip(*self.directory)
        slots = {"slot": range(len(prefixes)), "prefix": prefixes, "depth": depths}
        table = pa.table(slots | {"folder": pa.array(folders, pa.string())})
        settings = {
            "bucket_bytes": lit(self.bucket_bytes),
            "key_bits": lit(self.key_bits),
        }
        directory_df = self.spark.createDataFrame(table).withColumns(settings)
        directory_df.coalesce(1).write.parquet(f"{self.version}/directory")


def _lookup_in_temp_index(docs: DataFrame) -> DataFrame:
    """Build a temporary index of ``docs`` and look up their fingerprints in it."""
    spark = docs.sparkSession
    fingerprints = compute_fingerprints(docs)
    with passing_dir(spark, "hash-index") as folder:
        return store(
            HashIndex(spark, folder).insert(docs, fingerprints).lookup(fingerprints)
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose full ``text`` is identical after collapsing whitespace.

    Returns one row per input row: ``doc_id``, the group's smallest id as ``keep_id``, its
    ``group_size``, whether the row has that id as ``kept``, and ``text_sha256`` of the normalised
    text. Null text is treated as empty. Identical rows all count towards the size and get the same
    result. A null id is kept only if its group has no other id. Empty input gives empty output.
    """
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return _lookup_in_temp_index(docs).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per ``find_exact_duplicates`` group, with all columns unchanged."""
    candidates = _lookup_in_temp_index(docs).filter(
        col("doc_id").eqNullSafe(col("keep_id"))
    )
    keys_to_keep = (
        candidates.groupBy("text_sha256").agg(F.min("key").alias("key")).select("key")
    )
    return fetch_rows_by_key(docs, keys_to_keep).select("doc.*")
