"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is ``min_bytes`` bytes of a text. Its *anchor* (minimizer) is the smallest hash among its
substrings of a quarter that length, so equal windows have equal anchors (Schleimer et al. 2003).

1. Split texts into overlapping *chunks*, each covering consecutive windows with the same anchor.
   Only their positions and digests are stored.
2. Drop chunks whose anchor occurs once in the corpus, as they cannot contain a duplicate. Identical
   chunks are duplicates in full, so only one representative is searched, and only if some chunk
   with that anchor is still unresolved.
3. Partition the remaining chunks into shards by anchor. In a shard's suffix array, a window is a
   duplicate if and only if it shares ``min_bytes`` bytes with an adjacent window.
4. Spread skewed (``crowded``) anchors across all shards. These have very many distinct chunks, as
   at the edge of a common passage. Shards then exchange one digest per distinct skewed window.

Within a shard, bytes are compared directly. Whole chunks are matched by anchor and 64-bit digest,
and skewed windows in different shards by 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from spendcurve.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from spendcurve.llm.rows import row_key, text_or_empty
from spendcurve.llm.spill import ScratchSpace
from spendcurve.llm.suffix_sort import MAX_LCP, sort_suffixes
from spendcurve.operators.skew import join_summary, get_shuffle_partitions
from spendcurve.sources.workspace import qualify_path, get_shared_dir, store

SCAN_BYTES = 1 << 16
WINDOWS_PER_CHUNK = 1024
CHUNK_SCHEMA = """
    id BIGINT, content BIGINT, start INT, n_windows INT, anchor BIGINT, digest BIGINT, n_anchors INT
"""
# A run of windows in one text: either a confirmed duplicate or pending a match by digest.
_CANDIDATE_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("content", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i4"),
        ("repeated", "?"),
        ("digest", "S16"),
    ]
)
_TEXT_KEY = ["id", "content"]
_RUN_COLUMNS = [*_TEXT_KEY, "start", "n_windows"]
_NO_WINDOW, _WINDOW, _CROWDED_WINDOW = range(3)


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling; the combined ranges may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks, scanning block by block to limit memory use on long texts."""
    anchor_bytes = max(min_bytes // 4, 1)
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        view, chunks, base = memoryview(data), [], 0
        while base <= len(data) - min_bytes:
            block = data[base : base + SCAN_BYTES + min_bytes - 1].astype(np.uint64)
            hashes = _sliding_reduce(block, anchor_bytes, _hash_pair)
            anchors = _sliding_reduce(hashes, min_bytes - anchor_bytes + 1, np.minimum)

            # Split where the anchor changes, and at the first and last window of each text.
            is_chunk_start = run_start_mask(anchors)
            first, last = np.searchsorted(offsets, [base, base + len(block) + 1])
            text_starts = offsets[first:last] - base
            boundaries = np.concatenate([text_starts, text_starts - min_bytes + 1])
            is_chunk_start[
                boundaries[(boundaries >= 0) & (boundaries < len(anchors))]
            ] = True
            starts = np.flatnonzero(is_chunk_start)
            n_parts = -(-np.diff(starts, append=len(anchors)) // WINDOWS_PER_CHUNK)
            starts = np.repeat(starts, n_parts) + WINDOWS_PER_CHUNK * concat_ranges(
                0 * n_parts, n_parts
            )
            n_windows = np.diff(starts, append=len(anchors))

            # The anchor recurs within a chunk if any window but the last one starts with it.
            anchor_recurs = hashes[: len(anchors)] == anchors
            anchor_recurs[starts + n_windows - 1] = False
            n_anchors = 1 + np.logical_or.reduceat(anchor_recurs, starts)

            # Defer a chunk truncated by the block boundary to the next block.
            starts += base
            rows = np.searchsorted(offsets, starts, "right") - 1
            base = len(data) if base + len(block) == len(data) else starts[-1]
            is_valid = (starts + min_bytes <= offsets[rows + 1]) & (starts < base)
            anchors = anchors[starts - starts[0]].view(np.int64)
            chunks.append(
                np.stack([rows, starts, n_windows, anchors, n_anchors])[:, is_valid]
            )
        if not chunks:
            continue
        rows, starts, n_windows, anchors, n_anchors = np.concatenate(chunks, axis=1)
        spans = zip(starts.tolist(), (starts + n_windows + min_bytes - 1).tolist())
        digests = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans)
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _TEXT_KEY}
            | {
                "start": (starts - offsets[rows]).astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "anchor": anchors,
                "digest": np.fromiter(digests, np.uint64, len(rows)).view(np.int64),
                "n_anchors": n_anchors.astype(np.int32),
            }
        )


def _find_candidate_chunks(chunks: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the chunks that may contain a duplicate window.

    ``copied`` flags exact duplicates, and ``shard_key`` is null unless the chunk must be searched.
    Counts are aggregated and joined back, so Spark can split the rows of a skewed anchor.
    """
    recurring = (
        chunks.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("count"))
        .filter("count > 1")
    )
    candidates = store(
        join_summary(chunks, recurring, ["anchor"], "left_semi")
        .drop("n_anchors")
        .withColumn("piece", monotonically_increasing_id())
    )
    variants = candidates.groupBy("anchor", "digest").agg(
        F.min("piece").alias("witness"),
        (F.min("piece") < F.max("piece")).alias("copied"),
    )
    anchors = variants.groupBy("anchor").agg(
        bool_and("copied").alias("decided"),
        (count("*") > skew_threshold).alias("crowded"),
    )
    shard_key = when(
        (col("piece") == col("witness")) & ~col("decided"),
        when(col("crowded"), col("digest")).otherwise(col("anchor")),
    )
    flagged = candidates.join(
        join_summary(variants, anchors, ["anchor"]), ["anchor", "digest"]
    )
    return store(
        flagged.select(*_RUN_COLUMNS, "copied", "crowded", shard_key.alias("shard_key"))
    )


def _search_shard(
    shard: pa.RecordBatch, min_bytes: int, scratch: ScratchSpace
) -> np.ndarray:
    """Return a candidate for each run of duplicate windows and each distinct skewed window."""
    text, offsets = flatten_bytes(shard["piece"])
    n_windows = np.diff(offsets) - (min_bytes - 1)
    chunk_kinds = np.where(shard["crowded"], _CROWDED_WINDOW, _WINDOW)
    kinds = np.repeat(
        np.column_stack([chunk_kinds, np.full(len(shard), _NO_WINDOW)])
        .astype(np.uint8)
        .ravel(),
        np.column_stack([n_windows, np.full(len(shard), min_bytes - 1)]).ravel(),
    )

    # Equal windows are adjacent in suffix order and are assigned the same group id.
    repeated, exported = np.zeros(len(text), bool), []
    n_groups = 0
    last_group = -1
    last_position = 0
    last_skewed_group = -1
    for positions, lcp in sort_suffixes(text, min_bytes, scratch):
        group_ids = n_groups + np.cumsum(lcp < min_bytes)
        n_groups = group_ids[-1]
        kind = kinds.take(positions)
        windows = np.append(last_position, positions[kind != _NO_WINDOW])
        window_groups = np.append(last_group, group_ids[kind != _NO_WINDOW])
        matches = np.flatnonzero(np.diff(window_groups) == 0)
        repeated[windows[matches]] = repeated[windows[matches + 1]] = True
        skewed_groups = np.append(last_skewed_group, group_ids[kind == _CROWDED_WINDOW])
        exported.append(positions[kind == _CROWDED_WINDOW][np.diff(skewed_groups) != 0])
        last_group = window_groups[-1]
        last_position = windows[-1]
        last_skewed_group = skewed_groups[-1]

    in_run = np.concatenate([[False], repeated[:-1] & repeated[1:], [False]])
    in_run[offsets] = False
    run_starts = np.flatnonzero(repeated & ~in_run[:-1])
    run_ends = np.flatnonzero(repeated & ~in_run[1:])
    exported = np.concatenate(exported)
    starts = np.concatenate([exported, run_starts])
    view = memoryview(text)
    rows = np.searchsorted(offsets, starts, "right") - 1
    candidates = np.zeros(len(starts), _CANDIDATE_DTYPE)
    for name in _TEXT_KEY:
        candidates[name] = shard[name].to_numpy()[rows]
    candidates["start"] = shard["start"].to_numpy()[rows] + (starts - offsets[rows])
    # An exported window already in a duplicate run is emitted only so other shards can match it.
    candidates["n_windows"] = np.concatenate(
        [~repeated[exported], run_ends - run_starts + 1]
    )
    candidates["repeated"][len(exported) :] = True
    digests = (
        xxhash.xxh3_128_digest(view[start : start + min_bytes]) for start in exported
    )
    candidates["digest"][: len(exported)] = np.fromiter(digests, "S16", len(exported))
    return candidates


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    shard_bytes: int,
    scratch: ScratchSpace,
    n_receivers: int,
) -> Iterator[pa.RecordBatch]:
    """Search a partition's chunks shard by shard, and serialise the candidates per receiver."""
    for shard in rebatch_by_key(batches, "shard_key", shard_bytes):
        candidates = _search_shard(shard, min_bytes, scratch)
        digests = np.ascontiguousarray(candidates["digest"]).view(np.int64)[::2]
        receivers = (
            np.where(candidates["repeated"], candidates["content"], digests)
            % n_receivers
        )
        order = np.argsort(receivers)
        group_starts = np.flatnonzero(run_start_mask(receivers[order]))
        payloads = [
            part.tobytes() for part in np.split(candidates[order], group_starts)[1:]
        ]
        yield pa.record_batch(
            {
                "receiver": receivers[order][group_starts],
                "claims": pa.array(payloads, pa.binary()),
            }
        )


def _resolve_candidates(parcels: pa.Table) -> pa.Table:
    """Return the runs that are duplicated within their shard or match a digest from another."""
    candidates = flatten_bytes(parcels["claims"].combine_chunks())[0].view(
        _CANDIDATE_DTYPE
    )
    _, groups, counts = np.unique(
        candidates["digest"], return_inverse=True, return_counts=True
    )
    runs = candidates[
        (candidates["repeated"] | (counts[groups] > 1)) & (candidates["n_windows"] > 0)
    ]
    return pa.table({name: np.ascontiguousarray(runs[name]) for name in _RUN_COLUMNS})


def _remove_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's runs of duplicate windows into maximal spans and remove them."""
    for batch in filter(len, batches):
        data, offsets = flatten_bytes(batch["bytes"])
        runs = batch["runs"].flatten()
        rows = batch["runs"].value_parent_indices().to_numpy()
        starts = offsets[rows] + runs.field("start").to_numpy()
        ends = starts + runs.field("n_windows").to_numpy() + (min_bytes - 1)
        order = np.argsort(starts)
        rows = rows[order]
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        new_span = run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[new_span]
        starts = starts[new_span]
        ends = ends[np.roll(new_span, -1)]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        kept_offsets = (
            offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )


def _mounted_shared_dir(spark: SparkSession) -> str | None:
    """Return the shared directory's local path, or None if it is not on a mounted filesystem."""
    location = urlsplit(qualify_path(spark, get_shared_dir(spark)))
    return location.path if location.scheme == "file" else None


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 8 << 20,
    skew_threshold: int = 512,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones in one text, and matches never cross
    texts. The other parameters affect the plan but not the result: ``shard_bytes`` is the text size
    per suffix array, and ``skew_threshold`` is the maximum number of distinct chunks an anchor can
    have before it is spread across shards. Sorting needs about 30 bytes per byte of text;
    ``scratch`` sets how much of that stays in memory and where the rest spills. The default spill
    location is the shared directory, if it is mounted.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as (start,
    end) byte offsets, and the ``kept`` bytes, which may end mid-character. Null text is treated as
    empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows match each other, so all
    of their text is removed. Null ids are preserved, and empty input gives empty output.
    """
    if not 1 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be between 1 and {MAX_LCP}")
    scratch = scratch or ScratchSpace(_mounted_shared_dir(docs.sparkSession))
    n_partitions = get_shuffle_partitions(docs)
    texts = docs.select(
        row_key().alias("key"),
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("bytes"),
    ).select("key.*", "doc_id", "bytes")
    chunks = store(
        texts.mapInArrow(partial(_chunk_texts, min_bytes=min_bytes), CHUNK_SCHEMA)
    )
    chunks = _find_candidate_chunks(chunks, skew_threshold)

    # Pack the id and bytes into one column so that both joins below reuse one shuffle of the texts.
    packed_texts = texts.select(
        *_TEXT_KEY, array(struct("doc_id", "bytes")).alias("parcel")
    )

    def join_texts(runs: DataFrame) -> DataFrame:
        run = struct(*(name for name in runs.columns if name not in _TEXT_KEY))
        runs_by_text = runs.groupBy(*_TEXT_KEY).agg(collect_list(run).alias("runs"))
        joined = join_summary(packed_texts, runs_by_text, _TEXT_KEY, "left")
        return joined.select(array_max("parcel").alias("text"), *_TEXT_KEY, "runs")

    chunk_text = substring(
        "bytes", col("start") + 1, col("n_windows") + (min_bytes - 1)
    )
    unresolved = chunks.filter("shard_key IS NOT NULL").drop("copied")
    # A receiver holds its candidates in memory, so size it for a quarter of a shard's windows.
    n_windows = unresolved.agg(F.sum("n_windows")).first()[0] or 0
    search = partial(
        _search_shards,
        min_bytes=min_bytes,
        shard_bytes=shard_bytes,
        scratch=scratch,
        n_receivers=max(n_partitions, 4 * n_windows // shard_bytes),
    )
    matched_runs = (
        join_texts(unresolved)
        .select(*_TEXT_KEY, "text.bytes", inline(coalesce("runs", array())))
        .select(*_TEXT_KEY, "start", "crowded", "shard_key", chunk_text.alias("piece"))
        .repartition(n_partitions, "shard_key")
        .sortWithinPartitions("shard_key")
        .mapInArrow(search, "receiver BIGINT, claims BINARY")
        .groupBy("receiver")
        .applyInArrow(
            _resolve_candidates, "id BIGINT, content BIGINT, start INT, n_windows INT"
        )
    )
    runs = matched_runs.union(chunks.filter("copied").select(_RUN_COLUMNS))
    return (
        join_texts(runs)
        .select("text.*", "runs")
        .mapInArrow(
            partial(_remove_spans, min_bytes=min_bytes),
            "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>,"
            " kept BINARY",
        )
    )
