"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Rows with the same shingle set collapse into one *node*, so duplicates are never compared.
2. Nodes that match in a band of their MinHash signatures share an LSH bucket. A large bucket is
   split into blocks of bounded size, and each pair of blocks is a *tile* that any task can process.
   Nodes that share many large buckets form a *group* (the ``clan`` column), and are compared once
   in a dedicated bucket.
3. Within a tile, signatures are compared band by band, and a pair is pruned as soon as its
   posterior probability of reaching the threshold falls below the tolerance.
4. Text is fetched only for nodes in the remaining candidate pairs, which are verified exactly.
5. Each tile emits its nodes' link counts and a forest with the same connectivity as the links, so
   pairs are never materialised as rows. The forests' connected components are the clusters.

If only the clusters are needed, already connected nodes need not be compared. So each node of a
*skewed* bucket is first compared within a few blocks, and the resulting large components become
groups whose internal pairs are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spendcurve.functions.columns import coalesce_zero
from spendcurve.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slices_by_weight,
    rebatch_by_key,
)
from spendcurve.llm.components import connected_components
from spendcurve.llm.minhash import (
    BLOCK_BYTES,
    SimilarityConfig,
    jaccard,
    prune_pairs,
    shingle_sets,
    compute_signatures,
)
from spendcurve.llm.rows import row_key, fetch_rows_by_key
from spendcurve.llm.sampling import sanitize_text
from spendcurve.llm.words import text_slices
from spendcurve.operators.skew import join_summary, get_shuffle_partitions
from spendcurve.sources.outputs import create_empty_df
from spendcurve.sources.workspace import store

# When sizing blocks, a long text counts as one node per this many shingles.
SHINGLES_PER_NODE = 2000
# Maximum number of skewed buckets in which a node is compared during the initial pass.
INITIAL_BUCKETS_PER_NODE = 3
_EDGE_SCHEMA = "node BIGINT, root BIGINT"
_SKETCH_SCHEMA = """
    key STRUCT<id: BIGINT, content: BIGINT>, doc_id BIGINT, digest BINARY, n_shingles BIGINT,
    bands ARRAY<BIGINT>"""


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_slices(batch["text"], BLOCK_BYTES):
            sets = shingle_sets(batch["text"][block], similarity.n_words)
            offsets = np.arange(len(sets) + 1) * similarity.n_bands
            yield pa.record_batch(
                {
                    "key": batch["key"][block],
                    "doc_id": batch["doc_id"][block],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "bands": pa.ListArray.from_arrays(
                        offsets, compute_signatures(sets, similarity).ravel()
                    ),
                }
            )


def _build_nodes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches, and each ``node`` with its ``first`` row and row count."""
    doc_id = col("doc_id").cast("long")
    texts = docs.select(row_key().alias("key"), doc_id, sanitize_text().alias("text"))
    sketches = store(
        texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    nodes = store(
        sketches.groupBy("digest", "n_shingles", "bands")
        .agg(
            F.min(struct("key", "doc_id")).alias("first"), F.count("*").alias("n_rows")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    return sketches, nodes


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, load, bucket_load, lowest) rows for buckets with multiple nodes."""
    load = ceil(col("n_shingles") / SHINGLES_PER_NODE).alias("load")
    postings = nodes.select(explode("bands").alias("bucket"), "node", load)
    sizes = postings.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.sum("load").alias("bucket_load"),
        F.min("node").alias("lowest"),
    )
    return store(
        join_summary(postings, sizes.filter("size > 1").drop("size"), ["bucket"])
    )


def _bucket_members(
    candidate_buckets: DataFrame,
    known_components: DataFrame,
    n_bands: int,
    block_nodes: int,
) -> DataFrame:
    """Return (bucket, node, load, clan) rows for candidate buckets and dedicated group buckets.

    Nodes sharing a root in ``known_components`` form a group with an odd ``clan`` id and no bucket.
    Other groups derive their id from the lowest node in their members' large buckets, and get a
    bucket with a negative id. The choice of these groups does not affect the links; grouping nodes
    with many large buckets only saves comparisons.
    """
    min_node = when(col("bucket_load") > block_nodes, col("lowest"))
    nodes = candidate_buckets.groupBy("node").agg(
        F.max("load").alias("load"),
        collect_list("bucket").alias("buckets"),
        when(F.count(min_node) ** 2 >= n_bands, 2 * F.min(min_node)).alias("clan"),
    )
    buckets_expr = "IF(root IS NULL AND clan IS NOT NULL, array_append(buckets, -1 - clan), buckets)"
    # Clear the group id in a group's dedicated bucket, so that its members are compared there.
    group_expr = "IF(bucket < 0, NULL, coalesce(2 * root + 1, clan)) AS clan"
    members = nodes.join(known_components, "node", "left").withColumn(
        "bucket", explode(expr(buckets_expr))
    )
    return members.selectExpr("bucket", "node", "load", group_expr)


def _assign_initial_tiles(skewed_buckets: DataFrame, block_nodes: int) -> DataFrame:
    """Like ``_assign_tiles``, but use only a node's own block in a few of its largest buckets.

    Every bucket is split differently, so links within blocks are enough to connect a large cluster.
    """
    window = Window.partitionBy("node").orderBy(desc("bucket_load"), "bucket")
    block = pmod(xxhash64("bucket", "node"), ceil(col("bucket_load") / block_nodes))
    return (
        skewed_buckets.withColumn("rank", row_number().over(window))
        .filter(col("rank") <= INITIAL_BUCKETS_PER_NODE)
        .withColumn("tile", xxhash64("bucket", block))
        .selectExpr("tile", "-1 AS side", "tinyint(0) AS band", "node AS clan", "node")
    )


def _assign_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Replicate each member to its tiles. ``side`` is 0 or 1 across two blocks, and -1 within one.

    A bucket's largest group is its ``host``. Host blocks are numbered last and paired only with
    blocks of the remaining (guest) nodes.
    """

    def count_blocks(load: Column, count: Column) -> Column:
        return least(ceil(load / block_nodes), count)

    largest_group = F.max(when(isnotnull("clan"), struct("load", "count", "clan")))
    group_totals = [coalesce_zero(largest_group[name]) for name in ("load", "count")]
    remaining_totals = [
        F.sum(name) - total for name, total in zip(("load", "count"), group_totals)
    ]
    buckets = (
        members.groupBy("bucket", "clan")
        .agg(F.sum("load").alias("load"), F.count("*").alias("count"))
        .groupBy("bucket")
        .agg(
            largest_group["clan"].alias("host"),
            count_blocks(*group_totals).alias("n_host_blocks"),
            count_blocks(*remaining_totals).alias("n_guest_blocks"),
        )
        .filter("n_guest_blocks > 0")
    )
    block = expr(
        """IF(clan = host, n_guest_blocks + pmod(xxhash64(node), n_host_blocks),
        pmod(xxhash64(node), n_guest_blocks))"""
    )
    other_blocks = expr(
        "sequence(0, n_guest_blocks + IF(clan = host, 0, n_host_blocks) - 1)"
    )
    other_block = col("other")
    return (
        join_summary(members, buckets, ["bucket"])
        .withColumn("other", explode(other_blocks))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            when(block == other_block, -1)
            .otherwise((block > other_block).cast("int"))
            .alias("side"),
            greatest(shiftright("bucket", 56), lit(0)).cast("byte").alias("band"),
            coalesce("clan", -1 - col("node")).alias("clan"),
            "node",
        )
    )


def _prune_tiles(
    batches: Iterator[pa.RecordBatch], allowed: list[int]
) -> Iterator[pa.RecordBatch]:
    """Prune candidate pairs by signature and yield the nodes of the remaining pairs.

    ``seat`` is a node's index in its tile; ``partners`` is a bitmap of later nodes paired with it.
    """
    for batch in rebatch_by_key(batches, "tile", BLOCK_BYTES):
        rows = np.arange(len(batch))
        side, band_ids, group_ids = (
            batch[name].to_numpy() for name in ("side", "band", "clan")
        )
        starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))
        sizes = np.diff(starts, append=len(batch))
        tile_start = np.repeat(starts, sizes)
        tile_end = np.repeat(starts + sizes, sizes)
        right_start = tile_start + np.repeat(np.add.reduceat(side == 0, starts), sizes)
        first_candidate = np.select(
            [side < 0, side == 0], [rows + 1, right_start], tile_end
        )
        n_candidates = tile_end - first_candidate

        bands = np.ascontiguousarray(
            batch["bands"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        byte_offsets = lengths_to_offsets((tile_end - tile_start + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        is_paired = np.zeros(len(batch), bool)
        for chunk in slices_by_weight(n_candidates, 1 << 16):
            left = np.repeat(rows[chunk], n_candidates[chunk])
            right = concat_ranges(first_candidate[chunk], n_candidates[chunk])
            is_cross_group = group_ids[left] != group_ids[right]
            left, right = prune_pairs(
                bands, left[is_cross_group], right[is_cross_group], band_ids, allowed
            )
            bits[8 * byte_offsets[left] + right - tile_start[right]] = True
            is_paired[left] = is_paired[right] = True

        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(np.packbits(bits)),
        ]
        bitmaps = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        columns = {
            "tile": batch["tile"],
            "node": batch["node"],
            "seat": rows - tile_start,
        }
        yield pa.record_batch(columns | {"partners": bitmaps}).filter(is_paired)


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each of ``size`` nodes, the smallest index in its connected component."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify pairs exactly and yield each linked node's local root and linked row count by tile."""
    for batch in rebatch_by_key(batches, "tile", BLOCK_BYTES):
        sets = shingle_sets(batch["text"], similarity.n_words)
        bitmaps = batch["partners"].tolist()
        nodes, positions, n_rows = (
            batch[name].to_numpy() for name in ("node", "seat", "n_rows")
        )
        starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy())).tolist()
        links = []
        for start, end in pairwise([*starts, len(batch)]):
            bits = np.unpackbits(np.frombuffer(b"".join(bitmaps[start:end]), np.uint8))
            pairs = np.array(
                np.nonzero(bits.reshape(end - start, -1)[:, positions[start:end]])
            )
            links.append(
                start
                + pairs[:, jaccard(sets[start:end], *pairs) >= similarity.threshold]
            )
        left, right = np.concatenate(links, axis=1)
        n_links = np.bincount(
            np.append(left, right), n_rows[np.append(right, left)], len(batch)
        )
        roots = nodes[_find_component_roots(len(batch), left, right)]
        result = pa.record_batch(
            {"node": nodes, "root": roots, "n_links": n_links.astype(np.int64)}
        )
        yield result.filter(n_links > 0)


def _link(
    tiles: DataFrame, nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune and verify the pairs in all tiles, and materialise the (node, root, n_links) rows."""
    n_partitions = get_shuffle_partitions(docs)
    prune = partial(_prune_tiles, allowed=similarity.allowed_differences())
    candidates = (
        tiles.join(nodes.select("node", "bands"), "node")
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "side", "node")
        .mapInArrow(prune, "tile BIGINT, node BIGINT, seat BIGINT, partners BINARY")
        .join(nodes.select("node", "first.key", "n_rows"), "node")
    )
    return store(
        fetch_rows_by_key(docs.select("doc_id", "text"), candidates)
        .select(
            "tile",
            "node",
            "seat",
            "partners",
            "n_rows",
            sanitize_text("doc.text").alias("text"),
        )
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_tiles, similarity=similarity),
            f"{_EDGE_SCHEMA}, n_links BIGINT",
        )
    )


def _with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each node's connected component."""
    clustered = nodes.drop("bands").join(connected_components(edges), "node", "left")
    return clustered.withColumn("root", coalesce("root", "node"))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 256,
) -> DataFrame:
    """Link rows whose full texts are similar, and cluster them by connected component.

    Returns one row per input row: ``doc_id``, the smallest id in its cluster as ``class_id``, the
    ``class_size`` in rows, ``n_links`` to other rows, and whether it has the cluster's id as
    ``kept``.

    Every link is verified on the full shingle sets, as 64-bit hashes, and the threshold is
    inclusive. With the defaults, a pair at the threshold is missed about once in a million, and
    more similar pairs far less often. No bucket or candidate list is capped: ``block_nodes`` only
    sizes the tiles, so a bucket's cost is quadratic in its distinct texts, but spread across tasks.

    Text is lowercased and split on ASCII whitespace. A text with too few words for a shingle links
    only to texts with the same words; null and empty texts link to each other, as do identical
    rows. ``class_id`` is null only if all ids in the cluster are. Empty input gives empty output.
    """
    sketches, nodes = _build_nodes(docs, similarity)
    empty_components = create_empty_df(docs.sparkSession, _EDGE_SCHEMA)
    candidate_buckets = _find_candidate_buckets(nodes)
    members = _bucket_members(
        candidate_buckets, empty_components, similarity.n_bands, block_nodes
    )
    links = _link(_assign_tiles(members, block_nodes), nodes, docs, similarity)

    clustered = _with_roots(nodes, links.select("node", "root"))
    clusters = clustered.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("class_size")
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = (coalesce_zero("n_links") + col("n_rows") - 1).alias("n_links")
    node_stats = clustered.join(degrees, "node", "left").select(
        "digest", "root", n_links
    )
    node_stats = join_summary(node_stats, clusters, ["root"])
    doc_stats = sketches.select("doc_id", "digest").join(node_stats, "digest")
    class_id = col("first.doc_id")
    is_kept = col("doc_id").eqNullSafe(class_id).alias("kept")
    return doc_stats.select(
        "doc_id", class_id.alias("class_id"), "class_size", "n_links", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 256,
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` cluster, with all columns unchanged.

    Links are not counted, so the cost of a very large cluster is linear in its size.
    """
    _, nodes = _build_nodes(docs, similarity)
    candidate_buckets = _find_candidate_buckets(nodes)
    known_components = create_empty_df(docs.sparkSession, _EDGE_SCHEMA)
    # Above this load, a bucket's tiles exceed four rows per corpus node, justifying an extra pass.
    skewed_buckets = candidate_buckets.filter(
        col("bucket_load") > 2 * math.sqrt(nodes.count() * block_nodes)
    )
    if not skewed_buckets.isEmpty():
        links = _link(
            _assign_initial_tiles(skewed_buckets, block_nodes), nodes, docs, similarity
        )
        components = connected_components(links.select("node", "root"))
        large_components = (
            components.groupBy("root").count().filter(col("count") >= block_nodes)
        )
        known_components = store(
            join_summary(components, large_components, ["root"], "left_semi")
        )

    members = _bucket_members(
        candidate_buckets, known_components, similarity.n_bands, block_nodes
    )
    links = _link(_assign_tiles(members, block_nodes), nodes, docs, similarity)
    clustered = _with_roots(
        nodes, links.select("node", "root").unionByName(known_components)
    )
    keys_to_keep = (
        clustered.groupBy("root").agg(F.min("first.key").alias("key")).select("key")
    )
    return fetch_rows_by_key(docs, keys_to_keep).select("doc.*")
