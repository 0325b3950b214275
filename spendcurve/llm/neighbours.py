"""Approximate maximum inner product search with a permutation index (Amato and Savino 2008).

A vector is represented by a ranking of its nearest *pivots*. Rows are partitioned into shards, each
with an inverted index that maps a pivot to the rows containing it and its rank in each. A query
reads the posting lists of its nearest pivots, ranks the shard's rows by Spearman's footrule
distance between the two rankings, and scores the top candidates exactly.

A pivot ranking only captures direction, so the footrule distance is mapped to a cosine similarity
and scaled by the row's norm. For vectors of equal norm, this preserves the footrule order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from spendcurve.llm.arrays import lengths_to_offsets, concat_ranges
from spendcurve.llm.rows import uniform
from spendcurve.operators.skew import get_shuffle_partitions
from spendcurve.sources.workspace import store

# The index is replicated per query block, so blocks are only made smaller to keep all tasks busy.
MIN_BLOCK_QUERIES = 512
MAX_BLOCK_QUERIES = 16_384
ENCODE_BATCH_SIZE = 512
CALIBRATION_ROWS = 16


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one double-precision (vec_id, vector) row per id with a finite, nonzero vector.

    Null ids, null vectors and vectors with a null component are dropped. Ids with several valid
    vectors are deduplicated by keeping the lexicographically smallest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = is_finite & exists(vector, lambda component: component != 0)
    valid_rows = embeddings.filter(is_valid & col("vec_id").isNotNull())
    return valid_rows.groupBy(col("vec_id").cast("long")).agg(
        F.min(vector).alias("vector")
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2 norms and unit vectors, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (max_abs * scaled_norms)[:, 0], vectors / max_abs / scaled_norms


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
    distances = -(_normalize_vectors(vectors)[1] @ pivots.T)
    nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
    order = np.argsort(
        np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


def _encode(vectors: DataFrame, pivots: np.ndarray, count: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ENCODE_BATCH_SIZE):
                block = batch.slice(start, ENCODE_BATCH_SIZE)
                rankings = nearest_pivots(_to_matrix(block["vector"]), pivots, count)
                yield block.append_column("pivots", _to_list_array(rankings))

    return vectors.mapInArrow(
        encode_batches, "vec_id BIGINT, vector ARRAY<DOUBLE>, pivots ARRAY<SMALLINT>"
    )


class InvertedIndex:
    """Per-shard index of nearest pivots, mapping each pivot to a posting list of (row, rank)."""

    def __init__(self, rankings: np.ndarray, n_pivots: int) -> None:
        self.n_rows, self.length = rankings.shape
        self.rows, ranks = np.divmod(
            np.argsort(rankings.ravel(), kind="stable"), self.length
        )
        self.places = ranks.astype(np.int16)
        self.sizes = np.bincount(rankings.ravel(), minlength=n_pivots)
        self.starts = lengths_to_offsets(self.sizes)

    def footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to ``ranking``.

        A pivot missing from a ranking is ranked just past its end. Disjoint rankings have the
        maximum distance, and only shared pivots reduce it.
        """
        postings = concat_ranges(self.starts[ranking], self.sizes[ranking])
        query_ranks = np.repeat(
            np.arange(self.length, dtype=np.int16), self.sizes[ranking]
        )
        reductions = self.length - np.maximum(self.places.take(postings), query_ranks)
        row_reductions = np.bincount(self.rows.take(postings), reductions, self.n_rows)
        return self.length * (self.length + 1) - 2 * row_reductions


def _footrule_candidates(
    queries: pa.Table, shard: pa.Table, n_pivots: int, count: int
) -> Iterator:
    """Yield each query's top ``count`` shard row indices by estimated score, including ties."""
    rankings, (norms, unit_vectors) = _to_matrix(shard["pivots"]), _normalize_vectors(
        _to_matrix(shard["vector"])
    )
    index = InvertedIndex(rankings, n_pivots)
    kth = max(len(shard) - count, 0)
    # Map distances to cosine similarities by quantile matching on a few rows of the shard.
    distances = np.sort(
        [index.footrule(ranking) for ranking in rankings[:CALIBRATION_ROWS]], axis=None
    )
    cosines = np.sort(unit_vectors[:CALIBRATION_ROWS] @ unit_vectors.T, axis=None)[::-1]
    distances, first_indices = np.unique(distances, return_index=True)
    cosine_by_distance = np.interp(
        np.arange(index.length * (index.length + 1) + 1),
        distances,
        cosines[first_indices],
    )
    for ranking in _to_matrix(queries["pivots"]):
        # The margin retains large-norm vectors even if their cosine is underestimated.
        approx_scores = norms * (
            cosine_by_distance[index.footrule(ranking).astype(np.int64)] + 0.1
        )
        yield np.flatnonzero(~(approx_scores < np.partition(approx_scores, kth)[kth]))


def _brute_force_candidates(queries: pa.Table, shard: pa.Table) -> Iterator[np.ndarray]:
    return (np.arange(len(shard)) for _ in range(len(queries)))


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized ``rows`` of (shard, vec_id, vector, pivots) and the unit-norm pivot vectors."""

    rows: DataFrame
    pivots: np.ndarray
    prefix: int
    n_shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 2048,
        prefix: int = 96,
        shard_rows: int = 8192,
        seed: int = 0,
    ) -> PermutationIndex:
        """Index all valid vectors by their ``prefix`` nearest pivots, in equal-sized shards.

        The pivots are a seeded sample of at most ``n_pivots`` rows; no other training is needed.
        Vectors must pass ``get_valid_vectors`` and have the most common dimension to be indexed.
        """
        if not 1 <= n_pivots < 2**15 or min(prefix, shard_rows) < 1:
            raise ValueError(
                "n_pivots must be 1 to 32767, and prefix and shard_rows positive"
            )
        vectors = store(get_valid_vectors(embeddings))
        dimension_counts = vectors.groupBy(size("vector").alias("size")).count()
        dimension, n_rows = dimension_counts.orderBy(desc("count"), "size").first() or (
            1,
            0,
        )
        vectors = vectors.filter(size("vector") == dimension)
        random_key = uniform(lit(seed), "vec_id")
        pivot_candidates = vectors.filter(random_key * n_rows < 2 * n_pivots + 100)
        sample = pivot_candidates.orderBy(random_key).limit(n_pivots).toArrow()
        pivots = (
            _normalize_vectors(_to_matrix(sample["vector"]))[1]
            if n_rows
            else np.ones((1, 1))
        )
        prefix = min(prefix, len(pivots))
        n_shards = max(math.ceil(n_rows / shard_rows), 1)
        rows = _encode(vectors, pivots, prefix).withColumn(
            "shard", floor(random_key * n_shards)
        )
        return cls(store(rows), pivots, prefix, n_shards)

    def search(self, queries: DataFrame, k: int, n_candidates: int | None) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates.

        Each shard contributes ``n_candidates``; pass None for a brute-force search over all rows.
        A task processes one (query block, shard) pair at a time, which bounds its memory use.
        """
        queries = get_valid_vectors(queries).filter(
            size("vector") == self.pivots.shape[1]
        )
        queries = store(_encode(queries, self.pivots, self.prefix))
        n_queries = max(queries.count(), 1)
        n_partitions = get_shuffle_partitions(queries)
        block_size = np.clip(
            n_queries * self.n_shards / n_partitions,
            MIN_BLOCK_QUERIES,
            MAX_BLOCK_QUERIES,
        )
        n_blocks = math.ceil(n_queries / block_size)
        get_candidates: Callable[[pa.Table, pa.Table], Iterator[np.ndarray]] = (
            _brute_force_candidates
        )
        if n_candidates is not None:
            get_candidates = partial(
                _footrule_candidates,
                n_pivots=len(self.pivots),
                count=max(n_candidates, k) + 1,
            )

        def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
            hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(block) and len(shard):
                shard = shard.sort_by("vec_id")
                ids = shard["vec_id"].to_numpy()
                vectors = _to_matrix(shard["vector"])
                block_queries = zip(
                    block["vec_id"].to_numpy(), _to_matrix(block["vector"])
                )
                for (query_id, query), rows in zip(
                    block_queries, get_candidates(block, shard)
                ):
                    rows = rows[ids[rows] != query_id]
                    scores = (vectors.take(rows, axis=0) * query).sum(axis=1)
                    top_k = np.argsort(-scores, kind="stable")[:k]
                    hits.append(
                        (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                    )
            return pa.table(
                list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
            )

        def replicate_and_group(df: DataFrame, col_name: str, count: int):
            replica_ids = explode(sequence(lit(0).cast("long"), lit(count - 1)))
            partitioned = df.withColumn(col_name, replica_ids).repartition(
                n_partitions, "block", "shard"
            )
            return partitioned.groupBy("block", "shard")

        blocks = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
        cogrouped = replicate_and_group(blocks, "shard", self.n_shards).cogroup(
            replicate_and_group(self.rows, "block", n_blocks)
        )
        scored = cogrouped.applyInArrow(
            rerank, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true (query, neighbour) pairs retrieved, or 1 if there are none."""
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_true = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_true if n_true else 1.0


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.95,
    n_eval_queries: int = 200,
    index: PermutationIndex | None = None,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product, excluding its own id.

    Both tables need ``vec_id`` and ``embedding``; see ``get_valid_vectors`` for how rows are
    filtered. Each shard initially contributes ``20 * k`` candidates. That number doubles until
    ``n_eval_queries`` sampled queries reach ``min_recall`` against brute force. Pass ``index`` to
    reuse a prebuilt index.

    Returns (query_id, rank, vec_id, score) and the measured ``recall``. Scores are exact in double
    precision, ranks start at 1, and ties go to the smaller id. If there are fewer than ``k`` other
    vectors, all are returned. The result is empty if either input is empty.
    """
    if k < 1 or not 0 <= min_recall <= 1:
        raise ValueError("k must be positive and min_recall between 0 and 1")
    index = index or PermutationIndex.build(embeddings)
    sample = (
        get_valid_vectors(queries)
        .orderBy(F.hash("vec_id"), "vec_id")
        .limit(n_eval_queries)
    )
    sample = store(sample.withColumnRenamed("vector", "embedding"))
    ground_truth = store(index.search(sample, k, None))
    n_candidates = 20 * k
    while (
        sample_recall := recall(index.search(sample, k, n_candidates), ground_truth)
    ) < min_recall:
        n_candidates *= 2
    return index.search(queries, k, n_candidates).withColumn(
        "recall", lit(sample_recall)
    )
