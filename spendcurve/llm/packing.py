"""Pack documents into training sequences of several allowed lengths.

This is best-fit decreasing for variable-sized bins (Friesen and Langston 1986; Kang and Park 2003).
Each piece, longest first, goes to the open sequence with the least free space that still fits it.
If none has room, a new sequence is opened with the lowest cost per token among the lengths that fit
the piece. Finally, each sequence shrinks to the cheapest length that fits its contents.

Pieces are hash-partitioned into fixed-size shards, which are packed independently. Every shard has
the same length distribution and leaves only its last few sequences partially filled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from spendcurve.llm.rows import number_duplicate_rows, word_count
from spendcurve.operators.skew import get_shuffle_partitions
from spendcurve.sources.workspace import store

CAPACITIES = (512, 1024, 2048, 4096, 8192)
LAYOUT_SCHEMA = """
    sequence_id BIGINT, capacity BIGINT, used BIGINT, offset BIGINT,
    doc_id BIGINT, start BIGINT, length BIGINT"""


def training_costs(
    capacities: Sequence[int] = CAPACITIES,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in token equivalents.

    The cost is the sum of a fixed ``overhead``, the token count, and a quadratic attention term
    that equals the token cost at length ``attention_parity``.
    """
    return {size: overhead + size + size**2 / attention_parity for size in capacities}


def pack_best_fit(
    lengths: np.ndarray, costs: Mapping[int, float]
) -> dict[str, np.ndarray]:
    """Pack pieces in input order and return each one's sequence_id, capacity, used and offset."""
    sizes = sorted(costs)
    initial_sizes = [
        min(sizes[i:], key=lambda size: costs[size] / size) for i in range(len(sizes))
    ]
    final_sizes = np.array([min(sizes[i:], key=costs.get) for i in range(len(sizes))])

    free_spaces: list[int] = []
    sequences_by_space: dict[int, list[int]] = {}
    used, sequence_ids, offsets = [], [], []
    for length in lengths.tolist():
        best_fit = bisect_left(free_spaces, length)
        if best_fit == len(free_spaces):
            sequence_id = len(used)
            free_space = initial_sizes[bisect_left(sizes, length)]
            used.append(0)
        else:
            free_space = free_spaces[best_fit]
            sequence_id = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                del free_spaces[best_fit], sequences_by_space[free_space]
        sequence_ids.append(sequence_id)
        offsets.append(used[sequence_id])
        used[sequence_id] += length
        if free_space - length not in sequences_by_space:
            insort(free_spaces, free_space - length)
        sequences_by_space.setdefault(free_space - length, []).append(sequence_id)

    used_tokens = np.array(used)[sequence_ids]
    return {
        "sequence_id": np.array(sequence_ids),
        "capacity": final_sizes[np.searchsorted(sizes, used_tokens)],
        "used": used_tokens,
        "offset": np.array(offsets),
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    length: Column | None = None,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Compute the packing layout for ``docs``, splitting only documents that fit in no sequence.

    ``costs`` maps each allowed sequence length to its cost and defaults to ``training_costs()``.
    ``length`` is a document's token count and defaults to the number of words in ``text``.

    Returns one row per piece: tokens ``start`` to ``start + length`` of ``doc_id`` are placed at
    ``offset`` in ``sequence_id``, which holds ``used`` of its ``capacity`` tokens. An oversized
    document is split into maximum-length pieces and a remainder. Documents with a null or
    non-positive length are dropped. Duplicate rows are packed once per occurrence, and null ids are
    preserved. Ties in length are broken by id, so the layout does not depend on the order or
    partitioning of the input.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "costs must map at least one positive length to a positive cost"
        )
    max_length = max(costs)
    size = (word_count() if length is None else length).cast("long")
    doc_sizes = store(
        docs.select(col("doc_id").cast("long"), size.alias("size"))
    ).filter("size > 0")
    n_pieces = doc_sizes.agg(F.sum(ceil(col("size") / max_length))).first()[0] or 1

    starts = sequence(lit(0), col("size") - 1, lit(max_length))
    piece_hash = xxhash64("doc_id", "size", "repeat", "start")
    pieces = (
        number_duplicate_rows(doc_sizes)
        .withColumn("start", explode(starts))
        .select(
            pmod(piece_hash, lit(math.ceil(n_pieces / pieces_per_shard))).alias(
                "shard"
            ),
            "doc_id",
            "start",
            least(col("size") - col("start"), lit(max_length)).alias("length"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        layout = pack_best_fit(shard["length"].to_numpy(), costs)
        layout["sequence_id"] += shard["shard"][0].as_py() << 32
        return pa.table(
            layout | {name: shard[name] for name in ("doc_id", "start", "length")}
        )

    partitioned = pieces.repartition(get_shuffle_partitions(docs), "shard")
    return partitioned.groupBy("shard").applyInArrow(pack_shard, LAYOUT_SCHEMA)


def pack_tokens(
    docs: DataFrame,
    tokens: Column,
    costs: Mapping[int, float] | None = None,
    padding: int = 0,
) -> DataFrame:
    """Build packed sequences from each document's ``tokens`` array using ``pack_documents``.

    Returns one row per sequence with its ``tokens``, padded to capacity with ``padding``, and its
    ``pieces`` as (offset, doc_id, start, length), from which attention masks can be derived.
    """
    row_id = monotonically_increasing_id().alias("doc_id")
    rows = store(
        docs.select(col("doc_id").alias("given_id"), tokens.alias("tokens"), row_id)
    )
    layout = pack_documents(rows, costs, F.size("tokens")).join(rows, "doc_id")
    piece = struct("offset", col("given_id").alias("doc_id"), "start", "length").alias(
        "piece"
    )
    piece_tokens = F.slice(
        "tokens", col("start").cast("int") + 1, col("length").cast("int")
    )
    sequences = layout.groupBy("sequence_id", "capacity", "used").agg(
        sort_array(collect_list(struct(piece, piece_tokens.alias("tokens")))).alias(
            "parts"
        )
    )
    pad_tokens = array_repeat(lit(padding), expr("int(capacity - used)"))
    padded = concat(flatten("parts.tokens"), pad_tokens).alias("tokens")
    return sequences.select("sequence_id", padded, col("parts.piece").alias("pieces"))
