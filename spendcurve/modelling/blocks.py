"""Helpers for processing sorted Spark partitions with NumPy via Arrow.

A grouped UDF incurs an Arrow round trip per group, which dominates the runtime when there are
millions of small segments. These helpers instead stream whole partitions and detect group
boundaries, keeping about one Arrow batch in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import length_hint
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Number of values to buffer before solving a batch or returning it to Spark.
CHUNK_SIZE = 500_000


class DenseBlock(NamedTuple):
    """Dense matrix for one segment: a row per period, a column per channel, and the target last.

    Each array in ``traits`` holds an additional attribute, with one value per channel.
    """

    key: tuple
    periods: np.ndarray
    channels: tuple[str, ...]
    matrix: np.ndarray
    traits: list[np.ndarray]


def partition_by_segment(
    df: DataFrame, by: Sequence[str], *sort_cols: str
) -> DataFrame:
    """Repartition by segment and sort each by ``sort_cols``. Use only on pre-aggregated data."""
    partitioned = df.repartition(*by) if by else df.repartition(1)
    return partitioned.sortWithinPartitions(*by, *sort_cols)


def iter_chunks(items: Iterable[T], size_fn: Callable[[T], int]) -> Iterator[list[T]]:
    """Yield lists of ``items``, each with a total size of about ``CHUNK_SIZE``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size_fn(item)
        if total >= CHUNK_SIZE:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _row_size(row: tuple) -> int:
    return len(row) + sum(map(length_hint, row))


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    keys: Sequence[str],
    fields: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition. It must yield tuples of ``keys``, then ``fields``."""
    key_fields = [df.schema[key] for key in keys]
    schema = StructType([*key_fields, *StructType.fromDDL(fields)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Invalid input propagates as NaN or infinity and is reported per segment.
        with np.errstate(invalid="ignore", over="ignore", divide="ignore"):
            for chunk in iter_chunks(partition_fn(batches), _row_size):
                columns = map(pa.array, zip(*chunk), arrow_schema.types)
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def key_tuples(batch: pa.RecordBatch, n_keys: int) -> list[tuple]:
    """Return the first ``n_keys`` values of each row as a tuple."""
    columns = [column.to_pylist() for column in batch.columns[:n_keys]]
    return list(zip(*columns)) if columns else [()] * len(batch)


def _run_start_mask(batch: pa.RecordBatch, n_keys: int) -> np.ndarray:
    """Flag rows whose first ``n_keys`` values differ from the previous row's."""
    is_start = np.arange(len(batch)) == 0
    for column in batch.columns[:n_keys]:
        codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start


def _rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], n_keys: int
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so rows with the same first ``n_keys`` values share a batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_start = int(np.flatnonzero(_run_start_mask(batch, n_keys))[-1])
        if last_start:
            yield batch.slice(0, last_start)
        pending = [batch.slice(last_start)]
    yield from pending


def _batch_to_blocks(batch: pa.RecordBatch, n_keys: int) -> Iterator[DenseBlock]:
    period, channel, *numeric_cols = batch.columns[n_keys:]
    period, value, target, *traits = (
        c.to_numpy(zero_copy_only=False) for c in (period, *numeric_cols)
    )
    channel = channel.dictionary_encode()
    names, ranks = np.unique(
        channel.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )

    is_new_segment = _run_start_mask(batch, n_keys)
    is_new_period = _run_start_mask(batch, n_keys + 1)
    segment_starts = np.flatnonzero(is_new_segment)
    period_starts = np.flatnonzero(is_new_period)
    periods = period[period_starts]
    targets = np.add.reduceat(target, period_starts)

    # Assign batch-wide indices: one row per period, one column per (segment, channel) pair.
    segment_idx = np.cumsum(is_new_segment) - 1
    row_idx = np.cumsum(is_new_period) - 1
    pair_ids = segment_idx * len(names) + ranks[channel.indices.to_numpy()]
    unique_pairs, first_cells, col_idx = np.unique(
        pair_ids, return_index=True, return_inverse=True
    )
    labels = names[unique_pairs % len(names)].tolist()

    # Start offsets of each segment's cells, rows and columns.
    cell_offsets = [*segment_starts.tolist(), len(batch)]
    row_offsets = [*row_idx[segment_starts].tolist(), len(periods)]
    col_offsets = [
        *np.minimum.reduceat(col_idx, segment_starts).tolist(),
        len(unique_pairs),
    ]
    for i, key in enumerate(key_tuples(batch.take(segment_starts), n_keys)):
        cells, rows, columns = (
            slice(*offsets[i : i + 2])
            for offsets in (cell_offsets, row_offsets, col_offsets)
        )
        matrix = np.zeros((rows.stop - rows.start, columns.stop - columns.start + 1))
        matrix[row_idx[cells] - rows.start, col_idx[cells] - columns.start] = value[
            cells
        ]
        matrix[:, -1] = targets[rows]
        segment_traits = [trait[first_cells[columns]] for trait in traits]
        yield DenseBlock(
            key, periods[rows], tuple(labels[columns]), matrix, segment_traits
        )


def dense_blocks(
    batches: Iterable[pa.RecordBatch], n_keys: int, whole_segments: bool = False
) -> Iterator[DenseBlock]:
    """Pivot cells sorted by key and period into dense matrices, filling inactive channels with 0.

    The input columns are the keys, period, channel, cell value, contribution to the target and any
    channel attributes. Nulls become NaN. A long segment is split across several blocks unless
    ``whole_segments`` is set.
    """
    for batch in _rebatch_by_keys(batches, n_keys if whole_segments else n_keys + 1):
        yield from _batch_to_blocks(batch, n_keys)
