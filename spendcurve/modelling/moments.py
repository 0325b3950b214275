"""Sufficient statistics for regression, computed as partial aggregates and merged.

A least-squares fit needs only the count, the means and the centred cross-products of its
observations. Each task computes these for the periods in its partition, so however long a segment's
history is, only a few channel-by-channel matrices are shuffled to the task that fits it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, forall, hour, lit, log1p, minute

from spendcurve.functions.columns import ColumnOrName, as_column
from spendcurve.functions.dates import month_index
from spendcurve.modelling.blocks import (
    partition_by_segment,
    dense_blocks,
    key_tuples,
    map_partitions,
)

MOMENT_FIELDS = (
    "channels ARRAY<STRING>, n BIGINT, mean ARRAY<DOUBLE>, scatter ARRAY<DOUBLE>"
)

# Relative differences below this threshold are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-13


class Moments(NamedTuple):
    """Count, means and centred cross-products of the channel features, followed by the target."""

    channels: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, channels: tuple[str, ...], matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows. A constant column has a scatter of exactly 0."""
        deviations = matrix - matrix[0]
        shift = deviations.sum(axis=0) / len(matrix)
        deviations -= shift
        return cls(channels, len(matrix), matrix[0] + shift, deviations.T @ deviations)

    def widen(self, channels: tuple[str, ...]) -> Moments:
        """Reindex the moments to a superset of channels, filling the new ones with zeros."""
        if channels == self.channels:
            return self
        size = len(channels) + 1
        index_by_channel = dict(zip(channels, range(size)))
        indices = np.array([*map(index_by_channel.get, self.channels), size - 1])
        mean = np.zeros(size)
        scatter = np.zeros((size, size))
        mean[indices] = self.mean
        scatter[indices[:, None], indices] = self.scatter
        return Moments(channels, self.n, mean, scatter)

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of observations (Chan, Golub and LeVeque, 1979)."""
        channels = tuple(sorted({*self.channels, *other.channels}))
        left = self.widen(channels)
        right = other.widen(channels)
        n = left.n + right.n
        delta = right.mean - left.mean
        scatter = (
            left.scatter
            + right.scatter
            + delta[:, None] * delta * (left.n * right.n / n)
        )
        return Moments(channels, n, left.mean + delta * (right.n / n), scatter)

    def silence(self, index: int) -> Moments:
        """Return a copy with the variable at ``index`` fixed at its mean (zero scatter)."""
        scatter = self.scatter.copy()
        scatter[index, :] = scatter[:, index] = 0.0
        return self._replace(scatter=scatter)

    def denoised(self) -> Moments:
        """Return the moments with the target made constant if it varies only by rounding error."""
        std = (self.scatter[-1, -1] / self.n) ** 0.5
        return (
            self.silence(-1)
            if 0 < std < ROUNDING_TOLERANCE * abs(self.mean[-1])
            else self
        )

    def is_finite(self) -> bool:
        """Return whether every feature was defined and nothing overflowed."""
        return math.isfinite(self.scatter.trace())

    def to_row(self) -> tuple:
        """Return a row matching ``MOMENT_FIELDS``."""
        return self.channels, self.n, self.mean, self.scatter.ravel()


def _iter_list_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def read_moments(
    batches: Iterable[pa.RecordBatch], n_keys: int
) -> Iterator[tuple[tuple, Moments]]:
    """Yield each row's key and moments. Expects the key columns followed by ``MOMENT_FIELDS``."""
    for batch in batches:
        channels, n, mean, scatter = batch.columns[n_keys:]
        rows = zip(
            _iter_list_arrays(channels),
            n.to_pylist(),
            _iter_list_arrays(mean),
            _iter_list_arrays(scatter),
        )
        for key, (names, count, means, products) in zip(
            key_tuples(batch, n_keys), rows
        ):
            yield key, Moments(
                tuple(names), count, means, products.reshape(len(means), -1)
            )


def merge_consecutive_moments(
    partials: Iterable[tuple[tuple, Moments]],
) -> Iterator[tuple[tuple, Moments]]:
    """Incrementally merge consecutive partial moments that have the same key."""
    for key, group in groupby(partials, key=itemgetter(0)):
        yield key, reduce(Moments.merge, map(itemgetter(1), group)).denoised()


def partial_moments(
    cells: DataFrame,
    by: Sequence[str] = (),
    *,
    feature: ColumnOrName | None = None,
    target: ColumnOrName = "revenue",
) -> DataFrame:
    """Compute partial moments for each segment, with one observation per period.

    ``feature`` is a cell's value for its channel, by default ``ln(1 + spend)``, and ``target`` is
    its contribution to the period's target.

    Periods are partitioned by calendar month and minute of the day. Daily data has one partition
    key per segment and month, and no key covers more than 31 * 60 periods at any granularity.
    """
    n_keys = len(by)

    def summarise_partition(batches):
        blocks = dense_blocks(batches, n_keys)
        partials = (
            (block.key, Moments.of(block.channels, block.matrix)) for block in blocks
        )
        return (
            (*key, *moments.to_row())
            for key, moments in merge_consecutive_moments(partials)
        )

    value_col = log1p("spend") if feature is None else as_column(feature).cast("double")
    target_col = as_column(target).cast("double")
    partitioned = (
        cells.select(
            *by,
            "period",
            "channel",
            value_col.alias("value"),
            target_col.alias("target"),
        )
        .repartition(*by, month_index("period"), hour("period"), minute("period"))
        .sortWithinPartitions(*by, "period", "channel")
    )
    return map_partitions(partitioned, summarise_partition, by, MOMENT_FIELDS)


def partition_and_sort_moments(
    partials: DataFrame, by: Sequence[str], *sort_cols: str
) -> DataFrame:
    """Partition partial moments by segment and sort them so that merging is deterministic."""
    return partition_by_segment(
        partials.select(*by, *sort_cols, *Moments._fields), by, *sort_cols, "n", "mean"
    )


def _merge_within_partitions(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    n_keys = len(by)

    def merge_partition(batches):
        merged = merge_consecutive_moments(read_moments(batches, n_keys))
        return ((*key, *moments.to_row()) for key, moments in merged)

    return map_partitions(partials, merge_partition, by, MOMENT_FIELDS)


def merge_moments(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial moments into one row per segment."""
    return _merge_within_partitions(partition_and_sort_moments(partials, by), by)


def combine_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine partial moments map-side to reduce the shuffle for segments with many of them."""
    return _merge_within_partitions(
        partials.select(*by, *Moments._fields).sortWithinPartitions(*by), by
    )


def filter_fittable(moments: DataFrame) -> DataFrame:
    """Keep the merged moments that are finite and can therefore be fitted."""
    return moments.filter(
        forall(concat("mean", "scatter"), lambda x: F.abs(x) < math.inf)
    )


def centred(moments: DataFrame) -> DataFrame:
    """Centre each merged row on its own means, which gives it its own intercept when pooled."""
    return moments.withColumn("mean", array_repeat(lit(0.0), F.size("mean")))
