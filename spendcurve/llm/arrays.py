"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that similar inputs give unrelated outputs."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first always does."""
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` plus their last item."""
    cuts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(weights)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets of the values."""
    wide = values.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches sorted by ``key`` into ones of about ``min_bytes`` that split no group."""
    held: list[pa.RecordBatch] = []
    size = 0.0
    for batch in filter(len, batches):
        starts = run_start_mask(batch[key].to_numpy())
        starts[0] = not held or held[-1][key][-1] != batch[key][0]
        row_bytes, done = batch.nbytes / len(batch), 0
        borders = np.flatnonzero(starts)
        while (at := borders.searchsorted(done + (min_bytes - size) / row_bytes)) < len(
            borders
        ):
            yield pa.concat_batches([*held, batch[done : borders[at]]])
            held, size, done = [], 0.0, borders[at]
        held.append(batch[done:])
        size += row_bytes * (len(batch) - done)
    if held:
        yield pa.concat_batches(held)
