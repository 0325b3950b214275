"""Task-local arrays and priority queues that spill to disk when they exceed a memory budget."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Column indices of a suffix tuple: first symbol, position, and longest common prefix (LCP) length.
SYMBOL, POSITION, LCP = range(3)
TUPLE_BYTES = 12


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 32-bit keys.

    Sorting packed (key, index) values is faster than ``argsort``.
    """
    packed = (keys.astype(np.int64) << 32) | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


@dataclass
class ScratchSpace:
    """Spill storage for any array or queue that exceeds ``memory`` bytes.

    ``folder`` must be a locally mounted path; if it is None, everything stays in memory. Spill
    files are anonymous, so they are cleaned up when the task ends, even on failure.
    """

    folder: str | None = None
    memory: int = 32 << 20
    spilled_bytes: int = 0

    @property
    def block(self) -> int:
        """The number of tuples per block, leaving memory headroom for all temporary arrays."""
        return max(self.memory // 512, 2)

    def exceeds(self, n_bytes: int) -> bool:
        """Return whether spilling is enabled and ``n_bytes`` exceeds the memory budget."""
        return self.folder is not None and n_bytes > self.memory

    def file(self) -> BinaryIO:
        """Create an anonymous temporary file."""
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype: type = np.int32) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it needs to spill."""
        if not self.exceeds(size * np.dtype(dtype).itemsize):
            return np.zeros(size, dtype)
        with self.file() as backing_file:
            mapped = np.memmap(backing_file, dtype, "w+", shape=size)
        self.spilled_bytes += mapped.nbytes
        return mapped.view(np.ndarray)


class TupleQueue:
    """A disk-backed bucket priority queue of suffix tuples, by symbol range then insertion order.

    Bucket ``b`` holds symbols in ``[bounds[b], bounds[b + 1])``. Older tuples are spilled to disk
    as runs, and newer ones are buffered in memory. Tuples are pushed and popped in blocks.
    """

    def __init__(self, bounds: np.ndarray, scratch: ScratchSpace) -> None:
        self.bounds, self.scratch = bounds, scratch
        self._buffered: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._spilled: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._n_bytes = 0
        self._file: BinaryIO | None = None

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must be sorted by symbol in ascending or descending order."""
        if not len(tuples):
            return
        step = 1 if tuples[0, SYMBOL] <= tuples[-1, SYMBOL] else -1
        ascending = tuples[::step]
        offsets = np.searchsorted(ascending[:, SYMBOL], self.bounds)
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._buffered[bucket].append(
                ascending[offsets[bucket] : offsets[bucket + 1]][::step].copy()
            )
        self._n_bytes += tuples.nbytes
        if self.scratch.exceeds(self._n_bytes):
            self._spill()

    def pop(self, bucket: int, newest_first: bool = False) -> np.ndarray:
        """Dequeue the next block from a bucket, or the whole bucket if it fits in one block.

        Returns an empty array once the bucket is exhausted.
        """
        stores = [self._spilled[bucket], self._buffered[bucket]]
        chunks, count = [np.empty((0, 3), np.int32)], 0
        for store in stores[::-1] if newest_first else stores:
            while store and count < self.scratch.block:
                chunk = store.pop() if newest_first else store.popleft()
                if isinstance(chunk, tuple):
                    chunk = self._read(*chunk)
                else:
                    self._n_bytes -= chunk.nbytes
                chunks.append(chunk[::-1] if newest_first else chunk)
                count += len(chunk)
        return np.concatenate(chunks)

    def close(self) -> None:
        """Close the spill file to release its disk space."""
        if self._file is not None:
            self._file.close()

    def _spill(self) -> None:
        self._file = self._file or self.scratch.file()
        self._file.seek(0, os.SEEK_END)
        for bucket, chunks in self._buffered.items():
            tuples = np.concatenate(chunks) if chunks else ()
            for start in range(0, len(tuples), self.scratch.block):
                run = tuples[start : start + self.scratch.block]
                self._spilled[bucket].append((self._file.tell(), len(run)))
                self._file.write(run.tobytes())
            chunks.clear()
        self.scratch.spilled_bytes += self._n_bytes
        self._n_bytes = 0

    def _read(self, offset: int, count: int) -> np.ndarray:
        self._file.seek(offset)
        return np.frombuffer(self._file.read(count * TUPLE_BYTES), np.int32).reshape(
            count, 3
        )
