"""Suffix and longest common prefix (LCP) arrays of one shard, by external-memory induced sorting.

The algorithm is SA-IS (Nong, Zhang and Chan 2009) with priority queues in place of the suffix
array, as in eSAIS (Bingmann, Fischer and Osipov 2013). A suffix is *S-type* if it is smaller than
the next one and *L-type* otherwise; an *LMS* (leftmost S) suffix is S-type and follows an L-type
one. Given the sorted LMS suffixes, an ascending scan induces the order of all L-type suffixes, and
a descending scan that of all S-type suffixes. The LMS suffixes are ordered by recursively sorting a
reduced text with one symbol per LMS substring.

The queues hold (symbol, position, LCP) tuples and spill to disk. The text of each level and the
tables indexed by position are memory-mapped when large. All steps work on blocks of tuples, and the
result is streamed, so the process never holds an array as long as a large shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np

from spendcurve.llm.arrays import run_start_mask
from spendcurve.llm.spill import (
    LCP,
    POSITION,
    SYMBOL,
    ScratchSpace,
    TupleQueue,
    stable_argsort,
)

MAX_TEXT = 2**31 - 2**16
MAX_LCP = 2**15 - 2
UNKNOWN = -1


class _RecursionLevel(NamedTuple):
    """One level's text and buckets. A bucket is one symbol, or several totalling under a block."""

    text: np.ndarray
    bounds: np.ndarray
    scratch: ScratchSpace

    def tuples(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        tuples = np.empty((len(positions), 3), np.int32)
        tuples[:, SYMBOL] = self.text.take(positions)
        tuples[:, POSITION], tuples[:, LCP] = positions, lcp
        return tuples


def _block_slices(size: int, scratch: ScratchSpace) -> list[slice]:
    return [
        slice(i, min(i + scratch.block, size)) for i in range(0, size, scratch.block)
    ]


def _bucket_bounds(splitters: np.ndarray, n_symbols: int) -> np.ndarray:
    """Compute bucket boundaries from symbols sampled once per block in sorted order."""
    return np.unique(np.concatenate([[0, n_symbols], splitters, splitters + 1])).astype(
        np.int32
    )


def _lag(fill_value: int, values: np.ndarray) -> np.ndarray:
    """Shift values right by one, prepending ``fill_value`` (the previous block's last value)."""
    return np.concatenate([np.array([fill_value], values.dtype), values[:-1]])


def _compute_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit
) -> np.ndarray:
    """Compute the LCP of each pair of suffixes by direct comparison, capped at ``limit``."""
    limit = np.minimum(limit, len(text) - np.maximum(left, right))
    lcp = np.maximum(limit, 0)
    active, offset = np.flatnonzero(lcp), 0
    while len(active):
        # Compare one symbol at a time while many pairs remain, and longer strides for the last few.
        steps = np.arange(
            offset, offset + max(1, min(2 * offset, 8192 // len(active)))
        )[:, None]
        mismatch = text.take(left[active] + steps, mode="clip") != text.take(
            right[active] + steps, mode="clip"
        )
        offset += len(steps)
        lcp[active] = np.minimum(
            lcp[active], np.where(mismatch, steps, MAX_TEXT).min(axis=0)
        )
        active = active[lcp[active] > offset]
    return lcp


class _LcpTracker:
    """Induces LCP values during a scan (Fischer 2011).

    The LCP of two suffixes induced consecutively with the same first symbol is one plus the minimum
    LCP scanned between their inducers. From earlier blocks, only values smaller than all later ones
    can be that range minimum, and there are at most ``max_lcp + 1`` of them.
    """

    def __init__(self, level: _RecursionLevel, max_lcp: int) -> None:
        self.cap, self.scanned = max_lcp, 0
        self.since = level.scratch.zeros(int(level.bounds[-1]))
        self.ranks = np.empty(0, np.int64)
        self.values = np.empty(0, np.int16)

    def induce(
        self, lcp: np.ndarray, rows: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Scan a block and return the LCPs of the suffixes induced by its ``rows``.

        ``symbols`` holds their first symbols. Both arrays must be sorted by symbol, then row.
        """
        values = np.concatenate([self.values, lcp.astype(np.int16)])
        ends = rows + (len(self.values) + 1)
        starts = np.roll(ends, 1)
        run_starts = np.flatnonzero(run_start_mask(symbols))
        starts[run_starts] = np.searchsorted(
            self.ranks, self.since[symbols[run_starts]]
        )
        self.since[symbols[run_starts - 1]] = self.scanned + rows[run_starts - 1] + 1

        heights = np.frexp((ends - starts).astype(np.float64))[1] - 1
        sparse_table = np.empty((heights.max(initial=0) + 1, len(values)), np.int16)
        sparse_table[0] = values
        for height in range(1, len(sparse_table)):
            half = 1 << (height - 1)
            prev_row = sparse_table[height - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=sparse_table[height, :-half]
            )
        base = heights * np.int64(len(values))
        range_min = np.minimum(
            sparse_table.take(base + starts),
            sparse_table.take(base + ends - (1 << heights)),
        )

        min_indices = np.flatnonzero(
            run_start_mask(np.minimum.accumulate(values[::-1]))[::-1]
        )
        is_old = min_indices < len(self.ranks)
        new_ranks = min_indices[~is_old] + (self.scanned - len(self.ranks))
        self.ranks = np.concatenate([self.ranks[min_indices[is_old]], new_ranks])
        self.values, self.scanned = values[min_indices], self.scanned + len(lcp)
        return np.minimum(range_min + 1, self.cap)


def _predecessors(
    level: _RecursionLevel,
    tuples: np.ndarray,
    induced: np.ndarray | bool,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol before each suffix, and whether this scan induces the suffix there."""
    prev_symbols = level.text.take(tuples[:, POSITION] - 1).astype(np.int32, copy=False)
    induces = (prev_symbols - tuples[:, SYMBOL]) * direction + induced > 0
    return prev_symbols, induces & (tuples[:, POSITION] > 0)


def _sort_bucket(
    level: _RecursionLevel,
    bucket: int,
    queued: np.ndarray,
    seeds: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a multi-symbol bucket in memory, including the suffixes that it induces into itself.

    Within a symbol, queued suffixes come first, then those induced here, and then the seeds. Those
    induced here follow the order of their inducers, which is resolved by pointer doubling.
    """
    low, high = level.bounds[bucket : bucket + 2]
    frontier = np.concatenate([queued, seeds])
    induced = np.arange(len(frontier)) < len(queued)
    parts = [frontier]
    inducers = [np.arange(len(frontier))]
    n_initial = len(frontier)
    start = 0
    while len(frontier):
        prev_symbols, induces = _predecessors(level, frontier, induced, direction)
        rows = np.flatnonzero(induces & (prev_symbols >= low) & (prev_symbols < high))
        inducers.append(start + rows)
        start += len(frontier)
        frontier = level.tuples(frontier[rows, POSITION] - 1, UNKNOWN)
        induced = True
        parts.append(frontier)
    tuples = np.concatenate(parts)
    jump = np.concatenate(inducers)

    is_seed = np.zeros(len(tuples), bool)
    is_seed[len(queued) : n_initial] = True
    order = stable_argsort((tuples[:, SYMBOL] - low) * (2 * direction) + is_seed)
    rank = np.empty(len(tuples), np.int64)
    rank[order] = np.arange(len(tuples))
    slots = np.flatnonzero(order >= n_initial)
    tied = order[slots]
    distinct = run_start_mask(tuples[tied, SYMBOL])
    while not distinct.all():
        rank[tied] = np.maximum.accumulate(slots * distinct)
        keys = rank[tied] * len(tuples) + rank[jump[tied]]
        jump[tied] = jump[jump[tied]]
        key_order = np.argsort(keys)
        tied = tied[key_order]
        distinct = run_start_mask(keys[key_order])
    order[slots] = tied
    return tuples.take(order, axis=0), ~is_seed[order]


def _merge_queues(
    level: _RecursionLevel, queue: TupleQueue, seeds: TupleQueue, direction: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Merge both queues into blocks of (bucket, tuples, induced mask), in scan order."""
    carry_lcp = 0

    def pop_seeds(bucket: int) -> np.ndarray:
        # Seeds were pushed in reverse scan order, so shift each LCP to the adjacent suffix.
        nonlocal carry_lcp
        block = seeds.pop(bucket, newest_first=True)
        if len(block):
            carry_lcp, block[:, LCP] = block[-1, LCP], _lag(carry_lcp, block[:, LCP])
        return block

    for bucket in range(len(level.bounds) - 1)[::direction]:
        if level.bounds[bucket + 1] - level.bounds[bucket] > 1:
            queued, seed_block = queue.pop(bucket), pop_seeds(bucket)
            if len(queued) or len(seed_block):
                yield bucket, *_sort_bucket(
                    level, bucket, queued, seed_block, direction
                )
            continue
        while len(block := queue.pop(bucket)):
            yield bucket, block, np.ones(len(block), bool)
        while len(block := pop_seeds(bucket)):
            yield bucket, block, np.zeros(len(block), bool)


def _scan(
    level: _RecursionLevel,
    seed_blocks: Iterable[np.ndarray],
    direction: int,
    max_lcp: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Induce L-type (``direction`` 1, ascending) or S-type (-1, descending) suffixes.

    Yields both seeds and induced suffixes in scan order. The seeds must be supplied in the opposite
    order. If ``max_lcp`` is 0, LCPs are not computed.
    """
    seeds, queue = (TupleQueue(level.bounds, level.scratch) for _ in range(2))
    with closing(seeds), closing(queue):
        for block in seed_blocks:
            seeds.push(block)
        if direction > 0:
            queue.push(level.tuples(np.array([len(level.text) - 1]), 0))
        tracker, last, last_induced = _LcpTracker(level, max_lcp), (-1, 0, 0), False
        for bucket, block, induced in _merge_queues(level, queue, seeds, direction):
            positions = block[:, POSITION]
            prev_symbols, induces = _predecessors(level, block, induced, direction)
            low, high = level.bounds[bucket : bucket + 2]
            if high - low > 1:
                induces &= (prev_symbols < low) | (prev_symbols >= high)
            rows = np.flatnonzero(induces)
            rows, lcp = rows[stable_argsort(prev_symbols[rows])], 0
            if max_lcp:
                same_symbol = block[:, SYMBOL] == _lag(last[SYMBOL], block[:, SYMBOL])
                type_changed = induced != _lag(last_induced, induced)
                unknown = np.flatnonzero(
                    same_symbol & (type_changed | (block[:, LCP] == UNKNOWN))
                )
                neighbours = _lag(last[POSITION], positions)[unknown]
                block[:, LCP] *= same_symbol
                block[unknown, LCP] = _compute_lcp(
                    level.text, neighbours, positions[unknown], max_lcp
                )
                last, last_induced = block[-1].copy(), induced[-1]
                lcp = tracker.induce(block[:, LCP], rows, prev_symbols[rows])
            queue.push(level.tuples(positions[rows] - 1, lcp))
            yield block, induced


def _induce_all(
    level: _RecursionLevel, lms_blocks: Iterable[np.ndarray], max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Induce all suffixes in descending order, with S-type masks, from descending LMS suffixes."""
    ascending = _scan(level, lms_blocks, 1, max_lcp)
    return _scan(
        level, (block.compress(is_l, axis=0) for block, is_l in ascending), -1, max_lcp
    )


def _find_lms_positions(level: _RecursionLevel) -> np.ndarray:
    """Return the LMS positions in text order, followed by the text length as a sentinel."""
    text = level.text
    lms_positions = level.scratch.zeros(len(text) // 2 + 1)
    lms_positions[-1], first, next_is_s = len(text), len(lms_positions) - 1, False
    for block in reversed(_block_slices(len(text) - 1, level.scratch)):
        symbols = text[block]
        next_symbols = text[block.start + 1 : block.stop + 1]
        run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
        is_increasing = np.append(symbols < next_symbols, next_is_s)
        is_s = np.repeat(is_increasing[run_ends], np.diff(run_ends, prepend=-1))
        positions = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + (block.start + 1)
        lms_positions[first - len(positions) : first] = positions
        first, next_is_s = first - len(positions), is_s[0]
    return lms_positions[first:]


def _reduce_level(level: _RecursionLevel, lms_positions: np.ndarray) -> _RecursionLevel:
    """Build the next recursion level by replacing each LMS substring with its rank (its name)."""
    text = level.text
    scratch = level.scratch
    n_lms = len(lms_positions) - 1
    lms_index_at = scratch.zeros(len(text) // 2 + 1)

    def iter_seed_blocks() -> Iterator[np.ndarray]:
        for block in _block_slices(n_lms, scratch):
            positions = lms_positions[block]
            lms_index_at[positions >> 1] = np.arange(block.start, block.stop)
            yield level.tuples(positions[stable_argsort(text.take(positions))], 0)

    names, splitters = scratch.zeros(n_lms), []
    n_names = n_seen = last_position = last_length = 0
    for block, is_s in _induce_all(level, iter_seed_blocks(), 0):
        positions = block[:, POSITION][is_s]
        positions = positions[
            (text.take(positions - 1) > text.take(positions)) & (positions > 0)
        ]
        if not len(positions):
            continue
        indices = lms_index_at.take(positions >> 1)
        lengths = lms_positions.take(indices + 1) - positions + 1
        lcp_limits = lengths * (lengths == _lag(last_length, lengths))
        lcp = _compute_lcp(text, _lag(last_position, positions), positions, lcp_limits)
        names[indices] = descending_ranks = n_names + np.cumsum(lcp < lengths)
        splitters.append(
            descending_ranks[-n_seen % scratch.block :: scratch.block].copy()
        )
        n_names = int(descending_ranks[-1])
        n_seen = n_seen + len(positions)
        last_position = positions[-1]
        last_length = lengths[-1]
    np.subtract(n_names, names, out=names)
    return _RecursionLevel(
        names, _bucket_bounds(n_names - np.concatenate(splitters), n_names), scratch
    )


def _sort_lms_suffixes(level: _RecursionLevel, max_lcp: int) -> Iterator[np.ndarray]:
    """Yield the LMS suffixes in descending order, with LCPs scaled up from the reduced text."""
    lms_positions = _find_lms_positions(level)
    if len(lms_positions) == 1:
        return
    last_index = len(lms_positions) - 1
    # Each symbol of the reduced text represents at least two symbols of this level.
    for block in _sort_level(_reduce_level(level, lms_positions), (max_lcp + 1) // 2):
        indices = block[:, POSITION]
        reduced_lcp = block[:, LCP]
        positions = lms_positions.take(indices)
        tails = lms_positions.take(indices + reduced_lcp)
        prev_tails = lms_positions.take(_lag(last_index, indices) + reduced_lcp)
        lcp = np.minimum(tails - positions, max_lcp)
        yield level.tuples(
            positions, lcp + _compute_lcp(level.text, tails, prev_tails, max_lcp - lcp)
        )
        last_index = indices[-1]


def _sort_level(level: _RecursionLevel, max_lcp: int) -> Iterator[np.ndarray]:
    size = len(level.text)
    if level.text.dtype == np.uint8 or level.bounds[-1] < size:
        for block, _ in _induce_all(level, _sort_lms_suffixes(level, max_lcp), max_lcp):
            yield block
        return
    # Base case: all names are unique, so they are the ranks of the suffixes.
    descending = level.scratch.zeros(size)
    for block in _block_slices(size, level.scratch):
        descending[size - 1 - level.text[block]] = np.arange(block.start, block.stop)
    for block in _block_slices(size, level.scratch):
        yield level.tuples(descending[block], 0)


def sort_suffixes(
    text: np.ndarray, max_lcp: int, scratch: ScratchSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte array in descending order, as blocks of (positions, LCPs).

    Each LCP is the number of leading bytes shared with the previous suffix, capped at ``max_lcp``.
    """
    if len(text) > MAX_TEXT or not 1 <= max_lcp <= MAX_LCP:
        raise ValueError(
            f"a shard has at most {MAX_TEXT} bytes, and the cap is 1 to {MAX_LCP}"
        )
    if not len(text):
        return
    counts = sum(
        np.bincount(text[block], minlength=256)
        for block in _block_slices(len(text), scratch)
    )
    splitters = np.searchsorted(
        np.cumsum(counts), np.arange(0, len(text), scratch.block), "right"
    )
    for block in _sort_level(
        _RecursionLevel(text, _bucket_bounds(splitters, 256), scratch), max_lcp
    ):
        yield block[:, POSITION], block[:, LCP]
