"""Fit many variants of a segment's model from one pass over its cells.

The cells are aggregated into moments once per *part* of the history, such as a month or a fold. A
*refit strategy* then merges the parts into training sets, at a cost independent of the row count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from spendcurve import defaults
from spendcurve.modelling.blocks import map_partitions
from spendcurve.modelling.models import (
    FIT_FIELDS,
    FitSpec,
    validate_penalties,
    solve_fits,
)
from spendcurve.modelling.moments import (
    Moments,
    partition_and_sort_moments,
    merge_consecutive_moments,
    partial_moments,
    read_moments,
)

Parts = Iterable[tuple[int, Moments]]
Variants = Iterator[tuple[int, Moments, Moments]]
RefitStrategy = Callable[[Parts], Variants]

# Variant ID of the fit on all parts and channels.
FULL_VARIANT = -1


def refit_models(
    cells: DataFrame,
    by: Sequence[str],
    strategy: RefitStrategy,
    part_col: Column,
    alphas: Sequence[float] = (defaults.RIDGE_ALPHA,),
) -> DataFrame:
    """Return one row of ``variant`` and ``FIT_FIELDS`` per segment, variant and penalty.

    ``part_col`` is an integer that is constant within a period. ``strategy`` receives a segment's
    parts in ascending order and yields each variant's ID, training set and test set.
    """
    n_keys, alphas = len(by), validate_penalties(*alphas)

    def iter_fit_specs(batches):
        parts = merge_consecutive_moments(read_moments(batches, n_keys + 1))
        for segment, group in groupby(parts, key=lambda item: item[0][:n_keys]):
            for variant, train, test in strategy(
                (key[-1], moments) for key, moments in group
            ):
                yield FitSpec((*segment, variant), train, test)

    def fit_partition(batches):
        return solve_fits(iter_fit_specs(batches), alphas)

    partials = partial_moments(
        cells.withColumn("part", part_col.cast("int")), [*by, "part"]
    )
    return map_partitions(
        partition_and_sort_moments(partials, by, "part"),
        fit_partition,
        by,
        f"variant INT, {FIT_FIELDS}",
    )


class _CumulativeMoments(NamedTuple):
    """A segment's per-part moments over all its channels, with inclusive prefixes and suffixes."""

    numbers: tuple[int, ...]
    alone: list[Moments]
    up_to: list[Moments]
    from_on: list[Moments]

    @classmethod
    def of(cls, parts: Parts) -> _CumulativeMoments:
        part_ids, partials = zip(*parts)
        channels = tuple(
            sorted({channel for moments in partials for channel in moments.channels})
        )
        per_part = [moments.widen(channels) for moments in partials]
        suffixes = list(accumulate(reversed(per_part), Moments.merge))[::-1]
        return cls(
            part_ids, per_part, list(accumulate(per_part, Moments.merge)), suffixes
        )


def leave_each_part_out(parts: Parts) -> Variants:
    """Yield the full fit, then one variant per part, trained on the others and scored on that part.

    Every variant keeps all channels. A segment without a full model has no other variants.
    """
    part_ids, per_part, prefixes, suffixes = _CumulativeMoments.of(parts)
    full = prefixes[-1]
    yield FULL_VARIANT, full, full
    if len(part_ids) > 1 and full.is_finite():
        for i, part_id in enumerate(part_ids):
            before = prefixes[:i][-1:]
            after = suffixes[i + 1 :][:1]
            yield part_id, reduce(Moments.merge, before + after), per_part[i]


def predict_each_part(parts: Parts) -> Variants:
    """Yield expanding-window variants: score each part after the first, trained on earlier ones."""
    part_ids, per_part, prefixes, _ = _CumulativeMoments.of(parts)
    if prefixes[-1].is_finite():
        yield from zip(part_ids[1:], prefixes, per_part[1:])


def split_at_each_part(parts: Parts) -> Variants:
    """Yield the full fit, then two separate fits for each part ``p`` after the first.

    Variant ``2 * p`` covers all parts before ``p``, and variant ``2 * p + 1`` covers the rest.
    """
    part_ids, _, prefixes, suffixes = _CumulativeMoments.of(parts)
    full = prefixes[-1]
    yield FULL_VARIANT, full, full
    if full.is_finite():
        for part_id, prefix, suffix in zip(part_ids[1:], prefixes, suffixes[1:]):
            yield 2 * part_id, prefix, prefix
            yield 2 * part_id + 1, suffix, suffix


def leave_each_channel_out(parts: Parts) -> Variants:
    """Yield the full fit, then one variant per omitted channel, with its 0-based index as ID."""
    full = reduce(Moments.merge, (moments for _, moments in parts))
    yield FULL_VARIANT, full, full
    if full.is_finite():
        for channel_idx in range(len(full.channels)):
            yield channel_idx, full.silence(channel_idx), full


def trailing_windows(width: int) -> RefitStrategy:
    """Return a strategy that, for each part ``p``, fits parts ``p - width + 1`` through ``p``."""

    def iter_windows(parts: Parts) -> Variants:
        recent = deque(maxlen=width)
        for part_id, moments in parts:
            recent.append((part_id, moments))
            window = reduce(
                Moments.merge, (m for p, m in recent if p > part_id - width)
            )
            yield part_id, window, window

    return iter_windows
