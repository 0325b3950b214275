"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

A signature keeps one byte of each MinHash value. Its bytes form bands, each packed in one integer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendcurve.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from spendcurve.llm.words import split_words, text_slices, word_hashes

BLOCK_BYTES = 2 << 20
CACHED_SHINGLES = 1 << 15
MATRIX_CELLS = 1 << 22
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``n_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Candidate pairs collide in at least one of ``n_bands`` bands of
    ``band_size`` MinHash values. A pair is pruned once its posterior probability of reaching the
    threshold falls below ``tolerance``.
    """

    n_words: int = 5
    threshold: float = 0.8
    n_bands: int = 36
    band_size: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 1 <= self.band_size <= 7
            and 1 <= self.n_bands <= 127
        ):
            raise ValueError(
                "threshold must be in (0, 1], band_size 1 to 7 and n_bands 1 to 127"
            )
        if self.n_words < 1 or not 0 <= self.tolerance < 1:
            raise ValueError("n_words must be positive and tolerance in [0, 1)")

    def posterior(self, n_compared: int, n_mismatches: np.ndarray) -> np.ndarray:
        """Return the probability that the similarity meets the threshold, under a uniform prior.

        This is BayesLSH (Satuluri and Parthasarathy 2012), corrected for random byte collisions.
        """
        upper_edges = np.linspace(0, 1, 1001)[1:]
        p_mismatch = (1.0005 - upper_edges) * 255 / 256
        n_mismatches = np.asarray(n_mismatches)[..., None]
        log_lik = n_mismatches * np.log(p_mismatch) + (
            n_compared - n_mismatches
        ) * np.log1p(-p_mismatch)
        density = np.exp(log_lik - log_lik.max(axis=-1, keepdims=True))
        return density[..., upper_edges >= self.threshold].sum(axis=-1) / density.sum(
            axis=-1
        )

    def allowed_differences(self) -> list[int]:
        """Return the maximum cumulative mismatches allowed after each band before pruning."""
        n_compared = range(
            self.band_size, self.band_size * (self.n_bands + 1), self.band_size
        )
        return [
            int(
                (self.posterior(count, np.arange(1, count + 1)) >= self.tolerance).sum()
            )
            for count in n_compared
        ]


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``n_words``-grams.

    A text with fewer than ``n_words`` words, including an empty one, yields one padded shingle.
    """
    sets = []
    for block in text_slices(texts, BLOCK_BYTES):
        words = split_words(texts[block])
        lengths = np.diff(words.offsets)
        offsets = lengths_to_offsets(np.maximum(lengths, n_words))
        padded = np.zeros(offsets[-1], np.uint64)
        hashes = word_hashes(pc.utf8_lower(words.vocabulary))
        padded[concat_ranges(offsets[:-1], lengths)] = hashes.take(words.codes)
        shingles = np.ones(len(padded) - n_words + 1, np.uint64)
        for shift in range(n_words):
            shingles *= GOLDEN_RATIO_64
            shingles += padded[shift : shift + len(shingles)]
        shingles = mix64(shingles)
        for start, end in zip(
            offsets[:-1].tolist(), (offsets[1:] - n_words + 1).tolist()
        ):
            sorted_shingles = np.sort(shingles[start:end])
            sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return sets


def compute_signatures(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Compute each set's signature as ``n_bands`` integers, with the band index in the top byte."""
    n_hashes = similarity.n_bands * similarity.band_size
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32) | 1
    minhashes = np.full((n_hashes, len(sets)), 2**32 - 1, np.uint32)
    for start in range(0, len(values), CACHED_SHINGLES):
        chunk = values[start : start + CACHED_SHINGLES]
        first, end = np.searchsorted(offsets, [start + 1, start + len(chunk)])
        set_starts = np.maximum(offsets[first - 1 : end] - start, 0)
        minima = [
            np.minimum.reduceat(chunk * multiplier, set_starts)
            for multiplier in multipliers
        ]
        np.minimum(
            minhashes[:, first - 1 : end], minima, out=minhashes[:, first - 1 : end]
        )
    packed = np.zeros((len(sets), similarity.n_bands, 8), np.uint8)
    packed[:, :, : similarity.band_size] = (minhashes.T >> 1).reshape(
        len(sets), similarity.n_bands, -1
    )
    packed[:, :, 7] = np.arange(similarity.n_bands)
    return packed.view("<i8")[:, :, 0]


def prune_pairs(
    bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bucket_band: np.ndarray,
    allowed: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare column pairs of ``bands`` band by band and drop those with too many mismatches.

    A pair that collides in a band before ``bucket_band[left]`` is also dropped, because it is
    evaluated in that earlier band.
    """
    n_mismatches = np.zeros(len(left), np.int16)
    for band, values in enumerate(bands.view(np.uint64)):
        diff = values.take(left) ^ values.take(right)
        # Count mismatches by setting only the top bit of each nonzero byte.
        n_mismatches += np.bitwise_count(
            (((diff & _LOW_BITS) + _LOW_BITS) | diff) & ~_LOW_BITS
        )
        keep = (n_mismatches <= allowed[band]) & (
            (diff != 0) | (bucket_band.take(left) <= band)
        )
        if not keep.all():
            keep = np.flatnonzero(keep)
            left = left[keep]
            right = right[keep]
            n_mismatches = n_mismatches[keep]
    return left, right


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of set pairs using an incidence matrix product."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    is_first = run_start_mask(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros(len(left), np.int64)
    width = max(MATRIX_CELLS // len(sets), 1)
    for start in range(0, columns.max(initial=-1) + 1, width):
        cells = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(sets), columns[cells][-1] - start + 1), np.float32)
        matrix[set_ids[cells], columns[cells] - start] = 1
        intersection += (matrix @ matrix.T)[left, right].astype(np.int64)
    return intersection / (sizes[left] + sizes[right] - intersection)
