"""Vectorized word tokenization and character n-gram hashing with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendcurve.llm.arrays import GOLDEN_RATIO_64, flatten_bytes, slices_by_weight

# Lookup tables marking which byte values belong to a word. Neither splits non-ASCII characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Batch whole texts into slices of about ``n_bytes`` to bound intermediate array sizes."""
    return slices_by_weight(pc.binary_length(texts).to_numpy() + 1, n_bytes)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
    """Tokenize texts into maximal runs of ``word_bytes``. ``texts`` must not contain nulls."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_data = data[is_word_byte]
    byte_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_data)
    )
    words = pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(word_data)
    ).dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), word_offsets)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Ngrams(NamedTuple):
    """N-grams of one length, with their word indices, hashes and prefix/suffix flags."""

    length: int
    words: np.ndarray
    hashes: np.ndarray
    is_affix: np.ndarray


def char_ngrams(
    vocabulary: pa.Array, min_length: int, max_length: int
) -> Iterator[Ngrams]:
    """Yield hashed character n-grams for each length, padding words with a space on both sides."""
    padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
    word_ids = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 2
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)[: len(word_ids)]
    is_pad = code_points == ord(" ")
    hashes = np.ones(len(code_points), np.uint64)
    for length in range(1, min(max_length, len(code_points)) + 1):
        count = len(code_points) - length + 1
        hashes = (hashes[:count] ^ code_points[length - 1 :]) * GOLDEN_RATIO_64
        if length >= min_length:
            in_word = word_ids[:count] == word_ids[length - 1 :]
            is_affix = is_pad[:count] | is_pad[length - 1 :]
            yield Ngrams(
                length, word_ids[:count][in_word], hashes[in_word], is_affix[in_word]
            )


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2**bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
