"""A quality classifier based on supervised subword embeddings (fastText, Joulin et al. 2017).

Each word and its character n-grams are hashed into an embedding table. A document's embeddings are
mean-pooled and passed through a softmax layer to produce class probabilities. There are two special
tokens: one marks the end of every text, and one marks consecutive repeated words, which a bag of
words cannot otherwise capture. All embeddings are trained with stochastic gradient descent (SGD).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when

from spendcurve.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from spendcurve.llm.sampling import select_row_metadata, sample_by_label, sanitize_text
from spendcurve.llm.words import (
    TokenizedTexts,
    hashes_to_buckets,
    char_ngrams,
    split_words,
    text_slices,
    word_hashes,
)

BUCKET_BITS = 18
NGRAM_LENGTHS = (2, 4)
END_OF_TEXT = 1 << BUCKET_BITS
REPEAT = (1 << BUCKET_BITS) + 1
BLOCK_BYTES = 4 << 20


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, embedding indices) for whole words, then for each n-gram length."""
    yield np.arange(len(vocabulary)), hashes_to_buckets(
        word_hashes(vocabulary), BUCKET_BITS
    )
    for ngrams in char_ngrams(vocabulary, *NGRAM_LENGTHS):
        yield ngrams.words, hashes_to_buckets(ngrams.hashes, BUCKET_BITS)


def _count_repeat_tokens(words: TokenizedTexts, n_subwords: np.ndarray) -> np.ndarray:
    """Count repeat tokens per text: one per subword of each word that repeats the previous word."""
    text_ids = words.owners()
    is_repeat = ~(run_start_mask(words.codes) | run_start_mask(text_ids))
    return np.bincount(
        text_ids[is_repeat], n_subwords[words.codes[is_repeat]], len(words.offsets) - 1
    )


def token_frequencies(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct token ids (embedding indices) and their relative frequencies."""
    for block in text_slices(texts, BLOCK_BYTES):
        words = split_words(texts[block])
        word_ids, token_ids = map(
            np.concatenate, zip(*_hash_subwords(words.vocabulary))
        )
        token_ids = token_ids[np.argsort(word_ids, kind="stable")]
        n_subwords = np.bincount(word_ids)
        offsets = lengths_to_offsets(n_subwords)
        token_ids = token_ids.astype(np.int32)
        for (start, end), n_repeats in zip(
            pairwise(words.offsets), _count_repeat_tokens(words, n_subwords)
        ):
            codes = words.codes[start:end]
            unique_ids, counts = np.unique_counts(
                token_ids[concat_ranges(offsets[codes], n_subwords[codes])]
            )
            unique_ids = np.concatenate(
                [unique_ids, [END_OF_TEXT, REPEAT]], dtype=np.int32
            )
            counts = np.concatenate([counts, [1, n_repeats]], dtype=np.float32)
            yield unique_ids, counts / counts.sum()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass
class QualityModel:
    """A classifier that scores ``labels`` as ``softmax(mean of embeddings @ output + bias)``."""

    labels: list
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _predict_probabilities(
    texts: pa.Array, token_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Predict class probabilities for a batch of texts.

    The model is linear up to the softmax, so each distinct word's logits are computed only once.
    """
    words = split_words(texts)
    vocab_size = len(words.vocabulary)
    text_ids = words.owners()
    word_logits = np.zeros((len(bias), vocab_size))
    n_subwords = np.zeros(vocab_size)
    for word_ids, token_ids in _hash_subwords(words.vocabulary):
        n_subwords += np.bincount(word_ids, minlength=vocab_size)
        for total, logits in zip(word_logits, token_logits):
            total += np.bincount(word_ids, logits.take(token_ids), vocab_size)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values.take(words.codes), len(texts))

    n_repeats = _count_repeat_tokens(words, n_subwords)
    sums = np.column_stack([sum_per_text(logits) for logits in word_logits])
    sums = (
        sums
        + np.outer(n_repeats, token_logits[:, REPEAT])
        + token_logits[:, END_OF_TEXT]
    )
    return _softmax(sums / (sum_per_text(n_subwords) + n_repeats + 1)[:, None] + bias)


def fit_quality_model(
    texts: pa.Array,
    labels: Sequence,
    population: Mapping | None = None,
    dimension: int = 8,
    n_epochs: int = 5,
    min_steps: int = 5000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model with per-example SGD, decaying ``learning_rate`` linearly to zero.

    Small samples train for more than ``n_epochs`` to reach ``min_steps``. If the labels were not
    sampled proportionally, pass their true counts as ``population`` to correct the bias term.
    """
    sample_counts = Counter(labels)
    rng = np.random.default_rng(seed)
    classes = sorted(sample_counts)
    embeddings = np.zeros((REPEAT + 1, dimension), np.float32)
    output = rng.normal(0, dimension**-0.5, (dimension, len(classes))).astype(
        np.float32
    )
    bias = np.zeros(len(classes), np.float32)
    examples = list(zip(token_frequencies(texts), map(classes.index, labels)))
    if not examples:
        return QualityModel(classes, embeddings, output, bias)

    n_epochs = max(n_epochs, -(-min_steps // len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(n_epochs)])
    for index, step_size in zip(
        order, np.linspace(learning_rate, 0, len(order), dtype=np.float32)
    ):
        (token_ids, freqs), label = examples[index]
        vectors = embeddings.take(token_ids, axis=0)
        hidden = freqs @ vectors
        error = _softmax(hidden @ output + bias)
        error[label] -= 1
        # Divide by the squared norm so the update to the mean embedding is independent of length.
        embeddings[token_ids] = vectors - np.outer(
            freqs, step_size / (freqs @ freqs) * (output @ error)
        )
        output -= step_size * np.outer(hidden, error) / (1 + hidden @ hidden)
        bias -= step_size * error
    if population:
        bias += np.log([population[label] / sample_counts[label] for label in classes])
    return QualityModel(classes, embeddings, output, bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the ``text`` of ``docs``, joined to ``labels`` on ``doc_id``.

    The training sample is class-balanced and limited to ``max_rows`` untruncated texts and
    ``max_bytes`` in total. Null ids, null labels and ids with conflicting labels are excluded.
    """
    consistent_labels = (
        labels.select("doc_id", col(label_column).alias("given"))
        .groupBy("doc_id")
        .agg(when(F.min("given") == F.max("given"), F.min("given")).alias("label"))
    )
    metadata = select_row_metadata(docs, "doc_id").join(consistent_labels, "doc_id")
    return fit_quality_model(
        *sample_by_label(docs, metadata, max_rows, max_bytes, seed), seed=seed
    )


def quality_score(
    model: QualityModel, column: str = "text", label: object = 1
) -> Column:
    """Return the predicted probability of ``label`` for the full, untruncated text.

    Null text is treated as empty and scored on the end-of-text token alone. Identical texts get
    identical scores. A label not seen in training scores 0, and a model trained on no data
    returns 0.5.
    """
    if label not in model.labels:
        return lit(0.0 if model.labels else 0.5)
    token_logits = np.ascontiguousarray((model.embeddings @ model.output).T)
    bias = model.bias
    label_index = model.labels.index(label)

    def score_quality(texts: pa.Array) -> pa.Array:
        blocks = text_slices(texts, BLOCK_BYTES)
        scores = [
            _predict_probabilities(texts[block], token_logits, bias)[:, label_index]
            for block in blocks
        ]
        return pa.array(np.concatenate(scores))

    return arrow_udf(score_quality, "DOUBLE")(sanitize_text(column))
