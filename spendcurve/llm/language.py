"""Word and document language identification with a linear-chain conditional random field (CRF).

A word's score for a language sums the weights of its affixes, its character n-grams and the
lexicons that list it. Learned transitions between adjacent words let context disambiguate words
shared by several languages (Lafferty et al. 2001; King and Abney 2013). Forward-backward gives each
word's marginals, and their mean over a document is its share of each language.

Training needs only document-level labels: synthetic code-switched sequences with word-level labels
are spliced together from spans of different documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exists, lit, struct

from spendcurve.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from spendcurve.llm.sampling import select_row_metadata, sample_by_label, sanitize_text
from spendcurve.llm.words import (
    LETTERS,
    TokenizedTexts,
    hashes_to_buckets,
    char_ngrams,
    split_words,
    text_slices,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
FEATURE_BITS = 17
LONGEST_NGRAM = 3
LONGEST_AFFIX = 4
# Block size for tagging, measured as text bytes times the number of languages.
BLOCK_CELLS = 16 << 20
CHUNK_WORDS = 1024
SEQUENCE_WORDS = 32
BATCH_SEQUENCES = 128


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase words that contain a letter, without ASCII digits or punctuation."""
    vocabulary, codes, offsets = split_words(texts, LETTERS)
    is_word = pc.match_substring_regex(vocabulary, LETTER).to_numpy(
        zero_copy_only=False
    )
    if not is_word.all():
        codes, offsets = (
            codes[is_word[codes]],
            lengths_to_offsets(is_word[codes])[offsets],
        )
    return TokenizedTexts(pc.utf8_lower(vocabulary), codes, offsets)


def _potentials(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return emission and transition potentials, scaled to at most 1.

    Emissions are clipped from below so that long words do not underflow to zero.
    """
    emissions = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
    return emissions, np.exp(transitions - transitions.max()).astype(scores.dtype)


def forward_backward(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label marginals and the expected count of each transition.

    ``scores[codes[i]]`` are word ``i``'s log potentials, and ``offsets`` delimit the sequences. All
    sequences are batched, longest first, so each time step is one matrix multiplication.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    positions = offsets[order][concat_ranges(0 * batch_sizes, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    emissions, trans_matrix = _potentials(scores, transitions)
    emissions = emissions.take(codes[positions], axis=0)
    ones = np.ones_like(trans_matrix)

    forward = emissions.copy()
    starts = lengths_to_offsets(batch_sizes).tolist()
    steps = list(zip(starts, starts[1:], starts[2:]))
    initial = forward[: batch_sizes[:1].sum()]
    initial /= initial @ ones
    for prev_start, start, end in steps:
        predicted = forward[prev_start : prev_start + end - start] @ trans_matrix
        emissions[start:end] /= (predicted * emissions[start:end]) @ ones
        np.multiply(predicted, emissions[start:end], out=forward[start:end])

    backward = np.ones_like(forward)
    counts = np.zeros_like(trans_matrix)
    for prev_start, start, end in reversed(steps):
        emissions[start:end] *= backward[start:end]
        np.matmul(
            emissions[start:end],
            trans_matrix.T,
            out=backward[prev_start : prev_start + end - start],
        )
    if steps:
        prev_rows = concat_ranges(np.array(starts[:-2]), batch_sizes[1:])
        counts = trans_matrix * (
            forward.take(prev_rows, axis=0).T @ emissions[starts[1] :]
        )
    backward[positions] = forward * backward
    return backward, counts


def word_marginals(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute ``forward_backward`` marginals, splitting long sequences into batched chunks.

    Chunking does not change the result. Each chunk is reduced to a transfer matrix from its first
    label to its last, and these propagate the rest of the sequence into the boundary words' scores.
    """
    n_chunks = np.maximum(-(-np.diff(offsets) // CHUNK_WORDS), 1)
    chunk_indices = concat_ranges(0 * n_chunks, n_chunks)
    chunk_offsets = np.append(
        np.repeat(offsets[:-1], n_chunks) + CHUNK_WORDS * chunk_indices, offsets[-1]
    )
    is_split = np.repeat(n_chunks > 1, n_chunks)
    starts = chunk_offsets[:-1][is_split]
    ends = chunk_offsets[1:][is_split]
    has_prev = chunk_indices[is_split] > 0

    emissions, trans_matrix = _potentials(scores, transitions)
    transfer = emissions[codes[starts], :, None] * np.eye(len(trans_matrix))
    for step in range(1, (ends - starts).max(initial=0)):
        active = np.flatnonzero(starts + step < ends)
        updated = (
            transfer[active]
            @ trans_matrix
            * emissions[codes[starts[active] + step], None]
        )
        transfer[active] = updated / updated.sum(axis=(1, 2), keepdims=True)

    forward, backward = np.ones((2, len(starts), len(trans_matrix)))
    for chunk in np.flatnonzero(has_prev):
        forward[chunk] = forward[chunk - 1] @ transfer[chunk - 1] @ trans_matrix
        forward[chunk] /= forward[chunk].sum()
    for chunk in np.flatnonzero(has_prev)[::-1]:
        backward[chunk - 1] = trans_matrix @ transfer[chunk] @ backward[chunk]
        backward[chunk - 1] /= backward[chunk - 1].sum()

    scores, codes = np.log(emissions), codes.copy()
    for positions, message in ((starts, forward), (ends - 1, backward)):
        boundary_scores = (scores[codes[positions]] + np.log(message)).astype(
            scores.dtype
        )
        scores, codes[positions] = np.concatenate([scores, boundary_scores]), len(
            scores
        ) + np.arange(len(boundary_scores))
    return forward_backward(scores, codes, chunk_offsets, transitions)[0]


@dataclass
class LanguageModel:
    """A fitted CRF; ``lexicons[i]`` lists words of ``languages[i]``.

    ``weights`` has a row per language, with the hashed features and then one column per lexicon.
    """

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, ``weights`` column indices) for each feature family."""
        for length, word_ids, hashes, is_affix in char_ngrams(
            vocabulary, 1, LONGEST_AFFIX + 1
        ):
            selected = is_affix if length > LONGEST_NGRAM else slice(None)
            yield word_ids[selected], hashes_to_buckets(hashes[selected], FEATURE_BITS)
        for column, lexicon in enumerate(self.lexicons, start=1 << FEATURE_BITS):
            word_ids = np.flatnonzero(pc.is_in(vocabulary, lexicon))
            yield word_ids, np.full(len(word_ids), column)

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's log potential for each language."""
        scores = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for word_ids, columns in self.features(vocabulary):
            for total, weights in zip(scores, self.weights):
                total += np.bincount(word_ids, weights.take(columns), len(vocabulary))
        return np.ascontiguousarray(scores.T)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text; see ``predict_language`` for the output format."""
        words = _tokenize_words(texts)
        scores = self.word_scores(words.vocabulary)
        marginals = word_marginals(scores, words.codes, words.offsets, self.transitions)
        text_ids = words.owners()
        n_words = np.diff(words.offsets)
        totals = np.array(
            [np.bincount(text_ids, column, len(texts)) for column in marginals.T]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        top_lang = names.take(
            np.where(n_words > 0, totals.argmax(axis=0), len(self.languages))
        )
        share = np.clip(totals.max(axis=0) / np.maximum(n_words, 1), 0, 1)

        labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(run_start_mask(labels) | run_start_mask(text_ids))
        runs = [names.take(labels[starts]), np.diff(starts, append=len(labels))]
        segments = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.offsets),
            pa.StructArray.from_arrays(runs, ["lang", "n_words"]),
        )
        return pa.StructArray.from_arrays(
            [top_lang, share, segments], ["lang", "score", "segments"]
        )


def _build_lexicons(
    words: TokenizedTexts, text_labels: np.ndarray, n_languages: int
) -> list[pa.Array]:
    """Build a lexicon of common words for each language.

    A word must occur in at least three of the language's texts, so the CRF cannot overfit to
    entries leaked from the text being fitted. Its relative document frequency must also be at least
    a fifth of its maximum across languages, which excludes quoted words.
    """
    vocab_size = len(words.vocabulary)
    text_ids, codes = np.divmod(
        np.unique(words.owners() * vocab_size + words.codes), vocab_size
    )
    counts = np.bincount(
        text_labels[text_ids] * vocab_size + codes, minlength=n_languages * vocab_size
    )
    counts = counts.reshape(n_languages, vocab_size)
    doc_freqs = counts / np.bincount(text_labels)[:, None]
    in_lexicon = (counts >= 3) & (doc_freqs >= doc_freqs.max(axis=0) / 5)
    return [words.vocabulary.filter(mask) for mask in in_lexicon]


def _sample_spliced_positions(
    words: TokenizedTexts, mean_span_length: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a batch of word positions as random text spans of geometrically distributed length."""
    n_words = BATCH_SEQUENCES * SEQUENCE_WORDS
    lengths = np.diff(words.offsets)
    text_ids = rng.choice(np.flatnonzero(lengths), n_words)
    span_lengths = np.minimum(
        rng.geometric(1 / mean_span_length, n_words), lengths[text_ids]
    )
    starts = words.offsets[text_ids] + rng.integers(
        lengths[text_ids] - span_lengths + 1
    )
    return concat_ranges(starts, span_lengths)[:n_words]


def fit_language_model(
    texts: pa.Array,
    labels: Sequence[str],
    n_steps: int = 100,
    mean_span_length: float = 25,
    seed: int = 0,
) -> LanguageModel:
    """Maximise the conditional likelihood of spliced sequences with AdaGrad.

    Spans average ``mean_span_length`` words. If the texts contain no words, the returned model has
    no languages.
    """
    words = _tokenize_words(texts)
    rng = np.random.default_rng(seed)
    if not len(words.codes):
        return LanguageModel([], [], np.zeros((0, 0)), np.zeros((0, 0)))
    languages = sorted(set(labels))
    text_labels = np.array([languages.index(label) for label in labels])
    n_languages = len(languages)
    word_labels = text_labels[words.owners()]
    model = LanguageModel(
        languages,
        _build_lexicons(words, text_labels, n_languages),
        np.zeros((n_languages, (1 << FEATURE_BITS) + n_languages), np.float32),
        np.zeros((n_languages, n_languages), np.float32),
    )

    parameters = (model.weights, model.transitions)
    learning_rates = (0.1, 0.5)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    offsets = np.arange(BATCH_SEQUENCES + 1) * SEQUENCE_WORDS
    for _ in range(n_steps):
        positions = _sample_spliced_positions(words, mean_span_length, rng)
        unique_codes, codes = np.unique(words.codes[positions], return_inverse=True)
        vocabulary = words.vocabulary.take(unique_codes)
        targets = word_labels[positions]
        scores = model.word_scores(vocabulary)
        errors, transition_grads = forward_backward(
            scores, codes, offsets, model.transitions
        )

        errors[np.arange(len(targets)), targets] -= 1
        target_sequences = targets.reshape(BATCH_SEQUENCES, SEQUENCE_WORDS)
        np.subtract.at(
            transition_grads, (target_sequences[:, :-1], target_sequences[:, 1:]), 1
        )
        word_ids, columns = map(np.concatenate, zip(*model.features(vocabulary)))
        weight_grads = [
            np.bincount(
                columns, np.bincount(codes, error)[word_ids], model.weights.shape[1]
            )
            for error in errors.T
        ]
        gradients = (np.array(weight_grads, np.float32), transition_grads)
        for parameter, gradient, accumulator, lr in zip(
            parameters, gradients, accumulators, learning_rates
        ):
            accumulator += gradient**2
            parameter -= lr * gradient / np.sqrt(accumulator)
    return model


def train_language_model(
    docs: DataFrame, max_rows: int = 2000, max_bytes: int = 16 << 20, seed: int = 0
) -> LanguageModel:
    """Fit a model on ``text`` and non-null ``lang``, using a sample balanced across languages.

    The sample has at most ``max_rows`` untruncated texts and ``max_bytes`` in total.
    """
    metadata = select_row_metadata(docs, col("lang").alias("label")).filter(
        "n_bytes > 0"
    )
    sample = sample_by_label(docs, metadata, max_rows, max_bytes, seed)
    return fit_language_model(sample.texts, sample.labels, seed=seed)


def predict_language(model: LanguageModel, column: str = "text") -> Column:
    """Return a (lang, score, segments) struct predicted from the full, untruncated text.

    ``lang`` has the largest expected share of the words, with ties broken alphabetically, and
    ``score`` is that share. ``segments`` are the runs of words with the same most likely language,
    as (lang, n_words). A text that is null or has no letters gets ``und``, score 0 and no segments,
    as does every text if the model has no languages. Identical texts get identical predictions.
    """
    schema = "STRUCT<lang STRING, score DOUBLE, segments ARRAY<STRUCT<lang STRING, n_words LONG>>>"
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(schema)

    def tag_language(texts: pa.Array) -> pa.Array:
        blocks = text_slices(texts, BLOCK_CELLS // max(len(model.languages), 4))
        return pa.concat_arrays([model.tag(texts[block]) for block in blocks])

    return arrow_udf(tag_language, schema)(sanitize_text(column))


def has_letter(column: str = "text") -> Column:
    """Return whether the text has a letter, which language detection requires; false for null."""
    return sanitize_text(column).rlike(LETTER)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    Rows are unchanged. By default all model languages are allowed, which excludes texts without
    letters.
    """
    allowed_languages = list(model.languages if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        return prediction["lang"].isin(allowed_languages) & (
            prediction["score"] >= min_score
        )

    return docs.filter(exists(array(predict_language(model)), is_accepted))
