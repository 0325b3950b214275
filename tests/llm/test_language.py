import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from spendcurve.llm import language
from spendcurve.llm.queries import document_languages
from spendcurve.llm.sampling import select_row_metadata, assign_fold, sample_by_label
from spendcurve.llm.tables import read_corpus
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows
from tests.support.datasets import sample_dir


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return language.train_language_model(documents(spark, rows + make_edge_case_rows()))


def _predict(spark, model, texts):
    predictions = documents(spark, list(enumerate(texts))).select(
        "doc_id", language.predict_language(model)
    )
    return [prediction for _, prediction in sorted(predictions.collect())]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(6, size=11)
    marginals = np.zeros((11, 3))
    counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = list(product(range(3), repeat=end - start))
        emissions = [scores[word_ids[start:end], list(path)].sum() for path in paths]
        weights = np.exp(
            np.add(
                emissions,
                [sum(transitions[pair] for pair in pairwise(path)) for path in paths],
            )
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), list(path)] += probability
            for pair in pairwise(path):
                counts[pair] += probability
    result = language.forward_backward(scores, word_ids, offsets, transitions)
    assert result[0] == pytest.approx(marginals) and result[1] == pytest.approx(counts)


@pytest.mark.parametrize("chunk_words", [1, 3, 7])
def test_chunking_preserves_marginals(monkeypatch, chunk_words):
    monkeypatch.setattr(language, "CHUNK_WORDS", chunk_words)
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 22, 24, 24, 45, 60, 60])
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(0, 3, (3, 3))
    args = scores, rng.integers(9, size=60), offsets, transitions
    assert language.word_marginals(*args) == pytest.approx(
        language.forward_backward(*args)[0]
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_corpus(spark, sample_dir("sf0.01"), "documents")
    masked_docs = docs.withColumn(
        "lang", when(assign_fold(4) == 2, "xx").otherwise(col("lang"))
    )
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert "xx" not in {row.lang_pred for row in rows}
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_code_switched_text_is_segmented_by_language(spark, model):
    runs = [("aa", 12), ("bb", 30), ("cc", 5), ("aa", 3)]
    (prediction,) = _predict(
        spark, model, [", ".join(generate_text("new", n, lang) for lang, n in runs)]
    )
    assert [tuple(segment) for segment in prediction.segments] == runs
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.6, abs=0.02))


def test_learned_transitions_disambiguate_unknown_words(spark, model):
    texts = [
        f"{generate_text(1, 5, lang)} 漢 {generate_text(2, 5, lang)}"
        for lang in SYLLABLES
    ]
    segments = [
        [tuple(run) for run in prediction.segments]
        for prediction in _predict(spark, model, texts)
    ]
    assert segments == [[(lang, 11)] for lang in SYLLABLES]


def test_handles_non_alphabetic_and_long_texts(spark, model):
    non_alpha_texts = [None, "", " \n", "123 ½ -- €", "😀 —"]
    long_texts = [
        generate_text(1, 10_000) + " " + generate_text(2, 30_000, "cc"),
        "schung" * 50_000,
    ]
    predictions = _predict(spark, model, non_alpha_texts + long_texts)
    assert [tuple(row) for row in predictions[:5]] == [("und", 0.0, [])] * 5
    assert [row[:2] for row in predictions[5:]] == [
        ("cc", pytest.approx(0.75, abs=0.01)),
        ("bb", 1),
    ]
    assert _predict(spark, model, [None])[0].lang == "und"


def test_filter_by_language_returns_matching_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_text(1, 20, lang) for lang in SYLLABLES)
    docs = documents(spark, [*make_edge_case_rows()[:-1], (1, mixed_text)])
    rows = docs.collect()
    assert_rows(language.filter_by_language(docs, model), rows[4:-1])
    assert_rows(language.filter_by_language(docs, model, ["bb"]), rows[5:7])


def test_predicts_undetermined_without_usable_training_data(spark):
    for rows in ([], [(1, "words", None)], [(1, "123", "aa")]):
        docs = documents(spark, rows)
        empty_model = language.train_language_model(docs)
        assert [tuple(row) for row in _predict(spark, empty_model, ["words"])] == [
            ("und", 0.0, [])
        ]
        assert language.filter_by_language(docs, empty_model).isEmpty()


def test_sample_by_label_is_bounded_balanced_and_deterministic(spark):
    rows = [(n, f"{n:010}", "rare" if n % 20 == 0 else "usual") for n in range(2000)]

    def draw_sample(rows, max_bytes):
        docs = documents(spark, rows)
        return sample_by_label(
            docs, select_row_metadata(docs, docs.lang.alias("label")), 100, max_bytes, 0
        )

    sample = draw_sample(rows, 10_000)
    assert (
        sample.population == {"rare": 100, "usual": 1900} and len(sample.texts) == 100
    )
    assert 30 < sample.labels.count("rare") < 70
    assert draw_sample(rows[::-1], 255).texts == sample.texts[:25]
