"""Tests for quality scoring. The low-quality texts are synthetic and deliberately corrupted."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from spendcurve.llm import quality
from spendcurve.llm.queries import quality_scores
from spendcurve.llm.sampling import assign_fold
from spendcurve.llm.tables import read_corpus
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.datasets import sample_dir


def _make_low_quality_text(seed):
    return (
        generate_text(seed, 50).replace(" ", "$$$ ")
        if seed % 2
        else (generate_text(seed, 1) + " ") * 50
    )


def _train(spark, rows, labels):
    labels = spark.createDataFrame(labels, "doc_id LONG, quality INT")
    return quality.train_quality_model(documents(spark, rows), labels)


def _score_texts(spark, model, texts):
    scores = documents(spark, list(enumerate(texts))).select(
        "doc_id", quality.quality_score(model)
    )
    return [score for _, score in sorted(scores.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 50)) for n in range(60)] + [
        (n, _make_low_quality_text(n)) for n in range(60, 90)
    ]
    labels = [(n, int(n < 60)) for n in range(90)] + [
        (None, 0),
        (0, None),
        (1, 1),
        (2, 0),
        (901, 1),
    ]
    return _train(spark, rows + make_edge_case_rows(), labels)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    labels = read_corpus(spark, sample_dir("sf0.1"), "labels")
    flipped = when(assign_fold(5) == 0, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_dir('sf0.1')}/documents.parquet"
    )
    rows = quality_scores(spark, str(tmp_path)).join(labels, "doc_id", "left").collect()
    assert len(rows) == read_corpus(spark, str(tmp_path), "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        errors = [
            abs(row.score - label)
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(errors) < 0.03


def test_unseen_low_quality_text_scores_low(spark, model):
    good_score, *bad_scores = _score_texts(
        spark,
        model,
        [generate_text("new", 40), _make_low_quality_text(101), "unseen " * 30],
    )
    assert good_score > 0.9 and max(bad_scores) < 0.1


def test_scores_match_softmax_of_mean_embedding(spark, model):
    texts = [row[1] for row in make_edge_case_rows()] + [
        generate_text(1, 9) + " " + _make_low_quality_text(2)[:40],
        "a a b b a",
    ]
    expected = []
    for indices, frequencies in quality.token_frequencies(
        pa.array([text or "" for text in texts])
    ):
        exp_logits = np.exp(
            frequencies @ model.embeddings[indices].astype(float) @ model.output
            + model.bias
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    assert _score_texts(spark, model, texts) == pytest.approx(expected, abs=1e-4)
    assert _score_texts(spark, model, [None]) == pytest.approx(expected[:1], abs=1e-4)


def test_long_text_is_scored_without_truncation(spark, model):
    assert (
        _score_texts(
            spark,
            model,
            [generate_text(1, 5000) + " " + _make_low_quality_text(1) * 1000],
        )[0]
        < 0.1
    )


def test_bias_reflects_population_class_priors(spark):
    model = quality.fit_quality_model(
        pa.array(["same"] * 20), [0, 1] * 10, {0: 100, 1: 900}
    )
    assert _score_texts(spark, model, ["same"]) == pytest.approx([0.9], abs=0.02)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = _train(spark, [(1, "words")] if labels else [], labels)
    assert _score_texts(spark, model, ["other", None]) == [score, score]
    assert _score_texts(spark, model, []) == []
