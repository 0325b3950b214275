import subprocess
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle

import corpus_pipeline
from spendcurve.llm import (
    exact_dedup,
    extraction,
    jaccard_join,
    language,
    substring_dedup,
)
from spendcurve.llm.arrays import rebatch_by_key
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import assert_valid_layout


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(n, 600, languages[n % 3]), languages[n % 3], f"s{n % 4}")
        for n in range(60)
    ]
    rows_to_drop = [
        (100, " ".join(generate_text(100, 30, lang) for lang in languages), None, "s0"),
        (101, clean_rows[1][1].replace(" ", "  "), "bb", "s0"),
        (102, clean_rows[2][1] + " тони", "cc", "s1"),
    ]
    docs = documents(spark, clean_rows + rows_to_drop + make_edge_case_rows()[:-1])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    layout = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stages = [docs] + [
        spark.read.parquet(f"{tmp_path}/out/{n}") for n, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    stage_rows = [Counter(stage.collect()) for stage in stages[:-1]]
    dropped_ids = [
        sorted(row.doc_id for row in (a - b).elements())
        for a, b in zip(stage_rows, stage_rows[1:4])
    ]
    assert dropped_ids == [[100, 901, 902, 903, 904], [101, 906], [102]]
    assert set(stage_rows[4]) <= set(stage_rows[3]) and set(stage_rows[4].values()) == {
        1,
        2,
    }
    assert_valid_layout(layout, list(stage_rows[4].elements()))


def test_language_stage_keeps_prose_when_corpus_is_unlabelled(spark):
    rows = [
        (1, generate_text(1, 40)),
        (2, generate_text(2, 40, "cc")),
        (3, "12 + 34"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    filtered_docs = corpus_pipeline.identify_languages(spark, docs, "unused")
    assert filtered_docs.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [1, 2]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_rebatch_by_key_splits_only_at_group_boundaries():
    keys = [0] * 7 + [1, 2, 3, 4, 5] + [6] * 9 + [7]
    batches = [
        pa.record_batch({"key": keys[i : i + 4]}) for i in range(0, len(keys), 4)
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 24)
    ]
    assert rebatched == [[0] * 7, [1, 2, 3], [4, 5] + [6] * 9, [7]]


def test_executor_code_unpickles_without_package_installed(tmp_path):
    kernels = [
        exact_dedup._merge_reduce_side,
        extraction.Extractor,
        jaccard_join._compute_sketches,
        jaccard_join._verify_tiles,
        language.LanguageModel,
        substring_dedup._search_shards,
    ]
    script = "import pickle, sys; sys.modules['spendcurve'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(kernels)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
