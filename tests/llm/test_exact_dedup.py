import hashlib
import re

import duckdb
import numpy as np

from spendcurve.llm import exact_dedup
from spendcurve.llm.exact_dedup import Bucket, HashIndex, compute_fingerprints
from spendcurve.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows
from tests.support.datasets import sample_dir
from tests.support.naive import group

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\t\r\n\x0b\x0cb",
    " a b",
    "a b ",
    "a\N{NO-BREAK SPACE}b",
    "A b",
    "a\nb",
]


def _group_by_normalized_text(rows):
    return group(rows, lambda row: re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""))


def _expected_rows(rows):
    for text, group_rows in _group_by_normalized_text(rows).items():
        keep_id = min(
            (row[0] for row in group_rows if row[0] is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (row[0], keep_id, len(group_rows), row[0] == keep_id, digest)
            for row in group_rows
        )


def test_exact_copies_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        path = f"{sample_dir('sf0.01')}/documents.parquet"
        connection.read_parquet(path).create_view("documents")
        expected = connection.sql(EXACT_COPIES_SQL)
        result = exact_copies(spark, sample_dir("sf0.01"))
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_deduplicates_edge_cases_and_whitespace_variants(spark, many_tasks):
    rows = (
        make_edge_case_rows()
        + list(enumerate(WHITESPACE_VARIANTS))
        + [(None, "a b")]
        + [(50, "hot")] * 700
    )
    docs = documents(spark, rows)
    assert_rows(exact_dedup.find_exact_duplicates(docs), _expected_rows(rows))
    deduped = exact_dedup.drop_exact_duplicates(docs).collect()
    assert set(deduped) <= set(docs.collect()) and len(deduped) == len(
        _group_by_normalized_text(rows)
    )
    expected_keys = {(row[0], row[4]) for row in _expected_rows(rows) if row[3]}
    assert {(row[0], row[4]) for row in _expected_rows(deduped)} == expected_keys


def test_grow_directory_doubles_and_splits_only_overflowing_buckets():
    directory = exact_dedup.grow_directory(
        [Bucket(0, 0)], np.array([6, 6, 1, 1, 1, 1, 1, 1]), 10
    )
    assert [slot[:2] for slot in directory] == [
        (0, 3),
        (1, 3),
        (1, 2),
        (1, 2),
        *[(1, 1)] * 4,
    ]


def test_hash_collisions_are_resolved_by_chaining(spark, tmp_path):
    rows = [(n, generate_text(n % 150, 5)) for n in range(600)]
    docs = documents(spark, rows)
    index = HashIndex(spark, str(tmp_path), bucket_bytes=2000, key_bits=2).insert(docs)
    assert index.entries().select("hash_key").distinct().count() == 4
    result = index.lookup(compute_fingerprints(docs)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_rows(result, [row[:3] for row in _expected_rows(rows)])


def test_reopened_index_grows_and_rewrites_only_affected_buckets(spark, tmp_path):
    batches = [
        [(n, generate_text(n, 20)) for n in range(100, 160)],
        [(1, generate_text(100, 20))],
        [(n, generate_text(n - 80, 20)) for n in range(200, 500)],
    ]
    index_v1 = HashIndex(spark, str(tmp_path), bucket_bytes=4000).insert(
        documents(spark, batches[0])
    )
    index_v2 = HashIndex.open(spark, index_v1.version).insert(
        documents(spark, batches[1])
    )
    assert (
        len(set(index_v2.directory) - set(index_v1.directory))
        == 1
        < len(set(index_v1.directory))
    )
    index_v3 = index_v2.insert(documents(spark, batches[2]))
    assert len(index_v3.directory) > len(index_v2.directory)

    entries = index_v3.entries().select("keep_id", "group_size", "text_sha256")
    assert_rows(
        entries, {(row[1], row[2], row[4]) for row in _expected_rows(sum(batches, []))}
    )
    bucket_sizes = index_v3.entries().groupBy("_metadata.file_path").sum("n_bytes")
    assert max(size for _, size in bucket_sizes.collect()) <= 4000
    assert HashIndex.open(spark, index_v1.version).entries().count() == 60


def test_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).isEmpty()
