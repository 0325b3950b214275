import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spendcurve.llm.packing import (
    CAPACITIES,
    pack_best_fit,
    pack_documents,
    pack_tokens,
)
from spendcurve.llm.queries import packed_sequences
from spendcurve.llm.tables import read_corpus
from spendcurve.llm.tokens import token_ids
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support.compare import assert_rows
from tests.support.datasets import sample_dir
from tests.support.naive import group


def assert_valid_layout(layout, rows, capacities=CAPACITIES):
    max_capacity = max(capacities)
    sizes = [(row[0], len(split_words(row[1]))) for row in rows]
    chunks = [
        (doc_id, start, min(max_capacity, n - start))
        for doc_id, n in sizes
        for start in range(0, n, max_capacity)
    ]
    assert Counter((row.doc_id, row.start, row.length) for row in layout) == Counter(
        chunks
    )
    for sequence in group(layout, "sequence_id").values():
        used = 0
        for chunk in sorted(sequence, key=lambda chunk: chunk.offset):
            assert chunk.offset == used
            used += chunk.length
        expected_capacity = min(size for size in capacities if size >= used)
        assert {(chunk.used, chunk.capacity) for chunk in sequence} == {
            (used, expected_capacity)
        }


def test_best_fit_picks_tightest_sequence_and_shrinks_last_sequence():
    layout = pack_best_fit(np.array([7, 5, 4, 1, 4]), {4: 6, 10: 11})
    assert layout["sequence_id"].tolist() == [0, 1, 1, 1, 2]
    assert layout["capacity"].tolist() == [10, 10, 10, 10, 4]


def test_new_sequence_uses_capacity_with_lowest_cost_per_token():
    lengths = np.array([3, 3, 3])
    assert pack_best_fit(lengths, {4: 4, 10: 20})["sequence_id"].tolist() == [0, 1, 2]
    assert pack_best_fit(lengths, {4: 4, 10: 9})["sequence_id"].tolist() == [0, 0, 0]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1), st.tuples(*[st.integers(1, 30)] * 3))
def test_best_fit_matches_brute_force(lengths, cost_values):
    costs = dict(zip((5, 12, 20), cost_values))
    free_space = []
    layout = pack_best_fit(np.array(lengths), costs)
    for length, sequence_id in zip(lengths, layout["sequence_id"]):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            assert free_space[sequence_id] == min(candidates)
        else:
            assert sequence_id == len(free_space)
            free_space.append(
                min((c for c in costs if c >= length), key=lambda c: costs[c] / c)
            )
        free_space[sequence_id] -= length
    for used, capacity in zip(layout["used"], layout["capacity"]):
        assert capacity >= used and costs[capacity] == min(
            costs[c] for c in costs if c >= used
        )


def test_packs_entire_sample_with_high_utilization(spark):
    layout = packed_sequences(spark, sample_dir("sf0.01")).collect()
    assert_valid_layout(
        layout, read_corpus(spark, sample_dir("sf0.01"), "documents").collect()
    )
    total_capacity = sum({row.sequence_id: row.capacity for row in layout}.values())
    assert sum(row.length for row in layout) > 0.99 * total_capacity


def test_packing_edge_cases_is_independent_of_row_order(spark):
    rows = make_edge_case_rows() + [(n, "tie " * 100) for n in range(30)]
    layout = pack_documents(documents(spark, rows), pieces_per_shard=10).collect()
    assert_valid_layout(layout, rows)
    assert_rows(
        pack_documents(documents(spark, rows[::-1], 1), pieces_per_shard=10), layout
    )


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(1, 9)] * 600 + [
        (n, random.Random(n).randint(-3, 40)) for n in range(2, 600)
    ]
    docs = spark.createDataFrame(rows, "doc_id INT, n_tokens INT")
    layout = pack_documents(
        docs, {64: 1.0}, col("n_tokens"), pieces_per_shard=100
    ).collect()
    assert sum(row.length for row in layout) == sum(max(size, 0) for _, size in rows)
    assert max(Counter(row.sequence_id >> 32 for row in layout).values()) < 150


def test_packed_tokens_decode_to_original_texts(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = dict(
        enumerate(
            [row[1] for row in make_edge_case_rows()] + ["spelt out: <|endoftext|>"]
        )
    )
    packed = pack_tokens(
        documents(spark, texts.items()), token_ids(path), padding=-1
    ).collect()
    chunks = []
    for row in packed:
        used = sum(chunk.length for chunk in row.pieces)
        assert len(row.tokens) in CAPACITIES and set(row.tokens[used:]) <= {-1}
        chunks += [
            (doc_id, start, row.tokens[offset : offset + length])
            for offset, doc_id, start, length in row.pieces
        ]
    decode = Tokenizer.from_file(path).decode
    chunks_by_doc = group(sorted(chunks), lambda chunk: chunk[0])
    decoded = {
        doc_id: decode([token for *_, ids in doc_chunks for token in ids])
        for doc_id, doc_chunks in chunks_by_doc.items()
    }
    assert decoded == {doc_id: text for doc_id, text in texts.items() if text}


def test_accepts_empty_input_and_rejects_empty_costs(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="costs"):
        pack_documents(documents(spark, []), {})
