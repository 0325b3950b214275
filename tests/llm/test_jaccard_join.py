import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spendcurve.llm import jaccard_join, minhash
from spendcurve.llm.components import connected_components
from spendcurve.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from spendcurve.llm.queries import NEAR_COPIES_SQL, near_copies
from spendcurve.sources.outputs import create_empty_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support.compare import assert_rows
from tests.support.datasets import sample_dir


def _shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def _expected_rows(rows):
    sets = [_shingles(row[1]) for row in rows]
    adjacency = [
        {j for j, b in enumerate(sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in sets
    ]
    for row, neighbours in zip(rows, adjacency):
        members = neighbours
        while (
            expanded := set().union(*(adjacency[member] for member in members))
        ) != members:
            members = expanded
        keep_id = min(
            (rows[m][0] for m in members if rows[m][0] is not None), default=None
        )
        yield row[0], keep_id, len(members), len(neighbours) - 1, row[0] == keep_id


def _apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_near_copies_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_COPIES_SQL)
        result = near_copies(spark, sample_dir())
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_large_cluster_chain_and_edge_cases_match_brute_force(spark, many_tasks):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 9999]
    rows += [
        (n, _apply_random_edits(generate_text("hot", 150), n, n % 4))
        for n in range(120)
    ]
    chain = generate_text("chain", 400).split()
    rows += [(299 - n, " ".join(chain[8 * n : 8 * n + 100])) for n in range(30)]
    distinct_words = [f"w{n}" for n in range(15)]
    # A set of 10 shingles, with subsets of 8 (exactly at the threshold) and 6 (below it).
    rows += [(300 + n, " ".join(distinct_words[:n])) for n in (14, 12, 10)]
    rows += [
        (400, "Two  WORDS"),
        (401, "two words"),
        (None, "two words"),
        (402, "two words more"),
    ]
    docs = documents(spark, rows)
    expected = list(_expected_rows(rows))
    assert_rows(find_near_duplicates(docs, block_nodes=8), expected)

    deduped = drop_near_duplicates(docs).collect()
    assert set(deduped) <= set(docs.collect())
    assert len(deduped) == round(sum(1 / row[2] for row in expected))
    assert {row.doc_id for row in deduped} == {row[1] for row in expected}


def test_nodes_sharing_many_large_buckets_are_paired_once(spark):
    bands = "transform(sequence(0L, 35L), b -> shiftleft(b, 56) + IF((id + b) % 5 = 0, id + 1, 0))"
    nodes = spark.range(400).selectExpr(
        "id AS node", "100 AS n_shingles", f"{bands} AS bands"
    )
    buckets = jaccard_join._find_candidate_buckets(nodes)
    components = create_empty_df(spark, "node LONG, root LONG")
    tiles = jaccard_join._assign_tiles(
        jaccard_join._bucket_members(buckets, components, 36, 50), 50
    )
    sizes = [size for _, size in tiles.groupBy("tile").count().collect()]
    assert (len(sizes), sum(sizes)) == (8 * 9 // 2, 8 * 400) and max(sizes) < 150


def test_long_texts_are_compared_without_truncation(spark):
    prefix, suffix, other_suffix = (generate_text(n, 40_000) for n in range(3))
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, _apply_random_edits(f"{prefix} {suffix}", 0, 50)),
        (3, f"{prefix} {other_suffix}"),
    ]
    assert_rows(find_near_duplicates(documents(spark, rows)), _expected_rows(rows))


def _make_signature_pairs(n_shared, n_unique, count):
    """Return MinHash signatures for random set pairs, plus each pair's left and right index."""
    values = np.random.default_rng(0).integers(
        2**64, size=(count, n_shared + 2 * n_unique), dtype="u8"
    )
    sets = [*values[:, : n_shared + n_unique], *values[:, n_unique:]]
    bands = np.ascontiguousarray(
        minhash.compute_signatures(sets, minhash.SimilarityConfig()).T
    )
    return bands, np.arange(count), count + np.arange(count)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    allowed_diffs = minhash.SimilarityConfig().allowed_differences()
    first_band = np.zeros(6000, np.int8)
    bands, left, right = _make_signature_pairs(80, 10, 3000)
    assert (bands[:, left] == bands[:, right]).mean() == pytest.approx(0.8**5, abs=0.01)
    assert (bands[:, left] == bands[:, right]).any(axis=0).all()
    assert (
        len(minhash.prune_pairs(bands, left, right, first_band, allowed_diffs)[0])
        == 3000
    )
    bands, left, right = _make_signature_pairs(20, 40, 3000)
    assert (
        len(minhash.prune_pairs(bands[:10], left, right, first_band, allowed_diffs)[0])
        < 3
    )


def test_posterior_matches_beta_distribution():
    # With a uniform prior, n matches and no mismatches give P(similarity > t) = 1 - t**(n + 1).
    assert minhash.SimilarityConfig().posterior(10, 0) == pytest.approx(
        1 - 0.8**11, abs=0.005
    )


def test_shingle_set_sizes_match_reference():
    texts = ["", "a", "a b c d e", "a " * 50, generate_text(1, 500), "É é " * 9]
    sizes = [len(shingles) for shingles in minhash.shingle_sets(pa.array(texts), 5)]
    assert sizes == [len(_shingles(text)) for text in texts]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 199)), (500, 500)]
    result = connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))
    assert_rows(
        result, [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 200)]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_dedup_finds_near_threshold_matches_in_large_buckets(spark):
    rows = [
        (n, _apply_random_edits(generate_text(n % 2, 120), n, 1 + n % 5 // 2))
        for n in range(240)
    ]
    deduped = drop_near_duplicates(documents(spark, rows), block_nodes=4).collect()
    cluster_ids = {row[1] for row in _expected_rows(rows)}
    assert (
        sorted(row.doc_id for row in deduped) == sorted(cluster_ids)
        and 20 < len(cluster_ids) < 200
    )


def test_dedup_scales_linearly_on_dominant_cluster(spark, monkeypatch):
    def make_edited_row(doc_id, positions):
        return doc_id, " ".join(
            f"w{doc_id}" if i in positions else word for i, word in enumerate(words)
        )

    def link_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_link(tiles, *args)

    words = generate_text("group", 200).split()
    n_copies = 1200
    block_nodes = 16
    rows = [
        make_edited_row(doc_id, {doc_id % 200}) for doc_id in range(10, 10 + n_copies)
    ]
    # Doc 1 matches only one copy. Docs 2 and 3 share buckets with many but are below the threshold.
    rows += [
        (1, f"{rows[90][1]} {generate_text('tail', 47)}"),
        (4, generate_text("stranger", 200)),
    ]
    rows += [make_edited_row(doc_id, range(5 * doc_id, 200, 33)) for doc_id in (2, 3)]
    tile_row_counts = []
    original_link = jaccard_join._link
    monkeypatch.setattr(jaccard_join, "_link", link_spy)
    deduped = drop_near_duplicates(documents(spark, rows), block_nodes=block_nodes)
    assert sorted(row.doc_id for row in deduped.collect()) == [1, 2, 3, 4]
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) <= len(rows) * (
        jaccard_join.INITIAL_BUCKETS_PER_NODE + 36 + 1
    )
