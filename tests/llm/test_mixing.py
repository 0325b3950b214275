import math
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from spendcurve.llm import mixing
from spendcurve.llm.queries import source_mix, plan_standard_mixture
from spendcurve.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    get_final_plan,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows
from tests.support.datasets import sample_dir
from tests.support.naive import group


def _expected_targets(sizes):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]
    return targets


def _assert_meets_targets(result, rows):
    expected_docs = [(row[0], len(split_words(row[1])), row[3]) for row in rows]
    assert Counter((row.doc_id, row.size, row.source) for row in result) == Counter(
        expected_docs
    )
    sources = group(result, "source")
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in sources.items()
    }
    for name, target in _expected_targets(sizes).items():
        source_rows = sources[name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeat_counts = {row.taken / row.size for row in source_rows if row.size}
        assert repeat_counts <= {0, 1} or repeat_counts <= {1, 2}


def test_source_mix_meets_targets_without_python_udfs(spark):
    result = source_mix(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Pandas|Arrow", get_final_plan(result))
    rows = read_corpus(spark, sample_dir("sf0.01"), "documents").collect()
    _assert_meets_targets(result.collect(), rows)
    for source_rows in group(result.collect(), "source").values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= mixing.SHORT_DOC_WORDS / 2
        )


def test_duplicate_rows_are_sampled_as_separate_documents(spark, many_tasks):
    rows = [(1, "same words", "aa", "web")] * 300 + [
        (n, "a b", "aa", "web") for n in range(2, 302)
    ]
    docs = documents(spark, rows)
    doc_counts = Counter(
        row.doc_id
        for row in mixing.apply_mixture(docs, plan_standard_mixture(docs)).collect()
    )
    assert doc_counts.total() == 900 and 420 < doc_counts[1] < 480


def test_mixing_edge_cases_is_independent_of_row_order(spark, many_tasks):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 400), "aa", ["web", None, "Z"][n % 3]) for n in range(150)
    ]

    def build_mixture(docs):
        weight = mixing.round_robin_weights([3, 1, 2])
        return mixing.plan_mixture(
            docs, weight, 1.5, 2, block_words=500, blocks_per_shard=40
        )

    docs = documents(spark, rows)
    mixture = build_mixture(docs)
    report = mixture.documents.collect()
    schedule = mixture.schedule.collect()
    _assert_meets_targets(report, rows)
    assert_rows(build_mixture(documents(spark, rows[::-1], 1)).schedule, schedule)

    shards = group(schedule, "shard")
    assert len(shards) > 5
    for shard in shards.values():
        assert sorted(row.position for row in shard) == list(range(len(shard)))
        assert len({row.source for row in shard}) >= 3

    mixed = mixing.apply_mixture(docs, mixture)
    assert mixed.columns == docs.columns
    expected = [
        (row.doc_id, row.size)
        for row in report
        for _ in range(row.taken // (row.size or 1))
    ]
    actual = [(row.doc_id, len(split_words(row.text))) for row in mixed.collect()]
    assert Counter(actual) == Counter(expected)


def test_source_targets_handle_missing_weights_and_caps(spark):
    sizes = spark.createDataFrame(
        [("a", 10), ("b", 100), (None, 50)], "source STRING, source_size LONG"
    )
    weight = mixing.named_weights({"a": 5.0, None: 1.0})
    for scale, expected in [
        (0.25, [20, 0, 20]),
        (0.1, [40 / 3, 0, 8 / 3]),
        (9, [20, 0, 100]),
    ]:
        targets = mixing.compute_source_targets(sizes, weight, scale, 2).select(
            "source", "target"
        )
        assert_rows(targets, zip(["a", "b", None], expected), 1)


@pytest.mark.parametrize(
    ("total", "marked", "draws"), [(12, 5, 9), (3000, 1000, 1500), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    args = (lit(value).cast("long") for value in (total, marked, draws))
    samples = spark.range(4000).select(mixing.hypergeometric(*args, col("id")))
    counts = Counter(row[0] for row in samples.collect())
    expected_cdf = 0.0
    cumulative_count = 0
    for k in range(min(marked, draws) + 1):
        n_combinations = math.comb(marked, k) * math.comb(total - marked, draws - k)
        probability = n_combinations / math.comb(total, draws)
        expected_cdf = expected_cdf + probability
        cumulative_count = cumulative_count + counts[k]
        assert abs(cumulative_count / 4000 - expected_cdf) < 0.03 and (
            probability or not counts[k]
        )
    assert cumulative_count == 4000


def test_quotas_are_split_exactly_and_permutations_are_bijective(spark):
    quotas, n_shards = [9000, 0, 1, 2999, 4000], 1100
    sources = spark.createDataFrame(
        list(enumerate(quotas)), "source_number INT, quota LONG"
    )
    counts = mixing.split_quotas(sources, sum(quotas), n_shards, seed=1)
    slots = mixing._expand_slots(counts).collect()
    all_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted((row.source_number, row.slot) for row in slots) == all_blocks
    blocks = spark.createDataFrame(all_blocks, "source_number INT, block LONG")
    blocks = blocks.join(sources, "source_number")
    assert_rows(
        blocks.select("source_number", mixing._permute(blocks.block, seed=1)),
        all_blocks,
    )
    assert set(Counter(row.shard for row in slots).values()) == {14, 15}
    largest_source_counts = Counter(
        row.shard for row in slots if row.source_number == 0
    )
    variance = (
        sum(
            (largest_source_counts[shard] - 9000 / n_shards) ** 2
            for shard in range(n_shards)
        )
        / n_shards
    )
    assert variance == pytest.approx(16_000 / n_shards * 9 / 16 * 7 / 16, rel=0.15)


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    quotas, draws, n_trials = [2, 1, 0, 3, 2], 4, 6000
    population = lit(quotas).cast("array<bigint>")
    sample_col = mixing.multivariate_hypergeometric(
        population, lit(draws).cast("long"), col("id")
    )
    counts = Counter(
        tuple(row[0]) for row in spark.range(n_trials).select(sample_col).collect()
    )
    outcomes = [
        candidate
        for candidate in product(*(range(n + 1) for n in quotas))
        if sum(candidate) == draws
    ]
    assert set(counts) == set(outcomes)
    for outcome in outcomes:
        probability = math.prod(map(math.comb, quotas, outcome)) / math.comb(
            sum(quotas), draws
        )
        assert abs(counts[outcome] - n_trials * probability) < 4 * math.sqrt(
            n_trials * probability
        )


def test_split_quotas_handles_many_small_sources(spark):
    n_sources, n_shards = 21_000, 100
    sources = spark.range(n_sources).selectExpr(
        "int(id) AS source_number", "id % 3 AS quota"
    )
    counts = mixing.split_quotas(sources, n_sources, n_shards, seed=2).collect()
    blocks = [(row, row.start + n) for row in counts for n in range(row["count"])]
    all_blocks = [
        (source, block) for source in range(n_sources) for block in range(source % 3)
    ]
    assert sorted((row.source_number, block) for row, block in blocks) == all_blocks
    assert Counter(row.shard for row, _ in blocks) == dict.fromkeys(
        range(n_shards), 210
    )


def test_empty_input(spark):
    assert all(table.isEmpty() for table in plan_standard_mixture(documents(spark, [])))
