import bisect
import statistics

import numpy as np
import pytest

from spendcurve.plans import profiles
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row, sample_dir


@pytest.fixture(scope="module")
def larger_data():
    """Return a sample with enough advertisers and facts to measure statistical quality."""
    return Dataset(sample_dir("sf0.01"))


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    values_by_key = {
        (channel, measure): sorted(float(getattr(fact, measure)) for fact in facts)
        for channel, facts in naive.group(data.facts, "channel").items()
        for measure in ("cost", "roi")
    }
    result = profiles.approx_cost_roi_quantiles(spark, data.dir)
    percentiles = (5, 25, 50, 75, 95, 99)
    expected = [
        (*key, pct, len(values))
        for key, values in values_by_key.items()
        for pct in percentiles
    ]
    assert_rows(result.drop("estimate"), expected)
    for channel, measure, pct, n, estimate in result.collect():
        values, tolerance = values_by_key[channel, measure], 0.005 * n + 1
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= pct * n / 100 <= max_rank + tolerance
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    groups = naive.group(
        data.facts, "channel", lambda fact: fact.period.isoformat()[:7]
    )
    groups |= naive.group(data.facts, "channel", lambda fact: "all")
    rows = profiles.approx_active_campaigns(spark, data.dir).collect()
    expected_counts = [(*key, len(facts)) for key, facts in groups.items()]
    assert sorted(row[:3] for row in rows) == sorted(expected_counts)
    for row in rows:
        for estimate, field in zip(row[3:], ("campaign_id", "advertiser_id")):
            exact = len({getattr(fact, field) for fact in groups[row[:2]]} - {None})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def _expected_channel_mixes(data):
    table = naive.pivot_facts(data.facts, when="advertiser_id")
    spends = zip(table.periods, np.maximum(table.spend, 0))
    return {key: spend / spend.sum() for key, spend in spends if spend.any()}


def _distances(points, centroids):
    return np.linalg.norm(points[:, None] - np.array(centroids), axis=2)


def _check_clusters(spark, data):
    mixes = _expected_channel_mixes(data)
    rows = profiles.spend_mix_clusters(spark, data.dir).collect()
    assert sorted(row.advertiser_id for row in rows) == sorted(mixes)
    if rows:
        points = np.array([mixes[row.advertiser_id] for row in rows])
        labels = np.array([row.cluster_no for row in rows])
        assert set(labels) == set(
            range(min(6, len(np.unique(points.round(12), axis=0))))
        )
        centroids = [
            points[labels == label].mean(axis=0) for label in sorted(set(labels))
        ]
        distances = _distances(points, centroids)
        assigned_distances = distances[np.arange(len(rows)), labels]
        np.testing.assert_allclose(
            [row.distance for row in rows], assigned_distances, atol=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1) + 0.001) >= 0.99
    return sum(row.distance**2 for row in rows)


def test_clusters_are_consistent(spark, data):
    _check_clusters(spark, data)


@pytest.mark.parametrize("n_mixes", [1, 6, 7])
def test_no_empty_clusters_with_few_distinct_mixes(spark, tmp_path, n_mixes):
    rows = [
        make_campaign_row(
            "2024-01-01", channel, f"{cost * (key + 1)}", "1", advertiser_id=key
        )
        for key in range(200)
        for channel, cost in (("A", 1000), ("B", 1 + min(key, n_mixes - 1) ** 4))
    ]
    _check_clusters(spark, Dataset.write(tmp_path, campaigns=rows))


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, larger_data):
    points = np.array(list(_expected_channel_mixes(larger_data).values()))
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(200):
        centroids = rng.choice(points, 6, replace=False)
        for _ in range(30):
            labels = _distances(points, centroids).argmin(axis=1)
            centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
        inertias.append((_distances(points, centroids).min(axis=1) ** 2).sum())
    assert _check_clusters(spark, larger_data) <= 1.15 * min(inertias)


def _is_held_out(fact):
    return fact.period.day in (10, 20, 30)


def test_imputation_covers_missing_roi_and_holdout_rows(spark, data):
    expected = [
        (fact, "holdout", fact.roi) for fact in filter(_is_held_out, data.facts)
    ]
    parsed = map(naive.parse, data.campaigns)
    expected += [
        (row, "missing", None) for row in parsed if row.reason == "missing_roi"
    ]
    result = profiles.missing_roi_imputation(spark, data.dir)
    assert_rows(
        result.filter("predicted_roi BETWEEN -1 AND 1e300").drop("predicted_roi"),
        [
            (r.record_id, r.advertiser_id, r.period, r.channel, r.cost, *rest)
            for r, *rest in expected
        ],
    )


def test_imputation_beats_median_baseline_on_holdout(spark, larger_data):
    training_facts = [fact for fact in larger_data.facts if not _is_held_out(fact)]
    groups = {
        None: training_facts,
        **naive.group(training_facts, "advertiser_id", "channel"),
    }
    medians = {
        key: float(statistics.median(f.roi for f in facts))
        for key, facts in groups.items()
    }
    result = profiles.missing_roi_imputation(spark, larger_data.dir)
    rows = result.filter("kind = 'holdout'").collect()
    baseline = [
        medians.get((row.advertiser_id, row.channel), medians[None]) for row in rows
    ]
    actual, predicted = np.array([row[-2:] for row in rows]).T
    assert len(rows) > 1000
    assert np.abs(predicted - actual).mean() <= np.abs(baseline - actual).mean()


def test_imputation_does_not_leak_holdout_roi(spark, tmp_path):
    holdout_rows = [
        make_campaign_row(f"2024-01-{day}", "A", "1", "99") for day in (10, 20, 30)
    ]
    holdout_only_df = profiles.missing_roi_imputation(
        spark, Dataset.write(tmp_path, campaigns=holdout_rows).dir
    )
    assert_rows(holdout_only_df.select("predicted_roi"), [(0.0,)] * 3)
    training_row = make_campaign_row("2024-01-11", "B", "1", "2", advertiser_id=2)
    Dataset.write(tmp_path, campaigns=[*holdout_rows, training_row])
    with_training_df = profiles.missing_roi_imputation(spark, str(tmp_path))
    assert_rows(with_training_df.selectExpr("round(predicted_roi, 2)"), [(2.0,)] * 3)
