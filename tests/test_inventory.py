"""Tests for shared inventory allocation against an independently computed upper bound."""

import numpy as np
import pytest

from spendcurve.modelling import inventory
from spendcurve.plans import variants
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row

LINES_SCHEMA = "advertiser_id LONG, channel STRING, coef DOUBLE, current_spend DOUBLE"


def _assert_optimal(rows):
    """Check budget and supply limits, then compare revenue with a coordinate descent dual bound."""
    advertisers, channels, coefs, current, spends, totals = map(np.array, zip(*rows))
    group_ids = [
        np.unique(keys, return_inverse=True)[1] for keys in (advertisers, channels)
    ]
    limits = [np.bincount(ids, current) for ids in group_ids]
    revenue = coefs @ np.log1p(spends)
    assert (
        totals == pytest.approx(revenue)
        and spends.min() >= 0
        and not spends[coefs == 0].any()
    )
    for ids, limit in zip(group_ids, limits):
        assert (np.bincount(ids, spends) - limit <= 1e-9 * np.maximum(limit, 1)).all()

    prices = [np.zeros(len(limit)) for limit in limits]

    def compute_demand():
        return np.maximum(
            coefs / (prices[0][group_ids[0]] + prices[1][group_ids[1]]) - 1, 0
        )

    for _ in range(3000):
        for n, (ids, limit) in enumerate(zip(group_ids, limits)):
            low = np.full(len(limit), 1e-20)
            high = np.full(len(limit), 1e20)
            for _ in range(45):
                prices[n] = np.sqrt(low * high)
                over_limit = np.bincount(ids, compute_demand()) > limit
                low = np.where(over_limit, prices[n], low)
                high = np.where(over_limit, high, prices[n])
        slack = [
            limit - np.bincount(ids, compute_demand())
            for ids, limit in zip(group_ids, limits)
        ]
        bound = (
            coefs @ np.log1p(compute_demand())
            + prices[0] @ slack[0]
            + prices[1] @ slack[1]
        )
        if bound <= revenue * (1 + 1e-6) + 1e-9:
            return
    pytest.fail(f"the plan earns {revenue}, but up to {bound} may be possible")


def test_plan_covers_every_model_and_is_optimal(spark, data):
    result = variants.shared_inventory_allocation(spark, data.dir)
    expected = [
        (key, *row)
        for key, model in data.models.items()
        for row in zip(
            model.channels, model.coefs, np.maximum(model.spend.mean(axis=0), 0)
        )
    ]
    assert_rows(result.drop("spend", "total_revenue"), expected, 2)
    if expected:
        _assert_optimal(result.collect())


def test_reallocates_inventory_to_advertisers_with_higher_returns(spark):
    rows = [
        (1, "A", 9.0, 10.0),
        (1, "B", 1.0, 10.0),
        (2, "A", 1.0, 10.0),
        (2, "B", 9.0, 10.0),
    ]
    rows += [(3, "A", 5.0, 0.0), (4, "C", 0.0, 7.0), (4, "D", 3.0, 0.0)]
    plan_df, reason = inventory.allocate_shared_inventory(
        spark.createDataFrame(rows, LINES_SCHEMA), ["advertiser_id"]
    )
    expected = [
        (*row[:2], spend) for row, spend in zip(rows, [18.8, 1.2, 1.2, 18.8, 0, 0, 0])
    ]
    assert reason is None
    assert_rows(plan_df.select("advertiser_id", "channel", "spend"), expected, 2, 1e-4)


def test_plan_is_optimal_with_skewed_advertiser_sizes_and_rare_channels(
    spark, monkeypatch
):
    monkeypatch.setattr(inventory, "COUPLED_CHANNELS", 6)
    rng, rows = np.random.default_rng(0), []
    for key, scale in enumerate(rng.lognormal(4, 2.5, 60)):
        for channel in [*rng.permutation(list("ABCDEF"))[:3], f"own {key}"]:
            coef, current = scale * rng.lognormal(0, 1, 2) * (rng.random(2) < 0.85)
            rows.append((key, str(channel), float(coef), float(current)))
    plan_df, reason = inventory.allocate_shared_inventory(
        spark.createDataFrame(rows, LINES_SCHEMA), ["advertiser_id"]
    )
    assert reason is None
    _assert_optimal(plan_df.collect())


def test_returns_no_plan_when_solver_does_not_converge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inventory, "MAX_PASSES", 2)
    records = [("A", "1", "9"), ("A", "9", "9"), ("B", "500", "-1")]
    rows = [
        make_campaign_row(f"2024-01-0{n}", *record)
        for n, record in enumerate(records, start=1)
    ]
    Dataset.write(tmp_path, campaigns=rows)
    assert variants.shared_inventory_allocation(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).isEmpty()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/no_plan"), [("accuracy_not_reached",)]
    )
