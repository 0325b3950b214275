"""Compare scenario jobs to bisection and greedy search, with scenarios split across partitions."""

import heapq
import math

import numpy as np
import pytest

from spendcurve.plans import scenarios
from tests.support import naive
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def _iter_scenario_inputs(data):
    channels = naive.group(data.scenario_channels, "scenario_id")
    for scenario in data.scenarios:
        rows = sorted(
            channels.get(scenario.scenario_id, []), key=lambda row: row.channel
        )
        yield scenario, rows, np.array(
            [max(row.assumed_coef or 0.0, 0.0) for row in rows]
        )


def _iter_budgeted_scenarios(data):
    for scenario, rows, coefs in _iter_scenario_inputs(data):
        if rows and naive.get_budget(scenario) >= 0:
            yield scenario.scenario_id, naive.get_budget(scenario), rows, coefs


def test_scenario_allocation(spark, data):
    expected = [
        (scenario_id, row.channel, spend, budget / len(rows))
        for scenario_id, budget, rows, coefs in _iter_budgeted_scenarios(data)
        for row, spend in zip(rows, naive.split(coefs, budget))
    ]
    result = scenarios.scenario_allocation(spark, data.dir)
    assert_rows(result, expected, 2)
    assert_rows(
        result.filter("optimal_spend = 0"),
        [row for row in expected if row[2] < 1e-12],
        2,
    )


def test_scenario_gain(spark, data):
    expected, equal_coef_ids = [], set()
    for scenario_id, budget, rows, coefs in _iter_budgeted_scenarios(data):
        plan = naive.allocate_budget(coefs, budget)
        revenues = plan.revenue, plan.even_revenue
        rois = [revenue / budget if budget else None for revenue in revenues]
        n_funded = (plan.optimal > 1e-6).sum()
        expected.append((scenario_id, len(rows), n_funded, *revenues, plan.gain, *rois))
        if np.ptp(coefs) == 0:
            equal_coef_ids.add(scenario_id)
    result = scenarios.scenario_gain(spark, data.dir)
    assert_rows(result, expected, 1)
    assert equal_coef_ids <= {
        row.scenario_id for row in result.filter("gain = 0").collect()
    }


def _min_spend_for_target(coefs, target):
    if target <= 0:
        return True, 0.0, 0
    level = naive.bisect_max_feasible(
        lambda v: coefs @ np.log(np.maximum(coefs * v, 1)) <= target
    )
    spends = np.maximum(coefs * level - 1, 0)
    if not coefs.any() or spends.sum() > 1e12:
        return False, None, None
    return True, spends.sum(), (spends > 1e-6).sum()


def test_budget_for_revenue_target(spark, data):
    expected = [
        (scenario.scenario_id, *_min_spend_for_target(coefs, scenario.revenue_target))
        for scenario, _, coefs in _iter_scenario_inputs(data)
        if scenario.revenue_target is not None
    ]
    assert_rows(scenarios.budget_for_revenue_target(spark, data.dir), expected, 1)


def _allocate_within_bounds(budget, rows, coefs):
    lower = np.array([max(row.min_spend or 0.0, 0.0) for row in rows])
    upper = np.array(
        [math.inf if row.max_spend is None else row.max_spend for row in rows]
    )
    if (lower > upper).any() or lower.sum() > budget + 1e-6:
        return [None] * len(rows)
    level = naive.bisect_max_feasible(
        lambda v: np.clip(coefs * v - 1, lower, upper).sum() <= budget
    )
    return np.clip(coefs * level - 1, lower, upper)


def test_min_max_allocation(spark, data):
    expected = [
        (scenario_id, row.channel, spend is not None, spend)
        for scenario_id, budget, rows, coefs in _iter_budgeted_scenarios(data)
        for row, spend in zip(rows, _allocate_within_bounds(budget, rows, coefs))
    ]
    assert_rows(scenarios.min_max_allocation(spark, data.dir), expected, 2)


def _allocate_with_group_caps(budget, rows, coefs):
    """Cap overspending groups and reallocate the remaining budget until no cap is exceeded."""
    group_names = {row.channel_group for row in rows}
    group_masks = [
        np.array([row.channel_group == name for row in rows]) for name in group_names
    ]
    spends, active, remaining_budget = np.zeros(len(rows)), coefs > 0, budget
    while active.any():
        spends[active] = naive.split(coefs[active], remaining_budget)
        over_cap = [
            mask for mask in group_masks if spends[mask & active].sum() > 0.4 * budget
        ]
        if not over_cap:
            break
        for mask in over_cap:
            spends[mask] = naive.split(coefs[mask], 0.4 * budget)
            active, remaining_budget = active & ~mask, remaining_budget - 0.4 * budget
    return spends


def test_group_capped_allocation(spark, data):
    expected = [
        (scenario_id, row.channel, row.channel_group, spend)
        for scenario_id, budget, rows, coefs in _iter_budgeted_scenarios(data)
        for row, spend in zip(rows, _allocate_with_group_caps(budget, rows, coefs))
    ]
    result = scenarios.group_capped_allocation(spark, data.dir)
    assert_rows(result, expected, 2)
    assert_rows(
        result.filter("spend = 0"), [row for row in expected if row[3] < 1e-12], 2
    )


def _allocate_lots_greedily(budget, coefs):
    n_lots = int(budget // 100)
    lots = [0] * len(coefs)
    if not coefs.any():
        return [len(range(idx, n_lots, len(coefs))) for idx in range(len(coefs))]

    def make_heap_entry(idx):
        return (
            -coefs[idx] * math.log((101 + 100 * lots[idx]) / (1 + 100 * lots[idx])),
            idx,
        )

    gain_heap = sorted(map(make_heap_entry, range(len(coefs))))
    for _ in range(n_lots):
        best_idx = gain_heap[0][1]
        lots[best_idx] += 1
        heapq.heapreplace(gain_heap, make_heap_entry(best_idx))
    return lots


def test_whole_lot_allocation(spark, data):
    expected = [
        (scenario_id, row.channel, lots, coef * math.log1p(100 * lots))
        for scenario_id, budget, rows, coefs in _iter_budgeted_scenarios(data)
        for row, coef, lots in zip(rows, coefs, _allocate_lots_greedily(budget, coefs))
    ]
    assert_rows(scenarios.whole_lot_allocation(spark, data.dir), expected, 2)
