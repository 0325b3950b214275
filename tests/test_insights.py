import math
import statistics
from collections import defaultdict

import numpy as np

from spendcurve.plans import history, insights
from tests.support import naive
from tests.support.compare import assert_rows


def test_log_feature_grid(spark, data):
    expected = []
    for key, facts in naive.group(data.facts, "advertiser_id").items():
        pivoted = naive.pivot_facts(facts)
        for period, spends, revenue in zip(pivoted.periods, pivoted.spend, pivoted.y):
            for channel, spend in zip(pivoted.channels, spends):
                log_spend = math.log1p(spend) if spend > -1 else None
                expected.append(
                    (key, period, channel, f"Log_{channel}", spend, log_spend, revenue)
                )
    assert_rows(history.log_feature_grid(spark, data.dir), expected, 3)


def test_fitted_revenue(spark, data):
    expected = [
        (key, period, revenue, incremental, fitted)
        for key, m in data.models.items()
        for period, revenue, incremental, fitted in zip(
            m.periods, m.y, m.z @ m.coefs, m.fitted
        )
    ]
    assert_rows(insights.fitted_revenue(spark, data.dir), expected, 2)


def test_revenue_anomalies(spark, data):
    expected = []
    for key, model in data.models.items():
        rmse = naive.rmse(model.y - model.fitted)
        for period, revenue, fitted in zip(model.periods, model.y, model.fitted):
            if abs(revenue - fitted) > max(3 * rmse, 0.01):
                expected.append(
                    (key, period, revenue, fitted, (revenue - fitted) / rmse)
                )
    assert_rows(insights.revenue_anomalies(spark, data.dir), expected, 2)


def test_revenue_decomposition(spark, data):
    expected = []
    for key, model in data.models.items():
        coefs = dict(zip(model.channels, model.coefs))
        for month, facts in naive.group(model.facts, naive.month).items():
            baseline = model.intercept * len(naive.group(facts, "period"))
            for channel, channel_facts in naive.group(facts, "channel").items():
                spends = [
                    naive.total(cell, "cost")
                    for cell in naive.group(channel_facts, "period").values()
                ]
                modelled = coefs[channel] * sum(map(math.log1p, spends))
                reported = naive.total(channel_facts, "revenue")
                expected.append(
                    (key, month, channel, sum(spends), reported, modelled, baseline)
                )
    assert_rows(insights.revenue_decomposition(spark, data.dir), expected, 3)


def test_budget_sweep(spark, data):
    expected = []
    for key, model in data.models.items():
        for budget in (10**power for power in range(1, 7)):
            plan = naive.allocate_budget(model.coefs, budget)
            metrics = (plan.optimal > 1e-6).sum(), (
                model.coefs / (1 + plan.optimal)
            ).max()
            expected.append((key, budget, plan.revenue, plan.even_revenue, *metrics))
    assert_rows(insights.budget_sweep(spark, data.dir), expected, 2)


def test_channel_saturation(spark, data):
    expected = []
    for key, model in data.models.items():
        for channel, coef, spends in zip(model.channels, model.coefs, model.spend.T):
            avg_spend = spends[spends > 0].mean() if spends.max() > 0 else 0.0
            break_even = max(coef - 1, 0.0)
            expected.append(
                (
                    key,
                    channel,
                    avg_spend,
                    coef / (1 + avg_spend),
                    break_even,
                    avg_spend > break_even,
                )
            )
    assert_rows(insights.channel_saturation(spark, data.dir), expected, 2)


def test_reallocation_vs_history(spark, data):
    expected = []
    for key, model in data.models.items():
        current = np.maximum(model.spend.mean(axis=0), 0)
        optimal = naive.split(model.coefs, current.sum())
        columns = (
            current,
            optimal,
            model.coefs * np.log1p(current),
            model.coefs * np.log1p(optimal),
        )
        expected += [(key, *row) for row in zip(model.channels, *columns)]
    assert_rows(insights.reallocation_vs_history(spark, data.dir), expected, 2)


def _allocate_within_bounds(coefs, budget, lower, upper):
    def compute_spends(level):
        return np.clip(coefs * level - 1, lower, upper)

    return compute_spends(
        naive.bisect_max_feasible(lambda level: compute_spends(level).sum() <= budget)
    )


def test_gradual_reallocation(spark, data):
    expected = []
    for key, model in data.models.items():
        by_channel = naive.group(model.facts, "channel")
        totals = [
            float(naive.total(by_channel[channel], "cost"))
            for channel in model.channels
        ]
        current = np.maximum(totals, 0) / model.n
        optimal = _allocate_within_bounds(
            model.coefs, current.sum(), 0.7 * current, 1.3 * current
        )
        assert model.coefs @ np.log1p(optimal) >= model.coefs @ np.log1p(current) * (
            1 - 1e-12
        )
        columns = (
            current,
            optimal,
            model.coefs * np.log1p(current),
            model.coefs * np.log1p(optimal),
        )
        expected += [(key, *row) for row in zip(model.channels, *columns)]
    assert_rows(insights.gradual_reallocation(spark, data.dir), expected, 2)


def test_period_allocation_regret(spark, data):
    expected = []
    for key, model in data.models.items():
        for period, spends in zip(model.periods, np.maximum(model.spend, 0)):
            optimal_revenue = naive.allocate_budget(model.coefs, spends.sum()).revenue
            expected.append(
                (
                    key,
                    period,
                    spends.sum(),
                    model.coefs @ np.log1p(spends),
                    optimal_revenue,
                )
            )
    assert_rows(insights.period_allocation_regret(spark, data.dir), expected, 2)


def test_industry_mroi_benchmark(spark, data, many_tasks):
    groups, expected = defaultdict(dict), []
    for key, model in data.models.items():
        for channel, coef in zip(model.channels, model.coefs):
            groups[channel, data.industries[key]][key] = coef / 101
    for group_key, peers in groups.items():
        median = statistics.median(peers.values())
        rounded = np.round(list(peers.values()), 6)
        for (key, mroi), rounded_mroi in zip(peers.items(), rounded):
            expected.append(
                (
                    key,
                    *group_key,
                    mroi,
                    len(peers),
                    median,
                    1 + (rounded > rounded_mroi).sum(),
                )
            )
    assert_rows(insights.industry_mroi_benchmark(spark, data.dir), expected, 2)
