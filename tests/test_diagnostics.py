from datetime import date, timedelta
from itertools import combinations

import numpy as np

from spendcurve.plans import diagnostics
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row


def _models_with_long_history(data):
    return {key: model for key, model in data.models.items() if model.n >= 10}


def _compute_holdout_errors(model, holdout_mask, alpha=0.1):
    fit = naive.regress(model.z[~holdout_mask], model.y[~holdout_mask], alpha)
    return (
        fit,
        model.y[holdout_mask] - fit.intercept - model.z[holdout_mask] @ fit.coefs,
    )


def test_holdout_backtest(spark, data):
    expected = []
    for key, model in _models_with_long_history(data).items():
        holdout_mask = np.arange(model.n) >= model.n - model.n // 5
        fit, errors = _compute_holdout_errors(model, holdout_mask)
        baseline_rmse = naive.rmse(
            model.y[holdout_mask] - model.y[~holdout_mask].mean()
        )
        expected.append(
            (key, fit.n, holdout_mask.sum(), fit.r2, naive.rmse(errors), baseline_rmse)
        )
    assert_rows(diagnostics.holdout_backtest(spark, data.dir), expected, 1)


def test_penalty_cross_validation(spark, data):
    alphas = (0.1, 1.0, 10.0, 100.0, 1000.0)
    expected = []
    for key, model in _models_with_long_history(data).items():
        folds = [5 * np.arange(model.n) // model.n == fold for fold in range(5)]
        scores = [
            naive.rmse(
                np.hstack([_compute_holdout_errors(model, f, a)[1] for f in folds])
            )
            for a in alphas
        ]
        best_alpha = next(
            a for a, score in zip(alphas, scores) if score <= 1.000001 * min(scores)
        )
        for position, (alpha, score) in enumerate(zip(alphas, scores), start=1):
            expected.append((key, position, alpha, score, alpha == best_alpha))
    assert_rows(diagnostics.penalty_cross_validation(spark, data.dir), expected, 2)


def test_rolling_window_models(spark, data):
    windows = {}
    for key, facts in naive.group(data.facts, "advertiser_id").items():
        facts_by_month = naive.group(facts, naive.month)
        for end in facts_by_month:
            window_months = [m for m in facts_by_month if 0 <= (end - m).days <= 62]
            windows[key, end] = [
                fact for month in window_months for fact in facts_by_month[month]
            ]
    expected = [
        (*key, channel, coef, model.intercept, model.r2, model.n)
        for key, model in naive.fit_per_group(windows).items()
        for channel, coef in zip(model.channels, model.coefs)
        if model.n >= 10
    ]
    assert_rows(diagnostics.rolling_window_models(spark, data.dir), expected, 3)


def test_channel_drop_importance(spark, data):
    expected = [
        (
            key,
            channel,
            model.r2,
            naive.regress(np.delete(model.z, index, axis=1), model.y).r2,
        )
        for key, model in data.models.items()
        for index, channel in enumerate(model.channels)
        if model.n > 1
    ]
    result = diagnostics.channel_drop_importance(spark, data.dir)
    assert_rows(result, expected, 2)
    assert_rows(
        result.filter("r2_without = 0"), [row for row in expected if row[3] == 0], 2
    )


def test_allocation_stability(spark, data):
    expected = []
    for key, model in data.models.items():
        months = np.array([12 * period.year + period.month for period in model.periods])
        if len(train_masks := [months != month for month in set(months)]) >= 3:
            plans = [
                naive.split(naive.regress(model.z[m], model.y[m]).coefs)
                for m in train_masks
            ]
            spends = zip(
                naive.split(model.coefs), np.min(plans, axis=0), np.max(plans, axis=0)
            )
            expected += [
                (key, c, len(train_masks), *row)
                for c, row in zip(model.channels, spends)
            ]
    assert_rows(diagnostics.allocation_stability(spark, data.dir), expected, 2)


def test_channel_collinearity(spark, data):
    expected = []
    for key, model in data.models.items():
        by_channel = naive.group(model.facts, "channel")
        active = {
            channel: {fact.period for fact in facts}
            for channel, facts in by_channel.items()
        }
        for (a, za), (b, zb) in combinations(zip(model.channels, model.z.T), 2):
            correlation = (
                np.corrcoef(za, zb)[0, 1] if np.ptp(za) and np.ptp(zb) else None
            )
            expected.append((key, a, b, len(active[a] & active[b]), correlation))
    assert_rows(diagnostics.channel_collinearity(spark, data.dir), expected, 3)


def test_bootstrap_intervals_match_naive_resampling(spark, data, settings):
    result = diagnostics.bootstrap_coefficient_intervals(spark, data.dir)
    rows = sorted(result.collect())
    assert [row.channel for row in rows] == [
        c for m in data.portfolio for c in m.channels
    ]
    for model in data.portfolio:
        resamples = np.random.default_rng(1).integers(model.n, size=(1000, model.n))
        coefs = [
            naive.regress(model.z[indices], model.y[indices]).coefs
            for indices in resamples
        ]
        bounds = np.percentile(coefs, [1, 11, 89, 99], axis=0)
        _, coef, low, high = map(np.array, zip(*rows))
        np.testing.assert_allclose(coef, model.coefs, rtol=1e-7)
        assert ((bounds[0] <= low) & (low <= bounds[1])).all()
        assert ((bounds[2] <= high) & (high <= bounds[3])).all()

    settings({"spark.sql.shuffle.partitions": "7"})
    assert_rows(
        diagnostics.bootstrap_coefficient_intervals(spark, data.dir), rows, 1, 1e-10
    )


def test_residual_diagnostics(spark, data):
    expected = []
    for key, model in data.models.items():
        residuals = model.y - model.fitted
        revenue = np.abs(model.y).sum()
        rmse = naive.rmse(residuals)
        wape = np.abs(residuals).sum() / revenue if revenue else None
        sum_squared_diffs = (np.diff(residuals) ** 2).sum()
        durbin_watson = (
            sum_squared_diffs / (residuals**2).sum() if rmse > 0.01 else None
        )
        expected.append((key, model.n, rmse, wape, durbin_watson))
    assert_rows(diagnostics.residual_diagnostics(spark, data.dir), expected, 1)


def _monthly_split_points(model):
    """Return (month, number of preceding periods) for each month after the model's first."""
    months = [period.date().replace(day=1) for period in model.periods]
    return [(month, months.index(month)) for month in sorted(set(months))[1:]]


def test_walk_forward_backtest(spark, data):
    expected = []
    for key, model in data.models.items():
        split_points = _monthly_split_points(model)
        for (month, start), (_, stop) in zip(
            split_points, [*split_points[1:], (None, model.n)]
        ):
            if start < 10:
                continue
            fit = naive.regress(model.z[:start], model.y[:start])
            z, y = model.z[start:stop], model.y[start:stop]
            errors = y - fit.intercept - z @ fit.coefs, y - model.y[:start].mean()
            expected.append(
                (key, month, start, len(y), fit.r2, *map(naive.rmse, errors))
            )
    assert_rows(diagnostics.walk_forward_backtest(spark, data.dir), expected, 2)


def _sum_squared_errors(model, periods):
    y = model.y[periods]
    return ((y - naive.regress(model.z[periods], y).fitted) ** 2).sum()


def test_effect_change_points(spark, data):
    expected = []
    for key, model in data.models.items():
        n = model.n
        k = len(model.channels) + 1
        splits = []
        for month, index in _monthly_split_points(model):
            if min(index, n - index) < max(10, k + 1):
                continue
            split_sse = _sum_squared_errors(model, slice(index)) + _sum_squared_errors(
                model, slice(index, n)
            )
            sse_reduction = _sum_squared_errors(model, slice(n)) - split_sse
            if split_sse > n * 0.01**2:
                splits.append(
                    (
                        key,
                        month,
                        index,
                        n - index,
                        sse_reduction / k / (split_sse / (n - 2 * k)),
                    )
                )
        if splits:
            expected.append(max(splits, key=lambda split: split[-1]))
    assert_rows(diagnostics.effect_change_points(spark, data.dir), expected, 1)


def test_detects_injected_change_point_and_scores_stable_history_low(spark, tmp_path):
    rng, rows = np.random.default_rng(9), []
    for key, later_coef in enumerate([300, 600]):
        for day in (date(2024, 1, 1) + timedelta(n) for n in range(300)):
            cost = round(rng.uniform(50, 900), 2)
            revenue = (300 if day.month < 7 else later_coef) * np.log1p(
                cost
            ) + rng.normal(0, 80)
            roi = f"{revenue / cost - 1:.6f}"
            rows.append(
                make_campaign_row(str(day), "A", f"{cost}", roi, advertiser_id=key)
            )
    dataset = Dataset.write(tmp_path, campaigns=rows)
    stable, changed = sorted(
        diagnostics.effect_change_points(spark, dataset.dir).collect()
    )
    assert changed.change_month == date(2024, 7, 1)
    assert stable.f_statistic < 5 and changed.f_statistic > 100
