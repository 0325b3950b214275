from datetime import timedelta

import numpy as np

from spendcurve.plans import variants
from tests.support import naive
from tests.support.compare import assert_rows


def _market_or_unknown(fact):
    return "unknown" if fact.market is None else fact.market


def _week_start(fact):
    return naive.day(fact) - timedelta(fact.period.weekday())


def test_conversion_budget_plan(spark, data):
    conversion_facts = naive.group(
        (f for f in data.facts if f.conversions is not None), "advertiser_id"
    )
    expected = []
    for key, model in naive.fit_per_group(
        conversion_facts, target="conversions"
    ).items():
        plan = naive.allocate_budget(model.coefs)
        channel_rows = zip(model.channels, model.coefs, plan.optimal)
        expected += [
            (key, *channel_row, model.r2, plan.revenue) for channel_row in channel_rows
        ]
    assert_rows(variants.conversion_budget_plan(spark, data.dir), expected, 2)


def test_market_weekly_plans(spark, data):
    segments = naive.group(data.facts, "advertiser_id", _market_or_unknown)
    expected = [
        (*key, *channel_row, model.n, model.r2)
        for key, model in naive.fit_per_group(segments, when=_week_start).items()
        for channel_row in zip(model.channels, model.coefs, naive.split(model.coefs))
    ]
    assert_rows(variants.market_weekly_plans(spark, data.dir), expected, 3)


def test_channel_market_model(spark, data):
    models = naive.fit_per_group(
        {(): data.facts}, channel=lambda fact: (fact.channel, _market_or_unknown(fact))
    )
    expected = [
        (*channel_market, coef, spend, model.intercept, model.r2)
        for model in models.values()
        for channel_market, coef, spend in zip(
            model.channels, model.coefs, naive.split(model.coefs)
        )
    ]
    assert_rows(variants.channel_market_model(spark, data.dir), expected, 2)


def test_agency_pooled_allocation(spark, data, many_tasks):
    modelled_advertisers = [
        row for row in data.advertisers if row.advertiser_id in data.models
    ]
    expected = []
    for agency_id, agency_advertisers in naive.group(
        modelled_advertisers, "agency_id"
    ).items():
        models = {
            row.advertiser_id: data.models[row.advertiser_id]
            for row in agency_advertisers
        }
        advertiser_channels = [
            (key, channel)
            for key, model in models.items()
            for channel in model.channels
        ]
        coefs = np.hstack([model.coefs for model in models.values()])
        spends = naive.split(coefs)
        allocations = (
            zip(advertiser_channels, spends, coefs * np.log1p(spends))
            if agency_id is not None
            else []
        )
        expected += [
            (*pair, agency_id, spend, revenue) for pair, spend, revenue in allocations
        ]
    assert_rows(variants.agency_pooled_allocation(spark, data.dir), expected, 2)


def _fit_fixed_effects(groups):
    """Fit with one intercept per (z, y) group and return the shared coefficients and residuals."""
    z, y = (
        np.concatenate([naive.centre(group[i]) for group in groups]) for i in (0, 1)
    )
    coefs = naive.nonnegative_ridge(z, y)
    return coefs, y - z @ coefs


def test_weekday_adjusted_models(spark, data):
    expected = []
    for key, model in data.models.items():
        weekdays = np.array([period.isoweekday() for period in model.periods])
        groups = {
            day: (model.z[weekdays == day], model.y[weekdays == day])
            for day in set(weekdays)
        }
        coefs, _ = _fit_fixed_effects(groups.values())
        intercepts = {day: np.mean(y - z @ coefs) for day, (z, y) in groups.items()}
        r2 = naive.r_squared(
            model.y, model.z @ coefs + [intercepts[day] for day in weekdays]
        )
        expected += [
            (key, "channel", name, coef, r2)
            for name, coef in zip(model.channels, coefs)
        ]
        expected += [
            (key, "weekday", str(day), intercept, r2)
            for day, intercept in intercepts.items()
        ]
    assert_rows(variants.weekday_adjusted_models(spark, data.dir), expected, 3)


def test_industry_pooled_models(spark, data, many_tasks):
    expected = []
    for industry, keys in naive.group(data.models, data.industries.get).items():
        models = [data.models[key] for key in keys]
        channels = sorted({channel for model in models for channel in model.channels})
        alignment_matrices = [
            [
                [model_channel == name for name in channels]
                for model_channel in m.channels
            ]
            for m in models
        ]
        coefs, residuals = _fit_fixed_effects(
            [(m.z @ matrix, m.y) for m, matrix in zip(models, alignment_matrices)]
        )
        industry_metrics = len(models), len(residuals), naive.rmse(residuals)
        expected += [
            (industry, channel, coef, *industry_metrics)
            for channel, coef in zip(channels, coefs)
        ]
    assert_rows(variants.industry_pooled_models(spark, data.dir), expected, 2)


def test_carryover_models(spark, data):
    expected = []
    for key, facts in naive.group(data.facts, "advertiser_id").items():
        table, fits = naive.pivot_facts(facts, when=naive.day), {}
        for decay in (0.0, 0.3, 0.6):
            adstock = np.maximum(table.spend, 0)
            for i in range(1, len(adstock)):
                adstock[i] += (
                    adstock[i - 1]
                    * decay ** (table.periods[i] - table.periods[i - 1]).days
                )
            fits[decay] = naive.regress(np.log1p(adstock), table.y)
        best_r2 = max(fit.r2 or 0 for fit in fits.values())
        decay, fit = next(
            item for item in fits.items() if (item[1].r2 or 0) >= best_r2 - 1e-9
        )
        channel_rows = zip(table.channels, fit.coefs)
        expected += [
            (key, *channel_row, decay, fit.intercept, fit.r2)
            for channel_row in channel_rows
        ]
    assert_rows(variants.carryover_models(spark, data.dir), expected, 2)


def test_catalog_channel_plans(spark, data):
    catalog_channels = sorted(row.channel for row in data.channel_catalog)
    channels_by_normalised_name = naive.group(
        catalog_channels, lambda name: name.strip(" ").encode().lower()
    )

    def get_canonical_channel(fact):
        names = channels_by_normalised_name.get(
            fact.channel.strip(" ").encode().lower(), [fact.channel]
        )
        return fact.channel if fact.channel in names else names[0]

    models = naive.fit_per_group(
        naive.group(data.facts, "advertiser_id"), channel=get_canonical_channel
    )
    expected = [
        (key, *channel_row, model.r2)
        for key, model in models.items()
        for channel_row in zip(model.channels, model.coefs, naive.split(model.coefs))
    ]
    assert_rows(variants.catalog_channel_plans(spark, data.dir), expected, 2)
