"""Tests for models with no exact reference result, using simulated data with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pytest

from spendcurve.modelling import hierarchy
from spendcurve.plans import variants
from spendcurve.sources.tables import read_table
from spendcurve.sources.workspace import materialize
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row, sample_dir


def _make_history(advertiser_id, spend, revenue):
    """Build campaign rows from spend per day and channel, and revenue per day."""
    rows = []
    for n, (costs, daily_revenue) in enumerate(zip(spend, revenue)):
        day, roi = (
            str(date(2023, 1, 1) + timedelta(n)),
            f"{daily_revenue / costs.sum() - 1:.9f}",
        )
        channel_costs = [
            (channel, cost) for channel, cost in zip("ABCD", costs) if cost
        ]
        rows += [
            make_campaign_row(day, name, f"{cost}", roi, advertiser_id=advertiser_id)
            for name, cost in channel_costs
        ]
    return rows


def _generate_spend(rng, n_days, n_channels):
    active = rng.random((n_days, n_channels)) < 0.6
    active[np.arange(n_days), rng.integers(n_channels, size=n_days)] = True
    return (rng.lognormal(5, 0.8, active.shape) * active).round(2)


def test_curve_plans_spend_full_budget_at_equal_marginal_returns(spark, data):
    rows = variants.saturation_shape_fit(spark, data.dir).collect()
    channels = naive.group(data.facts, "advertiser_id", "channel")
    assert sorted(row[:2] for row in rows) == sorted(channels)
    for advertiser_rows in naive.group(rows, "advertiser_id").values():
        curves = [
            (row.ceiling, row.half_saturation, row.optimal_spend)
            for row in advertiser_rows
        ]
        ceiling, half_saturation, spend = np.array(curves).T
        marginal_returns = ceiling * half_saturation / (spend + half_saturation) ** 2
        assert min(ceiling) >= 0 and min(spend) >= 0
        assert spend.sum() == pytest.approx(advertiser_rows[0].budget, abs=1e-6)
        assert marginal_returns[spend > 1e-6] == pytest.approx(marginal_returns.max())


def _curve_revenue(spend, decay, half_saturation, ceiling):
    adstock = spend * (1 - decay)
    for day in range(1, len(spend)):
        adstock[day] += decay * adstock[day - 1]
    return (adstock / (adstock + half_saturation)) @ ceiling


def test_recovers_saturation_and_adstock_decay_per_channel(spark, tmp_path):
    rng = np.random.default_rng(5)
    decay, half_saturation, ceiling = np.array(
        [(0.0, 60, 900), (0.6, 200, 3000), (0.3, 800, 5000)]
    ).T
    spend = _generate_spend(rng, 500, 3)
    revenue = (
        500
        + _curve_revenue(spend, decay, half_saturation, ceiling)
        + rng.normal(0, 20, len(spend))
    )

    dataset = Dataset.write(tmp_path, campaigns=_make_history(1, spend, revenue))
    rows = sorted(
        variants.saturation_shape_fit(spark, dataset.dir, budget=900.0).collect()
    )
    assert [row.decay for row in rows] == list(decay)
    assert [row.half_saturation for row in rows] == pytest.approx(
        half_saturation, rel=0.25
    )
    assert [row.ceiling for row in rows] == pytest.approx(ceiling, rel=0.15)
    assert rows[0].holdout_rmse < 0.25 * rows[0].log_holdout_rmse
    assert sum(row.optimal_spend for row in rows) == pytest.approx(900.0)


def test_short_histories_use_pooled_channel_shape(spark, tmp_path):
    rng, rows = np.random.default_rng(8), []
    decay, half_saturation, ceiling = np.array([(0.0, 50, 1000), (0.6, 400, 4000)]).T
    for key in range(150):
        spend = _generate_spend(rng, 15, 2)
        revenue = _curve_revenue(spend, decay, half_saturation, ceiling) + rng.normal(
            2000, 200, len(spend)
        )
        rows += _make_history(key, spend, revenue)
    spend = _generate_spend(rng, 400, 2)
    outlier_revenue = _curve_revenue(spend, decay[::-1], half_saturation, ceiling)
    rows += _make_history(-1, spend, outlier_revenue + rng.normal(2000, 20, len(spend)))

    dataset = Dataset.write(tmp_path, campaigns=rows)
    fit = (
        variants.saturation_shape_fit(spark, dataset.dir)
        .toPandas()
        .sort_values("channel")
    )
    short_history = fit[fit.advertiser_id >= 0]
    outlier = fit[fit.advertiser_id < 0]
    assert (
        short_history.decay == short_history.channel.map(dict(zip("AB", decay)))
    ).mean() > 0.9
    assert short_history.holdout_rmse.mean() < short_history.log_holdout_rmse.mean()
    assert list(outlier.decay) == list(decay[::-1]) and outlier.own_shape.all()


def test_every_advertiser_has_curves_or_failure_reason(spark, tmp_path):
    costs = {
        1: ("1e160", "5e159", "0"),
        2: ("1e308",) * 3,
        3: ("NA",),
        4: ("1", "0.5", "0"),
    }
    rows = [
        make_campaign_row(f"2024-01-0{day}", "A", cost, "2", advertiser_id=key)
        for key, daily_costs in costs.items()
        for day, cost in enumerate(daily_costs, start=1)
    ]
    Dataset.write(tmp_path, campaigns=rows)
    result = variants.saturation_shape_fit(
        spark, str(tmp_path), out_dir=f"{tmp_path}/out"
    )
    large, small = sorted(result.collect())
    assert (large.ceiling, large.r2) == pytest.approx((1e160 * small.ceiling, small.r2))
    assert large.projected_revenue == pytest.approx(1e160 * small.projected_revenue)
    reasons = [(2, "target_overflow"), (3, "no_usable_rows")]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/no_model"), reasons)


def test_holdout_spend_does_not_leak_into_training(spark, tmp_path):
    def fit_curve(spend, revenue):
        dataset = Dataset.write(tmp_path, campaigns=_make_history(1, spend, revenue))
        return variants.saturation_shape_fit(spark, dataset.dir).first()

    # The holdout (last 20%) has far higher spend, with revenue exactly as the training fit predicts.
    spend = np.array([[50.0], [150.0], [20.0], [180.0]] * 100 + [[1e6]] * 100)
    revenue = 100 + _curve_revenue(spend, np.zeros(1), 100.0, np.array([1000.0]))
    train_fit = fit_curve(spend[:400], revenue[:400])
    curve = (
        np.array([train_fit.decay]),
        train_fit.half_saturation,
        np.array([train_fit.ceiling]),
    )
    revenue[400:] = train_fit.intercept + _curve_revenue(spend, *curve)[400:]
    assert fit_curve(spend, revenue).holdout_rmse < 0.01


@pytest.mark.parametrize("last_day", ["2024-06-30", "9999"])
def test_saturation_curves_outperform_log_model_on_sample_data(
    spark, tmp_path, last_day
):
    df = read_table(spark, sample_dir("sf0.01"), "campaigns")
    df.where(df.campaign_date <= last_day).write.parquet(
        f"{tmp_path}/campaigns.parquet"
    )
    fit_df = variants.saturation_shape_fit(spark, str(tmp_path))
    scores_df = fit_df.where("log_holdout_rmse > 0.01").dropDuplicates(
        ["advertiser_id"]
    )
    assert (
        scores_df.selectExpr("avg(ln(holdout_rmse / log_holdout_rmse))").first()[0] < 0
    )


def test_hierarchical_plans_cover_every_model_with_ordered_intervals(spark, data):
    rows = variants.hierarchical_response_model(spark, data.dir).collect()
    by_advertiser = naive.group(rows, "advertiser_id")
    assert by_advertiser.keys() == data.models.keys()
    for key, advertiser_rows in by_advertiser.items():
        assert (
            sorted(row.channel for row in advertiser_rows) == data.models[key].channels
        )
        expected_spends = naive.split([row.coef for row in advertiser_rows])
        assert [row.optimal_spend for row in advertiser_rows] == pytest.approx(
            expected_spends
        )
        for row in advertiser_rows:
            assert row.industry == data.industries[key] and 0 <= row.borrowed <= 1
            assert 0 <= row.coef_low <= row.coef <= row.coef_high
            assert (
                0
                <= row.spend_low
                <= row.optimal_spend
                <= row.spend_high
                <= naive.DEFAULT_BUDGET + 1e-6
            )
            assert 0 <= row.revenue_low <= row.optimal_revenue <= row.revenue_high
        model = data.models[key]
        coefs = np.array([row.coef for row in sorted(advertiser_rows)])
        assert advertiser_rows[0].optimal_revenue == pytest.approx(
            naive.allocate_budget(coefs).revenue
        )
        assert advertiser_rows[0].intercept == pytest.approx(
            (model.y - model.z @ coefs).mean(), abs=1e-6
        )


def test_priors_converge_to_requested_tolerance(spark, caplog):
    group_cols = ["advertiser_id"]
    moments_df = materialize(variants._industry_moments(spark, sample_dir()))
    with caplog.at_level("INFO", hierarchy.__name__):
        coarse, fine = (
            hierarchy.fit_priors(moments_df, group_cols, "industry", t)
            for t in (1e-2, 1e-5)
        )
    coarse_iters, fine_iters = (
        record.args[0] for record in caplog.records if "settled" in record.msg
    )
    assert (
        2 <= coarse_iters < fine_iters
        and hierarchy._max_prior_change(coarse, fine, group_cols) < 1e-2
    )


def test_shrinkage_depends_on_history_length_and_industry_variance(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = []
    advertisers = []
    true_coefs = {}
    industries = {"alike": ([8, 4, 2, 6], 0.3), "diverse": ([5, 5, 7, 6], 2.0)}
    for key in range(240):
        industry = list(industries)[key % 2]
        scale = rng.lognormal(3, 1)
        spend = _generate_spend(rng, 6 if key < 120 else 60, 4)
        true_coefs[key] = scale * np.abs(rng.normal(*industries[industry]))
        log_spend = np.log1p(spend)
        revenue = (log_spend - log_spend.mean(axis=0)) @ true_coefs[
            key
        ] + scale * rng.normal(200, 15, len(spend))
        rows += _make_history(key, spend, revenue)
        advertisers.append({"advertiser_id": key, "industry": industry})
    dataset = Dataset.write(tmp_path, campaigns=rows, advertisers=advertisers)

    result = variants.hierarchical_response_model(spark, dataset.dir)
    fit = result.toPandas().sort_values(["advertiser_id", "channel"])
    fit["truth"] = np.hstack(list(true_coefs.values()))
    fit["alone"] = np.hstack([dataset.models[key].coefs for key in true_coefs])
    short_history = fit[fit.n_periods == 6]
    assert (
        abs(short_history.coef - short_history.truth).sum()
        < 0.4 * abs(short_history.alone - short_history.truth).sum()
    )
    assert 0.82 < fit.truth.between(fit.coef_low, fit.coef_high).mean() < 0.97
    spreads = fit.groupby("industry").industry_spread.first()
    assert spreads["diverse"] > 3 * spreads["alike"]
    shrinkage = fit.groupby(["industry", "n_periods"]).borrowed.mean()
    assert shrinkage["alike", 6] > shrinkage["diverse", 6] > shrinkage["diverse", 60]

    columns = ("advertiser_id", "channel", "coef_low", "spend_high")
    rerun_result = variants.hierarchical_response_model(spark, dataset.dir)
    assert_rows(rerun_result.select(*columns), result.select(*columns).collect(), 2)
