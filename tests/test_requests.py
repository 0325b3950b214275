import numpy as np

from spendcurve.plans import advertisers, requests
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row


def _iter_valid_requests(data):
    for request in data.budget_requests:
        model = data.models.get(request.advertiser_id)
        budget = naive.get_budget(request)
        if model and budget >= 0:
            yield request.request_id, model, budget, naive.allocate_budget(
                model.coefs, budget
            )


def test_every_request_is_allocated_or_rejected(spark, data, tmp_path):
    expected = [
        (request_id, channel, spend, plan.even)
        for request_id, model, _, plan in _iter_valid_requests(data)
        for channel, spend in zip(model.channels, plan.optimal)
    ]
    result = requests.allocate_budget_requests(spark, data.dir, str(tmp_path))
    assert_rows(result, expected, 2)
    assert_rows(
        result.filter("optimal_spend = 0"), [row for row in expected if row[2] == 0], 2
    )

    allocated_ids = {row[0] for row in expected}
    expected_rejections = [
        (row.request_id, "negative_budget" if naive.get_budget(row) < 0 else "no_model")
        for row in data.budget_requests
        if row.request_id not in allocated_ids
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/refused"), expected_rejections)


def test_allocates_from_stored_models_without_campaign_data(spark, tmp_path):
    Dataset.write(
        tmp_path,
        campaigns=[make_campaign_row("2024-01-01", name, "1", "1") for name in "AB"],
    )
    advertisers.advertiser_response_models(spark, str(tmp_path), f"{tmp_path}/fit")
    Dataset.write(
        tmp_path, budget_requests=[{"request_id": 7, "advertiser_id": 1, "budget": 8.0}]
    )
    plans = requests.allocate_budget_requests(
        spark, str(tmp_path), model_dir=f"{tmp_path}/fit"
    )
    assert_rows(plans, [(7, "A", 4.0, 4.0), (7, "B", 4.0, 4.0)])


def test_financial_summary(spark, data):
    expected = []
    for request_id, _, budget, plan in _iter_valid_requests(data):
        revenues = plan.revenue, plan.even_revenue
        rois = [revenue / budget if budget else None for revenue in revenues]
        formatted_rois = [naive.text(roi, "{:.2f}") for roi in rois]
        expected += [
            (
                request_id,
                1,
                "Projected Incremental Revenue",
                *map(naive.money, revenues),
            ),
            (
                request_id,
                2,
                "Total Budget Invested",
                naive.money(budget),
                naive.money(budget),
            ),
            (request_id, 3, "Incremental ROI", *formatted_rois),
            (
                request_id,
                4,
                "Optimization Value Add",
                "",
                naive.text(plan.gain, "+${:,.2f}"),
            ),
        ]
    assert_rows(requests.financial_summary(spark, data.dir), expected, 2)


def test_daily_plans_distribute_budget_over_date_range(spark, data):
    models = naive.fit_per_group(
        naive.group(data.facts, "advertiser_id"), when=naive.day
    )
    expected = []
    for request in data.budget_requests:
        model = models.get(request.advertiser_id)
        budget = naive.get_budget(request)
        start_date = request.start_date
        end_date = request.end_date
        if not (
            model and budget >= 0 and start_date and end_date and start_date <= end_date
        ):
            continue
        n_days = (end_date - start_date).days + 1
        spends = naive.split(model.coefs, budget / n_days)
        revenues = model.coefs * np.log1p(spends)
        for channel, spend, revenue in zip(model.channels, spends, revenues):
            totals = n_days * spend, n_days * revenue
            expected.append((request.request_id, channel, n_days, spend, *totals))
    assert_rows(requests.daily_request_plans(spark, data.dir), expected, 2)


def test_plan_extrapolation(spark, data):
    expected = []
    for request_id, model, _, plan in _iter_valid_requests(data):
        max_observed_spend = np.maximum(model.spend.max(axis=0), 0)
        projected = model.coefs * np.log1p(plan.optimal)
        extrapolated = np.maximum(
            projected - model.coefs * np.log1p(max_observed_spend), 0
        )
        lines = zip(
            model.channels, plan.optimal, max_observed_spend, projected, extrapolated
        )
        expected += [(request_id, *line) for line in lines]
    assert_rows(requests.plan_extrapolation(spark, data.dir), expected, 2)


def test_plan_line_mroi(spark, data):
    models = {
        row.request_id: data.models.get(row.advertiser_id)
        for row in data.budget_requests
    }
    expected = []
    for line in data.plan_lines:
        model = models.get(line.request_id)
        coefs = dict(zip(model.channels, model.coefs)) if model else {}
        lookup_result = line.channel in coefs, coefs.get(line.channel, 0.0) / 101
        expected.append((line.line_id, line.request_id, line.channel, *lookup_result))
    assert_rows(requests.plan_line_mroi(spark, data.dir), expected, 1)


def _expected_projection(model, lines):
    if not model:
        return "no_model", None, None, None, None
    if any(line.channel not in model.channels for line in lines):
        return "unknown_channel", None, None, None, None
    if any(line.planned_spend is None or line.planned_spend < 0 for line in lines):
        return "bad_spend", None, None, None, None
    by_channel = naive.group(lines, "channel")
    spends = [
        sum(line.planned_spend for line in by_channel.get(c, []))
        for c in model.channels
    ]
    total_spend = sum(spends)
    revenue = model.coefs @ np.log1p(spends)
    optimal_revenue = naive.allocate_budget(model.coefs, total_spend).revenue
    return (
        "ok",
        total_spend,
        revenue,
        revenue / total_spend if total_spend else None,
        optimal_revenue,
    )


def test_proposed_plan_revenue(spark, data):
    lines = naive.group(data.plan_lines, "request_id")
    expected = [
        (
            row.request_id,
            *_expected_projection(
                data.models.get(row.advertiser_id), lines[row.request_id]
            ),
        )
        for row in data.budget_requests
        if row.request_id in lines
    ]
    assert_rows(requests.proposed_plan_revenue(spark, data.dir), expected, 1)
