from datetime import datetime

from spendcurve.plans import advertisers
from spendcurve.sources.model_store import load_models
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row


def _expected_no_model_reasons(data):
    ids_with_facts = {fact.advertiser_id for fact in data.facts}
    return {
        key: "spend_outside_log_domain" if key in ids_with_facts else "no_usable_rows"
        for key in {row.advertiser_id for row in data.campaigns} - set(data.models)
    }


def test_fits_and_saves_models_and_records_skip_reasons(spark, data, tmp_path):
    expected = [
        (key, channel, coef, model.intercept, model.r2, model.n)
        for key, model in data.models.items()
        for channel, coef in zip(model.channels, model.coefs)
    ]
    result_df = advertisers.advertiser_response_models(spark, data.dir, str(tmp_path))
    assert_rows(result_df, expected, 2)
    assert_rows(
        result_df.filter("coef = 0"), [row for row in expected if row[2] == 0], 2
    )
    assert_rows(result_df.filter("r2 = 0"), [row for row in expected if row[4] == 0], 2)
    assert load_models(spark, str(tmp_path)).count() == len(data.models)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/no_model"),
        _expected_no_model_reasons(data).items(),
    )


def test_reports_use_the_latest_requested_budget(spark, data, tmp_path):
    sorted_requests = sorted(
        data.budget_requests, key=lambda row: (row.submitted_at, row.request_id)
    )
    budgets = {row.advertiser_id: naive.get_budget(row) for row in sorted_requests}
    expected = []
    reasons = _expected_no_model_reasons(data)
    for key, model in data.models.items():
        if (budget := budgets.get(key, naive.DEFAULT_BUDGET)) >= 0:
            plan = naive.allocate_budget(model.coefs, budget)
            even_spend = round(plan.even * 100) / 100
            report_metrics = (
                budget,
                model.r2,
                plan.revenue,
                plan.even_revenue,
                naive.net_roi(model.facts),
            )
            for channel, coef, spend in zip(model.channels, model.coefs, plan.optimal):
                expected.append(
                    (
                        key,
                        channel,
                        coef / 101,
                        naive.round_to_cents(spend),
                        even_spend,
                        *report_metrics,
                    )
                )
    assert_rows(
        advertisers.advertiser_budget_reports(spark, data.dir, str(tmp_path)),
        expected,
        2,
    )

    request_only_ids = budgets.keys() - {row.advertiser_id for row in data.campaigns}
    reasons |= dict.fromkeys(request_only_ids, "no_usable_rows")
    advertiser_ids = [*reasons, *data.models]
    reasons |= {
        key: "negative_budget" for key in advertiser_ids if budgets.get(key, 0) < 0
    }
    assert_rows(spark.read.parquet(f"{tmp_path}/no_report"), reasons.items())
    rejection_reasons = [
        (row.record_id, naive.parse(row).reason or "") for row in data.campaigns
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("record_id", "reason"),
        [row for row in rejection_reasons if row[1].startswith("malformed")],
    )
    n_reports = len({row[0] for row in expected})
    tables = ("recommendation", "model_summary", "financial_summary")
    counts = [spark.read.parquet(f"{tmp_path}/{name}").count() for name in tables]
    assert counts == [len(expected), n_reports, 4 * n_reports]


def test_advertisers_without_campaigns_are_listed_in_no_report(spark, tmp_path):
    submitted_at = datetime(2024, 1, 1)
    requests = [
        {
            "request_id": key,
            "advertiser_id": key,
            "budget": budget,
            "submitted_at": submitted_at,
        }
        for key, budget in [(1, 5.0), (2, 5.0), (3, None), (4, -5.0)]
    ]
    row = make_campaign_row("2024-01-01", "A", "1", "1")
    Dataset.write(tmp_path, campaigns=[row], budget_requests=requests)
    reports_df = advertisers.advertiser_budget_reports(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert_rows(reports_df.select("advertiser_id", "budget"), [(1, 5.0)])
    reasons = [(2, "no_usable_rows"), (3, "no_usable_rows"), (4, "negative_budget")]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/no_report"), reasons)


def test_rerun_overwrites_reports(spark, tmp_path):
    for advertiser_id in (1, 2):
        row = make_campaign_row(
            "2024-01-01", "A", "1", "1", advertiser_id=advertiser_id
        )
        Dataset.write(tmp_path, campaigns=[row])
        advertisers.advertiser_budget_reports(spark, str(tmp_path), f"{tmp_path}/out")
    saved_df = spark.read.parquet(f"{tmp_path}/out/recommendation")
    assert_rows(saved_df, [(2, "A", 0.0, "0.000", 1e6, 1e6)])


def test_model_summary(spark, data):
    expected = []
    for key, model in data.models.items():
        spend, revenue = (
            naive.total(model.facts, field) for field in ("cost", "revenue")
        )
        roi = naive.net_roi(model.facts)
        ratios = naive.text(model.r2, "{:z.4f}"), naive.text(roi, "{:z.2f}")
        amounts = "$1,000,000.00", naive.money(spend), naive.money(revenue)
        expected.append((key, model.r2, spend, revenue, roi, *ratios, *amounts))
    assert_rows(advertisers.model_summary(spark, data.dir), expected, 1)


def test_mroi_ranking(spark, data):
    expected = []
    for key, model in data.models.items():
        mroi = dict(zip(model.channels, model.coefs / 101))
        for rank, channel in enumerate(
            sorted(mroi, key=lambda c: (-round(mroi[c], 6), c)), 1
        ):
            value = mroi[channel]
            expected.append((key, channel, rank, value, naive.text(value, "{:.3f}")))
    assert_rows(advertisers.mroi_ranking(spark, data.dir), expected, 2)


def test_allocation_share(spark, data):
    expected = [
        (key, strategy, channel, share, naive.text(share, "{:.1f}%"))
        for key, model in data.models.items()
        for channel, spend in zip(model.channels, naive.split(model.coefs))
        for strategy, share in (
            ("optimal", spend / 1e4),
            ("even_split", 100 / len(model.coefs)),
        )
    ]
    assert_rows(advertisers.allocation_share(spark, data.dir), expected, 3)
