"""Tests for the CSV budget report. All CSV inputs, including malformed ones, are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from spendcurve.operators import frames, planning
from spendcurve.plans import portfolio, steps
from spendcurve.sources.campaign_csv import (
    HEADERS,
    InputError,
    campaign_fields,
    scan_csv,
)
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row

HEADER = "Date,Channel_Used,Acquisition_Cost,ROI\n"
DIRTY_CSV = """Id,Date,Channel_Used,Acquisition_Cost,ROI
1,2021-01-01,Email,"$1,000.00",2.0
2,2021-01-01,Email,$500.00,0.5
3,2021-01-01,Search,"$2,000.00",-1.5
4,2021-01-02,Search,300,1.0
5,2021-01-02,Social,$100.00,-1.0
6,2021-01-04,Email,$0.00,4.0
7,2021-01-04,Social,$250.50,1.0
8,2021-01-04,Social,$250.50,1.0
9,not-a-date,Email,$10.00,1.0
10,2021-02-30,Video,$10.00,1.0
11,2021-01-02,,$10.00,1.0
12,2021-01-02,NA,$10.00,1.0
13,2021-01-02,Email,,1.0
14,2021-01-03,Email,$10.00,
"""
REPORT_TABLES = (
    "recommendation",
    "model_summary",
    "financial_summary",
    "trend",
    "mroi_ranking",
    "allocation_share",
    "gain",
)


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text, name="campaigns.csv"):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
        return str(tmp_path / "in" / name)

    return write_csv


def _count_report_rows(spark, report_dir):
    return [
        spark.read.parquet(f"{report_dir}/{name}").count() for name in REPORT_TABLES
    ]


def test_budget_report(spark, data, tmp_path):
    result = portfolio.budget_report(spark, data.dir, str(tmp_path))
    expected = []
    for model in data.portfolio:
        plan = naive.allocate_budget(model.coefs)
        k = len(model.coefs)
        historical_metrics = [
            naive.total(data.facts, name) for name in ("cost", "revenue")
        ]
        historical_metrics.append(naive.net_roi(data.facts))
        summary = (
            plan.revenue,
            plan.even_revenue,
            plan.gain,
            model.r2,
            *historical_metrics,
        )
        for channel, mroi, spend in zip(
            model.channels, model.coefs / 101, plan.optimal
        ):
            formatted = (
                naive.text(mroi, "{:.3f}"),
                naive.round_to_cents(spend),
                naive.round_to_cents(plan.even),
            )
            expected.append((channel, mroi, *formatted, *summary))
        assert _count_report_rows(spark, tmp_path) == [k, 1, 4, model.n, k, 2 * k, 1]
    assert_rows(result, expected, 1)

    rows = [
        row
        for row in map(naive.parse, data.campaigns)
        if "malformed" in (row.reason or "")
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(
        quarantine_df.selectExpr("bigint(substring_index(record, ',', 1))", "reason"),
        [(row.record_id, row.reason) for row in rows],
    )


def test_fit_response_model(spark, data):
    expected = [
        (channel, coef, model.intercept, model.r2, model.n)
        for model in data.portfolio
        for channel, coef in zip(model.channels, model.coefs)
    ]
    assert_rows(portfolio.fit_response_model(spark, data.dir), expected, 1)


@pytest.mark.parametrize(
    ("cost", "reason"),
    [
        ("-1", "spend_outside_log_domain"),
        ("NA", "no_usable_rows"),
        ("1e308", "target_overflow"),
    ],
)
def test_failed_fit_writes_reason_instead_of_model(spark, tmp_path, cost, reason):
    Dataset.write(tmp_path, campaigns=[make_campaign_row("2024-01-01", "A", cost, "9")])
    assert portfolio.fit_response_model(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).isEmpty()
    assert_rows(spark.read.parquet(f"{tmp_path}/out/no_model"), [(reason,)])


def test_wide_frame_and_input_summary(spark, csv_file, tmp_path):
    grid = portfolio.prepare_from_csv(
        spark, csv_file(DIRTY_CSV), str(tmp_path), target="Net.Sales"
    )
    assert grid.count() == 9
    wide_df = spark.read.parquet(f"{tmp_path}/model_frame")
    assert wide_df.columns == ["period", "Email", "Search", "Social", "Net.Sales"]
    features, target = frames.split_target(wide_df, "Net.Sales")
    assert (features.columns, target.columns) == (
        wide_df.columns[:-1],
        ["period", "Net.Sales"],
    )
    expected_by_day = {
        1: (1500, 2000, 0, 3750),
        2: (0, 300, 100, 600),
        4: (0, 0, 501, 1002),
    }
    assert_rows(
        wide_df,
        [(datetime(2021, 1, day), *row) for day, row in expected_by_day.items()],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/input_summary"), [(14, 5, 8, 3, 4401, 5352)]
    )


def test_wide_frame_resolves_column_name_collisions(spark, csv_file, tmp_path):
    channels = ("Email", "Revenue", "a.b", "email", "period")
    text = HEADER + "".join(
        f"1/2/2021,{name},{n},0\n" for n, name in enumerate(channels)
    )
    portfolio.prepare_from_csv(
        spark, csv_file(text), str(tmp_path), date_format="M/d/yyyy"
    )
    wide_df = spark.read.parquet(f"{tmp_path}/model_frame")
    spend_columns = ["Email", "Revenue_2", "a.b", "email_4", "period_5"]
    assert wide_df.columns == ["period", *spend_columns, "Revenue"]
    assert_rows(wide_df, [(datetime(2021, 1, 2), 0, 1, 2, 3, 4, 10)])


def test_failed_fit_clears_stale_report(spark, csv_file, tmp_path, caplog):
    assert (
        portfolio.report_from_csv(
            spark, csv_file(DIRTY_CSV), 10.0, str(tmp_path)
        ).count()
        == 3
    )
    negative_cost_path = csv_file(DIRTY_CSV + "15,2021-01-05,Email,-$1.00,0\n")
    assert portfolio.report_from_csv(
        spark, negative_cost_path, 10.0, str(tmp_path)
    ).isEmpty()
    assert (
        not any(_count_report_rows(spark, tmp_path))
        and spark.read.parquet(f"{tmp_path}/models").isEmpty()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/no_report"), [("spend_outside_log_domain",)]
    )
    assert "no budget report" in caplog.text


def test_over_budget_plan_produces_no_report(spark, csv_file, tmp_path, monkeypatch):
    monkeypatch.setattr(planning, "optimal_spend", lambda coef, budget, *_: budget)
    monkeypatch.setattr(planning, "_plan_lines", planning._plan_lines.__wrapped__)
    assert portfolio.report_from_csv(
        spark, csv_file(DIRTY_CSV), 10.0, str(tmp_path)
    ).isEmpty()
    assert_rows(spark.read.parquet(f"{tmp_path}/no_report"), [("infeasible_plan",)])


def test_strict_mode_fails_before_writing(spark, csv_file, tmp_path):
    path = csv_file(DIRTY_CSV + "15,,,(5.00),\n")
    with pytest.raises(
        PySparkException, match=r"malformed number in acquisition_cost: \(5.00\)"
    ):
        portfolio.report_from_csv(spark, path, 10.0, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("budget", [-0.01, float("nan"), float("inf")])
def test_rejects_invalid_budget(spark, csv_file, tmp_path, budget):
    with pytest.raises(ValueError, match="budget"):
        portfolio.report_from_csv(spark, csv_file(DIRTY_CSV), budget, str(tmp_path))


def test_rejects_unreadable_input(spark, csv_file, tmp_path):
    for path in (
        f"{tmp_path}/nowhere.csv",
        csv_file(""),
        csv_file("\n\n", "blank.csv"),
    ):
        with pytest.raises(InputError, match="cannot read"):
            scan_csv(spark, path)


def test_error_lists_all_missing_columns(spark, csv_file):
    with pytest.raises(InputError, match="ROI, Date$"):
        campaign_fields(
            scan_csv(spark, csv_file("Channel_Used,Acquisition_Cost,roi\nA,1,1\n"))
        )


@pytest.mark.parametrize(
    "text",
    [
        'ROI,Note,Acquisition_Cost,Channel_Used,Date\n2,"a ""q"", b","$1,000", A ,today\n3\n',
        '\ufeffDate,Channel_Used,Acquisition_Cost,ROI\r\ntoday, A ,"$1,000",2\r\n\r\n,,,3\r\n',
        '\ufeff"Date",Channel_Used,Acquisition_Cost,ROI\ntoday, A ,"$1,000",2\n,,"",3',
        ",roi,ROI,ROI,Cost,Date,Channel_Used,Acquisition_Cost\n"
        + '0,8,2,9,5,today, A ,"$1,000"\n1,8,3\n',
        '\nDate,Channel_Used,Acquisition_Cost,ROI\ntoday, A ,"$1,000",2\n  \n,,,3\n',
    ],
    ids=["reordered", "marked", "marked and quoted", "repeated names", "blank lines"],
)
def test_columns_are_resolved_by_exact_name(spark, csv_file, text):
    raw_df = campaign_fields(scan_csv(spark, csv_file(text)))
    assert_rows(
        raw_df.select(*HEADERS),
        [("$1,000", "2", " A ", "today"), (None, "3", None, None)],
    )


@pytest.mark.parametrize(
    "record",
    ["2021-01-01,A,$1,000.00,2\n", '2021-01-01,"A,1,1\n', '2021-01-01,A,1,"1\n'],
)
def test_corrupt_record_fails_the_job(spark, csv_file, record):
    path = csv_file(f"{HEADER}{record}2021-01-02,A,1,1\n")
    with pytest.raises(PySparkException, match="unreadable CSV record"):
        scan_csv(spark, path).rows.count()


def test_reads_files_with_different_column_order(spark, csv_file, tmp_path):
    csv_file(HEADER + "2021-01-01,A,100,2\n", "a.csv")
    csv_file("Date,Channel_Used,ROI,Acquisition_Cost\n2021-01-01,A,2,100\n", "b.csv")
    assert_rows(
        scan_csv(spark, f"{tmp_path}/in").rows, [("2021-01-01", "A", "100", "2")] * 2
    )


def test_exceeding_pivot_limit_fails_only_the_wide_frame(spark, tmp_path, settings):
    settings({"spark.sql.pivotMaxValues": "5"})
    Dataset.write(
        tmp_path,
        campaigns=[
            make_campaign_row("2024-01-01", name, "1", "1") for name in "ABCDEF"
        ],
    )
    assert_rows(steps.select_target(spark, str(tmp_path)), [(datetime(2024, 1, 1), 12)])
    with pytest.raises(ValueError, match="over 5 channels"):
        portfolio.prepare_model_frame(spark, str(tmp_path), f"{tmp_path}/out")
    tables = ("model_frame_long", "input_summary", "quarantine")
    assert [
        spark.read.parquet(f"{tmp_path}/out/{name}").count() for name in tables
    ] == [6, 1, 0]


def test_stored_model_replan(spark, data):
    expected = []
    for model in data.portfolio:
        for budget in (0, 100, 250_000, 5_000_000):
            plan = naive.allocate_budget(model.coefs, budget)
            summary = (
                plan.even,
                plan.revenue,
                plan.even_revenue,
                "Sales",
                model.intercept,
                model.r2,
            )
            lines = zip(model.channels, model.coefs, plan.optimal)
            expected += [(budget, *line, *summary) for line in lines]
    assert_rows(portfolio.stored_model_replan(spark, data.dir), expected, 2)


def test_replans_from_stored_model_without_source_csv(spark, csv_file, tmp_path):
    initial_dir = f"{tmp_path}/first"
    replan_dir = f"{tmp_path}/second"
    portfolio.report_from_csv(spark, csv_file(DIRTY_CSV), 777.0, f"{tmp_path}/fresh")
    portfolio.report_from_csv(
        spark, csv_file(DIRTY_CSV), 10.0, initial_dir, target="Period"
    )
    csv_file("no longer a table")
    plan = portfolio.plan_from_model(spark, initial_dir, 777.0, replan_dir)
    assert_rows(plan.select("budget", "target_name"), [(777, "Period")] * 3)
    for name in ("recommendation", "financial_summary"):
        expected = spark.read.parquet(f"{tmp_path}/fresh/{name}").collect()
        assert_rows(spark.read.parquet(f"{replan_dir}/{name}"), expected)
    assert spark.read.parquet(f"{tmp_path}/fresh/trend").columns[-1] == "Revenue"
    assert spark.read.parquet(f"{initial_dir}/trend").columns[::3] == [
        "period_1",
        "Period",
    ]

    for model_dir, budget, reason in [
        (initial_dir, -1, "negative_budget"),
        (str(tmp_path), 5, "no_model"),
    ]:
        assert portfolio.plan_from_model(spark, model_dir, budget, replan_dir).isEmpty()
        assert spark.read.parquet(f"{replan_dir}/recommendation").isEmpty()
        assert_rows(spark.read.parquet(f"{replan_dir}/no_report"), [(reason,)])
