from datetime import date, datetime

import pytest

from spendcurve.plans import backfill
from spendcurve.sources.tables import read_table
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row


def _received_month(row):
    return row.received_at.date().replace(day=1)


def _write_campaigns(folder, costs):
    rows = [
        make_campaign_row(
            f"2024-0{month}-01", "A", cost, "1", received_at=datetime(2024, month, 2)
        )
        for month, cost in enumerate(costs, start=1)
    ]
    return Dataset.write(folder, campaigns=rows).dir


def _list_partition_files(folder):
    return {
        file.parent.name: file.name for file in folder.glob("monthly_plans/*/*.parquet")
    }


def test_backfill_uses_only_rows_received_by_each_month_end(spark, data):
    months = naive.group(data.campaigns, _received_month)
    facts_as_of_month = {
        month: [fact for fact in data.facts if _received_month(fact) <= month]
        for month in months
    }
    expected = [
        (month, *plan_line, len(model.facts), model.n, model.r2)
        for month, model in naive.fit_per_group(facts_as_of_month).items()
        for plan_line in zip(model.channels, model.coefs, naive.split(model.coefs))
    ]
    assert_rows(backfill.monthly_report_backfill(spark, data.dir), expected, 2)


def test_restart_resumes_without_rewriting_completed_partitions(
    spark, tmp_path, monkeypatch
):
    input_dir = _write_campaigns(tmp_path, ["NA", "10", "20"])
    output_path = f"{tmp_path}/monthly_plans"

    def fail_on_march(arrivals, months, budget, original_fn=backfill._plans_as_of):
        if date(2024, 3, 1) in months:
            raise InterruptedError
        return original_fn(arrivals, months, budget)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "_plans_as_of", fail_on_march)
        backfill.backfill_months(
            read_table(spark, input_dir, "campaigns"), output_path, months_per_write=2
        )
    completed_partitions = _list_partition_files(tmp_path)
    assert len(completed_partitions) == 2

    result_df = backfill.monthly_report_backfill(spark, input_dir, str(tmp_path))
    assert_rows(result_df.selectExpr("month(month_start)", "n_facts"), [(2, 1), (3, 2)])
    assert completed_partitions.items() < _list_partition_files(tmp_path).items()


def test_reprocessing_a_month_overwrites_only_its_partition(spark, tmp_path):
    backfill.monthly_report_backfill(
        spark, _write_campaigns(tmp_path, ["5", "10", "20"]), str(tmp_path)
    )
    corrected_dir = _write_campaigns(tmp_path, ["5", "-10", "20"])
    result_df = backfill.monthly_report_backfill(
        spark, corrected_dir, str(tmp_path), redo=["2024-02"]
    )
    assert_rows(result_df.selectExpr("month(month_start)", "n_facts"), [(1, 1), (3, 3)])
