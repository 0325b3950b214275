"""Tests for CSV record splitting and header-based column matching. All inputs are synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from spendcurve.plans import portfolio
from spendcurve.sources.campaign_csv import InputError, scan_csv
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.traffic import measure_data_transfer

HEADER = "Date,Channel_Used,Acquisition_Cost,ROI"
# Each file has facts with costs 1, 2 and 4 on three days; the last column varies between files.
MIXED_LINE_ENDING_FILES = {
    "roi.csv": f"{HEADER}\n2024-01-01,A,1,1\n2024-01-02,A,2,1\r\n2024-01-03,A,4,1\r\n",
    "channel.csv": "Date,ROI,Acquisition_Cost,Channel_Used\n"
    + "2024-01-01,1,1,A\n2024-01-02,1,2,A\r\n2024-01-03,1,4,A",
    "date.csv": "Note,Acquisition_Cost,ROI,Channel_Used,Date\n"
    + ',1,1,A,2024-01-01\n"two\r\nlines",2,1,A,2024-01-02\r\n,4,1,A,2024-01-03\n',
    "header.csv": f"{HEADER}\r\n2024-01-01,A,1,1\n2024-01-02,A,2,1\n2024-01-03,A,4,1\n",
}


def _folder(tmp_path, files):
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return f"{tmp_path}/in"


@pytest.mark.parametrize("split_bytes", ["37", "128m"])
def test_line_endings_and_column_order_do_not_affect_facts(
    spark, tmp_path, settings, split_bytes
):
    input_dir = _folder(tmp_path, MIXED_LINE_ENDING_FILES)
    original_split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def scan_with_split_size(*args):
        settings({"spark.sql.files.maxPartitionBytes": split_bytes})
        table = scan_csv(*args)
        table = table._replace(records=table.records.checkpoint())
        settings({"spark.sql.files.maxPartitionBytes": original_split_bytes})
        return table

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(portfolio, "scan_csv", scan_with_split_size)
        for module in ("campaign_csv", "csv_lines"):
            patch.setattr(
                f"spendcurve.sources.{module}.store", lambda df: df.checkpoint()
            )
        prepared_df = portfolio.prepare_from_csv(spark, input_dir, f"{tmp_path}/frame")
        report_df = portfolio.report_from_csv(
            spark, input_dir, 10.0, f"{tmp_path}/report"
        )
    daily_costs = enumerate([4, 8, 16], start=1)
    assert_rows(
        prepared_df,
        [(datetime(2024, 1, day), "A", 1, cost, 2 * cost) for day, cost in daily_costs],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/frame/input_summary"), [(12, 5, 12, 3, 28, 56)]
    )
    assert_rows(
        report_df.select("channel", "historical_spend", "historical_revenue"),
        [("A", 28, 56)],
    )


@pytest.mark.parametrize("split_bytes", ["1500", "128m"])
def test_parses_multiline_records_across_input_splits(
    spark, tmp_path, settings, split_bytes
):
    rng = random.Random(0)

    def make_random_field():
        content = "".join(
            rng.choices(['""', ",", "\n", "\r\n", "\r", "x", " ", "\n\n"], k=8)
        )
        return rng.choice(
            ["", "plain", 'stray"quote', f'"{content}"', f'"{content}"after"']
        )

    records = [
        ",".join(make_random_field() for _ in range(3)) + rng.choice(["\n", "\r\n"])
        for _ in range(500)
    ]
    records[250] = 'long,"' + "a,b,c\n" * 1000 + '",end\n'
    files = {
        "broken.csv": 'a,b,"c\nd"\n' + "".join(records),
        "plain.csv": "a,b\n" + '"1,2",3\n' * 900,
    }
    input_dir = _folder(tmp_path, files)
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    rows = [row for text in files.values() for row in naive.read_csv(text)[1:]]
    expected = [[value or None for value in (*row, "")[:3]] for row in rows]
    table = scan_csv(spark, input_dir, ["a", "b"])
    assert table.header == ["a", "b", "c\nd"]
    assert_rows(table.rows, expected)
    single_line_df = scan_csv(spark, f"{input_dir}/plain.csv", ["a"]).rows
    assert (single_line_df.rdd.getNumPartitions() > 1) == (split_bytes == "1500")


def test_shuffles_only_multiline_records(spark, tmp_path, settings, many_tasks):
    rows = [
        (str(n), "two\nlines" if n % 100 == 0 else "one, quoted") for n in range(10_000)
    ]
    text = "a,b\n" + "".join(f'{row_id},"{note}"\n' for row_id, note in rows)
    input_dir = _folder(tmp_path, {"notes.csv": text})
    settings({"spark.sql.files.maxPartitionBytes": "32k"})
    metrics = measure_data_transfer(
        spark, lambda: assert_rows(scan_csv(spark, input_dir, ["a"]).rows, rows)
    )
    assert 0 < metrics.shuffled_rows < 500


def test_error_lists_missing_columns_per_file(spark, tmp_path):
    files = {
        "good.csv": f"{HEADER}\n2024-01-01,A,500,1\n",
        "lower.csv": f"date,channel,roi,cost\n2024-01-02,A,2,100\n{HEADER}\n",
        "short.csv": "Date,Channel_Used,ROI \n",
    }
    input_dir = _folder(tmp_path, files)
    missing_columns = "columns Acquisition_Cost, ROI"
    error_pattern = f"lower.csv .* {missing_columns}, Channel_Used, Date; .*short.csv .* {missing_columns}$"
    with pytest.raises(InputError, match=error_pattern):
        portfolio.report_from_csv(spark, input_dir, 10.0, f"{tmp_path}/out")
    with pytest.raises(InputError, match=error_pattern):
        portfolio.prepare_from_csv(spark, input_dir, f"{tmp_path}/out")


def test_rejects_cr_only_line_endings(spark, tmp_path):
    with pytest.raises(InputError, match="LF or CRLF"):
        scan_csv(
            spark,
            _folder(tmp_path, {"old.csv": f"{HEADER},Note\r2024-01-01,A,1,1,x\r"}),
        )


def test_repeated_headers_are_quarantined_and_fail_only_in_strict_mode(spark, tmp_path):
    repeated_headers = [HEADER, HEADER, "Date,Channel_Used,ROI,Acquisition_Cost"]
    input_dir = _folder(
        tmp_path,
        {"joined.csv": "\n".join([HEADER, "2024-01-01,A,5,1", *repeated_headers])},
    )
    jobs = [
        lambda **options: portfolio.prepare_from_csv(
            spark, input_dir, f"{tmp_path}/out", **options
        ),
        lambda **options: portfolio.report_from_csv(
            spark, input_dir, 9.0, f"{tmp_path}/out", **options
        ),
    ]
    for job in jobs:
        assert job().count() == 1
        quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
            "record", "reason"
        )
        assert_rows(
            quarantine_df, [(header, "malformed_cost") for header in repeated_headers]
        )
        with pytest.raises(PySparkException, match="malformed number"):
            job(strict=True)
