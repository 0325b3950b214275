import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from spendcurve.operators import cleaning
from spendcurve.operators.rollups import summarise_history, period_channel_cells
from spendcurve.plans import quality
from spendcurve.plans.inputs import read_records
from spendcurve.sources.tables import ADVERTISER_KEYS
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row


def test_every_row_is_accepted_or_rejected_with_a_reason(spark, data, tmp_path):
    expected = [(row.record_id, row.reason) for row in map(naive.parse, data.campaigns)]
    facts_df = quality.clean_campaign_facts(spark, data.dir, str(tmp_path))
    rejected_df = quality.rejected_campaign_rows(spark, data.dir).select(
        "record_id", "reason"
    )
    assert_rows(facts_df.selectExpr("record_id", "NULL").union(rejected_df), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "record_id", "reason"
    )
    assert_rows(
        quarantine_df, [row for row in expected if "malformed" in (row[1] or "")]
    )


def test_screen_campaigns_matches_individual_transformations(spark, data):
    raw_df = read_records(spark, data.dir)
    cells_df, malformed_df, segments_df = cleaning.screen_campaigns(
        raw_df, ADVERTISER_KEYS
    )
    assert_rows(
        cells_df,
        period_channel_cells(cleaning.clean_facts(raw_df), ADVERTISER_KEYS).collect(),
    )
    assert_rows(malformed_df, cleaning.malformed_rows(raw_df).collect())
    assert_rows(
        segments_df.select(*ADVERTISER_KEYS, "n_rows"),
        raw_df.groupBy(*ADVERTISER_KEYS).count().collect(),
    )
    assert_rows(
        segments_df.filter("n_facts > 0").drop("n_rows"),
        summarise_history(cells_df, ADVERTISER_KEYS).collect(),
    )


def test_parses_typed_columns_like_strings_and_overwrites_derived_columns(spark):
    day = date(2024, 3, 7)
    rows = [
        (day, "A", 1e10, 1, "stale"),
        (day, "A", math.nan, 1, ""),
        (day, "A", math.inf, 1, ""),
    ]
    base_schema = (
        "campaign_date DATE, channel_used STRING, acquisition_cost DOUBLE, roi INT"
    )
    raw_df = spark.createDataFrame(rows, f"{base_schema}, Cost STRING")
    facts_df = cleaning.clean_facts(raw_df).select(*cleaning.FACT_FIELDS)
    assert_rows(facts_df, [(datetime(2024, 3, 7), "A", 1e10, 1.0, 2e10)])
    assert_rows(cleaning.malformed_rows(raw_df).select("reason"), [("malformed_cost",)])


def test_strict_mode_fails_only_on_malformed_numbers(spark, tmp_path):
    incomplete_rows = [
        make_campaign_row("someday", "A", "1", "1"),
        make_campaign_row("2024-01-01", "A", "NA", None),
    ]
    Dataset.write(tmp_path, campaigns=incomplete_rows)
    assert quality.clean_campaign_facts(spark, str(tmp_path), strict=True).isEmpty()
    Dataset.write(
        tmp_path,
        campaigns=[*incomplete_rows, make_campaign_row(None, None, None, "high")],
    )
    with pytest.raises(PySparkException, match="malformed number in roi: high"):
        quality.clean_campaign_facts(spark, str(tmp_path), strict=True)
