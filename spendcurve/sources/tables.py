"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Grouping keys that identify a job's segments.
ADVERTISER_KEYS = ("advertiser_id",)
FILE_KEYS = ("file_id",)
REQUEST_KEYS = ("request_id",)
SCENARIO_KEYS = ("scenario_id",)

SCHEMAS = {
    "campaigns": """
        record_id BIGINT, advertiser_id BIGINT, campaign_id BIGINT, campaign_date STRING,
        channel_used STRING, acquisition_cost STRING, roi STRING, market STRING, audience STRING,
        impressions BIGINT, conversions BIGINT, notes STRING, received_at TIMESTAMP_NTZ""",
    "campaign_revisions": """
        revision_id BIGINT, record_id BIGINT, advertiser_id BIGINT, change_type STRING,
        campaign_date STRING, channel_used STRING, acquisition_cost STRING, roi STRING,
        revised_at TIMESTAMP_NTZ""",
    "campaign_files": """
        file_id BIGINT, advertiser_id BIGINT, file_name STRING, date_format STRING,
        csv_text STRING, uploaded_at TIMESTAMP_NTZ""",
    "advertisers": """
        advertiser_id BIGINT, advertiser_name STRING, industry STRING, agency_id BIGINT""",
    "channel_catalog": "channel STRING, channel_group STRING",
    "budget_requests": """
        request_id BIGINT, advertiser_id BIGINT, budget DOUBLE, start_date DATE, end_date DATE,
        submitted_at TIMESTAMP_NTZ""",
    "plan_lines": "line_id BIGINT, request_id BIGINT, channel STRING, planned_spend DOUBLE",
    "scenarios": "scenario_id BIGINT, advertiser_id BIGINT, budget DOUBLE, revenue_target DOUBLE",
    "scenario_channels": """
        scenario_id BIGINT, channel STRING, channel_group STRING, assumed_coef DOUBLE,
        min_spend DOUBLE, max_spend DOUBLE""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
