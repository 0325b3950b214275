"""Helpers for writing test input tables and loading them into memory."""

import os
from datetime import datetime
from functools import cached_property
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendcurve.sources.tables import SCHEMAS
from tests.support import naive

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def sample_dir(name="sf0.001"):
    """Return the directory of the named sample dataset."""
    if not os.environ.get("TEST_DATA_DIR"):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_campaign_row(date, channel, cost, roi, **fields):
    """Build a row of the campaigns table, with ``fields`` overriding the defaults."""
    raw_fields = {
        "campaign_date": date,
        "channel_used": channel,
        "acquisition_cost": cost,
        "roi": roi,
    }
    return (
        {"record_id": 1, "advertiser_id": 1, "received_at": datetime(2024, 6, 1)}
        | raw_fields
        | fields
    )


def write_rows(path, table_name, rows):
    """Write dicts to a Parquet file with the schema of ``table_name``; missing fields are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


class Dataset:
    """Input tables loaded from a folder, one attribute per table, with cached reference results."""

    def __init__(self, folder):
        self.dir = str(folder)
        for name, rows in read_tables(folder).items():
            setattr(self, name, [SimpleNamespace(**row) for row in rows])

    @classmethod
    def write(cls, folder, **tables):
        """Write and load a dataset; tables that are not provided are written empty."""
        for name in SCHEMAS:
            write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
        return cls(folder)

    def sql(self, query):
        """Run a DuckDB query against the tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.dir}/{name}.parquet").create_view(name)
            result = connection.sql(query)
            return result.columns, result.fetchall()

    @cached_property
    def facts(self):
        return naive.clean(self.campaigns)

    @cached_property
    def portfolio(self):
        """The portfolio model as a single-element list, or an empty list if it cannot be fitted."""
        return list(naive.fit_per_group({(): self.facts}).values())

    @cached_property
    def models(self):
        return naive.fit_per_group(naive.group(self.facts, "advertiser_id"))

    @cached_property
    def uploads(self):
        return [naive.read_upload(file) for file in self.campaign_files]

    @cached_property
    def upload_models(self):
        return naive.fit_per_group(
            {upload.file_id: upload.facts for upload in self.uploads}
        )

    @cached_property
    def industries(self):
        industry_by_id = {row.advertiser_id: row.industry for row in self.advertisers}
        return {
            key: "unknown" if industry_by_id.get(key) is None else industry_by_id[key]
            for key in self.models
        }
