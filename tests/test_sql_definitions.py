"""Check that every job with a SQL definition returns the same result as that SQL."""

from pathlib import Path

import pytest

import spendcurve
from spendcurve.cli import discover_table_jobs
from spendcurve.definitions import build_duckdb_sql
from tests.support.compare import assert_rows

SQL_DEFINITION_NAMES = sorted(
    file.stem
    for package in ("plans", "streaming")
    for file in Path(spendcurve.__file__).parent.glob(f"{package}/sql/*.sql")
)


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
def test_job_matches_sql_definition(spark, data, name):
    job = discover_table_jobs()[name]
    expected_columns, expected_rows = data.sql(build_duckdb_sql(job))
    result = job(spark, data.dir)
    assert result.columns == expected_columns
    assert_rows(result, expected_rows)
