"""DuckDB reference queries for the jobs that can be expressed in SQL.

The queries are an independent check on the Spark code. Each is named after its job, is stored in
the ``sql`` directory next to it, and reads the input tables as views of the same names.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def _read(package: str, name: str) -> str:
    return (
        resources.files(package)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def build_duckdb_sql(job: Callable) -> str:
    """Build the reference query for ``job``, with the ``parsed`` and ``facts`` cleaning CTEs."""
    parsed = _read("spendcurve.operators", "parsed_campaigns")
    facts = _read("spendcurve.operators", "campaign_facts")
    query = _read(job.__module__.rpartition(".")[0], job.__name__)
    return (
        f"WITH parsed AS (\n{parsed}), facts AS (\n{facts})\nSELECT * FROM (\n{query})"
    )
