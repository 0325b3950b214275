"""Write result tables and read them back."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendcurve.sources.workspace import glob_paths

log = logging.getLogger(__name__)

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group.

    If any fail, wait for all to finish, then raise the first error in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing table, and read the result back."""
    rows.write.mode("overwrite").parquet(path)
    log.info("wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each table to ``<out_dir>/<name>`` concurrently and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame; ``limit(0)`` tells the optimizer that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if nothing has been written to it yet."""
    if not glob_paths(spark, path, "*"):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)
