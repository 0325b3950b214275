"""Helpers for the cluster's shared directory, used for intermediate results and default outputs."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "SPENDCURVE_WORK_DIR"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs in a single local process may leave the setting unset. It then uses the
    folder in the environment variable ``SPENDCURVE_WORK_DIR``, or else one in its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = (
            os.environ.get(WORK_DIR_ENV_VAR) or f"{warehouse_dir}/spendcurve-work"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared directory for one run of ``job``."""
    return f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def passing_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a temporary directory in the shared directory and delete it recursively on exit."""
    path = new_run_dir(spark, job)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to reliable storage so it can be reused and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet to allow column pruning and predicate pushdown."""
    path = new_run_dir(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, on the default file system if it has no scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` matching the glob ``pattern``, including hidden files."""
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", base_dir) + f"/{pattern}"
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
