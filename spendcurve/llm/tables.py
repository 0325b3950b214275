"""Corpus tables, each stored as one Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcurve.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its stored schema, which has at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, table))
