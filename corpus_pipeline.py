"""Turn raw documents into packed training sequences using the ``spendcurve.llm`` operators.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spendcurve.llm.exact_dedup import drop_exact_duplicates
from spendcurve.llm.jaccard_join import drop_near_duplicates
from spendcurve.llm.language import has_letter, filter_by_language, train_language_model
from spendcurve.llm.mixing import apply_mixture
from spendcurve.llm.packing import pack_documents
from spendcurve.llm.queries import plan_standard_mixture
from spendcurve.llm.tables import read_corpus
from spendcurve.session import build_session
from spendcurve.sources.workspace import new_run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where at least half of the words belong to a single corpus language.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from
    training. If no row has a ``lang``, every text containing a letter is kept.
    """
    model = train_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(has_letter())
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights; null counts as a source."""
    return apply_mixture(docs, plan_standard_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words of every row, including repeated rows, into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table and return the sequence layout.

    Each stage writes Parquet to a new subdirectory of ``out_dir`` (by default in the shared
    workspace) for the next stage to read. Extra columns pass through; empty input gives no rows.
    """
    out_dir = out_dir or new_run_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
