"""Queries that run each corpus operator on its full stored table with production settings."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from spendcurve.llm.exact_dedup import find_exact_duplicates
from spendcurve.llm.extraction import main_text, train_extractor
from spendcurve.llm.jaccard_join import find_near_duplicates
from spendcurve.llm.language import predict_language, train_language_model
from spendcurve.llm.mixing import MixturePlan, round_robin_weights, plan_mixture
from spendcurve.llm.neighbours import nearest_neighbours
from spendcurve.llm.packing import pack_documents
from spendcurve.llm.quality import quality_score, train_quality_model
from spendcurve.llm.sampling import assign_fold
from spendcurve.llm.secrets import BASE_RULES, scan_secrets
from spendcurve.llm.substring_dedup import remove_repeated_passages
from spendcurve.llm.tables import read_corpus

QUALITY_THRESHOLD = 0.3


def _read_sql(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


# DuckDB reference queries over the same tables, used to validate results independently.
EXACT_COPIES_SQL = _read_sql("exact_copies")
NEAR_COPIES_SQL = _read_sql("near_copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in packed training sequences of 512 to 8,192 words."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def extract_page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Train an extractor on ``labelled_pages`` and return each page's main text and its length."""
    texts = pages.select(
        "page_id", "url", main_text(train_extractor(labelled_pages)).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def plan_standard_mixture(docs: DataFrame) -> MixturePlan:
    """Plan a mixture with 1.5x the words, round-robin source weights 3, 1, 2 and a 2-epoch cap."""
    return plan_mixture(docs, round_robin_weights([3, 1, 2]), scale=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation and source target from ``plan_standard_mixture``."""
    return plan_standard_mixture(read_corpus(spark, data_dir, "documents")).documents


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and digest."""
    scanned = scan_secrets(read_corpus(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "path.doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses five-word shingles and a Jaccard similarity threshold of 0.8.
    """
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = assign_fold(4).eqNullSafe(2)
    prediction = predict_language(train_language_model(docs.filter(~is_held_out)))
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and summarise the result.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding the labels of one of five folds out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = assign_fold(5).eqNullSafe(0)
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
