"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
)

from spendcurve.llm.rows import row_key, text_or_empty, uniform

MAX_LABELS = 256


class LabelledSample(NamedTuple):
    """Untruncated texts in random order, their labels, and each label's population count."""

    texts: pa.Array
    labels: list
    population: dict


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for model input: convert nulls to empty strings and replace invalid UTF-8."""
    return make_valid_utf8(text_or_empty(column))


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` cast to a string, modulo ``n_folds``; null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def select_row_metadata(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each row's ``key``, ``n_bytes`` and ``extra_columns``, omitting the text."""
    return docs.select(
        row_key().alias("key"),
        octet_length(text_or_empty()).alias("n_bytes"),
        *extra_columns,
    )


def sample_by_label(
    docs: DataFrame, metadata: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Draw a roughly class-balanced sample of at most ``max_rows`` rows and ``max_bytes`` of text.

    ``metadata`` is the output of ``select_row_metadata`` for the eligible ``docs``, with a
    ``label`` column. Rows with a null label are excluded, and duplicate rows are sampled at most
    once. The sample is independent of row order and partitioning.
    """
    labelled = metadata.filter("label IS NOT NULL").select("key", "n_bytes", "label")
    population = dict(labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(population) > MAX_LABELS:
        raise ValueError(f"a classifier can have at most {MAX_LABELS} labels")
    if not population:
        return LabelledSample(pa.array([], pa.string()), [], {})

    label_counts = map_from_arrays(
        lit(list(population)), lit(list(population.values()))
    )
    sort_key = uniform(lit(seed), "key") * label_counts[col("label")]
    # Each label averages one row per unit of the sort key, so rows above this cutoff will not
    # reach the top max_rows. Filter them out before the shuffle.
    candidates = labelled.filter(sort_key < 2 * max_rows + 100).distinct()
    labels_by_key, remaining_bytes = {}, max_bytes
    for key, n_bytes, label in (
        candidates.orderBy(sort_key, "label").limit(max_rows).collect()
    ):
        if n_bytes <= remaining_bytes:
            labels_by_key[key], remaining_bytes = label, remaining_bytes - n_bytes

    keyed_docs = docs.select(
        row_key()["content"].alias("content"), sanitize_text().alias("text")
    )
    is_sampled = col("content").isin(sorted({key.content for key in labels_by_key}))
    texts_by_hash = dict(
        keyed_docs.filter(is_sampled).dropDuplicates(["content"]).collect()
    )
    sampled_texts = pa.array(
        [texts_by_hash[key.content] for key in labels_by_key], pa.string()
    )
    return LabelledSample(sampled_texts, list(labels_by_key.values()), population)
