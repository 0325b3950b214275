"""Helpers for counting words, building row keys and fetching documents by key.

Operators work on narrow rows to avoid shuffling the text. Since ``doc_id`` may be null or
duplicated, they identify each row by a composite key of its id and content hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from spendcurve.functions.columns import ColumnOrName, exact_column
from spendcurve.operators.skew import attach, explode_range, compute_salt_counts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def uniform(*seeds: ColumnOrName) -> Column:
    """Hash ``seeds`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(2**52)


def row_key(content_columns: Sequence[str] = ("text",)) -> Column:
    """Build a non-null composite key that sorts by ``doc_id``, with null ids last."""
    is_null_id = col("doc_id").isNull()
    null_flags = [col(name).isNull() for name in content_columns]
    return struct(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id"),
        xxhash64(is_null_id, *null_flags, *content_columns).alias("content"),
    )


def number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Add a zero-based ``repeat`` index within each group of identical narrow rows, of any size."""
    counts = df.groupBy(df.columns).agg((count("*") - 1).alias("last_repeat"))
    return explode_range(counts, lit(0), "last_repeat", "repeat").drop("last_repeat")


def fetch_rows_by_key(
    docs: DataFrame,
    selected: DataFrame,
    content_columns: Sequence[str] = ("text",),
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``selected`` to ``docs`` by row ``key``, adding the full row as the struct ``doc``.

    Documents are deduplicated by key before the shuffle. If duplicates differ in their non-content
    columns, the row whose non-content columns sort first as JSON is retained. If ``selected`` may
    have skewed keys, pass the columns to salt the join by as ``spread``.
    """
    columns = {name: exact_column(name) for name in docs.columns}
    tiebreaker = to_json(
        struct(*(columns[name] for name in columns if name not in content_columns))
    )
    keyed_docs = docs.select(
        row_key(content_columns).alias("key"),
        struct(*columns.values()).alias("doc"),
        tiebreaker.alias("others"),
    )
    # Joining on the struct itself would add a cast and shuffle the text a second time.
    join_keys = {"key_id": col("key.id"), "key_content": col("key.content")}
    deduplicated = (
        keyed_docs.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(min_by("doc", "others").alias("doc"))
    )
    selected = selected.withColumns(join_keys)
    if (
        spread
        and not (salts := compute_salt_counts(selected, list(join_keys))).isEmpty()
    ):
        return attach(
            selected, deduplicated, list(join_keys), spread, salts=salts
        ).drop(*join_keys)
    return selected.join(deduplicated, list(join_keys)).drop(*join_keys)
