"""Helpers for columns and column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, inline, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or quotes."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Make ``names`` unique by suffixing each duplicate or reserved name with its position.

    Spark column names are case-insensitive, so ``Email`` and ``email`` would collide.
    """
    seen = {name.casefold() for name in reserved}
    unique_names = []
    for position, name in enumerate(names, start=1):
        while name.casefold() in seen:
            name = f"{name}_{position}"
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names


def coalesce_unknown(label: ColumnOrName) -> Column:
    """Replace a null grouping label with ``unknown``."""
    return coalesce(label, lit("unknown"))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip_non_negative(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return greatest(lit(0.0), value)


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown through ``withColumn`` duplicates the column's expression in the filter.
    Spark cannot do that with the output of ``inline``, while filters on other columns are still
    pushed down to the scan.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    extended_df = rows.select("*", inline(array(fields)))
    replaced_cols = [rows[name] for name in rows.columns if name.lower() in columns]
    return extended_df.drop(*replaced_cols) if replaced_cols else extended_df
