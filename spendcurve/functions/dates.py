"""Calendar bucketing for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_date,
    month,
    substring,
    to_date,
    trunc,
    year,
)

from spendcurve.functions.columns import ColumnOrName, as_column


def truncate_date(unit: str, timestamp: ColumnOrName) -> Column:
    """Return the first date of the ``day``, ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    day = to_date(timestamp)
    return day if unit == "day" else trunc(day, unit)


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_index_to_date(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    index = as_column(index)
    return make_date(floor(index / 12), index % 12 + 1, lit(1))
