"""Parsers for the text fields of a campaign export. Unparseable values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnull,
    lit,
    nanvl,
    regexp_replace,
    replace,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

from spendcurve import defaults
from spendcurve.functions.columns import ColumnOrName, as_column

# Missing-value placeholders written by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept text such as `1d`, `0x1p3`, `2024` or `2024-03-07 06:00+01`. These
# patterns reject such values, and rely on the cast to validate number syntax and check that a
# date exists.
_NUMBER_CHARACTERS = r"^[-+.0-9eE ]*+\z"
_CURRENCY_CHARACTERS = r"^[-+.0-9eE $,]*+\z"
_ISO_PERIOD = r"^(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?+\z"
_MONTH_FIRST_DATE = r"^(\d\d?)/(\d\d?)/(\d\d\d\d)\z"


def is_missing(text: ColumnOrName) -> Column:
    """Check whether a field is null, empty or a missing-value token."""
    return coalesce(text, lit("")).isin(*MISSING_TOKENS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return when(~is_missing(text), as_column(text))


def is_malformed(text: ColumnOrName, parsed_value: ColumnOrName) -> Column:
    """Check whether a field is present but its ``parsed_value`` is null."""
    return isnull(parsed_value) & ~is_missing(text)


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text)


def _parse_finite_double(text: Column) -> Column:
    # x % inf is x when x is finite, and NaN otherwise. Unlike a comparison, this evaluates the
    # cast only once.
    return nanvl(text.try_cast("double") % math.inf, lit(None))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    return _parse_finite_double(_null_unless_matches(text, _NUMBER_CHARACTERS))


def parse_currency(text: ColumnOrName) -> Column:
    """Parse a number that may contain dollar signs and commas anywhere, such as ``-$1,234.50``."""
    amount = _null_unless_matches(text, _CURRENCY_CHARACTERS)
    return _parse_finite_double(replace(replace(amount, lit("$")), lit(",")))


def parse_period(text: ColumnOrName, date_format: str | None = None) -> Column:
    """Parse a valid date, with an optional time of day, as ``timestamp_ntz``.

    Expects ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, unless
    ``date_format`` specifies another Spark datetime pattern. The session time zone is ignored.
    """
    if date_format is None:
        return _null_unless_matches(text, _ISO_PERIOD).try_cast("timestamp_ntz")
    # Parse as UTC, since the time may fall in a daylight saving gap in the session time zone.
    instant = try_to_timestamp(concat(text, lit("Z")), lit(f"{date_format}X"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def month_first_to_iso(text: ColumnOrName) -> Column:
    """Convert an ``M/d/yyyy`` date string to ``yyyy-MM-dd``."""
    date = _null_unless_matches(text, _MONTH_FIRST_DATE)
    reordered = regexp_replace(date, _MONTH_FIRST_DATE, "$3-$1-$2")
    return reordered.try_cast("date").cast("string")


def clip_roi(roi: ColumnOrName, floor: float = defaults.ROI_FLOOR) -> Column:
    """Clip ROI to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    roi = as_column(roi)
    return when(roi < floor, float(floor)).otherwise(roi)


def derive_revenue(cost: ColumnOrName, roi: ColumnOrName) -> Column:
    """Compute revenue from ``cost`` and net ``roi``, expressed as a ratio."""
    return as_column(cost) * (1 + as_column(roi))
