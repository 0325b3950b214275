"""Number formatting for reports. Nulls stay null, and zero never has a minus sign."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    lit,
    regexp_replace,
    replace,
)

from spendcurve.functions.columns import ColumnOrName

_NEGATIVE_ZERO_SIGN = r"^-(?=[0.]+$)"


def _format_number(value: ColumnOrName, decimals: int) -> Column:
    return regexp_replace(format_number(value, decimals), _NEGATIVE_ZERO_SIGN, "")


def money_text(amount: ColumnOrName) -> Column:
    """Format an amount as dollars and cents, such as ``$1,234.50`` or ``$-12.00``."""
    return concat(lit("$"), _format_number(amount, 2))


def gain_text(amount: ColumnOrName) -> Column:
    """Format a dollar amount with a leading plus sign, such as ``+$0.52``."""
    return concat(lit("+"), money_text(amount))


def fixed_text(value: ColumnOrName, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators."""
    return replace(_format_number(value, decimals), lit(","))


def percent_text(percent: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, rounding half to even, such as ``12.5%``."""
    return concat(fixed_text(bround(percent, 1), 1), lit("%"))
