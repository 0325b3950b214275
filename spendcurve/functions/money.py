"""Sums, ratios and rounding of monetary amounts.

A plain floating-point sum is order-dependent and may not be exactly zero when credits cancel
charges. The jobs branch on such sums (whether spend is positive, at most -1, or constant across
periods), so an amount is split into whole micro-dollars, which add exactly up to about nine
billion dollars, and a remainder, which is zero for typical amounts. Larger or more precise amounts
keep normal floating-point accuracy and, unlike decimals, do not overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

from spendcurve.functions.columns import ColumnOrName, as_column, coalesce_zero

_MICROS_PER_DOLLAR = 1e6
_MAX_EXACT_AMOUNT = 1e9
# A remainder below this fraction of the amount is just rounding error from multiplication.
_ROUNDING_TOLERANCE = 1e-14


def split_money(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into whole micro-dollars and a remainder in dollars."""
    amount = as_column(amount)
    magnitude = F.abs(amount)
    micros = coalesce_zero(
        when(magnitude < _MAX_EXACT_AMOUNT, rint(amount * _MICROS_PER_DOLLAR))
    )
    remainder = amount - micros / _MICROS_PER_DOLLAR
    return micros, coalesce_zero(
        when(F.abs(remainder) >= magnitude * _ROUNDING_TOLERANCE, remainder)
    )


def combine_money(micros: Column, remainder: Column) -> Column:
    """Combine the two parts from ``split_money``, or their sums, into a dollar amount."""
    return micros / _MICROS_PER_DOLLAR + remainder


def money_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return an order-independent sum, or 0 for no values; ``over`` makes it a window function."""
    sums = [F.sum(part) for part in split_money(amount)]
    if over is not None:
        sums = [total.over(over) for total in sums]
    return coalesce_zero(combine_money(*sums))


def net_roi(revenue: ColumnOrName, spend: ColumnOrName) -> Column:
    """Return profit per dollar spent, or null if spend is not positive."""
    spend = as_column(spend)
    return when(spend > 0, (as_column(revenue) - spend) / spend)


def gross_roi(revenue: ColumnOrName, spend: ColumnOrName) -> Column:
    """Return revenue per dollar spent without subtracting cost, or null if spend is zero."""
    return try_divide(revenue, spend)


def normalize_negative_zero(amount: ColumnOrName) -> Column:
    """Convert -0.0 to 0.0 by adding zero."""
    return as_column(amount) + 0.0


def round_cents(amount: ColumnOrName) -> Column:
    """Round an amount to the nearest cent, half to even."""
    return normalize_negative_zero(rint(as_column(amount) * 100) / 100)
