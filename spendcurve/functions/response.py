"""The response curve ``coef * ln(1 + spend)`` and optimal budget allocation across such curves.

The optimal allocation has a closed form, known as water-filling (Boyd and Vandenberghe, *Convex
Optimization*, section 5.5.3). Channels are funded in descending order of coefficient until all
funded channels have the same marginal return. These channels are summarised in a *funded set*:
a struct of their count ``n`` and the ``total``, ``highest`` and ``lowest`` of their coefficients.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from spendcurve import defaults
from spendcurve.functions.columns import ColumnOrName, as_column, clip_non_negative

# Reports count a channel as funded when its spend, in dollars, exceeds this threshold.
MIN_SPEND = 1e-6


def incremental_revenue(coef: ColumnOrName, spend: ColumnOrName) -> Column:
    """Return a channel's incremental revenue for one period's spend, excluding the intercept."""
    return as_column(coef) * log1p(spend)


def marginal_return(coef: ColumnOrName, spend: ColumnOrName) -> Column:
    """Return a channel's marginal revenue per dollar at the given ``spend``."""
    return as_column(coef) / (1 + as_column(spend))


def marginal_roi(coef: ColumnOrName, base_spend: float = defaults.BASE_SPEND) -> Column:
    """Compute the marginal return at a common benchmark spend, so channels are comparable."""
    if not base_spend >= 0:
        raise ValueError(f"the base spend must not be negative, got {base_spend}")
    return marginal_return(coef, lit(float(base_spend)))


def is_funded(spend: ColumnOrName) -> Column:
    """Check whether a planned spend exceeds rounding noise."""
    return as_column(spend) > MIN_SPEND


def budget_tolerance(budget: ColumnOrName) -> Column:
    """Return the rounding tolerance by which a plan may exceed its budget or bounds."""
    return 1e-9 * greatest(budget, lit(1.0))


def make_funded_set(
    n: Column, total: Column, highest: Column, lowest: Column
) -> Column:
    """Build a funded set struct from its four fields."""
    return struct(
        n.alias("n"),
        total.alias("total"),
        highest.alias("highest"),
        lowest.alias("lowest"),
    )


def qualifies_for_funding(
    coef: Column, budget: Column, n: Column, total: Column
) -> Column:
    """Check whether a channel is funded, given the ``n`` ranked above it and their ``total``.

    The result is the same if ``n`` and ``total`` also include the channel itself.
    """
    return (coef > 0) & (coef * (budget + n) > total)


def find_funded_set(coefs: Column, budget: Column) -> Column:
    """Compute the funded set for an array of coefficients."""

    def add_if_qualified(acc: Column, coef: Column) -> Column:
        n, total = acc["n"], acc["total"]
        updated = make_funded_set(
            n + 1, total + coef, greatest(acc["highest"], coef), coef
        )
        return when(qualifies_for_funding(coef, budget, n, total), updated).otherwise(
            acc
        )

    empty_set = make_funded_set(lit(0), lit(0.0), lit(0.0), lit(0.0))
    return aggregate(sort_array(coefs, asc=False), empty_set, add_if_qualified)


def optimal_spend(
    coef: Column, budget: Column, funded_set: Column, n_channels: Column
) -> Column:
    """Return a channel's optimal spend, or an even split if no channel has a positive return."""
    n, lowest = funded_set["n"], funded_set["lowest"]
    return (
        when(n == 0, budget / n_channels)
        .when(coef < lowest, 0.0)
        .when(lowest == funded_set["highest"], budget / n)
        .otherwise(clip_non_negative(coef / funded_set["total"] * (budget + n) - 1))
    )
