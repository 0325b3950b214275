"""Allocate budgets across channels stored one per row, scaling to millions of channels.

Every function takes ``channels`` with the columns ``by`` (the allocation problem's key), ``item``
(the channel's key within a problem), a non-negative ``coef`` and the problem's non-negative
``budget`` on each row. Solutions are exact and non-iterative: each problem needs one distributed
sort, and running totals locate the point where the budget is exhausted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    max_by,
    rint,
    stack,
    try_divide,
    when,
)

from spendcurve.functions.columns import clip_non_negative
from spendcurve.functions.money import gross_roi, money_sum
from spendcurve.functions.response import (
    MIN_SPEND,
    qualifies_for_funding,
    make_funded_set,
    is_funded,
    optimal_spend,
    incremental_revenue,
)
from spendcurve.operators.planning import gain_over_even_split
from spendcurve.operators.skew import (
    attach,
    explode_range,
    join_segments,
    running_totals,
    partition_by_range,
)
from spendcurve.sources.workspace import materialize

CHANNEL_KEYS = ("channel",)


def split_evenly(
    channels: DataFrame, by: Sequence[str], item: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Add even_spend, an equal share of the budget for each channel. Does not require coef."""
    counts = channels.groupBy(*by).agg(F.count("*").alias("n_channels"))
    with_counts = attach(channels, counts, by, spread=item)
    return with_counts.withColumn("even_spend", expr("budget / n_channels")).drop(
        "n_channels"
    )


def allocate(
    channels: DataFrame, by: Sequence[str], item: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Add optimal_spend, which maximises each problem's revenue, and even_spend."""
    coef = col("coef")
    budget = col("budget")
    n_channels = col("n_channels")
    order = [coef.desc(), *item]
    partitioned = partition_by_range(channels, by, order)
    ranked = running_totals(partitioned, by, order, total=coef)

    qualifies = qualifies_for_funding(coef, budget, col("position"), col("total"))
    funded_coef = when(qualifies, coef)
    funded = make_funded_set(
        n=F.count(funded_coef),
        total=F.max(when(qualifies, col("total"))),
        highest=F.max(funded_coef),
        lowest=F.min(funded_coef),
    )
    problems = ranked.groupBy(*by).agg(
        funded.alias("funded"), F.count("*").alias("n_channels")
    )
    return attach(partitioned, problems, by, spread=item).select(
        *channels.columns,
        optimal_spend(coef, budget, col("funded"), n_channels).alias("optimal_spend"),
        (budget / n_channels).alias("even_spend"),
    )


def compare_with_even_split(allocated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise ``allocate`` per problem: channel counts, each plan's revenue and ROI, and gain."""
    totals = allocated.groupBy(*by, "budget").agg(
        F.count("*").alias("n_channels"),
        count_if(is_funded("optimal_spend")).alias("n_funded"),
        F.sum(incremental_revenue("coef", "optimal_spend")).alias("optimal_revenue"),
        F.sum(incremental_revenue("coef", "even_spend")).alias("even_split_revenue"),
    )
    return totals.withColumns(
        {
            "gain": gain_over_even_split(),
            "optimal_roi": gross_roi("optimal_revenue", "budget"),
            "even_split_roi": gross_roi("even_split_revenue", "budget"),
        }
    )


def allocate_within_limits(
    channels: DataFrame, by: Sequence[str], item: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Add feasible and the optimal ``spend`` within each channel's ``lower`` and ``upper`` bounds.

    A null upper bound means unbounded. A channel with coef 0 stays at its lower bound, and spend is
    null for infeasible problems.

    Uses water-filling: at *level* ``v`` a channel spends ``coef * v - 1``, clamped to its bounds.
    Total spend is piecewise linear in the level, with breakpoints where a channel leaves its lower
    bound or reaches its upper bound. The solution lies after the last breakpoint within budget.
    """
    channels = materialize(channels)
    coef, lower, upper, level = map(col, ("coef", "lower", "upper", "level"))
    lower_level = try_divide(1 + lower, coef)
    upper_level = try_divide(1 + upper, coef)
    constraints = channels.groupBy(*by).agg(
        (F.max("budget") - money_sum(lower)).alias("spare"),
        count_if(lower > upper).alias("n_crossed"),
    )

    # After each breakpoint, total spend above the lower bounds is slope * level + offset.
    lower_point = (lower_level, lit(1), -1 - lower)
    upper_point = (upper_level, lit(-1), 1 + upper)
    breakpoints = channels.select(
        *by,
        *item,
        coef,
        stack(lit(2), *lower_point, *upper_point).alias("level", "turn", "shift"),
    ).filter("level IS NOT NULL")
    order = [level, desc("turn"), *item]
    slope_delta = col("turn") * coef
    lines = running_totals(
        breakpoints, by, order, n_open="turn", slope=slope_delta, offset="shift"
    )
    solved_level = expr(
        "IF(n_open > 0, greatest(try_divide(spare - offset, slope), level), level)"
    )
    levels = (
        attach(lines, constraints, by, spread=item)
        .filter("slope * level + offset <= spare")
        .groupBy(*by)
        .agg(max_by(solved_level, "position").alias("level"))
    )

    is_feasible = (col("n_crossed") == 0) & (col("spare") >= -MIN_SPEND)
    # The tolerance stops floating-point error from moving a channel off its exact lower bound.
    at_lower_bound = (coef == 0) | level.isNull() | (level <= lower_level * (1 + 1e-14))
    spend = (
        when(at_lower_bound, lower)
        .when(level >= upper_level, upper)
        .otherwise(least(greatest(coef * level - 1, lower), upper))
    )
    problems = join_segments(constraints, levels, by, "left")
    return attach(channels, problems, by, spread=item).select(
        *channels.columns,
        is_feasible.alias("feasible"),
        when(is_feasible, spend).alias("spend"),
    )


def allocate_with_group_caps(
    channels: DataFrame,
    by: Sequence[str],
    group_col: str,
    max_share: float,
    item: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Add the optimal ``spend``, capping each ``group_col`` group at ``max_share`` of the budget.

    A group at its cap allocates it like a standalone budget, and a group below its cap spends less
    on every channel. That allocation therefore gives per-channel upper bounds that replace the
    group caps. Null is treated as a regular group, and channels with coef 0 get no spend.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"max_share must be above 0 and at most 1, got {max_share}")
    budget = col("budget")
    groups = channels.withColumns(
        {"whole_budget": budget, "budget": budget * max_share}
    )
    bounded = allocate(groups, [*by, group_col], item).withColumns(
        {
            "budget": col("whole_budget"),
            "lower": lit(0.0),
            "upper": col("optimal_spend"),
        }
    )
    plans = allocate_within_limits(
        bounded.select(*channels.columns, "lower", "upper"), by, item
    )
    return plans.select(*channels.columns, "spend")


def allocate_lots(
    channels: DataFrame,
    by: Sequence[str],
    lot_size: float,
    item: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Return each channel's coef and optimal integer ``lots``, breaking ties by lowest ``item``.

    Lots have diminishing returns, so the optimal plan buys those with the largest marginal gains.
    A channel has ``coef / g`` lots (plus or minus two) with a gain of at least ``g``. This brackets
    the gain of the last lot bought: lots above the bracket are guaranteed, and only the few per
    channel inside it are enumerated and ranked, regardless of budget size.
    """
    if not lot_size >= 1:
        raise ValueError(f"a lot must cost at least 1, got {lot_size}")
    totals = channels.groupBy(*by).agg(
        F.count("*").alias("n_channels"), money_sum("coef").alias("coefs")
    )
    # If all coefficients are 0, use equal weights to distribute the lots evenly.
    weighted = attach(channels, totals, by, spread=item).withColumns(
        {
            "weight": expr("IF(coefs > 0, coef, 1)"),
            "weights": expr("IF(coefs > 0, coefs, n_channels)"),
            "n_lots": floor(col("budget") / lot_size),
        }
    )
    weight = col("weight")
    n_lots = col("n_lots")
    n_channels = col("n_channels")

    def count_top_lots(count: Column) -> Column:
        """Count a channel's lots with a marginal gain of at least ``weights / count``."""
        lots = floor(1 / expm1(col("weights") / weight / count) + (1 - 1 / lot_size))
        return when((weight > 0) & (count > 0), least(lots, n_lots)).otherwise(0)

    # The result is less than 1 above, and less than 0.6 + 1 / lot_size below, the channel's
    # proportional share of count, so these two calls give a lower and an upper bound on its lots.
    bracketed = weighted.withColumns(
        {
            "certain": count_top_lots(n_lots - n_channels),
            "possible": count_top_lots(n_lots + n_channels * (0.6 + 1 / lot_size)),
        }
    )

    # A channel's first row represents all of its guaranteed lots and sorts before any other lot.
    lot = col("lot")
    guaranteed_lots = col("certain")
    marginal_gain = weight * log1p(lot_size / (1 + float(lot_size) * (lot - 1)))
    candidates = explode_range(bracketed, guaranteed_lots, "possible", "lot").select(
        *by,
        *item,
        "coef",
        n_lots,
        lot,
        when(lot == guaranteed_lots, math.inf).otherwise(marginal_gain).alias("gain"),
        when(lot == guaranteed_lots, guaranteed_lots).otherwise(1).alias("offered"),
    )
    ranked = running_totals(
        candidates, by, [desc("gain"), *item, lot], bought="offered"
    )
    lots = F.sum(when(rint("bought") <= n_lots, col("offered")).otherwise(0))
    return ranked.groupBy(*by, *item, "coef").agg(lots.alias("lots"))


def find_required_budgets(
    channels: DataFrame, by: Sequence[str], item: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Return the required_budget and n_funded to reach each problem's positive revenue ``target``.

    The input has ``target`` instead of ``budget``; problems with no positive coef are omitted. At
    level ``v``, each channel with ``coef * v > 1`` earns ``coef * ln(coef * v)``. This is solved
    for ``ln(v)`` over the channels that become funded before the target is reached.
    """
    coef = col("coef")
    eligible = channels.filter(coef > 0).select(*by, *item, coef, "target")
    ranked = running_totals(
        eligible, by, [coef.desc(), *item], total=coef, logs=coef * ln(coef)
    )
    levels = (
        ranked.filter("position = 1 OR logs - total * ln(coef) < target")
        .groupBy(*by)
        .agg(max_by(expr("(target - logs) / total"), "position").alias("log_level"))
    )
    spend = clip_non_negative(expm1(ln(coef) + col("log_level")))
    return (
        attach(eligible, levels, by, spread=item)
        .withColumn("spend", spend)
        .groupBy(*by)
        .agg(
            money_sum("spend").alias("required_budget"),
            count_if(is_funded("spend")).alias("n_funded"),
        )
    )
