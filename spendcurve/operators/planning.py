"""Budget allocation across the channels of a fitted model.

A model stores all its channels in one row, so these plans are projections and need no shuffle.
For inputs of any size with one row per channel, see :mod:`spendcurve.operators.allocation`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    map_entries,
    map_values,
    size,
    struct,
    transform,
    zip_with,
)

from spendcurve import defaults
from spendcurve.functions.columns import clip_non_negative, compute_once, coalesce_zero
from spendcurve.functions.money import normalize_negative_zero
from spendcurve.functions.response import (
    budget_tolerance,
    find_funded_set,
    is_funded,
    marginal_return,
    optimal_spend,
    incremental_revenue,
)
from spendcurve.operators.skew import attach


def validate_budget(budget: float) -> float:
    """Return ``budget`` unchanged, or raise ValueError if it is negative or not finite."""
    if not 0 <= budget < math.inf:
        raise ValueError(f"the budget must be finite and not negative, got {budget}")
    return budget


def with_budget(df: DataFrame, budget: float = defaults.BUDGET) -> DataFrame:
    """Add a constant ``budget`` column."""
    return df.withColumn("budget", lit(float(validate_budget(budget))))


def fill_budget(df: DataFrame, default: float = defaults.BUDGET) -> DataFrame:
    """Fill nulls in the ``budget`` column with ``default``."""
    filled = coalesce(
        normalize_negative_zero("budget"), lit(float(validate_budget(default)))
    )
    return df.withColumn("budget", filled)


@cache
def _funded_channels() -> Column:
    return find_funded_set(map_values("coefs"), col("budget"))


@cache
def _plan_lines() -> Column:
    budget = col("budget")
    funded = col("funded")
    n_channels = size("coefs")

    def build_plan_line(entry: Column) -> Column:
        return struct(
            entry["key"].alias("channel"),
            entry["value"].alias("coef"),
            optimal_spend(entry["value"], budget, funded, n_channels).alias(
                "optimal_spend"
            ),
            (budget / n_channels).alias("even_spend"),
        )

    return transform(map_entries("coefs"), build_plan_line)


@cache
def _plan_totals() -> dict[str, Column]:
    def sum_lines(get_value: Callable[[Column], Column]) -> Column:
        return aggregate("plan", lit(0.0), lambda acc, line: acc + get_value(line))

    return {
        "optimal_revenue": sum_lines(
            lambda line: incremental_revenue(line.coef, line.optimal_spend)
        ),
        "even_split_revenue": sum_lines(
            lambda line: incremental_revenue(line.coef, line.even_spend)
        ),
        "optimal_total": sum_lines(lambda line: line.optimal_spend),
    }


def gain_over_even_split() -> Column:
    """Return optimal_revenue minus even_split_revenue, floored at 0 to absorb rounding error."""
    return clip_non_negative(expr("optimal_revenue - even_split_revenue"))


def plan_budgets(models: DataFrame) -> DataFrame:
    """Allocate each row's ``budget``, which must be non-negative, across the channels in ``coefs``.

    Adds ``plan`` (an array of channel, coef, optimal_spend and even_spend), optimal_revenue,
    even_split_revenue, gain (their difference), optimal_total (total allocated spend) and success
    (whether the optimal plan satisfies its budget and bounds). The whole budget is treated as a
    single period's spend.
    """
    with_funded = compute_once(models, funded=_funded_channels())
    plans = (
        compute_once(with_funded, plan=_plan_lines())
        .drop("funded")
        .withColumns(_plan_totals())
    )
    within_budget = expr("optimal_total - budget") <= budget_tolerance("budget")
    success = within_budget & (array_min("plan.optimal_spend") >= 0)
    return plans.withColumns({"gain": gain_over_even_split(), "success": success})


def explode_plans(plans: DataFrame) -> DataFrame:
    """Explode plans to one row per channel, with channel, coef, optimal_spend and even_spend."""
    return plans.select("*", inline("plan")).drop("plan", "coefs")


def plan_channels(models: DataFrame, budget: float = defaults.BUDGET) -> DataFrame:
    """Allocate the same budget for every model and return one row per channel."""
    return explode_plans(plan_budgets(with_budget(models, budget)))


def sweep_budgets(models: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Build a plan per model and budget, with n_funded and the next dollar's marginal_return."""
    budget_array = lit([float(validate_budget(budget)) for budget in budgets])
    plans = plan_budgets(models.withColumn("budget", explode(budget_array)))
    funded_spends = F.filter("plan.optimal_spend", is_funded)
    returns = zip_with("plan.coef", "plan.optimal_spend", marginal_return)
    return plans.withColumns(
        {
            "n_funded": size(funded_spends).cast("bigint"),
            "marginal_return": array_max(returns),
        }
    )


def _build_revenue_frontier(models: DataFrame, by: Sequence[str]) -> DataFrame:
    """Express each model's optimal revenue as a piecewise function of the budget.

    There is one interval per funded channel, from the budget at which it is first funded
    (``opens``) to the budget at which the next one is (``closes``). Within an interval, revenue
    grows logarithmically from ``opening_revenue``, scaled by funded_total, the sum of the funded
    channels' coefficients.
    """
    coef_window = Window.partitionBy(*by).orderBy(desc("coef"), "channel")
    channels = models.select(*by, explode("coefs").alias("channel", "coef")).filter(
        "coef > 0"
    )
    running_totals = {
        "n_funded": count("*").over(coef_window),
        "funded_total": F.sum("coef").over(coef_window),
        "logs": F.sum(expr("coef * ln(coef)")).over(coef_window),
    }
    # The running maximum prevents overlapping intervals caused by rounding on tied coefficients.
    return (
        channels.withColumns(running_totals)
        .withColumn(
            "opens", F.max(expr("funded_total / coef - n_funded")).over(coef_window)
        )
        .withColumn("closes", lead("opens", default=math.inf).over(coef_window))
        .withColumn("opening_revenue", expr("logs - funded_total * ln(coef)"))
        .select(*by, "opens", "closes", "opening_revenue", "funded_total", "n_funded")
    )


def with_optimal_revenue(
    df: DataFrame, models: DataFrame, by: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Add the optimal_revenue for each row's ``budget``, or 0 if its model has no positive coef.

    The value is looked up on the model's revenue frontier without computing a plan, which is much
    cheaper when there are many budgets per model. See ``attach`` for ``spread``.
    """
    in_interval = expr("opens <= budget AND budget < closes")
    revenue_increase = expr(
        "funded_total * log1p((budget - opens) / (opens + n_funded))"
    )
    revenue = col("opening_revenue") + revenue_increase
    joined = attach(
        df, _build_revenue_frontier(models, by), by, spread, "left", where=in_interval
    )
    return joined.select(*df.columns, coalesce_zero(revenue).alias("optimal_revenue"))
