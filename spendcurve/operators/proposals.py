"""Evaluation of externally supplied plans, given as lines of ``channel`` and ``planned_spend``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    bround,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    when,
)

from spendcurve.functions.columns import coalesce_zero
from spendcurve.functions.money import gross_roi, combine_money, money_sum, split_money
from spendcurve.functions.response import budget_tolerance, incremental_revenue
from spendcurve.modelling.scoring import lookup_coefs
from spendcurve.operators.outcomes import NO_MODEL
from spendcurve.operators.planning import with_optimal_revenue
from spendcurve.operators.skew import attach, join_segments
from spendcurve.sources.workspace import materialize


def project_revenue(
    lines: DataFrame, models: DataFrame, plan_keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each plan's status and, if ok, its projected revenue and the optimum for its spend.

    ``lines`` must include the model key columns ``by``. Lines are summed per channel first because
    the response is nonlinear. A null or negative amount gives the status ``bad_spend``.
    """
    models = materialize(models.select(*by, "coefs"))
    channel_spends = lines.groupBy(*plan_keys, *by, "channel").agg(
        money_sum("planned_spend").alias("spend"),
        bool_or(expr("planned_spend IS NULL OR planned_spend < 0")).alias("bad_spend"),
    )
    status = (
        when(~bool_and("has_model"), NO_MODEL)
        .when(~bool_and("known_channel"), "unknown_channel")
        .when(bool_or("bad_spend"), "bad_spend")
        .otherwise("ok")
    )
    plans = (
        lookup_coefs(channel_spends, models, by, spread=[*plan_keys, "channel"])
        .groupBy(*plan_keys, *by)
        .agg(
            status.alias("status"),
            when(status == "ok", money_sum("spend")).alias("budget"),
            when(status == "ok", F.sum(incremental_revenue("coef", "spend"))).alias(
                "planned_revenue"
            ),
        )
    )
    optimal_revenue = when(
        col("status") == "ok", greatest("optimal_revenue", "planned_revenue")
    )
    return with_optimal_revenue(plans, models, by, spread=plan_keys).select(
        *plan_keys,
        "status",
        col("budget").alias("total_spend"),
        "planned_revenue",
        gross_roi("planned_revenue", "budget").alias("incremental_roi"),
        optimal_revenue.alias("optimal_revenue"),
    )


def check_feasibility(
    lines: DataFrame,
    budgets: DataFrame,
    plan_keys: Sequence[str],
    spread: Sequence[str],
) -> DataFrame:
    """Return the line count, total spend, slack and feasibility of each plan in ``budgets``.

    A plan is feasible if its budget is non-negative, its total is within budget and every line has
    a non-null amount between 0 and the budget. See ``attach`` for ``spread``.
    """
    budgets = budgets.select(*plan_keys, "budget")
    budget = col("budget")
    tolerance = budget_tolerance("budget")
    in_bounds = col("planned_spend").between(-tolerance, budget + tolerance)
    totals = (
        attach(lines, budgets, plan_keys, spread)
        .groupBy(*plan_keys)
        .agg(
            count("*").alias("n_lines"),
            money_sum("planned_spend").alias("total_spend"),
            (count("*") - count_if(in_bounds)).alias("n_out_of_bounds"),
        )
    )
    plans = join_segments(budgets, totals, plan_keys, "left")

    parts = zip(split_money(budget), split_money("total_spend"))
    slack = combine_money(
        *(budget_part - spend_part for budget_part, spend_part in parts)
    )
    within_budget = (budget >= 0) & (col("total_spend") <= budget + tolerance)
    return plans.fillna(0, ["n_lines", "total_spend", "n_out_of_bounds"]).select(
        *plan_keys,
        budget,
        "n_lines",
        "total_spend",
        bround(slack, 2).alias("slack"),
        "n_out_of_bounds",
        (within_budget & (col("n_out_of_bounds") == 0)).alias("success"),
    )


def compare_with_actuals(
    lines: DataFrame, actuals: DataFrame, plan_keys: Sequence[str]
) -> DataFrame:
    """Full outer join planned and actual amounts by plan and channel, filling nulls with 0.

    ``actuals`` has spend and revenue per plan and channel. Lines with a null channel are ignored.
    """
    join_keys = [*plan_keys, "channel"]
    valid_lines = lines.filter("channel IS NOT NULL")
    planned = valid_lines.groupBy(join_keys).agg(
        money_sum("planned_spend").alias("planned")
    )
    coverage = (
        when(isnull("planned"), "actual_only")
        .when(isnull("spend"), "planned_only")
        .otherwise("both")
    )
    return planned.join(actuals, join_keys, "full").select(
        *join_keys,
        coalesce_zero("planned").alias("planned_spend"),
        coalesce_zero("spend").alias("actual_spend"),
        coalesce_zero("revenue").alias("actual_revenue"),
        coverage.alias("coverage"),
    )
