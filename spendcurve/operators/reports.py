"""Budget report tables for a single portfolio or multiple segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    map_entries,
    posexplode,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from spendcurve import defaults
from spendcurve.functions.formatting import (
    fixed_text,
    gain_text,
    money_text,
    percent_text,
)
from spendcurve.functions.money import gross_roi, round_cents
from spendcurve.functions.response import marginal_roi
from spendcurve.modelling.models import join_fit_outcomes, try_fit_models
from spendcurve.operators.outcomes import INFEASIBLE_PLAN, NEGATIVE_BUDGET
from spendcurve.operators.planning import explode_plans, plan_budgets

# The main channel-level and segment-level columns in the output of recommend.
CHANNEL_REPORT_COLUMNS = ("channel", "mroi", "recommended_budget", "even_split_budget")
SEGMENT_REPORT_COLUMNS = (
    "r2",
    "optimal_revenue",
    "even_split_revenue",
    "historical_roi",
)


def plan_segments(
    segments: DataFrame,
    cells: DataFrame,
    by: Sequence[str] = (),
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """Fit a model for each row of ``segments`` and add it with the plan for the row's ``budget``.

    A segment that cannot be reported on gets a failure ``reason`` without affecting the others.
    """
    return plan_models(
        join_fit_outcomes(segments, try_fit_models(cells, by, alpha), by)
    )


def plan_models(models: DataFrame) -> DataFrame:
    """Add the plan for each row's ``budget`` and record any planning failure in ``reason``."""
    reason = (
        when(col("budget") < 0, NEGATIVE_BUDGET)
        .when(isnotnull("reason"), col("reason"))
        .when(~col("success"), INFEASIBLE_PLAN)
    )
    return plan_budgets(models).withColumn("reason", reason)


def format_channel_plans(
    plans: DataFrame, base_spend: float = defaults.BASE_SPEND
) -> DataFrame:
    """Explode plans by channel, adding mroi, mroi_text and budgets rounded to cents for display."""
    mroi = marginal_roi("coef", base_spend)
    return explode_plans(plans).withColumns(
        {
            "mroi": mroi,
            "mroi_text": fixed_text(mroi, 3),
            "recommended_budget": round_cents("optimal_spend"),
            "even_split_budget": round_cents("even_spend"),
        }
    )


def recommendation_table(
    plans: DataFrame, by: Sequence[str] = (), base_spend: float = defaults.BASE_SPEND
) -> DataFrame:
    """Return each channel's marginal ROI with its recommended and even-split budgets."""
    return format_channel_plans(plans, base_spend).select(
        *by, "channel", "mroi", "mroi_text", "recommended_budget", "even_split_budget"
    )


def model_summary(plans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the report header: model fit, historical totals and budget, as numbers and text."""
    return plans.select(
        *by,
        "r2",
        "spend",
        "revenue",
        "historical_roi",
        fixed_text("r2", 4).alias("r2_text"),
        fixed_text("historical_roi", 2).alias("roi_text"),
        money_text("budget").alias("budget_text"),
        money_text("spend").alias("spend_text"),
        money_text("revenue").alias("revenue_text"),
    )


def with_incremental_roi(plans: DataFrame) -> DataFrame:
    """Add optimal_roi and even_split_roi: gross projected revenue per dollar spent."""
    return plans.withColumns(
        {
            "optimal_roi": gross_roi("optimal_revenue", "optimal_total"),
            "even_split_roi": gross_roi("even_split_revenue", "budget"),
        }
    )


def financial_summary(plans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four formatted metric rows comparing each optimal plan with the even split."""
    # Metric name -> (optimal plan text, even split text).
    metrics = {
        "Projected Incremental Revenue": (
            money_text("optimal_revenue"),
            money_text("even_split_revenue"),
        ),
        "Total Budget Invested": (money_text("optimal_total"), money_text("budget")),
        "Incremental ROI": (
            fixed_text("optimal_roi", 2),
            fixed_text("even_split_roi", 2),
        ),
        "Optimization Value Add": (lit(""), gain_text("gain")),
    }
    stack_args = []
    for position, (metric, formatted_values) in enumerate(metrics.items(), start=1):
        stack_args += [lit(position), lit(metric), *formatted_values]
    stacked = stack(lit(len(metrics)), *stack_args)
    return with_incremental_roi(plans).select(
        *by, stacked.alias("position", "metric", "optimized", "even_split")
    )


def mroi_ranking(
    models: DataFrame, by: Sequence[str] = (), base_spend: float = defaults.BASE_SPEND
) -> DataFrame:
    """Rank each model's channels by descending marginal ROI, then by name, without a shuffle."""

    def build_sort_key(entry: Column) -> Column:
        mroi = marginal_roi(entry["value"], base_spend)
        negated_mroi = 0.0 - F.round(mroi, defaults.RANK_DECIMALS)
        return struct(
            negated_mroi.alias("order"),
            entry["key"].alias("channel"),
            mroi.alias("mroi"),
        )

    ranked = sort_array(transform(map_entries("coefs"), build_sort_key))
    return models.select(*by, posexplode(ranked).alias("place", "line")).select(
        *by,
        "line.channel",
        (col("place") + 1).alias("position"),
        "line.mroi",
        fixed_text("line.mroi", 3).alias("mroi_text"),
    )


def allocation_shares(plans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each channel's percentage of the optimal and even splits, or null if budget is 0."""
    shares = {
        "optimal": try_divide(100 * col("optimal_spend"), "optimal_total"),
        "even_split": try_divide(100 * col("even_spend"), "budget"),
    }
    return (
        explode_plans(plans)
        .withColumns(shares)
        .unpivot([*by, "channel"], list(shares), "plan_name", "share_pct")
        .select(*by, "plan_name", "channel", "share_pct")
        .withColumn("share_text", percent_text("share_pct"))
    )


def plan_gain(plans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each optimal plan's revenue gain over the even split."""
    return plans.select(*by, "optimal_revenue", "even_split_revenue", "gain")


def report_tables(
    plans: DataFrame, by: Sequence[str] = (), base_spend: float = defaults.BASE_SPEND
) -> dict[str, DataFrame]:
    """Build the three report tables from the accepted rows of ``plan_segments``."""
    return {
        "recommendation": recommendation_table(plans, by, base_spend),
        "model_summary": model_summary(plans, by),
        "financial_summary": financial_summary(plans, by),
    }
