"""Portfolio-level jobs that build the model frame, model and budget report from a campaign CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from spendcurve import defaults
from spendcurve.functions.columns import deduplicate_column_names
from spendcurve.modelling.models import (
    MODEL_FIELDS,
    explode_coefficients,
    join_fit_outcomes,
    try_fit_models,
)
from spendcurve.operators import frames, reports, rollups
from spendcurve.operators.cleaning import CleaningRules, screen_campaigns
from spendcurve.operators.outcomes import (
    INFEASIBLE_PLAN,
    NO_MODEL,
    filter_accepted,
    filter_rejected,
)
from spendcurve.operators.planning import explode_plans, validate_budget, with_budget
from spendcurve.operators.skew import join_segments
from spendcurve.plans.inputs import export_csv, portfolio_cells, read_records
from spendcurve.sources.campaign_csv import HEADERS, campaign_fields, scan_csv
from spendcurve.sources.model_store import save_models
from spendcurve.sources.outputs import (
    run_concurrently,
    read_or_empty,
    write_table,
    write_tables,
)
from spendcurve.sources.workspace import materialize, new_run_dir

log = logging.getLogger(__name__)

STORED_MODEL_SCHEMA = f"{MODEL_FIELDS}, target_name STRING"
REPLAN_BUDGETS = (0, 100, 250_000, 5_000_000)


def report_from_csv(
    spark: SparkSession,
    csv_path: str,
    budget: float,
    out_dir: str,
    *,
    target: str = defaults.TARGET_NAME,
    strict: bool = False,
    headers: Mapping[str, str] = HEADERS,
    date_format: str | None = None,
    roi_floor: float = defaults.ROI_FLOOR,
    alpha: float = defaults.RIDGE_ALPHA,
    base_spend: float = defaults.BASE_SPEND,
) -> DataFrame:
    """Clean a campaign CSV, fit the model, allocate ``budget`` and write the report to ``out_dir``.

    The report consists of recommendation, model_summary and financial_summary, plus the chart
    tables trend, mroi_ranking, allocation_share and gain. Rows with a malformed number are
    quarantined, or fail the run if ``strict`` is set. If there is no model or the plan violates its
    budget, the report tables are empty and no_report records the reason. Returns the recommendation
    with summary metrics.

    The model is saved to the models table for ``plan_from_model``. ``target`` labels the revenue in
    the models and trend tables and does not affect any calculation.

    Unreadable input, missing columns and a negative budget raise an error.
    """
    validate_budget(budget)
    raw = campaign_fields(scan_csv(spark, csv_path, headers.values()), headers)
    screened = screen_campaigns(
        raw, rules=CleaningRules(strict, date_format, roi_floor)
    )
    portfolio = with_budget(screened.segments, budget)
    outcome = materialize(reports.plan_segments(portfolio, screened.cells, alpha=alpha))
    n_rows, n_facts, reason = outcome.select("n_rows", "n_facts", "reason").first()
    log.info("%s has %d records, of which %d are usable", csv_path, n_rows, n_facts)
    if reason:
        log.warning("no budget report for %s: %s", csv_path, reason)

    plans = filter_accepted(outcome)
    fitted = outcome.filter(lit(reason in (None, INFEASIBLE_PLAN)))
    trend = rollups.spend_trend(screened.cells.filter(lit(reason is None)))
    tables = {
        **reports.report_tables(plans, base_spend=base_spend),
        "models": fitted.withColumn("target_name", lit(target)).to(
            StructType.fromDDL(STORED_MODEL_SCHEMA)
        ),
        "trend": trend.toDF(
            *deduplicate_column_names(trend.columns[:-1], reserved=[target]), target
        ),
        "mroi_ranking": reports.mroi_ranking(plans, base_spend=base_spend),
        "allocation_share": reports.allocation_shares(plans),
        "gain": reports.plan_gain(plans),
        "quarantine": screened.malformed,
        "no_report": filter_rejected(outcome),
    }
    write_tables(tables, out_dir)
    return reports.format_channel_plans(plans, base_spend).select(
        *tables["recommendation"].columns,
        *tables["gain"].columns,
        "r2",
        col("spend").alias("historical_spend"),
        col("revenue").alias("historical_revenue"),
        "historical_roi",
    )


def plan_from_model(
    spark: SparkSession,
    model_dir: str,
    budget: float,
    out_dir: str,
    *,
    base_spend: float = defaults.BASE_SPEND,
) -> DataFrame:
    """Allocate ``budget`` with the model saved by ``report_from_csv``, reading no campaign data.

    Writes recommendation and financial_summary. If the budget is negative or the model is missing,
    both are empty and no_report records the reason. Returns the unrounded plan, one row per channel.
    """
    validate_budget(abs(budget))
    request = spark.range(1, numPartitions=1).select(lit(float(budget)).alias("budget"))
    model = read_or_empty(spark, f"{model_dir}/models", STORED_MODEL_SCHEMA)
    joined = join_segments(request, model, [], "left")
    joined = joined.withColumn("reason", when(isnull("coefs"), NO_MODEL))
    outcome = materialize(reports.plan_models(joined))
    plans = filter_accepted(outcome)
    tables = {
        "recommendation": reports.recommendation_table(plans, base_spend=base_spend),
        "financial_summary": reports.financial_summary(plans),
        "no_report": filter_rejected(outcome),
    }
    write_tables(tables, out_dir)
    if reason := outcome.select("reason").first().reason:
        log.warning("no plan for a budget of %s from %s: %s", budget, model_dir, reason)
    return explode_plans(plans).select(
        *("budget", "channel", "coef", "optimal_spend", "even_spend"),
        *("optimal_revenue", "even_split_revenue", "target_name", "intercept", "r2"),
    )


def prepare_from_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    *,
    target: str = defaults.TARGET_NAME,
    strict: bool = False,
    headers: Mapping[str, str] = HEADERS,
    date_format: str | None = None,
    roi_floor: float = defaults.ROI_FLOOR,
) -> DataFrame:
    """Build the model's input time series from a campaign CSV and return it in long format.

    Writes the series to model_frame_long and the input's shape and totals to input_summary. Rows
    with a malformed number are quarantined, or fail the run if ``strict`` is set. Also writes the
    pivoted model_frame, with a spend column per channel and the revenue as ``target``. If the
    channel count exceeds ``spark.sql.pivotMaxValues``, it fails after the other writes complete.
    """
    table = scan_csv(spark, csv_path, headers.values())
    rules = CleaningRules(strict, date_format, roi_floor)
    cells, malformed, totals = screen_campaigns(
        campaign_fields(table, headers), rules=rules
    )
    summary = join_segments(totals, rollups.count_periods(cells), []).select(
        "n_rows",
        lit(len(table.header)).alias("n_cols"),
        "n_facts",
        "n_periods",
        col("spend").alias("total_spend"),
        col("revenue").alias("total_revenue"),
    )
    writes = [
        lambda: write_table(frames.dense_grid(cells), f"{out_dir}/model_frame_long"),
        lambda: write_table(
            frames.model_frame(cells, target), f"{out_dir}/model_frame"
        ),
        lambda: write_tables(
            {"input_summary": summary, "quarantine": malformed}, out_dir
        ),
    ]
    return run_concurrently(spark, writes)[0]


def budget_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: float = defaults.BUDGET,
) -> DataFrame:
    """Recommend a budget allocation across channels, treating all campaigns as one portfolio.

    Exports the campaign records to CSV and runs ``report_from_csv``. Returns one row per channel
    with its marginal ROI and its recommended and even-split budgets, plus both plans' projected
    revenue, the model's r2 and the historical totals.
    """
    csv_path = export_csv(read_records(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "budget_report")
    return report_from_csv(spark, csv_path, budget, out_dir)


def stored_model_replan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = "Sales",
    budgets: Sequence[int] = REPLAN_BUDGETS,
) -> DataFrame:
    """Run the CSV report once, then reuse its saved model to allocate additional budgets.

    Returns one row per additional budget and channel with the unrounded optimal and even spend,
    plus both plans' projected revenue and the saved model's target name, intercept and r2.
    """
    csv_path = export_csv(read_records(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "replan")
    report_from_csv(
        spark, csv_path, defaults.BUDGET, f"{out_dir}/report", target=target
    )
    replan = partial(plan_from_model, spark, f"{out_dir}/report")
    runs = [
        partial(replan, budget, f"{out_dir}/budget-{budget}") for budget in set(budgets)
    ]
    plans = reduce(DataFrame.unionByName, run_concurrently(spark, runs))
    return plans.withColumn("budget", col("budget").cast("bigint"))


def prepare_model_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = defaults.TARGET_NAME,
) -> DataFrame:
    """Export the portfolio model's input time series for use in other tools.

    Exports the campaign records to CSV and runs ``prepare_from_csv``. Returns one row per period
    and channel with its spend (0 if the channel was inactive) and the period's total revenue.
    """
    csv_path = export_csv(read_records(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "model_frame")
    return prepare_from_csv(spark, csv_path, out_dir, target=target)


def fit_response_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """Fit a pooled revenue model across all advertisers and save it, or the failure reason.

    Returns one row per channel with its coef and the model's intercept, r2 and number of periods.
    """
    fitted = try_fit_models(portfolio_cells(spark, data_dir), alpha=alpha)
    portfolio = spark.range(1, numPartitions=1).drop("id")
    outcome = join_fit_outcomes(portfolio, fitted, [])
    stored = save_models(outcome, [], out_dir or new_run_dir(spark, "portfolio_model"))
    return explode_coefficients(stored).select(
        "channel", "coef", "intercept", "r2", "n_periods"
    )


def spend_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's total spend and revenue per period for a trend chart."""
    return rollups.spend_trend(materialize(portfolio_cells(spark, data_dir)))
