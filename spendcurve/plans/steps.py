"""Intermediate steps of the portfolio budget report, each exposed as a DataFrame.

Use these to trace how a reported figure was calculated: each function runs the report's operators
on the campaign data up to a given step and returns that step's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, explode, lit, split

from spendcurve import defaults
from spendcurve.functions import formatting, money, response
from spendcurve.functions.columns import ColumnOrName
from spendcurve.functions.parsing import is_malformed
from spendcurve.modelling import models
from spendcurve.modelling.scoring import lookup_coefs
from spendcurve.operators import frames, planning, reports, rollups
from spendcurve.operators.allocation import split_evenly
from spendcurve.operators.cleaning import parse_campaigns
from spendcurve.operators.uploads import validate_uploads
from spendcurve.plans.inputs import (
    export_csv,
    portfolio_cells,
    read_facts,
    read_records,
)
from spendcurve.sources.campaign_csv import HEADERS, scan_csv
from spendcurve.sources.tables import FILE_KEYS, read_table
from spendcurve.sources.workspace import materialize


def _read_parsed_records(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    return parse_campaigns(read_records(spark, data_dir)).select("record_id", *columns)


def _fit_portfolio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fit_models(portfolio_cells(spark, data_dir))


def _plan_portfolio_budget(
    spark: SparkSession, data_dir: str, budget: float
) -> DataFrame:
    return planning.plan_budgets(
        planning.with_budget(_fit_portfolio_model(spark, data_dir), budget)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the campaigns to CSV and read them back as strings, with missing values as null."""
    return scan_csv(spark, export_csv(read_table(spark, data_dir, "campaigns"))).rows


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each readable upload for the presence of each of the four required columns."""
    validated_df = validate_uploads(read_table(spark, data_dir, "campaign_files"))
    is_missing = array_contains(split("missing_columns", ","), col("column_name"))
    return (
        validated_df.filter("status != 'unreadable'")
        .withColumn("column_name", explode(lit(list(HEADERS.values()))))
        .select(*FILE_KEYS, "column_name", (~is_missing).alias("present"))
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts before cleaning."""
    raw_df = read_table(spark, data_dir, "campaigns")
    return raw_df.agg(
        count("*").alias("n_rows"), lit(len(raw_df.columns)).alias("n_cols")
    )


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed cost, with a flag for malformed values."""
    malformed_flag = is_malformed("acquisition_cost", "cost").alias("malformed")
    return _read_parsed_records(
        spark, data_dir, "acquisition_cost", "cost", malformed_flag
    )


def clip_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw ROI, parsed ROI and ROI clipped to the lower bound."""
    return _read_parsed_records(spark, data_dir, "roi", "stated_roi", "floored_roi")


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's revenue with the cost and ROI it is derived from."""
    return _read_parsed_records(spark, data_dir, "cost", "floored_roi", "revenue")


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string and parsed period."""
    return _read_parsed_records(spark, data_dir, "campaign_date", "period")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that remain after cleaning, with all other columns preserved."""
    return read_facts(spark, data_dir)


def period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per period across all channels."""
    return rollups.period_totals(portfolio_cells(spark, data_dir)).select(
        "period", "revenue"
    )


def period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periods, which are the model's observations."""
    return rollups.count_periods(read_facts(spark, data_dir))


def historical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, total spend and total revenue over the full history."""
    return read_facts(spark, data_dir).agg(*rollups.fact_totals())


def historical_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net ROI on all historical spend, the benchmark for any plan."""
    return rollups.summarise_history(portfolio_cells(spark, data_dir)).drop("n_facts")


def model_frame(
    spark: SparkSession, data_dir: str, target: str = defaults.TARGET_NAME
) -> DataFrame:
    """Build the wide time series: one spend column per channel, plus revenue as ``target``."""
    return frames.model_frame(materialize(portfolio_cells(spark, data_dir)), target)


def select_target(
    spark: SparkSession, data_dir: str, target: str = defaults.TARGET_NAME
) -> DataFrame:
    """Return the model frame's target column without the features."""
    return frames.target_series(portfolio_cells(spark, data_dir), target)


def prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model frame in long format, so its schema is independent of channel names."""
    return frames.dense_grid(materialize(portfolio_cells(spark, data_dir)))


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model features: ``log(1 + spend)`` per channel and period."""
    return frames.log_features(prepare(spark, data_dir)).select(
        "period", "feature", "log_spend"
    )


def fit_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the response model and return each channel's coefficient and the intercept."""
    return models.explode_coefficients(_fit_portfolio_model(spark, data_dir)).select(
        "channel", "coef", "intercept"
    )


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's R-squared and the number of periods it was fitted on."""
    return _fit_portfolio_model(spark, data_dir).select("r2", "n_periods")


def coefficient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each catalog channel's coefficient, defaulting to 0 for channels not in the model."""
    catalog_df = read_table(spark, data_dir, "channel_catalog")
    coefs_df = lookup_coefs(
        catalog_df, _fit_portfolio_model(spark, data_dir), [], spread=["channel"]
    )
    return coefs_df.select("channel", "known_channel", "coef")


def marginal_roi(
    spark: SparkSession, data_dir: str, base_spend: float = defaults.BASE_SPEND
) -> DataFrame:
    """Compute each channel's marginal ROI (revenue per additional dollar) at ``base_spend``."""
    mroi = response.marginal_roi("coef", base_spend)
    return fit_response(spark, data_dir).select("channel", mroi.alias("mroi"))


def even_split(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Return the baseline plan, which splits the budget evenly across channels."""
    channels_df = materialize(read_facts(spark, data_dir).select("channel").distinct())
    return split_evenly(planning.with_budget(channels_df, budget), []).drop("budget")


def optimal_allocation(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Return the unrounded budget allocation that maximizes revenue."""
    return planning.explode_plans(
        _plan_portfolio_budget(spark, data_dir, budget)
    ).select("channel", "optimal_spend")


def plan_revenue(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Return each channel's projected revenue under the optimal plan and the even split."""
    return planning.explode_plans(
        _plan_portfolio_budget(spark, data_dir, budget)
    ).select(
        "channel",
        response.incremental_revenue("coef", "optimal_spend").alias("optimal_revenue"),
        response.incremental_revenue("coef", "even_spend").alias("even_split_revenue"),
    )


def optimization_gain(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Compute the revenue gain of the optimal plan over the even split."""
    return reports.plan_gain(_plan_portfolio_budget(spark, data_dir, budget))


def incremental_roi(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Compute both plans' projected revenue per dollar (gross of cost, unlike historical ROI)."""
    plan_df = reports.with_incremental_roi(
        _plan_portfolio_budget(spark, data_dir, budget)
    )
    return plan_df.select("optimal_roi", "even_split_roi")


def round_budget(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Return both plans before and after rounding to cents. Rounding is for display only."""
    return reports.format_channel_plans(
        _plan_portfolio_budget(spark, data_dir, budget)
    ).select(
        "channel",
        "optimal_spend",
        "recommended_budget",
        "even_spend",
        "even_split_budget",
    )


def recommendation(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Return each channel's marginal ROI, recommended budget and even-split budget."""
    return reports.recommendation_table(_plan_portfolio_budget(spark, data_dir, budget))


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each period's spend, revenue and net ROI as the display strings used in reports."""
    return rollups.period_totals(portfolio_cells(spark, data_dir)).select(
        "period",
        "spend",
        "revenue",
        formatting.money_text("spend").alias("spend_text"),
        formatting.money_text("revenue").alias("revenue_text"),
        formatting.fixed_text(money.net_roi("revenue", "spend"), 2).alias("roi_text"),
    )
