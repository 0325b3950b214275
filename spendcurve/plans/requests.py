"""Jobs that process budget requests and evaluate planners' manual plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnull, when

from spendcurve.functions.response import marginal_roi, incremental_revenue
from spendcurve.modelling.models import fit_models
from spendcurve.modelling.scoring import lookup_coefs
from spendcurve.operators import proposals, reports
from spendcurve.operators.insights import measure_extrapolation
from spendcurve.operators.outcomes import (
    NEGATIVE_BUDGET,
    NO_MODEL,
    filter_accepted,
    filter_rejected,
)
from spendcurve.operators.planning import explode_plans, fill_budget, plan_budgets
from spendcurve.operators.ranges import (
    channel_totals_in_ranges,
    filter_valid_date_ranges,
)
from spendcurve.operators.skew import attach, get_shuffle_partitions
from spendcurve.plans.advertisers import store_advertiser_models
from spendcurve.plans.inputs import (
    advertiser_cells,
    advertiser_models,
    cells_and_models,
    read_campaigns,
)
from spendcurve.sources.model_store import load_models
from spendcurve.sources.outputs import write_tables
from spendcurve.sources.tables import ADVERTISER_KEYS, REQUEST_KEYS, read_table
from spendcurve.sources.workspace import materialize, new_run_dir


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the budget requests, filling missing budgets with the default."""
    return fill_budget(read_table(spark, data_dir, "budget_requests"))


def _with_models(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Join each request to its advertiser's coefs and add a rejection reason where applicable."""
    joined = attach(
        requests,
        models.select(*ADVERTISER_KEYS, "coefs"),
        ADVERTISER_KEYS,
        REQUEST_KEYS,
        "left",
    )
    reason = when(col("budget") < 0, NEGATIVE_BUDGET).when(isnull("coefs"), NO_MODEL)
    return joined.withColumn("reason", reason)


def _plan_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Compute a plan for each accepted request.

    Requests are small but expensive to process, so they are repartitioned first for parallelism.
    """
    accepted = filter_accepted(_with_models(requests, models))
    return plan_budgets(
        accepted.repartition(get_shuffle_partitions(requests), *REQUEST_KEYS)
    )


def _join_request_lines(
    requests: DataFrame, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Read the plan lines and join each to its request."""
    lines = read_table(requests.sparkSession, data_dir, "plan_lines")
    return attach(lines, requests, REQUEST_KEYS, spread=["line_id"], how=how)


def write_request_plans(
    requests: DataFrame, models: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``plans`` and ``refused`` (with rejection reasons) and return the stored plans."""
    requests = fill_budget(requests)
    lines = explode_plans(_plan_requests(requests, models))
    tables = {
        "plans": lines.select(*REQUEST_KEYS, "channel", "optimal_spend", "even_spend"),
        "refused": filter_rejected(_with_models(requests, models), REQUEST_KEYS),
    }
    return write_tables(tables, out_dir)["plans"]


def allocate_budget_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the optimal and even allocations for each budget request using stored models.

    Models are loaded from ``model_dir`` if given, and otherwise fitted and stored first. Returns
    one row per request and channel. Requests with a negative budget or no model go to ``refused``.
    """
    out_dir = out_dir or new_run_dir(spark, "request_plans")
    if model_dir:
        models = load_models(spark, model_dir)
    else:
        models = store_advertiser_models(read_campaigns(spark, data_dir), out_dir)
    return write_request_plans(
        read_table(spark, data_dir, "budget_requests"), models, out_dir
    )


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the optimal plan with the even split for each request, formatted for display.

    Returns four rows per request: projected revenue, investment, their ratio, and the gain.
    """
    plans = _plan_requests(
        _read_requests(spark, data_dir), advertiser_models(spark, data_dir)
    )
    return reports.financial_summary(plans, REQUEST_KEYS)


def daily_request_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the budget across days and channels for each request with a valid date range.

    The other jobs treat a budget as a single period's spend. Returns diminish within each day, so
    equal daily spend is optimal and earns more than the single-period estimate. Returns one row per
    request and channel with daily spend, total spend and revenue from a model of daily totals.
    """
    n_days = col("n_days")
    spend = col("optimal_spend")
    daily_requests = (
        filter_valid_date_ranges(_read_requests(spark, data_dir))
        .withColumn("n_days", datediff("end_date", "start_date") + 1)
        .withColumn("budget", col("budget") / n_days)
    )
    models = fit_models(advertiser_cells(spark, data_dir, per="day"), ADVERTISER_KEYS)
    return explode_plans(_plan_requests(daily_requests, models)).select(
        *REQUEST_KEYS,
        "channel",
        n_days,
        spend.alias("daily_spend"),
        (n_days * spend).alias("total_spend"),
        (n_days * incremental_revenue("coef", spend)).alias("projected_revenue"),
    )


def plan_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each request's projected revenue is extrapolated beyond observed spend.

    Returns one row per request and channel, comparing the optimal spend with the channel's maximum
    spend in any period. Above that maximum, the response curve is not supported by data.
    """
    cells, models = cells_and_models(spark, data_dir)
    lines = explode_plans(_plan_requests(_read_requests(spark, data_dir), models))
    metric_cols = (
        "optimal_spend",
        "highest_spend",
        "projected_revenue",
        "untested_revenue",
    )
    extrapolation = measure_extrapolation(
        lines, cells, ADVERTISER_KEYS, spread=REQUEST_KEYS
    )
    return extrapolation.select(*REQUEST_KEYS, "channel", *metric_cols)


def plan_line_mroi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal ROI of each proposed plan line; unknown channels score zero.

    known_channel distinguishes a channel with zero return from one missing from the advertiser's
    model, which often indicates a typo.
    """
    lines = _join_request_lines(_read_requests(spark, data_dir), data_dir, "left")
    # Lines of withdrawn requests have a null advertiser key; salting also handles this skew.
    scored = lookup_coefs(
        lines, advertiser_models(spark, data_dir), ADVERTISER_KEYS, ["line_id"]
    )
    mroi = marginal_roi("coef").alias("mroi")
    return scored.select("line_id", *REQUEST_KEYS, "channel", "known_channel", mroi)


def proposed_plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project revenue for each manual plan and for the optimal allocation of the same spend.

    Returns one row per request that has lines. If a plan cannot be projected, its status gives the
    reason: no model, an unknown channel, or a missing or negative amount.
    """
    lines = _join_request_lines(_read_requests(spark, data_dir), data_dir)
    return proposals.project_revenue(
        lines, advertiser_models(spark, data_dir), REQUEST_KEYS, ADVERTISER_KEYS
    )


def plan_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manual plan against its request's budget and the per-line spend bounds.

    Returns one row per request, with or without lines. No model is required, so this can run before
    fitting. Negative slack means that the plan is over budget.
    """
    lines = read_table(spark, data_dir, "plan_lines")
    return proposals.check_feasibility(
        lines, _read_requests(spark, data_dir), REQUEST_KEYS, ["line_id"]
    )


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned spend per channel with actual spend and revenue in each request's date range.

    Requests with overlapping date ranges each count the shared facts in full.
    """
    requests = filter_valid_date_ranges(_read_requests(spark, data_dir))
    daily_cells = materialize(advertiser_cells(spark, data_dir, per="day"))
    actuals = channel_totals_in_ranges(requests, daily_cells)
    return proposals.compare_with_actuals(
        _join_request_lines(requests, data_dir), actuals, REQUEST_KEYS
    )
