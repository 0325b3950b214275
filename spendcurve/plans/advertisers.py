"""Jobs that fit a model and build a budget report for every advertiser in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from spendcurve import defaults
from spendcurve.modelling.models import (
    explode_coefficients,
    join_fit_outcomes,
    try_fit_models,
)
from spendcurve.operators import reports
from spendcurve.operators.cleaning import RAW_FIELDS, screen_campaigns
from spendcurve.operators.outcomes import filter_accepted, filter_rejected
from spendcurve.operators.planning import fill_budget, plan_budgets, with_budget
from spendcurve.operators.rollups import summarise_history
from spendcurve.plans.inputs import advertiser_models, cells_and_models, read_campaigns
from spendcurve.sources.model_store import save_models
from spendcurve.sources.outputs import write_tables
from spendcurve.sources.tables import ADVERTISER_KEYS, read_table
from spendcurve.sources.workspace import materialize, new_run_dir


def store_advertiser_models(
    campaigns: DataFrame, out_dir: str, alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Fit each advertiser, write the models and no_model tables, and return the saved models."""
    cells, _, segments = screen_campaigns(
        campaigns.select(*ADVERTISER_KEYS, *RAW_FIELDS), ADVERTISER_KEYS
    )
    advertisers = segments.select(*ADVERTISER_KEYS)
    outcomes = join_fit_outcomes(
        advertisers, try_fit_models(cells, ADVERTISER_KEYS, alpha), ADVERTISER_KEYS
    )
    return save_models(outcomes, ADVERTISER_KEYS, out_dir)


def advertiser_response_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """Fit, score and save one revenue model per advertiser for downstream planning jobs.

    Returns one row per advertiser and channel with its coef and the model's intercept, r2 and
    n_periods. Advertisers that cannot be fitted are written to no_model with the reason.
    """
    out_dir = out_dir or new_run_dir(spark, "advertiser_models")
    models = store_advertiser_models(read_campaigns(spark, data_dir), out_dir, alpha)
    return explode_coefficients(models).select(
        *ADVERTISER_KEYS, "channel", "coef", "intercept", "r2", "n_periods"
    )


def report_advertisers(
    campaigns: DataFrame,
    requests: DataFrame,
    out_dir: str,
    *,
    default_budget: float = defaults.BUDGET,
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """Write each advertiser's report for its latest requested budget, and return the plans.

    Also writes quarantine (rows with a malformed number) and no_report (advertisers from either
    input that have no report, with the reason). A rerun overwrites all of these tables.
    """
    screened = screen_campaigns(
        campaigns.select("record_id", *ADVERTISER_KEYS, *RAW_FIELDS), ADVERTISER_KEYS
    )
    latest_budget = max_by("budget", struct("submitted_at", "request_id"))
    budgets = requests.groupBy(*ADVERTISER_KEYS).agg(latest_budget.alias("budget"))
    advertisers = screened.segments.join(budgets, list(ADVERTISER_KEYS), "full")
    segments = fill_budget(advertisers, default_budget)
    outcomes = materialize(
        reports.plan_segments(segments, screened.cells, ADVERTISER_KEYS, alpha)
    )
    plans = filter_accepted(outcomes)
    tables = {
        **reports.report_tables(plans, ADVERTISER_KEYS),
        "quarantine": screened.malformed,
        "no_report": filter_rejected(outcomes, ADVERTISER_KEYS),
    }
    write_tables(tables, out_dir)
    return plans


def advertiser_budget_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full budget report for every advertiser, using its latest requested budget.

    Returns one row per advertiser and channel with the marginal ROI, the recommended and even-split
    budgets, and the advertiser's key metrics. Uses the default budget if no amount was requested.
    """
    plans = report_advertisers(
        read_campaigns(spark, data_dir),
        read_table(spark, data_dir, "budget_requests"),
        out_dir or new_run_dir(spark, "advertiser_reports"),
    )
    return reports.format_channel_plans(plans).select(
        *ADVERTISER_KEYS,
        *reports.CHANNEL_REPORT_COLUMNS,
        "budget",
        *reports.SEGMENT_REPORT_COLUMNS,
    )


def model_summary(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Build advertiser report headers: model quality, history and budget, as numbers and text."""
    cells, models = cells_and_models(spark, data_dir)
    models_with_history = models.join(
        summarise_history(cells, ADVERTISER_KEYS), list(ADVERTISER_KEYS)
    )
    return reports.model_summary(
        with_budget(models_with_history, budget), ADVERTISER_KEYS
    )


def mroi_ranking(
    spark: SparkSession, data_dir: str, base_spend: float = defaults.BASE_SPEND
) -> DataFrame:
    """Rank each advertiser's channels by marginal ROI at ``base_spend``.

    Using a common spend level compares channel effectiveness independently of actual spend.
    """
    return reports.mroi_ranking(
        advertiser_models(spark, data_dir), ADVERTISER_KEYS, base_spend
    )


def allocation_share(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Return channel percentages of each advertiser's optimal and even splits, for pie charts."""
    plans = plan_budgets(with_budget(advertiser_models(spark, data_dir), budget))
    return reports.allocation_shares(plans, ADVERTISER_KEYS)
