"""Variants of the base model with other targets, segments and features, plus extended models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, lit, to_json, when

from spendcurve import defaults
from spendcurve.functions.columns import coalesce_unknown
from spendcurve.functions.money import money_sum
from spendcurve.functions.response import incremental_revenue
from spendcurve.modelling import baselines, carryover, moments, saturation
from spendcurve.modelling.hierarchy import fit_hierarchy
from spendcurve.modelling.inventory import allocate_shared_inventory
from spendcurve.modelling.models import explode_coefficients, fit_models
from spendcurve.modelling.wide import fit_wide_model
from spendcurve.operators.allocation import allocate
from spendcurve.operators.audits import normalize_channel_names
from spendcurve.operators.cleaning import blank_unusable, parse_campaigns
from spendcurve.operators.insights import current_spends
from spendcurve.operators.outcomes import NO_FACTS, filter_accepted, filter_rejected
from spendcurve.operators.planning import validate_budget, plan_channels, with_budget
from spendcurve.operators.rollups import period_channel_cells
from spendcurve.plans.inputs import (
    advertiser_cells,
    advertiser_models,
    cells_and_models,
    read_facts,
    read_records,
    with_industry,
)
from spendcurve.sources.outputs import write_table, write_tables
from spendcurve.sources.tables import ADVERTISER_KEYS, read_table
from spendcurve.sources.workspace import materialize, new_run_dir, store

log = logging.getLogger(__name__)


def _market_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_facts(spark, data_dir).withColumn("market", coalesce_unknown("market"))


def _industry_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged moments and industry of each advertiser whose model can be fitted."""
    partial_moments_df = moments.partial_moments(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS
    )
    return with_industry(
        moments.filter_fittable(
            moments.merge_moments(partial_moments_df, ADVERTISER_KEYS)
        ),
        data_dir,
    )


def conversion_budget_plan(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Allocate each advertiser's budget to maximize conversions instead of revenue.

    Facts with null conversions are excluded, along with their cost.
    """
    facts_df = read_facts(spark, data_dir).filter("conversions IS NOT NULL")
    cells_df = facts_df.groupBy(*ADVERTISER_KEYS, "period", "channel").agg(
        money_sum("cost").alias("spend"),
        F.sum(col("conversions").cast("double")).alias("conversions"),
    )
    plans_df = plan_channels(
        fit_models(cells_df, ADVERTISER_KEYS, target="conversions"), budget
    )
    projected_conversions = col("optimal_revenue").alias("projected_conversions")
    return plans_df.select(
        *ADVERTISER_KEYS,
        "channel",
        "coef",
        "optimal_spend",
        "r2",
        projected_conversions,
    )


def catalog_channel_plans(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Normalize channel names against the catalog, then fit and plan each advertiser.

    Without normalization, a few rows spelt ``email`` would get a separate coefficient and budget
    from ``Email``. Names with no catalog match remain separate channels.
    """
    catalog_df = read_table(spark, data_dir, "channel_catalog")
    cells_df = normalize_channel_names(
        advertiser_cells(spark, data_dir), catalog_df, ADVERTISER_KEYS
    )
    plans_df = plan_channels(fit_models(cells_df, ADVERTISER_KEYS), budget)
    return plans_df.select(*ADVERTISER_KEYS, "channel", "coef", "optimal_spend", "r2")


def market_weekly_plans(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Fit on weekly totals and plan separately for each advertiser and market.

    A single market has too few facts per day for a daily model. Weeks run from Monday to Sunday.
    """
    group_keys = [*ADVERTISER_KEYS, "market"]
    weekly_cells_df = period_channel_cells(
        _market_facts(spark, data_dir), group_keys, per="week"
    )
    plans_df = plan_channels(fit_models(weekly_cells_df, group_keys), budget)
    return plans_df.selectExpr(
        *group_keys, "channel", "coef", "optimal_spend", "n_periods AS n_weeks", "r2"
    )


def channel_market_model(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Fit one wide portfolio model with a feature per channel-market pair, and plan its budget.

    Each pair is fitted as one channel, keyed by a JSON array so that names can contain any text.
    """
    cells_df = period_channel_cells(_market_facts(spark, data_dir), ["market"])
    encoded_df = cells_df.withColumn("channel", to_json(array("channel", "market")))
    decoded_key = from_json("channel", "ARRAY<STRING>")
    key_columns = decoded_key[0].alias("channel"), decoded_key[1].alias("market")
    plans_df = plan_channels(fit_wide_model(encoded_df), budget)
    return plans_df.select(*key_columns, "coef", "optimal_spend", "intercept", "r2")


def agency_pooled_allocation(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Allocate one budget per agency across all channels of all its advertisers.

    Returns one row per advertiser and channel. Coefficients come from each advertiser's own model.
    """
    clients_df = read_table(spark, data_dir, "advertisers").filter(
        "agency_id IS NOT NULL"
    )
    item_keys = [*ADVERTISER_KEYS, "channel"]
    coefs_df = explode_coefficients(
        advertiser_models(spark, data_dir).join(clients_df, list(ADVERTISER_KEYS))
    )
    channels_df = with_budget(coefs_df.select("agency_id", *item_keys, "coef"), budget)
    projected_revenue = incremental_revenue("coef", "optimal_spend").alias(
        "projected_revenue"
    )
    plans_df = allocate(materialize(channels_df), ["agency_id"], item=item_keys)
    return plans_df.select(*item_keys, "agency_id", "optimal_spend", projected_revenue)


def shared_inventory_allocation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Allocate spend jointly across all advertisers, subject to per-channel supply constraints.

    Advertiser budgets and channel supply are capped at their current average spend per period.
    Returns one row per advertiser and channel with its current spend, planned spend and the plan's
    total revenue. If the plan fails its constraint and accuracy checks, the result is empty and
    the reason is written to ``no_plan``.
    """
    current_spend_df = current_spends(
        *cells_and_models(spark, data_dir), ADVERTISER_KEYS
    )
    plan_df, reason = allocate_shared_inventory(
        current_spend_df, ADVERTISER_KEYS, tolerance
    )
    if reason:
        log.warning("no plan for the shared inventory: %s", reason)
    outcome_df = spark.range(1, numPartitions=1).select(
        lit(reason).cast("string").alias("reason")
    )
    tables = {
        "plan": plan_df.filter(lit(reason is None)),
        "no_plan": filter_rejected(outcome_df),
    }
    return write_tables(tables, out_dir or new_run_dir(spark, "shared_inventory"))[
        "plan"
    ]


def weekday_adjusted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each advertiser's channel effects with a separate baseline per weekday.

    This prevents weekly seasonality from being attributed to spend. Rows of kind ``channel`` hold
    channel coefficients, and rows of kind ``weekday`` hold weekday baselines (1 = Monday).
    """
    models_df = baselines.fit_weekday_models(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS
    )
    estimates_by_kind = {
        "channel": col("coefs"),
        "weekday": col("baselines").cast("MAP<STRING, DOUBLE>"),
    }
    return (
        models_df.withColumns(estimates_by_kind)
        .unpivot([*ADVERTISER_KEYS, "r2"], list(estimates_by_kind), "kind", "estimates")
        .select(
            *ADVERTISER_KEYS,
            "kind",
            explode("estimates").alias("term", "estimate"),
            "r2",
        )
    )


def industry_pooled_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit channel effects pooled by industry, with a separate intercept per advertiser.

    Returns one row per industry and channel, as a guide for advertisers with little history.
    """
    models_df = baselines.fit_pooled_models(
        _industry_moments(spark, data_dir), ["industry"]
    )
    count_exprs = ("n_members AS n_advertisers", "n_periods AS n_observations")
    return explode_coefficients(models_df).selectExpr(
        "industry", "channel", "coef", *count_exprs, "rmse"
    )


def carryover_models(
    spark: SparkSession, data_dir: str, decays: Sequence[float] = carryover.DECAY_RATES
) -> DataFrame:
    """Fit carryover (adstock) models, selecting the best decay rate for each advertiser.

    The decay rate is the fraction of a day's effect that carries over to the next day.
    """
    daily_cells_df = advertiser_cells(spark, data_dir, per="day")
    coefs_df = explode_coefficients(
        carryover.fit_carryover_models(daily_cells_df, ADVERTISER_KEYS, decays)
    )
    return coefs_df.select(
        *ADVERTISER_KEYS, "channel", "coef", "decay", "intercept", "r2"
    )


def saturation_shape_fit(
    spark: SparkSession,
    data_dir: str,
    budget: float | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a saturation curve and carryover per channel, and use them to plan daily spend.

    Returns one row per advertiser and channel with its curve, its current and optimal daily spend,
    and the holdout errors of the fitted curves and the log model. The daily ``budget`` defaults to
    the advertiser's current average daily spend, since the curves extrapolate poorly far beyond
    historical spend. Advertisers without fitted curves are written to ``no_model``.
    """
    records_df = blank_unusable(parse_campaigns(read_records(spark, data_dir)))
    daily_cells_df = store(period_channel_cells(records_df, ADVERTISER_KEYS, per="day"))
    outcomes_df = materialize(
        saturation.fit_curves(daily_cells_df.filter("n_facts > 0"), ADVERTISER_KEYS)
    )
    fact_status_df = daily_cells_df.groupBy(*ADVERTISER_KEYS).agg(
        when(F.sum("n_facts") == 0, NO_FACTS).alias("reason")
    )
    no_model_df = filter_rejected(outcomes_df, ADVERTISER_KEYS).union(
        filter_rejected(fact_status_df, ADVERTISER_KEYS)
    )
    write_table(no_model_df, f"{out_dir or new_run_dir(spark, 'curves')}/no_model")
    curves_df = filter_accepted(outcomes_df)
    if budget is None:
        daily_budget = money_sum("current_spend", Window.partitionBy(*ADVERTISER_KEYS))
    else:
        daily_budget = lit(float(validate_budget(budget)))
    return saturation.plan_curves(
        curves_df.withColumn("budget", daily_budget), ADVERTISER_KEYS
    )


def hierarchical_response_model(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Fit all advertisers jointly with partial pooling by industry, reporting 90% intervals.

    Returns one row per advertiser and channel with ``coef``, ``optimal_spend``, the plan's
    ``optimal_revenue``, their intervals and the pooling factor ``borrowed``. ``industry_spread``
    is the estimated standard deviation of relative coefficients across an industry's advertisers:
    smaller values mean stronger shrinkage.
    """
    moments_df = _industry_moments(spark, data_dir)
    models_df = fit_hierarchy(
        moments_df, ADVERTISER_KEYS, "industry", validate_budget(budget)
    )
    return models_df.withColumnRenamed("spread", "industry_spread")
