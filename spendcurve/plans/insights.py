"""Model-based analysis of each advertiser's historical performance and current spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendcurve.functions.response import marginal_roi
from spendcurve.modelling.models import explode_coefficients
from spendcurve.modelling.scoring import find_anomalies, score_periods
from spendcurve.operators import insights
from spendcurve.operators.benchmarks import rank_among_peers
from spendcurve.operators.planning import sweep_budgets
from spendcurve.plans.inputs import (
    advertiser_cells,
    advertiser_models,
    cells_and_models,
    with_industry,
)
from spendcurve.sources.tables import ADVERTISER_KEYS
from spendcurve.sources.workspace import materialize

SWEEP_BUDGETS = (10, 100, 1_000, 10_000, 100_000, 1_000_000)


def fitted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted revenue for each advertiser and period.

    incremental_revenue is the predicted revenue attributed to channels, excluding the intercept.
    """
    return score_periods(*cells_and_models(spark, data_dir), ADVERTISER_KEYS)


def revenue_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Find periods whose revenue residual exceeds ``threshold`` times the model's typical error.

    An anomaly suggests a reporting error or an event that spend does not explain.
    """
    return find_anomalies(
        materialize(advertiser_cells(spark, data_dir)), ADVERTISER_KEYS, threshold
    )


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly modelled revenue into a baseline and channel contributions.

    Returns one row per advertiser, month and channel, comparing the revenue attributed by the model
    with the revenue reported by the channel.
    """
    return insights.decompose_revenue(
        *cells_and_models(spark, data_dir), ADVERTISER_KEYS
    )


def budget_sweep(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = SWEEP_BUDGETS
) -> DataFrame:
    """Compute each advertiser's revenue and marginal return across a range of budgets.

    Returns one row per advertiser and budget. Additional budget is unprofitable once
    marginal_return falls below 1.
    """
    return sweep_budgets(advertiser_models(spark, data_dir), budgets).select(
        *ADVERTISER_KEYS,
        col("budget").cast("bigint"),
        "optimal_revenue",
        "even_split_revenue",
        "n_funded",
        "marginal_return",
    )


def channel_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute break-even points and flag channels with a marginal return below 1.

    Returns one row per advertiser and channel. A saturated channel's typical spend exceeds its
    break-even point, so reducing it would increase profit.
    """
    return insights.break_even_points(
        *cells_and_models(spark, data_dir), ADVERTISER_KEYS
    )


def reallocation_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each advertiser's average spend per period and project the resulting revenue.

    Returns one row per advertiser and channel. Total spend is unchanged, so the gain requires no
    additional budget.
    """
    return insights.reallocate(*cells_and_models(spark, data_dir), ADVERTISER_KEYS)


def gradual_reallocation(
    spark: SparkSession, data_dir: str, max_change: float = 0.3
) -> DataFrame:
    """Optimise each advertiser's spend, capping the change per channel at ``max_change``.

    The unconstrained optimum may drop a channel or multiply its spend, which is risky in one step.
    Returns one row per advertiser and channel with current and planned spend and revenue per period.
    """
    return insights.reallocate_gradually(
        *cells_and_models(spark, data_dir), ADVERTISER_KEYS, max_change
    )


def period_allocation_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare modelled revenue under the actual and optimal allocations of each period's spend.

    Returns one row per advertiser and period. Regret is the revenue lost to a suboptimal channel mix.
    """
    cells, models = cells_and_models(spark, data_dir)
    return insights.allocation_regret(cells, materialize(models), ADVERTISER_KEYS)


def industry_mroi_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's marginal ROI per channel, with its industry rank and peer median.

    Peers are advertisers in the same industry that use the same channel. Rank and median are exact.
    """
    coefs = explode_coefficients(
        with_industry(advertiser_models(spark, data_dir), data_dir)
    )
    scores = coefs.select(
        *ADVERTISER_KEYS, "channel", "industry", marginal_roi("coef").alias("mroi")
    )
    ranked = rank_among_peers(
        scores, ["industry", "channel"], ADVERTISER_KEYS, score="mroi"
    )
    return ranked.select(*scores.columns, "n_peers", "peer_median", "peer_rank")
