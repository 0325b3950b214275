"""Validation and diagnostics for the models and their budget plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendcurve import defaults
from spendcurve.modelling import validation
from spendcurve.modelling.bootstrap import bootstrap_models, coefficient_intervals
from spendcurve.modelling.models import explode_coefficients
from spendcurve.modelling.scoring import describe_residuals, score_periods
from spendcurve.plans.inputs import advertiser_cells, cells_and_models, portfolio_cells
from spendcurve.sources.tables import ADVERTISER_KEYS
from spendcurve.sources.workspace import materialize


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model, holding out the latest 20% of its periods.

    Returns one row per advertiser with at least ten periods. A model is useful for planning if its
    test_rmse is below baseline_rmse, the error of always predicting the mean.
    """
    return validation.backtest(advertiser_cells(spark, data_dir), ADVERTISER_KEYS)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each model at the start of every month and evaluate it on that month.

    Returns one row per advertiser and month with at least ten earlier periods. Unlike a single
    holdout, this shows whether accuracy is stable and how much history the model needs to
    outperform the mean baseline.
    """
    return validation.walk_forward(advertiser_cells(spark, data_dir), ADVERTISER_KEYS)


def penalty_cross_validation(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = validation.PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Select each advertiser's ridge penalty by blocked time-series cross-validation.

    Returns one row per penalty and advertiser with at least ten periods, with the out-of-fold error
    and whether that penalty was selected.
    """
    return validation.cross_validate(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS, alphas, n_folds
    )


def rolling_window_models(
    spark: SparkSession, data_dir: str, n_months: int = 3
) -> DataFrame:
    """Refit each advertiser's model monthly on its trailing ``n_months`` to show coefficient drift.

    Returns one row per advertiser, month and channel, for windows with at least ten periods.
    """
    models = validation.rolling_models(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS, n_months
    )
    return explode_coefficients(models).select(
        *ADVERTISER_KEYS,
        "month_start",
        "channel",
        "coef",
        "intercept",
        "r2",
        "n_periods",
    )


def effect_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month in which each advertiser's response to spend most likely changed.

    Returns one row per advertiser with enough history before and after a candidate month. The best
    of many candidates can score up to about 5 by chance. If the score is much higher, base plans on
    the data after the change point.
    """
    return validation.find_change_points(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS
    )


def channel_drop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's contribution to its advertiser's r2 by refitting without it.

    Returns one row per advertiser and channel. If r2_without is close to r2, the other channels
    explain revenue equally well, regardless of the size of this channel's coefficient.
    """
    return validation.drop_channel_importance(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS
    )


def allocation_stability(
    spark: SparkSession, data_dir: str, budget: float = defaults.BUDGET
) -> DataFrame:
    """Measure how much each recommended allocation varies across leave-one-month-out refits.

    Returns one row per channel for each advertiser with at least three months. A wide range between
    low_spend and high_spend means the recommendation is sensitive to a single month.
    """
    return validation.plan_stability(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS, budget
    )


def bootstrap_coefficient_intervals(
    spark: SparkSession, data_dir: str, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Bootstrap 90% confidence intervals for portfolio coefficients by resampling whole periods.

    Returns one row per channel. An interval that includes 0 means the data shows no significant
    effect. Results are deterministic for the same data and ``seed``.
    """
    cells = materialize(portfolio_cells(spark, data_dir))
    return coefficient_intervals(bootstrap_models(cells, n_resamples, seed=seed))


def channel_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise log-spend correlations between each advertiser's channels.

    The model cannot separate the effects of highly correlated channels.
    """
    return validation.channel_correlations(
        advertiser_cells(spark, data_dir), ADVERTISER_KEYS
    )


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the magnitude and autocorrelation of each model's residuals.

    Returns one row per advertiser. A durbin_watson far below 2 suggests an unmodelled effect, such
    as trend, seasonality or carry-over, even when r2 is high.
    """
    scored = score_periods(*cells_and_models(spark, data_dir), ADVERTISER_KEYS)
    return describe_residuals(scored, ADVERTISER_KEYS)
