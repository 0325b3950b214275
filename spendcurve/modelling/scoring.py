"""Score cells and plan lines with fitted models, and analyse the residuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    raise_error,
    sqrt,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from spendcurve import defaults
from spendcurve.functions.columns import coalesce_zero
from spendcurve.functions.dates import truncate_date
from spendcurve.functions.money import money_sum
from spendcurve.functions.response import incremental_revenue
from spendcurve.modelling.models import explode_coefficients, fit_moments
from spendcurve.modelling.moments import partial_moments
from spendcurve.operators.outcomes import BAD_SPEND, NO_MODEL, filter_accepted
from spendcurve.operators.skew import attach

# Residuals of a cent or less are negligible, regardless of how well the model fits.
MIN_RESIDUAL = 0.01
# Revenue with a range below this threshold is treated as having zero variance.
MIN_RANGE = 1e-6


def lookup_coefs(
    df: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    spread: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Add has_model, known_channel and coef, looked up by exact match on ``channel``.

    Unknown channels get coef 0, or fail the job if ``strict`` is set. See ``attach`` for ``spread``.
    """
    coef = try_element_at("coefs", "channel")
    error = raise_error(format_string("no coefficient for channel %s", "channel"))
    columns = {
        "has_model": isnotnull("coefs"),
        "known_channel": coef.isNotNull(),
        "coef": coalesce(coef, error) if strict else coalesce_zero(coef),
    }
    joined = attach(df, models.select(*by, "coefs"), by, spread, "left")
    return joined.withColumns(columns).drop("coefs")


def score_cells(
    cells: DataFrame,
    models: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add each cell's modelled ``contribution``, the intercept and the model's ``keep`` columns."""
    coefs = explode_coefficients(models.select(*by, "coefs", "intercept", *keep))
    joined = attach(cells, coefs, [*by, "channel"], spread=["period"])
    return joined.withColumn("contribution", incremental_revenue("coef", "spend"))


def score_periods(
    cells: DataFrame,
    models: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the actual revenue, incremental_revenue and fitted_revenue for each period."""
    return (
        score_cells(cells, models, by, keep)
        .groupBy(*by, "period", *keep)
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("contribution").alias("incremental_revenue"),
            (F.max("intercept") + F.sum("contribution")).alias("fitted_revenue"),
        )
    )


def score_new_data(
    cells: DataFrame, models: DataFrame, by: Sequence[str], batch_keys: Sequence[str]
) -> DataFrame:
    """Evaluate each segment's model on out-of-sample cells, grouped by ``batch_keys``.

    Returns n_periods, revenue and status per batch and segment. Rows with status ``ok`` also have
    unknown_spend (on channels missing from the model), predicted_revenue, rmse, r2 and train_r2.
    """
    coefs = explode_coefficients(models.select(*by, "coefs"))
    periods = (
        attach(cells, coefs, [*by, "channel"], [*batch_keys, "period"], "left")
        .groupBy(*batch_keys, *by, "period")
        .agg(
            money_sum("revenue").alias("revenue"),
            coalesce_zero(F.sum(incremental_revenue("coef", "spend"))).alias(
                "incremental"
            ),
            money_sum(when(isnull("coef"), col("spend"))).alias("unknown_spend"),
            bool_or(isnotnull("coef") & (col("spend") <= -1)).alias("bad_spend"),
        )
    )
    predicted = col("intercept") + col("incremental")
    mse = avg(F.pow(col("revenue") - predicted, 2))
    has_variance = F.max("revenue") - F.min("revenue") >= MIN_RANGE
    metrics = {
        "unknown_spend": money_sum("unknown_spend"),
        "predicted_revenue": F.sum(predicted),
        "rmse": sqrt(mse),
        "r2": when(has_variance, 1 - mse / var_pop("revenue")),
        "train_r2": F.max("model_r2"),
    }
    status = (
        when(count("intercept") == 0, NO_MODEL)
        .when(bool_or("bad_spend"), BAD_SPEND)
        .otherwise("ok")
    )
    model_stats = models.selectExpr(*by, "intercept", "r2 AS model_r2")
    return (
        attach(periods, model_stats, by, [*batch_keys, "period"], "left")
        .groupBy(*batch_keys, *by)
        .agg(
            count("*").alias("n_periods"),
            money_sum("revenue").alias("revenue"),
            status.alias("status"),
            *(
                when(status == "ok", metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def find_anomalies(
    cells: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 3.0,
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """Return the periods whose absolute residual exceeds ``threshold`` times the model's RMSE.

    ``score`` is the residual divided by the RMSE, negative when revenue is below the fitted value.
    The RMSE comes from the fit, so periods are scored only once. ``cells`` is read twice.
    """
    fits = filter_accepted(fit_moments(partial_moments(cells, by), by, alpha))
    models = fits.withColumn("rmse", expr("sqrt(sse / n_periods)"))
    residual = expr("revenue - fitted_revenue")
    cutoff = greatest(threshold * col("rmse"), lit(MIN_RESIDUAL))
    anomalies = score_periods(cells, models, by, keep=["rmse"]).filter(
        F.abs(residual) > cutoff
    )
    score = try_divide(residual, "rmse").alias("score")
    return anomalies.select(*by, "period", "revenue", "fitted_revenue", score)


def describe_residuals(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n_periods, rmse, relative_error and durbin_watson per segment from ``score_periods``.

    The relative error is the sum of absolute residuals divided by the sum of absolute revenue. The
    Durbin-Watson statistic is near 2 for independent residuals and approaches 0 as positive
    autocorrelation increases; it is null if the residuals are negligible.

    Lagged differences are computed within each week and then across week boundaries, so no window
    partition holds a segment's full history.
    """
    residual = col("residual")
    week_keys = [*by, "week"]
    residual_diff = residual - lag(residual).over(
        Window.partitionBy(week_keys).orderBy("period")
    )
    weekly_stats = (
        scored.withColumn("residual", expr("revenue - fitted_revenue"))
        .withColumn("week", truncate_date("week", "period"))
        .withColumn("step", residual_diff)
        .groupBy(week_keys)
        .agg(
            count("*").alias("n_periods"),
            F.sum(F.abs("revenue")).alias("revenue"),
            F.sum(F.abs(residual)).alias("misses"),
            F.sum(residual * residual).alias("squares"),
            coalesce_zero(F.sum(F.pow("step", 2))).alias("steps"),
            min_by(residual, "period").alias("opening"),
            max_by(residual, "period").alias("closing"),
        )
    )
    boundary_diff = col("opening") - lag("closing").over(
        Window.partitionBy(*by).orderBy("week")
    )
    rmse = sqrt(F.sum("squares") / F.sum("n_periods"))
    durbin_watson = try_divide(
        F.sum("steps") + F.sum(F.pow("weekend", 2)), F.sum("squares")
    )
    return (
        weekly_stats.withColumn("weekend", coalesce_zero(boundary_diff))
        .groupBy(*by)
        .agg(
            F.sum("n_periods").alias("n_periods"),
            rmse.alias("rmse"),
            try_divide(F.sum("misses"), F.sum("revenue")).alias("relative_error"),
            when(rmse > MIN_RESIDUAL, durbin_watson).alias("durbin_watson"),
        )
    )
