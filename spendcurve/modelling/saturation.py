"""Per-channel saturation curves and carry-over rates.

Following Jin et al. (2017), *Bayesian Methods for Media Mix Modeling with Carryover and Shape
Effects*, a channel's daily revenue is ``ceiling * adstock / (adstock + half_saturation)``, a Hill
curve of slope 1. Adstock is the carried-over spend, normalised so that it equals the daily spend in
steady state. The curves are concave, so a budget can still be allocated across them exactly.

A *shape* is a pair of decay rate and half-saturation point. Most segments have too little history
to select one independently, so fitting takes two passes. The first pools evidence across segments
to select each channel's default shape. The second fits each segment's ceilings, overriding a
default shape only where the segment's data clearly supports another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from spendcurve import defaults
from spendcurve.functions.columns import clip_non_negative
from spendcurve.modelling.blocks import DenseBlock, dense_blocks, map_partitions
from spendcurve.modelling.carryover import compute_adstock, daily_series
from spendcurve.modelling.models import validate_penalties
from spendcurve.modelling.moments import ROUNDING_TOLERANCE
from spendcurve.modelling.ridge import solve_nonnegative
from spendcurve.operators.outcomes import OVERFLOW
from spendcurve.operators.skew import attach
from spendcurve.sources.workspace import materialize

# Shapes are the Cartesian product of these grids, indexed in order; the search starts at shape 0.
# Half-saturation points are multiples of the channel's mean spend on active days.
DECAYS = (0.0, 0.15, 0.3, 0.45, 0.6, 0.8)
HALF_SATURATIONS = (1.0, 0.0625, 0.125, 0.25, 0.5, 2.0, 4.0, 8.0)
_DECAY_BY_SHAPE = np.repeat(DECAYS, len(HALF_SATURATIONS))
_HALF_SATURATION_BY_SHAPE = np.tile(HALF_SATURATIONS, len(DECAYS))

# Log-likelihood penalty for a non-default shape, which corrects for the number of candidates.
SHAPE_SWITCH_PENALTY = math.log(len(_DECAY_BY_SHAPE))
# Cap on one segment's loss for a shape, so that no large segment dominates the pooled choice.
MAX_SHAPE_LOSS = 8.0
# Weight, in segments, of the mean loss over all channels; this stabilises rarely used channels.
OVERALL_WEIGHT = 3
# Histories with at least this many days hold out the most recent fifth for validation.
MIN_DAYS_FOR_HOLDOUT = 10

_CURVE_FIELDS = """
    channel STRING, ceiling DOUBLE, half_saturation DOUBLE, decay DOUBLE, own_shape BOOLEAN,
    current_spend DOUBLE, intercept DOUBLE, r2 DOUBLE, n_days BIGINT, holdout_rmse DOUBLE,
    log_holdout_rmse DOUBLE, reason STRING"""


class _ShapeFit(NamedTuple):
    """The selected shape for each channel and the regression fitted with those shapes."""

    shapes: np.ndarray
    coefs: np.ndarray
    intercept: float


class _DailyFeatures:
    """One segment's revenue over a range of days, with a feature per channel, shape and day."""

    def __init__(self, features: np.ndarray, revenue: np.ndarray, alpha: float) -> None:
        self.revenue, self.alpha = revenue, alpha
        self.channels = np.arange(len(features))
        self.means = features.mean(axis=2)
        self.centred = features - self.means[:, :, None]
        self.sizes = np.einsum("csd,csd->cs", self.centred, self.centred) + alpha

    def fit(self, shapes: np.ndarray) -> _ShapeFit:
        features = self.centred[self.channels, shapes]
        mean = self.revenue.mean()
        gram = features @ features.T + self.alpha * np.eye(len(features))
        tol = np.full(
            (1, len(features)), ROUNDING_TOLERANCE * np.abs(self.revenue).sum()
        )
        (coefs,) = solve_nonnegative(
            gram[None], (features @ (self.revenue - mean))[None], tol
        )
        return _ShapeFit(
            shapes, coefs, float(mean - coefs @ self.means[self.channels, shapes])
        )

    def residuals(self, fit: _ShapeFit) -> np.ndarray:
        mean_prediction = (
            fit.intercept + fit.coefs @ self.means[self.channels, fit.shapes]
        )
        return (
            self.revenue
            - mean_prediction
            - fit.coefs @ self.centred[self.channels, fit.shapes]
        )

    def rmse(self, fit: _ShapeFit) -> float:
        return math.sqrt(np.mean(self.residuals(fit) ** 2))

    def evidence(self, fit: _ShapeFit) -> np.ndarray:
        """Return the log-likelihood gain per channel and shape, with other channels held fixed."""
        residuals = self.residuals(fit)
        partial_residuals = (
            residuals + fit.coefs[:, None] * self.centred[self.channels, fit.shapes]
        )
        cross_products = np.maximum(
            np.einsum("csd,cd->cs", self.centred, partial_residuals), 0.0
        )
        explained_ss = cross_products**2 / self.sizes
        dof = max(len(residuals) - len(self.channels) - 1, 1)
        variance = residuals @ residuals / dof + ROUNDING_TOLERANCE * (
            self.revenue @ self.revenue or 1
        )
        return (explained_ss - explained_ss[self.channels, fit.shapes, None]) / (
            2 * variance
        )

    def search(self, default_shapes: np.ndarray) -> _ShapeFit:
        """Greedily switch one channel's shape at a time until no penalised gain is positive.

        No combination of shapes is visited twice, so the search terminates.
        """
        penalty = SHAPE_SWITCH_PENALTY * (
            np.arange(self.sizes.shape[1]) != default_shapes[:, None]
        )
        shapes, visited = default_shapes, set()
        while shapes.tobytes() not in visited:
            visited.add(shapes.tobytes())
            fit = self.fit(shapes)
            gains = self.evidence(fit) - penalty + penalty[self.channels, shapes, None]
            if gains.max() > 0:
                channel, shape = np.unravel_index(gains.argmax(), gains.shape)
                shapes = shapes.copy()
                shapes[channel] = shape
        return fit


def _iter_scaled_histories(batches, n_keys: int) -> Iterator[tuple[DenseBlock, float]]:
    """Yield each segment's daily block and the scale that keeps its squared revenue finite.

    Revenue is divided by the scale, a power of two, so scaling is exact. The scale is NaN if the
    segment's totals overflow.
    """
    for block in dense_blocks(batches, n_keys, whole_segments=True):
        scale = math.nan
        if np.isfinite(np.abs(block.matrix).sum()):
            scale = 2.0 ** math.floor(
                math.log2(max(np.abs(block.matrix[:, -1]).max(), 1.0))
            )
            block.matrix[:, -1] /= scale
        yield block, scale


def _n_training_days(block: DenseBlock) -> int:
    n_days = len(block.periods)
    return n_days - n_days // 5 if n_days >= MIN_DAYS_FOR_HOLDOUT else n_days


def _curve_features(block: DenseBlock, n_train: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each channel's mean active-day spend and its features for all days.

    The mean uses the first ``n_train`` days. Features equal 1 in steady state at that spend.
    """
    spend = block.matrix[:, :-1]
    train = block.matrix[:n_train, :-1]
    mean_spend = np.maximum(
        train.sum(axis=0) / np.maximum((train > 0).sum(axis=0), 1), 0.01
    )
    adstock = compute_adstock(block.periods, spend / mean_spend, DECAYS).transpose(
        2, 0, 1
    )
    normalised = np.repeat(
        adstock * (1 - np.array(DECAYS))[:, None], len(HALF_SATURATIONS), axis=1
    )
    half_sat = _HALF_SATURATION_BY_SHAPE[:, None]
    return mean_spend, normalised / (normalised + half_sat) * (1 + half_sat)


def select_default_shapes(
    daily_cells: DataFrame, by: Sequence[str], alpha: float
) -> DataFrame:
    """Select the best-fitting ``shape`` index for each channel, pooled across all segments.

    Holdout days are excluded.
    """
    n_keys = len(by)

    def score_shapes(batches):
        for block, scale in _iter_scaled_histories(batches, n_keys):
            if math.isnan(scale):
                continue
            n_train = _n_training_days(block)
            _, features = _curve_features(block, n_train)
            train = _DailyFeatures(
                features[:, :, :n_train], block.matrix[:n_train, -1], alpha
            )
            gains = train.evidence(train.fit(np.zeros_like(train.channels)))
            losses = gains.max(axis=1, keepdims=True) - gains
            yield from zip(block.channels, np.minimum(losses, MAX_SHAPE_LOSS))

    schema = "channel STRING, objections ARRAY<DOUBLE>"
    totals = materialize(
        map_partitions(daily_series(daily_cells, by), score_shapes, [], schema)
        .select("channel", posexplode("objections").alias("shape", "objection"))
        .groupBy("channel", "shape")
        .agg(F.sum("objection").alias("objection"), count("*").alias("n_segments"))
    )
    overall = totals.groupBy("shape").agg(
        (F.sum("objection") / F.sum("n_segments")).alias("mean")
    )
    loss = F.round(
        col("objection") + OVERALL_WEIGHT * col("mean"), defaults.RANK_DECIMALS
    )
    best_shape = min_by("shape", struct(loss, "shape")).alias("shape")
    return (
        attach(totals, overall, ["shape"], spread=["channel"])
        .groupBy("channel")
        .agg(best_shape)
    )


def _holdout_rmse(
    block: DenseBlock, default_shapes: np.ndarray, alpha: float
) -> list[float]:
    """Return the holdout RMSE of the saturation and log models, or ``[]`` for a short history."""
    n_train = _n_training_days(block)
    spend = block.matrix[:, :-1]
    revenue = block.matrix[:, -1]
    if n_train == len(revenue):
        return []

    def evaluate(features: np.ndarray, shapes: np.ndarray) -> float:
        fit = _DailyFeatures(features[:, :, :n_train], revenue[:n_train], alpha).search(
            shapes
        )
        return _DailyFeatures(features[:, :, n_train:], revenue[n_train:], alpha).rmse(
            fit
        )

    log_spend = np.log1p(spend).T[:, None]
    return [
        evaluate(_curve_features(block, n_train)[1], default_shapes),
        evaluate(log_spend, np.zeros_like(default_shapes)),
    ]


def _curve_rows(block: DenseBlock, scale: float, alpha: float) -> Iterator[tuple]:
    """Yield a segment's ``_CURVE_FIELDS`` rows. Its only trait is each channel's default shape."""
    if math.isnan(scale):
        yield *block.key, *[None] * _CURVE_FIELDS.count(","), OVERFLOW
        return
    (default_shapes,), spend, revenue = (
        block.traits,
        block.matrix[:, :-1],
        block.matrix[:, -1],
    )
    mean_spend, features = _curve_features(block, len(revenue))
    train = _DailyFeatures(features, revenue, alpha)
    fit = train.search(default_shapes)

    has_variance = revenue.std() > ROUNDING_TOLERANCE * abs(revenue.mean())
    r2 = 1 - train.rmse(fit) ** 2 / revenue.var() if has_variance else 1.0
    errors = [scale * rmse for rmse in _holdout_rmse(block, default_shapes, alpha)] or [
        None,
        None,
    ]
    summary = (
        scale * fit.intercept,
        r2 if len(revenue) > 1 else None,
        len(revenue),
        *errors,
        None,
    )
    half_sat = _HALF_SATURATION_BY_SHAPE[fit.shapes]
    curves = (
        scale * fit.coefs * (1 + half_sat),
        mean_spend * half_sat,
        _DECAY_BY_SHAPE[fit.shapes],
    )
    columns = (*curves, fit.shapes != default_shapes, spend.mean(axis=0))
    for channel_values in zip(block.channels, *(column.tolist() for column in columns)):
        yield *block.key, *channel_values, *summary


def fit_curves(
    daily_cells: DataFrame, by: Sequence[str], alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Fit each channel's ceiling, half_saturation and decay, and add its mean daily current_spend.

    own_shape indicates whether the segment overrode the channel's default shape. Every row of a
    segment repeats its intercept, r2 and n_days, and its errors with the most recent fifth of the
    days held out: holdout_rmse for these curves, log_holdout_rmse for the log model. A segment
    whose totals overflow gets one row with that ``reason`` instead. ``daily_cells`` is read twice.
    """
    n_keys, (alpha,) = len(by), validate_penalties(alpha)

    def fit_partition(batches):
        for block, scale in _iter_scaled_histories(batches, n_keys):
            yield from _curve_rows(block, scale, alpha)

    shapes = select_default_shapes(daily_cells, by, alpha)
    joined = attach(daily_cells, shapes, ["channel"], [*by, "period"], "left").fillna(
        {"shape": 0}
    )
    return map_partitions(
        daily_series(joined, by, "shape"), fit_partition, by, _CURVE_FIELDS
    )


def plan_curves(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Allocate each segment's daily ``budget``, adding optimal_spend and projected_revenue.

    Uses water-filling: marginal returns are equal when each channel gets ``weight * level -
    half_saturation``. With channels sorted by descending marginal return at zero spend, the water
    level is the lowest that any prefix of channels would reach given the whole budget.
    """
    ceiling = col("ceiling")
    half_sat = col("half_saturation")
    budget = col("budget")
    weight = sqrt(ceiling) * sqrt(half_sat)
    segment_window = Window.partitionBy(*by)
    prefix = segment_window.orderBy((ceiling / half_sat).desc(), "channel")
    prefix_level = try_divide(
        budget + F.sum(half_sat).over(prefix), F.sum(weight).over(prefix)
    )
    level = F.min("reach").over(segment_window)
    even_split = budget / count("*").over(segment_window)
    spend = when(level.isNull(), even_split).otherwise(
        clip_non_negative(weight * level - half_sat)
    )
    revenue = expr("ceiling * (optimal_spend / (optimal_spend + half_saturation))")
    return (
        curves.withColumn("reach", prefix_level)
        .withColumn("optimal_spend", spend)
        .withColumn("projected_revenue", revenue)
        .drop("reach")
    )
