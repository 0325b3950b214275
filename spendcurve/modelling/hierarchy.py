"""Hierarchical model that shrinks segments with little data towards their peer group.

Coefficients are normalized by a segment's revenue per unit of log spend, making segments comparable
regardless of size or channel count. They are normally distributed around a mean per group and
channel, with a per-group standard deviation (``spread``) estimated by maximum marginal likelihood
(empirical Bayes).

The fit alternates between two Spark steps, as in expectation propagation (Minka, 2001): each
segment computes evidence for each coefficient from its own history, then a leave-one-out
aggregation turns the other segments' evidence into that segment's prior. The evidence depends only
weakly on the prior used to compute it, so the priors converge within a few passes.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from spendcurve import defaults
from spendcurve.modelling.blocks import map_partitions
from spendcurve.modelling.moments import ROUNDING_TOLERANCE, Moments, read_moments
from spendcurve.modelling.ridge import solve_nonnegative
from spendcurve.operators.skew import attach, join_segments, get_shuffle_partitions
from spendcurve.sources.workspace import materialize, store

log = logging.getLogger(__name__)

# Search grid for each group's between-segment standard deviation.
SPREAD_GRID = tuple(np.geomspace(0.01, 10.0, 64).tolist())
# Initial prior variances of a normalized coefficient and of normalized revenue noise.
VAGUE_PRIOR_VARIANCE = 25.0
VAGUE_PRIOR_NOISE = 0.25
# Weight of the group's noise prior, in equivalent periods of a segment's own residuals.
NOISE_PRIOR_PERIODS = 4.0
INTERVAL_QUANTILES = (0.05, 0.95)
MAX_PASSES = 30

_PRIOR_COLUMNS = ("prior_mean", "prior_variance", "prior_noise")
_PLAN_SCHEMA = """
    channel STRING, coef DOUBLE, coef_low DOUBLE, coef_high DOUBLE, optimal_spend DOUBLE,
    spend_low DOUBLE, spend_high DOUBLE, borrowed DOUBLE, optimal_revenue DOUBLE,
    revenue_low DOUBLE, revenue_high DOUBLE, intercept DOUBLE, n_periods BIGINT"""


class _Posterior(NamedTuple):
    """A segment's Gaussian prior and posterior. Multiply coefficients by ``scale`` for dollars."""

    scale: float
    prior_mean: np.ndarray
    prior_variance: np.ndarray
    unexplained: float
    spare_periods: float
    precision: np.ndarray
    covariance: np.ndarray
    mean: np.ndarray


def _compute_posterior(
    moments: Moments, prior_mean, prior_variance, prior_noise: float
) -> _Posterior:
    """Compute a segment's posterior from its moments and prior by Bayesian linear regression."""
    _, n, means, scatter = moments
    prior_mean = np.array(prior_mean)
    prior_variance = np.array(prior_variance)

    # Normalize by the root mean squares of per-period revenue and summed log spend.
    revenue_rms = math.sqrt(means[-1] ** 2 + scatter[-1, -1] / n)
    log_spend_rms = math.sqrt(
        max(means[:-1].sum() ** 2 + scatter[:-1, :-1].sum() / n, 1.0)
    )
    scales = np.append(np.full(len(prior_mean), log_spend_rms), revenue_rms or 1.0)
    normalized = scatter / np.outer(scales, scales)
    gram = normalized[:-1, :-1]
    xty = normalized[:-1, -1]
    total_ss = normalized[-1, -1]

    # Estimate the noise variance from a weakly regularized fit, shrunk towards the group's.
    ridge_inverse = np.linalg.inv(
        gram + prior_noise / VAGUE_PRIOR_VARIANCE * np.eye(len(gram))
    )
    sse = max(total_ss - xty @ ridge_inverse @ xty, 0.0)
    residual_dof = (
        max(n - 1 - np.vdot(ridge_inverse, gram), 0.0) if revenue_rms else 0.0
    )
    noise_variance = (sse + NOISE_PRIOR_PERIODS * prior_noise) / (
        residual_dof + NOISE_PRIOR_PERIODS
    )

    precision = gram / noise_variance + np.diag(1 / prior_variance)
    covariance = np.linalg.inv(precision)
    mean = covariance @ (xty / noise_variance + prior_mean / prior_variance)
    priors = (prior_mean, prior_variance)
    residual_stats = (sse, residual_dof)
    return _Posterior(
        revenue_rms / log_spend_rms,
        *priors,
        *residual_stats,
        precision,
        covariance,
        mean,
    )


def _iter_posteriors(
    batches, n_keys: int
) -> Iterator[tuple[tuple, Moments, _Posterior]]:
    for key_and_prior, moments in read_moments(batches, n_keys + len(_PRIOR_COLUMNS)):
        yield key_and_prior[:n_keys], moments, _compute_posterior(
            moments, *key_and_prior[n_keys:]
        )


def _compute_segment_evidence(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the estimate and precision per segment and channel, excluding that channel's prior.

    A segment's residual sum of squares and degrees of freedom are split evenly across its rows.
    """
    n_keys = len(keys)

    def iter_evidence_rows(batches):
        for key, moments, posterior in _iter_posteriors(batches, n_keys):
            variance = posterior.covariance.diagonal()
            precision = 1 / variance - 1 / posterior.prior_variance
            is_informative = (precision * variance > 1e-9) & (posterior.scale > 0)
            estimate = (
                posterior.mean / variance
                - posterior.prior_mean / posterior.prior_variance
            ) / precision
            values = np.where(is_informative, [estimate, precision], 0.0).tolist()
            residual_stats = posterior.unexplained / len(
                variance
            ), posterior.spare_periods / len(variance)
            for row in zip(moments.channels, *values):
                yield *key, *row, *residual_stats

    fields = """
        channel STRING, estimate DOUBLE, precision DOUBLE, unexplained DOUBLE,
        spare_periods DOUBLE"""
    return map_partitions(
        segments.select(*keys, *_PRIOR_COLUMNS, *Moments._fields),
        iter_evidence_rows,
        keys,
        fields,
    )


def _estimate_peer_priors(
    evidence: DataFrame, by: Sequence[str], group_col: str
) -> DataFrame:
    """Estimate each segment's prior from its peers, fitting ``spread`` unless the column exists."""
    candidates = (
        array("spread") if "spread" in evidence.columns else lit(list(SPREAD_GRID))
    )
    # An estimate's variance around the group mean is its own plus the between-segment variance.
    weight = expr("precision / (1 + precision * spread * spread)")
    estimate = col("estimate")
    deviance_term = weight * estimate * estimate + expr(
        "log1p(precision * spread * spread)"
    )
    grid_stats = materialize(
        evidence.withColumn("spread", explode(candidates))
        .groupBy(group_col, "channel", "spread")
        .agg(
            (F.sum(weight) + 1 / VAGUE_PRIOR_VARIANCE).alias("weights"),
            F.sum(weight * estimate).alias("weighted"),
            F.sum(deviance_term).alias("misfit"),
            F.sum("unexplained").alias("unexplained"),
            F.sum("spare_periods").alias("spare_periods"),
        )
    )
    hyperparams = (
        grid_stats.groupBy(group_col, "spread")
        .agg(
            F.sum(expr("misfit - weighted * weighted / weights + ln(weights)")).alias(
                "deviance"
            ),
            (
                (F.sum("unexplained") + VAGUE_PRIOR_NOISE)
                / (F.sum("spare_periods") + 1)
            ).alias("noise"),
        )
        .groupBy(group_col)
        .agg(
            min_by("spread", struct("deviance", "spread")).alias("spread"),
            F.max("noise").alias("prior_noise"),
        )
    )
    pooled = grid_stats.join(hyperparams, [group_col, "spread"])

    peer_weight = col("weights") - weight
    prior = struct(
        "channel",
        ((col("weighted") - weight * estimate) / peer_weight).alias("mean"),
        (F.pow("spread", 2) + 1 / peer_weight).alias("variance"),
    )
    return (
        attach(evidence.drop("spread"), pooled, [group_col, "channel"], spread=by)
        .groupBy(*by, "spread", "prior_noise")
        .agg(sort_array(collect_list(prior)).alias("priors"))
        .selectExpr(
            "*", "priors.mean AS prior_mean", "priors.variance AS prior_variance"
        )
    )


def _max_prior_change(
    old_priors: DataFrame, new_priors: DataFrame, by: Sequence[str]
) -> float:
    """Return the largest prior change: standard deviations for means, log ratio for variances."""
    change_expr = """greatest(abs(ln(prior_noise / old_prior_noise)), array_max(transform(
        prior_variance, (variance, i) -> greatest(
            abs(prior_mean[i] - old_prior_mean[i]) / sqrt(variance),
            abs(ln(variance / old_prior_variance[i]))))))"""
    prefixed = old_priors.select(
        *by, *(col(name).alias(f"old_{name}") for name in _PRIOR_COLUMNS)
    )
    return (
        join_segments(new_priors, prefixed, by).agg(F.max(expr(change_expr))).first()[0]
        or 0.0
    )


def fit_priors(
    moments: DataFrame, by: Sequence[str], group_col: str, tolerance: float
) -> DataFrame:
    """Update the segment priors iteratively until none changes by more than ``tolerance``.

    A small group can oscillate between two spreads indefinitely, so once convergence stalls the
    spreads are frozen while the remaining prior parameters converge.
    """
    priors = moments.select(
        *by,
        array_repeat(lit(0.0), size("channels")).alias("prior_mean"),
        array_repeat(lit(VAGUE_PRIOR_VARIANCE), size("channels")).alias(
            "prior_variance"
        ),
        lit(VAGUE_PRIOR_NOISE).alias("prior_noise"),
    )
    keys, prev_change = [*by, group_col], math.inf
    for n_passes in range(1, MAX_PASSES + 1):
        evidence = materialize(
            _compute_segment_evidence(join_segments(moments, priors, by), keys)
        )
        # Writing to Parquet resets the size estimate; with checkpoints it would square each pass.
        old_priors = priors
        priors = store(_estimate_peer_priors(evidence, by, group_col).drop("priors"))
        if (change := _max_prior_change(old_priors, priors, by)) <= tolerance:
            log.info("the priors settled after %d passes", n_passes)
            return priors
        if change > 0.75 * prev_change:
            keys = [*by, group_col, "spread"]
        prev_change = change
    log.warning("the priors still move by %.3g after %d passes", change, MAX_PASSES)
    return priors


def _allocate_budget(coefs: np.ndarray, budget: float) -> np.ndarray:
    """Return the optimal spend allocation for each row of coefficients."""
    top_k_sums = np.cumsum(-np.sort(-coefs), axis=1)
    marginal_return = (top_k_sums / (budget + np.arange(1, coefs.shape[1] + 1))).max(
        axis=1, keepdims=True
    )
    return np.where(
        marginal_return > 0,
        np.maximum(coefs / marginal_return - 1, 0.0),
        budget / coefs.shape[1],
    )


def _estimate_with_interval(draws: np.ndarray) -> list[np.ndarray]:
    """Return the point estimate (row 0) and the other rows' quantiles, widened to include it."""
    low, high = np.quantile(draws[1:], INTERVAL_QUANTILES, axis=0)
    return [draws[0], np.minimum(low, draws[0]), np.maximum(high, draws[0])]


def _draw_coefs(
    posterior: _Posterior, rng: np.random.Generator, n_draws: int
) -> np.ndarray:
    """Return the non-negative MAP estimate, then posterior draws projected to be non-negative."""
    noise = rng.standard_normal((n_draws + 1, len(posterior.mean)))
    noise[0] = 0.0
    rhs = (
        posterior.precision @ posterior.mean
        + noise @ np.linalg.cholesky(posterior.precision).T
    )
    precision = np.broadcast_to(
        posterior.precision, (len(rhs), *posterior.precision.shape)
    )
    return posterior.scale * solve_nonnegative(
        precision, rhs, ROUNDING_TOLERANCE * np.abs(rhs)
    )


def _build_plan_rows(
    moments: Moments, posterior: _Posterior, coefs: np.ndarray, budget: float
) -> list[tuple]:
    """Build one segment's ``_PLAN_SCHEMA`` rows from the output of ``_draw_coefs``."""
    spends = _allocate_budget(coefs, budget)
    shrinkage = np.minimum(
        posterior.covariance.diagonal() / posterior.prior_variance, 1.0
    )
    channel_stats = np.array(
        [*_estimate_with_interval(coefs), *_estimate_with_interval(spends), shrinkage]
    ).T.tolist()
    revenues = _estimate_with_interval(coefs @ np.log1p(spends[0]))
    intercept = moments.mean[-1] - coefs[0] @ moments.mean[:-1]
    segment_stats = (*map(float, revenues), float(intercept), moments.n)
    return [
        (channel, *stats, *segment_stats)
        for channel, stats in zip(moments.channels, channel_stats)
    ]


def fit_hierarchy(
    moments: DataFrame,
    by: Sequence[str],
    group_col: str,
    budget: float = defaults.BUDGET,
    *,
    tolerance: float = 0.01,
    n_draws: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Estimate coef, optimal_spend and plan revenue per segment and channel, with 90% intervals.

    ``moments`` must have one merged, fittable row per segment, including ``group_col``. Spend
    intervals come from reallocating the budget for every posterior draw; revenue intervals come
    from evaluating the recommended plan under each draw. ``borrowed`` is the shrinkage factor, from
    0 (coef determined by the segment's own history) to 1 (determined by its peers). See
    ``fit_priors`` for ``tolerance``.
    """
    if not tolerance > 0 or n_draws < 2:
        raise ValueError("the fit needs a positive tolerance and at least two draws")
    moments = materialize(moments)
    segments = join_segments(moments, fit_priors(moments, by, group_col, tolerance), by)
    keys = [*by, group_col, "spread"]

    def iter_plan_rows(batches):
        for key, segment_moments, posterior in _iter_posteriors(batches, len(keys)):
            rng = np.random.default_rng(
                [seed, zlib.crc32(repr(key[: len(by)]).encode())]
            )
            rows = _build_plan_rows(
                segment_moments, posterior, _draw_coefs(posterior, rng, n_draws), budget
            )
            yield from ((*key, *row) for row in rows)

    # Sampling is expensive, so repartition explicitly to stop Spark coalescing small partitions.
    inputs = segments.select(*keys, *_PRIOR_COLUMNS, *Moments._fields)
    return map_partitions(
        inputs.repartition(get_shuffle_partitions(inputs), *by),
        iter_plan_rows,
        keys,
        _PLAN_SCHEMA,
    )
