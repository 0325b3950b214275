"""The response model: ``revenue = intercept + sum(coef * ln(1 + spend))`` with every coef >= 0.

It minimises the summed squared errors plus ``alpha`` times the summed squared coefficients. Each
period of a segment is one observation, in which an idle channel counts as spend 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, when

from spendcurve import defaults
from spendcurve.modelling.blocks import iter_chunks, map_partitions
from spendcurve.modelling.moments import (
    ROUNDING_TOLERANCE,
    Moments,
    partition_and_sort_moments,
    merge_consecutive_moments,
    partial_moments,
    read_moments,
)
from spendcurve.modelling.ridge import solve_nonnegative
from spendcurve.operators.outcomes import (
    NO_FACTS,
    OUTSIDE_DOMAIN,
    OVERFLOW,
    filter_accepted,
)
from spendcurve.operators.skew import join_segments

MODEL_FIELDS = (
    "coefs MAP<STRING, DOUBLE>, intercept DOUBLE, r2 DOUBLE, n_periods BIGINT"
)
MODEL_COLUMNS = ("coefs", "intercept", "r2", "n_periods")
# A fit also has the summed squared errors on n_scored periods: its own, and those of the mean.
FIT_FIELDS = f"""
    {MODEL_FIELDS}, reason STRING, alpha DOUBLE, n_scored BIGINT, sse DOUBLE, baseline_sse DOUBLE"""


class FitSpec(NamedTuple):
    """A model to fit to ``train`` and to score on ``test``; both cover the same channels."""

    key: tuple
    train: Moments
    test: Moments


class _StackedMoments(NamedTuple):
    """The moments of many fits with the same number of channels, along a leading axis."""

    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, moments: Iterable[Moments]) -> _StackedMoments:
        _, *fields = zip(*moments)
        return cls(*map(np.array, fields))

    def squared_error(self, coefs: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
        """Each model's summed squared errors: their spread plus their bias."""
        weights = np.column_stack([-coefs, np.ones(len(coefs))])
        spread = np.einsum("pi,pij,pj->p", weights, self.scatter, weights)
        bias = np.einsum("pi,pi->p", weights, self.mean) - intercepts
        return np.maximum(spread, 0.0) + self.n * bias**2

    def solve(self, alpha: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each model's coefs, intercept and r2, which is 1 for a constant target."""
        gram = self.scatter[:, :-1, :-1]
        cross = self.scatter[:, :-1, -1]
        target_mean = self.mean[:, -1]
        total = self.scatter[:, -1, -1]
        # A cross-product's rounding error grows with the lengths of its two columns.
        target_length = np.hypot(np.sqrt(total), np.sqrt(self.n) * target_mean)
        noise = (
            ROUNDING_TOLERANCE
            * np.sqrt(np.einsum("pii->pi", gram))
            * target_length[:, None]
        )

        coefs = solve_nonnegative(gram + alpha * np.eye(cross.shape[1]), cross, noise)
        intercepts = target_mean - np.einsum("pi,pi->p", coefs, self.mean[:, :-1])
        r2 = np.where(total > 0, 1 - self.squared_error(coefs, intercepts) / total, 1.0)
        return coefs, intercepts, r2


def _solve_fit_batch(fits: list[FitSpec], alphas: Sequence[float]) -> Iterator[tuple]:
    """Rows of ``FIT_FIELDS`` for fits that have the same number of channels."""
    train = _StackedMoments.of(fit.train.denoised() for fit in fits)
    test = _StackedMoments.of(fit.test for fit in fits)
    baseline_sse = test.squared_error(
        np.zeros_like(train.mean[:, :-1]), train.mean[:, -1]
    )
    for alpha in alphas:
        solved = train.solve(alpha)
        columns = (*solved, test.squared_error(*solved[:2]), baseline_sse)
        for fit, coefs, intercept, r2, *errors in zip(
            fits, *(c.tolist() for c in columns)
        ):
            channels, n = fit.train.channels, fit.train.n
            model = (list(zip(channels, coefs)), intercept, r2 if n > 1 else None, n)
            yield *fit.key, *model, None, alpha, fit.test.n, *errors


def solve_fits(fits: Iterable[FitSpec], alphas: Sequence[float]) -> Iterator[tuple]:
    """Inside a task: a row of ``FIT_FIELDS`` for each fit and penalty."""
    for chunk in iter_chunks(fits, lambda fit: fit.train.scatter.size):
        alike = defaultdict(list)
        for fit in chunk:
            if fit.train.is_finite():
                alike[len(fit.train.channels)].append(fit)
                continue
            reason = OUTSIDE_DOMAIN if np.isnan(fit.train.mean[:-1]).any() else OVERFLOW
            for alpha in alphas:
                yield *fit.key, None, None, None, fit.train.n, reason, alpha, None, None, None
        for group in alike.values():
            yield from _solve_fit_batch(group, alphas)


def validate_penalties(*alphas: float) -> list[float]:
    """The penalties as floats. Only a positive one makes the best fit unique."""
    if not all(0 < alpha < float("inf") for alpha in alphas):
        raise ValueError(f"the ridge penalty must be positive, got {alphas}")
    return [float(alpha) for alpha in alphas]


def fit_moments(
    pieces: DataFrame, by: Sequence[str] = (), alpha: float = defaults.RIDGE_ALPHA
) -> DataFrame:
    """Merge each segment's moments and fit them: one row of ``FIT_FIELDS``, scored in sample."""
    n_keys = len(by)
    alphas = validate_penalties(alpha)

    def fit(batches):
        merged = merge_consecutive_moments(read_moments(batches, n_keys))
        return solve_fits(
            (FitSpec(key, moments, moments) for key, moments in merged), alphas
        )

    return map_partitions(partition_and_sort_moments(pieces, by), fit, by, FIT_FIELDS)


def try_fit_models(
    cells: DataFrame,
    by: Sequence[str] = (),
    alpha: float = defaults.RIDGE_ALPHA,
    target: str = "revenue",
) -> DataFrame:
    """One row per segment: its model, or null coefs and the ``reason`` for that."""
    fits = fit_moments(partial_moments(cells, by, target=target), by, alpha)
    return fits.select(*by, *MODEL_COLUMNS, "reason")


def fit_models(
    cells: DataFrame,
    by: Sequence[str] = (),
    alpha: float = defaults.RIDGE_ALPHA,
    target: str = "revenue",
) -> DataFrame:
    """The model of each segment that has one."""
    return filter_accepted(try_fit_models(cells, by, alpha, target))


def join_fit_outcomes(
    segments: DataFrame, outcomes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join ``try_fit_models`` to the expected segments, giving those without facts a reason too."""
    covered = join_segments(segments, outcomes, by, "left")
    reason = when(isnull("n_periods"), NO_FACTS).otherwise(col("reason"))
    return covered.withColumn("reason", reason)


def explode_coefficients(models: DataFrame) -> DataFrame:
    """Fitted models with one row per channel: channel and coef in place of coefs."""
    return models.select("*", explode("coefs").alias("channel", "coef")).drop("coefs")
