"""Tests for the numerical core: moments, the non-negative solver and small hand-computed models."""

import math
from datetime import datetime, timedelta
from functools import reduce
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException

from spendcurve.modelling.models import explode_coefficients, fit_models
from spendcurve.modelling.moments import Moments, partial_moments
from spendcurve.modelling.ridge import solve_nonnegative
from spendcurve.modelling.scoring import lookup_coefs
from spendcurve.modelling.wide import fit_wide_model
from tests.support import naive
from tests.support.compare import assert_rows

CELLS_SCHEMA = "period TIMESTAMP_NTZ, channel STRING, spend DOUBLE, revenue DOUBLE"

# Use few distinct values so that ties, constant columns and collinear columns are common.
matrices = arrays(
    float,
    st.tuples(st.integers(1, 9), st.integers(2, 6)),
    elements=st.integers(-3, 9).map(float),
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def _brute_force_nnls(matrix, right):
    candidates = []
    for support in map(np.array, product([False, True], repeat=len(right))):
        x = np.zeros(len(right))
        x[support] = np.linalg.solve(matrix[np.ix_(support, support)], right[support])
        candidates += [x] if x.min() >= 0 else []
    return min(candidates, key=lambda x: x @ matrix @ x - 2 * right @ x)


@deterministic_settings
@given(matrices)
def test_solver_matches_brute_force_nnls(samples):
    z, y = samples[:, :-1], samples[:, -1]
    lhs = np.array([z.T @ z + alpha * np.eye(z.shape[1]) for alpha in (0.1, 1, 1000)])
    rhs = np.array([z.T @ y, -z.T @ y, z.T @ y])
    expected = list(map(_brute_force_nnls, lhs, rhs))
    actual = solve_nonnegative(lhs, rhs, np.full_like(rhs, 1e-12))
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_solver_is_optimal_with_far_more_channels_than_periods():
    rng = np.random.default_rng(0)
    z = rng.gamma(1, 5, (40, 300)) + 20 * rng.random((40, 1))
    lhs = z.T @ z + 0.1 * np.eye(300)
    rhs = z.T @ rng.normal(1e6, 3e5, 40)
    (x,) = solve_nonnegative(lhs[None], rhs[None], 1e-13 * np.abs(rhs[None]))
    neg_gradient = (rhs - lhs @ x) / np.abs(rhs).max()
    assert (
        x.min() == 0
        and neg_gradient.max() < 1e-12
        and np.abs(neg_gradient[x > 0]).max() < 1e-12
    )


@deterministic_settings
@given(matrices, st.integers(1, 4))
def test_merged_moments_match_full_dataset_moments(samples, n_chunks):
    def compute_moments(rows):
        active = np.append(rows[:, :-1].any(axis=0), True)
        return Moments.of(tuple(map(str, np.flatnonzero(active[:-1]))), rows[:, active])

    chunks = filter(len, np.array_split(samples, n_chunks))
    merged = reduce(Moments.merge, map(compute_moments, chunks))
    expected = compute_moments(samples)
    assert merged[:2] == expected[:2]
    np.testing.assert_allclose(merged.mean, expected.mean, atol=1e-12)
    np.testing.assert_allclose(merged.scatter, expected.scatter, atol=1e-10)


def test_moments_preserve_small_variance_with_large_mean():
    samples = np.column_stack([np.full(1000, 0.1), 1e9 + np.arange(1000) % 2])
    merged = reduce(
        Moments.merge, (Moments.of(("a",), rows) for rows in np.array_split(samples, 7))
    )
    assert merged.scatter.tolist() == [[0, 0], [0, pytest.approx(250)]]


@pytest.mark.parametrize(
    ("first", "second", "revenue", "coefs", "intercept", "r2"),
    [
        ((0, 1, 0, 1), (0, 0, 1, 1), (10, 21, 7.8, 18.8), (10, 0), 9.4, 0.953592),
        ((0, 1, 2, 3), (0, 1, 1, 2), (0, 1, 4, 5), (1.764706, 0), -0.147059, 0.952575),
        (
            (0, 1, 2, 3),
            (0, 1, 2, 3),
            (0, 2, 4, 6),
            (0.990099, 0.990099),
            0.029703,
            0.999902,
        ),
        ((0, 1, 2, 3), (1, 1, 1, 1), (6, 4, 2, 0), (0, 0), 3, 0),
        ((0, 1, 2), (2, 0, 1), (5, 5, 5), (0, 0), 5, 1),
        ((1,), (2,), (7,), (0, 0), 7, None),
    ],
    ids=[
        "orthogonal",
        "correlated",
        "collinear",
        "nothing helps",
        "constant",
        "one period",
    ],
)
def test_small_models(spark, first, second, revenue, coefs, intercept, r2):
    rows = [
        (datetime(2024, 1, day), channel, math.expm1(log_spend), daily_revenue / 2)
        for day, (*log_spends, daily_revenue) in enumerate(
            zip(first, second, revenue), start=1
        )
        for channel, log_spend in zip("ab", log_spends)
    ]
    model_df = explode_coefficients(
        fit_models(spark.createDataFrame(rows, CELLS_SCHEMA))
    )
    expected = [(channel, coef, intercept, r2) for channel, coef in zip("ab", coefs)]
    assert_rows(
        model_df.select("channel", "coef", "intercept", "r2"),
        expected,
        1,
        tolerance=1e-6,
    )


def test_single_long_history_is_aggregated_across_tasks(spark, many_tasks):
    rng = np.random.default_rng(4)
    spend = rng.gamma(2, 50, (3000, 3)) * (rng.random((3000, 3)) < [1, 0.5, 0.01])
    revenue = np.log1p(spend) @ [30, 10, 20] + rng.normal(0, 5, 3000)
    rows = [
        (
            datetime(2024, 1, 1) + timedelta(seconds=97 * n),
            channel,
            cost,
            period_revenue * (channel == "a"),
        )
        for n, (costs, period_revenue) in enumerate(
            zip(spend.tolist(), revenue.tolist())
        )
        for channel, cost in zip("abc", costs)
        if cost
    ]
    cells_df = spark.createDataFrame(rows, CELLS_SCHEMA)
    sizes = [partial.n for partial in partial_moments(cells_df).collect()]
    assert sum(sizes) == 3000 and max(sizes) < 400
    expected = zip("abc", naive.regress(np.log1p(spend), revenue).coefs)
    assert_rows(
        explode_coefficients(fit_models(cells_df)).select("channel", "coef"),
        expected,
        1,
        1e-10,
    )


def _make_wide_cells(spark, spend, revenue):
    rows = [
        (
            datetime(2024, 1, day),
            f"{channel:03}",
            cost,
            daily_revenue * (channel == 0),
            1,
        )
        for day, (costs, daily_revenue) in enumerate(
            zip(spend.tolist(), revenue.tolist()), start=1
        )
        for channel, cost in enumerate(costs)
        if cost or channel == 0 or day == 1
    ]
    return spark.createDataFrame(rows, f"{CELLS_SCHEMA}, n_facts BIGINT")


def test_multi_pass_wide_model_matches_exact_optimum(spark):
    rng = np.random.default_rng(6)
    spend = rng.gamma(2, 50, (25, 120)) * (rng.random((25, 120)) < 0.4)
    revenue = np.log1p(spend[:, :6]) @ rng.uniform(100, 900, 6) + rng.normal(
        5000, 300, 25
    )
    optimum = naive.regress(np.log1p(spend), revenue)
    model_df = explode_coefficients(
        fit_wide_model(_make_wide_cells(spark, spend, revenue), per_pass=30)
    )
    expected = [
        (f"{n:03}", coef, optimum.intercept, optimum.r2)
        for n, coef in enumerate(optimum.coefs)
    ]
    assert_rows(model_df.select("channel", "coef", "intercept", "r2"), expected, 1)


def test_wide_model_is_empty_when_any_channel_has_undefined_log_spend(spark):
    cells_df = _make_wide_cells(
        spark, np.array([[1.0, 0, 0], [5.0, 0, -1]]), np.array([2.0, 9.0])
    )
    assert fit_wide_model(cells_df, per_pass=1).isEmpty()


def test_penalty_must_be_positive(spark):
    with pytest.raises(ValueError, match="penalty"):
        fit_models(spark.createDataFrame([], CELLS_SCHEMA), alpha=0)


def test_unknown_channel_scores_zero_or_raises_in_strict_mode(spark):
    model_df = spark.sql("SELECT map('a', 2D) AS coefs")
    channels_df = spark.sql("SELECT explode(array('a', 'A')) AS channel")
    result = lookup_coefs(channels_df, model_df, [], spread=["channel"])
    assert_rows(
        result.select("channel", "known_channel", "coef"),
        [("a", True, 2), ("A", False, 0)],
    )
    with pytest.raises(PySparkException, match="no coefficient for channel A"):
        lookup_coefs(
            channels_df, model_df, [], spread=["channel"], strict=True
        ).collect()
