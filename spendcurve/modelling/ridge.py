"""Non-negative least squares on normal equations, vectorised over many small problems."""

from __future__ import annotations

import numpy as np


def _solve_free(matrix: np.ndarray, rhs: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Solve each system for its free variables, with the others fixed at 0."""
    free_idx = np.flatnonzero(free.any(axis=0))
    mask = free[:, free_idx]
    both_free = mask[:, :, None] & mask[:, None, :]
    reduced = np.where(
        both_free, matrix[:, free_idx[:, None], free_idx], np.eye(len(free_idx))
    )
    solution = np.zeros_like(rhs)
    solution[:, free_idx] = np.linalg.solve(
        reduced, (rhs[:, free_idx] * mask)[..., None]
    )[..., 0]
    return solution


def solve_nonnegative(
    matrix: np.ndarray, rhs: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ matrix @ x - 2 * rhs @ x`` over ``x >= 0`` for a batch of problems.

    Each matrix must be positive definite. ``tolerance`` is the rounding error of ``rhs``; a
    variable whose residual (``rhs - matrix @ x``) is below it stays at exactly 0.

    This is the active-set method of Lawson and Hanson (1974), except that all variables violating
    the optimality conditions are freed together. The loss decreases with every set of free
    variables, so the method terminates at the exact minimum.
    """
    solution = np.zeros_like(rhs)
    unsolved = np.arange(len(rhs))
    x, free = np.zeros_like(rhs), rhs > tolerance
    for _ in range(100 + 30 * rhs.shape[1]):
        trial = _solve_free(matrix, rhs, free)

        # Step towards the trial solution until a variable reaches 0, then fix it at that bound.
        blocking = free & (trial <= 0)
        max_steps = np.where(blocking, x / np.where(x > trial, x - trial, 1.0), 1.0)
        step = max_steps.min(axis=1, keepdims=True)
        feasible = ~blocking.any(axis=1, keepdims=True)
        free = free & ~(blocking & (max_steps == step))
        x = np.where(
            free,
            np.where(feasible, trial, np.maximum(x + step * (trial - x), 0.0)),
            0.0,
        )

        residual = rhs - np.einsum("pij,pj->pi", matrix, x)
        threshold = tolerance + 1e-14 * np.einsum("pij,pj->pi", np.abs(matrix), x)
        entering = feasible & ~free & (residual > threshold)
        free |= entering

        converged = feasible[:, 0] & ~entering.any(axis=1)
        solution[unsolved[converged]] = x[converged]
        if converged.all():
            return solution
        if converged.any():
            remaining = (
                array[~converged]
                for array in (unsolved, matrix, rhs, tolerance, x, free)
            )
            unsolved, matrix, rhs, tolerance, x, free = remaining
    raise ArithmeticError(
        "the non-negative fit did not settle; its equations are too ill-posed"
    )
