"""Assertion helpers for comparing a DataFrame with expected rows."""

import math
from collections import Counter
from decimal import Decimal


class OneOf:
    """Matcher that equals any of the given values, for numbers on a rounding boundary."""

    def __init__(self, values):
        self.values = set(values)

    def __eq__(self, other):
        return other in self.values

    def __repr__(self):
        return f"OneOf({self.values})"


def _normalize_value(value):
    return float(value) if isinstance(value, Decimal) else value


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return expected == actual


def assert_rows(result_df, expected, n_keys=None, tolerance=1e-7):
    """Assert that ``result_df`` matches the expected tuples, ignoring row order.

    With ``n_keys``, rows are matched on the first ``n_keys`` columns, which must form a unique key,
    and numbers may differ by ``tolerance``. Without it, rows must match exactly, including
    duplicate counts.
    """
    actual_rows = [tuple(row) for row in result_df.collect()]
    expected_rows = [tuple(map(_normalize_value, row)) for row in expected]
    actual_keys, expected_keys = (
        Counter(row[:n_keys] for row in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert not extra and not missing, f"unexpected {extra[:3]}, absent {missing[:3]}"
    if n_keys is None:
        return
    actual_by_key = {row[:n_keys]: row for row in actual_rows}
    assert len(actual_by_key) == len(actual_rows), "keys are not unique"
    mismatches = [
        (row[:n_keys], column, actual_value, expected_value)
        for row in expected_rows
        for column, actual_value, expected_value in zip(
            result_df.columns, actual_by_key[row[:n_keys]], row, strict=True
        )
        if not _values_match(actual_value, expected_value, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} values differ, as (key, column, got, wanted): {mismatches[:5]}"
