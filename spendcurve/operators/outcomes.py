"""Per-segment failure handling.

A job over many advertisers or files must not fail because one has no model or plan. A failed
segment keeps its row and gets a ``reason``, which is null for successful segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

NO_FACTS = "no_usable_rows"
OUTSIDE_DOMAIN = "spend_outside_log_domain"
OVERFLOW = "target_overflow"
NO_MODEL = "no_model"
BAD_SPEND = "bad_spend"
NEGATIVE_BUDGET = "negative_budget"
INFEASIBLE_PLAN = "infeasible_plan"


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    """Return the rows with a null ``reason`` and drop that column."""
    return outcomes.filter("reason IS NULL").drop("reason")


def filter_rejected(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the key columns and ``reason`` of the rejected rows."""
    return outcomes.filter("reason IS NOT NULL").select(*by, "reason")
