"""Approximate quantiles and distinct counts, using mergeable sketches to avoid shuffling values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from spendcurve.functions.dates import truncate_date, year_month

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_percentiles(
    facts: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles, with one row per segment, ``measure`` and ``pct``.

    Each row has n_facts and an ``estimate``, which is an observed value, not an interpolated one.
    """
    fractions = [pct / 100 for pct in percentiles]
    sketches = [
        percentile_approx(m, fractions, QUANTILE_ACCURACY).alias(m) for m in measures
    ]
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        facts.groupBy(*by)
        .agg(count("*").alias("n_facts"), *sketches)
        .unpivot([*by, "n_facts"], list(measures), "measure", "estimates")
        .select("*", explode(by_percentile).alias("pct", "estimate"))
        .select(*by, "measure", "pct", "n_facts", "estimate")
    )


def estimate_monthly_distinct(
    facts: DataFrame, by: Sequence[str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute n_facts and approximate distinct counts per segment and year_month.

    ``distinct_cols`` maps each output name to the column to count. Each segment also gets an
    ``all`` row, computed by merging the monthly HyperLogLog sketches so the facts are read once.
    """
    sketches = [
        hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in distinct_cols.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_cols
    ]
    return (
        facts.groupBy(*by, truncate_date("month", "period").alias("month"))
        .agg(count("*").alias("n_facts"), *sketches)
        .withColumn("year_month", explode(array(year_month("month"), lit("all"))))
        .groupBy(*by, "year_month")
        .agg(F.sum("n_facts").alias("n_facts"), *estimates)
    )
