"""Geometric adstock (carry-over) models for the lagged effect of spend."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_date, when

from spendcurve import defaults
from spendcurve.functions.columns import clip_non_negative
from spendcurve.modelling.blocks import (
    partition_by_segment,
    dense_blocks,
    map_partitions,
)
from spendcurve.modelling.models import (
    FIT_FIELDS,
    FitSpec,
    validate_penalties,
    solve_fits,
)
from spendcurve.modelling.moments import Moments
from spendcurve.operators.outcomes import filter_accepted

DECAY_RATES = (0.0, 0.3, 0.6)
# A slower decay is selected only if it improves r2 by more than this margin.
R2_MARGIN = 1e-9


def daily_series(
    daily_cells: DataFrame, by: Sequence[str], *trait_cols: str
) -> DataFrame:
    """Build each segment's sorted daily series for ``dense_blocks``, clipping negative spend to 0.

    Cells must be aggregated by day, so that a segment has at most one row per calendar day and
    channel regardless of skew in the raw data.
    """
    day = unix_date("period").alias("day")
    spend = clip_non_negative("spend").alias("spend")
    series = daily_cells.select(*by, day, "channel", spend, "revenue", *trait_cols)
    return partition_by_segment(series, by, "day", "channel")


def compute_adstock(
    days: np.ndarray, spend: np.ndarray, decays: Sequence[float]
) -> np.ndarray:
    """Compute adstock (cumulative spend, decayed per calendar day) by decay rate, day and channel.

    Uses a prefix scan that doubles the lookback at each step, avoiding a loop over days.
    """
    rates = np.array(decays)[:, None, None]
    adstock = np.repeat(spend[None], len(rates), axis=0)
    lag = 1
    while lag < len(days):
        adstock[:, lag:] += (
            rates ** (days[lag:] - days[:-lag])[:, None] * adstock[:, :-lag]
        )
        lag *= 2
    return adstock


def fit_carryover_models(
    daily_cells: DataFrame,
    by: Sequence[str],
    decays: Sequence[float] = DECAY_RATES,
    alpha: float = defaults.RIDGE_ALPHA,
) -> DataFrame:
    """Regress each segment's revenue on ``ln(1 + adstock)`` and select the best ``decay`` by r2."""
    if not all(0 <= decay < 1 for decay in decays):
        raise ValueError(f"a decay must be at least 0 and below 1, got {decays}")
    n_keys, alphas, decays = (
        len(by),
        validate_penalties(alpha),
        [float(decay) for decay in decays],
    )

    def iter_fit_specs(batches):
        for key, days, channels, matrix, _ in dense_blocks(
            batches, n_keys, whole_segments=True
        ):
            for decay, adstock in zip(
                decays, compute_adstock(days, matrix[:, :-1], decays)
            ):
                moments = Moments.of(
                    channels, np.column_stack([np.log1p(adstock), matrix[:, -1]])
                )
                yield FitSpec((*key, decay), moments, moments)

    def fit_partition(batches):
        return solve_fits(iter_fit_specs(batches), alphas)

    fits = map_partitions(
        daily_series(daily_cells, by), fit_partition, by, f"decay DOUBLE, {FIT_FIELDS}"
    )
    segment_window = Window.partitionBy(*by)
    is_near_best = isnull("r2") | (
        col("r2") >= F.max("r2").over(segment_window) - R2_MARGIN
    )
    return (
        filter_accepted(fits)
        .withColumn("candidate", when(is_near_best, col("decay")))
        .withColumn("chosen", F.min("candidate").over(segment_window))
        .filter("decay = chosen")
        .drop("candidate", "chosen")
    )
