"""Bootstrap of the portfolio model by resampling periods (Efron, 1979)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log1p,
    percentile,
    pmod,
    sequence,
    when,
)

from spendcurve import defaults
from spendcurve.modelling.blocks import dense_blocks, map_partitions
from spendcurve.modelling.models import explode_coefficients, fit_moments
from spendcurve.modelling.moments import MOMENT_FIELDS, Moments
from spendcurve.operators.outcomes import filter_accepted

# Resample ID of the original sample, which contains every period exactly once.
ORIGINAL_SAMPLE_ID = -1

HASH_BUCKETS = 4096
PERIODS_PER_SHARD = 8192
RESAMPLES_PER_TASK = 64


def bootstrap_models(
    cells: DataFrame,
    n_resamples: int,
    alpha: float = defaults.RIDGE_ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Fit one model per ``resample``, a full-size sample of periods drawn with replacement.

    Resamples are never materialized. Periods are hashed into shards, and a multinomial draw sets
    how many periods each shard contributes to a resample. Each shard then samples locally and emits
    partial moments, using one task per ``RESAMPLES_PER_TASK`` resamples. Only the ``HASH_BUCKETS``
    bucket counts are collected to the driver. Sampling is deterministic given the data and
    ``seed``. ``cells`` is read twice.
    """
    return filter_accepted(
        fit_moments(resampled_moments(cells, n_resamples, seed), ["resample"], alpha)
    )


def resampled_moments(cells: DataFrame, n_resamples: int, seed: int = 0) -> DataFrame:
    """Compute per-shard partial moments for each ``resample``, including ``ORIGINAL_SAMPLE_ID``."""
    n_groups = max(math.ceil(n_resamples / RESAMPLES_PER_TASK), 1)
    bucket = pmod(F.hash("period"), lit(HASH_BUCKETS))
    bucket_counts = cells.select("period").distinct().groupBy(bucket).count().collect()
    n_periods = sum(count for _, count in bucket_counts)
    n_shards = min(max(math.ceil(n_periods / PERIODS_PER_SHARD), 1), HASH_BUCKETS)
    shard_probs = np.zeros(n_shards)
    for bucket_id, count in sorted(bucket_counts):
        shard_probs[bucket_id % n_shards] += count / n_periods

    def resample_partition(batches):
        sample_sizes = np.random.default_rng(seed).multinomial(
            n_periods, shard_probs.clip(0, 1), n_resamples
        )
        for (task_id,), _, channels, matrix, _ in dense_blocks(
            batches, 1, whole_segments=True
        ):
            shard, group = divmod(task_id, n_groups)
            if group == 0:
                yield ORIGINAL_SAMPLE_ID, *Moments.of(channels, matrix).to_row()
            rng = np.random.default_rng([seed, task_id + 1])
            resample_ids = np.flatnonzero(sample_sizes[:, shard])
            for resample_id in resample_ids[resample_ids % n_groups == group].tolist():
                sampled_idx = rng.integers(
                    len(matrix), size=sample_sizes[resample_id, shard]
                )
                yield resample_id, *Moments.of(channels, matrix[sampled_idx]).to_row()

    first_task_id = bucket % n_shards * n_groups
    task_id = explode(sequence(first_task_id, first_task_id + (n_groups - 1))).alias(
        "task"
    )
    partitioned = (
        cells.select(
            task_id, "period", "channel", log1p("spend").alias("log_spend"), "revenue"
        )
        .repartitionById(n_shards * n_groups, "task")
        .sortWithinPartitions("task", "period", "channel")
    )
    return map_partitions(
        partitioned, resample_partition, [], f"resample INT, {MOMENT_FIELDS}"
    )


def coefficient_intervals(models: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Return each channel's coef and its percentile interval, coef_low to coef_high.

    ``models`` is the output of ``bootstrap_models``.
    """
    is_original = col("resample") == ORIGINAL_SAMPLE_ID
    coef = col("coef")
    resampled_coef = when(~is_original, coef)
    tail_prob = (1 - coverage) / 2
    return (
        explode_coefficients(models)
        .groupBy("channel")
        .agg(
            F.max(when(is_original, coef)).alias("coef"),
            percentile(resampled_coef, tail_prob).alias("coef_low"),
            percentile(resampled_coef, 1 - tail_prob).alias("coef_high"),
        )
        .filter("coef IS NOT NULL")
    )
