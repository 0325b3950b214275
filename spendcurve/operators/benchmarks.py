"""Compute exact ranks and medians within peer groups that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from spendcurve import defaults
from spendcurve.operators.skew import attach, running_totals
from spendcurve.sources.workspace import materialize


def rank_among_peers(
    df: DataFrame, group_keys: Sequence[str], member_keys: Sequence[str], score: str
) -> DataFrame:
    """Add n_peers, the peer_median of ``score`` and each row's peer_rank (1 is the highest score).

    ``group_keys`` defines the peer groups, and ``member_keys`` identifies a row within its group.
    Tied scores share a rank. Each group is sorted across tasks rather than in one window partition.
    """
    df = materialize(df.withColumn("tier", F.round(score, defaults.RANK_DECIMALS)))
    group_sizes = df.groupBy(*group_keys).agg(count("*").alias("n_peers"))
    ordered = running_totals(df, group_keys, [desc(score), *member_keys])

    middle_score = when(expr("abs(2 * position - n_peers - 1) <= 1"), col(score))
    tiers = materialize(
        attach(ordered, group_sizes, group_keys, spread=member_keys)
        .groupBy(*group_keys, "n_peers", "tier")
        .agg(
            F.min("position").alias("peer_rank"),
            F.min(middle_score).alias("low"),
            F.max(middle_score).alias("high"),
        )
    )
    median = (F.min("low") + F.max("high")) / 2
    medians = tiers.groupBy(*group_keys).agg(median.alias("peer_median"))
    ranked = attach(df, tiers, [*group_keys, "tier"], spread=member_keys)
    return attach(ranked, medians, group_keys, spread=member_keys).drop(
        "tier", "low", "high"
    )
