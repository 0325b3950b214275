"""Data quality audits that find issues to fix in upstream campaign sources."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    lit,
    to_date,
    translate,
    trim,
    try_divide,
    when,
)

from spendcurve.functions.columns import clip_non_negative
from spendcurve.functions.money import money_sum, net_roi
from spendcurve.operators.rollups import cell_totals, fact_totals
from spendcurve.operators.skew import attach

# Facts that match on all of these columns are duplicates.
DEDUP_KEYS = ("record_id", "advertiser_id", "period", "channel", "cost", "roi")


def _with_catalog_match(
    df: DataFrame, catalog: DataFrame, spread: Sequence[str]
) -> DataFrame:
    """Add the match_kind and catalog_channel of each row's channel.

    A name is ``exact`` if it is in the catalog, and a ``variant`` if it differs from a catalog
    entry only in surrounding spaces or ASCII case. All others are ``unknown``.
    """
    join_key = translate(
        trim("channel"), string.ascii_uppercase, string.ascii_lowercase
    )
    lookup = catalog.groupBy(join_key.alias("folded")).agg(
        collect_list("channel").alias("names")
    )
    is_exact = array_contains("names", col("channel"))
    return attach(
        df.withColumn("folded", join_key), lookup, ["folded"], spread, "left"
    ).select(
        *df.columns,
        when(is_exact, "exact")
        .when(~is_exact, "variant")
        .otherwise("unknown")
        .alias("match_kind"),
        when(is_exact, col("channel"))
        .otherwise(array_min("names"))
        .alias("catalog_channel"),
    )


def match_channel_names(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct channel name with its catalog match and usage statistics."""
    channel_stats = facts.groupBy("channel").agg(
        *fact_totals(), count_distinct("advertiser_id").alias("n_advertisers")
    )
    return _with_catalog_match(channel_stats, catalog, spread=["channel"]).select(
        "channel", "match_kind", "catalog_channel", "n_facts", "n_advertisers", "spend"
    )


def normalize_channel_names(
    cells: DataFrame, catalog: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Map channel name variants to their catalog names and re-aggregate the cells."""
    matched = _with_catalog_match(cells, catalog, spread=[*by, "period"])
    renamed = matched.withColumn("channel", coalesce("catalog_channel", "channel"))
    return renamed.groupBy(*by, "period", "channel").agg(*cell_totals())


def find_gaps(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return gap_start, gap_end and n_days for each run of missing days in a segment's history.

    The window runs over distinct days, so its partitions stay small regardless of the fact count.
    """
    days = facts.select(*by, to_date("period").alias("day")).distinct()
    previous_day = lag("day").over(Window.partitionBy(*by).orderBy("day"))
    gaps = days.withColumn("gap_start", date_add(previous_day, 1)).select(
        *by,
        "gap_start",
        date_sub("day", 1).alias("gap_end"),
        datediff("day", "gap_start").alias("n_days"),
    )
    return gaps.filter("n_days > 0")


def arrival_curve(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the fact count, spend and their cumulative shares for each observed delay_days.

    Facts received before their event date have delay 0. Credits count as zero spend, so the
    cumulative shares never decrease.
    """
    delay = greatest(datediff(to_date("received_at"), to_date("period")), lit(0))
    arrivals = facts.groupBy(*by, delay.alias("delay_days")).agg(
        F.count("*").alias("n_facts"),
        money_sum(clip_non_negative("cost")).alias("spend"),
    )
    segment_window = Window.partitionBy(*by)
    running_window = segment_window.orderBy("delay_days")
    return arrivals.withColumns(
        {
            "facts_share": F.sum("n_facts").over(running_window)
            / F.sum("n_facts").over(segment_window),
            "spend_share": try_divide(
                money_sum("spend", running_window), money_sum("spend", segment_window)
            ),
        }
    )


def summarise_duplicates(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each segment's n_facts, duplicate count and the duplicates' effect on its totals.

    ``by`` must be a subset of ``DEDUP_KEYS``.
    """
    count = col("count")
    cost, revenue = col("cost"), col("revenue")
    return (
        facts.groupBy(*DEDUP_KEYS, "revenue")
        .count()
        .groupBy(*by)
        .agg(
            F.sum(count).alias("n_facts"),
            F.sum(count - 1).alias("n_copies"),
            money_sum((count - 1) * cost).alias("copied_spend"),
            money_sum((count - 1) * revenue).alias("copied_revenue"),
            net_roi(money_sum(count * revenue), money_sum(count * cost)).alias(
                "historical_roi"
            ),
            net_roi(money_sum(revenue), money_sum(cost)).alias("deduplicated_roi"),
        )
    )
