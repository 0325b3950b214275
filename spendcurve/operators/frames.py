"""Dense and wide representations of the period-channel cells used as model input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from spendcurve import defaults
from spendcurve.functions.columns import (
    deduplicate_column_names,
    exact_column,
    coalesce_zero,
)
from spendcurve.functions.money import combine_money, money_sum, split_money
from spendcurve.operators.rollups import period_totals
from spendcurve.operators.skew import attach


def list_channels(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List each segment's channels with their position in code-point order and activity stats.

    ``cells`` can also be a facts DataFrame. One channel per period is flagged so that the
    segment's n_periods can be computed in the same pass.
    """
    period_window = Window.partitionBy(*by, "period").orderBy("channel")
    activity = (
        cells.select(*by, "period", "channel")
        .distinct()
        .withColumn("marked", row_number().over(period_window) == 1)
        .groupBy(*by, "channel")
        .agg(
            count("*").alias("active_periods"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count_if("marked").alias("n_marked"),
        )
    )
    segment_window = Window.partitionBy(*by)
    return activity.select(
        *by,
        "channel",
        row_number().over(segment_window.orderBy("channel")).alias("position"),
        "active_periods",
        "first_period",
        "last_period",
        F.sum("n_marked").over(segment_window).alias("n_periods"),
    )


def dense_grid(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return position, spend and period revenue for every period-channel pair in each segment.

    Inactive channels get a spend of 0. Zeros are filled in after the last shuffle, so only
    existing cells are shuffled. ``cells`` is read twice.
    """
    periods = cells.groupBy(*by, "period").agg(
        map_from_entries(collect_list(struct("channel", "spend"))).alias("spends"),
        money_sum("revenue").alias("revenue"),
    )
    channel_names = cells.select(*by, "channel").distinct()
    channels = channel_names.groupBy(*by).agg(
        sort_array(collect_list("channel")).alias("channels")
    )
    return (
        attach(periods, channels, by, spread=["period"])
        .select("*", posexplode("channels").alias("place", "channel"))
        .select(
            *by,
            "period",
            "channel",
            (col("place") + 1).alias("position"),
            coalesce_zero(try_element_at("spends", "channel")).alias("spend"),
            "revenue",
        )
    )


def log_features(cells: DataFrame) -> DataFrame:
    """Add each row's feature name and log_spend, which is null for a spend of -1 or less."""
    feature = concat(lit(defaults.FEATURE_PREFIX), "channel")
    return cells.withColumns({"feature": feature, "log_spend": log1p("spend")})


def spend_matrix(
    facts: DataFrame, channel_columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot facts to one row per period with spend per selected channel, other_spend and revenue.

    ``channel_columns`` maps exact channel names to column names. Because they are known up front,
    this needs a single aggregation and the schema does not depend on the data.
    """
    channel = col("channel")
    conditions = {
        name: channel == channel_name for channel_name, name in channel_columns.items()
    }
    conditions["other_spend"] = ~channel.isin(list(channel_columns))
    cost_parts = split_money("cost")
    spend_aggs = [
        combine_money(
            *(F.sum(when(condition, part).otherwise(0.0)) for part in cost_parts)
        ).alias(name)
        for name, condition in conditions.items()
    ]
    return facts.groupBy(*by, "period").agg(
        *spend_aggs, money_sum("revenue").alias("revenue")
    )


def model_frame(cells: DataFrame, target: str = defaults.TARGET_NAME) -> DataFrame:
    """Pivot a portfolio to a wide time series: period, spend per channel (sorted) and ``target``.

    Channel names are collected to the driver to build the schema. As with Spark's own pivot,
    exceeding ``spark.sql.pivotMaxValues`` raises an error. ``cells`` is read three times.
    """
    limit = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    channels = sorted(
        row.channel for row in cells.select("channel").distinct().take(limit + 1)
    )
    if len(channels) > limit:
        raise ValueError(
            f"over {limit} channels; raise spark.sql.pivotMaxValues or use dense_grid"
        )
    pivoted = cells.groupBy("period").pivot("channel", channels).agg(F.sum("spend"))
    spends = pivoted.toDF(
        "period", *(f"spend{i}" for i in range(len(channels)))
    ).fillna(0.0)
    revenue = period_totals(cells).select("period", "revenue")
    column_names = deduplicate_column_names(channels, reserved=["period", target])
    return spends.join(revenue, "period").toDF("period", *column_names, target)


def target_series(cells: DataFrame, target: str = defaults.TARGET_NAME) -> DataFrame:
    """Return each period's revenue as ``target``, without pivoting by channel."""
    return period_totals(cells).select("period", col("revenue").alias(target))


def split_target(wide_df: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Split a wide DataFrame into features and target, both keyed by period."""
    return wide_df.drop(target), wide_df.select("period", exact_column(target))
