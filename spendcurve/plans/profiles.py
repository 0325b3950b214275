"""Statistical profiles of the campaign facts: sketches, clustering and ROI imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    dayofmonth,
    isnull,
    monotonically_increasing_id,
    when,
)

from spendcurve.functions.parsing import is_missing
from spendcurve.modelling.clusters import channel_mixes, cluster_mixes
from spendcurve.modelling.imputation import predict_roi
from spendcurve.operators import sketches
from spendcurve.operators.cleaning import parse_campaigns
from spendcurve.plans.inputs import read_facts
from spendcurve.sources.tables import ADVERTISER_KEYS, read_table
from spendcurve.sources.workspace import store

PERCENTILES = (5, 25, 50, 75, 95, 99)
# Facts on these days of the month are held out to evaluate the ROI predictions.
HOLDOUT_DAYS = (10, 20, 30)


def approx_cost_roi_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate cost and ROI percentiles per channel to identify outliers before fitting.

    Each estimate is an observed value, with a rank error of at most about 0.05% of the fact count.
    """
    facts = read_facts(spark, data_dir)
    return sketches.estimate_percentiles(
        facts, ["channel"], ["cost", "roi"], percentiles
    )


def approx_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct counts of campaigns and advertisers per channel.

    The counts show how widely a channel is used. The all-time row has year_month ``all`` and counts
    each id once. The standard error is under 1%.
    """
    distinct_cols = {
        "approx_campaigns": "campaign_id",
        "approx_advertisers": "advertiser_id",
    }
    return sketches.estimate_monthly_distinct(
        read_facts(spark, data_dir), ["channel"], distinct_cols
    )


def spend_mix_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 6
) -> DataFrame:
    """Cluster advertisers by channel mix with k-means to form peer groups for benchmarking.

    Returns one row per advertiser that has spend, with its cluster and distance to the centroid.
    """
    mixes = channel_mixes(read_facts(spark, data_dir), ADVERTISER_KEYS)
    return cluster_mixes(mixes, ADVERTISER_KEYS, n_clusters)


def missing_roi_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ROI for rows that cleaning drops only because their ROI is missing.

    These rows have kind ``missing``. Facts of kind ``holdout`` are also scored but are excluded
    from training, so their actual_roi can be used to measure prediction accuracy.
    """
    kind = (
        when(is_missing("roi"), "missing")
        .when(isnull("floored_roi"), None)
        .when(dayofmonth("period").isin(*HOLDOUT_DAYS), "holdout")
        .otherwise("known")
    )
    output_cols = ["record_id", *ADVERTISER_KEYS, "period", "channel", "cost", "kind"]
    records = store(
        parse_campaigns(read_table(spark, data_dir, "campaigns"))
        .withColumn("kind", kind)
        .dropna(subset=output_cols)
        .select(*output_cols, "conversions", col("floored_roi").alias("roi"))
        .withColumn("row_no", monotonically_increasing_id())
    )
    # Salt by row number so that even identical rows are distributed across tasks.
    predicted = predict_roi(
        records.filter("kind != 'known'"), records.filter("kind = 'known'"), ["row_no"]
    )
    return predicted.select(
        *output_cols, col("roi").alias("actual_roi"), "predicted_roi"
    )
