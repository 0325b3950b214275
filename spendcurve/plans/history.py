"""Historical spend and revenue reports that do not require a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendcurve.functions.columns import deduplicate_column_names, coalesce_unknown
from spendcurve.functions.dates import truncate_date, year_month
from spendcurve.operators import frames, performance
from spendcurve.operators.cleaning import parse_campaigns
from spendcurve.operators.lift import market_lift
from spendcurve.operators.rollups import cell_totals
from spendcurve.operators.skew import attach
from spendcurve.plans.inputs import (
    advertiser_cells,
    read_facts,
    read_records,
    with_industry,
)
from spendcurve.sources.outputs import write_table
from spendcurve.sources.tables import ADVERTISER_KEYS, read_table
from spendcurve.sources.workspace import materialize, new_run_dir

MAIN_CHANNELS = ("Affiliate", "Display", "Email", "Search", "Social", "Video")


def period_channel_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fact counts, spend and revenue per advertiser, period and channel to the totals table.

    This is the finest grain that models and reports need. A period is an exact timestamp, and
    combinations without facts are omitted.
    """
    cells = advertiser_cells(spark, data_dir)
    totals = cells.withColumnsRenamed(
        {"spend": "total_spend", "revenue": "total_revenue"}
    )
    return write_table(totals, f"{out_dir or new_run_dir(spark, 'totals')}/totals")


def spend_pivot(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Pivot spend into a column per requested channel, plus other_spend and revenue.

    Returns one row per advertiser and period. Channels are matched exactly, and their column names
    are lowercased.
    """
    reserved_names = [*ADVERTISER_KEYS, "period", "other_spend", "revenue"]
    channel_cols = dict(
        zip(
            channels, deduplicate_column_names(map(str.lower, channels), reserved_names)
        )
    )
    return frames.spend_matrix(
        read_facts(spark, data_dir), channel_cols, ADVERTISER_KEYS
    )


def log_feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each advertiser's dense grid of log-spend features, with each period's revenue.

    This is the model's training data, with one row per combination of its periods and channels.
    """
    grid = frames.dense_grid(
        materialize(advertiser_cells(spark, data_dir)), ADVERTISER_KEYS
    )
    return frames.log_features(grid).select(
        *ADVERTISER_KEYS,
        "period",
        "channel",
        "feature",
        "spend",
        "log_spend",
        "revenue",
    )


def channel_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each advertiser's channels in model order, with their active period counts.

    Model order sorts names by code point. A coefficient estimated from few active_periods is
    unreliable.
    """
    return frames.list_channels(read_facts(spark, data_dir), ADVERTISER_KEYS)


def historical_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each advertiser's raw and cleaned row counts, periods, spend, revenue and net ROI.

    Returns one row per advertiser, even if cleaning drops all its rows. ROI is a ratio of totals,
    not a mean of row-level ROI.
    """
    return performance.summarise_rows(
        parse_campaigns(read_records(spark, data_dir)), ADVERTISER_KEYS
    )


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend, revenue and ROI by industry, channel group and month.

    Includes subtotals and a grand total. Facts are aggregated by month before the advertiser join
    and by industry before the catalog join, so neither join processes raw rows.
    """
    monthly_cells = with_industry(
        advertiser_cells(spark, data_dir, per="month"), data_dir, ["period"]
    )
    industry_cells = monthly_cells.groupBy("industry", "channel", "period").agg(
        *cell_totals()
    )
    catalog = read_table(spark, data_dir, "channel_catalog")
    enriched = attach(
        industry_cells, catalog, ["channel"], spread=["period"], how="left"
    ).withColumns(
        {
            "channel_group": coalesce_unknown("channel_group"),
            "year_month": year_month("period"),
        }
    )
    return performance.subtotals(enriched, ["industry", "channel_group", "year_month"])


def trailing_roi(spark: SparkSession, data_dir: str, n_days: int = 28) -> DataFrame:
    """Compute trailing ``n_days`` ROI per advertiser and channel for each day with facts.

    The window spans calendar days, including inactive ones, and smooths out daily noise.
    """
    daily_cells = advertiser_cells(spark, data_dir, per="day")
    return performance.trailing_returns(daily_cells, ADVERTISER_KEYS, n_days)


def top_campaigns(spark: SparkSession, data_dir: str, n_best: int = 10) -> DataFrame:
    """Return the top campaigns by profit (revenue minus spend) for each channel and quarter.

    Campaigns are keyed by advertiser_id and campaign_id. Facts with a null campaign_id are dropped.
    """
    facts = read_facts(spark, data_dir).filter("campaign_id IS NOT NULL")
    return performance.most_profitable(
        facts.withColumn("quarter_start", truncate_date("quarter", "period")),
        by=["channel", "quarter_start"],
        item=[*ADVERTISER_KEYS, "campaign_id"],
        n_best=n_best,
    )


def channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per thousand impressions (CPM) and per conversion, by channel and audience.

    This compares media costs independently of reported revenue. Each ratio uses only the facts for
    which its denominator was measured.
    """
    facts = read_facts(spark, data_dir).withColumn(
        "audience", coalesce_unknown("audience")
    )
    return performance.unit_costs(facts, ["channel", "audience"])


def campaign_market_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental revenue, with its advertiser's other markets as control.

    This is a model-free check on reported ROI. Returns one row per campaign and market, comparing
    market and control revenue during the campaign and in a pre-period of equal length. Lift is null
    if either had no pre-period revenue. The effects of overlapping campaigns are not separated.
    """
    return market_lift(read_facts(spark, data_dir))
