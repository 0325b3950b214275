"""Campaign revenue lift, using the advertiser's other markets as the control group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    expr,
    isnull,
    least,
    lit,
    map_from_entries,
    struct,
    to_date,
    unix_date,
    when,
)

from spendcurve.functions.columns import coalesce_zero
from spendcurve.functions.money import combine_money, money_sum, split_money
from spendcurve.operators.skew import join_summary
from spendcurve.sources.tables import ADVERTISER_KEYS
from spendcurve.sources.workspace import store

CAMPAIGN_KEYS = (*ADVERTISER_KEYS, "campaign_id", "market")
# Pre-campaign revenue must exceed this threshold to be a valid baseline.
MIN_BASELINE = 1e-6

_PARTS = ("micros", "rest")
# The day before the pre-campaign span, the day before the campaign, and the campaign's last day.
_SPAN_BOUNDARIES = ("2 * first - last - 2", "first - 1", "last")
_SPANS = {"before": _SPAN_BOUNDARIES[:2], "during": _SPAN_BOUNDARIES[1:]}


def _cumulative_revenue_at_boundaries(
    facts: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build a map from span boundary day to cumulative revenue for each advertiser and area.

    An area is a single market, or null for all markets combined. Each window partition and map has
    at most one entry per calendar day.
    """
    series_keys = [*ADVERTISER_KEYS, "area"]
    areas = explode(array("market", lit(None)))
    revenue_parts = [
        part.alias(name) for name, part in zip(_PARTS, split_money("revenue"))
    ]
    boundaries = explode(array(*map(expr, _SPAN_BOUNDARIES))).alias("day")
    daily_revenue = (
        facts.select(*ADVERTISER_KEYS, "market", "day", *revenue_parts)
        .unionByName(
            campaigns.select(*ADVERTISER_KEYS, "market", boundaries),
            allowMissingColumns=True,
        )
        .withColumn("area", areas)
        .groupBy(*series_keys, "day")
        .agg(
            F.max(isnull("micros")).alias("is_edge"),
            *(F.sum(p).alias(p) for p in _PARTS),
        )
    )
    running_window = Window.partitionBy(series_keys).orderBy("day")
    running_total = struct(
        *(
            coalesce_zero(F.sum(part).over(running_window)).alias(part)
            for part in _PARTS
        )
    )
    return (
        daily_revenue.withColumn("total", running_total)
        .filter("is_edge")
        .groupBy(*series_keys)
        .agg(map_from_entries(collect_list(struct("day", "total"))).alias("readings"))
    )


def _with_span_revenue(
    campaigns: DataFrame,
    running_totals: DataFrame,
    join_keys: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Add one area's revenue before and during each campaign as ``<prefix>_<span>_<part>``."""

    def get_running_total(boundary: str) -> Column:
        return col("readings")[expr(boundary)]

    revenue_columns = {
        f"{prefix}_{span}_{part}": get_running_total(end)[part]
        - get_running_total(day_before)[part]
        for span, (day_before, end) in _SPANS.items()
        for part in _PARTS
    }
    # Force a sort-merge join: Spark estimates size from compressed files and might broadcast.
    lookup = running_totals.select(*join_keys, "readings").hint("merge")
    return (
        join_summary(campaigns, lookup, join_keys)
        .withColumns(revenue_columns)
        .drop("readings")
    )


def market_lift(facts: DataFrame) -> DataFrame:
    """Estimate each campaign's revenue lift in its market relative to all other markets.

    ``lift`` is the market's revenue during the campaign minus its expected revenue had it grown at
    the same rate as the advertiser's other markets. The baseline is a span of equal length just
    before the campaign. Facts with a null market are excluded.

    Span revenue is the difference of two running totals, computed per market and across all
    markets. Each campaign therefore stays a single row and needs six lookups, regardless of its
    duration or how many campaigns overlap it.
    """
    day = unix_date(to_date("period")).alias("day")
    market_facts = store(
        facts.filter("market IS NOT NULL").select(
            *CAMPAIGN_KEYS, day, "cost", "revenue"
        )
    )
    campaigns = store(
        market_facts.filter("campaign_id IS NOT NULL")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            money_sum("cost").alias("spend"),
            money_sum("revenue").alias("reported_revenue"),
        )
    )
    running_totals = store(
        _cumulative_revenue_at_boundaries(market_facts, campaigns)
    ).withColumnRenamed("area", "market")
    market_revenue = _with_span_revenue(
        campaigns,
        running_totals.filter("market IS NOT NULL"),
        [*ADVERTISER_KEYS, "market"],
        "own",
    )
    span_revenue = _with_span_revenue(
        market_revenue, running_totals.filter("market IS NULL"), ADVERTISER_KEYS, "all"
    )

    def get_market_revenue(span: str) -> Column:
        return combine_money(*(col(f"own_{span}_{part}") for part in _PARTS))

    def get_control_revenue(span: str) -> Column:
        return combine_money(
            *(expr(f"all_{span}_{part} - own_{span}_{part}") for part in _PARTS)
        )

    has_baseline = least("market_before", "control_before") > MIN_BASELINE
    lift = expr("market_during - market_before * (control_during / control_before)")
    return span_revenue.select(
        *CAMPAIGN_KEYS,
        date_from_unix_date("first").alias("start_date"),
        date_from_unix_date("last").alias("end_date"),
        "spend",
        "reported_revenue",
        *(get_market_revenue(span).alias(f"market_{span}") for span in _SPANS),
        *(get_control_revenue(span).alias(f"control_{span}") for span in _SPANS),
    ).withColumn("lift", when(has_baseline, lift))
