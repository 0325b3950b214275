"""Input loading and preparation steps shared by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendcurve.functions.columns import coalesce_unknown
from spendcurve.modelling.models import fit_models
from spendcurve.operators.cleaning import RAW_FIELDS, clean_facts
from spendcurve.operators.rollups import period_channel_cells
from spendcurve.operators.skew import attach, repartition_small_scan
from spendcurve.sources.campaign_csv import write_campaign_csv
from spendcurve.sources.tables import ADVERTISER_KEYS, read_table
from spendcurve.sources.workspace import materialize, new_run_dir


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaigns table, repartitioning if needed so that parsing uses all cores.

    Row groups are not splittable, so a table with only a few would limit parallelism. A table with
    a single split is not repartitioned, because parsing it is faster than shuffling it.
    """
    campaigns = read_table(spark, data_dir, "campaigns")
    return repartition_small_scan(campaigns, ["record_id"], min_splits=2)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id columns and the four raw text fields from the campaigns table."""
    return read_campaigns(spark, data_dir).select(
        "record_id", *ADVERTISER_KEYS, *RAW_FIELDS
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the campaigns table."""
    return clean_facts(read_campaigns(spark, data_dir))


def export_csv(campaigns: DataFrame) -> str:
    """Write campaign rows to the shared directory in the advertisers' CSV exchange format."""
    return write_campaign_csv(
        campaigns, new_run_dir(campaigns.sparkSession, "campaign_csv")
    )


def portfolio_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by period and channel across all advertisers."""
    return period_channel_cells(read_facts(spark, data_dir))


def advertiser_cells(
    spark: SparkSession, data_dir: str, per: str | None = None
) -> DataFrame:
    """Aggregate facts by advertiser, channel and period (exact, or ``per`` day, week or month)."""
    return period_channel_cells(read_facts(spark, data_dir), ADVERTISER_KEYS, per)


def advertiser_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per advertiser, omitting advertisers that cannot be fitted."""
    return fit_models(advertiser_cells(spark, data_dir), ADVERTISER_KEYS)


def cells_and_models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the advertisers' cells and fitted models from a single scan of the campaigns table."""
    cells = materialize(advertiser_cells(spark, data_dir))
    return cells, fit_models(cells, ADVERTISER_KEYS)


def with_industry(
    rows: DataFrame, data_dir: str, spread: Sequence[str] = ()
) -> DataFrame:
    """Add each advertiser's industry, or ``unknown`` if the industry or advertiser is missing.

    If an advertiser can have many rows, pass ``spread`` to salt the join (see ``attach``).
    """
    advertisers = read_table(rows.sparkSession, data_dir, "advertisers")
    industries = advertisers.select(*ADVERTISER_KEYS, "industry")
    if spread:
        joined = attach(rows, industries, ADVERTISER_KEYS, spread, "left")
    else:
        joined = rows.join(industries, list(ADVERTISER_KEYS), "left")
    return joined.withColumn("industry", coalesce_unknown("industry"))
