"""Cleaning jobs and data quality audits for the campaigns table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcurve.operators import audits, cleaning
from spendcurve.plans.inputs import read_facts, read_records
from spendcurve.sources.outputs import write_table
from spendcurve.sources.tables import ADVERTISER_KEYS, read_table
from spendcurve.sources.workspace import new_run_dir


def clean_campaign_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse each campaign row's cost, ROI and date, derive its revenue and drop incomplete rows.

    The remaining rows are the *facts* used by all other jobs. Duplicates and credits are retained.
    Rows with a malformed number are quarantined, or fail the run if ``strict`` is set.
    """
    rules = cleaning.CleaningRules(strict=strict)
    facts, malformed = cleaning.split_facts_and_malformed(
        read_records(spark, data_dir), rules
    )
    write_table(malformed, f"{out_dir or new_run_dir(spark, 'cleaning')}/quarantine")
    return facts.select("record_id", *ADVERTISER_KEYS, *cleaning.FACT_FIELDS)


def rejected_campaign_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw rows rejected by cleaning, with rejection reasons, so they can be corrected."""
    rejected = cleaning.rejected_rows(read_records(spark, data_dir))
    return write_table(
        rejected, f"{out_dir or new_run_dir(spark, 'rejected_rows')}/rejected"
    )


def channel_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each channel spelling to the catalog and report its fact count and spend.

    Each spelling becomes a separate model feature, so variants split a single channel's data.
    """
    catalog = read_table(spark, data_dir, "channel_catalog")
    return audits.match_channel_names(read_facts(spark, data_dir), catalog)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no facts within each advertiser's history.

    The model skips these days rather than treating them as zero spend.
    """
    return audits.find_gaps(read_facts(spark, data_dir), ADVERTISER_KEYS)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each channel's facts and spend by arrival lag in days.

    This shows how long to wait for late-arriving data before fitting a model to a day's totals.
    """
    return audits.arrival_curve(read_facts(spark, data_dir), ["channel"])


def resent_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each advertiser's duplicate (re-sent) facts and measure their impact on its totals.

    The batch jobs do not deduplicate. This reports the spend and revenue added by duplicates, and
    the historical ROI with and without them.
    """
    return audits.summarise_duplicates(read_facts(spark, data_dir), ADVERTISER_KEYS)
