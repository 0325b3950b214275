"""Incremental updates of stored records, totals, models and plans from campaign revisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendcurve import defaults
from spendcurve.modelling.models import MODEL_FIELDS, fit_models
from spendcurve.operators.cleaning import RAW_FIELDS, clean_facts
from spendcurve.operators.planning import plan_channels
from spendcurve.operators.revisions import (
    CELL_KEYS,
    get_unapplied_revisions,
    restate_cells,
)
from spendcurve.operators.rollups import period_channel_cells
from spendcurve.operators.skew import semi_join_keys
from spendcurve.plans.inputs import read_records
from spendcurve.sources.outputs import run_concurrently
from spendcurve.sources.tables import ADVERTISER_KEYS, read_table
from spendcurve.sources.versioned import VersionedTable
from spendcurve.sources.workspace import materialize, new_run_dir
from spendcurve.streaming.feeds import await_all, for_each_batch, replay_table

_RECORDS_SCHEMA = """
    record_id BIGINT, advertiser_id BIGINT, campaign_date STRING, channel_used STRING,
    acquisition_cost STRING, roi STRING, revision_id BIGINT, revised_at TIMESTAMP_NTZ,
    deleted BOOLEAN"""
_TOTALS_SCHEMA = """
    advertiser_id BIGINT, period TIMESTAMP_NTZ, channel STRING, n_facts BIGINT, spend DOUBLE,
    revenue DOUBLE"""
_MODELS_SCHEMA = f"advertiser_id BIGINT, {MODEL_FIELDS}"
_PLANS_SCHEMA = (
    "advertiser_id BIGINT, channel STRING, coef DOUBLE, optimal_spend DOUBLE"
)

# The version of every table before any revision.
INITIAL_VERSION = 0


class CampaignStore:
    """Versioned store of campaign records and their derived totals, models and plans.

    Each derived table takes the version of the records it was built from. Every step is incremental
    and idempotent, so it can be rerun or resumed after an interruption at any point.
    """

    def __init__(
        self, spark: SparkSession, folder: str, budget: float = defaults.BUDGET
    ) -> None:
        self.spark = spark
        self.budget = budget
        self.records = VersionedTable(
            spark, f"{folder}/records", _RECORDS_SCHEMA, ["record_id"]
        )
        self.totals = VersionedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, CELL_KEYS
        )
        self.models = VersionedTable(
            spark, f"{folder}/models", _MODELS_SCHEMA, ADVERTISER_KEYS
        )
        self.plans = VersionedTable(
            spark, f"{folder}/plans", _PLANS_SCHEMA, ADVERTISER_KEYS
        )

    def load(self, campaigns: DataFrame) -> None:
        """Write the initial snapshot of campaign rows if it does not already exist."""
        revision_defaults = {
            "revision_id": lit(None),
            "revised_at": lit(None),
            "deleted": lit(False),
        }
        self.records.create(campaigns.withColumns(revision_defaults), INITIAL_VERSION)

    def campaigns(self, version: int | None = None) -> DataFrame:
        """Return non-deleted campaign rows. Tombstones are kept only to reject stale revisions."""
        return self.records.read(version).filter("NOT deleted")

    def superseded(self, version: int) -> DataFrame:
        """Return the campaign rows as of ``version`` whose records have since been revised."""
        return semi_join_keys(
            self.campaigns(version), self.records.changed_keys(since=version)
        )

    def apply(self, revisions: DataFrame) -> None:
        """Merge a batch of revisions, ignoring any that are stale or already applied."""
        changes = get_unapplied_revisions(revisions, self.records.read())
        self.records.replace(changes, self.records.version() + 1)

    def restate(self) -> None:
        """Refresh the totals from the latest records, deleting totals with no remaining facts."""
        current_version = self.totals.version()
        target_version = self.records.version()
        if current_version is None:
            cells = period_channel_cells(clean_facts(self.campaigns()), ADVERTISER_KEYS)
            self.totals.create(cells, target_version)
        elif current_version < target_version:
            added = self.records.changed_rows(since=current_version).filter(
                "NOT deleted"
            )
            cells = materialize(
                restate_cells(
                    self.totals.read(), self.superseded(current_version), added
                )
            )
            self.totals.replace(
                cells.filter("n_facts > 0"), target_version, cells.filter("n_facts = 0")
            )

    def replan(self) -> None:
        """Refresh models and plans from the latest totals; this may delete both for an advertiser."""
        versions = (self.models.version(), self.plans.version())
        target_version = self.totals.version()
        if versions == (target_version, target_version):
            return
        cells, affected = self.totals.read(), None
        if existing_versions := [
            version for version in versions if version is not None
        ]:
            changed = self.totals.changed_keys(since=min(existing_versions))
            affected = materialize(changed.select(*ADVERTISER_KEYS).distinct())
        # An uninitialised table needs a full load of all advertisers, not only the affected ones.
        if None not in versions:
            cells = semi_join_keys(cells, affected, spread=["period"])
        models = materialize(fit_models(cells, ADVERTISER_KEYS))
        writes = [
            partial(self.models.replace, models, target_version, affected),
            partial(
                self.plans.replace,
                plan_channels(models, self.budget),
                target_version,
                affected,
            ),
        ]
        run_concurrently(self.spark, writes)


def _load_store(spark: SparkSession, data_dir: str, out_dir: str) -> CampaignStore:
    store = CampaignStore(spark, out_dir)
    store.load(read_records(spark, data_dir))
    return store


def merge_campaign_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the campaigns, then merge the change feed of updates and deletes in micro-batches.

    A record's latest revision replaces or deletes all of its rows, even with out-of-order or
    duplicate delivery. Returns the merged table, with revision_id set on revised rows.
    """
    out_dir = out_dir or new_run_dir(spark, "campaign_store")
    store = _load_store(spark, data_dir, out_dir)
    feed = replay_table(spark, data_dir, "campaign_revisions", out_dir)
    await_all(for_each_batch(feed, lambda batch, _: store.apply(batch), out_dir))
    return store.campaigns().select(
        "record_id", *ADVERTISER_KEYS, *RAW_FIELDS, "revision_id"
    )


def restated_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored totals after revisions and return the old and new values of those affected.

    Returns one row per advertiser, period and channel that a revised record was removed from or
    added to. Old or new values are 0 if that version has no facts.
    """
    store = _load_store(
        spark, data_dir, out_dir or new_run_dir(spark, "campaign_store")
    )
    store.restate()
    store.apply(read_table(spark, data_dir, "campaign_revisions"))
    store.restate()

    affected = store.totals.changed_keys(since=INITIAL_VERSION)
    old = semi_join_keys(store.totals.read(INITIAL_VERSION), affected)
    new = store.totals.changed_rows(since=INITIAL_VERSION)
    return (
        affected.join(
            old.toDF(*CELL_KEYS, "old_facts", "old_spend", "old_revenue"),
            list(CELL_KEYS),
            "left",
        )
        .join(
            new.toDF(*CELL_KEYS, "new_facts", "new_spend", "new_revenue"),
            list(CELL_KEYS),
            "left",
        )
        .fillna(0)
    )


def replan_after_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit and replan advertisers with revised records, and compare their old and new plans.

    Returns one row per affected advertiser and channel with the old and new coef and optimal spend,
    null where that model lacks the channel. Other advertisers' stored models and plans are unchanged.
    """
    store = _load_store(
        spark, data_dir, out_dir or new_run_dir(spark, "campaign_store")
    )
    revisions = read_table(spark, data_dir, "campaign_revisions")
    store.restate()
    store.replan()
    store.apply(revisions)
    store.restate()
    store.replan()

    previous_advertisers = store.superseded(INITIAL_VERSION).select(*ADVERTISER_KEYS)
    affected = revisions.select(*ADVERTISER_KEYS).union(previous_advertisers).distinct()
    join_keys = [*ADVERTISER_KEYS, "channel"]
    old = store.plans.read(INITIAL_VERSION).toDF(*join_keys, "old_coef", "old_spend")
    new = store.plans.read().toDF(*join_keys, "new_coef", "new_spend")
    return old.join(new, join_keys, "full").join(
        affected, list(ADVERTISER_KEYS), "left_semi"
    )
