"""Incremental updates to campaign records and their aggregates from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, isnull, lit, row_number, struct

from spendcurve.operators.cleaning import RAW_FIELDS, clean_facts
from spendcurve.operators.rollups import cell_totals
from spendcurve.operators.skew import semi_join_keys
from spendcurve.sources.workspace import materialize

CELL_KEYS = ("advertiser_id", "period", "channel")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each record, in the record schema with a ``deleted`` flag.

    Spark applies the one-row-per-record limit before the shuffle, so duplicates do not cause skew.
    """
    latest_first = Window.partitionBy("record_id").orderBy(
        desc("revised_at"), desc("revision_id")
    )
    return (
        revisions.withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .withColumn("deleted", col("change_type") == "delete")
        .select(
            "record_id",
            "advertiser_id",
            *RAW_FIELDS,
            "revision_id",
            "revised_at",
            "deleted",
        )
    )


def get_unapplied_revisions(revisions: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record's latest revision if it is newer than any applied in ``records``."""
    version = struct("revised_at", "revision_id")
    applied = records.filter("revision_id IS NOT NULL").select(
        "record_id", version.alias("applied")
    )
    joined = get_latest_revisions(revisions).join(applied, "record_id", "left")
    return joined.filter(isnull("applied") | (version > col("applied"))).drop("applied")


def restate_cells(
    cells: DataFrame, removed_rows: DataFrame, added_rows: DataFrame
) -> DataFrame:
    """Return updated totals for the cells affected by the raw ``removed_rows`` and ``added_rows``.

    Only the changed rows are parsed. A cell with no remaining facts has n_facts 0.
    """
    signed_rows = removed_rows.withColumn("sign", lit(-1)).unionByName(
        added_rows.withColumn("sign", lit(1))
    )
    deltas = clean_facts(signed_rows).selectExpr(
        *CELL_KEYS,
        "sign AS n_facts",
        "sign * cost AS spend",
        "sign * revenue AS revenue",
    )
    net_deltas = materialize(deltas.groupBy(*CELL_KEYS).agg(*cell_totals()))
    affected_cells = semi_join_keys(cells, net_deltas.select(*CELL_KEYS))
    return (
        affected_cells.unionByName(net_deltas).groupBy(*CELL_KEYS).agg(*cell_totals())
    )
