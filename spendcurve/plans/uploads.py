"""Jobs for advertiser CSV uploads. A fatal error in one file fails only that file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spendcurve import defaults
from spendcurve.modelling.scoring import score_new_data
from spendcurve.operators import reports
from spendcurve.operators.outcomes import NO_FACTS, filter_accepted, filter_rejected
from spendcurve.operators.skew import repartition_small_scan
from spendcurve.operators.uploads import (
    keep_latest_upload_cells,
    plan_uploads,
    screen_uploads,
    validate_uploads,
)
from spendcurve.plans.advertisers import store_advertiser_models
from spendcurve.sources.model_store import load_models
from spendcurve.sources.outputs import write_table, write_tables
from spendcurve.sources.tables import ADVERTISER_KEYS, FILE_KEYS, read_table
from spendcurve.sources.workspace import materialize, new_run_dir


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploads and repartition to use all cores, as they are costly to parse for their size."""
    return repartition_small_scan(read_table(spark, data_dir, "campaign_files"))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every uploaded file for readability, shape, required columns and malformed numbers.

    One row per file has its status and, if it is readable, its absent columns and its size.
    """
    validated_df = validate_uploads(read_table(spark, data_dir, "campaign_files"))
    return validated_df.select(
        *FILE_KEYS, "status", "missing_columns", "n_rows", "n_cols"
    )


def upload_budget_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: float = defaults.BUDGET,
) -> DataFrame:
    """Write a full budget report for each uploaded file, treating it as a separate portfolio.

    Returns one row per file and channel. Rejected files are written to ``no_report`` with a reason.
    """
    outcomes_df = materialize(plan_uploads(_read_uploads(spark, data_dir), budget))
    plans_df = filter_accepted(outcomes_df)
    tables = {
        **reports.report_tables(plans_df, FILE_KEYS),
        "no_report": filter_rejected(outcomes_df, FILE_KEYS),
    }
    write_tables(tables, out_dir or new_run_dir(spark, "upload_reports"))
    return reports.format_channel_plans(plans_df).select(
        *FILE_KEYS, *reports.CHANNEL_REPORT_COLUMNS, *reports.SEGMENT_REPORT_COLUMNS
    )


def consolidate_upload_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate each advertiser's overlapping exports into one history table for model fitting.

    For each day, only the latest file covering it is kept, so re-uploads are not double-counted.
    Returns one row per advertiser, period and channel with the selected file, its totals and the
    number of files it replaced. Files that fail validation are written to ``rejected``.
    """
    screened = screen_uploads(
        _read_uploads(spark, data_dir), [*ADVERTISER_KEYS, "uploaded_at"]
    )
    history_df = keep_latest_upload_cells(screened.cells).select(
        *ADVERTISER_KEYS,
        "period",
        "channel",
        *FILE_KEYS,
        "n_facts",
        "spend",
        "revenue",
        "n_replaced_files",
    )
    rejected_df = screened.segments.filter("status != 'ok'").select(
        *FILE_KEYS, *ADVERTISER_KEYS, "status"
    )
    out_dir = out_dir or new_run_dir(spark, "upload_history")
    stored_df = write_tables({"history": history_df, "rejected": rejected_df}, out_dir)[
        "history"
    ]
    return stored_df.withColumnsRenamed(
        {"spend": "total_spend", "revenue": "total_revenue"}
    )


def stored_model_monitoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every upload with its advertiser's stored model to find models that need refitting.

    Returns one row per file that has facts, with the model's error and the spend on channels not
    in the model. If ``model_dir`` is omitted, models are first fitted on the campaigns and saved.
    Unscored files are written to ``not_scored`` with a reason.
    """
    out_dir = out_dir or new_run_dir(spark, "model_monitoring")
    if model_dir is None:
        store_advertiser_models(read_table(spark, data_dir, "campaigns"), out_dir)
    models_df = load_models(spark, model_dir or out_dir)
    screened = screen_uploads(_read_uploads(spark, data_dir), ADVERTISER_KEYS)
    scores_df = write_table(
        score_new_data(screened.cells, models_df, ADVERTISER_KEYS, FILE_KEYS),
        f"{out_dir}/scores",
    )

    columns = [*FILE_KEYS, *ADVERTISER_KEYS, "status"]
    no_facts_df = screened.segments.filter("n_facts = 0").select(columns)
    unscored_df = scores_df.filter("status != 'ok'").select(columns).union(no_facts_df)
    reason = when(col("status") == "ok", NO_FACTS).otherwise(col("status"))
    write_table(
        unscored_df.select(*FILE_KEYS, *ADVERTISER_KEYS, reason.alias("reason")),
        f"{out_dir}/not_scored",
    )
    return scores_df
