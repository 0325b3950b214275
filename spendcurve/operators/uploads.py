"""Validation and parsing of uploaded CSV files. Each input row is one file with its own header."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    count,
    exists,
    expr,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    to_date,
    transform,
    unix_date,
    when,
)

from spendcurve import defaults
from spendcurve.functions import parsing
from spendcurve.functions.columns import compute_once
from spendcurve.functions.csv_text import (
    has_unclosed_quote,
    split_fields,
    split_records,
    unquote,
)
from spendcurve.operators.cleaning import (
    RAW_FIELDS,
    ScreeningResult,
    clean_facts,
    screen_campaigns,
)
from spendcurve.operators.planning import with_budget
from spendcurve.operators.reports import plan_segments
from spendcurve.operators.skew import explode_range, join_summary
from spendcurve.sources.campaign_csv import HEADERS
from spendcurve.sources.tables import ADVERTISER_KEYS, FILE_KEYS
from spendcurve.sources.upload_folder import MONTH_FIRST_FORMAT


@cache
def _csv_layout_columns() -> dict[str, Column]:
    """Return expressions that parse ``lines`` into a header and body and flag an unclosed quote."""
    records = F.slice("lines", 2, size("lines"))
    return {
        "header": transform(split_fields(get("lines", 0)), unquote),
        "body": transform(records, split_fields),
        "cut_off": has_unclosed_quote("lines"),
    }


@cache
def _csv_content_columns() -> dict[str, Column]:
    """Return expressions that derive required fields and file errors from the layout columns."""

    def get_field(fields: Column, name: str) -> Column:
        return unquote(get(fields, array_position("header", name).cast("int") - 1))

    def extract_required_fields(fields: Column) -> Column:
        return struct(
            [get_field(fields, name).alias(column) for column, name in HEADERS.items()]
        )

    has_extra_fields = exists("body", lambda fields: size(fields) > size("header"))
    return {
        "raw": transform("body", extract_required_fields),
        "absent": array_join(array_except(lit(list(HEADERS.values())), "header"), ","),
        "unreadable": isnull("header") | col("cut_off") | has_extra_fields,
    }


@cache
def _validation_status() -> Column:
    def is_malformed(record: Column) -> Column:
        cost = record["acquisition_cost"]
        roi = record["roi"]
        is_cost_malformed = parsing.is_malformed(cost, parsing.parse_currency(cost))
        return is_cost_malformed | parsing.is_malformed(roi, parsing.parse_number(roi))

    return (
        when(col("unreadable"), "unreadable")
        .when(col("absent") != "", "missing_columns")
        .when(exists("raw", is_malformed), "malformed_number")
        .otherwise("ok")
    )


def validate_uploads(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with status, missing_columns, n_rows, n_cols and the raw ``records``.

    In order of precedence, the status is ``unreadable`` (no header, an unclosed quote or a record
    with more fields than the header), ``missing_columns``, ``malformed_number`` or ``ok``.
    ``records`` is null unless the status is ``ok``. Requires no shuffle.
    """
    validated = (
        files.transform(compute_once, lines=split_records("csv_text"))
        .transform(compute_once, **_csv_layout_columns())
        .transform(compute_once, **_csv_content_columns())
        .transform(compute_once, status=_validation_status())
    )
    is_readable = ~col("unreadable")
    return validated.select(
        *(column for column in files.columns if column != "csv_text"),
        "status",
        when(is_readable, col("absent")).alias("missing_columns"),
        when(is_readable, size("raw").cast("bigint")).alias("n_rows"),
        when(is_readable, size("header")).alias("n_cols"),
        when(col("status") == "ok", col("raw")).alias("records"),
    )


def _explode_raw_records(validated: DataFrame) -> DataFrame:
    """Explode ``records`` into raw rows with a 1-based record_no.

    A file without records produces one row with null record fields.
    """
    is_month_first = col("date_format") == MONTH_FIRST_FORMAT
    raw_date = col("campaign_date")
    iso_date = when(is_month_first, parsing.month_first_to_iso(raw_date)).otherwise(
        raw_date
    )
    return (
        validated.select("*", posexplode_outer("records").alias("place", "record"))
        .select("*", (col("place") + 1).cast("bigint").alias("record_no"), "record.*")
        .withColumn("campaign_date", iso_date)
        .drop("records", "place", "record")
    )


def upload_facts(validated: DataFrame) -> DataFrame:
    """Return cleaned facts from the valid files, parsing dates with each file's ``date_format``."""
    return clean_facts(_explode_raw_records(validated))


def screen_uploads(files: DataFrame, keep: Sequence[str] = ()) -> ScreeningResult:
    """Validate and aggregate files in one pass, segmented by file, ``keep`` columns and status."""
    by = [*FILE_KEYS, *keep, "status"]
    return screen_campaigns(
        _explode_raw_records(validate_uploads(files)).select(*by, *RAW_FIELDS), by
    )


def keep_latest_upload_cells(cells: DataFrame) -> DataFrame:
    """For each advertiser and day, keep only the cells from the latest file covering that day.

    A file covers all days from its first fact to its last. n_replaced_files counts the other files
    covering the day. The latest file is selected by aggregation, which scales to any number of
    files per advertiser. ``cells`` must include each file's uploaded_at, and is read twice.
    """
    day = unix_date(to_date("period"))
    date_ranges = cells.groupBy(*ADVERTISER_KEYS, "uploaded_at", *FILE_KEYS).agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    latest_files = (
        explode_range(date_ranges, "first_day", "last_day", "day")
        .groupBy(*ADVERTISER_KEYS, "day")
        .agg(
            F.max(struct("uploaded_at", *FILE_KEYS))["file_id"].alias("file_id"),
            (count("*") - 1).alias("n_replaced_files"),
        )
    )
    join_keys = [*ADVERTISER_KEYS, *FILE_KEYS, "day"]
    # Force a sort-merge join, as both sides grow with the uploads. Spark would estimate cells from
    # compressed file sizes and latest_files from the unexploded ranges, and might broadcast either.
    return join_summary(
        cells.withColumn("day", day), latest_files.hint("merge"), join_keys
    ).drop("day")


def plan_uploads(
    files: DataFrame,
    budget: float = defaults.BUDGET,
    alpha: float = defaults.RIDGE_ALPHA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Plan each file as a separate portfolio, returning one ``plan_segments`` row per file_id.

    For a rejected file, the reason is its validation status. ``keep`` lists additional columns of
    ``files`` to pass through.
    """
    screened = screen_uploads(files, keep)
    plans = plan_segments(
        with_budget(screened.segments, budget), screened.cells, FILE_KEYS, alpha
    )
    return plans.withColumn("reason", expr("IF(status = 'ok', reason, status)")).drop(
        "status"
    )
