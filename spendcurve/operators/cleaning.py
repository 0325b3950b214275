"""Parse and validate raw campaign rows to produce facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from spendcurve import defaults
from spendcurve.functions import parsing
from spendcurve.functions.columns import compute_once, exact_column, coalesce_zero
from spendcurve.functions.money import net_roi
from spendcurve.operators.rollups import cell_totals, fact_totals
from spendcurve.operators.skew import explode_range
from spendcurve.sources.workspace import store

RAW_FIELDS = ("campaign_date", "channel_used", "acquisition_cost", "roi")
FACT_FIELDS = ("period", "channel", "cost", "roi", "revenue")


@dataclass(frozen=True)
class CleaningRules:
    """Options for parsing raw fields.

    With ``strict``, a malformed cost or ROI fails the job instead of dropping its row.
    ``date_format`` is a Spark datetime pattern for non-ISO dates.
    """

    strict: bool = False
    date_format: str | None = None
    roi_floor: float = defaults.ROI_FLOOR


DEFAULT_RULES = CleaningRules()


def _fail_if_malformed(value: Column, field: str) -> Column:
    error = raise_error(format_string(f"malformed number in {field}: %s", field))
    return coalesce(value, when(~parsing.is_missing(field), error))


# Each Column operation makes a JVM call, so cache the expressions that every job uses.
@cache
def _parsed_fields(rules: CleaningRules) -> dict[str, Column]:
    cost = parsing.parse_currency("acquisition_cost")
    roi = parsing.parse_number("roi")
    return {
        "period": parsing.parse_period("campaign_date", rules.date_format),
        "cost": _fail_if_malformed(cost, "acquisition_cost") if rules.strict else cost,
        "stated_roi": _fail_if_malformed(roi, "roi") if rules.strict else roi,
        "channel": parsing.null_if_missing("channel_used"),
    }


@cache
def _derived_fields(rules: CleaningRules) -> dict[str, Column]:
    floored_roi = parsing.clip_roi("stated_roi", rules.roi_floor)
    return {
        "floored_roi": floored_roi,
        "revenue": parsing.derive_revenue("cost", floored_roi),
    }


def is_usable() -> Column:
    """Return whether a parsed row is a valid fact, with non-null period, channel and revenue."""
    return expr("period IS NOT NULL AND channel IS NOT NULL AND revenue IS NOT NULL")


@cache
def _quarantine_reason() -> Column:
    """Return the quarantine reason for a parsed row, or null if there is none."""
    bad_cost = parsing.is_malformed("acquisition_cost", "cost")
    bad_roi = parsing.is_malformed("roi", "stated_roi")
    return when(bad_cost, "malformed_cost").when(bad_roi, "malformed_roi")


def has_malformed_number() -> Column:
    """Return whether a parsed row has a malformed cost or ROI, which would fail in strict mode."""
    return _quarantine_reason().isNotNull()


def _cast_raw_fields_to_string(raw: DataFrame) -> DataFrame:
    """Cast raw fields to string if the source provides them as other types, such as dates."""
    typed_cols = [
        name for name, dtype in raw.dtypes if name in RAW_FIELDS and dtype != "string"
    ]
    return (
        raw.withColumns({name: col(name).cast("string") for name in typed_cols})
        if typed_cols
        else raw
    )


def parse_campaigns(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep every row and add period, cost, stated_roi, channel, floored_roi and revenue.

    Each column is null where its source value is missing or invalid.
    """
    return compute_once(
        _cast_raw_fields_to_string(raw), **_parsed_fields(rules)
    ).withColumns(_derived_fields(rules))


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Filter parsed rows to facts, keeping duplicates, zero costs, credits and extra columns."""
    usable = parsed.filter(is_usable()).drop(*RAW_FIELDS, "stated_roi")
    return usable.withColumnRenamed("floored_roi", "roi")


def clean_facts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse raw rows and return the valid facts. Supports batch and streaming input."""
    return drop_incomplete(parse_campaigns(raw, rules))


def rejected_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that cleaning drops, with a ``reason`` and a strict-mode ``fatal`` flag."""
    incomplete_reason = (
        when(parsing.is_missing("campaign_date"), "missing_date")
        .when(isnull("period"), "bad_date")
        .when(isnull("channel"), "missing_channel")
        .when(isnull("cost"), "missing_cost")
        .otherwise("missing_roi")
    )
    rejected = parse_campaigns(raw, rules).filter(~is_usable())
    return rejected.select(
        *map(exact_column, raw.columns),
        coalesce(_quarantine_reason(), incomplete_reason).alias("reason"),
        has_malformed_number().alias("fatal"),
    )


def malformed_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows to quarantine for a malformed cost or ROI, with the ``reason``."""
    numeric_cols = {
        name: _parsed_fields(rules)[name] for name in ("cost", "stated_roi")
    }
    checked = compute_once(_cast_raw_fields_to_string(raw), **numeric_cols).withColumn(
        "reason", _quarantine_reason()
    )
    return checked.filter("reason IS NOT NULL").drop(*numeric_cols)


def _with_malformed(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse rows, adding a ``malformed`` struct (raw columns and reason) to quarantined ones."""
    quarantine_record = struct(
        *map(exact_column, raw.columns), _quarantine_reason().alias("reason")
    )
    malformed = when(has_malformed_number(), quarantine_record)
    return parse_campaigns(raw, rules).withColumn("malformed", malformed)


def split_facts_and_malformed(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return ``clean_facts`` and ``malformed_rows``, materialized in one pass over the raw rows."""
    parsed = _with_malformed(raw, rules).filter(is_usable() | has_malformed_number())
    materialized = store(parsed.drop(*RAW_FIELDS, "stated_roi"))
    malformed = materialized.filter("malformed.reason IS NOT NULL").select(
        "malformed.*"
    )
    return drop_incomplete(materialized).drop("malformed"), malformed


def blank_unusable(parsed: DataFrame) -> DataFrame:
    """Set period, channel, cost and revenue to null on parsed rows that are not valid facts.

    This lets a single aggregation count all rows while summing only the facts.
    """
    fields = ("period", "channel", "cost", "revenue")
    return parsed.withColumns({name: when(is_usable(), col(name)) for name in fields})


class ScreeningResult(NamedTuple):
    """Outputs of a single screening pass over raw rows.

    ``segments`` has one row per segment, including segments with no facts. It contains n_rows
    (before cleaning), n_facts, spend, revenue and historical_roi.
    """

    cells: DataFrame
    malformed: DataFrame
    segments: DataFrame


def screen_campaigns(
    raw: DataFrame,
    by: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
    more_totals: Sequence[Column] = (),
) -> ScreeningResult:
    """Aggregate, quarantine and count raw rows while reading and parsing them only once.

    Malformed rows are preserved by including them in the grouping key, and incomplete rows collapse
    into one group per segment. ``more_totals`` lists additional aggregates to compute per cell.
    """
    aggregated = store(
        _with_malformed(raw, rules)
        .transform(blank_unusable)
        .groupBy(*by, "period", "channel", "malformed")
        .agg(*fact_totals(), *more_totals, count("*").alias("n_rows"))
    )
    malformed = aggregated.filter("malformed IS NOT NULL")
    segments = aggregated.groupBy(*by).agg(
        coalesce_zero(F.sum("n_rows")).alias("n_rows"), *cell_totals()
    )
    return ScreeningResult(
        cells=aggregated.filter("n_facts > 0").drop("malformed", "n_rows"),
        malformed=explode_range(malformed, lit(1), "n_rows", "copy").select(
            "malformed.*"
        ),
        segments=segments.withColumn("historical_roi", net_roi("revenue", "spend")),
    )
