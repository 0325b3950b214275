"""Read and write campaign CSV exports: one file or a directory of files, each with a header.

Outside quotes, a record ends at LF or CRLF. A file's first record is its header and determines its
column positions. Files are read as lines, so any file can be split across tasks and the result does
not depend on split size. The first pass finds the headers; the second parses records into fields
within their input partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    concat,
    count,
    get,
    left,
    length,
    lit,
    ltrim,
    min_by,
    nullif,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from spendcurve.functions.columns import compute_once, deduplicate_column_names
from spendcurve.functions.csv_text import split_fields, unquote
from spendcurve.functions.parsing import null_if_missing
from spendcurve.operators.skew import attach, explode_range, semi_join_keys
from spendcurve.sources.csv_lines import (
    assemble_multiline_records,
    has_unclosed_quote,
    read_lines,
    raise_corrupt_record,
)
from spendcurve.sources.workspace import materialize, store

# Required columns of a campaign export, mapping the name used in cleaning to the CSV header.
HEADERS = {
    "acquisition_cost": "Acquisition_Cost",
    "roi": "ROI",
    "channel_used": "Channel_Used",
    "campaign_date": "Date",
}
RECORDS_PER_EXPORT_FILE = 2_000_000


class InputError(ValueError):
    """Raised when a CSV input is unreadable or fails header validation."""


class CsvTable(NamedTuple):
    """Parsed CSV records and the original column names across all files.

    Each row of ``records`` holds the raw text (``record``), the split ``fields``, and the index
    in ``fields`` of each ``header`` column (``places``).
    """

    header: list[str]
    records: DataFrame

    def field(self, column_index: int) -> Column:
        """Return the value of a ``header`` column, or null if empty or absent from the file."""
        return nullif(unquote(get("fields", get("places", column_index))), lit(""))

    @property
    def rows(self) -> DataFrame:
        """The fields as uniquely named columns, with missing-value tokens converted to null."""
        fields_df = self.records.select(
            [self.field(i).alias(f"_{i}") for i in range(len(self.header))]
        )
        values_df = fields_df.select(
            [null_if_missing(name) for name in fields_df.columns]
        )
        return values_df.toDF(*deduplicate_column_names(self.header, reserved=[""]))


def missing_columns(
    header: Sequence[str], required_columns: Iterable[str] = HEADERS.values()
) -> list[str]:
    """Return the required columns missing from the header (case- and whitespace-sensitive)."""
    return [name for name in required_columns if name not in header]


def _split_line(column_name: str) -> Column:
    return split_fields(concat(column_name, lit("\n")))


def _not_blank() -> Column:
    return ~ltrim("text").isin("", "\r")


def _find_headers(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each file's ``header``, column ``names``, ``n_repeats`` and ``has_breaks``.

    ``n_repeats`` counts duplicates of the header line, and ``has_breaks`` flags quoted line breaks.
    A line containing no required column name cannot be a valid header, so its text is discarded.
    """
    contains_required_name = reduce(
        or_, (col("text").contains(name.partition('"')[0]) for name in required_columns)
    )
    candidates_df = (
        lines.filter(_not_blank())
        .groupBy(
            "file", "split", when(contains_required_name, col("text")).alias("header")
        )
        .agg(
            F.min("line").alias("line"),
            count("*").alias("count"),
            F.max(has_unclosed_quote("text")).alias("has_breaks"),
        )
        .groupBy("file", "header")
        .agg(
            F.min(struct("split", "line")).alias("first"),
            (F.sum("count") - 1).alias("n_repeats"),
            F.max("has_breaks").alias("has_breaks"),
        )
    )
    files_df = candidates_df.groupBy("file").agg(
        *(min_by(name, "first").alias(name) for name in ("header", "n_repeats")),
        F.max("has_breaks").alias("has_breaks"),
    )
    return files_df.withColumn("names", transform(_split_line("header"), unquote))


def _collect_distinct_headers(files_df: DataFrame) -> list:
    """Collect distinct headers, sorted by first file. Spark's file listing bounds their count."""
    aggregates = (
        F.sum("n_repeats").alias("n_repeats"),
        F.max("has_breaks").alias("has_breaks"),
    )
    layouts_df = files_df.groupBy("header", "names").agg(
        F.min("file").alias("file"), count("*").alias("n_files"), *aggregates
    )
    return sorted(layouts_df.collect(), key=lambda layout: layout.file)


def _validate_headers(
    path: str, layouts: list, required_columns: Sequence[str]
) -> None:
    if not layouts:
        raise InputError(f"cannot read {path}: it has no header")
    errors = []
    for layout in layouts:
        outside_quotes = "".join((layout.header or "").split('"')[::2])
        if "\r" in outside_quotes.removesuffix("\r"):
            errors.append(
                f"cannot read {layout.file}: its lines must end with LF or CRLF"
            )
        elif missing := missing_columns(layout.names or [], required_columns):
            errors.append(
                f"{layout.file} lacks the required columns {', '.join(missing)}"
            )
    if errors:
        raise InputError("; ".join(errors))


def _column_positions(columns: Sequence[tuple[str, int]]) -> Column:
    """Return the index in a file's ``names`` of each (name, zero-based occurrence) pair."""
    names, occurrences = (lit(list(values)) for values in zip(*columns))

    def find_position(name: Column, occurrence: Column) -> Column:
        matching_indices = transform(
            "names", lambda header_name, i: when(header_name == name, i)
        )
        return get(array_compact(matching_indices), occurrence)

    return zip_with(names, occurrences, find_position)


def scan_csv(
    spark: SparkSession, path: str, required_columns: Iterable[str] = HEADERS.values()
) -> CsvTable:
    """Read CSV files with headers as strings, matching columns across files by name.

    Every file must have the ``required_columns``; other columns are null where a file lacks them.
    Blank lines and empty files are skipped, short records are padded, and repeated header lines are
    treated as data. A record with an unclosed quote or too many fields fails the job.
    """
    required_columns = list(required_columns)
    try:
        lines = read_lines(spark, path)
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getMessage()}") from error
    files_df = materialize(_find_headers(lines, required_columns))
    layouts = _collect_distinct_headers(files_df)
    if any(layout.has_breaks for layout in layouts):
        single_line_files_df = files_df.filter("NOT has_breaks")
        multiline_files_df = files_df.filter("has_breaks")
        # Broadcast to preserve line order; the table is smaller than Spark's own file listing.
        ordered_lines_df = lines.join(
            broadcast(multiline_files_df.select("file")), "file", "left_semi"
        )
        single_line_records_df, multiline_records_df = assemble_multiline_records(
            ordered_lines_df
        )
        assembled_df = single_line_records_df.unionByName(store(multiline_records_df))
        lines = semi_join_keys(
            lines, single_line_files_df.select("file"), ["line"]
        ).unionByName(assembled_df)
        files_df = materialize(
            single_line_files_df.unionByName(
                _find_headers(assembled_df, required_columns)
            )
        )
        layouts = _collect_distinct_headers(files_df)
    _validate_headers(path, layouts, required_columns)

    headers = (layout.names for layout in layouts)
    columns = {
        (name, header[:i].count(name)): None
        for header in headers
        for i, name in enumerate(header)
    }
    layout_columns = [
        _column_positions(list(columns)).alias("places"),
        size("names").alias("n_columns"),
    ]
    n_files = sum(layout.n_files for layout in layouts)
    joined_df = attach(
        lines,
        files_df.select("file", "header", *layout_columns),
        ["file"],
        ["text"],
        size=n_files,
    )
    data_df = joined_df.filter(_not_blank() & (col("text") != col("header")))
    data_df = data_df.select("text", "places", "n_columns")
    if any(layout.n_repeats for layout in layouts):
        # Line positions are unknown here, so the header filter also dropped repeats. Add them back.
        repeated_headers_df = explode_range(
            files_df.filter("n_repeats > 0"), lit(1), "n_repeats", "repeat"
        )
        data_df = data_df.union(repeated_headers_df.select("header", *layout_columns))

    text = col("text")
    record = left(text, length(text) - text.endswith("\r").cast("int")).alias("record")
    field_count_check = when(
        size("fields") > col("n_columns"), raise_corrupt_record(text)
    ).otherwise(True)
    records_df = compute_once(data_df, fields=_split_line("text")).filter(
        field_count_check
    )
    return CsvTable(
        [name for name, _ in columns], records_df.select(record, "fields", "places")
    )


def campaign_fields(table: CsvTable, headers: Mapping[str, str] = HEADERS) -> DataFrame:
    """Select raw campaign rows: the columns required by ``scan_csv`` plus the full ``record``."""
    fields = {
        field: table.field(table.header.index(name)) for field, name in headers.items()
    }
    return compute_once(table.records, **fields).select(*headers, "record")


def write_campaign_csv(
    raw_df: DataFrame, path: str, headers: Mapping[str, str] = HEADERS
) -> str:
    """Export raw campaign rows, with all their columns, to a new directory of CSV files."""
    raw_df.withColumnsRenamed(dict(headers)).write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_EXPORT_FILE,
    ).csv(path)
    return path
