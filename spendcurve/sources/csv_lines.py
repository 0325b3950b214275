"""Read CSV files as lines and reassemble multiline records that contain quoted line breaks.

Whether a line starts inside quotes depends on all preceding lines. However, each line preserves,
toggles or sets that state, so it can be computed with a prefix scan: first within each file split,
then across splits (Ge et al. 2019). Each split's state is tracked by the task that reads it, so
only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    expr,
    format_string,
    lag,
    last,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from spendcurve.functions.columns import ColumnOrName, as_column
from spendcurve.functions.csv_text import is_complete_record
from spendcurve.operators.skew import attach
from spendcurve.sources.workspace import materialize, store


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (file, split, line, text) rows, ordered by split and line, keeping any CR in the text."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts a record."""
    return as_column(text).contains('"') & ~is_complete_record(text)


def raise_corrupt_record(text: Column) -> Column:
    """Return an expression that fails the job with a corrupt record error."""
    return raise_error(format_string("unreadable CSV record: %s", left(text, lit(500))))


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add flags for whether each line ``continues`` a record and whether it leaves one ``open``.

    Each flag has two variants: ``_if_outside`` assumes the line's split starts outside quotes, and
    ``_if_inside`` assumes it starts inside. ``lines`` must keep its original partitioning and order.
    """

    def compute_states(
        from_outside,
        from_inside,
        is_split_start,
        initial_state: bool,
        previous_state: bool,
    ):
        """Return each line's start and end state, resuming the last batch and resetting per split."""
        is_reset = np.r_[True, is_split_start | (from_outside == from_inside)]
        transitions = np.r_[
            previous_state,
            np.where(is_split_start & initial_state, from_inside, from_outside),
        ]
        flip_parity = np.logical_xor.accumulate(transitions & ~is_reset)
        last_reset_index = np.flatnonzero(is_reset)[np.cumsum(is_reset) - 1]
        states = (transitions ^ flip_parity)[last_reset_index] ^ flip_parity
        return np.where(is_split_start, initial_state, states[:-1]), states[1:]

    def track_quote_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_split = None
        previous_states = {"outside": False, "inside": True}
        for batch in filter(len, batches):
            file, split = batch["file"], batch["split"]
            split_changed = pc.or_(
                pc.not_equal(file[1:], file[:-1]), pc.not_equal(split[1:], split[:-1])
            )
            is_split_start = np.r_[
                previous_split != (file[0].as_py(), split[0].as_py()),
                np.asarray(split_changed),
            ]
            previous_split = file[-1].as_py(), split[-1].as_py()
            transitions = np.asarray(batch["from_outside"]), np.asarray(
                batch["from_inside"]
            )
            columns = {name: batch[name] for name in ("file", "split", "line", "text")}
            for variant in previous_states:
                start_states, end_states = compute_states(
                    *transitions,
                    is_split_start,
                    variant == "inside",
                    previous_states[variant],
                )
                columns |= {
                    f"continues_if_{variant}": start_states,
                    f"open_if_{variant}": end_states,
                }
                previous_states[variant] = end_states[-1]
            yield pa.record_batch(columns)

    schema = """
        file STRING, split BIGINT, line BIGINT, text STRING, continues_if_outside BOOLEAN,
        open_if_outside BOOLEAN, continues_if_inside BOOLEAN, open_if_inside BOOLEAN"""
    ends_in_quotes = {
        "from_outside": has_unclosed_quote("text"),
        "from_inside": has_unclosed_quote(concat(lit('"'), "text")),
    }
    return lines.withColumns(ends_in_quotes).mapInArrow(track_quote_state, schema)


def _accumulate_quote_state(
    transitions_df: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Replace each row's state transition with the cumulative transition through that row.

    A transition maps a state to ``coalesce(sets, state) != flips``.
    """
    cumulative_flips = count_if("flips").over(running_window) % 2 == 1
    prior_flip_parity = col("all_flips") != col("flips")
    cumulative_sets = last(col("sets") != prior_flip_parity, ignorenulls=True).over(
        running_window
    )
    cumulative_df = transitions_df.withColumn("all_flips", cumulative_flips)
    return cumulative_df.withColumns(
        {"sets": cumulative_sets, "flips": col("all_flips")}
    ).drop("all_flips")


def _merge_continuations(
    fragments_df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Append each continuation fragment to the preceding one with the same ``partition_keys``."""
    running_window = Window.partitionBy(*partition_keys).orderBy("split", "line")
    sorted_fragments = sort_array(
        collect_list(struct("split", "line", "continues", "open", "text"))
    )
    numbered_df = fragments_df.withColumn(
        "record", count_if(~col("continues")).over(running_window)
    )
    return (
        numbered_df.groupBy(*partition_keys, "record")
        .agg(sorted_fragments.alias("parts"))
        .select(
            "file",
            *(
                col("parts")[0][name].alias(name)
                for name in ("split", "line", "continues")
            ),
            element_at("parts.open", -1).alias("open"),
            array_join("parts.text", "\n").alias("text"),
        )
    )


def _find_splits_starting_in_quotes(quote_state_df: DataFrame) -> DataFrame:
    """Return the splits that start inside quotes, given the output of ``_with_quote_state``."""
    open_if_outside, open_if_inside = (
        max_by(f"open_if_{variant}", "line") for variant in ("outside", "inside")
    )
    transitions_df = quote_state_df.groupBy("file", "split").agg(
        when(open_if_outside == open_if_inside, open_if_outside).alias("sets"),
        (open_if_outside & ~open_if_inside).alias("flips"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    ends_in_quotes = coalesce("sets", lit(False)) != col("flips")
    splits_df = _accumulate_quote_state(transitions_df, file_window).select(
        "file",
        "split",
        lag(ends_in_quotes, default=False).over(file_window).alias("entered_open"),
    )
    return splits_df.filter("entered_open")


def assemble_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the single-line records and the reassembled multiline records.

    Each multiline record keeps the position of its first line. ``lines`` must be the unshuffled
    output of ``read_lines`` for complete files.
    """
    quote_state_df = store(_with_quote_state(lines))
    splits_df = materialize(_find_splits_starting_in_quotes(quote_state_df))
    joined_df = attach(
        quote_state_df,
        splits_df,
        ["file", "split"],
        ["line"],
        "left",
        size=splits_df.count(),
    )
    fragments_df = joined_df.withColumns(
        {
            name: expr(f"IF(entered_open, {name}_if_inside, {name}_if_outside)")
            for name in ("continues", "open")
        }
    )

    is_partial = col("continues") | col("open")
    columns = ["file", "split", "line", "text"]
    within_split_df = store(
        _merge_continuations(fragments_df.filter(is_partial), ["file", "split"])
    )
    cross_split_df = _merge_continuations(within_split_df.filter(is_partial), ["file"])
    closed_quote_check = when(col("open"), raise_corrupt_record(col("text"))).otherwise(
        True
    )
    multiline_records_df = within_split_df.filter(~is_partial).union(
        cross_split_df.filter(closed_quote_check)
    )
    return fragments_df.filter(~is_partial).select(
        columns
    ), multiline_records_df.select(columns)
