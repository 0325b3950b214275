"""Joins, running totals and range expansion for skewed groups that may overload a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from spendcurve.functions.columns import ColumnOrName, coalesce_zero
from spendcurve.functions.money import combine_money, split_money
from spendcurve.sources.workspace import materialize

NUM_SALTS = 4
# Broadcast threshold. A hash table of this many ids takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
RANGE_CHUNK_SIZE = 10_000
# Bloom filter sizing: one 64-bit word for every few keys, capped at 8 MB.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 2**20


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before Spark coalesces small partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join in which null keys match each other, as in groupBy."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        equal_null(key, right_key) for key, right_key in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), conditions or lit(True), how
    )
    return joined.drop(*right_aliases.values())


def repartition_small_scan(
    rows: DataFrame, by: Sequence[str] = (), min_splits: int = 0
) -> DataFrame:
    """Repartition a scan that has at least ``min_splits`` splits but fewer splits than cores.

    Other scans are returned unchanged. Hash partitioning on ``by`` avoids the sort that round-robin
    partitioning requires.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    should_repartition = min_splits <= rows.rdd.getNumPartitions() < n_cores
    return rows.repartition(n_cores, *by) if should_repartition else rows


def compute_salt_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys in ``rows`` with the ``n_salts`` each one needs.

    A hot key has more rows than the average shuffle partition, so there are always fewer hot keys
    than partitions.
    """
    n_salts = ceil(
        count("*") * get_shuffle_partitions(rows) / max(rows.count(), 1)
    ).cast("int")
    return materialize(
        rows.groupBy(*keys).agg(n_salts.alias("n_salts")).filter("n_salts > 1")
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: Sequence[ColumnOrName],
    how: str = "inner",
    where: Column | None = None,
    *,
    size: int | None = None,
    salts: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup``, which has few rows per key, to potentially skewed ``rows`` using salting.

    The salt is a hash of the ``spread`` columns, which should vary within a join key. A few salts
    are enough because salting also changes the query plan: each side gets its own shuffle that no
    later step depends on, which lets adaptive execution split a skewed partition as needed. Pass
    ``salts`` from ``compute_salt_counts`` to scale the salt count to each key's size. ``where`` is
    an additional join condition.

    If the lookup's row count, ``size``, is known to be small, it is broadcast instead. Without join
    keys this is a cross join with a single segment's rows, so a lookup of unknown size is counted
    first.
    """
    if not on and size is None:
        lookup = materialize(lookup)
        size = lookup.count()
    if size is not None and size <= MAX_BROADCAST_KEYS:
        return _null_safe_join(rows, broadcast(lookup), on, how, where)

    n_salts = lit(NUM_SALTS)
    if salts is not None:
        n_salts = coalesce("n_salts", lit(1))
        keys = salts.drop("n_salts").columns
        rows, lookup = (
            _null_safe_join(df, broadcast(salts), keys, "left") for df in (rows, lookup)
        )
    salted = rows.withColumn("_salt", pmod(F.hash(*spread), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    joined = _null_safe_join(
        salted.drop("n_salts"), replicated.drop("n_salts"), [*on, "_salt"], how, where
    )
    return joined.drop("_salt")


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a high-cardinality aggregate back to potentially skewed ``rows``.

    A plain join would reuse the aggregate's partitioning, preventing adaptive execution from
    splitting a hot key. Null-safe keys force a separate shuffle without replicating rows as
    ``attach`` does.
    """
    return _null_safe_join(rows, summary, on, how)


def join_segments(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join tables with one row per segment. Without keys, cross join their single rows."""
    return (
        _null_safe_join(left, right, by, how)
        if by
        else attach(left, right, by, [], how, size=1)
    )


def _bloom_filter_condition(rows: DataFrame, keys: DataFrame, n_keys: int) -> Column:
    """Build a Bloom filter predicate that matches all ``rows`` whose key is in ``keys``.

    Each key sets four bits in one word. False positives are rare, but the filter's size is capped,
    so their rate rises once there are tens of millions of keys.
    """
    if rows.select(keys.columns).dtypes != keys.dtypes:
        # Equal values of different types have different hashes.
        return lit(True)
    n_words = min(n_keys // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 24), lit(n_words))
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    one = lit(1).cast("bigint")
    bit_masks = (call_function("shiftleft", one, offset) for offset in bit_offsets)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    zero_words = keys.sparkSession.range(n_words).select("id", lit(0))
    bloom_filter = (
        keys.select(word_index.alias("word"), key_mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    return (
        get(bloom_filter.scalar(), word_index.cast("int")).bitwiseAND(key_mask)
        == key_mask
    )


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, spread: Sequence[str] = ()
) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``.

    Triggers a count of ``keys``. A small key set is broadcast, which filters a large table without
    a shuffle. For a large key set, ``rows`` is prefiltered with a Bloom filter before the join.
    Pass ``spread`` to salt that join, as in ``attach``, if ``rows`` may be skewed.
    """
    n_keys = keys.count()
    if n_keys <= MAX_BROADCAST_KEYS:
        return _null_safe_join(rows, broadcast(keys), keys.columns, "left_semi")
    rows = rows.filter(_bloom_filter_condition(rows, keys, n_keys))
    # Force a sort-merge join: Spark estimates size from compressed files and might still broadcast.
    hinted_keys = keys.hint("merge")
    if spread:
        return attach(rows, hinted_keys, keys.columns, spread, "left_semi")
    return _null_safe_join(rows, hinted_keys, keys.columns, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` to ``keys`` on all columns of ``keys``. Null keys never match.

    Triggers a count of ``keys``. For a large key set, ``rows`` is read twice, and only the rows
    that pass a Bloom filter of the keys are shuffled for the join.
    """
    n_keys = keys.count()
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(keys, keys.columns, "left_anti")
    might_match = _bloom_filter_condition(rows, keys, n_keys)
    false_positives = rows.filter(might_match).join(
        keys.hint("merge"), keys.columns, "left_anti"
    )
    return false_positives.unionByName(rows.filter(~might_match))


def partition_by_range(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Split ``rows`` into range partitions of similar size and add the partition id as ``_slice``.

    Range boundaries come from sampling, so the result is materialized to keep them stable across
    reads.
    """
    partitioned = rows.repartitionByRange(*by, *order_by)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **amounts: ColumnOrName,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and a running sum for each of ``amounts``.

    The ``order_by`` columns must uniquely identify rows within a group. A plain window would sort a
    whole group in one task, so the rows are range partitioned and each partition is summed
    separately, then offset by the group's totals from preceding partitions. If ``rows`` is the
    result of ``partition_by_range`` with the same ordering, its partitions are reused.
    """
    terms = {"_count": lit(1)}
    for name, amount in amounts.items():
        terms[f"_{name}_micros"], terms[f"_{name}_rest"] = split_money(amount)

    partitioned = (
        rows if "_slice" in rows.columns else partition_by_range(rows, by, order_by)
    )
    partitioned = partitioned.withColumns(terms)

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(
            *(
                F.sum(F.sum(term)).over(preceding_window).alias(f"{term}_before")
                for term in terms
            )
        )
        .filter("_count_before IS NOT NULL")
    )
    # Only one group can span each partition boundary, so there are fewer offsets than partitions.
    joined = _null_safe_join(partitioned, broadcast(offsets), [*by, "_slice"], "left")

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        term: coalesce_zero(f"{term}_before") + F.sum(term).over(running_window)
        for term in terms
    }
    totals = [
        combine_money(sums[f"_{name}_micros"], sums[f"_{name}_rest"]).alias(name)
        for name in amounts
    ]
    return joined.select(*rows.columns, sums["_count"].alias("position"), *totals)


def explode_range(
    rows: DataFrame, first: ColumnOrName, last: ColumnOrName, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive.

    Requires ``last >= first``. The range is split into chunks that are repartitioned before being
    exploded, so a very long range is never held in one array or processed by one task.
    """
    chunk_starts = sequence(first, last, lit(RANGE_CHUNK_SIZE))
    chunk_values = sequence(
        "_start", least(col("_start") + (RANGE_CHUNK_SIZE - 1), last)
    )
    chunks = rows.withColumn("_start", explode(chunk_starts)).repartition(
        get_shuffle_partitions(rows)
    )
    return chunks.withColumn(output_col, explode(chunk_values)).drop("_start")
