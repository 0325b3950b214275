"""Mix sources according to target weights and partition the result into shuffled shards.

1. Each source gets a target word count proportional to its weight, capped at a number of epochs.
2. A source's documents are concatenated in a seeded order, repeated over epochs up to the target,
   and split into equal-sized blocks. The block count is the source's exact quota.
3. A binary tree over the shards splits the quotas. Each node assigns its left child a multivariate
   hypergeometric sample, so shards are equal in size and their source mix matches a global shuffle.
4. Each shard takes a disjoint range of a permutation of each source's blocks, so every block is
   assigned exactly once, and shuffles its documents locally.

Only built-in Spark functions are used, and all randomness comes from seeded hashes. A tree node
lists only the sources that have blocks in it, so no level has more entries than there are blocks.
The root lists them all, so sources should be corpora or sites rather than documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from spendcurve.functions.columns import coalesce_zero
from spendcurve.llm.rows import (
    number_duplicate_rows,
    row_key,
    fetch_rows_by_key,
    uniform,
    word_count,
)
from spendcurve.operators.skew import attach, running_totals, get_shuffle_partitions
from spendcurve.sources.workspace import store

CONTENT_COLUMNS = ("text", "source")
# A prime larger than any quota, so multiplying by it is a permutation modulo the quota.
PERMUTATION_STRIDE = 2**61 - 1
# Repartition tree nodes after this many levels, since nodes near the root are the most expensive.
LEVELS_PER_STAGE = 4
# Documents of up to this many words fill the remainder of a target after the longer ones.
SHORT_DOC_WORDS = 512


class MixturePlan(NamedTuple):
    """Sampling plan for a data mixture.

    sources    source, weight, source_size, target, and the block ``quota``
    schedule   one row per document occurrence: shard, position, key, doc_id, source, epoch, size
    documents  one row per input row: doc_id, size, source_size, target, taken, source
    """

    sources: DataFrame
    schedule: DataFrame
    documents: DataFrame


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to zero."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    row_number = F.row_number().over(Window.orderBy(asc_nulls_last("source")))
    return get(lit(list(weights)), (row_number - 1) % len(weights))


def compute_source_targets(
    sizes: DataFrame, weight: Column, scale: float, max_epochs: float
) -> DataFrame:
    """Allocate ``scale`` times the total word count by weight, redistributing any excess over caps.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assume all preceding
    ones are capped and compute the remaining words per unit of weight. The final rate is the
    maximum of these.
    """
    weighted = sizes.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(try_divide(cap, "weight"), "source")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = scale * F.sum("source_size").over(all_rows) - coalesce_zero(
        F.sum(cap).over(preceding)
    )
    weight_left = F.sum("weight").over(all_rows) - coalesce_zero(
        F.sum("weight").over(preceding)
    )
    with_rate = weighted.withColumn("rate", try_divide(words_left, weight_left))
    target = least(cap, col("weight") * F.max("rate").over(all_rows))
    return with_rate.withColumn("target", target).drop("rate")


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws from ``total`` items without replacement.

    A single pass over the possible counts accumulates their log odds and samples with the
    Gumbel-max trick. Only tails with probability below 1e-17 by Hoeffding's bound are truncated.
    """
    mean = coalesce_zero(try_divide(successes.cast("double") * draws, total))
    half_width = sqrt(20.0 * least(successes, draws, total - successes, total - draws))
    low = greatest(floor(mean - half_width), draws + successes - total, lit(0))
    high = least(ceil(mean + half_width), successes, draws)

    def step(state: Column, count: Column) -> Column:
        score = state["log_odds"] - log(-log(uniform(seed, count)))
        numerator = (successes - count).cast("double") * (draws - count)
        ratio = numerator / (count + 1) / (total - successes - draws + count + 1)
        return struct(
            (state["log_odds"] + log(ratio)).alias("log_odds"),
            greatest(state["best"], make_candidate(score, count)).alias("best"),
        )

    def make_candidate(score: Column, count: Column) -> Column:
        return struct(score.alias("score"), count.alias("count"))

    initial = struct(
        lit(0.0).alias("log_odds"), make_candidate(lit(-math.inf), low).alias("best")
    )
    return aggregate(
        sequence(low, high), initial, step, lambda state: state["best"]["count"]
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _draw_sequentially(quotas: Column, draws: Column, seed: Column) -> Column:
    """Sample each quota's share of ``draws``, conditioned on the preceding samples."""

    def make_state(total: Column, draws: Column, samples: Column) -> Column:
        return struct(
            total.alias("total"), draws.alias("draws"), samples.alias("taken")
        )

    def step(state: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            samples = array_append(state["taken"], count)
            return make_state(state["total"] - quota, state["draws"] - count, samples)

        step_seed = xxhash64(seed, size(state["taken"]))
        count = hypergeometric(state["total"], quota, state["draws"], step_seed)
        # Bind the count to a lambda variable so it is evaluated once despite being used twice.
        return transform(array(count), update_state)[0]

    initial = make_state(_array_sum(quotas), draws, array().cast("array<bigint>"))
    return aggregate(quotas, initial, step, lambda state: state["taken"])


def multivariate_hypergeometric(quotas: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement from ``quotas``.

    A fold copies its accumulator at every step, so a single fold would be quadratic in the number
    of categories. Sampling across groups first, then within each group, has the same distribution.
    """
    n_categories = greatest(size(quotas), lit(1))
    group_size = ceil(sqrt(n_categories)).cast("int")
    groups = transform(
        sequence(lit(1), n_categories, group_size),
        lambda n: F.slice(quotas, n, group_size),
    )
    group_draws = _draw_sequentially(
        transform(groups, _array_sum), draws, xxhash64(seed, lit(-1))
    )

    def sample_group(group: Column, index: Column) -> Column:
        return _draw_sequentially(
            group["quotas"], group["draws"], xxhash64(seed, index)
        )

    groups_with_draws = arrays_zip(groups.alias("quotas"), group_draws.alias("draws"))
    return flatten(transform(groups_with_draws, sample_group))


def split_quotas(
    sources: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each source's ``quota`` exactly into rows of (shard, source_number, start, count).

    The quotas must sum to ``n_blocks``. Shard sizes differ by at most one block. ``start`` is the
    number of the source's blocks assigned to all preceding shards.
    """
    base_size, remainder = divmod(n_blocks, n_shards)

    def make_range(source: Column, start: Column, count: Column) -> Column:
        return struct(
            source.alias("source_number"), start.alias("start"), count.alias("count")
        )

    def make_node(first: Column, end: Column, ranges: Column) -> Column:
        non_empty = F.filter(ranges, lambda span: span["count"] > 0)
        fields = {
            "first": first,
            "end": end,
            "stretches": non_empty,
            "quotas": non_empty["count"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def slice_left(span: Column, count: Column) -> Column:
        return make_range(span["source_number"], span["start"], count)

    def slice_right(span: Column, count: Column) -> Column:
        return make_range(
            span["source_number"], span["start"] + count, span["count"] - count
        )

    zero = lit(0).cast("long")
    root_ranges = sort_array(
        collect_list(make_range(col("source_number"), zero, col("quota")))
    )
    nodes = sources.agg(make_node(zero, zero + n_shards, root_ranges).alias("root"))
    nodes = nodes.select(inline(array("root")))

    first, end = col("first"), col("end")
    mid = shiftright(first + end, 1)
    n_left = (
        (mid - first) * base_size
        + least(mid, lit(remainder))
        - least(first, lit(remainder))
    )
    left_counts = multivariate_hypergeometric(
        col("quotas"), n_left, xxhash64(lit(seed), first, end)
    )
    halves = array(
        make_node(first, mid, zip_with("stretches", "left", slice_left)),
        make_node(mid, end, zip_with("stretches", "left", slice_right)),
    )
    children = F.filter(halves, lambda child: child["first"] < child["end"])
    for level in range((n_shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(get_shuffle_partitions(nodes), "first")
        nodes = nodes.withColumn("left", left_counts).select(inline(children))
    return nodes.select(first.alias("shard"), inline("stretches"))


def _expand_slots(counts: DataFrame) -> DataFrame:
    """Explode each shard's per-source slot ranges into rows of (shard, source_number, slot)."""
    slots = explode(sequence("start", col("start") + col("count") - 1)).alias("slot")
    return counts.repartition(get_shuffle_partitions(counts)).select(
        "shard", "source_number", slots
    )


def _permute(block: Column, seed: int) -> Column:
    """Map a block to its slot in a seeded permutation of its source's ``quota`` blocks."""
    shifted = block.cast("decimal(16)") * PERMUTATION_STRIDE + xxhash64(
        lit(seed), "source_number"
    )
    return pmod(shifted, greatest("quota", lit(1))).cast("long")


def _position_occurrences(docs: DataFrame, n_epochs: int) -> DataFrame:
    """Return each document occurrence with its ``epoch`` and midpoint in the source (``middle``).

    Long documents come first in each epoch. A partial epoch takes a proportional share of them,
    then fills up to the target with short ones. Both are therefore equally likely to be sampled,
    and the deviation from the target is on the scale of a short document.
    """
    epoch_fraction = least(try_divide("target", "source_size") - col("epoch"), lit(1.0))
    is_long = col("size") > SHORT_DOC_WORDS
    midpoint = col("end") - col("size") / 2
    is_skipped = is_long & (midpoint >= epoch_fraction * col("long_size"))
    candidates = docs.filter("size > 0").withColumn(
        "epoch", explode(lit(list(range(n_epochs))))
    )
    gaps = candidates.groupBy("source_number", "epoch").agg(
        F.sum(when(is_skipped, col("size")).otherwise(0)).alias("gap")
    )
    start = col("epoch") * col("source_size") - when(is_long, 0).otherwise(col("gap"))
    return (
        attach(
            candidates.filter(~is_skipped),
            store(gaps),
            ["source_number", "epoch"],
            ["lot"],
        )
        .withColumn("middle", start + midpoint)
        .filter("middle < target")
    )


def plan_mixture(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    blocks_per_shard: int = 256,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``scale`` times the words in ``docs``, capping sources at ``max_epochs``.

    ``weight`` is computed from the columns ``source`` and ``source_size``: see ``named_weights``
    and ``round_robin_weights``, or use a power of the size for temperature sampling.

    Documents are never split: each is assigned to the block containing its midpoint. A source
    therefore deviates from its target by at most half a document, usually a short one, and the
    occurrence counts of its documents differ by at most one.

    A null source is treated as a separate source, and a null or negative weight as zero. Texts that
    are null or have no words are never sampled. Duplicate rows count as separate documents, and
    null ids are preserved. Empty input produces empty tables. The result depends on ``seed``, but
    not on the order or partitioning of the input.
    """
    if scale < 0 or min(max_epochs, block_words, blocks_per_shard) <= 0:
        raise ValueError(
            "scale must not be negative, and epochs and sizes must be positive"
        )
    doc_sizes = store(
        docs.select(
            row_key(CONTENT_COLUMNS).alias("key"),
            "doc_id",
            "source",
            word_count().alias("size"),
        )
    )
    is_long = col("size") > SHORT_DOC_WORDS
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(when(is_long, col("size")).otherwise(0)).alias("long_size"),
    )
    sources = store(
        compute_source_targets(source_sizes, weight, scale, max_epochs).withColumns(
            {
                "quota": ceil(col("target") / block_words),
                "source_number": F.row_number().over(Window.orderBy("source")) - 1,
            }
        )
    )
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(1, math.ceil(n_blocks / blocks_per_shard))
    slots = _expand_slots(store(split_quotas(sources, n_blocks, n_shards, seed)))

    rows = number_duplicate_rows(doc_sizes).withColumn(
        "lot", xxhash64(lit(seed), "key", "repeat")
    )
    with_offsets = running_totals(
        rows, ["source"], [~is_long, "lot", "key", "repeat"], end="size"
    )
    rows = store(attach(with_offsets, sources, ["source"], ["lot"]))

    occurrences = _position_occurrences(rows, math.ceil(max_epochs))
    occurrences = occurrences.withColumn(
        "slot", _permute(floor(col("middle") / block_words), seed)
    )
    # Force a sort-merge join: Spark would broadcast the slots based on their pre-explode size.
    occurrences = occurrences.join(slots.hint("merge"), ["source_number", "slot"])
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("lot", "epoch"), "key", "repeat"
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    schedule = occurrences.select(
        "shard", position, "key", "repeat", "doc_id", "source", "epoch", "size"
    )

    sampled_words = schedule.groupBy("key", "repeat").agg(F.sum("size").alias("taken"))
    documents = rows.join(sampled_words, ["key", "repeat"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce_zero("taken").alias("taken"),
        "source",
    )
    return MixturePlan(
        sources.drop("source_number", "long_size"), schedule.drop("repeat"), documents
    )


def apply_mixture(docs: DataFrame, mixture: MixturePlan) -> DataFrame:
    """Return one ``docs`` row per scheduled occurrence, partitioned by shard in schedule order."""
    sort_cols = ["shard", "position"]
    rows = fetch_rows_by_key(
        docs,
        store(mixture.schedule.select(*sort_cols, "key")),
        CONTENT_COLUMNS,
        spread=sort_cols,
    )
    partitioned = rows.repartitionById(
        get_shuffle_partitions(docs), col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions(*sort_cols).select("doc.*")
