"""Joint budget allocation across segments that share each channel's limited supply.

Each channel's supply constraint has a *shadow price*. For fixed prices the problem separates into
one water-filling problem per segment, so Spark solves them all in one pass and aggregates demand
and its derivatives. A damped Newton step on those aggregates updates the prices (dual
decomposition; Boyd and Vandenberghe, *Convex Optimization*, chapter 5). Any price vector also gives
an upper bound on the optimal revenue, so the solver stops on the duality gap rather than after a
fixed number of passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from spendcurve.functions.columns import coalesce_zero
from spendcurve.functions.response import budget_tolerance, incremental_revenue
from spendcurve.modelling.ridge import solve_nonnegative
from spendcurve.operators.skew import (
    MAX_BROADCAST_KEYS,
    attach,
    join_segments,
    running_totals,
)
from spendcurve.sources.workspace import materialize

log = logging.getLogger(__name__)

TOO_MANY_CHANNELS = "too_many_channels"
ACCURACY_NOT_REACHED = "accuracy_not_reached"
LIMIT_EXCEEDED = "limit_exceeded"

# The Newton step includes cross-price effects for this many channels, taking those with the most
# bidders.
COUPLED_CHANNELS = 256
# Each pass tries steps with these multiples of the last successful damping.
DAMPING_FACTORS = (0.01, 0.1, 1.0, 10.0)
MAX_PASSES = 200


class _Demand(NamedTuple):
    """Demand at given prices, summed over segments per channel and per pair of coupled channels."""

    surplus: np.ndarray
    spend: np.ndarray
    revenue: np.ndarray
    slope: np.ndarray
    substitution: np.ndarray


class _PriceTrial(NamedTuple):
    """A price vector with its demand and revenue bounds.

    ``upper`` bounds the revenue of any feasible plan. ``lower`` bounds the revenue of the plan at
    these prices after it is scaled down to the available supply.
    """

    prices: np.ndarray
    demand: _Demand
    upper: float
    lower: float


def _solve_optimal_spends(
    batch: pa.RecordBatch, prices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Solve each segment's budget allocation at the given channel prices.

    Returns the segment index, channel index, coef and optimal spend of each bid, and the dual
    variable of each segment's budget constraint. Spend is convex and decreasing in that variable,
    so Newton's method cannot overshoot when started from below.
    """
    bids = batch["bids"]
    budgets = batch["budget"].to_numpy()
    segment_idx = bids.value_parent_indices().to_numpy()
    channel_idx, coefs = (
        bids.flatten().field(name).to_numpy() for name in ("place", "coef")
    )
    duals = np.zeros(len(batch))
    np.maximum.at(
        duals, segment_idx, coefs / (1 + budgets[segment_idx]) - prices[channel_idx]
    )
    while True:
        spends = np.maximum(coefs / (duals[segment_idx] + prices[channel_idx]) - 1, 0)
        totals = np.bincount(segment_idx, spends)
        slopes = np.bincount(
            segment_idx, (spends > 0) * (1 + spends) / coefs * (1 + spends)
        )
        next_duals = duals + np.maximum(totals - budgets, 0) / np.where(
            slopes > 0, slopes, 1
        )
        if not (
            (next_duals > duals) & (totals - budgets > 1e-13 * (1 + budgets))
        ).any():
            spends *= (budgets / np.maximum(totals, budgets))[segment_idx]
            return segment_idx, channel_idx, coefs, spends, duals
        duals = next_duals


def _sum_demand(batch: pa.RecordBatch, prices: np.ndarray) -> np.ndarray:
    """Return the ``_Demand`` fields for a batch of segments as one flat array."""
    segment_idx, channel_idx, coefs, spends, duals = _solve_optimal_spends(
        batch, prices
    )
    revenues = coefs * np.log1p(spends)
    slopes = (spends > 0) * (1 + spends) / coefs * (1 + spends)
    # When a segment's budget is binding, a price rise in one channel shifts spend to its others.
    binding = (channel_idx < COUPLED_CHANNELS) & (duals[segment_idx] > 0) & (slopes > 0)
    scaled_slopes = np.zeros((len(batch), min(len(prices), COUPLED_CHANNELS)))
    scale = np.sqrt(np.bincount(segment_idx, slopes))[segment_idx[binding]]
    scaled_slopes[segment_idx[binding], channel_idx[binding]] = slopes[binding] / scale
    terms = (revenues - prices[channel_idx] * spends, spends, revenues, slopes)
    sums = [np.bincount(channel_idx, term, len(prices)) for term in terms]
    return np.concatenate([*sums, (scaled_slopes.T @ scaled_slopes).ravel()])


def _evaluate_prices(
    bidders: DataFrame, supply: np.ndarray, candidates: list[np.ndarray]
) -> list[_PriceTrial]:
    """Evaluate several candidate price vectors in one pass over all segments."""
    size = len(supply)
    n_coupled = min(len(supply), COUPLED_CHANNELS)
    shape = len(candidates), 4 * size + n_coupled**2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in filter(len, batches):
            totals += [_sum_demand(batch, prices) for prices in candidates]
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "term": totals[totals != 0]}
        )

    terms = bidders.select("budget", "bids").mapInArrow(
        sum_partition, "cell BIGINT, term DOUBLE"
    )
    flat_idx, sums = terms.groupBy("cell").sum("term").toArrow().columns
    totals, trials = np.zeros(shape), []
    totals.flat[flat_idx.to_numpy()] = sums.to_numpy()
    for prices, row in zip(candidates, totals):
        demand = _Demand(
            *row[: 4 * size].reshape(4, size), row[4 * size :].reshape(n_coupled, -1)
        )
        lower = demand.revenue @ (supply / np.maximum(demand.spend, supply))
        trials.append(
            _PriceTrial(prices, demand, demand.surplus.sum() + prices @ supply, lower)
        )
    return trials


def _newton_step(
    trial: _PriceTrial, supply: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Return the non-negative prices that would clear every channel under linearised demand."""
    slope = trial.demand.slope + damping
    excess = trial.demand.spend - supply
    prices = np.maximum(trial.prices + excess / slope, 0)
    coupled = slice(len(trial.demand.substitution))
    scale = np.sqrt(slope[coupled])
    hessian = (1 + 1e-12) * np.eye(len(scale)) - trial.demand.substitution / np.outer(
        scale, scale
    )
    rhs = hessian @ (trial.prices[coupled] * scale) + excess[coupled] / scale
    (scaled_prices,) = solve_nonnegative(
        hessian[None], rhs[None], 1e-15 * np.abs(rhs[None])
    )
    prices[coupled] = scaled_prices / scale
    return prices


def _solve_clearing_prices(
    bidders: DataFrame, supply: np.ndarray, base_slope: np.ndarray, tolerance: float
) -> _PriceTrial:
    """Minimise the upper bound until it is within ``tolerance`` of a feasible plan's revenue."""
    (best,), damping = _evaluate_prices(bidders, supply, [np.zeros(len(supply))]), 1.0
    for n_passes in range(1, MAX_PASSES):
        if not best.upper - best.lower > tolerance * best.lower:
            break
        dampings = [damping * factor for factor in DAMPING_FACTORS]
        candidates = [
            _newton_step(best, supply, value * base_slope) for value in dampings
        ]
        trials = _evaluate_prices(bidders, supply, candidates)
        # Near convergence the upper bounds differ only by rounding; break ties on the lower bound.
        threshold = min(trial.upper for trial in (best, *trials)) * (1 + 1e-13)
        accepted = [i for i, trial in enumerate(trials) if trial.upper <= threshold]
        if accepted:
            best_idx = max(accepted, key=lambda i: trials[i].lower)
            best, damping = trials[best_idx], max(dampings[best_idx], 1e-9)
        else:
            damping = min(damping * 1e3, 1e30)
    log.info("priced %d channels in %d passes", len(supply), n_passes)
    return best


def _allocate_at_prices(
    bidders: DataFrame, prices: np.ndarray, by: Sequence[str]
) -> DataFrame:
    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            segment_idx, channel_idx, _, spends, _ = _solve_optimal_spends(
                batch, prices
            )
            keys = {key: batch[key].take(segment_idx) for key in by}
            yield pa.record_batch(keys | {"place": channel_idx, "wanted": spends})

    schema = (
        bidders.select(*by)
        .schema.toNullable()
        .add("place", "long")
        .add("wanted", "double")
    )
    return bidders.mapInArrow(allocate_partition, schema)


def _exceeds_limits(plan: DataFrame, keys: Sequence[str]) -> bool:
    limit = F.sum("current_spend")
    violated = (F.sum("spend") - limit > budget_tolerance(limit)) | (F.min("spend") < 0)
    return not plan.groupBy(*keys).agg(violated.alias("over")).filter("over").isEmpty()


def allocate_shared_inventory(
    lines: DataFrame, by: Sequence[str], tolerance: float = 1e-6
) -> tuple[DataFrame, str | None]:
    """Add the ``spend`` that maximises revenue across all segments, and its ``total_revenue``.

    ``lines`` has a coef and a current_spend per segment and channel. Total spend per segment and
    per channel is capped at its current value. Returns the plan and a failure reason, which is None
    if the plan was verified to meet all limits and be within a relative ``tolerance`` of optimal.
    """
    lines = materialize(lines)
    total_spend = F.sum("current_spend")
    pos_coef = when(col("coef") > 0, col("coef"))
    channels = lines.groupBy("channel").agg(
        total_spend.alias("supply"),
        count(pos_coef).alias("n_bids"),
        F.sum(pos_coef).alias("coefs"),
    )
    ranked = running_totals(
        channels.filter("supply > 0 AND n_bids > 0"), [], [desc("n_bids"), "channel"]
    )
    channels = materialize(ranked.withColumn("place", col("position") - 1))
    n_channels = channels.count()
    zero_plan = lines.withColumns({"spend": lit(0.0), "total_revenue": lit(0.0)})
    if not 0 < n_channels <= MAX_BROADCAST_KEYS:
        return zero_plan, TOO_MANY_CHANNELS if n_channels else None

    bid = when(pos_coef.isNotNull() & isnotnull("place"), struct("place", "coef"))
    bidders = materialize(
        attach(
            lines,
            channels.select("channel", "place"),
            ["channel"],
            by,
            "left",
            size=n_channels,
        )
        .groupBy(*by)
        .agg(total_spend.alias("budget"), sort_array(collect_list(bid)).alias("bids"))
        .filter("budget > 0 AND size(bids) > 0")
    )
    base_slope = expr("(supply + n_bids) / coefs * (supply + n_bids)")
    stats = channels.select("place", "supply", base_slope).toArrow().sort_by("place")
    best = _solve_clearing_prices(
        bidders, stats[1].to_numpy(), stats[2].to_numpy(), tolerance / 2
    )

    requests = materialize(_allocate_at_prices(bidders, best.prices, by))
    demand = (
        requests.groupBy("place")
        .agg(F.sum("wanted").alias("demand"))
        .join(channels, "place")
    )
    allocations = attach(requests, demand, ["place"], by, size=n_channels).selectExpr(
        *by, "channel", "wanted * (supply / greatest(demand, supply)) AS spend"
    )
    plan = join_segments(lines, allocations, [*by, "channel"], "left")
    plan = materialize(plan.withColumn("spend", coalesce_zero("spend")))
    revenue = plan.agg(F.sum(incremental_revenue("coef", "spend"))).first()[0]
    plan = plan.withColumn("total_revenue", lit(revenue))
    if _exceeds_limits(plan, by) or _exceeds_limits(plan, ["channel"]):
        return plan, LIMIT_EXCEEDED
    return plan, (
        None if best.upper - revenue <= tolerance * revenue else ACCURACY_NOT_REACHED
    )
