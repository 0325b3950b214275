"""Clustering of segments into peer groups by channel mix."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    from_json,
    inline,
    rint,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from spendcurve.functions.columns import clip_non_negative
from spendcurve.functions.money import money_sum
from spendcurve.operators.skew import attach, running_totals
from spendcurve.sources.outputs import run_concurrently
from spendcurve.sources.workspace import materialize

# Shares are rounded to 1 / SHARE_ROUNDING_SCALE so that near-identical mixes compare equal.
SHARE_ROUNDING_SCALE = 1e12


def channel_mixes(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each segment's spend ``mix``: sorted (place, share) pairs for its active channels.

    ``place`` is the channel's zero-based index across the whole table, ordered by name. Channel
    totals that are negative after credits count as 0. Segments with no spend are omitted.
    """
    totals = facts.groupBy(*by, "channel").agg(money_sum("cost").alias("spend"))
    totals = materialize(totals.filter("spend > 0"))
    channel_positions = running_totals(
        totals.select("channel").distinct(), [], ["channel"]
    )
    channel_idx = (col("position") - 1).cast("int").alias("place")
    segments = (
        attach(totals, channel_positions, ["channel"], spread=by)
        .groupBy(*by)
        .agg(
            sort_array(collect_list(struct(channel_idx, "spend"))).alias("spends"),
            money_sum("spend").alias("total"),
        )
    )

    def to_share(entry: Column) -> Column:
        rounded = (
            rint(entry["spend"] / col("total") * SHARE_ROUNDING_SCALE)
            / SHARE_ROUNDING_SCALE
        )
        return struct(entry["place"].alias("place"), rounded.alias("share"))

    mix = F.filter(transform("spends", to_share), lambda entry: entry["share"] > 0)
    return segments.select(*by, mix.alias("mix"))


def _to_sparse_vector(size: int) -> Column:
    """Convert ``mix`` to a sparse MLlib vector via JSON, the only way to avoid a Python UDF."""
    fields = f"'type', 0, 'size', {size}, 'indices', mix.place, 'values', mix.share"
    vector_json = to_json(struct(expr(f"named_struct({fields})").alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit_best_kmeans(
    features: DataFrame, k: int, n_starts: int, seed: int
) -> KMeansModel:
    """Fit ``n_starts`` k-means models and select by fewest empty clusters, then lowest cost."""
    estimators = (
        KMeans(k=k, seed=seed + i, initSteps=5, maxIter=200, tol=1e-5)
        for i in range(n_starts)
    )
    models = run_concurrently(
        features.sparkSession, [partial(kmeans.fit, features) for kmeans in estimators]
    )
    return min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )


def cluster_mixes(
    mixes: DataFrame, by: Sequence[str], k: int, *, n_starts: int = 4, seed: int = 0
) -> DataFrame:
    """Return each segment's cluster_no (consecutive from 0) and distance to the cluster centroid.

    If there are at most ``k`` distinct mixes, each forms its own cluster. Mixes stay sparse, so the
    work per segment scales with its number of active channels.
    """
    mixes = materialize(mixes.sortWithinPartitions(*by))
    n_mixes, max_channel_idx = mixes.agg(
        count_distinct("mix"), F.max(array_max("mix.place"))
    ).first()
    if n_mixes <= k:
        labelled = mixes.withColumn("label", xxhash64("mix"))
    else:
        features = materialize(
            mixes.withColumn("features", _to_sparse_vector(max_channel_idx + 1))
        )
        model = _fit_best_kmeans(features, k, n_starts, seed)
        labelled = model.transform(features).withColumnRenamed("prediction", "label")
    labelled = materialize(labelled.select(*by, "label", "mix"))

    shares = labelled.select(*by, "label", inline("mix"))
    cluster_sizes = labelled.groupBy("label").agg(
        count("*").alias("n"), F.min(struct(*by)).alias("first")
    )
    share_sums = shares.groupBy("label", "place").agg(F.sum("share").alias("sum"))
    centroids = attach(
        share_sums, cluster_sizes, ["label"], ["place"], size=k
    ).selectExpr("*", "sum / n AS mean")
    # There are at most k clusters, so an unpartitioned window is safe.
    clusters = centroids.groupBy("label", "first").agg(
        F.sum(F.pow("mean", 2)).alias("squared_length"),
        count("*").alias("n_places"),
        (row_number().over(Window.orderBy("first")) - 1).alias("cluster_no"),
    )
    members = (
        attach(
            shares,
            centroids.select("label", "place", "mean"),
            ["label", "place"],
            spread=by,
        )
        .groupBy(*by, "label")
        .agg(
            F.sum(F.pow(col("share") - col("mean"), 2)).alias("on_own_places"),
            F.sum(F.pow("mean", 2)).alias("covered"),
            count("*").alias("n_own_places"),
        )
    )
    inactive_sq_dist = clip_non_negative(
        expr("IF(n_own_places < n_places, squared_length - covered, 0)")
    )
    distance = sqrt(col("on_own_places") + inactive_sq_dist).alias("distance")
    return attach(members, clusters, ["label"], by, size=k).select(
        *by, "cluster_no", distance
    )
