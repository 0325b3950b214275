"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from spendcurve.operators.skew import join_summary
from spendcurve.sources.workspace import store


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least("node", F.min("root")).alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller id has no other edge."""
    violates_star = (F.min("root") < col("node")) & (count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("node").agg(violates_star.alias("tangled"))
    return nodes.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) rows mapping each connected node to the smallest id in its component.

    ``edges`` has two columns of node ids. A root has no row of its own. Each iteration uses
    aggregations and joins, so no task collects a whole component, and is materialized, so a lost
    executor costs at most one iteration.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = edges.select(*endpoints)
    while True:
        edges = store(edges.filter("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        # Large-star links a node's larger neighbours to its minimum neighbour; small-star then
        # does the same for its smaller neighbours and the node itself.
        min_neighbours = _min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
            "node", "root"
        )
        edges = join_summary(edges, min_neighbours, ["root"]).selectExpr(
            "node", "lowest AS root"
        )
        edges = join_summary(edges, _min_neighbours(edges), ["node"]).select(
            explode(array("node", "root")).alias("node"), col("lowest").alias("root")
        )
