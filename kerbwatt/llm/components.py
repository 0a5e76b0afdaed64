"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import materialize


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame, how: str) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(F.min("other").alias("least"))
    return lookup(edges, min_neighbours.hint("merge"), ["node"], how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    return _with_min_neighbour(reversed_edges, edges, "left").selectExpr(
        "other AS node", "coalesce(least, node) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, edges, "inner").selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_leaf)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf AND n > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. The iteration count is logarithmic in the size of the largest
    component. No step collects a node's neighbours into a list, so there is no limit on degree.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
