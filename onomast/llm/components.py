"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given undirected edges `a`, `b`, return each non-root `node` with its `root`, the component's smallest node.

    Edges are directed from a node to a smaller neighbor (`peer`). Each iteration preserves the components and
    shortens their paths without increasing the edge count, until every node points only to its root. Minimums are
    aggregated map-side before the shuffle and joined back with a salted join, so nodes can have any degree.
    """
    directed_edges = undirected_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer")
    )
    edges = materialize(directed_edges.where(F.col("node") != F.col("peer")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("peer", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest peer of its current peer, if there is one."""
    with_peer_min = skew_safe_lookup(
        edges,
        _min_neighbors(edges).withColumnRenamed("node", "peer"),
        "peer",
        spread_by="node",
    )
    return with_peer_min.select("node", F.coalesce("lowest", "peer").alias("peer"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest peer, and connect its other peers to that peer instead."""
    with_node_min = skew_safe_lookup(
        edges, _min_neighbors(edges), "node", spread_by="peer"
    )
    node = F.when(F.col("peer") == F.col("lowest"), F.col("node")).otherwise(
        F.col("peer")
    )
    return with_node_min.select(
        node.alias("node"), F.col("lowest").alias("peer")
    ).distinct()


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "peer")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("side") == 0) & (F.col("edges") > 1)).count() == 0
