"""Traverse paths of any length in graphs where each node has at most one successor.

Pointer jumping doubles the hop length on every iteration, so a chain of n steps takes about log2(n) joins, not n.
A node may have any number of incoming edges.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.operators.frames import union_all
from onomast.operators.joins import skew_safe_lookup
from onomast.session import run_in_parallel, materialize


def traverse_chains(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `node` reachable from each distinct `start`, with the minimum number of `steps` to reach it.

    `links` has one row per existing `node`, with its `successor`. A traversal stops when the successor is null
    or does not exist, or when it detects a cycle.
    """
    nodes = links.select("node")
    visited = (
        start_nodes.distinct()
        .selectExpr("start", "start AS node", "0 AS steps")
        .join(nodes, "node", "left_semi")
    )
    jumps = _extend_links(links, nodes.selectExpr("node", "node AS successor"))
    stride, finished = 1, []
    while True:
        outgoing = skew_safe_lookup(visited, jumps, "node", spread_by="start").where(
            "successor IS NOT NULL"
        )
        next_nodes = outgoing.selectExpr(
            "start", "successor AS node", f"steps + {stride} AS steps"
        )
        reached = (
            visited.unionByName(next_nodes)
            .groupBy("start", "node")
            .agg(F.min("steps").alias("steps"))
        )
        next_jumps = _extend_links(jumps, jumps)
        reached, jumps = run_in_parallel(
            links.sparkSession,
            partial(materialize, reached),
            partial(materialize, next_jumps),
        )
        stride *= 2
        # A traversal stays active only if its last step found a new node. The rest skip further iterations.
        active_starts = reached.where(F.col("steps") == stride - 1).select("start")
        if active_starts.isEmpty():
            return union_all([reached, *finished])
        finished.append(reached.join(active_starts, "start", "left_anti"))
        visited = reached.join(active_starts, "start", "left_semi")


def _extend_links(links: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend each link by the jump that starts at its successor, dropping links with no such jump."""
    next_hops = jumps.selectExpr("node AS successor", "successor AS beyond")
    extended = skew_safe_lookup(
        links.where("successor IS NOT NULL"), next_hops, "successor", spread_by="node"
    )
    return extended.where("beyond IS NOT NULL").selectExpr(
        "node", "beyond AS successor"
    )


def find_roots(forest: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given its `parent`. A root is its own parent."""
    paths = forest.selectExpr(
        "node",
        "parent AS root",
        "int(node <> parent) AS depth",
        "node = parent AS done",
    )
    while True:
        ancestors = paths.selectExpr(
            "node AS root", "root AS higher", "depth AS rest", "done AS arrived"
        )
        joined = skew_safe_lookup(
            paths.where("NOT done"), ancestors, "root", spread_by="node"
        )
        extended = joined.selectExpr(
            "node", "higher AS root", "depth + rest AS depth", "arrived AS done"
        )
        paths = materialize(paths.where("done").unionByName(extended))
        if paths.where("NOT done").isEmpty():
            return paths.drop("done")
