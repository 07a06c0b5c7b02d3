"""Exact Jaccard similarity join on word shingles, using prefix signatures to generate candidates for verification.

Identical sets are deduplicated before the join. Each remaining set is grouped by its anchor, the candidate with the
highest `commonness`, so that near-duplicates land in the same tiles. Tiles that share a signature are paired, and
each pair verifies its candidates and emits a spanning forest of links instead of all matches. If an anchor's group
exceeds one tile, its sets are first verified against the anchor. Those that match need not be compared with each
other, so the cost of a large near-duplicate cluster is linear in its size.

Shingles are compared by 64-bit hash, so for two texts of n shingles a collision causes a miscounted overlap with
probability n^2 / 2^64.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.llm.components import connected_components
from onomast.llm.prefixes import JaccardConfig, summarize_shingle_sets
from onomast.llm.tasks import map_groups
from onomast.operators.frames import broadcast_if_small, get_shuffle_partitions
from onomast.operators.joins import join_in_cells, skew_safe_lookup
from onomast.session import materialize, materialize_result

# Even a small set counts as 1 / _SETS_PER_TILE of a tile, which bounds the comparisons per tile pair.
_SETS_PER_TILE = 1024
_COLUMNS_PER_STEP = 2048
_LINK_SCHEMA = pa.schema(dict.fromkeys(("a", "b", "intersection", "union"), pa.int64()))


class JaccardJoinResult(NamedTuple):
    """Output of `jaccard_join`.

    `documents` has one row per input row: `doc_id`, `n_shingles`, `copy_of` (the smallest id with an identical
    shingle set) and `component_id`. `links` has pairs of `copy_of` ids, `a` and `b`, with their `intersection` and
    `union` sizes. It contains enough verified pairs to connect every component, not every similar pair.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, resemblance: JaccardConfig = JaccardConfig()
) -> JaccardJoinResult:
    """Link near-duplicate documents. `component_id` is the smallest id in each connected component.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null, empty and blank
    texts have no shingles and are never linked. The similarity threshold is inclusive. Duplicate rows get the same
    result, but sharing an id does not by itself link rows. A null id is chosen as the smallest only if there is no
    non-null id. Empty input gives empty results.
    """
    summary_df = materialize(
        summarize_shingle_sets(docs, resemblance).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    by_set_key = summary_df.where(F.col("set_key").isNotNull()).groupBy("set_key")
    copies_df = by_set_key.agg(
        F.min("row").alias("node"),
        F.min("doc_id").alias("copy_of"),
        F.count("*").alias("copies"),
    )
    nodes_df = skew_safe_lookup(
        summary_df,
        materialize(copies_df.where(F.col("copies") > 1)),
        "set_key",
        spread_by="row",
    ).withColumns(
        {"node": F.coalesce("node", "row"), "copy_of": F.coalesce("copy_of", "doc_id")}
    )
    sets_df = nodes_df.where(
        (F.col("node") == F.col("row")) & F.col("commonness").isNotNull()
    )
    links_df = materialize_result(
        docs.sparkSession, lambda: _find_verified_links(sets_df, resemblance)
    )
    roots_df = materialize_result(
        docs.sparkSession, lambda: connected_components(links_df)
    )

    def with_root(df: DataFrame) -> DataFrame:
        return skew_safe_lookup(df, roots_df, "node", spread_by="row").withColumn(
            "root", F.coalesce("root", "node")
        )

    min_ids_df = materialize(
        with_root(sets_df).groupBy("root").agg(F.min("copy_of").alias("smallest"))
    )
    documents_df = skew_safe_lookup(
        with_root(nodes_df), min_ids_df, "root", spread_by="row"
    ).select(
        "doc_id",
        "n_shingles",
        "copy_of",
        F.coalesce("smallest", "copy_of").alias("component_id"),
    )
    for endpoint, other_endpoint in ("ab", "ba"):
        resolved_df = skew_safe_lookup(
            links_df,
            sets_df.select(F.col("node").alias(endpoint), "copy_of"),
            endpoint,
            spread_by=other_endpoint,
        )
        links_df = resolved_df.withColumn(endpoint, F.col("copy_of")).select(
            *_LINK_SCHEMA.names
        )
    return JaccardJoinResult(documents_df, links_df)


def _find_verified_links(sets_df: DataFrame, resemblance: JaccardConfig) -> DataFrame:
    """Return links between distinct sets that form the same connected components as the full similarity graph."""
    weight = F.greatest(
        "n_shingles", F.lit(resemblance.tile_shingles // _SETS_PER_TILE)
    ).alias("weight")
    postings_df = sets_df.select(
        "node", "commonness", weight, F.explode("signatures").alias("signature")
    )
    most_common = F.max(F.struct("commonness", "node"))
    heads_df = postings_df.groupBy("signature").agg(
        most_common.alias("head"), F.count("*").alias("n")
    )
    candidates_df = skew_safe_lookup(
        postings_df,
        materialize(heads_df.where(F.col("n") > 1).drop("n")),
        "signature",
        spread_by="node",
    )
    candidates_df = materialize(
        candidates_df.where(F.col("head").isNotNull()).drop("commonness")
    )
    anchored_df = materialize(
        candidates_df.groupBy("node", "weight").agg(F.max("head").node.alias("anchor"))
    )

    star_links_df = materialize(
        _link_to_skewed_anchors(sets_df, anchored_df, resemblance)
    )
    star_nodes_df = star_links_df.select(
        F.col("a").alias("node"), F.lit(True).alias("in_star")
    )
    group_key = F.struct("anchor", F.col("in_star").isNotNull().alias("in_star")).alias(
        "group"
    )
    grouped_df = materialize(
        anchored_df.join(star_nodes_df, "node", "left").select(
            "node", "weight", group_key
        )
    )
    assignments_df = broadcast_if_small(
        materialize(_assign_tile_pairs(grouped_df, candidates_df, resemblance))
    )
    assigned_df = sets_df.join(assignments_df, "node").select(
        "pair", "side", "node", "n_shingles", "signatures", "shared"
    )
    by_tile_pair = assigned_df.repartition(
        get_shuffle_partitions(sets_df), "pair"
    ).groupBy("pair")
    return map_groups(
        by_tile_pair, partial(_join_tiles, resemblance=resemblance), _LINK_SCHEMA
    ).union(star_links_df.where("a <> b"))


def _link_to_skewed_anchors(
    sets_df: DataFrame, anchored_df: DataFrame, resemblance: JaccardConfig
) -> DataFrame:
    """Return verified links from sets `a` to their anchor `b`, including self-links, for groups larger than a tile."""
    totals_df = anchored_df.groupBy(F.col("anchor").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    skewed_df = sets_df.join(
        totals_df.where(F.col("weight") > resemblance.tile_shingles),
        "node",
        "left_semi",
    )
    anchors_df = materialize(
        skewed_df.select(
            F.col("node").alias("anchor"), F.struct("n_shingles", "shared").alias("its")
        )
    )
    flagged_df = skew_safe_lookup(
        anchored_df,
        anchors_df.select("anchor", F.lit(True).alias("crowded")),
        "anchor",
        spread_by="node",
    )
    members_df = sets_df.join(broadcast_if_small(flagged_df.where("crowded")), "node")
    intersection = F.size(F.array_intersect("shared", "its.shared")).cast("long")
    candidates_df = skew_safe_lookup(
        members_df, anchors_df, "anchor", spread_by="node"
    ).withColumn("intersection", intersection)
    intersection = F.col("intersection")
    size = F.col("n_shingles")
    anchor_size = F.col("its.n_shingles")
    verified_df = candidates_df.where(
        resemblance.links(intersection, size, anchor_size)
    )
    return verified_df.select(
        "node", "anchor", intersection, size + anchor_size - intersection
    ).toDF(*_LINK_SCHEMA.names)


def _assign_tile_pairs(
    grouped_df: DataFrame, postings_df: DataFrame, resemblance: JaccardConfig
) -> DataFrame:
    """Assign each `node` to a `side` of every tile `pair` to compare. A tile paired with itself has only one side."""
    n_tiles = F.ceil(F.sum("weight") / resemblance.tile_shingles)
    tile_counts_df = materialize(
        grouped_df.groupBy("group").agg(F.least(n_tiles, F.count("*")).alias("tiles"))
    )
    group_with_tiles = F.struct("group.*", "tiles").alias("group")
    node_groups_df = skew_safe_lookup(
        grouped_df, tile_counts_df, "group", spread_by="node"
    ).select("node", group_with_tiles)
    signatures_df = materialize(
        postings_df.join(broadcast_if_small(node_groups_df), "node")
        .select("signature", "group")
        .distinct()
    )
    group_pairs_df = join_in_cells(
        signatures_df.toDF("signature", "left"),
        signatures_df.toDF("signature", "right"),
        "signature",
    )
    pairs_df = (
        group_pairs_df.where("left < right OR left = right AND NOT left.in_star")
        .select("left", "right")
        .distinct()
    )

    def build_tile_key(group_col: str, tile_index: Column) -> Column:
        return F.struct(
            f"{group_col}.anchor", f"{group_col}.in_star", tile_index.alias("number")
        )

    def explode_tiles(group_col: str) -> Column:
        return F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col(f"{group_col}.tiles") - 1),
                partial(build_tile_key, group_col),
            )
        )

    pairs_df = pairs_df.withColumn("left", explode_tiles("left")).repartition(
        "left", "right"
    )
    pairs_df = pairs_df.withColumn("right", explode_tiles("right"))
    side_and_tile = F.posexplode(F.array_distinct(F.array("left", "right"))).alias(
        "side", "tile"
    )
    sides_df = pairs_df.where("left <= right").select(
        F.struct("left", "right").alias("pair"), side_and_tile
    )
    members_df = node_groups_df.select(
        "node",
        build_tile_key("group", F.pmod(F.xxhash64("node"), "group.tiles")).alias(
            "tile"
        ),
    )
    return sides_df.join(members_df, "tile").drop("tile")


def _join_tiles(seated: pa.Table, resemblance: JaccardConfig) -> pa.Table:
    """Verify the candidates within one tile or between two tiles, and return a spanning forest of the links."""
    left, right = (seated.filter(pc.equal(seated["side"], side)) for side in (0, 1))
    pair = seated["pair"][0]
    right = left if pair["left"] == pair["right"] else right
    candidates = _intersection_sizes(left["signatures"], right["signatures"]) > 0
    candidates = np.triu(candidates, 1) if right is left else candidates
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left.filter(row_mask)
    right = right.filter(column_mask)
    a, b = np.nonzero(candidates[row_mask][:, column_mask])
    intersections = _intersection_sizes(left["shared"], right["shared"])[a, b]
    a_sizes = left["n_shingles"].to_numpy()[a]
    b_sizes = right["n_shingles"].to_numpy()[b]
    links = np.stack(
        [
            left["node"].to_numpy()[a],
            right["node"].to_numpy()[b],
            intersections,
            a_sizes + b_sizes - intersections,
        ]
    )
    links = links[:, resemblance.links(intersections, a_sizes, b_sizes)]
    return pa.table(list(links[:, _spanning_forest(links[:2])]), schema=_LINK_SCHEMA)


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute the intersection size of every left list with every right list by multiplying incidence matrices."""
    sides = [lists.combine_chunks() for lists in (left, right)]
    values = [lists.flatten().to_numpy() for lists in sides]
    distinct, codes = np.unique(np.concatenate(values), return_inverse=True)
    codes = np.split(codes, [len(values[0])])
    in_both = np.logical_and(
        *(np.bincount(side_codes, minlength=len(distinct)) for side_codes in codes)
    )
    code_to_column = np.where(in_both, np.cumsum(in_both) - 1, -1)
    entries = [
        (lists.value_parent_indices().to_numpy(), code_to_column[side_codes])
        for lists, side_codes in zip(sides, codes)
    ]
    overlaps = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, in_both.sum(), _COLUMNS_PER_STEP):
        width = min(_COLUMNS_PER_STEP, in_both.sum() - start)
        matrices = [np.zeros((len(lists), width), dtype=np.float32) for lists in sides]
        for matrix, (rows, columns) in zip(matrices, entries):
            in_block = (columns >= start) & (columns < start + width)
            matrix[rows[in_block], columns[in_block] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _spanning_forest(endpoints: np.ndarray) -> np.ndarray:
    """Return the indices of edges that form a spanning forest, using Boruvka's algorithm (1926)."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    endpoints, edges, forest_edges = (
        node_indices.reshape(2, -1),
        np.arange(endpoints.shape[1]),
        [np.empty(0, np.int64)],
    )
    while edges.size:
        first_edge = np.full(len(nodes), len(edges))
        for endpoint in endpoints:
            np.minimum.at(first_edge, endpoint, np.arange(len(edges)))
        trees = np.flatnonzero(first_edge < len(edges))
        forest_edges.append(edges[np.unique(first_edge[trees])])
        # Merge each tree along its first edge. If two trees pick the same edge, the lower id remains the root.
        node_ids = np.arange(len(nodes))
        roots = np.arange(len(nodes))
        roots[trees] = endpoints[:, first_edge[trees]].sum(axis=0) - trees
        roots = np.where(
            (roots[roots] == node_ids) & (node_ids < roots), node_ids, roots
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_cross_edge = roots[endpoints[0]] != roots[endpoints[1]]
        endpoints = roots[endpoints[:, is_cross_edge]]
        edges = edges[is_cross_edge]
    return np.concatenate(forest_edges)
