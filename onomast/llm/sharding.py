"""Shards of nearly equal size that keep similar documents together: the leaves of a k-d tree over their metadata.

All nodes of a level are split at once, each along its widest dimension at the exact median by bytes. A median
is found by narrowing histograms, so the rows are neither sorted nor shuffled while the tree grows. Everything
runs in built-in functions, and what is collected is one row per node of the tree.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from onomast.llm.frames import window_prefix_sum, empty_if_null
from onomast.operators.frames import with_row_number
from onomast.session import materialize, materialize_result, scratch_scope

TARGET_BYTES = 1024**3
DIMENSIONS = ("source", "lang", "size")
ID_BYTES = 8
_NUM_BINS = 4096
# The bits of a sort key: the place along the dimension, then hashes of the text and of the id to break ties.
_PLACE_BITS, _TEXT_BITS, _ID_BITS = 24, 22, 16
_MAX_SORT_KEY = (1 << _PLACE_BITS + _TEXT_BITS + _ID_BITS) - 1
_MAX_COORDINATE = 1e300


@dataclass(frozen=True)
class Split:
    """A node, named by its first shard. Keys above `cut` go to the node that is `lower_shards` further on."""

    dimension: int
    low: float
    width: float
    lower_shards: int
    cut: int = _MAX_SORT_KEY


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Per row: `doc_id`, the `carry` columns, `size`, `shard`, and `slot`, its place by id in the shard from 0.

    A size is the text's UTF-8 bytes (null has none) plus 8. Nodes are split until the leaves reach `target_bytes`,
    or number `shards` if that is given; a node with an odd number of leaves is cut just beside its median. Shards
    differ from their mean by about one document, so some are empty if documents are few or very long.

    `dimensions` name columns of `docs`, or `size`. Numbers keep their order, with null and NaN first; other
    values, null among them, are only kept together. Ties are broken by text and then by id, so equal texts with
    equal metadata share a shard unless a cut has to pass through them. Rows that are equal in id as well share
    a shard and get a slot each. Null ids take the last slots, and an empty table gives an empty result.
    """
    points = _build_points(docs, dimensions, F.struct("doc_id", *carry))
    order = [F.asc_nulls_last("row.doc_id"), "text_hash", "place"]

    def assign() -> DataFrame:
        _, placed = _build_kd_tree(points, len(dimensions), target_bytes, shards)
        numbered = with_row_number(placed, ["shard"], order, "slot")
        return numbered.select(
            "row.*", "size", "shard", (F.col("slot") - 1).alias("slot")
        )

    return materialize_result(docs.sparkSession, assign)


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> None:
    """Write the rows of `docs` by id to one Parquet folder `shard=N` for each shard of `assign_shards`.

    Rows find their way down the tree without a join and are shuffled once, to one task for each shard. A column
    `shard` is replaced. Every row is written whole, with its nulls and as often as it is given. Null ids come last,
    equal ids go by their text's hash, and an empty table leaves a folder without shards.
    """
    points = _build_points(
        docs,
        dimensions,
        F.struct(*(docs[f"`{name}`"] for name in docs.drop("shard").columns)),
    )
    with scratch_scope(docs.sparkSession):
        levels, _ = _build_kd_tree(
            points.drop("row"), len(dimensions), target_bytes, shards
        )
    for depth, splits in enumerate(levels):
        points = _route_to_children(points, splits, depth)
    last = max(
        (
            node + split.lower_shards
            for splits in levels
            for node, split in splits.items()
        ),
        default=0,
    )
    dealt = points.repartitionById(last + 1, "shard")
    ordered = dealt.sortWithinPartitions(
        "shard", F.asc_nulls_last("row.doc_id"), "text_hash"
    )
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def _build_points(docs: DataFrame, dimensions: Sequence[str], row: Column) -> DataFrame:
    size = F.octet_length(empty_if_null("text")).cast("long") + ID_BYTES

    def coordinate(name: str) -> Column:
        if name == "size":
            return F.log(size)
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.xxhash64(docs[name]).cast("double")
        number = docs[name].cast("double")
        return F.when(F.abs(number) <= _MAX_COORDINATE, number).when(
            ~F.isnan(number), F.signum(number) * _MAX_COORDINATE
        )

    return docs.select(
        row.alias("row"),
        size.alias("size"),
        F.array(*map(coordinate, dimensions)).alias("place"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.lit(0).alias("shard"),
    )


def _build_kd_tree(
    points: DataFrame, n_dimensions: int, target_bytes: int, shards: int | None
) -> tuple[list[dict[int, Split]], DataFrame]:
    """The splits of each level by node, and the points in their leaves."""
    points = materialize(points)
    boxes = _compute_bounding_boxes(points, n_dimensions)
    if not boxes:
        return [], points
    root, levels = boxes[0], []
    leaves = {0: shards or math.ceil(root.size / target_bytes)}
    while open_nodes := [node for node in boxes if leaves[node] > 1]:
        splits = {
            node: _split_widest_dimension(boxes[node], root, leaves[node] // 2)
            for node in open_nodes
        }
        goals = {
            node: boxes[node].size * splits[node].lower_shards // leaves[node]
            for node in open_nodes
        }
        cuts = _find_weighted_cuts(
            points.select("shard", "size", _sort_key(splits, len(levels)).alias("key")),
            goals,
        )
        splits = {
            node: replace(split, cut=cuts[node]) for node, split in splits.items()
        }
        points = materialize(_route_to_children(points, splits, len(levels)))
        levels.append(splits)
        for node, split in splits.items():
            leaves[node + split.lower_shards] = leaves[node] - split.lower_shards
            leaves[node] = split.lower_shards
        boxes = (
            _compute_bounding_boxes(points, n_dimensions)
            if max(leaves.values()) > 1
            else {}
        )
    return levels, points


def _compute_bounding_boxes(points: DataFrame, n_dimensions: int) -> dict[int, Row]:
    """For each node that has points: their `size`, and the `low` end and `width` of each dimension."""
    axes = [F.col("place")[dimension] for dimension in range(n_dimensions)]
    boxes = points.groupBy("shard").agg(
        F.sum("size").alias("size"),
        F.array(*(F.coalesce(F.min(axis), F.lit(0.0)) for axis in axes)).alias("low"),
        F.array(
            *(F.coalesce(F.max(axis) - F.min(axis), F.lit(0.0)) for axis in axes)
        ).alias("width"),
    )
    return {box.shard: box for box in boxes.collect()}


def _split_widest_dimension(box: Row, root: Row, lower_shards: int) -> Split:
    """Widths are compared as shares of the root's, so units do not matter. The first of equals is taken."""
    shares = [
        width / whole if whole else 0.0 for width, whole in zip(box.width, root.width)
    ]
    dimension = shares.index(max(shares))
    return Split(dimension, box.low[dimension], box.width[dimension], lower_shards)


def _find_weighted_cuts(keyed: DataFrame, goals: Mapping[int, int]) -> dict[int, int]:
    """For each node, the key up to which its sizes come closest to its goal.

    A pass sums the sizes in equal bins of a range of keys. The bin in which the goal is passed is the next range,
    until it holds a single key.
    """
    cuts = {}
    ranges = {
        node: {"first": 0, "last": _MAX_SORT_KEY, "goal": goal}
        for node, goal in goals.items()
    }
    while ranges:
        own = _lookup_by_node(ranges, "first bigint, last bigint, goal bigint")
        bin_width = (
            F.call_function("div", own["last"] - own["first"], F.lit(_NUM_BINS)) + 1
        )
        bins = (
            keyed.where(F.col("key").between(own["first"], own["last"]))
            .groupBy(
                "shard",
                F.call_function("div", F.col("key") - own["first"], bin_width).alias(
                    "bin"
                ),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("key").alias("first"),
                F.max("key").alias("last"),
            )
            .withColumn(
                "goal", own["goal"] - window_prefix_sum("size", ["shard"], ["bin"])
            )
        )
        ranges = {}
        for found in bins.where(
            (F.col("goal") >= 0) & (F.col("goal") < F.col("size"))
        ).collect():
            if found.first < found.last:
                ranges[found.shard] = {
                    "first": found.first,
                    "last": found.last,
                    "goal": found.goal,
                }
            else:
                cuts[found.shard] = (
                    found.first if 2 * found.goal >= found.size else found.first - 1
                )
    return cuts


def _route_to_children(
    points: DataFrame, splits: Mapping[int, Split], depth: int
) -> DataFrame:
    split = _lookup_node_split(splits)
    step = F.when(
        _sort_key(splits, depth) > split["cut"], split["lower_shards"]
    ).otherwise(0)
    return points.withColumn("shard", F.col("shard") + step)


def _sort_key(splits: Mapping[int, Split], depth: int) -> Column:
    split = _lookup_node_split(splits)
    share = F.try_divide(
        F.get("place", split["dimension"]) - split["low"], split["width"]
    )
    key = F.coalesce(F.floor(share * ((1 << _PLACE_BITS) - 2)) + 1, F.lit(0))
    for tie_break, bits in (("text_hash", _TEXT_BITS), ("id_hash", _ID_BITS)):
        key = F.shiftleft(key, bits) + F.shiftrightunsigned(
            F.xxhash64(tie_break, F.lit(depth)), 64 - bits
        )
    return key


def _lookup_node_split(splits: Mapping[int, Split]) -> Column:
    fields = "dimension int, low double, width double, lower_shards int, cut bigint"
    return _lookup_by_node(
        {node: asdict(split) for node, split in splits.items()}, fields
    )


def _lookup_by_node(values: Mapping[int, dict], fields: str) -> Column:
    """The value for the row's node, or null, from a constant array that has at most one entry per shard."""
    table = json.dumps([values.get(node) for node in range(max(values) + 1)])
    return F.get(F.from_json(F.lit(table), f"array<struct<{fields}>>"), F.col("shard"))
