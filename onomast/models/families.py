"""Spelling families: forenames grouped around their most popular form.

Neighbours (names at edit distance one) are found without a pairwise join. Each name is expanded into itself and
all its single-character deletions. Two names are neighbours if and only if deleting the same position makes them
equal, or one is a deletion variant of the other. The top-ranked neighbour is then a minimum over small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onomast.operators.chains import find_roots
from onomast.operators.frames import repartition_across_cores
from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize

SHA256_HEX_LENGTH = 64
# Generating deletion variants is quadratic in name length, so names longer than this are prefiltered.
LONG_NAME_LENGTH = 64


def build_spelling_families(facts: DataFrame) -> DataFrame:
    """Return each forename and gender with its `births`, `parent`, `family`, `depth` and `family_births`.

    The parent is the top-ranked among a name and its neighbours: most births, with ties broken by code point order.
    """
    totals = facts.groupBy("gender_id", "name").agg(F.sum("count").alias("births"))
    # Ids increase in sort order, so the top-ranked name of any set is the one with the smallest id.
    ranked = totals.orderBy(F.desc("births"), "name", "gender_id")
    names = materialize(ranked.withColumn("node", F.monotonically_increasing_id()))
    forest = materialize(_find_strongest_neighbours(names))
    members = names.join(find_roots(forest), "node")

    family_totals = members.groupBy("root").agg(F.sum("births").alias("family_births"))
    families = family_totals.join(
        names.selectExpr("node AS root", "name AS family"), "root"
    )
    parents = names.selectExpr("node AS parent", "name AS parent_name")
    with_parent = skew_safe_lookup(
        members.join(forest, "node"), parents, "parent", spread_by="node"
    )
    return skew_safe_lookup(
        with_parent, materialize(families), "root", spread_by="node"
    ).selectExpr(
        "gender_id",
        "name",
        "births",
        "parent_name AS parent",
        "family",
        "depth",
        "family_births",
    )


def _find_strongest_neighbours(names: DataFrame) -> DataFrame:
    """Return the `parent` of each `node`. A window partition holds at most one name per position and character."""
    deletion_pos, node = F.col("cut"), F.col("node")
    max_deletion_pos = F.when(F.col("isolated"), 0).otherwise(F.length("name"))
    flagged = repartition_across_cores(
        names.join(_find_isolated_long_names(names), "node", "left"), "node"
    )
    deletions = flagged.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), max_deletion_pos))
    )
    variant = F.when(deletion_pos == 0, F.col("name")).otherwise(
        F.overlay("name", F.lit(""), deletion_pos, 1)
    )
    # Hash long variants before the shuffle; otherwise a name of n characters would shuffle n * n characters.
    key = F.when(F.octet_length("rest") < SHA256_HEX_LENGTH, F.col("rest")).otherwise(
        F.sha2("rest", 256)
    )
    variants = deletions.withColumn("rest", variant).select(
        "node", "gender_id", "cut", key.alias("key")
    )

    variant_window = Window.partitionBy("gender_id", "key")
    best_same_length = F.min(node).over(
        variant_window.orderBy("cut").rangeBetween(0, 0)
    )
    best_shorter = F.min(F.when(deletion_pos == 0, node)).over(variant_window)
    best_node = F.when(deletion_pos == 0, F.min(node).over(variant_window)).otherwise(
        F.least(best_same_length, best_shorter)
    )
    candidates = variants.withColumn("parent", best_node).where(
        "cut = 0 OR parent < node"
    )
    return candidates.groupBy("node").agg(F.min("parent").alias("parent"))


def _find_isolated_long_names(names: DataFrame) -> DataFrame:
    """Return the long names that cannot have a neighbour, flagged as `isolated`.

    A single edit leaves either the first or the second half of a name unchanged. The half length is based on the
    shorter of two neighbours, so each name emits blocking keys for its own length and for that length minus one.
    """
    half_exprs = [
        f"struct({size} AS size, '{side}' AS side, xxhash64({side}(name, int(({size}) DIV 2))) AS half)"
        for size in ("length(name)", "length(name) - 1")
        for side in ("left", "right")
    ]
    blocking_keys = names.where(F.length("name") >= LONG_NAME_LENGTH).selectExpr(
        "*", f"inline(array({', '.join(half_exprs)}))"
    )
    key_counts = blocking_keys.groupBy("gender_id", "size", "side", "half").agg(
        F.count("*").alias("names"),
        F.min(F.when(F.length("name") > LONG_NAME_LENGTH, F.col("node"))).alias("node"),
    )
    unique_key_counts = (
        key_counts.where("names = 1 AND node IS NOT NULL").groupBy("node").count()
    )
    return unique_key_counts.where(F.col("count") == len(half_exprs)).select(
        "node", F.lit(True).alias("isolated")
    )
