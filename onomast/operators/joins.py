"""Joins that stay parallel when the join key is skewed on one or both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.operators.frames import is_small, get_shuffle_partitions, union_all
from onomast.session import materialize

# Target number of rows per salt bucket for each side of `join_in_cells`.
ROWS_PER_SALT_BUCKET = {"left": 128, "right": 512}


def skew_safe_lookup(
    rows: DataFrame, lookup_table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `rows`, which may be skewed on `key`, to a `lookup_table` with unique keys.

    A small lookup table is broadcast. Otherwise `rows` are salted with a hash of `spread_by`, and each
    lookup row is replicated only to the salt buckets that contain its key.
    """
    if is_small(lookup_table):
        return rows.join(F.broadcast(lookup_table), key, "left")
    salted = rows.withColumn(
        "lane", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows)))
    )
    salted_lookup = salted.select(key, "lane").distinct().join(lookup_table, key)
    return salted.join(salted_lookup, [key, "lane"], "left").drop("lane")


def join_in_cells(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted many-to-many inner join, for a `key` that may be skewed on both sides.

    Spark detects skew by input size, so it misses keys whose output explodes. Here both sides of a hot key
    are salted, and each pair of salt buckets (a cell) is joined separately. Within a cell, the matches for
    a left row are consecutive. Both inputs are read twice.
    """
    sides = {"left": left, "right": right}
    keys = union_all(
        rows.select(key, F.lit(side).alias("side")) for side, rows in sides.items()
    )
    bucket_counts = (
        F.ceil(F.count_if(F.col("side") == side) / ROWS_PER_SALT_BUCKET[side]).alias(
            f"{side}_lanes"
        )
        for side in sides
    )
    hot_keys = materialize(
        keys.groupBy(key).agg(*bucket_counts).where("left_lanes > 1 OR right_lanes > 1")
    )
    join_keys = [key, "left_lane", "right_lane"]

    def add_salt(side: str, other: str) -> DataFrame:
        own_buckets, other_buckets = (
            F.greatest(f"{name}_lanes", F.lit(1)) for name in (side, other)
        )
        with_bucket_counts = skew_safe_lookup(
            sides[side].withColumn("row_hash", F.xxhash64("*")),
            hot_keys,
            key,
            spread_by="row_hash",
        )
        return with_bucket_counts.select(
            *sides[side].columns,
            F.pmod("row_hash", own_buckets).alias(f"{side}_lane"),
            F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(f"{other}_lane"),
        ).repartition(get_shuffle_partitions(left), *join_keys)

    return (
        add_salt("left", "right")
        .join(add_salt("right", "left").hint("merge"), join_keys)
        .drop(*join_keys[1:])
    )


def fan_out_results(requests: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Left-join `requests`, which must have a `request_id` column, to all `results` with the same `key`.

    Keys with many requests or many results are spread across tasks to avoid skew.
    """
    results = materialize(results)
    result_keys = results.select(key, F.lit(True).alias("answered")).distinct()
    unmatched = (
        skew_safe_lookup(requests, result_keys, key, spread_by="request_id")
        .where("answered IS NULL")
        .drop("answered")
    )
    return union_all([join_in_cells(requests, results, key), unmatched])
