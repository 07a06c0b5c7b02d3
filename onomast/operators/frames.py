"""DataFrame utilities that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.session import materialize

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
SPREAD_BYTES_PER_TASK = 8 * 1024 * 1024
MAX_TOP_ROWS = 10_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union `frames` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated input size of `rows` is within the broadcast threshold."""
    return estimate_input_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if its input is small; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(rows) if is_small(rows) else rows


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns` so that downstream filters do not re-evaluate them.

    After a plain projection, Spark inlines an expression into every predicate that references it. It does
    not push predicates through a generator's output, so a single-row generator acts as a barrier.
    """
    generator = F.inline(F.array(F.struct(*columns)))
    return rows.withColumns(columns).select(
        *(name for name in rows.columns if name not in columns), generator
    )


def repartition_across_cores(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition `rows` by `key` into at least one partition per core, ahead of compute-heavy work."""
    partitions_by_size = min(
        estimate_input_bytes(rows) // SPREAD_BYTES_PER_TASK,
        get_shuffle_partitions(rows),
    )
    return rows.repartition(
        max(partitions_by_size, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def top_n_rows(
    rows: DataFrame, order_by: Sequence[str | Column], limit: int, offset: int = 0
) -> DataFrame:
    """Return `limit` rows after the first `offset`, sorted by `order_by`, with a 1-based `position`.

    Each task keeps only its top `offset + limit` rows, which bounds the input to the window. If that is
    still too many for one task, falls back to distributed row numbering.
    """
    if offset + limit > MAX_TOP_ROWS:
        page = with_row_number(rows, [], order_by, "position").where(
            F.col("position").between(offset + 1, offset + limit)
        )
        return page.select(F.col("position").cast("int"), *rows.columns).orderBy(
            "position"
        )
    top_rows = rows.orderBy(*order_by).limit(offset + limit)
    numbered = top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
    return numbered.where(F.col("position") > offset)


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """Add a bigint `row_number` per group, sorted by `order_by`, without moving a whole group to one task."""
    partitioned = _range_partition(rows, group_by, order_by)
    preceding = (
        Window.partitionBy(*group_by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = partitioned.groupBy(*group_by, "slice").agg(F.count("*").alias("size"))
    offsets = sizes.select(
        *group_by,
        "slice",
        F.coalesce(F.sum("size").over(preceding), F.lit(0)).alias("offset"),
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    )
    numbered = partitioned.join(offsets, [*group_by, "slice"]).withColumn(
        name, F.col("offset") + local_row_number
    )
    return numbered.drop("slice", "offset")


def forward_fill(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the last non-null `value_col` of the group's preceding rows, without moving a whole group to one task."""
    partitioned = _range_partition(rows, group_by, order_by)

    def previous_non_null(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(value_col, ignorenulls=True).over(preceding)

    last_value = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    )
    last_per_partition = partitioned.groupBy(*group_by, "slice").agg(
        last_value.alias(value_col)
    )
    carryover = last_per_partition.select(
        *group_by, "slice", previous_non_null(group_by, ["slice"]).alias("carried")
    )
    previous = F.coalesce(
        previous_non_null([*group_by, "slice"], order_by), F.col("carried")
    )
    return (
        partitioned.join(carryover, [*group_by, "slice"])
        .withColumn(name, previous)
        .drop("slice", "carried")
    )


def _range_partition(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition `rows` roughly evenly and add the partition id as `slice`; large groups span partitions.

    Range boundaries are sampled, so the result is materialized to give every consumer the same partitioning.
    """
    return materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's leaf inputs. The estimate is very large if Spark has no statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
