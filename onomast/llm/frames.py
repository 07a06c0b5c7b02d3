"""Column expressions, join keys and prefix sums shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.operators.frames import broadcast_if_small
from onomast.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_ID = 2**63 - 1


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split `text` on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a higher-order array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def identity(docs: DataFrame, content_cols: Sequence[Column] = ()) -> Column:
    """Build a compact join key from `doc_id` and a hash of `content_cols` (by default, the text).

    The hash distinguishes documents with null or duplicate ids. Keys sort by id, with nulls last.
    """
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(_MAX_ID))
    # Match the key's materialized type. Otherwise a join with a stored key would add a cast and an extra shuffle.
    return F.struct(doc_id, F.xxhash64(*(content_cols or [docs["text"]]))).cast(
        "struct<id: bigint, hash: bigint>"
    )


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against the keys in the `identity` column of `excluded_df`."""
    keys_df = broadcast_if_small(materialize(excluded_df.select("identity").distinct()))
    return docs.join(keys_df, identity(docs) == keys_df["identity"], "left_anti")


def add_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_col: str,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` per group, without moving a whole group to one task.

    Rows are range-partitioned, then materialized because the partition boundaries are sampled. Each partition's
    sums are offset by the total of the preceding partitions. `group_cols` must not contain nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*group_cols, "slice").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = totals_df.select(
        *group_cols,
        "slice",
        window_prefix_sum(value_col, group_cols, ["slice"]).alias("before"),
    )
    prefix_sum = F.col("before") + window_prefix_sum(
        value_col, [*group_cols, "slice"], order_cols
    )
    return (
        partitioned_df.join(offsets_df, [*group_cols, "slice"])
        .withColumn("before", prefix_sum)
        .drop("slice")
    )


def window_prefix_sum(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> Column:
    """Return the exclusive prefix sum of `value_col` per group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
