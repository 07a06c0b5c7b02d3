"""Shared pre-aggregation: partial aggregates that many chart queries can reuse.

Each query needs a grouping set (`cut`): the rows matching its first equality filter, or all rows, grouped by the
columns it groups by, filters on or counts. Each distinct grouping set is aggregated once, into cells. A row is
therefore read once per set of columns in use, regardless of the number of queries.

A filter-only column may have as many distinct values as there are rows. Its cells are merged when no filter operand
in the grouping set's queries distinguishes them, so the cell count scales with the queries and not the dataset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from onomast.operators.frames import forward_fill, is_small, union_all
from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize

# Represents every count and share exactly, so sums do not depend on row order.
NUMERIC_TYPE = "decimal(24, 4)"


class ChartDataset(NamedTuple):
    """A dataset's `rows` and the `dimensions` it can be grouped by, most selective first."""

    rows: DataFrame
    dimensions: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """All column names, dimensions first."""
        return list(dict.fromkeys([*self.dimensions, *self.rows.columns]))

    def is_number(self, column: str) -> bool:
        """Return whether `column` has a numeric type, so it can be summed and is compared numerically."""
        return isinstance(self.rows.schema[column].dataType, NumericType)


def with_grouping_sets(queries: DataFrame) -> DataFrame:
    """Add each query's grouping set as `cut`, with one row per value of its first equality filter."""
    eq_filter = F.get(F.sort_array(F.filter("filters", lambda f: f.op == "==")), 0)
    values = F.array_distinct(
        F.transform(
            eq_filter.operands,
            lambda text: to_comparable(text, eq_filter.column.is_number),
        )
    )
    keys = F.transform(
        values, lambda value: _filter_key(F.col("dataset"), eq_filter.column.at, value)
    )
    keyed = queries.withColumn(
        "key", F.explode(F.coalesce(keys, F.array(_filter_key(F.col("dataset")))))
    )

    distinct_cols = F.filter(
        "measures", lambda m: m.aggregate == "count_distinct"
    ).column
    group_cols = F.concat("dimensions", distinct_cols)
    filter_cols = F.col("filters.column")
    grain = F.sort_array(F.array_union(group_cols, filter_cols).at)
    range_col = F.array_max(
        F.array_except(filter_cols, F.array_append(group_cols, eq_filter.column))
    )
    return keyed.withColumn(
        "cut", F.struct("key", grain.alias("grain"), range_col.alias("ranged"))
    ).drop("key")


def build_shared_cells(
    queries: DataFrame, datasets: Mapping[str, ChartDataset]
) -> DataFrame:
    """Aggregate each grouping set (`cut`) of `queries` into cells. `texts` and `totals` are indexed by column position.

    A cell holds its grouping columns as strings, and the sum (`total`), count (`counted`) and max (`highest`)
    of each measure column.
    """
    measure_indices = F.array_distinct(
        F.flatten(F.collect_set(F.sort_array(F.array_distinct("measures.column.at"))))
    )
    grouping_sets = queries.groupBy("cut").agg(measure_indices.alias("measured"))
    sets_by_key = materialize(
        grouping_sets.groupBy("cut.key").agg(
            F.collect_list(F.struct("cut", "measured")).alias("cuts")
        )
    )
    key_columns = {*sets_by_key.select("key.dataset", "key.at").distinct().collect()}
    rows = union_all(
        _to_common_schema(name, dataset, key_columns)
        for name, dataset in datasets.items()
    )
    num_columns = max(len(dataset.columns) for dataset in datasets.values())

    def build_aggs(index: int) -> tuple[Column, Column, Column]:
        number = F.when(F.array_contains("measured", index), F.get("numbers", index))
        return F.sum(number), F.count(number), F.max(number)

    joined = skew_safe_lookup(
        _prefilter_by_key_hash(rows, sets_by_key), sets_by_key, "key", spread_by="texts"
    )
    exploded = joined.where("cuts IS NOT NULL").select(
        "texts", "numbers", F.inline("cuts")
    )
    texts = F.array(
        *(
            F.when(F.array_contains("cut.grain", i), F.get("texts", i))
            for i in range(num_columns)
        )
    )
    cells = materialize(
        exploded.groupBy("cut", texts.alias("texts")).agg(
            _partial_aggregates(build_aggs, num_columns)
        )
    )
    has_range = F.col("cut.ranged").isNotNull()
    return cells.where(~has_range).unionByName(
        materialize(_merge_range_cells(cells.where(has_range), queries, num_columns))
    )


def to_comparable(text: Column, is_number: Column) -> Column:
    """Convert a string to a struct that sorts and compares like its source column. Adding zero normalizes -0 to 0."""
    number = F.when(is_number, text.try_cast("double") + 0.0)
    return F.struct(number.alias("number"), F.when(~is_number, text).alias("text"))


def _filter_key(
    dataset: Column, column_index: Column | None = None, value: Column | None = None
) -> Column:
    """Build the join key for a dataset's rows with `value` at `column_index`, or for all its rows by default."""
    key = F.struct(dataset, F.lit(column_index), F.lit(value))
    return key.cast(
        "struct<dataset: string, at: int, value: struct<number: double, text: string>>"
    )


def _to_common_schema(
    name: str, dataset: ChartDataset, key_columns: set[tuple[str, int | None]]
) -> DataFrame:
    """Convert each row to `texts` and `numbers` arrays, emitted once per kind of join `key` that the queries use."""
    texts = [F.col(column).cast("string") for column in dataset.columns]
    numbers = [
        (F.col(column) if dataset.is_number(column) else F.lit(None)).cast(NUMERIC_TYPE)
        for column in dataset.columns
    ]
    keys = [
        _filter_key(
            F.lit(name),
            F.lit(index),
            to_comparable(text, F.lit(dataset.is_number(column))),
        )
        for index, (column, text) in enumerate(zip(dataset.columns, texts))
        if (name, index) in key_columns
    ]
    unfiltered_key = F.array_repeat(
        _filter_key(F.lit(name)), int((name, None) in key_columns)
    )
    return dataset.rows.select(
        F.explode(F.concat(unfiltered_key, F.array(*keys))).alias("key"),
        F.array(*texts).alias("texts"),
        F.array(*numbers).alias("numbers"),
    )


def _prefilter_by_key_hash(rows: DataFrame, sets_by_key: DataFrame) -> DataFrame:
    """Drop unmatched rows before the shuffle when the keys are too large to broadcast but their hashes are not."""
    if is_small(sets_by_key):
        return rows
    hashes = materialize(sets_by_key.select(F.hash("key").alias("key_hash")))
    if not is_small(hashes):
        return rows
    return rows.join(
        F.broadcast(hashes), F.hash("key") == F.col("key_hash"), "left_semi"
    )


def _partial_aggregates(
    build_aggs: Callable[[int], tuple[Column, Column, Column]], num_columns: int
) -> Column:
    partials = F.array(*(F.struct(*build_aggs(index)) for index in range(num_columns)))
    return partials.cast(
        f"array<struct<total: decimal(38, 4), counted: bigint, highest: {NUMERIC_TYPE}>>"
    ).alias("totals")


def _merge_range_cells(
    cells: DataFrame, queries: DataFrame, num_columns: int
) -> DataFrame:
    """Merge cells that differ only in their `ranged` column and have no filter operand at or between their values.

    Each operand adds a bucket boundary (`fence`) on both sides of its value. A merged cell keeps the `texts` of
    one of its source cells; any of them is equivalent.
    """
    range_col = F.col("cut.ranged")
    operands = F.explode(
        F.flatten(F.filter("filters", lambda f: f.column == range_col).operands)
    )
    boundaries = (
        queries.select("cut", operands.alias("text"))
        .distinct()
        .withColumn("side", F.explode(F.lit([-1, 1])))
    )
    range_cells = cells.withColumns(
        {"text": F.get("texts", range_col.at), "side": F.lit(0)}
    ).where("text IS NOT NULL")
    sort_key = F.struct(to_comparable(F.col("text"), range_col.is_number), "side")
    combined = union_all([range_cells, boundaries]).withColumns(
        {"place": sort_key, "fence": F.when(F.col("side") != 0, sort_key)}
    )
    bucketed = forward_fill(combined, ["cut"], ["place"], "fence", "last_fence").where(
        F.col("side") == 0
    )

    def build_aggs(index: int) -> tuple[Column, Column, Column]:
        partial_agg = F.col("totals")[index]
        return (
            F.sum(partial_agg.total),
            F.sum(partial_agg.counted),
            F.max(partial_agg.highest),
        )

    other_texts = F.filter("texts", lambda _, index: index != range_col.at)
    merged = bucketed.groupBy("cut", "last_fence", other_texts).agg(
        F.min("texts").alias("texts"), _partial_aggregates(build_aggs, num_columns)
    )
    return merged.select(*cells.columns)
