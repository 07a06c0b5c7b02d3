"""Aggregate broad chart queries by scanning their dataset directly.

Shared cells pay off for selective queries and for queries that share a grouping set with many others. A query over a
large, rarely shared grouping set may need as many cells as there are rows, with little reuse. It runs as a regular
aggregation instead, which benefits from column pruning and predicate pushdown. Queries that differ only in operands,
sort direction and limit share one aggregation. Both strategies return the same results.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from onomast.operators.chart_cells import NUMERIC_TYPE, ChartDataset
from onomast.operators.frames import union_all
from onomast.operators.metrics import COMPARISONS

# A query is broad if its grouping set has an estimated BROAD_ROWS rows or more and at most MAX_SHARERS queries use it.
BROAD_ROWS = 5000
MAX_SHARERS = 32
# Limits the plans built on the driver. Any further queries fall back to shared cells.
MAX_BROAD_QUESTIONS = 512
SCANS_PER_JOB = 4


def find_full_scan_queries(
    queries: DataFrame, datasets: Mapping[str, ChartDataset]
) -> list[Row]:
    """Collect the `queries` that gain nothing from shared cells, largest first. Requires the `cut` column."""
    key_indices = defaultdict(list)
    for name, index in queries.select("dataset", "cut.key.at").distinct().collect():
        key_indices[name].append(index)
    if not key_indices:
        return []
    row_estimates = union_all(
        _mean_rows_per_value(name, datasets[name], indices)
        for name, indices in key_indices.items()
    )
    low_reuse_sets = queries.groupBy("cut").count().where(F.col("count") <= MAX_SHARERS)
    keyed = low_reuse_sets.select(
        "cut", F.struct("cut.key.dataset", "cut.key.at").alias("keyed_by")
    )
    large_sets = keyed.join(
        F.broadcast(row_estimates.where(F.col("rows") >= BROAD_ROWS)), "keyed_by"
    ).select("cut", "rows")
    scan_queries = (
        queries.join(large_sets, "cut").drop("cut").dropDuplicates(["question"])
    )
    return (
        scan_queries.orderBy(F.desc("rows"), "dimensions", "measures", "question")
        .limit(MAX_BROAD_QUESTIONS)
        .collect()
    )


def aggregate_by_scan(
    queries: Sequence[Row], datasets: Mapping[str, ChartDataset]
) -> list[DataFrame]:
    """Return the measure `values` per query and `group`, in batches that can be computed in parallel."""
    queries_by_signature = defaultdict(list)
    for query in queries:
        filter_signature = tuple((f.column.at, f.op) for f in query.filters)
        queries_by_signature[
            query.dataset,
            tuple(query.dimensions),
            tuple(query.measures),
            filter_signature,
        ].append(query)
    scans = [
        _aggregate_similar_queries(
            similar_queries[start : start + MAX_SHARERS], datasets[name]
        )
        for (name, *_), similar_queries in queries_by_signature.items()
        for start in range(0, len(similar_queries), MAX_SHARERS)
    ]
    return [
        union_all(scans[start : start + SCANS_PER_JOB])
        for start in range(0, len(scans), SCANS_PER_JOB)
    ]


def _mean_rows_per_value(
    name: str, dataset: ChartDataset, column_indices: Sequence[int | None]
) -> DataFrame:
    """Estimate the mean `rows` per distinct value for each of `column_indices`. None means the whole dataset."""

    def estimate_rows(index: int | None) -> Column:
        cardinality = (
            F.lit(1)
            if index is None
            else F.approx_count_distinct(dataset.columns[index])
        )
        keyed_by = F.struct(
            F.lit(name).alias("dataset"), F.lit(index).cast("int").alias("at")
        )
        return F.struct(
            keyed_by.alias("keyed_by"),
            F.try_divide(F.count("*"), cardinality).alias("rows"),
        )

    return dataset.rows.agg(
        F.array(*map(estimate_rows, column_indices)).alias("sizes")
    ).select(F.inline("sizes"))


def _aggregate_similar_queries(
    queries: Sequence[Row], dataset: ChartDataset
) -> DataFrame:
    """Build a single aggregation for queries with the same dimensions and measures."""

    def as_string(column: Row) -> Column:
        return F.col(dataset.columns[column.at]).cast("string")

    def aggregate_measure(measure: Row) -> Column:
        if measure.aggregate == "count_distinct":
            return F.count_distinct(as_string(measure.column)).cast("double")
        number = F.col(dataset.columns[measure.column.at]).cast(NUMERIC_TYPE)
        total = F.sum(number).cast("double")
        maximum = F.max(number).cast("double")
        return {
            "sum": total,
            "avg": F.try_divide(total, F.count(number)),
            "max": maximum,
        }[measure.aggregate]

    def get_query_field(field: str, data_type: str) -> Column:
        return F.array(*(F.lit(query[field]).cast(data_type) for query in queries))[
            F.col("asker")
        ].alias(field)

    predicates = [
        reduce(operator.and_, (_passes(f, dataset) for f in query.filters), F.lit(True))
        for query in queries
    ]
    query_index = F.explode(
        F.array(
            *(F.when(predicate, index) for index, predicate in enumerate(predicates))
        )
    )
    filtered = (
        dataset.rows.where(reduce(operator.or_, predicates))
        .withColumn("asker", query_index)
        .where("asker IS NOT NULL")
    )
    group_cols = {
        f"text_{index}": as_string(column)
        for index, column in enumerate(queries[0].dimensions)
    }
    values = F.array(*map(aggregate_measure, queries[0].measures)).alias("values")
    aggregated = (
        filtered.withColumns(group_cols).groupBy("asker", *group_cols).agg(values)
    )
    group = F.array(*group_cols).cast("array<string>").alias("group")
    query_cols = (
        get_query_field("question", "string"),
        get_query_field("descending", "boolean"),
        get_query_field("row_limit", "int"),
    )
    return aggregated.select(*query_cols, group, "values")


def _passes(condition: Row, dataset: ChartDataset) -> Column:
    """Build a predicate that holds if a row matches any operand. Range filters only need the least restrictive one."""
    name = dataset.columns[condition.column.at]
    skip_string_cast = isinstance(
        dataset.rows.schema[name].dataType, IntegralType | DoubleType
    )
    value, operands = (
        F.col(name) if skip_string_cast else F.col(name).cast("string")
    ), list(map(F.lit, condition.operands))
    if condition.column.is_number:
        value, operands = value.cast("double") + 0.0, [
            operand.try_cast("double") + 0.0 for operand in operands
        ]
    if condition.op == "==":
        return value.isin(operands)
    select_bound = F.array_max if condition.op.startswith("<") else F.array_min
    return COMPARISONS[condition.op](value, select_bound(F.array(*operands)))
