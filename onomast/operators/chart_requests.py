"""Execute a table of chart requests as a single batch.

Requests are treated as data, never as code: names are resolved against a catalog, and all datasets are converted to
a common schema of one string array and one numeric array. Requests that differ only in labels are deduplicated into
one query (`question`). Queries are joined to pre-aggregated cells, shared by all queries that need the same columns,
so the plan has the same few joins regardless of the number of requests. Only broad queries that gain nothing from
shared cells scan the source rows directly.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.operators.chart_cells import (
    ChartDataset,
    to_comparable,
    build_shared_cells,
    with_grouping_sets,
)
from onomast.operators.chart_scans import find_full_scan_queries, aggregate_by_scan
from onomast.operators.frames import with_row_number, union_all
from onomast.operators.joins import fan_out_results, join_in_cells
from onomast.operators.metrics import COMPARISONS
from onomast.session import run_in_parallel, materialize

# Up to this limit, Spark lets each task keep only its top-k groups per query before the shuffle.
MAX_TOP_GROUPS = 1000

# Conditions that reject a request, evaluated after column resolution. The first match becomes its status.
REFUSALS = {
    "unknown_dataset": "columns IS NULL",
    "no_measure": "size(measures) = 0",
    "unknown_aggregate": "exists(measures, m -> nvl(m.aggregate, '') NOT IN ('sum', 'avg', 'max', 'count_distinct'))",
    "unknown_operator": f"exists(filters, f -> nvl(f.op, '') NOT IN {tuple(COMPARISONS)})",
    "unknown_column": "exists(concat(measures.column, dimensions, filters.column), c -> c IS NULL)",
    "not_a_dimension": "exists(dimensions, c -> NOT c.is_dimension)",
    "missing_operand": "exists(filters, f -> nvl(size(f.operands), 0) < 1 OR exists(f.operands, o -> o IS NULL))",
    "not_a_number": (
        "exists(measures, m -> m.aggregate <> 'count_distinct' AND NOT m.column.is_number) OR exists(filters, f ->"
        r" f.column.is_number AND exists(f.operands, o -> o NOT RLIKE r'\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z'))"
    ),
    "negative_limit": "row_limit < 0",
}
_GROUP = ("question", "descending", "row_limit", "group")
ASKED = ("dataset", "measures", "dimensions", "filters", "descending", "row_limit")
VALUE = """
    CASE aggregate
        WHEN 'sum' THEN double(sum(total))
        WHEN 'avg' THEN try_divide(double(sum(total)), sum(counted))
        WHEN 'max' THEN double(max(highest))
        ELSE count(member)
    END
"""


def answer_chart_requests(
    requests: DataFrame, datasets: Mapping[str, ChartDataset]
) -> DataFrame:
    """Return one row per request and group, with `request_id`, `status`, `position`, `group`, `labels` and `values`.

    A row matches a filter if the comparison holds for any operand. Groups are ranked from 1 by the first measure,
    with nulls last and ties broken by the `group` strings, then truncated to the request's limit. Unlabelled measures
    get a default label such as `sum(count)`. A rejected or empty request returns one row with `position` 0.
    """
    validated = materialize(_validate_requests(requests, datasets))
    deduplicated = (
        validated.where("status = 'ok'")
        .select("question", *ASKED)
        .dropDuplicates(["question"])
    )
    queries = materialize(with_grouping_sets(deduplicated))
    scan_queries = find_full_scan_queries(queries, datasets)
    cell_queries = queries.where(
        ~F.col("question").isin([query.question for query in scan_queries])
    )
    first_measure = F.col("values")[0]
    order_by = [
        F.when(F.col("descending"), -first_measure)
        .otherwise(first_measure)
        .asc_nulls_last(),
        "group",
    ]

    def get_top_groups(groups: DataFrame) -> DataFrame:
        return materialize(prune_to_row_limit(groups, queries, order_by))

    def get_top_groups_from_cells() -> DataFrame:
        return get_top_groups(
            _aggregate_cells(
                join_in_cells(
                    cell_queries, build_shared_cells(cell_queries, datasets), "cut"
                )
            )
        )

    scan_jobs = (
        partial(get_top_groups, groups)
        for groups in aggregate_by_scan(scan_queries, datasets)
    )
    top_groups = union_all(
        run_in_parallel(requests.sparkSession, get_top_groups_from_cells, *scan_jobs)
    )
    ranked = with_row_number(top_groups, ["question"], order_by, "position")
    results = ranked.where("row_limit IS NULL OR position <= row_limit")
    request_metadata = validated.select("request_id", "status", "labels", "question")
    return fan_out_results(
        request_metadata,
        results.select("question", "position", "group", "values"),
        "question",
    ).select(
        "request_id",
        "status",
        F.coalesce("position", F.lit(0)).alias("position"),
        "group",
        "labels",
        "values",
    )


def prune_to_row_limit(
    groups: DataFrame, queries: DataFrame, order_by: list[Column | str]
) -> DataFrame:
    """Drop `groups` ranked beyond a small `row_limit`, mostly before the shuffle.

    For queries without a small limit, each group gets its own window partition so no single task receives them all.
    """
    has_small_limit = F.coalesce(F.col("row_limit") <= MAX_TOP_GROUPS, F.lit(False))
    max_limit = queries.where(has_small_limit).agg(F.max("row_limit")).first()[0] or 1
    row_num = F.row_number().over(
        Window.partitionBy(
            "question", F.when(~has_small_limit, F.col("group"))
        ).orderBy(*order_by)
    )
    ranked = groups.withColumn("place", row_num).where(F.col("place") <= max_limit)
    return ranked.where("row_limit IS NULL OR place <= row_limit").drop("place")


def _validate_requests(
    requests: DataFrame, datasets: Mapping[str, ChartDataset]
) -> DataFrame:
    """Resolve column names against the catalog, and add `labels`, `status` and the query hash (`question`)."""
    catalog = {
        name: {
            column: {
                "at": index,
                "is_number": dataset.is_number(column),
                "is_dimension": column in dataset.dimensions,
            }
            for index, column in enumerate(dataset.columns)
        }
        for name, dataset in datasets.items()
    }
    entry_schema = "struct<at: int, is_number: boolean, is_dimension: boolean>"
    columns = F.from_json(
        F.lit(json.dumps(catalog)), f"map<string, map<string, {entry_schema}>>"
    )[F.col("dataset")]
    resolved = requests.withColumn("columns", columns).selectExpr(
        "* EXCEPT (measures, dimensions, filters)",
        "transform(measures, m -> nvl(m.label, concat(m.aggregate, '(', m.column_name, ')'))) AS labels",
        "transform(measures, m -> struct(m.aggregate AS aggregate, columns[m.column_name] AS column)) AS measures",
        "transform(dimensions, name -> columns[name]) AS dimensions",
        "transform(filters, f -> struct(columns[f.column_name] AS column, f.op AS op, f.operands AS operands)) filters",
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in REFUSALS.items()
    )
    status = F.expr(f"CASE {cases} ELSE 'ok' END")
    query_hash = F.sha2(F.to_json(F.struct(*ASKED)), 256)
    return resolved.withColumns({"status": status, "question": query_hash}).drop(
        "columns"
    )


def _passes(condition: Column) -> Column:
    text = F.get("texts", condition.column.at)
    is_number = condition.column.is_number

    def matches_operand(operand: Column) -> Column:
        comparables = to_comparable(text, is_number), to_comparable(operand, is_number)
        return F.coalesce(
            *(
                F.when(condition.op == op, compare(*comparables))
                for op, compare in COMPARISONS.items()
            )
        )

    return text.isNotNull() & F.exists(condition.operands, matches_operand)


def _aggregate_cells(query_cells: DataFrame) -> DataFrame:
    """Compute the measure `values` per query and `group` from the cells that match the query's filters.

    Distinct counts take two stages: group by the counted value (`member`), then count those groups.
    """
    group = F.transform("dimensions", lambda column: F.get("texts", column.at))
    filtered = query_cells.where(F.forall("filters", _passes)).withColumn(
        "group", group
    )
    exploded = filtered.select(
        *_GROUP,
        "texts",
        "totals",
        F.posexplode("measures").alias("measure_no", "measure"),
    )
    text, partial_agg = (
        F.get(array_col, F.col("measure.column.at"))
        for array_col in ("texts", "totals")
    )
    distinct_value = F.when(F.col("measure.aggregate") == "count_distinct", text).alias(
        "member"
    )
    return (
        exploded.groupBy(*_GROUP, "measure_no", "measure.aggregate", distinct_value)
        .agg(
            F.sum(partial_agg.total).alias("total"),
            F.sum(partial_agg.counted).alias("counted"),
            F.max(partial_agg.highest).alias("highest"),
        )
        .groupBy(*_GROUP, "measure_no", "aggregate")
        .agg(F.expr(VALUE).alias("value"))
        .groupBy(*_GROUP)
        .agg(
            F.sort_array(F.collect_list(F.struct("measure_no", "value"))).value.alias(
                "values"
            )
        )
    )
