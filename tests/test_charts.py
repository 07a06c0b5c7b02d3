"""Tests for single and batched chart requests."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from onomast.jobs.dashboards import DATASETS
from onomast.operators import chart_requests, chart_scans
from onomast.operators.chart_cells import ChartDataset
from onomast.operators.chart_requests import answer_chart_requests
from onomast.operators.metrics import COMPARISONS
from onomast.plans import charts
from onomast.tables import CHART_REQUESTS
from onomast.warehouse import Warehouse
from tests.builders import assert_rows_equal, read_tables

AGGREGATES = {"sum": sum, "max": max, "avg": lambda values: sum(values) / len(values)}


@pytest.fixture(scope="module")
def answered(spark, sample_dir, tmp_path_factory):
    """Return the results of the sample requests and the warehouse directory containing the datasets."""
    warehouse_dir = str(tmp_path_factory.mktemp("charts"))
    return (
        charts.dataset_metrics(spark, sample_dir, out=warehouse_dir)
        .orderBy("position")
        .collect(),
        warehouse_dir,
    )


def compute_expected_result(request, rows):
    def matches_filter(row, column_name, op, operands):
        value = row[column_name]
        parse = str if isinstance(value, str) else float
        return value is not None and any(
            COMPARISONS[op](value, parse(operand)) for operand in operands
        )

    def compute_measure(group_rows, label, aggregate, column_name):
        values = [
            row[column_name] for row in group_rows if row[column_name] is not None
        ]
        if aggregate == "count_distinct":
            return len(set(values))
        return (
            float(AGGREGATES[aggregate]([Decimal(str(value)) for value in values]))
            if values
            else None
        )

    groups = defaultdict(list)
    for row in rows:
        if all(matches_filter(row, **condition) for condition in request["filters"]):
            groups[tuple(str(row[name]) for name in request["dimensions"])].append(row)
    return {
        group: [compute_measure(rows, **measure) for measure in request["measures"]]
        for group, rows in groups.items()
    }


def group_by_request(rows):
    rows_by_request = defaultdict(list)
    for row in rows:
        rows_by_request[row.request_id].append(row)
    return rows_by_request


def assert_results_match_reference(requests, results, datasets):
    expected_cache = {}
    for request in requests:
        if (cache_key := repr(request | {"request_id": None})) not in expected_cache:
            expected_cache[cache_key] = compute_expected_result(
                request, datasets[request["dataset"]]
            )
        expected, rows = expected_cache[cache_key], [
            row for row in results[request["request_id"]] if row.position
        ]
        non_null_values = [
            values[0] for values in expected.values() if values[0] is not None
        ]
        sorted_values = sorted(non_null_values, reverse=request["descending"]) + [
            None
        ] * (len(expected) - len(non_null_values))
        assert [row.values[0] for row in rows] == pytest.approx(
            sorted_values[: request["row_limit"]]
        )
        assert all(
            row.values == pytest.approx(expected[tuple(row.group)]) for row in rows
        )


def test_sample_batch_matches_per_request_reference(spark, sample_dir, answered):
    warehouse = Warehouse(spark, answered[1])
    results = group_by_request(answered[0])
    datasets = {
        name: warehouse.read(dataset.table).toArrow().to_pylist()
        for name, dataset in DATASETS.items()
    }
    requests = read_tables(sample_dir)["chart_requests"]
    valid_requests = [
        request
        for request in requests
        if results[request["request_id"]][0].status == "ok"
    ]
    assert (
        len(valid_requests) > 0.8 * len(requests)
        and {request["dataset"] for request in valid_requests} == DATASETS.keys()
    )
    assert_results_match_reference(valid_requests, results, datasets)


def test_many_range_queries_share_few_dataset_scans(
    spark, nothing_is_small, monkeypatch
):
    rng = random.Random(1)
    captured_args = []
    original_join = chart_requests.join_in_cells
    monkeypatch.setattr(
        chart_requests,
        "join_in_cells",
        lambda *args: captured_args.extend(args) or original_join(*args),
    )
    rows = [
        {
            "name": f"n{i * 7 % 997}",
            "place": "ab"[i % 2],
            "year": 2000 + i % 3,
            "n": i if i % 50 else None,
        }
        for i in range(1500)
    ]

    def make_request(index):
        measures = [
            {"label": None, "aggregate": name, "column_name": "n"}
            for name in rng.sample(list(AGGREGATES), 2)
        ]
        distinct_places_measure = {
            "label": None,
            "aggregate": "count_distinct",
            "column_name": "place",
        }
        filters = [
            [
                ("n", rng.choice([">", ">="]), [str(index % 40 * 40)]),
                ("n", "<=", [str(index // 40 * 80), "-0"]),
            ],
            [
                ("name", rng.choice(["<", ">="]), [f"n{index % 37}"]),
                ("year", "==", [f"{2000 + index % 3}.0"]),
            ],
            [
                ("year", ">", [str(1999 + index % 3)]),
                ("n", "<", [f"{index % 17}e2"]),
                ("n", ">", [str(index % 13)]),
            ],
        ][index // 400]
        return {
            "request_id": index,
            "dataset": "d",
            "measures": [*measures, distinct_places_measure],
            "dimensions": ["place"] * (index % 2),
            "filters": [
                dict(zip(("column_name", "op", "operands"), condition))
                for condition in filters
            ],
            "descending": index % 5 > 1,
            "row_limit": rng.choice([None, 1, 5000 + index]),
        }

    requests = list(map(make_request, range(1100)))
    dataset_df = spark.createDataFrame(rows)
    requests_df = spark.createDataFrame(requests, CHART_REQUESTS.schema)
    result_df = answer_chart_requests(
        requests_df, {"d": ChartDataset(dataset_df, ["name", "place", "year"])}
    ).orderBy("position")
    assert_results_match_reference(
        requests, group_by_request(result_df.collect()), {"d": rows}
    )
    queries_df, cells_df, _ = captured_args
    assert queries_df.select("question").distinct().count() >= 1000
    assert (
        queries_df.select("cut.key.at", "cut.grain").distinct().count() == 3
        and cells_df.count() < len(rows) / 2
    )


def test_broad_queries_bypass_cells_with_identical_results(spark, monkeypatch):
    dataset_df = spark.range(12_000).selectExpr(
        "nullif(concat('n', id % 4001), 'n7') AS name",
        "int(2000 + id % 2) AS year",
        "nullif(id % 97, 5) / 10 AS share",
    )
    measures = [
        (None, aggregate, "share") for aggregate in (*AGGREGATES, "count_distinct")
    ]
    queries = [
        (measures, ["name"], [], True, 7),
        (
            measures,
            ["name"],
            [("year", "==", ["2000.0", "2001"]), ("name", "<", ["n11", "n10"])],
            False,
            None,
        ),
        (
            measures,
            ["name"],
            [("year", "==", ["2001"]), ("name", "<", ["n2"])],
            True,
            1001,
        ),
        (
            [(None, "count_distinct", "name")],
            [],
            [("share", ">", ["9", "-0"])],
            True,
            None,
        ),
        ([(None, "count_distinct", "name")], [], [("share", ">", ["1e3"])], True, None),
        (measures, ["year", "year"], [("name", "==", ["n5"])], True, None),
    ]
    requests_df = spark.createDataFrame(
        [(i, "d", *query) for i, query in enumerate(queries)], CHART_REQUESTS.schema
    )
    cell_counts = []
    original_join = chart_requests.join_in_cells
    monkeypatch.setattr(
        chart_requests,
        "join_in_cells",
        lambda *args: cell_counts.append(args[1].count()) or original_join(*args),
    )

    def collect_results():
        result_df = answer_chart_requests(
            requests_df, {"d": ChartDataset(dataset_df, ["name", "year"])}
        )
        return result_df.orderBy("request_id", "position").collect()

    scan_results = collect_results()
    monkeypatch.setattr(chart_scans, "MAX_BROAD_QUESTIONS", 0)
    assert scan_results == collect_results() and len(scan_results) > 1001
    assert cell_counts[0] == 3 and cell_counts[1] > 10_000


def test_tasks_prune_to_top_k_groups_before_shuffle(spark):
    groups_df = spark.range(9000).selectExpr(
        "id % 3 AS question", "array(2, 5, NULL)[id % 3] AS row_limit", "id AS group"
    )
    pruned_df = chart_requests.prune_to_row_limit(groups_df, groups_df, ["group"])
    assert_rows_equal(
        pruned_df.groupBy("question").count(), [(0, 2), (1, 5), (2, 3000)]
    )
    assert (
        "row_number(), 5, Partial"
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_invalid_requests_without_affecting_valid_ones(spark):
    dataset_df = spark.createDataFrame(
        [("a", 1, 9), ("b", 2, 10), ("b", 3, 10), ("c", None, 11)], ["name", "n", "at"]
    )
    base_request = {
        "dataset": "d",
        "measures": [(None, "sum", "n")],
        "dimensions": [],
        "filters": [],
        "descending": True,
    }
    status_only_cases = [
        ("unknown_dataset", {"dataset": "D"}),
        ("no_measure", {"measures": []}),
        ("unknown_aggregate", {"measures": [("x", None, "n")]}),
        ("unknown_operator", {"filters": [("n", "~", ["1"])]}),
        ("unknown_column", {"measures": [("x", "sum", "n + 1")]}),
        ("unknown_column", {"dimensions": [None]}),
        ("not_a_dimension", {"dimensions": ["n"]}),
        ("missing_operand", {"filters": [("n", "==", None)]}),
        ("missing_operand", {"filters": [("name", "==", ["a", None])]}),
        ("not_a_number", {"measures": [("x", "sum", "name")]}),
        ("not_a_number", {"filters": [("n", "<", ["NaN"])]}),
        ("negative_limit", {"row_limit": -1}),
        ("ok", {"row_limit": 0}),
        ("ok", {"filters": [("name", "==", ["z"])]}),
    ]
    valid_overrides = [
        {"dimensions": ["name"], "descending": False},
        {
            "filters": [("name", "==", ["b", "b", "a"]), ("at", ">", ["9.5"])],
            "measures": [("Mean", "avg", "n")] * 2,
        },
        {
            "dimensions": ["name", "name"],
            "measures": [(None, "count_distinct", "at")],
            "row_limit": 1,
        },
    ]
    overrides = [*valid_overrides, *(override for _, override in status_only_cases)]
    requests = [
        base_request | override | {"request_id": i}
        for i, override in enumerate(overrides)
    ]
    requests_df = spark.createDataFrame(requests, CHART_REQUESTS.schema)
    results = (
        answer_chart_requests(requests_df, {"d": ChartDataset(dataset_df, ["name"])})
        .orderBy("request_id", "position")
        .collect()
    )
    assert [row[1:3] for row in results[5:]] == [
        (status, 0) for status, _ in status_only_cases
    ]
    assert results[:5] == [
        (0, "ok", 1, ["a"], ["sum(n)"], [1]),
        (0, "ok", 2, ["b"], ["sum(n)"], [5]),
        (0, "ok", 3, ["c"], ["sum(n)"], [None]),
        (1, "ok", 1, [], ["Mean", "Mean"], [2.5, 2.5]),
        (2, "ok", 1, ["a", "a"], ["count_distinct(at)"], [1]),
    ]


def test_single_chart_is_filtered_grouped_and_limited(spark, make_data):
    births = map(
        str.split, ["Alex M 10 2020", "Alex F 8 2021", "Emma F 9 2021", "Ida F 1 2021"]
    )
    data_dir = make_data(
        raw_forenames=[
            ("main", name, sex, count, None, year) for name, sex, count, year in births
        ]
    )
    filters = {"country": "Vastoria", "year": [2020, 2021]}
    assert_rows_equal(
        charts.single_chart(spark, data_dir, by=["name"], where=filters, limit=1),
        [("Alex", 18, 1)],
    )
    ranking_kwargs = {
        "dataset": "latest_forename_rankings",
        "measures": ["total_births"],
        "where": {"rank": {">": 1, "<=": 2}},
    }
    assert_rows_equal(
        charts.single_chart(spark, data_dir, **ranking_kwargs),
        [("Vastoria", "Female", 2021, 8)],
    )
    invalid_filters = ({"where": {"no": 1}}, {"where": {"year": {"~": 1}}})
    for invalid_kwargs in (
        {"dataset": "no"},
        {"measures": ["no"]},
        {"by": ["count"]},
        *invalid_filters,
    ):
        with pytest.raises(ValueError, match="Unknown"):
            charts.single_chart(spark, data_dir, **invalid_kwargs)


def test_every_dataset_supports_default_query_and_grouping_by_all_dimensions(
    spark, answered
):
    for name, dataset in DATASETS.items():
        assert not charts.single_chart(spark, answered[1], dataset=name).isEmpty()
        result_df = charts.single_chart(
            spark, answered[1], dataset=name, by=dataset.metrics.dimensions
        )
        assert result_df.columns == [
            *dataset.metrics.dimensions,
            *dataset.metrics.measures,
        ]
