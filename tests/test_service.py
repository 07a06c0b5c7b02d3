"""Tests for lookups, bulk requests and user entries."""

import json
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from onomast.jobs.service import COMPARISON_DOCUMENTS
from onomast.operators import series
from onomast.plans import service
from onomast.warehouse import Warehouse
from tests import brute_force
from tests.builders import assert_rows_equal, read_tables, run_sql, source

BIRTHS = [
    ("main", "Alex", "M", "10", None, "2020"),
    ("main", "Alex", "F", "9", None, "2020"),
    ("main", "Alex", "F", "8", None, "2021"),
    ("main", "Emma", "F", "9", None, "2020"),
    ("other", "Alex", "M", "3", None, "2020"),
    ("other", "Rare", "M", "1", None, "2020"),
    ("other", "Oliver", "M", "9000000", None, "2020"),
]


@pytest.fixture
def make_births(make_data):
    manifest = [source("main"), source("other", place="XB-BRE")]
    return lambda **tables: make_data(
        source_manifest=manifest, raw_forenames=BIRTHS, **tables
    )


def documents(folder, table_name):
    lines = [
        line
        for file in folder.glob(f"{table_name}/*/part-*")
        for line in file.read_text().splitlines()
    ]
    return sorted(map(json.loads, lines), key=lambda document: document["request_id"])


def test_pages_are_disjoint_and_complete(spark, make_births):
    input_dir = make_births()
    query_params = {
        "country": None,
        "gender": None,
        "search": None,
        "year": 0,
        "limit": 3,
    }
    pages = [
        service.list_forenames(
            spark, input_dir, offset=offset, **query_params
        ).collect()
        for offset in (0, 3, 6)
    ]
    rows = [row for page in pages for row in page]
    assert [(row.position, row.total) for row in rows] == [
        (position, 7) for position in range(1, 8)
    ]
    assert [row.name for row in rows] == [
        "Oliver",
        "Alex",
        "Alex",
        "Emma",
        "Alex",
        "Alex",
        "Rare",
    ]


def test_subdivision_filter_keeps_stored_ranks_and_returns_null_for_zero_share(
    spark, make_births
):
    page_df = service.top_forenames(
        spark, make_births(), year=2020, country="XB-BRE", offset=1
    )
    assert_rows_equal(
        page_df.select("name", "rank", "pct_of_year_total", "total"),
        [("Alex", 2, None, 3), ("Rare", 3, None, 3)],
    )


@pytest.mark.parametrize(
    "bad", [{"offset": -1}, {"limit": 0}, {"limit": 101}, {"sort_by": "year"}]
)
def test_invalid_pagination_arguments_are_rejected(spark, odd_dir, bad):
    with pytest.raises(ValueError):
        service.list_surnames(spark, odd_dir, **bad)


def test_match_names_agrees_with_brute_force_for_all_short_patterns(spark):
    def generate_strings(alphabet, max_length):
        return [
            "".join(chars)
            for length in range(max_length + 1)
            for chars in product(alphabet, repeat=length)
        ]

    patterns = [*generate_strings("aB%_\\^.", 4), "%bababababab%", "ab_babababab"]
    names = [*generate_strings("Ab%_\\^\n", 3), "abababababab"]
    matched_df = series.match_names(
        spark.createDataFrame([(text,) for text in patterns], "pattern string"),
        spark.createDataFrame([(text,) for text in names], "name string"),
    )
    assert_rows_equal(
        matched_df,
        [
            pair
            for pair in product(patterns, names)
            if brute_force.matches_like_pattern(*pair)
        ],
    )


def test_writes_one_document_per_request(spark, make_births, tmp_path):
    requests = [
        (1, "forename", "ALEX", None, "M"),
        (2, "forename", "Alex\\"),
        (3, "compare", "emma, ,Emma"),
    ]
    input_dir = make_births(name_requests=requests)
    service.forename_series(spark, input_dir, out=str(tmp_path))
    service.compare_names(spark, input_dir, out=str(tmp_path))
    alex = {"year": 2020, "gender_code": "M", "name": "Alex"}
    assert documents(tmp_path, "forename_documents") == [
        {
            "request_id": 1,
            "series": {
                "Brenmark": [alex | {"count": 3}],
                "Vastoria": [alex | {"count": 10}],
            },
        },
        {"request_id": 2, "series": {}},
    ]
    (comparison,) = documents(tmp_path, "comparison_documents")
    emma_points = [{"year": 2020, "count": 9}]
    items = [(item["item"], item["points"]) for item in comparison["items"]]
    assert items == [("emma", emma_points), ("", []), ("Emma", emma_points)]


def test_large_response_is_written_as_one_document(
    spark, make_data, tmp_path, like_a_cluster
):
    names = ["A" + "".join(chars) for chars in product("abcdefg", repeat=4)]
    births = [
        ("main", name, "F", "1", None, str(year))
        for name in names
        for year in range(1975, 2020)
    ]
    input_dir = make_data(
        raw_forenames=births,
        name_requests=[(1, "forename", "%"), (2, "compare", '%,"\n,Aaaaa')],
    )
    service.forename_series(spark, input_dir, out=str(tmp_path))
    service.compare_names(spark, input_dir, out=str(tmp_path))
    (document,) = documents(tmp_path, "forename_documents")
    points = [
        (point["year"], point["name"]) for point in document["series"]["Vastoria"]
    ]
    assert len(points) > 100_000 and points == list(product(range(1975, 2020), names))
    (comparison,) = Warehouse(spark, str(tmp_path)).read(COMPARISON_DOCUMENTS).collect()
    assert [(item.item, len(item.points)) for item in comparison.items] == [
        ("%", len(births)),
        ('"', 0),
        ("Aaaaa", 45),
    ]


def test_wildcard_heavy_patterns_are_distributed_across_tasks(spark, nothing_is_small):
    patterns = ["".join(chars) for chars in product("%_", repeat=10)] + [
        f"%{a}_{b}%" for a, b in product("abc", "abc")
    ]
    patterns += ["".join(chars) for chars in product("_ab", repeat=7)]
    names = [
        "".join(chars) for length in (7, 10) for chars in product("ab", repeat=length)
    ]
    input_dfs = (
        spark.createDataFrame([(text,) for text in patterns], "pattern string"),
        spark.createDataFrame([(text,) for text in names], "name string"),
    )
    counts_df = series.match_names(*input_dfs).groupBy("pattern").count()
    assert_rows_equal(
        counts_df,
        Counter(
            pair[0]
            for pair in product(patterns, names)
            if brute_force.matches_like_pattern(*pair)
        ).items(),
    )
    by_partition = series.find_candidate_pairs(*input_dfs).groupBy(
        F.spark_partition_id()
    )
    _, row_counts, wildcard_counts = zip(
        *by_partition.agg(
            F.count("*"), F.count_if(F.col("pattern") == "_______")
        ).collect()
    )
    assert max(row_counts) < sum(row_counts) / 3 and sum(wildcard_counts) == 2**7


@pytest.fixture(scope="module")
def verdicts(data_dir):
    return run_sql("validate_entries", data_dir).to_pylist()


@pytest.fixture(scope="module")
def replayed(data_dir, verdicts):
    return brute_force.replay_changes(
        read_tables(data_dir), {row["change_id"] for row in verdicts if row["valid"]}
    )


def test_change_outcomes_match_sequential_replay(
    spark, data_dir, replayed, like_a_cluster
):
    assert_rows_equal(service.entry_change_outcomes(spark, data_dir), replayed[1])


def test_change_log_merge_is_idempotent(spark, make_data, tmp_path):
    input_dir = make_data(
        entry_changes=[(1, "update", 7, "Too early"), (2, "insert", 7, "Created")]
    )
    for _ in range(2):
        assert_rows_equal(
            service.merge_entry_changes(spark, input_dir, out=str(tmp_path)).select(
                "name"
            ),
            [("Created",)],
        )
