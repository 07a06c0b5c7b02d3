"""Scalability tests for skewed keys, long chains and physical plan structure."""

import random
import re
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from onomast.operators import chains, coverage, fingerprints, frames, joins, trends
from onomast.operators.rankings import count_frequencies, rank_facts
from onomast.operators.staging import Staging
from onomast.plans import runs
from onomast.plans.catalog import PLANS
from onomast.plans.context import open_read_views
from onomast.sources import landing
from onomast.tables import FORENAMES, SURNAMES
from onomast.warehouse import Warehouse
from tests import brute_force
from tests.builders import NOW, assert_rows_equal, run_sql, source


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def test_row_number_splits_skewed_key_across_partitions(spark, like_a_cluster):
    df = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", "id")
    numbered_df = frames.with_row_number(df, ["key"], [F.desc("id")], "position")
    assert_rows_equal(
        numbered_df.select("id", "position"),
        [(i, max(2000 - i, 1)) for i in range(3000)],
    )
    partition_sizes = Counter(
        pid
        for (pid,) in numbered_df.select(
            F.spark_partition_id() + 0 * F.col("position")
        ).collect()
    )
    assert max(partition_sizes.values()) < 2000


def test_large_offset_pagination_avoids_take_ordered(spark, like_a_cluster):
    page_df = frames.top_n_rows(
        spark.range(50_000), [F.desc("id")], limit=2, offset=40_000
    )
    assert page_df.collect() == [(40_001, 9999), (40_002, 9998)]
    assert "TakeOrdered" not in get_executed_plan(page_df)


def test_forward_fill_crosses_all_null_partitions(spark, like_a_cluster):
    df = spark.range(3000).selectExpr(
        "id DIV 2500 AS key", "id", "if(id IN (5, 2400), id, NULL) AS value"
    )
    filled_df = frames.forward_fill(df, ["key"], ["id"], "value", "previous").select(
        "id", "previous"
    )
    expected = (
        dict.fromkeys(range(3000))
        | dict.fromkeys(range(6, 2401), 5)
        | dict.fromkeys(range(2401, 2500), 2400)
    )
    assert_rows_equal(filled_df, expected.items())


def test_fingerprints_span_blocks_and_partitions(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(fingerprints, "HASHES_PER_BLOCK", 64)
    files = [("ab"[i % 3 == 0], f"file {i % 900}", f"{i:x}") for i in range(2000)]
    inventory_df = spark.createDataFrame(files, ["source_id", "filename", "file_hash"])
    fingerprints_df = fingerprints.compute_fingerprints(inventory_df, ["source_id"])
    hashes_by_source = {
        key: "".join(file[2] for file in sorted(files) if file[0] == key)
        for key in "ab"
    }
    assert_rows_equal(
        fingerprints_df,
        [
            (key, brute_force.sha256(hashes.encode()))
            for key, hashes in hashes_by_source.items()
        ],
    )


def test_chain_traversal_stops_at_cycles_and_terminal_nodes(spark):
    rng = random.Random(5)
    edges = {node: node + 1 for node in range(256)} | {
        node: rng.randrange(300, 362) for node in range(300, 360)
    }
    start_nodes = [0, 128, 129, 256, *range(300, 360)]
    expected = []
    for start in start_nodes:
        node, visited = start, []
        while node in edges and node not in visited:
            expected.append((start, node, len(visited)))
            node, visited = edges[node], [*visited, node]
    visits_df = chains.traverse_chains(
        spark.createDataFrame([(start,) for start in start_nodes * 2], "start int"),
        spark.createDataFrame(list(edges.items()), "node int, successor int"),
    )
    assert_rows_equal(visits_df.select("start", "node", "steps"), expected)


def test_ranking_sorts_distinct_counts_and_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    facts_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id AS name",
        "1L AS country_id",
        "2020 AS year",
        "greatest(10 - id, 1) AS count",
    )
    assert count_frequencies(facts_df, SURNAMES).count() == 10
    ranked_df = rank_facts(facts_df, SURNAMES)
    assert "skew=true" in get_executed_plan(ranked_df)
    assert ranked_df.where("rank = 10").count() == 100_000 - 9


@pytest.mark.parametrize(
    "name", ["forename_series", "compare_names", "follow_page_chain", "biggest_movers"]
)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, like_a_cluster, name):
    assert_rows_equal(PLANS[name](spark, odd_dir), run_sql(name, odd_dir))


def test_forename_facts_use_one_shuffle_and_no_python_udfs(spark, odd_dir):
    plan = get_executed_plan(PLANS["forename_facts"](spark, odd_dir))
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|SortMergeJoin|loaded_at|file_log_id", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "forename_rankings",
        "forename_share_history",
        "top_name_share",
        "biggest_movers",
        "trend_chart_series",
    ],
)
def test_plans_that_reuse_facts_scan_raw_data_once(spark, odd_dir, name):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*sex#",
                get_executed_plan(PLANS[name](spark, odd_dir)),
            )
        )
        == 1
    )


def test_latest_rankings_validate_and_shuffle_only_latest_years(
    spark, make_data, monkeypatch
):
    year_filters, in_years = [], Staging.in_years
    monkeypatch.setattr(
        Staging,
        "in_years",
        lambda staging, years: year_filters.append(years) or in_years(staging, years),
    )
    births = [
        ("main", "Ann", sex, "1", None, str(year))
        for year in range(2000, 2021)
        for sex in "FM"
    ]
    input_dir = make_data(
        raw_forenames=[*births, ("main", "B4d", "M", "1", None, "2030")]
    )
    top_names_df = PLANS["top_ten_forenames"](spark, input_dir)
    assert_rows_equal(
        top_names_df.select("gender", "year"), [("Female", 2020), ("Male", 2020)]
    )
    assert year_filters == [
        {2020, 2030},
        {2017, 2018, 2019, 2020},
    ] and "sex#" not in get_executed_plan(top_names_df)
    claims_df = open_read_views(spark, input_dir).staging(FORENAMES).claims
    assert re.search(
        r"FileScan parquet \[source_id#\d+,sex#\d+,year#\d+\]",
        get_executed_plan(claims_df),
    )


@pytest.mark.parametrize("years", [[2002, 2014], [2025], []])
def test_year_filter_keeps_undated_sources_in_their_assigned_year(
    spark, odd_dir, years
):
    expected = [
        row
        for row in run_sql("surname_facts", odd_dir).to_pylist()
        if row["year"] in years
    ]
    assert_rows_equal(
        open_read_views(spark, odd_dir).facts(SURNAMES, years=years), expected
    )


def test_mart_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    runs.refresh_marts(spark, odd_dir, out=str(tmp_path))
    plan = get_executed_plan(PLANS["name_history"](spark, str(tmp_path)))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*country_id#\d+L = 1", plan)
        and "EqualTo(name,Orlessa)" in plan
    )
    assert "raw_forenames" not in plan


def test_name_and_year_filters_each_skip_most_row_groups(spark, tmp_path, rows_read):
    table = replace(
        SURNAMES.facts,
        options=(*SURNAMES.facts.options, ("parquet.block.size", 16 * 1024)),
    )
    # Each name appears in two years, so min/max statistics for other year ranges cannot exclude it.
    facts_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "md5(string(id DIV 2)) AS name",
        "1 AS country_id",
        "1975 + id % 50 AS year",
        "id AS count",
    )
    with Warehouse(spark, str(tmp_path)).transaction() as txn:
        stored_df = txn.replace(table, facts_df)
    metadata = pq.read_metadata(*tmp_path.glob("**/*.parquet"))
    history_df = stored_df.where("name = md5('7')")
    rows_per_group = metadata.num_rows / metadata.num_row_groups
    assert metadata.num_row_groups > 50 and history_df.count() == 2
    assert rows_read(history_df.collect) < 3 * rows_per_group
    assert (
        rows_read(stored_df.where("year = 2001").collect) < 10_000 + 3 * rows_per_group
    )


def test_join_splits_key_skewed_on_both_sides_across_tasks(spark, nothing_is_small):
    left_df = spark.range(1200).selectExpr(
        "greatest(id - 999, 0) AS key", "id AS asked"
    )
    right_df = spark.range(5100).selectExpr(
        "greatest(id - 4999, 0) AS key", "id AS answer"
    )
    joined_df = joins.join_in_cells(left_df, right_df, "key")
    row_counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(row_counts) == joined_df.distinct().count() == 1000 * 5000 + 100
        and max(row_counts) < sum(row_counts) / 4
    )


def test_lookup_splits_skewed_key_across_tasks(spark, nothing_is_small):
    df = spark.range(3000).selectExpr("greatest(id - 2499, 0) AS key", "id")
    joined_df = joins.skew_safe_lookup(
        df,
        spark.range(10).selectExpr("id AS key", "-id AS value"),
        "key",
        spread_by="id",
    )
    stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("value").alias("found")
    )
    _, row_counts, match_counts = zip(*stats_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (3000, 2509) and max(
        row_counts
    ) < 1500


def test_supports_over_a_thousand_sources(spark, make_data):
    manifest = [source(f"s{i}") for i in range(1001)]
    births = [(f"s{i}", "Ann", "F", "2", None, "2020") for i in range(1001)]
    input_dir = make_data(
        source_manifest=manifest,
        raw_forenames=births,
        release_files=[("s1000/a.txt", b"", NOW)],
    )
    assert_rows_equal(
        PLANS["forename_facts"](spark, input_dir).select("name", "count"),
        [("Ann", 2002)],
    )
    assert_rows_equal(
        PLANS["archive_source_files"](spark, input_dir).select("source_id"),
        [("s1000",)],
    )


def test_trend_summary_finds_peak_for_very_large_counts(spark, odd_dir):
    rows = [
        ("Mason", 1, 2000, 10**15),
        ("Mason", 1, 9999, 10**15 - 1),
        ("Weaver", 1, 1, 2**63 - 1),
    ]
    facts_df = spark.createDataFrame(rows, SURNAMES.facts.schema)
    dimensions = open_read_views(spark, odd_dir).dimensions
    peaks_df = trends.trend_summary(facts_df, SURNAMES, dimensions).select(
        "name", "peak_year", "peak_count"
    )
    assert_rows_equal(peaks_df, [("Mason", 2000, 10**15), ("Weaver", 1, 2**63 - 1)])


def test_only_visited_pages_are_parsed_and_entries_bypass_python_udfs(spark, odd_dir):
    plan = get_executed_plan(PLANS["clean_listing_names"](spark, odd_dir))
    assert re.search(
        "Generate posexplode.*ArrowEvalPython.*regexp_extract_all.*LeftSemi.*html#",
        plan,
        re.DOTALL,
    )


def test_run_hashes_and_validates_files_once(spark, make_data, monkeypatch):
    spies = {
        name: Mock(wraps=getattr(landing, name))
        for name in ("describe_files", "validate_files")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(landing, name, spy)
    assert (
        runs.run_all_sources(
            spark, make_data(release_files=[("main/yob2020.txt", b"Ann,F,1", NOW)])
        ).count()
        == 1
    )
    assert [spy.call_count for spy in spies.values()] == [1, 1]


def test_plans_do_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    PLANS["source_scorecard"](session, odd_dir).collect()
    assert session.conf.getAll == original_conf


def test_cube_partition_count_scales_with_fact_count(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(coverage, "CUBE_FACTS_PER_TASK", 10)
    num_tasks = 3 * spark.sparkContext.defaultParallelism + 1
    facts_df = spark.range(10 * num_tasks).selectExpr(
        "string(id DIV 2) AS name",
        "1L AS gender_id",
        "1L AS country_id",
        "int(2000 + id % 2) AS year",
        "3L AS count",
    )
    cube_df = coverage.births_cube(facts_df, open_read_views(spark, odd_dir).dimensions)
    assert re.search(
        rf"hashpartitioning\(name#\d+, {num_tasks}\), REPARTITION_BY_NUM",
        get_executed_plan(cube_df),
    )
    totals = [
        (None, 30 * num_tasks, 5 * num_tasks),
        (2000, 15 * num_tasks, 5 * num_tasks),
        (2001, 15 * num_tasks, 5 * num_tasks),
    ]
    assert_rows_equal(
        cube_df.select("year", "total_births", "unique_names"), totals * 4
    )
