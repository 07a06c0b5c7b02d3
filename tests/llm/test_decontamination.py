import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onomast.llm import decontamination, queries
from onomast.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, documents, make_edge_case_documents, prose

BENCHMARK_SCHEMA = "item_id long, text string"


def collect_contamination_results(docs, benchmark, *config_args):
    rows = decontamination.find_contamination(docs, benchmark, *config_args).collect()
    return to_multiset((*row[:3], row.item_ids, row.contaminated) for row in rows)


def common_prefix_length(a, b):
    return next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


@given(
    st.lists(st.integers(0, 2), max_size=80),
    st.lists(st.integers(-1, 2), min_size=1, max_size=12),
)
@settings(max_examples=200)
def test_suffix_array_matches_naive_sort_and_scan(symbols, pattern):
    symbols = [*symbols, 3]
    index = SuffixArray(np.array(symbols))
    starts = np.arange(len(pattern))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    search_args = np.array(pattern), starts, len(pattern) - starts
    insertions = index.insert(*search_args)
    max_prefix_lengths = [
        max(common_prefix_length(pattern[start:], symbols[i:]) for start in starts)
        for i in range(len(symbols))
    ]
    assert index.agreement(*search_args, insertions).tolist() == max_prefix_lengths
    matches = zip(
        starts,
        insertions.longest,
        index.found_at(insertions),
        *index.ranges(*search_args),
    )
    for start, longest, position, low, high in matches:
        lengths = [
            common_prefix_length(pattern[start:], symbols[i:])
            for i in range(len(symbols))
        ]
        assert longest == max(lengths) == lengths[position]
        assert sorted(index.order[low:high]) == [
            i for i, n in enumerate(lengths) if n == len(pattern) - start
        ]


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    items = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    reference_rows = brute_force.detect_contamination(
        [doc[:2] for doc in sample_docs], items
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    longest_matches = brute_force.longest_matches(
        [doc[:2] for doc in sample_docs], items
    )
    expected_with_matches = [
        (*row, *match[1:]) for row, match in zip(expected, longest_matches)
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir).collect()
    ) == to_multiset(expected_with_matches)


def test_repetitive_text_in_small_shards_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_text(word_limit):
        return rng.choice([" ", ", ", "_"]).join(
            rng.choices(["a", "B", "b", "é", "É7"], k=rng.randrange(word_limit))
        )

    texts = [generate_text(60) for _ in range(60)]
    items = [(i % 17, generate_text(12)) for i in range(20)]
    config = decontamination.OverlapConfig(window=5, shard_bytes=200)
    args = (
        documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        config,
    )
    assert collect_contamination_results(*args) == to_multiset(
        brute_force.detect_contamination(enumerate(texts), items, window=5)
    )
    longest_df = decontamination.find_contamination(*args).select(
        "doc_id", "longest_match", "longest_start"
    )
    assert to_multiset(longest_df.collect()) == to_multiset(
        brute_force.longest_matches(enumerate(texts), items)
    )


def test_match_length_is_bounded_by_item_length(spark):
    docs = documents(spark, ["no " + "yes " * 50, "no"])
    benchmark = spark.createDataFrame([(1, "Yes")], BENCHMARK_SCHEMA)
    rows = sorted(decontamination.find_contamination(docs, benchmark).collect())
    assert [(row.n_hit, row.longest_match, row.longest_start) for row in rows] == [
        (50, 1, 1),
        (0, 0, None),
    ]


def test_counts_shared_prompt_hits_without_listing_item_ids(spark, monkeypatch):
    prompt = prose("prompt", 30)
    store = decontamination._BenchmarkStore(
        spark.createDataFrame(
            [(i, f"{prompt} q{i}") for i in range(2000)], BENCHMARK_SCHEMA
        ),
        None,
    )
    texts = pa.array([f"{prose(i, 20)} {prompt}" for i in range(500)])
    assert len(decontamination._search_texts(texts, store, 13)[499]["item_ids"]) == 2000
    monkeypatch.delattr(decontamination._WindowMatches, "quoted")
    assert (
        decontamination._count_hits(texts, store, 13).to_pylist()
        == [{"n_words": 50, "n_hit": 30}] * 500
    )


def test_threshold_is_five_percent_and_matches_do_not_span_documents(spark):
    item = [f"q{i}" for i in range(20)]
    texts = map(
        " ".join,
        (["x"] * 247 + item[:13], ["x"] * 248 + item[:13], item[:12], item[12:], item),
    )
    docs = documents(spark, texts).coalesce(1)
    benchmark = spark.createDataFrame([(7, " ".join(item))], BENCHMARK_SCHEMA)
    rows = sorted(decontamination.find_contamination(docs, benchmark).collect())
    assert [row.contaminated for row in rows] == [True, False, False, False, True]
    assert [row.spans for row in rows] == [[(247, 13)], [(248, 13)], [], [], [(0, 20)]]
    assert [row.item_ids for row in rows] == [["7"], ["7"], [], [], ["7"]]
    assert [row.longest_match for row in rows] == [13, 13, 12, 8, 20]


def test_finds_longest_matches_across_shards(spark):
    docs = documents(spark, ["z a b y", "b c d", None, "z z z a b c"])
    longest_df = decontamination.find_longest_matches(
        docs, spark.createDataFrame([(1, "A b c d e")], BENCHMARK_SCHEMA), shard_bytes=4
    )
    assert sorted(longest_df.collect()) == [
        ("1", 0, 3, 3, 3),
        ("1", 1, 3, 1, 0),
        ("1", 2, 2, 1, 1),
        ("1", 3, 1, 1, 2),
    ]


def test_edge_case_rows(spark, odd_docs, clashing):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "two WORDS"),
        (4, prose(10)),
        (4, prose(10)),
    ]
    items += [
        (4, prose("twice", 40)),
        (5, prose("long", 3000, "bb")),
        (10, prose(10, 13)),
    ]
    benchmark = clashing(spark.createDataFrame(items, BENCHMARK_SCHEMA))
    expected = brute_force.detect_contamination(
        [doc[:2] for doc in make_edge_case_documents()], items
    )
    assert collect_contamination_results(odd_docs, benchmark) == to_multiset(expected)
    filtered_df = decontamination.drop_contaminated(odd_docs, benchmark)
    assert filtered_df.columns == odd_docs.columns
    assert to_multiset(
        filtered_df.select("doc_id", "contaminated").collect()
    ) == to_multiset((r[0], "given") for r in expected if not r[-1])
    longest_df = (
        decontamination.find_longest_matches(odd_docs, benchmark)
        .where("item_start = 0")
        .select("item_id", "words")
    )
    assert sorted(longest_df.collect()) == [
        ("", 2),
        ("10", 13),
        ("4", 120),
        ("5", 3000),
    ]


def test_empty_input(spark, odd_docs, no_docs):
    assert decontamination.find_longest_matches(
        no_docs, spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(
            odd_docs, spark.createDataFrame([], BENCHMARK_SCHEMA)
        ).count()
        == odd_docs.count()
    )
    assert not collect_contamination_results(
        no_docs, spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    )
    assert collect_contamination_results(
        documents(spark, [None]), spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    ) == to_multiset([(0, 0, 0, (), False)])


@pytest.mark.parametrize(("kept_bytes", "reads"), [(10**6, 1), (0, 3)])
def test_small_benchmark_is_cached_and_large_benchmark_is_read_per_shard(
    spark, monkeypatch, kept_bytes, reads
):
    open_spy = Mock(wraps=decontamination.open_location)
    monkeypatch.setattr(decontamination, "open_location", open_spy)
    monkeypatch.setattr(decontamination, "_KEPT_BYTES", kept_bytes)
    store = decontamination._BenchmarkStore(
        spark.createDataFrame([(1, prose(1))], "item_id long, text string"), 100
    )
    texts = pa.array([prose(1), prose(2), prose(1)])
    results = decontamination._search_texts(texts, store, 13)
    assert results.field("n_hit").to_pylist() == [120, 0, 120]
    assert open_spy.call_count == reads * len(store.files)
