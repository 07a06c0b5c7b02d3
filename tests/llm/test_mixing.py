import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from onomast.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.made_up import DOCUMENT_SCHEMA, to_multiset, make_edge_case_documents


def test_redistributes_shortfall_from_capped_sources():
    assert mixing.allocate_by_weight(Fraction(100), [1, 2, 3, 0], [300, 50, 6, 9]) == [
        44,
        50,
        6,
        0,
    ]
    assert mixing.allocate_by_weight(Fraction(100), [1, 1], [0, 30]) == [0, 30]


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shard_ranges_are_balanced_disjoint_and_cover_all_quotas(shards):
    quotas = np.array([5000, 0, 1, 37, 400_000_000])
    starts, counts = map(
        np.array,
        zip(
            *(mixing.shard_ranges(quotas, shards, shard, 0) for shard in range(shards))
        ),
    )
    assert np.array_equal(starts + counts, counts.cumsum(axis=0)) and np.array_equal(
        counts.sum(axis=0), quotas
    )
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_have_hypergeometric_mean_and_variance():
    counts = [
        mixing.shard_ranges(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1024, 5001])
def test_blocks_are_permuted(size):
    first, second = (
        mixing.permute(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or sorted(first) != first != second


def test_sample_meets_source_targets(spark, sample_dir, sample_docs):
    rows = {row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()}
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for doc in sample_docs:
        row = rows[doc.doc_id]
        assert row.size == len(brute_force.words(doc.text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
            3 * row.size,
        )
        sizes[doc.source] += row.size
        sampled_words[doc.source] += row.taken
        max_doc_size[doc.source] = max(max_doc_size[doc.source], row.size)
    targets = brute_force.compute_mix_targets(sizes)
    assert all(
        rows[doc.doc_id][2:4] == (sizes[doc.source], float(targets[doc.source]))
        for doc in sample_docs
    )
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source] / 2 + 1
        for source in sizes
    )


def test_shards_match_plan_and_are_shuffled(spark, nothing_is_small):
    rows = [
        (i, "word " * 10, None, "hot" if i >= 300 else None if i >= 20 else "rare")
        for i in range(1200)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    config = mixing.MixConfig({"hot": 1, "rare": 1, None: 1}, block_words=20, shards=4)
    planned = mixing.plan_mix(docs, config).collect()
    mixed = (
        mixing.mix_documents(docs.repartition(7), config)
        .withColumn("shard", F.spark_partition_id())
        .collect()
    )
    assert to_multiset((row.doc_id, row.shard) for row in mixed) == to_multiset(
        (row.doc_id, s) for row in planned for s in row.shards
    )
    assert Counter(row.source for row in mixed) == {"rare": 60, "hot": 570, None: 570}
    assert Counter(row.shard for row in mixed) == dict.fromkeys(range(4), 300)
    assert (
        sum(row.source != next_row.source for row, next_row in zip(mixed, mixed[1:]))
        > 550
    )


def test_sampling_and_shard_assignment_match_sequential_reference(spark):
    rows = [(i, "word " * (i * 7 % 23), None, "abc"[i**2 % 7 % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    config = mixing.MixConfig(queries.cycling_weights, block_words=40, shards=5)
    # The reference uses Spark only for the hashes that define the random order.
    hashes = dict(
        docs.select(
            "doc_id", F.xxhash64(mixing._row_identity(docs), F.lit(config.seed))
        ).collect()
    )
    sizes = {
        source: {
            doc_id: len(text.split())
            for doc_id, text, _, doc_source in rows
            if doc_source == source
        }
        for source in "abc"
    }
    targets = brute_force.compute_mix_targets(
        {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    )
    quotas = [math.ceil(targets[source] / 40) for source in sizes]

    def assign_shards(blocks, low, high):
        if high - low == 1:
            return {
                (source, block): low
                for source, source_blocks in zip(sizes, blocks)
                for block in source_blocks
            }
        middle = (low + high) // 2
        rng = np.random.default_rng([config.seed, low, high])
        n_lower = sum(quotas) * middle // 5 - sum(quotas) * low // 5
        splits = rng.multivariate_hypergeometric([*map(len, blocks)], n_lower)
        lower, upper = zip(
            *(
                (source_blocks[:split], source_blocks[split:])
                for source_blocks, split in zip(blocks, splits)
            )
        )
        return assign_shards(lower, low, middle) | assign_shards(upper, middle, high)

    permuted = [
        mixing.permute(np.arange(n), np.full(n, n), np.full(n, key)).tolist()
        for key, n in enumerate(quotas)
    ]
    shard_by_block = assign_shards(permuted, 0, 5)
    expected = {doc_id: (0, []) for doc_id in hashes}
    for source, doc_sizes in sizes.items():
        offset = 0
        for doc_id in (
            sorted(
                doc_sizes,
                key=lambda doc_id: (
                    hashes[doc_id] % math.isqrt(len(doc_sizes)),
                    hashes[doc_id],
                ),
            )
            * 3
        ):
            if (
                doc_sizes[doc_id]
                and (midpoint := offset + doc_sizes[doc_id] // 2) < targets[source]
            ):
                expected[doc_id] = expected[doc_id][0] + doc_sizes[doc_id], sorted(
                    [*expected[doc_id][1], shard_by_block[source, midpoint // 40]]
                )
            offset += doc_sizes[doc_id]
    assert {
        row.doc_id: (row.taken, row.shards)
        for row in mixing.plan_mix(docs, config).collect()
    } == expected


def test_exceeding_block_limit_raises_instead_of_resizing_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 11)
    docs = spark.createDataFrame(
        [(i, "word " * 10, None, "a") for i in range(30)], DOCUMENT_SCHEMA
    )
    with pytest.raises(ValueError, match="block_words to 30 or more"):
        mixing.plan_mix(docs, mixing.MixConfig({"a": 1}, block_words=20))
    assert (
        mixing.mix_documents(docs, mixing.MixConfig({"a": 1}, block_words=30)).count()
        == 30
    )


def test_edge_case_rows(odd_docs):
    sizes = Counter()
    for _, text, _, source in make_edge_case_documents():
        sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_mix_targets(sizes)
    planned = mixing.plan_mix(odd_docs, queries.MIX_CONFIG).collect()
    assert to_multiset(row[:4] for row in planned) == to_multiset(
        (doc_id, len(brute_force.words(text)), sizes[source], float(targets[source]))
        for doc_id, text, _, source in make_edge_case_documents()
    )
    assert all(row.taken == 3 * row.size for row in planned if row.doc_id != 4)
    mixed_df = mixing.mix_documents(odd_docs, queries.MIX_CONFIG)
    assert mixed_df.columns == odd_docs.columns
    assert to_multiset(mixed_df.select("doc_id", "shard").collect()) == to_multiset(
        (r.doc_id, "given") for r in planned for _ in r.shards
    )


def test_empty_input(no_docs):
    assert (
        mixing.plan_mix(no_docs, queries.MIX_CONFIG).collect()
        == mixing.mix_documents(no_docs, queries.MIX_CONFIG).collect()
        == []
    )
