import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onomast.llm import queries, simhash
from onomast.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, make_edge_case_documents


def flip_random_bits(rng, value, num_bits):
    """Flip `num_bits` random bits of `value` and return the result as a signed 64-bit integer."""
    return (
        value % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), num_bits)) ^ 2**63
    ) - 2**63


def collect_component_roots(nodes, edges_df):
    return {node: node for node in nodes} | dict(
        connected_components(edges_df).collect()
    )


@given(st.text(st.sampled_from("aAbÄä \t\n\x0b\x1c\u00a0")))
@settings(max_examples=300)
def test_fingerprints_match_brute_force(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == brute_force.simhash(text)


def test_sample_matches_all_pairs_comparison(spark, sample_dir, sample_docs):
    fingerprints = {doc.doc_id: brute_force.simhash(doc.text) for doc in sample_docs}
    components = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 4)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root_id]
        for doc_id, root_id in components.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert to_multiset(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("region_rows", [10_000, 16])
def test_tile_and_region_partitioning_preserves_connected_components(
    spark, region_rows, nothing_is_small
):
    rng = random.Random(5)
    values = {0, 15, 255, 2**13 - 1, -1, -16}
    for _ in range(60):
        value = flip_random_bits(rng, 0, rng.randrange(20, 44))
        values.update(
            value := flip_random_bits(rng, value, rng.choice([1, 4, 4, 5]))
            for _ in range(6)
        )
    values.update(flip_random_bits(rng, 0x5555_5555_5555_5555, 3) for _ in range(200))
    config = simhash.SimHashConfig(tile_rows=8, region_rows=region_rows)
    assert (len(simhash.region_masks(len(values), config)) > 1) == (region_rows == 16)
    edges_df = simhash.find_spanning_links(
        spark.createDataFrame([(v,) for v in values], "fingerprint long"), config
    )
    expected_pairs = brute_force.find_near_duplicate_pairs(
        {value: value for value in values}, 4
    )
    assert brute_force.find_connected_components(
        values, edges_df.collect()
    ) == brute_force.find_connected_components(values, expected_pairs)


@pytest.mark.parametrize("count", [10**6, 10**8, 3 * 10**10, 10**12])
def test_near_duplicates_share_a_region_of_bounded_size(count):
    rng = random.Random(count)
    masks = simhash.region_masks(count, simhash.SimHashConfig())
    assert len(masks) <= 35 and all(count >> mask.bit_count() < 2**17 for mask in masks)
    mask_bits = [bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)]
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(mask_bits, 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_connected_components_of_long_path_and_star_graphs(spark, nothing_is_small):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (1000, 1001),
        (1001, 1000),
    ]
    nodes = {node for edge in edges for node in edge}
    assert collect_component_roots(
        nodes, spark.createDataFrame(edges, "a long, b long")
    ) == brute_force.find_connected_components(nodes, edges)


def test_edge_case_rows(odd_docs, nothing_is_small):
    rows = simhash.find_near_duplicate_groups(odd_docs).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64) for row in rows
    ) == to_multiset(
        (doc_id, brute_force.simhash(text))
        for doc_id, text, *_ in make_edge_case_documents()
    )
    duplicates = [(row.doc_id, row.component_id) for row in rows if not row.is_first]
    assert to_multiset(duplicates) == to_multiset(
        [(2, 1), (3, 1), (None, 1), (10, 7), (None, 11)]
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [-6, 1, 4, 5, 7, 8, 9, 9, *range(11, 30), None]
    assert to_multiset(
        deduplicated_df.select("doc_id", "fingerprint").collect()
    ) == to_multiset((doc_id, "given") for doc_id in expected_ids)


def test_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []
