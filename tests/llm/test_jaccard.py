import random

import numpy as np
import pytest

from onomast.llm import jaccard, prefixes, queries
from onomast.llm.prefixes import JaccardConfig
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, documents, make_edge_case_documents, prose


def collect_jaccard_clusters(docs, resemblance):
    return to_multiset(
        jaccard.jaccard_join(docs, resemblance).documents.drop("copy_of").collect()
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [30, 85, 100])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    config = JaccardConfig(percent=percent, frequent=(4, 16))
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 80), *rng.integers(80, 1500, 100).tolist()] * 3:
        shingles = np.sort(rng.integers(0, 2**64, union_size, dtype=np.uint64))
        levels = rng.integers(rng.integers(1, 6), 6, union_size).astype(np.uint8)
        # The sets differ either in their rarest shingles (the worst case for prefix filtering) or at random.
        order = (
            np.argsort(levels, kind="stable")
            if rng.random() < 0.5
            else rng.permutation(union_size)
        )
        diff_indices = order[: union_size - config.least_shared(union_size)]
        levels[diff_indices[rng.random(len(diff_indices)) < rng.random() - 0.5]] = 0
        drop_from_first = rng.random(len(diff_indices)) < rng.choice([0, 0.5])
        set_indices = [
            np.delete(np.arange(union_size), dropped)
            for dropped in (
                diff_indices[drop_from_first],
                diff_indices[~drop_from_first],
            )
        ]
        assert np.intersect1d(
            *(
                prefixes.compute_signatures(shingles[indices], levels[indices], config)
                for indices in set_indices
            )
        ).size


def test_single_shared_shingle_yields_candidate_only_if_rare():
    shingles = np.sort(
        np.random.default_rng(1).integers(0, 2**64, 399, dtype=np.uint64)
    )
    shingle_sets = shingles[::2], np.append(shingles[0], shingles[1::2])
    for level, n_shared in ((1, 1), (6, 0), (12, 0)):
        signatures = [
            prefixes.compute_signatures(
                shingle_set, np.full(200, level, np.uint8), JaccardConfig()
            )
            for shingle_set in shingle_sets
        ]
        assert np.intersect1d(*signatures).size == n_shared


def test_signature_count_scales_linearly_with_set_size():
    for size in (200, 2000, 200_000):
        shingles = np.sort(
            np.random.default_rng(size).integers(0, 2**64, size, dtype=np.uint64)
        )
        assert (
            len(
                prefixes.compute_signatures(
                    shingles, np.full(size, 20, np.uint8), queries.JACCARD_CONFIG
                )
            )
            < 3 * size
        )


def test_spanning_forest_preserves_connected_components():
    for seed in range(30):
        edges = [
            (a, b)
            for a, b in np.random.default_rng(seed)
            .integers(0, 40, (seed * 2, 2))
            .tolist()
            if a != b
        ]
        forest = [
            edges[i]
            for i in jaccard._spanning_forest(
                np.array(edges, dtype=np.int64).reshape(-1, 2).T
            )
        ]
        roots = brute_force.find_connected_components(range(40), edges)
        assert brute_force.find_connected_components(
            range(40), forest
        ) == roots and len(forest) == 40 - len(set(roots.values()))


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force.cluster_by_jaccard([doc[:2] for doc in sample_docs], 4, 85)
    assert to_multiset(
        queries.similar_documents(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_chained_and_dense_clusters_in_small_tiles_match_brute_force(
    spark, nothing_is_small
):
    rng, texts = random.Random(2), [prose("crowd", 90), prose("chain", 70)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng.choice([1, 2, 2, 4]), rng))
    texts += [apply_random_edits(texts[0], rng.randrange(7), rng) for _ in range(120)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(120)]
    config = JaccardConfig(3, 75, frequent=(4, 32), block_bytes=2000, tile_shingles=700)
    result = jaccard.jaccard_join(documents(spark, texts), config)
    rows = result.documents.collect()
    links = result.links.collect()
    expected = brute_force.cluster_by_jaccard(list(enumerate(texts)), 3, 75)
    assert to_multiset(
        (row.doc_id, row.n_shingles, row.component_id) for row in rows
    ) == to_multiset(expected)

    shingles = [brute_force.build_shingles(text, 3) for text in texts]
    assert all(
        (n_shared, union_size)
        == (len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b, n_shared, union_size in links
    )
    edges = [
        *(link[:2] for link in links),
        *((row.doc_id, row.copy_of) for row in rows),
    ]
    assert brute_force.find_connected_components(range(len(texts)), edges) == {
        doc_id: root for doc_id, _, root in expected
    }


def test_large_cluster_yields_one_edge_per_near_duplicate(spark):
    rng = random.Random(3)
    text = prose("popular", 200)
    texts = [apply_random_edits(text, 1, rng) for _ in range(1500)] + [text] * 500
    result = jaccard.jaccard_join(
        documents(spark, texts), JaccardConfig(tile_shingles=10_000)
    )
    assert {row.component_id for row in result.documents.collect()} == {
        0
    } and result.links.count() == 1500


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in zip("aabb", (20, 17, 100, 84))
    ]
    expected = [(0, 20, 0), (1, 17, 0), (2, 100, 2), (3, 84, 3)]
    assert collect_jaccard_clusters(
        documents(spark, texts), JaccardConfig(1, 85)
    ) == to_multiset(expected)


def test_edge_case_rows(odd_docs):
    expected = brute_force.cluster_by_jaccard(
        [doc[:2] for doc in make_edge_case_documents()], 5, 80
    )
    assert collect_jaccard_clusters(odd_docs, JaccardConfig()) == to_multiset(expected)


def test_empty_input_and_blank_documents(spark, no_docs):
    assert not collect_jaccard_clusters(no_docs, JaccardConfig())
    assert collect_jaccard_clusters(
        documents(spark, [None, " ", " "]), JaccardConfig()
    ) == to_multiset([(0, 0, 0), (1, 0, 1), (2, 0, 2)])
