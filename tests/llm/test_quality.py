import random
from collections import Counter

import pytest

from onomast.llm import quality, queries
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, documents, make_edge_case_documents, prose

BASE_COUNT_COLUMNS = list(brute_force.base_counts(""))


def test_counts_match_brute_force_and_predictions_agree_with_labels(
    spark, sample_dir, sample_docs
):
    scored = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    assert len(scored) == len(sample_docs)
    for doc in sample_docs:
        assert {
            name: scored[doc.doc_id][name] for name in BASE_COUNT_COLUMNS
        } == brute_force.base_counts(doc.text)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    confusion_matrix = Counter(
        (row.quality, scored[row.doc_id].kept)
        for row in labels
        if not scored[row.doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert not any(row.kept and row.base_failed for row in scored.values())


def test_base_counts_at_boundary_values(spark):
    ngram = "a b c d e f g h"
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        ngram,
        " ".join("a" * 8),
        " ".join("a" * 9),
        f"{ngram} x {ngram} y {ngram}",
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        " ".join([*unique_words[:9], *unique_words[9:51], *unique_words[:9]]),
        " ".join([*unique_words[:9], *unique_words[9:50], *unique_words[:9]]),
        "same\n \n \nsame\nsame\r\nsame\n#*$%&|<>@",
    ]
    rows = sorted(quality.score_quality(documents(spark, texts)).collect())
    assert [{name: row[name] for name in BASE_COUNT_COLUMNS} for row in rows] == list(
        map(brute_force.base_counts, texts)
    )
    assert [row.n_repeat_words for row in rows[:4]] == [0, 0, 9, 24]
    assert [row.base_failed for row in rows[4:8]] == [True, False, False, True]
    assert (rows[8].n_dup_lines, rows[8].n_symbols) == (2, 8)


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies_on_good = (0.99, 0.97, 0.95, 0.9, 0.7)
    accuracies_on_bad = (0.9, 0.8, 0.7, 0.85, 0.3)

    def sample_votes():
        label = quality.GOOD if rng.random() < 0.7 else quality.BAD
        accuracies = accuracies_on_good if label == quality.GOOD else accuracies_on_bad
        return tuple(
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        )

    model = quality.fit_vote_model(Counter(sample_votes() for _ in range(50_000)), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies_on_good, abs=0.02)
    assert model.on_bad == pytest.approx(accuracies_on_bad, abs=0.02)


def test_noisy_rule_rejects_nothing_and_quality_matches_bayes_posterior(spark):
    clean_texts = [prose(seed) for seed in range(80)]
    junk_texts = ["### ".join(prose(seed).upper().split()) for seed in range(100, 120)]
    noisy_rule = quality.QualityRule(
        "coin", "n_distinct_words % 2 = 0", "n_distinct_words % 2 = 1"
    )
    rows = sorted(
        quality.score_quality(
            documents(spark, clean_texts + junk_texts), (*quality.RULES, noisy_rule)
        ).collect()
    )
    assert any(row.votes[-1] == quality.BAD for row in rows[:80])
    assert [row.kept for row in rows] == [True] * 80 + [False] * 20

    model = quality.fit_vote_model(
        Counter(tuple(row.votes) for row in rows), len(quality.RULES) + 1
    )
    for row in rows:
        joint_good = model.good_share
        joint_bad = 1 - model.good_share
        for vote, accuracy_on_good, accuracy_on_bad in zip(
            row.votes, model.on_good, model.on_bad
        ):
            joint_good *= {
                quality.GOOD: accuracy_on_good,
                quality.ABSTAIN: 1,
                quality.BAD: 1 - accuracy_on_good,
            }[vote]
            joint_bad *= {
                quality.GOOD: 1 - accuracy_on_bad,
                quality.ABSTAIN: 1,
                quality.BAD: accuracy_on_bad,
            }[vote]
        assert row.quality == pytest.approx(joint_good / (joint_good + joint_bad))


def test_clean_corpus_retains_all_documents(spark):
    texts = [
        prose(seed, 20 + 7 * seed, language)
        for seed in range(40)
        for language in ("aa", "bb", "cc")
    ]
    assert quality.drop_low_quality(documents(spark, texts)).count() == len(texts)


def test_edge_case_rows(odd_docs):
    expected = [
        (doc_id, *brute_force.base_counts(text).values())
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert to_multiset(
        quality.score_quality(odd_docs).select("doc_id", *BASE_COUNT_COLUMNS).collect()
    ) == to_multiset(expected)
    filtered_df = quality.drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    expected_retained = [
        (*doc, "given")
        for doc in make_edge_case_documents()
        if len(brute_force.words(doc[1])) >= 20
    ]
    assert to_multiset(
        filtered_df.select("doc_id", "text", "lang", "source", "kept").collect()
    ) == to_multiset(expected_retained)


def test_empty_input(no_docs):
    assert (
        quality.score_quality(no_docs).isEmpty()
        and quality.drop_low_quality(no_docs).isEmpty()
    )
