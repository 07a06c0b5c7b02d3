"""Texts and tables that are made up for the tests."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ri mo ta su ne ho ya ki".split(),
    "bb": "sch ung ei ter ü ber lich en st".split(),
    "cc": "ли на ст ов ра ко ем ий то".split(),
}


def prose(seed, n_words=120, language="aa"):
    """Generate sentences of synthetic words, deterministic for the given arguments."""
    rng = random.Random(f"{language} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 3, 4, 4])))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )
    return "\n".join(sentences)


def make_edge_case_documents():
    """Return rows covering nulls in every column; empty, blank and very long texts; and duplicate texts, ids and rows."""
    return [
        *(
            (doc_id, prose(doc_id), "aa", f"source {doc_id % 3}")
            for doc_id in range(10, 30)
        ),
        (1, None, "aa", "source 0"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "bb", "blank"),
        (4, prose("long", 30_000, "bb"), "bb", None),
        (5, "Ünï\u00a0cödé 😀 İ\x00x <|endoftext|> a\u0301 \u2028 A", "cc", "source 1"),
        (-6, "Two words", None, "source 1"),
        (7, prose(10), "aa", "source 2"),
        (8, prose("twice"), "aa", "source 0"),
        (8, prose("twice"), "aa", "source 0"),
        (9, prose("one of two"), "aa", "source 0"),
        (9, prose("the other"), "aa", "source 0"),
        (None, prose("no id"), "aa", "source 1"),
        (None, prose(11), "aa", "source 1"),
        (None, None, None, None),
    ]


def documents(spark, texts):
    """Create a DataFrame from `texts` with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def to_multiset(rows):
    """Convert rows to a multiset of tuples for order-independent comparison that preserves duplicates."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
