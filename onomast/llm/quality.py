"""Quality filtering by weak supervision.

Each rule votes for a document, against it, or abstains. Expectation-maximisation learns from the rules'
agreements how often each is right about good and about bad documents (Dawid and Skene, 1979), with no labels.
A document is then judged by its probability of being good, so one unreliable rule cannot reject it.

Texts are measured and scored by built-in functions. Only the count of each pattern of votes is collected:
at most three to the power of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.llm.frames import (
    WORD_PATTERN,
    identity,
    let,
    empty_if_null,
    without,
    words,
)
from onomast.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 8
TOO_SHORT_OR_REPETITIVE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# What is believed before any vote is seen, and for how many documents that belief counts.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.4
PRIOR_DOCUMENTS = 4

# How many documents there are with each pattern of votes.
VotePatternCounts = Mapping[tuple[int, ...], float]


@dataclass(frozen=True)
class QualityRule:
    """Two SQL conditions on the columns of `measure`. `bad` goes first; if neither holds, the rule abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 8 * n_words",
        "word_chars > 12 * n_words",
    ),
    QualityRule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    QualityRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    QualityRule(
        "plain_words", "n_plain_words > 0.9 * n_words", "n_plain_words < 0.75 * n_words"
    ),
    QualityRule(
        "function_words",
        "n_short_words > 0.15 * n_words",
        "n_short_words < 0.05 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.88)",
        "n_distinct_words < pow(n_words, 0.75)",
    ),
    QualityRule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and how often each rule's vote is right on a good and on a bad one."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """For each rule, what its votes add to the log odds of being good."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.on_good, self.on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        """The probability that a document with this array of votes is good."""
        log_odds = F.lit(self.prior_log_odds)
        for rule, worth in enumerate(self.evidence()):
            log_odds += (
                F.when(votes[rule] == GOOD, worth[GOOD])
                .when(votes[rule] == BAD, worth[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Per row: `doc_id`, `identity`, the counts of `measure`, `votes`, `quality`, `base_failed` and `kept`.

    `quality` is the probability of being good. A document is kept if that reaches `threshold`, unless it fails
    the base test: under 20 words, or over 30% of them in repeated phrases. So null and empty texts are rejected.
    Texts of any length are read whole. Every row votes and is judged by itself, also where rows repeat or ids
    are null, and an empty table gives an empty result.
    """
    counts = docs.select(
        "doc_id",
        identity(docs).alias("identity"),
        F.inline(F.array(compute_text_stats(docs["text"]))),
    )
    voted = materialize(counts).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    quality = fit_vote_model(patterns, len(rules)).probability(F.col("votes"))
    scored = voted.withColumns(
        {"quality": quality, "base_failed": F.expr(TOO_SHORT_OR_REPETITIVE)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """The rows of `docs` that `score_quality` keeps."""
    return without(docs, score_quality(docs, rules, threshold).where(~F.col("kept")))


def fit_vote_model(
    patterns: VotePatternCounts, n_rules: int, tolerance: float = 1e-6
) -> VoteModel:
    """Run expectation-maximisation on counts of vote patterns until the estimates move by `tolerance` at most."""
    counted = sorted(patterns.items())
    model = VoteModel(
        PRIOR_GOOD_SHARE, (PRIOR_ON_GOOD,) * n_rules, (PRIOR_ON_BAD,) * n_rules
    )
    while True:
        evidence = model.evidence()
        good, bad = {}, {}
        for votes, count in counted:
            log_odds = model.prior_log_odds + sum(
                worth[vote] for worth, vote in zip(evidence, votes)
            )
            good[votes] = count * (1 + math.tanh(log_odds / 2)) / 2
            bad[votes] = count - good[votes]
        earlier = (model.good_share, *model.on_good, *model.on_bad)
        accuracies = (_estimate_accuracies(good, bad, rule) for rule in range(n_rules))
        share = (sum(good.values()) + PRIOR_GOOD_SHARE * PRIOR_DOCUMENTS) / (
            sum(patterns.values()) + PRIOR_DOCUMENTS
        )
        model = VoteModel(share, *zip(*accuracies))
        if (
            math.dist(earlier, (model.good_share, *model.on_good, *model.on_bad))
            <= tolerance
        ):
            return model


def _estimate_accuracies(
    good: VotePatternCounts, bad: VotePatternCounts, rule: int
) -> tuple[float, float]:
    """The likeliest accuracies of a rule that is no worse than chance, so that its votes keep their meaning."""

    def right_and_cast(
        documents: VotePatternCounts, truth: int, prior: float
    ) -> tuple[float, float]:
        right = sum(count for votes, count in documents.items() if votes[rule] == truth)
        cast = sum(
            count for votes, count in documents.items() if votes[rule] != ABSTAIN
        )
        return right + prior * PRIOR_DOCUMENTS, cast + PRIOR_DOCUMENTS

    good_right, good_cast = right_and_cast(good, GOOD, PRIOR_ON_GOOD)
    bad_right, bad_cast = right_and_cast(bad, BAD, PRIOR_ON_BAD)
    if good_right / good_cast + bad_right / bad_cast >= 1:
        return good_right / good_cast, bad_right / bad_cast
    in_favour = (good_right + bad_cast - bad_right) / (good_cast + bad_cast)
    return in_favour, 1 - in_favour


def compute_text_stats(text: Column) -> Column:
    """A struct of counts that describe `text`.

    `word_chars`, `n_symbols`, `n_non_letters` and `n_capitals` count code points inside words. A plain word is
    letters, perhaps with quotes, brackets or one mark of punctuation around them; a short one is a bare word of
    two or three letters. Lines count if they hold a word, and are duplicates if they equal an earlier one.
    """
    text = empty_if_null(text)

    def counts(found: Column, lines: Column, length: Column) -> Column:
        def characters(kind: str) -> Column:
            return length - F.length(F.regexp_replace(text, f"{kind}+", ""))

        def matching(shape: str) -> Column:
            return F.size(F.filter(found, lambda word: word.rlike(f"^{shape}$")))

        values = {
            "n_words": F.size(found),
            "word_chars": F.length(F.array_join(found, "")),
            "n_symbols": characters("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(found),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(found)),
            "n_plain_words": matching(
                r"""["(\p{Pi}¿¡]?\p{L}[\p{L}\p{M}'’-]*+[")\p{Pf}]?[.,;:!?]?["\p{Pf}]?"""
            ),
            "n_short_words": matching(r"\p{L}{2,3}"),
            "n_non_letters": characters(r"[^\p{L}\p{M}\s]"),
            "n_capitals": characters(r"\p{Lu}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(
        words(text).alias("found"),
        worded_lines.alias("lines"),
        F.length(text).alias("length"),
    )
    return let(parts, lambda part: counts(part.found, part.lines, part.length))


def _count_words_in_repeats(found: Column) -> Column:
    """How many words lie in windows that occur twice or more. Only windows with a repeated hash are spelled out."""

    def spelled(start: Column) -> Column:
        return _make_window_entry(
            F.array_join(F.slice(found, start + 1, REPEAT_WINDOW), " "), start
        )

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        starts = _duplicate_key_starts(
            F.transform(
                _duplicate_key_starts(F.transform(hashes, _make_window_entry)), spelled
            )
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(starts, covered)
        )

    return let(_window_hashes(found, REPEAT_WINDOW), count)


def _window_hashes(found: Column, width: int) -> Column:
    """A hash of every run of `width` words, a power of two, made from the hashes of its halves."""

    def combined(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - width // 2, F.lit(0))
        firsts = F.slice(halves, 1, count)
        seconds = F.slice(halves, width // 2 + 1, count)
        return F.zip_with(
            firsts, seconds, lambda first, second: F.xxhash64(first, second)
        )

    return found if width == 1 else let(_window_hashes(found, width // 2), combined)


def _make_window_entry(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_key_starts(entries: Column) -> Column:
    """The sorted starts of the entries whose key is not unique."""

    def with_twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, at: own.key.isin(
                F.get(ordered, at - 1).key, F.get(ordered, at + 1).key
            ),
        )

    return F.sort_array(let(F.sort_array(entries), with_twins)["start"])
