r"""LIKE-style user search patterns: `%` matches any text, `_` any character, and `\` escapes the next character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from onomast.functions.text import fold_case

# Added to both ends of a name so that n-grams can be anchored to its start or end.
BOUNDARY_MARKER = "^"
# N-gram sizes used to look up candidate matches for a pattern, in descending order.
NGRAM_SIZES = (8, 4, 2, 1)


def pattern_to_regex(pattern: Column) -> Column:
    """Convert `pattern` to a regular expression that matches entire case-folded names.

    Each `%` becomes an atomic group that commits to the earliest match of the text after it. This gives the same
    results as trying every position while preventing catastrophic backtracking. A dangling backslash matches
    nothing.
    """

    def token_to_regex(token: Column) -> Column:
        literal = F.regexp_replace(F.substring(token, -1, 1), r"\p{Punct}", r"\\$0")
        return (
            F.when(token == "%", ")(?>.*?")
            .when(token == "_", ".")
            .when(token == "\\", "(?!)")
            .otherwise(literal)
        )

    regex_body = F.array_join(
        F.transform(_tokenize_pattern(fold_case(pattern)), token_to_regex), ""
    )
    return F.concat(F.lit(r"(?s)\A(?>"), regex_body, F.lit(r"\z)"))


def add_boundary_markers(text: Column) -> Column:
    """Case-fold `text` and add `BOUNDARY_MARKER` to both ends."""
    return F.concat(F.lit(BOUNDARY_MARKER), fold_case(text), F.lit(BOUNDARY_MARKER))


def has_wildcard(pattern: Column) -> Column:
    """Return whether `pattern` contains an unescaped `%` or `_`."""
    return pattern.rlike(r"(?s)\A(?:\\.|[^%_])*+[%_]")


def fixed_match_length(pattern: Column) -> Column:
    """Return the exact length of the names that `pattern` matches, or null if it contains a `%` wildcard."""
    return F.when(
        ~F.array_contains(_tokenize_pattern(pattern), "%"),
        F.size(_tokenize_pattern(pattern)),
    )


def extract_literal_segments(pattern: Column) -> Column:
    """Extract the literals between wildcards. For any matching name, `add_boundary_markers(name)` contains them all."""
    segments = F.regexp_extract_all(
        add_boundary_markers(pattern), F.lit(r"(?s)(?:\\.|[^%_])++"), 0
    )
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def choose_ngram_size(segments: Column) -> Column:
    """Return the largest size in `NGRAM_SIZES` that does not exceed the length of the longest segment."""
    max_length = F.array_max(F.transform(segments, F.length))
    return F.coalesce(*(F.when(max_length >= size, size) for size in NGRAM_SIZES))


def char_ngrams(text: Column, size: Column) -> Column:
    """Return all character n-grams of length `size` in `text`."""
    return F.regexp_extract_all(text, F.format_string("(?s)(?=(.{%d})).", size))


def _tokenize_pattern(pattern: Column) -> Column:
    return F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|."), 0)
