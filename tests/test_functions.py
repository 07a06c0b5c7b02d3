"""Test column expressions."""

import math
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onomast.functions import names, numbers, patterns, text
from onomast.plans import cleaning
from tests.builders import assert_rows_equal, source


def evaluate_column_function(spark, function, values, *types):
    """Apply a column function to each value, or tuple of values, and return the results in order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = spark.createDataFrame(
        rows,
        ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(types or ["string"])
        ),
    )
    return [
        result for (result,) in df.select(function(*map(F.col, df.columns))).collect()
    ]


def assert_column_function_results(spark, function, cases, *types):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, *types)))
        == cases
    )


def test_name_normalization(spark):
    cases = {
        "O'LEARY": "O'Leary",
        "smith-JONES": "Smith-Jones",
        " a j ": "A.J.",
        "a  j": "A  J",
        "a j\n": "A J\n",
        "é j": "É J",
        "a": "A",
        "ÉABHA": "Éabha",
        "McDONALD": "Mcdonald",
        "ab0CD 3RD": "Ab0cd 3rd",
        "\tann": "\tAnn",
        "жАННА_x": "Жанна_X",
        "henry \N{SMALL ROMAN NUMERAL EIGHT}": "Henry \N{SMALL ROMAN NUMERAL EIGHT}",
        "a " * 5000: "A." * 5000,
        " ": "",
        None: None,
    }
    assert_column_function_results(spark, names.normalize_name, cases)
    assert_column_function_results(
        spark, names.normalize_name, {name: name for name in cases.values()}
    )


def test_internal_capitalization_is_opt_in(spark, make_data):
    raw_rows = [
        ("main", name, "1", None, "2020")
        for name in ("MCDONALD", "McDonald", "mackayla-mcgee", "Mcother")
    ]
    folder = make_data(
        source_manifest=[source("main", staging="summed")], raw_surnames=raw_rows
    )
    corrected_rows = [
        ("Mcdonald", "McDonald", True),
        ("Mackayla-Mcgee", "MacKayla-McGee", True),
    ]
    assert_rows_equal(
        cleaning.fix_name_prefixes(spark, folder),
        [*corrected_rows, ("Mcother", "Mcother", False)],
    )
    assert sum(map(len, names.CAPITALIZED_STEMS.values())) == 37


def test_initials(spark):
    cases = {
        "Éabha": "E",
        "ǿn": "O",
        "Þór": "T",
        "Łucja": "L",
        "Ẵn": "A",
        "Đan": "D",
        "z": "Z",
    }
    assert_column_function_results(
        spark, names.initial, cases | {"Жанна": "Ж", "'T": "'"}
    )


def test_integers_are_parsed_strictly(spark):
    valid_cases = {" +12 ": 12, "-007": -7, "2147483647": 2**31 - 1}
    invalid_inputs = ["2147483648", "1.0", "5\n", "\t5", "١٢", "", "-", None]
    assert_column_function_results(
        spark, numbers.parse_int, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_percent_rounds_half_up_exactly(spark):
    cases = {
        (23, 160): 14.38,
        (1, 800): 0.13,
        (-1, 800): -0.13,
        (1, 0): None,
        (1, None): None,
        (2**62, 2**62): 100.0,
    }
    assert_column_function_results(
        spark,
        lambda count, total: numbers.percent(count, total, 2),
        cases,
        "bigint",
        "bigint",
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 2**63 - 1), st.integers(1, 2**63 - 1)), min_size=200
    )
)
def test_percent_is_exact_for_positive_bigints(spark, pairs):
    pairs = [tuple(sorted(pair)) for pair in pairs]
    expected = [
        math.floor(Fraction(count * 10**6, total) + Fraction(1, 2)) / 10**4
        for count, total in pairs
    ]
    assert (
        evaluate_column_function(spark, numbers.percent, pairs, "bigint", "bigint")
        == expected
    )


def test_malformed_utf8_decoding_matches_python(spark):
    # Generate all four-byte sequences from a sample of UTF-8 lead, continuation and invalid bytes.
    contents = [
        bytes(sequence)
        for sequence in product(b"a\x80\xa0\xbb\xbf\xc2\xe0\xed\xef\xf0\xff", repeat=4)
    ]
    expected = [content.decode("utf-8-sig", "replace") for content in contents]
    assert (
        evaluate_column_function(spark, text.decode_utf8, contents, "binary")
        == expected
    )


def test_strip_removes_leading_and_trailing_whitespace(spark):
    assert_column_function_results(
        spark,
        text.strip,
        {
            "\xa0\t a b\r\n\N{IDEOGRAPHIC SPACE}": "a b",
            "\xa0": "",
            "é": "é",
            None: None,
        },
    )


@pytest.mark.parametrize(
    ("pattern", "name", "matches"),
    [
        ("οδυσ%", "ΟΔΥΣΣΕΑΣ", True),
        ("%Σ", "Νίκος", True),
        ("_pek", "İpek", True),
        ("%a" * 30 + "%b", "a" * 3000, False),
    ],
    ids=["sigma", "final sigma", "dotted capital", "no runaway backtracking"],
)
def test_pattern_corner_cases(spark, pattern, name, matches):
    def matches_pattern(pattern, name):
        return F.rlike(text.fold_case(name), patterns.pattern_to_regex(pattern))

    assert evaluate_column_function(
        spark, matches_pattern, [(pattern, name)], "string", "string"
    ) == [matches]
