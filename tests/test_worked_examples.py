"""Test plans against hand-computed results for small inputs, covering thresholds, ties, gaps and rule precedence."""

from datetime import timedelta

import pytest

from onomast.plans.catalog import PLANS
from tests.builders import (
    FEMALE,
    NOW,
    assert_rows_equal,
    run_concurrently,
    source,
    write_tables,
)

THREE_COUNTRIES = [
    source("main"),
    source("bre", place="XB-BRE"),
    source("nes", place="XB-NES"),
]
SURNAME_STAGINGS = ("census", "summed", "register", "rank_only", "presence", "wiki")
ALL_STAGING_SOURCES = [
    source(name, staging=name) for name in ("counted", "suppressed", *SURNAME_STAGINGS)
]
SURNAME_SOURCES = [
    source("main", staging="census"),
    source("bre", staging="census", place="XB-BRE"),
]


def make_forename_rows(source_id, sex, year, **counts):
    return [
        (source_id, name, sex, str(count), None, str(year))
        for name, count in counts.items()
    ]


def make_surname_rows(source_id, year, **counts):
    return [
        (source_id, name, str(count), None, str(year)) for name, count in counts.items()
    ]


def make_file_log_row(log_id, source_id, filename, status, row_count, hours_ago):
    return (
        log_id,
        source_id,
        filename,
        None,
        None,
        status,
        row_count,
        None,
        False,
        NOW - timedelta(hours=hours_ago),
    )


# Each row maps to its expected rejection reason and also violates as many later rules as possible to test precedence.
REJECTED_FORENAMES = {
    ("counted", None, None, None, None, None): "name_null",
    ("counted", "A1", None, None, None, None): "sex_null",
    ("counted", "A1", "x", None, None, None): "count_null",
    ("counted", "A1", "x", "x", None, None): "year_null",
    ("counted", " ", "x", "x", None, "x"): "name_invalid_chars",
    ("counted", "E\u0301la", "F", "1", None, "2020"): "name_invalid_chars",
    ("counted", "Ann", "x", "x", None, "x"): "sex_invalid",
    ("counted", "Ann", " f", "x", None, "10000"): "year_invalid_format",
    ("counted", "Ann", "F", "2147483648", None, " +99 "): "count_invalid_format",
    ("suppressed", " ", "x", None, None, None): "year_null",
    ("suppressed", " ", "x", "x", None, " "): "name_empty",
    ("suppressed", "A1", "x", "x", None, " "): "year_empty",
    ("suppressed", "Ann", "F", "x", None, " 2020"): "year_invalid_format",
    ("suppressed", "Ann", "F", "+1", None, "2020"): "count_invalid_format",
}
REJECTED_SURNAMES = {
    ("census", "A1", None, None, None): "count_null",
    ("census", "A1", "0", None, "x"): "name_invalid_chars",
    ("census", "Ash", "0", None, "x"): "count_not_positive",
    ("summed", "Ash", "0", None, "x"): "year_invalid_format",
    ("register", "A1", "x", None, "2020"): "count_invalid_format",
    ("rank_only", "A1", None, "x", " "): "year_empty",
    ("rank_only", "Ash", "1", "x", "2020"): "count_invalid_format",
    ("presence", " ", None, None, None): "name_empty",
    ("presence", "St. Ash", None, None, None): "name_invalid_chars",
    ("wiki", "(name)", "x", None, None): "name_invalid_chars",
    ("wiki", "Ash (name)", "x", None, None): "count_invalid_format",
}
REJECTION_INPUTS = {
    "source_manifest": ALL_STAGING_SOURCES,
    "raw_forenames": REJECTED_FORENAMES,
    "raw_surnames": REJECTED_SURNAMES,
}
DUPLICATE_INPUTS = {
    "source_manifest": [*ALL_STAGING_SOURCES, source("nowhere", place="XB")],
    "raw_forenames": [
        *make_forename_rows(
            "counted", "f", 1975, ann=3, ANN=5, Zero=0, Minus=-2, B4d=1
        ),
        *make_forename_rows("counted", "F", 1974, Ann=9),
        *make_forename_rows("suppressed", "F", 1975, Ann=""),
        *make_forename_rows("nowhere", "M", 2026, Bob=1),
    ],
    "raw_surnames": [
        *make_surname_rows("census", 1900, Ash=4, ASH=6),
        *make_surname_rows("summed", 1900, Ash=4, ASH=6),
        *make_surname_rows("summed", 1900, Ash=4),
        ("rank_only", "Ash", "99", "7", "1900"),
        ("presence", "o'ash"),
        ("wiki", "Ash (name)"),
    ],
}
TREND_INPUTS = {
    "source_manifest": THREE_COUNTRIES,
    "raw_forenames": [
        *make_forename_rows("bre", "M", 2024, Late=1),
        *make_forename_rows("main", "F", 2014, Gone=7),
        *make_forename_rows("main", "F", 2015, Up=100, Level=100, Even=3),
        *make_forename_rows("main", "F", 2019, Flat=100, Down=100),
        *make_forename_rows(
            "main", "F", 2020, Up=111, Level=110, Flat=90, Down=89, Even=3
        ),
    ],
}
TENTH_RANK_TIE_INPUTS = {
    "raw_forenames": make_forename_rows(
        "main", "F", 2020, **dict.fromkeys("ABCDEFGHI", 10), J=4, K=4, L=2
    )
}
EXPECTED_TOP_ELEVEN = [
    *((name, 1, 10.0) for name in "ABCDEFGHI"),
    ("J", 10, 4.0),
    ("K", 10, 4.0),
]
GENDER_NEUTRAL_INPUTS = {
    "raw_forenames": [
        *make_forename_rows(
            "main", "M", 2020, Edge=3999, Under=3998, Ten=10, Nine=9, Rest=1964
        ),
        *make_forename_rows(
            "main", "F", 2020, Edge=20000, Under=20000, Ten=10, Nine=10
        ),
        *make_forename_rows("main", "M", 2019, Old=50),
        *make_forename_rows("main", "F", 2019, Old=50),
    ]
}
SHARED_FORENAME_ROWS = [
    *make_forename_rows("main", "F", 2020, Ann=1, Bea=3),
    *make_forename_rows("main", "F", 2000, Ann=1),
    *make_forename_rows("bre", "F", 2019, Ann=1),
]
ALL_COUNTRIES_INPUTS = {
    "source_manifest": THREE_COUNTRIES,
    "raw_forenames": SHARED_FORENAME_ROWS
    + make_forename_rows("nes", "F", 2018, Ann=1, Cleo=2),
}
YEAR_GAP_INPUTS = {
    "source_manifest": THREE_COUNTRIES,
    "raw_forenames": [
        *make_forename_rows("main", "F", 2018, Orlessa=3, Éla=1),
        *make_forename_rows("main", "F", 2019, Orlessa=1, Éla=2),
        *make_forename_rows("main", "F", 2021, ORLESSA=6, Éla=6, Яна=4),
        *make_forename_rows("main", "M", 2019, Tavrund=3),
        *make_forename_rows("bre", "F", 2020, Orlessa=1),
    ],
}
SURNAME_INPUTS = {
    "source_manifest": SURNAME_SOURCES,
    "raw_surnames": [
        *make_surname_rows("main", 1900, Ash=23),
        *make_surname_rows("main", 2010, Ash=23, Birch=23, Cole=113, Dunn=1),
        *make_surname_rows("bre", 2014, Mason=1, Conn=1, Ash=2),
    ],
}
EXPECTED_SURNAME_RANKS = [
    ("Cole", 1, 70.625),
    ("Ash", 2, 14.375),
    ("Birch", 2, 14.375),
    ("Dunn", 4, 0.625),
]
EXPECTED_FOREIGN_SURNAME_RANKS = [
    ("Ash", 1, 50.0),
    ("Conn", 2, 25.0),
    ("Mason", 2, 25.0),
]
FRESHNESS_INPUTS = {
    "source_manifest": [
        source(name) for name in ("24", "24.5", "72", "72.5", "-1", "never")
    ],
    "raw_forenames": [
        {"source_id": hours, "loaded_at": NOW - timedelta(hours=float(hours))}
        for hours in ("24", "24.5", "72", "72.5", "-1")
    ],
}
FILE_LOG_INPUTS = {
    "source_manifest": THREE_COUNTRIES,
    "file_log": [
        make_file_log_row(1, "main", "a", "success", 7, 9),
        make_file_log_row(2, "main", "a", "success", 20, 5),
        make_file_log_row(3, "main", "b", "success", 19, 5),
        make_file_log_row(4, "bre", "a", "success", 3, 9),
        make_file_log_row(5, "bre", "", "failed", None, 1),
        make_file_log_row(6, "bre", "a", "rejected", 8, 4),
    ],
    "raw_forenames": [
        {"source_id": "main", "file_log_id": log_id} for log_id in (1, 2, 3, 99, None)
    ],
}

# Maps each plan to (input tables, output columns to compare, expected rows).
EXAMPLES = {
    "quarantine_forenames": (
        REJECTION_INPUTS,
        "source_id name sex count rank year rejection_reason",
        [(*row, reason) for row, reason in REJECTED_FORENAMES.items()],
    ),
    "quarantine_surnames": (
        REJECTION_INPUTS,
        "source_id name count rank year rejection_reason",
        [(*row, reason) for row, reason in REJECTED_SURNAMES.items()],
    ),
    "all_rejected_rows": (
        REJECTION_INPUTS,
        "source_id raw_name rejection_reason",
        [
            (*row[:2], reason)
            for row, reason in (REJECTED_FORENAMES | REJECTED_SURNAMES).items()
        ],
    ),
    "normalize_names": (
        {
            "raw_surnames": [
                ("main", name)
                for name in (" a j ", "O'VELMORY", "éla-TORN", "éla-TORN", "a  j", None)
            ]
        },
        "name row_count",
        [("A.J.", 1), ("O'Velmory", 1), ("Éla-Torn", 2), ("A  J", 1)],
    ),
    "stage_forenames": (
        DUPLICATE_INPUTS,
        "source_id name year birth_count",
        [
            ("counted", "Ann", 1975, 5),
            ("counted", "Zero", 1975, None),
            ("counted", "Minus", 1975, -2),
            ("counted", "Ann", 1974, 9),
            ("suppressed", "Ann", 1975, 1),
            ("nowhere", "Bob", 2026, 1),
        ],
    ),
    "stage_surnames": (
        DUPLICATE_INPUTS,
        "name year count",
        [
            ("Ash", 1900, 6),
            ("Ash", 1900, 14),
            ("Ash", 1900, 7),
            ("O'Ash", 2025, 1),
            ("Ash", 2002, 1),
        ],
    ),
    "conform_forenames": (
        DUPLICATE_INPUTS,
        "source_id name count",
        [("counted", "Ann", 5), ("suppressed", "Ann", 1)],
    ),
    "conform_surnames": (
        DUPLICATE_INPUTS,
        "country_id count",
        [(1, 6), (1, 14), (1, 7), (1, 1), (1, 1)],
    ),
    "forename_facts": (
        DUPLICATE_INPUTS,
        "name gender_id country_id year count",
        [("Ann", FEMALE, 1, 1975, 6)],
    ),
    "surname_facts": (
        DUPLICATE_INPUTS,
        "name year count",
        [("Ash", 1900, 27), ("Ash", 2002, 1), ("O'Ash", 2025, 1)],
    ),
    "refresh_marts": (
        DUPLICATE_INPUTS,
        "kind gender_id rank",
        [("forename", FEMALE, 1), *[("surname", None, 1)] * 3],
    ),
    "row_reconciliation": (
        DUPLICATE_INPUTS,
        "source_id raw_rows rejected_rows merged_rows dropped_count dropped_year dropped_unmatched published_rows",
        [
            ("counted", 6, 1, 1, 2, 1, 0, 1),
            ("nowhere", 1, 0, 0, 0, 0, 1, 0),
            ("census", 2, 0, 1, 0, 0, 0, 1),
            ("summed", 3, 0, 2, 0, 0, 0, 1),
            ("register", 0, 0, 0, 0, 0, 0, 0),
            *(
                (name, 1, 0, 0, 0, 0, 0, 1)
                for name in ("suppressed", "rank_only", "presence", "wiki")
            ),
        ],
    ),
    "uniqueness_checks": (
        DUPLICATE_INPUTS,
        "model scope name occurrences",
        [
            ("raw_surnames", "summed", "Ash", 2),
            ("stage_forenames", "XA", "Ann", 2),
            ("stage_surnames", "XA", "Ash", 3),
        ],
    ),
    "business_rule_checks": (
        DUPLICATE_INPUTS,
        "rule failures",
        [
            ("no_future_years", 1),
            ("positive_counts", 1),
            ("min_year_enforced", 0),
            ("valid_gender_codes", 0),
            ("valid_year_range", 0),
            ("surname_positive_counts", 0),
        ],
    ),
    "business_rule_offenders": (
        DUPLICATE_INPUTS,
        "rule name",
        [("no_future_years", "Bob"), ("positive_counts", "Minus")],
    ),
    "presence_checks": (
        DUPLICATE_INPUTS,
        "rule subject",
        [("raw_table_empty", "register"), ("surnames_missing", "XB-NES")],
    ),
    "distinct_name_totals": (
        DUPLICATE_INPUTS,
        "kind distinct_names",
        [("forename", 1), ("surname", 2)],
    ),
    "column_checks": (
        {
            "raw_forenames": [
                ("main",),
                *make_forename_rows("main", "F", 1879, Ann=0),
                *make_forename_rows("main", "F", 2030, Ann=-1),
            ]
        },
        "check_name failures",
        [
            ("raw_loaded_at_not_null", 3),
            *(
                (name, 1)
                for name in (
                    "raw_name_not_null",
                    "count_not_null",
                    "count_at_least_1",
                    "year_in_range",
                )
            ),
            *(
                (name, 0)
                for name in ("name_not_null", "name_not_empty", "year_not_null")
            ),
            *((name, 0) for name in ("gender_not_null", "gender_accepted")),
        ],
    ),
    "forename_trend_summary": (
        TREND_INPUTS,
        "name first_year peak_year peak_count_per_m trend_direction",
        [
            ("Up", 2015, 2020, 37.0, "rising"),
            ("Level", 2015, 2020, 36.67, "stable"),
            ("Flat", 2019, 2019, 33.33, "stable"),
            ("Down", 2019, 2019, 33.33, "falling"),
            ("Even", 2015, 2020, 1.0, "stable"),
            ("Gone", 2014, 2014, 2.33, "stable"),
            ("Late", 2024, 2024, None, "rising"),
        ],
    ),
    "forename_rankings": (
        TENTH_RANK_TIE_INPUTS,
        "name rank pct_of_year_total",
        [*EXPECTED_TOP_ELEVEN, ("L", 12, 2.0)],
    ),
    "top_ten_forenames": (
        TENTH_RANK_TIE_INPUTS,
        "name rank pct_of_year_total",
        EXPECTED_TOP_ELEVEN,
    ),
    "top_latest_forenames": (
        TENTH_RANK_TIE_INPUTS,
        "position name",
        list(enumerate("ABCDEFGHIJ", 1)),
    ),
    "name_diversity": (
        TENTH_RANK_TIE_INPUTS,
        "unique_names unique_names_per_m total_births total_births_per_m top10_concentration_pct",
        [(12, 4.0, 100, 33.33, 98.0)],
    ),
    "gender_neutral_names": (
        GENDER_NEUTRAL_INPUTS,
        "name total_count pct_of_births balance_pct",
        [("Edge", 23999, 47.998, 20.0), ("Ten", 20, 0.04, 100.0)],
    ),
    "cross_country_names": (
        ALL_COUNTRIES_INPUTS,
        "name gender avg_pct_of_births",
        [("Ann", "Female", 64.5833)],
    ),
    "cross_country_names with a country that has no facts": (
        ALL_COUNTRIES_INPUTS | {"raw_forenames": SHARED_FORENAME_ROWS},
        "name",
        [],
    ),
    "country_signature_names": (
        ALL_COUNTRIES_INPUTS,
        "name local_pct global_avg_pct distinctiveness_ratio",
        [
            ("Ann", 25.0, 52.7778, 0.47),
            ("Ann", 100.0, 52.7778, 1.89),
            ("Ann", 33.3333, 52.7778, 0.63),
        ],
    ),
    "forenames_per_capita": (
        ALL_COUNTRIES_INPUTS,
        "country_code count count_per_m",
        [
            ("XA", 3, 1.0),
            *[("XA", 1, 0.33)] * 2,
            *[("XB", 1, None)] * 2,
            ("XB", 2, None),
        ],
    ),
    "biggest_movers": (
        YEAR_GAP_INPUTS,
        "name year prev_rank rank_change",
        [("Éla", 2019, 2, 1), ("Orlessa", 2019, 1, -1)],
    ),
    "latest_forename_rankings": (
        YEAR_GAP_INPUTS,
        "name year rank",
        [
            ("Orlessa", 2021, 1),
            ("Éla", 2021, 1),
            ("Яна", 2021, 3),
            ("Tavrund", 2019, 1),
            ("Orlessa", 2020, 1),
        ],
    ),
    "top_name_share": (
        YEAR_GAP_INPUTS,
        "top_name top_name_pct",
        [
            ("Orlessa", 75.0),
            ("Éla", 66.6667),
            ("Orlessa", 37.5),
            ("Éla", 37.5),
            ("Tavrund", 100.0),
        ],
    ),
    "forename_share_history": (
        YEAR_GAP_INPUTS,
        "pct_of_year_total",
        [(share,) for share in (75.0, 25.0, 33.3333, 66.6667, 37.5, 37.5, 25.0, 100.0)],
    ),
    "trend_chart_series": (
        YEAR_GAP_INPUTS,
        "chart value",
        [
            ("male_name", 100.0),
            *(("female_name", share) for share in (75.0, 33.3333, 37.5)),
            *(("top_name", share) for share in (75.0, 66.6667, 37.5)),
            *(("diversity", rate) for rate in (0.67, 0.67, 1.0, None)),
            *[("top10_concentration", 100.0)] * 4,
        ],
    ),
    "letter_distribution": (
        YEAR_GAP_INPUTS,
        "letter_count letter_pct",
        [(6, 37.5), (6, 37.5), (1, 100.0), *[(0, 0.0)] * 49],
    ),
    "letter_pivot": (
        YEAR_GAP_INPUTS,
        "country e o t",
        [("Vastoria", 37.5, 37.5, 0.0), ("Brenmark", 0.0, 100.0, 0.0)],
    ),
    "name_history": (YEAR_GAP_INPUTS, "year count", [(2018, 3), (2019, 1), (2021, 6)]),
    "year_coverage": (
        YEAR_GAP_INPUTS,
        "year row_count",
        [("2018", 2), ("2019", 3), ("2021", 3)],
    ),
    "coverage_pivot": (
        YEAR_GAP_INPUTS,
        "country y2018 y2019 y2020 y2021",
        [("Vastoria", 2, 3, None, 3)],
    ),
    "forenames_by_country": (
        YEAR_GAP_INPUTS,
        "gender row_count unique_names total_births total_births_per_m",
        [("Female", 7, 3, 23, 7.67), ("Male", 1, 1, 3, 1.0), ("Female", 1, 1, 1, None)],
    ),
    "table_row_counts": (
        YEAR_GAP_INPUTS,
        "source row_count",
        [("main", 8), ("bre", 1), ("nes", 0), ("forenames", 9), ("surnames", 0)],
    ),
    "volume_chart_series": (
        YEAR_GAP_INPUTS,
        "bar value",
        [
            ("main", 8),
            ("bre", 1),
            ("nes", 0),
            ("Vastoria", 7),
            ("Vastoria", 1),
            ("Brenmark", 1),
        ],
    ),
    "forename_metrics_cube": (
        {
            "raw_forenames": make_forename_rows("main", "F", 2020, Alex=1)
            + make_forename_rows("main", "M", 2020, Alex=2)
        },
        "gender total_births unique_names",
        [("Female", 1, 1), ("Male", 2, 1), (None, 3, 1)] * 4,
    ),
    "surname_rankings": (
        SURNAME_INPUTS,
        "name rank pct_of_year_total",
        [("Ash", 1, 100.0), *EXPECTED_SURNAME_RANKS, *EXPECTED_FOREIGN_SURNAME_RANKS],
    ),
    "latest_surname_rankings": (
        SURNAME_INPUTS,
        "name rank pct_of_year_total",
        EXPECTED_SURNAME_RANKS + EXPECTED_FOREIGN_SURNAME_RANKS,
    ),
    "rank_band_shares": (
        SURNAME_INPUTS,
        "name pct",
        [(name, share) for name, _, share in EXPECTED_SURNAME_RANKS[1:]],
    ),
    "surnames_per_capita": (
        SURNAME_INPUTS,
        "count_per_m",
        [(37.67,), (0.33,), *[(7.67,), (None,)] * 3],
    ),
    "surname_trend_summary": (
        SURNAME_INPUTS,
        "first_year peak_year trend_direction",
        [(1900, 2010, "stable"), *[(2010, 2010, "stable"), (2014, 2014, "stable")] * 3],
    ),
    "list_surnames": (
        SURNAME_INPUTS,
        "position name total",
        [(1, "Conn", 2), (2, "Mason", 2)],
    ),
    "top_surnames": (
        SURNAME_INPUTS,
        "position name",
        list(enumerate("Cole Ash Ash Ash Birch Conn Mason Dunn".split(), 1)),
    ),
    "top_surnames_by_country": (
        SURNAME_INPUTS,
        "position name",
        list(enumerate("Ash Conn Mason Cole Ash Ash Birch Dunn".split(), 1)),
    ),
    "surname_series": (
        SURNAME_INPUTS
        | {"name_requests": [(1, "surname", "a_H", "XC", "M"), (2, "surname", " Ash")]},
        "request_id position year",
        [(1, 1, 2014), (1, 2, 1900), (1, 3, 2010), (2, 0, None)],
    ),
    "source_freshness": (
        FRESHNESS_INPUTS,
        "age_hours status",
        [
            (-1.0, "pass"),
            (24.0, "pass"),
            (24.5, "warn"),
            (72.0, "warn"),
            (72.5, "error"),
            (None, "error"),
        ],
    ),
    "source_scorecard": (
        FILE_LOG_INPUTS,
        "source_id row_count ingest_success_count ingest_fail_count last_success_rows",
        [("main", 5, 3, 0, 39), ("bre", 0, 1, 1, 3), ("nes", 0, 0, 0, 0)],
    ),
    "source_gate_verdict": (
        FILE_LOG_INPUTS,
        "source_id passed failed code",
        [("main", 1, 1, 2), ("bre", 0, 0, 1), ("nes", 0, 0, 1)],
    ),
    "rejected_row_summary": (
        FILE_LOG_INPUTS,
        "filename rejected_count",
        [("a", 2), ("b", 1), ("unknown", 2)],
    ),
    "validate_entries": (
        {
            "entry_changes": [
                (1, "insert", 1, "x" * 101, "other"),
                (2, "update", 1, " ", "Surname", None, "f"),
                (3, "update", 1, "😀" * 100, None, None, "f", 1799),
                (4, "update", 1, "A", None, None, "F", 2101, -1),
                (5, "update", 1, "A", None, None, "F", 2100, -1),
                (6, "update", 1, "A", None, None, None, 1800, 0),
                (7, "delete", 1),
                (7, "delete", 1),
            ]
        },
        "change_id reason",
        [
            *enumerate(
                [
                    "name_invalid",
                    "name_type_invalid",
                    "gender_invalid",
                    "year_out_of_range",
                ],
                1,
            ),
            *enumerate(["count_negative", None, None], 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp("example"), **EXAMPLES[name][0])
        for name in EXAMPLES
    }
    return run_concurrently(
        lambda name: PLANS[name.split()[0]](spark, input_dirs[name]).toArrow(), EXAMPLES
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(name, results):
    _, columns, expected_rows = EXAMPLES[name]
    assert_rows_equal(results[name].result().select(columns.split()), expected_rows)
