"""Test that readers run expensive operations only once per row, cell or page."""

import cProfile
import re

import pytest

from onomast.plans.context import open_read_views
from onomast.sources import pages, unpack, workbooks
from onomast.sources.landing import match_files
from onomast.tables import RELEASE_FILES, SCRAPE_TARGETS, WIKI_PAGES
from tests.builders import (
    NOW,
    assert_rows_equal,
    build_category_page,
    source,
    build_workbook,
)


def count_plan_matches(df, pattern):
    return len(re.findall(pattern, df._jdf.queryExecution().optimizedPlan().toString()))


def test_python_calls_per_cell_are_bounded():
    workbook = build_workbook({"Counts": [list(range(1, 11))] * 500})
    profiler = cProfile.Profile()
    rows = profiler.runcall(list, unpack.workbook_rows(workbook))
    assert [cells for _, _, cells, *_ in rows[1:]] == [
        list(map(str, range(1, 11)))
    ] * 500
    assert (
        sum(
            entry.callcount
            for entry in profiler.getstats()
            if not isinstance(entry.code, str)
        )
        < 3 * 5_000
    )


@pytest.mark.parametrize("step", [1, 7, 100, 10_000])
def test_rows_are_independent_of_xml_chunk_size(monkeypatch, step):
    monkeypatch.setattr(unpack, "XML_STEP_BYTES", step)
    rich_text_cell = (
        b'<c r="B2" t="inlineStr"><is><r><t>Be</t></r><r><t>a</t></r></is></c>'
    )
    workbook = build_workbook(
        {"Names": [["Éva", 12.0], [None, rich_text_cell], [b"<c><v>007</v></c>", 0]]}
    )
    rows = [(row_no, cells) for _, row_no, cells, *_ in unpack.workbook_rows(workbook)]
    assert rows == [
        (None, None),
        (1, ["Éva", "12"]),
        (2, [None, "Bea"]),
        (3, ["7", "0"]),
    ]


def test_sheet_layout_is_resolved_once_per_row(spark, make_data):
    workbook = build_workbook(
        {"Names": [["Year", "Surname", "Count"], [2020, "Reed", 3]]}
    )
    manifest = [
        source(
            "books", "timeseries_sheet", "register", versions=[{"sheets": ["Names"]}]
        )
    ]
    views = open_read_views(
        spark,
        make_data(
            source_manifest=manifest, release_files=[("books/a.xlsx", workbook, NOW)]
        ),
    )
    source_workbooks = workbooks.open_source_workbooks(
        match_files(views.read(RELEASE_FILES), views.manifest), views.manifest
    )
    parsed_df = workbooks.read_sheets(source_workbooks, views.manifest)
    assert_rows_equal(
        parsed_df.select("name", "count", "year"), [("Reed", "3", "2020")]
    )
    assert count_plan_matches(parsed_df, r"regexp_extract\(filename") == 1


def test_listing_is_extracted_once_per_page(spark, make_data):
    folder = make_data(
        source_manifest=[source("wiki", pages.RANKED_PAGES, "wiki")],
        scrape_targets=[
            (1, "wiki", "category", "full", "a", "OVERVIEW"),
            (2, "wiki", "category", "empty", "a"),
        ],
        wiki_pages=[
            ("full", build_category_page(["Reed", "Overview"])),
            ("empty", build_category_page([])),
        ],
    )
    views = open_read_views(spark, folder)
    names_df = pages.listed_names(
        views.read(WIKI_PAGES), views.read(SCRAPE_TARGETS), views.manifest, ""
    )
    assert_rows_equal(names_df.select("position", "name"), [(1, "Reed")])
    assert count_plan_matches(names_df, "mw-pages") == 1
