"""Test scraping surname lists from stored pages."""

import pytest

from onomast.plans import scraping
from onomast.plans.context import open_read_views
from onomast.sources import pages
from onomast.tables import SCRAPE_TARGETS, WIKI_PAGES
from tests import brute_force
from tests.builders import (
    assert_records_equal,
    assert_rows_equal,
    build_category_page,
    read_tables,
    source,
)


@pytest.fixture(scope="module")
def data(data_dir):
    return read_tables(data_dir)


def test_ranked_entries_match_reference(spark, data_dir, data):
    entries = [
        (page["url"], position, *entry)
        for page in data["wiki_pages"]
        for position, entry in enumerate(
            brute_force.parse_ranked_entries(page["html"]), 1
        )
    ]
    assert_rows_equal(scraping.extract_ranked_entries(spark, data_dir), entries)


def test_category_names_match_reference(spark, data_dir, data):
    assert_records_equal(
        scraping.clean_listing_names(spark, data_dir),
        brute_force.scrape_category_names(data),
    )


@pytest.mark.parametrize(
    ("plan", "reader"),
    [
        (scraping.scrape_origin_surnames, "origin_pages"),
        (scraping.scrape_ranked_surnames, "ranked_pages"),
    ],
)
def test_merged_surnames_match_reference(spark, data_dir, data, plan, reader):
    expected = [
        row for row in brute_force.scrape_surnames(data) if row["reader"] == reader
    ]
    assert_records_equal(plan(spark, data_dir), expected)


def test_merge_preserves_first_spelling_and_tag_order(spark, make_data):
    folder = make_data(
        source_manifest=[source("wiki", "origin_pages", "presence")],
        wiki_pages=[
            ("site/one", build_category_page(["List of people"], "/two")),
            ("site/two", build_category_page(["O&#039;BARRY (surname)"])),
            ("site/other", build_category_page(["O'Barry", "Doyle"])),
        ],
        scrape_targets=[
            (1, "wiki", "category", "site/one", "native"),
            (2, "wiki", "category", "site/other", "adapted"),
        ],
    )
    merged_df = scraping.scrape_origin_surnames(spark, folder, site="site")
    assert_rows_equal(
        merged_df, [("wiki", "O'BARRY", "native,adapted"), ("wiki", "Doyle", "adapted")]
    )


def test_page_shared_by_many_targets_is_deduplicated_per_tag(spark, make_data):
    start_urls = {target_id: f"site/{target_id % 50}" for target_id in range(1, 601)}
    folder = make_data(
        source_manifest=[source("wiki", "origin_pages", "presence")],
        wiki_pages=[
            *(
                (url, build_category_page([], "/popular"))
                for url in set(start_urls.values())
            ),
            ("site/popular", build_category_page(["Doyle", "Mason"])),
        ],
        scrape_targets=[
            (target_id, "wiki", "category", url, "ab"[target_id % 2])
            for target_id, url in start_urls.items()
        ],
    )
    views = open_read_views(spark, folder)
    inputs = (
        views.read(WIKI_PAGES),
        views.read(SCRAPE_TARGETS),
        views.manifest,
        "site",
    )
    assert_rows_equal(
        pages.listed_names(*inputs, revisits=False).select("target_id", "page_no"),
        [(1, 2), (2, 2)] * 2,
    )
    assert_rows_equal(
        pages.origin_surnames(*inputs),
        [("wiki", "Doyle", "b,a"), ("wiki", "Mason", "b,a")],
    )
