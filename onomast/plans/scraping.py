"""Plans that extract surname lists from stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onomast.jobs.intake import scrape_pages
from onomast.plans.context import WIKI_SITE, open_read_views, open_write_views
from onomast.sources import pages
from onomast.tables import SCRAPE_TARGETS, WIKI_PAGES
from onomast.views import WarehouseViews


def extract_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links in each page's category listing, excluding navigation and footers."""
    return pages.category_links(open_read_views(spark, data_dir).read(WIKI_PAGES))


def extract_ranked_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rank, surname and count from each page's ranked list."""
    return pages.ranked_entries(open_read_views(spark, data_dir).read(WIKI_PAGES))


def follow_page_chain(
    spark: SparkSession, data_dir: str, *, site: str = WIKI_SITE
) -> DataFrame:
    """Follow each category's pagination links with no depth limit, and return the pages reached."""
    views = open_read_views(spark, data_dir)
    return pages.follow_pagination(
        views.read(WIKI_PAGES), views.read(SCRAPE_TARGETS), site
    )


def clean_listing_names(
    spark: SparkSession, data_dir: str, *, site: str = WIKI_SITE
) -> DataFrame:
    """Normalize all category entries to surnames by decoding them and removing suffixes and articles."""
    views = open_read_views(spark, data_dir)
    names_df = pages.listed_names(
        views.read(WIKI_PAGES), views.read(SCRAPE_TARGETS), views.manifest, site
    )
    return names_df.drop("origin_tag")


def scrape_origin_surnames(
    spark: SparkSession, data_dir: str, *, site: str = WIKI_SITE, out: str | None = None
) -> DataFrame:
    """Merge paginated categories into one list of surnames with their origin tags."""
    return _scrape(
        open_write_views(spark, data_dir, out), pages.ORIGIN_PAGES, site
    ).drop("rank", "count")


def scrape_ranked_surnames(
    spark: SparkSession, data_dir: str, *, site: str = WIKI_SITE, out: str | None = None
) -> DataFrame:
    """Merge categories and ranked lists into one list of surnames, preferring ranked entries."""
    return _scrape(open_write_views(spark, data_dir, out), pages.RANKED_PAGES, site)


def _scrape(views: WarehouseViews, reader: str, site: str) -> DataFrame:
    sources = views.manifest.read_by(reader)
    return scrape_pages(
        views.warehouse,
        views.read(WIKI_PAGES),
        views.read(SCRAPE_TARGETS),
        sources,
        site,
    )
