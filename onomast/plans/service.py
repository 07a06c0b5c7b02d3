"""Plans that serve user requests: lookups, bulk requests and changes to user entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onomast.jobs import service
from onomast.jobs.entries import read_current_entries, merge_entries
from onomast.operators import entries, lookups
from onomast.operators.lookups import Filters, Page
from onomast.plans.context import HOME_COUNTRY, open_read_views, open_write_views
from onomast.tables import (
    ENTRY_CHANGES,
    FORENAMES,
    NAME_REQUESTS,
    SURNAMES,
    USER_ENTRIES,
)


def list_forenames(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str | None = "XB",
    gender: str | None = "F",
    search: str | None = "L_A",
    year: int | None = None,
    sort_by: str = "count",
    descending: bool = True,
    offset: int = 20,
    limit: int = 20,
) -> DataFrame:
    """Search, filter, sort and paginate the forename facts."""
    page = Page(offset, limit)
    filters = Filters(country, gender, year, search)
    views = open_read_views(spark, data_dir)
    facts_df = views.facts(FORENAMES, country, filters.years)
    return lookups.list_names(
        facts_df, FORENAMES, views.dimensions, filters, page, sort_by, descending
    )


def list_surnames(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str | None = "XB",
    search: str | None = "ON",
    year: int | None = 2014,
    sort_by: str = "name",
    descending: bool = False,
    offset: int = 0,
    limit: int = 20,
) -> DataFrame:
    """Search, filter, sort and paginate the surname facts."""
    page = Page(offset, limit)
    filters = Filters(country, None, year, search)
    views = open_read_views(spark, data_dir)
    facts_df = views.facts(SURNAMES, country, filters.years)
    return lookups.list_names(
        facts_df, SURNAMES, views.dimensions, filters, page, sort_by, descending
    )


def top_forenames(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = 2023,
    country: str | None = "XB",
    gender: str | None = None,
    offset: int = 10,
    limit: int = 10,
) -> DataFrame:
    """Return one page of forenames, ordered by rank."""
    page = Page(offset, limit)
    filters = Filters(country, gender, year)
    views = open_read_views(spark, data_dir)
    rankings_df = views.rankings(FORENAMES, country, filters.years)
    return lookups.top_names(rankings_df, FORENAMES, views.dimensions, filters, page)


def top_surnames(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    country: str | None = None,
    offset: int = 0,
    limit: int = 10,
) -> DataFrame:
    """Return one page of surnames, ordered by rank."""
    page = Page(offset, limit)
    filters = Filters(country, None, year)
    views = open_read_views(spark, data_dir)
    rankings_df = views.rankings(SURNAMES, country, filters.years)
    return lookups.top_names(rankings_df, SURNAMES, views.dimensions, filters, page)


def top_latest_forenames(
    spark: SparkSession, data_dir: str, *, country: str = HOME_COUNTRY, limit: int = 10
) -> DataFrame:
    """Return the top-ranked forenames for a country's latest year, across both genders."""
    views = open_read_views(spark, data_dir)
    top_ranked_df = views.latest_rankings(FORENAMES, country, max_rank=limit)
    return lookups.top_of_latest_year(top_ranked_df, views.dimensions, country, limit)


def top_surnames_by_country(
    spark: SparkSession, data_dir: str, *, max_rank: int = 10, limit: int = 50
) -> DataFrame:
    """Return the top-ranked surnames from any year, by country."""
    views = open_read_views(spark, data_dir)
    return lookups.leaders_by_country(
        views.rankings(SURNAMES, max_rank=max_rank), views.dimensions, limit
    )


def name_history(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "Orlessa",
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the yearly time series for one forename in one country."""
    views = open_read_views(spark, data_dir)
    return lookups.name_history(
        views.facts(FORENAMES, country), views.dimensions, name, country
    )


def list_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries and genders available as request filters."""
    return open_read_views(spark, data_dir).dimensions.listing()


def forename_series(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Process all forename lookup requests, returning a yearly time series per request and country."""
    views = open_write_views(spark, data_dir, out)
    return service.process_lookup_requests(
        views.warehouse, views.read(NAME_REQUESTS), FORENAMES, views.now
    )


def surname_series(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Process all surname lookup requests, returning a yearly time series per request and country."""
    views = open_write_views(spark, data_dir, out)
    return service.process_lookup_requests(
        views.warehouse, views.read(NAME_REQUESTS), SURNAMES, views.now
    )


def compare_names(
    spark: SparkSession,
    data_dir: str,
    *,
    default_country: str = HOME_COUNTRY,
    out: str | None = None,
) -> DataFrame:
    """Process all requests to compare multiple forenames within one country."""
    views = open_write_views(spark, data_dir, out)
    return service.process_comparison_requests(
        views.warehouse, views.read(NAME_REQUESTS), default_country, views.now
    )


def validate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payload of each entry change, returning a validity flag and any failure reason."""
    validated_df = entries.validate_changes(
        open_read_views(spark, data_dir).read(ENTRY_CHANGES)
    )
    return validated_df.select(
        "change_id", "op", "entry_id", "valid", "reason"
    ).distinct()


def entry_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each insert, update and delete."""
    views = open_read_views(spark, data_dir)
    return entries.change_outcomes(views.read(USER_ENTRIES), views.read(ENTRY_CHANGES))


def merge_entry_changes(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Merge the change log into the user entries table, and return the current entries."""
    views = open_write_views(spark, data_dir, out)
    merge_entries(views.warehouse, views.read(ENTRY_CHANGES))
    return read_current_entries(views.warehouse)
