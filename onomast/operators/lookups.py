"""Single-request queries against the marts: filtered, paginated results and short lists.

Every sort uses the natural key as a tiebreaker, so pages never overlap or skip rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.patterns import pattern_to_regex
from onomast.functions.text import fold_case
from onomast.operators.dimensions import Dimensions, in_country
from onomast.operators.facts import has_publishable_count
from onomast.operators.frames import top_n_rows
from onomast.tables import NameKind

MAX_PAGE_SIZE = 100


@dataclass(frozen=True)
class Page:
    """Pagination parameters: skip `offset` rows and return up to `limit`."""

    offset: int = 0
    limit: int = 20

    def __post_init__(self) -> None:
        if self.offset < 0:
            raise ValueError("offset must not be negative")
        if not 1 <= self.limit <= MAX_PAGE_SIZE:
            raise ValueError(f"limit must be between 1 and {MAX_PAGE_SIZE}")


@dataclass(frozen=True)
class Filters:
    """Query filters, combined with AND. Values that are None, empty or 0 are ignored.

    `country` is a country or subdivision code, `gender` a gender code, and `search` a case-insensitive
    pattern that may match anywhere in a name.
    """

    country: str | None = None
    gender: str | None = None
    year: int | None = None
    search: str | None = None

    @property
    def years(self) -> list[int] | None:
        """The years to filter on, or None for all years."""
        return [self.year] if self.year else None

    def apply(self, rows: DataFrame, dimensions: Dimensions) -> DataFrame:
        """Filter facts or rankings and add their dimension labels."""
        if self.year:
            rows = rows.where(F.col("year") == self.year)
        if self.search:
            # Pass the regex as a literal so it is compiled once per task instead of once per row.
            (regex,) = (
                rows.sparkSession.range(0, 1, 1, 1)
                .select(pattern_to_regex(F.lit(f"%{self.search}%")))
                .first()
            )
            rows = rows.where(fold_case(F.col("name")).rlike(regex))
        rows = dimensions.label(rows)
        if self.country:
            rows = rows.where(in_country(self.country))
        if self.gender:
            rows = rows.where(F.col("gender_code") == self.gender)
        return rows


def list_names(
    facts: DataFrame,
    kind: NameKind,
    dimensions: Dimensions,
    filters: Filters,
    page: Page,
    sort_by: str = "name",
    descending: bool = False,
) -> DataFrame:
    """Return one page of matching facts, sorted by name or count, with the `total` number of matches."""
    if sort_by not in ("name", "count"):
        raise ValueError("sort_by must be name or count")
    return _paginate(
        filters.apply(facts, dimensions),
        kind,
        F.desc(sort_by) if descending else F.asc(sort_by),
        page,
    )


def top_names(
    rankings: DataFrame,
    kind: NameKind,
    dimensions: Dimensions,
    filters: Filters,
    page: Page,
) -> DataFrame:
    """Return one page of matching rankings by stored rank, so groups interleave. A share of 0 becomes null."""
    share = F.nullif("pct_of_year_total", F.lit(0.0)).alias("pct_of_year_total")
    return _paginate(
        filters.apply(rankings, dimensions),
        kind,
        F.asc("rank"),
        page,
        F.col("rank"),
        share,
    )


def _paginate(
    matches: DataFrame,
    kind: NameKind,
    primary_sort: Column,
    page: Page,
    *measures: Column,
) -> DataFrame:
    key = ["name", *(["gender_code"] if kind.gendered else []), "country_name", "year"]
    rows = matches.withColumnRenamed("country", "country_name").select(
        *key, "count", *measures
    )
    # The count check is always true, but referencing the column lets this subquery reuse the main query's shuffle.
    total = matches.agg(F.count_if(has_publishable_count())).scalar()
    return top_n_rows(
        rows, [primary_sort, F.desc("count"), *key], page.limit, page.offset
    ).withColumn("total", total)


def top_of_latest_year(
    rankings: DataFrame, dimensions: Dimensions, country_code: str, limit: int
) -> DataFrame:
    """Return the top-ranked forenames of the latest year for a country code, across both genders."""
    rows = dimensions.label(rankings).where(F.col("country_code") == country_code)
    newest_first = top_n_rows(
        rows,
        [F.desc("year"), "rank", F.desc("count"), "name", "gender", "country"],
        limit,
    )
    latest_year = F.max("year").over(Window.partitionBy("country_code"))
    top_rows = newest_first.withColumn("latest", latest_year).where("year = latest")
    return top_rows.select(
        "position", "name", "gender", "year", "count", "rank", "pct_of_year_total"
    )


def leaders_by_country(
    rankings: DataFrame, dimensions: Dimensions, limit: int
) -> DataFrame:
    """Return the first `limit` rows of the given surname rankings, ordered by country and then rank."""
    rows = dimensions.label(rankings).select("name", "country", "year", "count", "rank")
    return top_n_rows(rows, ["country", "rank", F.desc("count"), "name", "year"], limit)


def name_history(
    facts: DataFrame, dimensions: Dimensions, name: str, country_code: str
) -> DataFrame:
    """Return a forename's yearly counts for a country code. `name` must match the normalized spelling exactly."""
    rows = dimensions.label(facts.where(F.col("name") == name)).where(
        F.col("country_code") == country_code
    )
    return rows.select("country", "year", "gender", "count").orderBy(
        "country", "year", "gender"
    )
