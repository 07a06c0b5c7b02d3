"""Plans that report on trends, popularity and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from onomast.operators import coverage, popularity, trends
from onomast.operators.facts import FIRST_FORENAME_YEAR
from onomast.plans.context import HOME_COUNTRY, open_read_views
from onomast.tables import FORENAMES, SURNAMES, NameKind
from onomast.views import union_by_kind


def top_ten_forenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular forenames per country and gender in the latest year, including ties."""
    views = open_read_views(spark, data_dir)
    top_ranked = views.dimensions.label(views.latest_rankings(FORENAMES, max_rank=10))
    return top_ranked.select(
        "country", "gender", "name", "year", "count", "rank", "pct_of_year_total"
    )


def latest_forename_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest forename ranking for each country and gender, with rates per million."""
    views = open_read_views(spark, data_dir)
    return popularity.ranking_report(
        views.latest_rankings(FORENAMES), FORENAMES, views.dimensions
    )


def latest_surname_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest surname ranking for each country, with rates per million."""
    views = open_read_views(spark, data_dir)
    return popularity.ranking_report(
        views.latest_rankings(SURNAMES), SURNAMES, views.dimensions
    )


def forenames_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forename fact with its dimension labels and its rate per million inhabitants."""
    views = open_read_views(spark, data_dir)
    return trends.per_capita(views.facts(FORENAMES), FORENAMES, views.dimensions)


def surnames_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every surname fact with its dimension labels and its rate per million inhabitants."""
    views = open_read_views(spark, data_dir)
    return trends.per_capita(views.facts(SURNAMES), SURNAMES, views.dimensions)


def forename_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forename's share of births by year, for countries with a time series."""
    views = open_read_views(spark, data_dir)
    return trends.share_history(views.facts(FORENAMES), views.dimensions)


def top_name_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top forename and its share of births."""
    views = open_read_views(spark, data_dir)
    return trends.top_name_share(views.facts(FORENAMES), views.dimensions)


def forename_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forename's first, last and peak year per country, and its trend direction."""
    views = open_read_views(spark, data_dir)
    return trends.trend_summary(views.facts(FORENAMES), FORENAMES, views.dimensions)


def surname_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surname's first, last and peak year per country."""
    views = open_read_views(spark, data_dir)
    return trends.trend_summary(views.facts(SURNAMES), SURNAMES, views.dimensions)


def name_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name diversity and the top ten names' share of births per country, gender and year."""
    views = open_read_views(spark, data_dir)
    return trends.diversity(views.facts(FORENAMES), views.dimensions)


def biggest_movers(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """Return the largest year-over-year changes in forename rank."""
    views = open_read_views(spark, data_dir)
    return trends.biggest_movers(views.rankings(FORENAMES), views.dimensions, limit)


def trend_chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    male_name: str = "Tavrund",
    female_name: str = "Orlessa",
) -> DataFrame:
    """Return the data for the five line charts of the trends dashboard, by country and year."""
    views = open_read_views(spark, data_dir)
    return trends.chart_series(
        views.facts(FORENAMES), views.dimensions, male_name, female_name
    )


def gender_neutral_names(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the most popular names that are given to both boys and girls."""
    views = open_read_views(spark, data_dir)
    return popularity.gender_neutral(
        views.latest_facts(FORENAMES), views.dimensions, limit=limit
    )


def cross_country_names(
    spark: SparkSession, data_dir: str, *, limit: int = 50
) -> DataFrame:
    """Return the most popular forenames among those that appear in every country."""
    views = open_read_views(spark, data_dir)
    return popularity.cross_country(views.rankings(FORENAMES), views.dimensions, limit)


def country_signature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forename's popularity in one country relative to the other countries."""
    views = open_read_views(spark, data_dir)
    return popularity.signature_names(
        views.latest_rankings(FORENAMES), views.dimensions
    )


def letter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of births by first letter in each country's latest year, for every letter from A to Z."""
    views = open_read_views(spark, data_dir)
    return popularity.letter_distribution(
        views.latest_facts(FORENAMES), views.dimensions
    )


def letter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot first-letter shares into a matrix of countries and letters."""
    return popularity.letter_matrix(letter_distribution(spark, data_dir))


def rank_band_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    forename_ranks: Sequence[int] = (1, 10),
    surname_ranks: Sequence[int] = (2, 11),
) -> DataFrame:
    """Return the data for a country's two top-ten bar charts. Surnames start at rank 2 to skip the census catch-all row."""
    views = open_read_views(spark, data_dir)

    def compute_band_shares(kind: NameKind) -> DataFrame:
        min_rank, max_rank = forename_ranks if kind == FORENAMES else surname_ranks
        top_ranked = views.latest_rankings(kind, country, max_rank=max_rank)
        return popularity.band_shares(
            top_ranked, kind, views.dimensions, country, range(min_rank, max_rank + 1)
        )

    return union_by_kind(compute_band_shares)


def forenames_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume of forename data per country and gender."""
    views = open_read_views(spark, data_dir)
    return coverage.volume_by_country(views.facts(FORENAMES), views.dimensions)


def forename_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return births and distinct names for every combination of the country, gender and year filters."""
    views = open_read_views(spark, data_dir)
    return coverage.births_cube(views.facts(FORENAMES), views.dimensions)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years covered by each country's forename and surname series, with their data density."""
    views = open_read_views(spark, data_dir)
    return union_by_kind(
        lambda kind: coverage.year_coverage(views.facts(kind), views.dimensions)
    )


def coverage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot forename coverage into a matrix of countries and years to highlight gaps."""
    views = open_read_views(spark, data_dir)
    yearly_coverage = coverage.year_coverage(views.facts(FORENAMES), views.dimensions)
    return coverage.coverage_matrix(
        yearly_coverage, range(FIRST_FORENAME_YEAR, views.now.year + 1)
    )


def distinct_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of the published forenames and surnames."""
    views = open_read_views(spark, data_dir)
    return union_by_kind(lambda kind: coverage.distinct_names(views.facts(kind)))
