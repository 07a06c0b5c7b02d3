"""Reports on current name popularity and how it differs between countries."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.names import initial
from onomast.functions.numbers import (
    mean_share,
    per_million,
    percent,
    rounded_ratio,
    to_share_units,
    sum_where,
)
from onomast.operators.dimensions import Dimensions, label_columns
from onomast.operators.rankings import filter_latest_year
from onomast.tables import NameKind


def ranking_report(
    rankings: DataFrame, kind: NameKind, dimensions: Dimensions
) -> DataFrame:
    """Return `rankings` with dimension labels and the rate per million inhabitants."""
    rate = per_million("count").alias("count_per_m")
    columns = (
        "name",
        *label_columns(kind),
        "year",
        "count",
        "rank",
        "pct_of_year_total",
        rate,
    )
    return dimensions.label(rankings).select(*columns)


def gender_neutral(
    facts: DataFrame,
    dimensions: Dimensions,
    min_count: int = 10,
    min_balance_pct: int = 20,
    limit: int = 100,
) -> DataFrame:
    """Return the most popular forenames given to both boys and girls in each country's latest year.

    Balance is the smaller of the two counts as a percentage of the larger.
    """
    latest = filter_latest_year(facts, ["country_id"])
    births = latest.groupBy("country_id").agg(F.sum("count").alias("births"))
    gender_counts = (
        dimensions.label(latest)
        .groupBy("name", "country_id")
        .agg(
            sum_where(F.col("gender_code") == "M", "count").alias("male_count"),
            sum_where(F.col("gender_code") == "F", "count").alias("female_count"),
        )
    )
    smaller = F.least("male_count", "female_count")
    larger = F.greatest("male_count", "female_count")
    candidates = dimensions.label(
        gender_counts.where(smaller >= min_count).join(
            F.broadcast(births), "country_id"
        )
    ).select(
        "name",
        "country",
        "country_code",
        "male_count",
        "female_count",
        (smaller + larger).alias("total_count"),
        percent(smaller + larger, F.col("births")).alias("pct_of_births"),
        percent(smaller, larger, 2).alias("balance_pct"),
    )
    balanced = candidates.where(F.col("balance_pct") >= min_balance_pct)
    return balanced.orderBy(
        F.desc("pct_of_births"), F.desc("total_count"), "name", "country"
    ).limit(limit)


def cross_country(
    rankings: DataFrame, dimensions: Dimensions, limit: int = 50
) -> DataFrame:
    """Return the top forenames present in every country, by mean share across all their years."""
    name_stats = rankings.groupBy("name", "gender_id").agg(
        F.size(F.collect_set("country_id")).alias("countries"),
        mean_share(
            F.sum(to_share_units(F.col("pct_of_year_total"))), F.count("*")
        ).alias("avg_pct_of_births"),
    )
    in_all_countries = name_stats.where(
        F.col("countries") == dimensions.countries.agg(F.count("*")).scalar()
    )
    labelled = dimensions.label(in_all_countries).select(
        "name", "gender", "avg_pct_of_births"
    )
    return labelled.orderBy(F.desc("avg_pct_of_births"), "name", "gender").limit(limit)


def signature_names(
    latest_rankings: DataFrame, dimensions: Dimensions, min_share_pct: float = 0.01
) -> DataFrame:
    """Compare a forename's share in each country with its mean share across the countries where it appears."""
    share_units = to_share_units(F.col("pct_of_year_total"))
    name_window = Window.partitionBy(
        "name", "gender_id"
    )  # One row per country in each partition.
    with_totals = latest_rankings.withColumns(
        {
            "all_units": F.sum(share_units).over(name_window),
            "countries": F.count("*").over(name_window),
        }
    )
    comparable = with_totals.where(
        (F.col("countries") >= 2) & (F.col("pct_of_year_total") >= min_share_pct)
    )
    return dimensions.label(comparable).select(
        "name",
        "country",
        "country_code",
        "gender",
        F.col("pct_of_year_total").alias("local_pct"),
        mean_share(F.col("all_units"), F.col("countries")).alias("global_avg_pct"),
        rounded_ratio(share_units * F.col("countries"), F.col("all_units"), 2).alias(
            "distinctiveness_ratio"
        ),
    )


def letter_distribution(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return births by initial (A-Z, 26 rows) for each country's latest year. Other initials count only in the total."""
    by_initial = filter_latest_year(facts, ["country_id"]).groupBy(
        "country_id", initial(F.col("name")).alias("initial")
    )
    is_letter = F.col("initial").between("A", "Z")
    country_totals = (
        by_initial.agg(F.sum("count").alias("births"))
        .groupBy("country_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(is_letter, F.struct("initial", "births")))
            ).alias("by_letter"),
            F.sum("births").alias("births"),
        )
    )
    country_letters = dimensions.label(country_totals).withColumn(
        "first_letter", F.explode(F.split(F.lit(ascii_uppercase), ""))
    )
    count = F.coalesce(F.try_element_at("by_letter", "first_letter"), F.lit(0))
    share = percent(count, F.col("births"), 2).alias("letter_pct")
    return country_letters.select(
        "country", "country_code", "first_letter", count.alias("letter_count"), share
    )


def letter_matrix(distribution: DataFrame) -> DataFrame:
    """Pivot a `letter_distribution` to one row per country and one share column per letter."""
    by_country = distribution.withColumn("letter", F.lower("first_letter")).groupBy(
        "country"
    )
    return by_country.pivot("letter", list(ascii_uppercase.lower())).max("letter_pct")


def band_shares(
    latest_rankings: DataFrame,
    kind: NameKind,
    dimensions: Dimensions,
    country_code: str,
    band: range,
    limit: int = 50,
) -> DataFrame:
    """Return top-names chart data: each name in the rank range `band`, with its share summed over a country code."""
    in_band = latest_rankings.where(F.col("rank").between(band.start, band.stop - 1))
    group_cols = ["name", "gender"] if kind.gendered else ["name"]
    total_share = mean_share(
        F.sum(to_share_units(F.col("pct_of_year_total"))), F.lit(1)
    )
    shares = (
        dimensions.label(in_band)
        .where(F.col("country_code") == country_code)
        .groupBy(*group_cols)
        .agg(total_share.alias("pct"), F.sum("count").alias("count"))
    )
    return (
        shares.orderBy(F.desc("pct"), F.desc("count"), *group_cols)
        .limit(limit)
        .drop("count")
    )
