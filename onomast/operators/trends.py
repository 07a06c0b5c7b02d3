"""Time series metrics for name popularity and diversity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.numbers import WIDE_INTEGER_TYPE, per_million, percent, sum_where
from onomast.operators.dimensions import Dimensions, label_columns
from onomast.operators.facts import last_year
from onomast.operators.frames import union_all
from onomast.operators.rankings import (
    count_frequencies,
    filter_multi_year_countries,
    year_figures,
)
from onomast.tables import FORENAMES, NameKind

# A trend compares two periods of this many years and requires a change of more than this percentage.
TREND_YEARS = 5
TREND_MARGIN_PCT = 10
# Exclusive upper bound on the years that staging accepts.
YEAR_LIMIT = 10_000

FORENAME_LABELS = label_columns(FORENAMES)


def per_capita(facts: DataFrame, kind: NameKind, dimensions: Dimensions) -> DataFrame:
    """Return every fact with its dimension labels and its rate per million inhabitants."""
    rate = per_million("count").alias("count_per_m")
    return dimensions.label(facts).select(
        "name", *label_columns(kind), "year", "count", rate
    )


def share_history(
    facts: DataFrame, dimensions: Dimensions, year_stats: DataFrame | None = None
) -> DataFrame:
    """Return every forename fact with its share of the year's births, for countries with more than one year of data.

    Pass the precomputed `year_figures` of the facts as `year_stats` to avoid an extra scan.
    """
    share = percent(F.col("count"), F.col("total")).alias("pct_of_year_total")
    return dimensions.label(_with_year_stats(facts, year_stats)).select(
        "name", *FORENAME_LABELS, "year", "count", share
    )


def top_name_share(
    facts: DataFrame, dimensions: Dimensions, year_stats: DataFrame | None = None
) -> DataFrame:
    """Return each year's top forenames, including ties, and their share. Countries and `year_stats` as in `share_history`."""
    top_names = dimensions.label(
        _with_year_stats(facts, year_stats).where("count = highest")
    )
    share = percent(F.col("count"), F.col("total")).alias("top_name_pct")
    return top_names.select(
        F.col("name").alias("top_name"), *FORENAME_LABELS, "year", share
    )


def _with_year_stats(
    facts: DataFrame, year_stats: DataFrame | None = None
) -> DataFrame:
    """Add each group's `total` and `highest` count. One row per country, gender and year is small enough to broadcast."""
    year_stats = year_figures(facts, FORENAMES) if year_stats is None else year_stats
    return facts.join(
        F.broadcast(filter_multi_year_countries(year_stats)), list(FORENAMES.group)
    )


def trend_summary(
    facts: DataFrame, kind: NameKind, dimensions: Dimensions
) -> DataFrame:
    """Return the first, last and peak year of each name in each country, and its trend direction.

    The comparison periods end at the latest year across all countries. Surname sources are mostly snapshots,
    so surnames are always reported as stable.
    """
    aggregations = [
        # Pack count and year into one number, because `max` over a struct would force a sort-based aggregation.
        F.max(
            F.col("count").cast(WIDE_INTEGER_TYPE) * YEAR_LIMIT + F.col("year")
        ).alias("peak"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ]
    direction = F.lit("stable")
    if kind == FORENAMES:
        latest_year = facts.agg(last_year()).scalar()
        facts = facts.withColumn(
            "period", F.floor((latest_year - F.col("year")) / TREND_YEARS)
        )
        recent_total, previous_total = (
            sum_where(F.col("period") == period, "count") for period in (0, 1)
        )
        direction = (
            F.when(
                recent_total * 100 > previous_total * (100 + TREND_MARGIN_PCT), "rising"
            )
            .when(
                recent_total * 100 < previous_total * (100 - TREND_MARGIN_PCT),
                "falling",
            )
            .otherwise(direction)
        )
    name_stats = facts.groupBy("name", *kind.series).agg(
        *aggregations, direction.alias("trend_direction")
    )
    with_peak_count = name_stats.withColumn(
        "peak_count", F.expr(f"peak DIV {YEAR_LIMIT}")
    )
    return dimensions.label(with_peak_count).select(
        "name",
        *label_columns(kind),
        (F.col("peak") % YEAR_LIMIT).cast("int").alias("peak_year"),
        "peak_count",
        per_million("peak_count").alias("peak_count_per_m"),
        "first_year",
        "last_year",
        "trend_direction",
    )


def diversity(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return distinct names, total births and the top ten ranks' share of births per country, gender and year."""
    frequencies = count_frequencies(facts, FORENAMES).withColumn(
        "births", F.col("names") * F.col("count")
    )
    yearly_totals = frequencies.groupBy(*FORENAMES.group).agg(
        F.sum("names").alias("unique_names"),
        F.sum("births").alias("total_births"),
        sum_where(F.col("rank") <= 10, "births").alias("top_births"),
    )
    return dimensions.label(yearly_totals).select(
        *FORENAME_LABELS,
        "year",
        "unique_names",
        per_million("unique_names").alias("unique_names_per_m"),
        "total_births",
        per_million("total_births").alias("total_births_per_m"),
        percent(F.col("top_births"), F.col("total_births"), 2).alias(
            "top10_concentration_pct"
        ),
    )


def biggest_movers(
    rankings: DataFrame, dimensions: Dimensions, limit: int = 20
) -> DataFrame:
    """Return the largest year-over-year changes in forename rank. Each window partition has one row per year."""
    window = Window.partitionBy("name", *FORENAMES.series).orderBy("year")
    is_consecutive = F.lag("year").over(window) == F.col("year") - 1
    with_prev_rank = rankings.withColumn(
        "prev_rank", F.when(is_consecutive, F.lag("rank").over(window))
    )
    rank_change = F.col("prev_rank") - F.col("rank")
    labelled = dimensions.label(with_prev_rank.where("prev_rank IS NOT NULL")).select(
        "name",
        *FORENAME_LABELS,
        "year",
        F.col("rank").alias("current_rank"),
        "prev_rank",
        rank_change.alias("rank_change"),
        F.abs(rank_change).alias("abs_rank_change"),
        "count",
        per_million("count").alias("count_per_m"),
    )
    order_by = [
        F.desc("abs_rank_change"),
        F.desc("count"),
        "name",
        "gender",
        "country",
        "year",
    ]
    return labelled.orderBy(*order_by).limit(limit)


def chart_series(
    facts: DataFrame, dimensions: Dimensions, male_name: str, female_name: str
) -> DataFrame:
    """Return the data points of the five trend charts, as `chart`, `country`, `year` and `value`."""
    is_female = F.col("gender") == "Female"
    diversity_points = (
        diversity(facts, dimensions)
        .where(is_female)
        .selectExpr(
            "stack(2, 'diversity', unique_names_per_m, 'top10_concentration', top10_concentration_pct) AS (chart, value)",
            "country",
            "year",
        )
    )
    name, gender = F.col("name"), F.col("gender")
    charts = F.array(
        F.when((gender == "Male") & (name == male_name), "male_name"),
        F.when(is_female & (name == female_name), "female_name"),
        F.when(is_female & (F.col("count") == F.col("highest")), "top_name"),
    )
    chart_facts = _with_year_stats(facts).where(
        name.isin(male_name, female_name) | F.expr("count = highest")
    )
    share_points = dimensions.label(chart_facts).select(
        F.explode(F.array_compact(charts)).alias("chart"),
        "country",
        "year",
        percent(F.col("count"), F.col("total")).alias("value"),
    )
    # Names tied for first place have the same share, so deduplicating is equivalent to averaging.
    return union_all([share_points.distinct(), diversity_points])
