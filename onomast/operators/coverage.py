"""Data volume and coverage metrics by country and year."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.functions.numbers import per_million
from onomast.operators.dimensions import Dimensions
from onomast.operators.rankings import filter_multi_year_countries
from onomast.session import materialize
from onomast.tables import FORENAMES

# A cube task holds up to eight partial sums per fact row, about 1 KB per row.
CUBE_FACTS_PER_TASK = 100_000


def volume_by_country(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count forename fact rows, distinct names and births per country and gender, across all years."""
    volumes = facts.groupBy(*FORENAMES.series).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("name").alias("unique_names"),
        F.sum("count").alias("total_births"),
    )
    rate = per_million("total_births").alias("total_births_per_m")
    return dimensions.label(volumes).select(
        "country", "gender", "row_count", "unique_names", "total_births", rate
    )


def births_cube(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate births and distinct forenames for every grouping set of country, gender and year. Null means all.

    `cube` with a distinct count would shuffle eight copies of each fact row. Instead, the facts are shuffled once,
    by name, and expanded afterwards. A name has at most one row per country, gender and year. Spark sizes partitions
    by shuffle bytes and does not account for the expansion, so the partition count is derived from the row count.
    """
    facts = materialize(facts)
    num_partitions = max(
        math.ceil(facts.count() / CUBE_FACTS_PER_TASK),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    column_options = (
        (F.col(column), F.lit(None).alias(column)) for column in FORENAMES.group
    )
    grouping_sets = F.array(
        *(F.struct(*grouping_set) for grouping_set in product(*column_options))
    )
    expanded = facts.repartition(num_partitions, "name").select(
        "name", "count", F.inline(grouping_sets)
    )
    births_by_name = expanded.groupBy("name", *FORENAMES.group).agg(
        F.sum("count").alias("births")
    )
    cube = births_by_name.groupBy(*FORENAMES.group).agg(
        F.sum("births").alias("total_births"), F.count("*").alias("unique_names")
    )
    return dimensions.label(cube).select(
        "country", "gender", "year", "total_births", "unique_names"
    )


def year_coverage(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count fact rows per country and year, for countries with more than one year. `year` is returned as a string."""
    return coverage_from_stats(facts.withColumn("names", F.lit(1)), dimensions)


def coverage_from_stats(stats: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute `year_coverage` from pre-aggregated rows with a `names` count."""
    years = filter_multi_year_countries(
        stats.groupBy("country_id", "year").agg(F.sum("names").alias("row_count"))
    )
    return dimensions.label(years).selectExpr(
        "country", "string(year) AS year", "row_count"
    )


def coverage_matrix(coverage: DataFrame, years: range) -> DataFrame:
    """Pivot `year_coverage` to one row per country, with a `y<year>` column for each of `years`. Gaps are null."""
    by_country = coverage.withColumn("heading", F.concat(F.lit("y"), "year")).groupBy(
        "country"
    )
    return by_country.pivot("heading", [f"y{year}" for year in years]).max("row_count")


def distinct_names(facts: DataFrame) -> DataFrame:
    """Return a single row with the exact `distinct_names` count."""
    return facts.select("name").distinct().agg(F.count("*").alias("distinct_names"))
