"""Approximate aggregations using bounded-size sketches, which are merged across tasks to avoid shuffling rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch keeps the 2^13 smallest hashes: at most 64 KiB, for a standard error of 1.1%.
SKETCH_PRECISION = 13
# The rank error of a quantile is at most 1 / accuracy of its group's row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Frequent-item counters per potentially frequent name. Keeps the error under a tenth of the minimum share.
COUNTERS_PER_NAME = 32


def build_name_sketches(names: DataFrame) -> DataFrame:
    """Build one theta `sketch` of names per kind, country and year. Names are hashed first so empty strings count.

    Unlike Spark's HyperLogLog sketch, a theta sketch gives the same estimate regardless of row order.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("name"), SKETCH_PRECISION)
    return names.groupBy("kind", "country_id", "year").agg(sketch.alias("sketch"))


def distinct_names_by_decade(sketches: DataFrame) -> DataFrame:
    """Estimate `distinct_names` per kind, country and decade, with rollups over all years and all countries."""
    with_decade = sketches.withColumn(
        "decade", F.col("year") - F.pmod("year", F.lit(10))
    )
    grouping_sets = [["kind", "country_id", "decade"], ["kind", "country_id"], ["kind"]]
    return with_decade.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        _estimate_distinct_names()
    )


def distinct_names_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate `distinct_names` per kind and country over an inclusive range of years."""
    return (
        sketches.where(F.col("year").between(first_year, last_year))
        .groupBy("kind", "country_id")
        .agg(_estimate_distinct_names())
    )


def _estimate_distinct_names() -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_PRECISION)).alias(
        "distinct_names"
    )


def count_quantiles(facts: DataFrame) -> DataFrame:
    """Return the number of forenames per country, gender and year, and approximate quantiles of their counts."""
    estimates = F.percentile_approx(
        "count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return facts.groupBy("country_id", "gender_id", "year").agg(
        F.count("*").alias("name_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def frequent_names(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the raw spellings that account for at least `min_share` of their source's rows.

    The result is approximate: it has no false negatives, and no false positives below half of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = COUNTERS_PER_NAME * math.ceil(1 / min_share)
    top_by_source = (
        raw.where("name IS NOT NULL")
        .groupBy("source_id")
        .agg(
            F.count("*").alias("source_rows"),
            F.expr(f"approx_top_k(name, {top_k}, {max_items_tracked}) AS top"),
        )
    )
    candidates = top_by_source.select("source_id", "source_rows", F.inline("top"))
    frequent = candidates.where(F.col("count") >= F.col("source_rows") * threshold)
    return frequent.selectExpr(
        "source_id", "item AS name", "source_rows", "count AS estimated_rows"
    )
