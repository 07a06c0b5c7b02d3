"""Ranks and shares of names within their country, gender and year.

A window over such a group would sort all its names in one task. However, rank and share depend only on a
name's count, and a group whose counts sum to T has fewer than sqrt(2T) distinct counts. The window
therefore runs over a frequency table of distinct counts, which is then joined back to the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.numbers import percent
from onomast.operators.facts import last_year
from onomast.operators.frames import broadcast_if_small
from onomast.session import materialize
from onomast.tables import NameKind

# Up to this rank, the frequency table for all groups is small enough to broadcast.
MAX_BROADCAST_RANK = 100


def count_frequencies(facts: DataFrame, kind: NameKind) -> DataFrame:
    """Return one row per group and `count`, with the number of `names`, their `rank` and the group `total`."""
    frequencies = facts.groupBy(*kind.group, "count").agg(F.count("*").alias("names"))
    window = Window.partitionBy(*kind.group).orderBy(F.desc("count"))
    names_above = F.sum("names").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("names")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return frequencies.withColumns(
        {
            "rank": (names_above + 1).cast("int"),
            "total": F.sum(F.col("names") * F.col("count")).over(full_window),
        }
    )


def year_figures(facts: DataFrame, kind: NameKind) -> DataFrame:
    """Return the number of `names` and their `total` and `highest` count per country, year and (for forenames) gender."""
    aggregates = (
        F.count("*").alias("names"),
        F.sum("count").alias("total"),
        F.max("count").alias("highest"),
    )
    return facts.groupBy(*kind.group).agg(*aggregates)


def rank_facts(
    facts: DataFrame, kind: NameKind, max_rank: int | None = None
) -> DataFrame:
    """Add `rank` and `pct_of_year_total`, optionally filtering to `max_rank`. Counts 10, 10, 5 rank 1, 1, 3."""
    ranks = _rank_frequencies(facts, kind)
    if max_rank is None:
        return _join_ranks(facts, kind, ranks, "left")
    top_ranks = ranks.where(F.col("rank") <= max_rank)
    return _join_ranks(
        facts,
        kind,
        F.broadcast(top_ranks) if max_rank <= MAX_BROADCAST_RANK else top_ranks,
        "inner",
    )


def rank_stored_facts(facts: DataFrame, kind: NameKind) -> DataFrame:
    """Like `rank_facts`, for facts that are cheap to read twice. Broadcasts a small rank table to avoid shuffling them."""
    return _join_ranks(
        facts,
        kind,
        broadcast_if_small(materialize(_rank_frequencies(facts, kind))),
        "left",
    )


def _rank_frequencies(facts: DataFrame, kind: NameKind) -> DataFrame:
    share = percent(F.col("count"), F.col("total")).alias("pct_of_year_total")
    return count_frequencies(facts, kind).select(*kind.group, "count", "rank", share)


def _join_ranks(
    facts: DataFrame, kind: NameKind, ranks: DataFrame, how: str
) -> DataFrame:
    return facts.join(ranks, [*kind.group, "count"], how).select(
        *kind.key, "count", "rank", "pct_of_year_total"
    )


def filter_latest_year(rows: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Filter `rows` to the latest year for each combination of the dimension ids in `group_by`."""
    latest = rows.groupBy(*group_by).agg(last_year().alias("year"))
    return rows.join(F.broadcast(latest), [*group_by, "year"])


def find_latest_years(rows: DataFrame, kind: NameKind) -> tuple[list[int], Column]:
    """Find the latest year of each country and gender. Return those years and a predicate matching their rows."""
    latest = sorted(
        rows.groupBy(*kind.series).agg(F.max("year").alias("year")).collect()
    )
    predicates = (
        " AND ".join(f"{column} = {group[column]}" for column in kind.group)
        for group in latest
    )
    return sorted({group.year for group in latest}), F.expr(
        " OR ".join(predicates) or "false"
    )


def filter_multi_year_countries(yearly: DataFrame) -> DataFrame:
    """Filter yearly aggregates to countries with more than one year of data."""
    country_window = Window.partitionBy("country_id")
    has_multiple_years = F.min("year").over(country_window) < F.max("year").over(
        country_window
    )
    return (
        yearly.withColumn("several_years", has_multiple_years)
        .where("several_years")
        .drop("several_years")
    )
