"""Fact tables: staged rows conformed to the dimensions and aggregated across sources."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.manifest import Manifest, Source
from onomast.operators.dimensions import Dimensions
from onomast.operators.frames import broadcast_if_small, union_all
from onomast.operators.staging import Staging, MaterializedStaging
from onomast.session import materialize
from onomast.tables import FORENAMES, NameKind

# Forenames are published from this year on; surnames are published for all years.
FIRST_FORENAME_YEAR = 1975
# Above this many sources per country, one aggregate per source costs more than a second shuffle.
MAX_SOURCE_SLOTS = 16
# Value of the `change` column for an unchanged fact.
UNCHANGED = "none"


def map_sources_to_countries(manifest: Manifest, countries: DataFrame) -> DataFrame:
    """Map each source to its `country_id` and its slot number within that country (`lane`).

    A source matches by subdivision, or by country code if neither side has a subdivision. This condition
    is resolved here, once per country, so that source rows only need a hash join on `source_id`.
    """
    slots = _assign_source_slots(manifest)
    subdivision = F.col("subdivision_code")

    def source_id_if_matched(source: Source) -> Column:
        if source.subdivision_code is None:
            matches = subdivision.isNull() & (F.col("iso_alpha2") == source.iso_alpha2)
        else:
            matches = subdivision == source.subdivision_code
        return F.when(matches, source.source_id)

    candidates = F.posexplode(
        F.array(*map(source_id_if_matched, manifest)).cast("array<string>")
    ).alias("index", "source_id")
    pairs = countries.select("country_id", candidates).where(
        "country_id IS NOT NULL AND source_id IS NOT NULL"
    )
    return pairs.selectExpr(
        "source_id",
        "country_id",
        f"int(array({', '.join(map(str, slots))})[index]) AS lane",
    )


def has_publishable_count() -> Column:
    """Return a predicate for staged rows with a publishable (positive) count."""
    return F.col("count") > 0


def last_year() -> Column:
    """Return an aggregate expression for the latest year in a group of facts.

    The count check is true for every fact. Referencing the column prevents Spark from pruning it, so this
    aggregate reuses the facts' shuffle with the rest of the query instead of staging the raw rows again.
    """
    return F.max(F.when(has_publishable_count(), F.col("year")))


def in_published_years(kind: NameKind) -> Column:
    """Return a predicate for staged rows in the published year range."""
    return F.col("year") >= FIRST_FORENAME_YEAR if kind == FORENAMES else F.lit(True)


def locate(
    staged: DataFrame, kind: NameKind, manifest: Manifest, dimensions: Dimensions
) -> DataFrame:
    """Filter to published years and add dimension ids and the source slot (`lane`), dropping unmatched rows."""
    countries = manifest.broadcast(
        map_sources_to_countries(manifest, dimensions.countries)
    )
    rows = staged.where(in_published_years(kind)).join(countries, "source_id")
    if kind.gendered:
        genders = dimensions.genders.where("gender_id IS NOT NULL").selectExpr(
            "gender_id", "code AS gender_code"
        )
        rows = rows.join(broadcast_if_small(genders), "gender_code")
    return rows


def conform(
    staged: DataFrame, kind: NameKind, manifest: Manifest, dimensions: Dimensions
) -> DataFrame:
    """Filter to publishable rows and resolve their dimension ids."""
    return locate(
        staged.where(has_publishable_count()), kind, manifest, dimensions
    ).select("source_id", "lane", *kind.key, "count")


def sum_counts_across_sources(
    staged: DataFrame, kind: NameKind, manifest: Manifest, dimensions: Dimensions
) -> DataFrame:
    """Aggregate `staged` rows into one fact per natural key, summing counts across sources."""
    return (
        conform(staged, kind, manifest, dimensions)
        .groupBy(*kind.key)
        .agg(F.sum("count").alias("count"))
    )


def build_facts(staging: Staging, dimensions: Dimensions) -> DataFrame:
    """Build the facts for a raw table.

    When every source deduplicates by keeping the maximum count, as forename sources do, one shuffle is
    enough: a single aggregation takes the maximum per source and sums the results.
    """
    kind, manifest = staging.kind, staging.manifest
    slots = sorted(set(_assign_source_slots(manifest)))
    if isinstance(staging, MaterializedStaging) or not (
        0 < len(slots) <= MAX_SOURCE_SLOTS and staging.keeps_largest
    ):
        return sum_counts_across_sources(staging.staged, kind, manifest, dimensions)
    count = F.expr(" + ".join(f"max(if(lane = {slot}, count, 0))" for slot in slots))
    return (
        conform(staging.accepted, kind, manifest, dimensions)
        .groupBy(*kind.key)
        .agg(count.alias("count"))
    )


def build_latest_facts(staging: Staging, dimensions: Dimensions) -> DataFrame:
    """Build facts for the latest year of each country and gender, without validating earlier raw rows.

    Starts with the latest year in the unvalidated rows. Only if that yields no facts are earlier years
    tried, in exponentially growing batches.
    """
    kind, pending = staging.kind, defaultdict(list)
    groups = (
        locate(staging.claims, kind, staging.manifest, dimensions)
        .select(*kind.group)
        .distinct()
    )
    for group in sorted(groups.collect(), reverse=True):
        pending[group[:-1]].append(group)
    results, batch_size = [], 1
    while pending or not results:
        batch = [
            group
            for candidates in pending.values()
            for group in candidates[:batch_size]
        ]
        candidate_facts = build_facts(
            staging.in_years({group.year for group in batch}), dimensions
        )
        facts = materialize(candidate_facts.where(in_groups(batch, kind)))
        latest = facts.groupBy(*kind.series).agg(F.max("year")).collect()
        results.append(facts.where(in_groups(latest, kind)))
        resolved = {group[:-1] for group in latest}
        pending = {
            series: rest[batch_size:]
            for series, rest in pending.items()
            if series not in resolved and rest[batch_size:]
        }
        batch_size *= 4
    return union_all(results)


def in_groups(groups: Iterable[tuple], kind: NameKind) -> Column:
    """Return a predicate for rows in the given ranking groups."""
    return F.expr(kind.group_label).isin(
        ["/".join(map(str, group)) for group in groups]
    )


def diff_facts(
    old: DataFrame, new: DataFrame, kind: NameKind, with_unchanged: bool = False
) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old` into `new`, with the old and new counts.

    With `with_unchanged`, unchanged facts are included too, so every old fact has a row in the result.
    """
    joined = old.withColumnRenamed("count", "old_count").join(
        new.withColumnRenamed("count", "new_count"), list(kind.key), "full"
    )
    change_type = (
        "CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete'"
        f" WHEN old_count <> new_count THEN 'update' ELSE '{UNCHANGED}' END"
    )
    diff = (
        joined
        if with_unchanged
        else joined.where("old_count IS DISTINCT FROM new_count")
    )
    return diff.selectExpr(
        *kind.key, f"{change_type} AS change", "old_count", "new_count"
    )


def apply_fact_changes(
    facts: DataFrame, changes: DataFrame, kind: NameKind
) -> DataFrame:
    """Apply the upserts and deletes from `diff_facts` to `facts`. The operation is idempotent."""
    upserts = changes.where("change <> 'delete'").selectExpr(
        *kind.key, "new_count AS count"
    )
    return facts.join(changes, list(kind.key), "left_anti").unionByName(upserts)


def merge_compared_facts(diff: DataFrame, kind: NameKind) -> DataFrame:
    """Return the updated facts, given the output of `diff_facts` with unchanged rows included.

    Deleted facts are already flagged in the diff, so they are filtered out without another shuffle.
    """
    remaining = diff.where("change <> 'delete'")
    facts = remaining.where("change <> 'insert'").selectExpr(
        *kind.key, "old_count AS count"
    )
    return apply_fact_changes(
        facts, remaining.where(F.col("change") != UNCHANGED), kind
    )


def _assign_source_slots(manifest: Manifest) -> list[int]:
    """Return each source's zero-based index within its country, in manifest order."""
    counters = defaultdict(itertools.count)
    return [next(counters[source.place]) for source in manifest]
