"""Data quality checks on raw, staged and published rows. Each group of checks is counted in a single pass."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.manifest import Manifest
from onomast.operators.dimensions import Dimensions
from onomast.operators.facts import FIRST_FORENAME_YEAR
from onomast.operators.frames import union_all
from onomast.operators.monitoring import raw_row_counts
from onomast.operators.staging import Staging


@dataclass(frozen=True)
class Check:
    """A column check. `fails` matches failing rows and `applies` selects manifest rows, both as SQL predicates."""

    fails: str
    applies: str = "true"
    severity: str = "error"


RAW_CHECKS = {
    "raw_name_not_null": Check("name IS NULL", severity="warn"),
    "raw_loaded_at_not_null": Check("loaded_at IS NULL"),
}
STAGED_CHECKS = {
    "name_not_null": Check("name IS NULL"),
    "name_not_empty": Check("name = ''"),
    "count_not_null": Check("count IS NULL"),
    "count_at_least_1": Check("count < 1"),
    "year_not_null": Check("year IS NULL"),
    "gender_not_null": Check("gender_code IS NULL", applies="kind = 'forename'"),
    "gender_accepted": Check(
        "coalesce(gender_code <> only_sex, gender_code NOT IN ('M', 'F'))",
        applies="kind = 'forename'",
    ),
    "year_in_range": Check(
        "year < 1880 OR year > 2030", applies="reader = 'yearly_text'"
    ),
}

EARLIEST_PLAUSIBLE_YEAR = 1800

# A DataFrame and a mapping from rule name to the SQL predicate that matches violations.
RuleSet = tuple[DataFrame, dict[str, str]]


def column_checks(
    raw_rows: DataFrame, stagings: Sequence[Staging], manifest: Manifest
) -> DataFrame:
    """Count `failures` per source and applicable `check_name`, and include each check's `severity`."""
    staged = union_all(staging.staged for staging in stagings)
    staged = manifest.attach(staged, F.expr("get(versions, 0).sex AS only_sex"))
    failure_counts = union_all(
        df.groupBy("source_id").agg(
            *(_count_if(check.fails, name) for name, check in checks.items())
        )
        for df, checks in ((raw_rows, RAW_CHECKS), (staged, STAGED_CHECKS))
    )
    checks = RAW_CHECKS | STAGED_CHECKS
    merged = failure_counts.groupBy("source_id").agg(
        *(F.max(name).alias(name) for name in checks)
    )
    result_structs = ", ".join(
        f"struct('{name}' AS check_name, '{check.severity}' AS severity,"
        f" coalesce({name}, 0) AS failures, {check.applies} AS applies)"
        for name, check in checks.items()
    )
    results = manifest.summarize(merged, "kind", "reader").selectExpr(
        "source_id", f"inline(array({result_structs}))"
    )
    return results.where("applies").drop("applies")


def failed_sources(check_results: DataFrame) -> DataFrame:
    """Return the sources that fail an error-level column check. Warnings are ignored."""
    return (
        check_results.where("severity = 'error' AND failures > 0")
        .select("source_id")
        .distinct()
    )


def count_check_errors(check_results: DataFrame) -> DataFrame:
    """Sum each source's error-level failures as `check_errors`."""
    return check_results.groupBy("source_id").agg(
        F.expr("sum(if(severity = 'error', failures, 0)) AS check_errors")
    )


def find_duplicate_keys(staging: Staging) -> DataFrame:
    """Find duplicate natural keys within each source's raw rows and across each country's staged sources."""
    kind, null_gender = staging.kind, "string(NULL)"
    raw_keys = staging.raw.selectExpr(
        f"'{kind.raw.name}' AS model",
        "source_id AS scope",
        "name",
        f"{'sex' if kind.gendered else null_gender} AS gender",
        "year",
    )
    # Staged rows are unique per source and key, so only sources that share a country can collide.
    sources_per_place = Counter(source.place for source in staging.manifest)
    overlapping = staging.restricted_to(
        staging.manifest.where(lambda source: sources_per_place[source.place] > 1)
    )
    staged_keys = overlapping.manifest.attach(
        overlapping.staged, "subdivision_code", "iso_alpha2"
    ).selectExpr(
        f"'stage_{kind.name}s' AS model",
        "coalesce(subdivision_code, iso_alpha2) AS scope",
        "name",
        f"{'gender_code' if kind.gendered else null_gender} AS gender",
        "string(year) AS year",
    )
    keys = raw_keys.unionByName(staged_keys)
    return (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )


def build_business_rules(
    forename_facts: DataFrame,
    staged_forenames: DataFrame,
    staged_surnames: DataFrame,
    current_year: int,
) -> list[RuleSet]:
    """Pair each DataFrame with its business rules, expressed as predicates that match violations."""
    forename_rules = {
        "no_future_years": f"year > {current_year}",
        "positive_counts": "count < 0",
        "valid_gender_codes": "gender_code NOT IN ('M', 'F')",
        "valid_year_range": f"year < {EARLIEST_PLAUSIBLE_YEAR} OR year > {current_year + 1}",
    }
    return [
        (forename_facts, {"min_year_enforced": f"year < {FIRST_FORENAME_YEAR}"}),
        (staged_forenames, forename_rules),
        (staged_surnames, {"surname_positive_counts": "count < 0"}),
    ]


def count_violations(rule_sets: list[RuleSet]) -> DataFrame:
    """Return one row per `rule` with its number of `failures` and whether it `passed`."""
    failure_counts = union_all(
        _filter_violations(df, rules)
        .agg(*(_count_if(condition, rule) for rule, condition in rules.items()))
        .unpivot([], list(rules), "rule", "failures")
        for df, rules in rule_sets
    )
    return failure_counts.withColumn("passed", F.col("failures") == 0)


def list_violations(rule_sets: list[RuleSet]) -> DataFrame:
    """Return the violating rows, once per violated `rule`."""

    def get_violated_rules(rules: dict[str, str]) -> Column:
        return F.array_compact(
            F.array(
                *(F.when(F.expr(condition), rule) for rule, condition in rules.items())
            )
        )

    return union_all(
        _filter_violations(df, rules).select(
            F.explode(get_violated_rules(rules)).alias("rule"), "*"
        )
        for df, rules in rule_sets
    )


def missing_data_alerts(
    raw_rows: DataFrame,
    surname_facts: DataFrame,
    manifest: Manifest,
    dimensions: Dimensions,
    subdivision: str,
) -> DataFrame:
    """Return an alert for each source with no raw rows, plus one if `subdivision` has no published surnames."""
    empty_sources = raw_row_counts(raw_rows, manifest).where("row_count = 0")
    surname_countries = dimensions.label(surname_facts.select("country_id").distinct())
    missing = surname_countries.agg(
        F.count_if(F.col("subdivision_code") == subdivision).alias("found")
    ).where("found = 0")
    return empty_sources.selectExpr(
        "'raw_table_empty' AS rule", "source_id AS subject"
    ).unionByName(
        missing.select(
            F.lit("surnames_missing").alias("rule"), F.lit(subdivision).alias("subject")
        )
    )


def _filter_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    return df.where(" OR ".join(rules.values()))


def _count_if(condition: str, alias: str) -> Column:
    return F.expr(f"count_if({condition}) AS {alias}")
