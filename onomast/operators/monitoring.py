"""Source health reports: row counts, freshness, load history and row count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.numbers import sum_where
from onomast.manifest import Manifest
from onomast.operators.dimensions import Dimensions
from onomast.operators.facts import (
    has_publishable_count,
    in_published_years,
    map_sources_to_countries,
)
from onomast.operators.frames import union_all
from onomast.operators.staging import Staging

# Freshness thresholds for a source's most recently loaded row.
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 72
MICROSECONDS_PER_HOUR = 3600 * 10**6

ROW_OUTCOMES = ("dropped_count", "dropped_year", "dropped_unmatched", "published_rows")


def raw_row_counts(raw_rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the `row_count` of every source, with 0 for empty sources."""
    return manifest.summarize(
        raw_rows.groupBy("source_id").agg(F.count("*").alias("row_count"))
    ).fillna(0)


def table_sizes(
    raw_rows: DataFrame, facts: dict[str, DataFrame], manifest: Manifest
) -> DataFrame:
    """Return the `row_count` of every raw source and each fact table in `facts`."""
    raw_counts = raw_row_counts(raw_rows, manifest).selectExpr(
        "'raw' AS layer", "source_id AS source", "row_count"
    )
    fact_counts = (
        rows.select(
            F.lit("fact").alias("layer"),
            F.lit(name).alias("source"),
            F.count("*").alias("row_count"),
        )
        for name, rows in facts.items()
    )
    return union_all([raw_counts, *fact_counts])


def check_freshness(
    raw_rows: DataFrame, manifest: Manifest, now: datetime
) -> DataFrame:
    """Return the age of each source's latest row and a `status`: pass, warn or error. An empty source is an error."""
    latest_loads = manifest.summarize(
        raw_rows.groupBy("source_id").agg(F.max("loaded_at").alias("max_loaded_at"))
    )
    age_hours = (
        F.unix_micros(F.lit(now)) - F.unix_micros("max_loaded_at")
    ) / MICROSECONDS_PER_HOUR
    status = (
        F.when(age_hours <= WARN_AFTER_HOURS, "pass")
        .when(age_hours <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return latest_loads.withColumns({"age_hours": age_hours, "status": status})


def scorecard(raw_rows: DataFrame, log: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each source's row count, loaded and failed file counts, last run time and last successful load size."""
    succeeded = F.col("status") == "success"
    batches = log.groupBy("source_id", "started_at").agg(
        F.count_if(succeeded).alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        sum_where(succeeded, "row_count").alias("rows_loaded"),
    )
    history = batches.groupBy("source_id").agg(
        F.sum("successes").alias("ingest_success_count"),
        F.sum("failures").alias("ingest_fail_count"),
        F.max("started_at").alias("last_run_at"),
        F.max_by(
            "rows_loaded", F.when(F.col("successes") > 0, F.col("started_at"))
        ).alias("last_success_rows"),
    )
    selected_history = manifest.broadcast(history.where(manifest.selected))
    return (
        raw_row_counts(raw_rows, manifest)
        .join(selected_history, "source_id", "left")
        .fillna(0)
    )


def rejection_summary(rejected_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Return the `rejected_count` per source, file and reason. Files missing from the log are labelled unknown."""
    per_load = rejected_rows.groupBy(
        "source_id", "file_log_id", "rejection_reason"
    ).count()
    with_filename = per_load.join(
        log.selectExpr("id AS file_log_id", "filename"), "file_log_id", "left"
    )
    by_file = with_filename.fillna("unknown", "filename").groupBy(
        "source_id", "filename", "rejection_reason"
    )
    return by_file.agg(F.sum("count").alias("rejected_count"))


def daily_activity(log: DataFrame) -> DataFrame:
    """Return file counts by status, and rows and bytes loaded, per source and UTC `day`. `log` may be a stream."""
    status = F.col("status")
    # Derive the date from epoch time so it does not depend on the session time zone.
    day = F.expr(
        f"date_from_unix_date(int(floor(unix_micros(started_at) / {24 * MICROSECONDS_PER_HOUR}BD)))"
    )
    return log.groupBy("source_id", day.alias("day")).agg(
        *(
            F.count_if(status == name).alias(f"{name}_files")
            for name in ("success", "failed", "rejected")
        ),
        sum_where(status == "success", "row_count").alias("rows_loaded"),
        sum_where(status == "success", "file_size_bytes").alias("bytes_loaded"),
    )


def reconcile_row_counts(
    raw_rows: DataFrame,
    stagings: Sequence[Staging],
    manifest: Manifest,
    dimensions: Dimensions,
) -> DataFrame:
    """Break down each source's `raw_rows` by outcome. The total is counted independently as a cross-check."""
    raw_counts = raw_rows.groupBy("source_id").agg(F.count("*").alias("raw_rows"))
    partial_counts = union_all(
        [
            raw_counts,
            *(_count_row_outcomes(staging, dimensions) for staging in stagings),
        ]
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("raw_rows", "rejected_rows", "merged_rows", *ROW_OUTCOMES)
    )
    return manifest.summarize(partial_counts.groupBy("source_id").agg(*totals)).fillna(
        0
    )


def _count_row_outcomes(staging: Staging, dimensions: Dimensions) -> DataFrame:
    """Return partial outcome counts for one raw table. A source's rejected rows merge into one row with a null name."""
    deduplicated = staging.fill_counts(
        staging.merge_repeats(staging.typed, F.count("*").alias("rows"))
    )
    matched = _exists_in(
        map_sources_to_countries(staging.manifest, dimensions.countries), "source_id"
    )
    if staging.kind.gendered:
        matched &= _exists_in(
            dimensions.genders.withColumnRenamed("code", "gender_code"), "gender_code"
        )
    outcome = (
        F.when(F.col("name").isNull(), "rejected")
        .when(~F.coalesce(has_publishable_count(), F.lit(False)), "dropped_count")
        .when(~in_published_years(staging.kind), "dropped_year")
        .when(~matched, "dropped_unmatched")
        .otherwise("published_rows")
    )
    return deduplicated.withColumn("fate", outcome).selectExpr(
        "source_id",
        "if(fate = 'rejected', rows, 0) AS rejected_rows",
        "if(fate = 'rejected', 0, rows - 1) AS merged_rows",
        *(f"bigint(fate = '{name}') AS {name}" for name in ROW_OUTCOMES),
    )


def _exists_in(lookup_table: DataFrame, column: str) -> Column:
    """Return whether a row's `column` value exists in the same column of a small `lookup_table`."""
    return F.array_contains(
        lookup_table.agg(F.collect_set(column)).scalar(), F.col(column)
    )
