"""Data quality gate: a file passes if its row rejection rate is within the threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.numbers import WIDE_INTEGER_TYPE
from onomast.manifest import Manifest

DEFAULT_MAX_REJECTED_PCT = 5

# Result codes for a source's batch of files.
ALL_PASSED, NONE_PASSED, SOME_PASSED = 0, 1, 2


def max_rejected_pct() -> Column:
    """Return a manifest expression for the maximum percentage of a file's rows that may be rejected."""
    return F.coalesce("max_rejected_pct", F.lit(DEFAULT_MAX_REJECTED_PCT)).alias(
        "threshold"
    )


def exceeds_threshold(rejected_col: str, total_col: str) -> Column:
    """Return whether the rejection rate exceeds `threshold` percent, using integer arithmetic."""
    scaled_rejected = F.col(rejected_col).cast(WIDE_INTEGER_TYPE) * 100
    total = F.col(total_col).cast(WIDE_INTEGER_TYPE)
    allowed = F.col("threshold") * total
    return (
        F.when(total > 0, scaled_rejected > allowed)
        .when(total < 0, scaled_rejected < allowed)
        .otherwise(F.col("threshold") < 100)
    )


def rejected_pct(rejected_col: str, total_col: str) -> Column:
    """Return the unrounded percentage of rejected rows. An empty file counts as 100% rejected."""
    return F.coalesce(
        F.try_divide(F.col(rejected_col) * 100.0, total_col), F.lit(100.0)
    )


def latest_batches(log: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the `log` rows with the latest `started_at` for each selected source."""
    rows = log.where(manifest.selected)
    latest = rows.groupBy("source_id").agg(F.max("started_at").alias("started_at"))
    return rows.join(
        manifest.broadcast(latest), ["source_id", "started_at"], "left_semi"
    )


def evaluate_files(
    log_rows: DataFrame, rejected_rows: DataFrame, manifest: Manifest
) -> DataFrame:
    """Assign each named file in `log_rows` a `tier` (done or rejected), rejection metrics and a new `status`."""
    files = manifest.attach(
        log_rows.where("filename <> ''"), max_rejected_pct()
    ).selectExpr(
        "id AS file_log_id",
        "source_id",
        "filename",
        "coalesce(row_count, 0) AS total",
        "threshold",
        "status",
    )
    rejected_counts = rejected_rows.groupBy("source_id", "file_log_id").agg(
        F.count("*").alias("rejected")
    )
    is_failed = exceeds_threshold("rejected", "total")
    pct = rejected_pct("rejected", "total")
    message = F.format_string(
        "%d of %d rows were rejected; at most %d%% may be",
        "rejected",
        "total",
        "threshold",
    )
    reason = F.when(
        F.col("total") == 0, F.concat(F.lit("No row was loaded: "), message)
    ).otherwise(message)
    return (
        files.join(rejected_counts, ["source_id", "file_log_id"], "left")
        .fillna(0, "rejected")
        .select(
            "file_log_id",
            "source_id",
            "filename",
            "rejected",
            "total",
            pct.alias("pct"),
            "threshold",
            F.when(is_failed, "rejected").otherwise("done").alias("tier"),
            F.when(is_failed, "rejected").otherwise(F.col("status")).alias("status"),
            F.when(is_failed, reason).alias("reason"),
        )
    )


def evaluate_sources(file_results: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each source's `passed` and `failed` file counts, result `code` and `may_publish` flag."""
    file_counts = file_results.groupBy("source_id").agg(
        F.expr("count_if(tier = 'done') AS passed"),
        F.expr("count_if(tier = 'rejected') AS failed"),
    )
    code = (
        F.when(F.col("passed") == 0, NONE_PASSED)
        .when(F.col("failed") == 0, ALL_PASSED)
        .otherwise(SOME_PASSED)
    )
    return (
        manifest.summarize(file_counts)
        .fillna(0)
        .withColumns({"code": code, "may_publish": code != NONE_PASSED})
    )


def with_gate_status(log: DataFrame, file_results: DataFrame) -> DataFrame:
    """Return `log` with the status set to rejected for files that failed the quality gate."""
    failed = file_results.where("tier = 'rejected'").selectExpr(
        "file_log_id AS id", "status AS gate_status"
    )
    return (
        log.join(failed, "id", "left")
        .withColumn("status", F.coalesce("gate_status", "status"))
        .drop("gate_status")
    )
