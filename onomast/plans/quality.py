"""Plans for data quality checks and source monitoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from onomast.jobs import audit
from onomast.operators import checks, gate, monitoring
from onomast.operators.frames import union_all
from onomast.plans.context import open_read_views, open_write_views
from onomast.tables import FORENAMES, NAME_KINDS, SURNAMES
from onomast.views import WarehouseViews
from onomast.warehouse import RowFilter

logger = logging.getLogger(__name__)

# All surnames for this subdivision come from scraped lists, so missing data needs an alert.
SCRAPED_SUBDIVISION = "XB-NES"


def file_quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: list[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Evaluate each file in each source's latest batch by its row rejection rate, and update the load log."""
    views = open_write_views(spark, data_dir, out)
    selected_sources = views.manifest.only(sources)
    return audit.gate_files(
        views.warehouse, views.rejected_lately(selected_sources), selected_sources
    )


def source_gate_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each source can be published, based on the quality gate results of its latest batch."""
    views = open_read_views(spark, data_dir)
    batches_df = gate.latest_batches(views.file_log(), views.manifest)
    file_results_df = gate.evaluate_files(
        batches_df, views.rejected_lately(views.manifest), views.manifest
    )
    return gate.evaluate_sources(file_results_df, views.manifest)


def column_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: list[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run every column check on each source's raw and staged rows, and return the failure counts."""
    views = open_write_views(spark, data_dir, out)
    results_df = audit.check_columns(
        views.warehouse, views.manifest.only(sources), views.now
    )
    if failed_source_ids := RowFilter.of(
        checks.failed_sources(results_df), "source_id"
    ).values:
        logger.warning(
            "Sources that fail their column checks: %s", ", ".join(failed_source_ids)
        )
    return results_df


def uniqueness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the raw tables and across staged sources."""
    views = open_read_views(spark, data_dir)
    return union_all(
        checks.find_duplicate_keys(views.staging(kind)) for kind in NAME_KINDS
    )


def business_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged or published rows that violate each business rule."""
    return checks.count_violations(
        _build_business_rules(open_read_views(spark, data_dir))
    )


def business_rule_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate a business rule, so a failed check can be traced to its source."""
    violations_df = checks.list_violations(
        _build_business_rules(open_read_views(spark, data_dir))
    )
    return violations_df.select(
        "rule", "source_id", "name", "gender_code", "year", "count"
    )


def presence_checks(
    spark: SparkSession, data_dir: str, *, subdivision: str = SCRAPED_SUBDIVISION
) -> DataFrame:
    """Return an alert for each empty source, and one if `subdivision` has no published surnames."""
    views = open_read_views(spark, data_dir)
    surnames_df = views.facts(SURNAMES, subdivision)
    return checks.missing_data_alerts(
        views.raw_rows(), surnames_df, views.manifest, views.dimensions, subdivision
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's raw row count against its rejected, merged, dropped and published rows."""
    views = open_read_views(spark, data_dir)
    staging_results = [views.staging(kind) for kind in NAME_KINDS]
    return monitoring.reconcile_row_counts(
        views.raw_rows(), staging_results, views.manifest, views.dimensions
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each source was last loaded, and whether it is stale."""
    views = open_read_views(spark, data_dir)
    return monitoring.check_freshness(views.raw_rows(), views.manifest, views.now)


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's current row count and load history."""
    views = open_read_views(spark, data_dir)
    return monitoring.scorecard(views.raw_rows(), views.file_log(), views.manifest)


def rejected_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by source, file and reason."""
    views = open_read_views(spark, data_dir)
    return monitoring.rejection_summary(views.rejected_rows(), views.file_log())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for every raw source and both fact tables, including empty ones."""
    views = open_read_views(spark, data_dir)
    fact_tables = {kind.facts.name: views.facts(kind) for kind in NAME_KINDS}
    return monitoring.table_sizes(views.raw_rows(), fact_tables, views.manifest)


def _build_business_rules(views: WarehouseViews) -> list[checks.RuleSet]:
    staged_dfs = (views.staging(kind).staged for kind in (FORENAMES, SURNAMES))
    return checks.build_business_rules(
        views.facts(FORENAMES), *staged_dfs, views.now.year
    )
