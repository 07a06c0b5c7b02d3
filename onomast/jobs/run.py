"""End-to-end pipeline for selected or all sources: ingest, load, audit and publish."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.jobs import audit, intake
from onomast.jobs.load import (
    FAILED,
    LOADED,
    SKIPPED,
    Delivery,
    deliver_files,
    deliver_scraped,
    load,
)
from onomast.jobs.marts import refresh_marts
from onomast.manifest import Manifest
from onomast.operators import checks, gate
from onomast.operators.frames import union_all
from onomast.operators.monitoring import raw_row_counts
from onomast.operators.staging import Staging, MaterializedStaging
from onomast.session import run_in_parallel, scratch_scope
from onomast.sources.landing import match_files
from onomast.sources.pages import PAGE_READERS
from onomast.tables import NAME_KINDS, RELEASE_FILES, SCRAPE_TARGETS, WIKI_PAGES, Table
from onomast.views import WarehouseViews
from onomast.warehouse import RowFilter, Transaction, Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = Table(
    "run_log",
    "source_id string, started_at timestamp, load_outcome string, row_count bigint, check_errors bigint,"
    " gate_code int, freshness string, failed_step string",
)
# Sources whose current raw rows were blocked from publication by a strict run.
WITHHELD_SOURCES = Table("withheld_sources", "source_id string")
# A freshness failure is also reported as a failed step, but is non-blocking.
STOPPED_CONDITION = "failed_step IN ('load', 'checks', 'gate')"


def run_sources(
    warehouse: Warehouse,
    now: datetime,
    source_ids: Iterable[str] | None = None,
    *,
    force: bool = False,
    strict: bool = False,
    site: str = "",
    landing_files: DataFrame | None = None,
) -> DataFrame:
    """Run the pipeline for the given sources (all by default) and return one `RUN_LOG` row per source.

    `failed_step` is the first of load, checks, gate and freshness that a source failed. By default failures are
    only recorded, and every valid row is published. A `strict` run publishes nothing for a source that fails
    one of the first three. If its rows failed the checks or the gate, this and later strict runs also withhold
    the other sources of the same country and kind until it passes, because their ranks depend on those rows.

    `force` also reloads unchanged sources. `site` is the base URL for relative links in stored pages.
    `landing_files` overrides the release files table.
    """
    sources = WarehouseViews(warehouse, now).manifest.only(source_ids)
    with scratch_scope(warehouse.spark):
        outcomes = load(
            warehouse,
            _ingest_sources(warehouse, sources, now, site, landing_files),
            now,
            force,
        )
        with warehouse.transaction() as txn:
            if strict:
                report = _audit_sources(txn, sources, outcomes, now, until=now)
                _publish_passing_sources(txn, sources, report, now)
            else:
                staged = _stage_raw_tables(txn, now) if source_ids is None else ()
                report, _ = run_in_parallel(
                    warehouse.spark,
                    partial(_audit_sources, txn, sources, outcomes, now, staged=staged),
                    partial(
                        refresh_marts,
                        txn,
                        now,
                        None if source_ids is None else sources,
                        staged=staged,
                    ),
                )
                if txn.has_written(WITHHELD_SOURCES):
                    txn.replace(WITHHELD_SOURCES, report.limit(0), sources.scope)
    for source_id, step in sorted(
        report.where(STOPPED_CONDITION).select("source_id", "failed_step").collect()
    ):
        logger.warning(
            "Source %s %s the step %s",
            source_id,
            "was stopped by" if strict else "failed",
            step,
        )
    return report


def _stage_raw_tables(draft: Transaction, now: datetime) -> list[Staging]:
    """Stage and materialize both raw tables so that the checks and marts of a full run can reuse the rows."""
    views = WarehouseViews(draft, now)
    return run_in_parallel(
        draft.spark,
        *(partial(MaterializedStaging, views.staging(kind)) for kind in NAME_KINDS),
    )


def _publish_passing_sources(
    draft: Transaction, sources: Manifest, report: DataFrame, now: datetime
) -> None:
    successful_loads = report.where(F.col("load_outcome") != FAILED)
    draft.replace(
        WITHHELD_SOURCES,
        successful_loads.where(STOPPED_CONDITION),
        RowFilter.of(successful_loads, "source_id"),
    )
    blocked_ids = RowFilter.of(report.where(STOPPED_CONDITION), "source_id").values
    withheld_ids = RowFilter.of(draft.read(WITHHELD_SOURCES), "source_id").values
    withheld_sources = WarehouseViews(draft, now).manifest.where(
        lambda source: source.source_id in withheld_ids
    )
    refresh_marts(
        draft,
        now,
        sources.where(lambda source: source.source_id not in blocked_ids),
        withheld_sources,
    )


def _ingest_sources(
    warehouse: Warehouse,
    sources: Manifest,
    now: datetime,
    site: str,
    landing_files: DataFrame | None,
) -> Delivery:
    """Validate and archive the file sources, and scrape the page sources in parallel."""
    page_sources = sources.read_by(*PAGE_READERS)
    file_sources = sources.with_files().where(lambda source: source not in page_sources)
    with warehouse.transaction() as txn:
        views = WarehouseViews(txn, now)

        def ingest_files() -> Delivery:
            landing_df = (
                views.read(RELEASE_FILES) if landing_files is None else landing_files
            )
            verdicts = intake.validate_files(
                txn, match_files(landing_df, file_sources), file_sources, now
            )
            archived = intake.update_archive(txn, landing_df, verdicts, file_sources)
            return deliver_files(txn, archived, verdicts, file_sources, keep_csv=True)

        def ingest_pages() -> Delivery:
            scraped = intake.scrape_pages(
                txn, txn.read(WIKI_PAGES), txn.read(SCRAPE_TARGETS), page_sources, site
            )
            return deliver_scraped(scraped, page_sources)

        if not (file_sources and page_sources):
            return ingest_pages() if page_sources else ingest_files()
        file_delivery, page_delivery = run_in_parallel(
            warehouse.spark, ingest_files, ingest_pages
        )
        return file_delivery + page_delivery


def _audit_sources(
    draft: Transaction,
    sources: Manifest,
    outcomes: dict[str, str],
    now: datetime,
    until: datetime | None = None,
    staged: Sequence[Staging] = (),
) -> DataFrame:
    """Quarantine invalid rows, run the checks and quality gate on `sources`, and log each source's result.

    The gate also evaluates the batch of a failed load, but leaves the status of its file log rows unchanged.
    """
    views = WarehouseViews(draft, now)
    loaded = sources.where(lambda source: outcomes.get(source.source_id) == LOADED)
    skipped = sources.where(lambda source: outcomes.get(source.source_id) == SKIPPED)
    failed = sources.where(
        lambda source: outcomes.get(source.source_id, FAILED) == FAILED
    )

    def quarantine_and_gate() -> DataFrame:
        jobs = (
            partial(audit.quarantine_rows, draft, kind, sources, now)
            for kind in NAME_KINDS
        )
        rejected = union_all(run_in_parallel(draft.spark, *jobs))
        failed_load_results = gate.evaluate_files(
            gate.latest_batches(views.file_log(), failed), rejected, failed
        )
        return audit.gate_files(draft, rejected, loaded + skipped, until).unionByName(
            failed_load_results
        )

    gate_results, check_results, freshness_results = run_in_parallel(
        draft.spark,
        quarantine_and_gate,
        partial(audit.check_columns, draft, sources, now, staged),
        partial(audit.check_freshness, draft, sources, now),
    )
    audit_summary = (
        freshness_results.selectExpr("source_id", "status AS freshness")
        .join(
            raw_row_counts(views.raw_rows().where(sources.selected), sources),
            "source_id",
        )
        .join(checks.count_check_errors(check_results), "source_id")
        .join(
            gate.evaluate_sources(gate_results, sources).withColumnRenamed(
                "code", "gate_code"
            ),
            "source_id",
        )
    )
    status_columns = {
        "started_at": F.lit(now),
        "load_outcome": F.when(loaded.selected, LOADED)
        .when(skipped.selected, SKIPPED)
        .otherwise(FAILED),
        "failed_step": F.when(failed.selected, "load")
        .when(F.col("check_errors") > 0, "checks")
        .when(~F.col("may_publish"), "gate")
        .when(F.col("freshness") == "error", "freshness"),
    }
    return draft.append(RUN_LOG, audit_summary.withColumns(status_columns))
