"""Plans that ingest sources and publish the marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.jobs import dashboards, marts
from onomast.jobs.declared import DeclaredSource, upsert_sources, load_declared_sources
from onomast.jobs.drill import run_recovery_drill
from onomast.jobs.load import LOADED, load_landing_files
from onomast.jobs.run import run_sources
from onomast.operators.frames import union_all
from onomast.operators.joins import skew_safe_lookup
from onomast.plans.context import MAIN_SOURCE, WIKI_SITE, open_write_views
from onomast.session import run_in_parallel
from onomast.tables import FORENAMES
from onomast.views import union_by_kind
from onomast.warehouse import Warehouse

ZIP_SOURCES = (
    {
        "source_id": "zip_forenames",
        "kind": "forename",
        "member_pattern": "*forenames*.csv",
        "headers": {
            "name": "Name",
            "sex": "Sex",
            "count": "Number",
            "rank": "Rank",
            "year": "Year",
        },
        "staging": "counted",
        "iso_alpha2": "XB",
        "subdivision_code": "XB-DRU",
    },
    {
        "source_id": "zip_surnames",
        "kind": "surname",
        "member_pattern": "*surnames*.csv",
        "headers": {"name": "Surname", "count": "Count", "year": "Year"},
        "staging": "wiki",
        "iso_alpha2": "XB",
        "subdivision_code": "XB-BRE",
    },
)
PLAIN_SURNAME_SOURCES = (
    {
        "source_id": "csv_surnames",
        "kind": "surname",
        "file_pattern": "vastoria/*surnames*.csv",
        "headers": {"name": "name", "count": "count", "rank": "rank"},
        "staging": "wiki",
        "iso_alpha2": "XA",
    },
    {
        "source_id": "sheet_surnames",
        "kind": "surname",
        "file_pattern": "drumvale/*_surnames*.xlsx",
        "header_row": 4,
        "headers": {
            "name": "Surname",
            "count": "Number",
            "rank": "Rank",
            "year": "Year",
        },
        "staging": "summed",
        "iso_alpha2": "XB",
        "subdivision_code": "XB-DRU",
    },
)
PLAIN_SOURCES = (
    *PLAIN_SURNAME_SOURCES,
    {
        "source_id": "sheet_forenames",
        "kind": "forename",
        "file_pattern": "brenmark_cwyllen/*names*.xlsx",
        "sheet": "Table_6",
        "header_row": 5,
        "headers": {"name": "Name", "count": "Count", "rank": "Rank", "year": "Year"},
    },
)


def run_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: list[str] | None = None,
    force: bool = False,
    site: str = WIKI_SITE,
    out: str | None = None,
) -> DataFrame:
    """Run the pipeline for all sources, from landing files and pages to marts, and return the published rankings."""
    views = open_write_views(spark, data_dir, out)
    run_sources(views.warehouse, views.now, sources, force=force, site=site)
    return union_by_kind(views.rankings)


def run_declared_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[Mapping[str, object]] = (*ZIP_SOURCES, *PLAIN_SURNAME_SOURCES),
    force: bool = False,
    site: str = WIKI_SITE,
    out: str | None = None,
) -> DataFrame:
    """Upsert declared ZIP, CSV and workbook sources into the manifest, run all sources, and return the rankings."""
    warehouse = open_write_views(spark, data_dir, out).warehouse
    upsert_sources(warehouse, [DeclaredSource(**source) for source in sources])
    return run_all_sources(spark, data_dir, force=force, site=site, out=warehouse.root)


def source_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: list[str] | None = None,
    force: bool = False,
    site: str = WIKI_SITE,
    out: str | None = None,
) -> DataFrame:
    """Run all sources and report load status, row count, check errors, gate code, freshness and first failed step."""
    views = open_write_views(spark, data_dir, out)
    return run_sources(
        views.warehouse, views.now, sources, force=force, site=site
    ).drop("started_at")


def run_one_source(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = MAIN_SOURCE,
    force: bool = True,
    site: str = WIKI_SITE,
    out: str | None = None,
) -> DataFrame:
    """Run one source, republishing only if it passes every step, and return the forename rankings."""
    views = open_write_views(spark, data_dir, out)
    marts.ensure_marts(views.warehouse, views.now)
    run_sources(
        views.warehouse, views.now, [source], force=force, strict=True, site=site
    )
    return views.rankings(FORENAMES)


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: list[str] | None = None,
    force: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Reload the changed file sources, and return both raw tables with each row's source filename."""
    views = open_write_views(spark, data_dir, out)
    load_landing_files(views.warehouse, views.now, sources, force)
    filenames_df = views.file_log().selectExpr("id AS file_log_id", "filename")
    enriched_df = skew_safe_lookup(
        views.raw_rows(), filenames_df, "file_log_id", spread_by="name"
    )
    return enriched_df.select(
        "source_id", "filename", "name", "sex", "count", "rank", "year", "origin"
    )


def load_zip_releases(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[Mapping[str, object]] = ZIP_SOURCES,
    force: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Load the CSV members of ZIP releases into new raw tables, and return the rows with their archive and member."""
    df = load_declared_sources(
        open_write_views(spark, data_dir, out),
        [DeclaredSource(**source) for source in sources],
        force,
    )
    return df.withColumnsRenamed({"release": "path", "part": "member"})


def load_plain_releases(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[Mapping[str, object]] = PLAIN_SOURCES,
    force: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Load CSV files and sheets into new raw tables using header mappings, and return the rows with file and sheet."""
    df = load_declared_sources(
        open_write_views(spark, data_dir, out),
        [DeclaredSource(**source) for source in sources],
        force,
    )
    return df.withColumnsRenamed({"release": "filename", "part": "sheet"}).drop("sex")


def load_audit_log(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Force a reload of every file source, and return the new load log entries."""
    views = open_write_views(spark, data_dir, out)
    previous_log_df = views.file_log()
    load_landing_files(views.warehouse, views.now, force=True)
    new_entries_df = (
        views.file_log()
        .where(F.col("started_at") == views.now)
        .join(previous_log_df, "id", "left_anti")
    )
    return new_entries_df.drop("completed_at")


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = MAIN_SOURCE,
    out: str | None = None,
) -> DataFrame:
    """Run a recovery drill: interrupt a load midway through one source, restart it, and count the stored rows."""
    views = open_write_views(spark, data_dir, out)
    return run_recovery_drill(
        lambda: Warehouse(spark, views.warehouse.root, start_from=data_dir),
        source,
        views.now,
    )


def refresh_marts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Rebuild both fact tables and both ranking tables, and return the published rankings."""
    views = open_write_views(spark, data_dir, out)
    marts.refresh_marts(views.warehouse, views.now)
    return union_by_kind(views.rankings)


def merge_reloaded_facts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Reload the changed forename sources, merge them into the fact table, and return the changes."""
    views = open_write_views(spark, data_dir, out)
    with views.warehouse.transaction() as txn:
        actions = [
            partial(
                load_landing_files,
                txn,
                views.now,
                views.manifest.of_kind(FORENAMES).ids,
            )
        ]
        if not txn.has_written(FORENAMES.facts):
            # These facts are built from the committed raw rows, which the concurrent load leaves in place.
            actions.append(
                partial(txn.replace, FORENAMES.facts, views.facts(FORENAMES))
            )
        load_statuses, *_ = run_in_parallel(spark, *actions)
        reloaded_sources = views.manifest.where(
            lambda source: load_statuses.get(source.source_id) == LOADED
        )
        return marts.merge_facts(txn, FORENAMES, reloaded_sources, views.now)


def refresh_dashboards(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Rebuild the marts, write every dashboard dataset from that same snapshot, and return their row counts."""
    views = open_write_views(spark, data_dir, out)
    marts.refresh_marts(views.warehouse, views.now)
    datasets = dashboards.refresh_dashboards(views.warehouse, views.now)
    return union_all(
        df.select(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in datasets.items()
    )
