"""Plans that discover, validate and read release files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onomast.jobs import intake
from onomast.manifest import Manifest
from onomast.operators.fingerprints import compare_with_log
from onomast.plans.context import open_read_views, open_write_views
from onomast.session import materialize
from onomast.sources import landing
from onomast.sources.delimited import read_text_files
from onomast.sources.releases import list_parts, read_releases
from onomast.sources.workbooks import open_source_workbooks, read_sheets
from onomast.tables import RELEASE_FILES
from onomast.views import WarehouseViews


def archive_source_files(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Copy each source's landing files to its archive, recording size, hash and timestamp."""
    views = open_write_views(spark, data_dir, out)
    return intake.archive_files(
        views.warehouse, views.read(RELEASE_FILES), views.manifest
    ).drop("content", "piece")


def resolve_schema_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file's schema version from the year in its filename."""
    views = open_read_views(spark, data_dir)
    resolved_df = landing.resolve_layouts(_files(views, views.manifest), views.manifest)
    return resolved_df.select("source_id", "filename", "file_year", "layout.version")


def validate_source_files(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate source files and record the results, rejecting empty files and those with an invalid header."""
    views = open_write_views(spark, data_dir, out)
    results_df = intake.validate_files(
        views.warehouse, _files(views, views.manifest), views.manifest, views.now
    )
    return results_df.select("source_id", "filename", "verdict", "found_columns")


def convert_source_files(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Convert all text files and workbooks to CSV with a common schema, and return the rows read back from it."""
    views = open_write_views(spark, data_dir, out)
    releases = read_releases(_files(views, views.manifest), views.manifest)
    return intake.convert_files(views.warehouse, releases, views.manifest)


def detect_changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which file sources need reloading by comparing their file fingerprints with the last load."""
    views = open_read_views(spark, data_dir)
    sources = views.manifest.with_files()
    valid_files_df = landing.filter_valid_files(_files(views, sources), sources)
    parts_df = list_parts(
        valid_files_df, landing.describe_files(valid_files_df), sources
    ).where("error IS NULL")
    return compare_with_log(materialize(parts_df), views.file_log(), sources)


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's unreadable files and their errors, so they can be reported to the publisher."""
    views = open_read_views(spark, data_dir)
    return read_releases(_files(views, views.manifest), views.manifest).unreadable


def read_yearly_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headerless forename files, taking the year from the filename."""
    return _read_text_rows(spark, data_dir, "yearly_text").drop("rank")


def read_census_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read census surname files, converting names to title case."""
    return _read_text_rows(spark, data_dir, "census_csv").drop("sex", "rank")


def read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one-off surname snapshots, preserving the original case of names."""
    return _read_text_rows(spark, data_dir, "snapshot_csv").drop("sex", "rank")


def read_recoded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read multi-year forename files, recoding source-specific sex labels to M and F."""
    return _read_text_rows(spark, data_dir, "recoded_csv")


def read_statbank_forenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the count rows of statistical-office forename exports; invalid values are handled in staging."""
    return _read_text_rows(spark, data_dir, "statbank_forenames").drop("rank")


def read_statbank_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rank or count rows of statistical-office surname exports, depending on each file's layout."""
    return _read_text_rows(spark, data_dir, "statbank_surnames").drop("sex")


def read_ranked_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read yearly forename workbooks, whose sheet and header position vary by year."""
    return _read_sheet_rows(spark, data_dir, "ranked_sheet")


def read_timeseries_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read multi-year surname workbooks."""
    return _read_sheet_rows(spark, data_dir, "timeseries_sheet").drop("sex")


def read_year_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide workbooks with three columns per year into one row per name and year."""
    return _read_sheet_rows(spark, data_dir, "year_blocks")


def read_workbook_cells(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Extract all non-empty cells from every workbook in the landing directory."""
    views = open_write_views(spark, data_dir, out)
    return intake.extract_cells(views.warehouse, views.read(RELEASE_FILES))


def read_archive_members(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "*.csv",
    out: str | None = None,
) -> DataFrame:
    """Extract the members of ZIP releases, and list them with their size and hash."""
    views = open_write_views(spark, data_dir, out)
    return intake.unpack_archives(views.warehouse, views.read(RELEASE_FILES), pattern)


def _files(views: WarehouseViews, sources: Manifest) -> DataFrame:
    return landing.match_files(views.read(RELEASE_FILES), sources)


def _read_text_rows(spark: SparkSession, data_dir: str, reader: str) -> DataFrame:
    views = open_read_views(spark, data_dir)
    sources = views.manifest.read_by(reader)
    return read_text_files(_files(views, sources), sources)


def _read_sheet_rows(spark: SparkSession, data_dir: str, reader: str) -> DataFrame:
    views = open_read_views(spark, data_dir)
    sources = views.manifest.read_by(reader)
    return read_sheets(open_source_workbooks(_files(views, sources), sources), sources)
