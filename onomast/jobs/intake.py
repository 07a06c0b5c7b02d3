"""Ingestion jobs for the intermediate tables between the landing folder and the raw tables.

Each job overwrites the output of earlier runs for the same sources and returns the rows as stored.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.manifest import Manifest
from onomast.operators.frames import is_small, union_all
from onomast.session import run_in_parallel, scratch_scope
from onomast.sources import archives, landing, pages, workbooks
from onomast.sources.releases import INVENTORY_COLUMNS, Releases, list_parts
from onomast.tables import SOURCE_PARTITION_COLUMNS, Table
from onomast.warehouse import RowFilter, Transaction, Warehouse

logger = logging.getLogger(__name__)

ARCHIVED_FILES = Table(
    "archived_files",
    "source_id string, filename string, path string, size_bytes bigint, sha256 string,"
    f" retrieved_at timestamp, content binary, piece {landing.PIECE}",
    SOURCE_PARTITION_COLUMNS,
)
VALIDATED_FILES = Table(
    "validated_files",
    "source_id string, filename string, size_bytes bigint, sha256 string, verdict string,"
    " found_columns string, reason string, validated_at timestamp",
)
CONVERTED_ROWS = Table(
    "converted_rows",
    "source_id string, filename string, name string, sex string, count string, rank string, year string",
    SOURCE_PARTITION_COLUMNS,
    format="csv",
)
UNREADABLE_FILES = Table(
    "unreadable_files", "source_id string, filename string, error string"
)
# Archives and workbooks whose members or sheets could not be listed, even if their source was not reloaded.
UNLISTED_FILES = Table("unlisted_files", UNREADABLE_FILES.schema)
MISSING_COLUMNS = Table(
    "missing_columns",
    "file_log_id bigint, source_id string, filename string, missing_columns string",
)
SCRAPED_SURNAMES = Table(
    "scraped_surnames",
    "source_id string, name string, rank bigint, count bigint, origin string",
    SOURCE_PARTITION_COLUMNS,
    format="csv",
)
ARCHIVE_MEMBERS = Table(
    "archive_members", "path string, member string, size_bytes bigint, sha256 string"
)
ARCHIVE_CHUNKS = Table(
    "archive_chunks", "path string, member string, chunk_no int, content binary"
)
UNREADABLE_ARCHIVES = Table("unreadable_archives", "path string, error string")
UNREADABLE_WORKBOOKS = Table("unreadable_workbooks", "path string, error string")


def archive_files(
    warehouse: Warehouse, landing_files: DataFrame, sources: Manifest
) -> DataFrame:
    """Archive an exact copy of each source's landing files with their size, hash and retrieval timestamp."""
    return _write_archived_files(
        warehouse,
        landing.describe_files(landing.match_files(landing_files, sources)),
        sources,
    )


def _write_archived_files(
    warehouse: Warehouse, files: DataFrame, sources: Manifest
) -> DataFrame:
    with warehouse.transaction() as txn:
        return txn.replace(
            ARCHIVED_FILES,
            files.withColumn("retrieved_at", F.current_timestamp()),
            sources.scope,
        )


def update_archive(
    warehouse: Warehouse,
    landing_files: DataFrame,
    verdicts: DataFrame,
    sources: Manifest,
) -> DataFrame:
    """Archive only the `sources` whose files in `verdicts` differ from the archived copies."""
    changed_sources = sources
    if warehouse.has_written(ARCHIVED_FILES):
        archived = warehouse.read(ARCHIVED_FILES).where(
            landing.split_start_offset() == 0
        )
        combined = union_all([verdicts, archived]).where(sources.selected)
        changed_files = (
            combined.groupBy("source_id", "filename", "sha256")
            .count()
            .where("count = 1")
        )
        changed_sources = sources.only(RowFilter.of(changed_files, "source_id").values)
    if changed_sources:
        _write_archived_files(
            warehouse,
            attach_verdicts(
                landing.match_files(landing_files, changed_sources),
                verdicts,
                changed_sources,
            ),
            changed_sources,
        )
    return warehouse.read(ARCHIVED_FILES).where(sources.selected)


def validate_files(
    warehouse: Warehouse, files: DataFrame, sources: Manifest, now: datetime
) -> DataFrame:
    """Record for each matched file whether it is ready to load, and the reason if it is not."""
    with warehouse.transaction() as txn:
        return txn.replace(
            VALIDATED_FILES, compute_file_verdicts(files, sources, now), sources.scope
        )


def compute_file_verdicts(
    files: DataFrame, sources: Manifest, now: datetime
) -> DataFrame:
    """Build the `VALIDATED_FILES` rows for the matched `files`."""
    files_with_metadata = landing.describe_files(
        files.where(landing.split_start_offset() == 0)
    )
    header_error = F.concat(F.lit("Unexpected columns: "), "found_columns")
    reason = F.when(F.col("verdict") == "skipped", "The file is empty").otherwise(
        header_error
    )
    validated = landing.validate_files(files_with_metadata, sources).withColumns(
        {"reason": reason, "validated_at": F.lit(now)}
    )
    return validated.select(*VALIDATED_FILES.fields.names)


def attach_verdicts(
    files: DataFrame, verdicts: DataFrame, sources: Manifest
) -> DataFrame:
    """Add `size_bytes`, `sha256` and `verdict` to the matched `files` from the stored `verdicts`.

    If `verdicts` is too large to broadcast, recompute them, which is cheaper than shuffling the files for a join.
    """
    join_keys = ["source_id", "filename"]
    files = files.select(*join_keys, "path", "content", "piece")
    if is_small(verdicts):
        return files.join(
            F.broadcast(verdicts.select(*join_keys, "size_bytes", "sha256", "verdict")),
            join_keys,
        )
    return landing.validate_files(landing.describe_files(files), sources)


def build_file_inventory(
    warehouse: Warehouse, files: DataFrame, verdicts: DataFrame, sources: Manifest
) -> DataFrame:
    """List the valid `files`, or their members and sheets, for the file log. Unreadable ones go to `UNLISTED_FILES`."""
    valid_files = verdicts.where("verdict = 'valid'")
    container_sources = sources.read_by(landing.ZIP_CSV, landing.PLAIN_SHEET)
    if not container_sources:
        return valid_files.select(*INVENTORY_COLUMNS)
    parts = list_parts(
        attach_verdicts(files, verdicts, container_sources).where("verdict = 'valid'"),
        valid_files,
        container_sources,
    )
    with warehouse.transaction() as txn:
        txn.replace(
            UNLISTED_FILES, parts.where("error IS NOT NULL"), container_sources.scope
        )
    return parts.where("error IS NULL").select(*INVENTORY_COLUMNS)


def record_missing_columns(
    txn: Transaction, releases: Releases, file_id: Column
) -> None:
    """Record files that are missing declared headers. They are still loaded, with nulls in the missing columns."""
    if releases.lacking is not None:
        if file_count := txn.append(
            MISSING_COLUMNS, releases.lacking.withColumn("file_log_id", file_id)
        ).count():
            logger.warning(
                "%d files lack a declared header; see the table %s",
                file_count,
                MISSING_COLUMNS.name,
            )


def convert_files(
    warehouse: Warehouse, releases: Releases, sources: Manifest
) -> DataFrame:
    """Write the rows of `releases` as CSV, partitioned by source, and record the unreadable files."""
    with warehouse.transaction() as txn:
        converted, _ = run_in_parallel(
            warehouse.spark,
            lambda: txn.replace(CONVERTED_ROWS, releases.rows, sources.scope),
            lambda: txn.replace(UNREADABLE_FILES, releases.unreadable, sources.scope),
        )
    return converted


def scrape_pages(
    warehouse: Warehouse,
    stored_pages: DataFrame,
    targets: DataFrame,
    sources: Manifest,
    site: str,
) -> DataFrame:
    """Write the surname list of each page source as CSV."""
    surname_dfs = [pages.ranked_surnames(stored_pages, targets, sources, site)]
    if sources.read_by(pages.ORIGIN_PAGES):
        surname_dfs.append(pages.origin_surnames(stored_pages, targets, sources, site))
    with warehouse.transaction() as txn:
        scraped = txn.replace(
            SCRAPED_SURNAMES,
            union_all(surname_dfs),
            sources.read_by(*pages.PAGE_READERS).scope,
        )
    # CSV does not distinguish empty strings from nulls, and these two columns are never null.
    return scraped.fillna("", ["name", "origin"])


def unpack_archives(
    warehouse: Warehouse, landing_files: DataFrame, pattern: str = "*.csv"
) -> DataFrame:
    """Store all ZIP members matching `pattern` in chunks, and record the members and any corrupt archives."""
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        extracted = archives.open_archives(landing_files, pattern)
        members, *_ = run_in_parallel(
            warehouse.spark,
            lambda: txn.replace(ARCHIVE_MEMBERS, extracted.where("sha256 IS NOT NULL")),
            lambda: txn.replace(
                ARCHIVE_CHUNKS, extracted.where("chunk_no IS NOT NULL")
            ),
            lambda: txn.replace(
                UNREADABLE_ARCHIVES, extracted.where("error IS NOT NULL")
            ),
        )
    return members


def extract_cells(warehouse: Warehouse, landing_files: DataFrame) -> DataFrame:
    """Return the non-empty cells of all workbooks, and record unreadable workbooks in the warehouse."""
    parsed = workbooks.open_landing_workbooks(landing_files)
    with warehouse.transaction() as txn:
        txn.replace(UNREADABLE_WORKBOOKS, parsed.where("error IS NOT NULL"))
    return workbooks.explode_cells(parsed)
