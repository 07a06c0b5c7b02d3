"""Read files from any combination of sources, dispatching each to the reader for its format.

Three readers are config-driven, so a new source only needs `headers` in its layout: plain CSV files, plain sheets, and
CSV members of ZIP archives. Archive members and plain sheets are called parts. Each part is logged and validated as a
separate file, named `<file>/<member or sheet>`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.manifest import Manifest
from onomast.operators.frames import union_all
from onomast.session import materialize
from onomast.sources import workbooks
from onomast.sources.archives import open_source_archives
from onomast.sources.delimited import (
    TEXT_FORMATS,
    find_missing_headers,
    read_declared_columns,
    read_text_files,
)
from onomast.sources.landing import (
    PLAIN_CSV,
    PLAIN_SHEET,
    ZIP_CSV,
    split_start_offset,
    resolve_layouts,
    content_with_header,
)

FILE_READERS = (
    *TEXT_FORMATS,
    *workbooks.SHEET_FORMATS,
    PLAIN_CSV,
    PLAIN_SHEET,
    ZIP_CSV,
)
INVENTORY_COLUMNS = ("source_id", "filename", "size_bytes", "sha256")


class Releases(NamedTuple):
    """The parsed `rows` of a set of files, and the `unreadable` files with their errors.

    `lacking` lists the files and parts with `missing_columns`. It is None if no source uses a config-driven reader.
    """

    rows: DataFrame
    unreadable: DataFrame
    lacking: DataFrame | None


def read_releases(files: DataFrame, manifest: Manifest) -> Releases:
    """Read matched `files`. Text decoding never fails, so only workbooks and archives can be unreadable."""
    row_dfs = []
    missing_column_dfs = []
    chunk_dfs = []
    error_dfs = [
        files.selectExpr("source_id", "filename", "string(NULL) AS error").limit(0)
    ]
    if manifest.read_by(*workbooks.SHEET_FORMATS, PLAIN_SHEET):
        error_dfs.append(sheet_rows := workbooks.open_source_workbooks(files, manifest))
        if manifest.read_by(*workbooks.SHEET_FORMATS):
            row_dfs.append(workbooks.read_sheets(sheet_rows, manifest))
        if manifest.read_by(PLAIN_SHEET):
            error_dfs.append(
                sheets := workbooks.list_plain_sheets(sheet_rows, manifest)
            )
            parsed_rows, missing_columns = workbooks.read_plain_sheets(
                sheet_rows, sheets.where("error IS NULL"), manifest
            )
            row_dfs = [*row_dfs, parsed_rows]
            missing_column_dfs = [missing_columns]
    if manifest.read_by(ZIP_CSV):
        error_dfs.append(members := open_source_archives(files, manifest))
        chunk_dfs.append(
            _append_part_to_filename(
                resolve_layouts(members.where("chunk_no IS NOT NULL"), manifest),
                "member",
            )
        )
    if csv_sources := manifest.read_by(PLAIN_CSV):
        splits = resolve_layouts(files.where(csv_sources.selected), csv_sources)
        chunk_dfs.append(
            splits.withColumns(
                {"chunk_no": split_start_offset(), "content": content_with_header()}
            )
        )
    if chunk_dfs:
        csv_chunks = union_all(
            df.select("source_id", "filename", "chunk_no", "content", "layout")
            for df in chunk_dfs
        )
        row_dfs.append(read_declared_columns(csv_chunks))
        missing_column_dfs.append(
            find_missing_headers(csv_chunks.where("chunk_no = 0"))
        )
    if manifest.read_by(*TEXT_FORMATS) or not row_dfs:
        row_dfs.append(read_text_files(files, manifest))
    unreadable = union_all(
        df.where("error IS NOT NULL").select("source_id", "filename", "error")
        for df in error_dfs
    )
    return Releases(
        union_all(row_dfs),
        unreadable,
        union_all(missing_column_dfs) if missing_column_dfs else None,
    )


def list_parts(
    files: DataFrame, file_metadata: DataFrame, manifest: Manifest
) -> DataFrame:
    """Return the inventory rows to log for `files`: one per file, or one per part for files that have parts.

    `file_metadata` holds the `INVENTORY_COLUMNS` of `files`. Archive members have their own size and hash, and empty
    members are omitted. Sheets inherit the size and hash of their workbook. A file whose parts cannot be listed has
    an `error`.
    """
    zip_sources = manifest.read_by(ZIP_CSV)
    sheet_sources = manifest.read_by(PLAIN_SHEET)
    inventory_dfs = [
        file_metadata.where(~(zip_sources + sheet_sources).selected).withColumn(
            "error", F.lit(None).cast("string")
        )
    ]
    if zip_sources:
        members = open_source_archives(files, zip_sources, with_chunks=False)
        inventory_dfs.append(
            _append_part_to_filename(
                members.where("size_bytes > 0 OR error IS NOT NULL"), "member"
            )
        )
    if sheet_sources:
        sheet_names = workbooks.list_sheet_names(files, sheet_sources)
        sheets = workbooks.list_plain_sheets(sheet_names, sheet_sources).unionByName(
            sheet_names.where("error IS NOT NULL")
        )
        inventory_dfs.append(
            materialize(
                _append_part_to_filename(
                    sheets.join(file_metadata, ["source_id", "filename"]), "sheet"
                )
            )
        )
    return union_all(df.select(*INVENTORY_COLUMNS, "error") for df in inventory_dfs)


def release_name(manifest: Manifest) -> Column:
    """Return the delivered file's name for a logged `filename`, removing any member or sheet suffix."""
    filename = F.col("filename")
    return (
        F.when(
            manifest.read_by(ZIP_CSV).selected,
            F.regexp_replace(filename, r"/[^/]*+\z", ""),
        )
        .when(
            manifest.read_by(PLAIN_SHEET).selected, F.substring_index(filename, "/", 1)
        )
        .otherwise(filename)
    )


def _append_part_to_filename(df: DataFrame, part_col: str) -> DataFrame:
    return df.withColumn("filename", F.concat_ws("/", "filename", part_col))
