"""ZIP release reader. One task reads an archive's central directory; any task can then extract a member by offset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.manifest import Manifest
from onomast.operators.frames import repartition_across_cores
from onomast.session import materialize
from onomast.sources.landing import ZIP_CSV, resolve_layouts, with_split_column
from onomast.sources.unpack import (
    PACKED,
    member_chunks,
    packed_members,
    unpack_files,
    collapse_corrupt_files,
)

MEMBER_SCHEMA = "chunk_no int, content binary, size_bytes bigint, sha256 string"
CSV_GLOB = "*.csv"


def open_archives(landing_df: DataFrame, pattern: str = CSV_GLOB) -> DataFrame:
    """Extract the members matching `pattern`, keyed by archive `path` and `member`. Nested directories are flattened.

    Each member, regardless of size, yields rows of `chunk_no` and `content`, and one with `size_bytes` and `sha256`.
    If the central directory or any matching member is corrupt, the archive yields a single row with its `error`.
    """
    archives_df = _prepare_for_unpack(
        landing_df.where(F.col("path").endswith(".zip")), ["path"], F.lit(pattern)
    )
    return collapse_corrupt_files(
        materialize(unpack_members(archives_df, ["path"])), ["path"]
    )


def open_source_archives(
    files: DataFrame, manifest: Manifest, with_chunks: bool = True
) -> DataFrame:
    """Like `open_archives`, but for matched files, using each layout's `members` glob. Chunks are standalone CSVs."""
    sources = manifest.read_by(ZIP_CSV)
    key_cols = ["source_id", "filename"]
    pattern = F.coalesce("layout.members", F.lit(CSV_GLOB))
    df = _prepare_for_unpack(
        resolve_layouts(files.where(sources.selected), sources), key_cols, pattern
    )
    return collapse_corrupt_files(
        materialize(unpack_members(df, key_cols, as_csv=True, with_chunks=with_chunks)),
        key_cols,
    )


def unpack_members(
    df: DataFrame, key_cols: list[str], as_csv: bool = False, with_chunks: bool = True
) -> DataFrame:
    """Find the members of each archive's `content` that match its `pattern`, then repartition and decompress them."""
    members_df = unpack_files(
        df, key_cols, packed_members, f"member string, packed {PACKED}"
    )
    unpack_fn = partial(member_chunks, as_csv=as_csv, with_chunks=with_chunks)
    return unpack_files(
        repartition_across_cores(members_df, *key_cols, "member"),
        [*key_cols, "member"],
        unpack_fn,
        MEMBER_SCHEMA,
        whole=False,
    )


def _prepare_for_unpack(
    files: DataFrame, key_cols: list[str], pattern: Column
) -> DataFrame:
    central_directory = F.col("piece.header").alias("directory")
    return with_split_column(files).select(
        *key_cols, "content", pattern.alias("pattern"), central_directory
    )
