"""Match landing files to sources, resolve their layouts and validate them before loading.

Landing files are rows of `path` and `content`. Matching them to a source adds `source_id` and `filename`.
A large text file may arrive as several splits of complete records, one per row. Each split has a `piece` struct
with its start offset, the file's first record (except in the first split), and the size and hash of the whole file.
A large archive may likewise arrive as splits of complete members, each with their directory entries as its header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.text import decode_utf8, strip
from onomast.manifest import Manifest, Source

# Readers that select columns by the headers declared in the source's layout.
PLAIN_CSV = "plain_csv"
PLAIN_SHEET = "plain_sheet"
ZIP_CSV = "zip_csv"
PIECE = "struct<start: bigint, header: binary, size_bytes: bigint, sha256: string>"


def match_files(
    landing: DataFrame, manifest: Manifest, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per source and file matching its pattern, in a single scan, retaining `extra_cols`.

    Hidden files are excluded, except for archive sources. Archive patterns also match subdirectories recursively,
    so those files use their full path as `filename`.
    """
    sources = manifest.with_files()
    source_matches = [
        F.when(_matches_source(source), source.source_id) for source in sources
    ]
    # Redundant with the patterns, but simple enough for predicate pushdown.
    prefix_filter = _starts_with_any(
        sorted({source.file_pattern.partition("*")[0] for source in sources})
    )
    source_id = F.explode(F.array(*source_matches).cast("array<string>"))
    files = (
        with_split_column(landing)
        .where(prefix_filter)
        .withColumn("source_id", source_id)
        .where(F.col("source_id").isNotNull())
    )
    filename = F.when(sources.read_by(ZIP_CSV).selected, F.col("path")).otherwise(
        F.substring_index("path", "/", -1)
    )
    return files.select(
        "source_id", filename.alias("filename"), "path", "content", "piece", *extra_cols
    )


def matches_any_source(manifest: Manifest) -> Column:
    """Return a predicate that is true if `match_files` would match `path` to a source."""
    return F.array_contains(
        F.array(F.lit(False), *map(_matches_source, manifest.with_files())), True
    )


def with_split_column(files: DataFrame) -> DataFrame:
    """Add the `piece` column if it is missing. It is null for unsplit files."""
    return (
        files
        if "piece" in files.columns
        else files.withColumn("piece", F.lit(None).cast(PIECE))
    )


def split_start_offset() -> Column:
    """Return the byte offset of a row's content within its file."""
    return F.coalesce("piece.start", F.lit(0))


def content_with_header() -> Column:
    """Return a row's content, prepending the header to later splits so that each reads as a standalone file."""
    return F.when(
        split_start_offset() > 0, F.concat("piece.header", "content")
    ).otherwise(F.col("content"))


def _matches_source(source: Source) -> Column:
    """Match the full `path` against the source's glob pattern. `*` matches slashes only for archive sources."""
    literals = map(re.escape, source.file_pattern.split("*"))
    if source.reader == ZIP_CSV:
        return F.col("path").rlike(rf"(?s)\A{'.*'.join(literals)}\z")
    is_hidden = F.substring_index("path", "/", -1).startswith(".")
    return F.col("path").rlike(rf"\A{'[^/]*'.join(literals)}\z") & ~is_hidden


def _starts_with_any(prefixes: list[str]) -> Column:
    """Combine prefix checks into a balanced OR tree, since a chain of thousands would overflow the planner's stack."""
    if len(prefixes) > 1:
        return _starts_with_any(prefixes[::2]) | _starts_with_any(prefixes[1::2])
    return F.col("path").startswith(prefixes[0]) if prefixes else F.lit(False)


def describe_files(files: DataFrame) -> DataFrame:
    """Add each file's `size_bytes` and `sha256`."""
    size = F.coalesce("piece.size_bytes", F.length("content"))
    digest = F.coalesce("piece.sha256", F.sha2("content", 256))
    return files.withColumns({"size_bytes": size, "sha256": digest})


def resolve_layouts(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Add the source's `reader`, the `file_year` parsed from the filename, and the `layout` version for that year.

    The first version whose range contains the year is used. Files without a year use the first version,
    and years outside all ranges fall back to the last.
    """
    year = F.col("file_year")

    def covers_year(version: Column) -> Column:
        return year.isNull() | year.between(
            F.coalesce(version.first_year, year), F.coalesce(version.last_year, year)
        )

    layout = F.coalesce(
        F.get(F.filter("versions", covers_year), 0),
        F.try_element_at("versions", F.lit(-1)),
    )
    return (
        manifest.attach(files, "reader", "filename_date_re", "versions")
        .withColumn(
            "file_year",
            F.expr("try_cast(regexp_extract(filename, filename_date_re, 1) AS int)"),
        )
        .withColumn("layout", layout)
        .drop("filename_date_re", "versions")
    )


def validate_files(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Add a `verdict` column: skipped if the file is empty, rejected on a header mismatch, otherwise valid.

    For rejected files, `found_columns` contains the actual header.
    """
    has_header = (F.size("expected_columns") > 0) & F.col("filename").rlike(
        r"\.(csv|txt)\z"
    )
    first_line_bytes = F.substring_index(
        content_with_header().cast("string"), "\n", 1
    ).cast("binary")
    first_line = F.when(has_header, strip(decode_utf8(first_line_bytes)))
    actual_columns = F.transform(
        F.split("first_line", ","), lambda field: F.btrim(strip(field), F.lit('"'))
    )
    header_mismatch = (F.col("first_line") != "") & (
        actual_columns != F.col("expected_columns")
    )
    status = (
        F.when(F.length("content") == 0, "skipped")
        .when(F.col("found_columns").isNotNull(), "rejected")
        .otherwise("valid")
    )
    return (
        manifest.attach(files, "expected_columns")
        .withColumn("first_line", first_line)
        .withColumn(
            "found_columns", F.when(header_mismatch, F.array_join(actual_columns, ","))
        )
        .withColumn("verdict", status)
        .drop("expected_columns", "first_line")
    )


def filter_valid_files(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the `files` that pass validation."""
    return (
        validate_files(files, manifest)
        .where("verdict = 'valid'")
        .select(*files.columns)
    )
