"""Config-driven sources: CSV files, Excel sheets and ZIP members, read using a declared header mapping."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.jobs.intake import MISSING_COLUMNS
from onomast.jobs.load import load_landing_files, start_raw_tables_empty
from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize
from onomast.sources.landing import PLAIN_CSV, PLAIN_SHEET, ZIP_CSV
from onomast.sources.releases import release_name
from onomast.sources.rows import ROW_FIELDS
from onomast.tables import SOURCE_MANIFEST
from onomast.views import WarehouseViews
from onomast.warehouse import Warehouse


@dataclass(frozen=True)
class DeclaredSource:
    """Shorthand for a manifest row with a single layout. `headers` maps each raw column to its header in the file.

    Files are read as ZIP archives if `member_pattern` is set, as workbooks if `file_pattern` ends in .xlsx, and as
    CSV otherwise. For workbooks, the given `sheet` (default: all sheets) is read starting at `header_row`.
    """

    source_id: str
    kind: str
    headers: Mapping[str, str]
    file_pattern: str = "*.zip"
    member_pattern: str | None = None
    sheet: str | None = None
    header_row: int = 1
    staging: str | None = None
    iso_alpha2: str | None = None
    subdivision_code: str | None = None
    max_rejected_pct: int | None = None

    @property
    def manifest_row(self) -> dict[str, object]:
        """The source as a row of the manifest table."""
        if unknown_columns := self.headers.keys() - ROW_FIELDS:
            raise ValueError(
                f"{self.source_id} declares headers for the unknown columns {', '.join(sorted(unknown_columns))}"
            )
        reader = (
            ZIP_CSV
            if self.member_pattern
            else PLAIN_SHEET if self.file_pattern.endswith(".xlsx") else PLAIN_CSV
        )
        layout = {
            "headers": dict(self.headers),
            "members": self.member_pattern,
            "sheets": None if self.sheet is None else [self.sheet],
            "skip_rows": self.header_row - 1,
        }
        settings = {
            name: value
            for name, value in vars(self).items()
            if name in SOURCE_MANIFEST.fields.names
        }
        return settings | {"reader": reader, "versions": [layout]}


def upsert_sources(warehouse: Warehouse, sources: Sequence[DeclaredSource]) -> None:
    """Upsert `sources` into the manifest, keyed by `source_id`."""
    sources_json = F.lit(json.dumps([source.manifest_row for source in sources]))
    new_rows = F.inline(
        F.from_json(
            sources_json,
            f"array<{SOURCE_MANIFEST.fields.simpleString()}>",
            {"mode": "FAILFAST"},
        )
    )
    with warehouse.transaction() as txn:
        unchanged_df = txn.read(SOURCE_MANIFEST).where(
            ~F.col("source_id").isin([source.source_id for source in sources])
        )
        txn.replace(
            SOURCE_MANIFEST,
            unchanged_df.union(warehouse.spark.range(1).select(new_rows)).coalesce(1),
        )


def load_declared_sources(
    views: WarehouseViews, sources: Sequence[DeclaredSource], force: bool = False
) -> DataFrame:
    """Register `sources` in the manifest and load them as unmodified strings into initially empty raw tables.

    Returns the stored rows with their lineage (`release` and `part`) and the `missing_columns` of their source file.
    """
    warehouse = views.warehouse
    source_ids = [source.source_id for source in sources]
    with warehouse.transaction() as txn:
        start_raw_tables_empty(txn)
        upsert_sources(txn, sources)
    load_landing_files(warehouse, views.now, source_ids, force)

    manifest = WarehouseViews(warehouse, views.now).manifest.only(source_ids)
    warnings_df = warehouse.read(MISSING_COLUMNS)
    files_df = (
        views.file_log().where(manifest.selected).withColumnRenamed("id", "file_log_id")
    )
    lineage_df = files_df.join(
        warnings_df.select("file_log_id", "missing_columns"), "file_log_id", "left"
    ).select(
        "file_log_id",
        release_name(manifest).alias("release"),
        F.nullif(
            F.substr("filename", F.length(release_name(manifest)) + 2), F.lit("")
        ).alias("part"),
        "missing_columns",
    )
    enriched_df = skew_safe_lookup(
        views.raw_rows().where(manifest.selected),
        materialize(lineage_df),
        "file_log_id",
        spread_by="name",
    )
    return enriched_df.select(
        "source_id", "release", "part", *ROW_FIELDS, "missing_columns"
    )
