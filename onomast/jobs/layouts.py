"""Load sources whose headers or implied year change between releases."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.jobs.load import load_landing_files, start_raw_tables_empty
from onomast.operators.joins import skew_safe_lookup
from onomast.sources.landing import resolve_layouts
from onomast.sources.rows import ROW_FIELDS
from onomast.tables import SOURCE_MANIFEST
from onomast.views import WarehouseViews
from onomast.warehouse import Warehouse

FILENAME_YEAR_PATTERN = "([0-9]{4})"

# Maps each source to its ordered layout versions, which follow the schema of the manifest's `versions` column.
Layouts = Mapping[str, Sequence[Mapping[str, object]]]


def set_layouts(
    warehouse: Warehouse,
    layouts: Layouts,
    filename_date_re: str = FILENAME_YEAR_PATTERN,
) -> None:
    """Update the given sources' layout versions in the manifest. The year matched by `filename_date_re` selects one."""
    layouts_schema = (
        f"map<string, {SOURCE_MANIFEST.fields['versions'].dataType.simpleString()}>"
    )
    new_versions = F.from_json(
        F.lit(json.dumps(layouts)), layouts_schema, {"mode": "FAILFAST"}
    )[F.col("source_id")]
    updated_columns = {
        "versions": F.coalesce(new_versions, "versions"),
        "filename_date_re": F.when(
            new_versions.isNull(), F.col("filename_date_re")
        ).otherwise(filename_date_re),
    }
    with warehouse.transaction() as txn:
        txn.replace(
            SOURCE_MANIFEST, txn.read(SOURCE_MANIFEST).withColumns(updated_columns)
        )


def load_with_layouts(
    views: WarehouseViews, landing_files: DataFrame, layouts: Layouts
) -> DataFrame:
    """Load the sources in `layouts` into initially empty raw tables, using only each file's own layout version.

    Returns the stored rows with the `filename` and `version` that each was read from.
    """
    warehouse = views.warehouse
    with warehouse.transaction() as txn:
        start_raw_tables_empty(txn)
        set_layouts(txn, layouts)
    load_landing_files(warehouse, views.now, layouts, landing_files=landing_files)
    sources = WarehouseViews(warehouse, views.now).manifest.only(layouts)
    file_versions = resolve_layouts(views.file_log(), sources).selectExpr(
        "id AS file_log_id", "filename", "layout.version"
    )
    rows_with_lineage = skew_safe_lookup(
        views.raw_rows().where(sources.selected),
        file_versions,
        "file_log_id",
        spread_by="name",
    )
    return rows_with_lineage.select("source_id", "filename", "version", *ROW_FIELDS)
