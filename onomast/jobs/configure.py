"""Load the manually maintained tables (countries, genders, sources and scrape targets) from a JSON config file."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from onomast.manifest import Manifest
from onomast.operators.staging import PROFILES
from onomast.sources.pages import PAGE_READERS
from onomast.sources.releases import FILE_READERS
from onomast.tables import (
    COUNTRIES,
    FORENAMES,
    GENDERS,
    SCRAPE_TARGETS,
    SOURCE_MANIFEST,
    SURNAMES,
)
from onomast.warehouse import Warehouse

CONFIGURED_TABLES = (COUNTRIES, GENDERS, SOURCE_MANIFEST, SCRAPE_TARGETS)


def load_configuration(warehouse: Warehouse, path: str) -> None:
    """Overwrite each table in `CONFIGURED_TABLES` with the array of the same name in the JSON object at `path`.

    No table is changed if a value has the wrong type or a source is misconfigured.
    """
    schema = StructType(
        [
            StructField(table.name, ArrayType(table.fields))
            for table in CONFIGURED_TABLES
        ]
    )
    config_df = warehouse.spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    with warehouse.transaction() as txn:
        for table in CONFIGURED_TABLES:
            txn.replace(table, config_df.select(F.inline(table.name)))
        if errors := list(
            find_manifest_errors(Manifest.load(txn.read(SOURCE_MANIFEST)))
        ):
            raise ValueError(f"{path}: {'; '.join(errors)}")


def find_manifest_errors(manifest: Manifest) -> Iterator[str]:
    """Yield configuration errors that would otherwise go unnoticed, as jobs would just find no rows for the source."""
    yield from (
        f"{source_id} is listed twice"
        for source_id, count in Counter(manifest.ids).items()
        if count > 1
    )
    for source in manifest:
        profile = PROFILES.get(source.staging)
        if (
            profile is None
            or source.kind != (FORENAMES if profile.gendered else SURNAMES).name
        ):
            yield f"{source.source_id} has no {source.kind} staging called {source.staging}"
        if source.reader not in (*FILE_READERS, *PAGE_READERS):
            yield f"{source.source_id} has the unknown reader {source.reader}"
        elif (source.file_pattern is None) != (source.reader in PAGE_READERS):
            yield f"{source.source_id} must have a file pattern if and only if it reads files"
        elif "*" in (source.file_pattern or "").rpartition("/")[0]:
            yield f"{source.source_id} may use * only in the last part of its file pattern"
