"""Batch processing of the service's name lookup and comparison requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from onomast.operators import series
from onomast.session import materialize_result
from onomast.tables import FORENAMES, NameKind, Table
from onomast.views import WarehouseViews
from onomast.warehouse import Warehouse

COMPARISON_DOCUMENTS = Table(
    "comparison_documents",
    "request_id bigint, status string, country string,"
    " items array<struct<item_no: int, item: string, points: array<struct<year: int, count: bigint>>>>",
    format="json",
    in_pieces=True,
)


def get_series_table(kind: NameKind) -> Table:
    """Return the table of JSON response documents for one kind of name."""
    point_fields = f"year: int, {'gender_code: string, ' if kind.gendered else ''}name: string, count: bigint"
    schema = f"request_id bigint, series map<string, array<struct<{point_fields}>>>"
    return Table(f"{kind.name}_documents", schema, format="json", in_pieces=True)


def process_lookup_requests(
    warehouse: Warehouse, requests: DataFrame, kind: NameKind, now: datetime
) -> DataFrame:
    """Write a JSON document for each lookup request for this `kind` of name, and return the results as flat rows."""
    views = WarehouseViews(warehouse, now)
    results = materialize_result(
        warehouse.spark,
        lambda: series.name_series(
            requests, views.stored_facts(kind), kind, views.dimensions
        ),
    )
    with warehouse.transaction() as txn:
        txn.replace(get_series_table(kind), series.series_documents(results))
    return results


def process_comparison_requests(
    warehouse: Warehouse, requests: DataFrame, default_country: str, now: datetime
) -> DataFrame:
    """Write a JSON document for each forename comparison request, and return the results as flat rows."""
    views = WarehouseViews(warehouse, now)
    results = materialize_result(
        warehouse.spark,
        lambda: series.compare_names(
            requests, views.stored_facts(FORENAMES), views.dimensions, default_country
        ),
    )
    with warehouse.transaction() as txn:
        txn.replace(COMPARISON_DOCUMENTS, series.comparison_documents(results))
    return results
