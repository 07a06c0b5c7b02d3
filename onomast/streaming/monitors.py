"""Streaming metrics for load activity and rejected rows. Neither uses a watermark, so late rows always count."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onomast.operators import gate
from onomast.operators.frames import union_all
from onomast.operators.monitoring import daily_activity
from onomast.operators.staging import Staging
from onomast.session import materialize
from onomast.streaming.feeds import build_warehouse_writer
from onomast.tables import NameKind, Table
from onomast.views import WarehouseViews
from onomast.warehouse import RowFilter, Transaction, Warehouse

LOAD_ACTIVITY = Table(
    "load_activity",
    "source_id string, day date, success_files bigint, failed_files bigint, rejected_files bigint,"
    " rows_loaded bigint, bytes_loaded bigint",
)
REJECT_RATES = Table(
    "reject_rates",
    "source_id string, file_log_id bigint, seen bigint, rejected bigint, pct double, over_limit boolean",
)
FILE_KEY_COLUMNS = ["source_id", "file_log_id"]


def track_load_activity(
    log_stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `LOAD_ACTIVITY`. Spark's state store holds the totals, one small row per source and day."""

    def upsert_activity(txn: Transaction, batch_df: DataFrame) -> None:
        updates = materialize(batch_df)
        txn.upsert(
            LOAD_ACTIVITY,
            updates,
            updates,
            ["source_id", "day"],
            RowFilter.of(updates, "source_id"),
        )

    return build_warehouse_writer(
        daily_activity(log_stream), warehouse, LOAD_ACTIVITY.name, upsert_activity
    ).outputMode("update")


def track_reject_rates(
    raw_streams: dict[NameKind, DataFrame], warehouse: Warehouse, now: datetime
) -> DataStreamWriter:
    """Maintain `REJECT_RATES`: each file's running percentage of rejected rows, and whether it exceeds the threshold.

    The number of files is unbounded, so counts are accumulated in the table instead of a state store.
    """
    manifest = WarehouseViews(warehouse, now).manifest

    def validate_rows(kind: NameKind, stream: DataFrame) -> DataFrame:
        staging = Staging(stream, kind, manifest, now.year)
        # Rows from a source with no staging rules for this table count as seen but are never rejected.
        unchecked_rows = stream.where(manifest.selected & ~staging.manifest.selected)
        return union_all(
            [
                staging.checked.select(*FILE_KEY_COLUMNS, "rejection_reason"),
                unchecked_rows.select(*FILE_KEY_COLUMNS),
            ]
        )

    def update_reject_rates(txn: Transaction, batch_df: DataFrame) -> None:
        aggregations = (
            F.count("*").alias("seen"),
            F.count("rejection_reason").alias("rejected"),
        )
        batch_counts = materialize(
            batch_df.groupBy(*FILE_KEY_COLUMNS).agg(*aggregations)
        )
        source_filter = RowFilter.of(batch_counts, "source_id")
        if source_filter.values:
            combined = (
                txn.read(REJECT_RATES)
                .where(source_filter.condition)
                .select(*batch_counts.columns)
                .union(batch_counts)
            )
            totals = combined.groupBy(*FILE_KEY_COLUMNS).agg(
                F.sum("seen").alias("seen"), F.sum("rejected").alias("rejected")
            )
            rates = manifest.attach(totals, gate.max_rejected_pct()).withColumns(
                {
                    "pct": gate.rejected_pct("rejected", "seen"),
                    "over_limit": gate.exceeds_threshold("rejected", "seen"),
                }
            )
            txn.replace(REJECT_RATES, rates, source_filter)

    validation_results = union_all(
        validate_rows(kind, stream) for kind, stream in raw_streams.items()
    )
    return build_warehouse_writer(
        validation_results, warehouse, REJECT_RATES.name, update_reject_rates
    )
