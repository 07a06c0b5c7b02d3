"""Crash recovery drill: inject a failure between a load's data write and its log write, then restart to recover."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.jobs.load import load_landing_files
from onomast.operators.monitoring import raw_row_counts
from onomast.views import WarehouseViews
from onomast.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a crash during a recovery drill."""


def run_recovery_drill(
    open_warehouse: Callable[[], Warehouse], source_id: str, now: datetime
) -> DataFrame:
    """Load all file sources, simulate a crash after `source_id` is written but before it is logged, then restart.

    Each step reopens the warehouse, so only persisted state carries over. Returns one row per source with
    `rows_at_stop` (rows visible to readers after the crash, for the failed source only), the final `row_count`,
    and `files_logged` (files logged as successful across both attempts).
    """
    views_before = WarehouseViews(open_warehouse(), now)
    manifest = views_before.manifest
    initial_log_df = views_before.file_log()
    failed_source = manifest.only([source_id])

    def inject_failure(written_source_ids: list[str]) -> None:
        if source_id in written_source_ids:
            raise InjectedFailure(source_id)

    with suppress(InjectedFailure):
        load_landing_files(open_warehouse(), now, set(manifest.ids) - {source_id})
        load_landing_files(
            open_warehouse(), now, [source_id], before_log=inject_failure
        )
    rows_at_stop = (
        WarehouseViews(open_warehouse(), now)
        .raw_rows()
        .where(failed_source.selected)
        .count()
    )
    load_landing_files(open_warehouse(), now)

    views_after = WarehouseViews(open_warehouse(), now)
    new_successes_df = (
        views_after.file_log()
        .where("status = 'success'")
        .join(initial_log_df, "id", "left_anti")
    )
    file_counts_df = new_successes_df.groupBy("source_id").agg(
        F.count("*").alias("files_logged")
    )
    stats_df = (
        raw_row_counts(views_after.raw_rows(), manifest)
        .join(file_counts_df, "source_id", "left")
        .fillna(0)
    )
    rows_at_stop_col = F.when(
        failed_source.selected, F.lit(rows_at_stop).cast("bigint")
    )
    return stats_df.select(
        "source_id", rows_at_stop_col.alias("rows_at_stop"), "row_count", "files_logged"
    )
