"""Shared defaults and warehouse access helpers for plans."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from onomast.session import scratch_path
from onomast.views import WarehouseViews
from onomast.warehouse import Warehouse

# Session config key for the current time used by plans, in ISO format. A fixed default keeps results reproducible.
NOW_SETTING = "spark.onomast.now"
DEFAULT_NOW = "2025-07-01T00:00:00+00:00"

# Default country for reports, and its primary source.
HOME_COUNTRY = "XA"
MAIN_SOURCE = "vas_forenames"
# Base URL for resolving relative links in stored pages.
WIKI_SITE = "https://wiki.example"


def get_current_time(spark: SparkSession) -> datetime:
    """Return the configured current time in UTC. A timestamp without a time zone is treated as UTC."""
    timestamp = datetime.fromisoformat(spark.conf.get(NOW_SETTING, DEFAULT_NOW))
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def open_read_views(spark: SparkSession, data_dir: str) -> WarehouseViews:
    """Return views over the data in `data_dir` for a read-only plan."""
    return WarehouseViews(Warehouse(spark, data_dir), get_current_time(spark))


def open_write_views(
    spark: SparkSession, data_dir: str, out: str | None
) -> WarehouseViews:
    """Return views over a writable warehouse seeded from `data_dir`, at `out` or in a scratch directory if unset."""
    root = out or scratch_path(spark, "warehouse")
    return WarehouseViews(
        Warehouse(spark, root, start_from=data_dir), get_current_time(spark)
    )
