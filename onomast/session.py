"""Helpers for Spark session setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from onomast.folders import Folder

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates far more classes than the 100 that Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
TUNING_SETTINGS = {
    # Names compress to a few bytes per row, so Spark's default minimum split of 4 MB gives one task a million rows.
    "spark.sql.files.openCostInBytes": "256k",
    # Split skewed join partitions even if that introduces an extra shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most plans start with the same staging code. Omitting the stage ID from class names lets it be compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
}
# Spark local property that holds the directory of the innermost `scratch_scope`.
_SCRATCH_SCOPE_KEY = "onomast.scratch"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used.

    `TUNING_SETTINGS` are applied only where the session has no explicit value. None of them affects results.
    """
    builder = SparkSession.builder.appName("onomast").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that all executors can reach, below `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It then gets a temporary folder that lasts as
    long as the process.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything `materialize` wrote within the block, including from `run_in_parallel` threads."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    with Folder(spark, _scratch_root(spark)).temporary("scope") as scope_dir:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{_local_scratch_dir().name}"
    return root.rstrip("/")


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="onomast-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared scratch storage as Parquet and read them back.

    This survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(rows.sparkSession, rows, _rows_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` in the `spark` session, and clean up its intermediate scratch data."""
    path = _rows_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(spark, build_df(), path)


def _rows_path(spark: SparkSession) -> str:
    scope_dir = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    return (
        f"{scope_dir}/rows-{uuid.uuid4().hex}"
        if scope_dir
        else scratch_path(spark, "rows")
    )


def _write_and_reload(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization, and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
