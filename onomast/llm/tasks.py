"""Helpers for Arrow UDFs: ship this package to executors and split task input into bounded slices."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from onomast.folders import Folder
from onomast.session import scratch_path

SLICE_BYTES = 2 * 1024 * 1024
_PACKAGE_ARCHIVE_NAME = "onomast-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def map_columns(
    func: Callable[..., pa.Array], return_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply `func` to `columns` as a scalar Arrow UDF that returns one value per row."""
    _ship_package(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        with _shared_memory_pool():
            return func(*arrays)

    return F.arrow_udf(apply, from_arrow_type(return_type))(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""
    _ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared_memory_pool():
            yield from func(batches)

    return df.mapInArrow(apply, from_arrow_schema(schema))


def map_groups(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    _ship_package(grouped.session)

    def apply(table: pa.Table) -> pa.Table:
        with _shared_memory_pool():
            return func(table)

    return grouped.applyInArrow(apply, from_arrow_schema(schema))


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Like `map_groups`, but apply `func` to the left and right groups of each key."""
    _ship_package(left.session)

    def apply(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        with _shared_memory_pool():
            return func(left_table, right_table)

    return left.cogroup(right).applyInArrow(apply, from_arrow_schema(schema))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose `sizes` sum to about `limit`. A slice exceeds it by at most its last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into slices of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, or empty bytes for null."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@contextmanager
def _shared_memory_pool() -> Iterator[None]:
    """Share one allocator between Arrow and numpy, and release freed memory on exit, since workers outlive tasks."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors so it need not be installed. Skipped if it was already shipped as an archive."""
    package_dir = Path(__file__).parents[1]
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_PACKAGE_ARCHIVE_NAME)
            for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, scratch_path(spark, "code"))
        folder.write_new(_PACKAGE_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_PACKAGE_ARCHIVE_NAME}")
