"""Streaming sources and an exactly-once warehouse sink."""

from __future__ import annotations

import dataclasses
import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from onomast.session import scratch_scope
from onomast.streaming.upkeep import merge_small_folders
from onomast.tables import Table
from onomast.warehouse import Transaction, Warehouse

# Keep state in RocksDB on the executors' disks, and checkpoint only each micro-batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LAUNCH_LOCK = threading.Lock()


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the declared schema of `table`."""
    reader = spark.readStream.schema(table.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_as_stream(warehouse: Warehouse, table: Table, num_batches: int) -> DataFrame:
    """Replay a stored `table` as a stream of roughly `num_batches` micro-batches, to backfill a streaming job.

    A file source consumes whole files, so the rows are rewritten into enough files to use every core in each
    micro-batch. This happens once per warehouse, so an interrupted backfill resumes from the same files.
    """
    spark = warehouse.spark
    feed_table = Table(f"feeds/{table.name}", table.schema)
    if not warehouse.has_written(feed_table):
        source_df = warehouse.read(table)
        rows_per_file = math.ceil(
            source_df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        with warehouse.transaction() as txn:
            txn.replace(
                dataclasses.replace(feed_table, rows_per_file=rows_per_file), source_df
            )
    num_files = len(warehouse.read(feed_table).inputFiles())
    return read_feed(
        spark,
        warehouse.folders(feed_table)[0],
        table,
        math.ceil(num_files / num_batches),
    )


def resolve_stream_state(
    warehouse: Warehouse,
    stream_name: str,
    batch_job_marker: str,
    load_initial_state: Callable[[Transaction], DataFrame],
) -> tuple[str, DataFrame]:
    """Return the current query name of a stateful stream, and a stream of the rows that bootstrap its state.

    The state is stale once a batch job modifies the stream's tables and advances `batch_job_marker`. The stream then
    restarts under a new name from `load_initial_state` and replays its whole feed, skipping rows already processed.
    """
    generation = warehouse.last_batch(batch_job_marker) + 1
    bootstrap_table = Table(f"feeds/known_{stream_name}")
    if warehouse.last_batch(stream_name) != generation:
        with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
            txn.replace(bootstrap_table, load_initial_state(txn))
            txn.mark_batch(stream_name, generation)
    reader = warehouse.spark.readStream.schema(warehouse.read(bootstrap_table).schema)
    return f"{stream_name}-{generation}", reader.parquet(
        *warehouse.folders(bootstrap_table)
    )


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch and commits its writes exactly once.

    The batch id is committed atomically with those writes, so a batch that Spark replays after a crash is
    detected and skipped. The checkpoint is stored in the warehouse so that the two stay in sync.
    Scratch space is released after each batch, and small folders are compacted as they accumulate.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.last_batch(query_name):
            # Stateful operators only update their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
            process_batch(txn, batch_df)
            merge_small_folders(txn)
            txn.mark_batch(query_name, batch_id)

    checkpoint_path = f"{warehouse.root}/_streams/{query_name}"
    return stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint_path
    )


def start_stream(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with `STATE_SETTINGS` as defaults for unset keys, then restore the session configuration."""
    conf = writer._spark.conf
    with _LAUNCH_LOCK:
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    start_stream(writer.trigger(availableNow=True)).awaitTermination()
