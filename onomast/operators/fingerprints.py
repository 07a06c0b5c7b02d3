"""Change detection: compare each source's file fingerprint with that of its last successful load."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.manifest import Manifest
from onomast.operators.gate import latest_batches

HASHES_PER_BLOCK = 4096


def compute_fingerprints(files: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the SHA-256 of all `file_hash` values in `filename` order, grouped by the string columns `keys`.

    Only the final digest is sequential. Sorting the files and concatenating their hashes into blocks is
    distributed; a single task then streams each key's blocks through the digest.
    """
    sort_cols = [*keys, "filename", "file_hash"]
    sorted_files = (
        files.select(*sort_cols)
        .orderBy(*sort_cols)
        .withColumn("place", F.monotonically_increasing_id())
    )
    hashes = F.sort_array(F.collect_list(F.struct("place", "file_hash"))).file_hash
    blocks = sorted_files.groupBy(
        *keys, F.expr(f"place DIV {HASHES_PER_BLOCK} AS block")
    ).agg(F.array_join(hashes, "").cast("binary").alias("hashes"))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = defaultdict(hashlib.sha256)
        for batch in batches:
            for block in batch.to_pylist():
                hashers[tuple(block[key] for key in keys)].update(block["hashes"])
        for key, hasher in hashers.items():
            yield pa.record_batch(
                [[value] for value in (*key, hasher.hexdigest())],
                names=[*keys, "fingerprint"],
            )

    schema = ", ".join(f"{name} string" for name in (*keys, "fingerprint"))
    return (
        blocks.repartition(*keys)
        .sortWithinPartitions("block")
        .mapInArrow(hash_partition, schema)
    )


def compare_with_log(
    inventory: DataFrame, log: DataFrame, manifest: Manifest
) -> DataFrame:
    """Return each source's `current_hash` from `inventory`, `loaded_hash` from `log`, and `action` (skip or reload)."""
    current = inventory.selectExpr(
        "source_id", "'current' AS side", "filename", "sha256 AS file_hash"
    )
    loaded = latest_batches(log.where("status = 'success'"), manifest).withColumn(
        "side", F.lit("loaded")
    )
    fingerprints = compute_fingerprints(
        current.unionByName(loaded.select(*current.columns)), ["source_id", "side"]
    )
    pivoted = fingerprints.groupBy("source_id").agg(
        F.expr("max(if(side = 'current', fingerprint, NULL)) AS current_hash"),
        F.expr("max(if(side = 'loaded', fingerprint, NULL)) AS loaded_hash"),
    )
    action = F.when(F.col("current_hash") == F.col("loaded_hash"), "skip").otherwise(
        "reload"
    )
    return (
        manifest.summarize(pivoted)
        .fillna("", "current_hash")
        .withColumn("action", action)
    )
