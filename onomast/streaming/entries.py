"""Maintain user entries from a change feed with late, out-of-order and duplicate events.

Spark's keyed state holds the few changes that determine each entry's current value. A micro-batch therefore reads
no tables: it looks up the affected entries in the state store and appends only what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onomast.jobs.entries import (
    BATCH_MERGES,
    CHANGE_HISTORY,
    GIVEN_ENTRIES,
    INVALID_CHANGES,
    snapshot_initial_entries,
    write_entry_revisions,
)
from onomast.operators.entries import ENTRY_FIELDS, validate_changes
from onomast.operators.frames import union_all
from onomast.session import run_in_parallel, materialize_result
from onomast.streaming.feeds import build_warehouse_writer, resolve_stream_state
from onomast.streaming.state import (
    INVALID,
    KEPT,
    REVISED,
    Bundled,
    EntryTracker,
    thin_out_changes,
)
from onomast.warehouse import Transaction, Warehouse

# Changes are serialized as JSON in the state store, with timestamps in epoch microseconds.
_PAYLOAD_SCHEMA = INVALID_CHANGES.schema.replace("timestamp", "bigint")
_MIN_CHANGE_ID = -(2**63)
# State is bucketed by id range, which bounds the size of each value. For invalid changes, only the id is stored.
_STATE_BUCKET_EXPRS = {
    "entries": "if(invalid_id IS NULL, entry_id DIV 256, NULL)",
    "invalid_changes": "invalid_id DIV 2048",
}


def track_entries(change_stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep the result of `read_current_entries` up to date with all changes so far, applied in `change_id` order."""
    query_name, bootstrap_stream = resolve_stream_state(
        warehouse, "entry_bundles", BATCH_MERGES, _load_change_history
    )
    changes = _to_state_input(change_stream, known=False).unionByName(bootstrap_stream)
    compacted = changes.mapInArrow(thin_out_changes, bootstrap_stream.schema)
    grouped = compacted.withColumns(
        {column: F.expr(expr) for column, expr in _STATE_BUCKET_EXPRS.items()}
    ).groupBy(*_STATE_BUCKET_EXPRS)
    processor = Bundled(EntryTracker(), ["entry_id", "invalid_id"])
    events = grouped.transformWithState(
        processor, EntryTracker.OUTPUT, outputMode="Append", timeMode="None"
    )
    return build_warehouse_writer(events, warehouse, query_name, _write_events)


def _to_state_input(changes: DataFrame, known: bool) -> DataFrame:
    payload = F.struct(*INVALID_CHANGES.fields.names).withField(
        "requested_at", F.unix_micros("requested_at")
    )
    return validate_changes(changes).select(
        "entry_id",
        F.when(~F.col("valid"), F.col("change_id")).alias("invalid_id"),
        "change_id",
        "op",
        F.to_json(payload).alias("change"),
        F.lit(known).alias("known"),
    )


def _load_change_history(draft: Transaction) -> DataFrame:
    """Load all recorded changes, treating each initial entry as an insert that precedes them."""
    snapshot_initial_entries(draft)
    initial_inserts = draft.read(GIVEN_ENTRIES).selectExpr(
        "id AS entry_id",
        f"{_MIN_CHANGE_ID}L AS change_id",
        "'insert' AS op",
        "true AS known",
    )
    changes = union_all(
        draft.read(table) for table in (CHANGE_HISTORY, INVALID_CHANGES)
    )
    return union_all([_to_state_input(changes, known=True), initial_inserts])


def _write_events(draft: Transaction, batch: DataFrame) -> None:
    events = materialize_result(
        draft.spark,
        lambda: batch.withColumn("change", F.from_json("change", _PAYLOAD_SCHEMA)),
    )
    event_types = {
        event_type for (event_type,) in events.select("event").distinct().collect()
    }

    def select_changes(event_type: str) -> DataFrame:
        rows = events.where(F.col("event") == event_type).select(
            F.col("entry_id").alias("id"), "change.*"
        )
        return rows.withColumn("requested_at", F.timestamp_micros("requested_at"))

    revisions = select_changes(REVISED).selectExpr(
        "id", *ENTRY_FIELDS, "op IS NOT NULL AS present"
    )
    writers = {
        INVALID: lambda: draft.append(INVALID_CHANGES, select_changes(INVALID)),
        KEPT: lambda: draft.append(CHANGE_HISTORY, select_changes(KEPT)),
        REVISED: lambda: write_entry_revisions(draft, revisions),
    }
    run_in_parallel(
        draft.spark,
        *(write for event_type, write in writers.items() if event_type in event_types),
    )
