"""Merge changes into the user entries. Batch and streaming jobs share these tables and can run alternately.

A late-arriving change can alter the effect of any subsequent change, so the initial snapshot of the entries is
retained, along with every valid change that may be needed for replay. Storage is merge-on-read: a merge only appends
a revision for each affected entry. Revisions are compacted into the entries table once they reach 1/8 of its size,
so a batch of scattered updates does not rewrite a large table. Until then, `read_current_entries` applies them at
read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.operators.entries import apply_changes, invalid_changes, validate_changes
from onomast.operators.frames import broadcast_if_small, estimate_input_bytes, is_small
from onomast.session import run_in_parallel, scratch_scope
from onomast.tables import (
    BLOCK_COLUMN,
    ENTRY_CHANGES,
    USER_ENTRIES,
    Table,
    entry_block_expr,
)
from onomast.warehouse import RowFilter, Transaction, Warehouse

GIVEN_ENTRIES = Table(
    "given_entries", USER_ENTRIES.schema, block=entry_block_expr("id")
)
ENTRY_REVISIONS = Table(
    "entry_revisions", f"{USER_ENTRIES.schema}, present boolean, version bigint"
)
CHANGE_HISTORY = Table(
    "entry_history", ENTRY_CHANGES.schema, block=entry_block_expr("entry_id")
)
INVALID_CHANGES = Table(
    "invalid_entry_changes",
    f"{ENTRY_CHANGES.schema}, reason string",
    block=CHANGE_HISTORY.block,
)
# Marker written by each batch merge so that the streaming job can detect that its state is stale.
BATCH_MERGES = "entry_merges"
FOLDED_AT_SHARE = 1 / 8


def merge_entries(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Atomically apply `changes_df` to the stored user entries and quarantine invalid changes.

    Changes are applied in `change_id` order across the full history, and reprocessing a change is idempotent.
    Only the id blocks affected by the changes are read.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        run_in_parallel(
            warehouse.spark,
            lambda: _apply_valid_changes(
                txn,
                validate_changes(changes_df)
                .where("valid")
                .select(ENTRY_CHANGES.fields.names),
            ),
            lambda: _quarantine_invalid_changes(txn, invalid_changes(changes_df)),
        )
        txn.mark_batch(BATCH_MERGES, txn.version)


def read_current_entries(
    warehouse: Warehouse, block_filter: RowFilter | None = None
) -> DataFrame:
    """Return the user entries with all revisions applied. `block_filter` prunes the base table, not the revisions."""
    base_df = warehouse.read(USER_ENTRIES, block_filter)
    revisions_df = warehouse.read(ENTRY_REVISIONS)
    if not warehouse.folders(ENTRY_REVISIONS):
        return base_df
    latest_df = (
        revisions_df.groupBy("id")
        .agg(F.max_by(F.struct("*"), "version").alias("latest"))
        .select("latest.*")
    )
    unchanged_df = base_df.join(
        broadcast_if_small(revisions_df.select("id")), "id", "left_anti"
    )
    return unchanged_df.unionByName(latest_df.where("present").select(*base_df.columns))


def snapshot_initial_entries(txn: Transaction) -> None:
    """Snapshot the entries before any change is applied, unless a snapshot already exists."""
    if not txn.has_written(GIVEN_ENTRIES):
        txn.replace(GIVEN_ENTRIES, txn.read(USER_ENTRIES))


def write_entry_revisions(txn: Transaction, revised_df: DataFrame) -> None:
    """Append revisions and compact them if needed. Expects one row per entry, with `present` false for deletes."""
    txn.append(ENTRY_REVISIONS, revised_df.withColumn("version", F.lit(txn.version)))
    base_df = txn.read(USER_ENTRIES)
    revisions_df = txn.read(ENTRY_REVISIONS)
    if is_small(base_df) or estimate_input_bytes(
        revisions_df
    ) >= FOLDED_AT_SHARE * estimate_input_bytes(base_df):
        # The initial entries are not yet partitioned into blocks, so the first compaction rewrites all of them.
        ids = revisions_df.select("id")
        block_filter = _get_block_scope(
            ids if txn.has_written(USER_ENTRIES) else ids.union(base_df.select("id"))
        )
        if block_filter.values:
            txn.replace(
                USER_ENTRIES, read_current_entries(txn, block_filter), block_filter
            )
        txn.clear(ENTRY_REVISIONS)


def _quarantine_invalid_changes(txn: Transaction, invalid_df: DataFrame) -> None:
    block_filter = _get_block_scope(invalid_df.select("entry_id"))
    if block_filter.values:
        existing_df = txn.read(INVALID_CHANGES, block_filter)
        txn.append(
            INVALID_CHANGES,
            invalid_df.join(existing_df, "change_id", "left_anti"),
            block_filter,
        )


def _apply_valid_changes(txn: Transaction, valid: DataFrame) -> None:
    affected_ids = valid.selectExpr("entry_id AS id")
    block_filter, _ = run_in_parallel(
        txn.spark,
        lambda: _get_block_scope(affected_ids),
        lambda: snapshot_initial_entries(txn),
    )
    if not block_filter.values:
        return
    history_df = txn.read(CHANGE_HISTORY, block_filter).join(
        valid.select("entry_id").distinct(), "entry_id", "left_semi"
    )
    new_changes_df = valid.join(history_df, "change_id", "left_anti")

    def replay_changes() -> None:
        initial_df = txn.read(GIVEN_ENTRIES, block_filter).join(
            affected_ids.distinct(), "id", "left_semi"
        )
        replayed_df = apply_changes(
            initial_df, history_df.unionByName(new_changes_df)
        ).withColumn("present", F.lit(True))
        write_entry_revisions(
            txn,
            affected_ids.distinct()
            .join(replayed_df, "id", "left")
            .fillna(False, "present"),
        )

    run_in_parallel(
        txn.spark,
        replay_changes,
        lambda: txn.append(CHANGE_HISTORY, new_changes_df.distinct(), block_filter),
    )


def _get_block_scope(ids: DataFrame) -> RowFilter:
    return RowFilter.of(
        ids.toDF("id").selectExpr(f"{USER_ENTRIES.block} AS {BLOCK_COLUMN}"),
        BLOCK_COLUMN,
    )
