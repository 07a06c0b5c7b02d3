"""User-entered names and their change log of inserts, updates and deletes.

The log does not need to be replayed sequentially. An entry exists after any valid insert and is absent after any
delete, even if that operation was a no-op. The latest preceding insert or delete thus determines a change's outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.operators.frames import forward_fill
from onomast.session import materialize

# Conditions that make an insert or update payload invalid. The first match is reported as the reason.
BODY_RULES = {
    "name_invalid": "name IS NULL OR length(name) < 1 OR length(name) > 100",
    "name_type_invalid": "name_type NOT IN ('forename', 'surname')",
    "gender_invalid": "gender_code NOT IN ('M', 'F')",
    "year_out_of_range": "year < 1800 OR year > 2100",
    "count_negative": "count < 0",
}
# SQL expressions that map a change payload to entry columns.
ENTRY_FIELDS = (
    "name",
    "coalesce(name_type, 'forename') AS name_type",
    "country_code",
    "gender_code",
    "make_date(year, 1, 1) AS year",
    "count",
    "notes",
)
OUTCOME_EXPR = """
    CASE
        WHEN NOT valid THEN 'invalid'
        WHEN op = 'insert' THEN if(present_before, 'conflict', 'created')
        WHEN op = 'update' AND present_before THEN 'updated'
        WHEN op = 'delete' AND present_before THEN 'deleted'
        ELSE 'not_found'
    END
"""


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a `valid` flag and a failure `reason` to each change. Duplicate deliveries are kept."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in BODY_RULES.items()
    )
    reason = F.expr(f"CASE WHEN op = 'delete' THEN NULL {cases} END")
    return changes.withColumns({"valid": reason.isNull(), "reason": reason})


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated invalid changes, each with its `reason`."""
    return validate_changes(changes).where("NOT valid").drop("valid").distinct()


def change_outcomes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `outcome` of each change when all are applied to `entries` in `change_id` order."""
    change_events = (
        validate_changes(changes)
        .select("change_id", "op", "entry_id", "valid")
        .distinct()
    )
    affected_ids = entries.selectExpr("id AS entry_id").join(
        changes.select("entry_id").distinct(), "entry_id", "left_semi"
    )
    # Treat each existing entry as an insert with a null change id, so it sorts before all changes.
    seed_events = affected_ids.selectExpr(
        "bigint(NULL) AS change_id", "'insert' AS op", "entry_id", "true AS valid"
    )
    present_after = F.expr(
        "if(valid AND op IN ('insert', 'delete'), op = 'insert', NULL)"
    )
    events = change_events.unionByName(seed_events).withColumn(
        "present_after", present_after
    )
    with_prior_state = forward_fill(
        events, ["entry_id"], ["change_id"], "present_after", "present_before"
    )
    return with_prior_state.where("change_id IS NOT NULL").selectExpr(
        "change_id", "op", "entry_id", f"{OUTCOME_EXPR} AS outcome"
    )


def apply_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all valid `changes` to `entries`. The latest effective change determines each entry's final state."""
    effective_changes = change_outcomes(entries, changes).where(
        "outcome IN ('created', 'updated', 'deleted')"
    )
    latest_changes = materialize(
        effective_changes.groupBy("entry_id").agg(F.max("change_id").alias("change_id"))
    )
    upserts = (
        changes.where("op <> 'delete'")
        .distinct()
        .join(latest_changes, "change_id", "left_semi")
    )
    upserted_entries = upserts.selectExpr("entry_id AS id", *ENTRY_FIELDS)
    return entries.join(
        latest_changes.selectExpr("entry_id AS id"), "id", "left_anti"
    ).unionByName(upserted_entries)
