"""Tests that streams process each input exactly once across restarts and crashes."""

from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path
from shutil import copyfile

import pytest
from pyspark.errors import StreamingQueryException

from onomast.jobs import entries as entry_jobs
from onomast.jobs.entries import (
    CHANGE_HISTORY,
    ENTRY_REVISIONS,
    INVALID_CHANGES,
    read_current_entries,
    merge_entries,
)
from onomast.operators import frames
from onomast.streaming import entries, monitors
from onomast.streaming.feeds import run_available_now, read_feed
from onomast.tables import (
    ENTRY_CHANGES,
    FILE_LOG,
    FORENAMES,
    RELEASE_FILES,
    USER_ENTRIES,
)
from onomast.warehouse import Warehouse
from tests.builders import NOW, assert_rows_equal, source


class StreamHarness:
    """Write rows to a file stream's source directory and reopen the warehouse on each access."""

    def __init__(self, spark, make_data, folder, table, **tables):
        self.spark = spark
        self.make_data = make_data
        self.folder = folder
        self.table = table
        self.data_dir = make_data(**tables)
        self.deliveries = count()
        (folder / "feed").mkdir()

    @property
    def warehouse(self):
        return Warehouse(self.spark, str(self.folder / "warehouse"), self.data_dir)

    def deliver(self, *rows):
        if rows:
            parquet_path = Path(
                self.make_data(**{self.table.name: rows}), f"{self.table.name}.parquet"
            )
            copyfile(
                parquet_path, self.folder / "feed" / f"{next(self.deliveries)}.parquet"
            )
        return read_feed(self.spark, str(self.folder / "feed"), self.table)


@contextmanager
def spoiling(files):
    """Temporarily corrupt files so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in original_contents:
        file.write_bytes(b"spoilt")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.fixture
def make_feed(spark, make_data, tmp_path):
    return lambda table, **tables: StreamHarness(
        spark, make_data, tmp_path, table, **tables
    )


@pytest.fixture(params=["before publishing", "after publishing"])
def crashing(request, monkeypatch):
    """Return a stream runner that fails the next micro-batch just before or after its warehouse commit."""
    original_publish = Warehouse._publish

    def publish_with_failure(warehouse, state):
        if request.param == "after publishing":
            original_publish(warehouse, state)
        raise ConnectionError("made up for the test")

    def run_with_failure(writer):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up for the test"
        ):
            patch.setattr(Warehouse, "_publish", publish_with_failure)
            run_available_now(writer)

    return run_with_failure


def test_running_totals_recover_from_crash_and_include_late_rows(
    make_feed, crashing, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    feed = make_feed(FILE_LOG)
    row = {"source_id": "main", "status": "success", "row_count": 5, "started_at": NOW}
    crashing(monitors.track_load_activity(feed.deliver(row), feed.warehouse))
    run_available_now(
        monitors.track_load_activity(
            feed.deliver(row, row | {"started_at": NOW.replace(year=2020)}),
            feed.warehouse,
        )
    )
    totals_df = feed.warehouse.read(monitors.LOAD_ACTIVITY).select("day", "rows_loaded")
    assert_rows_equal(totals_df, [(date(2025, 7, 1), 10), (date(2020, 7, 1), 5)])


def test_late_changes_are_applied_in_change_id_order(make_feed):
    feed = make_feed(ENTRY_CHANGES)

    def process_changes(*changes):
        run_available_now(entries.track_entries(feed.deliver(*changes), feed.warehouse))
        return [row.name for row in feed.warehouse.read(USER_ENTRIES).collect()]

    assert process_changes((4, "update", 1, "Updated")) == []
    assert process_changes((1, "insert", 1, "First"), (6, "insert", 1, "Second")) == [
        "Updated"
    ]
    assert process_changes((3, "delete", 1), (4, "update", 1, "Updated")) == ["Second"]


def test_streaming_and_batch_entry_merges_can_be_interleaved(spark, make_feed):
    feed = make_feed(
        ENTRY_CHANGES,
        entry_changes=[(2, "insert", 2, "Merged")],
        user_entries=[(3, "Old", "surname")],
    )
    run_available_now(
        entries.track_entries(
            feed.deliver((1, "insert", 1, "Streamed")), feed.warehouse
        )
    )
    merge_entries(feed.warehouse, feed.warehouse.read(ENTRY_CHANGES))
    run_available_now(
        entries.track_entries(feed.deliver((3, "update", 2, "Updated")), feed.warehouse)
    )
    assert_rows_equal(
        feed.warehouse.read(USER_ENTRIES).select("id", "name"),
        [(1, "Streamed"), (2, "Updated"), (3, "Old")],
    )


def test_entry_change_batch_reads_only_affected_blocks(make_feed, tmp_path):
    other_block_key = 5 * 65536
    feed = make_feed(
        ENTRY_CHANGES,
        user_entries=[(1, "Near", "surname"), (other_block_key, "Far", "surname")],
    )
    run_available_now(
        entries.track_entries(
            feed.deliver((5, "delete", 1), (6, "update", other_block_key, "Farther")),
            feed.warehouse,
        )
    )
    other_block_files = list(tmp_path.glob("warehouse/*/*/block=5/*.parquet"))
    assert {USER_ENTRIES.name, CHANGE_HISTORY.name} <= {
        file.parts[-4] for file in other_block_files
    }
    with spoiling(other_block_files):
        run_available_now(
            entries.track_entries(
                feed.deliver((7, "insert", 1, "Back"), (4, "update", 1, "Late")),
                feed.warehouse,
            )
        )
    assert_rows_equal(
        feed.warehouse.read(USER_ENTRIES).select("id", "name"),
        [(1, "Back"), (other_block_key, "Farther")],
    )


def test_reject_rates_recover_from_crash(make_feed, crashing):
    feed = make_feed(FORENAMES.raw)
    valid_row = ("main", "Ann", "F", "1", None, "2020", 7)
    invalid_row = ("main", *[None] * 5, 7)
    crashing(
        monitors.track_reject_rates(
            {FORENAMES: feed.deliver(valid_row, invalid_row)}, feed.warehouse, NOW
        )
    )
    run_available_now(
        monitors.track_reject_rates(
            {FORENAMES: feed.deliver(*[valid_row] * 18)}, feed.warehouse, NOW
        )
    )
    assert_rows_equal(
        feed.warehouse.read(monitors.REJECT_RATES), [("main", 7, 20, 1, 5.0, False)]
    )


def test_entries_recover_from_crash(make_feed, crashing):
    feed = make_feed(ENTRY_CHANGES)
    crashing(
        entries.track_entries(
            feed.deliver((1, "update", 1, "Early"), (2, "insert", 1, "First")),
            feed.warehouse,
        )
    )
    run_available_now(
        entries.track_entries(
            feed.deliver((3, "insert", 1, "Second"), (4, "insert", 2, "New")),
            feed.warehouse,
        )
    )
    assert_rows_equal(
        feed.warehouse.read(USER_ENTRIES).select("id", "name"),
        [(1, "First"), (2, "New")],
    )


def test_cost_of_changes_across_blocks_scales_with_batch_size(
    make_feed, rows_read, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    initial_entries = {100 * i: str(7**i % 10**90) for i in range(3000)}
    feed = make_feed(
        ENTRY_CHANGES,
        user_entries=[(*entry, "surname") for entry in initial_entries.items()],
    )

    def process_changes(*changes):
        run_available_now(entries.track_entries(feed.deliver(*changes), feed.warehouse))

    process_changes(
        (1, "delete", 0), (2, "update", 100, ""), (3, "update", 70_000, "Old")
    )
    updates = {70_000 * i: "New" for i in range(1, 5)}
    noop_changes = [
        (1, "delete", 0),
        (2, "update", 100, ""),
        (4, "insert", 200, "Taken"),
        (5, "update", 7, "None"),
    ]
    assert (
        rows_read(
            lambda: process_changes(
                *((key, "update", key, "New") for key in updates), *noop_changes
            )
        )
        < 100
    )
    assert (
        not feed.warehouse.has_written(USER_ENTRIES)
        and feed.warehouse.read(ENTRY_REVISIONS).count() == 2 + 4
    )
    assert feed.warehouse.read(INVALID_CHANGES).count() == 1
    expected = [entry for entry in (initial_entries | updates).items() if entry[0]]
    assert_rows_equal(
        read_current_entries(feed.warehouse).select("id", "name"), expected
    )

    monkeypatch.setattr(entry_jobs, "FOLDED_AT_SHARE", 0)
    process_changes((6, "insert", 0, "Back"))
    assert not feed.warehouse.folders(ENTRY_REVISIONS)
    assert_rows_equal(
        feed.warehouse.read(USER_ENTRIES).select("id", "name"), [*expected, (0, "Back")]
    )
