"""Tests for atomic warehouse commits and scratch storage."""

from types import SimpleNamespace

import pytest

from onomast.session import (
    run_in_parallel,
    materialize,
    materialize_result,
    scratch_path,
)
from onomast.tables import Table
from onomast.warehouse import RowFilter, Warehouse
from tests.builders import assert_rows_equal

ITEMS = Table("items", "source_id string, number int", ("source_id",))
NOTES = Table("notes", "source_id string, number int")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), ITEMS.schema).coalesce(1)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Warehouse(
        spark, str(tmp_path / "warehouse"), start_from=str(tmp_path / "given")
    )


def test_multi_table_transaction_is_atomic(rows, reopen):
    with pytest.raises(ZeroDivisionError), reopen().transaction() as txn:
        txn.replace(ITEMS, rows(("a", 1)))
        raise ZeroDivisionError
    with reopen().transaction() as txn:
        txn.append(ITEMS, rows(("a", 2)))
        txn.replace(NOTES, rows(("b", 3)))
        assert_rows_equal(txn.read(ITEMS), [("a", 2)])
        assert_rows_equal(reopen().read(ITEMS), [])
    assert_rows_equal(
        reopen().read(ITEMS).union(reopen().read(NOTES)), [("a", 2), ("b", 3)]
    )


def test_seed_data_is_read_in_place_and_never_modified(rows, reopen, tmp_path):
    rows(("a", 1), ("007", 2)).write.parquet(str(tmp_path / "given" / "items.parquet"))
    seed_paths = sorted((tmp_path / "given").rglob("*"))
    with reopen().transaction() as txn:
        txn.replace_present(ITEMS, rows(("007", 3), ("x/y z", 4)), "source_id")
    assert_rows_equal(reopen().read(ITEMS), [("a", 1), ("007", 3), ("x/y z", 4)])
    assert sorted((tmp_path / "given").rglob("*")) == seed_paths


def test_filtered_overwrite_can_delete_rows_and_retires_superseded_folders(
    rows, reopen
):
    warehouse = reopen()
    with warehouse.transaction() as txn:
        initial_df = txn.replace(
            ITEMS, rows(("a", 1), ("b", 2)), RowFilter("source_id", ["a", "b"])
        )
    (initial_dir,) = warehouse.folders(ITEMS)
    with warehouse.transaction() as txn:
        txn.replace(ITEMS, rows(), RowFilter("source_id", ["a"]))
    assert_rows_equal(warehouse.read(ITEMS), [("b", 2)])
    with warehouse.transaction() as txn:
        txn.replace(ITEMS, rows(("b", 5)), RowFilter("source_id", ["b"]))
    assert_rows_equal(warehouse.read(ITEMS), [("b", 5)])
    assert warehouse.retired_folders() == [initial_dir]
    assert_rows_equal(initial_df, [("a", 1), ("b", 2)])


def test_concurrent_writer_is_rejected(rows, reopen):
    first_writer, second_writer = reopen(), reopen()
    with first_writer.transaction() as txn:
        txn.append(ITEMS, rows(("a", 1)))
    with pytest.raises(
        RuntimeError, match="Another job"
    ), second_writer.transaction() as txn:
        txn.append(ITEMS, rows(("b", 2)))
    assert_rows_equal(reopen().read(ITEMS), [("a", 1)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_result_removes_only_its_intermediate_files(
    spark, configure, tmp_path
):
    configure({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "not ours").touch()

    def build_result():
        first_df, second_df = run_in_parallel(
            spark,
            lambda: materialize(spark.range(2)),
            lambda: materialize(spark.range(1)),
        )
        return materialize(first_df.union(second_df))

    assert_rows_equal(materialize_result(spark, build_result), [(0,), (0,), (1,)])
    assert sorted(path.name[:4] for path in tmp_path.iterdir()) == ["not ", "rows"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
