"""Tests for compaction, which limits the folder count of streaming tables without changing their rows."""

import pytest
from onomast.tables import BLOCK_COLUMN, Table
from onomast.warehouse import RowFilter, Warehouse
from tests.builders import assert_rows_equal

SCHEMA = "source_id string, number int"


@pytest.mark.parametrize(
    ("table", "column"),
    [
        (Table("plain", SCHEMA), "number % 3"),
        (Table("by_source", SCHEMA, ("source_id",)), "number % 3"),
        (Table("in_blocks", SCHEMA, block="number % 3"), BLOCK_COLUMN),
    ],
)
def test_compaction_drops_replaced_rows_and_preserves_data_skipping(
    spark, tmp_path, table, column
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), SCHEMA).coalesce(1)

    make_df(("a", 0), ("a", 0), ("b", 1)).write.parquet(
        str(tmp_path / f"{table.name}.parquet")
    )
    with Warehouse(spark, str(tmp_path)).transaction() as txn:
        txn.replace(table, make_df(("007", 4)), RowFilter(column, [1]))
        txn.append(table, make_df(("c", 2)), RowFilter(column, [2]))
        txn.merge_folders(table, txn.folders(table)[:2])
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows_equal(warehouse.read(table), [("a", 0), ("a", 0), ("007", 4), ("c", 2)])
    untouched_dir, compacted_dir = warehouse.folders(table)
    assert spark.read.parquet(compacted_dir).count() == 3
    assert all(
        untouched_dir.rpartition("/")[2] in file
        for file in warehouse.read(table, RowFilter(column, [2])).inputFiles()
    )
