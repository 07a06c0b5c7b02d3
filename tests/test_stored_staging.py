"""Tests that a full run stages raw rows once and reuses them for data quality checks and marts."""

from onomast.operators.staging import Staging
from onomast.plans import runs
from onomast.tables import FORENAMES, NAME_KINDS
from onomast.warehouse import Warehouse
from tests.builders import NOW, assert_rows_equal


def test_each_raw_table_is_staged_once_for_checks_and_marts(
    spark, make_data, monkeypatch, tmp_path
):
    staged_kinds = []
    typed_values = Staging._typed_values
    monkeypatch.setattr(
        Staging,
        "_typed_values",
        lambda staging: staged_kinds.append(staging.kind.name) or typed_values(staging),
    )
    input_dir = make_data(
        release_files=[("main/yob2020.txt", b"Ann,F,1\nANN,F,4\nBea,F,0", NOW)]
    )
    assert_rows_equal(
        runs.source_run_report(spark, input_dir, out=str(tmp_path)).select(
            "row_count", "check_errors"
        ),
        [(3, 1)],
    )
    assert_rows_equal(
        Warehouse(spark, str(tmp_path)).read(FORENAMES.facts).select("name", "count"),
        [("Ann", 4)],
    )
    assert sorted(staged_kinds) == [kind.name for kind in NAME_KINDS]
