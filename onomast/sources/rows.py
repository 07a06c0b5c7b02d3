"""The common output schema for all file readers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.operators.frames import evaluate_once

ROW_FIELDS = ("name", "sex", "count", "rank", "year")


class RowRule(NamedTuple):
    """A filter condition (`keep`) and the column expressions (`values`) that map records to `ROW_FIELDS`."""

    keep: Column
    values: dict[str, Column]

    def apply(self, records: DataFrame) -> DataFrame:
        """Filter `records` and select `source_id`, `filename` and `ROW_FIELDS` as strings, with empty fields as null."""
        rows = records.where(self.keep).withColumns(self.values)
        return rows.selectExpr(
            "source_id",
            "filename",
            *(f"nullif({field}, '') AS {field}" for field in ROW_FIELDS),
        )


def make_row_rule(condition: Column, **values: Column) -> RowRule:
    """Build a `RowRule` in which omitted fields default to null."""
    return RowRule(
        condition, dict.fromkeys(ROW_FIELDS, F.lit(None).cast("string")) | values
    )


def declared_positions(find_position: Callable[[Column], Column]) -> Column:
    """Return a struct with the position of the header that `layout` declares for each of the `ROW_FIELDS`, or null."""
    return F.struct(
        *(
            find_position(F.col(f"layout.headers.{field}")).alias(field)
            for field in ROW_FIELDS
        )
    )


def find_missing_columns(files: DataFrame) -> DataFrame:
    """Return the `files` whose `positions` lack a declared header, with a comma-separated list of `missing_columns`."""
    missing_headers = (
        F.when(F.col(f"positions.{field}").isNull(), F.col(f"layout.headers.{field}"))
        for field in ROW_FIELDS
    )
    missing_by_file = files.select(
        "source_id",
        "filename",
        F.concat_ws(",", *missing_headers).alias("missing_columns"),
    )
    return evaluate_once(
        missing_by_file, missing_columns=F.col("missing_columns")
    ).where("missing_columns <> ''")
