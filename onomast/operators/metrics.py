"""Chart queries: named measures of a dataset, filtered and grouped by its declared dimensions."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARISONS = {
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Metrics:
    """Metric definitions for a dataset: `dimensions` are columns, and `measures` map names to SQL aggregates."""

    dimensions: tuple[str, ...]
    measures: dict[str, str]

    def answer(
        self,
        rows: DataFrame,
        measures: Sequence[str] | None = None,
        by: Sequence[str] = (),
        where: Mapping[str, object] | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Compute the named `measures` (all by default), grouped by the dimensions in `by`.

        `where` maps each column to a value, a list of values, or comparisons such as `{"<=": 10}`. With a
        `limit`, only the top groups by the first measure are returned.
        """
        measures, where = list(measures or self.measures), where or {}
        _require_known("measure", measures, self.measures)
        _require_known("dimension", by, self.dimensions)
        _require_known("column", where, rows.columns)
        for column, condition in where.items():
            if isinstance(condition, Mapping):
                _require_known("comparison", condition, COMPARISONS)
                for op, operand in condition.items():
                    rows = rows.where(COMPARISONS[op](F.col(column), operand))
            else:
                rows = rows.where(F.col(column).isin(condition))
        aggregated = rows.groupBy(*by).agg(
            *(F.expr(self.measures[name]).alias(name) for name in measures)
        )
        return (
            aggregated
            if limit is None
            else aggregated.orderBy(F.desc(measures[0]), *by).limit(limit)
        )


def _require_known(
    label: str, requested: Collection[str], allowed: Collection[str]
) -> None:
    if unknown := [name for name in requested if name not in allowed]:
        raise ValueError(
            f"Unknown {label} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
