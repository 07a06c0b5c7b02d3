"""Plans that serve chart requests from the dashboard datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onomast.jobs.dashboards import DATASETS, process_chart_requests
from onomast.operators.frames import union_all
from onomast.plans.context import open_read_views, open_write_views
from onomast.tables import CHART_REQUESTS

# Default group-by dimensions for a chart. Any that its dataset lacks are skipped.
USUAL_DIMENSIONS = ("country", "gender", "year")


def dataset_metrics(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Process all chart requests: sums, means, maxima and distinct counts of any dataset, filtered and grouped."""
    views = open_write_views(spark, data_dir, out)
    return process_chart_requests(
        views.warehouse, views.read(CHART_REQUESTS), views.now
    )


def single_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "forenames_per_capita",
    measures: Sequence[str] | None = None,
    by: Sequence[str] | None = None,
    where: Mapping[str, object] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Compute the declared measures of one dashboard dataset, filtered and grouped by its dimensions."""
    if dataset not in DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset}; choose from {', '.join(DATASETS)}"
        )
    dataset_spec = DATASETS[dataset]
    if by is None:
        by = [
            name for name in USUAL_DIMENSIONS if name in dataset_spec.metrics.dimensions
        ]
    return dataset_spec.metrics.answer(
        dataset_spec.rows(open_read_views(spark, data_dir)), measures, by, where, limit
    )


def volume_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the validation dashboard's bar charts: raw rows by source, and facts by country and gender."""
    query_chart = partial(single_chart, spark, data_dir)
    source_counts = query_chart(
        dataset="table_row_counts", by=["source"], where={"layer": "raw"}
    )
    country_counts = query_chart(
        dataset="forenames_by_country", measures=["rows"], by=["country", "gender"]
    )
    return union_all(
        [
            country_counts.selectExpr(
                "'forename_facts' AS chart",
                "country AS bar",
                "gender AS series",
                "rows AS value",
            ),
            source_counts.selectExpr(
                "'raw_rows' AS chart", "source AS bar", "row_count AS value"
            ),
        ]
    )
