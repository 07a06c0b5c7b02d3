"""Dashboard dataset definitions, their dimensions and measures, and the jobs that refresh and query them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from onomast.jobs.marts import ensure_marts
from onomast.operators import coverage, monitoring, popularity, trends
from onomast.operators.chart_cells import ChartDataset
from onomast.operators.chart_requests import answer_chart_requests
from onomast.operators.metrics import Metrics
from onomast.session import run_in_parallel, scratch_scope
from onomast.tables import FORENAMES, NAME_KINDS, SURNAMES, Table
from onomast.views import MaterializedViews, WarehouseViews, union_by_kind
from onomast.warehouse import Warehouse

CHART_RESPONSES = Table("chart_answers")


@dataclass(frozen=True)
class Dataset:
    """A dashboard dataset, defined by the function that derives it and by its dimensions and measures."""

    name: str
    derive: Callable[[WarehouseViews], DataFrame]
    metrics: Metrics

    @property
    def table(self) -> Table:
        """The table that the dataset is written to on refresh."""
        return Table(f"dashboards/{self.name}")

    def rows(self, views: WarehouseViews) -> DataFrame:
        """Read the materialized dataset, or compute it on the fly if it has never been refreshed."""
        return (
            views.read(self.table)
            if views.warehouse.has_written(self.table)
            else self.derive(views)
        )


def _make_dataset(
    name: str,
    derive: Callable[[WarehouseViews], DataFrame],
    dimensions: str,
    **measures: str,
) -> Dataset:
    return Dataset(name, derive, Metrics(tuple(dimensions.split()), measures))


_DATASETS = (
    _make_dataset(
        "latest_forename_rankings",
        lambda views: popularity.ranking_report(
            views.latest_rankings(FORENAMES), FORENAMES, views.dimensions
        ),
        "name country country_code gender year",
        total_births="sum(count)",
        avg_rank="avg(rank)",
        avg_pct_of_year="avg(pct_of_year_total)",
    ),
    _make_dataset(
        "latest_surname_rankings",
        lambda views: popularity.ranking_report(
            views.latest_rankings(SURNAMES), SURNAMES, views.dimensions
        ),
        "name country country_code year",
        total_count="sum(count)",
        avg_rank="avg(rank)",
        avg_pct_of_year="avg(pct_of_year_total)",
    ),
    _make_dataset(
        "forenames_per_capita",
        lambda views: trends.per_capita(
            views.facts(FORENAMES), FORENAMES, views.dimensions
        ),
        "name country country_code gender year",
        total_births="sum(count)",
        unique_names="count(DISTINCT name)",
    ),
    _make_dataset(
        "surnames_per_capita",
        lambda views: trends.per_capita(
            views.facts(SURNAMES), SURNAMES, views.dimensions
        ),
        "name country country_code year",
        total_count="sum(count)",
        unique_names="count(DISTINCT name)",
    ),
    _make_dataset(
        "forenames_by_country",
        lambda views: coverage.volume_by_country(
            views.facts(FORENAMES), views.dimensions
        ),
        "country gender",
        rows="sum(row_count)",
        unique_names="sum(unique_names)",
        total_births="sum(total_births)",
    ),
    _make_dataset(
        "year_coverage",
        lambda views: union_by_kind(
            lambda kind: coverage.coverage_from_stats(
                views.year_figures(kind), views.dimensions
            )
        ),
        "kind country year",
        rows="sum(row_count)",
    ),
    _make_dataset(
        "table_row_counts",
        lambda views: monitoring.table_sizes(
            views.raw_rows(),
            {kind.facts.name: views.facts(kind) for kind in NAME_KINDS},
            views.manifest,
        ),
        "layer source",
        row_count="max(row_count)",
    ),
    _make_dataset(
        "name_diversity",
        lambda views: trends.diversity(views.facts(FORENAMES), views.dimensions),
        "country country_code gender year",
        unique_names="max(unique_names)",
        unique_names_per_m="max(unique_names_per_m)",
        total_births="sum(total_births)",
        top10_concentration_pct="avg(top10_concentration_pct)",
    ),
    _make_dataset(
        "gender_neutral_names",
        lambda views: popularity.gender_neutral(
            views.latest_facts(FORENAMES), views.dimensions
        ),
        "name country country_code",
        male_count="sum(male_count)",
        female_count="sum(female_count)",
        total_count="sum(total_count)",
        pct_of_births="avg(pct_of_births)",
        balance_pct="avg(balance_pct)",
    ),
    _make_dataset(
        "cross_country_names",
        lambda views: popularity.cross_country(
            views.rankings(FORENAMES), views.dimensions
        ),
        "name gender",
        avg_pct_of_births="max(avg_pct_of_births)",
    ),
    _make_dataset(
        "country_signature_names",
        lambda views: popularity.signature_names(
            views.latest_rankings(FORENAMES), views.dimensions
        ),
        "name country country_code gender",
        local_pct="max(local_pct)",
        global_avg_pct="max(global_avg_pct)",
        distinctiveness="max(distinctiveness_ratio)",
    ),
    _make_dataset(
        "biggest_movers",
        lambda views: trends.biggest_movers(
            views.rankings(FORENAMES), views.dimensions
        ),
        "name country country_code gender year",
        max_rank_change="max(abs_rank_change)",
        avg_rank_change="avg(rank_change)",
        total_births="sum(count)",
    ),
    _make_dataset(
        "letter_distribution",
        lambda views: popularity.letter_distribution(
            views.latest_facts(FORENAMES), views.dimensions
        ),
        "country country_code first_letter",
        letter_count="sum(letter_count)",
        avg_letter_pct="avg(letter_pct)",
    ),
    _make_dataset(
        "source_scorecard",
        lambda views: monitoring.scorecard(
            views.raw_rows(), views.file_log(), views.manifest
        ),
        "source_id last_run_at",
        row_count="max(row_count)",
        successes="sum(ingest_success_count)",
        failures="sum(ingest_fail_count)",
        last_success_rows="max(last_success_rows)",
    ),
    _make_dataset(
        "rejected_row_summary",
        lambda views: monitoring.rejection_summary(
            views.rejected_rows(), views.file_log()
        ),
        "source_id filename rejection_reason",
        rejected_count="sum(rejected_count)",
    ),
    _make_dataset(
        "forename_share_history",
        lambda views: trends.share_history(
            views.facts(FORENAMES), views.dimensions, views.year_figures(FORENAMES)
        ),
        "name country country_code gender year",
        total_births="sum(count)",
        pct_of_births="avg(pct_of_year_total)",
    ),
    _make_dataset(
        "top_name_share",
        lambda views: trends.top_name_share(
            views.facts(FORENAMES), views.dimensions, views.year_figures(FORENAMES)
        ),
        "top_name country country_code gender year",
        top_name_pct="avg(top_name_pct)",
    ),
)
DATASETS = {dataset.name: dataset for dataset in _DATASETS}


def refresh_dashboards(warehouse: Warehouse, now: datetime) -> dict[str, DataFrame]:
    """Materialize and return all datasets from a single snapshot of the marts, building the marts first if missing."""
    ensure_marts(warehouse, now)
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        views = MaterializedViews(txn, now)

        def write_dataset(dataset: Dataset) -> DataFrame:
            return txn.replace(dataset.table, dataset.derive(views))

        return dict(
            zip(
                DATASETS,
                run_in_parallel(
                    warehouse.spark,
                    *(partial(write_dataset, dataset) for dataset in _DATASETS),
                ),
            )
        )


def process_chart_requests(
    warehouse: Warehouse, requests_df: DataFrame, now: datetime
) -> DataFrame:
    """Run chart requests against the materialized datasets and store the results, refreshing first if any is missing."""
    if not all(warehouse.has_written(dataset.table) for dataset in _DATASETS):
        refresh_dashboards(warehouse, now)
    datasets = {
        ds.name: ChartDataset(warehouse.read(ds.table), ds.metrics.dimensions)
        for ds in _DATASETS
    }
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        return txn.replace(
            CHART_RESPONSES, answer_chart_requests(requests_df, datasets)
        )
