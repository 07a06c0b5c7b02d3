"""Lazy DataFrame views of the warehouse layers, from raw tables to rankings."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast import tables
from onomast.manifest import Manifest
from onomast.operators.dimensions import Dimensions
from onomast.operators.facts import (
    build_facts,
    build_latest_facts,
    conform,
    map_sources_to_countries,
)
from onomast.operators.frames import is_small, union_all
from onomast.operators.gate import latest_batches
from onomast.operators.rankings import find_latest_years, rank_facts, year_figures
from onomast.operators.staging import Staging
from onomast.session import run_in_parallel, materialize
from onomast.tables import NAME_KINDS, NameKind, Table
from onomast.warehouse import RowFilter, Warehouse


class WarehouseViews:
    """Views over a warehouse, using `now` as the reference time.

    Facts and rankings are read from the published marts, or computed from the raw tables if the marts
    are unpublished. Views passed in `staged` are reused as is and must cover all sources of their kind.
    """

    def __init__(
        self, warehouse: Warehouse, now: datetime, staged: Iterable[Staging] = ()
    ):
        self.warehouse = warehouse
        self.now = now
        self._staged = {staging.kind: staging for staging in staged}

    def read(self, table: Table) -> DataFrame:
        """Read a required table, raising FileNotFoundError if it is missing."""
        if not self.warehouse.folders(table):
            raise FileNotFoundError(
                f"There is no table {table.name} in {self.warehouse.root}"
            )
        return self.warehouse.read(table)

    @cached_property
    def manifest(self) -> Manifest:
        """The manifest of all sources."""
        return Manifest.load(self.read(tables.SOURCE_MANIFEST))

    @cached_property
    def dimensions(self) -> Dimensions:
        """The country and gender dimensions."""
        return Dimensions(self.read(tables.COUNTRIES), self.read(tables.GENDERS))

    def file_log(self) -> DataFrame:
        """Return the file load log, which is empty before the first load."""
        return self.warehouse.read(tables.FILE_LOG)

    def raw_rows(self) -> DataFrame:
        """Return the union of both raw tables, which is empty before the first load."""
        return union_all(self.warehouse.read(kind.raw) for kind in NAME_KINDS)

    def staging(self, kind: NameKind, sources: Manifest | None = None) -> Staging:
        """Return the staging views for one raw table, optionally restricted to `sources`."""
        staging = self._staged.get(kind) or Staging(
            self.warehouse.read(kind.raw), kind, self.manifest, self.now.year
        )
        return staging if sources is None else staging.restricted_to(sources)

    def rejected_rows(self) -> DataFrame:
        """Return the rows from both raw tables that fail staging validation."""
        return union_all(self.staging(kind).rejected for kind in NAME_KINDS)

    def rejected_lately(self, sources: Manifest) -> DataFrame:
        """Return `rejected_rows` covering at least the latest batch of each of `sources`.

        If the file IDs of those batches fit in a broadcast, other rows are filtered out before validation.
        """
        latest_files_df = materialize(
            latest_batches(self.file_log(), sources).selectExpr("id AS file_log_id")
        )

        def get_rejected_rows(kind: NameKind) -> DataFrame:
            raw_df = self.warehouse.read(kind.raw)
            if is_small(latest_files_df):
                raw_df = raw_df.join(
                    F.broadcast(latest_files_df), "file_log_id", "left_semi"
                )
            return (
                Staging(raw_df, kind, self.manifest, self.now.year)
                .restricted_to(sources)
                .rejected
            )

        return union_all(map(get_rejected_rows, NAME_KINDS))

    def sources_of(self, countries_df: DataFrame) -> Manifest:
        """Return the sources that map to the given country dimension rows."""
        source_countries_df = map_sources_to_countries(self.manifest, countries_df)
        return self.manifest.only(RowFilter.of(source_countries_df, "source_id").values)

    def facts(
        self,
        kind: NameKind,
        country: str | None = None,
        years: Collection[int] | None = None,
    ) -> DataFrame:
        """Return name counts by country, year and, for forenames, gender.

        The optional `country` code and `years` filters are pushed down to the scan.
        """
        if self.warehouse.has_written(kind.facts):
            return self._published(kind.facts, country, years)
        staging = self._staging_of(kind, country)
        if years is None:
            return build_facts(staging, self.dimensions)
        # Repeat the predicate on the facts so the optimizer can prune a caller's filter on the same years.
        return build_facts(staging.in_years(years), self.dimensions).where(
            F.col("year").isin(*years)
        )

    def latest_facts(self, kind: NameKind, country: str | None = None) -> DataFrame:
        """Return `facts` for the latest year of each country and gender.

        The latest years are looked up first to avoid shuffling rows from earlier years.
        """
        if not self.warehouse.has_written(kind.facts):
            return build_latest_facts(self._staging_of(kind, country), self.dimensions)
        years, is_latest = self._latest_years(self.facts(kind, country), kind)
        return self.facts(kind, country, years).where(is_latest)

    def year_figures(self, kind: NameKind) -> DataFrame:
        """Return the number of `facts` rows and their total and maximum count per group."""
        return year_figures(self.facts(kind), kind)

    def stored_facts(self, kind: NameKind) -> DataFrame:
        """Return `facts` for repeated reads, materializing them if they are unpublished."""
        return (
            self.facts(kind)
            if self.warehouse.has_written(kind.facts)
            else materialize(self.facts(kind))
        )

    def fact_keys(self, kind: NameKind) -> DataFrame:
        """Return the natural key of every fact. The result may contain duplicates."""
        staging = self.staging(kind)
        if self.warehouse.has_written(kind.facts) or not staging.keeps_largest:
            return self.facts(kind).select(*kind.key)
        return conform(
            staging.accepted, kind, staging.manifest, self.dimensions
        ).select(*kind.key)

    def rankings(
        self,
        kind: NameKind,
        country: str | None = None,
        years: Collection[int] | None = None,
        max_rank: int | None = None,
    ) -> DataFrame:
        """Return `facts` with rank and share, optionally limited to `max_rank`."""
        if not self.warehouse.has_written(kind.rankings):
            return rank_facts(self.facts(kind, country, years), kind, max_rank)
        rankings_df = self._published(kind.rankings, country, years)
        return (
            rankings_df
            if max_rank is None
            else rankings_df.where(F.col("rank") <= max_rank)
        )

    def latest_rankings(
        self, kind: NameKind, country: str | None = None, max_rank: int | None = None
    ) -> DataFrame:
        """Return `rankings` for the latest year of each country and gender."""
        if not self.warehouse.has_written(kind.rankings):
            return rank_facts(self.latest_facts(kind, country), kind, max_rank)
        years, is_latest = self._latest_years(self.rankings(kind, country), kind)
        return self.rankings(kind, country, years, max_rank).where(is_latest)

    def _latest_years(self, df: DataFrame, kind: NameKind) -> tuple[list[int], Column]:
        return find_latest_years(df, kind)

    def _staging_of(self, kind: NameKind, country: str | None) -> Staging:
        return self.staging(
            kind,
            (
                self.sources_of(self.dimensions.countries_with(country))
                if country
                else None
            ),
        )

    def _published(
        self, table: Table, country: str | None, years: Collection[int] | None
    ) -> DataFrame:
        df = self.warehouse.read(table)
        if country:
            df = df.where(
                RowFilter.of(
                    self.dimensions.countries_with(country), "country_id"
                ).condition
            )
        return df if years is None else df.where(F.col("year").isin(*years))


class MaterializedViews(WarehouseViews):
    """Views for running many reports against one snapshot of the marts.

    Each kind's facts are scanned once to materialize `year_figures`, which are reused to find the latest years.
    """

    def __init__(self, warehouse: Warehouse, now: datetime):
        super().__init__(warehouse, now)
        scans = (
            partial(materialize, year_figures(self.facts(kind), kind))
            for kind in NAME_KINDS
        )
        self._figures = dict(
            zip(
                (kind.name for kind in NAME_KINDS),
                run_in_parallel(warehouse.spark, *scans),
            )
        )

    def year_figures(self, kind: NameKind) -> DataFrame:
        """Return the materialized yearly aggregates."""
        return self._figures[kind.name]

    def _latest_years(self, df: DataFrame, kind: NameKind) -> tuple[list[int], Column]:
        return find_latest_years(self.year_figures(kind), kind)


def union_by_kind(build: Callable[[NameKind], DataFrame]) -> DataFrame:
    """Union the results of `build` for forenames and surnames, adding a leading `kind` column."""
    return union_all(
        build(kind).select(F.lit(kind.name).alias("kind"), "*") for kind in NAME_KINDS
    )
