"""The source manifest: the publisher, country, format and rules of each source of name data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.operators.frames import is_small
from onomast.tables import NameKind
from onomast.warehouse import RowFilter


@dataclass(frozen=True)
class Source:
    """The source settings that determine a job's query plan."""

    source_id: str
    kind: str
    iso_alpha2: str | None = None
    subdivision_code: str | None = None
    reader: str | None = None
    staging: str | None = None
    file_pattern: str | None = None

    @property
    def place(self) -> str:
        """The subdivision code if there is one, otherwise the ISO country code."""
        return (
            self.iso_alpha2 if self.subdivision_code is None else self.subdivision_code
        )


@dataclass(frozen=True)
class Manifest:
    """A selection of sources, held as Python objects for building query plans and as a DataFrame for joins."""

    sources: tuple[Source, ...]
    table: DataFrame

    @classmethod
    def load(cls, table: DataFrame) -> Manifest:
        """Load all sources from a manifest table."""
        rows = table.select(*(field.name for field in fields(Source))).collect()
        return cls(
            tuple(Source(*row) for row in sorted(rows, key=lambda row: row.source_id)),
            table,
        )

    def __iter__(self) -> Iterator[Source]:
        return iter(self.sources)

    def __len__(self) -> int:
        return len(self.sources)

    def __contains__(self, source: Source) -> bool:
        return source in self.sources

    def __add__(self, other: Manifest) -> Manifest:
        return Manifest(
            tuple(sorted({*self, *other}, key=lambda source: source.source_id)),
            self.table,
        )

    def where(self, predicate: Callable[[Source], object]) -> Manifest:
        """Select the sources that satisfy `predicate`."""
        return Manifest(tuple(filter(predicate, self.sources)), self.table)

    def only(self, source_ids: Iterable[str] | None) -> Manifest:
        """Select sources by id, or all sources if `source_ids` is None. Raises ValueError for unknown ids."""
        if source_ids is None:
            return self
        requested_ids = set(source_ids)
        if unknown_ids := requested_ids.difference(self.ids):
            raise ValueError(f"Unknown sources: {', '.join(sorted(unknown_ids))}")
        return self.where(lambda source: source.source_id in requested_ids)

    def of_kind(self, kind: NameKind) -> Manifest:
        """Select the sources of the given kind: forenames or surnames."""
        return self.where(lambda source: source.kind == kind.name)

    def read_by(self, *readers: str) -> Manifest:
        """Select the sources that use one of the given readers."""
        return self.where(lambda source: source.reader in readers)

    def with_files(self) -> Manifest:
        """Select the sources delivered as files rather than web pages."""
        return self.where(lambda source: source.file_pattern is not None)

    @property
    def ids(self) -> list[str]:
        """The selected source ids, sorted."""
        return [source.source_id for source in self.sources]

    @property
    def scope(self) -> RowFilter:
        """A row filter that restricts a stored table to the selected sources."""
        return RowFilter("source_id", self.ids)

    @cached_property
    def selected(self) -> Column:
        """A predicate for rows of the selected sources. It is pushed down to the scan and prunes partitions."""
        return F.col("source_id").isin(self.ids) if self.sources else F.lit(False)

    def frame(self, *columns: str | Column) -> DataFrame:
        """Return one row per selected source, with `source_id` and the given manifest columns."""
        return self.table.where(self.selected).select("source_id", *columns)

    def broadcast(self, per_source_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame of one small row per source, if the manifest itself is small enough."""
        return F.broadcast(per_source_df) if is_small(self.table) else per_source_df

    def attach(self, df: DataFrame, *columns: str | Column) -> DataFrame:
        """Inner join `df` to the selected sources, adding the given manifest columns."""
        return df.join(self.broadcast(self.frame(*columns)), "source_id")

    def summarize(self, metrics_df: DataFrame, *columns: str | Column) -> DataFrame:
        """Return one row per selected source, left joined to `metrics_df`, which has at most one row per source."""
        return self.frame(*columns).join(
            self.broadcast(metrics_df.where(self.selected)), "source_id", "left"
        )
