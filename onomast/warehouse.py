"""Atomic commits over plain Spark output folders.

Overwriting a folder exposes partial writes and loses the old rows if the job fails. Instead, every write
goes to a new folder, and a small versioned JSON manifest lists the active folders. Writing the next
manifest commits all of a job's tables atomically. Nothing is modified in place or deleted. A
warehouse supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import copy
import dataclasses
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.folders import Folder
from onomast.tables import BLOCK_COLUMN, Table

# CSV options that round-trip quotes, backslashes, line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would cause a NUL before a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable across tasks, so cap their size.
    "maxRecordsPerFile": "1000000",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS, "json": {}}


@dataclass(frozen=True)
class RowFilter:
    """An IN filter matching `column`, a non-null column or SQL expression, against a short list of `values`."""

    column: str
    values: list

    @classmethod
    def of(cls, df: DataFrame, column: str) -> RowFilter:
        """Build a filter from the distinct values of `column`, which must be low-cardinality (e.g. source or year)."""
        return cls(
            column,
            sorted(value for (value,) in df.selectExpr(column).distinct().collect()),
        )

    @property
    def condition(self) -> Column:
        """The filter predicate as a boolean column."""
        return F.expr(self.column).isin(self.values)


@dataclass(frozen=True)
class TablePart:
    """One data folder of a table. `holds` and `replaced` map columns to their stored and masked values.

    `base` is the table's base path if a job wrote this part, or None for an input table.
    """

    path: str
    base: str | None = None
    holds: dict[str, list] = field(default_factory=dict)
    replaced: dict[str, list] = field(default_factory=dict)

    def may_hold(self, row_filter: RowFilter) -> bool:
        """Return False if this part is known to have no active rows matching `row_filter`."""
        candidates = set(row_filter.values).difference(
            self.replaced.get(row_filter.column, ())
        )
        return not candidates.isdisjoint(self.holds.get(row_filter.column, candidates))

    def without(self, row_filter: RowFilter) -> TablePart | None:
        """Return a copy that masks rows matching `row_filter`, or None if the part is known to have no others."""
        replaced = {*self.replaced.get(row_filter.column, ()), *row_filter.values}
        if row_filter.column in self.holds:
            if replaced.issuperset(self.holds[row_filter.column]):
                return None
            replaced.intersection_update(self.holds[row_filter.column])
        masks = {row_filter.column: sorted(replaced)} if replaced else {}
        return dataclasses.replace(self, replaced=self.replaced | masks)


@dataclass
class WarehouseManifest:
    """Metadata for one commit: the parts of each written table and the last batch ID of each stream."""

    inputs: str
    version: int = 0
    tables: dict[str, list[TablePart]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, content: bytes) -> WarehouseManifest:
        """Deserialize a manifest from JSON."""
        payload = json.loads(content)
        tables = {
            name: [TablePart(**part) for part in parts]
            for name, parts in payload.pop("tables").items()
        }
        return cls(tables=tables, **payload)


class Warehouse:
    """A snapshot of the tables under `root`, as of when this instance was opened or last committed.

    A table that was never written is read in place from `<inputs>/<table>.parquet`. A plain folder of
    input tables is therefore a valid warehouse, and initializing a new one from it copies no data.
    """

    def __init__(self, spark: SparkSession, root: str, start_from: str | None = None):
        """Open `root`, starting from the tables of `start_from` if it has no commits yet."""
        self.spark = spark
        self._folder = Folder(spark, root)
        if manifest_json := self._folder.read_last("_published/*.json"):
            self._listing = WarehouseManifest.parse(manifest_json)
        elif start_from:
            self._listing = dataclasses.replace(
                Warehouse(spark, start_from)._listing, batches={}
            )
        else:
            self._listing = WarehouseManifest(inputs=self.root)

    @property
    def root(self) -> str:
        """The fully qualified URI of the warehouse folder."""
        return self._folder.uri

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._listing.version

    def has_written(self, table: Table) -> bool:
        """Return whether any job has committed `table`."""
        return table.name in self._listing.tables

    def last_batch(self, stream: str) -> int:
        """Return the last committed micro-batch ID of `stream`, or -1 if there is none."""
        return self._listing.batches.get(stream, -1)

    def folders(self, table: Table) -> list[str]:
        """List the active data folders of `table`."""
        return [part.path for part in self._parts(table)]

    def retired_folders(self) -> list[str]:
        """List the unreferenced folders of committed tables, whether superseded or orphaned by failed jobs.

        They are safe to delete while no job is writing, unless they are still used by a reader of an older
        snapshot or by a warehouse initialized from this one.
        """
        unreferenced = []
        for name, parts in sorted(self._listing.tables.items()):
            active_folders = {part.path.rpartition("/")[2] for part in parts}
            all_folders = self._folder.names(f"{name}/write=*")
            unreferenced += [
                f"{self.root}/{name}/{folder}"
                for folder in all_folders
                if folder not in active_folders
            ]
        return unreferenced

    def read(self, table: Table, row_filter: RowFilter | None = None) -> DataFrame:
        """Read the active rows of `table` (empty if it does not exist). `row_filter` filters rows and prunes folders."""
        parts = [
            part
            for part in self._parts(table)
            if row_filter is None or part.may_hold(row_filter)
        ]
        return self._scan_all(table, parts, row_filter)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none if the block raises."""
        manifest = copy.deepcopy(self._listing)
        yield Transaction(self.spark, self._folder, manifest)
        if manifest != self._listing:
            self._publish(dataclasses.replace(manifest, version=manifest.version + 1))

    def _publish(self, manifest: WarehouseManifest) -> None:
        content = json.dumps(dataclasses.asdict(manifest), indent=1).encode()
        if not self._folder.write_new(
            f"_published/{manifest.version:012d}.json", content
        ):
            raise RuntimeError(
                f"Another job has published to {self.root}; open it again and repeat the job"
            )
        self._listing = manifest

    def _parts(self, table: Table) -> list[TablePart]:
        if self.has_written(table):
            return self._listing.tables[table.name]
        input_folder = Folder(self.spark, self._listing.inputs)
        name = f"{table.name}.{table.format}"
        return (
            [TablePart(f"{input_folder.uri}/{name}")] if input_folder.has(name) else []
        )

    def _scan_all(
        self, table: Table, parts: list[TablePart], row_filter: RowFilter | None = None
    ) -> DataFrame:
        scan_groups = defaultdict(list)
        for part in parts:
            scan_groups[part.base, json.dumps(part.replaced, sort_keys=True)].append(
                part
            )
        if not scan_groups:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return reduce(
            DataFrame.unionByName,
            (self._scan(table, group, row_filter) for group in scan_groups.values()),
        )

    def _scan(
        self, table: Table, parts: list[TablePart], row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Read `parts` in a single scan. They must share the same `base` and `replaced` values."""
        reader = self.spark.read.format(table.format).options(
            **FORMAT_OPTIONS[table.format]
        )
        partitioned = table.partition_by or table.block
        base_path = parts[0].base
        if partitioned and base_path:
            reader = reader.option("basePath", base_path)
        schema = f"{table.schema}, {BLOCK_COLUMN} int" if table.block else table.schema
        df = reader.load([part.path for part in parts], schema=schema)
        if table.block and not base_path:
            df = df.withColumn(BLOCK_COLUMN, F.expr(table.block))
        for column, values in parts[0].replaced.items():
            df = df.where(~RowFilter(column, values).condition)
        if row_filter:
            df = df.where(row_filter.condition)
        return df.select(*table.fields.names) if partitioned else df


class Transaction(Warehouse):
    """A warehouse whose reads see its own uncommitted writes. Multiple threads may write concurrently."""

    def __init__(
        self, spark: SparkSession, folder: Folder, manifest: WarehouseManifest
    ):
        self.spark = spark
        self._folder = folder
        self._listing = manifest
        self.written: dict[str, Table] = {}
        self._lock = threading.Lock()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield this transaction, so nested jobs commit as part of it."""
        yield self

    def replace(
        self, table: Table, df: DataFrame, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Overwrite `table`, or only its rows matching `row_filter`, with `df`. Return the written rows."""
        part = self._write(table, df)
        self._add(table, part, row_filter, replacing=True)
        return (
            self._scan(table, [part])
            if table.schema
            else self.spark.read.schema(df.schema).parquet(part.path)
        )

    def replace_present(
        self, table: Table, df: DataFrame, column: str
    ) -> tuple[DataFrame, RowFilter]:
        """Overwrite only rows whose `column` value occurs in `df`. Return the written rows and the filter used."""
        part = self._write(table, df)
        written_df = self._scan(table, [part])
        row_filter = RowFilter.of(written_df, column)
        self._add(table, part, row_filter, replacing=True)
        return written_df, row_filter

    def append(
        self, table: Table, df: DataFrame, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Append `df` and return the written rows. All rows must match `row_filter`, if given."""
        part = self._write(table, df)
        self._add(table, part, row_filter, replacing=False)
        return self._scan(table, [part])

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        changed_df: DataFrame,
        key_cols: Sequence[str],
        row_filter: RowFilter,
    ) -> None:
        """Replace rows whose key occurs in `changed_df` with `df`, rewriting only the rows matching `row_filter`.

        The filter must cover all affected rows. Keys are compared with null-safe equality.
        """
        if row_filter.values:
            target_df = self.read(table, row_filter)
            keys_df = changed_df.select(*key_cols)
            unchanged_df = target_df.join(
                keys_df,
                [target_df[col].eqNullSafe(keys_df[col]) for col in key_cols],
                "left_anti",
            )
            self.replace(table, unchanged_df.unionByName(df), row_filter)

    def merge_folders(self, table: Table, folders: Collection[str]) -> None:
        """Compact `folders` into one, dropping replaced rows. The table must declare a schema."""
        source_parts = [part for part in self._parts(table) if part.path in folders]
        part = self._write(
            table,
            self._scan_all(table, source_parts).hint("rebalance", *table.partition_by),
        )
        written_df = self._scan(table, [part])
        filter_cols = {col for old in source_parts for col in old.holds | old.replaced}
        column_values = {
            col: RowFilter.of(
                written_df, table.block if col == BLOCK_COLUMN else col
            ).values
            for col in filter_cols
        }
        with self._lock:
            retained_parts = [
                old for old in self._parts(table) if old not in source_parts
            ]
            self._listing.tables[table.name] = [
                *retained_parts,
                dataclasses.replace(part, holds=column_values),
            ]

    def withdraw(self, table: Table, row_filter: RowFilter) -> None:
        """Delete rows matching `row_filter`. This is a metadata-only operation."""
        with self._lock:
            self._listing.tables[table.name] = list(
                filter(None, (old.without(row_filter) for old in self._parts(table)))
            )

    def clear(self, table: Table) -> None:
        """Truncate `table`."""
        self._listing.tables[table.name] = []

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Mark micro-batch `batch_id` of `stream` as fully processed by this transaction."""
        self._listing.batches[stream] = batch_id

    def new_folder(self, name: str) -> str:
        """Generate a unique output path under `name`."""
        return f"{self.root}/{name}/write=v{self._listing.version + 1}-{uuid.uuid4().hex[:12]}"

    def _write(self, table: Table, df: DataFrame) -> TablePart:
        part = TablePart(self.new_folder(table.name), base=f"{self.root}/{table.name}")
        if table.in_pieces:
            df.write.text(part.path, lineSep=" ")
            return part
        if table.schema:
            column_types = {
                column.name: column.dataType.simpleString() for column in table.fields
            }
            df = df.selectExpr(
                *(
                    f"CAST({name} AS {data_type}) AS {name}"
                    for name, data_type in column_types.items()
                )
            )
        partition_cols = table.partition_by
        if table.block:
            df = df.withColumn(BLOCK_COLUMN, F.expr(table.block)).hint(
                "rebalance", BLOCK_COLUMN
            )
            partition_cols = (*partition_cols, BLOCK_COLUMN)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *map(F.expr, table.sort_by))
        writer = df.write.format(table.format).options(
            **FORMAT_OPTIONS[table.format], **dict(table.options)
        )
        if table.rows_per_file:
            writer = writer.option("maxRecordsPerFile", table.rows_per_file)
        writer.partitionBy(*partition_cols).save(part.path)
        return part

    def _add(
        self,
        table: Table,
        part: TablePart,
        row_filter: RowFilter | None,
        replacing: bool,
    ) -> None:
        if row_filter:
            part = dataclasses.replace(
                part, holds={row_filter.column: row_filter.values}
            )
        with self._lock:
            retained_parts = self._parts(table)
            if replacing:
                retained_parts = (
                    filter(None, (old.without(row_filter) for old in retained_parts))
                    if row_filter
                    else ()
                )
            self._listing.tables[table.name] = [*retained_parts, part]
            self.written[table.name] = table
