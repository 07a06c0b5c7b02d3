"""Table definitions shared across jobs. Input schemas are always declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition. Derived Parquet tables may omit `schema` to use that of the DataFrame being written."""

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    # 0 lets Spark determine the file size.
    rows_per_file: int = 0
    # Whether the rows to write are preformatted chunks of file text, already in output order.
    in_pieces: bool = False
    # A low-cardinality SQL expression. Rows are partitioned by its value, as if it were a column named `block`.
    block: str | None = None
    # Additional options for Spark's DataFrameWriter.
    options: tuple[tuple[str, object], ...] = ()

    @cached_property
    def fields(self) -> StructType:
        """The declared schema as a `StructType`."""
        return StructType.fromDDL(self.schema)


SOURCE_PARTITION_COLUMNS = ("source_id",)
BLOCK_COLUMN = "block"

# Mart files are sorted by five-year range, then by name. A filter on either column skips most row groups using
# min/max statistics, and a Bloom filter prunes the remaining ones that do not contain the requested name.
MART_SORT_ORDER = ("year DIV 5", "name")
MART_WRITE_OPTIONS = (
    ("parquet.block.size", 16 * 1024 * 1024),
    ("parquet.bloom.filter.enabled#name", True),
    ("parquet.bloom.filter.adaptive.enabled", True),
)


def entry_block_expr(id_column: str) -> str:
    """Return a SQL expression that buckets ids into blocks by range, since most changes affect recent entries."""
    return f"int(pmod({id_column} DIV 65536, 1024))"


COUNTRIES = Table(
    "countries",
    "country_id bigint, name string, iso_alpha2 string, iso_alpha3 string, subdivision_code string,"
    " population bigint",
)
GENDERS = Table("genders", "gender_id bigint, code string, label string")
SOURCE_MANIFEST = Table(
    "source_manifest",
    "source_id string, kind string, iso_alpha2 string, subdivision_code string, reader string,"
    " staging string, file_pattern string, filename_date_re string, max_rejected_pct int,"
    " expected_columns array<string>, versions array<struct<version: string, first_year: int,"
    " last_year: int, sheets: array<string>, skip_rows: int, notes_before_header: boolean,"
    " name_column: string, sex: string, value_meaning: string, year: int, members: string,"
    " headers: struct<name: string, sex: string, count: string, rank: string, year: string, label: string>>>",
)
RELEASE_FILES = Table(
    "release_files", "path string, content binary, modified_at timestamp"
)
SCRAPE_TARGETS = Table(
    "scrape_targets",
    "target_id bigint, source_id string, page_type string, url string, origin_tag string, stop_name string",
)
WIKI_PAGES = Table("wiki_pages", "url string, html string")
RAW_FORENAMES = Table(
    "raw_forenames",
    "source_id string, name string, sex string, count string, rank string, year string,"
    " file_log_id bigint, loaded_at timestamp",
    SOURCE_PARTITION_COLUMNS,
)
RAW_SURNAMES = Table(
    "raw_surnames",
    "source_id string, name string, count string, rank string, year string, origin string,"
    " file_log_id bigint, loaded_at timestamp",
    SOURCE_PARTITION_COLUMNS,
)
FILE_LOG = Table(
    "file_log",
    "id bigint, source_id string, filename string, file_hash string, file_size_bytes bigint,"
    " status string, row_count bigint, error_message string, forced boolean, started_at timestamp,"
    " completed_at timestamp",
)
USER_ENTRIES = Table(
    "user_entries",
    "id bigint, name string, name_type string, country_code string, gender_code string, year date,"
    " count bigint, notes string",
    block=entry_block_expr("id"),
)
ENTRY_CHANGES = Table(
    "entry_changes",
    "change_id bigint, op string, entry_id bigint, name string, name_type string, country_code string,"
    " gender_code string, year int, count bigint, notes string, requested_at timestamp",
)
NAME_REQUESTS = Table(
    "name_requests",
    "request_id bigint, endpoint string, search_text string, country_code string, gender_code string",
)
CHART_REQUESTS = Table(
    "chart_requests",
    "request_id bigint, dataset string, measures array<struct<label: string, aggregate: string, column_name: string>>,"
    " dimensions array<string>, filters array<struct<column_name: string, op: string, operands: array<string>>>,"
    " descending boolean, row_limit int",
)
NAME_SKETCHES = Table(
    "name_sketches", "kind string, country_id bigint, year int, sketch binary"
)


@dataclass(frozen=True)
class NameKind:
    """Forenames or surnames. Both pass through the same pipeline layers, but only forenames have a gender."""

    name: str
    gendered: bool
    raw: Table

    @property
    def series(self) -> tuple[str, ...]:
        """The columns that identify a time series of yearly rankings."""
        return ("gender_id", "country_id") if self.gendered else ("country_id",)

    @property
    def group(self) -> tuple[str, ...]:
        """The grouping columns within which names are ranked."""
        return (*self.series, "year")

    @property
    def group_label(self) -> str:
        """A SQL expression that concatenates a row's `group` columns into a label."""
        return f"concat_ws('/', {', '.join(self.group)})"

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key of the fact table."""
        return ("name", *self.group)

    @property
    def quarantine(self) -> Table:
        """The table of raw rows that failed staging validation."""
        return Table(
            f"rejected_{self.name}s",
            f"{self.raw.schema}, rejection_reason string",
            SOURCE_PARTITION_COLUMNS,
        )

    @property
    def streamed(self) -> Table:
        """The table of merged per-source counts that the streaming job uses to update the marts incrementally."""
        gender_ddl = "gender_code string, gender_id bigint, " if self.gendered else ""
        schema = f"source_id string, name string, {gender_ddl}country_id bigint, year int, count bigint"
        return Table(f"streamed_{self.name}_counts", schema, sort_by=("year",))

    @property
    def facts(self) -> Table:
        """The fact table of published name counts."""
        return self._mart(f"{self.name}s", "count bigint")

    @property
    def rankings(self) -> Table:
        """The table of published facts with their rank and share of the yearly total."""
        return self._mart(
            f"{self.name}_rankings", "count bigint, rank int, pct_of_year_total double"
        )

    def _mart(self, name: str, measures_ddl: str) -> Table:
        ids_ddl = ", ".join(f"{column} bigint" for column in self.series)
        schema = f"name string, {ids_ddl}, year int, {measures_ddl}"
        return Table(
            name, schema, ("country_id",), MART_SORT_ORDER, options=MART_WRITE_OPTIONS
        )


FORENAMES = NameKind("forename", gendered=True, raw=RAW_FORENAMES)
SURNAMES = NameKind("surname", gendered=False, raw=RAW_SURNAMES)
NAME_KINDS = (FORENAMES, SURNAMES)
