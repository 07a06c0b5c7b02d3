"""Parse text and CSV releases from raw bytes using built-in Spark expressions.

Spark's CSV source maps columns by position across files and cannot distinguish a short record from a blank
value. This module resolves columns against each file's own header. All text formats share a single scan of the
files; a `TextFormat` defines which columns to read and how they map to an output row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.text import capitalize_words, decode_utf8, strip
from onomast.manifest import Manifest
from onomast.operators.frames import evaluate_once, repartition_across_cores
from onomast.sources.landing import (
    split_start_offset,
    resolve_layouts,
    content_with_header,
)
from onomast.sources.records import CSV_FIELD, CSV_RECORD
from onomast.sources.rows import (
    ROW_FIELDS,
    RowRule,
    declared_positions,
    find_missing_columns,
    make_row_rule,
)

PLAIN_RECORD = r"[^\n]*+"

# Larger files are split into blocks of complete records so that they can be parsed in parallel.
SMALL_FILE_BYTES = 64 * 1024
BLOCK_RECORDS = 2000

# Default years for the undated surname formats, used unless the layout version sets `year`.
CENSUS_YEAR = 2010
SNAPSHOT_YEAR = 2014

FIELDS = (*ROW_FIELDS, "label")
FROM_LAYOUT = None

T = TypeVar("T")


@dataclass(frozen=True)
class TextFormat:
    """Specification of a publisher's text format.

    `columns` maps each field to its header name, or to FROM_LAYOUT to use the layout version's `name_column`.
    The version's `headers` override both. In a headerless format, fields are read by position without
    trimming, and quotes are treated as ordinary characters.
    """

    columns: dict[str, str | None]
    row: Callable[[], RowRule]
    has_header: bool = True
    strips_header: bool = False
    # If a header name is duplicated, use the first matching column instead of the last.
    first_title_counts: bool = False


def _yearly_row_rule() -> RowRule:
    year = F.regexp_extract("filename", "yob([0-9]{4})", 1)
    condition = F.col("count").isNotNull() & (year != "")
    return make_row_rule(
        condition, name=F.col("name"), sex=F.col("sex"), count=F.col("count"), year=year
    )


def _census_row_rule() -> RowRule:
    name = capitalize_words(F.col("name"))
    return make_row_rule(
        _has_name_and_count(),
        name=name,
        count=F.col("count"),
        year=_implied_year(CENSUS_YEAR),
    )


def _snapshot_row_rule() -> RowRule:
    return make_row_rule(
        _has_name_and_count(),
        name=F.col("name"),
        count=F.col("count"),
        year=_implied_year(SNAPSHOT_YEAR),
    )


def _recoded_row_rule() -> RowRule:
    sex = F.when(F.substring("sex", 1, 1).isin("b", "B"), "M").otherwise("F")
    return make_row_rule(
        F.lit(True), **{field: F.col(field) for field in ROW_FIELDS} | {"sex": sex}
    )


def _statbank_forename_row_rule() -> RowRule:
    condition = _has_statbank_columns() & ~_is_rank_record()
    return make_row_rule(
        condition,
        name=F.col("name"),
        sex=F.col("layout.sex"),
        count=F.col("count"),
        year=F.col("year"),
    )


def _statbank_surname_row_rule() -> RowRule:
    is_rank_layout = F.col("layout.value_meaning").eqNullSafe("rank")
    value = F.col("count")
    matches_statistic = F.col("positions.label").isNull() | (
        _is_rank_record() == is_rank_layout
    )
    return make_row_rule(
        _has_statbank_columns() & matches_statistic,
        name=F.col("name"),
        count=F.when(is_rank_layout, "1").otherwise(value),
        rank=F.when(is_rank_layout, value),
        year=F.col("year"),
    )


def _implied_year(default: int) -> Column:
    return F.coalesce("layout.year", F.lit(default)).cast("string")


def _has_name_and_count() -> Column:
    return F.expr("name <> '' AND count <> ''")


def _has_statbank_columns() -> Column:
    return F.expr("name IS NOT NULL AND count IS NOT NULL AND year IS NOT NULL")


def _is_rank_record() -> Column:
    return F.coalesce(F.col("label").endswith("Rank"), F.lit(False))


def _statbank_format(rule_factory: Callable[[], RowRule]) -> TextFormat:
    columns = {
        "label": "Statistic Label",
        "year": "Year",
        "name": FROM_LAYOUT,
        "count": "VALUE",
    }
    return TextFormat(
        columns, rule_factory, strips_header=True, first_title_counts=True
    )


TEXT_FORMATS = {
    "yearly_text": TextFormat(
        dict.fromkeys(["name", "sex", "count"]), _yearly_row_rule, has_header=False
    ),
    "census_csv": TextFormat({"name": "name", "count": "count"}, _census_row_rule),
    "snapshot_csv": TextFormat(
        {"name": "Surname", "count": "Count"}, _snapshot_row_rule
    ),
    "recoded_csv": TextFormat(
        {
            "year": "Year",
            "sex": "Sex",
            "name": "Name",
            "count": "Number",
            "rank": "Rank",
        },
        _recoded_row_rule,
    ),
    "statbank_forenames": _statbank_format(_statbank_forename_row_rule),
    "statbank_surnames": _statbank_format(_statbank_surname_row_rule),
}


def read_text_files(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Parse the `files` of text-format sources into rows of `source_id`, `filename` and `ROW_FIELDS`."""
    sources = manifest.read_by(*TEXT_FORMATS)
    formats = {
        source.reader: TEXT_FORMATS[source.reader] for source in sources
    } or TEXT_FORMATS
    is_csv = _dispatch_by_reader(formats, lambda spec: spec.has_header)
    # Prepend an empty line to later splits so that their leading bytes are not mistaken for a byte order mark.
    content = F.when(
        ~is_csv & (split_start_offset() > 0), F.concat(F.lit(b"\n"), "content")
    ).otherwise(content_with_header())
    texts = (
        resolve_layouts(files.where(sources.selected), sources)
        .withColumn("content", content)
        .withColumns(
            {
                "text": decode_utf8(F.col("content")),
                "chunk_no": split_start_offset(),
                "is_csv": is_csv,
                "strips_header": _dispatch_by_reader(
                    formats, lambda spec: spec.strips_header
                ),
            }
        )
    )
    bodies = _split_header(texts).withColumn(
        "positions", _dispatch_by_reader(formats, _field_positions)
    )
    records = _split_records(
        bodies, ["source_id", "filename", "chunk_no"], ["reader", "layout", "positions"]
    )

    rules = {reader: spec.row() for reader, spec in formats.items()}
    values = {
        field: _dispatch_by_reader(rules, lambda rule, field=field: rule.values[field])
        for field in ROW_FIELDS
    }
    return RowRule(_dispatch_by_reader(rules, lambda rule: rule.keep), values).apply(
        _with_field_values(records)
    )


def read_declared_columns(chunks: DataFrame) -> DataFrame:
    """Parse CSV files into one row of raw strings per record, with the same schema as `read_text_files`.

    Each file arrives as one or more rows of `chunk_no` and `content`, each including the header. `layout.headers`
    maps fields to header names. If a header name is duplicated, the last matching column is used.
    """
    bodies = _extract_csv_bodies(chunks)
    records = _split_records(
        bodies, ["source_id", "filename", "chunk_no"], ["positions"]
    )
    tokenized = records.withColumn(
        "fields", _split_csv_fields(F.regexp_replace("record", r"\r\z", ""))
    )
    values = {
        field: _unquote(F.try_element_at("fields", f"positions.{field}"))
        for field in ROW_FIELDS
    }
    return make_row_rule(F.lit(True), **values).apply(tokenized)


def find_missing_headers(files: DataFrame) -> DataFrame:
    """Return the CSV files that are missing declared headers, with those headers in `missing_columns`."""
    return find_missing_columns(_extract_csv_bodies(files))


def _extract_csv_bodies(files: DataFrame) -> DataFrame:
    csv_columns = {
        "text": decode_utf8(F.col("content")),
        "is_csv": F.lit(True),
        "strips_header": F.lit(False),
    }
    return _split_header(files.withColumns(csv_columns)).withColumn(
        "positions", declared_positions(_header_position)
    )


def _dispatch_by_reader(
    by_reader: dict[str, T], selector: Callable[[T], Column | bool]
) -> Column:
    """Build a column that applies `selector` to the `by_reader` entry for each row's `reader`."""
    return F.coalesce(
        *(
            F.when(F.col("reader") == reader, selector(entry))
            for reader, entry in by_reader.items()
        )
    )


def _split_header(texts: DataFrame) -> DataFrame:
    """Split each `text` into a `header` of column names from its first record and the remaining `body`."""
    is_csv = F.col("is_csv")
    header_line = F.col("header_line")

    def parse_column_name(field: Column) -> Column:
        return F.when(F.col("strips_header"), strip(_unquote(field))).otherwise(
            _unquote(field)
        )

    return texts.withColumn(
        "header_line", F.when(is_csv, F.regexp_extract("text", CSV_RECORD, 0))
    ).withColumns(
        {
            "header": F.transform(
                _split_csv_fields(F.regexp_replace(header_line, r"\r\z", "")),
                parse_column_name,
            ),
            "body": F.when(
                is_csv, F.substr("text", F.length(header_line) + 2)
            ).otherwise(F.col("text")),
        }
    )


def _field_positions(spec: TextFormat) -> Column:
    """Return a struct with the 1-based column position of each of the `FIELDS`, or null if it is absent."""

    def find_position(field: str) -> Column:
        if field not in spec.columns:
            return F.lit(None)
        if not spec.has_header:
            return F.lit(list(spec.columns).index(field) + 1)
        default_header = (
            F.col("layout.name_column")
            if spec.columns[field] is FROM_LAYOUT
            else F.lit(spec.columns[field])
        )
        return _header_position(
            F.coalesce(f"layout.headers.{field}", default_header),
            spec.first_title_counts,
        )

    return F.struct(
        *(find_position(field).cast("int").alias(field) for field in FIELDS)
    )


def _header_position(title: Column, first_counts: bool = False) -> Column:
    first = F.array_position("header", title)
    last = F.size("header") + 1 - F.array_position(F.reverse("header"), title)
    return F.when(first > 0, first if first_counts else last).cast("int")


def _split_records(
    bodies: DataFrame, key_cols: list[str], extra_cols: list[str]
) -> DataFrame:
    """Explode bodies identified by `key_cols` into non-empty `record` rows, retaining `key_cols` and `extra_cols`."""
    is_csv = F.col("is_csv")
    body = F.col("body")
    block = F.col("block")
    record = F.col("record")

    def extract_blocks(pattern: str) -> Column:
        return F.regexp_extract_all(
            body, F.lit(rf"(?:{pattern}(?:\n|\z)){{1,{BLOCK_RECORDS}}}+"), 0
        )

    blocks = (
        F.when(F.octet_length(body) <= SMALL_FILE_BYTES, F.array(body))
        .when(is_csv, extract_blocks(CSV_RECORD))
        .otherwise(extract_blocks(PLAIN_RECORD))
    )
    quoted_records = F.regexp_extract_all(block, F.lit(rf"({CSV_RECORD})(?:\n|\z)"))
    records = F.when(is_csv & block.contains('"'), quoted_records).otherwise(
        F.split(block, "\n")
    )
    blocks_df = bodies.select(
        *key_cols,
        *extra_cols,
        "is_csv",
        F.posexplode(blocks).alias("block_no", "block"),
    )
    records_df = repartition_across_cores(blocks_df, *key_cols, "block_no").select(
        *key_cols, *extra_cols, "is_csv", F.explode(records).alias("record")
    )
    return records_df.where(~record.isin("", "\r"))


def _split_csv_fields(record: Column) -> Column:
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})")
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.when(
        field.contains('""'), F.regexp_replace(field, r'\A"|"("?)', "$1")
    )
    return F.when(
        field.startswith('"'), unescaped.otherwise(F.replace(field, F.lit('"')))
    ).otherwise(field)


def _with_field_values(records: DataFrame) -> DataFrame:
    """Add a string column for each of the `FIELDS`: null if missing from the record, empty if blank."""

    def clean(text: Column) -> Column:
        return F.when(F.col("is_csv"), strip(_unquote(text))).otherwise(text)

    record = F.col("record")
    fields = F.when(F.col("is_csv"), _split_csv_fields(record)).otherwise(
        F.split(strip(record), ",")
    )
    tokenized = records.withColumn("fields", fields).drop("record")
    extracted = tokenized.withColumns(
        {field: F.try_element_at("fields", f"positions.{field}") for field in FIELDS}
    )
    return evaluate_once(extracted, **{field: clean(F.col(field)) for field in FIELDS})
