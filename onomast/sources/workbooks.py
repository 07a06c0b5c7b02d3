"""Read XLSX releases. Python only extracts the cells; sheets, headers and columns are resolved in Spark.

Window partitions here cover at most one workbook, and the XLSX format limits each sheet to about a million rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.text import null_if_empty, strip
from onomast.manifest import Manifest
from onomast.operators.frames import (
    broadcast_if_small,
    evaluate_once,
    get_shuffle_partitions,
    repartition_across_cores,
    union_all,
)
from onomast.operators.joins import skew_safe_lookup
from onomast.session import run_in_parallel, materialize
from onomast.sources import unpack
from onomast.sources.landing import PLAIN_SHEET, resolve_layouts
from onomast.sources.rows import (
    ROW_FIELDS,
    declared_positions,
    find_missing_columns,
    make_row_rule,
)
from onomast.sources.unpack import PACKED, unpack_files, collapse_corrupt_files

# Values are stored by position in `cells` or by column number in `far_cells`. Each sheet also has a row with no `row_no`.
SHEET_ROW_SCHEMA = (
    "sheet string, row_no int, cells array<string>, far_cells map<int, string>"
)
FILE_KEY = ["source_id", "filename"]

# Default year for a ranked workbook whose filename does not contain one.
UNDATED_WORKBOOK_YEAR = "2024"
# Placeholders that publishers use for a suppressed rank.
SUPPRESSED_VALUES = ("", "-", "..")
BLOCK_FIELDS = ("name", "count", "rank")
BLOCK_WIDTH = len(BLOCK_FIELDS)


def open_landing_workbooks(landing_df: DataFrame) -> DataFrame:
    """Return the sheet rows of every workbook in the landing folder, with an `error` row for each corrupt one."""
    workbooks = landing_df.where(F.col("path").endswith(".xlsx")).select(
        "path", "content"
    )
    return _open_workbooks(workbooks, ["path"])


def explode_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its 1-based `col_no` and its `value`."""
    cells = sheet_rows.select("*", F.inline(_numbered_cells())).drop(
        "cells", "far_cells", "error"
    )
    return cells.where(F.col("value").isNotNull())


def open_source_workbooks(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Read matched files like `open_landing_workbooks`, keeping only the sheets listed in their layouts."""
    sources = manifest.read_by(*SHEET_FORMATS, PLAIN_SHEET)
    workbooks = resolve_layouts(files.where(sources.selected), sources).select(
        *FILE_KEY, "content", "layout.sheets"
    )
    return _open_workbooks(workbooks, FILE_KEY)


def list_sheet_names(files: DataFrame, sources: Manifest) -> DataFrame:
    """List each `sheet` of the workbooks in the matched `files`, or their `error`, without reading any cells."""
    workbooks = files.where(sources.selected).select(*FILE_KEY, "content")
    return materialize(
        unpack_files(workbooks, FILE_KEY, unpack.sheet_names, "sheet string")
    )


def list_plain_sheets(sheet_rows: DataFrame, manifest: Manifest) -> DataFrame:
    """List each `sheet` the plain reader loads from the opened workbooks, with an `error` for each missing sheet.

    A layout without `sheets` selects all sheets.
    """
    sources = manifest.read_by(PLAIN_SHEET)
    workbooks = (
        sheet_rows.where(sources.selected)
        .groupBy(*FILE_KEY)
        .agg(F.collect_set("sheet").alias("present"))
    )
    expected_sheet = F.explode(F.array_distinct(F.coalesce("layout.sheets", "present")))
    sheets = resolve_layouts(workbooks.where("size(present) > 0"), sources).withColumn(
        "sheet", expected_sheet
    )
    error = F.when(
        ~F.array_contains("present", F.col("sheet")),
        F.concat(F.lit("There is no sheet "), "sheet"),
    )
    return sheets.select(
        *FILE_KEY,
        F.when(error.isNull(), F.col("sheet")).alias("sheet"),
        error.alias("error"),
    )


def read_plain_sheets(
    sheet_rows: DataFrame, sheets: DataFrame, manifest: Manifest
) -> tuple[DataFrame, DataFrame]:
    """Return the raw data rows of the listed `sheets`, and the sheets that have `missing_columns`.

    Both use `<file>/<sheet>` as the filename. If a header is duplicated, its last occurrence is used.
    """
    sources = manifest.read_by(PLAIN_SHEET)
    header_row = F.coalesce("layout.skip_rows", F.lit(0)) + 1

    def find_position(header: Column) -> Column:
        return F.array_max(F.filter("titles", lambda cell: cell.value == header).col_no)

    def key_by_sheet(rows: DataFrame) -> DataFrame:
        with_layout = resolve_layouts(rows.where(sources.selected), sources)
        return with_layout.withColumn("filename", F.concat_ws("/", "filename", "sheet"))

    rows = key_by_sheet(sheet_rows)
    header_cells = (
        rows.where(F.col("row_no") == header_row)
        .groupBy(*FILE_KEY)
        .agg(F.max(_numbered_cells()).alias("titles"))
    )
    sheet_headers = key_by_sheet(sheets).join(header_cells, FILE_KEY, "left")
    headers = materialize(
        sheet_headers.select(
            *FILE_KEY, "layout", declared_positions(find_position).alias("positions")
        )
    )
    data_rows = rows.where(F.col("row_no") > header_row).join(
        broadcast_if_small(headers.select(*FILE_KEY, "positions")), FILE_KEY
    )
    values = {field: _cell_at(F.col(f"positions.{field}") - 1) for field in ROW_FIELDS}
    return make_row_rule(F.lit(True), **values).apply(data_rows), find_missing_columns(
        headers
    )


def read_sheets(sheet_rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Parse the output of `open_source_workbooks` into rows of `source_id`, `filename` and `ROW_FIELDS`."""
    readers = sorted(
        {source.reader for source in manifest.read_by(*SHEET_FORMATS)} or SHEET_FORMATS
    )
    return union_all(
        SHEET_FORMATS[reader](_table_rows(sheet_rows, manifest.read_by(reader)))
        for reader in readers
    )


def _open_workbooks(workbooks: DataFrame, key_columns: list[str]) -> DataFrame:
    """Materialize the sheet rows, so that each workbook is parsed once for the error report and all sheet formats."""
    ddl = f"{SHEET_ROW_SCHEMA}, part struct<place: int, wanted: boolean, packed: {PACKED}>"
    parsed_df = materialize(
        unpack_files(
            repartition_across_cores(workbooks, *key_columns),
            key_columns,
            unpack.workbook_rows,
            ddl,
        )
    )
    parts = parsed_df.where("part IS NOT NULL").select(*key_columns, "sheet", "part.*")
    if parts.isEmpty():
        return parsed_df.drop("part")
    return union_all(
        [
            parsed_df.where("part IS NULL").drop("part"),
            _read_large_workbooks(parts, key_columns),
        ]
    )


def _read_large_workbooks(parts: DataFrame, file_key: list[str]) -> DataFrame:
    """Read the sheet rows of large workbooks, streaming each part in a task and joining cells to shared strings."""
    repartitioned = parts.repartition(get_shuffle_partitions(parts), *file_key, "place")
    sheet_key = [*file_key, "sheet", "place", "wanted"]
    cell_schema = "row_place int, row_no int, col_no int, value string, number int"

    def parse_parts(
        rows: DataFrame,
        key_columns: list[str],
        parse_fn: Callable[..., Iterable[tuple]],
        ddl: str,
    ) -> DataFrame:
        parsed_df = unpack_files(
            rows.select(*key_columns, "packed"), key_columns, parse_fn, ddl, whole=False
        )
        return materialize(parsed_df).withColumn(
            "string", F.struct(*file_key, "number")
        )

    cells, strings = run_in_parallel(
        parts.sparkSession,
        lambda: parse_parts(
            repartitioned.where("sheet IS NOT NULL"),
            sheet_key,
            unpack.sheet_cells,
            cell_schema,
        ),
        lambda: parse_parts(
            repartitioned.where("sheet IS NULL"),
            file_key,
            unpack.shared_strings,
            "number int, shared string",
        ),
    )
    joined = skew_safe_lookup(
        cells,
        strings.where("error IS NULL").select("string", "shared"),
        "string",
        spread_by="row_no",
    )
    text = F.when(F.col("wanted"), null_if_empty(F.coalesce("value", "shared")))
    lookup_error = F.when(
        F.expr("number IS NOT NULL AND shared IS NULL"),
        F.lit("LookupError: no such shared string"),
    )
    rows = joined.groupBy(*sheet_key, "row_place", "row_no").agg(
        F.map_from_entries(
            F.collect_list(F.when(text.isNotNull(), F.struct("col_no", text)))
        ).alias("far_cells"),
        F.min(F.coalesce("error", lookup_error)).alias("error"),
    )
    non_empty_rows = rows.where("size(far_cells) > 0 OR error IS NOT NULL").withColumn(
        "cells", F.array().cast("array<string>")
    )
    result_dfs = [
        non_empty_rows.select(
            *file_key, "sheet", "row_no", "cells", "far_cells", "error"
        ),
        parts.where("sheet IS NOT NULL").select(*file_key, "sheet"),
        strings.where("error IS NOT NULL").select(*file_key, "error"),
    ]
    return collapse_corrupt_files(materialize(union_all(result_dfs)), file_key)


def _table_rows(sheet_rows: DataFrame, sources: Manifest) -> DataFrame:
    """Return the rows after `skip_rows`. `choice` is the sheet's 1-based position in the layout's sheet list."""
    layout_columns = {
        "choice": F.array_position("layout.sheets", F.col("sheet")),
        "first_row": F.coalesce("layout.skip_rows", F.lit(0)) + 1,
        "notes_before_header": F.col("layout.notes_before_header"),
    }
    rows = evaluate_once(
        resolve_layouts(sheet_rows.where(sources.selected), sources), **layout_columns
    )
    return rows.select(
        *FILE_KEY, "row_no", "cells", "far_cells", *layout_columns
    ).where("choice > 0 AND row_no >= first_row")


def _numbered_cells() -> Column:
    """Return all of a row's cells as an array of (`col_no`, `value`) structs."""
    column_numbers = F.concat(
        F.transform("cells", lambda _, index: index + 1), F.map_keys("far_cells")
    )
    pairs = F.arrays_zip(column_numbers, F.concat("cells", F.map_values("far_cells")))
    return pairs.cast("array<struct<col_no: int, value: string>>")


def _cell_at(index: Column) -> Column:
    """Return the cell value at the 0-based column `index`."""
    return F.coalesce(
        F.get("cells", index), F.try_element_at("far_cells", F.try_add(index, F.lit(1)))
    )


def _cell_by_letter(letter: str) -> Column:
    return _cell_at(F.lit(ord(letter) - ord("A")))


def _parse_ranked_sheet(rows: DataFrame) -> DataFrame:
    """Parse rank, name and count columns for a single sex and year, both derived from the filename."""
    filename = F.lower("filename")
    sex = F.when(filename.contains("boy"), "M").when(filename.contains("girl"), "F")
    year = F.coalesce(
        null_if_empty(F.regexp_extract("filename", "[0-9]{4}", 0)),
        F.lit(UNDATED_WORKBOOK_YEAR),
    )
    is_header = (F.lower(strip(_cell_by_letter("A"))) == "rank") | (
        F.lower(strip(_cell_by_letter("B"))) == "name"
    )
    detected_header_row = F.min(
        F.when(F.col("notes_before_header") & is_header, F.col("row_no"))
    )
    with_header_row = rows.where(sex.isNotNull()).withColumns(
        {
            "first_choice": F.min("choice").over(Window.partitionBy(*FILE_KEY)),
            "header_row": F.coalesce(
                detected_header_row.over(Window.partitionBy(*FILE_KEY, "choice")),
                "first_row",
            ),
        }
    )
    has_name_and_count = (
        _cell_by_letter("B").isNotNull() & _cell_by_letter("C").isNotNull()
    )
    rule = make_row_rule(
        has_name_and_count,
        rank=_cell_by_letter("A"),
        name=_cell_by_letter("B"),
        count=_cell_by_letter("C"),
        sex=sex,
        year=year,
    )
    return rule.apply(
        with_header_row.where("choice = first_choice AND row_no > header_row")
    )


def _parse_timeseries_sheet(rows: DataFrame) -> DataFrame:
    """Parse year, surname, count and rank columns below a single header row."""
    has_name_and_count = (
        _cell_by_letter("B").isNotNull() & _cell_by_letter("C").isNotNull()
    )
    rule = make_row_rule(
        has_name_and_count,
        year=_cell_by_letter("A"),
        name=_cell_by_letter("B"),
        count=_cell_by_letter("C"),
        rank=_cell_by_letter("D"),
    )
    return rule.apply(rows.where("choice = 1 AND row_no > first_row"))


def _parse_year_blocks(rows: DataFrame) -> DataFrame:
    """Unpivot a boys' sheet and a girls' sheet whose name, count and rank columns repeat for each year."""

    def parse_block_header(cell: Column) -> Column:
        header, start = cell["value"], cell["col_no"] - 1
        year = F.when(
            start % BLOCK_WIDTH == 0, F.regexp_extract(strip(header), r"\A[0-9]{4}", 0)
        )
        return F.when(year != "", F.struct(start.alias("start"), year.alias("year")))

    is_header = F.col("row_no") == F.col("first_row")
    header_blocks = F.when(
        is_header, F.array_compact(F.transform(_numbered_cells(), parse_block_header))
    )
    blocks = F.first(header_blocks, ignorenulls=True).over(
        Window.partitionBy(*FILE_KEY, "choice")
    )
    data_rows = (
        rows.where("choice <= 2")
        .withColumn("blocks", blocks)
        .where("row_no > first_row")
    )

    cells = {
        field: strip(_cell_at(F.try_add("start", F.lit(offset))))
        for offset, field in enumerate(BLOCK_FIELDS)
    }
    name, count, rank = map(F.col, cells)
    is_suppressed = F.coalesce(rank, F.lit("")).isin(*SUPPRESSED_VALUES)
    is_valid = (
        name.isNotNull() & _is_integer(count) & (is_suppressed | _is_integer(rank))
    )
    rule = make_row_rule(
        is_valid,
        name=name,
        sex=F.when(F.col("choice") == 1, "M").otherwise("F"),
        count=_normalize_integer(count),
        rank=F.when(~is_suppressed, _normalize_integer(rank)),
        year=F.col("year"),
    )
    return rule.apply(evaluate_once(data_rows.select("*", F.inline("blocks")), **cells))


def _is_integer(text: Column) -> Column:
    return text.rlike(r"\A[+-]?[0-9]+\z")


def _normalize_integer(text: Column) -> Column:
    """Strip the plus sign and leading zeros from an integer string of any length."""
    normalized = F.regexp_replace(text, r"\A(?:-(?=0+\z)|\+|(-))?0*(?=[0-9])", "$1")
    # "+", "-" and "0" all sort before "1", so any other value is already normalized.
    return F.when(text >= "1", text).otherwise(normalized)


SHEET_FORMATS = {
    "ranked_sheet": _parse_ranked_sheet,
    "timeseries_sheet": _parse_timeseries_sheet,
    "year_blocks": _parse_year_blocks,
}
