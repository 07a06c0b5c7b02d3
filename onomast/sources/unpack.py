"""Extract ZIP and XLSX files on executors, since Spark has no built-in reader for them.

These functions use only the standard library and Arrow and are pickled by value with the tasks, so executors
do not need the package installed.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import posixpath
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal, InvalidOperation
from functools import partial
from string import ascii_uppercase
from typing import IO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onomast.operators.frames import broadcast_if_small, union_all
from onomast.session import materialize
from onomast.sources.members import find_members, seek_compressed_data
from onomast.sources.records import split_at_record_boundaries

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions raised by truncated, encrypted or malformed files.
DAMAGE = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zlib.error,
)
# Approximate amount of decompressed data a task buffers at a time.
BATCH_BYTES = 32 * 1024 * 1024
CHUNK_BYTES = 8 * 1024 * 1024
# The largest row or column number that fits in Spark's int type.
MAX_PLACE = 2**31 - 1
# The XLSX column limit. Cells beyond it are stored sparsely, without padding for blanks.
SHEET_COLUMNS = 16_384
# Numeric cells are doubles, so a value with a larger exponent is not a valid number and keeps its raw text.
MAX_EXPONENT = 308
# Workbooks above this uncompressed size are read with one task per sheet, and shared strings are resolved by a join.
LARGE_WORKBOOK_BYTES = 32 * 1024 * 1024
# Bytes of XML fed to the parser before completed elements are yielded and released.
XML_STEP_BYTES = 16 * 1024
FIRST_COLUMNS = {letter: number for number, letter in enumerate(ascii_uppercase, 1)}

# Schema of an archive member's compressed bytes and its central directory metadata.
PACKED = "struct<content: binary, method: int, size: bigint, crc: bigint>"


def unpack_files(
    files: DataFrame,
    key_columns: list[str],
    parse_fn: Callable[..., Iterable[tuple]],
    ddl: str,
    whole: bool = True,
) -> DataFrame:
    """Call `parse_fn` with each file's non-key columns as keyword arguments; it must yield rows matching `ddl`.

    The result has `key_columns`, the `ddl` columns and `error`. A corrupt file, or one that already has an `error`,
    produces a row with only its key and error. If `whole` is set, no partial results are emitted for that file.
    """
    parsed_schema = StructType.fromDDL(ddl)
    schema = StructType([*files.select(*key_columns).schema, *parsed_schema]).add(
        "error", "string"
    )
    arrow_schema = to_arrow_schema(schema)
    null_values = (None,) * len(parsed_schema)

    def parse_file(file: dict) -> Iterator[tuple]:
        key = tuple(file.pop(name) for name in key_columns)
        error = file.pop("error", None)
        try:
            rows = (
                ()
                if error
                else (
                    _read_if_intact(partial(parse_fn, **file))
                    if whole
                    else parse_fn(**file)
                )
            )
            yield from ((*key, *row, None) for row in rows)
        except DAMAGE as exc:
            error = f"{type(exc).__name__}: {exc}"
        if error:
            yield *key, *null_values, error

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in parse_file(file)
        )
        return to_arrow_batches(rows, arrow_schema)

    return files.mapInArrow(process_partition, schema)


def collapse_corrupt_files(rows: DataFrame, key: list[str]) -> DataFrame:
    """Replace all rows of each file that has an `error` with a single error row. `rows` should be materialized."""
    errors = materialize(
        rows.where("error IS NOT NULL").groupBy(*key).agg(F.min("error").alias("error"))
    )
    return union_all(
        [rows.join(broadcast_if_small(errors.select(*key)), key, "left_anti"), errors]
    )


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group `rows` into Arrow record batches of roughly `BATCH_BYTES` each."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _estimate_size(row)
        if size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _read_if_intact(read_fn: Callable[[], Iterable[tuple]]) -> Iterable[tuple]:
    """Return a file's rows only after a complete, successful read. Files too large to buffer are read twice."""
    rows, total_bytes = [], 0
    for row in read_fn():
        total_bytes += _estimate_size(row)
        if total_bytes <= BATCH_BYTES:
            rows.append(row)
    return rows if total_bytes <= BATCH_BYTES else read_fn()


def _estimate_size(values: list | tuple) -> int:
    size = 8 * len(values)
    for value in filter(None, values):
        size += (
            _estimate_size(value)
            if type(value) in (list, tuple)
            else value.__sizeof__()
        )
    return size


def packed_members(
    content: bytes, pattern: str, directory: bytes | None = None
) -> Iterator[tuple[str, tuple]]:
    """Yield the base name and `PACKED` struct of each member matching `pattern`, keeping the last of duplicate names.

    When `content` is a split of a large archive, `directory` holds its central directory.
    """
    for name, archive, entry in find_members(content, pattern, directory):
        yield name, _read_compressed_member(archive, entry)


def member_chunks(packed: dict, as_csv: bool, with_chunks: bool) -> Iterator[tuple]:
    """Yield (chunk number, bytes, size, SHA-256) rows: a member's chunks, then a row with only its size and hash.

    With `as_csv`, each chunk is a standalone CSV file: the member's header followed by complete records.
    """
    with _open_compressed_member(packed) as member:
        digest, sizes = hashlib.sha256(), []
        chunks = _iter_chunks(member, digest.update, sizes.append)
        for chunk_no, chunk in enumerate(
            split_at_record_boundaries(chunks) if as_csv and with_chunks else chunks
        ):
            if with_chunks:
                yield chunk_no, chunk, None, None
    yield None, None, sum(sizes), digest.hexdigest()


def _read_compressed_member(
    archive: ZipFile, entry: ZipInfo
) -> tuple[bytes, int, int, int]:
    # Opening the member validates its local header and rejects encryption and unsupported compression methods.
    archive.open(entry).close()
    seek_compressed_data(archive, entry)
    return (
        archive.fp.read(entry.compress_size),
        entry.compress_type,
        min(entry.file_size, sys.maxsize),
        entry.CRC,
    )


def _open_compressed_member(packed: dict) -> IO[bytes]:
    entry = ZipInfo("member")
    entry.compress_size, entry.compress_type = len(packed["content"]), packed["method"]
    entry.file_size, entry.CRC = packed["size"], packed["crc"]
    return ZipExtFile(io.BytesIO(packed["content"]), "r", entry)


def _iter_chunks(
    stream: IO[bytes],
    update_hash: Callable[[bytes], None],
    counted: Callable[[int], None],
) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK_BYTES):
        update_hash(chunk)
        counted(len(chunk))
        yield chunk


def sheet_names(content: bytes) -> Iterator[tuple[str]]:
    """Yield the name of each sheet."""
    with ZipFile(io.BytesIO(content)) as workbook:
        yield from ((name,) for name, _ in _read_workbook_layout(workbook)[0])


def workbook_rows(content: bytes, sheets: list[str] | None = None) -> Iterator[tuple]:
    """Yield a name-only row per sheet, plus the number and values of each non-empty row in `sheets` (default: all).

    Values are positional, with None for blanks; those beyond `SHEET_COLUMNS` follow with their column numbers.
    Unselected sheets are parsed too, so that corruption anywhere in a workbook fails every reader consistently.

    A large workbook yields no values. Each sheet instead carries its index, whether it is selected and its `PACKED`
    part, for `sheet_cells`. The shared strings part is emitted the same way, without a name, for `shared_strings`.
    """
    with ZipFile(io.BytesIO(content)) as workbook:
        parts, strings_part = _read_workbook_layout(workbook)
        if sum(entry.file_size for entry in workbook.infolist()) > LARGE_WORKBOOK_BYTES:
            for part_index, (name, part) in enumerate(
                [*parts, (None, strings_part)] if strings_part else parts
            ):
                is_selected = sheets is None or name in sheets
                yield name, None, None, None, (
                    part_index,
                    is_selected,
                    _read_compressed_member(workbook, workbook.getinfo(part)),
                )
            return
        strings = (
            dict(
                enumerate(
                    map(
                        _parse_string, _iter_elements(workbook.open(strings_part), "si")
                    )
                )
            )
            if strings_part
            else {}
        )
        for name, part in parts:
            yield name, None, None, None, None
            for row_no, cells in _iter_sheet_rows(
                workbook.open(part), strings.__getitem__
            ):
                if sheets is None or name in sheets:
                    yield name, row_no, *_split_dense_and_sparse(cells), None


def shared_strings(packed: dict) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each shared string."""
    return enumerate(
        map(_parse_string, _iter_elements(_open_compressed_member(packed), "si"))
    )


def sheet_cells(packed: dict) -> Iterator[tuple[int, int, int, str | None, int | None]]:
    """Yield each non-empty cell's row index, row number, column, and either its text or its shared string index."""
    for row_index, (row_no, cells) in enumerate(
        _iter_sheet_rows(_open_compressed_member(packed), lambda index: [index])
    ):
        for column, value in cells.items():
            if isinstance(value, str):
                yield row_index, row_no, column, value, None
            else:
                yield row_index, row_no, column, None, (
                    value[0] if 0 <= value[0] <= MAX_PLACE else -1
                )


def _read_workbook_layout(
    workbook: ZipFile,
) -> tuple[list[tuple[str, str]], str | None]:
    """Return the name and part path of each sheet, and the path of the shared strings part."""
    parts, strings_part, sheets = {}, None, []
    for relationship in _iter_elements(
        workbook.open("xl/_rels/workbook.xml.rels"), "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if (
            relationship.attrib["Type"].endswith("/sharedStrings")
            and part in workbook.namelist()
        ):
            strings_part = part
    for sheet in _iter_elements(workbook.open("xl/workbook.xml"), "sheet"):
        attributes = {_local_name(name): value for name, value in sheet.attrib.items()}
        sheets.append((attributes["name"], parts[attributes["id"]]))
    return sheets, strings_part


def _iter_sheet_rows(
    xml: IO[bytes], shared: Callable[[int], object]
) -> Iterator[tuple[int, dict]]:
    row_no = 0
    for row in _iter_elements(xml, "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 1 <= row_no <= MAX_PLACE:
            raise ValueError(f"row {row_no} lies outside the sheet")
        if cells := _parse_cells(row, shared):
            yield row_no, cells


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_elements(xml: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Stream the elements named `tag`, in any namespace, removing each from the tree after use to bound memory.

    The parser builds the tree directly, since parse events would add two Python-level steps per cell and value.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("", {})
    parser = ElementTree.XMLParser(target=builder)
    with xml:
        while data := xml.read(XML_STEP_BYTES):
            parser.feed(data)
            # Only the last child at each level can still be incomplete.
            parent = document
            while len(parent) and _local_name(parent.tag) != tag:
                yield from _find_elements(parent[:-1], tag)
                del parent[:-1]
                parent = parent[0]
        parser.close()
    yield from _find_elements([document], tag)


def _find_elements(
    roots: list[ElementTree.Element], tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the outermost elements named `tag` from fully parsed subtrees, in document order."""
    stack = roots[::-1]
    while stack:
        element = stack.pop()
        if _local_name(element.tag) == tag:
            yield element
        else:
            stack += reversed(element)


def _parse_string(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    plain_text = item.findtext(namespace + "t", "")
    runs = item.findall(namespace + "r")
    return (
        plain_text + "".join(run.findtext(namespace + "t", "") for run in runs)
        if runs
        else plain_text
    )


def _parse_cells(row: ElementTree.Element, shared: Callable[[int], object]) -> dict:
    """Return a row's non-empty cell values by column number, resolving shared string indexes with `shared`."""
    namespace = row.tag.removesuffix("row")
    values, column, value_tag = {}, 0, namespace + "v"
    for cell in row.findall(namespace + "c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column = FIRST_COLUMNS.get(letters) or _column_number(letters) or column + 1
        if column > MAX_PLACE:
            raise ValueError(f"cell {cell.get('r')} lies outside the sheet")
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            value = "".join(map(_parse_string, cell.findall(namespace + "is")))
        elif value and cell_type == "s":
            value = shared(int(value))
        elif value and cell_type == "n":
            value = _normalize_number(value)
        if value:
            values[column] = value
    return values


def _split_dense_and_sparse(
    cells: dict[int, str],
) -> tuple[list[str | None], list[tuple[int, str]]]:
    width, sparse_cells = max(cells), []
    if width > SHEET_COLUMNS:
        width = max((column for column in cells if column <= SHEET_COLUMNS), default=0)
        sparse_cells = [
            (column, text) for column, text in cells.items() if column > SHEET_COLUMNS
        ]
    return list(map(cells.get, range(1, width + 1))), sparse_cells


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + int(letter, 36) - 9
    return number


def _normalize_number(raw_value: str) -> str:
    """Format whole numbers as plain integers, so that staging reads 12.0 as 12. Return other values unchanged."""
    if raw_value.isascii() and raw_value.isdigit() and raw_value[0] != "0":
        return raw_value
    try:
        number = Decimal(raw_value)
    except InvalidOperation:
        return raw_value
    is_integer = (
        number.is_finite()
        and number.adjusted() <= MAX_EXPONENT
        and number == number.to_integral_value()
    )
    return str(int(number)) if is_integer else raw_value
