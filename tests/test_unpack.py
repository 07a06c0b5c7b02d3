"""Tests that large workbook parts are streamed, so task memory does not grow with part size."""

import tracemalloc
import zlib
from zipfile import ZIP_STORED

import pytest

from onomast.sources import unpack


def make_stored_zip_member(xml):
    content = xml.encode()
    return {
        "content": content,
        "method": ZIP_STORED,
        "size": len(content),
        "crc": zlib.crc32(content),
    }


def strings_part(count):
    items_xml = "".join(f"<si><t>name {i}</t></si>" for i in range(count))
    return make_stored_zip_member(f'<sst xmlns="urn:sheets">{items_xml}</sst>')


def sheet_part(count):
    rows_xml = "".join(f'<row><c t="s"><v>{i}</v></c></row>' for i in range(count))
    return make_stored_zip_member(
        f'<worksheet xmlns="urn:sheets"><cols><col/></cols><sheetData>{rows_xml}</sheetData></worksheet>'
    )


def measure_peak_memory(read, part):
    tracemalloc.start()
    try:
        for _ in read(part):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("read", "build"),
    [(unpack.shared_strings, strings_part), (unpack.sheet_cells, sheet_part)],
)
def test_peak_memory_does_not_scale_with_part_size(read, build):
    assert measure_peak_memory(read, build(50_000)) < 1.5 * measure_peak_memory(
        read, build(5_000)
    )


def test_chunked_reads_preserve_all_strings_and_cells():
    indices = range(5_000)
    assert list(unpack.shared_strings(strings_part(5_000))) == [
        (i, f"name {i}") for i in indices
    ]
    assert list(unpack.sheet_cells(sheet_part(5_000))) == [
        (i, i + 1, 1, None, i) for i in indices
    ]
