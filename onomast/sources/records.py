"""Find CSV record boundaries so that a file can be divided into independently parseable splits.

After a line break, a parser is either at the start of a record or inside a quoted field. Any range of complete lines
can therefore be scanned without the preceding text, once for each state. This module is pickled by value and shipped
to the executors.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

from onomast.functions.text import UTF8_BOM

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RFC 4180: a field may start with a quoted section, in which a literal quote is escaped by doubling it.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^,\n]*+'
CSV_RECORD = rf"{CSV_FIELD}(?:,{CSV_FIELD})*+"

_RECORD = re.compile(rb"%b\n" % CSV_RECORD.encode())
_RECORDS = re.compile(rb'(?:[^"\n]*+\n|%b\n)*+' % CSV_RECORD.encode())


def find_record_ends(
    lines: bytes, quoted: bool = False, at_start: bool = False
) -> tuple[int, int]:
    """Return the end offsets of the first and last records that end in `lines`, or (0, 0) if there are none.

    `lines` must contain only complete lines. Set `quoted` if they begin inside a quoted field, and `at_start` if
    they are at the start of the file, where a byte order mark is skipped.
    """
    bom_length = len(UTF8_BOM) if at_start and lines.startswith(UTF8_BOM) else 0
    text = b'"' + lines if quoted else lines
    first_record = _RECORD.match(text, bom_length)
    return (
        (
            first_record.end() - quoted,
            _RECORDS.match(text, first_record.end()).end() - quoted,
        )
        if first_record
        else (0, 0)
    )


def split_at_record_boundaries(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Realign CSV chunks to record boundaries in a single pass, so that each split starts with the header.

    Records are never split, so each must fit within the 2 GB limit for a single value. An unclosed quote makes the
    rest of the file one record.
    """
    header = b""
    partial_record = []
    partial_line = []
    current_chunk = next(chunks, b"")
    for next_chunk in chunks:
        if line_end := current_chunk.rfind(b"\n") + 1:
            lines = b"".join([*partial_line, current_chunk[:line_end]])
            partial_line = []
            first_end, last_end = find_record_ends(
                lines,
                quoted=bool(partial_record),
                at_start=not (header or partial_record),
            )
            if last_end:
                yield b"".join([header, *partial_record, lines[:last_end]])
                header = header or b"".join([*partial_record, lines[:first_end]])
                partial_record = []
            if last_end < len(lines):
                partial_record.append(lines[last_end:])
        partial_line.append(current_chunk[line_end:])
        current_chunk = next_chunk
    if current_chunk:
        yield b"".join([header, *partial_record, *partial_line, current_chunk])
