"""Locate ZIP members so that an archive can be divided into independently extractable splits.

The central directory at the end of an archive records each member's offset. A split is a contiguous range of complete
members, together with their directory entries as JSON. This module is pickled by value and shipped to the executors.
"""

from __future__ import annotations

import io
import json
import posixpath
import struct
import sys
from bisect import bisect_right
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import pairwise
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Central directory fields required to extract a member.
_ENTRY_FIELDS = (
    "orig_filename",
    "filename",
    "flag_bits",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)
# The local file header, which ends with the lengths of the filename and extra field that follow it.
_LOCAL_HEADER_FORMAT = "<26xHH"
# Appending this makes any bytes a valid empty archive: zeros in place of a ZIP64 locator, then an
# end-of-central-directory record.
_EMPTY_ZIP = bytes(20) + b"PK\x05\x06" + bytes(18)


def split_at_member_boundaries(
    archive: ZipFile, size: int, split_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and directory of each split of an archive of `size` bytes.

    A split exceeds `split_bytes` only if it contains a single member or just the central directory.
    """
    entries = archive.infolist()

    def get_start_offset(entry: ZipInfo) -> int:
        # An out-of-bounds entry gets an empty byte range, so it is reported as corrupt only when requested.
        return entry.header_offset if 0 <= entry.header_offset < size else size

    end_by_start = dict(
        pairwise(sorted({0, archive.start_dir, size, *map(get_start_offset, entries)}))
    )
    split_starts = [0]
    for start, end in end_by_start.items():
        if start and end - split_starts[-1] > split_bytes:
            split_starts.append(start)
    members_by_split = {split_start: [] for split_start in split_starts}
    for name, entry in _index_by_base_name(entries).items():
        start = get_start_offset(entry)
        fields = {field: getattr(entry, field) for field in _ENTRY_FIELDS}
        split_start = split_starts[bisect_right(split_starts, start) - 1]
        members_by_split[split_start].append(
            (
                name,
                start - split_start,
                end_by_start.get(start, size) - split_start,
                fields,
            )
        )
    for start, end in pairwise([*split_starts, size]):
        yield start, end, json.dumps({"members": members_by_split[start]}).encode()


def split_corrupt_archive(
    error: str, size: int, split_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield fixed-size splits of an archive with an unreadable directory, preserving its bytes and recording `error`."""
    for start in range(0, size, split_bytes):
        yield start, min(start + split_bytes, size), json.dumps(
            {"damage": error}
        ).encode()


def find_members(
    content: bytes, pattern: str, directory: bytes | None
) -> Iterator[tuple[str, ZipFile, ZipInfo]]:
    """Yield the base name, an open archive and the entry for each member matching `pattern`.

    `content` is either a complete archive or the split described by `directory`.
    """
    if directory is None:
        with ZipFile(io.BytesIO(content)) as archive:
            entries_by_name = _index_by_base_name(archive.infolist())
            yield from (
                (name, archive, entry)
                for name, entry in entries_by_name.items()
                if fnmatchcase(name, pattern)
            )
        return
    metadata = json.loads(directory)
    if "damage" in metadata:
        raise BadZipFile(metadata["damage"])
    for name, start, end, fields in metadata["members"]:
        if fnmatchcase(name, pattern):
            with ZipFile(io.BytesIO(content[start:end] + _EMPTY_ZIP)) as archive:
                entry = _build_zip_info(fields | {"header_offset": 0})
                if (
                    seek_compressed_data(archive, entry) + entry.compress_size
                    > end - start
                ):
                    raise BadZipFile(f"{entry.filename} overlaps what follows it")
                yield name, archive, entry


def seek_compressed_data(archive: ZipFile, entry: ZipInfo) -> int:
    """Seek past a member's local file header and return the offset of its compressed data."""
    archive.fp.seek(entry.header_offset)
    lengths = struct.unpack(
        _LOCAL_HEADER_FORMAT, archive.fp.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    )
    return archive.fp.seek(sum(lengths), io.SEEK_CUR)


def _index_by_base_name(entries: list[ZipInfo]) -> dict[str, ZipInfo]:
    """Index non-directory entries by base name, keeping the last entry for duplicate names."""
    return {
        name: entry for entry in entries if (name := posixpath.basename(entry.filename))
    }


def _build_zip_info(fields: dict) -> ZipInfo:
    entry = ZipInfo()
    for field, value in fields.items():
        setattr(entry, field, value)
    return entry
