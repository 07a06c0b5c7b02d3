"""Test discovery, validation and parsing of release files."""

import csv
import io
import zipfile
import zlib
from contextlib import suppress
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from onomast.jobs import intake
from onomast.plans import files
from onomast.sources import archives, delimited, unpack
from onomast.sources.workbooks import SHEET_FORMATS
from onomast.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    NOW,
    assert_records_equal,
    assert_rows_equal,
    read_tables,
    source,
    build_workbook,
    build_zip,
)


@pytest.fixture(scope="module")
def data(data_dir):
    return read_tables(data_dir)


@pytest.fixture(scope="module")
def expected(data):
    return brute_force.parse_source_files(data)


def test_archive_preserves_content_of_matching_files(
    spark, data_dir, expected, tmp_path
):
    listing_df = files.archive_source_files(spark, data_dir, out=str(tmp_path))
    assert listing_df.where("retrieved_at IS NULL").isEmpty()
    assert_records_equal(
        Warehouse(spark, str(tmp_path))
        .read(intake.ARCHIVED_FILES)
        .drop("retrieved_at"),
        expected,
    )


def test_resolves_schema_versions(spark, data_dir, expected):
    assert_records_equal(files.resolve_schema_version(spark, data_dir), expected)


def test_validation_results_are_stored_with_failure_reasons(
    spark, data_dir, expected, tmp_path
):
    assert_records_equal(
        files.validate_source_files(spark, data_dir, out=str(tmp_path)), expected
    )
    validated_df = Warehouse(spark, str(tmp_path)).read(intake.VALIDATED_FILES)
    assert validated_df.where("(verdict = 'valid') <> (reason IS NULL)").isEmpty()


@pytest.mark.parametrize("reader", [*delimited.TEXT_FORMATS, *SHEET_FORMATS])
def test_reader_matches_reference(spark, data_dir, expected, reader):
    rows = [
        row for file in expected if file["reader"] == reader for row in file["rows"]
    ]
    assert rows
    assert_records_equal(getattr(files, f"read_{reader}")(spark, data_dir), rows)


def test_conversion_round_trips_rows_from_all_readers(spark, data_dir, expected):
    assert_records_equal(
        files.convert_source_files(spark, data_dir),
        [row for file in expected for row in file["rows"]],
    )


def test_change_detection(spark, data_dir, data, expected):
    assert_rows_equal(
        files.detect_changed_sources(spark, data_dir),
        brute_force.detect_changes(data, expected),
    )


def test_workbook_cells(spark, data_dir, data):
    cells = [
        (file["path"], sheet, row_no, col_no, value)
        for file in data["release_files"]
        if file["path"].endswith(".xlsx")
        for sheet, rows in brute_force.read_sheets(file["content"]).items()
        for row_no, row in rows.items()
        for col_no, value in row.items()
    ]
    assert_rows_equal(files.read_workbook_cells(spark, data_dir), cells)


def test_archive_members(spark, data_dir, data):
    members = {}
    for file in (
        file for file in data["release_files"] if file["path"].endswith(".zip")
    ):
        with suppress(zipfile.BadZipFile), zipfile.ZipFile(
            io.BytesIO(file["content"])
        ) as archive:
            for entry in archive.infolist():
                if entry.filename.endswith(".csv"):
                    members[file["path"], entry.filename.split("/")[-1]] = archive.read(
                        entry
                    )
    rows = [
        (*key, len(content), brute_force.sha256(content))
        for key, content in members.items()
    ]
    assert_rows_equal(files.read_archive_members(spark, data_dir), rows)


def test_members_of_any_size_are_stored_in_chunks(
    spark, make_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(unpack, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(unpack, "BATCH_BYTES", 3000)
    members = {
        "large.csv": bytes(range(256)) * 100,
        "small.csv": b"x",
        "empty.csv": b"",
    }
    # Synthetic archive whose last member has an invalid checksum.
    corrupt_zip = build_zip([*members.items(), ("last.csv", b"y")]).replace(
        zlib.crc32(b"y").to_bytes(4, "little"), b"????"
    )
    folder = make_data(
        release_files=[
            ("a.zip", build_zip(members.items()), NOW),
            ("b.zip", corrupt_zip, NOW),
        ]
    )
    expected_rows = [
        ("a.zip", name, len(content), brute_force.sha256(content))
        for name, content in members.items()
    ]
    assert_rows_equal(
        files.read_archive_members(spark, folder, out=str(tmp_path)), expected_rows
    )
    chunks = [
        row.content
        for row in sorted(
            Warehouse(spark, str(tmp_path)).read(intake.ARCHIVE_CHUNKS).collect()
        )
    ]
    assert max(map(len, chunks)) == 1000 and b"".join(chunks) == b"".join(
        members.values()
    )


def test_all_readers_reject_workbook_with_any_corrupt_sheet(spark, make_data):
    sheet = [["2020", "Name", "Count"], ["2020", "7", "5"]]
    valid_xlsx = build_workbook({"Data": sheet, "Notes": [["A note"]]})
    with zipfile.ZipFile(io.BytesIO(valid_xlsx)) as workbook:
        # Truncate the Notes sheet to simulate corruption.
        corrupt_xlsx = build_zip(
            (name, workbook.read(name)[: -9 if "sheet1" in name else None])
            for name in workbook.namelist()
        )
    manifest = [
        source(name, name, file_pattern="*.xlsx", versions=[{"sheets": ["Data"]}])
        for name in SHEET_FORMATS
    ]
    release_files = [("boys.xlsx", valid_xlsx, NOW), ("girls.xlsx", corrupt_xlsx, NOW)]
    folder = make_data(source_manifest=manifest, release_files=release_files)
    assert_rows_equal(
        files.read_workbook_cells(spark, folder).select("path").distinct(),
        [("boys.xlsx",)],
    )
    for reader in SHEET_FORMATS:
        assert_rows_equal(
            getattr(files, f"read_{reader}")(spark, folder).select("filename"),
            [("boys.xlsx",)],
        )
    assert_rows_equal(
        files.unreadable_files(spark, folder).drop("error"),
        [(name, "girls.xlsx") for name in SHEET_FORMATS],
    )


def test_reads_cells_beyond_xlsx_column_limit(spark, make_data):
    def build_cell(address, text):
        return f'<c r="{address}" t="str"><v>{text}</v></c>'.encode()

    header = ["2020", build_cell("XFG1", "2021")]
    workbook = build_workbook(
        {
            "Data": [
                header,
                [
                    "Ann",
                    5,
                    build_cell("XFG2", "Bea"),
                    build_cell("XFH2", 7),
                    build_cell("ZZZZZZ2", "stray"),
                ],
            ]
        }
    )
    manifest = [
        source(
            "main",
            "year_blocks",
            file_pattern="*.xlsx",
            versions=[{"sheets": ["Data"]}],
        )
    ]
    folder = make_data(
        source_manifest=manifest, release_files=[("wide.xlsx", workbook, NOW)]
    )
    cells_df = (
        files.read_workbook_cells(spark, folder)
        .where("row_no = 2")
        .select("col_no", "value")
    )
    assert_rows_equal(
        cells_df,
        [(1, "Ann"), (2, "5"), (16_387, "Bea"), (16_388, "7"), (321_272_406, "stray")],
    )
    parsed_df = files.read_year_blocks(spark, folder).select("name", "count", "year")
    assert_rows_equal(parsed_df, [("Ann", "5", "2020"), ("Bea", "7", "2021")])


def test_corrupt_files_are_reported(spark, odd_dir, tmp_path):
    for plan in (
        files.convert_source_files,
        files.read_workbook_cells,
        files.read_archive_members,
    ):
        plan(spark, odd_dir, out=str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    corrupt_files = ["boys2001.xlsx", "boys2002.xlsx"]
    assert_rows_equal(
        warehouse.read(intake.UNREADABLE_FILES), files.unreadable_files(spark, odd_dir)
    )
    assert_rows_equal(
        warehouse.read(intake.UNREADABLE_FILES).drop("error"),
        [("ranked", name) for name in corrupt_files],
    )
    assert_rows_equal(
        warehouse.read(intake.UNREADABLE_WORKBOOKS).drop("error"),
        [(f"ranked/{name}",) for name in corrupt_files],
    )
    assert_rows_equal(
        warehouse.read(intake.UNREADABLE_ARCHIVES).drop("error"),
        [("bundles/b.zip",), ("bundles/c.zip",)],
    )


def test_corrupt_workbooks_do_not_fail_job(spark, make_data):
    # Synthetic workbooks with one byte changed in either the ZIP container or an uncompressed part.
    valid_xlsx = build_workbook({"S": [["Name", 12.0], [], [1, None, "x"]]})
    with zipfile.ZipFile(io.BytesIO(valid_xlsx)) as workbook:
        parts = {name: workbook.read(name) for name in workbook.namelist()}

    def mutate_each_byte(content):
        return (
            content[:i] + byte + content[i + 1 :]
            for i in range(len(content))
            for byte in (b"9", b"\xff")
        )

    contents = [
        build_zip((parts | {name: mutated}).items())
        for name in parts
        for mutated in mutate_each_byte(parts[name])
    ]
    contents += mutate_each_byte(valid_xlsx)
    folder = make_data(
        release_files=[
            (f"{number}.xlsx", content, NOW) for number, content in enumerate(contents)
        ]
    )
    assert (
        0
        < files.read_workbook_cells(spark, folder).select("path").distinct().count()
        < len(contents)
    )


def test_conversion_writes_plain_csv_partitioned_by_source(spark, make_data, tmp_path):
    folder = make_data(release_files=[("main/yob2020.txt", "Éla,F,3".encode(), NOW)])
    files.convert_source_files(spark, folder, out=str(tmp_path))
    (output_path,) = tmp_path.glob("converted_rows/*/source_id=main/*.csv")
    header, row = csv.reader(output_path.read_text(encoding="utf-8").splitlines())
    assert header == ["filename", "name", "sex", "count", "rank", "year"]
    assert row == ["yob2020.txt", "Éla", "F", "3", "", "2020"]


def build_recoded_csv(records, line_terminator="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [["Name", "Number", "Rank", "Year"], *records]
    )
    return buffer.getvalue().encode()


def assert_conversion_matches_reference(spark, make_data, contents):
    release_files = [
        (f"main/{number}.csv", content, NOW) for number, content in enumerate(contents)
    ]
    folder = make_data(
        source_manifest=[source("main", "recoded_csv")], release_files=release_files
    )
    rows = [
        row
        for file in brute_force.parse_source_files(read_tables(folder))
        for row in file["rows"]
    ]
    assert_records_equal(files.convert_source_files(spark, folder), rows)


@given(
    st.lists(
        st.lists(
            st.text(' ,"\\\n\r\t\0#aé\N{BYTE ORDER MARK}', max_size=6), max_size=6
        ),
        min_size=80,
    )
)
def test_conversion_round_trips_arbitrary_csv_values(spark, make_data, records):
    assert_conversion_matches_reference(
        spark, make_data, [build_recoded_csv(records), build_recoded_csv(records, "\n")]
    )


def test_conversion_round_trips_special_character_sequences(spark, make_data):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(' ,"\\\n\r\0#a', repeat=length)
    ]
    assert_conversion_matches_reference(
        spark,
        make_data,
        [build_recoded_csv([[value, f"a{value}a", "", value] for value in values])],
    )


def test_large_file_is_split_on_record_boundaries(spark, make_data):
    records = [
        [f'line\n"{number}",\nbreak', number]
        for number in range(3 * delimited.BLOCK_RECORDS + 7)
    ]
    assert len(build_recoded_csv(records)) > delimited.SMALL_FILE_BYTES
    assert_conversion_matches_reference(
        spark,
        make_data,
        [build_recoded_csv([*records, ['"' * 50_000, *[""] * 20_000]])],
    )


def test_large_file_is_parsed_by_multiple_tasks(spark, make_data):
    folder = make_data(
        release_files=[("main/yob2020.txt", b"Orlessa,F,1\n" * 40_000, NOW)]
    )
    counts_df = (
        files.read_yearly_text(spark, folder)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


def test_single_archive_is_unpacked_by_multiple_tasks(spark):
    buffer = io.BytesIO(b"a stub before the archive")
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    with zipfile.ZipFile(buffer, "a") as archive:
        for number in range(40):
            archive.writestr(
                f"{number}.csv", str(number) * 99, compression_methods[number % 4]
            )
    input_df = spark.createDataFrame(
        [("a.zip", buffer.getvalue(), "*")], ["path", "content", "pattern"]
    ).coalesce(1)
    rows = (
        archives.unpack_members(input_df, ["path"])
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    contents = {row.member: row.content for row in rows if row.content}
    assert contents == {f"{number}.csv": b"%d" % number * 99 for number in range(40)}
    assert len({row.task for row in rows}) > 1


def test_large_workbooks_match_reference_with_distributed_shared_strings(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(unpack, "LARGE_WORKBOOK_BYTES", 0)
    rows = [
        row
        for file in brute_force.parse_source_files(read_tables(odd_dir))
        for row in file["rows"]
    ]
    assert_records_equal(files.convert_source_files(spark, odd_dir), rows)


def test_rejects_large_workbook_with_any_corrupt_part(
    spark, make_data, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(unpack, "LARGE_WORKBOOK_BYTES", 0)
    sheets = {"Data": [["Ann", "", 5.0], [""], [None, "Ann"]], "Notes": [["A note"]]}
    # Simulate corruption: one workbook references a missing shared string, and two have a truncated part.
    workbooks = {
        "sound": build_workbook(sheets),
        "pointer": build_workbook(sheets | {"Notes": [[b'<c t="s"><v>99</v></c>']]}),
    }
    with zipfile.ZipFile(io.BytesIO(workbooks["sound"])) as workbook:
        for part in ("sheet1", "sharedStrings"):
            workbooks[part] = build_zip(
                (name, workbook.read(name)[: -3 if part in name else None])
                for name in workbook.namelist()
            )
    folder = make_data(
        release_files=[
            (f"{name}.xlsx", content, NOW) for name, content in workbooks.items()
        ]
    )
    cells = [
        ("Data", 1, 1, "Ann"),
        ("Data", 1, 3, "5"),
        ("Data", 3, 2, "Ann"),
        ("Notes", 1, 1, "A note"),
    ]
    assert_rows_equal(
        files.read_workbook_cells(spark, folder),
        [("sound.xlsx", *cell) for cell in cells],
    )
