"""Test loading ZIP releases, plain files and sheets by declared headers, including schema changes between releases."""

import csv
import io
import re
import zipfile
from contextlib import suppress
from fnmatch import fnmatchcase
from itertools import product
from onomast.jobs.intake import MISSING_COLUMNS, UNLISTED_FILES
from onomast.jobs.layouts import load_with_layouts
from onomast.plans import runs
from onomast.plans.context import open_write_views
from onomast.sources import unpack
from onomast.sources.rows import ROW_FIELDS
from onomast.tables import FILE_LOG, RELEASE_FILES, SURNAMES
from onomast.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    NOW,
    assert_rows_equal,
    read_tables,
    source,
    build_workbook,
    build_zip,
)


def extract_declared_fields(config, header, records):
    """Yield each record's raw fields, followed by the declared columns missing from the header."""
    missing_columns = (
        ",".join(
            column for column in config["headers"].values() if column not in header
        )
        or None
    )
    for record in filter(None, records):
        values = dict(zip(header, record + [""] * len(header)))
        yield *(
            values.get(config["headers"].get(field)) or None for field in ROW_FIELDS
        ), missing_columns


def parse_csv_fields(config, content):
    header, *records = csv.reader(
        io.StringIO(content.decode("utf-8-sig", "replace") or "\n", newline="")
    )
    return extract_declared_fields(config, header, records)


def compute_expected_rows(folder):
    members, rows = {}, []
    for file in (
        file
        for file in read_tables(folder)["release_files"]
        if file["path"].endswith(".zip")
    ):
        with suppress(zipfile.BadZipFile), zipfile.ZipFile(
            io.BytesIO(file["content"])
        ) as archive:
            members |= {
                (file["path"], item.filename.split("/")[-1]): archive.read(item)
                for item in archive.infolist()
            }
    for (path, member), content in members.items():
        for config in (
            zip_source
            for zip_source in runs.ZIP_SOURCES
            if fnmatchcase(member, zip_source["member_pattern"])
        ):
            rows += [
                (config["source_id"], path, member, *values)
                for values in parse_csv_fields(config, content)
            ]
    return rows


def compute_expected_plain_rows(folder):
    for file, config in product(
        read_tables(folder)["release_files"], runs.PLAIN_SOURCES
    ):
        filename, header_row = file["path"].split("/")[-1], config.get("header_row")
        if filename.startswith(".") or not re.fullmatch(
            config["file_pattern"].replace("*", "[^/]*"), file["path"]
        ):
            continue
        if header_row is None:
            yield from (
                (config["source_id"], filename, None, *row)
                for row in parse_csv_fields(config, file["content"])
            )
        for sheet, cells in brute_force.read_sheets(file["content"]).items():
            if sheet != config.get("sheet", sheet):
                continue
            rows = {
                row_no: [row.get(column + 1, "") for column in range(max(row))]
                for row_no, row in cells.items()
            }
            values = extract_declared_fields(
                config,
                rows.get(header_row, []),
                [rows[row_no] for row_no in rows if row_no > header_row],
            )
            yield from ((config["source_id"], filename, sheet, *row) for row in values)


def test_sample_files_and_sheets_match_reference(spark, sample_dir):
    expected = [row[:4] + row[5:] for row in compute_expected_plain_rows(sample_dir)]
    assert len({row[0] for row in expected}) == len(runs.PLAIN_SOURCES)
    assert_rows_equal(runs.load_plain_releases(spark, sample_dir), expected)


def test_load_uses_per_sheet_headers_and_reports_missing_columns_and_sheets(
    spark, make_data, tmp_path
):
    notes = [["Note"], [], []]
    sheets = {
        "A": [
            *notes,
            ["Surname", "Number", "Surname"],
            ["x", 5.0, " Mason"],
            [None, None, None, "far"],
        ]
    }
    release_files = {
        "drumvale/a_surnames.xlsx": build_workbook(
            sheets | {"No header": [*notes, [], ["y"]], "Empty": []}
        ),
        "drumvale/b_surnames.xlsx": b"no workbook",
        "drumvale/c_surnames.xlsx": b"",
        "brenmark_cwyllen/names.xlsx": build_workbook(sheets),
    }
    folder = make_data(release_files=[(*file, NOW) for file in release_files.items()])
    expected = [("A", " Mason", "5", "Rank,Year"), ("A", None, None, "Rank,Year")]
    for _ in range(2):
        loaded_df = runs.load_plain_releases(spark, folder, out=str(tmp_path)).drop(
            "source_id", "filename", "rank", "year"
        )
        assert_rows_equal(
            loaded_df,
            [*expected, ("No header", None, None, "Surname,Number,Rank,Year")],
        )
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.read(MISSING_COLUMNS).count()
        == warehouse.read(FILE_LOG).where("status = 'success'").count()
        == 3
    )
    expected_errors = [
        ("b_surnames.xlsx", "BadZipFile: File is not a zip file"),
        ("names.xlsx", "There is no sheet Table_6"),
    ]
    assert_rows_equal(warehouse.read(UNLISTED_FILES).drop("source_id"), expected_errors)


def test_sample_archives_match_reference(spark, sample_dir):
    assert compute_expected_rows(sample_dir)
    assert_rows_equal(
        runs.load_zip_releases(spark, sample_dir), compute_expected_rows(sample_dir)
    )


def test_zip_load_is_idempotent_preserves_values_and_reports_warnings(
    spark, make_data, tmp_path
):
    forenames = (
        '\ufeffName,Year,Name,Sex\r\nfirst,2020," A, ""B""\n",girl \r\n\r\nshort\r\n'
    )
    first_zip = build_zip(
        [
            ("in/forenames.csv", forenames),
            ("surnames.csv", ""),
            ("Surnames.csv", "Surname\nNo"),
        ]
    )
    second_zip = build_zip(
        [
            ("forenames.csv", "Name,Sex,Number,Rank,Year\nAnn,F,,1,2021"),
            ("surnames.csv", "Surname\n"),
        ]
    )
    folder = make_data(
        release_files=[
            ("x/a.zip", first_zip, NOW),
            ("b.zip", second_zip, NOW),
            ("c.zip", b"no archive", NOW),
        ],
        raw_forenames=[("zip_forenames", "Given")],
    )
    expected = [
        (
            "zip_forenames",
            "x/a.zip",
            "forenames.csv",
            ' A, "B"\n',
            "girl ",
            None,
            None,
            "2020",
            "Number,Rank",
        ),
        (
            "zip_forenames",
            "x/a.zip",
            "forenames.csv",
            None,
            None,
            None,
            None,
            None,
            "Number,Rank",
        ),
        (
            "zip_forenames",
            "b.zip",
            "forenames.csv",
            "Ann",
            "F",
            None,
            "1",
            "2021",
            None,
        ),
    ]
    for _ in range(2):
        assert_rows_equal(
            runs.load_zip_releases(spark, folder, out=str(tmp_path)), expected
        )
    warehouse = Warehouse(spark, str(tmp_path))
    loaded_files_df = (
        warehouse.read(FILE_LOG)
        .where("status = 'success'")
        .select("filename", "row_count")
    )
    assert_rows_equal(
        loaded_files_df, [("x/a.zip/forenames.csv", 2), ("b.zip/forenames.csv", 1)]
    )
    assert_rows_equal(
        warehouse.read(UNLISTED_FILES).drop("error"),
        [("zip_forenames", "c.zip"), ("zip_surnames", "c.zip")],
    )


def test_large_member_is_split_on_record_boundaries(spark, make_data, monkeypatch):
    monkeypatch.setattr(unpack, "CHUNK_BYTES", 7)
    text = '\ufeff"A\nnote",Surname,Count\r\n'
    text += "".join(f'a"b,"Ö\n""{number}"",\n",{number}\r\n' for number in range(200))
    folder = make_data(
        release_files=[("a.zip", build_zip([("surnames.csv", text)]), NOW)]
    )
    assert len(compute_expected_rows(folder)) == 200
    assert_rows_equal(
        runs.load_zip_releases(spark, folder), compute_expected_rows(folder)
    )


def test_censuses_with_different_headers_load_as_separate_years(spark, make_data):
    texts = {
        "2011.csv": "name,count\nMASON,5",
        "2022.csv": "Family,count\nMASON,7",
        "2023.csv": "name,count\nWEAVER,1",
    }
    release_files = [
        (f"main/{filename}", text.encode(), NOW) for filename, text in texts.items()
    ]
    folder = make_data(
        source_manifest=[source("main", "census_csv", "census")],
        release_files=release_files,
    )
    views = open_write_views(spark, folder, None)
    versions = [
        {"version": "old", "last_year": 2019},
        {"version": "new", "year": 2020, "headers": {"name": "Family"}},
    ]
    loaded_df = load_with_layouts(views, views.read(RELEASE_FILES), {"main": versions})
    assert_rows_equal(
        loaded_df.select("filename", "version", "year"),
        [("2011.csv", "old", "2010"), ("2022.csv", "new", "2020")],
    )
    assert_rows_equal(
        views.facts(SURNAMES), [("Mason", 1, 2010, 5), ("Mason", 1, 2020, 7)]
    )
