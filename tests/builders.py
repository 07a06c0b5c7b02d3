"""Helpers for building small test inputs and comparing results regardless of row order."""

import io
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from onomast import tables
from onomast.plans import sql
from onomast.plans.catalog import PLANS

NOW = datetime(2025, 7, 1, tzinfo=UTC)
INPUT_TABLES = (
    tables.COUNTRIES,
    tables.GENDERS,
    tables.SOURCE_MANIFEST,
    tables.RELEASE_FILES,
    tables.SCRAPE_TARGETS,
    tables.WIKI_PAGES,
    tables.RAW_FORENAMES,
    tables.RAW_SURNAMES,
    tables.FILE_LOG,
    tables.USER_ENTRIES,
    tables.ENTRY_CHANGES,
    tables.NAME_REQUESTS,
    tables.CHART_REQUESTS,
)
MALE, FEMALE = 7, 9


def source(source_id, reader="yearly_text", staging="counted", place="XA", **overrides):
    """Build a manifest row for a source whose files are in a folder named after `source_id`."""
    return {
        "source_id": source_id,
        "kind": "forename" if staging in ("counted", "suppressed") else "surname",
        "iso_alpha2": place[:2],
        "subdivision_code": place if "-" in place else None,
        "reader": reader,
        "staging": staging,
        "file_pattern": None if reader.endswith("_pages") else f"{source_id}/*",
        "versions": [],
    } | overrides


DEFAULT_ROWS = {
    "countries": [
        (1, "Vastoria", "XA", "XAA", None, 3_000_000),
        (2, "Brenmark", "XB", "XBB", "XB-BRE", 0),
        (3, "Nether Eskay", "XB", "XBB", "XB-NES", None),
    ],
    "genders": [(MALE, "M", "Male"), (FEMALE, "F", "Female")],
    "source_manifest": [source("main")],
}


def write_tables(folder, **overrides):
    """Write every input table as Parquet. Each row is a dict, or a tuple of values for the leading columns."""
    for table in INPUT_TABLES:
        rows = (DEFAULT_ROWS | overrides).get(table.name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(table.fields.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.fields)),
            f"{folder}/{table.name}.parquet",
        )
    return str(folder)


def read_tables(folder):
    return {
        table.name: pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
        for table in INPUT_TABLES
    }


def run_sql(plan_name, folder):
    """Run a plan's SQL query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(sql.build_query(plan_name)))


def run_concurrently(action, names):
    """Call `action` for each name and return futures by name. Uses threads, as one small job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action, name) for name in names}


def submit_plans(spark, names, folder):
    """Run plans concurrently and return futures of Arrow tables, keyed by plan name."""
    return run_concurrently(lambda name: PLANS[name](spark, folder).toArrow(), names)


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or list of rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    tuples = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in tuples
    )


def assert_rows_equal(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"


def build_zip(members):
    """Build a ZIP archive from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(sheets):
    """Build an XLSX file from {sheet name: rows}. Each cell is a string, a number, None or raw XML bytes."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(value, address):
        if isinstance(value, bytes):
            return value.decode()
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    members, entries = [], []
    relationships = [
        f'<Relationship Id="s" Type="{rels_uri}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    ]
    for index, (name, rows) in enumerate(sheets.items()):
        # Number the parts in reverse so readers must resolve sheets through the relationships.
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        body = ""
        for row_num, row in enumerate(rows, 1):
            cells = "".join(
                render_cell(value, f"{chr(65 + column)}{row_num}")
                for column, value in enumerate(row)
            )
            body += f'<row r="{row_num}">{cells}</row>' if row else ""
        members.append(
            (
                f"xl/{part}",
                f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>",
            )
        )
        entries.append(
            f'<sheet name="{escape(name)}" sheetId="{index + 1}" r:id="r{index}"/>'
        )
        relationships.append(
            f'<Relationship Id="r{index}" Type="{rels_uri}/worksheet" Target="{part}"/>'
        )
    members += [
        (
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>{"".join(entries)}</sheets></workbook>',
        ),
        (
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        ),
        ("xl/sharedStrings.xml", f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"),
    ]
    return build_zip(members)


def build_category_page(names, next_page=None):
    """Build category page HTML, including entries outside the listing that the scraper must ignore."""
    items = "".join(f'<li><a href="/wiki/x">{name}</a></li>' for name in names)
    link = (
        "" if next_page is None else f'<a href="{next_page}" title="more">next page</a>'
    )
    return f'<li><a>Main</a></li><div id="mw-pages"><div><div>{items}</div>\n</div> </div>{link}<li><a>About</a></li>'


def assert_records_equal(actual_df, expected_records):
    """Assert that a DataFrame matches the expected dicts, comparing only the DataFrame's columns."""
    assert_rows_equal(
        actual_df,
        [
            [record.get(column) for column in actual_df.columns]
            for record in expected_records
        ],
    )
