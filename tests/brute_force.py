"""Row-by-row Python reference implementations for verifying Spark logic that SQL cannot express."""

import csv
import hashlib
import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from xml.dom import minidom

ROW_COLUMNS = ("source_id", "filename", "name", "sex", "count", "rank", "year")


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def parse_source_files(data):
    """Return every source file with its layout, validation result and parsed rows."""
    parsed_files = []
    for source in data["source_manifest"]:
        pattern = re.escape(source["file_pattern"] or "").replace(r"\*", "[^/]*")
        for release_file in data["release_files"]:
            filename = release_file["path"].split("/")[-1]
            if re.fullmatch(pattern, release_file["path"]) and not filename.startswith(
                "."
            ):
                content = release_file["content"]
                file = (
                    source
                    | release_file
                    | {
                        "filename": filename,
                        "size_bytes": len(content),
                        "sha256": sha256(content),
                    }
                )
                file["text"] = content.decode("utf-8-sig", "replace")
                file |= _resolve_layout(file) | _validate_file(file)
                rows = (
                    (file["source_id"], filename, *(value or None for value in row))
                    for row in _parse_rows(file)
                )
                parsed_files.append(
                    file | {"rows": [dict(zip(ROW_COLUMNS, row)) for row in rows]}
                )
    return parsed_files


def _resolve_layout(file):
    date_match = file["filename_date_re"] and re.search(
        file["filename_date_re"], file["filename"]
    )
    year = int(date_match[1]) if date_match else None
    versions = file["versions"] or [{"version": None}]
    ranges = [
        range(version.get("first_year") or 0, (version.get("last_year") or 9999) + 1)
        for version in versions
    ]
    layout = next(
        (
            version
            for version, years in zip(versions, ranges)
            if year is None or year in years
        ),
        versions[-1],
    )
    return {"file_year": year, "version": layout["version"], "layout": layout}


def _validate_file(file):
    header = file["text"].split("\n")[0]
    columns = [field.strip().strip('"') for field in header.split(",")]
    should_validate = (
        file["expected_columns"]
        and file["filename"].endswith((".csv", ".txt"))
        and header.strip()
    )
    if should_validate and columns != file["expected_columns"]:
        return {"verdict": "rejected", "found_columns": ",".join(columns)}
    return {"verdict": "valid" if file["content"] else "skipped", "found_columns": None}


def _parse_rows(file):
    """Parse a file into (name, sex, count, rank, year) tuples."""
    parsers = {
        "yearly_text": _parse_yearly_rows,
        "ranked_sheet": _parse_ranked_rows,
        "timeseries_sheet": _parse_timeseries_rows,
        "year_blocks": _parse_block_rows,
    }
    return parsers.get(file["reader"], _parse_csv_rows)(file)


def _parse_yearly_rows(file):
    year_match = re.search("yob([0-9]{4})", file["filename"])
    for line in file["text"].split("\n"):
        fields = line.strip().split(",")
        if year_match and len(fields) >= 3:
            yield *fields[:3], None, year_match[1]


def _parse_csv_rows(file):
    reader, layout = file["reader"], file["layout"]
    header, *records = list(csv.reader(io.StringIO(file["text"], newline=""))) or [[]]
    if reader.startswith("statbank"):
        header = [column.strip() for column in header]
    for record in filter(None, records):
        row = {column: value.strip() for column, value in zip(header, record)}
        if reader == "census_csv" and row.get("name") and row.get("count"):
            yield row["name"].title(), None, row["count"], None, "2010"
        elif reader == "snapshot_csv" and row.get("Surname") and row.get("Count"):
            yield row["Surname"], None, row["Count"], None, "2014"
        elif reader == "recoded_csv":
            sex = "M" if row.get("Sex", "").lower().startswith("b") else "F"
            yield row.get("Name"), sex, row.get("Number"), row.get("Rank"), row.get(
                "Year"
            )
        elif (
            reader.startswith("statbank")
            and {"Year", "VALUE", layout["name_column"]} <= row.keys()
        ):
            name = row[layout["name_column"]]
            is_rank = row.get("Statistic Label", "").endswith("Rank")
            if reader == "statbank_surnames" and layout["value_meaning"] == "rank":
                if is_rank or "Statistic Label" not in header:
                    yield name, None, "1", row["VALUE"], row["Year"]
            elif not is_rank:
                yield name, layout["sex"], row["VALUE"], None, row["Year"]


def read_sheets(content):
    """Parse XLSX bytes into {sheet: {row number: {column number: text}}}, or {} if they are not a workbook."""
    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))
        workbook.getinfo("xl/workbook.xml")
    except (zipfile.BadZipFile, KeyError):
        return {}

    def find_elements(part, tag):
        return (
            minidom.parseString(workbook.read(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def extract_text(element, tag):
        nodes = (
            node
            for node in element.getElementsByTagName(tag)
            if node.parentNode.tagName != "rPh"
        )
        return "".join(child.data for node in nodes for child in node.childNodes)

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    sheets = defaultdict(lambda: defaultdict(dict))
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        for row in find_elements(parts[sheet.getAttribute("r:id")], "row"):
            column = 0
            for cell in row.getElementsByTagName("c"):
                letters = re.match("[A-Z]*", cell.getAttribute("r"))[0]
                column = (
                    sum(
                        (ord(c) - 64) * 26**power
                        for power, c in enumerate(reversed(letters))
                    )
                    or column + 1
                )
                value = extract_text(cell, "t") or extract_text(cell, "v")
                if cell.getAttribute("t") == "s":
                    value = shared_strings[int(value)]
                elif value and not cell.getAttribute("t") and float(value).is_integer():
                    value = str(int(float(value)))
                if value:
                    sheets[sheet.getAttribute("name")][int(row.getAttribute("r"))][
                        column
                    ] = value
    return sheets


def _read_layout_sheets(file):
    """Return the first row number after `skip_rows`, and the layout's sheets starting at that row."""
    sheets = read_sheets(file["content"])
    first_row = file["layout"]["skip_rows"] + 1
    layout_sheets = (sheets.get(name, {}) for name in file["layout"]["sheets"])
    return first_row, [
        {row_num: row for row_num, row in sheet.items() if row_num >= first_row}
        for sheet in layout_sheets
    ]


def _parse_ranked_rows(file):
    header_row, sheets = _read_layout_sheets(file)
    filename = file["filename"].lower()
    rows = next(filter(None, sheets), {})
    sex = "M" if "boy" in filename else "F" if "girl" in filename else None
    if file["layout"]["notes_before_header"]:
        labels = {
            row_num: [row.get(column, "").strip().lower() for column in (1, 2)]
            for row_num, row in rows.items()
        }
        header_row = min(
            (
                row_num
                for row_num, (a, b) in labels.items()
                if a == "rank" or b == "name"
            ),
            default=header_row,
        )
    for row_num, row in rows.items():
        if sex and row_num > header_row and 2 in row and 3 in row:
            yield row[2], sex, row[3], row.get(1), [
                *re.findall("[0-9]{4}", filename),
                "2024",
            ][0]


def _parse_timeseries_rows(file):
    header_row, sheets = _read_layout_sheets(file)
    for row_num, row in sheets[0].items():
        if row_num > header_row and 2 in row and 3 in row:
            yield row[2], None, row[3], row.get(4), row.get(1)


def _parse_block_rows(file):
    header_row, sheets = _read_layout_sheets(file)
    for sex, rows in zip("MF", sheets):
        labels = rows.pop(header_row, {})
        years = {
            column: label[:4]
            for column, label in labels.items()
            if column % 3 == 1 and re.match(r"\d{4}", label)
        }
        for row in rows.values():
            for column, year in years.items():
                name, count, rank = (
                    row.get(column + offset, "").strip() for offset in range(3)
                )
                rank = "" if rank in ("-", "..") else rank
                if (
                    column in row
                    and re.fullmatch("[+-]?[0-9]+", count)
                    and re.fullmatch("([+-]?[0-9]+)?", rank)
                ):
                    yield name, sex, str(int(count)), rank and str(int(rank)), year


def detect_changes(data, files):
    """Yield (source ID, current hash, loaded hash, action) for each file-based source."""

    def compute_fingerprint(file_hashes):
        return (
            sha256("".join(digest for _, digest in sorted(file_hashes)).encode())
            if file_hashes
            else None
        )

    for source_id in (
        source["source_id"]
        for source in data["source_manifest"]
        if source["file_pattern"]
    ):
        valid_files = [
            file
            for file in files
            if file["source_id"] == source_id and file["verdict"] == "valid"
        ]
        current_hash = (
            compute_fingerprint(
                [(file["filename"], file["sha256"]) for file in valid_files]
            )
            or ""
        )
        successes = [
            row
            for row in data["file_log"]
            if row["source_id"] == source_id and row["status"] == "success"
        ]
        latest = max((row["started_at"] for row in successes), default=None)
        loaded_hash = compute_fingerprint(
            [
                (row["filename"], row["file_hash"] or "")
                for row in successes
                if row["started_at"] == latest
            ]
        )
        yield source_id, current_hash, loaded_hash, (
            "skip" if current_hash == loaded_hash else "reload"
        )


def get_valid_files(files, source_ids):
    return [
        file
        for file in files
        if file["verdict"] == "valid" and file["source_id"] in source_ids
    ]


def get_valid_rows(files, source_ids):
    return [row for file in get_valid_files(files, source_ids) for row in file["rows"]]


def replace_source_rows(data, new_rows):
    """Return a copy of `data` with the raw rows overwritten for each source in `new_rows`."""
    kinds = {source["source_id"]: source["kind"] for source in data["source_manifest"]}
    replaced_sources = {row["source_id"] for row in new_rows}
    return data | {
        f"raw_{kind}s": [
            row
            for row in data[f"raw_{kind}s"]
            if row["source_id"] not in replaced_sources
        ]
        + [row for row in new_rows if kinds[row["source_id"]] == kind]
        for kind in ("forename", "surname")
    }


def _get_scrape_targets(data, page_type):
    readers = {
        source["source_id"]: source["reader"] for source in data["source_manifest"]
    }
    targets = (
        target | {"reader": readers.get(target["source_id"], "")}
        for target in data["scrape_targets"]
    )
    matching = (
        target
        for target in targets
        if target["page_type"] == page_type and target["reader"].endswith("_pages")
    )
    return sorted(matching, key=lambda target: target["target_id"])


def scrape_category_names(data):
    pages = {page["url"]: page["html"] or "" for page in data["wiki_pages"]}
    for target in _get_scrape_targets(data, "category"):
        is_paginated = target["reader"] == "origin_pages"
        url = target["url"]
        visited = []
        while url in pages and url not in visited and (is_paginated or not visited):
            visited.append(url)
            listing = re.search(
                r'<div id="mw-pages".*?</div>\s*</div>\s*</div>', pages[url], re.DOTALL
            )
            for position, entry in enumerate(
                re.findall("<li><a[^>]*>([^<]+)</a>", listing[0] if listing else ""), 1
            ):
                name = html.unescape(entry).strip()
                name = name.split("(")[0].strip() if name.endswith(")") else name
                is_non_name = not name or name.lower().startswith(
                    ("list of ", "clan ", "category:")
                )
                is_stop_name = (
                    target["stop_name"] is not None
                    and name.lower() == target["stop_name"].lower()
                )
                if not is_stop_name and not (is_paginated and is_non_name):
                    yield target | {
                        "page_no": len(visited),
                        "position": position,
                        "name": name,
                    }
            next_link = re.search(
                '<a[^>]*href="([^"]*)"[^>]*>next page</a>', pages[url]
            )
            url = next_link and re.sub(
                "^/", "https://wiki.example/", next_link[1].replace("&amp;", "&")
            )


def parse_ranked_entries(page):
    def parse_long(digits):
        return int(digits) if digits and int(digits) < 2**63 else None

    entries = re.findall(
        r"<dd>(\d+)\.\s*<a[^>]*>([^<]+)</a>\s*([\d,]*)", page or "", re.ASCII
    )
    return [
        (name.strip(), parse_long(rank), parse_long(count.replace(",", "")))
        for rank, name, count in entries
    ]


def scrape_surnames(data):
    """Return scraped surnames as dicts containing reader, source_id, name, rank, count and origin."""
    pages = {page["url"]: page["html"] for page in data["wiki_pages"]}
    merged, ranked_keys = {}, set()
    for entry in scrape_category_names(data):
        row = merged.setdefault(
            (entry["source_id"], entry["name"].upper()), entry | {"tags": []}
        )
        if entry["origin_tag"] not in row["tags"] and (
            entry["reader"] == "origin_pages" or not row["tags"]
        ):
            row["tags"].append(entry["origin_tag"])
    for target in _get_scrape_targets(data, "ranking"):
        for name, rank, count in parse_ranked_entries(pages.get(target["url"])):
            key = target["source_id"], name.upper()
            if target["reader"] == "ranked_pages" and key not in ranked_keys:
                ranked_keys.add(key)
                tags = [*merged.get(key, {}).get("tags", []), target["origin_tag"]]
                merged[key] = target | {
                    "name": name,
                    "rank": rank,
                    "count": count,
                    "tags": tags,
                }
    return [
        {"rank": None, "count": None, **row, "origin": ",".join(row["tags"])}
        for row in merged.values()
    ]


def replay_changes(data, valid_ids):
    """Apply changes in ID order and return the final entries and the outcome of each change."""
    entries = {entry["id"]: entry for entry in data["user_entries"]}
    outcomes = []
    for change_id, change in sorted(
        {change["change_id"]: change for change in data["entry_changes"]}.items()
    ):
        op, entry_id = change["op"], change["entry_id"]
        if change_id not in valid_ids:
            outcome = "invalid"
        elif op == "insert":
            outcome = "conflict" if entry_id in entries else "created"
        else:
            outcome = f"{op}d" if entry_id in entries else "not_found"
        if outcome == "deleted":
            del entries[entry_id]
        elif outcome in ("created", "updated"):
            year = change["year"] and date(change["year"], 1, 1)
            entries[entry_id] = change | {
                "id": entry_id,
                "name_type": change["name_type"] or "forename",
                "year": year,
            }
        outcomes.append((change_id, op, entry_id, outcome))
    return list(entries.values()), outcomes


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(shorter, longer)) if a != b),
        len(shorter),
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def spelling_families(births):
    """Compare one gender's names pairwise and return (name, births, parent, family, depth, family births) rows."""
    by_popularity = sorted(births, key=lambda name: (-births[name], name))
    parents = {
        name: next(other for other in by_popularity if is_one_edit_apart(name, other))
        for name in births
    }
    rows, totals = [], defaultdict(int)
    for name in births:
        family, depth = name, 0
        while parents[family] != family:
            family, depth = parents[family], depth + 1
        totals[family] += births[name]
        rows.append((name, births[name], parents[name], family, depth))
    return [(*row, totals[row[3]]) for row in rows]


def matches_like_pattern(pattern, name):
    tokens = re.findall(r"\\.|.", pattern.lower(), re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": ".", "\\": "(?!)"}.get(token) or re.escape(token[-1])
        for token in tokens
    )
    return bool(re.fullmatch(regex, name.lower(), re.DOTALL))
