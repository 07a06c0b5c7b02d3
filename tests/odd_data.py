"""A small data set that is dense in edge cases. Everything in it, the damaged files too, is made up for the tests."""

import random
from datetime import date, timedelta

from tests.builders import NOW, build_category_page, source, build_workbook, build_zip

BASE_URL = "https://wiki.example"
VALID_NAMES = "Orlessa ORLESSA Orlesa Orlessah Tavrund Lua Lia Lina Alia Mason Éla-torn Øy Ǿn Жанна ǆemal".split()
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        "  ",
        " a j ",
        "A J K",
        "a  j",
        "St. John",
        "o'LEARY",
        "J0hn",
        "Ann\n",
        "\tAnn",
        "-",
        "'",
        "x" * 300,
    ),
    *(
        "E\N{COMBINING ACUTE ACCENT}la",
        "Henry \N{SMALL ROMAN NUMERAL EIGHT}",
        "Ann\xa0",
        "MCDONALD",
        "macleanmckay",
    ),
    *(
        "Jones (name)",
        " Jones (a) (b) ",
        "(name)",
        "Jo.nes (x)",
        "Jones\t(x)\n",
        "100%",
        "a_b",
        "A J",
        "O'Leary-Ó Ann",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-3",
        "+7",
        "007",
        " 12 ",
        "5\n",
        "\t5",
        "1.0",
        "1e3",
        "1,000",
        "١٢",
        "+",
        "..",
    ),
    *("2147483647", "2147483648", "-2147483648", "000000000000012"),
]
EDGE_CASE_YEARS = [
    None,
    "",
    " ",
    "0000",
    "1",
    "202",
    "1790",
    "1974",
    " 2024",
    "+2024",
    "02024",
    "-2024",
    "10000",
    "20x4",
]
EDGE_CASE_SEXES = [None, "", "f", " m ", "X", "Male", "F\t"]


def tables():
    rng = random.Random(7)
    manifest = _make_manifest()
    return {
        "source_manifest": manifest,
        "release_files": [
            (path, content, NOW) for path, content in _make_release_files().items()
        ],
        **_pages(),
        **_make_raw_rows(rng, manifest),
        "file_log": _make_file_log(rng, manifest),
        **_make_entry_tables(rng),
        "name_requests": _make_name_requests(rng),
    }


def _make_manifest():
    year_options = {"filename_date_re": r"(\d{4})"}
    ranked_versions = [
        {
            "version": "old",
            "last_year": 2021,
            "sheets": ["6"],
            "skip_rows": 1,
            "notes_before_header": True,
        },
        {
            "version": "new",
            "first_year": 2022,
            "last_year": 2023,
            "sheets": ["T6", "6"],
            "skip_rows": 2,
        },
    ]
    statbank_versions = [
        {
            "version": "ranks",
            "last_year": 2019,
            "name_column": "Surname",
            "value_meaning": "rank",
        },
        {
            "version": "counts",
            "first_year": 2015,
            "name_column": "Surnames",
            "value_meaning": "count",
        },
    ]
    girls_versions = [{"version": "v1", "name_column": "Girls Names", "sex": "F"}]
    return [
        source(
            "vas_forenames", max_rejected_pct=30, file_pattern="vas_forenames/*yob*.txt"
        ),
        source("recoded", "recoded_csv", max_rejected_pct=100),
        source(
            "ranked",
            "ranked_sheet",
            place="XB-BRE",
            versions=ranked_versions,
            **year_options,
        ),
        source(
            "blocks",
            "year_blocks",
            place="XB-NES",
            versions=[{"sheets": ["B", "G", "X"], "skip_rows": 1}],
        ),
        source(
            "girls",
            "statbank_forenames",
            "suppressed",
            versions=girls_versions,
            max_rejected_pct=0,
        ),
        source("nowhere", "recoded_csv", place="XB", file_pattern="recoded/a*.csv"),
        source("census", "census_csv", "census"),
        source(
            "summed",
            "snapshot_csv",
            "summed",
            "XB-BRE",
            expected_columns=["Surname", "Count"],
        ),
        source(
            "register",
            "timeseries_sheet",
            "register",
            "XB-BRE",
            versions=[{"sheets": ["S", "T"], "skip_rows": 0}],
        ),
        source(
            "bank",
            "statbank_surnames",
            "rank_only",
            versions=statbank_versions,
            **year_options,
        ),
        source("headers", "snapshot_csv", "summed", "XB-OUT"),
        source("fileless", "snapshot_csv", "summed", file_pattern="f+(x)/[a]?.csv"),
        source("origins", "origin_pages", "presence", "XB-NES"),
        source("lists", "ranked_pages", "wiki", "XB-BRE"),
    ]


def _make_release_files():
    formula_cell = b'<c r="C5"><f>6+6</f><v>12.0</v></c>'
    rich_text_cell = b'<c t="inlineStr"><is><r><t>Li</t></r><r><t>na</t></r><rPh><t>guide</t></rPh></is></c>'
    table = [
        ["Rank", "Name", "Count"],
        [1, " Tavrund", 50],
        [2, rich_text_cell, formula_cell],
        [None, "Mason", "[x]"],
        [4, "Lone"],
    ]
    year_blocks = [
        ["Title"],
        ["2023 Name", "2000", "Rank", "All years", None, None, 2024],
        ["Lua", 10, 1, "Lua", 99, 1, " Lia\xa0", " +007 ", ".."],
        [" ", "-0", "-", None, None, None, "Lia", "..", 2],
        ["Alia", 1.5, 1, None, None, None, "Alia", "-012", "=3"],
        [None, 5, 1, None, None, None, "Lina", "1" * 25],
    ]
    special_chars = 'a "b" \\" c\\\t,\n# '
    statbank_template = "Statistic Label,Year,{},VALUE\nA Rank,2019,Mason,3\nCount,2019,Mason,400\nRANK,2019,Lua,\n"
    return {
        "vas_forenames/yob2024.txt": b'\xef\xbb\xbfOrlessa,F,30\r\n\r\n Lua ,F,7,x \n"Ann,F",3\nshort,F\n,,\nLia,F,7',
        "vas_forenames/_yob1_yob20231.txt": b"Orlessa,F,20\nOrlessa,F,20\nL\xff\xe2\x82a,F,2\nTavrund,M,4\xc2\xa0\n",
        "vas_forenames/yob.txt": b"Orlessa,F,1\n",
        "vas_forenames/yob2000.txt": b"",
        "vas_forenames/.yob2001.txt": b"Hidden,F,1\n",
        "vas_forenames/yob2002.TXT": b"Loud,F,1\n",
        "vas_forenames/deep/yob2003.txt": b"Deep,F,1\n",
        "recoded/a.csv": b"Year,Sex,Name,Number,Rank\r\n"
        + b'2024, boy,"Ma,""son""\r\nJr",5,1,x\r\n\r\n \n""\n2024,Male,Lua,2',
        "recoded/b.csv": b'"Name",Number,"Ye\nar",Sex\nO"Neil,3,2020\n"Lia" ,"4",2021,B\n"open,1\n',
        "recoded/c.csv": b"\nYear,Sex,Name,Number\n2024,Girl,Lia,1\n",
        "ranked/Boys2020.xlsx": build_workbook(
            {"6": [["Name"], ["note", "x", "y"], [None, " NAME "], *table[1:]]}
        ),
        "ranked/girls_and_boys2019.xlsx": build_workbook(
            {"6": [[], [], [9, "Lua", 3]]}
        ),
        "ranked/girls2023.xlsx": build_workbook(
            {"T6": [["note"]], "6": [[], [], *table]}
        ),
        "ranked/girls2030.xlsx": build_workbook(
            {"6": [[], [], *table], "T6": [[], [], ["x"], [1, special_chars, "1E2"]]}
        ),
        "ranked/girls.xlsx": build_workbook(
            {"6": [[], ["rank"], [1, "Alia", b'<c r="C3"><v>1.5E2</v></c>']]}
        ),
        "ranked/babies2020.xlsx": build_workbook({"6": [[], *table]}),
        "ranked/boys2001.xlsx": build_workbook({"6": table})[:200],
        "ranked/boys2002.xlsx": build_zip([("other.txt", "no workbook")]),
        "blocks/wide.xlsx": build_workbook(
            {"G": year_blocks, "B": year_blocks[:3], "X": year_blocks}
        ),
        "blocks/headless.xlsx": build_workbook(
            {"B": [year_blocks[1], [], year_blocks[2]]}
        ),
        "girls/a.csv": b"\xef\xbb\xbf Year ,Girls Names,VALUE,Statistic Label\n"
        + b"2024,Lua,\n2024,Lia\n2024,Lia,2,A Rank \n",
        "girls/b.csv": b"Year,Boys Names,VALUE\n2024,Mason,2\n",
        "census/a.csv": "count,x,name\n9,,o'leary-AB0CD\n,,Blank\n3\n(S),, éLA\xa0\n4,,ALL OTHER NAMES\n".encode(),
        "census/twice.csv": b"name,count,name\nFirst,2,Last\n",
        "census/b.csv": b"Name, count\nMason,1\n",
        "summed/a.csv": b' "Surname",Count \r\nMASON,5\n',
        "summed/b.csv": b'"Surname",Count\r\nMASON,5\nMason,5\nMason,5\n',
        "summed/c.csv": b"Count,Sur\xffname,\n7,Mason\n",
        "summed/d.dat": b"Count,Surname\n7,Mason\n",
        "summed/e.csv": b" \nSurname,Count\n",
        "register/a.xlsx": build_workbook(
            {
                "T": table,
                "S": [[], [2014, "Mason", 4, 1], [None, " ", 2], [2014, "Lua"]],
            }
        ),
        "register/b.xlsx": build_workbook({"T": table}),
        "bank/2016.csv": statbank_template.format("Surname").encode(),
        "bank/2021.csv": statbank_template.format("Surnames").encode(),
        "bank/undated.csv": b"Year,Surname,VALUE\n2018,Lina,8\n",
        "headers/a.csv": b"Surname,Count\n",
        "headers/b.csv": b"\xef\xbb\xbf",
        "ffx/a.csv": b"Surname,Count\nStray,1\n",
        "bundles/a.zip": build_zip(
            [
                ("x/a.csv", "first"),
                ("y/a.csv", "last"),
                ("d.csv/", ""),
                ("e.csv", ""),
                ("f.CSV", "x"),
                ("g.zip", "x"),
            ]
        ),
        "bundles/b.zip": b"PK\x03\x04 cut short",
        "bundles/c.zip": b"",
    }


def _pages():
    titles = [
        "O&#039;Brien (surname)&nbsp;",
        "&amp;eacute;",
        "Ren&eacute",
        "LIST OF names",
        "Clan Ross",
        "(x)",
        "a)",
    ]
    ranking_template = (
        '<dd>1. <a href="x"> Mason\xa0</a> 1,234</dd><dd>2.<a>Lua</a> ,</dd>'
    )
    ranking_template += "<dd>{0}. <a>O&#39;X</a>{0}<dd>4. <a>LUA</a>9"
    pages = {
        "/a": build_category_page(["Mason", "Overview", *titles], "/b?x=1&amp;y=2"),
        "/b?x=1&y=2": build_category_page(
            ["MASON (a) (b)", "Lua", "Lúa"], f"{BASE_URL}/c"
        ),
        "/c": build_category_page(["Lina"], "/b?x=1&amp;y=2"),
        "/self": build_category_page(["lua"], "/self"),
        "/dead": build_category_page(["Alia"], "/missing"),
        "/blank": build_category_page(["Lia"], ""),
        "/failed": None,
        "/top": ranking_template.format("9" * 20),
        **{
            f"/long/{i}": build_category_page([f"Page{'s' * i}"], f"/long/{i + 1}")
            for i in range(17)
        },
    }
    start_urls = [
        "/c",
        "/a",
        "/self",
        "/dead",
        "/failed",
        "/missing",
        "/long/0",
        "/long/1",
        "/blank",
        "/a",
    ]
    targets = [
        ("origins", "category", url, f"tag{index % 3}", "OVERVIEW")
        for index, url in enumerate(start_urls)
    ]
    targets += [
        ("lists", "category", url, f"local{url}", None) for url in ("/self", "/a")
    ]
    targets += [
        (source_id, "ranking", "/top", "top", None)
        for source_id in ("lists", "origins", "unknown")
    ]
    return {
        "wiki_pages": [(BASE_URL + url, html) for url, html in pages.items()],
        "scrape_targets": [
            (index, *row[:2], BASE_URL + row[2], *row[3:])
            for index, row in enumerate(targets)
        ],
    }


def _make_raw_rows(rng, manifest):
    def sample_value(valid_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.15 else valid_values)

    raw_tables = {"raw_forenames": [], "raw_surnames": []}
    for entry in [*manifest, source("unknown"), source("unknown", staging="census")]:
        for _ in range(0 if entry["source_id"] == "headers" else 500):
            row = {
                "source_id": entry["source_id"],
                "name": sample_value(VALID_NAMES, EDGE_CASE_NAMES),
                "sex": sample_value("FM", EDGE_CASE_SEXES),
                "count": sample_value(
                    ["1", "3", "10", "10", "23", "50", "137"], EDGE_CASE_NUMBERS
                ),
                "rank": sample_value(["1", "2", "30"], EDGE_CASE_NUMBERS),
                "year": sample_value(
                    ["1975", "2014", "2015", "2019", "2020", "2022", "2023", "2024"],
                    EDGE_CASE_YEARS,
                ),
                "file_log_id": rng.choice([None, *range(-5, 120)]),
                "loaded_at": sample_value(
                    [NOW - timedelta(hours=24 * (len(entry["source_id"]) - 5))], [None]
                ),
            }
            raw_tables[f"raw_{entry['kind']}s"] += [row] * sample_value([1], [2])
    raw_tables["raw_forenames"].append(
        {"source_id": "blocks", "name": "Lua", "sex": "M", "count": "4", "year": "2027"}
    )
    return raw_tables


def _make_file_log(rng, manifest):
    return [
        {
            "id": log_id,
            "source_id": rng.choice(
                [*(entry["source_id"] for entry in manifest[:-2]), "unknown"]
            ),
            "filename": rng.choice(["", "a.csv", "a.csv", "B.csv", "é.csv"]),
            "file_hash": rng.choice([None, "ab", "cd", "ef"]),
            "file_size_bytes": rng.choice([None, 10]),
            "status": rng.choice(["success", "success", "failed", "rejected"]),
            "row_count": rng.choice([None, 0, 1, 20, 40, 1000]),
            "forced": False,
            "started_at": NOW
            - timedelta(
                days=rng.choice([1, 30]), microseconds=rng.choice([0, 0, 0, 1])
            ),
        }
        for log_id in range(110)
    ]


def _make_entry_tables(rng):
    def sample_value(valid_value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else valid_value

    changes = [
        {
            "change_id": 1000 * i - 50_000,
            "op": rng.choice(["insert", "update", "update", "delete"]),
            "entry_id": rng.choice([3, rng.randrange(40), rng.randrange(40) << 16]),
            "name": sample_value(
                f"Name {i}", None, "", " ", "\N{SLIGHTLY SMILING FACE}" * 100, "x" * 101
            ),
            "name_type": sample_value("surname", None, "Surname"),
            "gender_code": sample_value("F", None, "f"),
            "year": sample_value(2000, None, 1799, 1800, 2100, 2101, 2**31 - 1),
            "count": sample_value(5, None, 0, -1),
            "notes": sample_value(None, ""),
            "requested_at": NOW - timedelta(minutes=rng.randrange(1000)),
        }
        for i in range(400)
    ]
    changes += rng.sample(changes, 60)
    rng.shuffle(changes)
    entries = [
        (entry_id, "Stored", "forename", "ZZ", None, date(1999, 1, 1), 1, "")
        for entry_id in range(0, 60, 3)
    ]
    return {"user_entries": entries, "entry_changes": changes}


def _make_name_requests(rng):
    search_terms = [
        *(
            "orlessa",
            "ORLESSA",
            " Orlessa",
            "Orles%",
            "%ssa",
            "L_a",
            "%i%",
            "___",
            "%",
            "",
            "Nobody",
        ),
        *("ÉLA-TORN", "Ela%"),
        *(
            "a.j.",
            "a_j_",
            "%a%a%",
            "M\\ason",
            "100\\%",
            "a\\_b",
            "x" * 300,
            "x%x",
            "жанна",
            "St. J%",
            "L[u]a",
            "^%",
        ),
    ]
    requests = [
        (endpoint, term)
        for endpoint in ("forename", "surname")
        for term in search_terms * 2
    ]
    requests += [
        ("compare", " ,\xa0".join(rng.choices(search_terms, k=3))) for _ in range(30)
    ]
    countries = [None, "XA", "XB", "XB-BRE", "xa"]
    genders = [None, None, "F", "M", "f"]
    return [
        (i, *request, rng.choice(countries), rng.choice(genders))
        for i, request in enumerate(requests)
    ]
