"""A second, independent statement of what plans return, in DuckDB's SQL. The tests compare the two.

Each file is named for what it computes and may read the result of any other by that name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


def names() -> list[str]:
    """Everything that is stated in SQL."""
    return sorted(_load_sql_files())


def build_query(name: str) -> str:
    """One self-contained query for `name`, over the input tables alone."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_load_sql_files()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _resolve_dependencies(name: str) -> list[str]:
    """`name`, after all the files that it reads."""
    used = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [*(step for table in used for step in _resolve_dependencies(table)), name]
        )
    )
