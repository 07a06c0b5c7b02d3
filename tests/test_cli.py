"""CLI tests using the bundled configuration and a real landing directory."""

import json
from pathlib import Path

import pytest

from onomast import cli
from onomast.jobs.configure import load_configuration
from onomast.plans.context import NOW_SETTING
from onomast.tables import COUNTRIES
from onomast.warehouse import Warehouse
from tests.builders import NOW, source

CONFIG = str(Path(__file__).parents[1] / "config" / "us_uk_ireland.json")


@pytest.fixture
def command(spark, configure, tmp_path, capsys):
    """Provide a CLI runner that expands @ to `tmp_path` and returns the exit code and stdout with spaces removed."""
    configure({NOW_SETTING: NOW.isoformat()})

    def run(command_line):
        exit_code = cli.main(
            [
                arg.replace("@", str(tmp_path)).replace("CONFIG", CONFIG)
                for arg in command_line.split()
            ]
        )
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run


@pytest.fixture
def land(tmp_path):
    landing_dir = tmp_path / "landing" / "usa" / "forenames"
    landing_dir.mkdir(parents=True)
    return lambda year, text: (landing_dir / f"yob{year}.txt").write_text(text)


NAME_HISTORY_COMMAND = (
    "plan name_history --data @/warehouse --set name=Ann --set country=US"
)


def test_ingests_and_queries_landing_files_end_to_end(command, land):
    land(2020, "ann,F,4321")
    source_args = "--source ssa_forenames --source census_surnames"
    exit_code, report = command(
        f"run --warehouse @/warehouse --config CONFIG --landing @/landing {source_args}"
    )
    assert exit_code == 1 and "|loaded|" in report and "|failed|" in report
    assert "|UnitedStates|2020|Female|4321|" in command(NAME_HISTORY_COMMAND)[1]


def test_watch_ingests_new_files(command, land):
    land(2020, "Ann,F,1")
    command("watch --warehouse @/warehouse --config CONFIG --landing @/landing")
    land(2021, "Ann,F,2")
    command("watch --warehouse @/warehouse --landing @/landing")
    exit_code, history = command(NAME_HISTORY_COMMAND)
    assert (
        exit_code == 0 and "|2020|Female|1|" in history and "|2021|Female|2|" in history
    )


def test_plans_are_listed_with_their_parameters(command):
    assert "biggest_moverslimit=20" in command("list")[1]


def test_invalid_configuration_leaves_warehouse_unchanged(spark, tmp_path):
    sources = [
        source("a", reader="typo"),
        source("a"),
        source("b", kind="surname"),
        source("c", file_pattern="*/x"),
    ]
    (tmp_path / "bad.json").write_text(
        json.dumps({"countries": [{"country_id": 1}], "source_manifest": sources})
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(
        ValueError,
        match="a is listed twice.*unknown reader typo.*no surname staging.*last part",
    ):
        load_configuration(warehouse, str(tmp_path / "bad.json"))
    assert not warehouse.has_written(COUNTRIES)
