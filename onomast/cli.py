"""Command-line interface for updating a warehouse or running a plan by name."""

from __future__ import annotations

import argparse
import inspect
import json
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pandas import Timedelta
from pyspark.sql import SparkSession

from onomast.jobs.configure import load_configuration
from onomast.jobs.dashboards import refresh_dashboards
from onomast.jobs.run import STOPPED_CONDITION, run_sources
from onomast.plans.catalog import PLANS
from onomast.plans.context import NOW_SETTING, WIKI_SITE, get_current_time
from onomast.session import build_session
from onomast.sources.disk import LandingFolder
from onomast.streaming import arrivals
from onomast.views import WarehouseViews
from onomast.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if any source failed its load, checks or quality gate."""
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _list_plans(options: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        parameters = list(inspect.signature(plan).parameters.values())[2:]
        print(
            name,
            *(
                f"{parameter.name}={json.dumps(parameter.default)}"
                for parameter in parameters
            ),
        )
        print("   ", inspect.getdoc(plan))


def _execute_plan(options: argparse.Namespace) -> None:
    result_df = PLANS[options.name](
        _get_spark_session(options), options.data, **dict(options.set)
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)


def _run_sources(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(options)
    now = get_current_time(warehouse.spark)
    sources = WarehouseViews(warehouse, now).manifest.only(options.source)
    report_df = run_sources(
        warehouse,
        now,
        options.source,
        force=options.force,
        strict=options.strict,
        site=options.site,
        landing_files=(
            LandingFolder(warehouse.spark, options.landing, sources).scan()
            if options.landing
            else None
        ),
    )
    if options.dashboards:
        refresh_dashboards(warehouse, now)
    report_df.orderBy("source_id").show(report_df.count(), truncate=False)
    return 0 if report_df.where(STOPPED_CONDITION).isEmpty() else 1


def _watch_landing_folder(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)

    def clock() -> datetime:
        return get_current_time(warehouse.spark) if options.now else datetime.now(UTC)

    arrivals.load_folder(warehouse, options.landing, clock)
    while options.every:
        time.sleep(options.every.total_seconds())
        arrivals.load_folder(warehouse, options.landing, clock)


def _list_retired_folders(options: argparse.Namespace) -> None:
    for folder in Warehouse(
        _get_spark_session(options), options.warehouse
    ).retired_folders():
        print(folder)


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = build_session(options.master)
    spark.conf.set(NOW_SETTING, options.now or datetime.now(UTC).isoformat())
    return spark


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(
        _get_spark_session(options), options.warehouse, start_from=options.data
    )
    if options.config:
        load_configuration(warehouse, options.config)
    return warehouse


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session_args.add_argument("--now", help="an ISO time to use in place of the clock")
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help="where results are kept from run to run"
    )
    input_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    input_args.add_argument(
        "--data", help="a folder of input tables for a new warehouse to start from"
    )
    input_args.add_argument(
        "--config",
        help="a JSON file of countries, genders, sources and scrape targets to load first",
    )

    parser = argparse.ArgumentParser(
        prog="onomast", description="Forename and surname statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", parents=[input_args], help="take sources from their files to the marts"
    )
    run.add_argument(
        "--landing", help="a folder of release files to use in place of their table"
    )
    run.add_argument(
        "--source", action="append", help="run only this source; may be repeated"
    )
    run.add_argument(
        "--force",
        action="store_true",
        help="reload sources whose files have not changed",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="do not publish for a source that fails a step",
    )
    run.add_argument(
        "--site",
        default=WIKI_SITE,
        help="what relative links in stored pages are relative to",
    )
    run.add_argument(
        "--dashboards",
        action="store_true",
        help="refresh the dashboard datasets afterwards",
    )
    run.set_defaults(command=_run_sources)

    watch = subparsers.add_parser(
        "watch",
        parents=[input_args],
        help="bring new and rewritten files into the marts",
    )
    watch.add_argument(
        "--landing", required=True, help="the folder in which release files arrive"
    )
    watch.add_argument(
        "--every",
        type=Timedelta,
        help="look again after this time, such as '5 minutes', for ever",
    )
    watch.set_defaults(command=_watch_landing_folder)

    plan = subparsers.add_parser(
        "plan", parents=[session_args], help="run one plan and show or save its result"
    )
    plan.add_argument("name", choices=PLANS, metavar="NAME")
    plan.add_argument(
        "--data", required=True, help="a folder of input tables, or a warehouse"
    )
    plan.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="JSON or text",
    )
    plan.add_argument("--rows", type=int, default=20, help="how many rows to show")
    plan.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )
    plan.set_defaults(command=_execute_plan)

    subparsers.add_parser(
        "list", help="list all plans with their parameters"
    ).set_defaults(command=_list_plans)
    retired = subparsers.add_parser(
        "retired",
        parents=[warehouse_args],
        help="list folders that hold no current rows",
    )
    retired.set_defaults(command=_list_retired_folders)
    return parser
