"""CLI for daily runs, top-ups, rollbacks, configured jobs and individual queries."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, time
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from evenbook.plans.config import load_job
from evenbook.plans.runner import run_job
from evenbook.reconcile.daily import DailyJob
from evenbook.reconcile.layout import Layout, TableSpec
from evenbook.reconcile.passes import STANDARD_PASSES, with_enable_flags
from evenbook.session.settings import session_builder
from evenbook.sources.catalog import FILE_FORMATS
from evenbook.sources.database import Database
from evenbook.sources.ledgers import STANDARD_LEDGERS, STANDARD_POOLS, LedgerSpec

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "reconcile",
    "plans",
    "upkeep",
    "matching",
    "reports",
    "cards",
    "learning",
    "streaming",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on a table or configuration error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("evenbook").setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    try:
        options.command(options)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        print(f"evenbook: {exc}", file=sys.stderr)
        return 1
    return 0


def queries() -> dict[str, Query]:
    """Discover public functions in ``queries`` modules requiring only ``(spark, data_dir)``."""
    registry = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"evenbook.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and required_params == ["spark", "data_dir"]:
                registry[name] = function
    return registry


def _daily(options: argparse.Namespace) -> None:
    job = _build_daily_job(options)
    for process_date in job.run_range(
        options.date, options.until or options.date, options.cutoff
    ):
        print(f"Passes of {process_date}")
        job.audit(process_date).orderBy("pass_no").show()


def _top_up(options: argparse.Namespace) -> None:
    print(
        "The late rows are booked"
        if _build_daily_job(options).top_up()
        else "No row is late"
    )


def _roll_back(options: argparse.Namespace) -> None:
    print(
        "Undone:",
        ", ".join(_build_daily_job(options).roll_back(options.date)) or "nothing",
    )


def _build_daily_job(options: argparse.Namespace) -> DailyJob:
    ledgers = _read_specs(options.ledgers) if options.ledgers else {}
    layout = _read_layout(options.tables) if options.tables else Layout()
    return DailyJob(
        _open_database(options, options.database),
        ledgers=STANDARD_LEDGERS | ledgers,
        opening_pools=STANDARD_POOLS if options.inherit_pools else {},
        passes=with_enable_flags(
            STANDARD_PASSES, dict.fromkeys(options.passes, "true")
        ),
        keep_other_dates=options.keep_other_dates,
        layout=layout,
        undoable=options.undoable,
    )


def _job(options: argparse.Namespace) -> None:
    job = load_job(options.confdir, options.date, dict(options.variables))
    run_job(_open_database(options, job.database).spark, job, options.format)


def _query(options: argparse.Namespace) -> None:
    registry = queries()
    if options.name not in registry:
        raise ValueError(
            f"There is no query {options.name}; `evenbook list` names them all"
        )
    result = registry[options.name](session_builder().getOrCreate(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _open_database(options: argparse.Namespace, name: str) -> Database:
    builder = (
        session_builder().enableHiveSupport() if options.hive else session_builder()
    )
    if options.attach is None:
        return Database(builder.getOrCreate(), name, options.format)
    database = Database.create(builder.getOrCreate(), name, file_format=options.format)
    return database.attach(options.attach)


def _read_specs(path: Path) -> dict[str, LedgerSpec]:
    config = json.loads(path.read_text(encoding="utf-8"))
    if not set(config) <= set(STANDARD_LEDGERS):
        raise ValueError(f"{path}: the ledgers are called {list(STANDARD_LEDGERS)}")
    try:
        return {ledger: LedgerSpec(**spec) for ledger, spec in config.items()}
    except TypeError as exc:
        raise ValueError(f"{path}: {exc}") from exc


def _read_layout(path: Path) -> Layout:
    config = json.loads(path.read_text(encoding="utf-8"))
    try:
        specs = {
            k: {name: TableSpec(**spec) for name, spec in config[k].items()}
            for k in config
        }
        return Layout(**specs)
    except TypeError as exc:
        raise ValueError(f"{path}: {exc}") from exc


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "evenbook", description="Reconciles card-payment ledgers."
    )
    parser.set_defaults(verbose=False)
    commands = parser.add_subparsers(required=True)

    table_args = argparse.ArgumentParser(add_help=False)
    add = table_args.add_argument
    add("--hive", action="store_true", help="use the Hive metastore as the catalog")
    add(
        "--attach",
        metavar="DIR",
        help="first make each DIR/NAME.parquet a table of the database",
    )
    add(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="file format of new tables",
    )

    ledger_args = argparse.ArgumentParser(add_help=False, parents=[table_args])
    ledger_args.set_defaults(undoable=False)
    pass_numbers = [rule.number for rule in STANDARD_PASSES]
    add = ledger_args.add_argument
    add("--database", required=True, help="holds the ledgers and receives the outputs")
    add(
        "--ledgers",
        type=Path,
        metavar="FILE",
        help="JSON with the ledgers' tables and columns",
    )
    add(
        "--tables",
        type=Path,
        metavar="FILE",
        help="JSON with the match and pool tables",
    )
    add(
        "--passes",
        type=int,
        nargs="+",
        choices=pass_numbers,
        default=pass_numbers,
        help="passes to run",
    )
    add(
        "--inherit-pools",
        action="store_true",
        help="start from pool_left and pool_right",
    )
    add("--keep-other-dates", action="store_true", help="let no open row expire")

    daily = commands.add_parser(
        "daily", parents=[ledger_args], help="reconcile one date or a range"
    )
    daily.set_defaults(command=_daily)
    add = daily.add_argument
    add("-d", "--date", required=True, type=date.fromisoformat, help="process date")
    add("--until", type=date.fromisoformat, help="last process date of a range")
    add(
        "--cutoff",
        type=time.fromisoformat,
        help="leave rows from this time of the next day on",
    )
    add(
        "--undoable",
        action="store_true",
        help="keep the pools between the runs of a range",
    )

    top_up = commands.add_parser(
        "top-up", parents=[ledger_args], help="book rows after their cut-off"
    )
    top_up.set_defaults(command=_top_up)

    rollback = commands.add_parser(
        "roll-back", parents=[ledger_args], help="undo the runs from a date on"
    )
    rollback.set_defaults(command=_roll_back)
    rollback.add_argument(
        "-d", "--date", required=True, type=date.fromisoformat, help="first date"
    )

    job = commands.add_parser(
        "job", parents=[table_args], help="run a job described in JSON files"
    )
    job.set_defaults(command=_job, variables=[])
    add = job.add_argument
    add("-c", "--confdir", required=True, help="folder that holds conf.json")
    add("-d", "--date", default="", help="value of ${argument_date}")
    add(
        "--set",
        dest="variables",
        type=_assignment,
        action="append",
        metavar="NAME=VALUE",
    )
    add(
        "-v",
        "--verbose",
        action="store_true",
        help="log the rows before and after each filter",
    )

    query = commands.add_parser("query", help="run one query over a data folder")
    query.set_defaults(command=_query)
    add = query.add_argument
    add("name")
    add("data_dir", help="folder that holds each table as NAME.parquet")
    add(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )

    commands.add_parser("list", help="name the queries").set_defaults(command=_list)
    return parser
