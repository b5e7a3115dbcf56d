"""Command-line interface: `python -m snaphist JOB --input FOLDER --output LOCATION`."""

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict
from inspect import getdoc, getmembers, isfunction, signature
from typing import Any

from pyspark.sql import SparkSession

from snaphist.plans import bootstrap, load, maintenance
from snaphist.plans.journal import Run
from snaphist.plans.warehouse import Warehouse
from snaphist.queries import (
    deliveries,
    estimates,
    history,
    loads,
    operations,
    snapshots,
    streams,
)
from snaphist.queries.common import publish
from snaphist.registry import ARCHIVE_STEM
from snaphist.session import get_session
from snaphist.sources.database import Database
from snaphist.sources.inputs import FOLDER_READERS, HISTORY, Inputs
from snaphist.storage.database_history import DatabaseHistory
from snaphist.streaming.register import end_stream

_LOAD_JOBS = {
    "update": load.monthly_update,
    "load-files": load.incremental_load,
    "refresh": load.refresh_until_current,
    "catch-up": load.catch_up,
}
_ONE_OFF_JOBS = {
    "backfill": bootstrap.backfill,
    "apply-staged": maintenance.apply_staged_versions,
    "recode": maintenance.recode_unknown_labels,
    "end-stream": end_stream,
}
_PERIOD_JOBS = {
    "roll-back": maintenance.roll_back,
    "restate": maintenance.restate_late_snapshot,
}

QUERIES = {
    name: function
    for module in (
        loads,
        deliveries,
        snapshots,
        operations,
        history,
        streams,
        estimates,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its result as JSON. Return exit status 1 if the last load run failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snaphist").setLevel(logging.INFO)
    inputs = Inputs(
        SparkSession.getActiveSession() or get_session(),
        arguments.input,
        tables=dict(arguments.table),
        file_folders=dict(arguments.files),
        archive_stem=arguments.archive_stem,
    )
    if arguments.header_file:
        inputs = inputs.with_header_file(arguments.header_file)
    result = arguments.run(inputs, arguments)
    print(json.dumps(result, default=asdict, ensure_ascii=False, indent=2))
    last_result = result[-1] if isinstance(result, list) else result
    return int(isinstance(last_result, Run) and last_result.failed)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="snaphist", description="Keep a version history of monthly snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Callable, handler: Callable[[Inputs, Namespace], Any]
    ) -> ArgumentParser:
        description = getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job, run=handler)
        _add_path_arguments(command)
        return command

    _add_database_arguments(
        add_job("initial-load", bootstrap.initial_load, _run_initial_load)
    )
    for name, job in _LOAD_JOBS.items():
        command = add_job(name, job, _run_load)
        command.add_argument(
            "--no-profile",
            action="store_true",
            help="skip null rates and unknown labels",
        )
        command.add_argument(
            "--changes-only",
            action="store_true",
            help="don't rewrite the open versions",
        )
        _add_database_arguments(command)
    for name, job in _ONE_OFF_JOBS.items():
        add_job(
            name, job, lambda inputs, arguments: arguments.job(inputs, arguments.output)
        )
    for name, job in _PERIOD_JOBS.items():
        command = add_job(
            name,
            job,
            lambda inputs, arguments: arguments.job(
                inputs, arguments.output, arguments.period
            ),
        )
        command.add_argument("period", type=int, help="a month, as YYYYMM")
    add_job(
        "status",
        Warehouse.status,
        lambda inputs, arguments: arguments.job(
            Warehouse.existing(inputs.spark, arguments.output)
        ),
    )

    command = add_job("query", _run_query, _run_query)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--warehouse", help="read the history, logs and audit trail from this location"
    )
    command.epilog = "\n".join(
        f"{name:28}{getdoc(query).splitlines()[0]}" for name, query in QUERIES.items()
    )
    return parser


def _add_path_arguments(command: ArgumentParser) -> None:
    def parse_table_location(text: str) -> tuple[str, str]:
        table, location = text.split("=", 1)
        return table, location

    repeatable_kwargs = {
        "action": "append",
        "default": [],
        "type": parse_table_location,
        "metavar": "TABLE=LOCATION",
    }
    command.add_argument(
        "--input", default=".", help="the folder that holds <table>.parquet"
    )
    command.add_argument(
        "--output", required=True, help="the location of the history, logs and tables"
    )
    command.add_argument(
        "--table", help="another Parquet location for a table", **repeatable_kwargs
    )
    command.add_argument(
        "--files",
        help=f"ordinary files for {', '.join(FOLDER_READERS)}",
        **repeatable_kwargs,
    )
    command.add_argument(
        "--archive-stem", default=ARCHIVE_STEM, help="what precedes the year in a link"
    )
    command.add_argument(
        "--header-file", help="a line with the columns of the CSV files, in their order"
    )


def _add_database_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--database-url", help="keep the history in the database of this JDBC URL"
    )
    command.add_argument(
        "--database-table", default=HISTORY, help="the name of the history there"
    )


def _get_database(inputs: Inputs, arguments: Namespace) -> DatabaseHistory | None:
    if not arguments.database_url:
        return None
    connection = Database.configured(inputs.spark, arguments.database_url)
    database = DatabaseHistory(connection, inputs.spec, arguments.database_table)
    database.prepare(with_history=False)
    return database


def _run_initial_load(inputs: Inputs, arguments: Namespace) -> dict[str, Any]:
    return bootstrap.initial_load(
        inputs, arguments.output, _get_database(inputs, arguments)
    )


def _run_load(inputs: Inputs, arguments: Namespace) -> Run | list[Run]:
    database = _get_database(inputs, arguments)
    options = load.LoadOptions(
        not arguments.no_profile, not arguments.changes_only, database=database
    )
    return arguments.job(inputs, arguments.output, options)


def _run_query(inputs: Inputs, arguments: Namespace) -> dict[str, Any]:
    """Run one of the ready-made queries and store its result."""
    if arguments.warehouse:
        inputs = Warehouse.existing(inputs.spark, arguments.warehouse).overlay(inputs)
    query = QUERIES[arguments.name]
    query_kwargs = (
        {"output": arguments.output} if "output" in signature(query).parameters else {}
    )
    table = f"results/{arguments.name}"
    result = publish(
        query(inputs.spark, inputs, **query_kwargs), arguments.output, table
    )
    return {"table": table, "rows": result.count()}
