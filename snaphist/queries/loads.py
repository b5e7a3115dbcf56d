"""Queries that run a load and return its output."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from snaphist.plans import bootstrap, journal, load, maintenance
from snaphist.plans.journal import PeriodLoad
from snaphist.plans.load import LoadOptions
from snaphist.plans.warehouse import Warehouse
from snaphist.queries.common import (
    resolve_output_location,
    publish,
    read_output_history,
)
from snaphist.sources.database import URL_SETTING, Database, embedded_database
from snaphist.sources.inputs import Data, Inputs, as_inputs
from snaphist.storage import files
from snaphist.storage.database_history import DatabaseHistory
from snaphist.storage.scratch import new_scratch_path


def initial_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Build the history from the first month's CSV files, using the more lenient initial load rules."""
    output = resolve_output_location(spark, output)
    bootstrap.initial_load(as_inputs(spark, data), output)
    return read_output_history(spark, output)


def backfill_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Rebuild the history from the monthly snapshots alone."""
    output = resolve_output_location(spark, output)
    bootstrap.backfill(as_inputs(spark, data), output)
    return read_output_history(spark, output)


def incremental_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load pending CSV files, stopping at the first period with an unreadable file, and return the history."""
    output = resolve_output_location(spark, output)
    load.incremental_load(as_inputs(spark, data), output)
    return read_output_history(spark, output)


def archive_refresh_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the pending months from the archive linked on the download page and return the history."""
    output = resolve_output_location(spark, output)
    load.archive_refresh(as_inputs(spark, data), output)
    return read_output_history(spark, output)


def monthly_update(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Run the monthly job on pending landed files, or on the archive if there are none, and return its summary."""
    output = resolve_output_location(spark, output)
    load.monthly_update(as_inputs(spark, data), output)
    return journal.summarize_runs(Warehouse(spark, output))


def scheduled_refresh_runs(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Repeat the archive refresh until the history is current or a run fails, and return one row per run."""
    output = resolve_output_location(spark, output)
    load.refresh_until_current(
        as_inputs(spark, data), output, LoadOptions(profile=False)
    )
    return journal.summarize_runs(Warehouse(spark, output))


def merge_next_snapshot(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge only the next pending month of parsed rows and return the history."""
    output = resolve_output_location(spark, output)
    load.catch_up(
        as_inputs(spark, data), output, LoadOptions(profile=False), max_periods=1
    )
    return read_output_history(spark, output)


def catch_up_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge all pending months of parsed rows and return the history."""
    output = resolve_output_location(spark, output)
    load.catch_up(as_inputs(spark, data), output, LoadOptions(profile=False))
    return read_output_history(spark, output)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing `Exception` handlers, so nothing is logged or cleaned up."""


def resume_after_stop(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    periods_before_stop: int = 2,
) -> DataFrame:
    """Simulate crash recovery: interrupt a catch-up load mid-period, restart it and report its progress."""
    inputs = as_inputs(spark, data)
    output = resolve_output_location(spark, output)
    allowed_periods = []

    def crash_after_limit(period: PeriodLoad) -> None:
        if len(allowed_periods) == periods_before_stop:
            raise SimulatedCrash
        allowed_periods.append(period)

    with suppress(SimulatedCrash):
        load.catch_up(
            inputs, output, LoadOptions(profile=False, before_commit=crash_after_limit)
        )
    load.catch_up(inputs, output, LoadOptions(profile=False))
    return journal.read_stage_counts(Warehouse(spark, output)).drop("n_read", "n_valid")


def diff_snapshot(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Stage and return the next pending month's new and changed companies without applying the changes."""
    changes = maintenance.stage_next_snapshot(
        as_inputs(spark, data), resolve_output_location(spark, output)
    )
    return changes.drop("n_closed")


def apply_staged_versions(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Complete an interrupted load from its staging table and return the history."""
    output = resolve_output_location(spark, output)
    maintenance.apply_staged_versions(as_inputs(spark, data), output)
    return read_output_history(spark, output)


def rollback_history(
    spark: SparkSession, data: Data, output: str | None = None, period: int = 202012
) -> DataFrame:
    """Roll back all loads after `period` and return the history."""
    output = resolve_output_location(spark, output)
    maintenance.roll_back(as_inputs(spark, data), output, period)
    return read_output_history(spark, output)


def restate_late_snapshot(
    spark: SparkSession, data: Data, output: str | None = None, period: int = 202107
) -> DataFrame:
    """Restate the history with the snapshot for `period`, which arrived after later periods were loaded."""
    output = resolve_output_location(spark, output)
    maintenance.restate_late_snapshot(as_inputs(spark, data), output, period)
    return read_output_history(spark, output)


def recode_unknown_labels(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Replace -1 in open versions with the codes of newly approved labels and return the history."""
    output = resolve_output_location(spark, output)
    maintenance.recode_unknown_labels(as_inputs(spark, data), output)
    return read_output_history(spark, output)


def database_merge(
    spark: SparkSession, data: Data, output: str | None = None, url: str | None = None
) -> DataFrame:
    """Copy the history into an empty SQL database, merge the next month there, and return the affected rows.

    Connects to the JDBC `url`, which defaults to the `spark.snaphist.jdbc.url` setting. If neither
    is set, uses an embedded database, which only works when Spark runs on a single machine.
    """
    inputs = as_inputs(spark, data)
    output = resolve_output_location(spark, output)
    with _open_database_history(inputs, url) as history:
        history.create(inputs)
        run = load.catch_up(
            inputs, output, LoadOptions(profile=False, database=history), max_periods=1
        )
        load_id = run.loaded[-1].load_id if run.loaded else None
        return publish(history.touched_rows(load_id), output, "touched_rows")


def database_bootstrap_and_update(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    url: str | None = None,
    header_file: str | None = None,
) -> DataFrame:
    """Run the initial load and one monthly load of the CSV files into a SQL database, and return the history.

    The database is selected as in `database_merge`. `header_file` defines the column order of the files.
    If it is omitted, one is generated with the register's default column order.
    """
    inputs = as_inputs(spark, data)
    output = resolve_output_location(spark, output)
    if header_file is None:
        header_file = files.join(new_scratch_path(spark, "header"), "columns.csv")
        files.create_text_file(spark, header_file, ",".join(inputs.spec.raw_columns))
    inputs = inputs.with_header_file(header_file)
    with _open_database_history(inputs, url) as history:
        history.store_lookups(inputs)
        if bootstrap.initial_load(inputs, output, history)["period"]:
            load.incremental_load(inputs, output, LoadOptions(database=history))
        return publish(history.read(), output, "database_history")


def stage_counts(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load each pending month of parsed rows and return its read, valid, new and changed row counts."""
    output = resolve_output_location(spark, output)
    load.catch_up(
        as_inputs(spark, data), output, LoadOptions(profile=False, consolidate=False)
    )
    return journal.read_stage_counts(Warehouse(spark, output)).drop(
        "attempt", "history_rows", "open_rows"
    )


def step_audit(spark: SparkSession, data: Data, output: str | None = None) -> DataFrame:
    """Run an incremental load and return its audit trail: the steps per period, up to any failed step."""
    output = resolve_output_location(spark, output)
    load.incremental_load(
        as_inputs(spark, data), output, LoadOptions(profile=False, consolidate=False)
    )
    return (
        Warehouse(spark, output)
        .audit.read()
        .selectExpr(
            "period",
            "step_num",
            "step_name",
            "step_status",
            "registros_procesados AS n_rows",
            "cd_log_proceso",
        )
    )


def audit_load_attempts(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Audit three attempts to load the next month: a missing-lookup failure, a simulated crash and a success."""
    inputs = as_inputs(spark, data)
    output = resolve_output_location(spark, output)
    missing_lookup_paths = dict.fromkeys(
        inputs.spec.lookups, new_scratch_path(spark, "no-lookups")
    )
    inputs_without_lookups = replace(
        inputs, tables={**inputs.tables, **missing_lookup_paths}
    )

    def simulate_crash(period: PeriodLoad) -> None:
        raise SimulatedCrash

    with suppress(AnalysisException):
        load.catch_up(
            inputs_without_lookups, output, LoadOptions(profile=False), max_periods=1
        )
    with suppress(SimulatedCrash):
        load.catch_up(
            inputs,
            output,
            LoadOptions(profile=False, before_commit=simulate_crash),
            max_periods=1,
        )
    load.catch_up(inputs, output, LoadOptions(profile=False), max_periods=1)
    return journal.read_audit_by_attempt(Warehouse(spark, output))


def run_report(spark: SparkSession, data: Data, output: str | None = None) -> DataFrame:
    """Run a catch-up load and report each month's counts, null rates, invalid ids and unknown labels."""
    output = resolve_output_location(spark, output)
    load.catch_up(as_inputs(spark, data), output, LoadOptions(consolidate=False))
    return journal.build_run_report(Warehouse(spark, output))


@contextmanager
def _open_database_history(
    inputs: Inputs, url: str | None
) -> Iterator[DatabaseHistory]:
    spark = inputs.spark
    url = url or spark.conf.get(URL_SETTING, None)
    with (
        nullcontext(Database.configured(spark, url))
        if url
        else embedded_database(spark)
    ) as database:
        yield DatabaseHistory(database, inputs.spec)
