"""Queries that run a streaming job over all available input and return its output table.

When rerun with the same `output`, each query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaphist.queries.common import (
    company_history,
    resolve_output_location,
    read_output_history,
)
from snaphist.registry import PLACEHOLDER_ID, REGISTRY
from snaphist.sources.inputs import (
    SNAPSHOT_FILES,
    SNAPSHOT_ROWS,
    STEP_LOGS,
    Data,
    as_inputs,
)
from snaphist.streaming import ingest, monitoring, register
from snaphist.streaming.sinks import run_available_now

WATCHED_COLUMNS = {
    "name_changed": "nb_razon_social",
    "form_changed": "cd_tipo_societario",
    "province_changed": "cd_provincia_dom_fiscal",
}


def stream_history_merge(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge incoming rows into the history, handling late-arriving rows and out-of-order periods."""
    inputs = as_inputs(spark, data)
    output = resolve_output_location(spark, output)
    run_available_now(
        register.merge_into_history(inputs.stream(SNAPSHOT_ROWS), inputs, output)
    )
    return read_output_history(spark, output)


def stream_latest_state(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert and return the latest record for each company."""
    inputs = as_inputs(spark, data)
    output = resolve_output_location(spark, output)
    run_available_now(
        register.track_latest_records(
            inputs.stream(SNAPSHOT_ROWS), REGISTRY, inputs.lookups(), output
        )
    )
    return register.latest_records_table(spark, REGISTRY, output).read()


def stream_change_alerts(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    after_period: int = 202109,
) -> DataFrame:
    """Emit alerts for incoming records that change an existing company's name, legal form or tax province."""
    inputs = as_inputs(spark, data)
    output = resolve_output_location(spark, output)
    rows = inputs.stream(SNAPSHOT_ROWS).filter(col("period") > after_period)
    history = company_history(spark, data).filter(col(REGISTRY.key) != PLACEHOLDER_ID)
    run_available_now(
        register.emit_change_alerts(
            rows, history, REGISTRY, inputs.lookups(), WATCHED_COLUMNS, output
        )
    )
    return register.alerts_table(spark, output).read()


def stream_file_ingest(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest each CSV snapshot once and return a summary of the parsing results per month."""
    job = ingest.FileIngest(spark, REGISTRY, resolve_output_location(spark, output))
    run_available_now(job.follow(as_inputs(spark, data).stream(SNAPSHOT_FILES)))
    return job.summary()


def stream_drop_repeats(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered snapshot rows while keeping corrections."""
    output = resolve_output_location(spark, output)
    run_available_now(
        ingest.deduplicate_stream(
            as_inputs(spark, data).stream(SNAPSHOT_ROWS), REGISTRY, output
        )
    )
    return ingest.distinct_rows_table(spark, output).read().drop("digest")


def stream_quality_windows(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Compute row counts and data quality metrics over six-hour tumbling windows."""
    rows = as_inputs(spark, data).stream(SNAPSHOT_ROWS)
    output = resolve_output_location(spark, output)
    run_available_now(
        monitoring.track_quality(rows, REGISTRY, PLACEHOLDER_ID, output),
        monitoring.WINDOW_STATE_PARTITIONS,
    )
    return monitoring.quality_table(spark, output).read()


def stream_delivery_sessions(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Group each monthly snapshot's arrivals into session windows to show when a delivery has become idle."""
    rows = as_inputs(spark, data).stream(SNAPSHOT_ROWS)
    output = resolve_output_location(spark, output)
    run_available_now(
        monitoring.track_delivery_sessions(rows, output),
        monitoring.WINDOW_STATE_PARTITIONS,
    )
    return monitoring.sessions_table(spark, output).read()


def stream_load_status(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Track the current status of each load attempt: done, failed or unfinished."""
    output = resolve_output_location(spark, output)
    run_available_now(
        monitoring.track_load_status(as_inputs(spark, data).stream(STEP_LOGS), output)
    )
    return monitoring.load_status_table(spark, output).read()
