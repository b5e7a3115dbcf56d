"""Parse the loader's JSON run logs from a DataFrame with `log_name` and `body`.

Log names sort chronologically. A log's *watermark* is the latest period in the history when the
run ended. A log is *usable* if it is complete and has a discovery status and a valid watermark.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    lit,
    map_keys,
    regexp_substr,
    try_element_at,
    try_to_timestamp,
    when,
)

from snaphist.functions.columns import prevent_pushdown, literal_map
from snaphist.functions.json_text import json_integer, json_string, parse_object
from snaphist.functions.periods import parse_period, shift_period
from snaphist.operators.lookups import Lookups
from snaphist.operators.partitioning import with_global_row_number
from snaphist.spec import SnapshotSpec

# Status values logged for discovery, loads and load steps.
OK = "OK"
NOTHING_NEW = "Sin actualizaciones"
ERROR = "ERROR"

_RUN_FIELDS = """
    periodo_actual_en_mysql: variant,
    ultimo_periodo_actualizado: variant,
    descargas: struct<status: variant, archivos_para_actualizar: variant>"""

_LOAD_FIELDS = """
    load_status: variant, step_name: variant, error: variant,
    inicio: struct<registros_iniciales: variant>,
    registros_validos: variant, registros_insertados: variant, registros_updateados: variant"""

_LABEL_FIELDS = "valores_no_registrados: map<string, array<variant>>"

_SIX_DIGITS = r"\A[0-9]{6}\z"

# Number of recent logs that `get_current_watermark` checks before falling back to all logs.
_RECENT_LOGS = 32


def get_usable_logs(logs_df: DataFrame) -> DataFrame:
    """Return usable logs as (log_name, start_period, watermark). Failed discovery doesn't advance the watermark."""
    parsed_df = logs_df.select("log_name", _parse_log_body(_RUN_FIELDS)).selectExpr(
        "log_name",
        "try_cast(log.descargas.status AS string) AS status",
        "try_cast(log.periodo_actual_en_mysql AS string) AS start",
        "try_cast(log.ultimo_periodo_actualizado AS string) AS end",
    )
    start = parse_period(col("start"))
    end = parse_period(col("end"))
    watermark = when(col("status") == ERROR, start).when(col("status").isNotNull(), end)
    periods_df = parsed_df.select(
        "log_name", start.alias("start_period"), watermark.alias("watermark")
    )
    return periods_df.filter("watermark IS NOT NULL")


def last_watermark(logs_df: DataFrame) -> DataFrame:
    """Return one row with the latest usable log, its watermark and the next period, or nulls if none exists."""
    latest_df = (
        get_usable_logs(logs_df)
        .selectExpr("max(struct(log_name, watermark)) AS newest")
        .select("newest.*")
    )
    return latest_df.withColumn("next_period", shift_period(col("watermark"), 1))


def get_current_watermark(logs_df: DataFrame) -> int | None:
    """Return the same watermark as `last_watermark`, parsing older logs only if no recent log is usable."""
    latest_first = desc("log_name")
    for candidates_df in (logs_df.orderBy(latest_first).limit(_RECENT_LOGS), logs_df):
        if latest := get_usable_logs(candidates_df).orderBy(latest_first).first():
            return latest.watermark
    return None


def parse_run_logs(logs_df: DataFrame) -> DataFrame:
    """Flatten each log into one row, with metrics for the latest period the run attempted to load."""
    log = col("log")
    periods = F.filter(
        map_keys(log.archivo_procesado), lambda key: key.rlike(_SIX_DIGITS)
    )
    timestamp_str = regexp_substr(
        "log_name", lit(r"(?<=\Alog_)[0-9]{8}_[0-9]{6}(?=\.json\z)")
    )
    parsed_df = (
        logs_df.select(
            "log_name",
            _parse_log_body(f"{_RUN_FIELDS}, {_entries_schema(_LOAD_FIELDS)}"),
        )
        .withColumn("period", array_max(periods))
        .withColumn("entry", try_element_at(log.archivo_procesado, col("period")))
    )
    entry = col("entry")
    return parsed_df.select(
        "log_name",
        try_to_timestamp(
            concat(timestamp_str, lit("Z")), lit("yyyyMMdd_HHmmssX")
        ).alias("run_at"),
        log.isNotNull().alias("readable"),
        json_integer(log.periodo_actual_en_mysql, allow_text=True)
        .try_cast("int")
        .alias("start_period"),
        json_integer(log.ultimo_periodo_actualizado, allow_text=True)
        .try_cast("int")
        .alias("end_period"),
        json_string(log.descargas.status).alias("discovery_status"),
        array_size(
            log.descargas.archivos_para_actualizar.try_cast("array<variant>")
        ).alias("n_files"),
        col("period").cast("int"),
        json_string(entry.load_status).alias("load_status"),
        json_string(entry.step_name).alias("failed_step"),
        json_string(entry.error).alias("error"),
        json_integer(entry.inicio.registros_iniciales).alias("n_read"),
        json_integer(entry.registros_validos).alias("n_valid"),
        json_integer(entry.registros_insertados).alias("n_inserted"),
        json_integer(entry.registros_updateados).alias("n_updated"),
    )


def find_logged_unknown_labels(
    logs_df: DataFrame, spec: SnapshotSpec, lookups: Lookups
) -> DataFrame:
    """Return labels that previous runs logged as unknown and that are still missing from the lookup tables."""
    lookup_by_column = literal_map(
        {field.raw: field.lookup for field in spec.labels}, "string"
    )
    labels_df = (
        logs_df.select("log_name", _parse_log_body(_entries_schema(_LABEL_FIELDS)))
        .selectExpr("log_name", "explode(log.archivo_procesado) AS (period, entry)")
        .filter(col("period").rlike(_SIX_DIGITS))
        .selectExpr(
            "log_name",
            "int(period)",
            "explode(entry.valores_no_registrados) AS (column_name, labels)",
        )
        .withColumn("label", explode("labels"))
        .withColumn("label", json_string(col("label")))
        .withColumn("lookup", try_element_at(lookup_by_column, col("column_name")))
        .dropna(subset=["lookup", "label"])
    )
    summary_df = labels_df.groupBy("lookup", "column_name", "label").agg(
        count_distinct("log_name").alias("n_logs"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.max("log_name").alias("last_log"),
    )
    return summary_df.join(lookups.entries, ["lookup", "label"], "left_anti").select(
        summary_df.columns[1:]
    )


def find_watermark_chain_breaks(logs_df: DataFrame) -> DataFrame:
    """Return usable logs whose start period differs from the previous usable log's watermark."""
    numbered_df = with_global_row_number(
        get_usable_logs(logs_df), ["log_name"], "position"
    )
    previous_df = numbered_df.selectExpr(
        "position + 1 AS position",
        "log_name AS previous_log",
        "watermark AS expected_period",
    )
    start = col("start_period")
    expected = col("expected_period")
    kind = (
        when(start < expected, "rewound")
        .when(start > expected, "jumped")
        .otherwise("unknown")
    )
    breaks_df = numbered_df.join(previous_df, "position").filter(
        ~start.eqNullSafe(expected)
    )
    return breaks_df.select(
        "log_name",
        "previous_log",
        "expected_period",
        "start_period",
        kind.alias("kind"),
    )


def _entries_schema(fields: str) -> str:
    return f"archivo_procesado: map<string, struct<{fields}>>"


@cache
def _parse_log_body(fields: str) -> Column:
    return prevent_pushdown(parse_object(col("body"), f"struct<{fields}>")).alias("log")
