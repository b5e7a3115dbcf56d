"""Build JSON run logs, and derive load reports from the run logs and the audit log."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, from_json, to_json

from snaphist.functions.periods import add_months
from snaphist.operators.partitioning import with_global_row_number
from snaphist.plans.discovery import Delivery, LoadFailure
from snaphist.plans.warehouse import UNKNOWN_LABELS, Warehouse
from snaphist.session import create_small_df
from snaphist.sources.run_logs import ERROR, OK
from snaphist.spec import SnapshotSpec
from snaphist.storage.audit_log import STEPS
from snaphist.storage.documents import Document, ListPlaceholder

_LOG_SCHEMA = """
    periodo_actual_en_mysql string,
    ultimo_periodo_actualizado int,
    descargas struct<status: string, url: string>,
    archivo_procesado map<string, struct<
        cd_log_proceso: bigint,
        inicio: struct<registros_iniciales: bigint, load_status: string>,
        resumen: struct<nulos: map<string, double>, p_cuits_invalidos: double, load_status: string>,
        registros_validos: bigint, registros_a_actualizar: bigint,
        registros_insertados: bigint, registros_updateados: bigint,
        load_status: string, fin_proceso_archivo: string>>"""


@dataclass(frozen=True)
class PeriodLoad:
    """Load metrics for one applied period."""

    period: int
    load_id: int
    attempt: int
    n_read: int
    n_valid: int
    n_inserted: int
    n_updated: int
    history_rows: int
    open_rows: int
    null_rates: dict[str, float] | None = None
    invalid_id_rate: float | None = None


@dataclass(frozen=True)
class Run:
    """The result of a single load run."""

    start_period: int | None
    discovery_status: str
    url: str | None = None
    loaded: Sequence[PeriodLoad] = ()
    failure: LoadFailure | None = None

    @property
    def failed(self) -> bool:
        return self.failure is not None or self.discovery_status == ERROR

    @property
    def end_period(self) -> int | None:
        """The watermark for the next run, set so that a failed period is retried."""
        if self.failure and self.failure.step == "read":
            return add_months(self.failure.period, -1)
        return self.loaded[-1].period if self.loaded else self.start_period


def read_audit_by_attempt(warehouse: Warehouse) -> DataFrame:
    """Return the audit rows of all loads, each with the attempt number of its run."""
    runs = warehouse.history.ledger.events("load_ids", "attempt int, ids array<bigint>")
    audit = warehouse.audit.read()
    attempts = runs.selectExpr("attempt", "explode(ids) AS cd_log_proceso")
    return audit.join(attempts, "cd_log_proceso").select("attempt", *audit.columns)


def build_watermark_log(
    start_period: int | None, end_period: int | None, status: str = OK
) -> Document:
    """Build a minimal run log with the start period, discovery status and end period."""
    return Document(
        {
            "periodo_actual_en_mysql": start_period and str(start_period),
            "descargas": {
                "status": status,
                "archivos_para_actualizar": "" if status == ERROR else [],
            },
            "ultimo_periodo_actualizado": end_period,
        }
    )


def build_run_log(
    warehouse: Warehouse, run: Run, delivery: Delivery, loads: Sequence[PeriodLoad]
) -> Document:
    """Build the full run log, listing every file and unknown label without truncation.

    `loads` may also include periods that an earlier run applied but never logged.
    """
    content = build_watermark_log(
        run.start_period, run.end_period, run.discovery_status
    ).content
    list_dfs = []
    discovery = content["descargas"]
    discovery |= {
        name: value for name in ("url", "error") if (value := getattr(delivery, name))
    }
    if delivery.files is not None and delivery.status == OK:
        discovery["archivos_para_actualizar"] = ListPlaceholder("files")
        list_dfs.append(delivery.files.selectExpr("'files' AS list", "name AS item"))
    if profiled_load_ids := [
        load.load_id for load in loads if load.null_rates is not None
    ]:
        labels = _read_unknown_labels(warehouse).filter(
            col("load_id").isin(profiled_load_ids)
        )
        list_dfs.append(
            labels.selectExpr(
                "concat(load_id, ' ', column_name) AS list", "label AS item"
            )
        )

    entries = {
        load.period: _build_period_entry(load, warehouse.history.spec) for load in loads
    }
    if failure := run.failure:
        step = {"step_name": failure.step, "step_num": STEPS.index(failure.step) + 1}
        entries[failure.period] = {"load_status": ERROR, **step, "error": failure.error}
    if entries:
        content["archivo_procesado"] = entries
    return Document(content, reduce(DataFrame.union, list_dfs) if list_dfs else None)


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per logged, profiled period load, with its counts and its log entry as JSON in `report`."""
    entries = (
        _read_warehouse_logs(warehouse)
        .selectExpr("explode(archivo_procesado) AS (period, entry)")
        .filter("entry.resumen IS NOT NULL")
        .selectExpr("int(period)", "entry.cd_log_proceso AS load_id", "entry")
    )
    label_lists_sql = ", ".join(
        f"sort_array(collect_list(label) FILTER (WHERE column_name = '{field.raw}')) AS {field.raw}"
        for field in warehouse.history.spec.labels
    )
    labels = (
        _read_unknown_labels(warehouse)
        .unionByName(entries.select("load_id"), allowMissingColumns=True)
        .groupBy("load_id")
        .agg(
            count("label").alias("n_unknown_labels"),
            expr(f"struct({label_lists_sql}) AS lists"),
        )
    )
    report = (
        col("entry")
        .dropFields("cd_log_proceso")
        .withField("valores_no_registrados", col("lists"))
    )
    return entries.join(labels, "load_id").select(
        "period",
        "entry.inicio.registros_iniciales",
        "entry.registros_validos",
        "entry.registros_a_actualizar",
        "entry.registros_insertados",
        "entry.registros_updateados",
        "entry.resumen.p_cuits_invalidos",
        "n_unknown_labels",
        to_json(report, {"ignoreNullFields": "false"}).alias("report"),
    )


def summarize_runs(warehouse: Warehouse) -> DataFrame:
    """Summarize the discovery result and load progress of each logged run that had a watermark, numbered in order."""

    def build_sum_expr(metric: str) -> str:
        return f"coalesce(aggregate(map_values(archivo_procesado).{metric}, 0L, (n, more) -> n + nvl(more, 0)), 0)"

    failed_entries_sql = f"map_filter(archivo_procesado, (period, entry) -> entry.load_status = '{ERROR}')"
    runs = _read_warehouse_logs(warehouse).selectExpr(
        "log_name",
        "int(periodo_actual_en_mysql) AS start_period",
        "descargas.url",
        "descargas.status AS discovery_status",
        f"int(array_min(map_keys({failed_entries_sql}))) AS failed_period",
        "ultimo_periodo_actualizado AS end_period",
        f"{build_sum_expr('registros_insertados')} AS n_inserted",
        f"{build_sum_expr('registros_updateados')} AS n_updated",
    )
    numbered_runs = with_global_row_number(
        runs.filter("start_period IS NOT NULL"), ["log_name"], "run_no"
    )
    return numbered_runs.select(col("run_no").cast("int"), *runs.columns[1:])


def read_stage_counts(warehouse: Warehouse) -> DataFrame:
    """Read the attempt number and row counts of every applied period from the ledger."""
    count_cols = (
        "n_read",
        "n_valid",
        "n_inserted",
        "n_updated",
        "history_rows",
        "open_rows",
    )
    fields = ["period int", "attempt int", *(f"{name} bigint" for name in count_cols)]
    return warehouse.history.ledger.events("period", ", ".join(fields))


def _read_warehouse_logs(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.logs()
        .select("log_name", from_json("body", _LOG_SCHEMA).alias("log"))
        .select("*", "log.*")
    )


def _build_period_entry(load: PeriodLoad, spec: SnapshotSpec) -> dict[str, Any]:
    entry = {
        "cd_log_proceso": load.load_id,
        "inicio": {"registros_iniciales": load.n_read, "load_status": OK},
        "registros_validos": load.n_valid,
        "registros_a_actualizar": load.n_inserted + load.n_updated,
        "registros_insertados": load.n_inserted,
        "registros_updateados": load.n_updated,
        "load_status": OK,
        "fin_proceso_archivo": OK,
    }
    if load.null_rates is not None:
        summary = {
            "nulos": load.null_rates,
            "p_cuits_invalidos": load.invalid_id_rate,
            "load_status": OK,
        }
        labels = {
            field.raw: ListPlaceholder(f"{load.load_id} {field.raw}")
            for field in spec.labels
        }
        entry |= {"resumen": summary, "valores_no_registrados": labels}
    return entry


def _read_unknown_labels(warehouse: Warehouse) -> DataFrame:
    schema = (
        "period int, column_name string, label string, n_rows bigint, load_id bigint"
    )
    table = warehouse.table(UNKNOWN_LABELS)
    return (
        table.read() if table.exists() else create_small_df(warehouse.spark, [], schema)
    )
