"""DuckDB SQL equivalents of the queries in `operations`."""

from snaphist.queries.common_sql import WATERMARK, first_day, period_of, union_all
from snaphist.registry import REGISTRY
from snaphist.spec import Field

_ENTRIES = f"""{WATERMARK},
entries AS (
    SELECT log_name, key::INTEGER AS period, json_extract(log, '$.archivo_procesado."' || key || '"') AS entry
    FROM (SELECT *, unnest(json_keys(log, '$.archivo_procesado')) AS key FROM documents)
    WHERE regexp_full_match(key, '[0-9]{{6}}'))"""


def _json_string(document: str, path: str) -> str:
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', {document} ->> '$.{path}', NULL)"


def _parse_integer(text: str, sql_type: str) -> str:
    return f"if(regexp_full_match({text}, '-?[0-9]+([.]0*)?'), TRY_CAST({text} AS {sql_type}), NULL)"


def _json_count(path: str) -> str:
    return _parse_integer(f"json_extract(entry, '$.{path}')::VARCHAR", "BIGINT")


def _unresolved_labels_sql(field: Field) -> str:
    return f"""
    SELECT '{field.raw}' AS column_name, item ->> '$' AS label, log_name, period
    FROM (SELECT *, unnest(json_extract(entry, '$.valores_no_registrados.{field.raw}[*]')) AS item FROM entries)
    ANTI JOIN {field.lookup} l ON l.label = (item ->> '$') WHERE json_type(item) = 'VARCHAR'"""


LAST_WATERMARK = f"""
WITH {WATERMARK} SELECT *, {period_of(first_day("watermark") + " + 31")} AS next_period FROM newest_log"""

PARSE_RUN_LOGS = f"""
WITH {_ENTRIES}
SELECT log_name, try_strptime(log_name || '+00', 'log_%Y%m%d_%H%M%S.json%z') AS run_at, log IS NOT NULL AS readable,
       {_parse_integer("(log ->> 'periodo_actual_en_mysql')", "INTEGER")} AS start_period,
       {_parse_integer("(log ->> 'ultimo_periodo_actualizado')", "INTEGER")} AS end_period,
       {_json_string("log", "descargas.status")} AS discovery_status,
       if(json_type(log, '$.descargas.archivos_para_actualizar') = 'ARRAY',
          json_array_length(log, '$.descargas.archivos_para_actualizar')::INTEGER, NULL) AS n_files,
       period, {_json_string("entry", "load_status")} AS load_status, {_json_string("entry", "step_name")} AS failed_step,
       {_json_string("entry", "error")} AS error, {_json_count("inicio.registros_iniciales")} AS n_read,
       {_json_count("registros_validos")} AS n_valid, {_json_count("registros_insertados")} AS n_inserted,
       {_json_count("registros_updateados")} AS n_updated
FROM documents
LEFT JOIN (SELECT * FROM entries QUALIFY period = max(period) OVER (PARTITION BY log_name)) USING (log_name)"""

LOGGED_UNKNOWN_LABELS = f"""
WITH {_ENTRIES}
SELECT column_name, label, count(DISTINCT log_name) AS n_logs, min(period) AS first_period,
       max(period) AS last_period, max(log_name) AS last_log
FROM ({union_all(map(_unresolved_labels_sql, REGISTRY.labels))}) GROUP BY ALL"""

WATERMARK_CHAIN_BREAKS = f"""
WITH {WATERMARK}
SELECT log_name, lag(log_name) OVER runs AS previous_log, lag(watermark) OVER runs AS expected_period, start_period,
       CASE WHEN start_period < expected_period THEN 'rewound'
            WHEN start_period > expected_period THEN 'jumped' ELSE 'unknown' END AS kind
FROM usable WINDOW runs AS (ORDER BY log_name)
QUALIFY previous_log IS NOT NULL AND start_period IS DISTINCT FROM expected_period"""

STEP_STATISTICS = """
WITH steps AS (
    SELECT DISTINCT *, if(step_status = 'OK', (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL) AS seconds
    FROM step_logs)
SELECT period, step_name, count(*) AS n_started, count(*) FILTER (step_status = 'OK') AS n_ok,
       count(*) FILTER (step_status = 'ERROR') AS n_error, count(*) FILTER (step_status IS NULL) AS n_unfinished,
       coalesce(sum(registros_procesados) FILTER (step_status = 'OK'), 0)::BIGINT AS total_rows,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM steps GROUP BY ALL"""

LOAD_RECONCILIATION = """
WITH counted AS (
    SELECT cd_log_proceso, true AS logged, step_name, if(step_status = 'OK', registros_procesados, 0) AS n
    FROM (SELECT DISTINCT * FROM step_logs)
    UNION ALL
    SELECT cd_log_proceso, false, if(fh_inicio_registro = DATE '1900-01-01', 'insert', 'update'), 1
    FROM company_history WHERE cd_log_proceso IS NOT NULL)
SELECT cd_log_proceso,
       coalesce(sum(n) FILTER (logged AND step_name = 'insert'), 0)::BIGINT AS logged_inserted,
       coalesce(sum(n) FILTER (logged AND step_name = 'update'), 0)::BIGINT AS logged_updated,
       count(*) FILTER (NOT logged AND step_name = 'insert') AS stored_inserted,
       count(*) FILTER (NOT logged AND step_name = 'update') AS stored_updated,
       CASE WHEN NOT bool_or(logged) THEN 'unlogged'
            WHEN logged_inserted = stored_inserted AND logged_updated = stored_updated THEN 'ok'
            ELSE 'mismatch' END AS status
FROM counted GROUP BY cd_log_proceso"""
