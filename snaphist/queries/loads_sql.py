"""DuckDB SQL equivalents of the `loads` queries that start from parsed rows."""

from snaphist.queries.common_sql import (
    BUSINESS,
    CONFORMED,
    HISTORY_COLUMNS,
    IS_PENDING,
    OPEN,
    WATERMARK,
    differs,
    first_day,
)

_LAST_LOAD_ID = "(SELECT greatest(max(cd_log_proceso), 0) FROM company_history)"
_ALL_PENDING = f"SELECT DISTINCT period FROM snapshot_rows WHERE {IS_PENDING}"
_NEXT_PENDING = f"{_ALL_PENDING} ORDER BY period LIMIT 1"


def merge_ctes(
    periods: str = _ALL_PENDING,
    load_number: str = "row_number() OVER (ORDER BY period)",
) -> str:
    """Build the merge CTEs, including `changes`, `kept` (existing rows) and `merged` (the resulting history)."""
    return f"""{CONFORMED}, {WATERMARK},
loads AS (SELECT period, {_LAST_LOAD_ID} + {load_number} AS load_id FROM ({periods})),
current_rows AS (SELECT * FROM company_history WHERE {OPEN}),
incoming AS (
    SELECT *, row_number() OVER (PARTITION BY nu_cuit ORDER BY period) AS sighting
    FROM conformed JOIN loads USING (period)),
in_force AS (
    SELECT 1 AS sighting, {BUSINESS} FROM current_rows UNION ALL SELECT sighting + 1, {BUSINESS} FROM incoming),
compared AS (
    SELECT i.*, count(f.nu_cuit) = 0 AS is_new, bool_or({differs("i", "f")}) AS is_change
    FROM incoming i LEFT JOIN in_force f ON i.nu_cuit = f.nu_cuit AND i.sighting = f.sighting
    GROUP BY ALL),
changes AS (
    SELECT if(is_new, 'new', 'changed') AS change_type, {BUSINESS},
           if(is_new, DATE '1900-01-01', {first_day("period")}) AS fh_inicio_registro,
           DATE '2100-12-31' AS fh_fin_registro, load_id AS cd_log_proceso, period AS cd_periodo_proceso
    FROM compared WHERE is_change),
kept AS (
    SELECT h.* REPLACE (coalesce(closes_on, fh_fin_registro) AS fh_fin_registro), closes_on
    FROM company_history h
    LEFT JOIN (SELECT nu_cuit, min(fh_inicio_registro) - 1 AS closes_on FROM changes GROUP BY ALL) c
    ON h.nu_cuit = c.nu_cuit AND {OPEN}),
added AS (
    SELECT * REPLACE (
        lead(fh_inicio_registro - 1, 1, fh_fin_registro) OVER (PARTITION BY nu_cuit ORDER BY cd_periodo_proceso)
        AS fh_fin_registro)
    FROM changes),
merged AS (SELECT {HISTORY_COLUMNS} FROM kept UNION ALL SELECT {HISTORY_COLUMNS} FROM added)"""


def versions_sql(source_cte: str) -> str:
    """Build SQL that derives the version history from a CTE with one row per key and `cd_periodo_proceso`."""
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY nu_cuit ORDER BY cd_periodo_proceso NULLS FIRST) AS position
    FROM {source_cte}),
versions AS (
    SELECT n.*, if(n.position = 1, DATE '1900-01-01', {first_day("n.cd_periodo_proceso")}) AS starts
    FROM numbered n LEFT JOIN numbered o ON n.nu_cuit = o.nu_cuit AND n.position = o.position + 1
    WHERE {differs("n", "o")})
SELECT {BUSINESS}, starts AS fh_inicio_registro,
       lead(starts - 1, 1, DATE '2100-12-31') OVER (PARTITION BY nu_cuit ORDER BY position) AS fh_fin_registro,
       cd_log_proceso, cd_periodo_proceso
FROM versions"""


MERGE_NEXT_SNAPSHOT = f"WITH {merge_ctes(_NEXT_PENDING)} SELECT * FROM merged"

CATCH_UP_HISTORY = f"WITH {merge_ctes()} SELECT * FROM merged"

DIFF_SNAPSHOT = f"WITH {merge_ctes(_NEXT_PENDING)} SELECT * FROM changes"

DATABASE_MERGE = f"""
WITH {merge_ctes(_NEXT_PENDING)}
SELECT if(change_type = 'new', 'inserted', 'reopened') AS effect, {HISTORY_COLUMNS} FROM changes
UNION ALL SELECT 'closed', {HISTORY_COLUMNS} FROM kept WHERE closes_on IS NOT NULL"""

RESUME_AFTER_STOP = f"""
WITH {merge_ctes()}
SELECT period, if(row_number() OVER (ORDER BY period) <= 2, 1, 2) AS attempt,
       count(*) FILTER (cd_periodo_proceso = period AND change_type = 'new') AS n_inserted,
       count(*) FILTER (cd_periodo_proceso = period AND change_type = 'changed') AS n_updated,
       (SELECT count(*) FROM company_history) + count(nu_cuit) AS history_rows,
       count(DISTINCT nu_cuit)
       + (SELECT count(*) FROM kept WHERE {OPEN} OR closes_on >= {first_day("period")}) AS open_rows
FROM loads LEFT JOIN changes ON cd_periodo_proceso <= period
GROUP BY period"""

STAGE_COUNTS = f"""
WITH {merge_ctes()}
SELECT period, count(*) AS n_read, count(*) FILTER (is_valid) AS n_valid,
       (SELECT count(*) FROM changes WHERE cd_periodo_proceso = period AND change_type = 'new') AS n_inserted,
       (SELECT count(*) FROM changes WHERE cd_periodo_proceso = period AND change_type <> 'new') AS n_updated
FROM cleaned JOIN loads USING (period) GROUP BY period"""

BACKFILL_HISTORY = f"""
WITH {CONFORMED},
records AS (SELECT *, period::BIGINT AS cd_log_proceso, period AS cd_periodo_proceso FROM conformed),
{versions_sql("records")}"""

APPLY_STAGED_VERSIONS = f"""
SELECT * REPLACE (
    coalesce(
        (SELECT min(s.fh_inicio_registro) - 1 FROM staged_versions s WHERE s.nu_cuit = h.nu_cuit AND h.{OPEN}),
        fh_fin_registro) AS fh_fin_registro)
FROM company_history h
UNION ALL SELECT * FROM staged_versions"""

ROLLBACK_HISTORY = """
SELECT * REPLACE (if(fh_fin_registro >= DATE '2020-12-31', DATE '2100-12-31', fh_fin_registro) AS fh_fin_registro)
FROM company_history WHERE coalesce(cd_periodo_proceso, 0) <= 202012"""

RESTATE_LATE_SNAPSHOT = f"""
WITH {CONFORMED},
old_rows AS (
    SELECT *, greatest(fh_inicio_registro, DATE '2021-07-01') <= least(fh_fin_registro, DATE '2021-07-31') AS covers
    FROM company_history),
affected AS (
    SELECT * FROM conformed c
    WHERE period = 202107
      AND EXISTS (SELECT 1 FROM old_rows h WHERE h.nu_cuit = c.nu_cuit AND covers AND {differs("h", "c")})),
marked AS (SELECT {HISTORY_COLUMNS}, covers AND nu_cuit IN (SELECT nu_cuit FROM affected) AS cut FROM old_rows)
SELECT * EXCLUDE (cut) FROM marked WHERE NOT cut
UNION ALL
SELECT * EXCLUDE (cut) REPLACE (DATE '2021-06-30' AS fh_fin_registro)
FROM marked WHERE cut AND fh_inicio_registro < DATE '2021-07-01'
UNION ALL
SELECT * EXCLUDE (cut) REPLACE (DATE '2021-08-01' AS fh_inicio_registro)
FROM marked WHERE cut AND fh_fin_registro > DATE '2021-07-31'
UNION ALL
SELECT {BUSINESS}, DATE '2021-07-01', DATE '2021-07-31', {_LAST_LOAD_ID} + 1, period FROM affected"""
