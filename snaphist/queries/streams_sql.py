"""DuckDB SQL for the expected contents of the `streams` output tables after all rows are processed."""

from snaphist.queries.common_sql import BUSINESS, CLEANED, CONFORMED, OPEN
from snaphist.queries.loads_sql import merge_ctes
from snaphist.registry import REGISTRY

STREAM_HISTORY_MERGE = f"WITH {merge_ctes(load_number='period')} SELECT * FROM merged"

STREAM_LATEST_STATE = f"""
WITH {CONFORMED}
SELECT {BUSINESS}, period, row_id, min(period) OVER company AS first_period, count(*) OVER company AS n_rows
FROM encoded WINDOW company AS (PARTITION BY nu_cuit)
QUALIFY row_number() OVER (PARTITION BY nu_cuit ORDER BY period DESC, row_id DESC) = 1"""

STREAM_CHANGE_ALERTS = f"""
WITH {CONFORMED}
SELECT row_id, period, e.nu_cuit, e.nb_razon_social, e.cd_tipo_societario, e.cd_provincia_dom_fiscal,
       bool_and(e.nb_razon_social <> h.nb_razon_social) AS name_changed,
       bool_and(e.cd_tipo_societario <> h.cd_tipo_societario) AS form_changed,
       bool_and(e.cd_provincia_dom_fiscal <> h.cd_provincia_dom_fiscal) AS province_changed
FROM encoded e JOIN company_history h ON h.nu_cuit = e.nu_cuit AND {OPEN}
WHERE period > 202109 AND e.nu_cuit <> 30000000000
GROUP BY ALL HAVING name_changed OR form_changed OR province_changed"""

# Deduplication keeps the lowest row ID within a micro-batch, and the first row to arrive across batches.
STREAM_DROP_REPEATS = f"""
SELECT min(row_id) AS row_id, period, {", ".join(REGISTRY.raw_columns)} FROM snapshot_rows GROUP BY ALL"""

STREAM_QUALITY_WINDOWS = f"""
WITH {CLEANED}
SELECT to_timestamp(floor(epoch(landed_at) / 21600) * 21600) AS window_start, period, count(*) AS n_rows,
       count(*) FILTER (NOT is_valid) AS n_rejected, count(*) FILTER (cuit = 30000000000) AS n_placeholder,
       n_rejected / n_rows AS reject_rate
FROM cleaned GROUP BY window_start, period"""

STREAM_DELIVERY_SESSIONS = """
WITH gaps AS (
    SELECT period, landed_at, epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER in_order AS micros
    FROM snapshot_rows WINDOW in_order AS (PARTITION BY period ORDER BY landed_at)),
numbered AS (
    SELECT *, count(*) FILTER (micros > 12 * 3600e6) OVER (PARTITION BY period ORDER BY landed_at) AS session
    FROM gaps)
SELECT period, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS n_rows
FROM numbered GROUP BY period, session"""

STREAM_LOAD_STATUS = """
SELECT cd_log_proceso, count(DISTINCT step_num)::INTEGER AS n_steps, arg_max(step_name, step_num) AS last_step,
       CASE WHEN bool_or(step_status = 'ERROR') THEN 'failed'
            WHEN bool_or(step_name = 'end' AND step_status = 'OK') THEN 'done' ELSE 'unfinished' END AS status,
       min(started_at) AS started_at, max(ended_at) AS ended_at
FROM step_logs GROUP BY cd_log_proceso"""
