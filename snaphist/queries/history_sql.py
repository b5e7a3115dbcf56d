"""DuckDB SQL equivalents of the `history` queries."""

from snaphist.queries.common_sql import (
    BUSINESS,
    CLEANED,
    LOOKUPS,
    OPEN,
    changed_cells,
    differs,
    normalize_text,
    union_all,
)
from snaphist.queries.loads_sql import versions_sql
from snaphist.registry import REGISTRY
from snaphist.spec import Field

_GREATEST_VALUES = ", ".join(f"{name} DESC NULLS LAST" for name in REGISTRY.tracked)
_SUBSTANCE = ", ".join([REGISTRY.key, *REGISTRY.substantive])
_SOUND = "sound AS (SELECT * FROM company_history WHERE fh_inicio_registro <= fh_fin_registro)"
_SUCCESSIONS = "sound o JOIN sound n ON o.nu_cuit = n.nu_cuit AND n.fh_inicio_registro = o.fh_fin_registro + 1"


def _label(field: Field) -> str:
    return f"(SELECT label FROM {field.lookup} WHERE code = {field.stored}) AS nb_{field.stored[3:]}"


def _code_usage_sql(field: Field) -> str:
    return f"SELECT '{field.lookup}' AS lookup, {field.stored} AS code, {OPEN} AS is_open FROM company_history"


CURRENT_VERSIONS = f"""
SELECT {BUSINESS}, fh_inicio_registro, fh_fin_registro, {", ".join(map(_label, REGISTRY.labels))}
FROM company_history WHERE {OPEN}"""

EXPORT_CURRENT_CSV = f"SELECT COLUMNS(*)::VARCHAR FROM (SELECT {BUSINESS} FROM company_history WHERE {OPEN})"

HISTORY_AS_OF = f"""
SELECT as_of, {BUSINESS}, fh_inicio_registro, fh_fin_registro,
       count(*) OVER (PARTITION BY as_of, nu_cuit) AS n_covering
FROM (VALUES (DATE '2019-12-31'), (DATE '2020-12-31'), (DATE '2021-06-01')) days(as_of)
JOIN company_history ON as_of BETWEEN fh_inicio_registro AND fh_fin_registro
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, nu_cuit ORDER BY fh_inicio_registro DESC, fh_fin_registro DESC, {_GREATEST_VALUES})"""

POINT_IN_TIME_JOIN = f"""
WITH {CLEANED}
SELECT row_id, cuit AS nu_cuit, c.fh_actualizacion AS as_of, count(h.nu_cuit) OVER (PARTITION BY row_id) AS n_matches,
       fh_inicio_registro, nb_razon_social, cd_provincia_dom_fiscal
FROM cleaned c
LEFT JOIN company_history h ON h.nu_cuit = cuit AND c.fh_actualizacion BETWEEN fh_inicio_registro AND fh_fin_registro
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id ORDER BY fh_inicio_registro DESC, nb_razon_social DESC, cd_provincia_dom_fiscal DESC)"""

LOOKUP_AUDIT = f"""
WITH {LOOKUPS},
uses AS (
    SELECT lookup, code, count(*) AS n_uses, count(*) FILTER (is_open) AS n_open_uses
    FROM ({union_all(map(_code_usage_sql, REGISTRY.labels))}) GROUP BY ALL),
listed AS (
    SELECT *, EXISTS (SELECT 1 FROM lookups o WHERE o.lookup = l.lookup AND o.label = l.label AND o.code > l.code)
              AS shadowed
    FROM lookups l)
SELECT lookup, code, label,
       CASE WHEN code = -1 THEN 'unknown' WHEN shadowed IS NULL THEN 'unlisted'
            WHEN label IS NULL THEN 'null_label' WHEN label <> {normalize_text("label")} THEN 'unclean_label'
            WHEN shadowed THEN 'shadowed' ELSE 'ok' END AS status,
       coalesce(n_uses, 0) AS n_uses, coalesce(n_open_uses, 0) AS n_open_uses
FROM listed FULL JOIN uses USING (lookup, code)"""

HISTORY_INTEGRITY = f"""
WITH different AS (
    SELECT nu_cuit, fh_inicio_registro AS starts, fh_fin_registro AS ends, {OPEN} AS is_open, copies,
           row_number() OVER () AS id
    FROM (SELECT *, count(*) AS copies FROM company_history GROUP BY ALL)),
measured AS (
    SELECT *,
           (SELECT count(*) FROM different o WHERE o.nu_cuit = d.nu_cuit AND o.id < d.id
               AND greatest(o.starts, d.starts) <= least(o.ends, d.ends)) AS n_overlaps,
           (SELECT d.starts - max(o.ends) - 1 FROM different o WHERE o.nu_cuit = d.nu_cuit
               AND o.starts <= o.ends AND d.starts <= d.ends AND (o.starts, o.id) < (d.starts, d.id)) AS gap
    FROM different d),
findings AS (
    SELECT nu_cuit, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeated,
           count(*) FILTER (is_open) AS n_open, count(*) FILTER (ends < starts) AS n_inverted,
           sum(n_overlaps)::BIGINT AS n_overlaps, sum(greatest(gap, 0))::BIGINT AS gap_days
    FROM measured GROUP BY nu_cuit)
SELECT * FROM findings WHERE n_open <> 1 OR n_repeated + n_inverted + n_overlaps + gap_days > 0"""

REPAIR_HISTORY = f"""
WITH kept AS (
    SELECT * FROM company_history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nu_cuit, cd_periodo_proceso ORDER BY {_GREATEST_VALUES}, cd_log_proceso DESC NULLS LAST)),
{versions_sql("kept")}"""

COMPACT_HISTORY = f"""
WITH {_SOUND},
grouped AS (SELECT *, dense_rank() OVER (ORDER BY {_SUBSTANCE}) AS alike FROM sound),
beginnings AS (
    SELECT DISTINCT alike, fh_inicio_registro AS begins FROM grouped g
    WHERE NOT EXISTS (SELECT 1 FROM grouped o WHERE o.alike = g.alike
                      AND g.fh_inicio_registro - 1 BETWEEN o.fh_inicio_registro AND o.fh_fin_registro))
SELECT {_SUBSTANCE}, begins AS fh_inicio_registro, max(fh_fin_registro) AS fh_fin_registro, count(*) AS n_versions
FROM grouped g ASOF JOIN beginnings b ON g.alike = b.alike AND g.fh_inicio_registro >= begins
GROUP BY ALL"""

HISTORY_CHANGE_FEED = f"""
WITH {_SOUND} {changed_cells("n.nu_cuit, n.fh_inicio_registro AS changed_on", _SUCCESSIONS)}"""

REVERTED_CHANGES = f"""
WITH {_SOUND}
SELECT n.nu_cuit, n.fh_inicio_registro AS changed_on, r.fh_inicio_registro AS reverted_on,
       (r.fh_inicio_registro - n.fh_inicio_registro)::INTEGER AS days_in_force,
       max({" + ".join(f"{differs('o', 'n', [name])}::INTEGER" for name in REGISTRY.substantive)}) AS n_columns
FROM {_SUCCESSIONS} JOIN sound r ON r.nu_cuit = n.nu_cuit AND r.fh_inicio_registro = n.fh_fin_registro + 1
WHERE {differs("o", "n", REGISTRY.substantive)} AND NOT {differs("o", "r", REGISTRY.substantive)}
GROUP BY ALL"""

MONTHLY_COMPANY_STOCK = """
WITH months AS (
    SELECT last_day(unnest(generate_series(DATE '2019-09-01', DATE '2021-09-01', INTERVAL 1 MONTH))) AS month_end)
SELECT month_end, cd_provincia_dom_fiscal, cd_tipo_societario, count(DISTINCT nu_cuit) AS n_companies,
       count(DISTINCT nu_cuit) FILTER (last_day(fh_contrato_social) = month_end) AS n_founded
FROM months JOIN company_history
ON month_end BETWEEN fh_inicio_registro AND fh_fin_registro AND fh_contrato_social <= month_end
GROUP BY ALL"""

PROVINCE_MOVES = f"""
WITH {_SOUND},
moves AS (
    SELECT DISTINCT n.nu_cuit, n.fh_inicio_registro, o.cd_provincia_dom_fiscal AS from_code,
           n.cd_provincia_dom_fiscal AS to_code
    FROM {_SUCCESSIONS} WHERE from_code <> to_code AND -1 NOT IN (from_code, to_code)),
flows AS (
    SELECT year(fh_inicio_registro)::INTEGER AS move_year, from_code, to_code, count(*) AS n_moves,
           count(DISTINCT nu_cuit) AS n_companies
    FROM moves GROUP BY ALL)
SELECT f.*, f.n_moves - coalesce(b.n_moves, 0) AS net_moves
FROM flows f LEFT JOIN flows b ON b.move_year = f.move_year AND b.from_code = f.to_code AND b.to_code = f.from_code"""

VERSION_SURVIVAL = f"""
WITH {_SOUND},
spans AS (
    SELECT cd_tipo_societario, fh_fin_registro < DATE '2021-09-30' AS replaced,
           date_diff('month', fh_inicio_registro, least(fh_fin_registro + 1, DATE '2021-09-30'))::INTEGER AS months
    FROM (SELECT DISTINCT * FROM sound) WHERE fh_inicio_registro BETWEEN DATE '1900-01-02' AND DATE '2021-09-30'),
risks AS (
    SELECT m.cd_tipo_societario, m.months, count(*) AS n_at_risk,
           count(*) FILTER (replaced AND s.months = m.months) AS n_replaced
    FROM (SELECT DISTINCT cd_tipo_societario, months FROM spans) m
    JOIN spans s ON s.cd_tipo_societario = m.cd_tipo_societario AND s.months >= m.months GROUP BY ALL)
SELECT *, product(1 - n_replaced / n_at_risk) OVER (PARTITION BY cd_tipo_societario ORDER BY months) AS survival
FROM risks"""

INCORPORATION_ROLLUP = f"""
SELECT (3 - grouping(founded_year) - grouping(cd_provincia_dom_legal) - grouping(cd_tipo_societario))::INTEGER
       AS level, founded_year, cd_provincia_dom_legal, cd_tipo_societario, count(DISTINCT nu_cuit) AS n_companies
FROM (SELECT *, year(fh_contrato_social)::INTEGER AS founded_year FROM company_history WHERE {OPEN})
GROUP BY ROLLUP (founded_year, cd_provincia_dom_legal, cd_tipo_societario) HAVING n_companies > 0"""

SHARED_ADDRESSES = f"""
SELECT cd_provincia_dom_legal,
       row_number() OVER (
           PARTITION BY cd_provincia_dom_legal
           ORDER BY count(DISTINCT nu_cuit) DESC, nb_localidad_dom_legal, nb_calle_dom_legal, nu_calle_dom_legal
       )::INTEGER AS position,
       nb_localidad_dom_legal, nb_calle_dom_legal, nu_calle_dom_legal, count(DISTINCT nu_cuit) AS n_companies
FROM company_history
WHERE {OPEN} AND cd_provincia_dom_legal <> -1 AND nb_localidad_dom_legal <> '' AND nb_calle_dom_legal <> ''
  AND nu_calle_dom_legal > 0
GROUP BY cd_provincia_dom_legal, nb_localidad_dom_legal, nb_calle_dom_legal, nu_calle_dom_legal
HAVING n_companies >= 2 QUALIFY position <= 10"""
