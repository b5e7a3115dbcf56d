"""DuckDB SQL equivalents of the queries in `snapshots`."""

from snaphist.queries.common_sql import (
    CLEANED,
    CONFORMED,
    OPEN,
    changed_cells,
    cleaned_value,
    differs,
    first_day,
    parse_iso_date,
    period_of,
    union_all,
)
from snaphist.registry import REGISTRY
from snaphist.spec import Field, Kind

_CLEANED_NAMES = [field.cleaned for field in REGISTRY.fields_in_file_order]

_PERIODS = """
periods AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous_period,
           row_number() OVER (ORDER BY period) AS position
    FROM (SELECT DISTINCT period FROM snapshot_rows))"""


def _cleaning_losses_sql(field: Field) -> str:
    is_future = f"{parse_iso_date(field.raw)} >= last_day({first_day('period')})"
    reasons = {
        Kind.NUMBER: "'not_integer'",
        Kind.DATE: f"if({is_future}, 'future', 'bad_date')",
    }
    return f"""
    SELECT period, '{field.raw}' AS column_name, {reasons.get(field.kind, "'too_long'")} AS reason,
           {field.raw} AS value
    FROM snapshot_rows r WHERE {field.raw} IS NOT NULL AND {cleaned_value(field)} IS NULL"""


def _unknown_labels_sql(field: Field) -> str:
    return f"""
    SELECT period, '{field.raw}' AS column_name, {field.raw} AS label, row_id
    FROM valid ANTI JOIN {field.lookup} l ON {field.raw} = l.label WHERE {field.raw} IS NOT NULL"""


def _null_count_sql(name: str) -> str:
    return f"""
    SELECT period, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null
    FROM cleaned GROUP BY period"""


CLEAN_SNAPSHOT = f"""
WITH {CLEANED} SELECT row_id, period, cuit, cuit_valido, {", ".join(_CLEANED_NAMES[1:])} FROM cleaned"""

CONFORM_SNAPSHOT = f"WITH {CONFORMED} SELECT * FROM conformed"

REJECTED_ROWS = f"""
WITH {CLEANED}
SELECT row_id, period, raw_cuit, cuit IS NULL AS missing_cuit, cuit_valido IS FALSE AS malformed_cuit,
       razon_social IS NULL AS missing_name, fh_contrato_social IS NULL AS missing_date
FROM cleaned WHERE NOT is_valid"""

DUPLICATE_KEYS = f"""
WITH {CLEANED}
SELECT period, cuit AS nu_cuit, count(*) AS n_rows, count(DISTINCT ({", ".join(_CLEANED_NAMES)})) AS n_variants,
       min(row_id) AS first_row_id, max(row_id) AS kept_row_id
FROM valid GROUP BY ALL HAVING n_rows > 1"""

CLEANING_LOSSES = f"""
WITH losses AS ({union_all(map(_cleaning_losses_sql, REGISTRY.fields))})
SELECT period, column_name, reason, sum(n)::BIGINT AS n_values, first(value ORDER BY n DESC, value) AS top_value
FROM (SELECT *, count(*) AS n FROM losses GROUP BY ALL) GROUP BY ALL"""

UNKNOWN_LABELS = f"""
WITH {CLEANED}
SELECT period, column_name, label, count(*) AS n_rows, min(row_id) AS first_row_id
FROM ({union_all(map(_unknown_labels_sql, REGISTRY.labels))}) GROUP BY ALL"""

RESOLVE_PLACEHOLDER_IDS = f"""
WITH {CLEANED}
SELECT p.row_id, p.period, count(DISTINCT c.cuit) AS n_candidates,
       if(n_candidates = 1, min(c.cuit), NULL) AS nu_cuit
FROM valid p
LEFT JOIN (SELECT * FROM valid WHERE cuit <> 30000000000 AND razon_social <> '') c
USING (razon_social, fh_contrato_social)
WHERE p.cuit = 30000000000 GROUP BY p.row_id, p.period"""

_WRITTEN_ID = r"^[\s\pZ]*0*(3[034][- ]?[0-9]{8}[- ]?[0-9])(\.0+|[A-Za-z]+)?[\s\pZ]*$"

RECOVERABLE_TAX_IDS = f"""
WITH {CLEANED},
mended AS (
    SELECT *, translate(regexp_extract(raw_cuit, '{_WRITTEN_ID}', 1), '- ', '') AS digits FROM cleaned
    WHERE (NOT cuit_valido OR cuit IS NULL) AND digits != '')
SELECT row_id, period, raw_cuit, digits::BIGINT AS nu_cuit,
       CASE bool_or(nb_razon_social IS NOT DISTINCT FROM razon_social) FILTER (h.nu_cuit IS NOT NULL)
            WHEN true THEN 'same_name' WHEN false THEN 'other_name' ELSE 'unknown' END AS evidence
FROM mended LEFT JOIN company_history h ON h.nu_cuit = TRY_CAST(digits AS BIGINT) AND {OPEN}
GROUP BY row_id, period, raw_cuit, digits"""

NULL_PROFILE = f"""
WITH {CLEANED} SELECT *, n_null / n_rows AS null_rate FROM ({union_all(map(_null_count_sql, _CLEANED_NAMES))})"""

NULL_RATE_DRIFT = f"""
WITH profile AS ({NULL_PROFILE}), {_PERIODS}
SELECT n.period, n.column_name, previous_period, n.null_rate, o.null_rate AS previous_rate,
       CASE WHEN 20 * abs(n.n_null * o.n_rows - o.n_null * n.n_rows) <= n.n_rows * o.n_rows THEN 'steady'
            WHEN n.null_rate > o.null_rate THEN 'rose' ELSE 'fell' END AS verdict
FROM profile n JOIN periods USING (period)
JOIN profile o ON o.period = previous_period AND o.column_name = n.column_name"""

TAX_ID_AUDIT = """
SELECT period, count(*) AS n_rows,
       count(*) FILTER (regexp_matches(cuit, '^3[034][0-9]{9}')) AS n_valid,
       count(*) FILTER (regexp_full_match(cuit, '3[034][0-9]{9}')) AS n_strict,
       count(cuit) - n_valid AS n_invalid, n_rows - count(cuit) AS n_null,
       n_invalid / nullif(count(cuit), 0) AS invalid_rate, if(n_valid = n_rows, 'OK', 'WARNING') AS status
FROM snapshot_rows GROUP BY period"""

REJECT_SUMMARY = f"""
WITH {CLEANED},
verdicts AS (
    SELECT period, 'incremental' AS rule_set, is_valid FROM cleaned
    UNION ALL
    SELECT c.period, 'initial', c.cuit IS NOT NULL AND c.razon_social IS NOT NULL
           AND {parse_iso_date("fecha_contrato_social")} BETWEEN DATE '1677-09-22' AND last_day({first_day("c.period")})
    FROM cleaned c JOIN snapshot_rows USING (row_id))
SELECT period, rule_set, count(*) AS n_rows, count(*) FILTER (is_valid IS NOT TRUE) AS n_rejected,
       100 * n_rejected / n_rows AS pct_rejected
FROM verdicts GROUP BY period, rule_set"""

PERIOD_COVERAGE = f"""
WITH months AS (
    SELECT unnest(generate_series({first_day("min(period)")}, {first_day("max(period)")}, INTERVAL 1 MONTH))::DATE
           AS first_day
    FROM snapshot_rows)
SELECT {period_of("first_day")} AS period, first_day, last_day(first_day) AS last_day,
       {period_of("first_day - 1")} AS previous_period, {period_of("first_day + 31")} AS next_period,
       count(row_id) AS n_rows,
       count(*) FILTER (make_timestamp(epoch_us(landed_at))::DATE > last_day(first_day + 31)) AS n_late,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM months LEFT JOIN snapshot_rows r ON r.period = {period_of("first_day")} GROUP BY first_day"""

COLUMN_CHANGES = f"""
WITH {CONFORMED},
newest AS (SELECT * FROM conformed WHERE period = (SELECT max(period) FROM snapshot_rows))
{changed_cells("n.nu_cuit", f"newest n JOIN company_history o ON o.nu_cuit = n.nu_cuit AND {OPEN}")}"""

ABSENT_COMPANIES = f"""
WITH {CLEANED},
newest AS (SELECT * FROM cleaned WHERE period = (SELECT max(period) FROM snapshot_rows))
SELECT DISTINCT nu_cuit, if(EXISTS (SELECT 1 FROM newest WHERE cuit = nu_cuit), 'rejected', 'absent') AS reason,
       (SELECT max(period) FROM valid WHERE cuit = nu_cuit) AS last_valid_period
FROM company_history WHERE {OPEN} AND NOT EXISTS (SELECT 1 FROM newest WHERE cuit = nu_cuit AND is_valid)"""

SNAPSHOT_CHURN = f"""
WITH {CONFORMED}, {_PERIODS},
earlier AS (SELECT c.* REPLACE (p.period AS period) FROM conformed c JOIN periods p ON c.period = previous_period),
fates AS (
    SELECT period,
           CASE WHEN o.nb_razon_social IS NULL THEN 'appeared' WHEN n.nb_razon_social IS NULL THEN 'vanished'
                WHEN {differs("o", "n", REGISTRY.substantive)} THEN 'changed'
                WHEN {differs("o", "n")} THEN 'date_only' ELSE 'unchanged' END AS fate
    FROM conformed n FULL JOIN earlier o USING (period, nu_cuit))
SELECT period, previous_period,
       count(*) FILTER (fate = 'appeared') AS n_appeared, count(*) FILTER (fate = 'vanished') AS n_vanished,
       count(*) FILTER (fate IN ('changed', 'date_only')) AS n_changed,
       count(*) FILTER (fate = 'date_only') AS n_date_only, count(*) FILTER (fate = 'unchanged') AS n_unchanged
FROM periods LEFT JOIN fates USING (period) WHERE previous_period IS NOT NULL GROUP BY ALL"""

PRESENCE_SPELLS = f"""
WITH {CLEANED}, {_PERIODS},
present AS (
    SELECT cuit, period, position - row_number() OVER (PARTITION BY cuit ORDER BY period) AS run
    FROM (SELECT DISTINCT cuit, period FROM valid) JOIN periods USING (period))
SELECT cuit AS nu_cuit, row_number() OVER (PARTITION BY cuit ORDER BY run)::INTEGER AS spell_no,
       min(period) AS first_period, max(period) AS last_period, count(*)::INTEGER AS n_periods,
       max(period) = (SELECT max(period) FROM periods) AS ongoing
FROM present GROUP BY cuit, run"""
