"""Shared DuckDB SQL fragments for the reference queries, over views named after the input tables.

The statements in the `_sql` modules favor clarity and correctness over performance.
"""

from collections.abc import Iterable

from snaphist.registry import REGISTRY
from snaphist.spec import Field, Kind

OPEN = "fh_fin_registro = DATE '2100-12-31'"
BUSINESS = ", ".join(REGISTRY.business)
HISTORY_COLUMNS = ", ".join(REGISTRY.history_columns)


def first_day(period: str) -> str:
    return f"make_date({period} // 100, {period} % 100, 1)"


def period_of(date: str) -> str:
    return f"CAST(strftime({date}, '%Y%m') AS INTEGER)"


def parse_period(text: str) -> str:
    return f"if(regexp_full_match({text}, '[0-9]{{4}}(0[1-9]|1[0-2])'), TRY_CAST({text} AS INTEGER), NULL)"


def normalize_text(text: str) -> str:
    return rf"lower(trim(regexp_replace({text}, '[\t-\r\x85\pZ]+', ' ', 'g')))"


def parse_iso_date(text: str) -> str:
    return rf"if(regexp_matches({text}, '^\d{{4}}-\d\d-\d\d'), TRY_CAST({text}[:10] AS DATE), NULL)"


def cleaned_value(field: Field) -> str:
    raw_col = f"r.{field.raw}"
    if field.kind is Kind.NUMBER:
        number = f"TRY_CAST({raw_col} AS DECIMAL(38, 18))"
        is_number = rf"regexp_full_match({raw_col}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        return f"if({is_number} AND {number} = trunc({number}), TRY_CAST({number} AS BIGINT), NULL)"
    if field.kind is Kind.DATE:
        date = parse_iso_date(raw_col)
        return f"if({date} >= DATE '1677-09-22' AND {date} < last_day({first_day('r.period')}), {date}, NULL)"
    if field.kind is Kind.SHORT_TEXT:
        return f"if(length({normalize_text(raw_col)}) <= 20, {normalize_text(raw_col)}, NULL)"
    return normalize_text(raw_col)


def differs(left: str, right: str, columns: Iterable[str] = REGISTRY.tracked) -> str:
    return (
        "("
        + " OR ".join(
            f"{left}.{name} IS DISTINCT FROM {right}.{name}" for name in columns
        )
        + ")"
    )


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def changed_cells(leading_cols: str, from_clause: str) -> str:
    """Build a query for distinct column-level changes. `from_clause` must join old rows `o` to new rows `n`."""
    cell_structs = ", ".join(
        f"{{'column_name': '{name}', 'old_value': o.{name}::VARCHAR, 'new_value': n.{name}::VARCHAR}}"
        for name in REGISTRY.tracked
    )
    return f"""
SELECT DISTINCT * FROM (SELECT {leading_cols}, unnest([{cell_structs}], recursive := true) FROM {from_clause})
WHERE old_value IS DISTINCT FROM new_value"""


def _stored_value(field: Field) -> str:
    if field.kind is Kind.LABEL:
        return f"coalesce((SELECT max(code) FROM {field.lookup} WHERE label = {field.raw}), -1)"
    return field.cleaned


CLEANED = f"""
typed AS (
    SELECT row_id, period, landed_at, r.cuit AS raw_cuit,
           regexp_matches(r.cuit, '^3[034][0-9]{{9}}') AS cuit_valido,
           {", ".join(f"{cleaned_value(field)} AS {field.cleaned}" for field in REGISTRY.fields)}
    FROM snapshot_rows r),
cleaned AS (
    SELECT *, coalesce(cuit_valido, false) AND cuit IS NOT NULL AND razon_social IS NOT NULL
              AND fh_contrato_social IS NOT NULL AS is_valid
    FROM typed),
valid AS (SELECT * FROM cleaned WHERE is_valid)"""

CONFORMED = f"""{CLEANED},
encoded AS (
    SELECT row_id, period, {", ".join(f"{_stored_value(field)} AS {field.stored}" for field in REGISTRY.fields)}
    FROM valid),
conformed AS (
    SELECT * EXCLUDE (row_id) FROM encoded QUALIFY row_id = max(row_id) OVER (PARTITION BY period, nu_cuit))"""

LOOKUPS = f"""
lookups AS ({union_all(f"SELECT '{name}' AS lookup, code, label FROM {name}" for name in REGISTRY.lookups)})"""

WATERMARK = f"""
documents AS (
    SELECT log_name, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS log
    FROM run_logs),
runs AS (
    SELECT log_name, log ->> '$.descargas.status' AS status,
           {parse_period("(log ->> 'periodo_actual_en_mysql')")} AS start_period,
           {parse_period("(log ->> 'ultimo_periodo_actualizado')")} AS end_period
    FROM documents),
usable AS (
    SELECT log_name, start_period, if(status = 'ERROR', start_period, end_period) AS watermark
    FROM runs WHERE status IS NOT NULL AND watermark IS NOT NULL),
newest_log AS (SELECT max(log_name) AS log_name, arg_max(watermark, log_name) AS watermark FROM usable)"""

IS_PENDING = "period > (SELECT coalesce(watermark, 0) FROM newest_log)"
