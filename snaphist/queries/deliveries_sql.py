"""DuckDB SQL equivalents of the `deliveries` queries that need no CSV, ZIP or HTML parser."""

from snaphist.queries.common_sql import IS_PENDING, WATERMARK, parse_period

_NAME_DIGITS = "regexp_extract(file_name, '([0-9]{6})[.]csv$', 1)"

PENDING_FILES = f"""
WITH {WATERMARK},
snapshots AS (SELECT file_id, file_name, {parse_period(_NAME_DIGITS)} AS period FROM snapshot_files)
SELECT *, row_number() OVER (ORDER BY period, file_name, file_id) AS load_order
FROM snapshots WHERE {IS_PENDING}"""

DETECT_HEADERS = """
WITH files AS (
    SELECT file_id, file_name, starts_with(hex(content), 'EFBBBF') AS has_bom,
           regexp_replace(hex(content), '^EFBBBF', '') || hex(',') AS bytes
    FROM snapshot_files)
SELECT file_id, file_name, has_bom,
       CASE WHEN starts_with(bytes, hex('cuit,')) OR starts_with(bytes, hex('"cuit",')) THEN 'header'
            WHEN starts_with(bytes, hex('30')) OR starts_with(bytes, hex('"30')) THEN 'no_header'
            ELSE 'invalid' END AS status
FROM files"""
