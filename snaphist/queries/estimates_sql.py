"""DuckDB SQL for the rows that the `estimates` models score, without the prediction columns."""

from snaphist.queries.common_sql import OPEN


def _split(label_column: str) -> str:
    return f"""
    CASE WHEN {label_column} = -1 THEN 'unknown' WHEN fh_contrato_social < DATE '2019-01-01' THEN 'train' ELSE 'test' END"""


LEGAL_FORM_EXAMPLES = f"""
SELECT DISTINCT nu_cuit, nb_razon_social, fh_contrato_social, cd_tipo_societario, {_split("cd_tipo_societario")}
FROM company_history WHERE {OPEN}"""

PROVINCE_EXAMPLES = f"""
SELECT nu_cuit, nb_localidad_dom_fiscal, cd_postal_dom_fiscal, cd_provincia_dom_fiscal,
       {_split("cd_provincia_dom_fiscal")}
FROM company_history WHERE {OPEN}"""

CHANGE_OUTCOMES = """
SELECT nu_cuit, bool_or(fh_inicio_registro BETWEEN DATE '2021-04-01' AND DATE '2021-09-30') AS changed
FROM company_history GROUP BY nu_cuit HAVING min(coalesce(cd_periodo_proceso, 0)) <= 202103"""
