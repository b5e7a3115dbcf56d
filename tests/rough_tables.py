"""A copy of the sample register with odd rows added. All the added content is made up for the tests."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snaphist.registry import PLACEHOLDER_ID, REGISTRY
from snaphist.spec import OPEN_END

TABLES = (
    "snapshot_rows",
    "snapshot_files",
    "snapshot_archives",
    "portal_pages",
    "company_history",
    "staged_versions",
    "run_logs",
    "step_logs",
    "retyped_history",
    "address_abbreviations",
    "label_additions",
    *REGISTRY.lookups,
)

_EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " \t",
    "a\r\nb",
    '"',
    "\\",
    "\U0001f3ed sa",
    "～ sa",
    "0",
    "-0",
    "1e3",
    "1E-2",
    ".5e1",
    "12.",
    "9223372036854775807",
    "9223372036854775808",
    "2021-02-30",
    "1677-09-21",
    "1677-09-22",
    "2021-10-31",
    "2021-10-30x",
    "9999-12-31",
    "3e10",
    "30000000000.0",
    "x" * 20,
    "x" * 21,
)

_NULLABLE_HISTORY_COLUMNS = [
    field.stored for field in REGISTRY.fields if not field.required and not field.lookup
] + [REGISTRY.load_id, REGISTRY.load_period]


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    row_generators = {
        "snapshot_rows": _generate_edge_case_snapshot_rows,
        "company_history": _generate_edge_case_versions,
        "staged_versions": lambda rows, dice: dice.sample(rows, 10),
        "step_logs": lambda rows, dice: dice.sample(rows, 100),
        "run_logs": _generate_edge_case_logs,
    }
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng, rows = random.Random(name), table.to_pylist()
        if name in row_generators:
            rows += list(row_generators[name](rows, rng))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _generate_edge_case_snapshot_rows(rows: list[dict], dice: random.Random):
    next_id = max(row["row_id"] for row in rows) + 1
    overrides = [
        {column: text} for column in REGISTRY.raw_columns for text in _EDGE_CASE_STRINGS
    ] + [{}] * 50
    overrides.append({**dict.fromkeys(REGISTRY.raw_columns), "period": 202202})
    for row_id, override in enumerate(overrides, start=next_id):
        yield dice.choice(rows) | override | {"row_id": row_id}


def _generate_edge_case_versions(rows: list[dict], dice: random.Random):
    yield from dice.sample(rows, 40)
    for row in dice.sample(rows, 120):
        yield row | {dice.choice(_NULLABLE_HISTORY_COLUMNS): None}
    for row in dice.sample(rows, 150):
        yield row | {REGISTRY.key: PLACEHOLDER_ID}
    for row in dice.sample(rows, 80):
        start = date(2021, 7, 1) + timedelta(days=dice.randint(-400, 60))
        yield row | {
            REGISTRY.valid_from: start,
            REGISTRY.valid_to: start + timedelta(days=dice.randint(-5, 70)),
        }
    for text in (
        "",
        " padded ",
        'a "b", c\\',
        "line\nbreak",
        "a\r\nb",
        "a\rb",
        "null",
        "\U0001f3ed",
        "#1",
    ):
        override = {
            "nb_razon_social": text,
            "tx_piso_dom_legal": text,
            REGISTRY.valid_to: OPEN_END,
        }
        yield dice.choice(rows) | override


def _generate_edge_case_logs(rows: list[dict], dice: random.Random):
    valid_log = {
        "periodo_actual_en_mysql": 202001,
        "descargas": {"status": "OK"},
        "ultimo_periodo_actualizado": "202002",
    }
    period_entries = {
        "202001": {
            "valores_no_registrados": {
                "tipo_societario": ["", None, "mutual", "x", "x"],
                "other": ["y"],
            }
        },
        "202002": {
            "load_status": 5,
            "error": 'a "b"\n',
            "registros_validos": "7",
            "registros_insertados": 3,
        },
        "2020031": {"load_status": "OK"},
    }
    documents = [
        valid_log,
        valid_log | {"periodo_actual_en_mysql": None},
        valid_log
        | {"periodo_actual_en_mysql": "soon", "descargas": {"status": "ERROR"}},
        valid_log | {"ultimo_periodo_actualizado": 202013},
        valid_log | {"descargas": "OK"},
        valid_log
        | {"descargas": {"status": None, "archivos_para_actualizar": [1, None]}},
        valid_log | {"archivo_procesado": period_entries},
        valid_log
        | {
            "archivo_procesado": {
                "202001": {"inicio": 4, "step_name": "read"},
                "201912": [],
            }
        },
        valid_log | {"archivo_procesado": ["202001"]},
        [valid_log],
        {},
        None,
    ]
    bodies = [
        *map(json.dumps, documents),
        json.dumps(valid_log) * 2,
        json.dumps(valid_log) + " x",
        json.dumps(valid_log)[:-1],
    ]
    for index, body in enumerate(bodies):
        yield {"log_name": f"log_20200229_2359{index:02d}.json", "body": body}
    yield {"log_name": "a note.json", "body": f"\n {json.dumps(valid_log, indent=2)}\n"}
    yield {"log_name": "log_20200230_000000.json", "body": json.dumps(valid_log)}
