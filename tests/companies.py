"""Factories for synthetic registry rows, with defaults so tests only specify the relevant columns."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from snaphist.registry import REGISTRY
from snaphist.session import create_small_df
from snaphist.sources.inputs import Inputs
from snaphist.spec import FIRST_START, OPEN_END

A, B, C, D = range(30_123_456_781, 30_123_456_785)

day = date.fromisoformat


def make_history_row(
    key: int,
    name: str = "alfa",
    start: str | None = None,
    end: str | None = None,
    **columns,
) -> dict:
    """Build a history row. Defaults to an initial, open version with unknown lookup codes."""
    return {
        **{field.stored: -1 for field in REGISTRY.labels},
        "nu_cuit": key,
        "nb_razon_social": name,
        "fh_contrato_social": date(2001, 1, 1),
        "fh_inicio_registro": day(start) if start else FIRST_START,
        "fh_fin_registro": day(end) if end else OPEN_END,
        **columns,
    }


def make_snapshot_row(
    row_id: int,
    period: int,
    cuit: int | str | None,
    name: str | None = "alfa",
    **columns,
) -> dict:
    """Build a snapshot row whose defaults match those of `make_history_row`."""
    return {
        "row_id": row_id,
        "period": period,
        "landed_at": datetime(2022, 1, 1, tzinfo=UTC),
        "cuit": cuit and str(cuit),
        "razon_social": name,
        "fecha_contrato_social": "2001-01-01-00:00",
        **columns,
    }


def make_inputs(spark: SparkSession, **tables: list) -> Inputs:
    """Build `Inputs` from rows given as dicts or tuples. Omitted lookup tables are empty."""
    frames = {}
    for table, rows in (dict.fromkeys(REGISTRY.lookups, []) | tables).items():
        schema = Inputs(spark, "").schema(table)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        row_values = [
            list(map(row.get, schema.names)) if isinstance(row, dict) else row
            for row in rows
        ]
        frames[table] = create_small_df(spark, row_values, schema)
    return Inputs(spark, "", frames=frames)
