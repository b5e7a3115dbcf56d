"""Synthetic four-column dataset for testing the generic operators and jobs with compact rows."""

import io
import json
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from snaphist.session import create_small_df
from snaphist.sources.inputs import HISTORY, RUN_LOGS, Inputs
from snaphist.spec import FIRST_START, OPEN_END, Field, Kind, SnapshotSpec
from tests.support import append_rows

SHOPS_SPEC = SnapshotSpec(
    raw_columns=("id", "name", "town", "seen"),
    fields=(
        Field("id", "shop", Kind.NUMBER, required=True),
        Field("name", "name", Kind.TEXT, required=True),
        Field("town", "town_code", Kind.LABEL, "towns"),
        Field("seen", "seen_on", Kind.DATE),
    ),
    key_pattern="30",
    data_prefixes=("30",),
    last_update="seen_on",
)

TOWNS = [(1, "north"), (2, "south")]
LANDED_AT = datetime(2020, 6, 1, tzinfo=UTC)


def version(
    shop, name, start=None, end=None, *, town=1, seen=None, load=1, period=201912
) -> tuple:
    """Build a history row. Dates are ISO strings; the validity range defaults to an initial, open version."""
    seen, start, end = (day and date.fromisoformat(day) for day in (seen, start, end))
    return (shop, name, town, seen, start or FIRST_START, end or OPEN_END, load, period)


def make_history_df(spark: SparkSession, *versions: tuple) -> DataFrame:
    return create_small_df(spark, versions, SHOPS_SPEC.history_schema)


def make_snapshots_df(spark: SparkSession, *records: tuple) -> DataFrame:
    """Build a DataFrame of conformed records from (period, shop, name, town code) tuples."""
    schema = "period int, shop bigint, name string, town_code bigint, seen_on date"
    return create_small_df(spark, [(*record, None) for record in records], schema)


def make_snapshot_row(
    row_id: int, period: int, shop: str | None, name: str | None, town: str = "North"
) -> tuple:
    """Build a parsed snapshot row."""
    return (row_id, period, LANDED_AT, shop, name, town, None)


def make_shop_inputs(
    spark: SparkSession,
    base_dir: Path,
    *versions: tuple,
    watermark: int | None = 201912
) -> Inputs:
    """Create input tables with the given history, the towns lookup, and a run log containing the watermark."""
    inputs = Inputs(spark, str(base_dir / "input"), SHOPS_SPEC, archive_stem="shops-")
    log = {"descargas": {"status": "OK"}, "ultimo_periodo_actualizado": watermark}
    append_rows(inputs, HISTORY, versions)
    append_rows(inputs, "towns", TOWNS)
    append_rows(inputs, RUN_LOGS, [("log_20200101_000000.json", json.dumps(log))])
    return inputs


def make_zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
