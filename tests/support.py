"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaphist.sources.inputs import Inputs


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def append_rows(inputs: Inputs, table: str, rows: Iterable[tuple | Mapping]) -> None:
    """Append one Parquet file to an input table atomically, since a streaming query may be reading it."""
    schema = inputs.schema(table)
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(inputs.location(table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = records(rows)
    tuples = (row.values() if isinstance(row, Mapping) else row for row in rows)
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in tuples
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}\n{len(missing)} missing, such as {missing[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
