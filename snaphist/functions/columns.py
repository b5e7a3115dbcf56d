"""Column helpers for wide DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    transform,
)
from pyspark.sql.types import DoubleType, FloatType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by name, with far fewer JVM calls than `select` makes on a wide DataFrame."""
    return df.selectExpr(*map(quoted, columns))


def struct_of(columns: Iterable[str]) -> Column:
    """Combine the given columns into a struct.

    Structs compare field by field: nulls are equal and sort first, and strings sort by code point.
    Unlike a hash, this distinguishes ('a', null) from (null, 'a').
    """
    return expr(f"struct({', '.join(map(quoted, columns))})")


def digest_of(columns: Iterable[str]) -> Column:
    """Hash the given string, numeric and date columns into a 16-byte digest for equality checks.

    The digest is the truncated SHA-256 of the values as a JSON array, which preserves their positions and
    distinguishes null from any string. The collision probability for a billion distinct rows is below 1e-20.
    """
    values = ", ".join(f"string({quoted(name)})" for name in columns)
    return expr(f"unhex(left(sha2(to_json(array({values})), 256), 32))")


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys, passing all entries to the JVM in a single call."""
    return from_json(lit(json.dumps(dict(entries))), f"map<string,{value_type}>")


def prevent_pushdown(value: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression into filters."""
    return explode_outer(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Spark excludes a projection containing a lambda from whole-stage code generation and compiles it
    into many small methods. This benefits very wide projections, which would otherwise become a
    single method too large for the JVM to JIT-compile and run at little over half the speed.
    """
    return get(transform(array(value), lambda x: body(x)), 0)


def diff_structs(old_col: str, new_col: str, fields: Iterable[str]) -> Column:
    """Compare two struct columns and return an array with one element per field, null if unchanged.

    Changed fields yield (column_name, old_value, new_value), with the values cast to string.
    """
    comparisons = []
    for name in fields:
        before = f"{quoted(old_col)}.{quoted(name)}"
        after = f"{quoted(new_col)}.{quoted(name)}"
        change = f"'{name}' AS column_name, string({before}) AS old_value, string({after}) AS new_value"
        comparisons.append(f"if({before} <=> {after}, NULL, struct({change}))")
    return expr(f"array({', '.join(comparisons)})")


def count_differences(old_col: str, new_col: str, fields: Iterable[str]) -> Column:
    """Count the `fields` that differ between two struct columns, using null-safe equality."""
    terms = (
        f"int(NOT {quoted(old_col)}.{quoted(name)} <=> {quoted(new_col)}.{quoted(name)})"
        for name in fields
    )
    return expr(" + ".join(terms))


def diff_bitmask(old_col: str, new_col: str, fields: Iterable[str]) -> Column:
    """Return a bitmask with bit i set if two struct columns differ in field i. Supports up to 64 fields."""
    terms = (
        f"bigint(NOT {quoted(old_col)}.{quoted(name)} <=> {quoted(new_col)}.{quoted(name)})"
        for name in fields
    )
    return expr(
        " | ".join(f"shiftleft({term}, {bit})" for bit, term in enumerate(terms))
    )


def normalize_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to `schema` and replace NaN with null, so rows from different sources are comparable."""
    float_columns = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    }
    casts = []
    for field in schema:
        value = (
            f"nanvl({quoted(field.name)}, NULL)"
            if field.name in float_columns
            else quoted(field.name)
        )
        casts.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
    return df.selectExpr(*casts)
