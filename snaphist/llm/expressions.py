"""Helpers for per-document transformations using built-in Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, col, explode, lit, size


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))


def total(numbers: Column, data_type: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    Passing the struct through a generator (`explode`) prevents Spark from inlining its expression into each
    column and into downstream filters.
    """
    temp_name = unique_column_name(df, "record")
    with_struct = df.select("*", explode(array(struct_col)).alias(temp_name))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
