"""Map between labels and codes using lookup tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_element_at

from snaphist.functions.columns import literal_map
from snaphist.operators.partitioning import attach

# Lookups with at most this many rows in total are inlined into the query plan as map literals.
INLINE_LIMIT = 256

_TYPES = {"code": "bigint", "label": "string"}


class Lookups:
    """A collection of named (code, label) lookup tables.

    Small lookups are inlined as map literals, which need no join and also work on streams. Larger
    ones are joined. Neither strategy adds or drops rows.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], inline_limit: int = INLINE_LIMIT
    ):
        named_tables = [
            table.select(lit(name).alias("lookup"), "code", "label")
            for name, table in tables.items()
        ]
        self.entries: DataFrame = reduce(DataFrame.unionByName, named_tables)
        rows = self.entries.coalesce(1).take(inline_limit + 1)
        self._inlined = (
            sorted(rows, key=lambda row: row.code)
            if len(rows) <= inline_limit
            else None
        )

    def with_codes(
        self, df: DataFrame, columns: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Add code columns, given as {new column: (label column, lookup)}. Unmatched labels yield null.

        Labels must match exactly as stored. If a label has several codes, the highest is used.
        """
        return self._translate(df, columns, "label", "code")

    def with_labels(
        self, df: DataFrame, columns: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Add label columns, given as {new column: (code column, lookup)}. Unmatched codes yield null."""
        return self._translate(df, columns, "code", "label")

    def _translate(
        self,
        df: DataFrame,
        columns: Mapping[str, tuple[str, str]],
        key_col: str,
        value_col: str,
    ) -> DataFrame:
        if self._inlined is not None:
            return df.withColumns(
                {
                    dst: self._look_up(col(src), lookup, key_col, value_col)
                    for dst, (src, lookup) in columns.items()
                }
            )
        for dst, (src, lookup) in columns.items():
            entries = self.entries.filter(col("lookup") == lookup)
            deduplicated = entries.groupBy(col(key_col).alias("_given")).agg(
                F.max(value_col).alias("_wanted")
            )
            joined = attach(df.withColumn("_given", col(src)), deduplicated, ["_given"])
            df = joined.withColumn(dst, col("_wanted")).drop("_given", "_wanted")
        return df

    def _look_up(
        self, key: Column, lookup: str, key_col: str, value_col: str
    ) -> Column:
        entries = [
            row
            for row in self._inlined
            if row.lookup == lookup and row.label is not None
        ]
        mapping = {str(row[key_col]): row[value_col] for row in entries}
        return try_element_at(
            literal_map(mapping, _TYPES[value_col]), key.cast("string")
        )
