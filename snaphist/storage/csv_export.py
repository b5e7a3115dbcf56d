"""Lossless CSV export for consumers outside Spark.

The files are UTF-8 and RFC 4180, with a header. Null is an empty field and the empty string is `""`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from snaphist.functions.columns import normalize_to_schema
from snaphist.storage.ledger import CommitLog

_DIALECT = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so limit the records per file to allow parallel reads.
_RECORDS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, location: str, partition_col: str) -> str:
    """Export `df` as CSV, superseding any previous export, and return the output folder.

    The output is partitioned by `partition_col`, which is also retained in the files.
    """
    commit_log = CommitLog(df.sparkSession, location)
    part = commit_log.new_part()
    text_df = normalize_to_schema(df, _text_schema(df.columns)).withColumn(
        f"by_{partition_col}", col(partition_col)
    )
    writer = text_df.write.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.partitionBy(f"by_{partition_col}").csv(commit_log.path(part))
    commit_log.commit(parts=[part], columns=df.columns)
    return commit_log.path(part)


def read_csv_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest export with all columns as strings."""
    commit_log = CommitLog(spark, location)
    if not commit_log.state:
        raise FileNotFoundError(f"nothing has been exported to {location}")
    # Use a null marker that never occurs in the data so that only unquoted empty fields are read as null.
    options = {
        **_DIALECT,
        "multiLine": True,
        "recursiveFileLookup": True,
        "nullValue": uuid4().hex,
    }
    reader = spark.read.schema(_text_schema(commit_log.state["columns"])).options(
        **options
    )
    return reader.csv([commit_log.path(part) for part in commit_log.state["parts"]])


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
