"""Shared read and write helpers for queries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaphist.operators.cleaning import clean_snapshot
from snaphist.operators.encoding import conform_snapshot
from snaphist.operators.partitioning import get_distinct_periods, repartition_if_needed
from snaphist.plans.warehouse import Warehouse
from snaphist.registry import REGISTRY
from snaphist.sources.inputs import HISTORY, SNAPSHOT_ROWS, Data, as_inputs
from snaphist.storage import files
from snaphist.storage.scratch import new_scratch_path
from snaphist.storage.table import Table

logger = logging.getLogger(__name__)


def read_raw_rows(spark: SparkSession, data: Data) -> DataFrame:
    """Read the parsed snapshot rows, repartitioning if needed for row-level processing."""
    return repartition_if_needed(as_inputs(spark, data).read(SNAPSHOT_ROWS), "row_id")


def read_cleaned_rows(spark: SparkSession, data: Data) -> DataFrame:
    return clean_snapshot(read_raw_rows(spark, data), REGISTRY)


def read_conformed_rows(
    spark: SparkSession, data: Data, periods: Sequence[int] = ()
) -> DataFrame:
    """Return the conformed records for `periods`, or for all periods if none are given."""
    cleaned = read_cleaned_rows(spark, data)
    filtered = cleaned.filter(col("period").isin(*periods)) if periods else cleaned
    return conform_snapshot(
        filtered, REGISTRY, as_inputs(spark, data).lookups(), ["row_id"], periods
    )


def get_delivered_periods(spark: SparkSession, data: Data) -> list[int]:
    return get_distinct_periods(as_inputs(spark, data).read(SNAPSHOT_ROWS))


def company_history(spark: SparkSession, data: Data) -> DataFrame:
    return as_inputs(spark, data).read(HISTORY)


def resolve_output_location(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def read_output_history(spark: SparkSession, output: str) -> DataFrame:
    return Warehouse.existing(spark, output).history.read()


def publish(
    df: DataFrame, output: str | None, table_name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table `table_name` under `output` with `df` and read it back."""
    location = files.join(resolve_output_location(df.sparkSession, output), table_name)
    logger.info("writing the table %s", location)
    return Table(df.sparkSession, location, partition_by).replace(df).read()
