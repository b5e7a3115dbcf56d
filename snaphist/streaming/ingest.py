"""Streaming ingestion that deduplicates redelivered rows and files.

Duplicates can arrive months apart, so incoming data is checked against the target tables
instead of a second copy in a state store that would grow without bound.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from snaphist.functions.columns import struct_of
from snaphist.operators.partitioning import get_distinct_periods, filter_by_keys
from snaphist.session import run_concurrently
from snaphist.sources.csv_files import (
    filter_pending_snapshots,
    read_snapshot,
    find_unreadable_files,
)
from snaphist.spec import SnapshotSpec
from snaphist.storage import files
from snaphist.storage.scratch import Workspace, materialize
from snaphist.storage.table import Table
from snaphist.streaming.sinks import create_checkpointed_writer


def deduplicate_stream(
    stream_df: DataFrame, spec: SnapshotSpec, output: str
) -> DataStreamWriter:
    """Append rows to `distinct_rows_table`, deduplicating on period and raw column values.

    Each batch first looks up its rows by `digest`, then reads stored values only for the matching digests.
    """
    table = distinct_rows_table(stream_df.sparkSession, output)
    raw_values = struct_of(spec.raw_columns).alias("values")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        new_df = batch_df.groupBy("period", raw_values).agg(
            F.min("row_id").alias("row_id")
        )
        new_df = new_df.withColumn("digest", xxhash64("period", "values"))
        with Workspace(batch_df.sparkSession) as workspace:
            if table.exists():
                incoming_df = workspace.table(new_df, "arrived")
                existing_df = table.read().filter(
                    col("period").isin(get_distinct_periods(incoming_df))
                )
                digests_df = filter_by_keys(
                    existing_df.select("digest"),
                    incoming_df.select("digest").distinct(),
                ).distinct()
                candidates_df = filter_by_keys(
                    existing_df, workspace.table(digests_df, "digests")
                ).select("digest", "period", raw_values)
                new_df = incoming_df.join(
                    candidates_df, candidates_df.columns, "left_anti"
                )
            table.append(
                new_df.select("row_id", "period", "values.*", "digest"), batch_id
            )
        table.compact()

    return create_checkpointed_writer(stream_df, output).foreachBatch(write_batch)


def distinct_rows_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, files.join(output, "rows"), ["period"], sort_by=["digest"])


class FileIngest:
    """Parses incoming CSV snapshots into `records` and routes unreadable files to `quarantine`.

    Files are deduplicated on name and SHA-256 content hash. `deliveries` tracks the processed files
    and is written last, so retrying an interrupted batch produces the same result.
    """

    def __init__(self, spark: SparkSession, spec: SnapshotSpec, output: str):
        self._spec = spec
        self._output = output
        self.records = Table(spark, files.join(output, "records"), ["period"])
        self.quarantine = Table(spark, files.join(output, "quarantine"))
        self.deliveries = Table(spark, files.join(output, "deliveries"))

    def follow(self, files_df: DataFrame) -> DataStreamWriter:
        snapshots_df = filter_pending_snapshots(files_df).drop("landed_at")
        return create_checkpointed_writer(snapshots_df, self._output).foreachBatch(
            self._ingest
        )

    def summary(self) -> DataFrame:
        """Count deliveries, distinct files, unreadable files and stored records per period."""
        deliveries_by_period = self.deliveries.read().groupBy("period")
        unreadable_counts_df = (
            self.quarantine.read()
            .groupBy("period")
            .agg(count("*").alias("n_unreadable"))
        )
        record_counts_df = (
            self.records.read().groupBy("period").agg(count("*").alias("n_records"))
        )
        return (
            deliveries_by_period.agg(
                F.sum("n_deliveries").alias("n_deliveries"),
                count_if("is_new").alias("n_files"),
            )
            .join(unreadable_counts_df, "period", "left")
            .join(record_counts_df, "period", "left")
            .fillna(0, ["n_unreadable", "n_records"])
        )

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.deliveries.has_batch(batch_id):
            return
        deliveries_df = materialize(self._identify(batch_df), "deliveries")
        new_files_df = batch_df.join(
            deliveries_df.filter("is_new"), "file_id", "left_semi"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.records.append(
                read_snapshot(new_files_df, self._spec), batch_id
            ),
            lambda: self.quarantine.append(
                find_unreadable_files(new_files_df, self._spec), batch_id
            ),
        )
        self.deliveries.append(deliveries_df, batch_id)

    def _identify(self, batch_df: DataFrame) -> DataFrame:
        deliveries_df = batch_df.groupBy(
            "file_name", sha2("content", 256).alias("digest"), "period"
        ).agg(F.min("file_id").alias("file_id"), count("*").alias("n_deliveries"))
        if not self.deliveries.exists():
            return deliveries_df.withColumn("is_new", lit(True))
        existing_df = (
            self.deliveries.read()
            .filter("is_new")
            .selectExpr("file_name", "digest", "false AS is_new")
        )
        return deliveries_df.join(existing_df, ["file_name", "digest"], "left").fillna(
            True, ["is_new"]
        )
