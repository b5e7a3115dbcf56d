"""Streaming sinks that write each micro-batch to a table exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from snaphist.operators.partitioning import latest_per_key
from snaphist.storage import files
from snaphist.storage.table import Table

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def run_available_now(
    writer: DataStreamWriter, most_partitions: int | None = None
) -> None:
    """Process all available data, then stop.

    A stream gets one state store per shuffle partition when it first starts, and writes to all of
    them in every batch. Set `most_partitions` to cap the partition count when the state stays small.
    """
    conf = SparkSession.active().conf
    original_partitions = conf.get(_PARTITIONS_SETTING)
    if most_partitions:
        conf.set(_PARTITIONS_SETTING, min(int(original_partitions), most_partitions))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.set(_PARTITIONS_SETTING, original_partitions)
    query.awaitTermination()


def create_checkpointed_writer(stream_df: DataFrame, output: str) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", files.join(output, "checkpoint")
    )


class UpsertTable:
    """A merge-on-read table with one row per key, where upsert cost is proportional to batch size.

    Batches are appended, and `combine` reduces each key to a single row at read time. After
    `max_parts` batches, the table is compacted by overwriting it with the combined rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        self._table = Table(spark, location)
        self._combine = combine
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        df = self._table.read()
        return self._combine(df) if len(self._table.folders) > 1 else df

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have one row per key."""
        if self._table.has_batch(batch_id):
            # A replayed batch must still be evaluated so upstream stateful operators can commit their state.
            batch_df.write.format("noop").mode("append").save()
        elif len(self._table.folders) < self._max_parts:
            self._table.append(batch_df, batch_id)
        else:
            self._table.replace(
                self._combine(self._table.read().unionByName(batch_df)), batch_id
            )


class AggregateTable:
    """A sink for a streaming aggregation grouped by `keys`. Each batch writes only the updated groups."""

    def __init__(self, spark: SparkSession, output: str, keys: Sequence[str]):
        self._output = output
        self._table = UpsertTable(
            spark,
            files.join(output, "table"),
            lambda df: latest_per_key(df, keys, ["batch_id"]),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def follow(
        self, aggregated_df: DataFrame, after_batch: Callable[[int], None] | None = None
    ) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
            )
            if after_batch:
                after_batch(batch_id)

        return (
            create_checkpointed_writer(aggregated_df, self._output)
            .outputMode("update")
            .foreachBatch(upsert_batch)
        )
