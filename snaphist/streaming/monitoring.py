"""Streaming metrics for incoming rows and running loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter

from snaphist.operators import audit
from snaphist.operators.cleaning import clean_value, is_valid
from snaphist.spec import SnapshotSpec
from snaphist.storage import files
from snaphist.storage.table import Table
from snaphist.streaming.sinks import AggregateTable

# Window state grows with time rather than row count, so a few state store partitions are enough.
WINDOW_STATE_PARTITIONS = 8

_MICROS_PER_HOUR = 3_600_000_000


def track_quality(
    stream_df: DataFrame,
    spec: SnapshotSpec,
    placeholder_key: int,
    output: str,
    window_duration: str = "6 hours",
) -> DataStreamWriter:
    """Count total, rejected and placeholder rows per period and `landed_at` window."""
    counts_df = stream_df.groupBy(window("landed_at", window_duration), "period").agg(
        count("*").alias("n_rows"),
        count_if(~is_valid(spec)).alias("n_rejected"),
        count_if(clean_value(spec.key_field) == placeholder_key).alias("n_placeholder"),
    )
    metrics_df = counts_df.selectExpr(
        "window.start AS window_start", "*", "n_rejected / n_rows AS reject_rate"
    )
    return quality_table(stream_df.sparkSession, output).follow(
        metrics_df.drop("window")
    )


def quality_table(spark: SparkSession, output: str) -> AggregateTable:
    return AggregateTable(spark, output, ["window_start", "period"])


def track_load_status(audit_df: DataFrame, output: str) -> DataStreamWriter:
    """Track the status of each load attempt from a stream of audit rows."""
    return load_status_table(audit_df.sparkSession, output).follow(
        audit.load_status(audit_df)
    )


def load_status_table(spark: SparkSession, output: str) -> AggregateTable:
    return AggregateTable(spark, output, [audit.LOAD_ID])


def track_delivery_sessions(
    stream_df: DataFrame, output: str, gap_hours: int = 12
) -> DataStreamWriter:
    """Sessionize each period's arrivals. A session ends after more than `gap_hours` of inactivity.

    `session_window` would shuffle all rows of a period to one task. Instead, rows are pre-aggregated into
    tumbling windows of `gap_hours`, which cannot contain a session gap, and only those windows are merged.
    """
    window_table = AggregateTable(stream_df.sparkSession, output, ["period", "window"])
    target_table = sessions_table(stream_df.sparkSession, output)
    windows_df = stream_df.groupBy(
        "period", window("landed_at", f"{gap_hours} hours")
    ).agg(
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        count("*").alias("n_rows"),
    )

    def refresh_sessions(batch_id: int) -> None:
        target_table.replace(
            _merge_slots_into_sessions(window_table.read(), gap_hours), batch_id
        )

    return window_table.follow(windows_df, refresh_sessions)


def sessions_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, files.join(output, "sessions"))


def _merge_slots_into_sessions(windows_df: DataFrame, gap_hours: int) -> DataFrame:
    period_window = Window.partitionBy("period").orderBy("first_landed")
    gap_micros = unix_micros("first_landed") - unix_micros(
        lag("last_landed").over(period_window)
    )
    flagged_df = windows_df.withColumn(
        "starts_session", gap_micros > gap_hours * _MICROS_PER_HOUR
    )
    sessionized_df = flagged_df.withColumn(
        "session", count_if("starts_session").over(period_window)
    )
    sessions_df = sessionized_df.groupBy("period", "session").agg(
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
        F.sum("n_rows").alias("n_rows"),
    )
    return sessions_df.drop("session")
