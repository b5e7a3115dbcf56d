"""Operators on the audit trail, which has one row per step of each attempt to load a period.

Rows with the same load and step are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    max_by,
    size,
    when,
)

from snaphist.spec import FIRST_START, SnapshotSpec
from snaphist.storage.scratch import materialize

LOAD_ID = "cd_log_proceso"

_MICROS_PER_SECOND = 1_000_000


def compute_step_statistics(steps: DataFrame) -> DataFrame:
    """Count attempts by status per period and step, with row totals and durations for the successful ones."""
    group_cols = ["period", "step_name"]
    duration = F.expr(
        "if(step_status = 'OK', unix_micros(ended_at) - unix_micros(started_at), NULL)"
    )
    histogram = (
        steps.distinct()
        .groupBy(*group_cols, "step_status", duration.alias("micros"))
        .agg(count("*").alias("count"), F.sum("registros_procesados").alias("n_rows"))
    )
    histogram = materialize(histogram, "durations")
    count_exprs = {
        "n_started": "sum(count)",
        "n_ok": "sum(count) FILTER (WHERE step_status = 'OK')",
        "n_error": "sum(count) FILTER (WHERE step_status = 'ERROR')",
        "n_unfinished": "sum(count) FILTER (WHERE step_status IS NULL)",
        "total_rows": "sum(n_rows) FILTER (WHERE step_status = 'OK')",
    }
    totals = histogram.groupBy(*group_cols).agg(
        *(
            F.expr(f"coalesce({expr}, 0)").alias(name)
            for name, expr in count_exprs.items()
        ),
        F.max("micros").alias("longest"),
    )
    medians = exact_median(
        histogram, group_cols, "micros", bucket_width=_MICROS_PER_SECOND
    )
    return totals.join(medians, group_cols, "left").select(
        *group_cols,
        *count_exprs,
        (col("median") / _MICROS_PER_SECOND).alias("median_seconds"),
        (col("longest") / _MICROS_PER_SECOND).alias("max_seconds"),
    )


def exact_median(
    histogram: DataFrame, group_cols: Sequence[str], column: str, bucket_width: int
) -> DataFrame:
    """Compute the exact `median` of an integer column per group, without holding a group's values in one task.

    `histogram` has one row per group and value, with its `count`. Counts are first aggregated into
    buckets. Only values in the one or two buckets containing the middle ranks are then ranked, and
    each bucket has at most `bucket_width` distinct values.
    """
    bucket = floor(col(column) / bucket_width).alias("bucket")
    values = histogram.dropna(subset=[column]).select(
        *group_cols, bucket, col(column).alias("value"), "count"
    )
    group_window = Window.partitionBy(*group_cols)
    median_buckets = (
        values.groupBy(*group_cols, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(group_window),
                "to": F.sum("size").over(group_window.orderBy("bucket")),
            }
        )
        .selectExpr(
            *group_cols,
            "bucket",
            "to",
            "to - size AS below",
            "(n + 1) DIV 2 AS low",
            "n DIV 2 + 1 AS high",
        )
        .filter("below < high AND to >= low")
    )
    bucket_window = Window.partitionBy(*group_cols, "bucket").orderBy("value")
    ranked = values.join(median_buckets, [*group_cols, "bucket"]).withColumn(
        "rank", col("below") + F.sum("count").over(bucket_window)
    )
    median_expr = "(min(value) FILTER (WHERE rank >= low) + min(value) FILTER (WHERE rank >= high)) / 2"
    return ranked.groupBy(*group_cols).agg(F.expr(median_expr).alias("median"))


def load_reconciliation(
    steps: DataFrame, history: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Reconcile each load's logged insert and update counts with the rows stored in the history."""
    row_count_template = "sum(registros_procesados) FILTER (WHERE step_status = 'OK' AND step_name = '{}')"
    logged = (
        steps.select(
            LOAD_ID, "step_num", "step_name", "step_status", "registros_procesados"
        )
        .distinct()
        .groupBy(LOAD_ID)
        .agg(
            F.expr(row_count_template.format("insert")).alias("logged_inserted"),
            F.expr(row_count_template.format("update")).alias("logged_updated"),
            count("*").alias("n_steps"),
        )
    )
    is_insert = col(spec.valid_from) == FIRST_START
    stored = (
        history.dropna(subset=[spec.load_id])
        .groupBy(col(spec.load_id).alias(LOAD_ID))
        .agg(
            count_if(is_insert).alias("stored_inserted"),
            count_if(~is_insert).alias("stored_updated"),
        )
    )
    counts = ["logged_inserted", "logged_updated", "stored_inserted", "stored_updated"]
    counts_match = F.expr(
        "logged_inserted = stored_inserted AND logged_updated = stored_updated"
    )
    status = (
        when(col("n_steps").isNull(), "unlogged")
        .when(counts_match, "ok")
        .otherwise("mismatch")
    )
    return (
        logged.join(stored, LOAD_ID, "full")
        .fillna(0, counts)
        .select(LOAD_ID, *counts, status.alias("status"))
    )


def load_status(steps: DataFrame) -> DataFrame:
    """Return each load's progress and status: `done`, `failed` or `unfinished`.

    Supports streaming input. State per load is a small set of step numbers and does not grow with duplicates.
    """
    failed = F.expr("bool_or(step_status = 'ERROR')")
    done = F.expr("bool_or(step_name = 'end' AND step_status = 'OK')")
    return steps.groupBy(LOAD_ID).agg(
        size(collect_set("step_num")).alias("n_steps"),
        max_by("step_name", "step_num").alias("last_step"),
        when(failed, "failed")
        .when(done, "done")
        .otherwise("unfinished")
        .alias("status"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
