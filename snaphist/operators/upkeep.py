"""History table maintenance: integrity checks, repair, compaction, rollback and restatement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    lit,
    stack,
    when,
)

from snaphist.functions.columns import select_columns, struct_of
from snaphist.functions.periods import period_bounds
from snaphist.operators.partitioning import attach, latest_per_key
from snaphist.operators.versions import (
    append_versions,
    build_versions,
    has_valid_interval,
    is_open,
)
from snaphist.spec import OPEN_END, SnapshotSpec
from snaphist.storage.scratch import materialize


def check_history_integrity(history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Find keys with duplicate rows, inverted or overlapping intervals, gaps, or an open row count other than one.

    Uses a sweep line to avoid a self-join. Each distinct row emits a start and a stop event, the events
    are summed per day, and a running total per key gives the number of active rows between event dates.
    """
    valid_flag = has_valid_interval(spec).cast("int")
    distinct_rows = history.groupBy(*spec.history_columns).count()
    zero = lit(0)
    start_event = [
        col(spec.valid_from),
        valid_flag,
        zero,
        col("count"),
        lit(1),
        is_open(spec).cast("int"),
    ]
    stop_event = [
        date_add(spec.valid_to, 1),
        zero,
        valid_flag,
        zero.cast("bigint"),
        zero,
        zero,
    ]
    metrics = ["starts", "stops", "n_rows", "n_distinct", "n_open"]
    events = distinct_rows.select(
        spec.key, stack(lit(2), *start_event, *stop_event).alias("day", *metrics)
    )
    daily_totals = events.groupBy(spec.key, "day").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    date_window = Window.partitionBy(spec.key).orderBy("day")
    running_totals = daily_totals.withColumns(
        {
            "in_force": F.sum(col("starts") - col("stops")).over(date_window),
            "started": F.sum("starts").over(date_window),
            "all_starts": F.sum("starts").over(Window.partitionBy(spec.key)),
            "length": datediff(lead("day").over(date_window), "day"),
        }
    )
    key_stats = running_totals.groupBy(spec.key).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_rows - n_distinct) AS n_repeated"),
        expr("sum(n_open) AS n_open"),
        expr("sum(n_distinct - starts) AS n_inverted"),
        expr(
            "sum(starts * (in_force - starts) + starts * (starts - 1) DIV 2) AS n_overlaps"
        ),
        expr(
            "sum(if(in_force = 0 AND started BETWEEN 1 AND all_starts - 1, length, 0)) AS gap_days"
        ),
    )
    return key_stats.filter(
        "n_open != 1 OR greatest(n_repeated, n_inverted, n_overlaps, gap_days) > 0"
    )


def repair_history(history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Rebuild all validity dates from the load periods, keeping one row per key and period."""
    deduplicated = latest_per_key(
        history, [spec.key, spec.load_period], [*spec.tracked, spec.load_id]
    )
    return build_versions(deduplicated, spec)


def compact_history(history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Drop the last-update date and merge overlapping or adjacent versions with equal values (gaps and islands)."""
    start = col(spec.valid_from)
    end = col(spec.valid_to)
    columns = [spec.key, *spec.substantive]
    intervals = (
        history.filter(has_valid_interval(spec)).groupBy(*columns, start, end).count()
    )
    interval_window = Window.partitionBy(*columns).orderBy(start, end)
    max_previous_end = F.max(end).over(
        interval_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = intervals.withColumn(
        "after_gap", datediff(start, max_previous_end) > 1
    ).withColumn("stretch", count_if("after_gap").over(interval_window))
    merged = islands.groupBy(*columns, "stretch").agg(
        F.min(start).alias(spec.valid_from),
        F.max(end).alias(spec.valid_to),
        F.sum("count").alias("n_versions"),
    )
    return merged.drop("stretch")


def rollback_history(history: DataFrame, spec: SnapshotSpec, period: int) -> DataFrame:
    """Roll back to the state after `period` was loaded, dropping later rows and reopening the rows they closed."""
    _, last_day = period_bounds(period)
    load_period = col(spec.load_period)
    end = col(spec.valid_to)
    remaining = history.filter(load_period.isNull() | (load_period <= period))
    return remaining.withColumn(
        spec.valid_to, when(end >= last_day, OPEN_END).otherwise(end)
    )


def restate_period(
    history: DataFrame,
    snapshot: DataFrame,
    spec: SnapshotSpec,
    period: int,
    load_id: int,
) -> DataFrame:
    """Backfill the conformed snapshot of a skipped `period` into a history that already contains later periods.

    Where a key's history differs from the snapshot during that month, its rows are split around the
    month and a single row covering only that month is inserted. Other dates are unaffected.
    """
    first_day, last_day = period_bounds(period)
    start = col(spec.valid_from)
    end = col(spec.valid_to)
    in_period = has_valid_interval(spec) & (start <= last_day) & (end >= first_day)
    values = struct_of(spec.tracked)
    existing = (
        history.filter(in_period)
        .groupBy(spec.key)
        .agg(F.min(values).alias("low"), F.max(values).alias("high"))
    )
    is_unchanged = values.eqNullSafe(col("low")) & values.eqNullSafe(col("high"))
    version_metadata = {
        spec.valid_from: lit(first_day),
        spec.valid_to: lit(last_day),
        spec.load_id: lit(load_id).cast("bigint"),
        spec.load_period: lit(period),
    }
    corrections = (
        snapshot.join(existing, spec.key)
        .filter(~is_unchanged)
        .withColumns(version_metadata)
    )
    corrections = materialize(
        select_columns(corrections, spec.history_columns), "corrections"
    )

    flagged = attach(
        history, corrections.select(spec.key, lit(True).alias("corrected")), [spec.key]
    )
    needs_split = col("corrected").isNotNull() & in_period
    subintervals = stack(
        lit(3),
        *(~needs_split, start, end),
        *(needs_split & (start < first_day), start, date_sub(lit(first_day), 1)),
        *(needs_split & (end > last_day), date_add(lit(last_day), 1), end),
    )
    split_rows = flagged.select(
        "*", subintervals.alias("kept", "piece_start", "piece_end")
    ).filter("kept")
    split_rows = split_rows.withColumns(
        {spec.valid_from: col("piece_start"), spec.valid_to: col("piece_end")}
    )
    return append_versions(
        select_columns(split_rows, spec.history_columns), corrections, spec
    )
