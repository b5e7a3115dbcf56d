"""Merge snapshots into a slowly changing dimension type 2 (SCD2) history.

Merge rules:

- A key without an open version is *new*. Its version starts on FIRST_START.
- A key is *changed* if any of its open versions differs from the snapshot in a tracked column.
  All its open versions are closed on the day before the period, and a new one starts on the period's first day.
- Nothing is deleted. A key missing from a snapshot stays open.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snaphist.functions.columns import literal_map, select_columns, struct_of
from snaphist.functions.periods import period_start
from snaphist.operators.partitioning import attach
from snaphist.spec import FIRST_START, OPEN_END, SnapshotSpec
from snaphist.storage.scratch import materialize

NEW = "new"
CHANGED = "changed"


def is_open(spec: SnapshotSpec) -> Column:
    return col(spec.valid_to) == OPEN_END


def has_valid_interval(spec: SnapshotSpec) -> Column:
    """Return a predicate that is false for rows whose validity interval ends before it starts."""
    return col(spec.valid_from) <= col(spec.valid_to)


def current_versions(history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the open versions with their business columns and validity dates."""
    return history.filter(is_open(spec)).drop(spec.load_id, spec.load_period)


def change_schema(spec: SnapshotSpec) -> StructType:
    """Return the schema of a change set."""
    return StructType(
        [
            StructField("change_type", StringType()),
            *spec.history_schema,
            StructField("n_closed", LongType()),
        ]
    )


def load_id_by_period(load_ids: Mapping[int, int]) -> Column:
    """Map each row's `period` to its load id, so multiple periods can be processed in one pass."""
    load_id_map = literal_map(
        {str(period): load_id for period, load_id in load_ids.items()}, "bigint"
    )
    return load_id_map[col("period").cast("string")]


def to_open_versions(
    records: DataFrame,
    spec: SnapshotSpec,
    is_first: Column,
    period: Column,
    load_id: Column,
) -> DataFrame:
    """Add validity dates and load metadata to turn records into open versions.

    A key's first version starts on FIRST_START; later versions start on the first day of their period.
    """
    return records.withColumns(
        {
            spec.valid_from: when(is_first, FIRST_START).otherwise(
                period_start(period.cast("int"))
            ),
            spec.valid_to: lit(OPEN_END),
            spec.load_id: load_id.cast("bigint"),
            spec.load_period: period.cast("int"),
        }
    )


def match_current_versions(
    snapshots: DataFrame,
    history: DataFrame,
    spec: SnapshotSpec,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Join each incoming record to the values that are current for its key when its period is loaded.

    `snapshots` has one row per `period` and key, for any number of periods. A key's first record is
    matched to its `n_open` open versions, and each later record to the previous one. Open versions are
    aggregated to their `lowest` and `highest` values before the shuffle: a record equals all of them if
    and only if it equals both. This keeps both sides of the join small per key, even with many duplicates.

    `pending` is a change set not yet applied to `history`. Passing it here avoids the shuffle needed to apply it.
    """
    tracked = struct_of(spec.tracked)
    current = (
        history.filter(is_open(spec))
        .groupBy(spec.key)
        .agg(
            count("*").alias("n_open"),
            F.min(tracked).alias("lowest"),
            F.max(tracked).alias("highest"),
        )
    )
    incoming = snapshots.select(
        spec.key, "period", tracked.alias("incoming")
    ).withColumn(
        "previous", lag("incoming").over(Window.partitionBy(spec.key).orderBy("period"))
    )
    matched = incoming.join(current, spec.key, "left")
    if pending is not None:
        latest = pending.groupBy(spec.key).agg(
            max_by(tracked, spec.load_period).alias("latest")
        )
        matched = matched.join(latest, spec.key, "left").withColumns(
            {
                "previous": coalesce("previous", "latest"),
                "n_open": expr("if(latest IS NULL, n_open, 1)"),
            }
        )
    return matched.select(
        spec.key,
        "period",
        "incoming",
        expr("coalesce(n_open, 0) AS n_open"),
        expr("coalesce(previous, lowest) AS lowest"),
        expr("coalesce(previous, highest) AS highest"),
    )


def diff_snapshot(
    snapshots: DataFrame,
    history: DataFrame,
    spec: SnapshotSpec,
    load_id: Column,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Return the change set: each NEW or CHANGED record as an open version, with the number of rows it closes.

    All periods are compared in one pass, with the same result as merging them sequentially.
    """
    is_new = col("n_closed") == 0
    is_first_change = (
        row_number().over(Window.partitionBy(spec.key).orderBy("period")) == 1
    )
    n_closed = when(is_first_change, col("n_open")).otherwise(1)
    changes = (
        match_current_versions(snapshots, history, spec, pending)
        .filter("NOT (incoming <=> lowest AND incoming <=> highest)")
        .select(spec.key, "incoming.*", "period", n_closed.alias("n_closed"))
        .withColumn("change_type", when(is_new, NEW).otherwise(CHANGED))
    )
    return select_columns(
        to_open_versions(changes, spec, is_new, col("period"), load_id),
        change_schema(spec).names,
    )


def filter_new_keys(changes: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the NEW rows of a change set, projected to the history schema."""
    return select_columns(
        changes.filter(col("change_type") == NEW), spec.history_columns
    )


def filter_changed_rows(changes: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the CHANGED rows of a change set, projected to the history schema."""
    return select_columns(
        changes.filter(col("change_type") == CHANGED), spec.history_columns
    )


def count_changes(changes: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Count the new keys, changed keys and closed rows for each period in a change set."""
    return changes.groupBy(col(spec.load_period).alias("period")).agg(
        count_if(col("change_type") == NEW).alias("n_inserted"),
        count_if(col("change_type") == CHANGED).alias("n_updated"),
        F.sum("n_closed").alias("n_closed"),
    )


def close_versions(
    history: DataFrame, new_versions: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Close each key's open rows on the day before its earliest version in `new_versions` starts."""
    end_dates = new_versions.groupBy(spec.key).agg(
        date_sub(F.min(spec.valid_from), 1).alias("closes_on")
    )
    current = attach(history.filter(is_open(spec)), end_dates, [spec.key])
    updated = current.withColumn(
        spec.valid_to, coalesce("closes_on", spec.valid_to)
    ).drop("closes_on")
    return updated.unionByName(history.filter(~col(spec.valid_to).eqNullSafe(OPEN_END)))


def chain_versions(versions: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Close each version on the day before the next one starts. Assumes at most one version per key and period."""
    key_window = Window.partitionBy(spec.key).orderBy(spec.load_period)
    end_date = date_sub(lead(spec.valid_from).over(key_window), 1)
    return versions.withColumn(spec.valid_to, coalesce(end_date, lit(OPEN_END)))


def append_versions(
    history: DataFrame, versions: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Append versions to the history without deduplicating them."""
    return history.unionByName(select_columns(versions, spec.history_columns))


def apply_changes(
    history: DataFrame, changes: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Apply a change set to the history. `changes` is read twice, so it should be materialized."""
    return append_versions(
        close_versions(history, changes, spec), chain_versions(changes, spec), spec
    )


def scd2_merge(
    history: DataFrame, snapshots: DataFrame, spec: SnapshotSpec, load_id: Column
) -> DataFrame:
    """Merge snapshots into the history. Merging the latest period again is a no-op.

    Raises ValueError if there are changes for a period at or before the latest one in the history, because
    a version would then end before it starts. Use `restate_period` to backfill such a period.
    """
    changes = materialize(diff_snapshot(snapshots, history, spec, load_id), "changes")
    (earliest_period,) = changes.agg(F.min(spec.load_period)).first()
    if (
        earliest_period
        and not history.filter(col(spec.load_period) >= earliest_period).isEmpty()
    ):
        raise ValueError(f"the history has reached {earliest_period} already")
    return apply_changes(history, changes, spec)


def build_versions(records: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Build a valid SCD2 history from records with business columns, a load id and a load period.

    Expects one record per key and period. Records whose tracked columns match the key's previous
    record are dropped. Null periods sort first.
    """
    key_window = Window.partitionBy(spec.key).orderBy(spec.load_period)
    tracked = struct_of(spec.tracked)
    previous = col("previous")
    changed = records.withColumn("previous", lag(tracked).over(key_window)).filter(
        ~tracked.eqNullSafe(previous)
    )
    open_versions = to_open_versions(
        changed, spec, previous.isNull(), col(spec.load_period), col(spec.load_id)
    )
    return chain_versions(select_columns(open_versions, spec.history_columns), spec)
