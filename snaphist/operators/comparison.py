"""Read-only comparisons of snapshots with each other and with the history.

`periods` always lists the delivered periods, oldest first. Adjacent entries are treated as
consecutive even if a month between them was never delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from snaphist.functions.columns import diff_structs, struct_of
from snaphist.functions.periods import period_start
from snaphist.operators.cleaning import IS_VALID, filter_valid
from snaphist.operators.partitioning import attach
from snaphist.operators.versions import is_open
from snaphist.session import create_small_df
from snaphist.spec import SnapshotSpec


def find_column_changes(
    snapshot: DataFrame, history: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Return each field that differs between a conformed snapshot and an open version, with both values as strings."""
    values = struct_of(spec.tracked)
    current = history.filter(is_open(spec)).select(spec.key, values.alias("old"))
    joined = attach(
        current, snapshot.select(spec.key, values.alias("new")), [spec.key], "inner"
    )
    changes = joined.filter("NOT old <=> new").select(
        spec.key, inline(diff_structs("old", "new", spec.tracked))
    )
    return changes.filter("column_name IS NOT NULL").distinct()


def verify_history(
    snapshots: DataFrame, history: DataFrame, spec: SnapshotSpec, periods: Sequence[int]
) -> DataFrame:
    """Check each conformed record against the versions in effect on the first day of its period.

    `n_versions` counts those versions and `n_matching` counts the ones equal to the record. `status` is
    `missing` if there is no version, `differs` if none match, `conflicting` if only some do, and otherwise `ok`.
    To avoid skew, identical versions are aggregated before the join and the values are part of the join key.
    """
    keys = ["period", spec.key]
    values = struct_of(spec.tracked).alias("values")
    effective = history.withColumn(
        "period", explode(lit(list(periods)).cast("array<int>"))
    ).filter(
        period_start(col("period")).between(col(spec.valid_from), col(spec.valid_to))
    )
    match_counts = (
        snapshots.select(*keys, values)
        .join(
            effective.groupBy(*keys).agg(count("*").alias("n_versions")), keys, "left"
        )
        .join(
            effective.groupBy(*keys, values).agg(count("*").alias("n_matching")),
            [*keys, "values"],
            "left",
        )
        .fillna(0, ["n_versions", "n_matching"])
    )
    status = (
        when(col("n_versions") == 0, "missing")
        .when(col("n_matching") == 0, "differs")
        .when(col("n_matching") < col("n_versions"), "conflicting")
        .otherwise("ok")
    )
    return match_counts.select(
        *keys, "n_versions", "n_matching", status.alias("status")
    )


def find_missing_keys(
    cleaned: DataFrame,
    history: DataFrame,
    spec: SnapshotSpec,
    latest_period: int | None,
) -> DataFrame:
    """Return the open keys with no valid row in `latest_period`, with the reason `rejected` or `absent`."""
    last_seen = cleaned.groupBy(col(spec.key_field.cleaned).alias(spec.key)).agg(
        F.max("period").alias("last_period"),
        F.max(when(col(IS_VALID), col("period"))).alias("last_valid_period"),
    )
    open_keys = history.filter(is_open(spec)).select(spec.key).distinct()
    last_valid = col("last_valid_period")
    reason = when(col("last_period") == latest_period, "rejected").otherwise("absent")
    missing = open_keys.join(last_seen, spec.key, "left").filter(
        last_valid.isNull() | (last_valid < latest_period)
    )
    return missing.select(spec.key, reason.alias("reason"), last_valid)


def compute_snapshot_churn(
    snapshots: DataFrame, spec: SnapshotSpec, periods: Sequence[int]
) -> DataFrame:
    """Count the keys added, removed, changed and unchanged between consecutive conformed snapshots.

    `n_date_only` counts the changed keys for which only the last-update date differs.
    """
    key_window = Window.partitionBy(spec.key).orderBy("position")
    records = snapshots.select(
        spec.key,
        _period_index(periods).alias("position"),
        struct_of(spec.substantive).alias("substance"),
        (col(spec.last_update) if spec.last_update else lit(0)).alias("touched"),
    )
    compared = records.withColumn(
        "before", lag(struct("position", "substance", "touched")).over(key_window)
    ).selectExpr(
        "position",
        "before.position <=> position - 1 AS stayed",
        "before.substance <=> substance AS same_substance",
        "before.touched <=> touched AS same_date",
    )
    counts = compared.groupBy("position").agg(
        count("*").alias("n_keys"),
        F.expr("count_if(stayed) AS n_stayed"),
        F.expr("count_if(stayed AND same_substance AND NOT same_date) AS n_date_only"),
        F.expr("count_if(stayed AND same_substance AND same_date) AS n_unchanged"),
    )
    # Each period's counts are used twice: for its own comparison and as the baseline for the next period.
    calendar_rows = [
        (position - offset, period, previous, offset == 0)
        for position, (previous, period) in enumerate(
            zip(periods, periods[1:]), start=2
        )
        for offset in (0, 1)
    ]
    calendar = create_small_df(
        snapshots.sparkSession,
        calendar_rows,
        "position bigint, period int, previous_period int, own boolean",
    )
    metric_exprs = {
        "n_appeared": "if(own, n_keys - n_stayed, 0)",
        "n_vanished": "if(own, -n_stayed, n_keys)",
        "n_changed": "if(own, n_stayed - n_unchanged, 0)",
        "n_date_only": "if(own, n_date_only, 0)",
        "n_unchanged": "if(own, n_unchanged, 0)",
    }
    totals = (
        F.expr(f"coalesce(sum({expr}), 0)").alias(name)
        for name, expr in metric_exprs.items()
    )
    return (
        calendar.join(counts, "position", "left")
        .groupBy("period", "previous_period")
        .agg(*totals)
    )


def find_presence_intervals(
    cleaned: DataFrame, spec: SnapshotSpec, periods: Sequence[int]
) -> DataFrame:
    """Return the intervals of consecutive snapshots in which each key has a valid row.

    Only the distinct periods are collected per key, not the full rows.
    """
    key_periods = (
        filter_valid(cleaned)
        .groupBy(col(spec.key_field.cleaned).alias(spec.key))
        .agg(sort_array(collect_set("period")).alias("periods"))
        .select(spec.key, posexplode_outer("periods").alias("sighting", "period"))
    )
    # Gaps and islands: the number of snapshots a key has missed so far is constant within an interval.
    intervals = key_periods.groupBy(
        spec.key, (_period_index(periods) - col("sighting")).alias("missed")
    ).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        count("*").cast("int").alias("n_periods"),
    )
    return intervals.select(
        spec.key,
        row_number()
        .over(Window.partitionBy(spec.key).orderBy("missed"))
        .alias("spell_no"),
        "first_period",
        "last_period",
        "n_periods",
        (col("last_period") == max(periods, default=None)).alias("ongoing"),
    )


def _period_index(periods: Sequence[int]) -> Column:
    return array_position(lit(list(periods)).cast("array<int>"), col("period"))
