"""Detect changes between consecutive versions of a key.

A *transition* is a pair of rows with the same key where the newer starts the day after the older ends.
Rows that end before they start are excluded. A corrupt history can have many rows on either side
of a change date, so both sides are always deduplicated before they are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    lit,
    when,
)

from snaphist.functions.columns import (
    count_differences,
    diff_bitmask,
    diff_structs,
    quoted,
    struct_of,
)
from snaphist.operators.partitioning import TILE_ROWS, attach, tiled_join
from snaphist.operators.versions import has_valid_interval
from snaphist.spec import SnapshotSpec
from snaphist.storage.scratch import materialize


def get_version_transitions(
    history: DataFrame, spec: SnapshotSpec, value: Column | None = None
) -> DataFrame:
    """Return one transition per key and `changed_on` date, with `value` as `old` and `new`.

    `value` defaults to a struct of all tracked columns. When `is_plain` is false, at least one side
    has conflicting values and only its minimum is returned. Use `get_transition_sides` for the rest.
    """
    join_keys = [spec.key, "changed_on"]
    old_df, new_df = (
        side_df.groupBy(*join_keys).agg(
            F.min(side).alias(side), (F.min(side) == F.max(side)).alias(f"one_{side}")
        )
        for side, side_df in get_transition_sides(
            history, spec, struct_of(spec.tracked) if value is None else value
        ).items()
    )
    return (
        old_df.join(new_df, join_keys)
        .withColumn("is_plain", expr("one_old AND one_new"))
        .drop("one_old", "one_new")
    )


def change_feed(
    history: DataFrame, spec: SnapshotSpec, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the distinct (key, changed_on, column_name, old_value, new_value) changes, with values as strings.

    Almost all transitions have one old and one new version, which are compared directly. The history
    is rescanned only for ambiguous transitions, to join the distinct values of each column.
    """
    key_cols = [spec.key, "changed_on"]
    changes = when(
        col("is_plain"), array_compact(diff_structs("old", "new", spec.tracked))
    )
    transitions_df = materialize(
        get_version_transitions(history, spec).select(
            *key_cols, changes.alias("changes")
        ),
        "days",
    )
    feed_df = transitions_df.select(*key_cols, inline("changes"))
    ambiguous_df = transitions_df.filter("changes IS NULL").drop("changes")
    return (
        feed_df
        if ambiguous_df.isEmpty()
        else feed_df.unionByName(
            _changes_by_column(history, spec, ambiguous_df, tile_rows)
        )
    )


def get_code_transitions(
    history: DataFrame, spec: SnapshotSpec, column: str
) -> DataFrame:
    """Return the distinct (key, changed_on, old, new) transitions in which the given code column changed."""
    old_df, new_df = (
        side_df.distinct()
        for side_df in get_transition_sides(history, spec, col(column)).values()
    )
    return old_df.join(new_df, [spec.key, "changed_on"]).filter("NOT old <=> new")


def find_reverted_changes(
    history: DataFrame, spec: SnapshotSpec, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return changes reverted by the next version, with a count of changed columns excluding the last-update column.

    First, find values that end and later recur for a key, using their sets of start and end dates
    (bounded in size by the number of calendar days). Rows that exactly span the gap are then compared
    with one of the restored values. The result is final if that is the only restored value, or if a row
    differs from it in every column that varies across these rows and values. Only the remaining cases
    fall back to comparing all pairs with a tiled join.
    """
    join_keys = [spec.key, "changed_on", "reverted_on"]
    start = col(spec.valid_from)
    end_exclusive = date_add(spec.valid_to, 1)
    valid_df = history.filter(has_valid_interval(spec)).withColumn(
        "values", struct_of(spec.substantive)
    )
    interim_df = valid_df.select(
        spec.key,
        start.alias("changed_on"),
        end_exclusive.alias("reverted_on"),
        "values",
    )
    restored_df = (
        valid_df.groupBy(spec.key, col("values").alias("restored"))
        .agg(
            collect_set(end_exclusive).alias("stops"),
            collect_set(start).alias("starts"),
        )
        .withColumn("changed_on", explode("stops"))
        .withColumn(
            "reverted_on",
            explode(F.filter("starts", lambda day: day > col("changed_on"))),
        )
        .drop("stops", "starts")
    )
    n_differing = count_differences("restored", "values", spec.substantive)

    baseline_df = restored_df.groupBy(*join_keys).agg(
        F.min("restored").alias("restored"), count("*").alias("n_returns")
    )
    combined_df = interim_df.withColumn("is_between", lit(True)).unionByName(
        restored_df.withColumnRenamed("restored", "values"), allowMissingColumns=True
    )
    column_chunks = [
        spec.substantive[offset : offset + 64]
        for offset in range(0, len(spec.substantive), 64)
    ]
    n_varying = sum(
        bit_count(bit_or(diff_bitmask("restored", "values", chunk)))
        for chunk in column_chunks
    )
    candidates_df = (
        attach(combined_df, baseline_df, join_keys, "inner")
        .groupBy(*join_keys, "n_returns")
        .agg(
            F.max(when(col("is_between"), n_differing)).alias("n_columns"),
            n_varying.alias("n_varying"),
        )
    )
    candidates_df = materialize(
        candidates_df.filter("n_columns IS NOT NULL"), "reverts"
    )
    is_resolved = expr("n_returns = 1 OR n_columns = n_varying")
    reverts_df = candidates_df.filter(is_resolved).select(*join_keys, "n_columns")
    unresolved_df = candidates_df.filter(~is_resolved).select(*join_keys)
    if not unresolved_df.isEmpty():
        side_dfs = (
            attach(side_df, unresolved_df, join_keys, "left_semi").distinct()
            for side_df in (interim_df, restored_df)
        )
        pairs_df = tiled_join(
            *(materialize(side_df, "variants") for side_df in side_dfs),
            join_keys,
            tile_rows,
        )
        reverts_df = reverts_df.unionByName(
            pairs_df.groupBy(*join_keys).agg(F.max(n_differing).alias("n_columns"))
        )
    days_in_force = datediff("reverted_on", "changed_on").alias("days_in_force")
    return reverts_df.filter("n_columns > 0").select(
        *join_keys, days_in_force, "n_columns"
    )


def get_transition_sides(
    history: DataFrame, spec: SnapshotSpec, value: Column
) -> dict[str, DataFrame]:
    """Return each valid row's `value` as `old` on the day after its end date and as `new` on its start date."""
    valid_df = history.filter(has_valid_interval(spec))
    change_dates = {"old": date_add(spec.valid_to, 1), "new": col(spec.valid_from)}
    return {
        side: valid_df.select(spec.key, day.alias("changed_on"), value.alias(side))
        for side, day in change_dates.items()
    }


def _changes_by_column(
    history: DataFrame, spec: SnapshotSpec, days: DataFrame, tile_rows: int
) -> DataFrame:
    """Build the change feed for the keys and dates in `days`, with one row per column and differing value pair."""
    join_keys = [spec.key, "changed_on"]

    def unpivot_distinct_values(side: str, side_df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', string({side}.{quoted(name)})" for name in spec.tracked
        )
        stack_expr = (
            f"stack({len(spec.tracked)}, {stack_args}) AS (column_name, {side}_value)"
        )
        unpivoted_df = attach(side_df, days, join_keys, "left_semi").selectExpr(
            *map(quoted, join_keys), stack_expr
        )
        return materialize(unpivoted_df.distinct(), "values")

    old_df, new_df = (
        unpivot_distinct_values(*side)
        for side in get_transition_sides(history, spec, struct_of(spec.tracked)).items()
    )
    return tiled_join(old_df, new_df, [*join_keys, "column_name"], tile_rows).filter(
        "NOT old_value <=> new_value"
    )
