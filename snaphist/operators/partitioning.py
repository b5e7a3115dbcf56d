"""Partitioning, join and deduplication helpers that are resistant to key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    inline_outer,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from snaphist.functions.columns import (
    prevent_pushdown,
    select_columns,
    quoted,
    struct_of,
)
from snaphist.session import create_small_df
from snaphist.storage.scratch import materialize

# Spark's default minimum input split size is 4 MiB. At half that per core, half of the cores are
# already in use, and a shuffle would cost more than the extra parallelism saves.
_HALF_A_SPLIT_BYTES = 2 * 2**20

# Compressed input below this size is faster to process in a single task than to shuffle.
_NOT_WORTH_SHUFFLING_BYTES = 64 * 2**10
_STORED_BYTES_PER_TASK = 32 * 2**20

# Target number of rows per side in each tile of a many-to-many join.
TILE_ROWS = 500

_UNKNOWN_SIZE = 2**63 - 1
_MOST_BROADCAST_VALUES = 2_000_000
_MOST_FILTER_VALUES = 2_000
_MOST_PERIODS_SIDE_BY_SIDE = 24


def repartition_if_needed(
    rows: DataFrame, *cols: Column | str, bytes_per_core: int = _HALF_A_SPLIT_BYTES
) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input has too few splits.

    Input with at least `bytes_per_core` per core is returned unchanged, so large jobs incur no
    extra shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if (
        size_bytes >= cores * bytes_per_core
        or 0 < size_bytes < _NOT_WORTH_SHUFFLING_BYTES
    ):
        return rows
    return rows.repartition(max(cores, size_bytes // _STORED_BYTES_PER_TASK), *cols)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source files of `rows` from its query plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        size
        for scan in scans
        if (size := scan.relation().sizeInBytes()) < _UNKNOWN_SIZE
    )


def broadcast_if_small(table: DataFrame, n_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it is small. Larger tables use a shuffle join.

    For a table with array columns, pass the total number of values as `n_values`.
    """
    if n_values is None:
        n_values = table.count() * len(table.columns)
    return broadcast(table) if n_values <= _MOST_BROADCAST_VALUES else table


def repartition_micro_batch(batch: DataFrame, *cols: Column | str) -> DataFrame:
    """Like `repartition_if_needed`, but based on partition count, since a micro-batch exposes no file sizes."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch
        if batch.rdd.getNumPartitions() >= cores
        else batch.repartition(cores, *cols)
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to `lookup`, which has few rows per join key.

    AQE broadcasts `lookup` if it is small at runtime, and otherwise splits the skewed partitions.
    Skew handling only applies when the join shares no shuffle with an upstream or downstream
    aggregation, so the keys are recomputed on both inputs and the output to prevent partitioning reuse.
    """
    recomputed_keys = {
        key: expr(f"greatest({quoted(key)}, {quoted(key)})") for key in keys
    }
    key_aliases = {key: f"_detail_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(
            f"{quoted(key)} = {quoted(alias)}" for key, alias in key_aliases.items()
        )
    )
    joined = rows.withColumns(recomputed_keys).join(
        lookup.withColumns(recomputed_keys).withColumnsRenamed(key_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop(*key_aliases.values()).withColumns(recomputed_keys)


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a materialized table to the keys in `keys_df`, a single column of distinct integers.

    A small key set is pushed down as an IN predicate, so only the matching pages of sorted files are read.
    """
    (column,) = keys_df.columns
    values = [str(value) for (value,) in keys_df.take(_MOST_FILTER_VALUES + 1)]
    if len(values) > _MOST_FILTER_VALUES:
        return attach(table, keys_df, [column], "left_semi")
    return table.filter(
        f"{quoted(column)} IN ({', '.join(values)})" if values else "false"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames that may both have many distinct rows per key. Each is read twice.

    A many-to-many join has small input and large output, so Spark would run each key in one task. Keys are
    salted into a grid instead: each row is hashed to one tile on its side and replicated across the other's.
    """
    sides = {"_left": left, "_right": right}
    left_counts, right_counts = (
        rows.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias(f"{side}_tiles"))
        for side, rows in sides.items()
    )
    tile_counts = materialize(left_counts.join(right_counts, list(keys)), "grids")
    n_tiles = tile_counts.selectExpr("sum(_left_tiles * _right_tiles)").first()[0] or 1
    n_partitions = min(
        n_tiles, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    join_keys = [*keys, "_left_tile", "_right_tile"]

    def salt(side: str, other_side: str) -> DataFrame:
        return (
            attach(sides[side], tile_counts, keys, "inner")
            .withColumn(
                f"{side}_tile",
                pmod(xxhash64(struct_of(sides[side].columns)), col(f"{side}_tiles")),
            )
            .withColumn(
                f"{other_side}_tile",
                expr(f"explode(sequence(0L, {other_side}_tiles - 1))"),
            )
            .drop("_left_tiles", "_right_tiles")
            .repartition(n_partitions, *join_keys)
        )

    return (
        salt("_left", "_right")
        .join(salt("_right", "_left").hint("merge"), join_keys)
        .drop("_left_tile", "_right_tile")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by the `order` columns.

    Partial aggregation reduces each task's output to one row per key before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct_of(value_columns), struct_of(order)).alias("_best")
    )
    return select_columns(latest.select(*keys, "_best.*"), rows.columns)


def latest_per_period(
    rows: DataFrame, key: str, order: Sequence[str], periods: Sequence[int] = ()
) -> DataFrame:
    """Return the latest row for each key and `period`, as in `latest_per_key`.

    If given, `periods` must list every period in the data. A short list is pivoted into one aggregate per
    period and shuffled by key alone, so comparing a key's periods afterwards needs no second shuffle.
    """
    if not 0 < len(periods) <= _MOST_PERIODS_SIDE_BY_SIDE:
        return latest_per_key(rows, [key, "period"], order)
    value_columns = [name for name in rows.columns if name not in (key, *order)]
    records = rows.select(
        key,
        "period",
        prevent_pushdown(struct_of([*order, *value_columns])).alias("_record"),
    )
    latest_sql = ", ".join(
        f"max(_record) FILTER (WHERE period = {period:d})" for period in periods
    )
    pivoted = records.groupBy(key).agg(expr(f"array({latest_sql})").alias("_records"))
    return select_columns(
        pivoted.select(key, inline_outer("_records")).filter("period IS NOT NULL"),
        rows.columns,
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number in the given order, without moving all rows to one partition.

    The rows are range-partitioned, numbered within each partition and materialized. Each number
    is then offset by the total row count of the preceding partitions.
    """
    sorted_rows = rows.orderBy(*order).select(
        "*",
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_id"),
    )
    numbered = materialize(sorted_rows, "sorted")
    partition_stats = numbered.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    offsets, next_row_number = [], 1
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - first_id))
        next_row_number += n_rows
    offsets_df = create_small_df(
        rows.sparkSession, offsets, "_range int, _shift bigint"
    )
    with_offsets = numbered.join(broadcast(offsets_df), "_range")
    return with_offsets.withColumn(name, col("_id") + col("_shift")).drop(
        "_range", "_id", "_shift"
    )


def get_distinct_periods(rows: DataFrame) -> list[int]:
    """Return the distinct periods, oldest first. There is at most one per month, so collecting is safe."""
    return sorted(period for (period,) in rows.select("period").distinct().collect())
