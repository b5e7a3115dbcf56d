"""Approximate distinct counts, frequent items and set membership using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from snaphist.functions.columns import quoted
from snaphist.operators.partitioning import attach, get_distinct_periods

# 2**14 registers give a standard error of 0.8% in 8 KiB.
_HLL_LOG_REGISTERS = 14

# Top-k sketches are pre-aggregated into this many groups so that no single task merges them all.
_MERGE_GROUPS = 64

# Each Bloom filter block is eight 64-bit words, and a key sets one bit per word. At 32 keys per
# block, the false positive rate is about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


def approx_distinct_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count per period and column."""
    metrics_sql = ", ".join(
        f"struct('{name}' AS column_name, count({quoted(name)}) AS n_values, "
        f"hll_sketch_estimate({_distinct_sketch(name)}) AS approx_distinct)"
        for name in columns
    )
    profile = rows.groupBy("period").agg(expr(f"array({metrics_sql})").alias("figures"))
    return profile.select("period", inline_outer("figures"))


def build_key_sketches(rows: DataFrame, key: str) -> DataFrame:
    """Compute each period's non-null key count (`n_rows`) and HLL `sketch` for `approx_keys_in_range`."""
    return rows.groupBy("period").agg(
        count(key).alias("n_rows"), expr(_distinct_sketch(key)).alias("sketch")
    )


def approx_keys_in_range(key_sketches: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct key count for every range of periods in `key_sketches`."""
    periods = lit(get_distinct_periods(key_sketches)).cast("array<int>")
    start_periods = F.filter(periods, lambda start: start <= col("period"))
    cumulative_window = Window.partitionBy("from_period").orderBy("period")
    return key_sketches.withColumn("from_period", explode(start_periods)).select(
        "from_period",
        col("period").alias("to_period"),
        F.sum("n_rows").over(cumulative_window).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_keys"
        ),
    )


def approx_frequent_values(
    rows: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's frequent values: all with relative frequency >= `support`, and none below half of it.

    The sketches are sized to keep the error under `support / 5`, and the cutoff is
    `0.75 * support`.
    """
    max_tracked = int(20 / support)
    k = int(2 / support)
    sketches_sql = ", ".join(
        f"'{name}', approx_top_k_accumulate({quoted(name)}, {max_tracked})"
        for name in columns
    )
    partial_sketches = (
        rows.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(count("*").alias("n_rows"), expr(f"map({sketches_sql})").alias("sketches"))
    )
    merged_sketches = (
        partial_sketches.select(
            "n_rows", explode_outer("sketches").alias("column_name", "sketch")
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    top_k = merged_sketches.selectExpr(
        "column_name", "n_rows", f"inline(approx_top_k_estimate(sketch, {k}))"
    )
    frequent = top_k.filter(
        col("item").isNotNull() & (col("count") >= 0.75 * support * col("n_rows"))
    )
    return frequent.selectExpr("column_name", "item AS value", "count AS approx_rows")


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a split-block Bloom filter of the keys, using about two bytes per key.

    The filter is a table with one row per block, so it never has to be collected or broadcast in full.
    """
    n_blocks = keys.count() // _KEYS_PER_BLOCK + 1
    words = (
        bit_or(_key_bit(key, i)).alias(f"word_{i}") for i in range(_WORDS_PER_BLOCK)
    )
    blocks = keys.groupBy(_key_block(key, n_blocks).alias("block")).agg(*words)
    return blocks.withColumn("n_blocks", lit(n_blocks).cast("bigint"))


def probe_bloom_filter(rows: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_known` by probing a materialized `build_bloom_filter` result. False means definitely absent."""
    first_block = bloom_filter.select("n_blocks").first()
    block_index = _key_block(key, first_block.n_blocks if first_block else 1)
    bit_checks = (
        col(f"word_{i}").bitwiseAND(_key_bit(key, i)) != 0
        for i in range(_WORDS_PER_BLOCK)
    )
    probed = attach(rows.withColumn("block", block_index), bloom_filter, ["block"])
    return probed.select(
        *rows.columns, least(*bit_checks).eqNullSafe(True).alias("maybe_known")
    )


def _distinct_sketch(column: str) -> str:
    """Return SQL for an HLL sketch of `column`. Values are hashed first because the sketch ignores empty strings."""
    return f"hll_sketch_agg(nvl2({quoted(column)}, xxhash64({quoted(column)}), NULL), {_HLL_LOG_REGISTERS})"


def _key_block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _key_bit(key: str, word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(xxhash64({quoted(key)}, {word_index}) & 63))")
