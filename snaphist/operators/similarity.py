"""Exact string similarity self-join with an edit distance threshold.

Based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): if a string is split into k + 1 segments, k
edits must leave one segment intact and near its original position. Strings therefore only need to be
compared within buckets that share a segment.

Common substrings in company names, such as "transportes" or "s.r.l.", produce oversized buckets.
These are not compared pairwise. Instead, the shared segment is removed and the remainders, which are
still within k edits, are rebucketed until every bucket is small.

With k = 2, each string is replicated to about a dozen buckets. Blocks with few strings of each length
skip the bucketing: their strings are shuffled once and compared within the block.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    xxhash64,
    zip_with,
)

from snaphist.functions.columns import prevent_pushdown
from snaphist.operators.partitioning import attach, repartition_if_needed
from snaphist.storage.scratch import materialize

# Buckets that require more pairwise comparisons than this are split further.
BUCKET_PAIRS = 20_000

# Maximum number of strings compared as a single block, regardless of their length distribution.
_MOST_BLOCK_TEXTS = 5_000


def find_similar_pairs(
    rows: DataFrame,
    block: Sequence[str],
    column: str,
    max_edits: int,
    max_pairs: int = BUCKET_PAIRS,
) -> DataFrame:
    """Find all pairs of distinct strings that match on the `block` columns and are within `max_edits` edits.

    Returns the blocking columns, `text_a` and `text_b` (with `text_a < text_b`), and their edit `distance`.
    `max_pairs` is the number of comparisons above which a block or bucket is split.
    `rows` is read several times, so it should be materialized or cheap to recompute.
    """
    texts = rows.dropna(subset=[column]).select(
        struct(*block).alias("block"), col(column).alias("text")
    )
    texts = texts.withColumn("bucket", xxhash64("block"))
    oversized = materialize(_find_oversized_blocks(texts, max_pairs), "crowded-blocks")
    if oversized.isEmpty():
        candidates = _compare_by_block(texts, max_edits)
    else:
        small, large = (
            attach(texts, oversized, ["bucket"], how).drop("bucket")
            for how in ("left_anti", "left_semi")
        )
        candidates = _compare_by_block(small, max_edits).unionByName(
            _compare_by_segment(large, max_edits, max_pairs)
        )
    pairs = candidates.distinct()
    distance = prevent_pushdown(levenshtein("text_a", "text_b", max_edits))
    return pairs.select(
        "block.*", "text_a", "text_b", distance.alias("distance")
    ).filter("distance >= 0")


def _find_oversized_blocks(texts: DataFrame, max_pairs: int) -> DataFrame:
    """Find blocks with too many strings, per length or in total, to compare directly. Counts include duplicates."""
    length_counts = texts.groupBy("bucket", length("text")).count()
    sizes = length_counts.groupBy("bucket").agg(
        expr("pow(max(count), 2) AS pairs"), expr("sum(count) AS n")
    )
    return sizes.filter(
        (col("pairs") > max_pairs) | (col("n") > _MOST_BLOCK_TEXTS)
    ).select("bucket")


def _compare_by_block(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find similar pairs in each block, filtering on length and a shared segment before computing edit distance.

    Both sides of the self-join reuse one shuffle, and the merge hint prevents a broadcast. The join is CPU-heavy
    for its input size, so the partition count is explicit to stop AQE from coalescing partitions.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = xxhash64("block")
    bucketed = texts.repartition(n_partitions, bucket, "block").withColumns(
        {"bucket": bucket, "n": length("text")}
    )
    boundaries = [f"int(n * {i} DIV {max_edits + 1})" for i in range(max_edits + 2)]
    segments = {
        f"segment_{i}": expr(f"substring(text, {start} + 1, {stop} - {start})")
        for i, (start, stop) in enumerate(pairwise(boundaries))
    }
    right = bucketed.selectExpr("bucket", "block", "text AS other", "n AS other_n")
    shares_segment = " OR ".join(f"contains(other, {segment})" for segment in segments)
    # Use a single predicate with the cheap checks first, since Spark may reorder separate filters.
    is_match = (
        f"abs(n - other_n) <= {max_edits} AND text < other AND ({shares_segment}) "
        f"AND levenshtein(text, other, {max_edits}) >= 0"
    )
    matches = (
        bucketed.withColumns(segments)
        .join(right.hint("merge"), ["bucket", "block"])
        .filter(is_match)
    )
    return matches.selectExpr("block", "text AS text_a", "other AS text_b")


def _compare_by_segment(texts: DataFrame, max_edits: int, max_pairs: int) -> DataFrame:
    """Generate a superset of the matching pairs, splitting buckets by segment until none is oversized."""
    entries = _bucket_by_length(texts, max_edits)
    candidates = []
    while True:
        entries = _bucket_by_segment(entries, max_edits)
        oversized = materialize(
            _find_oversized_buckets(entries, max_edits, max_pairs), "crowded-buckets"
        )
        if oversized.isEmpty():
            candidates.append(_compare_within_buckets(entries, max_edits))
            break
        candidates.append(
            _compare_within_buckets(
                attach(entries, oversized, ["bucket"], "left_anti"), max_edits
            )
        )
        remaining = materialize(
            attach(entries, oversized, ["bucket"], "left_semi").distinct(),
            "crowded-texts",
        )
        entries = _strip_common_affixes(remaining)
    return reduce(DataFrame.unionByName, candidates)


def _bucket_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to the bucket for its length minus `surplus`, for each `surplus` from 0 to `max_edits`."""
    length_diff = explode(lit(list(range(max_edits + 1))))
    entries = repartition_if_needed(texts.distinct(), "text").withColumn(
        "surplus", length_diff
    )
    return entries.filter("length(text) >= surplus").selectExpr(
        "*",
        "text AS rest",
        "surplus = 0 AS home",
        "xxhash64(block, length(text) - surplus) AS bucket",
    )


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one bucket per segment of `rest`, removing that segment from `rest`.

    `home` marks index entries, which come from the string's own segments. The others are probe entries
    for the shifted segments it could share with a string that is `surplus` characters shorter.
    """
    n_segments = max_edits + 1
    segment_shifts_sql = ", ".join(
        f"struct({segment} AS segment, {shift} AS shift)"
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
    )
    segmented = (
        entries.selectExpr(
            "*", "length(rest) - surplus AS n", f"inline(array({segment_shifts_sql}))"
        )
        .filter(f"abs(shift - surplus) <= {max_edits} - segment")
        .selectExpr(
            "*",
            f"int(n * segment DIV {n_segments}) + shift AS start",
            f"int(n * (segment + 1) DIV {n_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= n + surplus")
    )
    return segmented.selectExpr(
        "block",
        "text",
        "surplus",
        "concat(left(rest, start), substring(rest, stop + 1)) AS rest",
        "home AND shift = 0 AS home",
        "xxhash64(bucket, segment, substring(rest, start + 1, stop - start)) AS bucket",
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, max_pairs: int
) -> DataFrame:
    """Find buckets exceeding `max_pairs`, except those whose remainders are so short that all are similar anyway."""
    sizes = entries.groupBy("bucket").agg(
        expr("double(count_if(home)) * count(*) AS pairs"),
        expr("min(length(rest) - surplus) AS n"),
    )
    return sizes.filter((col("pairs") > max_pairs) & (col("n") > max_edits)).select(
        "bucket"
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`. This preserves edit distances."""
    affixes = entries.groupBy("bucket").agg(
        _common_prefix_length(col("rest")).alias("prefix"),
        _common_prefix_length(reverse("rest")).alias("suffix"),
        expr("min(length(rest) - surplus) AS n"),
    )
    affixes = affixes.selectExpr(
        "bucket",
        "least(prefix, n) AS head",
        "least(suffix, n - least(prefix, n)) AS tail",
    )
    with_affixes = attach(
        entries, materialize(affixes, "shared-ends"), ["bucket"], "inner"
    )
    stripped = expr("substring(rest, head + 1, length(rest) - head - tail)")
    return with_affixes.withColumn("rest", stripped).drop("head", "tail")


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for the longest common prefix length. Comparing the min and max strings is sufficient."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _compare_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Find the pairs in each bucket whose `rest` values are within `max_edits` edits.

    Spark underestimates the size of exploded rows and, without the merge hint, would broadcast far too much data.
    """
    index_entries = entries.filter("home").selectExpr(
        "bucket", "block", "text AS host", "rest AS host_rest"
    )
    matches = (
        entries.join(index_entries.hint("merge"), ["bucket", "block"])
        .filter("host < text OR surplus > 0 AND host != text")
        .filter(f"levenshtein(host_rest, rest, {max_edits}) >= 0")
    )
    return matches.selectExpr(
        "block", "least(host, text) AS text_a", "greatest(host, text) AS text_b"
    )
