"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

1. Exact duplicates are detected by digest.
2. The words of the remaining lines are sorted rarest first. Two similar lines must share one of their
   first few words, the *prefix*, so only those are indexed.
3. Index entries that pass the length and positional filters against another entry for the same word are
   *candidates*. So are all entries of a skewed word, one that is too frequent for a single task.
4. Candidates are verified by Jaccard similarity: first against the earliest line for each of their words,
   which resolves large near-duplicate clusters without pairwise comparison, then against all the rest.

Only built-in Spark functions are used.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from snaphist.functions.columns import let
from snaphist.llm.expressions import unique_column_name
from snaphist.operators.partitioning import attach, broadcast_if_small
from snaphist.storage.scratch import Workspace, materialize

# Maximum number of hash buckets for word counts. Collisions can overestimate a word's frequency, which
# adds candidates but never loses a match, since all lines still use the same word order.
_MOST_CELLS = 2**20

# Line counts up to which a word is considered rare, and up to which it is never treated as skewed.
_RARE = 64
_NEVER_CROWDED = 128

# Each bound is twice the previous one.
_BAND_BOUNDS = (14, 28, 56, 112)

# `parity` is a 64-bit bitmap in which each word hash `w` flips one bit. Long lines would saturate it, so they get
# extra bitmaps over two different halves of the hash space and their intersection. Values: (min size, hash predicate).
_PARITIES = {
    "parity": (0, "true"),
    "parity_1": (72, "w < 0"),
    "parity_2": (180, "w << 1 >= 0"),
    "parity_3": (180, f"w < {-(2**30)}"),
}
_OTHER_SPACES = "\t\v\f\r"
_ENTRY = ("line", "size", "rest", *_PARITIES)

# Disable dictionary encoding because hashes don't compress.
_PLAIN_PARQUET = {"parquet.enable.dictionary": False, "parquet.block.size": 16 * 2**20}


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines found by `repeated_lines` from `text` and add `n_removed_lines`.

    The remaining lines are unchanged and joined with newlines. Text with every line removed becomes empty,
    and null text stays null. Rows that share an id have the same line numbers removed.
    """
    removals_by_doc = (
        repeated_lines(docs, threshold)
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("numbers"))
    )
    removals_by_doc = materialize(removals_by_doc, "removed-lines")
    n_values = removals_by_doc.agg(F.sum(size("numbers") + 1)).first()[0] or 0
    join_key = unique_column_name(docs, "owner")
    line_nos_col = unique_column_name(docs, "numbers")
    removals = broadcast_if_small(
        removals_by_doc.toDF(join_key, line_nos_col), n_values
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), line_nos_col
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = when(col(line_nos_col).isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    n_removed = coalesce(array_size(line_nos_col), lit(0)).cast("long")
    joined = docs.join(removals, col("doc_id") == col(join_key), "left")
    return joined.withColumns({"text": text, "n_removed_lines": n_removed}).drop(
        join_key, line_nos_col
    )


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return (doc_id, line_no) of lines with a word Jaccard similarity of at least `threshold` to an earlier line.

    Lines are ordered by document id, then by zero-based line number. An earlier line counts even if it is
    itself a duplicate. Words are split on ASCII whitespace and lowercased. Filtering uses word hashes, while
    verification compares the actual words. Blank lines, null texts and rows with a null id are ignored.
    Rows that share an id are not ordered relative to each other.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.table(
            _hash_lines(_explode_lines(docs)), "lines", _PLAIN_PARQUET
        )
        exact_duplicates = workspace.table(
            _find_exact_duplicates(lines, workspace), "copies"
        )
        distinct_lines = lines.join(
            broadcast_if_small(exact_duplicates.select("line")), "line", "left_anti"
        )
        candidates = workspace.table(
            _suspects(_build_prefix_index(distinct_lines, lines.count(), ratio), ratio),
            "suspects",
        )
        candidate_ids = broadcast_if_small(
            workspace.table(candidates.select("line").distinct(), "suspected")
        )
        locations = workspace.table(
            lines.join(candidate_ids, "line", "left_semi").select("line", "place"),
            "places",
        )
        workspace.discard(lines)

        locations = broadcast_if_small(locations)
        candidate_docs = docs.select("doc_id", "text").join(
            locations, F.expr("doc_id = place.doc_id"), "left_semi"
        )
        word_sets = workspace.table(
            _build_word_sets(_explode_lines(candidate_docs).join(locations, "place")),
            "sets",
        )
        entries = attach(candidates, locations, ["line"], "inner")
        earliest = entries.groupBy("word").agg(
            F.min(struct("place", *_ENTRY)).alias("entry")
        )
        first_pass_matches = _find_near_duplicates(
            entries, earliest.select("word", "entry.*"), word_sets, ratio, workspace
        )
        unmatched_entries = entries.join(
            broadcast_if_small(first_pass_matches.select("line")), "line", "left_anti"
        )
        second_pass_matches = _find_near_duplicates(
            unmatched_entries, entries, word_sets, ratio, workspace
        )
        duplicates = (
            exact_duplicates.filter("is_later")
            .select("line", "place")
            .union(first_pass_matches)
            .union(second_pass_matches)
        )
        return materialize(duplicates.select("place.*"), "repeated-lines")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return (place, text) for each non-blank line, lowercased and with whitespace normalized to spaces."""
    text = col("text")
    has_other_spaces = greatest(*map(text.contains, _OTHER_SPACES))
    normalized = lower(
        when(
            has_other_spaces, regexp_replace(text, f"[{_OTHER_SPACES}]", " ")
        ).otherwise(text)
    )
    exploded = posexplode_outer(split(normalized, "\n")).alias("line_no", "text")
    lines = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long").alias("doc_id"), exploded
    )
    return lines.filter("trim(text) != ''").selectExpr(
        "struct(doc_id, line_no) AS place", "text"
    )


def _hash_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "monotonically_increasing_id() AS line",
        "place",
        "xxhash64(text) AS digest",
        "xxhash64(1, text) AS second_digest",
        "array_except(transform(split(text, ' '), word -> hash(word)), array(hash(''))) AS words",
    )


def _build_word_sets(lines: DataFrame) -> DataFrame:
    """Return (line, place, size, words), with the distinct words as a space-separated string."""
    word_sets = lines.withColumn(
        "words", F.expr("array_except(split(text, ' '), array(''))")
    )
    return word_sets.selectExpr(
        "line", "place", "size(words) AS size", "array_join(words, ' ') AS words"
    )


def _find_exact_duplicates(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (line, place, is_later) for all but a line's first occurrence. Most lines shuffle only half their digest."""
    duplicate_digests = workspace.table(
        lines.groupBy("digest").count().filter("count > 1").drop("count"), "digests"
    )
    candidates = lines.join(
        broadcast_if_small(duplicate_digests), "digest", "left_semi"
    )
    digest_cols = ["digest", "second_digest"]
    first_occurrences = candidates.groupBy(*digest_cols).agg(
        F.min(struct("place", "line")).alias("first")
    )
    duplicates = attach(candidates, first_occurrences, digest_cols, "inner").filter(
        "line != first.line"
    )
    return duplicates.selectExpr("line", "place", "place > first.place AS is_later")


def _word_frequency_levels(lines: DataFrame, n_buckets: int) -> Column:
    """Return an array with the `_frequency_level` of each hash bucket's line count in the top six bits."""
    spark = lines.sparkSession
    words = lines.coalesce(2 * spark.sparkContext.defaultParallelism).selectExpr(
        "explode(words) AS word"
    )
    counts = (
        words.selectExpr(f"word & {n_buckets - 1} AS cell")
        .union(spark.range(n_buckets))
        .groupBy("cell")
        .count()
    )
    buckets = counts.agg(
        F.expr(
            "sort_array(collect_list(cell * 64 + least(ceil(2 * log2(count)), 63))) AS cells"
        )
    )
    return buckets.selectExpr(
        "transform(cells, cell -> int(cell % 64 - 32) << 26)"
    ).scalar()


def _build_prefix_index(
    lines: DataFrame, n_lines: int, threshold: Fraction
) -> DataFrame:
    """Return one entry per `word` in each line's prefix. `rest` counts the line's words from that word onward.

    An entry only applies to pairs whose required overlap is between the line's `min_overlap` and `rest`. The
    posting list of a non-rare word is therefore split into overlap bands, and each entry is replicated to the
    bands it spans. Entries of skewed words are salted, which is flagged by a negative `rest`.
    """
    n_buckets = min(1 << (4 * n_lines).bit_length(), _MOST_CELLS)
    ranked_words = (
        f"transform(words, w -> coalesce(levels[w & {n_buckets - 1}] | w >>> 6, 0))"
    )
    min_overlap = f"int((size(words) * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator})"
    signatures = lines.withColumn(
        "levels", _word_frequency_levels(lines, n_buckets)
    ).select(
        "line",
        size("words").alias("size"),
        F.expr(f"{_overlap_band_sql(min_overlap)} AS lowest_band"),
        F.expr(
            f"slice(sort_array({ranked_words}), 1, size(words) - {min_overlap} + 1) AS prefix"
        ),
        *(_parity_bitmap(*spec).alias(name) for name, spec in _PARITIES.items()),
    )
    band_offsets = list(range(int(-math.log2(threshold)) + 2))
    entries = (
        signatures.select("*", posexplode_outer("prefix").alias("position", "ranked"))
        .selectExpr("*", "size - position AS rest", "ranked >> 26 AS level")
        .withColumn(
            "band",
            F.expr(
                f"if(level <= {_frequency_level(_RARE)}, -1, {_overlap_band_sql('rest')})"
            ),
        )
        .withColumn("step", explode(lit(band_offsets)))
        .filter("step = 0 OR band - step >= lowest_band")
        .selectExpr("hash(ranked, band - step) AS word", *_ENTRY, "level")
    )
    lines_per_task = n_lines / int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_skewed = col("level") > _frequency_level(max(lines_per_task, _NEVER_CROWDED))
    return _toggle_salt(entries, is_skewed).drop("level")


def _frequency_level(n_lines: float) -> int:
    """Encode ceil(2 * log2(n_lines)) as a signed six-bit integer, capped to leave room for one higher level."""
    return min(math.ceil(2 * math.log2(n_lines)), 62) - 32


def _overlap_band_sql(overlap: str) -> str:
    return " + ".join(f"int({overlap} >= {bound})" for bound in _BAND_BOUNDS)


def _toggle_salt(entries: DataFrame, condition: Column) -> DataFrame:
    """Salt the entries matching `condition` to spread them across partitions, or unsalt them if already salted."""
    salted = {"word": F.expr("word ^ hash(line)"), "rest": -col("rest")}
    return entries.withColumns(
        {
            name: when(condition, expr).otherwise(col(name))
            for name, expr in salted.items()
        }
    )


def _parity_bitmap(min_size: int, hash_predicate: str) -> Column:
    flipped = f"if({hash_predicate}, bits ^ shiftleft(1L, w), bits)"
    return F.expr(
        f"if(size(words) >= {min_size}, aggregate(words, 0L, (bits, w) -> {flipped}), NULL)"
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Check whether the lines of entries `own` and `other` can be similar, assuming this is their first shared word."""
    num = threshold.numerator
    denom = threshold.denominator
    length_filter = f"least(own.size, other.size) * {denom}L >= greatest(own.size, other.size) * {num}L"
    position_filter = f"least(own.rest, other.rest) * {num + denom}L >= (own.size + other.size) * {num}L"

    # Across bitmaps of disjoint hash subsets, each differing bit implies a word found in only one of the lines.
    full, first, second, both = (f"own.{name} ^ other.{name}" for name in _PARITIES)
    halves = [first, f"{full} ^ {first}"]
    quarters = [
        both,
        f"{first} ^ {both}",
        f"{second} ^ {both}",
        f"{full} ^ {first} ^ {second} ^ {both}",
    ]
    parity_filters = [
        f"(({' + '.join(f'bit_count({part})' for part in parts)}) * {num + denom}L"
        f" <= (own.size + other.size) * {denom - num}L) IS NOT FALSE"
        for parts in ([full], halves, quarters)
    ]
    # The first filter rejects nearly every pair, so the others are rarely evaluated.
    return F.expr(
        " AND ".join(
            [parity_filters[0], length_filter, position_filter, *parity_filters[1:]]
        )
    )


def _suspects(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate entries with a semi join, which stops at the first match. Salted entries match themselves.

    The join condition is symmetric, so both sides can reuse the same shuffle.
    """
    is_salted = F.expr("own.rest < 0 AND other.rest < 0")
    is_match = is_salted | _is_candidate_pair(threshold) & F.expr(
        "own.line != other.line"
    )
    candidates = entries.alias("own").join(
        entries.alias("other"), F.expr("own.word = other.word") & is_match, "left_semi"
    )
    return _toggle_salt(candidates, col("rest") < 0)


def _find_near_duplicates(
    entries: DataFrame,
    other_entries: DataFrame,
    word_sets: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return (line, place) for lines in `entries` that are similar to an earlier line in `other_entries`."""
    is_candidate = F.expr("other.place < own.place") & _is_candidate_pair(threshold)
    joined = attach(
        entries.alias("own"),
        other_entries.alias("other"),
        ["word"],
        "inner",
        is_candidate,
    )
    pairs = joined.selectExpr("own.line", "other.line AS other_line")
    pairs = broadcast_if_small(workspace.table(pairs.distinct(), "pairs"))
    later_lines = attach(word_sets, pairs, ["line"], "left_semi")
    earlier_lines = attach(
        word_sets.withColumnRenamed("line", "other_line"),
        pairs,
        ["other_line"],
        "inner",
    )
    overlap = size(
        array_intersect(split("own.words", " "), split("other.words", " "))
    ).cast("long")
    scaled_min_overlap = F.expr(f"(own.size + other.size) * {threshold.numerator}L")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator) >= scaled_min_overlap
    )
    matched = attach(
        later_lines.alias("own"),
        earlier_lines.alias("other"),
        ["line"],
        "left_semi",
        is_similar,
    )
    return workspace.table(matched.select("line", "place"), "matched")
