"""Filter low-quality documents using thresholds on length, symbols, stop words, lines and repetition.

The rules compile to a single expression over the text, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    get,
    least,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from snaphist.functions.columns import let
from snaphist.llm.expressions import (
    count_where,
    text_or_empty,
    total,
    with_struct_fields,
)


class QualityRule(NamedTuple):
    """Inclusive bounds on the metric `measure`, or on the ratio `measure / per` if `per` is set."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.3),
    QualityRule("odd_word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_letters", per="word_chars", at_least=0.5),
    QualityRule("shouting", "n_capitals", per="n_letters", at_most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be this by at are from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans au sur par pas avec
    el y los se del las por con no una para su es al lo
    """.split())

WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, `failed_rules` (in rule order) and `kept` (true if no rule failed) to `docs`.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines equal to
    an earlier line. `n_repeat_words` counts words covered by an 8-gram that occurs more than once in the text.

    Every rule is evaluated on each row independently, regardless of its id. Null text is treated as empty,
    so all its metrics are 0. A ratio with a zero denominator never fails a rule, and bounds are inclusive.
    """
    text = text_or_empty()
    parsed = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metrics_df = with_struct_fields(
        docs,
        let(
            parsed,
            lambda p: _compute_metrics(p["text"], p["words"], p["lines"], stop_words),
        ),
    )
    failed = array_compact(
        array(*(when(_violates_rule(rule), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    return metrics_df.withColumns({"failed_rules": failed, "kept": size(failed) == 0})


def _violates_rule(rule: QualityRule) -> Column:
    value = try_divide(rule.measure, rule.per) if rule.per else col(rule.measure)
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    def is_stop_word(word: Column) -> Column:
        return lower(btrim(word, lit(".,;:"))).isin(sorted(stop_words))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": count_where(words, is_stop_word),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_where(
            lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•‣◦")
        ),
        "n_ellipsis_lines": count_where(
            lines, lambda line: right(rtrim(line), lit(4)).rlike(r"(\.{3}|…)\s*$")
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort when all window hashes are distinct."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    windows = transform(
        starts,
        lambda start: struct(
            array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        ),
    )
    repeated_starts = sort_array(
        let(sort_array(windows), _filter_adjacent_duplicates)["start"]
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) > size(words) - WINDOW_WORDS, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _filter_adjacent_duplicates(windows: Column) -> Column:
    return F.filter(
        windows,
        lambda window, i: window["words"].isin(
            get(windows, i - 1)["words"], get(windows, i + 1)["words"]
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    return total(
        transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
    )
