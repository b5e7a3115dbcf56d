"""Detect licence notices using a positional inverted index of each template's rarest words.

Each text is reduced to an outline: the template words it contains and their positions.
The first pass over the outlines computes the inverse document frequency (IDF) of those words, and
the rarest words of each template are indexed with their positions. The second pass looks up each
document's words in that index. Where two postings agree on a template's start position, its key
phrases are verified and the match is scored. The index is no larger than the templates, so it is
embedded in the query plan as a literal: texts are never shuffled, and no Python runs on the executors.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    parse_json,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from snaphist.functions.columns import let
from snaphist.llm.expressions import (
    text_or_empty,
    total,
    unique_column_name,
    with_struct_fields,
)
from snaphist.llm.license_templates import TEMPLATES, LicenseTemplate
from snaphist.storage.scratch import materialize

# Listed individually because Java regexes use a lookup table for single characters but chained calls for ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_TEMPLATE_SCHEMA = "struct<name:string,label:string,words:array<string>,weights:array<double>,phrases:array<string>,slack:int>"
_POSTINGS_SCHEMA = "map<string,array<struct<template:int,position:int>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    indexed_words: int = 6,
    slack: int = 4,
    min_score: float = 0.6,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all (start, template, label, score) matches sorted by start.

    Words are case-insensitive runs of digits, letters and non-ASCII characters, with zero-based positions.
    `score` is the IDF-weighted fraction of template words found within `slack` words of their expected
    position. A template that consists of a single key phrase matches only at its exact positions.
    Templates must be ASCII, and the `indexed_words` rarest words of each are indexed.

    Each row's full text is scanned separately, regardless of its id. Null text is treated as empty.

    If `keep` is given, only those columns of `docs` are retained. They are materialized with the outlines
    under `spark.checkpoint.dir`, so the texts are read once instead of twice.
    """
    template_tokens = [_tokenize(template.text) for template in templates]
    vocabulary = sorted({word for tokens in template_tokens for word in tokens})
    # The Kelvin sign is the only non-ASCII character that lowercases to ASCII.
    lowercased = lower(
        replace(
            text_or_empty(), lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}")
        )
    )
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    outline_col = unique_column_name(docs, "outline")
    outlines_df = docs.withColumn(
        outline_col,
        let(words, lambda words: _mask_unknown_words(words, vocabulary, templates)),
    )
    if keep is not None:
        outlines_df = materialize(
            outlines_df.select(*keep, outline_col), "license-outlines"
        )
    idf = _compute_idf(outlines_df, col(outline_col)["present"], vocabulary)
    postings = _build_inverted_index(template_tokens, idf, indexed_words)
    catalogue = _nested_literal(
        [_describe(template, idf, slack) for template in templates],
        f"array<{_TEMPLATE_SCHEMA}>",
    )

    def find_licenses(words: Column) -> Column:
        candidates = let(
            _candidate_starts(words, postings),
            lambda starts: _filter_starts_by_votes(starts, catalogue),
        )
        scored = transform(
            candidates,
            lambda c: _score_template(words, catalogue[c["template"]], c["start"]),
        )
        return sort_array(
            let(
                F.filter(scored, lambda match: match["score"] >= min_score),
                _deduplicate_matches,
            )
        )

    def scan_outline(outline: Column) -> Column:
        matches = let(split(outline["words"], " "), find_licenses)
        return struct(outline["n_words"].alias("n_words"), matches.alias("licenses"))

    return with_struct_fields(outlines_df, let(col(outline_col), scan_outline)).drop(
        outline_col
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _extract_key_phrases(template: LicenseTemplate) -> list[list[str]]:
    return [_tokenize(phrase) for phrase in re.findall(r"\{(.*?)\}", template.text)]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build an expression for a nested value that the optimizer constant-folds into a single literal."""
    return parse_json(lit(json.dumps(value))).cast(data_type)


def _mask_unknown_words(
    words: Column, vocabulary: Sequence[str], templates: Sequence[LicenseTemplate]
) -> Column:
    """Build an outline: `n_words`, the vocabulary words `present`, and `words` with unknown words masked by dashes.

    A template can only match if all words of its key phrases are present. If that rules out every
    template, `words` is left empty.
    """
    key_words = [
        [word for phrase in _extract_key_phrases(template) for word in phrase]
        for template in templates
    ]
    required_by_template = _nested_literal(key_words, "array<array<string>>")
    masked_words = transform(
        words, lambda word: when(word.isin(vocabulary), word).otherwise("-")
    )

    def build_outline(present: Column) -> Column:
        may_match = exists(
            required_by_template,
            lambda required: forall(
                required, lambda word: array_contains(present, word)
            ),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            present.alias("present"),
            when(may_match, array_join(masked_words, " ")).otherwise("").alias("words"),
        )

    return let(
        array_distinct(F.filter(words, lambda word: word.isin(vocabulary))),
        build_outline,
    )


def _compute_idf(
    docs: DataFrame, present_words: Column, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute each word's smoothed IDF. An empty-string sentinel added to every document gives the document count."""
    exploded_word = explode(array_append(present_words, ""))
    doc_freq = defaultdict(
        int, docs.select(exploded_word.alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _build_inverted_index(
    template_tokens: Sequence[list[str]],
    idf: Mapping[str, float],
    words_per_template: int,
) -> dict[str, list[dict]]:
    """Map each template's rarest words to their positions, breaking ties in favour of longer words."""
    postings = defaultdict(list)
    for template_index, tokens in enumerate(template_tokens):
        by_rarity = sorted(
            enumerate(tokens), key=lambda entry: (-idf[entry[1]], -len(entry[1]))
        )
        for position, word in by_rarity[: max(words_per_template, 2)]:
            postings[word].append({"template": template_index, "position": position})
    return postings


def _describe(template: LicenseTemplate, idf: Mapping[str, float], slack: int) -> dict:
    words = _tokenize(template.text)
    phrases = _extract_key_phrases(template)
    return {
        "name": template.name,
        "label": template.label,
        "words": words,
        "weights": [idf[word] for word in words],
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
        "slack": 0 if phrases == [words] else slack,
    }


def _candidate_starts(words: Column, postings: Mapping[str, list[dict]]) -> Column:
    """Return sorted (template, start) candidates, one per posting of each indexed word in the text."""
    index = _nested_literal(postings, _POSTINGS_SCHEMA)
    positions = array_compact(
        transform(
            words, lambda word, position: when(word.isin(list(postings)), position)
        )
    )

    def lookup_candidates(position: Column) -> Column:
        return transform(
            index[words[position]],
            lambda posting: struct(
                posting["template"].alias("template"),
                (position - posting["position"]).alias("start"),
            ),
        )

    return sort_array(flatten(transform(positions, lookup_candidates)))


def _filter_starts_by_votes(starts: Column, catalogue: Column) -> Column:
    """Return the distinct starts supported by at least two postings, or by one for a single-word template."""

    def has_enough_votes(start: Column, i: Column) -> Column:
        return (start == get(starts, i + 1)) | (
            size(catalogue[start["template"]]["words"]) == 1
        )

    return let(
        F.filter(starts, has_enough_votes),
        lambda accepted: F.filter(
            accepted, lambda start, i: ~start.eqNullSafe(get(accepted, i - 1))
        ),
    )


def _score_template(words: Column, template: Column, start: Column) -> Column:
    """Score the template against `words` at offset `start`. The score is null if a key phrase is missing."""
    slack = template["slack"]

    def slice_with_slack(offset: Column, n_words: Column | int) -> Column:
        lower_bound = greatest(offset - slack, lit(0))
        return F.slice(
            words,
            lower_bound + 1,
            greatest(offset + n_words + slack - lower_bound, lit(0)),
        )

    def weight_if_present(weight: Column, i: Column) -> Column:
        return when(
            array_contains(slice_with_slack(start + i, 1), template["words"][i]), weight
        ).otherwise(0.0)

    passage = concat(
        lit(" "),
        array_join(slice_with_slack(start, size(template["words"])), " "),
        lit(" "),
    )
    has_phrases = forall(template["phrases"], lambda phrase: passage.contains(phrase))
    score = total(transform(template["weights"], weight_if_present), "double") / total(
        template["weights"], "double"
    )
    return struct(
        greatest(start, lit(0)).cast("long").alias("start"),
        template["name"].alias("template"),
        template["label"].alias("label"),
        when(has_phrases, score).alias("score"),
        slack.alias("slack"),
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Keep the first match when inserted or deleted words make a notice match at several nearby starts."""

    def is_first(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        is_distinct = (previous["template"] != match["template"]) | (
            match["start"] - previous["start"] > match["slack"]
        )
        return (i == 0) | is_distinct

    return transform(
        F.filter(matches, is_first), lambda match: match.dropFields("slack")
    )
