import random
import re
from collections import Counter

from snaphist.llm.quality_rules import QualityRule, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    make_documents_df_from_rows,
    uses_python_workers,
)


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A ", "\n", "a\n", "\t", "#", "<é>", "\r\n"]
    texts = [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, random_text(rng, 30_000) * 2]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(3, 10)], k=rng.randrange(120)))
        for _ in range(200)
    ]
    result_df = evaluate_quality(
        make_documents_df(spark, texts, "n_words", "kept", "record", "words")
    )
    assert not uses_python_workers(result_df)
    actual = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= actual[doc_id].items()
        assert (actual[doc_id]["text"], actual[doc_id]["record"]) == (text, "extra")


def test_each_low_quality_text_fails_expected_rule(spark):
    words = random_text(random.Random(2), 200).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words + words[:60]),
        "odd_word_length": " ".join(
            word if len(word) < 4 else word * 5 for word in words
        ),
        "symbols": " | ".join(words),
        "few_letters": " 1234567890 ".join(words),
        "shouting": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "\nmenu\nmenu\n".join(lines),
        "bullet_lines": "- " + "\n - ".join(lines),
        "cut_off_lines": "...\n".join(lines),
    }
    actual = collect_by_id(
        evaluate_quality(
            make_documents_df(
                spark,
                [*failing_texts.values(), "\n".join(lines), " ".join(words[:20]), None],
            )
        )
    )
    assert [actual[doc_id]["failed_rules"] for doc_id in sorted(actual)] == [
        *([rule] for rule in failing_texts),
        [],
        [],
        ["too_short"],
    ]
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id]["kept"]] == [10, 11]


def test_rule_threshold_is_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.3)]
    actual = collect_by_id(
        evaluate_quality(
            make_documents_df(spark, ["# " * 3 + "a " * 7, "# " * 4 + "a " * 9, ""]),
            rules,
        )
    )
    assert [actual[doc_id]["kept"] for doc_id in range(3)] == [True, False, True]


def test_evaluates_rows_with_null_or_duplicate_ids(spark):
    assert (
        evaluate_quality(
            make_documents_df_from_rows(spark, [(None, "a"), (1, "a"), (1, "a")])
        )
        .filter("NOT kept")
        .count()
        == 3
    )
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
