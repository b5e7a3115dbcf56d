import math
import random
from collections import Counter, defaultdict

import pytest

from snaphist.llm.language_id import identify_languages, train_language_model
from snaphist.session import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    random_text,
    make_documents_df_from_rows,
)


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string").selectExpr(
        "*", "0 AS gram", "0 AS n"
    )


def byte_contexts(text: str, order: int):
    """Yield each byte with its preceding contexts, longest first."""
    data = b"\xff" * order + text.encode()
    for position in range(order, len(data)):
        yield data[position], [
            data[position - depth : position] for depth in range(order, -1, -1)
        ]


def reference_code_length(train_texts: list[str], text: str, order: int) -> float:
    counts = defaultdict(Counter)
    for byte, contexts in (
        entry
        for train_text in train_texts
        for entry in byte_contexts(train_text, order)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0
    for byte, contexts in byte_contexts(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference(spark, order):
    rng = random.Random(9)
    train_by_lang = {
        "xx": [random_text(rng, 80), random_text(rng, 3), ""],
        "yy": [random_text(rng, 80)[::-1]],
    }
    texts = [
        random_text(rng, 30),
        random_text(rng, 30)[::-1],
        "q",
        "日本語 the\x00",
        train_by_lang["xx"][1],
    ]
    rows = [
        (lang, text)
        for lang, train_texts in train_by_lang.items()
        for text in train_texts
    ] + [(None, "unused"), ("xx", None)]
    model = train_language_model(make_labelled_df(spark, rows), order)
    actual = collect_by_id(
        identify_languages(
            make_documents_df(spark, texts, "score", "has_letter"), model
        )
    )
    for doc_id, text in enumerate(texts):
        (min_bits, lang), (max_bits, _) = sorted(
            (reference_code_length(train_texts, text, order), label)
            for label, train_texts in train_by_lang.items()
        )
        assert (actual[doc_id]["lang_pred"], actual[doc_id]["code_bits"]) == (
            lang,
            pytest.approx(min_bits),
        )
        assert actual[doc_id]["score"] == pytest.approx(
            1 / (1 + 2 ** (min_bits - max_bits))
        )


def test_handles_ties_non_alphabetic_and_long_texts(spark):
    model = train_language_model(
        make_labelled_df(
            spark, [("b", "same same"), ("a", "same same"), ("z", "zzz zzz")]
        )
    )
    rows = [
        (None, "same"),
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (4, "same " * 1_000 + "zzz " * 600_000),
    ]
    actual = collect_by_id(
        identify_languages(make_documents_df_from_rows(spark, rows), model)
    )
    expected = [
        ("a", pytest.approx(0.5, abs=0.01)),
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("z", 1),
    ]
    assert [
        (actual[doc_id]["lang_pred"], actual[doc_id]["score"]) for doc_id, _ in rows
    ] == expected
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_model_respects_max_grams(spark):
    model = train_language_model(
        make_labelled_df(spark, [("xx", random_text(random.Random(1), 3_000))]),
        max_grams=500,
    )
    assert 0 < len(model.trees["xx"][-1]["grams"]) <= 500


def test_predicts_undetermined_without_training_data(spark):
    result_df = identify_languages(
        make_documents_df_from_rows(spark, [(1, "a"), (1, "a")]),
        train_language_model(make_labelled_df(spark, [])),
    )
    assert result_df.select("lang_pred", "score").collect() == [("und", 0)] * 2
