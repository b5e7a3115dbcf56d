import random
import re
from fractions import Fraction

import pytest

from snaphist.llm import line_dedup
from snaphist.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    make_documents_df_from_rows,
)


def reference_line_dedup(texts: list[str | None], threshold: Fraction):
    seen_word_sets = []
    for text in texts:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            words = set(re.findall(r"[^ \t-\r]+", line.lower()))
            overlaps = ((len(words & other), len(other)) for other in seen_word_sets)
            if not any(
                n and Fraction(n, len(words) + size - n) >= threshold
                for n, size in overlaps
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        yield text and "\n".join(retained_lines), len(lines) - len(retained_lines)


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_dedup_matches_all_pairs_reference(spark, threshold):
    rng = random.Random(14)
    originals = [
        random_text(rng, n_words)
        for n_words in (1, 2, 4, 5, 9, 10, 20, 40, 85, 95, 230, 240, 700)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 1 + line.count(" ") // 3))
        for line in originals
        for _ in range(30)
    ]
    lines += [
        apply_random_edits(rng, originals[7], rng.randint(0, 3)) for _ in range(200)
    ] + ["", " ", "\r"] * 5
    lines += [
        "p q r s",
        "P\tq r s t\r",
        "s r q p p",
        "p q r u v",
        random_text(rng, 20_000),
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]
    docs_df = make_documents_df(
        spark, texts, "n_removed_lines", "numbers", "owner", "line", "words", "no"
    )
    actual = collect_by_id(dedup_lines(docs_df, float(threshold)))
    for doc_id, expected in enumerate(reference_line_dedup(texts, Fraction(threshold))):
        assert (actual[doc_id]["text"], actual[doc_id]["n_removed_lines"]) == expected
        assert actual[doc_id]["numbers"] == actual[doc_id]["owner"] == "extra"


def test_prefix_entries_are_shuffled_once_without_python_workers(spark, monkeypatch):
    session = spark.newSession()
    plans = []
    find_candidates = line_dedup._suspects
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plan(*args):
        candidates_df = find_candidates(*args)
        candidates_df.collect()
        plans.append(candidates_df._jdf.queryExecution().executedPlan().toString())
        return candidates_df

    monkeypatch.setattr(line_dedup, "_suspects", capture_plan)
    assert line_dedup.repeated_lines(
        make_documents_df(session, ["a b c d", "a b c d e"])
    ).collect() == [(1, 0)]
    assert re.search(r"ReusedExchange \[word#", plans[0]) and "Python" not in plans[0]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    result_df = dedup_lines(
        make_documents_df_from_rows(
            spark, [(None, "a\na"), (1, "a\na"), (1, "a\na"), (2, "b\na")]
        )
    )
    assert result_df.orderBy("doc_id").collect() == [
        (None, "a\na", 0),
        (1, "a", 1),
        (1, "a", 1),
        (2, "b", 1),
    ]
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
