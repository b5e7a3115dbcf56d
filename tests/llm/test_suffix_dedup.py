import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaphist.llm.suffix_dedup import remove_repeats
from snaphist.llm.suffix_runs import front_encode, merge
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    make_documents_df_from_rows,
)

STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4).map(bytes)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(STRINGS, max_size=8).map(sorted), min_size=1, max_size=7))
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    strings = [string for run in runs for string in run]
    order, lcps = merge(
        [
            front_encode(np.frombuffer(b"".join(run), np.uint8).reshape(-1, 4))
            for run in runs
        ],
        4,
    )
    merged = [strings[index] for index in order]
    assert merged == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert lcps.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def reference_suffix_dedup(texts: list[str | None], length: int):
    seen = set()
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowded_above"),
    [(100, 2**22, None), (100, 3_000, 4), (13, 5_000, None), (1, 2**22, 8)],
)
def test_dedup_matches_sliding_window_reference(
    spark, length, block_bytes, crowded_above
):
    rng = random.Random(11)
    passage = random_text(rng, 150)
    line = random_text(rng, 12)
    long_text = random_text(rng, 20_000)
    ascii_passage = passage.encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[40_000:41_000],
        "a" * 70_000,
        "ab" * 200,
        "\x00" * 150,
        "日本" * 80,
    ]
    texts += [passage] * 5
    texts += [f"<{ascii_passage[:size]}>" for size in (97, 97)] + [
        f"{delimiter}{ascii_passage[200:300]}{delimiter}" for delimiter in "()"
    ]
    texts += [apply_random_edits(rng, passage, rng.randint(1, 12)) for _ in range(40)]
    texts += [
        f"{random_text(rng, rng.randrange(20))}\n{line}\n{random_text(rng, rng.randrange(20))}"
        for _ in range(60)
    ]
    texts += [
        "".join(rng.choices(["ab" * 20, "ba" * 17, "\x00"], k=12)) for _ in range(20)
    ]
    rng.shuffle(texts)
    actual = collect_by_id(
        remove_repeats(
            make_documents_df(spark, texts, "kept", "spans", "block"),
            length,
            block_bytes,
            crowded_above,
        )
    )
    for doc_id, expected in enumerate(reference_suffix_dedup(texts, length)):
        row = actual[doc_id]
        assert (row["n_bytes"], row["spans"], row["kept"]) == expected
        assert row["text"] == row["kept"].decode(errors="replace")


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [(None, "abcde"), (1, "abcde"), (1, "abcde"), (2, "xabcdex")]
    result_df = remove_repeats(
        make_documents_df_from_rows(spark, rows), length=5
    ).select("doc_id", "text")
    assert sorted(result_df.collect()) == [(1, ""), (1, "abcde"), (2, "xx")]
    assert (
        remove_repeats(make_documents_df(spark, [None, ""])).select("kept").collect()
        == [(b"",)] * 2
    )
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
