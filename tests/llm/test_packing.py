import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snaphist.llm.packing import (
    assemble_sequences,
    chunk_documents,
    solve_subset_sum,
    pack_sequences,
    plan_sequences,
)
from snaphist.llm.tokenizing import resolve_tokenizer_path
from snaphist.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_documents_df_from_rows,
)

TOKENIZER_FILE = "word_bpe_49k.json"


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    length_counts = Counter(lengths)
    selected = solve_subset_sum(sorted(length_counts), length_counts, capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert Counter(selected) <= length_counts


def test_packing_plan_beats_best_fit_decreasing():
    # Best-fit decreasing packs both length-5 chunks together and then needs two more sequences.
    assert list(plan_sequences({5: 2, 4: 2, 3: 2}, 12)) == [(Counter([5, 4, 3]), 2)]


def test_packing_plan_stays_small_for_billions_of_chunks():
    rng = random.Random(6)
    histogram = {length: rng.randrange(1, 10**10 // length) for length in range(1, 513)}
    plan = list(plan_sequences(histogram, 512))
    packed_counts = Counter()
    for combination, n_sequences in plan:
        assert sum(combination.elements()) <= 512
        packed_counts.update(
            {length: count * n_sequences for length, count in combination.items()}
        )
    assert packed_counts == histogram and len(plan) < 3 * 512


def test_chunks_match_reference_tokenizer_and_pack_into_minimum_sequences(spark):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "It's É ́x ΟΔΟΣ 12\n\n<|endoftext|>",
        random_text(rng, 20_000),
    ]
    texts += [random_text(rng, rng.randrange(25)) for _ in range(200)]
    chunks_df = chunk_documents(
        make_documents_df(spark, texts, "ids", "length"),
        resolve_tokenizer_path(TOKENIZER_FILE),
        capacity=64,
    )
    packed_df = pack_sequences(
        chunks_df.selectExpr("*", "0 AS number", "0 AS offset", "0 AS row", "0 AS _id"),
        capacity=64,
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert (
            row.start == len(by_document[row.doc_id]) == 64 * row.piece
            and row.length == len(row.ids) // 4
        )
        by_document[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        by_sequence[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        assert by_document[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == -(-sum(map(len, by_document.values())) // 64)
    for sequence in sequences:
        rows = by_sequence[sequence.sequence_id]
        assert len(sequence.ids) == 4 * sum(row.length for row in rows) <= 4 * 64
        assert len({row.offset for row in rows}) == len(rows)
        assert all(
            sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
            for row in rows
        )


def test_handles_edge_case_inputs_and_rejects_invalid_lengths(spark):
    def pack_rows(rows):
        return (
            pack_sequences(
                chunk_documents(
                    make_documents_df_from_rows(spark, rows),
                    resolve_tokenizer_path(TOKENIZER_FILE),
                )
            )
            .select("doc_id", "offset")
            .collect()
        )

    assert sorted(
        pack_rows([(None, "a"), (1, "a"), (1, "a")]), key=lambda row: row.offset
    ) == [(None, 0), (1, 2), (1, 4)]
    assert pack_rows([]) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_sequences(
            create_small_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            capacity=8,
        )
