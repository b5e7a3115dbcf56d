import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaphist.llm.arrays import lengths_to_offsets
from snaphist.llm.jaccard_join import jaccard_classes
from snaphist.llm.set_skipping import SetGroup, find_similar_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    connected_components,
    make_documents_df,
    apply_random_edits,
    random_text,
    make_documents_df_from_rows,
)

# Each set is represented as (shared tokens, number of tokens unique to the set).
FAMILIES = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=8,
)


@settings(database=None, deadline=None, max_examples=400)
@given(
    FAMILIES,
    FAMILIES,
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_set_skipping_finds_all_similar_pairs(probe_sets, indexed_sets, threshold):
    def make_set_group(sets):
        sizes = np.array([len(shared) + n_unique for shared, n_unique in sets])
        tokens = np.array([token for shared, _ in sets for token in sorted(shared)])
        return SetGroup(
            sizes, tokens, lengths_to_offsets([len(shared) for shared, _ in sets])
        )

    expected = [
        (i, j)
        for (i, (a, n_unique_a)), (j, (b, n_unique_b)) in product(
            enumerate(probe_sets), enumerate(indexed_sets)
        )
        if len(a & b) >= threshold * (len(a | b) + n_unique_a + n_unique_b)
    ]
    assert (
        list(
            zip(
                *find_similar_sets(
                    make_set_group(probe_sets), make_set_group(indexed_sets), threshold
                )
            )
        )
        == expected
    )


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


@pytest.mark.parametrize(
    ("width", "percent", "family_sets", "block_bytes"),
    [(3, 90, 8, 20_000), (5, 80, 256, 2**22)],
)
def test_components_match_all_pairs_reference(
    spark, width, percent, family_sets, block_bytes
):
    rng = random.Random(10)
    frequent_text = random_text(rng, 120)
    footer = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    chain = [random_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    distinct_words = [f"w{index}" for index in range(width + 9)]
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\t",
        "É",
        "é",
        "a b",
        "a  B",
        long_text,
        apply_random_edits(rng, long_text, 100),
        *chain,
        *[frequent_text] * 40,
    ]
    texts += [
        " ".join(distinct_words[: len(distinct_words) - n_dropped])
        for n_dropped in range(4)
    ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(1, 5)) for _ in range(100)
    ]
    texts += [f"{random_text(rng, rng.randrange(12))}\n{footer}" for _ in range(80)]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    docs_df = make_documents_df(spark, texts, "component_id", "block", "tokens")
    actual = collect_by_id(
        jaccard_classes(docs_df, width, percent / 100, family_sets, block_bytes)
    )
    assert [actual[doc_id]["n_shingles"] for doc_id in sorted(actual)] == list(
        map(len, shingle_sets)
    )
    assert {
        i: (row["component_id"], row["n_links"]) for i, row in actual.items()
    } == connected_components(range(len(texts)), edges)


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (3, None), (3, None)]
    expected = [(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 1, 2), (3, 0, 3, 0), (3, 0, 3, 0)]
    assert (
        sorted(jaccard_classes(make_documents_df_from_rows(spark, rows)).collect())
        == expected
    )
    assert jaccard_classes(make_documents_df(spark, [])).collect() == []
