"""Tests for the iterative graph and similarity operators on hubs, long chains and oversized buckets."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise, permutations
from unittest.mock import Mock

import pytest

from snaphist.operators import similarity
from snaphist.operators.graphs import (
    connected_components,
    compute_hop_distances,
    group_connected_members,
)
from snaphist.operators.similarity import BUCKET_PAIRS, find_similar_pairs
from snaphist.session import create_small_df
from snaphist.storage.scratch import materialize
from tests import plain
from tests.support import assert_same_rows, get_executed_plan


def generate_random_memberships(chain_length: int) -> set[tuple[int, str]]:
    """Generate (member, link) pairs forming a 100-member hub, a chain attached to it, and random links."""
    rng = random.Random(5)
    hub = {(member, "link 0") for member in range(100)}
    chain = {
        (1000 + step, f"link {step + offset}")
        for step in range(chain_length)
        for offset in (0, 1)
    }
    return (
        hub
        | chain
        | {(rng.randrange(98, 300), f"other {rng.randrange(250)}") for _ in range(200)}
    )


def test_connected_groups_use_min_member_as_group_id(spark):
    memberships = generate_random_memberships(chain_length=500)
    graph_df = create_small_df(spark, memberships, "member long, link string")
    members_by_group = defaultdict(set)
    for member, group_id in group_connected_members(graph_df).collect():
        members_by_group[group_id].add(member)
    assert set(map(frozenset, members_by_group.values())) == plain.groups(memberships)
    assert all(
        group_id == min(members) for group_id, members in members_by_group.items()
    )


def test_connected_components_on_shuffled_chain_and_large_hub(spark):
    chain = random.Random(7).sample(range(2_000), 2_000)
    edges = [
        *pairwise(chain),
        *((50_000, leaf) for leaf in range(10_000, 30_000)),
        (7, 7),
        (None, 3),
    ]
    expected = [(node, 0) for node in range(1, 2_000)] + [
        (node, 10_000) for node in (*range(10_001, 30_000), 50_000)
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("start", ["link 0", "nobody's link"])
def test_hop_distances_match_reference(spark, start):
    memberships = generate_random_memberships(chain_length=25)
    graph_df = create_small_df(spark, memberships, "member long, link string")
    hops_df = compute_hop_distances(
        graph_df, create_small_df(spark, [(start,)], "link string")
    )
    assert_same_rows(hops_df, plain.hops(memberships, {start}).items())


@pytest.mark.parametrize(
    ("max_edits", "bucket_pairs"), [(2, BUCKET_PAIRS), (2, 400), (1, 50)]
)
def test_similar_pairs_match_brute_force(spark, max_edits, bucket_pairs):
    rng = random.Random(6)
    templates = [
        "{}",
        "{}",
        "transportes {} s.r.l.",
        "transporte {} s.r.l",
        "x" * 300 + "{}",
    ]
    texts = {
        (
            rng.randrange(2),
            rng.choice(templates).format(
                "".join(rng.choices("añ\U0001f3ed", k=rng.randint(0, 8)))
            ),
        )
        for _ in range(700)
    }
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block
        and (distance := plain.edit_distance(a, b, max_edits)) <= max_edits
    ]
    df = create_small_df(spark, [*texts, *texts, (0, None)], "day int, name string")
    assert_same_rows(
        find_similar_pairs(df, ["day"], "name", max_edits, bucket_pairs), expected
    )


def test_small_blocks_are_shuffled_once_and_not_broadcast(spark):
    df = materialize(
        spark.range(300).selectExpr("id % 30 AS day", "concat('name ', id) AS name"),
        "names",
    )
    plan = get_executed_plan(find_similar_pairs(df, ["day"], "name", 2))
    text_shuffles = [
        keys for keys in re.findall(r"- Exchange (.*)", plan) if "text_a" not in keys
    ]
    assert len(text_shuffles) == 1 and "Broadcast" not in plan
    assert re.search(r"SortMergeJoin .*abs\(.*Contains\(.*levenshtein\(", plan)


@pytest.mark.parametrize("n_numbered", [0, 200])
def test_similar_pairs_edge_cases_in_small_and_oversized_blocks(spark, n_numbered):
    texts = [
        (day, name)
        for day in (None, 1, 2)
        for name in ("", " ", "ab", "abcd", "\U0001f3edb")
    ]
    texts += [(2, f"lote {number:03d}") for number in range(n_numbered)]
    expected = [
        (day, a, b, distance)
        for (day, a), (other_day, b) in permutations(texts, 2)
        if day == other_day
        and a < b
        and (distance := plain.edit_distance(a, b, 2)) <= 2
    ]
    df = create_small_df(
        spark,
        [*texts, *texts, (1, None), (2, None), (None, None)],
        "day int, name string",
    )
    assert_same_rows(find_similar_pairs(df, ["day"], "name", 2), expected)
    assert_same_rows(find_similar_pairs(df.limit(0), ["day"], "name", 2), [])


@pytest.mark.parametrize(("n_texts", "n_lengths"), [(200, 1), (6_000, 60)])
def test_oversized_block_skips_all_pairs_comparison(
    spark, monkeypatch, n_texts, n_lengths
):
    compare_spy = Mock(wraps=similarity._compare_by_block)
    monkeypatch.setattr(similarity, "_compare_by_block", compare_spy)
    name_expr = f"left(sha2(string(id), 512), 20 + id % {n_lengths}) AS name"
    df = spark.range(n_texts).selectExpr("id < 3 AS small", name_expr)
    assert find_similar_pairs(df, ["small"], "name", 2).count() == 0
    assert compare_spy.call_args.args[0].count() == 3
