import numpy as np
import pytest

from snaphist.llm.cross_polytope import (
    Hashing,
    hadamard,
    l2_normalize,
    probes_home_bucket,
)
from snaphist.llm.embedding_dedup import embedding_classes
from snaphist.session import create_small_df
from tests.llm.corpus import collect_by_id, connected_components


def make_embeddings_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "0 AS kept", "0 AS leader", "0 AS digest").repartition(3)


def reference_components(vectors: np.ndarray) -> dict:
    unit_vectors = l2_normalize(vectors)
    return connected_components(
        range(len(vectors)),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
    )


def random_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    assert hadamard(np.eye(16)).tolist() == [
        [(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)
    ]


@pytest.mark.parametrize(
    ("dimension", "n_vectors"),
    [(64, 999), (64, 50_000), (64, 10**8), (20, 10**6), (384, 10**7)],
)
def test_tuned_lsh_meets_recall_target_across_corpus_sizes(dimension, n_vectors):
    rng = np.random.default_rng(10)
    hashing = Hashing.tuned(dimension, n_vectors, 0.9, 0.99, seed=0)
    vectors = l2_normalize(rng.standard_normal((2_000, dimension)))
    neighbors = random_vectors_at_cosine(rng, vectors, 0.9)
    probes = hashing.probes(vectors)
    neighbor_probes = hashing.probes(neighbors)

    def passes_hamming_filter(left, right):
        return (
            np.bitwise_count(hashing.sketches(left) ^ hashing.sketches(right)).sum(
                axis=1
            )
            <= hashing.most_flips
        )

    assert (
        (
            probes_home_bucket(probes, neighbor_probes)
            | probes_home_bucket(neighbor_probes, probes)
        ).any(axis=1)
        & passes_hamming_filter(vectors, neighbors)
    ).mean() >= 0.98
    assert (
        passes_hamming_filter(
            vectors, random_vectors_at_cosine(rng, vectors, 0.5)
        ).mean()
        <= 0.01
    )


def test_bucket_assignment_is_independent_of_batching():
    hashing = Hashing.tuned(48, 10**6, 0.9, 0.99, seed=0)
    vectors = np.vstack(
        [np.random.default_rng(11).standard_normal((40, 48)), np.eye(48)]
    )
    assert np.array_equal(
        hashing.probes(vectors),
        np.vstack([hashing.probes(vector[None]) for vector in vectors]),
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(12)
    unit_vectors = l2_normalize(rng.standard_normal((1_000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            7 * random_vectors_at_cosine(rng, unit_vectors[:500], 0.900001),
            random_vectors_at_cosine(rng, unit_vectors[500:], 0.899999),
        ]
    )
    actual = collect_by_id(
        embedding_classes(make_embeddings_df(spark, list(enumerate(vectors.tolist()))))
    )
    dropped = {
        vec_id: row["component_id"] for vec_id, row in actual.items() if not row["kept"]
    }
    assert dropped.items() <= {1_000 + vec_id: vec_id for vec_id in range(500)}.items()
    assert len(dropped) >= 0.97 * 500
    assert sum(row["n_links"] for row in actual.values()) == 2 * len(dropped)


def test_skewed_buckets_count_each_edge_once(spark):
    rng = np.random.default_rng(13)
    centroid = rng.standard_normal((1, 48))
    chain = [l2_normalize(rng.standard_normal((1, 48)))]
    for _ in range(10):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.93))
    cluster = centroid + 0.05 * rng.standard_normal((120, 48))
    vectors = rng.permutation(
        np.vstack([cluster, *[centroid] * 50, *chain, rng.standard_normal((100, 48))])
    )
    actual = collect_by_id(
        embedding_classes(
            make_embeddings_df(spark, list(enumerate(vectors.tolist()))),
            recall=0.9999,
            tile_side=32,
        )
    )
    assert {
        i: (row["component_id"], row["n_links"]) for i, row in actual.items()
    } == reference_components(vectors)


def test_handles_edge_case_vectors_ids_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_vector_rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = embedding_classes(
        make_embeddings_df(
            spark,
            [*enumerate(invalid_vectors), *valid_vector_rows, *[(24, [0.0, 1.0])] * 2],
        )
    )
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        *[(24, 1, 24, True)] * 2,
    ]
    assert (
        sorted(result_df.collect())
        == [(vec_id, 0, vec_id, True) for vec_id in range(12)] + expected
    )
    assert embedding_classes(make_embeddings_df(spark, [])).collect() == []
