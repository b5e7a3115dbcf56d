"""Cross-polytope LSH with multiprobe, based on Andoni et al., "Practical and Optimal LSH for Angular Distance".

Each vector is rotated by three fast Hadamard transforms with random sign flips, then hashed to the nearest
cross-polytope vertex (signed axis). Each hash table combines several such hashes into a bucket key. A vector
probes its home bucket and the next closest buckets, which reduces the number of tables needed. The sign bits
of additional rotations form a *sketch*, used to reject most false candidates without reading their vectors.
"""

import math
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np

from snaphist.llm.arrays import mix_hashes

SKETCH_BITS = 256

# Upper bound on the average number of vectors per home bucket, regardless of dataset size.
BUCKET_ROWS = 256

# Fraction of the false-negative budget allocated to the sketch filter. The hash tables get the rest.
_SKETCH_LOSS_FRACTION = 0.1

_MIN_AXES = 32
_TRIAL_PAIRS = 2_000


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Return the unnormalized Walsh-Hadamard transform of each column. Column length must be a power of two."""
    n_axes = len(columns)
    result = columns.copy()
    buffer = np.empty_like(columns, order="C")
    for stride in 2 ** np.arange(n_axes.bit_length() - 1):
        shape = (n_axes // (2 * stride), 2, stride * columns.shape[1])
        src = result.reshape(shape)
        dst = buffer.reshape(shape)
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        result, buffer = buffer, result
    return result


@dataclass(frozen=True)
class Hashing:
    """Cross-polytope LSH. `widths` is the axis count per hash; `most_flips` is the maximum sketch Hamming distance.

    Bucket assignment is deterministic across machines and batches, so it is safe to recompute.
    """

    n_axes: int
    widths: tuple[int, ...]
    n_probes: int
    most_flips: int
    seed: int
    n_tables: int = 1

    @classmethod
    def tuned(
        cls, dimension: int, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "Hashing":
        """Choose the bucket count to meet `BUCKET_ROWS` and the table count to reach `recall` at the threshold.

        Per-table recall is estimated from random pairs with that cosine similarity, without reading the data.
        """
        n_axes = max(1 << (dimension - 1).bit_length(), _MIN_AXES)
        bits_per_hash = n_axes.bit_length()
        n_full_hashes, remaining_bits = divmod(
            max((n_vectors // BUCKET_ROWS).bit_length(), bits_per_hash), bits_per_hash
        )
        widths = (n_axes,) * n_full_hashes + (
            (2 ** (remaining_bits - 1),) if remaining_bits else ()
        )
        single_table = cls(
            n_axes,
            widths,
            2 * len(widths),
            _max_hamming_distance(threshold, (1 - recall) * _SKETCH_LOSS_FRACTION),
            seed,
        )
        base, orthogonal = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, n_axes)
        )
        base = l2_normalize(base)
        orthogonal = l2_normalize(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        left, right = map(
            single_table.probes,
            (base, threshold * base + math.sqrt(1 - threshold**2) * orthogonal),
        )
        miss_rate = 1 - (
            (probes_home_bucket(left, right) | probes_home_bucket(right, left)).sum()
            + 1
        ) / (_TRIAL_PAIRS + 2)
        return replace(
            single_table,
            n_tables=math.ceil(
                math.log((1 - recall) * (1 - _SKETCH_LOSS_FRACTION), miss_rate)
            ),
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys by (vector, table, rank). Rank 0 is the home bucket; keys differ by table and dimension."""
        columns = self._columns(vectors)
        table_probes = [
            self._probes_in(table, columns, vectors.shape[1])
            for table in range(self.n_tables)
        ]
        return np.stack(table_probes, axis=1).view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return `SKETCH_BITS` sign bits per vector, packed into a row of 64-bit words."""
        columns = self._columns(vectors)
        rng = np.random.default_rng([self.seed, self.n_tables])
        signs = np.hstack(
            [
                _rotate_randomly(columns, rng) > 0
                for _ in range(0, SKETCH_BITS, self.n_axes)
            ]
        )
        return np.packbits(signs[:, :SKETCH_BITS], axis=1).view(np.uint64)

    def _columns(self, vectors: np.ndarray) -> np.ndarray:
        columns = np.zeros((self.n_axes, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = rescale_vectors(vectors).T
        return columns

    def _probes_in(self, table: int, columns: np.ndarray, dimension: int) -> np.ndarray:
        """Return one table's bucket keys for the lowest-cost combinations of one vertex per hash."""
        n_vectors = columns.shape[1]
        rng = np.random.default_rng([self.seed, table])
        buckets = mix_hashes(
            np.full((n_vectors, 1), table << 32, np.uint64), np.uint64(dimension)
        )
        costs = np.zeros((n_vectors, 1))
        for width in self.widths:
            n_vertices = min(self.n_probes, 2 * width)
            vertices, vertex_costs = _nearest_vertices(
                _rotate_randomly(columns, rng)[:, :width], n_vertices
            )
            combined_costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                n_vectors, -1
            )
            best = np.argsort(combined_costs, axis=1, kind="stable")[:, : self.n_probes]
            selected = np.take_along_axis(vertices, best % n_vertices, axis=1)
            buckets = mix_hashes(
                np.take_along_axis(buckets, best // n_vertices, axis=1),
                selected.astype(np.uint64),
            )
            costs = np.take_along_axis(combined_costs, best, axis=1)
        return buckets


def probes_home_bucket(
    query_probes: np.ndarray, target_probes: np.ndarray
) -> np.ndarray:
    """Return whether each query probes its target's home bucket. The last axis of both inputs is the probe rank."""
    return (query_probes == target_probes[..., :1]).any(axis=-1)


def _rotate_randomly(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a random rotation to the column vectors and return them as rows."""
    for signs in rng.choice(np.float32([-1, 1]), (3, len(columns), 1)):
        columns = hadamard(columns * signs)
    return np.ascontiguousarray(columns.T)


def _nearest_vertices(
    rotated: np.ndarray, n_vertices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest vertices and their costs (squared difference from the largest projection)."""
    projections = np.hstack([rotated, -rotated])
    rows = np.arange(len(rotated))
    vertices = np.empty((len(rows), n_vertices), np.int64)
    values = np.empty((len(rows), n_vertices))
    for rank in range(n_vertices):
        vertices[:, rank] = nearest = projections.argmax(axis=1)
        values[:, rank] = projections[rows, nearest]
        projections[rows, nearest] = -np.inf
    return vertices, (values[:, :1] - values) ** 2


def _max_hamming_distance(cosine: float, miss_rate: float) -> int:
    """Return the sketch distance exceeded by at most `miss_rate` of pairs at `cosine`. P(bit flip) = angle / pi."""
    p_flip = math.acos(cosine) / math.pi
    distances = range(SKETCH_BITS + 1)
    cdf = accumulate(
        math.comb(SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (SKETCH_BITS - n)
        for n in distances
    )
    return sum(probability < 1 - miss_rate for probability in cdf)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row losslessly by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
