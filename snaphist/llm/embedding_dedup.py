"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated, then hashed into LSH buckets (see `cross_polytope`). The first pass shuffles
sketches instead of full vectors. A bucket's *targets* are the vectors that have it as their home bucket, and its
*queries* are all vectors that probe it. Full vectors are joined in only where target and query sketches are close,
and cosine similarity is computed in double precision. Skewed buckets are split into tiles, never truncated.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from snaphist.llm.arrays import binary_array, flatten_binary, list_array, run_starts
from snaphist.llm.cross_polytope import (
    SKETCH_BITS,
    Hashing,
    rescale_vectors,
    probes_home_bucket,
)
from snaphist.llm.links import EDGE_SUMMARY_SCHEMA, summarize_edges, assign_components
from snaphist.operators.partitioning import attach, broadcast_if_small
from snaphist.storage.scratch import Workspace, materialize

TILE_SIZE = 2_048

_VALUES_PER_CALL = 2**17
_VALUES_PER_GROUP = 2**20
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": False}


def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept), linking vectors with cosine similarity of at least `threshold`.

    Pairs below the threshold are never linked. Pairs at it are found with probability `recall`, and more similar
    pairs with higher probability. `component_id` is the minimum id in the connected component; that vector is `kept`.

    Null, empty and zero vectors, and those containing null or non-finite values, have no links. Vectors of
    different dimensions are never linked. Rows with a null id are dropped. Rows with duplicate ids each produce
    an output row, and their neighbors belong to the same component.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    df = embeddings.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    is_valid = expr(
        "(forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)) IS TRUE"
    )
    digests = {
        "digest": xxhash64("embedding"),
        "second_digest": xxhash64(lit(1), "embedding"),
    }
    valid_vectors = df.filter(is_valid).withColumns(digests)
    unique_vectors = valid_vectors.groupBy(*digests).agg(
        F.min("vec_id").alias("leader"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    with Workspace(embeddings.sparkSession) as workspace:
        numbered = unique_vectors.withColumns(
            {"number": monotonically_increasing_id(), "dimension": size("embedding")}
        )
        unique_vectors = workspace.table(numbered, "vectors", _NO_DICTIONARY_OPTIONS)
        n_vectors, dimension = unique_vectors.agg(
            count("*"), F.max("dimension")
        ).first()
        lsh = Hashing.tuned(dimension or 1, n_vectors, threshold, recall, seed)
        hashed = workspace.table(
            _hash_vectors(unique_vectors, lsh), "hashed", _NO_DICTIONARY_OPTIONS
        )
        candidates = workspace.table(
            _filter_by_sketch(
                _assign_tiles(hashed, lsh, tile_side, workspace), lsh, n_vectors
            ),
            "seats",
        )
        workspace.discard(hashed)
        edge_summaries = workspace.table(
            _verify_candidates(candidates, unique_vectors, lsh, threshold), "links"
        )
        members = attach(
            valid_vectors, unique_vectors.drop("embedding"), list(digests), "inner"
        ).select("vec_id", "leader", "copies")
        members = members.union(
            df.filter(~is_valid).selectExpr(
                "vec_id", "vec_id AS leader", "1L AS copies"
            )
        )
        components = materialize(assign_components(members, edge_summaries), "classes")
    return components.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )


def _hash_vectors(unique_vectors: DataFrame, lsh: Hashing) -> DataFrame:
    """Return each vector's `number`, `sketch` and probed `buckets`, with the buckets ordered by hash table."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_VALUES_PER_CALL // lsh.n_axes, 1)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                for chunk, vectors in _group_by_dimension(
                    batch.slice(start, chunk_size)
                ):
                    sketches = lsh.sketches(vectors)
                    probes = lsh.probes(vectors)
                    offsets = np.arange(chunk.num_rows + 1)
                    sketch = binary_array(sketches.ravel(), offsets * sketches[0].size)
                    buckets = list_array(probes.ravel(), offsets * probes[0].size)
                    yield pa.record_batch(
                        {
                            "number": chunk["number"],
                            "sketch": sketch,
                            "buckets": buckets,
                        }
                    )

    vectors = unique_vectors.select("number", "embedding")
    return vectors.mapInArrow(
        hash_batches, "number long, sketch binary, buckets array<long>"
    )


def _assign_tiles(
    hashed: DataFrame, lsh: Hashing, tile_side: int, workspace: Workspace
) -> DataFrame:
    """Return (number, tile, side, probe, sketch), where `probe` indexes a vector's buckets across all tables.

    Skewed buckets are salted into strips of about `tile_side` rows. Each pair of strips forms a tile with sides
    -1 and 1, and each strip has a self-join tile with side 0. All other buckets consist of a single strip.
    """
    probes = hashed.selectExpr(
        "number", "sketch", "posexplode(buckets) AS (probe, bucket)"
    )
    skewed_buckets = (
        probes.groupBy("bucket")
        .agg(ceil(count("*") / tile_side).alias("n_strips"))
        .filter("n_strips > 1")
    )
    strips = (
        attach(
            probes,
            broadcast_if_small(workspace.table(skewed_buckets, "crowded")),
            ["bucket"],
        )
        .fillna(1, "n_strips")
        .withColumn("own", expr("pmod(xxhash64(number), n_strips)"))
        .withColumn("across", expr("explode(sequence(0, n_strips - 1))"))
    )
    tile_expr = "xxhash64(bucket, least(own, across), greatest(own, across)) AS tile"
    return strips.selectExpr(
        "number", tile_expr, "tinyint(sign(own - across)) AS side", "probe", "sketch"
    )


def _filter_by_sketch(
    assignments: DataFrame, lsh: Hashing, n_vectors: int
) -> DataFrame:
    """Keep tile assignments with a candidate within the maximum Hamming distance, and drop the sketch column."""
    n_words = SKETCH_BITS // 64

    def filter_group(group: pa.RecordBatch) -> list[pa.RecordBatch]:
        words = flatten_binary(group["sketch"], np.uint64)[0].reshape(-1, n_words).T
        has_candidate = np.zeros(group.num_rows, bool)
        for targets, queries in _iter_comparison_blocks(group, lsh):
            distances = np.zeros((len(targets), len(queries)), np.uint16)
            for word in words:
                distances += np.bitwise_count(word[targets, None] ^ word[queries])
            is_candidate = (distances <= lsh.most_flips) & (targets[:, None] != queries)
            has_candidate[targets] |= is_candidate.any(axis=1)
            has_candidate[queries] |= is_candidate.any(axis=0)
        return [group.drop_columns("sketch").filter(has_candidate)]

    n_values = n_vectors * lsh.n_tables * lsh.n_probes * n_words
    return _apply_to_tiles(
        assignments, n_values, filter_group, assignments.drop("sketch").schema.toDDL()
    )


def _verify_candidates(
    candidates: DataFrame, unique_vectors: DataFrame, lsh: Hashing, threshold: float
) -> DataFrame:
    """Verify candidates by exact cosine similarity and return edge summaries."""

    def verify_group(group: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [
            summary
            for subgroup in _group_by_dimension(group)
            for summary in _iter_edge_summaries(*subgroup, lsh, threshold)
        ]

    vectors = unique_vectors.select("number", "leader", "copies", "embedding")
    candidate_vectors = attach(
        broadcast_if_small(candidates), vectors, ["number"], "inner"
    )
    return _apply_to_tiles(
        candidate_vectors,
        candidates.count() * lsh.n_axes,
        verify_group,
        EDGE_SUMMARY_SCHEMA,
    )


def _apply_to_tiles(
    assignments: DataFrame,
    n_values: int,
    func: Callable[[pa.RecordBatch], list[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to groups of complete tiles, each sorted by tile. `n_values` determines the number of groups."""
    n_groups = max(
        n_values // _VALUES_PER_GROUP,
        4 * assignments.sparkSession.sparkContext.defaultParallelism,
    )

    def process_group(group: pa.Table) -> pa.Table:
        (sorted_batch,) = (
            group.drop_columns("group").sort_by("tile").combine_chunks().to_batches()
        )
        return pa.Table.from_batches(func(sorted_batch))

    return (
        assignments.withColumn("group", pmod("tile", lit(n_groups)))
        .groupBy("group")
        .applyInArrow(process_group, schema)
    )


def _iter_comparison_blocks(
    assignments: pa.RecordBatch, lsh: Hashing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded blocks of row indices: a chunk of a tile's targets and all queries on the opposite side."""
    tiles, sides, probes = (
        assignments[name].to_numpy() for name in ("tile", "side", "probe")
    )
    is_target = probes % lsh.n_probes == 0
    for start, end in pairwise([*run_starts(tiles).tolist(), len(tiles)]):
        for side in (-1, 1) if sides[start] else (0,):
            targets = start + np.flatnonzero(
                is_target[start:end] & (sides[start:end] == side)
            )
            queries = start + np.flatnonzero(sides[start:end] == -side)
            chunk_size = _VALUES_PER_CALL // (end - start) + 1
            for offset in range(0, len(targets), chunk_size):
                yield targets[offset : offset + chunk_size], queries


def _iter_edge_summaries(
    candidates: pa.RecordBatch, vectors: np.ndarray, lsh: Hashing, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edge summaries, counting each pair only in the first hash table where it collides.

    If both vectors probe each other's home bucket in that table, the pair is counted in that of the lower id.
    """
    ids = candidates["leader"].to_numpy()
    copies = candidates["copies"].to_numpy()
    tables = candidates["probe"].to_numpy() // lsh.n_probes
    probes = lsh.probes(vectors)
    for targets, queries in _iter_similar_pairs(
        candidates, rescale_vectors(vectors), lsh, threshold
    ):
        is_mutual = probes_home_bucket(
            probes[targets, tables[targets]], probes[queries, tables[targets]]
        )
        keep_mask = np.where(
            is_mutual, ids[targets] < ids[queries], ids[targets] != ids[queries]
        )
        for table in range(lsh.n_tables - 1):
            targets = targets[keep_mask]
            queries = queries[keep_mask]
            target_probes = probes[targets, table]
            query_probes = probes[queries, table]
            keep_mask = (tables[targets] <= table) | ~(
                probes_home_bucket(target_probes, query_probes)
                | probes_home_bucket(query_probes, target_probes)
            )
        yield summarize_edges(targets[keep_mask], queries[keep_mask], ids, copies)


def _iter_similar_pairs(
    candidates: pa.RecordBatch, vectors: np.ndarray, lsh: Hashing, threshold: float
) -> Iterator[np.ndarray]:
    """Yield one or more size-bounded (2, n) arrays of target and query indices that meet the cosine threshold."""
    norms = np.linalg.norm(vectors, axis=1)
    pairs, n_pairs = [np.empty((2, 0), np.int64)], 0
    for targets, queries in _iter_comparison_blocks(candidates, lsh):
        if n_pairs >= _VALUES_PER_GROUP:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
        similarities = (
            vectors[targets]
            @ vectors[queries].T
            / (norms[targets, None] * norms[queries])
        )
        rows, columns = np.nonzero(similarities >= threshold)
        pairs.append(np.stack([targets[rows], queries[columns]]))
        n_pairs += len(rows)
    yield np.hstack(pairs)


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by embedding dimension and yield each group with its embeddings as a matrix."""
    dimensions = pc.list_value_length(batch["embedding"])
    for dimension in dimensions.unique():
        group = batch.filter(pc.equal(dimensions, dimension))
        yield group, group["embedding"].flatten().to_numpy().reshape(group.num_rows, -1)
