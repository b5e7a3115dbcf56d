"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Count shingle frequencies across the corpus. Use them to sort each set rarest first and to prune
   documents with too many unique shingles to meet the threshold with any other document.
2. Deduplicate identical sets, then use MinHash to form small groups of similar sets (keyed by `family`).
3. Pair groups whose prefixes share a shingle (prefix filtering), so MinHash affects only cost, not results.
   Each group pair is a unit of work (see `set_skipping`), so even very large clusters are spread across tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    ceil,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    lit,
    size,
    transform,
)

from snaphist.llm.arrays import lengths_to_offsets
from snaphist.llm.blocks import BLOCK_BYTES, Block, BlockStore
from snaphist.llm.links import EDGE_SUMMARY_SCHEMA, summarize_edges, assign_components
from snaphist.llm.set_skipping import SetGroup, find_similar_sets
from snaphist.llm.shingles import ShingleSets, build_shingle_sets
from snaphist.operators.partitioning import attach, broadcast_if_small
from snaphist.storage.scratch import Workspace, materialize

SETS_PER_GROUP = 256

_TOKENS_PER_GROUP = 2**17
_WORDS_PER_BYTE = 1 / 6
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, min_hash long, tokens array<long>"
)
_LONG_ARRAY_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 2**20,
}


def jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    family_sets: int = SETS_PER_GROUP,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links), linking documents with Jaccard similarity >= `threshold`.

    Each document is the set of its `width`-word shingles, after splitting on ASCII whitespace and lowercasing
    A-Z. Shingles are compared by hash. `component_id` is the minimum id in the connected component.
    `family_sets` and `block_bytes` control the size of each unit of work and do not affect the result.

    Text shorter than `width` words yields one shingle. Null or blank text has no shingles and no links. Rows
    with a null id are dropped. Rows with duplicate ids each produce an output row, and their neighbors belong
    to the same component. Other input columns are not returned.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    with Workspace(docs.sparkSession) as workspace:
        blocks = BlockStore(docs, workspace, block_bytes)
        ordered_sets = blocks.with_frequencies(
            lambda block: build_shingle_sets(block.data, block.bounds, width),
            _WORDS_PER_BYTE,
            partial(_build_ordered_sets, threshold=threshold_ratio),
            _SETS_SCHEMA,
        )
        sets = workspace.table(ordered_sets, "sets", _LONG_ARRAY_PARQUET_OPTIONS)
        workspace.discard(blocks.table)
        groups = workspace.table(
            _group_by_min_hash(sets, family_sets, workspace),
            "families",
            _LONG_ARRAY_PARQUET_OPTIONS,
        )
        candidate_pairs = workspace.table(
            _find_candidate_group_pairs(groups, threshold_ratio), "meetings"
        )
        edge_summaries = workspace.table(
            _join_set_groups(groups, candidate_pairs, threshold_ratio), "links"
        )
        members = attach(sets, _deduplicate_sets(sets), ["digest"]).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(leader, doc_id) AS leader",
            "coalesce(copies, 1) AS copies",
        )
        return materialize(assign_components(members, edge_summaries), "classes")


def _build_ordered_sets(
    block: Block, sets: ShingleSets, levels: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Return one row per document. If it can match, `tokens` holds its shared shingles prefixed by frequency level."""
    sizes = np.diff(sets.bounds)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[sets.bounds])
    can_match = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    # Sets that cannot match use their document id as the digest to avoid join skew.
    digests = [doc_id.tobytes() for doc_id in block.doc_ids]
    min_hashes = [None] * len(sizes)
    tokens = [None] * len(sizes)
    for row in np.flatnonzero(can_match):
        doc_slice = slice(sets.bounds[row], sets.bounds[row + 1])
        is_shared = levels[doc_slice] > 0
        shared_hashes = (sets.keys[doc_slice][is_shared] >> np.uint64(7)).astype(
            np.int64
        )
        digests[row] = xxhash.xxh3_128_digest(sets.keys[doc_slice])
        min_hashes[row] = int(shared_hashes[0] ^ shared_hashes[-1])
        tokens[row] = np.sort(
            levels[doc_slice][is_shared].astype(np.int64) << 57 | shared_hashes
        )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "min_hash": pa.array(min_hashes, pa.int64()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
        }
    )


def _deduplicate_sets(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per distinct set that can match, keeping `extra_cols`, which must be equal across duplicates."""
    return (
        sets.filter("min_hash IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("leader"),
            count("*").alias("copies"),
            *(first(c).alias(c) for c in extra_cols),
        )
    )


def _group_by_min_hash(
    sets: DataFrame, family_sets: int, workspace: Workspace
) -> DataFrame:
    """Group sets by MinHash into (family, members) rows, salting skewed keys to limit group size."""
    n_groups = ceil(
        greatest(count("*") / family_sets, F.sum("n_shingles") / _TOKENS_PER_GROUP)
    )
    skewed_keys = (
        _deduplicate_sets(sets, "min_hash", "n_shingles")
        .groupBy("min_hash")
        .agg(n_groups.alias("n_families"))
    )
    skewed_keys = broadcast_if_small(
        workspace.table(skewed_keys.filter("n_families > 1"), "crowded")
    )
    unique_sets = attach(
        _deduplicate_sets(sets, "min_hash", "n_shingles", "tokens"),
        skewed_keys,
        ["min_hash"],
    )
    group_key = expr(
        "xxhash64(min_hash, pmod(xxhash64(digest), coalesce(n_families, 1))) AS family"
    )
    return unique_sets.groupBy(group_key).agg(
        expr("collect_list(struct(leader, copies, n_shingles, tokens)) AS members")
    )


def _find_candidate_group_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (family, other) group pairs that may contain similar sets, using prefix and length filtering.

    The smaller of two similar sets must share a larger fraction of its tokens, so it uses a shorter prefix.
    """

    def build_prefix_index(overlap_ratio: Fraction) -> DataFrame:
        def get_prefix(member: Column) -> Column:
            min_overlap = floor(
                (
                    member["n_shingles"] * overlap_ratio.numerator
                    + overlap_ratio.denominator
                    - 1
                )
                / overlap_ratio.denominator
            )
            return F.slice(
                member["tokens"],
                1,
                greatest(size(member["tokens"]) - min_overlap + 1, lit(0)).cast("int"),
            )

        tokens = explode(
            array_distinct(flatten(transform("members", get_prefix)))
        ).alias("token")
        size_bounds = array_min("members.n_shingles").alias("smallest"), array_max(
            "members.n_shingles"
        ).alias("largest")
        return groups.select("family", "members", *size_bounds).select(
            "family", "smallest", "largest", tokens
        )

    short_prefix_index = build_prefix_index(2 * threshold / (1 + threshold)).toDF(
        "other", "other_smallest", "other_largest", "token"
    )
    length_filter = expr(
        f"family != other AND other_smallest <= largest"
        f" AND other_largest * {threshold.denominator} >= smallest * {threshold.numerator}"
    )
    candidate_pairs = attach(
        build_prefix_index(threshold),
        short_prefix_index,
        ["token"],
        "inner",
        length_filter,
    )
    return candidate_pairs.selectExpr(
        "least(family, other) AS family", "greatest(family, other) AS other"
    ).distinct()


def _join_set_groups(
    groups: DataFrame, candidate_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["members"], batch["others"], strict=True)
            yield pa.concat_batches(
                [
                    _compare_set_groups(left.values, right.values, threshold)
                    for left, right in pairs
                ]
            )

    candidate_pairs = broadcast_if_small(candidate_pairs)
    left_groups = attach(groups, candidate_pairs, ["family"], "inner")
    right_groups = attach(
        groups.toDF("other", "others"), candidate_pairs, ["other"], "inner"
    )
    group_pairs = left_groups.join(right_groups, ["family", "other"]).unionByName(
        groups, allowMissingColumns=True
    )
    return group_pairs.select("members", "others").mapInArrow(
        compare_pairs, EDGE_SUMMARY_SCHEMA
    )


def _compare_set_groups(
    members: pa.StructArray, other_members: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    """Summarize the edges between two groups, or within one group if `other_members` is None."""
    group = _to_set_group(members)
    if other_members is None:
        left, right = find_similar_sets(group, group, threshold)
    else:
        left, right = find_similar_sets(group, _to_set_group(other_members), threshold)
        right = right + len(members)
        members = pa.concat_arrays([members, other_members])
    return summarize_edges(
        left,
        right,
        members.field("leader").to_numpy(),
        members.field("copies").to_numpy(),
    )


def _to_set_group(members: pa.StructArray) -> SetGroup:
    tokens = members.field("tokens")
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return SetGroup(
        members.field("n_shingles").to_numpy(), tokens.flatten().to_numpy(), offsets
    )
