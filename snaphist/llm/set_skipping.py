"""Exact Jaccard similarity join of two small groups of sets, with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", 2017.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from snaphist.llm.arrays import segment_ids, concat_ranges, run_starts


class SetGroup(NamedTuple):
    """Token sets: set i has `sizes[i]` tokens and shares `tokens[bounds[i] : bounds[i + 1]]` with other sets.

    Shared tokens are sorted in an order that puts rare tokens first. Unshared tokens implicitly precede them.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]


def find_similar_sets(
    probe: SetGroup, indexed: SetGroup, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and indexed set ids of pairs that meet `threshold`. A self-join returns each pair once."""
    candidates = _find_candidates(probe, indexed, threshold)
    if probe is indexed:
        candidates = np.triu(candidates, 1)
    if not candidates.any():
        return np.nonzero(candidates)
    overlaps = _count_overlaps(probe, indexed, np.flatnonzero(candidates.any(axis=1)))
    return np.nonzero(
        candidates
        & (overlaps >= _min_overlap(probe.sizes[:, None] + indexed.sizes, threshold))
    )


def _min_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _extract_prefixes(
    group: SetGroup, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set ids, tokens and positions for prefix filtering. Similar sets must share a prefix token."""
    n_shared = np.diff(group.bounds)
    lengths = np.maximum(
        n_shared + 1 + -group.sizes * threshold.numerator // threshold.denominator, 0
    )
    return (
        segment_ids(lengths),
        group.tokens[concat_ranges(group.bounds[:-1], lengths)],
        concat_ranges(group.sizes - n_shared, lengths),
    )


def _find_candidates(
    probe: SetGroup, indexed: SetGroup, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs that share a token early enough in both sets to still meet the threshold.

    Each token's posting list is split into blocks by set size, and each block is sorted by position. A probe
    scans only the blocks that pass the length filter, stopping at the first posting that fails the position filter.
    """
    num = threshold.numerator
    denom = threshold.denominator
    stride = int(indexed.sizes.max()) + 1
    set_ids, tokens, positions = _extract_prefixes(indexed, threshold)
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    block_keys = token_ids * stride + indexed.sizes[set_ids]
    order = np.lexsort((positions, block_keys))
    block_starts = run_starts(block_keys[order])
    blocks = block_keys[order][block_starts]
    postings = (
        segment_ids(np.diff(block_starts, append=len(order))) * stride
        + positions[order]
    )

    probe_ids, tokens, positions = _extract_prefixes(probe, threshold)
    in_index = np.isin(tokens, vocabulary)
    probe_ids = probe_ids[in_index]
    token_ids = np.searchsorted(vocabulary, tokens[in_index])
    positions = positions[in_index]
    sizes = probe.sizes[probe_ids]
    min_sizes = -(-sizes * num // denom)
    max_sizes = (sizes - positions) * (num + denom) // num - sizes
    first_blocks = np.searchsorted(
        blocks, token_ids * stride + np.minimum(min_sizes, stride)
    )
    n_blocks = np.maximum(
        np.searchsorted(blocks, token_ids * stride + np.minimum(max_sizes + 1, stride))
        - first_blocks,
        0,
    )

    scan_probe_ids = np.repeat(probe_ids, n_blocks)
    block_ids = concat_ranges(first_blocks, n_blocks)
    indexed_sizes = blocks[block_ids] % stride
    max_positions = indexed_sizes - _min_overlap(
        probe.sizes[scan_probe_ids] + indexed_sizes, threshold
    )
    n_postings = (
        np.searchsorted(postings, block_ids * stride + max_positions, "right")
        - block_starts[block_ids]
    )
    candidates = np.zeros((len(probe.sizes), len(indexed.sizes)), bool)
    candidates[
        np.repeat(scan_probe_ids, n_postings),
        set_ids[order][concat_ranges(block_starts[block_ids], n_postings)],
    ] = True
    return candidates


def _count_overlaps(
    probe: SetGroup, indexed: SetGroup, probe_ids: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each set in `probe_ids` with every indexed set.

    Only the first set, the pivot, is counted in full. The others are computed incrementally from its
    counts, adjusting for the few tokens added or removed relative to the pivot.
    """
    vocabulary, token_ids = np.unique(
        np.concatenate([probe.tokens, indexed.tokens]), return_inverse=True
    )
    membership = np.zeros((len(vocabulary), len(indexed.sizes)), bool)
    membership[token_ids[len(probe.tokens) :], segment_ids(np.diff(indexed.bounds))] = (
        True
    )
    encoded_probe = probe._replace(tokens=token_ids)
    pivot = encoded_probe.tokens_of(probe_ids[0])
    pivot_positions = np.full(len(vocabulary), -1)
    pivot_positions[pivot] = np.arange(len(pivot))

    overlaps = np.zeros((len(probe.sizes), len(indexed.sizes)), np.int64)
    overlaps[probe_ids] = membership[pivot].sum(axis=0)
    for set_id in probe_ids[1:]:
        tokens = encoded_probe.tokens_of(set_id)
        positions = pivot_positions[tokens]
        added = tokens[positions < 0]
        removed = np.delete(pivot, positions[positions >= 0])
        overlaps[set_id] += membership[added].sum(axis=0) - membership[removed].sum(
            axis=0
        )
    return overlaps
