"""Minimizer-based suffix sampling for exact duplicate substring detection.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position with the
lowest hash in its first two thirds. This depends only on the window's content, so identical windows have their
anchors at the same offset from the window start, called the *lead*. Two windows are therefore equal if and only
if their leads are equal and they match for that many bytes left of the anchor and for the remainder to its right.
Adjacent windows usually share an anchor, so only about three suffixes per window length need sorting.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snaphist.llm.arrays import (
    mix_hashes,
    segment_ids,
    concat_ranges,
    run_starts,
    sliding_uint64,
)
from snaphist.llm.blocks import Block
from snaphist.llm.suffix_runs import compute_lcp_array, argsort_rows

# `place` is a byte offset into the block's data. Windows with leads from `min_lead` to `max_lead` share the anchor.
ANCHOR_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("place", "<i4"), ("min_lead", "<i2"), ("max_lead", "<i2")]
)

_WINDOWS_PER_BATCH = 2**15
_LOW_32_MASK = np.uint64(2**32 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Keyed anchor records. A key hashes bytes common to all the anchor's windows, so equal windows share a key."""

    keys: np.ndarray
    records: np.ndarray


def count_anchor_offsets(length: int) -> int:
    return length - max(length // 3, 1) + 1


def find_anchors(block: Block, length: int) -> Anchors:
    """Find the anchors of all `length`-byte windows that don't cross a document boundary."""
    key_bytes = length - count_anchor_offsets(length) + 1
    words = sliding_uint64(block.data)
    n_windows = max(len(words) - length + 1, 0)
    positions, first_win = _find_minimizers(
        words, n_windows, count_anchor_offsets(length), key_bytes
    )
    last_win = np.append(first_win, n_windows)[1:] - 1
    doc_idx = np.searchsorted(block.bounds, positions, "right") - 1
    first_win, last_win = np.maximum(first_win, block.bounds[doc_idx]), np.minimum(
        last_win, block.bounds[doc_idx + 1] - length
    )
    positions, doc_idx, first_win, last_win = (
        arr[first_win <= last_win] for arr in (positions, doc_idx, first_win, last_win)
    )
    records = np.rec.fromarrays(
        [
            block.doc_ids[doc_idx],
            positions,
            positions - last_win,
            positions - first_win,
        ],
        ANCHOR_DTYPE,
    )
    return Anchors(_hash_substrings(words, positions, key_bytes), np.asarray(records))


def one_anchor_per_window(block: Block, records: np.ndarray, length: int) -> Anchors:
    """Expand `records` into one anchor at the start of each window, keyed by the hash of the full window."""
    n_windows = records["max_lead"].astype(np.int64) - records["min_lead"] + 1
    expanded = np.zeros(n_windows.sum(), ANCHOR_DTYPE)
    expanded["doc_id"] = records["doc_id"][segment_ids(n_windows)]
    expanded["place"] = concat_ranges(records["place"] - records["max_lead"], n_windows)
    return Anchors(
        _hash_substrings(sliding_uint64(block.data), expanded["place"], length),
        expanded,
    )


def extract_contexts(
    data: np.ndarray, records: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's suffix and reversed left context, zeroing bytes outside its windows."""
    padding = np.zeros(length, np.uint8)
    n_offsets = count_anchor_offsets(length)
    padded = np.concatenate([padding, data, padding])
    positions = records["place"].astype(np.int64) + length
    suffixes = sliding_window_view(padded, length)[positions]
    suffixes *= (
        np.arange(length, dtype=np.int16) < (length - records["min_lead"])[:, None]
    )
    left_contexts = sliding_window_view(padded, n_offsets)[positions - n_offsets][
        :, ::-1
    ]
    return suffixes, left_contexts * (
        np.arange(n_offsets, dtype=np.int16) < records["max_lead"][:, None]
    )


class DuplicateWindows(NamedTuple):
    """Per-anchor count of windows that duplicate an earlier occurrence, and the byte range they cover."""

    n_windows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_duplicate_windows(
    records: np.ndarray,
    block_ids: np.ndarray,
    lcps: np.ndarray,
    left_contexts: np.ndarray,
    length: int,
) -> DuplicateWindows:
    """Find duplicate windows among anchors sorted by suffix, given their longest common prefix array `lcps`."""
    n_anchors = len(records)
    corpus_rank = np.argsort(
        np.lexsort((records["place"], block_ids, records["doc_id"]))
    )
    left_order = argsort_rows(left_contexts)
    left_lcps = compute_lcp_array(left_contexts[left_order]).astype(np.int16)
    left_rank = np.argsort(left_order)
    lcps = lcps.astype(np.int16)
    min_leads = records["min_lead"].copy()
    max_leads = records["max_lead"].copy()
    n_windows, min_dup_lead, max_dup_lead = (
        np.zeros(n_anchors, np.int64) for _ in range(3)
    )
    for lead in range(int(max_leads.max(initial=-1)) + 1):
        active = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        if len(active) < 2:
            continue
        right_class = np.cumsum(lcps < length - lead, dtype=np.int32)[active].astype(
            np.int64
        )
        window_keys = (
            right_class << 32
            | np.cumsum(left_lcps < lead, dtype=np.int32)[left_rank[active]]
        )
        order = np.argsort(window_keys)
        active = active[order]
        starts = run_starts(window_keys[order])
        min_rank = np.repeat(
            np.minimum.reduceat(corpus_rank[active], starts),
            np.diff(starts, append=len(active)),
        )
        duplicates = active[corpus_rank[active] > min_rank]
        min_dup_lead[duplicates[n_windows[duplicates] == 0]] = lead
        max_dup_lead[duplicates] = lead
        n_windows[duplicates] += 1
    return DuplicateWindows(
        n_windows,
        records["place"] - max_dup_lead,
        records["place"] - min_dup_lead + length,
    )


def _find_minimizers(
    words: np.ndarray, n_windows: int, n_offsets: int, key_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer positions over `n_offsets` consecutive hashes, and the first window to select each."""
    positions = [np.zeros(0, np.int64)]
    first_win = [np.zeros(0, np.int64)]
    unused_bits = np.uint64(8 * max(8 - key_bytes, 0))
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, n_windows) + n_offsets - 1
        min_hashes = (
            words[start:end] << unused_bits >> unused_bits
        ) * _GOLDEN_RATIO & ~_LOW_32_MASK
        min_hashes |= np.arange(start, end, dtype=np.uint64)
        span = 1
        while span < n_offsets:
            step = min(span, n_offsets - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        change_idx = run_starts(min_hashes)
        positions.append((min_hashes[change_idx] & _LOW_32_MASK).astype(np.int64))
        first_win.append(change_idx + start)
    positions = np.concatenate(positions)
    first_win = np.concatenate(first_win)
    change_idx = run_starts(positions)
    return positions[change_idx], first_win[change_idx]


def _hash_substrings(
    words: np.ndarray, positions: np.ndarray, n_bytes: int
) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, n_bytes, 8):
        hashes = mix_hashes(
            hashes,
            words[positions + offset] << np.uint64(8 * max(offset + 8 - n_bytes, 0)),
        )
    return hashes
