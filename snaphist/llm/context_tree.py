"""A static byte-level prediction by partial matching (PPM) model, with escape method C and exclusion.

Each n-gram packs a byte and its `order` preceding bytes into one integer, with the predicted byte least
significant. Documents are left-padded with 0xFF, which never occurs in UTF-8.
"""

from collections.abc import Iterator

import numpy as np

from snaphist.llm.arrays import segment_ids, run_starts, sliding_uint64

MAX_ORDER = 6

_START_PADDING_BYTE = 0xFF
_NGRAMS_PER_BATCH = 2**21

# A tree level holds all contexts of one length, stored as plain arrays so any worker can unpickle it.
Level = dict[str, np.ndarray]


def iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and document index of every byte, in batches. `offsets` delimits the documents."""
    words = sliding_uint64(
        np.insert(data, np.repeat(offsets[:-1], order), _START_PADDING_BYTE)
    )
    for start in range(0, len(data), _NGRAMS_PER_BATCH):
        end = min(start + _NGRAMS_PER_BATCH, len(data))
        doc_idx = segment_ids(np.diff(np.clip(offsets, start, end)))
        ngrams = words[np.arange(start, end) + doc_idx * order].byteswap() >> np.uint64(
            8 * (7 - order)
        )
        yield ngrams.view(np.int64), doc_idx


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Build one level per context length from 0 to `order`, given the highest-order n-gram counts."""
    levels: list[Level] = []
    for depth in range(order + 1):
        distinct, inverse_idx = np.unique(
            _last_bytes(ngrams, depth + 1), return_inverse=True
        )
        ngram_counts = np.bincount(inverse_idx, counts)
        context_starts = run_starts(distinct >> 8)
        level = {
            "grams": distinct,
            "counts": ngram_counts,
            "contexts": distinct[context_starts] >> 8,
            "totals": np.add.reduceat(ngram_counts, context_starts),
            "escapes": np.diff(context_starts, append=len(distinct)),
        }
        # After an escape, bytes seen in this context are excluded from the next lower-order context.
        backoff_counts = np.ones(len(distinct))
        if levels:
            backoff_counts = levels[-1]["counts"][
                np.searchsorted(levels[-1]["grams"], _last_bytes(distinct, depth))
            ]
        levels.append(
            level | {"excluded": np.add.reduceat(backoff_counts, context_starts)}
        )
    return levels


def compute_code_lengths(levels: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Compute the bits to encode each n-gram's last byte, backing off from the longest known context to a match."""
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams))
    is_pending = np.ones(len(ngrams), bool)
    for depth, level in reversed(list(enumerate(levels))):
        indices = np.flatnonzero(is_pending)
        context_idx, is_known = _search_sorted(
            level["contexts"], _last_bytes(ngrams[indices], depth + 1) >> 8
        )
        indices = indices[is_known]
        context_idx = context_idx[is_known]
        ngram_idx, is_match = _search_sorted(
            level["grams"], _last_bytes(ngrams[indices], depth + 1)
        )
        escapes = level["escapes"][context_idx]
        weight = np.where(is_match, level["counts"][ngram_idx], escapes)
        bits[indices] += np.log2(
            (level["totals"][context_idx] - excluded[indices] + escapes) / weight
        )
        excluded[indices] = level["excluded"][context_idx]
        is_pending[indices[is_match]] = False
    bits[is_pending] += np.log2(256 - excluded[is_pending])
    return bits


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
