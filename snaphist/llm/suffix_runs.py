"""Front coding and LCP-aware k-way merging for sorted runs of fixed-length byte strings.

LCP is the length of the longest common prefix of a string and its predecessor. The merge uses
the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting", 2017.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Sorted, front-coded strings: `lcps` holds each string's LCP, and `tails` concatenates the remaining bytes."""

    lcps: np.ndarray
    tails: bytes


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the LCP of each row of a byte matrix, with 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(strings: np.ndarray) -> Run:
    lcps = compute_lcp_array(strings)
    return Run(lcps, strings[np.arange(strings.shape[1]) >= lcps[:, None]].tobytes())


def merge(runs: Sequence[Run], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs. Return the sort order as indices into the concatenated runs, and the LCPs in that order.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. On the path to the
    root, both candidates' LCPs are therefore relative to the last output string. The longer LCP wins without
    a string comparison. On a tie, only the bytes after the common prefix are compared.
    """
    n_leaves = 1 << (len(runs) - 1).bit_length()
    readers = [_decode_run(run, width) for run in runs] + [iter(())] * (
        n_leaves - len(runs)
    )
    next_indices = np.cumsum([0, *(len(run.lcps) for run in runs)]).tolist()
    heads: list[bytes] = [b""] * n_leaves
    losers: list[int | None] = [None] * n_leaves
    loser_lcps = [0] * n_leaves
    sentinel = (b"", -1)

    def advance(run: int) -> tuple[int, int]:
        """Read a run's next string and replay the tournament up to the root or the first empty node."""
        heads[run], lcp = next(readers[run], sentinel)
        node = (n_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp and 0 <= lcp < width:
                tail = int.from_bytes(heads[run][lcp:])
                other_tail = int.from_bytes(heads[other_run][lcp:])
                loser_lcps[node] = width - ((tail ^ other_tail).bit_length() + 7 >> 3)
                if other_tail < tail:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for leaf in range(n_leaves):
        winner, lcp = advance(leaf)
    order, lcps = [], []
    while lcp >= 0:
        order.append(next_indices[winner])
        lcps.append(lcp)
        next_indices[winner] += 1
        winner, lcp = advance(winner)
    return np.array(order, np.int64), np.array(lcps, np.int64)


def _decode_run(run: Run, width: int) -> Iterator[tuple[bytes, int]]:
    string, start, tails = b"", 0, run.tails
    for lcp in run.lcps.tolist():
        end = start + width - lcp
        string = string[:lcp] + tails[start:end]
        start = end
        yield string, lcp
