"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each block selects enough suffixes to find all duplicates (see `anchors`). Their prefixes are
   counted across the corpus, and suffixes with a unique prefix skip the sort.
2. Each block sorts its remaining suffixes, resolves local duplicates, and shuffles the rest to buckets as
   front-coded runs. A bucket thus receives one suffix per block for a passage, however often it occurs there.
3. Each bucket merges its runs into a suffix array with LCPs (see `suffix_runs`), scans it for duplicates,
   and sends each block the byte spans to remove.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from snaphist.llm import anchors
from snaphist.llm.anchors import ANCHOR_DTYPE, Anchors
from snaphist.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    list_array,
    run_starts,
)
from snaphist.llm.blocks import BLOCK_BYTES, Block, BlockStore, group_round_robin
from snaphist.llm.suffix_runs import (
    Run,
    compute_lcp_array,
    front_encode,
    merge,
    argsort_rows,
)
from snaphist.storage.scratch import Workspace

# Suffix bytes per local sort batch, and per bucket in the worst case where no suffix is unique.
_SORTED_BYTES = 6 * 2**20
_BUCKET_BYTES = 24 * 2**20

_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.int32(), "payload": pa.binary()}
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    crowded_above: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings of `length` bytes from each text. Return (doc_id, n_bytes, spans, kept, text).

    A substring is a duplicate if it also occurs under a lower id or at an earlier offset in the same text.
    Substrings never cross texts. `spans` holds the maximal byte ranges removed, with exclusive ends.
    `kept` holds the remaining bytes, and `text` has U+FFFD wherever a removal split a character.

    To handle skew, suffixes whose prefix occurs more than `crowded_above` times (by default half a bucket)
    are partitioned by window. `crowded_above` and `block_bytes` affect task size only, not the result.

    Null text is treated as empty. Rows with a null id are dropped. Rows with the same id each get a result,
    but which one counts as earlier is nondeterministic. Other columns are not returned.
    """
    if not 1 <= length < 2**15:
        raise ValueError("the length must be from 1 to 32,767")
    anchors_per_byte = 2 / (anchors.count_anchor_offsets(length) + 1)
    # Leave the workspace open, since the returned DataFrame reads the blocks from it.
    blocks = BlockStore(docs, Workspace(docs.sparkSession), block_bytes)
    n_buckets = blocks.n_buckets(anchors_per_byte, _BUCKET_BYTES // length)
    crowded_level = math.log2(
        crowded_above or max(blocks.n_bytes * anchors_per_byte / n_buckets / 2, 2**12)
    )
    build_runs = partial(
        _build_sorted_runs,
        length=length,
        n_buckets=n_buckets,
        crowded_level=crowded_level,
    )

    def merge_runs(messages: pa.Table) -> pa.Table:
        return _find_duplicate_spans(messages, length)

    runs_df = blocks.with_frequencies(
        partial(anchors.find_anchors, length=length),
        anchors_per_byte,
        build_runs,
        "bucket int, block int, payload binary",
    )
    spans_df = group_round_robin(runs_df, "bucket", n_buckets).applyInArrow(
        merge_runs, "block int, payload binary"
    )
    return blocks.receive(spans_df, _remove_spans, _RESULT_SCHEMA).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _build_sorted_runs(
    block: Block,
    found: Anchors,
    levels: np.ndarray,
    length: int,
    n_buckets: int,
    crowded_level: float,
) -> pa.Table:
    """Build a block's sorted runs by bucket. Locally resolved spans go to a negative bucket unique to the block."""
    is_hot_key = levels > crowded_level
    is_regular = (levels > 0) & ~is_hot_key
    window_anchors = anchors.one_anchor_per_window(
        block, found.records[is_hot_key], length
    )
    keys = np.concatenate([found.keys[is_regular], window_anchors.keys])
    records = np.concatenate([found.records[is_regular], window_anchors.records])
    buckets = (keys % np.uint64(n_buckets)).astype(np.int64)
    messages, batch_size = [], _SORTED_BYTES // length
    for start in range(0, len(records), batch_size):
        batch = slice(start, start + batch_size)
        for bucket, payload in _sort_locally(
            block, records[batch], buckets[batch], length
        ):
            messages.append(
                {"bucket": bucket, "block": block.number, "payload": payload}
            )
    return pa.Table.from_pylist(messages, _SHUFFLE_SCHEMA)


def _sort_locally(
    block: Block, records: np.ndarray, buckets: np.ndarray, length: int
) -> Iterator[tuple[int, bytes]]:
    suffixes, left_contexts = anchors.extract_contexts(block.data, records, length)
    order = argsort_rows(suffixes)
    records = records[order]
    buckets = buckets[order]
    suffixes = suffixes[order]
    left_contexts = left_contexts[order]
    duplicates = anchors.find_duplicate_windows(
        records,
        np.zeros(len(records)),
        compute_lcp_array(suffixes),
        left_contexts,
        length,
    )
    has_duplicates = duplicates.n_windows > 0
    yield -1 - block.number, _merge_intervals(
        duplicates.starts[has_duplicates], duplicates.ends[has_duplicates]
    ).tobytes()

    unresolved = np.flatnonzero(
        duplicates.n_windows <= records["max_lead"] - records["min_lead"]
    )
    unresolved = unresolved[np.argsort(buckets[unresolved], kind="stable")]
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise([*run_starts(buckets[unresolved]), len(unresolved)]):
        indices = unresolved[start:end]
        run = front_encode(suffixes[indices])
        sections = [
            np.int64(len(indices)),
            records[indices],
            run.lcps.astype("<i2"),
            left_contexts[indices],
        ]
        yield int(buckets[indices[0]]), compressor.compress(
            b"".join([*(section.tobytes() for section in sections), run.tails])
        )


def _deserialize_run(payload: bytes, length: int) -> tuple[np.ndarray, np.ndarray, Run]:
    """Deserialize a `_sort_locally` payload into its anchors, their preceding bytes and the front-coded run."""
    content = zstandard.decompress(payload)
    context_width = anchors.count_anchor_offsets(length)
    n_anchors = int(np.frombuffer(content, np.int64, 1)[0])
    lcps_offset, contexts_offset, tails_offset = 8 + n_anchors * np.cumsum(
        [ANCHOR_DTYPE.itemsize, 2, context_width]
    )
    left_contexts = np.frombuffer(
        content, np.uint8, n_anchors * context_width, contexts_offset
    ).reshape(n_anchors, context_width)
    run = Run(
        np.frombuffer(content, "<i2", n_anchors, lcps_offset), content[tails_offset:]
    )
    return np.frombuffer(content, ANCHOR_DTYPE, n_anchors, 8), left_contexts, run


def _find_duplicate_spans(messages: pa.Table, length: int) -> pa.Table:
    """Merge a bucket's runs into a suffix array and return the duplicate spans as (block, payload) rows."""
    if messages["bucket"][0].as_py() < 0:
        return messages.drop_columns("bucket")
    records, left_contexts, runs = zip(
        *(_deserialize_run(payload.as_py(), length) for payload in messages["payload"]),
        strict=True
    )
    order, lcps = merge(runs, length)
    block_ids = np.repeat(
        messages["block"].to_numpy(), [len(run.lcps) for run in runs]
    )[order]
    records = np.concatenate(records)[order]
    left_contexts = np.concatenate(left_contexts)[order]
    duplicates = anchors.find_duplicate_windows(
        records, block_ids, lcps, left_contexts, length
    )
    dup_indices = np.flatnonzero(duplicates.n_windows)
    dup_indices = dup_indices[np.argsort(block_ids[dup_indices])]
    block_starts = run_starts(block_ids[dup_indices])
    spans = (
        np.column_stack([duplicates.starts[dup_indices], duplicates.ends[dup_indices]])
        .astype(np.int32)
        .ravel()
    )
    payloads = binary_array(spans, 2 * np.append(block_starts, len(dup_indices)))
    return pa.table(
        {"block": block_ids[dup_indices[block_starts]], "payload": payloads}
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray | None = None
) -> np.ndarray:
    """Merge overlapping spans into (start, end) rows. Adjacent spans merge only if known to be in the same text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    split_adjacent = True if text_starts is None else np.isin(starts[1:], text_starts)
    is_boundary[1:-1] = starts[1:] + split_adjacent > max_ends[:-1]
    return np.column_stack(
        [starts[is_boundary[:-1]], max_ends[is_boundary[1:]]]
    ).astype(np.int32)


def _remove_spans(block: Block, messages: pa.Table) -> pa.Table:
    spans = _merge_intervals(
        *flatten_binary(messages["payload"], np.int32)[0].reshape(-1, 2).T, block.bounds
    ).astype(np.int64)
    starts, ends = spans.T
    segment_lengths = np.diff(spans.ravel(), prepend=0, append=len(block.data))
    kept_bytes = block.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_bounds = np.searchsorted(starts, block.bounds)
    text_starts = np.repeat(block.bounds[:-1], np.diff(span_bounds))
    relative_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "spans": list_array(relative_spans, span_bounds),
            "kept": binary_array(
                kept_bytes,
                block.bounds - lengths_to_offsets(ends - starts)[span_bounds],
            ),
        }
    )
