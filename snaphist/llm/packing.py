"""Pack tokenized documents into as few training sequences as possible, using minimum bin slack.

The packing plan depends only on the number of chunks of each length. That histogram has at most one
row per token of sequence capacity, so a single plan covers the whole corpus, regardless of its size.
Chunks are then given row numbers in length order and assigned to the slot with the matching number.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from snaphist.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    flatten_binary,
    segment_ids,
    concat_ranges,
)
from snaphist.llm.tokenizing import SLICE_BYTES, WordEncoder, sanitize_texts
from snaphist.operators.partitioning import with_global_row_number
from snaphist.session import create_small_df
from snaphist.storage.scratch import Workspace

SEQUENCE_TOKENS = 4096

_SLOTS_SCHEMA = "length long, first_number long, n_pieces long, per_sequence long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks if it exceeds `capacity`.

    Returns only (doc_id, piece, start, length, ids), with the token ids packed as binary. The tokenizer
    file must be compatible with `WordEncoder`. Null or empty text yields one chunk containing only
    `end_id`. Each row is chunked independently, regardless of its id.
    """
    encoder = WordEncoder(docs.sparkSession, Path(tokenizer_path).read_text("utf-8"))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            token_ids, offsets = encoder.encode(*flatten_binary(batch["text"]))
            n_tokens = np.diff(offsets) + 1
            n_chunks = -(-n_tokens // capacity)
            row_index = segment_ids(n_chunks)
            chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            length = np.minimum(n_tokens[row_index] - chunk_index * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * capacity,
                    "length": length,
                    "ids": binary_array(
                        np.insert(token_ids, offsets[1:], end_id),
                        lengths_to_offsets(length),
                    ),
                }
            )

    return sanitize_texts(docs).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Chunks of equal length are ordered by `doc_id` and `piece`, so the result doesn't depend on
    partitioning. Duplicate rows are packed separately. Every `length` must be between 1 and `capacity`.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    with Workspace(spark) as workspace:
        staged = workspace.table(
            chunks.select("length", struct("*").alias("row")), "pieces"
        )
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(staged.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        numbered = with_global_row_number(
            staged, ["length", "row.doc_id", "row.piece"], "number"
        )
    slots = create_small_df(
        spark,
        _iter_slots(plan_sequences(histogram, capacity), histogram),
        _SLOTS_SCHEMA,
    )
    assigned = numbered.join(broadcast(slots), "length").filter(
        "number - first_number BETWEEN 0 AND n_pieces - 1"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - first_number) DIV per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed chunks into one (sequence_id, doc_ids, offsets, ids) row per sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (counts of chunk lengths) and the number of sequences that use each.

    A pattern combines the longest remaining chunk with the subset that best fills the rest of the sequence
    (Fleszar and Hindi, 2002). It stays the best fit while its chunks are available, so it is reused as often
    as possible. Each pattern at least halves the remaining count of one length, which bounds the pattern count.
    """
    remaining = Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter(
            [longest, *solve_subset_sum(lengths, remaining, capacity - longest)]
        )
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_sequences


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], max_sum: int
) -> list[int]:
    """Return the available chunk lengths with the largest sum up to `max_sum`. `lengths` must be sorted ascending.

    Bit s of `reachable_sums` is set if some subset sums to s. Longer chunks are tried first and the search
    stops at an exact fit, which leaves the short chunks to fill gaps in later sequences.
    """
    reachable_sums, mask = 1, (2 << max_sum) - 1
    steps = []
    for index in reversed(range(bisect_right(lengths, max_sum))):
        length = lengths[index]
        for _ in range(min(counts[length], max_sum // length)):
            next_sums = (reachable_sums | reachable_sums << length) & mask
            if next_sums == reachable_sums:
                break
            steps.append((length, reachable_sums))
            reachable_sums = next_sums
        if reachable_sums >> max_sum:
            break
    selected = []
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> remaining_sum & 1:
            selected.append(length)
            remaining_sum -= length
    return selected


def _iter_slots(
    plan: Iterator[tuple[Counter, int]], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk row numbers assigned to each length in each packing pattern."""
    lengths = sorted(histogram)
    first_row_numbers = (
        lengths_to_offsets([histogram[length] for length in lengths])[:-1] + 1
    )
    next_row_number = dict(zip(lengths, first_row_numbers.tolist(), strict=True))
    first_sequence = 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, next_row_number[
                length
            ], count * n_sequences, count, first_sequence, offset
            next_row_number[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
