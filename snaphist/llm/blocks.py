"""Compressed document blocks, and corpus-wide frequency counts of the hashes extracted from them.

Shuffling one row per word or byte is too expensive. Instead, each block sends its distinct hashes to
the aggregation buckets as packed arrays and receives one byte per hash in response. This also limits
skew: a hash that appears in every document adds only one entry per block to its bucket.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from snaphist.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    flatten_binary,
    run_starts,
)
from snaphist.llm.expressions import text_or_empty, total
from snaphist.session import create_small_df
from snaphist.storage.scratch import Workspace

BLOCK_BYTES = 4 * 2**20

_BLOCKS_PER_TASK = 4
_KEYS_PER_BUCKET = 2_000_000
_FREQUENCY_RESPONSE_SCHEMA = "block int, bucket int, levels binary"
_LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class Block(NamedTuple):
    """A batch of documents. Document i has ID `doc_ids[i]` and UTF-8 bytes `data[bounds[i] : bounds[i + 1]]`."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


class HasKeys(Protocol):
    keys: np.ndarray


Drawn = TypeVar("Drawn", bound=HasKeys)


class BlockStore:
    """Blocks of documents with a non-null ID, materialized so that a retried task reads the same block."""

    def __init__(
        self, docs_df: DataFrame, workspace: Workspace, block_bytes: int = BLOCK_BYTES
    ) -> None:
        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", block_bytes):
                data, offsets = flatten_binary(batch["text"])
                ids = batch["doc_id"].to_numpy()
                content = zstandard.compress(data.tobytes(), 1)
                yield pa.record_batch(
                    {
                        "doc_ids": [ids],
                        "lengths": [np.diff(offsets)],
                        "content": [content],
                    }
                )

        texts_df = docs_df.select(
            col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().cast("binary").alias("text"),
        )
        df = texts_df.dropna().mapInArrow(
            compress, "doc_ids array<long>, lengths array<long>, content binary"
        )
        df = df.selectExpr(
            "*",
            "spark_partition_id() AS part",
            f"monotonically_increasing_id() % {2**33} AS row",
        )
        self.table = workspace.table(df, "blocks", _LARGE_ROW_PARQUET_OPTIONS)
        sizes = (
            self.table.groupBy("part")
            .agg(count("*"), F.sum(total(col("lengths"))))
            .collect()
        )
        *start_ids, self._n_blocks = lengths_to_offsets(
            [n_blocks for _, n_blocks, _ in sizes]
        ).tolist()
        self.n_bytes = sum(n_bytes for _, _, n_bytes in sizes)
        # Assign contiguous block IDs using a lookup table with one row per input partition.
        offsets_df = create_small_df(
            docs_df.sparkSession,
            zip([row.part for row in sizes], start_ids),
            "part int, first int",
        )
        joined_df = self.table.join(broadcast(offsets_df), "part")
        self._rows = joined_df.selectExpr(
            "int(first + row) AS block", "doc_ids", "lengths", "content"
        )

    def n_buckets(self, items_per_byte: float, items_per_bucket: int) -> int:
        shuffle_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return max(
            shuffle_partitions, round(self.n_bytes * items_per_byte / items_per_bucket)
        )

    def receive(
        self,
        messages_df: DataFrame,
        process: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with `messages_df` on the `block` column and apply `process` to each group."""

        def process_cogroup(block_row: pa.Table, messages: pa.Table) -> pa.Table:
            return process(_deserialize_block(block_row), messages)

        parallelism = messages_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(self._n_blocks, 2 * parallelism), self._n_blocks // _BLOCKS_PER_TASK, 1
        )
        grouped_blocks, grouped_messages = (
            group_round_robin(df, "block", n_tasks) for df in (self._rows, messages_df)
        )
        return grouped_blocks.cogroup(grouped_messages).applyInArrow(
            process_cogroup, schema
        )

    def with_frequencies(
        self,
        extract_keys: Callable[[Block], Drawn],
        keys_per_byte: float,
        process: Callable[[Block, Drawn, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `process` with each block, its `extract_keys` result and the frequency *level* of each 64-bit key.

        A key at level n occurs at most 2^n times in the corpus, so level 0 guarantees uniqueness. Keys are
        truncated for counting, so rare collisions can inflate a level, but equal keys always get the same level.
        """
        n_buckets = self.n_buckets(keys_per_byte, _KEYS_PER_BUCKET)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    block = _deserialize_block(batch.slice(row_idx, 1))
                    yield _build_frequency_requests(
                        block.number,
                        _to_bucketed_keys(extract_keys(block).keys, n_buckets),
                    )

        def process_responses(block: Block, responses: pa.Table) -> pa.Table:
            extracted = extract_keys(block)
            _, inverse_idx = np.unique(
                _to_bucketed_keys(extracted.keys, n_buckets), return_inverse=True
            )
            return process(
                block,
                extracted,
                flatten_binary(responses.sort_by("bucket")["levels"])[0][inverse_idx],
            )

        requests_df = self._rows.mapInArrow(
            build_requests, "block int, bucket int, cells binary, counts binary"
        )
        responses_df = group_round_robin(requests_df, "bucket", n_buckets).applyInArrow(
            _compute_frequency_responses, _FREQUENCY_RESPONSE_SCHEMA
        )
        return self.receive(responses_df, process_responses, schema)


def group_round_robin(df: DataFrame, key_col: str, n_tasks: int) -> GroupedData:
    """Group by an int column, assigning keys to partitions round-robin for less skew than hash partitioning."""
    return df.repartitionById(n_tasks, key_col).groupBy(key_col)


def _deserialize_block(row: pa.Table | pa.RecordBatch) -> Block:
    data = np.frombuffer(zstandard.decompress(row["content"][0].as_py()), np.uint8)
    doc_ids, lengths = (
        row[name][0].values.to_numpy() for name in ("doc_ids", "lengths")
    )
    return Block(row["block"][0].as_py(), doc_ids, data, lengths_to_offsets(lengths))


def _to_bucketed_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each key with its bucket ID, keeping the low 32 bits."""
    shift = np.uint64(32)
    return (
        (keys >> shift) * np.uint64(n_buckets)
    ) >> shift << shift | keys & np.uint64(2**32 - 1)


def _build_frequency_requests(
    block_id: int, bucketed_keys: np.ndarray
) -> pa.RecordBatch:
    distinct_keys, counts = np.unique(bucketed_keys, return_counts=True)
    buckets = (distinct_keys >> np.uint64(32)).astype(np.int32)
    offsets = np.append(run_starts(buckets), len(buckets))
    return pa.record_batch(
        {
            "block": np.full(len(offsets) - 1, block_id, np.int32),
            "bucket": buckets[offsets[:-1]],
            "cells": binary_array(distinct_keys.astype(np.uint32), offsets),
            "counts": binary_array(
                np.minimum(counts, 2**16 - 1).astype(np.uint16), offsets
            ),
        }
    )


def _compute_frequency_responses(questions: pa.Table) -> pa.Table:
    keys, offsets = flatten_binary(questions["cells"], np.uint32)
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    totals = np.add.reduceat(
        flatten_binary(questions["counts"], np.uint16)[0][order],
        group_starts,
        dtype=np.float32,
    )
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(
        np.ceil(np.log2(totals)).astype(np.uint8),
        np.diff(group_starts, append=len(keys)),
    )
    return questions.select(["block", "bucket"]).append_column(
        "levels", binary_array(levels, offsets)
    )
