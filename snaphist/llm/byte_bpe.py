"""Byte-level byte-pair encoding (BPE) with character offsets and lossless decoding.

The `tokenizers` library works on characters, so each byte is mapped to a printable one, and decoding
inverts that mapping. A token may hold only part of a character, so token bytes are concatenated before
UTF-8 decoding. Rows are processed independently, with no shuffle.
"""

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from snaphist.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    flatten_binary,
)
from snaphist.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    SLICE_BYTES,
    WordEncoder,
    is_utf8_char_start,
    sanitize_texts,
)

# Pre-tokenization pattern: merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary, starts binary, ends binary"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    unused_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(unused_chars)
        for byte in range(256)
    ]


def tokenizer_from_ranks(path: str) -> Tokenizer:
    """Build a tokenizer from a file with one base64-encoded token and its rank per line.

    Rank-based BPE merges any adjacent pair that forms a token, lowest rank first, so every split of
    a token into two other tokens becomes a merge rule.
    """
    byte_to_char = dict(enumerate(bytes_to_unicode()))
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_idx], token[split_idx:])
        for token in sorted(ranks, key=ranks.get)
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([splitter, byte_level])
    return tokenizer


class ByteBpe:
    """BPE encoder and decoder built from a ranks file, which only the driver needs to read.

    Token IDs and offsets are packed as binary (see `tokenizing`). Each row is processed in full and independently,
    regardless of its `doc_id`. Other input columns are dropped. There are no special tokens.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        tokenizer = tokenizer_from_ranks(ranks_path)
        self._encoder = WordEncoder(spark, tokenizer.to_str())
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        vocab = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in tokenizer.get_vocab().items()
        }
        # The extra entry after the last token is the fallback for all out-of-range IDs.
        tokens = [
            vocab.get(rank, "\N{REPLACEMENT CHARACTER}".encode())
            for rank in range(max(vocab) + 2)
        ]
        self._tokens = spark.sparkContext.broadcast(pa.array(tokens, pa.large_binary()))

    def encode(self, df: DataFrame) -> DataFrame:
        """Tokenize documents into (doc_id, n_tokens, ids, starts, ends). Null or empty text yields no tokens.

        Token i spans characters `starts[i]` to `ends[i]` (exclusive). A character split across several
        tokens is included in each of their spans.
        """
        return _map_slices(sanitize_texts(df), "text", self._encoded, _ENCODED_SCHEMA)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids`, which may be any slice of a document's token IDs, into (doc_id, decoded, text).

        `decoded` holds the exact bytes, so consecutive slices can be concatenated. In `text`, truncated
        characters become U+FFFD. Unknown IDs decode to U+FFFD, and null `ids` to an empty value.
        """
        ids = coalesce("ids", lit(b"")).alias("ids")
        ids_df = encoded_df.select(col("doc_id").cast("long").alias("doc_id"), ids)
        decoded_df = _map_slices(
            ids_df,
            "ids",
            lambda batch: self._with_decoded(batch).drop_columns("ids"),
            "doc_id long, decoded binary",
        )
        return decoded_df.withColumn(
            "text", make_valid_utf8(col("decoded").cast("string"))
        )

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning the `encode` columns plus the `decoded` bytes."""
        schema = f"{_ENCODED_SCHEMA}, decoded binary"
        return _map_slices(
            sanitize_texts(df),
            "text",
            lambda batch: self._with_decoded(self._encoded(batch)),
            schema,
        )

    def _encoded(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_binary(batch["text"])
        ids, id_offsets = self._encoder.encode(data, offsets)
        n_tokens = np.diff(id_offsets)
        token_offsets = lengths_to_offsets(
            np.diff(flatten_binary(self._tokens.value)[1])[ids]
        )
        cumulative_chars = np.zeros(len(data) + 1, TOKEN_ID_DTYPE)
        np.cumsum(
            is_utf8_char_start(data), dtype=TOKEN_ID_DTYPE, out=cumulative_chars[1:]
        )
        doc_char_offsets = np.repeat(cumulative_chars[offsets[:-1]], n_tokens)
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - doc_char_offsets
        ends = cumulative_chars[token_offsets[1:]] - doc_char_offsets
        packed = [binary_array(values, id_offsets) for values in (ids, starts, ends)]
        return pa.record_batch(
            [batch["doc_id"], n_tokens, *packed],
            ["doc_id", "n_tokens", "ids", "starts", "ends"],
        )

    def _with_decoded(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = self._tokens.value
        ids, id_offsets = flatten_binary(batch["ids"], TOKEN_ID_DTYPE)
        data, token_offsets = flatten_binary(
            tokens.take(np.minimum(ids, len(tokens) - 1))
        )
        return batch.append_column(
            "decoded", binary_array(data, token_offsets[id_offsets])
        )


def _map_slices(
    df: DataFrame,
    column: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(transform, slice_batches(batches, column, SLICE_BYTES))

    return df.mapInArrow(transform_batches, schema)
