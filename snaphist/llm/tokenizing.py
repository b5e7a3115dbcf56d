"""Tokenize Arrow batches with the `tokenizers` library.

Token ids use the same format as training files: a single binary value of unsigned 32-bit little-endian
integers. `unpack_integers` converts such a value to an array.
"""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from tokenizers import Tokenizer

from snaphist.llm.arrays import binary_array, lengths_to_offsets, flatten_binary
from snaphist.llm.expressions import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 * 2**20

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 2_000
_WORDS_PER_PHRASE = 40


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text), replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )


def unpack_integers(packed: Column) -> Column:
    """Decode packed ids or offsets into an array of bigint."""
    big_endian = regexp_replace(F.hex(packed), "(..)(..)(..)(..)", "$4$3$2$1")
    return transform(
        regexp_extract_all(big_endian, lit(".{8}"), 0),
        lambda n: conv(n, 16, 10).cast("long"),
    )


class WordEncoder:
    """A caching encoder for tokenizers whose tokens never span a word and the whitespace after it.

    Texts are split at these boundaries, and each distinct word is tokenized once. The results are
    cached on the broadcast value, so a worker can reuse them across tasks.
    """

    def __init__(self, spark: SparkSession, definition: str) -> None:
        """Broadcast the tokenizer's JSON `definition`, which is loaded only on the workers."""
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the UTF-8 texts delimited by `bounds` in `data`. Return the token ids and their per-text bounds."""
        is_boundary = _is_word_boundary(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, word_bounds).dictionary_encode()
        ids, id_bounds = flatten_binary(
            pa.array(self._ids_of(words.dictionary), pa.large_binary()).take(
                words.indices
            ),
            TOKEN_ID_DTYPE,
        )
        return ids, id_bounds[np.searchsorted(word_bounds, bounds)]

    def _ids_of(self, distinct_words: pa.Array) -> list[bytes]:
        state = self._shared.value
        if "tokenizer" not in state:
            state |= {"tokenizer": Tokenizer.from_str(state["definition"]), "known": {}}
        tokenizer = state["tokenizer"]
        cache = state["known"]
        if len(cache) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the frequent ones.
            while len(cache) > _MAX_CACHED_WORDS // 2:
                cache.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(cache.get, words))
        cache_misses = [i for i, token_ids in enumerate(ids) if token_ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, token_ids in zip(
                indices,
                _tokenize_words(tokenizer, distinct_words.take(indices)),
                strict=True,
            ):
                ids[i] = token_ids
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    cache[words[i]] = token_ids
        return ids


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    """Return the packed token ids of each word.

    Tokenizing a single word is dominated by overhead, so words are concatenated into phrases,
    and the token offsets are used to map tokens back to words.
    """
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    data, bounds = flatten_binary(words)
    phrase_bounds = np.flatnonzero(
        ~_is_word_boundary(data)[bounds]
        | (np.arange(len(bounds)) % _WORDS_PER_PHRASE == 0)
    )
    phrases = binary_array(data, bounds[phrase_bounds]).view(pa.string()).to_pylist()
    encodings = tokenizer.encode_batch(phrases, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )
    starts = np.array(
        [start for encoding in encodings for start, _ in encoding.offsets], np.int64
    )
    character_bounds = lengths_to_offsets(is_utf8_char_start(data))[bounds]
    starts += np.repeat(character_bounds[phrase_bounds[:-1]], list(map(len, encodings)))
    return binary_array(ids, np.searchsorted(starts, character_bounds)).to_numpy(
        zero_copy_only=False
    )


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Flag the offsets, from 0 to `len(data)`, where a space or line feed follows a known non-whitespace character.

    Those characters are printable ASCII and U+00C0 to U+07FF, whose UTF-8 lead byte is 0xC3 to 0xDF.
    """
    ends_word = (data > 0x20) & (data < 0x7F)
    ends_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_boundary
