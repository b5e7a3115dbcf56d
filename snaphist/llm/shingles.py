"""Build sets of 64-bit word shingle hashes for a block of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from snaphist.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    mix_hashes,
    concat_ranges,
)


class ShingleSets(NamedTuple):
    """Sorted shingle hashes per text: those of text i are `keys[bounds[i] : bounds[i + 1]]`."""

    keys: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> ShingleSets:
    """Hash each text's distinct `width`-word shingles. A shorter text yields one shingle, or none if it is blank."""
    word_hashes, n_words = _hash_words(data, bounds)
    offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = mix_hashes(hashes, padded[shift : shift + len(hashes)])
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = hashes[concat_ranges(offsets[:-1], n_shingles)]
    shingle_bounds = lengths_to_offsets(n_shingles)

    for start, end in pairwise(shingle_bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[shingle_bounds] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return ShingleSets(
        shingles[distinct_indices], np.searchsorted(distinct_indices, shingle_bounds)
    )


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and each text's word count, after lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(binary_array(data, bounds).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()[non_empty]], np.diff(
        np.searchsorted(non_empty, word_lists.offsets.to_numpy())
    )
