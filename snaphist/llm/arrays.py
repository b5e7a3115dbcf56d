"""Moving between Arrow batches and flat numpy arrays inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices whose `column` holds `n_bytes` at most, and one more value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(lengths)[:-1] // n_bytes)
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def flatten_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as one array of `dtype`, and the bounds between which each value lies in it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return content.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `flat`."""
    offsets = pa.array(bounds * items.itemsize).cast(pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), items)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of `lengths` numbers from `starts`, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each byte, the 64-bit little-endian number that starts there. Zeros follow the last byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes that have taken in one more value each."""
    state = state ^ values
    # The two multipliers of the SplitMix64 generator.
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        state *= np.uint64(multiplier)
        state ^= state >> np.uint64(31)
    return state
