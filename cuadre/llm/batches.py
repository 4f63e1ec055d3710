"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes`` of text to bound memory. Texts are never split."""
    for batch in batches:
        weights = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes // max_rows
        )
        slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each text.

    Bytes are first mapped through ``translation_table``, then the result is split on spaces.
    """
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    joined = b" ".join([*raw_texts, b" " * 16]).translate(translation_table)
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(joined, np.uint8) != _SPACE, prepend=False)
    )
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]

    # Nearly all words fit in two unaligned 8-byte reads. Longer words are hashed individually.
    u64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    head = u64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = splitmix64(head) + lengths.view(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    tail = u64_view[starts[long_idx] + 8] & _LOW_BYTE_MASKS.take(
        lengths[long_idx] - 8, mode="clip"
    )
    hashes[long_idx] = splitmix64(splitmix64(hashes[long_idx]) + tail)
    for i in long_idx[lengths[long_idx] > 16]:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])

    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each segment of numbers into one binary value, which Spark treats as opaque bytes."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def concat_binary_segments(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate each segment of binary values into a single value."""
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), values), b""
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat numeric array and the element count of each row."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )
