"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per slice. Working arrays are a small multiple of this, or of a single text if it is longer.
SLICE_BYTES = 2**19


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `SLICE_BYTES` in `column`, which must be non-null."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        slice_starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-null texts into a byte buffer and return it with their offsets.

    Each text is followed by a space, and the buffer is padded with eight more spaces.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    offsets = lengths_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return np.frombuffer(b" ".join([*encoded, b" " * 8]), np.uint8), offsets


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element `i` is `data[i : i + 8]` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty segment of a `concat_text_bytes` buffer to a uint64, reading eight bytes at a time."""
    n_chunks = (lengths + 7) // 8
    segment_ids, chunk_ids = segment_indices(n_chunks)
    remaining = (lengths[segment_ids] - 8 * chunk_ids).astype(np.uint64)
    chunks = sliding_uint64_view(data)[starts[segment_ids] + 8 * chunk_ids] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        splitmix64(chunks ^ splitmix64(remaining)), lengths_to_offsets(n_chunks)[:-1]
    )


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the words in a `concat_text_bytes` buffer, split on ASCII whitespace."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]
