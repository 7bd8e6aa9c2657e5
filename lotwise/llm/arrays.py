"""Vectorized executor-side helpers: Arrow/NumPy conversion and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches_by_bytes(
    batches: Batches, column: str = "text", max_bytes: int = 1 << 19
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges of consecutive items whose sizes sum to at most ``limit``, plus one item."""
    chunk_starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each item's index within its group: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of ``values`` with sizes ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte range in eight-byte chunks. Ranges can be of any length."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_spans] - starts[long_spans] - 1) // 8
    offsets = np.repeat(
        starts[long_spans] + 8, extra_chunks
    ) + 8 * indices_within_groups(extra_chunks)
    hashes[long_spans] += group_sums(
        hash_chunks(offsets, np.repeat(ends[long_spans], extra_chunks) - offsets),
        extra_chunks,
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for offset, factor in enumerate(mix64(np.arange(1, width + 1)) | 1):
        total += padded[offset : offset + len(hashes)] * factor
    return mix64(total)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of integers. Groups may be empty, and unsigned sums wrap around on overflow."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[
            counts_to_offsets(counts)
        ]
    )
