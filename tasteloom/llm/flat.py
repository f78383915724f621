"""Helpers for variable-length texts or lists stored as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous layout, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each of which fits in ``target_size`` excluding its last item."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def slice_texts_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text``, to bound a task's working memory."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_texts_by_size(batch["text"], target_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is already sorted by ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        if last_group_start := int(
            run_offsets(batch[key].to_numpy())[:-1].max(initial=0)
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert binary values of ``width`` bytes each to a matrix with one row per value."""
    return to_byte_buffer(values)[0].reshape(-1, width)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, and return a 64-bit hash per word and each text's offset into the hashes."""
    data, offsets = to_byte_buffer(texts)
    # Insert a space before each text, and pad the end with eight so that every word can be read in 8-byte lanes.
    padded = np.concatenate(
        [np.insert(data, offsets[:-1], 32), np.full(8, 32, np.uint8)]
    )
    is_space = (padded == 32) | ((padded >= 9) & (padded <= 13))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    lane_counts = (lengths + 7) // 8
    lane_offsets = 8 * concat_ranges(np.zeros_like(lane_counts), lane_counts)
    remaining = (np.repeat(lengths, lane_counts) - lane_offsets).astype(np.uint64)
    lanes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[
        np.repeat(starts, lane_counts) + lane_offsets
    ]
    lane_hashes = mix64(mix64(lanes << (64 - 8 * np.minimum(remaining, 8))) + remaining)
    hashes = np.add.reduceat(lane_hashes, lengths_to_offsets(lane_counts)[:-1])
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
