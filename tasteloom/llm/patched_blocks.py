"""Vectorised patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al. 2006).

Each block of ``VALUES_PER_BLOCK`` values has this little-endian layout:

    4 bytes     the block minimum, which is subtracted from every value to give its delta
    1 byte      the bit width that fits the chosen percentile of the deltas
    1 byte      the number of exceptions (deltas that exceed that width)
    1 byte      the number of extra bytes needed by the widest exception
    16 * width  the bit-packed low bits of all deltas
    for each exception, its position in the block (one byte) and its remaining high bits
"""

from __future__ import annotations

import math

import numpy as np

from tasteloom.llm.flat import lengths_to_offsets, concat_ranges

VALUES_PER_BLOCK = 128
WORD_BITS = 32
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and each block's size. The last block is padded with the last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % VALUES_PER_BLOCK), "edge"
    ).reshape(-1, VALUES_PER_BLOCK)
    minima, cutoffs, maxima = np.sort(blocks)[
        :, [0, max(0, math.ceil(VALUES_PER_BLOCK * percentile / 100) - 1), -1]
    ].T
    deltas = blocks - minima[:, None]
    widths = _bit_lengths(cutoffs - minima)
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(deltas > masks), VALUES_PER_BLOCK)

    counts = np.bincount(block_ids, minlength=len(blocks))
    patch_bytes = (_bit_lengths(maxima - minima) - widths + 7) // 8
    headers = np.rec.fromarrays([minima, widths, counts, patch_bytes], HEADER_DTYPE)
    sizes = HEADER_DTYPE.itemsize + _packed_bytes(widths) + counts * (1 + patch_bytes)
    starts = lengths_to_offsets(sizes)[:-1]
    buffer = np.empty(sizes.sum(), np.uint8)
    _sliding_windows(buffer, HEADER_DTYPE.itemsize)[starts] = np.frombuffer(
        headers, np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        packed = _pack(deltas[has_width] & masks[has_width], width)
        _sliding_windows(buffer, _packed_bytes(width))[
            starts[has_width] + HEADER_DTYPE.itemsize
        ] = packed

    exception_offsets = _exception_starts(starts, headers)
    high_bits = deltas[block_ids, positions] >> widths[block_ids]
    buffer[exception_offsets] = positions
    for byte in range(patch_bytes.max()):
        has_byte = patch_bytes[block_ids] > byte
        buffer[exception_offsets[has_byte] + 1 + byte] = high_bits[has_byte] >> 8 * byte
    return buffer, sizes


def decode_blocks(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``buffer`` into a flat array of values."""
    headers = (
        _sliding_windows(buffer, HEADER_DTYPE.itemsize)[starts]
        .view(HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"]
    blocks = np.zeros((len(starts), VALUES_PER_BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        blocks[has_width] = _unpack(
            _sliding_windows(buffer, _packed_bytes(width))[
                starts[has_width] + HEADER_DTYPE.itemsize
            ],
            width,
        )

    exception_offsets = _exception_starts(starts, headers)
    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    for byte in range(headers["patch_bytes"].max()):
        has_byte = headers["patch_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            buffer[exception_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_ids, buffer[exception_offsets]] |= high_bits << widths[block_ids]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each block. Every 32 values fill exactly ``width`` words, so each step is vectorised over all such groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, WORD_BITS)
        words[word] |= values << shift
        if shift + width > WORD_BITS:
            words[word + 1] |= values >> WORD_BITS - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((WORD_BITS, words.shape[1]), np.uint32)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, WORD_BITS)
        np.right_shift(words[word], shift, out=values)
        if shift + width > WORD_BITS:
            values |= words[word + 1] << WORD_BITS - shift
    lanes &= (1 << width) - 1
    return lanes.T.reshape(-1, VALUES_PER_BLOCK)


def _exception_starts(starts: np.ndarray, headers: np.ndarray) -> np.ndarray:
    counts = headers["exceptions"].astype(int)
    sizes = 1 + headers["patch_bytes"].astype(int)
    section_starts = (
        starts + HEADER_DTYPE.itemsize + _packed_bytes(headers["width"].astype(int))
    )
    return np.repeat(section_starts, counts) + concat_ranges(
        np.zeros_like(counts), counts
    ) * np.repeat(sizes, counts)


def _sliding_windows(buffer: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``buffer[i : i + size]``."""
    return np.lib.stride_tricks.sliding_window_view(
        buffer, size, writeable=buffer.flags.writeable
    )


def _packed_bytes(width: int | np.ndarray) -> int | np.ndarray:
    return width * (VALUES_PER_BLOCK // 8)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)
