"""Token shard file format: concatenated token ids encoded as ``patched_blocks``, plus an index for random access.

All numbers outside the blocks are little-endian 64-bit integers:

    MAGIC
    blocks
    index       byte offset of each block, then the end offset of the last block
                token offset of each document, then the end offset of the last document
                id of each document, then a null mask of one byte per document (1 if the id is null)
    footer      block count, document count, CRC-32 of the index, and MAGIC
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from tasteloom.llm.flat import lengths_to_offsets
from tasteloom.llm.patched_blocks import VALUES_PER_BLOCK, decode_blocks, encode_blocks

MAGIC = b"TOKPFOR1"
FOOTER_FORMAT = "<qqq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
# Small enough for a batch's arrays to fit in the CPU cache.
BLOCKS_PER_BATCH = 2048


class ShardWriter:
    """Streams documents to ``file``, buffering only the index and less than one block of ids."""

    def __init__(self, file: pa.NativeFile, percentile: float):
        self.file = file
        self.percentile = percentile
        self.tokens = 0
        self.documents = 0
        self.waiting = np.empty(0, np.uint32)
        self.doc_ids = []
        self.lengths = []
        self.block_sizes = [np.empty(0, int)]
        file.write(MAGIC)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids.append(pa.concat_arrays([doc_ids]))
        self.lengths.append(lengths)
        self.tokens, self.documents = self.tokens + len(ids), self.documents + len(
            doc_ids
        )
        ids = np.concatenate([self.waiting, ids])
        aligned_length = len(ids) - len(ids) % VALUES_PER_BLOCK
        self._write_blocks(ids[:aligned_length])
        self.waiting = ids[aligned_length:].copy()

    def finish(self) -> None:
        self._write_blocks(self.waiting)
        doc_ids = pa.concat_arrays(self.doc_ids)
        sizes = np.concatenate(self.block_sizes)
        sections = (
            len(MAGIC) + lengths_to_offsets(sizes),
            lengths_to_offsets(np.concatenate(self.lengths)),
            doc_ids.fill_null(0),
        )
        index = (
            np.concatenate(sections).astype("<i8").tobytes()
            + np.asarray(doc_ids.is_null()).tobytes()
        )
        self.file.write(
            index
            + struct.pack(
                FOOTER_FORMAT, len(sizes), len(doc_ids), zlib.crc32(index), MAGIC
            )
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCKS_PER_BATCH * VALUES_PER_BLOCK):
            encoded, sizes = encode_blocks(
                ids[start : start + BLOCKS_PER_BATCH * VALUES_PER_BLOCK],
                self.percentile,
            )
            self.file.write(encoded)
            self.block_sizes.append(sizes)


class ShardReader:
    """Loads the index of ``file``, then reads any range of ids by decoding only the blocks that contain it.

    Document ``i`` has the id ``doc_ids[i]``, and its tokens span ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - FOOTER_BYTES
        if footer_offset < len(MAGIC) or not (
            footer := file.read_at(FOOTER_BYTES, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("this is not a whole token file")
        n_blocks, n_documents, checksum, _ = struct.unpack(FOOTER_FORMAT, footer)
        n_values = n_blocks + 2 * n_documents + 2
        index = file.read_at(
            8 * n_values + n_documents, footer_offset - 8 * n_values - n_documents
        )
        if zlib.crc32(index) != checksum:
            raise ValueError("the index of a token file is damaged")
        values = np.frombuffer(index, "<i8", n_values)
        self.file = file
        self.block_starts, self.bounds, doc_ids = np.split(
            values, [n_blocks + 1, n_blocks + n_documents + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_values)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        first_block = start // VALUES_PER_BLOCK
        end_block = -(-stop // VALUES_PER_BLOCK)
        chunks = [np.empty(0, np.uint32)]
        for block in range(first_block, end_block, BLOCKS_PER_BATCH):
            offsets = self.block_starts[
                block : min(block + BLOCKS_PER_BATCH, end_block) + 1
            ]
            encoded = np.frombuffer(
                self.file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
            )
            chunks.append(decode_blocks(encoded, offsets[:-1] - offsets[0]))
        return np.concatenate(chunks)[
            start
            - first_block * VALUES_PER_BLOCK : stop
            - first_block * VALUES_PER_BLOCK
        ]
