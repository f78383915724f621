"""Word shingle sets, and the fixed-size sketches that approximate them in a similarity join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.functions.arrays import to_list_array
from tasteloom.llm.flat import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    hash_words,
)

BYTES_PER_BATCH = 256 << 10
SHINGLES_PER_BATCH = 512
# In a large corpus, many unrelated documents collide on one MinHash token, but very few collide on two.
ROOT_TOKENS = 2
SIGNATURE_BYTES = 128
PARITY_BYTES = 256
PARITY_BITS_PER_SHINGLE = 3
MAX_PARITY_DOUBLINGS = 7
SKETCH_SCHEMA = """doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, roots ARRAY<BIGINT>,
                   signature BINARY, parity BINARY"""


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, ignoring ASCII case.

    A text with fewer than ``words_per_shingle`` words has one shingle, and a text with no words has none.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = words_per_shingle - 1
    starts = offsets[:-1] + padding * np.arange(len(word_counts))
    padded = np.zeros(len(word_hashes) + padding * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    rolling_hashes = padded
    for shift in range(1, words_per_shingle):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded[shift:]
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    hashes = mix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        sorted_hashes = np.sort(hashes[start:end])
        yield np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )


def compute_sketches(
    batch: pa.RecordBatch, words_per_shingle: int, num_trees: int, seed: int
) -> pa.RecordBatch:
    """Compute a ``SKETCH_SCHEMA`` row for each ``doc_id`` and ``text``.

    ``fingerprint`` is a 128-bit hash of the full shingle set. ``roots`` holds a hash of two MinHash tokens per tree,
    and ``signature`` holds one byte from each remaining token. A ``parity`` bit is set if an odd number of shingles
    hash to it, so the Hamming distance between two sketches is a lower bound on the sets' symmetric difference.
    The parity sketch doubles in length as the set grows so that it still distinguishes long texts, and XORing
    its two halves gives the next shorter sketch.
    """
    num_root_tokens = ROOT_TOKENS * num_trees
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 64, size=num_root_tokens + SIGNATURE_BYTES, dtype=np.uint64
        )
        | 1
    )
    minhashes = np.full(
        (len(batch), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
    )
    parities = []
    shingle_counts = []
    fingerprints = []
    for doc_minhashes, shingles in zip(
        minhashes, shingle_sets(batch["text"], words_per_shingle)
    ):
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = np.multiply.outer(
                multipliers, shingles[start : start + SHINGLES_PER_BATCH]
            )
            np.minimum(doc_minhashes, permuted.min(axis=1), out=doc_minhashes)
        parities.append(_parity_sketch(shingles))
        shingle_counts.append(len(shingles))
        fingerprints.append(hashlib.sha256(shingles).digest()[:16])
    tokens = mix64(minhashes)
    row_offsets = np.arange(len(batch) + 1)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_counts,
            "fingerprint": fingerprints,
            "roots": to_list_array(
                tokens[:, :num_root_tokens]
                .reshape(-1, num_trees, ROOT_TOKENS)
                .sum(axis=2)
                .view(np.int64)
            ),
            "signature": to_binary_array(
                tokens[:, num_root_tokens:].astype(np.uint8),
                row_offsets * SIGNATURE_BYTES,
            ),
            "parity": parities,
        }
    )


def _parity_sketch(shingles: np.ndarray) -> bytes:
    doublings = (
        PARITY_BITS_PER_SHINGLE * len(shingles) // (8 * PARITY_BYTES)
    ).bit_length()
    num_bits = 8 * PARITY_BYTES << min(doublings, MAX_PARITY_DOUBLINGS)
    counts = np.bincount((shingles & (num_bits - 1)).view(np.int64), minlength=num_bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()
