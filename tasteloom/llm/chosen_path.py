"""Executor-side tree traversal for a chosen-path similarity join (Christiani, Pagh and Sivertsen 2018).

A node contains the documents that share the MinHash tokens on its path. The path alone determines which
tokens the node splits on, so any task can continue the traversal from any subset of any node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tasteloom.functions.draws import DEFAULT_SEED
from tasteloom.llm.flat import (
    to_byte_matrix,
    to_byte_buffer,
    mix64,
    concat_ranges,
    run_offsets,
    slice_by_size,
    rebatch_by_key,
)
from tasteloom.llm.shingles import PARITY_BYTES, ROOT_TOKENS, SIGNATURE_BYTES

PAIRS_PER_BATCH = 1 << 16
# Probability that a true match is rejected because its two signatures differ too much by chance.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9


class Sketches(NamedTuple):
    """Document sketches. Row ``i`` has parity blocks ``pieces[starts[i]:starts[i + 1]]``, XOR-folded in ``parities``."""

    sizes: np.ndarray
    signatures: np.ndarray
    parities: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.StructArray) -> Sketches:
        sizes, signatures, parities = column.flatten()
        content, offsets = to_byte_buffer(parities)
        blocks = content.reshape(-1, PARITY_BYTES).view(np.uint64)
        starts = offsets // PARITY_BYTES
        folded = np.bitwise_xor.reduceat(blocks, starts[:-1])
        return cls(
            sizes.to_numpy(),
            to_byte_matrix(signatures, SIGNATURE_BYTES),
            folded,
            blocks,
            starts,
        )

    def least_differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on each pair's number of differing shingles, from parities folded to the shorter length."""
        lengths = np.diff(self.starts)
        distances = np.empty(len(left), np.int64)
        min_lengths = np.minimum(lengths[left], lengths[right])
        for length in np.unique(min_lengths).tolist():
            pair_indices = np.flatnonzero(min_lengths == length)
            rows, inverse = np.unique(
                [left[pair_indices], right[pair_indices]], return_inverse=True
            )
            unfolded = (
                self.pieces[self.starts[row] : self.starts[row + 1]] for row in rows
            )
            folded = np.array(
                [
                    np.bitwise_xor.reduce(parity.reshape(-1, length * parity.shape[1]))
                    for parity in unfolded
                ]
            )
            for chunk in slice_by_size(min_lengths[pair_indices], PAIRS_PER_BATCH // 8):
                distances[pair_indices[chunk]] = np.bitwise_count(
                    folded[inverse[0, chunk]] ^ folded[inverse[1, chunk]]
                ).sum(axis=1)
        return distances


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration for a join that matches sets with a Jaccard similarity of at least ``percent`` / 100.

    ``recall`` is the worst-case probability of finding a match: the pair is exactly at the threshold, and every
    node on its path is too large for brute force. A node is compared all-pairs once it is down to ``leaf_size``
    documents or reaches ``max_depth``. Tasks process a node in blocks of about ``block_size`` documents, two at a time.

    A document that shares the same first member in ``least_meetings`` root nodes belongs to a dense cluster. It is
    compared with that member before any node is split. Set ``least_meetings`` to 0 to disable this.
    """

    percent: int = 75
    words_per_shingle: int = 5
    recall: float = 0.99999
    leaf_size: int = 64
    max_depth: int = 5
    block_size: int = 2048
    least_meetings: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError("percent must lie in 1 to 100, and recall between 0 and 1")

    def agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for a pair at the threshold."""
        p, n = self.percent / 100, SIGNATURE_BYTES
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def trees(self) -> int:
        """Return the number of independent trees needed to reach ``recall``."""
        base_fanout, extra_prob = divmod(100 / self.percent, 1)
        agreement = np.linspace(0, 1, SIGNATURE_BYTES + 1)
        collision_prob = 1.0
        for _ in range(self.max_depth):
            split_prob = 1 - agreement * collision_prob
            collision_prob = 1 - split_prob**base_fanout * (
                1 - extra_prob + extra_prob * split_prob
            )
        pmf = self.agreement_chances()
        miss_prob = 1 - (self.percent / 100) ** ROOT_TOKENS * collision_prob
        return next(
            num_trees
            for num_trees in count(1)
            if pmf[1:] @ miss_prob[1:] ** num_trees <= 1 - self.recall
        )

    def children(
        self, paths: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign rows to child nodes, returning the row index and child path of each assignment.

        A node samples ``100 / percent`` signature positions on average, so a pair at the threshold collides
        in one child on average, while a less similar pair is eventually separated.
        """
        base_fanout, extra_prob = divmod(100 / self.percent, 1)
        path_hashes = mix64(paths.view(np.uint64))
        fanouts = int(base_fanout) + ((path_hashes >> 11) < extra_prob * 2**53)
        rows = np.repeat(np.arange(len(paths)), fanouts)
        branch_hashes = mix64(
            path_hashes[rows]
            + concat_ranges(np.zeros_like(fanouts), fanouts).astype(np.uint64)
        )
        return rows, mix64(
            branch_hashes + signatures[rows, branch_hashes % SIGNATURE_BYTES]
        ).view(np.int64)

    def plausible(
        self, sketches: Sketches, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass the size, signature and folded parity filters."""
        sizes, signatures, parities, *_ = sketches
        max_distances = self._most_different(sizes[left], sizes[right])
        min_matches = np.searchsorted(
            np.cumsum(self.agreement_chances()), SIGNATURE_FALSE_NEGATIVE_RATE
        )
        indices = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= max_distances)
        indices = indices[
            np.count_nonzero(
                signatures[left[indices]] == signatures[right[indices]], axis=1
            )
            >= min_matches
        ]
        differing_bits = np.bitwise_count(
            parities[left[indices]] ^ parities[right[indices]]
        )
        return indices[
            differing_bits.sum(axis=1, dtype=np.int64) <= max_distances[indices]
        ]

    def _most_different(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return (left_sizes + right_sizes) * (100 - self.percent) // (100 + self.percent)

    def _candidates(
        self, sketches: Sketches, ids: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        """Apply the full parity filter to prefiltered row pairs and return the distinct candidate pairs."""
        is_candidate = sketches.least_differences(left, right) <= self._most_different(
            *sketches.sizes[[left, right]]
        )
        pairs = np.array([left[is_candidate], right[is_candidate]])
        unique_pairs = np.unique(
            [
                ids[pairs].min(axis=0),
                ids[pairs].max(axis=0),
                sketches.sizes[pairs].max(axis=0),
            ],
            axis=1,
        )
        return pa.record_batch(list(unique_pairs.copy()), ["low", "high", "size"])

    def branch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split nodes that are too large for a single task by one level."""
        for batch in batches:
            rows, paths = self.children(
                batch["path"].to_numpy(), Sketches.of(batch["sketch"]).signatures
            )
            yield batch.select(["doc_id", "group"]).take(rows).append_column(
                "path", pa.array(paths)
            )

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter pairs that are already joined to both their sketches down to candidate pairs."""
        for batch in batches:
            sketches = Sketches.of(
                pa.concat_arrays([batch["of_low"], batch["of_high"]])
            )
            rows = np.arange(len(batch))
            rows = self.plausible(sketches, rows, rows + len(batch))
            yield self._candidates(
                sketches,
                np.append(batch["low"], batch["high"]),
                rows,
                rows + len(batch),
            )

    def descend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Traverse each ``tile`` down to its leaves and emit the candidate pairs that span different groups."""
        for batch in rebatch_by_key(batches, "tile"):
            sketches = Sketches.of(batch["sketch"])
            ids, groups, tiles = (
                batch[name].to_numpy() for name in ("doc_id", "group", "tile")
            )
            rows = np.arange(len(batch))
            paths = batch["path"].to_numpy()
            depths = batch["depth"].to_numpy()
            while len(rows):
                order = np.lexsort([groups[rows], paths, tiles[rows]])
                rows, paths = rows[order], paths[order]
                node_sizes, node_ends = _run_sizes_and_ends(tiles[rows], paths)
                group_sizes, group_ends = _run_sizes_and_ends(
                    tiles[rows], paths, groups[rows]
                )
                in_leaf = (node_sizes <= self.leaf_size) | (
                    depths[rows] >= self.max_depth
                )
                pair_counts = np.where(in_leaf, node_ends - group_ends, 0)
                for chunk in slice_by_size(pair_counts, PAIRS_PER_BATCH):
                    left = np.repeat(rows[chunk], pair_counts[chunk])
                    right = rows[concat_ranges(group_ends[chunk], pair_counts[chunk])]
                    if len(indices := self.plausible(sketches, left, right)):
                        yield self._candidates(
                            sketches, ids, left[indices], right[indices]
                        )
                needs_split = ~in_leaf & (group_sizes < node_sizes)
                parents, paths = self.children(
                    paths[needs_split], sketches.signatures[rows[needs_split]]
                )
                rows = rows[needs_split][parents]
                depths = depths + 1


def _run_sizes_and_ends(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the size and end offset of its run of equal keys."""
    offsets = run_offsets(*keys)
    sizes = np.diff(offsets)
    return np.repeat(sizes, sizes), np.repeat(offsets[1:], sizes)
