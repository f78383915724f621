"""Prune top-k candidate pairs using partial dot products (Li et al. 2017).

A tile's items are rotated onto their principal axes, which concentrates most of their norm in the leading coordinates.
The dot product of these prefixes plus the product of the residual norms is an upper bound on the score. Only pairs
whose bound reaches the query's k-th best known score are fully scored. This needs no clustering and runs within a task.
"""

from __future__ import annotations

import numpy as np

# Fractions of the coordinates to use as the prefix. A tile advances to the next when too many candidates remain.
PREFIX_FRACTIONS = (0.67, 0.8, 0.9)
# Above this fraction of all pairs, one matrix multiplication is faster than scoring candidates individually.
MAX_CANDIDATE_FRACTION = 0.05
SEEDS_PER_MATCH = 3

MatrixIndices = tuple[np.ndarray, np.ndarray]


class PartialProductPruner:
    """Prunes one tile using score upper bounds. ``fully_scored`` counts the full dot products computed."""

    def __init__(self, items: np.ndarray):
        self.items, self.fully_scored = items, 0
        self.longest = np.linalg.norm(items, axis=1).max() or 1.0
        self.axes = np.linalg.eigh(items.T @ items).eigenvectors[:, ::-1]
        self.widths = [int(fraction * len(self.axes)) for fraction in PREFIX_FRACTIONS]
        self.heads = None

    def contenders(
        self, queries: np.ndarray, excluded: MatrixIndices, k: int, margin: float
    ) -> tuple[np.ndarray, ...] | None:
        """Return rows, columns and dot products of all non-excluded pairs within ``margin`` of their query's top k.

        Return None if the bounds prune too few pairs to be worthwhile.
        """
        while self.widths and SEEDS_PER_MATCH * k <= MAX_CANDIDATE_FRACTION * len(
            self.items
        ):
            if candidates := self._bounded(queries, excluded, k, margin):
                return candidates
            self.widths, self.heads = self.widths[1:], None
        return None

    def _bounded(
        self, queries: np.ndarray, excluded: MatrixIndices, k: int, margin: float
    ) -> tuple[np.ndarray, ...] | None:
        if self.heads is None:
            self.heads = self._heads(self.items / self.longest)
        norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-150)
        upper_bounds = self._heads(queries / norms) @ self.heads.T
        upper_bounds[excluded] = -np.inf

        rounding_error = 4 * (self.heads.shape[1] + 2) * np.finfo(np.float32).eps
        thresholds = (
            self._kth_best_seed(queries, upper_bounds, k)
            - margin
            - rounding_error * norms * self.longest
        )
        scaled_thresholds = (
            (thresholds / norms / self.longest).clip(-2, 2).astype(np.float32)
        )
        rows, columns = np.divmod(
            np.flatnonzero(upper_bounds >= scaled_thresholds), len(self.items)
        )
        if len(rows) > MAX_CANDIDATE_FRACTION * upper_bounds.size:
            return None
        self.fully_scored += len(rows)
        products = np.einsum("ij,ij->i", queries[rows], self.items[columns])
        meets_threshold = products >= thresholds[rows, 0]
        return (
            rows[meets_threshold],
            columns[meets_threshold],
            products[meets_threshold],
        )

    def _kth_best_seed(
        self, queries: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on the k-th best score by scoring the item with the highest upper bound in each block."""
        num_blocks = SEEDS_PER_MATCH * k
        block_size = len(self.items) // (SEEDS_PER_MATCH * k)
        seeds = (
            upper_bounds[:, : num_blocks * block_size]
            .reshape(-1, num_blocks, block_size)
            .argmax(axis=2)
        )
        seeds += block_size * np.arange(num_blocks)
        self.fully_scored += seeds.size
        seed_scores = (self.items[seeds] @ queries[:, :, None])[:, :, 0]
        seed_scores[np.take_along_axis(upper_bounds, seeds, axis=1) == -np.inf] = (
            -np.inf
        )
        return np.sort(seed_scores)[:, -k, None]

    def _heads(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's rotated prefix and residual norm as float32. Input norms must be at most 1."""
        prefix, residual = np.hsplit(vectors @ self.axes, self.widths[:1])
        return np.column_stack([prefix, np.linalg.norm(residual, axis=1)]).astype(
            np.float32
        )
