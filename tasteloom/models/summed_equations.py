"""Alternating least squares (ALS) half-steps for data with many users and few items.

In that case the items' normal equations are smaller than the copies of the user vectors needed to build them. Each
user block therefore keeps its vectors and sends one ``sums`` message to each item block. The message holds the users'
partial sums for every item in that block, serialized in the ``packed`` column. An id's block is its code modulo the
number of blocks. All other messages, and the solutions, are the same as in ``normal_equations``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.functions.arrays import to_matrix
from tasteloom.models.blocks import freeze_worker_gc
from tasteloom.models.normal_equations import (
    MESSAGE_ARROW_SCHEMA,
    MESSAGE_COLUMNS,
    HalfStep,
    build_messages,
)


def packed_equations_size(rank: int) -> int:
    """Return the number of values in one item's normal equations: the upper triangle plus the right-hand side."""
    return rank * (rank + 1) // 2 + rank


@dataclass(frozen=True)
class AggregatedHalfStep(HalfStep):
    """An ALS half-step that pre-aggregates the items' normal equations. No id is split across blocks."""

    bundles: bool = False
    blocks: int = 1

    def of_users(self, users: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve for the user vectors and emit partial sums instead of the vectors, unless they are to be saved."""
        outgoing = self.of_block(users, messages)
        if self.settles or not len(users):
            return outgoing
        non_vector_messages = outgoing.filter(pc.not_equal(outgoing["kind"], "vector"))
        return pa.concat_tables(
            [non_vector_messages, self._sums(users, _lookup_vectors(users, outgoing))]
        )

    def of_saved_users(self, users: pa.Table, messages: pa.Table) -> pa.Table:
        """Rebuild the messages that ``of_users`` would have emitted from the saved vectors in ``messages``."""
        freeze_worker_gc()
        vectors = _lookup_vectors(users, messages)
        return pa.concat_tables(
            [
                build_messages("gram", [0], (vectors.T @ vectors).reshape(1, -1)),
                self._sums(users, vectors),
            ]
        )

    def of_items(self, items: pa.Table, messages: pa.Table) -> pa.Table:
        """Aggregate the partial sums from all user blocks and solve for the item vectors."""
        freeze_worker_gc()
        sum_messages, grams, losses = (
            _filter_by_kind(messages, kind) for kind in ("sums", "gram", "loss")
        )
        forwarded_losses = losses.select(MESSAGE_COLUMNS).cast(MESSAGE_ARROW_SCHEMA)
        if not len(items):
            return forwarded_losses
        items = items.sort_by("code")
        codes = items["code"].to_numpy()
        ridge_penalties = items["ridge"].to_numpy()
        totals = np.zeros((len(items), packed_equations_size(self.rank)))
        for payload in sum_messages["packed"]:
            sums = np.frombuffer(payload.as_buffer(), self._sums_type())
            totals[np.searchsorted(codes, sums["code"])] += sums["terms"]

        (rows, columns), lhs = np.triu_indices(self.rank), np.empty(
            (len(items), self.rank, self.rank)
        )
        lhs[:, rows, columns] = lhs[:, columns, rows] = totals[:, : -self.rank]
        lhs += to_matrix(grams["vec"]).sum(axis=0).reshape(self.rank, self.rank)
        lhs += ridge_penalties[:, None, None] * np.eye(self.rank)
        item_vectors = np.linalg.solve(lhs, totals[:, -self.rank :, None])[:, :, 0]
        item_messages = self._reported(
            codes, item_vectors, (), ridge_penalties @ (item_vectors**2).sum(axis=1)
        )
        return pa.concat_tables([forwarded_losses, item_messages]).combine_chunks()

    def _sums(self, users: pa.Table, vectors: np.ndarray) -> pa.Table:
        items_per_user = users["partners"].combine_chunks()
        item_codes = pc.list_flatten(items_per_user).to_numpy()
        order = np.argsort(
            item_codes.astype(np.min_scalar_type(item_codes.max())), kind="stable"
        )
        user_indices = pc.list_parent_indices(items_per_user).to_numpy()[order]
        confidences = pc.list_flatten(users["confidences"]).to_numpy()[order]
        starts = np.flatnonzero(np.diff(item_codes[order], prepend=-1))

        sums = np.empty(len(starts), self._sums_type())
        upper_triangle = np.flatnonzero(np.tri(self.rank).T)
        sums["code"] = item_codes[order[starts]]
        for terms, user_rows, weights in zip(
            sums["terms"],
            np.split(user_indices, starts[1:]),
            np.split(confidences, starts[1:]),
        ):
            user_vectors = vectors.take(user_rows, axis=0)
            terms[-self.rank :] = weights @ user_vectors
            if not (is_weighted := weights != 1).all():
                user_vectors = user_vectors[is_weighted]
                weights = weights[is_weighted]
            terms[: -self.rank] = (
                (user_vectors.T * (weights - 1)) @ user_vectors
            ).take(upper_triangle)
        item_blocks = sums["code"] % self.blocks
        messages = [
            {
                "kind": "sums",
                "to": [block],
                "packed": sums[item_blocks == block].tobytes(),
            }
            for block in np.unique(item_blocks).tolist()
        ]
        return pa.Table.from_pylist(messages, MESSAGE_ARROW_SCHEMA)

    def _sums_type(self) -> np.dtype:
        return np.dtype(
            [("code", "<i8"), ("terms", "<f8", (packed_equations_size(self.rank),))]
        )


def _filter_by_kind(messages: pa.Table, kind: str) -> pa.Table:
    return messages.filter(pc.equal(messages["kind"], kind))


def _lookup_vectors(ids: pa.Table, messages: pa.Table) -> np.ndarray:
    """Return the vectors in ``messages`` as a matrix, in the order of ``ids``."""
    vectors = _filter_by_kind(messages, "vector")
    return to_matrix(vectors["vec"])[
        pc.index_in(ids["code"], vectors["code"].combine_chunks()).to_numpy()
    ]
