"""Per-block solver for an ALS half-step, which turns a block's incoming messages into outgoing ones.

A message has a ``kind``, a ``code``, a ``vec``, and its destination blocks in ``to`` (null means all blocks):

- ``vector``: the updated vector for the id ``code``. ``settled``: a vector passed through only to be checkpointed.
- ``bundle``: all updated vectors from one block to another, serialized in ``packed`` and shuffled as opaque bytes.
- ``gram``: a partial Gram matrix (sum of outer products) of updated vectors, which accounts for all non-liked pairs.
- ``part``: partial normal equation terms for an id whose pairs are salted across blocks.
- ``loss``: partial sums of the liked error, the other error and the penalty for iteration ``code``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.functions.arrays import to_list_array, to_matrix
from tasteloom.models.blocks import freeze_worker_gc

PAIRS_PER_SOLVE = 4096
MESSAGE_COLUMNS = ["kind", "code", "vec", "to", "packed"]
MESSAGE_SCHEMA = (
    "kind STRING, code BIGINT, vec ARRAY<DOUBLE>, to ARRAY<INT>, packed BINARY"
)
ROUTE_TYPE = pa.list_(pa.int32())
MESSAGE_ARROW_SCHEMA = pa.schema(
    zip(
        MESSAGE_COLUMNS,
        [pa.string(), pa.int64(), pa.list_(pa.float64()), ROUTE_TYPE, pa.binary()],
    )
)


def build_messages(
    kind: str,
    codes: Iterable[int],
    matrix: np.ndarray,
    destinations: pa.Array | None = None,
) -> pa.Table:
    routes = pa.nulls(len(matrix), ROUTE_TYPE) if destinations is None else destinations
    columns = [
        pa.repeat(kind, len(matrix)),
        codes,
        to_list_array(matrix),
        routes,
        pa.nulls(len(matrix), pa.binary()),
    ]
    return pa.table(columns, schema=MESSAGE_ARROW_SCHEMA)


def build_vector_messages(
    codes: Iterable[int],
    vectors: np.ndarray,
    destinations: pa.Array | None = None,
    bundled: bool = False,
) -> pa.Table:
    """Build the messages for updated vectors and their partial Gram matrix."""
    messages = (
        _bundle_vectors(np.asarray(codes), vectors, destinations)
        if bundled
        else build_messages("vector", codes, vectors, destinations)
    )
    return pa.concat_tables(
        [messages, build_messages("gram", [0], (vectors.T @ vectors).reshape(1, -1))]
    )


def _replica_dtype(rank: int) -> np.dtype:
    """Return the record dtype of a vector replica, where ``copy`` is the zero-based replica index."""
    return np.dtype([("code", "<i8"), ("copy", "<i8"), ("vec", "<f8", (rank,))])


def _bundle_vectors(
    codes: np.ndarray, vectors: np.ndarray, destinations: pa.Array
) -> pa.Table:
    counts = pc.list_value_length(destinations).to_numpy()
    targets = pc.list_flatten(destinations).to_numpy()
    order = np.argsort(targets, kind="stable")
    rows = np.repeat(np.arange(len(codes)), counts)[order]
    replicas = np.empty(len(rows), _replica_dtype(vectors.shape[1]))
    replicas["code"], replicas["copy"], replicas["vec"] = (
        codes[rows],
        order - (counts.cumsum() - counts)[rows],
        vectors[rows],
    )
    blocks, starts = np.unique(targets[order], return_index=True)
    replicas_by_block = zip(blocks.tolist(), np.split(replicas, starts[1:]))
    bundles = [
        {"kind": "bundle", "to": [block], "packed": records.tobytes()}
        for block, records in replicas_by_block
    ]
    return pa.Table.from_pylist(bundles, MESSAGE_ARROW_SCHEMA)


def _unpack_vectors(unbundled: pa.Table, bundles: pa.Table, rank: int) -> np.ndarray:
    """Merge a block's unbundled and bundled vector replicas into one array, sorted by code."""
    replicas = np.empty(len(unbundled), _replica_dtype(rank))
    replicas["code"], replicas["copy"] = unbundled["code"], unbundled["copy"]
    replicas["vec"] = to_matrix(unbundled["vec"]).reshape(-1, rank)
    replicas = np.frombuffer(
        b"".join([replicas.tobytes(), *bundles["packed"].to_pylist()]), replicas.dtype
    )
    return replicas.take(np.argsort(replicas["code"]))


@dataclass(frozen=True)
class HalfStep:
    """Solve one side with the other held fixed. ``closes`` marks an iteration's last half, which reports the errors.

    Each input row holds an id's ``partners``, their ``confidences``, and its share of the ``ridge`` penalty.
    ``settles`` also forwards the fixed side's vectors and disables bundling, so both sides can be checkpointed.
    Set ``bundles`` to false when messages are materialized, so each vector is stored once instead of once per block.
    """

    rank: int
    iteration: int
    closes: bool
    settles: bool = False
    bundles: bool = True

    def of_block(self, rows: pa.Table, incoming: pa.Table) -> pa.Table:
        freeze_worker_gc()
        kinds = ("vector", "bundle", "gram", "loss")
        unbundled, bundles, grams, losses = (
            incoming.filter(pc.equal(incoming["kind"], kind)) for kind in kinds
        )
        fixed_factors = _unpack_vectors(unbundled, bundles, self.rank)
        outgoing = [losses.select(MESSAGE_COLUMNS).cast(MESSAGE_ARROW_SCHEMA)]
        if self.settles:
            first_replicas = fixed_factors[fixed_factors["copy"] == 0]
            outgoing.append(
                build_messages(
                    "settled", first_replicas["code"].copy(), first_replicas["vec"]
                )
            )
        if len(rows):
            gram = to_matrix(grams["vec"]).sum(axis=0).reshape(self.rank, self.rank)
            unsalted = rows.filter(pc.equal(rows["parts"], 1))
            salted = rows.filter(pc.greater(rows["parts"], 1))
            outgoing.append(self._solved(unsalted, fixed_factors, gram))
            for code, terms in zip(
                salted["code"].to_pylist(), self._terms(salted, fixed_factors, gram)
            ):
                outgoing.append(build_messages("part", [code], terms[None]))
        return pa.concat_tables(outgoing).combine_chunks()

    def of_summed_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, terms in zip(batch["code"].to_pylist(), to_matrix(batch["vec"])):
                flat_grams, rhs, (confidence, ridge) = np.split(
                    terms, [2 * self.rank**2, -2]
                )
                weighted_gram, unliked_gram = flat_grams.reshape(
                    2, self.rank, self.rank
                )
                solution = np.linalg.solve(
                    weighted_gram + unliked_gram + ridge * np.eye(self.rank), rhs
                )
                errors = (
                    solution @ (weighted_gram @ solution - 2 * rhs) + confidence,
                    solution @ unliked_gram @ solution,
                )
                yield from self._reported(
                    [code], solution[None], errors, ridge * (solution @ solution)
                ).to_batches()

    def _terms(
        self, parts: pa.Table, fixed_factors: np.ndarray, gram: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each part's normal equation and error terms, which are additive across the parts of an id."""
        for part in parts.to_pylist():
            liked_vecs = fixed_factors["vec"][
                np.searchsorted(fixed_factors["code"], part["partners"])
            ]
            weights = np.array(part["confidences"])
            weighted_gram = (liked_vecs.T * weights) @ liked_vecs
            unliked_gram = gram / part["parts"] - liked_vecs.T @ liked_vecs
            yield np.concatenate(
                [
                    weighted_gram,
                    unliked_gram,
                    weights @ liked_vecs,
                    weights.sum(),
                    part["ridge"],
                ],
                axis=None,
            )

    def _solved(
        self, rows: pa.Table, fixed_factors: np.ndarray, gram: np.ndarray
    ) -> pa.Table:
        """Solve ids in batches of similar pair count, working in the eigenbasis of ``gram``."""
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        partner_vecs = np.vstack(
            [fixed_factors["vec"] @ eigenvectors, np.zeros(self.rank)]
        )
        partner_idx = np.append(
            np.searchsorted(
                fixed_factors["code"], pc.list_flatten(rows["partners"]).to_numpy()
            ),
            -1,
        )
        confidences = np.append(pc.list_flatten(rows["confidences"]).to_numpy(), 0)
        pair_counts = pc.list_value_length(rows["partners"]).to_numpy()
        ridges = rows["ridge"].to_numpy()
        vectors = np.zeros((len(rows), self.rank))
        errors = np.zeros(2)
        for row_idx, pair_idx in _padded_groups(pair_counts):
            liked_vecs = partner_vecs[partner_idx[pair_idx]]
            weights = confidences[pair_idx][:, :, None]
            solution = _solve_least_squares(
                liked_vecs,
                weights,
                eigenvalues + ridges[row_idx, None, None],
                pair_idx >= 0,
            )
            vectors[row_idx], predictions = solution[:, :, 0], liked_vecs @ solution
            errors += (weights * (1 - predictions) ** 2).sum(), (
                vectors[row_idx] ** 2 @ eigenvalues
            ).sum() - (predictions**2).sum()
        return self._reported(
            rows["code"],
            vectors @ eigenvectors.T,
            errors,
            ridges @ (vectors**2).sum(axis=1),
            rows["to"],
        )

    def _reported(
        self,
        codes: Iterable[int],
        vectors: np.ndarray,
        errors: Iterable,
        penalty: float,
        destinations: pa.Array | None = None,
    ) -> pa.Table:
        loss = np.array([[*(errors if self.closes else (0.0, 0.0)), penalty]])
        loss_message = build_messages(
            "loss", [self.iteration], loss, pa.array([[0]], ROUTE_TYPE)
        )
        bundled = destinations is not None and self.bundles and not self.settles
        return pa.concat_tables(
            [build_vector_messages(codes, vectors, destinations, bundled), loss_message]
        )


def _padded_groups(pair_counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket rows by pair count and yield each batch's row indices and a matrix of pair indices padded with -1."""
    starts = np.cumsum(pair_counts) - pair_counts
    buckets = np.ceil(3 * np.log2(np.maximum(pair_counts, 4)))
    for bucket in np.unique(buckets):
        bucket_rows = np.flatnonzero(buckets == bucket)
        offsets = np.arange(pair_counts[bucket_rows].max())
        for row_idx in np.array_split(
            bucket_rows,
            min(
                len(bucket_rows), 1 + len(bucket_rows) * len(offsets) // PAIRS_PER_SOLVE
            ),
        ):
            yield row_idx, np.where(
                offsets < pair_counts[row_idx, None],
                starts[row_idx, None] + offsets,
                -1,
            )


def _solve_least_squares(
    factors: np.ndarray,
    weights: np.ndarray,
    diagonal: np.ndarray,
    valid_mask: np.ndarray,
) -> np.ndarray:
    """Solve ``(diagonal + factors' (weights - 1) factors) x = factors' weights`` for each id in a batch.

    With fewer pairs than dimensions, the Woodbury identity reduces the system to one equation per pair. Pairs with
    weight 1 contribute nothing to the left-hand side, so they need no equation.
    """
    _, num_pairs, rank = factors.shape
    has_excess = valid_mask & (weights[:, :, 0] != 1)
    is_singular = diagonal.min() <= 1e-9 * diagonal.max()
    if (max_excess_pairs := has_excess.sum(axis=1).max()) < min(
        num_pairs / 2, rank
    ) and not is_singular:
        excess_idx = (
            np.arange(len(factors))[:, None],
            np.argsort(~has_excess, axis=1, kind="stable")[:, :max_excess_pairs],
        )
        excess = factors[excess_idx] * (weights[excess_idx] - 1)
        scaled = (factors[excess_idx] / diagonal).mT
        diagonal_solution = factors.mT @ weights / diagonal.mT
        return diagonal_solution - scaled @ np.linalg.solve(
            np.eye(max_excess_pairs) + excess @ scaled, excess @ diagonal_solution
        )
    excess = factors * (weights - 1)
    if num_pairs >= rank or is_singular:
        return np.linalg.solve(
            factors.mT @ excess + np.eye(rank) * diagonal, factors.mT @ weights
        )
    scaled = (factors / diagonal).mT
    return scaled @ np.linalg.solve(np.eye(num_pairs) + excess @ scaled, weights)
