"""Block-parallel gradient descent on large vector tables, shared by the factor models and the embeddings.

Training examples are partitioned into blocks of bounded size, which stay on their executors. In each epoch, Spark
sends every block the vectors it needs, the block updates a local copy, and Spark sums the deltas per vector.
The model is always a ``(side, id, vec)`` table and is never collected to the driver.

Blocks compute their updates independently, so summing them overshoots for frequent vectors, while averaging
them undertrains rare ones. Each step therefore reports its normalized step size (``strides``): the learning rate
times the curvature of its loss. Updates are summed in full until their combined step size reaches the stability
limit of gradient descent, and are scaled down to that limit beyond it.
"""

from __future__ import annotations

import gc
import pickle
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tasteloom.functions.arrays import to_list_array, to_matrix

MAX_STABLE_STEP = 2.0
MAX_REPORTS_PER_GROUP = 256
VECTOR_KEY = ["side", "id"]

# Maps one block's examples and vectors to its output rows.
BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


class UpdateRule(NamedTuple):
    """Computes an updated vector from the ``start``, ``total`` and ``weight`` of its reports, in SQL and in NumPy."""

    sql: str
    of_matrices: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

    def applied(self, summed_reports: DataFrame) -> DataFrame:
        return summed_reports.selectExpr(*VECTOR_KEY, f"{self.sql} AS vec", "loss")


# Add the summed delta to the vector, dividing the delta by the weight when the weight exceeds 1.
GRADIENT_UPDATE = UpdateRule(
    """IF(weight > 1, zip_with(start, total, (value, change) -> value + change / weight),
          zip_with(start, total, (value, change) -> value + change))""",
    lambda start, total, weight: start + total / np.maximum(weight, 1),
)


def report_schema(element_type: str = "DOUBLE") -> str:
    """Return the DDL schema of the rows produced by ``LocalVectors.report``."""
    vector_fields = f"start ARRAY<{element_type}>, total ARRAY<{element_type}>"
    return f"side STRING, id BIGINT, blocks ARRAY<INT>, {vector_fields}, weight DOUBLE, loss DOUBLE"


class LocalVectors:
    """A block's local copy of the vectors for one side, sorted by id."""

    def __init__(self, vectors: pa.Table, side: str):
        self.received = vectors.filter(pc.equal(vectors["side"], side)).sort_by("id")
        self.side = side
        self.ids = self.received["id"].to_numpy()
        self.start = to_matrix(self.received["vec"])
        self.values = self.start.copy()
        self.strides = np.zeros(len(self.ids))

    def rows_of(self, ids: pa.ChunkedArray) -> np.ndarray:
        return np.searchsorted(self.ids, ids.to_numpy())

    def step(
        self, indices: np.ndarray, deltas: np.ndarray, step_sizes: np.ndarray
    ) -> None:
        """Apply one mini-batch. A vector may appear many times, but its total normalized step size is capped at 1."""
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        step_totals = np.bincount(inverse, step_sizes)
        scatter_add(
            self.values,
            indices,
            deltas / np.maximum(step_totals, 1).astype(deltas.dtype)[inverse, None],
        )
        self.strides[unique_indices] += np.minimum(step_totals, 1)

    def report(
        self, totals: np.ndarray, weights: np.ndarray, loss: float = 0.0
    ) -> pa.Table:
        """Return one row per vector for Spark to aggregate, with the block's ``loss`` split evenly across them.

        The block that received the first copy of a vector also returns its initial value, which avoids a join.
        """
        num_vectors = len(self.ids)
        return pa.table(
            {
                "side": self.received["side"],
                "id": self.ids,
                "blocks": to_list_array(self.received["block"].to_numpy()[:, None]),
                "start": pc.if_else(
                    pc.equal(self.received["copy"], 0), to_list_array(self.start), None
                ),
                "total": to_list_array(totals),
                "weight": weights.astype(np.float64),
                "loss": np.full(num_vectors, loss / max(num_vectors, 1), np.float64),
            }
        )

    def net_steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's net delta and its weight: the fraction of ``MAX_STABLE_STEP`` used, capped at 1."""
        return self.values - self.start, np.minimum(self.strides / MAX_STABLE_STEP, 1)

    def report_steps(self, loss: float = 0.0) -> pa.Table:
        return self.report(*self.net_steps(), loss)


def scatter_add(matrix: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Compute ``matrix[indices] += updates`` in place, accumulating over repeated indices."""
    if matrix.shape[1] % 2 == 0 and updates.dtype == matrix.dtype:
        # View pairs of elements as complex numbers to add two at a time.
        complex_dtype = np.result_type(matrix, 1j)
        matrix = matrix.view(complex_dtype)
        updates = np.ascontiguousarray(updates).view(complex_dtype)
    width = matrix.shape[1]
    np.add.at(
        matrix.reshape(-1),
        (indices[:, None] * width + np.arange(width)).ravel(),
        updates.ravel(),
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", left, right)


def logistic_loss_derivatives(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the curvature of ``-ln sigmoid(margin)``.

    For large negative margins the loss is nearly linear, so a step sized by its curvature would be unbounded.
    There the curvature is floored at the value that would bring the gradient to zero just past a margin of 0.
    """
    neg_gradients = 0.5 - 0.5 * np.tanh(margins / 2)
    return neg_gradients, neg_gradients * np.maximum(
        1 - neg_gradients, 1 / (2 + np.abs(margins))
    )


def freeze_worker_gc() -> None:
    """Exclude a Python worker's modules from the garbage collection that Spark runs after each task.

    Scanning them takes longer than a short task, and training runs hundreds of such tasks. Libraries import
    some modules lazily, so the freeze is repeated whenever the most recently imported module is not frozen yet.
    """
    latest_module = next(reversed(sys.modules.values()))
    if any(obj is latest_module for obj in gc.get_objects()):
        gc.freeze()


class Prepickled:
    """Pickles ``value`` once and unpickles to it in tasks, since pickling code takes about as long as a short job."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def partition_by_block(df: DataFrame, blocks: int) -> DataFrame:
    """Repartition ``df`` so that each ``block`` has its own partition."""
    return df.repartitionById(blocks, "block").sortWithinPartitions("block")


def map_blocks(
    examples: DataFrame,
    vectors: DataFrame,
    routing_expr: str,
    blocks: int,
    work: BlockFunction,
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each block's examples and vectors. ``examples`` must come from ``partition_by_block``.

    ``routing_expr`` is a SQL expression for the array of blocks that need a given vector.
    """
    copies = vectors.selectExpr(
        f"posexplode({routing_expr}) AS (copy, block)", "side", "id", "vec"
    )
    return run_on_copies(examples, copies, blocks, work, schema)


def run_on_copies(
    examples: DataFrame,
    copies: DataFrame,
    blocks: int,
    work: BlockFunction,
    schema: str,
) -> DataFrame:
    """Like ``map_blocks``, but for replicated vectors that already have a target ``block`` and a ``copy`` index."""
    grouped_copies = copies.repartitionById(blocks, "block").groupBy("block")

    def process_block(block_examples: pa.Table, block_vectors: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return work(block_examples, block_vectors)

    return (
        examples.groupBy("block")
        .cogroup(grouped_copies)
        .applyInArrow(process_block, schema)
    )


def sum_reports(reports: DataFrame, blocks: int) -> DataFrame:
    """Sum the blocks' reports per vector, keeping the same columns.

    Uses tree aggregation when there are many blocks, so no group exceeds ``MAX_REPORTS_PER_GROUP`` rows.
    """
    agg_exprs = [
        expr("flatten(collect_list(blocks)) AS blocks"),
        expr("first(start, true) AS start"),
        expr(
            f"""aggregate(slice(collect_list(total), 2, {MAX_REPORTS_PER_GROUP}), collect_list(total)[0],
                          (so_far, one) -> zip_with(so_far, one, (x, y) -> x + y)) AS total"""
        ),
        expr("sum(weight) AS weight"),
        expr("sum(loss) AS loss"),
    ]
    blocks_per_group = MAX_REPORTS_PER_GROUP
    while blocks_per_group < blocks:
        reports = reports.groupBy(
            *VECTOR_KEY, expr(f"blocks[0] DIV {blocks_per_group}")
        ).agg(*agg_exprs)
        blocks_per_group *= MAX_REPORTS_PER_GROUP
    return reports.groupBy(VECTOR_KEY).agg(*agg_exprs)
