"""Exact top-k cosine similarity search that prunes catalogue cells which cannot contain a match.

The catalogue is clustered by direction into cells. A query first searches its nearest cell, then
probes only the cells whose centroid and angular radius allow a score at least as high as its k-th best.
If that prunes too little, as with unclustered vectors, the cells are not used. In both cases, tasks prune
most of the remaining pairs using ``partial_products``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, lit

from tasteloom.functions.arrays import to_matrix
from tasteloom.functions.draws import DEFAULT_SEED
from tasteloom.operators.cells import cell_count, fit_centres, nearest_cells
from tasteloom.operators.search import (
    SCORES_PER_STEP,
    build_self_exclusions,
    top_k_matches,
    normalize_vectors,
)
from tasteloom.session import checkpoint

# Exceeds the floating-point error of an angle near 0, so ties with the k-th best score are also probed.
PRUNING_TOLERANCE = 1e-6
# A smaller catalogue fits in a single tile, which is cheaper to search than to cluster.
FEWEST_CLUSTERED_ITEMS = 20_000
# Each probe replicates the query, so clustering only pays off if a query probes few cells.
MAX_PROBE_FRACTION = 0.2


def pruned_top_k_matches(
    queries: DataFrame,
    catalogue: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return the same result as ``top_k_matches`` for unit vectors. All inputs are scanned multiple times."""
    if catalogue.count() >= FEWEST_CLUSTERED_ITEMS:
        cells = cell_count(catalogue)
        probes, indexed_items = plan_cell_probes(
            queries, catalogue, cells, k, excluded, decimals
        )
        if probes.count() <= MAX_PROBE_FRACTION * cells * queries.count():
            queries, catalogue = probes, indexed_items
    return top_k_matches(
        queries, catalogue, k, excluded, decimals, bound=1.0, partial_products=True
    )


def pruned_nearest_neighbours(
    vectors: DataFrame, k: int, of: DataFrame | None = None, decimals: int | None = None
) -> DataFrame:
    """Return the ``k`` nearest cosine neighbours, excluding self, of all non-zero vectors or of the IDs in ``of``."""
    catalogue = checkpoint(normalize_vectors(vectors))
    queries = (
        catalogue if of is None else catalogue.join(of.toDF("id"), "id", "left_semi")
    )
    return pruned_top_k_matches(
        queries, catalogue, k, build_self_exclusions(queries), decimals
    )


def plan_cell_probes(
    queries: DataFrame,
    catalogue: DataFrame,
    cells: int,
    k: int,
    excluded: DataFrame | None,
    decimals: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return one row per query and ``cell`` to probe, and the catalogue with each item's assigned ``cell``."""
    centroids = fit_centres(catalogue, cells, DEFAULT_SEED)
    indexed_items = checkpoint(
        catalogue.withColumn("cell", nearest_cells(centroids, 1)[0])
    )

    @arrow_udf("double")
    def cosine_to_centroid(vectors: pa.Array, cell_ids: pa.Array) -> pa.Array:
        return pa.array(
            (to_matrix(vectors) * centroids[cell_ids.to_numpy()]).sum(axis=1)
        )

    radii = np.zeros(len(centroids))
    for cell, min_cosine in (
        indexed_items.groupBy("cell")
        .agg(F.min(cosine_to_centroid("vec", "cell")))
        .collect()
    ):
        radii[cell] = _cosines_to_angles(min_cosine)
    margin = PRUNING_TOLERANCE + (0 if decimals is None else 10.0**-decimals)

    @arrow_udf("array<int>")
    def find_cells_to_probe(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        num_chunks = 1 + len(vectors) * len(centroids) // SCORES_PER_STEP
        cell_lists = []
        for chunk, chunk_thresholds in zip(
            np.array_split(to_matrix(vectors), num_chunks),
            np.array_split(thresholds.to_numpy(), num_chunks),
        ):
            probe_mask = (
                _cosines_to_angles(chunk @ centroids.T) - radii
                <= _cosines_to_angles(chunk_thresholds - margin)[:, None]
                + PRUNING_TOLERANCE
            )
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            cell_lists.append(
                pa.ListArray.from_arrays(
                    offsets, probe_mask.nonzero()[1].astype(np.int32)
                )
            )
        return pa.concat_arrays(cell_lists)

    indexed_queries = checkpoint(
        queries.withColumn("cell", nearest_cells(centroids, 1)[0])
    )
    kth_best = (
        top_k_matches(indexed_queries, indexed_items, k, excluded)
        .filter(col("rank") == k)
        .selectExpr("query AS id", "score")
    )
    probe_cells = find_cells_to_probe("vec", coalesce("score", lit(-1.0))).alias("cell")
    routed_queries = checkpoint(
        indexed_queries.join(kth_best, "id", "left").select("id", "vec", probe_cells)
    )
    return routed_queries.withColumn("cell", explode("cell")), indexed_items


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
