"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells (Lu et al. 2012).

An extra coordinate projects all items onto the unit sphere, where a higher inner product with a query means
a shorter distance to it. Queries and items are assigned to their nearest pivot. Per-cell statistics bound the
distance from a pivot to the top-k results of its queries, and an item is replicated only to the query groups
whose search radius covers it. Tasks then run matrix multiplications on tiles of bounded size.

The bounds prune well on clustered vectors. On unstructured vectors nothing can be pruned, and the join
degrades to a blocked cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from tasteloom.functions.draws import DEFAULT_SEED, random_bits
from tasteloom.llm.flat import mix64, lengths_to_offsets, concat_ranges, slice_by_size
from tasteloom.session import materialize, get_shuffle_partitions

ELEMENTS_PER_BATCH = 1 << 21
# Exceeds the floating-point error in a sum of a few distances on the unit sphere.
DISTANCE_TOLERANCE = 1e-5
EXACT_IN_DOUBLES = 2.0**52
EXACT_IN_LONGS = 2.0**63 * (1 - 1e-9)
TILE_SCHEMA = "id BIGINT, vec ARRAY<BIGINT>, group BIGINT, block BIGINT"
MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(vector_col: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    doubles = col(vector_col).cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors of up to ``width`` dimensions onto the unit sphere. ``radius`` is the maximum item norm."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        padded = np.zeros((len(vectors), self.width), np.int64)
        padded[
            np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = pc.list_flatten(vectors)
        return padded

    def points(self, vectors: pa.Array | pa.ChunkedArray, is_query: bool) -> np.ndarray:
        matrix = self.matrix(vectors).astype(float)
        scaled = matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True) if is_query else self.radius,
            1,
        )
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)) * (
            not is_query
        )
        return np.column_stack([scaled, extra_coordinate])


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class RoutingTable:
    """Routes rows to tiles. Cells are ordered by a nearest-neighbour ``tour`` of pivots and split into query groups.

    ``reach`` is each cell's search radius: the maximum distance from its pivot to a top-k result. ``blocks`` is
    the number of tasks that each group's items are split across.
    """

    sphere: SphereProjection
    pivots: np.ndarray
    reach: np.ndarray
    tour: np.ndarray
    query_counts: np.ndarray
    group_size: int
    blocks: np.ndarray | None = None

    def groups_of(self, cell_mask: np.ndarray) -> np.ndarray:
        """Reduce a per-cell boolean matrix to a per-group one that is true where any of the group's cells is."""
        cell_ends = np.cumsum(self.query_counts[self.tour])
        group_starts = np.arange(0, cell_ends[-1], self.group_size)
        first, last = np.searchsorted(
            cell_ends,
            [
                group_starts,
                np.minimum(group_starts + self.group_size, cell_ends[-1]) - 1,
            ],
            "right",
        )
        prefix_sums = np.cumsum(
            np.pad(cell_mask[:, self.tour], ((0, 0), (1, 0))), axis=1
        )
        return prefix_sums[:, last + 1] > prefix_sums[:, first]

    def send_items(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements_per_item = max(len(self.pivots), len(self.blocks) * self.sphere.width)
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in slice_by_size(
                    np.full(len(batch), elements_per_item), ELEMENTS_PER_BATCH
                )
            ):
                within_radius = (
                    _pivot_distances(
                        self.sphere.points(chunk["vec"], False), self.pivots
                    )
                    <= self.reach
                )
                rows, groups = np.nonzero(self.groups_of(within_radius))
                yield _take_with_tile_keys(
                    chunk,
                    rows,
                    groups,
                    _hash_ids(chunk["id"])[rows] % self.blocks[groups],
                )

    def send_queries(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cell_starts = lengths_to_offsets(self.query_counts[self.tour])[
            np.argsort(self.tour)
        ]
        for batch in batches:
            cells = batch["cell"].to_numpy()
            groups = (
                cell_starts[cells] + _hash_ids(batch["id"]) % self.query_counts[cells]
            ) // self.group_size
            for row_slice in slice_by_size(
                self.blocks[groups] * self.sphere.width, ELEMENTS_PER_BATCH
            ):
                n_copies = self.blocks[groups[row_slice]]
                rows = np.repeat(np.arange(row_slice.start, row_slice.stop), n_copies)
                yield _take_with_tile_keys(
                    batch,
                    rows,
                    groups[rows],
                    concat_ranges(np.zeros_like(n_copies), n_copies),
                )


def _hash_ids(ids: pa.Array) -> np.ndarray:
    return (mix64(ids.to_numpy().view(np.uint64)) >> 1).view(np.int64)


def _take_with_tile_keys(
    batch: pa.RecordBatch, rows: np.ndarray, groups: np.ndarray, blocks: np.ndarray
) -> pa.RecordBatch:
    selected = batch.select(["id", "vec"]).take(rows)
    return selected.append_column("group", pa.array(groups)).append_column(
        "block", pa.array(blocks)
    )


@dataclass(frozen=True)
class VoronoiSearch:
    """Top-k search over tiles of about ``queries_per_group`` queries and at most about ``items_per_block`` items.

    Only the pivots (at most ``max_pivots``) and ``k + 2`` summary rows per pivot are collected to the driver.
    """

    k: int = 10
    max_pivots: int = 1024
    queries_per_group: int = 32768
    items_per_block: int = 32768
    seed: int = DEFAULT_SEED

    def top_k(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` items, or all if fewer.

        Both inputs need ``vec_id`` and an integer vector ``vec``; other columns are ignored. Items with the
        query's own id are excluded, and ties go to the smaller id. Rows with a null id, vector or component
        are dropped. Short vectors are zero-padded. Duplicate items are separate candidates, while queries
        are deduplicated by id. If either input is empty, the result is empty. The job raises an
        ``OverflowError`` only if a final score does not fit in 64 bits.
        """
        queries = materialize(
            _filter_valid_vectors(queries).groupBy("id").agg(F.min("vec").alias("vec"))
        )
        items = materialize(_filter_valid_vectors(items))
        (query_count, query_width, query_norm), (item_count, item_width, item_norm) = (
            map(_compute_vector_stats, (queries, items))
        )
        if query_count and item_count:
            sphere = SphereProjection(max(query_width, item_width, 1), item_norm)
            routed_queries, routed_items = self.tiles(
                queries, items, sphere, math.isqrt(item_count)
            )
            search_tile = self._solver(
                sphere, _select_exact_dtype(query_norm * item_norm)
            )
            tiles = routed_queries.groupBy("group", "block").cogroup(
                routed_items.groupBy("group", "block")
            )
            matches = tiles.applyInArrow(search_tile, MATCH_SCHEMA)
        else:
            matches = items.sparkSession.createDataFrame([], MATCH_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= self.k
        )

    def tiles(
        self, queries: DataFrame, items: DataFrame, sphere: SphereProjection, cells: int
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate query and item rows (``id``, ``vec``) to each tile (``group``, ``block``) that needs them."""
        pivots_per_side = max(1, min(cells, self.max_pivots // 2))
        samples = (
            df.orderBy(random_bits(self.seed, "id")).limit(pivots_per_side).toArrow()
            for df in (queries, items)
        )
        points = [
            sphere.points(sample["vec"], is_query)
            for sample, is_query in zip(samples, (True, False))
        ]
        pivots = np.unique(np.concatenate(points), axis=0)
        assigned_queries = _assign_cells(queries, sphere, pivots, True)
        routes = self._routes(
            assigned_queries,
            _assign_cells(items, sphere, pivots, False),
            sphere,
            pivots,
        )
        n_partitions = min(
            int(routes.blocks.sum()), get_shuffle_partitions(items.sparkSession)
        )
        return (
            assigned_queries.mapInArrow(routes.send_queries, TILE_SCHEMA).repartition(
                n_partitions, "group", "block"
            ),
            items.mapInArrow(routes.send_items, TILE_SCHEMA).repartition(
                n_partitions, "group", "block"
            ),
        )

    def _routes(
        self,
        queries: DataFrame,
        items: DataFrame,
        sphere: SphereProjection,
        pivots: np.ndarray,
    ) -> RoutingTable:
        query_counts, query_radii = _compute_cell_stats(queries, len(pivots))
        item_counts, item_radii = _compute_cell_stats(items, len(pivots))
        distance_rank = (
            row_number()
            .over(Window.partitionBy("cell").orderBy("distance", "id"))
            .alias("nearness")
        )
        nearest = (
            items.select("id", "cell", "distance", distance_rank)
            .filter(col("nearness") <= self.k + 1)
            .toArrow()
        )
        nearest = nearest.take(
            np.unique(nearest["id"].to_numpy(), return_index=True)[1]
        )

        # By the triangle inequality, each query has k + 1 items (k excluding itself) within its cell's
        # radius plus ``knn_bound``. Its top-k results are thus within one more cell radius of the pivot.
        distance_matrix = _pivot_distances(pivots, pivots)
        upper_bounds = (
            distance_matrix[:, nearest["cell"].to_numpy()]
            + nearest["distance"].to_numpy()
        )
        knn_bound = (
            np.partition(upper_bounds, self.k)[:, self.k]
            if len(nearest) > self.k
            else np.inf
        )
        search_radii = np.where(
            query_counts > 0, 2 * query_radii + knn_bound + DISTANCE_TOLERANCE, -np.inf
        )

        routing_args = (
            sphere,
            pivots,
            search_radii,
            _nearest_neighbour_tour(distance_matrix),
            query_counts,
            self.queries_per_group,
        )
        max_items = item_counts @ RoutingTable(*routing_args).groups_of(
            distance_matrix - item_radii[:, None] <= search_radii
        )
        return RoutingTable(
            *routing_args, np.maximum(1, -(-max_items // self.items_per_block))
        )

    def _solver(self, sphere: SphereProjection, exact_dtype: type):
        def search_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
            items, matches = items.sort_by("id"), [np.empty((3, 0), np.int64)]
            query_ids = queries["id"].to_numpy()
            item_ids = items["id"].to_numpy()
            query_matrix, item_matrix = (
                sphere.matrix(table["vec"]).astype(exact_dtype)
                for table in (queries, items)
            )
            for query_slice in slice_by_size(
                np.full(len(queries) if len(items) else 0, len(items)),
                ELEMENTS_PER_BATCH,
            ):
                not_self = query_ids[query_slice, None] != item_ids
                scores = (query_matrix[query_slice] @ item_matrix.T * not_self).astype(
                    np.int64
                )
                rows, columns = np.nonzero(
                    _top_k_mask(np.where(not_self, scores, -(2**63)), self.k) & not_self
                )
                matches.append(
                    np.stack(
                        [
                            query_ids[query_slice][rows],
                            item_ids[columns],
                            scores[rows, columns],
                        ]
                    )
                )
            return pa.table(
                list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
            )

        return search_tile


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents sums up to ``max_sum`` exactly."""
    return (
        np.float64
        if max_sum < EXACT_IN_DOUBLES
        else np.int64 if max_sum < EXACT_IN_LONGS else object
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    kth = max(0, scores.shape[1] - k)
    threshold = np.partition(scores, kth)[:, [kth]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True))
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long").alias("id"), col("vec").cast("array<bigint>")
    )
    return typed.filter("id IS NOT NULL AND forall(vec, x -> x IS NOT NULL)")


def _compute_vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = expr("aggregate(vec, 0D, (total, x) -> total + double(x) * x)")
    count, width, max_norm = rows.agg(
        F.count("*"), F.max(size("vec")), sqrt(F.max(squared_norm))
    ).first()
    return count, width or 0, max_norm or 0.0


def _assign_cells(
    rows: DataFrame, sphere: SphereProjection, pivots: np.ndarray, is_query: bool
) -> DataFrame:
    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in slice_by_size(
                    np.full(len(batch), len(pivots)), ELEMENTS_PER_BATCH
                )
            ):
                distances = _pivot_distances(
                    sphere.points(chunk["vec"], is_query), pivots
                )
                assigned = chunk.append_column(
                    "cell", pa.array(distances.argmin(axis=1))
                )
                yield assigned.append_column(
                    "distance", pa.array(distances.min(axis=1))
                )

    return rows.mapInArrow(
        assign_partition, "id BIGINT, vec ARRAY<BIGINT>, cell BIGINT, distance DOUBLE"
    )


def _compute_cell_stats(
    assigned: DataFrame, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(cells, np.int64)
    radii = np.zeros(cells)
    for cell, count, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _nearest_neighbour_tour(distance_matrix: np.ndarray) -> np.ndarray:
    """Order the pivots greedily, always moving to the nearest unvisited one."""
    order = [0]
    unvisited_distances = distance_matrix.copy()
    for _ in range(len(distance_matrix) - 1):
        unvisited_distances[:, order[-1]] = np.inf
        order.append(int(unvisited_distances[order[-1]].argmin()))
    return np.array(order)
