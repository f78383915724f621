"""Exact batch top-k search by dot product.

Queries and catalogue are partitioned into tiles of bounded size. Each task scores a tile with matrix
multiplication and emits only per-query aggregates, so the cross join is never materialized and
neither side is collected or broadcast.

Both sides have the columns ``id`` and ``vec``. ``excluded`` holds distinct ``(query, item)`` pairs
that must not be matched. If both sides also have a ``cell``, a query is only scored against items in its cell.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, from_json, get, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.functions.arrays import to_matrix
from tasteloom.functions.vectors import divide_vector, norm
from tasteloom.operators.joins import lookup
from tasteloom.operators.partial_products import PartialProductPruner
from tasteloom.session import get_total_cores

ITEMS_PER_TILE = 20_000
QUERIES_PER_TILE = 20_000
MIN_QUERIES_PER_TILE = 50
SCORES_PER_STEP = 1 << 19
REPLICAS_PER_TASK = 200_000

# Upper bound on the floating-point difference between two summation orders of the same dot product.
TIE_TOLERANCE = 1e-12


class TileBatch(NamedTuple):
    """A batch of a tile's ``queries``, with the tile's item ids (ascending) and item vectors.

    ``banned`` holds the row and column indices of the excluded pairs.
    ``homes`` holds the items' ``home`` values, if the catalogue has that column.
    """

    queries: pa.Table
    items: pa.Array
    item_matrix: np.ndarray
    banned: tuple[np.ndarray, np.ndarray]
    homes: np.ndarray | None = None

    def offsets(self) -> np.ndarray:
        has_offsets = "offset" in self.queries.column_names
        return (
            self.queries["offset"].to_numpy()
            if has_offsets
            else np.zeros(len(self.queries))
        )

    def scores(self) -> np.ndarray:
        """Return the query-by-item score matrix, with excluded pairs set to ``-inf``."""
        scores = to_matrix(self.queries["vec"]) @ self.item_matrix.T
        if "offset" in self.queries.column_names:
            scores += self.offsets()[:, None]
        scores[self.banned] = -np.inf
        return scores


# Maps the batches of a tile to result rows.
TileAggregator = Callable[[Iterator[TileBatch]], Iterator[dict]]

# Maps a whole tile to result rows.
TileFunction = Callable[[TileBatch], Iterator[dict]]


class TopKSelector(NamedTuple):
    """Selects the top ``k`` items by score, after clipping to ``[-bound, bound]`` and rounding to ``decimals``."""

    k: int
    decimals: int | None = None
    bound: float | None = None
    partial_products: bool = False

    @property
    def margin(self) -> float:
        """The score difference above which two scores cannot tie."""
        return TIE_TOLERANCE + (0 if self.decimals is None else 10.0**-self.decimals)

    def standing(self, scores: np.ndarray) -> np.ndarray:
        if self.bound is not None:
            scores = np.where(
                scores > -np.inf, scores.clip(-self.bound, self.bound), scores
            )
        return scores.copy() if self.decimals is None else scores.round(self.decimals)

    def best_of_steps(self, batches: Iterator[TileBatch]) -> Iterator[dict]:
        pruner = None
        for batch in batches:
            candidates = None
            if self.partial_products:
                pruner = pruner or PartialProductPruner(batch.item_matrix)
                candidates = pruner.contenders(
                    to_matrix(batch.queries["vec"]), batch.banned, self.k, self.margin
                )
            rows, columns, scores = (
                self._best_contenders(batch, *candidates)
                if candidates
                else self._best_of_all(batch)
            )
            ids = {
                "query": batch.queries["id"].take(rows),
                "item": batch.items.take(columns),
            }
            yield {**ids, "score": scores, "compared": self.standing(scores)}

    def _best_of_all(self, batch: TileBatch) -> tuple[np.ndarray, ...]:
        scores = batch.scores()
        indices = _top_k_indices(scores, self.k, self.standing)
        return *indices, scores[indices]

    def _best_contenders(
        self,
        batch: TileBatch,
        rows: np.ndarray,
        columns: np.ndarray,
        products: np.ndarray,
    ) -> tuple:
        """Select each query's top ``k`` candidates. ``rows`` is already sorted, so the lexsort leaves it unchanged."""
        scores = products + batch.offsets()[rows]
        order = np.lexsort([columns, -self.standing(scores), rows])
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k]
        return rows[top_k], columns[top_k], scores[top_k]


class TileLayout(NamedTuple):
    """The tile ``grid`` of each row's cell: its ``first`` tile id and its counts of query ``bands`` and item ``shards``."""

    grid: Column
    tasks: int
    item_copies: int

    @classmethod
    def of(cls, queries: DataFrame, catalogue: DataFrame, scale: int = 1) -> TileLayout:
        """Compute the layout, collecting only two counts per cell. Skewed cells get as many tiles as they need."""
        spark = queries.sparkSession
        max_queries = scale * QUERIES_PER_TILE
        max_items = scale * ITEMS_PER_TILE
        combined_df = queries.selectExpr("cell", "true AS asks").unionByName(
            catalogue.selectExpr("cell", "false AS asks")
        )
        cell_counts = (
            combined_df.groupBy("cell")
            .agg(expr("count_if(asks)"), expr("count_if(NOT asks)"))
            .collect()
        )
        queries_per_core = math.ceil(
            sum(num_queries for _, num_queries, _ in cell_counts)
            / get_total_cores(spark)
        )
        band_size = min(max_queries, max(MIN_QUERIES_PER_TILE, queries_per_core))

        grids: list[dict | None] = [None] * (
            1 + max((cell for cell, _, _ in cell_counts), default=0)
        )
        num_tiles = query_replicas = item_replicas = 0
        for cell, num_queries, num_items in cell_counts:
            if num_queries and num_items:
                num_bands = math.ceil(num_queries / band_size)
                num_shards = math.ceil(num_items / max_items)
                grids[cell] = {
                    "first": num_tiles,
                    "bands": num_bands,
                    "shards": num_shards,
                }
                num_tiles += num_bands * num_shards
                query_replicas += num_queries * num_shards
                item_replicas += num_items * num_bands
        grid_by_cell = from_json(
            lit(json.dumps(grids)), "array<struct<first: int, bands: int, shards: int>>"
        )
        num_full_tiles = math.ceil(
            (query_replicas + item_replicas) / (max_queries + max_items)
        )
        num_tasks = min(max(num_tiles, 1), max(get_total_cores(spark), num_full_tiles))
        return cls(get(grid_by_cell, "cell"), num_tasks, item_replicas)


def top_k_matches(
    queries: DataFrame,
    catalogue: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
    bound: float | None = None,
    partial_products: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` items as ``(query, rank, item, score)``, breaking ties by ascending item id.

    If ``queries`` has an ``offset`` column, it is added to the scores. Scores are clipped to
    ``[-bound, bound]`` and rounded to ``decimals`` when those are set. ``partial_products`` gives
    the same result, but tasks first prune pairs using a subset of the vector dimensions.
    """
    candidates_df = best_of_tiles(
        queries, catalogue, excluded, TopKSelector(k, decimals, bound, partial_products)
    )
    return merge_top_k(candidates_df, k).selectExpr(
        "query", "rank", "item", "compared AS score"
    )


def best_of_tiles(
    queries: DataFrame,
    catalogue: DataFrame,
    excluded: DataFrame | None,
    ranking: TopKSelector,
) -> DataFrame:
    """Return each query's top items per tile as ``(query, item, score, compared)``; ``compared`` is the ranking score."""
    schema = (
        StructType()
        .add("query", queries.schema["id"].dataType)
        .add("item", catalogue.schema["id"].dataType)
    )
    schema = schema.add("score", "double").add("compared", "double")
    return _aggregate_tiles(queries, catalogue, excluded, ranking.best_of_steps, schema)


def merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge the per-tile results of ``best_of_tiles`` into each query's overall top ``k`` and add their ``rank``."""
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("compared"), "item")
    )
    return candidates_df.select(
        "query", rank.alias("rank"), "item", "score", "compared"
    ).where(col("rank") <= k)


def count_items_below_threshold(
    queries: DataFrame, catalogue: DataFrame, excluded: DataFrame | None = None
) -> DataFrame:
    """Count the items that score below each query's threshold, given in its ``bar`` column.

    Returns ``(query, beaten, rivals)``: ``beaten`` is that count, with ties counting half, out of ``rivals`` scored items.
    """

    def count_batch(batch: TileBatch) -> dict:
        scores = batch.scores()
        threshold = batch.queries["bar"].to_numpy()[:, None]
        num_scored = (scores > -np.inf).sum(axis=1)
        twice_num_above = (scores > threshold + TIE_TOLERANCE).sum(axis=1) + (
            scores >= threshold - TIE_TOLERANCE
        ).sum(axis=1)
        return {
            "query": batch.queries["id"],
            "beaten": num_scored - twice_num_above / 2,
            "rivals": num_scored,
        }

    schema = (
        StructType()
        .add("query", queries.schema["id"].dataType)
        .add("beaten", "double")
        .add("rivals", "long")
    )
    counts_df = _aggregate_tiles(
        queries, catalogue, excluded, lambda batches: map(count_batch, batches), schema
    )
    return counts_df.groupBy("query").agg(
        F.sum("beaten").alias("beaten"), F.sum("rivals").alias("rivals")
    )


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where("exists(vec, element -> element * element > 0)")


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(id, vec)`` scaled to unit length. Zero vectors cannot be normalized and are dropped."""
    return drop_zero_vectors(vectors).select(
        "id", divide_vector("vec", norm("vec")).alias("vec")
    )


def build_self_exclusions(vectors: DataFrame) -> DataFrame:
    """Return the ``(query, item)`` exclusions that prevent each vector from matching itself."""
    return vectors.selectExpr("id AS query", "id AS item")


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    of: DataFrame | None = None,
    include_self: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Run ``top_k_matches`` by cosine similarity within one table, for all ids or only those in ``of``."""
    catalogue = normalize_vectors(vectors)
    queries = (
        catalogue if of is None else catalogue.join(of.toDF("id"), "id", "left_semi")
    )
    return top_k_matches(
        queries,
        catalogue,
        k,
        None if include_self else build_self_exclusions(queries),
        decimals,
        bound=1.0,
    )


def _top_k_indices(
    scores: np.ndarray, k: int, key_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` finite scores by ``key_fn``, leftmost first on ties.

    The top ``k`` always lie in the row's ``k`` blocks with the highest maxima, so only those blocks are searched.
    """
    num_rows, num_columns = scores.shape
    block_size = max(1, 2 * math.isqrt(num_columns // k))
    block_maxima = np.maximum.reduceat(
        scores, np.arange(0, num_columns, block_size), axis=1
    )
    top_blocks = np.sort(
        np.argsort(-key_fn(block_maxima), axis=1, kind="stable")[:, :k], axis=1
    )
    columns = (top_blocks[:, :, None] * block_size + np.arange(block_size)).reshape(
        num_rows, -1
    )
    candidates = key_fn(
        np.take_along_axis(scores, np.minimum(columns, num_columns - 1), axis=1)
    )
    candidates[columns >= num_columns] = -np.inf

    rows, indices = np.arange(num_rows), []
    for _ in range(min(k, num_columns)):
        best_idx = candidates.argmax(axis=1)
        indices.append(
            np.stack([rows, columns[rows, best_idx]])[
                :, candidates[rows, best_idx] > -np.inf
            ]
        )
        candidates[rows, best_idx] = -np.inf
    return tuple(np.concatenate(indices, axis=1))


def _aggregate_tiles(
    queries: DataFrame,
    catalogue: DataFrame,
    excluded: DataFrame | None,
    aggregator: TileAggregator,
    schema: StructType,
) -> DataFrame:
    """Apply ``aggregator`` to the batches of every tile."""
    return map_tiles(
        queries, catalogue, excluded, lambda tile: aggregator(_steps(tile)), schema
    )


def map_tiles(
    queries: DataFrame,
    catalogue: DataFrame,
    excluded: DataFrame | None,
    work: TileFunction,
    schema: StructType,
    scale: int = 1,
) -> DataFrame:
    """Apply ``work`` to every tile that has both queries and items. ``scale`` multiplies the per-tile limit on each."""
    if "cell" not in catalogue.columns:
        queries, catalogue = (
            df.selectExpr("*", "0 AS cell") for df in (queries, catalogue)
        )
        excluded = None if excluded is None else excluded.selectExpr("*", "0 AS cell")
    elif excluded is not None:
        excluded = lookup(
            excluded, catalogue.selectExpr("id AS item", "cell"), "item", "inner"
        )

    layout = TileLayout.of(queries, catalogue, scale)
    band_start = "grid.first + int(pmod(xxhash64(id), grid.bands)) * grid.shards"
    shard_index = "int(pmod(xxhash64(item), grid.shards))"
    band_tiles = f"sequence({band_start}, {band_start} + grid.shards - 1)"
    shard_tiles = f"sequence(grid.first + {shard_index}, grid.first + grid.bands * grid.shards - 1, grid.shards)"

    def explode_to_tiles(df: DataFrame, tiles_expr: str) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased_columns = [f"{name} AS {name}" for name in df.columns if name != "cell"]
        grid_df = df.withColumn("grid", layout.grid).where("grid IS NOT NULL")
        return grid_df.selectExpr(f"explode({tiles_expr}) AS tile", *aliased_columns)

    if layout.item_copies > REPLICAS_PER_TASK:
        catalogue = catalogue.repartition(
            math.ceil(layout.item_copies / REPLICAS_PER_TASK), "id"
        )
    tiled_queries = explode_to_tiles(queries, band_tiles)
    home_columns = ["home"] if "home" in catalogue.columns else []
    tiled_items = explode_to_tiles(
        catalogue.selectExpr("id AS item", "vec", "cell", *home_columns), shard_tiles
    )
    if excluded is not None:
        # The hash depends on the data type, so ids need matching types to land in the same tile.
        exclusions_df = excluded.select(
            col("query").cast(queries.schema["id"].dataType).alias("id"),
            col("item").cast(catalogue.schema["id"].dataType),
            "cell",
        )
        tiled_queries = tiled_queries.unionByName(
            explode_to_tiles(exclusions_df, f"array({band_start} + {shard_index})"),
            allowMissingColumns=True,
        )

    result_schema = to_arrow_schema(schema)

    def process_tile(query_table: pa.Table, items: pa.Table) -> pa.Table:
        results = (
            [pa.table(rows, result_schema) for rows in work(tile)]
            if (tile := _build_tile_batch(query_table, items))
            else []
        )
        return pa.concat_tables(
            [result_schema.empty_table(), *results]
        ).combine_chunks()

    left, right = (
        df.repartitionById(layout.tasks, "tile").groupBy("tile")
        for df in (tiled_queries, tiled_items)
    )
    return left.cogroup(right).applyInArrow(process_tile, schema)


def _build_tile_batch(query_table: pa.Table, items: pa.Table) -> TileBatch | None:
    """Build a single batch from a whole tile, or return None if it has no queries or no items."""
    queries = query_table.filter(pc.is_valid(query_table["vec"]))
    if not (queries.num_rows and items.num_rows):
        return None
    items = items.sort_by("item")
    item_ids = items["item"].combine_chunks()
    item_matrix = to_matrix(items["vec"])
    homes = items["home"].to_numpy() if "home" in items.column_names else None
    return TileBatch(
        queries,
        item_ids,
        item_matrix,
        _get_excluded_indices(query_table, queries["id"].combine_chunks(), item_ids),
        homes,
    )


def _steps(tile: TileBatch) -> Iterator[TileBatch]:
    """Split a tile into smaller batches of queries."""
    queries, item_ids, item_matrix, (excluded_rows, excluded_columns), _ = tile
    batch_size = max(1, SCORES_PER_STEP // len(item_ids))
    for start in range(0, queries.num_rows, batch_size):
        batch_slice = slice(
            *np.searchsorted(excluded_rows, [start, start + batch_size])
        )
        excluded_indices = (
            excluded_rows[batch_slice] - start,
            excluded_columns[batch_slice],
        )
        yield TileBatch(
            queries.slice(start, batch_size), item_ids, item_matrix, excluded_indices
        )


def _get_excluded_indices(
    query_table: pa.Table, query_ids: pa.Array, item_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the tile's excluded pairs, sorted by row."""
    if "item" not in query_table.column_names:
        return np.empty(0, int), np.empty(0, int)
    indices = pa.table(
        {
            "row": pc.index_in(query_table["id"], query_ids),
            "column": pc.index_in(query_table["item"], item_ids),
        }
    )
    indices = indices.drop_null().sort_by("row")
    return indices["row"].to_numpy(), indices["column"].to_numpy()
