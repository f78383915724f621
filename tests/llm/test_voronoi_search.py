from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from tasteloom.llm.voronoi_search import SphereProjection, VoronoiSearch, quantize
from tests.llm.corpus import to_multiset, with_conflicting_columns

SMALL_TILE_SEARCH = VoronoiSearch(k=4, queries_per_group=10, items_per_block=100)


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vec array<long>")
    )


def brute_force_search(queries, items, k: int) -> Counter:
    def filter_valid(rows):
        return [
            (vec_id, vec)
            for vec_id, vec in rows
            if None not in (vec_id, vec) and None not in vec
        ]

    neighbors = Counter()
    for query_id, query in dict(filter_valid(queries)).items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vec)), item_id)
            for item_id, vec in filter_valid(items)
            if item_id != query_id
        )
        neighbors.update(
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(scores[:k], 1)
        )
    return neighbors


def make_clustered_vectors(count: int = 3000) -> list:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return list(
        enumerate(
            (centroids[np.arange(count) % 30] + rng.normal(0, 3, (count, 16)))
            .astype(int)
            .tolist()
        )
    )


def test_top_k_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    items = list(
        enumerate(
            (rng.integers(-2, 3, (400, 4)) * rng.integers(1, 4, (400, 1))).tolist()
        )
    )
    edge_cases = [
        (500, [0] * 4),
        (501, []),
        (502, [9, 9]),
        (502, [9, 9]),
        (503, None),
        (504, [1, None]),
        (None, [50] * 4),
    ]
    items += edge_cases + [(600 + i, [2, 2, 2, 2]) for i in range(200)]
    queries = items[::9] + edge_cases
    assert to_multiset(
        SMALL_TILE_SEARCH.top_k(vectors(spark, queries), vectors(spark, items))
    ) == brute_force_search(queries, items, 4)


def test_top_k_prunes_most_items_and_stays_exact_on_clustered_data(spark):
    items = make_clustered_vectors()
    queries = items[::7]
    assert to_multiset(
        SMALL_TILE_SEARCH.top_k(vectors(spark, queries), vectors(spark, items))
    ) == brute_force_search(queries, items, 4)
    input_dfs = [
        spark.createDataFrame(rows, "id long, vec array<long>")
        for rows in (queries, items)
    ]
    _, tiled_items_df = SMALL_TILE_SEARCH.tiles(
        *input_dfs,
        SphereProjection(16, max(math.hypot(*vec) for _, vec in items)),
        cells=100,
    )
    assert (
        tiled_items_df.count()
        < 0.2 * len(items) * len(queries) / SMALL_TILE_SEARCH.queries_per_group
    )


def test_top_k_with_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    items = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    assert to_multiset(
        VoronoiSearch().top_k(vectors(spark, items), vectors(spark, items))
    ) == brute_force_search(items, items, 10)
    assert (
        VoronoiSearch()
        .top_k(vectors(spark, items[:1]), vectors(spark, items[:1]))
        .count()
        == 0
    )
    with pytest.raises(PythonException, match="OverflowError"):
        VoronoiSearch().top_k(
            vectors(spark, [(1, [2**40])]), vectors(spark, items)
        ).collect()


def test_large_norm_vectors_are_accepted_when_scores_do_not_overflow(spark):
    items = [(0, [1024, 0]), (1, [512, 0]), (2, [0, 3 * 10**16])]
    assert to_multiset(
        VoronoiSearch().top_k(vectors(spark, items), vectors(spark, items))
    ) == brute_force_search(items, items, 10)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantize("embedding", 1024))
        .collect()
    )
    assert [vec for (vec,) in actual] == [[512, -1], [], None, None, None, None]
