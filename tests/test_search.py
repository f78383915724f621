from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tasteloom.operators import norm_search, pruned_search, search
from tasteloom.operators.partial_products import PartialProductPruner
from tasteloom.plans import embeddings
from tests.frames import (
    to_pandas,
    to_matrix,
    query_pandas,
    to_sorted_tuples,
    normalize_rows,
)
from tests.sessions import get_executed_plan


def make_vector_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(matrix.astype(float).tolist())), "id long, vec array<double>"
    )


@pytest.fixture
def case(spark, monkeypatch):
    """Build a search case with many tiles and steps, using small integer vectors so that many scores tie."""
    monkeypatch.setattr(search, "ITEMS_PER_TILE", 16)
    monkeypatch.setattr(search, "QUERIES_PER_TILE", 8)
    monkeypatch.setattr(search, "SCORES_PER_STEP", 40)
    rng = np.random.default_rng(3)
    queries = rng.integers(-2, 3, (30, 3))
    items = rng.integers(-2, 3, (50, 3))
    exclusion_mask = rng.random((30, 50)) < 0.2
    exclusion_mask[0], exclusion_mask[1, 2:], queries[2] = True, True, 0
    excluded_df = spark.createDataFrame(
        [*np.argwhere(exclusion_mask).tolist(), (3, 999), (999, 3)],
        "query int, item int",
    )
    return (
        make_vector_df(spark, queries),
        make_vector_df(spark, items),
        excluded_df,
        queries @ items.T,
        exclusion_mask,
    )


def test_tiled_search_matches_brute_force(case):
    queries_df, items_df, excluded_df, scores, exclusion_mask = case
    expected = [
        (query, rank, item, row[item])
        for query, row in enumerate(scores)
        for rank, item in enumerate(
            sorted(np.flatnonzero(~exclusion_mask[query]), key=lambda item: -row[item])[
                :5
            ],
            start=1,
        )
    ]
    actual_df = search.top_k_matches(queries_df, items_df, 5, excluded_df)
    assert to_sorted_tuples(actual_df) == expected
    assert not any(
        node in get_executed_plan(actual_df)
        for node in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_counts_below_threshold_match_brute_force(case):
    queries_df, items_df, excluded_df, scores, exclusion_mask = case
    expected_counts = (((scores < 1) + (scores == 1) / 2) * ~exclusion_mask).sum(axis=1)
    actual_df = search.count_items_below_threshold(
        queries_df.selectExpr("*", "1D AS bar"), items_df, excluded_df
    )
    assert to_sorted_tuples(actual_df) == list(
        zip(range(30), expected_counts, (~exclusion_mask).sum(axis=1))
    )


def test_neighbours_of_selected_ids_can_include_self(spark):
    vectors_df = make_vector_df(
        spark, np.array([[1, 0], [2, 0], [0, 3], [-1, 0], [0, 0]])
    )
    query_ids_df = spark.createDataFrame([(1,), (4,)], "movie_id long")
    actual_df = search.nearest_neighbours(
        vectors_df, 10, of=query_ids_df, include_self=True
    )
    assert to_sorted_tuples(actual_df) == [
        (1, 1, 0, 1.0),
        (1, 2, 1, 1.0),
        (1, 3, 2, 0.0),
        (1, 4, 3, -1.0),
    ]


def assert_min_recall(
    actual: pd.DataFrame, exact_scores: pd.DataFrame, min_recall: float
) -> None:
    """Assert that ``actual`` holds valid top-10 results with recall of at least ``min_recall``.

    ``actual`` has query, rank, item and score columns, in that order. ``exact_scores`` is the
    full query-by-item score matrix, with ``-inf`` for excluded pairs.
    """
    query, rank, item, score = (actual[name].to_numpy() for name in actual.columns)
    rows = exact_scores.index.get_indexer(query)
    columns = exact_scores.columns.get_indexer(item)
    np.testing.assert_allclose(score, exact_scores.to_numpy()[rows, columns], atol=1e-9)
    assert sorted(zip(rows, rank)) == [
        (row, position) for row in range(len(exact_scores)) for position in range(1, 11)
    ]
    assert len(set(zip(rows, columns))) == len(actual)
    assert (
        score >= np.sort(exact_scores.to_numpy())[rows, -10] - 1e-9
    ).mean() >= min_recall


def cosine_similarities(vectors: pd.DataFrame) -> pd.DataFrame:
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool), -np.inf
    )


def load_song_vectors(data_dir: str) -> pd.DataFrame:
    return to_matrix(
        query_pandas(data_dir, "FROM token_vectors WHERE kind = 'song'"), "token"
    )


def test_approximate_song_neighbours_have_high_recall(spark, medium_dir):
    actual = to_pandas(embeddings.approx_similar_songs(spark, medium_dir))
    assert_min_recall(actual, cosine_similarities(load_song_vectors(medium_dir)), 0.93)


def test_approximate_recommendations_have_high_recall_and_exclude_replays(
    spark, medium_dir
):
    songs = load_song_vectors(medium_dir)
    replays = query_pandas(medium_dir, "FROM plays WHERE target = 1").query(
        "song_id in @songs.index"
    )
    member_vectors = (
        songs.loc[replays["song_id"]].groupby(replays["msno"].to_numpy()).mean()
    )
    replay_mask = (
        pd.crosstab(replays["msno"], replays["song_id"]).reindex(
            columns=songs.index, fill_value=0
        )
        > 0
    )
    exact_scores = (member_vectors @ songs.T).mask(replay_mask, -np.inf)[
        member_vectors.any(axis=1)
    ]
    assert_min_recall(
        to_pandas(embeddings.approx_top_songs_per_member(spark, medium_dir)),
        exact_scores,
        0.9,
    )


def test_pruned_search_is_exact_with_ties_and_scores_few_pairs_on_clustered_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(pruned_search, "FEWEST_CLUSTERED_ITEMS", 1000)
    rng = np.random.default_rng(6)
    vectors = (
        rng.normal(size=(30, 12)).repeat(25, axis=0) + rng.normal(0, 0.03, (750, 12))
    ).repeat(2, axis=0)
    actual = to_sorted_tuples(
        pruned_search.pruned_nearest_neighbours(
            make_vector_df(spark, vectors), 10, decimals=9
        )
    )
    expected = np.argsort(
        -cosine_similarities(pd.DataFrame(vectors)).to_numpy().round(9),
        axis=1,
        kind="stable",
    )[:, :10]
    assert [item for _, _, item, _ in actual] == expected.ravel().tolist()

    normalized_df = search.normalize_vectors(make_vector_df(spark, vectors))
    probes_df, items_df = pruned_search.plan_cell_probes(
        normalized_df,
        normalized_df,
        38,
        10,
        search.build_self_exclusions(normalized_df),
        9,
    )
    probes_per_cell, items_per_cell = (
        to_pandas(df)["cell"].value_counts() for df in (probes_df, items_df)
    )
    assert (probes_per_cell * items_per_cell).sum() < 0.2 * len(vectors) ** 2


def test_partial_product_pruner_fully_scores_few_pairs_on_unclustered_vectors():
    vectors = normalize_rows(
        pd.DataFrame(np.random.default_rng(7).normal(size=(20_000, 30)))
    ).to_numpy()
    pruner = PartialProductPruner(vectors)
    scores = vectors[:100] @ vectors.T
    rows, columns, _ = pruner.contenders(
        vectors[:100], (np.arange(100), np.arange(100)), 10, 1e-9
    )
    np.fill_diagonal(scores, -np.inf)
    assert set(zip(*np.nonzero(scores >= np.sort(scores)[:, -10, None]))) <= set(
        zip(rows, columns)
    )
    assert pruner.fully_scored < 0.1 * scores.size


def test_partial_product_search_is_exact_with_ties_exclusions_and_zero_vectors(spark):
    rng = np.random.default_rng(8)
    items = (
        (rng.normal(size=(1500, 9)) * np.arange(9, 0, -1) / 3).round().repeat(2, axis=0)
    )
    queries = np.vstack([np.zeros((1, 9)), items[:400:2]])
    exclusion_mask = rng.random((201, 3000)) < 0.01
    exclusion_mask[1, 4:] = True
    excluded_df = spark.createDataFrame(
        pd.DataFrame(np.argwhere(exclusion_mask), columns=["query", "item"])
    )
    queries_df = make_vector_df(spark, queries).selectExpr("*", "id / 7 AS offset")
    args = queries_df, make_vector_df(spark, items), 10, excluded_df
    assert PartialProductPruner(items).contenders(
        queries, np.nonzero(exclusion_mask), 10, 1e-9
    )
    assert to_sorted_tuples(
        search.top_k_matches(*args, partial_products=True)
    ) == to_sorted_tuples(search.top_k_matches(*args))


def test_low_norm_shards_are_skipped_without_changing_results(spark, monkeypatch):
    rng = np.random.default_rng(9)
    query_counts = []
    original_best_of_tiles = norm_search.best_of_tiles
    items = (
        (rng.normal(size=(310, 3)) * rng.lognormal(1, 1, (310, 1)))
        .round()
        .repeat(2, axis=0)
    )
    queries = np.vstack(
        [np.zeros((1, 3)), rng.integers(1, 4, (39, 3)) * rng.choice([-1, 1], (39, 3))]
    )
    excluded_df = spark.range(615).selectExpr(
        "IF(id < 612, 1, 2) AS query", "id AS item"
    )

    def spy_best_of_tiles(active_queries_df, *other_args):
        query_counts.append(active_queries_df.count())
        return original_best_of_tiles(active_queries_df, *other_args)

    monkeypatch.setattr(norm_search, "FEWEST_ITEMS_PER_SHARD", 20)
    monkeypatch.setattr(norm_search, "best_of_tiles", spy_best_of_tiles)
    queries_df = make_vector_df(spark, queries).selectExpr("*", "id / 7 AS offset")
    args = queries_df, make_vector_df(spark, items), 10, excluded_df
    assert to_sorted_tuples(
        norm_search.top_k_inner_products(*args)
    ) == to_sorted_tuples(search.top_k_matches(*args))
    # Only two queries reach the last shard: the zero vector, whose scores all tie, and the one with fewer than k eligible items.
    assert (
        len(query_counts) == 5 and query_counts[0] == 40 and query_counts[-2:] == [2, 2]
    )
