"""Run training jobs briefly on the edge-case tables and recompute their results from the saved models."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tasteloom.models.implicit_als import ImplicitALS
from tasteloom.plans import embeddings, factorization
from tasteloom.plans.training_data_sql import RANKING_TRAINING_SET
from tasteloom.sources.store import Folder
from tests.frames import to_pandas, to_matrix, roc_auc, query_pandas, normalize_rows
from tests.learners import FAST_ARTIST_TASTE


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> Folder:
    """Share one output folder across all movie jobs so that each model is trained only once."""
    return Folder(spark, str(tmp_path_factory.mktemp("models")))


def assert_top_ten(rankings: pd.DataFrame, expected_scores: pd.DataFrame) -> None:
    """Assert that ``rankings`` holds the ten highest-scoring items for each query.

    ``rankings`` has query, rank, item and score columns, in that order. ``expected_scores`` is the
    full query-by-item score matrix, with NaN for excluded pairs.
    """
    rankings = rankings.set_axis(
        ["query", "rank", "item", "score"], axis=1
    ).sort_values("rank")
    assert set(rankings["query"]) == set(expected_scores.dropna(how="all").index)
    for query, ranked in rankings.groupby("query"):
        top_scores = expected_scores.loc[query].dropna().nlargest(10)
        assert (
            ranked["rank"].tolist() == list(range(1, len(top_scores) + 1))
            and ranked["item"].is_unique
        )
        np.testing.assert_allclose(ranked["score"], top_scores, rtol=0, atol=1e-12)
        np.testing.assert_allclose(
            ranked["score"],
            expected_scores.loc[query, ranked["item"]],
            rtol=0,
            atol=1e-12,
        )


def cosine_similarities(
    vectors: pd.DataFrame, include_self: bool = False
) -> pd.DataFrame:
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool) & (not include_self)
    )


def lookup_titles(data_dir: str, movie_ids: pd.Series) -> list:
    titles = query_pandas(data_dir, "FROM movies").set_index("movie_id")["name"]
    return [titles.get(movie_id) for movie_id in movie_ids]


def test_song_als_indexes_ids_with_replays_in_byte_order_and_fits_replays(
    spark, odd_dir
):
    learner = ImplicitALS(rank=8, iterations=3, penalty=0.1)
    factors = to_pandas(factorization.song_als_factors(spark, odd_dir, learner=learner))
    replays = query_pandas(odd_dir, "FROM plays WHERE target = 1")
    members, songs = (rows.sort_values("code") for _, rows in factors.groupby("side"))
    for rows, key in ((members, "msno"), (songs, "song_id")):
        assert list(zip(rows["code"], rows["id"])) == list(
            enumerate(sorted(set(replays[key]), key=str.encode))
        )
    scores = to_matrix(members, "id") @ to_matrix(songs, "id").T
    assert (
        roc_auc(
            scores.to_numpy().ravel(),
            pd.crosstab(replays["msno"], replays["song_id"]).to_numpy().ravel(),
        )
        > 0.9
    )


def test_similar_artists_match_nearest_neighbors_of_saved_vectors(
    spark, odd_dir, output
):
    rankings = to_pandas(
        embeddings.trained_similar_artists(
            spark, odd_dir, output.path, FAST_ARTIST_TASTE
        )
    )
    replay_counts = (
        query_pandas(odd_dir, RANKING_TRAINING_SET)
        .query("target == 1")["artist_name"]
        .value_counts()
    )
    assert set(rankings["artist_name"]) == set(replay_counts[replay_counts >= 2].index)
    assert_top_ten(
        rankings,
        cosine_similarities(
            to_matrix(to_pandas(output.table("vectors").read()), "artist_name")
        ),
    )
