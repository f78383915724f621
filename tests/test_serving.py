from __future__ import annotations

import numpy as np
from tasteloom.plans import embeddings
from tasteloom.plans.inputs import capped_features
from tasteloom.plans.ranking_sql import STORED_RANKER_SCORES
from tests.frames import to_pandas, to_matrix, query_pandas, normalize_rows


def test_embedding_space_map_matches_pca_projection(spark, odd_dir):
    actual = (
        to_pandas(embeddings.embedding_space_map(spark, odd_dir))
        .set_index(["space", "id"])
        .sort_index()
    )
    all_vectors_sql = "SELECT kind, token, vec FROM token_vectors UNION ALL SELECT 'movie', movie_id, vec FROM movie_factors"
    for space, rows in query_pandas(odd_dir, all_vectors_sql).groupby("kind"):
        unit_vectors = normalize_rows(to_matrix(rows, "token"))
        centred = unit_vectors - unit_vectors.mean()
        components = np.linalg.svd(centred)[2][:3]
        components *= np.sign(components[range(3), np.abs(components).argmax(axis=1)])[
            :, None
        ]
        np.testing.assert_allclose(
            actual.loc[space][["x", "y", "z"]], centred @ components.T, atol=1e-9
        )
    titles = query_pandas(odd_dir, "FROM movies").set_index("movie_id")["name"]
    assert all(
        label == titles.get(int(movie_id))
        for movie_id, label in actual.loc["movie"]["label"].items()
    )
    assert actual.loc["artist"]["label"].tolist() == actual.loc["artist"].index.tolist()
