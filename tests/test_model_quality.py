"""Test model quality on the sample tables with each job's default settings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from tasteloom.plans import embeddings, factorization
from tasteloom.plans.deliveries_sql import READ_PLAYS_FILES
from tasteloom.plans.training_data_sql import RANKING_TRAINING_SET
from tasteloom.session import run_in_parallel
from tests.frames import to_pandas, query_pandas


def run_jobs_in_parallel(spark, data_dir: str, *jobs) -> list[pd.DataFrame]:
    return run_in_parallel(spark, lambda job: to_pandas(job(spark, data_dir)), jobs)


def test_similar_artists_are_replayed_consecutively_more_often_than_chance(
    spark, medium_dir
):
    similar = to_pandas(embeddings.trained_similar_artists(spark, medium_dir))
    artists = set(similar["artist_name"])
    replays = (
        query_pandas(medium_dir, RANKING_TRAINING_SET)
        .query("target == 1")
        .sort_values("row_id")
    )
    transitions = zip(
        replays["artist_name"], replays.groupby("msno")["artist_name"].shift()
    )
    adjacent_pairs = {
        frozenset(transition)
        for transition in transitions
        if len(artists.intersection(transition)) == 2
    }
    is_adjacent = [
        frozenset(pair) in adjacent_pairs
        for pair in zip(similar["artist_name"], similar["similar_artist"])
    ]
    assert np.mean(is_adjacent) >= 1.5 * len(adjacent_pairs) / (
        len(artists) * (len(artists) - 1) / 2
    )


def test_implicit_als_converges_near_loss_lower_bound(spark, medium_dir):
    losses = to_pandas(
        factorization.implicit_als_loss_curve(spark, medium_dir)
    ).sort_values("round")
    likes = query_pandas(medium_dir, "FROM ratings WHERE rating > 3")
    # Every confidence is at least 1, so the optimal unweighted regularized fit is a lower bound on the loss.
    singular_values = np.linalg.svd(
        pd.crosstab(likes["user_id"], likes["movie_id"]).clip(upper=1), compute_uv=False
    )
    penalty = factorization.COUNT_WEIGHTED_ALS.penalty
    rank = factorization.COUNT_WEIGHTED_ALS.rank
    lower_bound = (
        (singular_values[rank:] ** 2).sum()
        + (2 * penalty * singular_values[:rank] - penalty**2).sum()
    ) / losses["total_confidence"]
    assert (
        losses["loss"].is_monotonic_decreasing
        and 1 <= (losses["loss"] / lower_bound).iloc[-1] <= 1.03
    )
