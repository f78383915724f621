from __future__ import annotations

import math

import pytest
from tasteloom.plans.factor_checks import bpr_pair_losses, warp_pair_losses
from tasteloom.plans.training_data import negative_samples
from tasteloom.plans.training_data_sql import LIKED_MATRIX
from tests.frames import to_pandas, to_matrix, query_pandas, to_sorted_tuples

LIKES = {
    1: [10, 30, 31],
    2: [-5, 99],
    3: [-5, 10, 30, 31, 40],
    4: [-5, 10, 30, 31, 40, 99],
}


@pytest.fixture
def liked(spark):
    pairs = [(user, movie) for user, movies in LIKES.items() for movie in movies]
    return spark.createDataFrame(pairs, "user_id long, movie_id long")


def test_pairs_without_a_negative_are_kept_and_counted(spark, odd_dir, output):
    samples = to_pandas(negative_samples(spark, odd_dir, output.path))
    assert len(samples) == len(query_pandas(odd_dir, LIKED_MATRIX))
    assert set(samples.loc[samples["negative_id"].isna(), "user_id"]) == {9}
    assert output.table("negative_samples").notes() == {"pairs_without_negative": 18}


def load_stored_model(data_dir: str):
    """Return the stored model's dot-product scores, its liked pairs, and each user's candidate negatives."""
    users, movies = (
        to_matrix(query_pandas(data_dir, f"FROM {side}_factors"), f"{side}_id")
        for side in ("user", "movie")
    )
    likes = query_pandas(data_dir, LIKED_MATRIX).query("movie_id in @movies.index")
    pairs = {
        (user, movie)
        for user, movie in zip(likes["user_id"], likes["movie_id"])
        if user in users.index
    }
    candidates = {
        user: {movie for movie in likes["movie_id"] if (user, movie) not in pairs}
        for user in users.index
    }
    return users @ movies.T, pairs, candidates


def test_bpr_losses_are_computed_from_sampled_negative(spark, odd_dir):
    scores, pairs, candidates = load_stored_model(odd_dir)
    rows = to_sorted_tuples(bpr_pair_losses(spark, odd_dir))
    assert [row[:2] for row in rows] == sorted(pairs)
    for user, movie, negative, *values in rows:
        if candidates[user]:
            margin = scores.loc[user, movie] - scores.loc[user, negative]
            assert negative in candidates[user]
            assert values == pytest.approx(
                [margin, math.log1p(math.exp(-margin)), 1 / (1 + math.exp(margin))]
            )
        else:
            assert [negative, *values] == [None] * 4


def test_warp_sampling_stops_at_first_margin_violation(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        scores, pairs, candidates = load_stored_model(data_dir)
        rows = to_sorted_tuples(warp_pair_losses(spark, data_dir))
        assert [row[:2] for row in rows] == sorted(pairs)
        for user, movie, samples, negative, weight, loss in rows:
            violations = [
                1 + scores.loc[user, sample] - scores.loc[user, movie]
                for sample in samples
            ]
            assert set(samples) <= candidates[user] and all(
                violation <= 0 for violation in violations[:-1]
            )
            if samples and violations[-1] > 0:
                assert negative == samples[-1]
                assert (weight, loss) == pytest.approx(
                    (math.log(10 // len(samples)), weight * violations[-1])
                )
            else:
                assert (len(samples), negative, weight, loss) == (
                    10 if candidates[user] else 0,
                    None,
                    0,
                    0,
                )
