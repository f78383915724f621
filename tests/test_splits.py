from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tasteloom.operators import splits
from tasteloom.operators.metrics import auc_per_group, summarize_fold_auc
from tasteloom.plans.training_data import member_folds, random_holdout
from tests.frames import to_pandas, to_sorted_tuples

SCORED_SCHEMA = "fold int, msno string, score double, target int"


def test_fold_sizes_differ_by_at_most_largest_member_row_count(spark, medium_dir):
    folds = to_pandas(member_folds(spark, medium_dir))
    fold_sizes = folds.groupby("fold")["training_rows"].sum()
    assert fold_sizes.index.tolist() == [1, 2, 3, 4, 5] and folds["msno"].is_unique
    assert fold_sizes.max() - fold_sizes.min() <= folds["training_rows"].max()


def test_holdout_has_exact_size_and_is_evenly_distributed(spark, medium_dir):
    holdout_mask = (
        to_pandas(random_holdout(spark, medium_dir))
        .sort_values("row_id")["side"]
        .eq("test")
        .to_numpy()
    )
    assert holdout_mask.sum() == 1000
    assert all(55 <= decile.sum() <= 145 for decile in np.array_split(holdout_mask, 10))


def test_latest_like_is_held_out_only_for_users_with_multiple_liked_movies(spark):
    ratings = [
        (1, 7, 5, None),
        (1, 3, 4, 10),
        (1, 2, 4, 10),
        (1, 9, 1, 99),
        (2, 1, 5, 1),
        (2, 1, 5, 2),
    ]
    ratings_df = spark.createDataFrame(
        ratings, "user_id long, movie_id long, rating int, rated_at long"
    )
    assert to_sorted_tuples(splits.get_latest_likes(ratings_df)) == [(1, 3)]


def test_auc_counts_ties_as_half_and_skips_single_class_groups(spark):
    rows = [
        (1, "a", 0.1, 0),
        (1, "a", 0.4, 0),
        (1, "a", 0.4, 1),
        (1, "a", 0.8, 1),
        (1, "b", 0.9, 0),
        (1, "b", 0.2, 1),
    ]
    scored_df = spark.createDataFrame([*rows, (2, "c", 0.5, 1)], SCORED_SCHEMA)
    assert to_sorted_tuples(auc_per_group(scored_df, ["msno"])) == [
        ("a", 2, 2, 0.875),
        ("b", 1, 1, 0.0),
        ("c", 1, 0, None),
    ]
    assert to_sorted_tuples(summarize_fold_auc(scored_df, folds=3)) == [
        ("avg", 7, 2, 0.4375),
        ("split: 1", 6, 2, 0.4375),
        ("split: 2", 1, 0, None),
        ("split: 3", 0, 0, None),
    ]


@pytest.mark.parametrize("score", [None, float("nan")])
def test_auc_raises_on_null_or_nan_score(spark, score):
    with pytest.raises(PySparkException, match="score is null or NaN"):
        auc_per_group(
            spark.createDataFrame([(1, "a", score, 1)], SCORED_SCHEMA), ["msno"]
        ).collect()
