"""Jobs that evaluate the stored factor model against the current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteloom.models.factor_losses import (
    hinge_pair_losses,
    logistic_pair_losses,
    squared_errors,
)
from tasteloom.operators.interactions import USER_MOVIE_KEY, aggregate_likes
from tasteloom.plans.inputs import load_factor_model
from tasteloom.sources.tables import read_table


def predicted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's predicted rating and raw dot product for each rated (user, movie) pair."""
    pairs = read_table(spark, data_dir, "ratings").select(USER_MOVIE_KEY).distinct()
    return load_factor_model(spark, data_dir).predict(pairs)


def stored_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's mean squared error on ratings and on likes, with scored and skipped row counts."""
    return squared_errors(
        load_factor_model(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def bpr_pair_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's pairwise logistic loss for each liked pair against one sampled negative."""
    model = load_factor_model(spark, data_dir, with_mean=False)
    return logistic_pair_losses(
        model, aggregate_likes(read_table(spark, data_dir, "ratings"))
    )


def warp_pair_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sampled negative that violates the stored model's margin, and its loss, for each liked pair."""
    model = load_factor_model(spark, data_dir, with_mean=False)
    return hinge_pair_losses(
        model, aggregate_likes(read_table(spark, data_dir, "ratings"))
    )
