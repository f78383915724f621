"""Training sets, cross-validation folds and holdouts, all independent of physical row order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct

from tasteloom.functions.draws import DEFAULT_SEED
from tasteloom.operators.interactions import USER_MOVIE_KEY, filter_likes
from tasteloom.operators.joins import lookup
from tasteloom.operators.ordering import first_per_key, with_row_number
from tasteloom.operators.sampling import sample_exactly, ticket

# Maximum number of rows that one member contributes to a ranking training set.
MAX_ROWS_PER_MEMBER = 1023
NUM_FOLDS = 5
HOLDOUT_ROWS = 1000


def cap_rows_per_member(df: DataFrame, limit: int = MAX_ROWS_PER_MEMBER) -> DataFrame:
    """Keep each member's earliest ``limit`` rows, so that no single account dominates a ranker."""
    return first_per_key(df, ["msno"], ["row_id"], limit, "_place").drop("_place")


def assign_balanced_folds(
    df: DataFrame, group: str = "msno", folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign each group to one fold, numbered from 1, and return ``(group, size, fold)``.

    Groups are assigned by descending size in snake order (1, 2, 3, 3, 2, 1, ...), so fold sizes
    differ by at most the size of the largest group.
    """
    group_sizes = df.groupBy(group).agg(count("*").alias("size"))
    cycle_index = (col("position") - 1) % (2 * folds)
    fold = least(cycle_index + 1, 2 * folds - cycle_index).cast("int")
    return with_row_number(group_sizes, [], [-col("size"), group]).select(
        group, "size", fold.alias("fold")
    )


def with_group_folds(
    df: DataFrame, group: str = "msno", folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a ``fold`` column such that no group spans multiple folds."""
    return lookup(
        df, assign_balanced_folds(df, group, folds).drop("size"), group
    ).select(*df.columns, "fold")


def with_row_folds(
    df: DataFrame, group: str = "msno", folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a ``fold`` column by assigning each group's rows round-robin, spreading the group across all folds."""
    numbered_df = with_row_number(df, [group], ["row_id"], "fold")
    return numbered_df.withColumn("fold", ((col("fold") - 1) % folds + 1).cast("int"))


def with_holdout(
    df: DataFrame, size: int | float = HOLDOUT_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``held_out`` flag, true for exactly ``size`` uniformly sampled rows, or for all rows if there are fewer.

    A float ``size`` is a fraction of the row count, rounded up. Only the largest random sort key in the
    sample is collected, and each row compares its own key with that cutoff.
    """
    size = math.ceil(size * df.count()) if isinstance(size, float) else size
    sort_key = ticket("row_id", seed)
    cutoff = (
        sample_exactly(df.select("row_id"), size, "row_id", seed)
        .agg(F.max(sort_key))
        .first()[0]
    )
    if cutoff is None:
        return df.withColumn("held_out", lit(False))
    return df.withColumn(
        "held_out",
        sort_key
        <= struct(lit(cutoff.draw).alias("draw"), lit(cutoff.key).alias("key")),
    )


def with_temporal_holdout(ratings: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Add a ``held_out`` flag, true for all ratings of the latest ``1 / holdout_divisor`` of each user's movies.

    The number of movies is rounded down. They are ordered by the user's last rating time (nulls first), then by id.
    """
    pairs_df = ratings.groupBy(USER_MOVIE_KEY).agg(
        F.max("rated_at").alias("last_rated")
    )
    numbered_df = with_row_number(pairs_df, ["user_id"], ["last_rated", "movie_id"])
    with_counts_df = lookup(
        numbered_df,
        pairs_df.groupBy("user_id").agg(count("*").alias("movies")),
        "user_id",
    )
    return lookup(
        ratings,
        with_counts_df.selectExpr(
            *USER_MOVIE_KEY,
            f"position > movies - movies DIV {holdout_divisor} AS held_out",
        ),
        USER_MOVIE_KEY,
    )


def get_latest_likes(ratings: DataFrame) -> DataFrame:
    """Return the user-movie pair of each user's most recent like, for users who like at least two movies.

    Null timestamps count as the earliest, and ties are broken by the highest movie id.
    """
    latest_df = (
        filter_likes(ratings)
        .groupBy("user_id")
        .agg(
            F.max(struct("rated_at", "movie_id"))["movie_id"].alias("latest"),
            (F.min("movie_id") < F.max("movie_id")).alias("has_others"),
        )
    )
    return (
        latest_df.filter("has_others")
        .withColumnRenamed("latest", "movie_id")
        .select(USER_MOVIE_KEY)
    )
