"""Convert star ratings to weighted likes for training, and compute summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    split,
    struct,
)

from tasteloom.operators.joins import lookup

# The lowest star rating that counts as a like.
LIKE_THRESHOLD = 4

USER_MOVIE_KEY = ["user_id", "movie_id"]


def filter_likes(ratings: DataFrame, threshold: int = LIKE_THRESHOLD) -> DataFrame:
    return ratings.filter(col("rating") >= threshold)


def aggregate_likes(ratings: DataFrame, threshold: int = LIKE_THRESHOLD) -> DataFrame:
    """Return the user-movie interaction matrix in long format. ``weight`` is the number of likes per pair."""
    return (
        filter_likes(ratings, threshold)
        .groupBy(USER_MOVIE_KEY)
        .agg(count("*").alias("weight"))
    )


def mean_rating(ratings: DataFrame) -> float:
    """Return the mean rating, or 0 if there are no ratings."""
    return ratings.agg(avg("rating")).first()[0] or 0.0


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the distinct user, movie and pair counts, the row count, the maximum ids and the mean rating."""
    pair_stats = ratings.groupBy(USER_MOVIE_KEY).agg(
        count("*").alias("times"), F.sum("rating").alias("stars")
    )
    return pair_stats.selectExpr(
        "count(DISTINCT user_id) AS users",
        "count(DISTINCT movie_id) AS movies",
        "count(*) AS pairs",
        "coalesce(sum(times), 0) AS rating_rows",
        "max(user_id) AS max_user_id",
        "max(movie_id) AS max_movie_id",
        "sum(stars) / sum(times) AS mean_rating",
    )


def with_titles(
    df: DataFrame, movies: DataFrame, id_column: str = "movie_id"
) -> DataFrame:
    """Add the ``name`` of the movie in ``id_column``, or null if it is not in the catalogue."""
    return lookup(
        df, movies.select(col("movie_id").alias(id_column), "name"), id_column
    )


def compute_genre_match(
    recommendations: DataFrame, likes: DataFrame, movies: DataFrame
) -> DataFrame:
    """For each user with recommendations, return their most-liked genre and the number of recommendations in it."""
    genres = movies.select(
        "movie_id",
        array_distinct(array_remove(split("category", r"\|"), "")).alias("genres"),
    )
    top_genres = (
        lookup(likes.select(USER_MOVIE_KEY), genres, "movie_id", "inner")
        .select("user_id", explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .count()
        .groupBy("user_id")
        .agg(
            F.min(struct(-col("count"), "genre"))["genre"].alias("top_genre"),
            F.max("count").alias("liked"),
        )
    )
    joined_df = lookup(recommendations.select(USER_MOVIE_KEY), genres, "movie_id").join(
        top_genres, "user_id", "left"
    )
    return joined_df.groupBy(
        "user_id", "top_genre", coalesce("liked", lit(0)).alias("liked_in_genre")
    ).agg(
        count("*").alias("recommended"),
        count_if(array_contains("genres", col("top_genre"))).alias(
            "recommended_in_genre"
        ),
    )
