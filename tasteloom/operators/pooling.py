"""Pool the vectors of each member's replayed songs or artists into a taste vector, and score against it.

A vector table has the columns ``token`` and ``vec``; ``token_column`` is the column in the
plays table that joins to ``token``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    when,
)

from tasteloom.functions.vectors import (
    to_double_array,
    divide_vector,
    dot,
    norm,
    vector_sum,
    zeros,
)
from tasteloom.operators.joins import lookup
from tasteloom.operators.pruned_search import pruned_top_k_matches
from tasteloom.operators.search import normalize_vectors
from tasteloom.session import checkpoint

# A mean of unit vectors with a norm below this is effectively zero and has no meaningful direction.
MIN_MEAN_NORM = 1e-9


def count_replays(plays: DataFrame, token_column: str) -> DataFrame:
    """Return ``(msno, token, times)``: the number of plays with target 1 per member and token."""
    replays = plays.filter("target = 1").select(
        "msno", col(token_column).alias("token")
    )
    return replays.groupBy("msno", "token").agg(count("*").alias("times"))


def sum_vectors(replays: DataFrame, vectors: DataFrame, vector_size: int) -> DataFrame:
    """Return ``(msno, vec, pooled)``: the sum of each member's vectors, weighted by ``times``.

    Tokens without a vector are skipped; a member with only such tokens gets a zero vector. ``replays``
    may be a streaming DataFrame.
    """
    sums = (
        lookup(replays, vectors.select("token", to_double_array("vec")), "token")
        .groupBy("msno")
        .agg(
            vector_sum("vec", vector_size, weight="times").alias("vec"),
            expr("sum(IF(vec IS NULL, 0, times)) AS pooled"),
        )
    )
    return sums.withColumn(
        "vec", when(col("pooled") > 0, col("vec")).otherwise(zeros(vector_size))
    )


def sums_to_means(sums: DataFrame) -> DataFrame:
    """Convert the output of ``sum_vectors`` to mean vectors."""
    return sums.withColumn("vec", divide_vector("vec", greatest("pooled", lit(1))))


def with_affinity_score(
    plays: DataFrame,
    token_column: str,
    taste_vectors: DataFrame,
    vectors: DataFrame,
    vector_size: int,
) -> DataFrame:
    """Add ``fit``, the dot product of the member and token vectors, or 0 if either is missing.

    Also adds ``known_member``, ``known_token`` and ``pooled``, the number of plays pooled for the member.

    Unless the members can be broadcast, one vector must be shuffled with each play. The token vector is joined first
    because it is single precision and half the size of the member vector. The dot product is in double precision.
    """
    members = taste_vectors.select("msno", "pooled", col("vec").alias("_taste"))
    tokens = vectors.select(
        col("token").alias(token_column), col("vec").alias("_token")
    )
    return lookup(lookup(plays, tokens, token_column), members, "msno").select(
        *plays.columns,
        col("_taste").isNotNull().alias("known_member"),
        col("_token").isNotNull().alias("known_token"),
        coalesce("pooled", lit(0)).alias("pooled"),
        coalesce(dot("_taste", "_token", vector_size), lit(0.0)).alias("fit"),
    )


def find_nearest_to_lists(
    lists: DataFrame,
    vectors: DataFrame,
    vector_size: int,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return ``(msno, rank, token, similarity)``: the tokens nearest each list's centroid, excluding its own tokens.

    ``lists`` holds distinct ``(msno, token)`` pairs and is scanned multiple times. A list's centroid is the
    mean of its tokens' unit vectors.
    """
    catalogue = checkpoint(normalize_vectors(vectors.selectExpr("token AS id", "vec")))
    equally_weighted = lists.withColumn("times", lit(1))
    means = sums_to_means(
        sum_vectors(equally_weighted, catalogue.toDF("token", "vec"), vector_size)
    ).selectExpr("msno AS id", "vec")
    queries = normalize_vectors(checkpoint(means).filter(norm("vec") >= MIN_MEAN_NORM))
    excluded = lists.selectExpr("msno AS query", "token AS item")
    return pruned_top_k_matches(queries, catalogue, k, excluded, decimals).toDF(
        "msno", "rank", "token", "similarity"
    )


def explode_vector(df: DataFrame, vector_column: str = "vec") -> DataFrame:
    """Explode a vector column into one row per element, with a 0-based ``dim`` and its ``value``."""
    return df.select(
        *[
            posexplode(name).alias("dim", "value") if name == vector_column else name
            for name in df.columns
        ]
    )
