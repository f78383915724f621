"""Members' listening sequences (sentences), stored as one row per token so that no sequence has to fit in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tasteloom.operators.joins import lookup
from tasteloom.operators.ordering import with_row_number


def build_vocabulary(plays: DataFrame, token_column: str, min_count: int) -> DataFrame:
    """Return the tokens that occur at least ``min_count`` times, with their ``occurrences`` and an ``id``.

    The id is the token's minimum ``row_id``, which is unique and avoids sorting the tokens.
    """
    grouped = plays.filter(col(token_column).isNotNull()).groupBy(token_column)
    token_counts = grouped.agg(
        count("*").alias("occurrences"), F.min("row_id").cast("bigint").alias("id")
    )
    return token_counts.filter(col("occurrences") >= min_count)


def build_sentences(plays: DataFrame, token_column: str, min_count: int) -> DataFrame:
    """Return each play's token with its 1-based ``position`` in the member's log and an ``in_vocabulary`` flag.

    ``plays`` is scanned several times, so it should be materialized.
    """
    vocabulary_df = build_vocabulary(plays, token_column, min_count).select(
        token_column, "occurrences"
    )
    numbered_df = lookup(
        with_row_number(plays, ["msno"], ["row_id"], stored=True),
        vocabulary_df,
        token_column,
    )
    return numbered_df.select(
        "msno",
        "position",
        token_column,
        col("occurrences").isNotNull().alias("in_vocabulary"),
    )
