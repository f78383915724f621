"""Exact deduplication by 128-bit content hash, verified by byte comparison. Uses only built-in functions.

Hashes are counted first, and only texts with a repeated hash are shuffled for comparison. Each such text is
shuffled at most once per task, so duplicate groups can be arbitrarily large.

Texts are compared in full, without normalization; a null text equals the empty string. Rows with a repeated id get
no special handling. A row with a null id is kept only if all of its duplicates also have null ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    min_by,
    struct,
    unhex,
)

from tasteloom.llm.screening import with_bloom_flag
from tasteloom.operators.joins import lookup
from tasteloom.session import materialize

KeepStrategy = Literal["smallest", "largest"]
Hasher = Callable[[Column], Column]

KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def content_bytes(text_col: str = "text") -> Column:
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def content_hash(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    extra_cols: Sequence[Column] = (),
    hasher: Hasher = content_hash,
) -> DataFrame:
    """Map each row of ``docs`` (``doc_id``, ``text``) to the id to keep among the rows with the same text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, followed by the ``extra_cols`` expressions.
    Other columns are ignored, and empty input returns no rows.
    """
    hash_col = hasher(content_bytes()).alias("_hash")
    fingerprints = materialize(docs.select("doc_id", hash_col, *extra_cols))
    contents = docs.select(
        "doc_id", hash_col, content_bytes().alias("_content"), *extra_cols
    )
    candidates = with_bloom_flag(
        contents, materialize(_find_duplicate_hashes(fingerprints)), "_hash"
    ).filter("suspect")
    group_aggs = [
        KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    ]
    groups = materialize(
        candidates.groupBy("_hash", "_content").agg(*group_aggs).drop("_content")
    )

    collisions = _find_duplicate_hashes(groups)
    if collisions.isEmpty():
        members = lookup(fingerprints, groups, "_hash")
    else:
        # Rows affected by a hash collision are joined to their group on content instead.
        colliding_rows = lookup(
            candidates.drop("suspect"), collisions, "_hash", "left_semi"
        )
        by_content = lookup(
            colliding_rows,
            colliding_rows.groupBy("_content").agg(*group_aggs),
            "_content",
        ).drop("_content")
        members = lookup(
            lookup(fingerprints, collisions, "_hash", "left_anti"), groups, "_hash"
        ).unionByName(by_content)

    keep_id = coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *fingerprints.columns[2:],
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", hasher: Hasher = content_hash
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, preserving all columns."""
    hashed = docs.select(
        "doc_id",
        "text",
        hasher(content_bytes()).alias("_hash"),
        struct("*").alias("row"),
    )
    flagged = with_bloom_flag(
        hashed, materialize(_find_duplicate_hashes(hashed)), "_hash"
    )
    sort_key = {"smallest": col("doc_id"), "largest": bitwise_not("doc_id")}[keep]
    first_row = min_by("row", struct(isnull("doc_id"), sort_key)).alias("row")
    deduplicated = (
        flagged.filter("suspect").groupBy("_hash", content_bytes()).agg(first_row)
    )
    return (
        flagged.filter("NOT suspect")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("_hash").count().filter("count > 1").select("_hash")
