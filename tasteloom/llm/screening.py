"""Bloom filter joins that find the few wide rows matching a narrow key table without shuffling the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tasteloom.operators.joins import lookup

FEWEST_WORDS = 1 << 14
MOST_WORDS = 1 << 20
BITS_PER_KEY = 4
# These load factors give false positive rates of about 1 in 200 and 1 in 6, respectively.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 16


def with_bloom_flag(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``suspect`` column that is true for rows whose keys are in ``keys_df``, and for rare false positives.

    The Bloom filter is stored as a table of 64-bit words. ``keys_df`` is scanned once to size it and once to
    build it, and at most ``MOST_WORDS`` words are broadcast. With too many keys the filter is skipped and every
    row is flagged, so the joins below fall back to regular joins with a single scan and the same result.
    """
    key_hash = xxhash64(*keys)
    (num_keys,) = keys_df.select(approx_count_distinct(key_hash)).first()
    if num_keys > MOST_WORDS * MAX_KEYS_PER_WORD:
        return df.withColumn("suspect", lit(True))

    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    bitmask = reduce(
        lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", expr("1L"), pos)),
        bit_positions,
        expr("0L"),
    )
    num_words = min(max(num_keys // KEYS_PER_WORD, FEWEST_WORDS), MOST_WORDS)
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_match = coalesce(bitwise_not("_bits").bitwiseAND(bitmask) == 0, lit(False))
    return df.join(broadcast(bloom_filter), word_index == col("_word"), "left").select(
        *df.columns, might_match.alias("suspect")
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys are in ``keys_df``, plus false positives, without shuffling ``df``."""
    return with_bloom_flag(df, keys_df, *keys).filter("suspect").drop("suspect")


def bloom_anti_join(df: DataFrame, small_df: DataFrame, *keys: str) -> DataFrame:
    """Anti join that shuffles only the rows that might match, at the cost of scanning ``df`` twice."""
    flagged = with_bloom_flag(df, small_df, *keys)
    return (
        lookup(flagged.filter("suspect"), small_df, keys, "left_anti")
        .union(flagged.filter("NOT suspect"))
        .drop("suspect")
    )


def bloom_left_join(df: DataFrame, small_df: DataFrame, *keys: str) -> DataFrame:
    """Left join that shuffles only the rows that might match, at the cost of scanning ``df`` twice."""
    flagged = with_bloom_flag(df, small_df, *keys)
    joined = lookup(flagged.filter("suspect"), small_df, keys)
    return joined.unionByName(
        flagged.filter("NOT suspect"), allowMissingColumns=True
    ).drop("suspect")
