from __future__ import annotations

from pyspark.sql.functions import length

from tasteloom.functions.draws import random_bits
from tasteloom.operators import short_keys
from tests.frames import to_sorted_tuples


def test_hash_collision_retries_with_new_seed_and_keys_round_trip(spark, monkeypatch):
    monkeypatch.setattr(
        short_keys,
        "random_bits",
        lambda seed, key: random_bits(seed, key) if seed else length(key),
    )
    df = spark.createDataFrame(
        enumerate(["ab", "cd", "ab", "", None]), "row_id long, msno string"
    )
    hashed_keys = short_keys.HashedKeys.of(
        "msno", df.filter("row_id = 1"), df.filter("row_id <> 1")
    )
    hashes = [key_hash for _, key_hash in to_sorted_tuples(hashed_keys.shorten(df))]
    assert (
        hashed_keys.seed == 1
        and hashes[0] == hashes[2]
        and hashes[4] is None
        and len(set(hashes)) == 4
    )
    assert to_sorted_tuples(
        hashed_keys.restore(hashed_keys.shorten(df)).select(df.columns)
    ) == to_sorted_tuples(df)
