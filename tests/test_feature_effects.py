from __future__ import annotations

from pathlib import Path

from tasteloom.operators import narrow_features
from tasteloom.plans import ranking


def test_feature_effects_join_on_surrogate_keys_and_write_zstd_parquet(
    spark, odd_dir, output, monkeypatch
):
    original_lookup = narrow_features.lookup
    natural_keys_seen = []

    def spy_lookup(df, *args):
        natural_keys_seen.append({"msno", "song_id"}.intersection(df.columns))
        return original_lookup(df, *args)

    monkeypatch.setattr(narrow_features, "lookup", spy_lookup)
    ranking.stored_ranker_feature_effects(spark, odd_dir, output.path)
    assert natural_keys_seen == [set(), {"msno"}] and any(
        Path(output.path).rglob("*.zstd.parquet")
    )
