from __future__ import annotations

from collections import Counter
from dataclasses import replace

from tasteloom.operators.features import filter_rejected_rows
from tasteloom.operators.narrow_features import NarrowStarSchema
from tasteloom.plans.inputs import load_music_sources
from tasteloom.session import materialize
from tests.sessions import LARGE_SCALE_CONFIG, get_executed_plan, settings


def test_surrogate_keys_preserve_valid_and_rejected_plays_with_null_and_duplicate_keys(
    spark, odd_dir
):
    sources = load_music_sources(spark, odd_dir)
    plays = sources.plays
    for key in ("msno", "song_id"):
        plays = plays.unionByName(
            sources.plays.filter("row_id % 50 = 0").drop(key), allowMissingColumns=True
        )
    songs = sources.songs.unionByName(
        sources.songs.drop("song_length"), allowMissingColumns=True
    )
    sources = replace(
        sources,
        plays=plays,
        songs=songs,
        members=sources.members.union(sources.members),
    )
    star_schema = NarrowStarSchema.of(sources, materialize)
    expected = Counter(sources.feature_table().collect())
    assert expected and Counter(star_schema.feature_table().collect()) == expected
    assert (
        Counter(
            star_schema.dealt(
                plays.selectExpr("*", "int(pmod(row_id, 3)) AS task"), 3
            ).collect()
        )
        == expected
    )
    assert Counter(star_schema.left_out(materialize).collect()) == Counter(
        filter_rejected_rows(sources.joined()).collect()
    )


def test_plays_are_not_reshuffled_after_partitioning_by_task(spark, odd_dir):
    star_schema = NarrowStarSchema.of(load_music_sources(spark, odd_dir), materialize)
    with settings(spark, LARGE_SCALE_CONFIG):
        partitioned = star_schema.dealt(
            star_schema.plays.selectExpr("*", "int(pmod(row_id, 3)) AS task"), 3
        )
        assert (
            get_executed_plan(partitioned)
            .split("Exchange")[0]
            .count("ShuffledHashJoin")
            == 2
        )
        assert partitioned.filter("spark_partition_id() <> pmod(row_id, 3)").isEmpty()
