from __future__ import annotations

from tasteloom.plans.inputs import load_music_sources
from tasteloom.sources.member_snapshot import MemberSnapshot
from tests.frames import to_sorted_tuples


def test_joining_features_after_bucketing_produces_same_snapshot(
    spark, odd_dir, output
):
    sources = load_music_sources(spark, odd_dir)
    wide, narrow = (MemberSnapshot(output.table(name)) for name in ("wide", "narrow"))
    wide.write(sources.feature_table(), rows_per_part=20)
    narrow.write_features(sources, rows_per_part=20)
    assert (
        to_sorted_tuples(narrow.read()) == to_sorted_tuples(wide.read())
        and not narrow.read().filter("part > 1").isEmpty()
    )
    assert len(narrow.read().inputFiles()) <= narrow.table.notes()["buckets"]
