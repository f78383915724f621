from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tasteloom.operators.metrics import auc_per_group
from tasteloom.operators.ordering import first_per_key
from tasteloom.plans import snapshots
from tasteloom.sources import member_snapshot
from tasteloom.sources.member_snapshot import MemberSnapshot
from tasteloom.sources.store import Folder
from tests.frames import to_sorted_tuples
from tests.sessions import get_executed_plan


@pytest.fixture(scope="module")
def plays(spark):
    """Return skewed plays in which one member has a third of the rows."""
    member = "string(IF(id % 3 = 0, 0, 1 + id % 100)) AS msno"
    target = "pmod(hash(id), 2) AS target"
    return spark.range(6000).selectExpr(
        "id AS row_id", member, target, "hash(id, 1) % 50 AS fit"
    )


@pytest.fixture(scope="module")
def snapshot(spark, plays, tmp_path_factory):
    """Write a snapshot, then drop its catalog entry to simulate a new session."""
    snapshot = MemberSnapshot(
        Folder(spark, str(tmp_path_factory.mktemp("snapshot") / "it's here")).table(
            "plays"
        )
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(member_snapshot, "ROWS_PER_BUCKET", 750)
        snapshot.write(plays, rows_per_part=50)
    for table in spark.catalog.listTables(pattern="member_snapshot_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return snapshot


@pytest.mark.parametrize("limit", [7, 120])
def test_per_member_cap_avoids_shuffle(snapshot, plays, limit):
    capped = snapshot.first_plays(limit)
    assert to_sorted_tuples(capped) == to_sorted_tuples(
        first_per_key(plays, ["msno"], ["row_id"], limit)
    )
    assert "Exchange" not in get_executed_plan(capped)


def test_snapshot_auc_matches_unbucketed_table(snapshot, plays):
    assert to_sorted_tuples(
        snapshot.auc({"fit": col("fit")}).drop("scorer")
    ) == to_sorted_tuples(auc_per_group(plays, ["msno"], "fit"))


def test_auc_for_unsplit_members_avoids_shuffle(spark, odd_dir):
    plan_sections = get_executed_plan(
        snapshots.snapshot_feature_auc(spark, odd_dir)
    ).split("Bucketed: true")
    assert len(plan_sections) == 2 and "Exchange" not in plan_sections[0]


def test_skewed_member_is_spread_across_buckets(snapshot):
    buckets = [
        pd.read_parquet(file)
        for file in Path(snapshot.table.folder.path).glob("version=1/part-*")
    ]
    assert (
        len(buckets) == 8
        and max(map(len, buckets)) < 1300
        and sum("0" in set(bucket["msno"]) for bucket in buckets) >= 7
    )
    assert all(
        bucket.equals(bucket.sort_values(["part", "msno", "row_id"]))
        for bucket in buckets
    )
