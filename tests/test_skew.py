"""Data skew tests: operators must return complete results and spread work across tasks when one key has a third of the rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, spark_partition_id

from tasteloom.operators import ordering
from tasteloom.operators.joins import lookup
from tasteloom.operators.metrics import auc_per_group
from tasteloom.plans import training_data
from tests.frames import to_pandas, roc_auc, to_sorted_tuples
from tests.sessions import LARGE_SCALE_CONFIG, get_executed_plan, settings


@pytest.fixture
def skewed(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALLEST_PIECE", 100)
    return spark.range(6000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 > 0 THEN concat('é', id % 40) END AS key",
        "IF(id % 2 = 0, 0D, pmod(hash(id), 50) / 7 - 3) AS score",
        "pmod(hash(id, 1), 2) AS target",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_pandas_cumsum(skewed, keys):
    actual = to_pandas(
        ordering.with_running_total(
            skewed, keys, [-col("score"), "id"], col("target"), "total"
        )
    )
    actual = actual.sort_values(["score", "id"], ascending=[False, True])
    expected = (
        actual.groupby(keys, dropna=False)["target"].cumsum()
        if keys
        else actual["target"].cumsum()
    )
    assert len(actual) == 6000 and actual["total"].tolist() == expected.tolist()


def test_row_numbering_spreads_hot_key_across_tasks(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.with_row_number(skewed, ["key"], ["id"]).withColumn(
            "task", spark_partition_id()
        )
        hot_rows = to_pandas(numbered_df).query("key == 'hot'")
    assert (hot_rows["position"] == hot_rows["id"] // 3 + 1).all()
    assert hot_rows["task"].nunique() > 1


def test_first_per_key_caps_hot_key_exactly_with_partial_limit_or_salting(
    spark, skewed
):
    expected = (
        to_pandas(skewed)
        .sort_values("id")
        .groupby("key", dropna=False)
        .head(1023)["id"]
        .tolist()
    )
    capped_df = ordering.first_per_key(skewed, ["key"], ["id"], 1023)
    assert sorted(
        to_pandas(capped_df)["id"]
    ) == expected and "1023, Partial" in get_executed_plan(capped_df)
    with settings(spark, {ordering.WINDOW_GROUP_LIMIT_SETTING: "-1"}):
        salted_df = ordering.first_per_key(skewed, ["key"], ["id"], 1023)
        assert (
            sorted(to_pandas(salted_df)["id"]) == expected
            and get_executed_plan(salted_df).count("Exchange") == 2
        )


def test_slice_rows_selects_by_sort_position(skewed):
    assert sorted(
        to_pandas(ordering.slice_rows(skewed, [-col("id")], 1000, 1003))["id"]
    ) == [4997, 4998, 4999]


def test_dense_index_follows_byte_order(spark):
    names = ["", "B", "a", "～", "\U0001f3b5"]
    df = spark.createDataFrame([(name,) for name in names[::-1] * 2], "name string")
    assert to_sorted_tuples(ordering.build_dense_index(df, "name")) == list(
        zip(names, range(5))
    )


def test_auc_is_exact_for_hot_key_with_many_ties(skewed):
    actual = (
        to_pandas(auc_per_group(skewed.dropna(), ["key"]))
        .set_index("key")["auc"]
        .sort_index()
    )
    expected = pd.Series(
        {
            key: roc_auc(rows["score"], rows["target"])
            for key, rows in to_pandas(skewed).groupby("key")
        }
    )
    np.testing.assert_allclose(actual, expected.sort_index())


@pytest.fixture
def facts(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS x"
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, facts):
    dimension_df = facts.groupBy("key").count()
    with settings(spark, LARGE_SCALE_CONFIG):
        assert "skew=true" not in get_executed_plan(
            facts.join(dimension_df, "key", "left").groupBy("key").max("x", "count")
        )
        assert "skew=true" in get_executed_plan(
            lookup(facts, dimension_df, "key").groupBy("key").max("x", "count")
        )


def test_lookup_spreads_hot_key_when_dimension_is_broadcastable_only_at_runtime(
    spark, facts
):
    def count_hot_key_tasks(joined_df) -> int:
        by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
        _, tasks, _ = to_sorted_tuples(by_key.agg(collect_set("task"), F.max("count")))[
            0
        ]
        return len(tasks)

    dimension_df = facts.groupBy("key").count()
    with settings(
        spark,
        {**LARGE_SCALE_CONFIG, "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"},
    ):
        assert count_hot_key_tasks(facts.join(dimension_df, "key", "left")) == 1
        assert count_hot_key_tasks(lookup(facts, dimension_df, "key")) >= 4


def test_member_code_lookup_splits_hot_member_into_bounded_chunks(
    spark, tmp_path, monkeypatch
):
    max_rows_per_key = []

    def spy_lookup(facts_df, dimension_df, join_keys):
        max_rows_per_key.append(
            facts_df.groupBy(join_keys).count().agg(F.max("count")).first()[0]
        )
        return lookup(facts_df, dimension_df, join_keys)

    monkeypatch.setattr(training_data, "lookup", spy_lookup)
    plays_df = spark.range(30_000).selectExpr(
        "id AS row_id", "decode(id % 9, 0, 'a', 1, 'z', 'hot')"
    )
    plays_df.toDF("row_id", "msno").write.parquet(str(tmp_path / "plays.parquet"))
    actual = to_pandas(
        training_data.plays_in_member_order(spark, str(tmp_path))
    ).sort_values(["msno", "row_id"])
    assert (
        actual["position"].tolist() == list(range(30_000))
        and max(max_rows_per_key) <= 10_000
    )
    assert (
        actual["member_code"] == actual["msno"].map({"a": 0, "hot": 1, "z": 2})
    ).all()
