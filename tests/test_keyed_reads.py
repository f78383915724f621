from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from tasteloom.sources import keyed
from tasteloom.sources.keyed import UpsertTable
from tasteloom.streaming.ratings import get_factor_table
from tests.frames import to_sorted_tuples
from tests.sessions import settings


def scanned_rows(executed_df: DataFrame) -> int:
    """Return the total rows output by the Parquet scans of an already executed DataFrame."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_key_lookup_scans_only_matching_parquet_pages(spark, output, record_property):
    vectors = spark.range(1_000_000).selectExpr(
        "'user' AS side", "id", "array(id / 2, id / 4) AS vec"
    )
    factor_table = get_factor_table(output, vectors.schema)
    factor_table.upsert(vectors)
    ids = sorted(random.Random(0).sample(range(1_000_000), 1000))

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = factor_table.read(
            spark.createDataFrame(
                [("user", key) for key in ids], "side STRING, id BIGINT"
            )
        )
        assert to_sorted_tuples(actual) == [
            ("user", key, [key / 2, key / 4]) for key in ids
        ]
    record_property("scanned_rows", scanned_rows(actual))
    assert 1000 <= scanned_rows(actual) <= 70_000

    # Exercise the largest key filter that a read can build.
    max_lookup_keys = vectors.select("id").filter(f"id < {keyed.MOST_SOUGHT_KEYS}")
    assert (
        replace(factor_table, rows_per_page=1).read(max_lookup_keys).count()
        == keyed.MOST_SOUGHT_KEYS
    )


@pytest.mark.parametrize("most_sought", [2, 100])
def test_key_pushdown_and_full_scan_return_same_latest_rows(
    spark, output, monkeypatch, most_sought
):
    monkeypatch.setattr(keyed, "MOST_SOUGHT_KEYS", most_sought)
    df = spark.range(500).selectExpr("concat('ké ', id) AS name", "id AS value")
    table = UpsertTable(output.table("named"), ["name"], df.schema, rows_per_page=4)
    table.upsert(df)
    table.upsert(spark.createDataFrame([("ké 7", -7), ("new", 0)], df.schema))

    lookup_keys = spark.createDataFrame(
        [(name,) for name in ("ké 7", "ké 7", "ké 499", "new", "absent", None)],
        ["name"],
    )
    assert to_sorted_tuples(table.read(lookup_keys)) == [
        ("ké 499", 499),
        ("ké 7", -7),
        ("new", 0),
    ]
    assert to_sorted_tuples(table.read(lookup_keys.limit(0))) == []
