from __future__ import annotations

import numpy as np
from tasteloom.operators import waves
from tests.frames import to_sorted_tuples


def test_batching_preserves_all_rows_and_keeps_each_key_in_one_batch(
    spark, monkeypatch
):
    monkeypatch.setattr(waves, "ROWS_PER_CORE", 1)
    monkeypatch.setattr(waves, "MOST_WAVES", 3)
    df = spark.range(300).selectExpr("nullif(id % 30, 0) AS key")
    assert len(waves.split_into_batches(df, "key")) == 3
    counts_df = waves.process_in_batches(
        df, "key", lambda batch_df: batch_df.groupBy("key").count()
    )
    assert to_sorted_tuples(counts_df.fillna(0)) == [(key, 10) for key in range(30)]
