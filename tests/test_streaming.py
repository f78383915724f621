from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tasteloom.models.gradient_factors import BiasedSGD
from tasteloom.sources import keyed
from tasteloom.sources.tables import stream_table
from tasteloom.streaming import plays, plays_sql, ratings, ratings_sql, sinks
from tests import tables
from tests.frames import (
    assert_same_rows,
    to_pandas,
    to_matrix,
    query_pandas,
    query_arrow,
)

UPSERT_CASES = [
    (plays.stream_capped_plays, "plays", plays_sql.STREAM_CAPPED_PLAYS),
    (plays.stream_member_song_vectors, "plays", plays_sql.STREAM_MEMBER_SONG_VECTORS),
    (ratings.stream_liked_matrix, "ratings", ratings_sql.STREAM_LIKED_MATRIX),
    (ratings.stream_daily_model_error, "ratings", ratings_sql.STREAM_DAILY_MODEL_ERROR),
]
APPEND_CASES = [
    (plays.stream_play_file_ingest, "file_lines", plays_sql.STREAM_PLAY_FILE_INGEST),
    (plays.stream_scored_plays, "plays", plays_sql.STREAM_SCORED_PLAYS),
]


def simulate_arrivals(input_dir, source: str):
    """Write the static tables, then the shuffled ``source`` rows in three files, yielding the directory after each."""
    static_tables = tables.edge_case_tables()
    rows = static_tables.pop(source)
    tables.write_tables(input_dir, **static_tables)
    permutation = np.random.default_rng(2).permutation(len(rows))
    for file_index, row_indices in enumerate(
        np.split(permutation, [len(rows) // 2, len(rows) * 9 // 10])
    ):
        tables.write_tables(input_dir, **{source: [rows[i] for i in row_indices]})
        if file_index == 2:
            # A late-arriving file may keep its original modification time when copied.
            os.utime(input_dir / f"{source}.parquet" / "part-2.parquet", (10**6, 10**6))
        yield str(input_dir)


def crash_after_sink_commit(monkeypatch, run_stream) -> None:
    """Fail a stream after the sink commits a batch but before Spark checkpoints the commit."""
    original_upsert = keyed.UpsertTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(keyed.UpsertTable, "upsert", upsert_then_fail)
        run_stream()


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    UPSERT_CASES,
    ids=[case[0].__name__ for case in UPSERT_CASES],
)
def test_upsert_streams_match_sql_after_late_data_batch_replay_and_compaction(
    spark, tmp_path, output, monkeypatch, job, source, sql
):
    monkeypatch.setattr(keyed, "LAYERS_PER_COMPACTION", 2)
    for file_index, data_dir in enumerate(
        simulate_arrivals(tmp_path / "input", source)
    ):
        if file_index == 1:
            crash_after_sink_commit(
                monkeypatch, lambda: job(spark, data_dir, output.path)
            )
        else:
            assert_same_rows(
                job(spark, data_dir, output.path).toArrow(), query_arrow(data_dir, sql)
            )


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    APPEND_CASES,
    ids=[case[0].__name__ for case in APPEND_CASES],
)
def test_appends_exactly_once_across_restarts_and_quarantines_invalid_rows(
    spark, tmp_path, output, job, source, sql
):
    for data_dir in simulate_arrivals(tmp_path / "input", source):
        result_df = job(spark, data_dir, output.path)
    assert_same_rows(result_df.toArrow(), query_arrow(data_dir, sql))
    reasons = to_pandas(spark.read.parquet(f"{output.path}/*/outcome=quarantined"))[
        "reason"
    ]
    assert reasons.notna().all() and reasons.nunique() >= 3


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (plays.stream_capped_plays, "capped_plays", plays_sql.STREAM_CAPPED_PLAYS),
        (
            plays.stream_member_song_vectors,
            "member_sums",
            plays_sql.STREAM_MEMBER_SONG_VECTORS,
        ),
    ],
    ids=["cap", "vectors"],
)
def test_micro_batch_updates_state_and_rows_only_for_its_members(
    spark, tmp_path, output, monkeypatch, job, table, sql
):
    data_dir = tmp_path / "input"
    state_metrics = []
    original_await = StreamingQuery.awaitTermination
    vectors = tables.edge_case_tables()["token_vectors"]
    song_id = next(token for token, kind, _ in vectors if kind == "song")

    def await_and_record_metrics(query):
        original_await(query)
        state_metrics.extend(query.lastProgress.stateOperators)

    def run_batch(members: list[str], first_id: int):
        rows = [
            (first_id + i, msno, song_id, None, None, None, 1)
            for i, msno in enumerate(members)
        ]
        return job(spark, tables.write_tables(data_dir, plays=rows), output.path)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_metrics)
    tables.write_tables(data_dir, token_vectors=vectors)
    run_batch(["hot"] * 1500 + [f"m{i}" for i in range(2000)], first_id=100)
    result_df = run_batch(["hot", "m7", "new"], first_id=0)
    assert (state_metrics[-1].numRowsTotal, state_metrics[-1].numRowsUpdated) == (
        2002,
        3,
    )
    assert (
        state_metrics[-1].customMetrics["rocksdbGetCount"] <= 12
        and output.table(table).read().count() == 3
    )
    assert_same_rows(result_df.toArrow(), query_arrow(data_dir, sql))


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, output):
    *_, data_dir = simulate_arrivals(tmp_path / "in[put]", "plays")
    stream_df = stream_table(spark, data_dir, "plays", bytes_per_batch=1).select(
        "row_id"
    )
    target = keyed.UpsertTable(output.table("ids"), ["row_id"], stream_df.schema)
    result_df = sinks.upsert_batches(
        stream_df, lambda batch_df: batch_df, target, output
    )
    assert result_df.count() == len(tables.edge_case_tables()["plays"])
    assert target.table.versions() == [1, 2, 3]


def test_streaming_model_reduces_mse_adds_new_ids_and_trains_once_per_batch(
    spark, tmp_path, output, monkeypatch
):
    edge_cases = tables.edge_case_tables()
    data_dir = tables.write_tables(
        tmp_path / "input",
        user_factors=edge_cases["user_factors"],
        movie_factors=edge_cases["movie_factors"],
    )

    def run_batch():
        tables.write_tables(data_dir, ratings=tables.make_clustered_ratings())
        return ratings.stream_factor_updates(
            spark, data_dir, output.path, BiasedSGD(learning_rate=0.05)
        )

    run_batch()
    crash_after_sink_commit(monkeypatch, run_batch)
    model = to_pandas(run_batch())
    all_ratings = query_pandas(data_dir, "FROM ratings")
    history = [
        output.table("factors").notes(version)
        for version in output.table("factors").versions()[1:]
    ]
    assert [meta["ratings"] for meta in history] == [
        len(all_ratings) // 3,
        2 * len(all_ratings) // 3,
        len(all_ratings),
    ]
    assert history[-1]["mse"] < 0.9 * history[0]["mse"]
    assert model["mu"].unique() == pytest.approx([all_ratings["rating"].mean()])

    user_factors = to_matrix(model[model["side"] == "user"], "id")
    initial_factors = to_matrix(query_pandas(data_dir, "FROM user_factors"), "user_id")
    assert user_factors.index.tolist() == sorted(
        {*all_ratings["user_id"], *initial_factors.index}
    )
    np.testing.assert_array_equal(
        user_factors.loc[initial_factors.index], initial_factors
    )
