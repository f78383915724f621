"""Streaming jobs over the listening log. Results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tasteloom.functions.vectors import vector_sum
from tasteloom.operators.features import SOURCE_FEATURES
from tasteloom.operators.ordering import first_per_key, with_row_number
from tasteloom.operators.pooling import (
    sums_to_means,
    explode_vector,
    count_replays,
    sum_vectors,
)
from tasteloom.operators.quality import fill_missing
from tasteloom.operators.splits import MAX_ROWS_PER_MEMBER
from tasteloom.plans.inputs import load_music_sources, load_ranker, load_double_vectors
from tasteloom.sources.formats import PLAYS
from tasteloom.sources.keyed import UpsertTable
from tasteloom.sources.store import resolve_output_folder
from tasteloom.sources.tables import TOKEN_SIZES, stream_table
from tasteloom.streaming.caps import cap_plays_per_member
from tasteloom.streaming.sinks import (
    append_or_quarantine,
    preaggregate_stream,
    upsert_aggregates,
)


def stream_play_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming log lines, append valid ones to the plays table and quarantine the rest with their raw bytes."""
    parsed_df = fill_missing(
        PLAYS.parse(stream_table(spark, data_dir, "file_lines")), SOURCE_FEATURES
    )
    accepted_df = append_or_quarantine(
        parsed_df, resolve_output_folder(spark, output), "plays"
    )
    return accepted_df.select("line_id", "delivery_id", *PLAYS.columns)


def stream_scored_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming plays with their features and the stored ranker's score; quarantine plays without features."""
    joined_df = replace(
        load_music_sources(spark, data_dir),
        plays=stream_table(spark, data_dir, "plays"),
    ).joined()
    scored_df = joined_df.withColumn(
        "score", when(col("reason").isNull(), load_ranker(spark, data_dir).score())
    )
    return append_or_quarantine(
        scored_df, resolve_output_folder(spark, output), "scored_plays"
    )


def stream_capped_plays(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = MAX_ROWS_PER_MEMBER,
) -> DataFrame:
    """Maintain each member's first ``limit`` plays by ``row_id``. At the limit, a late play evicts the last one."""
    folder = resolve_output_folder(spark, output)
    plays_df = stream_table(spark, data_dir, "plays")
    folder.pin_settings({"limit": limit})
    candidates_df = preaggregate_stream(
        plays_df,
        lambda df: first_per_key(df, ["msno"], ["row_id"], limit),
        folder / "early_plays",
    )
    updates_df = cap_plays_per_member(candidates_df.drop("position"), limit)
    table = UpsertTable(
        folder.table("capped_plays"), ["msno", "slot"], updates_df.schema
    )
    capped_df = upsert_aggregates(updates_df, table, folder)
    ranked_df = with_row_number(capped_df, ["msno"], ["row_id"], largest_group=limit)
    return ranked_df.selectExpr(*plays_df.columns, "int(position) AS position")


def stream_member_song_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each member's mean song vector. The state and the table store a sum and a count per member."""
    folder = resolve_output_folder(spark, output)
    vectors_df = load_double_vectors(spark, data_dir, "song")
    size = TOKEN_SIZES["song"]

    def sum_batch_vectors(batch_df: DataFrame) -> DataFrame:
        return sum_vectors(count_replays(batch_df, "song_id"), vectors_df, size)

    partial_sums_df = preaggregate_stream(
        stream_table(spark, data_dir, "plays"), sum_batch_vectors, folder / "batch_sums"
    )
    sums_df = partial_sums_df.groupBy("msno").agg(
        vector_sum("vec", size).alias("vec"), F.sum("pooled").alias("pooled")
    )
    stored_df = upsert_aggregates(
        sums_df,
        UpsertTable(folder.table("member_sums"), ["msno"], sums_df.schema),
        folder,
    )
    return explode_vector(sums_to_means(stored_df))
