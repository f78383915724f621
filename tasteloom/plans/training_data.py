"""Jobs that build training datasets from ratings and plays."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tasteloom.models.taste import ArtistEmbeddingLearner, SongEmbeddingLearner
from tasteloom.operators.encoding import rates_of_other_groups
from tasteloom.operators.features import (
    FEATURES,
    PLAY_COLUMNS,
    SOURCE_FEATURES,
    build_member_features,
)
from tasteloom.operators.interactions import aggregate_likes
from tasteloom.operators.joins import lookup
from tasteloom.operators.negatives import draw_negatives
from tasteloom.operators.ordering import (
    build_dense_index,
    with_row_number,
    with_running_total,
)
from tasteloom.operators.quality import get_categorical_columns
from tasteloom.operators.sentences import build_sentences
from tasteloom.operators.splits import (
    MAX_ROWS_PER_MEMBER,
    assign_balanced_folds,
    cap_rows_per_member,
    with_holdout,
)
from tasteloom.plans.inputs import (
    capped_features,
    load_music_sources,
    load_plays_with_artists,
)
from tasteloom.session import cached, materialize
from tasteloom.sources.store import VersionedTable, resolve_output_folder
from tasteloom.sources.tables import read_table

log = logging.getLogger(__name__)

ROWS_PER_RANGE = 10_000


def liked_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted user-movie matrix of likes used to train the implicit-feedback models."""
    return aggregate_likes(read_table(spark, data_dir, "ratings"))


def negative_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each liked pair, sample one movie the user has not liked. Sampling is uniform and deterministic."""

    def count_missing_negatives(written_df: DataFrame) -> dict:
        missing_count = written_df.filter("negative_id IS NULL").count()
        log.info("%d liked pairs are left without a negative", missing_count)
        return {"pairs_without_negative": missing_count}

    samples_df = draw_negatives(liked_matrix(spark, data_dir)).drop("draw")
    return (
        resolve_output_folder(spark, output)
        .table("negative_samples")
        .write(samples_df, count_missing_negatives)
    )


def ranking_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each member's first 1023 feature rows with a dense ``group_id`` as the ranker's training set."""
    capped_df = capped_features(spark, data_dir).repartition("msno")
    return _save_groups(
        capped_df, resolve_output_folder(spark, output).table("training_set")
    )


def save_training_set(
    features: DataFrame,
    table: VersionedTable,
    rows_per_member: int = MAX_ROWS_PER_MEMBER,
) -> DataFrame:
    """Cap the rows per member and write them grouped by member, with metadata describing each column's role."""
    return _save_groups(cap_rows_per_member(features, rows_per_member), table)


def _save_groups(capped_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Add ``group_id`` and write the table. Each member's rows must be in a single partition of ``capped_df``."""
    categorical_cols = get_categorical_columns(capped_df.select(FEATURES))
    column_roles = {
        "label": "target",
        "group": "group_id",
        "features": FEATURES,
        "categorical": categorical_cols,
    }
    with cached(capped_df):
        indexed_df = capped_df.join(
            build_dense_index(capped_df, "msno", "group_id"), "msno"
        )
        return table.write(
            indexed_df.select(*capped_df.columns, "group_id").sortWithinPartitions(
                "msno", "row_id"
            ),
            column_roles,
        )


def plays_in_member_order(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slice_rows: int = 5000,
) -> DataFrame:
    """Write all plays sorted by member with zero-based positions, so any slice can be read with one range filter."""
    plays = read_table(spark, data_dir, "plays")
    numbered_df = with_row_number(
        plays, [], ["msno", "row_id"], stored=True
    ).withColumn("position", col("position") - 1)
    # Salt the join key with the position range to avoid skew: no single task gets all plays of a very active member.
    end_offsets_df = with_running_total(
        plays.groupBy("msno").count(), [], ["msno"], col("count"), "ends"
    )
    range_ids_expr = f"sequence((ends - count) DIV {ROWS_PER_RANGE}, (ends - 1) DIV {ROWS_PER_RANGE})"
    member_codes_df = build_dense_index(plays, "msno", "member_code").join(
        end_offsets_df, "msno"
    )
    member_codes_df = member_codes_df.selectExpr(
        "msno", "member_code", f"explode({range_ids_expr}) AS stretch"
    )
    salted_df = numbered_df.withColumn(
        "stretch", expr(f"position DIV {ROWS_PER_RANGE}")
    )
    encoded_df = lookup(salted_df, member_codes_df, ["msno", "stretch"]).drop("stretch")
    sorted_df = encoded_df.withColumn(
        "slice_no", expr(f"position DIV {slice_rows}")
    ).orderBy("position")
    written_df = (
        resolve_output_folder(spark, output).table("ordered_plays").write(sorted_df)
    )
    return written_df.select("row_id", "msno", "member_code", "position", "slice_no")


def member_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to a cross-validation fold, balancing the folds by training row count."""
    folds_df = assign_balanced_folds(read_table(spark, data_dir, "plays"))
    return folds_df.selectExpr(
        "msno",
        "size AS plays",
        f"least(size, {MAX_ROWS_PER_MEMBER}) AS training_rows",
        "fold",
    )


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each play 'train' or 'test' using a reproducible random split with exactly 1000 test plays."""
    split_df = with_holdout(read_table(spark, data_dir, "plays"))
    return split_df.selectExpr(
        "row_id", "msno", "IF(held_out, 'test', 'train') AS side"
    )


def song_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training sentences for song embeddings: each member's songs in play order."""
    return build_sentences(
        read_table(spark, data_dir, "plays"),
        "song_id",
        SongEmbeddingLearner().embedding.min_count,
    )


def liked_artist_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training sentences for artist embeddings: the artists each member replayed, in play order."""
    replays = load_plays_with_artists(spark, data_dir).filter(
        "target = 1 AND artist_name IS NOT NULL"
    )
    materialized_df = materialize(replays.select("row_id", "msno", "artist_name"))
    return build_sentences(
        materialized_df, "artist_name", ArtistEmbeddingLearner().embedding.min_count
    )


def category_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each categorical feature as the mean target of other members' rows with the same value."""
    raw_sources = load_music_sources(spark, data_dir)
    sources, _, _ = raw_sources.shortened()
    plays = materialize(sources.feature_table().select(PLAY_COLUMNS))
    dimensions = [
        (["msno"], build_member_features(sources.members)),
        (["song_id"], sources.song_dimension()),
        (SOURCE_FEATURES, plays.select(SOURCE_FEATURES).distinct()),
    ]
    rate_cols = [
        f"{name}_rate" for name in get_categorical_columns(raw_sources.feature_table())
    ]
    return rates_of_other_groups(plays, dimensions).select("row_id", *rate_cols)
