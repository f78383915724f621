"""Test the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tasteloom.models.factor_losses import hinge_pair_losses
from tasteloom.models.factor_model import FactorModel
from tasteloom.operators import splits
from tasteloom.plans import (
    deliveries,
    embeddings,
    factor_checks,
    inputs,
    profiles,
    ranking,
    training_data,
)
from tasteloom.session import (
    checkpoint,
    run_in_parallel,
    materialize,
    scratch,
    clone_session,
)
from tasteloom.streaming.ratings import stream_liked_matrix
from tests.frames import to_sorted_tuples
from tests.sessions import (
    LARGE_SCALE_CONFIG,
    get_executed_plan,
    get_plan_step_columns,
    settings,
)


@pytest.fixture
def plan_of(spark, small_dir):
    def get_plan(job) -> str:
        with settings(
            spark, {**LARGE_SCALE_CONFIG, "spark.sql.maxMetadataStringLength": "2000"}
        ):
            return get_executed_plan(job(spark, small_dir))

    return get_plan


def test_rating_filter_is_pushed_down_and_timestamp_is_pruned(plan_of):
    plan = plan_of(training_data.liked_matrix)
    assert "GreaterThanOrEqual(rating,4)" in plan and "rated_at" not in plan


def test_all_formats_are_validated_in_one_scan(plan_of):
    assert plan_of(deliveries.delivery_validation_report).count("FileScan") == 1


def test_csv_lines_are_parsed_once_without_shuffle(plan_of):
    plan = plan_of(deliveries.read_songs_files)
    assert (
        "EqualTo(file_name,songs.csv)" in plan
        and plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        inputs.capped_features,
        profiles.source_profile,
        embeddings.song_embedding_scores,
        factor_checks.warp_pair_losses,
        training_data.member_folds,
    ],
)
def test_table_jobs_avoid_python_udfs_forced_broadcasts_and_single_partitions(
    plan_of, job
):
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian|SinglePartition", plan_of(job)
    )


def test_target_rates_are_joined_without_reading_string_columns(plan_of):
    schemas = re.findall(
        r"ReadSchema: (\S+)", plan_of(training_data.category_target_rates)
    )
    assert schemas and not any("string" in schema for schema in schemas)


def test_plays_shuffle_includes_float_song_vector_but_no_member_vector(
    spark, small_dir, plan_of
):
    shuffled = re.findall(
        r"Exchange .*\n.*Project \[(row_id.*)",
        plan_of(embeddings.song_embedding_scores),
    )
    assert any("_token#" in columns for columns in shuffled) and not any(
        "_taste#" in columns for columns in shuffled
    )
    assert (
        dict(embeddings.stored_song_taste(spark, small_dir).vectors.dtypes)["vec"]
        == "array<float>"
    )


def test_jobs_do_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    conf_before = session.conf.getAll
    for job in (inputs.capped_features, stream_liked_matrix):
        job(session, small_dir).count()
    assert session.conf.getAll == conf_before


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    adaptive_key = "spark.sql.adaptive.enabled"
    partitions_key = "spark.sql.shuffle.partitions"
    with settings(spark, {partitions_key: "7"}):
        cloned = clone_session(spark, {adaptive_key: "false"})
    assert (
        cloned.conf.get(partitions_key),
        cloned.conf.get(adaptive_key),
        spark.conf.get(adaptive_key),
    ) == ("7", "false", "true")
    with scratch(cloned) as store:
        assert store(spark.range(1)).sparkSession is cloned


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as store:
        (file,) = store(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).parents[1].exists()


def test_recommendation_reasons_are_selected_without_sorting_or_shuffling_vectors(
    spark,
):
    movies = spark.range(6).selectExpr(
        "id", "array(1D, double(id)) AS vec", "0D AS bias"
    )
    pairs = spark.range(12).selectExpr("id DIV 6 AS user_id", "id % 6 AS movie_id")
    recommended = pairs.filter("movie_id < 2")
    liked = pairs.filter("movie_id > 2")
    with settings(spark, {**LARGE_SCALE_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        explained = FactorModel(movies, movies).with_reasons(recommended, liked, 9)
        assert [row.because_id for row in explained.collect()] == [3] * 4
        assert "because_id" in get_plan_step_columns(explained) and not any(
            "vec" in name for name in get_plan_step_columns(explained)
        )


def test_shuffle_files_are_cleaned_up_after_concurrent_materialization(spark, output):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    conf_before = spark.conf.getAll
    files_before = list_shuffle_files()
    df = spark.range(1000).repartition(3)
    materialized = run_in_parallel(
        spark,
        lambda store: store(df),
        [materialize, checkpoint, output.table("rows").write],
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before and spark.conf.getAll == conf_before
    assert [len(table.collect()) for table in (*materialized, df)] == [1000] * 4


def test_per_member_cap_is_applied_before_feature_joins(spark, odd_dir, plan_of):
    assert "Window" not in plan_of(inputs.capped_features)
    sources = inputs.load_music_sources(spark, odd_dir)
    for limit in (2, 20):
        assert to_sorted_tuples(sources.capped_table(limit)) == to_sorted_tuples(
            splits.cap_rows_per_member(sources.feature_table(), limit)
        )


def test_training_set_is_capped_without_song_columns(spark, odd_dir, monkeypatch):
    capped_columns = []
    original_first_per_key = splits.first_per_key

    def spy_first_per_key(df, *args):
        capped_columns.extend(df.columns)
        return original_first_per_key(df, *args)

    monkeypatch.setattr(splits, "first_per_key", spy_first_per_key)
    assert training_data.ranking_training_set(spark, odd_dir).count() > 0
    assert "row_id" in capped_columns and "composer" not in capped_columns


def test_small_catalog_negative_samples_are_scored_without_being_shuffled(spark):
    movies = spark.range(9).selectExpr(
        "id", "array(1D, double(id)) AS vec", "0D AS bias"
    )
    liked = spark.range(18).selectExpr("id DIV 2 AS user_id", "id % 9 AS movie_id")
    losses = hinge_pair_losses(FactorModel(movies.hint("merge"), movies), liked)
    shuffled = get_plan_step_columns(losses, "Exchange")
    assert (
        "user_id" in shuffled
        and not shuffled & {"draw", "buf"}
        and losses.count() == 18
    )


def test_member_auc_reads_string_key_only_to_label_output(plan_of):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(ranking.member_auc))
    assert [schema for schema in schemas if "string" in schema] == [
        "struct<msno:string>"
    ]
