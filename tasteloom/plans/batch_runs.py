"""The two end-to-end pipelines, from delivered files to saved models and reports.

Each stage writes to its own folder under ``output``. Rerunning with the same ``output`` skips
completed stages and resumes the interrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tasteloom.models.factor_model import FactorModel
from tasteloom.models.ranker import Ranker
from tasteloom.models.taste import ArtistEmbeddingLearner
from tasteloom.models.validation import cross_validate, explain_holdout
from tasteloom.operators.merging import latest_per_key
from tasteloom.operators.profiling import union_with_label
from tasteloom.operators.splits import NUM_FOLDS, HOLDOUT_ROWS, MAX_ROWS_PER_MEMBER
from tasteloom.plans.embeddings import write_artist_neighbours
from tasteloom.plans.factorization import LEARNERS, Learner, Learners, for_each_model
from tasteloom.plans.features import (
    FEATURES_TABLE,
    MusicFiles,
    play_feature_table_from_files,
)
from tasteloom.plans.recommendations import saved_neighbours, saved_recommendations
from tasteloom.plans.training_data import save_training_set
from tasteloom.session import run_in_parallel
from tasteloom.sources import formats
from tasteloom.sources.lines import read_delivery_lines
from tasteloom.sources.store import Folder, resolve_output_folder


def movie_batch_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Learners = LEARNERS,
) -> DataFrame:
    """Train every model on the delivered ratings and write its recommendations and neighbours with movie titles.

    Returns one summary row per model with its training statistics and output row counts.
    """
    folder = resolve_output_folder(spark, output)
    if not folder.table("movies").exists():
        lines = read_delivery_lines(
            spark, data_dir, formats.RATINGS.file_name, formats.MOVIES.file_name
        )
        folder.table("ratings").write_once(lambda: formats.RATINGS.read(lines, folder))
        folder.table("movies").write(
            latest_per_key(formats.MOVIES.read(lines, folder), ["movie_id"])
        )
    ratings = folder.table("ratings").read()
    movies = folder.table("movies").read()

    def run_model(learner: Learner, model_folder: Folder) -> DataFrame:
        outputs = {
            "recommendation": saved_recommendations(
                learner, ratings, movies, model_folder
            ).select(),
            "neighbour": saved_neighbours(
                learner, ratings, movies, model_folder
            ).select(),
        }
        training_stats = FactorModel.load(model_folder).training
        return union_with_label(outputs, "kind").select(
            *[
                lit(training_stats[stat]).cast("bigint").alias(stat)
                for stat in ("users", "movies", "training_rows")
            ],
            *[count_if(col("kind") == kind).alias(f"{kind}_rows") for kind in outputs],
            lit(
                training_stats["losses"][-1] if training_stats["losses"] else 0.0
            ).alias("final_loss"),
        )

    return for_each_model(learners, folder, run_model)


@dataclass(frozen=True)
class MusicRunConfig:
    """File names, models and split sizes for the music pipeline."""

    files: MusicFiles = MusicFiles()
    ranker: Ranker = Ranker()
    artists: ArtistEmbeddingLearner = ArtistEmbeddingLearner()
    rows_per_member: int = MAX_ROWS_PER_MEMBER
    folds: int = NUM_FOLDS
    holdout: int = HOLDOUT_ROWS


def music_batch_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MusicRunConfig = MusicRunConfig(),
) -> DataFrame:
    """Build features, a training set, cross-validation results, Shapley values and similar artists from delivered CSVs.

    Returns one row per stage with its output row count. The cross-validation row also has the mean AUC.
    """
    folder = resolve_output_folder(spark, output)
    folder.pin_settings({"settings": repr(settings)})
    features = folder.table(FEATURES_TABLE)
    training_set = folder.table("training_set")
    if not features.exists():
        play_feature_table_from_files(spark, data_dir, folder.path, settings.files)
    if not training_set.exists():
        save_training_set(features.read(), training_set, settings.rows_per_member)

    training_df = training_set.read().drop("group_id")
    model_stages = {
        "cross_validation": lambda: cross_validate(
            training_df,
            settings.ranker,
            folder / "cross_validation",
            settings.folds,
            settings.rows_per_member,
        ),
        "shapley_values": lambda: explain_holdout(
            training_df, settings.ranker, folder / "shapley_values", settings.holdout
        ),
        "similar_artists": lambda: write_artist_neighbours(
            training_df, settings.artists, folder / "similar_artists"
        ),
    }
    outputs = {"features": features.read(), "training_set": training_df}
    outputs.update(
        zip(
            model_stages,
            run_in_parallel(
                spark, lambda run_stage: run_stage(), model_stages.values()
            ),
        )
    )

    def summarise_stage(stage: str) -> DataFrame:
        auc_expr = (
            "max(IF(split = 'avg', auc_per_query, NULL))"
            if stage == "cross_validation"
            else "double(NULL)"
        )
        return outputs[stage].selectExpr(
            "count(*) AS rows_written", f"{auc_expr} AS auc_per_query"
        )

    return union_with_label(
        {stage: summarise_stage(stage) for stage in outputs}, "stage"
    )
