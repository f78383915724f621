"""Jobs that train, evaluate and explain models that rank each member's plays."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
)

from tasteloom.models.baseline import CategoryMeanModel
from tasteloom.models.boosting import Booster
from tasteloom.models.estimators import as_pipeline
from tasteloom.models.pair_gradients import pair_gradients
from tasteloom.models.ranker import Ranker, StackedRanker
from tasteloom.models.taste import ArtistEmbeddingLearner, SongEmbeddingLearner
from tasteloom.models.validation import (
    Learner,
    cross_validate,
    explain_holdout,
    feature_importance,
)
from tasteloom.operators.features import FEATURES
from tasteloom.operators.joins import lookup
from tasteloom.operators.metrics import (
    SCORE_DECIMALS,
    auc_per_group,
    summarize_fold_auc,
)
from tasteloom.operators.narrow_features import NarrowStarSchema
from tasteloom.operators.ordering import with_row_number
from tasteloom.operators.profiling import union_with_label
from tasteloom.operators.quality import (
    cast_to_categorical,
    fill_missing,
    get_categorical_columns,
)
from tasteloom.operators.splits import (
    NUM_FOLDS,
    MAX_ROWS_PER_MEMBER,
    with_group_folds,
    with_row_folds,
)
from tasteloom.operators.waves import process_in_batches
from tasteloom.plans.embeddings import stored_artist_taste, stored_song_taste
from tasteloom.plans.inputs import (
    capped_features,
    load_float_vectors,
    load_music_sources,
    load_hashed_plays_with_artists,
    load_ranker,
)
from tasteloom.session import materialize, scratch
from tasteloom.sources.store import Folder, resolve_output_folder, save_densely
from tasteloom.sources.tables import read_table

COMPARED_LOSSES = ("pointwise", "pairwise", "listwise")
# This loss weights all pairs equally, so a row carries about 100 times the weight it does under the other losses.
LOGISTIC_RANKER = Ranker(Booster(leaf_penalty=1000.0, loss="pairwise_logistic"))
# Raw categorical features need one bin per candidate split value. An odd bin count puts a boundary at each median.
RAW_FEATURE_BOOSTER = replace(
    LOGISTIC_RANKER.booster, learning_rate=0.2, leaf_penalty=100.0, bins=129
)


def baseline_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the per-member AUC of a baseline that scores plays by ``source_type`` alone."""
    baseline = CategoryMeanModel("source_type")
    plays = fill_missing(read_table(spark, data_dir, "plays"), [baseline.column])
    return summarize_fold_auc(baseline.out_of_fold(with_group_folds(plays)), NUM_FOLDS)


def _run_cross_validation(
    learner: Learner, df: DataFrame, output: str | None
) -> DataFrame:
    folder = resolve_output_folder(df.sparkSession, output)
    return cross_validate(df, learner, folder, largest_group=MAX_ROWS_PER_MEMBER).drop(
        "members"
    )


def ranker_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranker: Ranker = Ranker(),
) -> DataFrame:
    """Cross-validate the boosted ranker's per-member AUC over five folds grouped by member."""
    return _run_cross_validation(ranker, capped_features(spark, data_dir), output)


def logistic_ranker_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranker: Ranker = LOGISTIC_RANKER,
) -> DataFrame:
    """Cross-validate the ranker's per-member AUC over five folds, using logistic loss on all of a member's pairs."""
    return ranker_cross_validation(spark, data_dir, output, ranker)


def linear_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hash_bits: int = 15,
    penalty: float = 1e-3,
) -> DataFrame:
    """Cross-validate Spark ML logistic regression on hashed categorical features, using the rankers' folds."""
    features_df = capped_features(spark, data_dir)
    hasher = FeatureHasher(
        numFeatures=1 << hash_bits,
        inputCols=get_categorical_columns(features_df),
        outputCol="features",
    )
    regression = LogisticRegression(
        labelCol="target", regParam=penalty, standardization=False, maxIter=30
    )
    return _run_cross_validation(
        Pipeline(stages=[hasher, regression]), features_df, output
    )


def ranking_loss_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranker: Ranker = Ranker(),
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate the ranker with pointwise, pairwise and listwise losses on the same folds, and rank them by AUC."""
    folder = resolve_output_folder(spark, output)
    folds_df = folder.table("folds").write_once(
        lambda: with_group_folds(capped_features(spark, data_dir), folds=folds)
    )

    def evaluate_loss(loss: str) -> DataFrame:
        learner = replace(ranker, booster=replace(ranker.booster, loss=loss))
        return cross_validate(
            folds_df, learner, folder / loss, folds, MAX_ROWS_PER_MEMBER
        ).filter("split <> 'avg'")

    metrics_df = (
        union_with_label(
            {loss: evaluate_loss(loss) for loss in COMPARED_LOSSES}, "loss"
        )
        .groupBy("loss")
        .agg(
            F.sum("test_rows").alias("test_rows"),
            F.sum("members").alias("members"),
            avg("auc_per_query").alias("auc_per_query"),
            F.min("auc_per_query").alias("min_auc"),
            F.max("auc_per_query").alias("max_auc"),
        )
    )
    ranked_df = with_row_number(metrics_df, [], [-col("auc_per_query"), "loss"], "rank")
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def song_embedding_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: SongEmbeddingLearner = SongEmbeddingLearner(),
) -> DataFrame:
    """Cross-validate the song-embedding scorer. Test members are unseen, so an AUC other than 0.5 indicates leakage."""
    plays = capped_features(spark, data_dir).select(
        "row_id", "msno", "song_id", "target"
    )
    return _run_cross_validation(learner, plays, output)


def stacked_ranker_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stack: StackedRanker = StackedRanker(),
) -> DataFrame:
    """Cross-validate the ranker with a song-embedding score, trained per fold, as an additional feature."""
    return _run_cross_validation(stack, capped_features(spark, data_dir), output)


def artist_embedding_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ArtistEmbeddingLearner = ArtistEmbeddingLearner(),
) -> DataFrame:
    """Cross-validate the artist-embedding scorer's per-member AUC on held-out plays of members seen in training.

    Folds are assigned by row rather than by member, because a taste model cannot score cold-start members.
    """
    plays = capped_features(spark, data_dir).select(
        "row_id", "msno", "artist_name", "target"
    )
    return _run_cross_validation(learner, with_row_folds(plays), output)


def _load_or_build_training_rows(data_dir: str, output: Folder) -> DataFrame:
    return output.table("training_rows").write_once(
        lambda: capped_features(output.spark, data_dir)
    )


def ranker_fit_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranker: Ranker = Ranker(),
) -> DataFrame:
    """Train the ranker once and save it, then score and rank every feature row with the reloaded model."""
    folder = resolve_output_folder(spark, output)
    train_df = _load_or_build_training_rows(data_dir, folder)
    model = ranker.fit(train_df, folder / "progress").save(folder / "model")
    scored_df = model.transform(
        load_music_sources(spark, data_dir).feature_table().drop("target")
    )
    last_trained_df = train_df.groupBy("msno").agg(
        F.max("row_id").alias("last_trained")
    )
    flagged_df = lookup(scored_df, last_trained_df, "msno").withColumn(
        "trained_on", expr("row_id <= last_trained")
    )
    return _rank_per_member(
        flagged_df.select("row_id", "msno", "trained_on", "score"), col("score")
    )


def stacked_pipeline_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stack: StackedRanker = StackedRanker(),
) -> DataFrame:
    """Fit the stacked ranker as a ``pyspark.ml`` pipeline, save it, and score every feature row with the reloaded model.

    ``pipeline.json`` records the model name once the save completes, so later runs skip training.
    """
    folder = resolve_output_folder(spark, output)
    folder.pin_settings({"stack": repr(stack)})
    if not folder.holds("pipeline.json"):
        model_name = f"pipeline-{uuid.uuid4().hex}"
        as_pipeline(stack, stored=True).fit(
            _load_or_build_training_rows(data_dir, folder)
        ).save((folder / model_name).path)
        folder.write_json("pipeline.json", {"model": model_name})
    model = PipelineModel.load(
        (folder / folder.read_json("pipeline.json")["model"]).path
    )
    sources = load_music_sources(spark, data_dir)

    def score_batch(plays: DataFrame) -> DataFrame:
        features_df = replace(sources, plays=plays).feature_table().drop("target")
        return model.transform(features_df).select(
            "row_id", "msno", stack.feature, "score"
        )

    return process_in_batches(sources.plays, "row_id", score_batch)


def train_ranker_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    booster: Booster = RAW_FEATURE_BOOSTER,
) -> DataFrame:
    """Train boosted trees on the raw features with pairwise logistic loss, and save them in the stored ranker's format.

    Categorical features use equality splits and need no encoder, so the stored-ranker jobs can also score and
    explain these trees. Each tree records the mean loss over all training pairs after it is added.
    """
    folder = resolve_output_folder(spark, output)
    forest = booster.fit(
        capped_features(spark, data_dir),
        FEATURES,
        "msno",
        "target",
        "row_id",
        folder / "progress",
    )
    return folder.table("ranker_trees").write(forest.to_table(spark))


def ranker_pair_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's pairwise logistic loss and plain and position-aware gradients for the stored ranker."""
    scored_df = capped_features(spark, data_dir).withColumn(
        "score", load_ranker(spark, data_dir).score()
    )
    return pair_gradients(scored_df, largest_group=MAX_ROWS_PER_MEMBER)


def ranker_shapley_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranker: Ranker = Ranker(),
) -> DataFrame:
    """Train the ranker and compute per-feature Shapley values for 1000 held-out rows."""
    folder = resolve_output_folder(spark, output)
    return explain_holdout(
        _load_or_build_training_rows(data_dir, folder), ranker, folder
    )


def stacked_ranker_shapley_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stack: StackedRanker = StackedRanker(feature="sim"),
) -> DataFrame:
    """Compute Shapley values for 1000 held-out rows, using a ranker with a song-embedding score as the 'sim' feature."""
    folder = resolve_output_folder(spark, output)
    return explain_holdout(
        _load_or_build_training_rows(data_dir, folder), stack, folder
    )


def stored_ranker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the stored ranker and rank each member's plays."""
    score = load_ranker(spark, data_dir).score()
    scored_df = (
        load_music_sources(spark, data_dir)
        .feature_table()
        .select("row_id", "msno", "song_id", score.alias("score"))
    )
    return _rank_per_member(scored_df, F.round("score", SCORE_DECIMALS))


def _rank_per_member(scored_df: DataFrame, sort_key: Column) -> DataFrame:
    return with_row_number(
        scored_df.withColumn("_order", -sort_key),
        ["msno"],
        ["_order", "row_id"],
        "rank",
    ).drop("_order")


def stored_ranker_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored ranker's exact Shapley values for all 23 features of every row."""
    forest = load_ranker(spark, data_dir)
    explained_df = (
        load_music_sources(spark, data_dir)
        .feature_table()
        .select(
            "row_id",
            lit(forest.base_value).alias("base_value"),
            forest.explanation(FEATURES).alias("parts"),
        )
    )
    shap_exprs = [f"parts[{i}] AS shap_{name}" for i, name in enumerate(FEATURES)]
    return explained_df.selectExpr(
        "row_id", "base_value", "element_at(parts, -1) AS score", *shap_exprs
    )


def stored_ranker_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored ranker's features by mean absolute Shapley value."""
    wide_df = stored_ranker_shapley_values(spark, data_dir).selectExpr(
        *[f"shap_{name} AS {name}" for name in FEATURES]
    )
    return feature_importance(wide_df.unpivot([], FEATURES, "feature", "shap_value"))


def stored_ranker_feature_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean, minimum and maximum Shapley value for each distinct value of each feature.

    Each row's features and Shapley values are first written to the ``explained_features`` table.
    """
    shap_values = load_ranker(spark, data_dir).explanation(FEATURES)
    select_exprs = [
        "row_id",
        *FEATURES,
        *[f"parts[{i}] AS shap_{name}" for i, name in enumerate(FEATURES)],
    ]
    with scratch(spark) as store:
        df = (
            NarrowStarSchema.of(load_music_sources(spark, data_dir), store)
            .feature_table()
            .withColumn("parts", shap_values)
        )
        table = resolve_output_folder(spark, output).table("explained_features")
        written_df = table.write(df.selectExpr(*select_exprs), save=save_densely)
    stack_args = ", ".join(f"'{name}', {name}, shap_{name}" for name in FEATURES)
    unpivot_expr = (
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, feature_value, shap)"
    )
    return (
        cast_to_categorical(written_df, FEATURES)
        .selectExpr(unpivot_expr)
        .groupBy("feature", "feature_value")
        .agg(
            count("*").alias("plays"),
            avg("shap").alias("mean_shap"),
            F.min("shap").alias("min_shap"),
            F.max("shap").alias("max_shap"),
        )
    )


def member_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's ROC AUC over all their plays, using the stored artist embeddings."""
    plays, member_keys, _ = load_hashed_plays_with_artists(spark, data_dir)
    scored_df = (
        ArtistEmbeddingLearner()
        .pool(plays, load_float_vectors(spark, data_dir, "artist"))
        .transform(plays)
    )
    return member_keys.restore(auc_per_group(_round_scores(scored_df), ["msno"]))


def _round_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("score", F.round("score", SCORE_DECIMALS))


def stored_scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean per-member AUC of the stored ranker and both stored embeddings, overall and by age group."""
    taste_loaders = {
        "song_embedding": stored_song_taste,
        "artist_embedding": stored_artist_taste,
    }
    df = (
        load_music_sources(spark, data_dir)
        .feature_table()
        .withColumn("ranker", load_ranker(spark, data_dir).score())
    )
    # Pooling and scoring each shuffle one vector per play. Materialize each step so only one shuffle is on disk at a time.
    with scratch(spark) as store:
        df = store(
            df.select("msno", "song_id", "artist_name", "age_group", "target", "ranker")
        )
        for name, load_taste_model in taste_loaders.items():
            model = load_taste_model(spark, data_dir)
            df = store(
                replace(model, tastes=store(model.tastes))
                .transform(df, name)
                .drop(model.token_column)
            )
        scored_df = df.unpivot(
            ["msno", "age_group", "target"],
            ["ranker", *taste_loaders],
            "scorer",
            "score",
        )
        member_auc_df = materialize(
            auc_per_group(_round_scores(scored_df), ["msno", "age_group", "scorer"])
        )
    with_overall_df = member_auc_df.withColumn(
        "age_group", explode(array("age_group", lit("all")))
    )
    return with_overall_df.groupBy("scorer", "age_group").agg(
        count("auc").alias("members"),
        count_if(isnull("auc")).alias("skipped_members"),
        avg("auc").alias("auc_per_query"),
    )
