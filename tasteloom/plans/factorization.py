"""Jobs that fit factor models, export their vectors, and compare them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tasteloom.models.epoch_selection import select_epoch
from tasteloom.models.factor_model import FactorModel
from tasteloom.models.factor_training import FactorLearner, read_losses
from tasteloom.models.gradient_factors import (
    BPR,
    WARP,
    BiasedFullBatch,
    BiasedSGD,
    GradientLearner,
)
from tasteloom.models.implicit_als import LOSS_TERMS, ImplicitALS
from tasteloom.models.scalar_als import ScalarALS
from tasteloom.operators.interactions import (
    USER_MOVIE_KEY,
    aggregate_likes,
    filter_likes,
)
from tasteloom.operators.joins import lookup
from tasteloom.operators.pooling import explode_vector, count_replays
from tasteloom.operators.profiling import union_with_label
from tasteloom.operators.splits import get_latest_likes, with_temporal_holdout
from tasteloom.plans.inputs import load_factor_model
from tasteloom.session import run_in_parallel, materialize
from tasteloom.sources.store import Folder, resolve_output_folder
from tasteloom.sources.tables import read_table

Learner = FactorLearner | ImplicitALS
Learners = Mapping[str, Learner]

LEARNERS: Learners = {
    "sgd": BiasedSGD(),
    "scalar_als": ScalarALS(),
    "bpr": BPR(),
    "warp": WARP(),
    "implicit_als": ImplicitALS(),
}
# Use each pair's like count as its confidence, and regularize all vectors equally.
COUNT_WEIGHTED_ALS = ImplicitALS(
    base_confidence=0,
    confidence=1,
    penalty=0.01,
    penalty_per_pair=False,
    iterations_per_save=1,
)
SGD_PARAM_GRID = ((0.001, 0.00001), (0.001, 0.01), (0.01, 0.00001), (0.01, 0.01))
GRID_SEARCH_SCHEMA = """setting INT, rate DOUBLE, penalty DOUBLE, train_rows BIGINT, test_rows BIGINT,
                   baseline_mse DOUBLE, train_mse DOUBLE, test_mse DOUBLE, chosen BOOLEAN"""


def for_each_model(
    learners: Learners, output: Folder, job_fn: Callable[[Learner, Folder], DataFrame]
) -> DataFrame:
    """Run ``job_fn`` per learner in its own subfolder of ``output`` and union the results with a leading ``model`` column.

    The models are independent, so their jobs run in parallel.
    """
    results = run_in_parallel(
        output.spark, lambda name: job_fn(learners[name], output / name), learners
    )
    return union_with_label(dict(zip(learners, results)), "model")


def _fit_on_ratings(
    learner: Learner, spark: SparkSession, data_dir: str, output: str | None
) -> FactorModel:
    return learner.fit(
        read_table(spark, data_dir, "ratings"), resolve_output_folder(spark, output)
    )


def sgd_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: BiasedSGD = BiasedSGD(),
) -> DataFrame:
    """Fit factors and biases to explicit ratings with SGD and return them with the global mean rating ``mu``."""
    model = _fit_on_ratings(learner, spark, data_dir, output)
    return model.factors().withColumn("mu", lit(model.mean))


def scalar_als_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ScalarALS = ScalarALS(),
) -> DataFrame:
    """Fit factors to likes using confidence-weighted alternating updates with a scalar denominator."""
    return _fit_on_ratings(learner, spark, data_dir, output).factors().drop("bias")


def bpr_factors(
    spark: SparkSession, data_dir: str, output: str | None = None, learner: BPR = BPR()
) -> DataFrame:
    """Fit BPR factors, using a pairwise logistic loss to rank liked movies above sampled negatives."""
    return _fit_on_ratings(learner, spark, data_dir, output).factors().drop("bias")


def warp_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: WARP = WARP(),
) -> DataFrame:
    """Fit WARP factors, using a rank-weighted hinge loss on the first sampled negative that violates the margin."""
    return _fit_on_ratings(learner, spark, data_dir, output).factors().drop("bias")


def implicit_als_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ImplicitALS = ImplicitALS(),
) -> DataFrame:
    """Fit factors to likes with standard implicit-feedback ALS."""
    return _fit_on_ratings(learner, spark, data_dir, output).factors().drop("bias")


def song_als_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ImplicitALS = ImplicitALS(),
) -> DataFrame:
    """Fit member and song factors to replay counts with implicit ALS and save them with their dense indices."""

    def fit_factors() -> DataFrame:
        replay_counts = count_replays(
            read_table(spark, data_dir, "plays"), "song_id"
        ).withColumnRenamed("times", "weight")
        return learner.fit_vectors(
            replay_counts, {"member": "msno", "song": "token"}, folder
        )

    folder = resolve_output_folder(spark, output)
    folder.pin_settings({"learner": repr(learner)})
    return folder.table("song_factors").write_once(fit_factors)


def training_loss_curves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Learners = LEARNERS,
) -> DataFrame:
    """Return the per-epoch loss of the four models that support early stopping, to check convergence."""

    def compute_loss_curve(learner: Learner, folder: Folder) -> DataFrame:
        learner.fit(read_table(spark, data_dir, "ratings"), folder)
        return read_losses(folder)

    epoch_learners = {
        name: learner
        for name, learner in learners.items()
        if isinstance(learner, FactorLearner)
    }
    return for_each_model(
        epoch_learners, resolve_output_folder(spark, output), compute_loss_curve
    )


def stratified_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Learners = LEARNERS,
) -> DataFrame:
    """Fit factors for the three gradient-based models with stratified SGD, so no update reads a stale vector."""

    def fit_stratified(learner: Learner, folder: Folder) -> DataFrame:
        return (
            replace(learner, stratified=True)
            .fit(read_table(spark, data_dir, "ratings"), folder)
            .factors()
        )

    gradient_learners = {
        name: learner
        for name, learner in learners.items()
        if isinstance(learner, GradientLearner)
    }
    return for_each_model(
        gradient_learners, resolve_output_folder(spark, output), fit_stratified
    )


def bpr_epoch_selection(
    spark: SparkSession, data_dir: str, output: str | None = None, learner: BPR = BPR()
) -> DataFrame:
    """Select the number of BPR epochs, reporting per-epoch losses and NDCG on held-out likes against a popularity baseline."""
    return select_epoch(
        read_table(spark, data_dir, "ratings"),
        learner,
        resolve_output_folder(spark, output),
    )


def implicit_als_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ImplicitALS = COUNT_WEIGHTED_ALS,
) -> DataFrame:
    """Return the full implicit ALS loss after each iteration, including pairs with no likes."""
    folder = resolve_output_folder(spark, output)
    learner.fit(read_table(spark, data_dir, "ratings"), folder)
    losses = read_losses(
        folder, [*LOSS_TERMS, "total_confidence", "loss"]
    ).withColumnRenamed("epoch", "round")
    return losses.withColumn("total_confidence", col("total_confidence").cast("bigint"))


def sgd_settings_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: BiasedSGD = BiasedSGD(),
    rates_and_penalties: Sequence[tuple[float, float]] = SGD_PARAM_GRID,
) -> DataFrame:
    """Grid-search the biased model's learning rate and regularization by MSE on each user's latest ratings.

    The best candidate is refitted on all ratings and saved in the ``model`` folder. Ties go to the later candidate.
    """
    ratings = read_table(spark, data_dir, "ratings")
    folder = resolve_output_folder(spark, output)
    split_df = folder.table("split").write_once(lambda: with_temporal_holdout(ratings))
    train_df, test_df = (
        split_df.filter(condition).drop("held_out")
        for condition in ("NOT held_out", "held_out")
    )
    candidates = {
        setting_id: replace(learner, learning_rate=float(rate), penalty=float(penalty))
        for setting_id, (rate, penalty) in enumerate(rates_and_penalties, start=1)
    }

    def evaluate_candidate(setting_id: int) -> tuple:
        setting_folder = folder / f"setting-{setting_id}"
        mse_expr = "avg(pow(prediction - rating, 2))"
        model = candidates[setting_id].fit(train_df, setting_folder)

        def compute_metrics(predictions: DataFrame) -> dict:
            train_rows, train_mse = (
                model.predict_any(train_df).selectExpr("count(*)", mse_expr).first()
            )
            baseline_mse_expr = f"avg(pow({model.mean}D - rating, 2))"
            test_rows, baseline_mse, test_mse = predictions.selectExpr(
                "count(*)", baseline_mse_expr, mse_expr
            ).first()
            return {
                "errors": [train_rows, test_rows, baseline_mse, train_mse, test_mse]
            }

        if not (predictions_table := setting_folder.table("predictions")).exists():
            predictions_table.write(model.predict_any(test_df), compute_metrics)
        return (
            setting_id,
            candidates[setting_id].learning_rate,
            candidates[setting_id].penalty,
            *predictions_table.notes()["errors"],
        )

    results = run_in_parallel(spark, evaluate_candidate, candidates)
    best_setting_id = min(reversed(results), key=lambda row: row[-1] or 0.0)[0]
    candidates[best_setting_id].fit(ratings, folder / "model")
    return spark.createDataFrame(
        [(*row, row[0] == best_setting_id) for row in results], GRID_SEARCH_SCHEMA
    )


def scalar_als_warm_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ScalarALS = ScalarALS(),
) -> DataFrame:
    """Warm-start scalar ALS from the stored movie factors, training on the likes of those movies."""
    stored_model = load_factor_model(spark, data_dir, with_mean=False)
    likes = stored_model.with_known_movies(
        filter_likes(read_table(spark, data_dir, "ratings"))
    )
    model = learner.fit(
        likes, resolve_output_folder(spark, output), stored_model.restricted_to(likes)
    )
    return explode_vector(model.factors().drop("bias"))


def sgd_warm_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: BiasedSGD = BiasedFullBatch(),
) -> DataFrame:
    """Fine-tune the stored model on ratings of known users and movies with deterministic full-batch gradient descent."""
    stored_model = load_factor_model(spark, data_dir)
    known_ratings = stored_model.with_known_movies(
        stored_model.with_known_users(read_table(spark, data_dir, "ratings"))
    )
    return explode_vector(
        learner.fit(
            known_ratings, resolve_output_folder(spark, output), stored_model
        ).factors()
    )


def factor_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Learners = LEARNERS,
) -> DataFrame:
    """Compare the five models by leave-one-out AUC, holding out each user's latest like."""
    ratings = read_table(spark, data_dir, "ratings")
    folder = resolve_output_folder(spark, output)
    held_out = folder.table("held_out").write_once(lambda: get_latest_likes(ratings))
    train_df = materialize(
        lookup(ratings.drop("rated_at"), held_out, USER_MOVIE_KEY, "left_anti")
    )
    all_likes = materialize(aggregate_likes(ratings))

    def evaluate_model(learner: Learner, model_folder: Folder) -> DataFrame:
        model = learner.fit(train_df, model_folder)
        restricted_model = replace(
            model, movies=model.restricted_to(filter_likes(train_df)).movies
        )
        return model_folder.table("auc").write_once(
            lambda: restricted_model.held_out_auc(held_out, all_likes).selectExpr(
                "count(*) AS users", "avg(auc) AS auc"
            )
        )

    return for_each_model(learners, folder, evaluate_model)
