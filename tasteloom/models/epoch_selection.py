"""Select the number of BPR training epochs by NDCG on held-out likes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, lit

from tasteloom.models.factor_model import FACTORS_TABLE, DEFAULT_TOP_K, FactorModel
from tasteloom.models.gradient_factors import BPR
from tasteloom.operators.interactions import USER_MOVIE_KEY, filter_likes
from tasteloom.operators.joins import lookup
from tasteloom.operators.metrics import SCORE_DECIMALS
from tasteloom.operators.splits import with_temporal_holdout
from tasteloom.sources.store import Folder

REPORT_SCHEMA = """epoch INT, loss DOUBLE, reported_loss DOUBLE, users BIGINT, ndcg DOUBLE, popular_ndcg DOUBLE,
                   chosen BOOLEAN"""


def select_epoch(
    ratings: DataFrame, learner: BPR, output: Folder, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Hold out the latest 20% of each user's liked movies, fit on the rest and evaluate NDCG after every epoch.

    Writes the ``held_out`` pairs, each epoch's metrics as it finishes, and the ``chosen`` model to ``output``. The
    highest NDCG is chosen, with ties going to the later epoch. An interrupted run resumes after its last epoch.
    """
    split = output.table("split").write_once(
        lambda: with_temporal_holdout(filter_likes(ratings))
    )
    held_out = output.table("held_out").write_once(
        lambda: with_ideal_dcg(split.filter("held_out"), k)
    )
    train = split.filter("NOT held_out")
    seen = output.table("seen").write_once(
        lambda: train.select(USER_MOVIE_KEY).distinct()
    )
    users = held_out.select("user_id").distinct()
    metrics_dir = output / "epochs"
    num_steps = _steps_per_epoch(seen)

    def evaluate_epoch(model: FactorModel) -> None:
        training = model.training
        if not metrics_dir.holds(filename := f"epoch-{len(training['losses'])}.json"):
            loss_scale = training["training_rows"] / num_steps if num_steps else 0.0
            losses = {
                "loss": training["losses"][-1],
                "reported_loss": training["mirrored_losses"][-1],
            }
            ndcg = mean_ndcg(model.recommend(seen, k, users), held_out)
            metrics_dir.write_json(
                filename,
                {
                    **{key: loss * loss_scale for key, loss in losses.items()},
                    "ndcg": ndcg,
                },
            )

    final_model = learner.fit(
        train, output / "model", after_epoch=evaluate_epoch, keep_epochs=True
    )
    epochs = range(1, len(final_model.training["losses"]) + 1)
    rows = [
        {"epoch": epoch, **metrics_dir.read_json(f"epoch-{epoch}.json")}
        for epoch in epochs
    ]
    if rows:
        best_row = max(
            reversed(rows), key=lambda row: round(row["ndcg"] or 0.0, SCORE_DECIMALS)
        )
        versions = (output / "model").table(FACTORS_TABLE).versions()
        FactorModel.load(output / "model", versions[best_row["epoch"]]).save(
            output / "chosen"
        )
        baseline_recs = fit_popularity_model(seen).recommend(seen, k, users)
        baseline_metrics = {
            "users": users.count(),
            "popular_ndcg": mean_ndcg(baseline_recs, held_out),
        }
        rows = [{**row, **baseline_metrics, "chosen": row is best_row} for row in rows]
    return ratings.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def fit_popularity_model(pairs: DataFrame) -> FactorModel:
    """Return a popularity baseline that scores each movie by its count in ``pairs``, regardless of user."""
    users = pairs.selectExpr(
        "user_id AS id", "array(0D) AS vec", "0D AS bias"
    ).distinct()
    movies = (
        pairs.groupBy("movie_id")
        .count()
        .selectExpr("movie_id AS id", "array(0D) AS vec", "double(count) AS bias")
    )
    return FactorModel(users, movies)


def with_ideal_dcg(relevant: DataFrame, k: int) -> DataFrame:
    """Return the distinct user-movie pairs, with each user's ideal DCG@k in an ``ideal`` column."""
    pairs = relevant.select(USER_MOVIE_KEY).distinct()
    idcg_by_hits = [
        sum(1 / math.log2(2 + position) for position in range(hits))
        for hits in range(k + 1)
    ]
    idcg = lit(idcg_by_hits[1:])[least(count("*"), lit(k)).cast("int") - 1]
    return lookup(pairs, pairs.groupBy("user_id").agg(idcg.alias("ideal")), "user_id")


def mean_ndcg(lists: DataFrame, relevant: DataFrame) -> float | None:
    """Return the mean NDCG of the ranked ``lists`` over all users in ``relevant``, the output of ``with_ideal_dcg``."""
    ndcg = expr("sum(coalesce(1 / log2(1 + rank) / ideal, 0)) AS ndcg")
    return (
        relevant.join(lists, USER_MOVIE_KEY, "left")
        .groupBy("user_id")
        .agg(ndcg)
        .agg(avg("ndcg"))
        .first()[0]
    )


def _steps_per_epoch(pairs: DataFrame) -> int:
    """Count the gradient steps per epoch, excluding users who like every movie and so have no negatives to sample."""
    eligible_users = (
        pairs.groupBy("user_id")
        .count()
        .filter(col("count") < pairs.select("movie_id").distinct().count())
    )
    return eligible_users.agg(F.sum("count")).first()[0] or 0
