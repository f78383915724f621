"""Streaming jobs over star ratings. No watermarks are used, so late ratings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide
from pyspark.sql.types import StructType

from tasteloom.models.gradient_factors import BiasedSGD
from tasteloom.operators.interactions import USER_MOVIE_KEY, filter_likes
from tasteloom.plans.inputs import load_factor_model
from tasteloom.session import cached
from tasteloom.sources.keyed import UpsertTable
from tasteloom.sources.store import Folder, resolve_output_folder
from tasteloom.sources.tables import stream_table
from tasteloom.streaming.sinks import (
    run_until_caught_up,
    upsert_aggregates,
    upsert_batches,
)

SECONDS_PER_DAY = 86_400
VECTORS_PER_PAGE = 64


def stream_liked_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the like count (``weight``) and latest like timestamp for each user-movie pair."""
    likes_by_pair = filter_likes(stream_table(spark, data_dir, "ratings")).groupBy(
        USER_MOVIE_KEY
    )
    weights_df = likes_by_pair.agg(
        count("*").alias("weight"), F.max("rated_at").alias("last_liked_at")
    )
    folder = resolve_output_folder(spark, output)
    return upsert_aggregates(
        weights_df,
        UpsertTable(folder.table("likes"), USER_MOVIE_KEY, weights_df.schema),
        folder,
    )


def stream_daily_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain metrics per UTC day: the like count, how many likes the stored model can score, and its MSE on those."""
    folder = resolve_output_folder(spark, output)
    model = load_factor_model(spark, data_dir, with_mean=False)
    daily_table = UpsertTable(
        folder.table("daily_errors"),
        ["day"],
        "day BIGINT, likes BIGINT, scored BIGINT, mse DOUBLE",
    )
    day = expr(f"(rated_at - pmod(rated_at, {SECONDS_PER_DAY})) DIV {SECONDS_PER_DAY}")

    def merge_daily_metrics(batch_df: DataFrame) -> DataFrame:
        dated_df = batch_df.withColumn("day", day)
        new_metrics_df = model.predict(dated_df).selectExpr(
            "day",
            "1L AS likes",
            "bigint(affinity IS NOT NULL) AS scored",
            "pow(1 - affinity, 2) AS mse",
        )
        return (
            new_metrics_df.unionByName(
                daily_table.read(dated_df.select("day").distinct())
            )
            .groupBy("day")
            .agg(
                expr("sum(likes) AS likes"),
                expr("sum(scored) AS scored"),
                expr("try_divide(sum(mse * scored), sum(scored)) AS mse"),
            )
        )

    likes_df = filter_likes(stream_table(spark, data_dir, "ratings")).filter(
        "rated_at IS NOT NULL"
    )
    return upsert_batches(likes_df, merge_daily_metrics, daily_table, folder)


def stream_factor_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: BiasedSGD = BiasedSGD(),
) -> DataFrame:
    """Train the stored model online, with one gradient step per incoming rating, and return the updated model.

    New users and movies are initialized randomly, and ``mu`` is the running mean of all ratings. Each
    micro-batch commits the factors it updated as a new version, along with its error before the update.
    """
    folder = resolve_output_folder(spark, output)
    initial_factors_df = load_factor_model(spark, data_dir, with_mean=False).factors()
    model = get_factor_table(folder, initial_factors_df.schema)
    if not model.table.exists():
        model.upsert(initial_factors_df, -1, {"ratings": 0, "stars": 0})

    def train(batch_df: DataFrame, batch_id: int) -> None:
        if not model.holds_batch(batch_id):
            with cached(learner.examples(batch_df)) as examples:
                _train_on_batch(examples, learner, model, batch_id)

    run_until_caught_up(
        stream_table(spark, data_dir, "ratings").writeStream.foreachBatch(train), folder
    )
    totals = model.notes()
    return model.read().withColumn(
        "mu", try_divide(lit(totals["stars"]), lit(totals["ratings"]))
    )


def get_factor_table(output: Folder, schema: StructType) -> UpsertTable:
    """Return the model's factor table, clustered by ``id`` because the two values of ``side`` would not prune reads."""
    return UpsertTable(
        output.table("factors"), ["id", "side"], schema, VECTORS_PER_PAGE
    )


def _train_on_batch(
    examples: DataFrame, learner: BiasedSGD, model: UpsertTable, batch_id: int
) -> None:
    """Run one epoch over a micro-batch, reading and writing only the factors of its users and movies."""
    num_ratings, rating_sum, num_users, num_movies = examples.selectExpr(
        "sum(weight)",
        "sum(rating * weight)",
        "count(DISTINCT user_id)",
        "count(DISTINCT movie_id)",
    ).first()
    if not num_ratings:
        return
    previous_totals = model.notes()
    totals = {
        "ratings": previous_totals["ratings"] + num_ratings,
        "stars": previous_totals["stars"] + rating_sum,
    }
    factors_df = learner.starting_factors(examples, model.read(learner.ids(examples)))
    grid = learner.grid(examples, num_users, num_movies)
    global_mean = totals["stars"] / totals["ratings"]
    with cached(
        learner.epoch(factors_df, grid.place(examples), grid, batch_id, global_mean)
    ) as updated_df:
        mse = updated_df.agg(F.sum("loss")).first()[0] / num_ratings
        model.upsert(updated_df.drop("loss"), batch_id, {**totals, "mse": mse})
