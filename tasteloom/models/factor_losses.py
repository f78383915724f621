"""Evaluate a factor model's losses on ratings and likes, without training it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    inline,
    inline_outer,
    var_pop,
)

from tasteloom.functions.draws import DEFAULT_SEED
from tasteloom.functions.vectors import sigmoid, softplus
from tasteloom.models.factor_model import FactorModel
from tasteloom.models.gradient_factors import WARP
from tasteloom.operators.interactions import LIKE_THRESHOLD, USER_MOVIE_KEY
from tasteloom.operators.negatives import draw_negatives
from tasteloom.operators.ordering import MAX_SMALL_GROUP_ROWS


def squared_errors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return ``(metric, scored, skipped, mse)`` for all ratings ('explicit') and for liked pairs ('implicit').

    Each user-movie pair is scored only once; the squared error of its ratings is derived from their mean and variance.
    """
    pair_stats = ratings.groupBy(USER_MOVIE_KEY).agg(
        count("*").alias("times"),
        avg("rating").alias("stars"),
        var_pop("rating").alias("scatter"),
        (F.max("rating") >= LIKE_THRESHOLD).cast("bigint").alias("liked"),
    )
    metrics = [
        f"""struct('{name}' AS metric,
                   coalesce(sum({count_col}) FILTER (WHERE affinity IS NOT NULL), 0) AS scored,
                   coalesce(sum({count_col}) FILTER (WHERE affinity IS NULL), 0) AS skipped,
                   sum({count_col} * ({error_expr})) AS total)"""
        for name, count_col, error_expr in (
            ("explicit", "times", "pow(prediction - stars, 2) + scatter"),
            ("implicit", "liked", "pow(1 - affinity, 2)"),
        )
    ]
    totals = (
        model.predict(pair_stats)
        .selectExpr(f"array({', '.join(metrics)}) AS metrics")
        .select(inline("metrics"))
    )
    return totals.selectExpr(
        "metric", "scored", "skipped", "try_divide(total, scored) AS mse"
    )


def logistic_pair_losses(
    model: FactorModel, likes: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """For each liked pair with factors, return one sampled negative, the ``margin``, the loss and the step weight."""
    margin = col("margin")
    negatives = _sample_negatives(model, likes, 1, seed).select(
        *USER_MOVIE_KEY, inline_outer("rivals")
    )
    return negatives.select(
        *USER_MOVIE_KEY,
        "negative_id",
        margin,
        softplus(-margin).alias("loss"),
        sigmoid(-margin).alias("step_weight"),
    )


def hinge_pair_losses(
    model: FactorModel, likes: DataFrame, config: WARP = WARP()
) -> DataFrame:
    """For each liked pair with factors, return ``draws`` up to the first margin violation and the rank-weighted loss."""
    violators = F.filter("rivals", lambda negative: negative["margin"] < config.margin)
    return (
        _sample_negatives(model, likes, config.max_draws, config.seed)
        .withColumn("hit", get(violators, 0))
        .withColumn(
            "weight", expr(f"coalesce(ln({config.max_draws} DIV hit.draw), 0D)")
        )
        .selectExpr(
            *USER_MOVIE_KEY,
            "slice(rivals.negative_id, 1, coalesce(hit.draw, size(rivals))) AS draws",
            "hit.negative_id AS negative_id",
            "weight",
            f"coalesce(weight * ({config.margin}D - hit.margin), 0D) AS loss",
        )
    )


def _sample_negatives(
    model: FactorModel, likes: DataFrame, num_draws: int, seed: int
) -> DataFrame:
    """Return each pair's sampled negatives in draw order as ``rivals``, with the positive's margin over each.

    Negatives are sampled from the liked movies that have factors. The positive is scored as draw 0,
    so each pair's group has ``num_draws + 1`` rows.
    """
    candidates = (
        draw_negatives(model.with_known_movies(likes), num_draws, seed)
        .withColumn("draw", expr("explode(IF(draw = 1, array(0, 1), array(draw)))"))
        .selectExpr(
            "user_id",
            "movie_id AS liked_id",
            "draw",
            "IF(draw = 0, movie_id, negative_id) AS movie_id",
        )
    )
    score_expr = "IF(affinity IS NULL, NULL, struct(draw, movie_id, affinity))"
    # With a small enough catalog, each user's negatives are sampled in a single task and can be scored there.
    by_user = model.movies.count() * (num_draws + 1) <= MAX_SMALL_GROUP_ROWS
    grouped = model.predict(candidates, by_user).groupBy("user_id", "liked_id")
    negative_expr = "struct(one.draw AS draw, one.movie_id AS negative_id, scores[0].affinity - one.affinity AS margin)"
    negatives_expr = (
        f"transform(slice(scores, 2, {num_draws}), one -> {negative_expr}) AS rivals"
    )
    pair_scores = grouped.agg(expr(f"sort_array(collect_list({score_expr})) AS scores"))
    return pair_scores.filter("size(scores) > 0").selectExpr(
        "user_id", "liked_id AS movie_id", negatives_expr
    )
