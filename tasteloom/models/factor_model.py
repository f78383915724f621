"""Fitted matrix factorization model for scoring, top-k recommendation and movie similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from tasteloom.functions.vectors import to_double_array, dot
from tasteloom.operators.interactions import USER_MOVIE_KEY
from tasteloom.operators.joins import lookup
from tasteloom.operators.norm_search import top_k_inner_products
from tasteloom.operators.profiling import union_with_label
from tasteloom.operators.search import (
    count_items_below_threshold,
    nearest_neighbours,
    normalize_vectors,
)
from tasteloom.session import get_total_cores
from tasteloom.sources.store import Folder
from tasteloom.sources.tables import FACTOR_SIZE

DEFAULT_TOP_K = 10
FACTORS_TABLE = "factors"
LIKES_PER_TASK = 200_000
# A normalized vector takes about 500 bytes, so this caps the broadcast at about 50 MB.
MAX_BROADCAST_MOVIES = 100_000


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables ``(id, vec, bias)`` and the global mean rating.

    Implicit-feedback models, trained on likes, have zero biases and a zero mean.
    ``training`` holds the training metadata: ``users``, ``movies``, ``training_rows`` and ``losses``.
    """

    users: DataFrame
    movies: DataFrame
    mean: float = 0.0
    training: dict = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls, user_factors: DataFrame, movie_factors: DataFrame, mean: float = 0.0
    ) -> FactorModel:
        """Build a model from tables keyed by ``user_id`` and ``movie_id``. A null or missing bias defaults to 0."""

        def conform(factors: DataFrame, id_col: str) -> DataFrame:
            bias = expr("coalesce(bias, 0D)" if "bias" in factors.columns else "0D")
            return factors.select(
                col(id_col).alias("id"),
                to_double_array("vec").alias("vec"),
                bias.alias("bias"),
            )

        return cls(
            conform(user_factors, "user_id"), conform(movie_factors, "movie_id"), mean
        )

    @classmethod
    def from_factors(
        cls, factors: DataFrame, mean: float = 0.0, training: dict | None = None
    ) -> FactorModel:
        """Build a model from a single ``(side, id, vec, bias)`` table."""
        users, movies = (
            factors.filter(col("side") == side).select("id", "vec", "bias")
            for side in ("user", "movie")
        )
        return cls(users, movies, mean, training or {})

    @classmethod
    def load(cls, folder: Folder, version: int | None = None) -> FactorModel:
        table = folder.table(FACTORS_TABLE)
        return cls.from_factors(table.read(version), **table.notes(version))

    def save(self, folder: Folder) -> FactorModel:
        """Write the model and return it reloaded from storage."""
        folder.table(FACTORS_TABLE).write(
            self.factors(), {"mean": self.mean, "training": self.training}
        )
        return self.load(folder)

    def factors(self) -> DataFrame:
        return union_with_label({"user": self.users, "movie": self.movies}, "side")

    def restricted_to(self, ratings: DataFrame) -> FactorModel:
        """Return the model filtered to the users and movies that appear in ``ratings``."""

        def filter_to_rated(factors: DataFrame, id_col: str) -> DataFrame:
            return factors.join(
                ratings.select(col(id_col).alias("id")).distinct(), "id", "left_semi"
            )

        return replace(
            self,
            users=filter_to_rated(self.users, "user_id"),
            movies=filter_to_rated(self.movies, "movie_id"),
        )

    def with_known_users(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to the rows whose user has factors."""
        return lookup(
            pairs, self.users.selectExpr("id AS user_id"), "user_id", "left_semi"
        )

    def with_known_movies(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to the rows whose movie has factors."""
        return lookup(
            pairs, self.movies.selectExpr("id AS movie_id"), "movie_id", "left_semi"
        )

    def predict(self, pairs: DataFrame, by_user: bool = False) -> DataFrame:
        """Add the unclipped ``prediction`` and ``affinity``, the dot product without the biases or mean.

        Both are null if the user or the movie has no factors. Set ``by_user`` if ``pairs`` is already partitioned
        by user, so the join with the user factors reuses that partitioning.
        """
        prediction = expr("affinity + user_bias + movie_bias") + self.mean
        return self._with_factors(pairs, by_user).select(
            *pairs.columns, prediction.alias("prediction"), "affinity"
        )

    def predict_any(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``, using a zero vector and bias for ids without factors.

        The movie factors are broadcast if their row count is small, to avoid shuffling a user vector with every pair.
        """
        model = self
        if self.movies.count() <= MAX_BROADCAST_MOVIES:
            model = replace(self, movies=broadcast(self.movies))
        deviation = expr("nvl(affinity, 0) + nvl(user_bias, 0) + nvl(movie_bias, 0)")
        return model._with_factors(pairs).select(
            *pairs.columns, (deviation + self.mean).alias("prediction")
        )

    def _with_factors(self, pairs: DataFrame, by_user: bool = False) -> DataFrame:
        users, movies = (
            table.toDF(*[f"{side}_{name}" for name in table.columns])
            for side, table in (("user", self.users), ("movie", self.movies))
        )
        pairs = (
            pairs.join(users, "user_id", "left")
            if by_user
            else lookup(pairs, users, "user_id")
        )
        return lookup(pairs, movies, "movie_id").withColumn(
            "affinity", dot("user_vec", "movie_vec", FACTOR_SIZE)
        )

    def recommend(
        self,
        seen: DataFrame,
        k: int = DEFAULT_TOP_K,
        users: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return each user's top ``k`` movies as ``(user_id, rank, movie_id, score)``.

        The pairs in ``seen``, which must be distinct, are excluded. Covers all users by default, or only those in
        the single-column DataFrame ``users``.
        """
        queries = (
            self._queries()
            if users is None
            else self._queries().join(users.toDF("id"), "id", "left_semi")
        )
        top_k = top_k_inner_products(
            queries, self._catalogue(), k, _to_exclusions(seen), decimals
        )
        return top_k.toDF("user_id", "rank", "movie_id", "score")

    def similar_movies(
        self,
        k: int = DEFAULT_TOP_K,
        movies: DataFrame | None = None,
        include_self: bool = False,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return ``(movie_id, rank, similar_id, distance)`` by cosine distance, for all movies or only ``movies``."""
        distance = 1 - col("score")
        distance = distance if decimals is None else F.round(distance, decimals)
        neighbours = nearest_neighbours(self.movies, k, movies, include_self, decimals)
        return neighbours.withColumn("score", distance).toDF(
            "movie_id", "rank", "similar_id", "distance"
        )

    def with_reasons(
        self, recommendations: DataFrame, likes: DataFrame, decimals: int
    ) -> DataFrame:
        """Add ``because_id``, the liked movie most similar to the recommended one, and their cosine ``similarity``.

        Ties after rounding go to the smaller id. Both columns are null if there is no pair of non-zero vectors to
        compare. Likes are joined to each user's recommendations as ids only, and the vectors are dropped before
        the sort, which only needs the cosine.
        """
        unit_vectors, reasons = normalize_vectors(self.movies), likes.selectExpr(
            "user_id", "movie_id AS because_id"
        )
        if self.movies.count() <= MAX_BROADCAST_MOVIES:
            unit_vectors = broadcast(unit_vectors)
        # Spark would size the partitions by the bytes of the likes, ignoring the fan-out of the join.
        num_partitions = max(
            get_total_cores(likes.sparkSession),
            math.ceil(reasons.count() / LIKES_PER_TASK),
        )
        reasons, recs = (
            df.repartition(num_partitions, "user_id")
            for df in (reasons, recommendations.select(USER_MOVIE_KEY))
        )
        pairs = reasons.join(recs, "user_id")
        for prefix in ("movie", "because"):
            pairs = lookup(
                pairs,
                unit_vectors.toDF(f"{prefix}_id", f"{prefix}_vec"),
                f"{prefix}_id",
                "inner",
            )
        distance = -F.round(dot("movie_vec", "because_vec", FACTOR_SIZE), decimals)
        distances = pairs.select(
            *USER_MOVIE_KEY, "because_id", distance.alias("distance")
        )
        nearest = distances.groupBy(USER_MOVIE_KEY).agg(
            F.min(struct("distance", "because_id")).alias("best")
        )
        explained = recommendations.join(nearest, USER_MOVIE_KEY, "left")
        return explained.selectExpr(
            *recommendations.columns, "best.because_id", "-best.distance AS similarity"
        )

    def held_out_auc(self, held_out: DataFrame, seen: DataFrame) -> DataFrame:
        """Return ``(user_id, auc)``: the fraction of movies not in ``seen`` that score below the held-out movie.

        ``held_out`` has one pair per user. Users with an unscored pair or no negatives to compare are omitted.
        """
        thresholds = (
            self.predict(held_out)
            .filter("prediction IS NOT NULL")
            .selectExpr("user_id AS id", "prediction AS bar")
        )
        counts = count_items_below_threshold(
            self._queries().join(thresholds, "id"),
            self._catalogue(),
            _to_exclusions(seen),
        )
        return counts.filter("rivals > 0").selectExpr(
            "query AS user_id", "beaten / rivals AS auc"
        )

    def _queries(self) -> DataFrame:
        """Return the user vectors with a 1 appended, so the dot product includes the movie bias."""
        offset = (col("bias") + self.mean).alias("offset")
        return self.users.select("id", expr("concat(vec, array(1D)) AS vec"), offset)

    def _catalogue(self) -> DataFrame:
        return self.movies.selectExpr("id", "concat(vec, array(bias)) AS vec")


def _to_exclusions(pairs: DataFrame) -> DataFrame:
    return pairs.select(USER_MOVIE_KEY).toDF("query", "item")
