"""Factor models trained by gradient descent, on explicit ratings or on likes with negative sampling."""

from __future__ import annotations

import math
from abc import abstractmethod
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, lit

from tasteloom.functions.arrays import to_matrix
from tasteloom.functions.draws import random_int
from tasteloom.functions.vectors import zeros
from tasteloom.models.blocks import (
    GRADIENT_UPDATE,
    VECTOR_KEY,
    scatter_add,
    partition_by_block,
    logistic_loss_derivatives,
    report_schema,
    rowwise_dot,
    run_on_copies,
    sum_reports,
)
from tasteloom.models.factor_training import (
    AGGREGATION_BATCH_SIZE,
    Block,
    FactorLearner,
    BlockGrid,
)
from tasteloom.models.strata import build_square_grid, run_stratified_sgd
from tasteloom.operators.interactions import USER_MOVIE_KEY, aggregate_likes
from tasteloom.operators.joins import lookup
from tasteloom.operators.negatives import draw_negatives
from tasteloom.session import checkpoint

MINI_BATCH_SIZE = 256
VECTORS_PER_BLOCK = 300_000


@dataclass(frozen=True)
class GradientLearner(FactorLearner):
    """Base class for gradient-based learners.

    By default all blocks train in parallel on replicas of the vectors, which are merged once per epoch.
    If ``stratified``, blocks are scheduled in strata as described in ``models.strata``. This needs more shuffles,
    but fits as well as a single block regardless of the number of blocks.
    """

    stratified: bool = field(default=False, kw_only=True)

    def grid(self, examples: DataFrame, num_users: int, num_movies: int) -> BlockGrid:
        grid = BlockGrid.sized_for(examples, num_users, num_movies)
        return build_square_grid(grid, num_users) if self.stratified else grid


@dataclass(frozen=True)
class BiasedSGD(GradientLearner):
    """Predicts a rating as dot product + user bias + movie bias + mean (Koren, Bell and Volinsky 2009).

    Each rating contributes a gradient step on its squared error, and its loss is measured before that step.
    """

    learning_rate: float = 1e-2

    training_rows: ClassVar[str] = "sum(weight)"
    mean: ClassVar[str] = "sum(rating * weight) / sum(weight)"

    def examples(self, ratings: DataFrame) -> DataFrame:
        return ratings.groupBy(*USER_MOVIE_KEY, "rating").agg(
            count("*").alias("weight")
        )

    def epoch(
        self,
        factors: DataFrame,
        partitioned: DataFrame,
        grid: BlockGrid,
        number: int,
        mean: float,
    ) -> DataFrame:
        # During training, the bias is packed into the last element of the vector.
        vectors = factors.selectExpr("side", "id", "concat(vec, array(bias)) AS vec")
        if self.stratified:
            train_block = partial(self._descend, number=number, mean=mean)
            updated = run_stratified_sgd(
                vectors, partitioned, grid, train_block, hash((self.seed, number))
            )
        else:
            updated = grid.updated(
                partitioned,
                vectors,
                lambda block: self._work(block, number, mean),
                GRADIENT_UPDATE,
            )
        unpack_exprs = [
            f"slice(vec, 1, {self.rank}) AS vec",
            f"vec[{self.rank}] AS bias",
        ]
        return updated.selectExpr("side", "id", *unpack_exprs, "loss")

    def _work(self, block: Block, number: int, mean: float) -> pa.Table:
        return _reported(block, *self._descend(block, number, mean))

    def _descend(self, block: Block, number: int, mean: float) -> tuple[float, float]:
        targets = block.examples["rating"].to_numpy() - mean
        loss = 0.0
        for batch in block.batches(
            MINI_BATCH_SIZE, np.random.default_rng([self.seed, number, block.number])
        ):
            batch_loss, steps = self._steps(block, batch, targets)
            loss += batch_loss
            for side, step in zip((block.users, block.movies), steps):
                side.step(*step)
        return loss, 0.0

    def _steps(
        self, block: Block, batch: np.ndarray, targets: np.ndarray
    ) -> tuple[float, list[tuple]]:
        """Return the batch's total squared error and ``(rows, deltas, scaled curvatures)`` for users and movies."""
        user_rows = block.user_rows[batch]
        movie_rows = block.movie_rows[batch]
        weights = block.weights[batch]
        users = block.users.values[user_rows]
        movies = block.movies.values[movie_rows]
        errors = (
            rowwise_dot(users[:, :-1], movies[:, :-1])
            + users[:, -1]
            + movies[:, -1]
            - targets[batch]
        )
        rates = self.learning_rate * weights
        steps = []
        for rows, params, other in (
            (user_rows, users, movies),
            (movie_rows, movies, users),
        ):
            jacobian = other.copy()
            jacobian[:, -1] = 1
            deltas = -rates[:, None] * (
                errors[:, None] * jacobian + self.penalty * params
            )
            steps.append((rows, deltas, rates * rowwise_dot(jacobian, jacobian)))
        return float(weights @ errors**2), steps


@dataclass(frozen=True)
class BiasedFullBatch(BiasedSGD):
    """Full-batch variant of ``BiasedSGD``: each id takes one step per epoch along the mean gradient of its ratings.

    All gradients use the previous epoch's values, so the result is independent of row order and partitioning.
    """

    def __post_init__(self) -> None:
        if self.stratified:
            raise ValueError("steps on all ratings at once have no strata")

    def _work(self, block: Block, number: int, mean: float) -> pa.Table:
        targets = block.examples["rating"].to_numpy() - mean
        sums = [np.zeros_like(side.values) for side in (block.users, block.movies)]
        loss = 0.0
        for batch in block.batches(AGGREGATION_BATCH_SIZE):
            batch_loss, steps = self._steps(block, batch, targets)
            loss += batch_loss
            for total, (rows, deltas, _) in zip(sums, steps):
                scatter_add(total, rows, deltas)
        user_counts = np.bincount(block.user_rows, block.weights, len(block.users.ids))
        movie_counts = np.bincount(
            block.movie_rows, block.weights, len(block.movies.ids)
        )
        reports = block.users.report(sums[0], user_counts, loss), block.movies.report(
            sums[1], movie_counts
        )
        return pa.concat_tables(reports)


class NegativeSampler:
    """Samples uniformly, without rejection, from the movies a user has not liked. The block must hold them all."""

    def __init__(self, block: Block):
        self.size = len(block.movies.ids)
        self.user_rows = block.user_rows
        like_counts = np.bincount(block.user_rows, minlength=len(block.users.ids))
        self.counts = self.size - like_counts
        self.exist = self.counts[block.user_rows] > 0
        self.first_like = np.cumsum(like_counts) - like_counts
        like_index = np.arange(len(block.user_rows)) - self.first_like[block.user_rows]
        self.unliked_before = (
            block.user_rows * self.size + block.movie_rows - like_index
        )

    def draw(
        self, batch: np.ndarray, num_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the row indices of ``num_samples`` negative movies for each example in ``batch``."""
        users = self.user_rows[batch, None]
        ranks = rng.integers(self.counts[users], size=(len(users), num_samples))
        return (
            ranks
            + np.searchsorted(self.unliked_before, users * self.size + ranks, "right")
            - self.first_like[users]
        )


class PresampledNegatives:
    """Negatives read from a block's examples. ``exist`` is false where the ``negatives`` column is null."""

    def __init__(self, block: Block):
        negatives = block.examples["negatives"]
        self.exist = negatives.is_valid().to_numpy()
        self.rows = np.searchsorted(block.movies.ids, to_matrix(negatives.drop_null()))
        self.places = np.cumsum(self.exist) - 1

    def draw(
        self, batch: np.ndarray, num_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        return self.rows[self.places[batch]].reshape(len(batch), num_samples)


class PairwiseLoss(NamedTuple):
    """Per positive pair: the selected negative, whether to update, and the loss with its derivatives."""

    draw: np.ndarray
    takes_step: np.ndarray
    loss: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray
    second_loss: np.ndarray | float = 0.0


@dataclass(frozen=True)
class PairwiseLearner(GradientLearner):
    """Learns to rank each liked movie above movies the user has not liked. Stops when the loss plateaus.

    Negatives are always uniform over the whole catalogue. A block that holds the whole catalogue samples them locally.
    For a larger catalogue they are sampled in Spark, and each block receives only the vectors it references.
    """

    penalty: float = 1e-6
    learning_rate: float = 1e-2

    @abstractmethod
    def draws_per_pair(self) -> int:
        """Return the number of negatives sampled per positive pair in each epoch."""

    @abstractmethod
    def contest(self, margins: np.ndarray) -> PairwiseLoss:
        """Compute the pairwise loss from ``margins``, the positive's score minus each sampled negative's score."""

    def examples(self, ratings: DataFrame) -> DataFrame:
        return aggregate_likes(ratings)

    def converged(self, losses: list[float]) -> bool:
        if len(losses) < 2:
            return False
        previous, current = losses[-2:]
        return (
            current == previous or abs(current - previous) < self.tolerance * previous
        )

    def epoch(
        self,
        factors: DataFrame,
        partitioned: DataFrame,
        grid: BlockGrid,
        number: int,
        mean: float,
    ) -> DataFrame:
        if self.stratified:
            train_block = partial(self._descend, number=number)
            updated = run_stratified_sgd(
                factors, partitioned, grid, train_block, hash((self.seed, number))
            )
        elif grid.shards == 1:
            updated = grid.updated(
                partitioned,
                factors,
                lambda block: self._work(block, number),
                GRADIENT_UPDATE,
            )
        else:
            updated = GRADIENT_UPDATE.applied(
                self._summed_with_sent_negatives(factors, partitioned, grid, number)
            )
        return updated.selectExpr("side", "id", "vec", "0D AS bias", "loss")

    def _summed_with_sent_negatives(
        self, factors: DataFrame, likes: DataFrame, grid: BlockGrid, number: int
    ) -> DataFrame:
        num_samples = self.draws_per_pair()
        movies = factors.filter("side = 'movie'").selectExpr("id AS movie_id")
        num_blocks = max(
            grid.blocks,
            math.ceil(likes.count() * (num_samples + 2) / VECTORS_PER_BLOCK),
        )
        sampled = draw_negatives(likes, num_samples, hash((self.seed, number)), movies)
        negatives = "IF(count(negative_id) > 0, sort_array(collect_list(struct(draw, negative_id))).negative_id, NULL)"
        block = random_int(
            num_blocks,
            self.seed,
            "user_id",
            random_int(grid.shards * num_samples, self.seed, "movie_id"),
        )
        examples = sampled.groupBy(USER_MOVIE_KEY).agg(
            expr(negatives).alias("negatives"), lit(1).alias("weight")
        )
        examples = checkpoint(examples.withColumn("block", block.cast("int")))

        referenced_ids = (
            "concat(array(user_id, movie_id), coalesce(negatives, array()))"
        )
        ids = examples.selectExpr("block", f"posexplode({referenced_ids}) AS (at, id)")
        keys = ids.selectExpr(
            "1 AS copy", "block AS block", "IF(at = 0, 'user', 'movie') AS side", "id"
        ).distinct()
        replicas = lookup(keys, factors.select(*VECTOR_KEY, "vec"), VECTOR_KEY)

        def train_block(block_examples: pa.Table, vectors: pa.Table) -> pa.Table:
            return self._work(Block(block_examples, vectors), number)

        reports = run_on_copies(
            partition_by_block(examples, num_blocks),
            replicas,
            num_blocks,
            train_block,
            report_schema(),
        )
        defaults = {
            "blocks": array(lit(0)),
            "total": zeros(self.rank),
            "weight": lit(0.0),
            "loss": lit(0.0),
        }
        base_reports = factors.selectExpr(*VECTOR_KEY, "vec AS start").withColumns(
            defaults
        )
        return sum_reports(reports.unionByName(base_reports), num_blocks)

    def _work(self, block: Block, number: int) -> pa.Table:
        return _reported(block, *self._descend(block, number))

    def _descend(self, block: Block, number: int) -> tuple[float, float]:
        rng = np.random.default_rng([self.seed, number, block.number])
        sampler = (
            PresampledNegatives(block)
            if "negatives" in block.examples.column_names
            else NegativeSampler(block)
        )
        loss = secondary_loss = 0.0
        for batch in block.batches(MINI_BATCH_SIZE, rng):
            batch = batch[sampler.exist[batch]]
            user_rows = block.user_rows[batch]
            pos_rows = block.movie_rows[batch]
            neg_rows = sampler.draw(batch, self.draws_per_pair(), rng)
            candidates = block.movies.values[np.column_stack([pos_rows, neg_rows])]
            scores = rowwise_dot(block.users.values[user_rows, None], candidates)
            terms = self.contest(scores[:, :1] - scores[:, 1:])
            loss = loss + terms.loss.sum()
            secondary_loss = secondary_loss + np.sum(terms.second_loss)
            self._step(
                block,
                np.stack(
                    [user_rows, pos_rows, neg_rows[np.arange(len(batch)), terms.draw]]
                ),
                terms,
            )
        return loss, secondary_loss

    def _step(self, block: Block, triples: np.ndarray, terms: PairwiseLoss) -> None:
        """Apply a gradient step to each (user, positive, negative) column of ``triples`` with ``takes_step`` set."""
        user_rows, pos_rows, neg_rows = triples[:, terms.takes_step]
        users = block.users.values[user_rows]
        positives = block.movies.values[pos_rows]
        negatives = block.movies.values[neg_rows]
        step_size = self.learning_rate * terms.slope[terms.takes_step, None]
        scaled_curvature = self.learning_rate * terms.curvature[terms.takes_step]
        decay = self.learning_rate * self.penalty
        diffs = positives - negatives
        block.users.step(
            user_rows,
            step_size * diffs - decay * users,
            scaled_curvature * rowwise_dot(diffs, diffs),
        )
        block.movies.step(
            np.concatenate([pos_rows, neg_rows]),
            np.concatenate(
                [
                    step_size * users - decay * positives,
                    -step_size * users - decay * negatives,
                ]
            ),
            np.tile(scaled_curvature * rowwise_dot(users, users), 2),
        )


@dataclass(frozen=True)
class BPR(PairwiseLearner):
    """Bayesian Personalized Ranking (Rendle et al. 2009).

    Minimizes ``-ln sigmoid(margin)`` against one negative per pair and epoch. A model's ``mirrored_losses`` are
    the per-epoch means of ``ln sigmoid(-margin)``, which decrease without bound as margins grow.
    """

    learning_rate: float = 1e-1

    second_losses: ClassVar[str] = "mirrored_losses"

    def draws_per_pair(self) -> int:
        return 1

    def contest(self, margins: np.ndarray) -> PairwiseLoss:
        margin = margins[:, 0]
        sample_index = np.zeros(len(margin), int)
        update_mask = np.ones(len(margin), bool)
        loss = np.logaddexp(0, -margin)
        return PairwiseLoss(
            sample_index,
            update_mask,
            loss,
            *logistic_loss_derivatives(margin),
            -loss - margin,
        )


@dataclass(frozen=True)
class WARP(PairwiseLearner):
    """Weighted Approximate-Rank Pairwise loss (Weston, Bengio and Usunier 2011).

    Applies a hinge loss to the first sampled negative that violates ``margin``. A violation at draw n is weighted
    by ``ln floor(max_draws / n)``, since an earlier violation implies a worse rank for the positive.
    """

    margin: float = 1.0
    max_draws: int = 10

    def draws_per_pair(self) -> int:
        return self.max_draws

    def contest(self, margins: np.ndarray) -> PairwiseLoss:
        first_violator = (margins < self.margin).argmax(axis=1)
        violation = (
            self.margin - margins[np.arange(len(first_violator)), first_violator]
        )
        weight = np.log(self.max_draws // (first_violator + 1)) * (violation > 0)
        # Hinge loss has no curvature, so approximate it as if the slope fell to zero over one unit of score.
        return PairwiseLoss(
            first_violator, violation > 0, weight * violation, weight, weight
        )


def _reported(block: Block, loss: float, secondary_loss: float) -> pa.Table:
    return pa.concat_tables(
        [block.users.report_steps(loss), block.movies.report_steps(secondary_loss)]
    )
