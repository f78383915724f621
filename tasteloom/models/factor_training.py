"""Training loop for factor models: block partitioning, per-epoch checkpoints and resuming."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from tasteloom.functions.arrays import to_list_array, to_matrix
from tasteloom.functions.draws import DEFAULT_SEED, random_vector
from tasteloom.models.blocks import (
    VECTOR_KEY,
    LocalVectors,
    UpdateRule,
    partition_by_block,
    report_schema,
    map_blocks,
    sum_reports,
)
from tasteloom.models.factor_model import FACTORS_TABLE, FactorModel
from tasteloom.models.residents import VECTOR_SCHEMA, CoPartitionedBlocks
from tasteloom.session import (
    choose_block_count,
    cached,
    get_total_cores,
    releasing_shuffles,
    scratch,
)
from tasteloom.sources.store import (
    Folder,
    CheckpointTable,
    VersionedTable,
    resolve_output_folder,
    save_densely,
)

log = logging.getLogger(__name__)

FEWEST_EXAMPLES_PER_BLOCK = 5_000
EXAMPLES_PER_BLOCK = 1_000_000
USERS_PER_BLOCK = 100_000
MOVIES_PER_BLOCK = 50_000
# Below this many users, shuffling their vectors is faster than launching a job to cache them.
MIN_CACHED_USERS = 10_000
MAX_BLOCKS_PER_TASK = 8
AGGREGATION_BATCH_SIZE = 2048
LOSSES_FOLDER = "losses"


@dataclass(frozen=True)
class BlockGrid:
    """Two-dimensional block partitioning: users are hashed to bands (rows) and movies to shards (columns).

    This limits skew: a hot movie is spread across all bands, and a hot user's distinct pairs in a block
    are bounded by the number of movies in its shard. A typical catalogue fits in a single shard.

    With one shard, each user belongs to exactly one block. If ``residents`` is set, the user vectors stay
    co-partitioned with their examples and only the movie vectors are shuffled.
    """

    bands: int
    shards: int
    residents: CoPartitionedBlocks | None = None

    @classmethod
    def sized_for(cls, examples: DataFrame, users: int, movies: int) -> BlockGrid:
        num_blocks = choose_block_count(
            examples.count(), FEWEST_EXAMPLES_PER_BLOCK, EXAMPLES_PER_BLOCK
        )
        num_shards = max(1, math.ceil(movies / MOVIES_PER_BLOCK))
        return cls(
            max(math.ceil(num_blocks / num_shards), math.ceil(users / USERS_PER_BLOCK)),
            num_shards,
        )

    @property
    def blocks(self) -> int:
        return self.bands * self.shards

    def place(self, examples: DataFrame) -> DataFrame:
        return partition_by_block(self._with_block(examples), self.blocks)

    @contextmanager
    def holding(
        self, examples: DataFrame, users: int
    ) -> Iterator[tuple[DataFrame, BlockGrid]]:
        """Yield the examples with their block ids and the grid to use for one training run.

        The grid may be stateful, so each epoch must be given the vectors produced by the previous one.
        """
        if self.shards > 1 or users < MIN_CACHED_USERS:
            with cached(self.place(examples)) as partitioned:
                yield partitioned, self
            return
        min_tasks = math.ceil(
            max(users / USERS_PER_BLOCK, self.blocks / MAX_BLOCKS_PER_TASK)
        )
        num_tasks = min(
            self.blocks, max(min_tasks, get_total_cores(examples.sparkSession))
        )
        examples = self._with_block(examples)
        with closing(
            CoPartitionedBlocks(examples, self.blocks, num_tasks, self.band_start("id"))
        ) as colocated:
            yield examples, replace(self, residents=colocated)

    def run(
        self,
        partitioned: DataFrame,
        vectors: DataFrame,
        work: Callable[[Block], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``work`` to each block, supplying all user vectors in its band and all movie vectors in its shard."""
        if colocated := self.residents:
            results = colocated.visit(
                colocated.movies(vectors), partial(_compute_block_results, work=work)
            )
            return colocated.rows(results, ["result"], schema)
        band_blocks = f"sequence({self.band_start('id')}, {self.band_start('id')} + {self.shards - 1})"
        shard_blocks = (
            f"sequence({self._shard('id')}, {self.blocks - 1}, {self.shards})"
        )
        route = f"IF(side = 'user', {band_blocks}, {shard_blocks})"
        return map_blocks(
            partitioned,
            vectors,
            route,
            self.blocks,
            lambda *tables: work(Block(*tables)),
            schema,
        )

    def updated(
        self,
        partitioned: DataFrame,
        vectors: DataFrame,
        work: Callable[[Block], pa.Table],
        update: UpdateRule,
    ) -> DataFrame:
        """Sum the per-block reports from ``work``, apply ``update`` and return ``(side, id, vec, loss)``."""
        if not (colocated := self.residents):
            return update.applied(
                sum_reports(
                    self.run(partitioned, vectors, work, report_schema()), self.blocks
                )
            )
        colocated.step(
            colocated.movies(vectors),
            partial(_update_user_vectors, work=work, update=update.of_matrices),
        )
        movie_totals = sum_reports(
            colocated.rows(colocated.state, ["report"], report_schema()), self.blocks
        )
        return colocated.rows(colocated.state, ["user"], VECTOR_SCHEMA).unionByName(
            update.applied(movie_totals)
        )

    def band_start(self, user: str) -> str:
        return f"int(pmod(xxhash64({user}), {self.bands})) * {self.shards}"

    def _with_block(self, examples: DataFrame) -> DataFrame:
        return examples.selectExpr(
            "*", f"{self.band_start('user_id')} + {self._shard('movie_id')} AS block"
        )

    def _shard(self, movie: str) -> str:
        return f"int(pmod(xxhash64({movie}), {self.shards}))"


class Block:
    """Task-local data for one block: the user and movie vectors, and each example's row indices into them."""

    def __init__(self, examples: pa.Table, vectors: pa.Table):
        sort_keys = [
            (field.name, "ascending")
            for field in examples.schema
            if not pa.types.is_list(field.type)
        ]
        self.examples = examples.sort_by(sort_keys)
        self.users = LocalVectors(vectors, "user")
        self.movies = LocalVectors(vectors, "movie")
        self.user_rows = self.users.rows_of(self.examples["user_id"])
        self.movie_rows = self.movies.rows_of(self.examples["movie_id"])
        self.weights = self.examples["weight"].to_numpy().astype(float)
        self.number = vectors["block"][0].as_py()

    def batches(
        self, size: int, rng: np.random.Generator | None = None
    ) -> list[np.ndarray]:
        """Split the example indices into batches of ``size``, shuffling them first if ``rng`` is given."""
        num_rows = self.examples.num_rows
        indices = rng.permutation(num_rows) if rng else np.arange(num_rows)
        return [indices[start : start + size] for start in range(0, num_rows, size)]


def _compute_block_results(
    blocks: Iterator[tuple[pa.Table, pa.Table]], work: Callable[[Block], pa.Table]
) -> Iterator[tuple]:
    for tables in blocks:
        yield "result", (block := Block(*tables)).number, work(block)


def _update_user_vectors(
    blocks: Iterator[tuple[pa.Table, pa.Table]],
    work: Callable[[Block], pa.Table],
    update: Callable,
) -> Iterator[tuple]:
    """Yield each block's updated user vectors, then one movie report summed over all blocks in the task."""
    base_report, total, weight, loss = None, 0, 0, 0
    for _, block_id, reports in _compute_block_results(blocks, work):
        users, movies = (
            reports.filter(pc.equal(reports["side"], side))
            for side in ("user", "movie")
        )
        vectors = update(
            to_matrix(users["start"]),
            to_matrix(users["total"]),
            users["weight"].to_numpy()[:, None],
        )
        yield "user", block_id, users.select([*VECTOR_KEY, "loss"]).add_column(
            2, "vec", to_list_array(vectors)
        )
        base_report = (
            movies.drop_columns(["total", "weight", "loss"])
            if base_report is None
            else base_report
        )
        total += to_matrix(movies["total"])
        weight = weight + movies["weight"].to_numpy()
        loss = loss + movies["loss"].to_numpy()
    if base_report is not None:
        summed = base_report.append_column("total", to_list_array(total)).append_column(
            "weight", [weight]
        )
        yield "report", block_id, summed.append_column("loss", [loss])


@dataclass(frozen=True)
class FactorLearner(ABC):
    """Base class for learners that fit a factor model one epoch at a time."""

    rank: int = 64
    max_epochs: int = 10
    tolerance: float = 1e-3
    penalty: float = 1e-2
    seed: int = DEFAULT_SEED

    # SQL aggregates over the examples: the row count used to average the loss, and the model's global mean.
    training_rows: ClassVar[str] = "count(*)"
    mean: ClassVar[str] = "0D"
    # User rows carry the primary loss. Movie rows carry a secondary loss, recorded under this key if it is set.
    second_losses: ClassVar[str | None] = None

    @abstractmethod
    def examples(self, ratings: DataFrame) -> DataFrame:
        """Return deduplicated training examples with ``user_id``, ``movie_id`` and a ``weight`` for duplicates."""

    @abstractmethod
    def epoch(
        self,
        factors: DataFrame,
        partitioned: DataFrame,
        grid: BlockGrid,
        number: int,
        mean: float,
    ) -> DataFrame:
        """Run one epoch and return the updated factors with each row's contribution to the total ``loss``."""

    def summed_loss(
        self,
        reported_loss: float,
        factors: DataFrame,
        partitioned: DataFrame,
        grid: BlockGrid,
    ) -> float:
        """Return the epoch's total loss over all examples. Defaults to the loss reported during the updates."""
        return reported_loss

    def converged(self, losses: list[float]) -> bool:
        return losses[-1] < self.tolerance

    def grid(self, examples: DataFrame, users: int, movies: int) -> BlockGrid:
        return BlockGrid.sized_for(examples, users, movies)

    def fit(
        self,
        ratings: DataFrame,
        output: Folder | None = None,
        start: FactorModel | None = None,
        after_epoch: Callable[[FactorModel], None] = lambda model: None,
        keep_epochs: bool = False,
    ) -> FactorModel:
        """Train on ``ratings``, checkpointing the model and its loss to ``output`` after every epoch.

        If ``output`` already has checkpoints, training resumes from the latest. ``start`` warm-starts from
        an existing model and keeps its mean; only ids missing from that model are initialized randomly.
        ``after_epoch`` is called with each checkpointed epoch's model, and again with the latest one on resume.
        Unless ``keep_epochs`` is set, only the initial model and the last few epochs saved by this call are retained.
        """
        output = output or resolve_output_folder(ratings.sparkSession)
        output.pin_settings({"learner": repr(self)})
        table = output.table(FACTORS_TABLE)
        if table.exists() and table.notes()["training"]["losses"]:
            after_epoch(FactorModel.load(output))
        if not (table.exists() and self._finished(table.notes()["training"])):
            with scratch(ratings.sparkSession) as materialize:
                self._train(
                    materialize(self.examples(with_long_ids(ratings))),
                    output,
                    start,
                    after_epoch,
                    keep_epochs,
                )
        model = FactorModel.load(output)
        append_losses(output, model.training["losses"])
        return model

    @staticmethod
    def ids(examples: DataFrame) -> DataFrame:
        """Return the distinct ``(side, id)`` of every user and movie in ``examples``."""
        return examples.selectExpr(
            "stack(2, 'user', user_id, 'movie', movie_id) AS (side, id)"
        ).distinct()

    def starting_factors(
        self, examples: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``existing`` factors plus, for new ids, random vectors uniform in ``[0, 1 / sqrt(rank))``."""
        ids = (
            self.ids(examples)
            if existing is None
            else self.ids(examples).join(existing, VECTOR_KEY, "left_anti")
        )
        initial_vec = random_vector(
            self.rank, 0.0, self.rank**-0.5, self.seed, *VECTOR_KEY
        )
        new_factors = ids.withColumns({"vec": initial_vec, "bias": lit(0.0)})
        # Repartition because a stored catalogue may be a single file, leaving one task to replicate it to every block.
        return (
            new_factors
            if existing is None
            else existing.unionByName(new_factors).repartition(*VECTOR_KEY)
        )

    def _finished(self, training: dict) -> bool:
        losses = training["losses"]
        if not training["training_rows"] or len(losses) >= self.max_epochs:
            return True
        return bool(losses) and self.converged(losses)

    def _train(
        self,
        examples: DataFrame,
        output: Folder,
        start: FactorModel | None,
        after_epoch: Callable,
        keep_epochs: bool,
    ) -> None:
        table = CheckpointTable(output / FACTORS_TABLE)
        save = partial(table.write if keep_epochs else table.advance, save=save_densely)
        factors = (
            table.read() if table.exists() else self._save_start(examples, table, start)
        )
        metadata = table.notes()
        training = metadata["training"]
        log.info("%s starts from %s", self, training)
        grid = self.grid(examples, training["users"], training["movies"])
        if self._finished(training):
            return
        with grid.holding(examples, training["users"]) as (partitioned, active_grid):
            while not self._finished(training):
                factors = self._save_epoch(
                    factors, partitioned, active_grid, save, metadata
                )
                append_losses(output, training["losses"])
                after_epoch(FactorModel.from_factors(factors, **metadata))

    def _save_start(
        self, examples: DataFrame, table: VersionedTable, start: FactorModel | None
    ) -> DataFrame:
        num_rows, mean = examples.selectExpr(self.training_rows, self.mean).first()
        observation = Observation()
        factors = self.starting_factors(examples, start and start.factors()).observe(
            observation,
            expr("count_if(side = 'user') AS users"),
            expr("count_if(side = 'movie') AS movies"),
        )

        def build_metadata(_: DataFrame) -> dict:
            counts = observation.get if num_rows else {"users": 0, "movies": 0}
            training = {**counts, "training_rows": num_rows or 0, "losses": []}
            return {"mean": start.mean if start else mean or 0.0, "training": training}

        return table.write(factors, build_metadata, save=save_densely)

    def _save_epoch(
        self,
        factors: DataFrame,
        partitioned: DataFrame,
        grid: BlockGrid,
        save: Callable,
        notes: dict,
    ) -> DataFrame:
        """Run the next epoch, checkpoint its factors, and append its loss to the metadata in ``notes``."""
        training = notes["training"]
        metrics = Observation()
        updated = self.epoch(
            factors, partitioned, grid, len(training["losses"]) + 1, notes["mean"]
        )

        def record_loss(written: DataFrame) -> dict:
            with releasing_shuffles(written.sparkSession):
                loss = (
                    self.summed_loss(metrics.get["loss"], written, partitioned, grid)
                    / training["training_rows"]
                )
            if not math.isfinite(loss):
                raise FloatingPointError(f"{self} diverged; lower its learning rate")
            training["losses"].append(loss)
            if self.second_losses:
                training.setdefault(self.second_losses, []).append(
                    metrics.get["second"] / training["training_rows"]
                )
            log.info(
                "%s: epoch %d, loss %.6g",
                type(self).__name__,
                len(training["losses"]),
                loss,
            )
            return notes

        sums = expr("sum(IF(side = 'user', loss, 0)) AS loss"), expr(
            "sum(IF(side = 'user', 0, loss)) AS second"
        )
        return save(updated.observe(metrics, *sums).drop("loss"), record_loss)


def with_long_ids(ratings: DataFrame) -> DataFrame:
    """Cast ids to ``bigint`` so that an id hashes to the same block in every table."""
    return ratings.withColumns(
        {key: col(key).cast("bigint") for key in ("user_id", "movie_id")}
    )


def append_losses(output: Folder, losses: list[float]) -> None:
    append_log(output, [{"loss": loss} for loss in losses])


def append_log(output: Folder, entries: list[dict], num_logged: int = 0) -> None:
    """Append missing epochs to a model's log table, one JSON line each, skipping the first ``num_logged``."""
    folder = output / LOSSES_FOLDER
    for epoch, entry in enumerate(entries[num_logged:], start=num_logged + 1):
        if not folder.holds(filename := f"epoch-{epoch}.json"):
            folder.write_json(filename, {"epoch": epoch, **entry})


def read_losses(output: Folder, metrics: Sequence[str] = ("loss",)) -> DataFrame:
    """Read ``epoch`` and the given ``metrics`` from a model's log table. Safe to call during training."""
    schema = ", ".join(["epoch INT", *(f"{name} DOUBLE" for name in metrics)])
    if not output.holds(LOSSES_FOLDER):
        return output.spark.createDataFrame([], schema).limit(0)
    return output.spark.read.schema(schema).json((output / LOSSES_FOLDER).path)
