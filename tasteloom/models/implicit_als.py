"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky 2008), with one solver for all data sizes.

The pairs are partitioned into blocks once per side and cached. In each half-step, Spark shuffles a vector
once to every block that needs it, and each block solves the normal equations for its ids. A skewed id is
salted into parts across several blocks, and its partial terms are summed before solving. When many users share
few items, the user blocks send pre-aggregated item equations instead, as described in ``summed_equations``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from tasteloom.functions.arrays import to_matrix
from tasteloom.functions.draws import DEFAULT_SEED, random_int, random_vector
from tasteloom.models.blocks import partition_by_block
from tasteloom.models.factor_model import FACTORS_TABLE, FactorModel
from tasteloom.models.factor_training import append_log, with_long_ids
from tasteloom.models.normal_equations import (
    MESSAGE_SCHEMA,
    HalfStep,
    build_vector_messages,
)
from tasteloom.models.summed_equations import AggregatedHalfStep, packed_equations_size
from tasteloom.operators.interactions import aggregate_likes
from tasteloom.operators.joins import lookup
from tasteloom.operators.matrices import sum_arrays
from tasteloom.operators.ordering import with_row_number
from tasteloom.operators.profiling import union_with_label
from tasteloom.session import (
    Store,
    choose_block_count,
    cached,
    checkpoint,
    scratch,
    scratch_checkpoints,
    clone_session,
)
from tasteloom.sources.store import Folder, CheckpointTable, resolve_output_folder

log = logging.getLogger(__name__)

MIN_PAIRS_PER_BLOCK = 25_000
PAIRS_PER_BLOCK = 500_000
PAIRS_PER_PART = 100_000
# A block that pre-aggregates equations only receives the small set of item vectors, so it can hold more pairs.
PAIRS_PER_AGGREGATION_BLOCK = 1_000_000
MIN_PAIRS_PER_AGGREGATION_BLOCK = 250_000
# Above this many blocks, the partial Gram matrices are summed before being sent to every block.
GRAMS_PER_BLOCK = 32
PROGRESS_TABLE = "iterations"
LOSS_TERMS = ("liked_error", "other_error", "penalty")
# The blocks determine all partitioning in an iteration, so adaptive re-planning after each stage only adds overhead.
STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@dataclass(frozen=True)
class ImplicitALS:
    """Implicit ALS where liked pairs have confidence ``base_confidence + confidence * likes`` and all others have 1.

    The L2 penalty is scaled by each id's pair count unless ``penalty_per_pair`` is false. The loss is logged
    for every iteration, and the vectors are checkpointed every ``iterations_per_save`` iterations.
    """

    rank: int = 64
    iterations: int = 100
    base_confidence: float = 1.0
    confidence: float = 10.0
    penalty: float = 1.0
    penalty_per_pair: bool = True
    iterations_per_save: int = 5
    seed: int = DEFAULT_SEED

    def fit(self, ratings: DataFrame, output: Folder | None = None) -> FactorModel:
        """Train on the likes in ``ratings`` and save the model, resuming from any checkpoint in ``output``."""
        output = output or resolve_output_folder(ratings.sparkSession)
        output.pin_settings({"learner": repr(self)})
        factors_table = output.table(FACTORS_TABLE)
        progress_table = output.table(PROGRESS_TABLE)

        def build_metadata(factors: DataFrame) -> dict:
            counts = factors.selectExpr(
                "count_if(side = 'user') AS users", "count_if(side = 'movie') AS movies"
            ).first()
            progress = (
                progress_table.notes()
                if progress_table.exists()
                else {"pairs": 0, "log": []}
            )
            losses = [entry["loss"] for entry in progress["log"]]
            return {
                "mean": 0.0,
                "training": {
                    **counts.asDict(),
                    "training_rows": progress["pairs"],
                    "losses": losses,
                },
            }

        if not factors_table.exists():
            likes = aggregate_likes(with_long_ids(ratings))
            vectors = self.fit_vectors(
                likes, {"user": "user_id", "movie": "movie_id"}, output
            )
            factors_table.write(
                vectors.selectExpr("side", "id", "vec", "0D AS bias"), build_metadata
            )
        return FactorModel.load(output)

    def fit_vectors(
        self,
        pairs: DataFrame,
        side_columns: dict[str, str],
        output: Folder | None = None,
    ) -> DataFrame:
        """Fit on distinct ``pairs`` with a ``weight`` column and return ``(side, id, code, vec)``.

        ``side_columns`` maps each of the two side names to its id column. Ids may have any common type: the
        solver only uses ``code``, a zero-based index of each side's ids in sorted order.
        """
        output = output or resolve_output_folder(pairs.sparkSession)
        with scratch(pairs.sparkSession) as store:
            encoded = pairs = store(pairs)
            ids = union_with_label(
                {
                    side: pairs.select(col(key).alias("id"))
                    for side, key in side_columns.items()
                },
                "side",
            )
            part_counts = ids.groupBy("side", "id").agg(
                ceil(count("*") / PAIRS_PER_PART).alias("parts")
            )
            codes = output.table("codes").write_once(
                lambda: with_row_number(part_counts, ["side"], ["id"])
            )
            codes = codes.withColumn("code", col("position") - 1)
            if codes.isEmpty():
                return codes.selectExpr(
                    "side", "id", "code", "CAST(NULL AS ARRAY<DOUBLE>) AS vec"
                )
            for (side, key), role in zip(side_columns.items(), ("user", "item")):
                side_codes = codes.filter(col("side") == side)
                encoded = lookup(
                    encoded,
                    side_codes.selectExpr(
                        f"id AS {key}", f"code AS {role}", f"parts AS {role}_parts"
                    ),
                    key,
                )
            self._alternate(store(encoded.drop(*side_columns.values())), output)
        final_state = output.table(PROGRESS_TABLE).read()
        side_vectors = [
            final_state.filter(col("kind") == kind) for kind in ("vector", "settled")
        ]
        return codes.join(
            union_with_label(dict(zip(side_columns, side_vectors)), "side"),
            ["side", "code"],
        ).select("side", "id", "code", "vec")

    def _alternate(self, encoded: DataFrame, output: Folder) -> None:
        """Run the remaining iterations. Checkpoints store users as ``vector`` rows and items as ``settled`` rows."""
        encoded = encoded.withColumn(
            "confidence",
            self.base_confidence + self.confidence * col("weight").cast("double"),
        )
        (
            num_pairs,
            excess_confidence,
            max_user,
            max_item,
            max_user_parts,
            max_item_parts,
        ) = encoded.selectExpr(
            "count(*)",
            "sum(confidence - 1)",
            "max(user)",
            "max(item)",
            "max(user_parts)",
            "max(item_parts)",
        ).first()
        total_confidence = (max_user + 1) * (max_item + 1) + excess_confidence
        num_blocks = choose_block_count(num_pairs, MIN_PAIRS_PER_BLOCK, PAIRS_PER_BLOCK)
        for side, other_side in (("user", "item"), ("item", "user")):
            salt = random_int(col(f"{side}_parts"), self.seed, other_side)
            encoded = encoded.withColumn(
                f"{side}_block",
                random_int(num_blocks, self.seed, side, salt).cast("int"),
            )

        num_agg_blocks = choose_block_count(
            num_pairs, MIN_PAIRS_PER_AGGREGATION_BLOCK, PAIRS_PER_AGGREGATION_BLOCK
        )
        if pre_aggregate := max_user_parts == 1 and self._sums_are_smaller(
            encoded, num_pairs, (max_item + 1) * num_agg_blocks
        ):
            num_blocks = num_agg_blocks
            encoded = encoded.withColumns(
                {
                    f"{side}_block": expr(f"int({side} % {num_blocks})")
                    for side in ("user", "item")
                }
            )
        item_rows = (
            self._ridges(encoded)
            if pre_aggregate
            else self._placed(encoded, "item", "user")
        )

        output = Folder(clone_session(output.spark, STATIC_PLAN_CONF), output.path)
        progress_table = CheckpointTable(output / PROGRESS_TABLE)
        history = progress_table.notes()["log"] if progress_table.exists() else []
        with (
            scratch(output.spark) as store,
            cached(
                partition_by_block(
                    store(self._placed(encoded, "user", "item")), num_blocks
                )
            ) as users,
            cached(partition_by_block(store(item_rows), num_blocks)) as items,
        ):
            state = (
                progress_table.read()
                if history
                else _aggregate_partials(
                    self._start(users), None, num_blocks, checkpoint
                )
            )
            while len(history) < self.iterations:
                iterations = range(
                    len(history) + 1,
                    min(len(history) + self.iterations_per_save, self.iterations) + 1,
                )
                state = state.filter("kind IN ('vector', 'gram')")
                with scratch_checkpoints() as checkpoint_fn:
                    if pre_aggregate:
                        state = self._by_sums(
                            users, items, state, iterations, num_blocks
                        )
                    else:
                        has_parts = max_user_parts > 1, max_item_parts > 1
                        state = self._by_copies(
                            users,
                            items,
                            state,
                            iterations,
                            num_blocks,
                            has_parts,
                            checkpoint_fn,
                        )
                    state = _save(
                        state,
                        iterations,
                        {"pairs": num_pairs, "log": history},
                        total_confidence,
                        output,
                        progress_table,
                    )
        append_log(output, history)

    def _by_copies(
        self,
        users: DataFrame,
        items: DataFrame,
        state: DataFrame,
        iterations: range,
        num_blocks: int,
        has_parts: tuple[bool, bool],
        checkpoint_fn: Store,
    ) -> DataFrame:
        """Run ``iterations`` by replicating vectors. ``has_parts`` flags whether any (user, item) id spans blocks."""
        for iteration in iterations:
            state = _solve_half_step(
                items,
                state,
                HalfStep(self.rank, iteration, closes=False),
                num_blocks,
                has_parts[1],
                checkpoint_fn,
            )
            user_step = HalfStep(
                self.rank, iteration, closes=True, settles=iteration == iterations[-1]
            )
            state = _solve_half_step(
                users, state, user_step, num_blocks, has_parts[0], checkpoint_fn
            )
        return state

    def _by_sums(
        self,
        users: DataFrame,
        items: DataFrame,
        state: DataFrame,
        iterations: range,
        num_blocks: int,
    ) -> DataFrame:
        """Like ``_by_copies``, but a user vector is only shuffled from the last checkpoint to its own block."""
        state = state.filter("kind = 'vector'").withColumn(
            "to", expr(f"array(int(code % {num_blocks}))")
        )
        for iteration in iterations:
            step = AggregatedHalfStep(
                self.rank, iteration, closes=False, blocks=num_blocks
            )
            if iteration == iterations[0]:
                state = _process_messages(users, state, step.of_saved_users, num_blocks)
            state = _process_messages(items, state, step.of_items, num_blocks)
            state = _process_messages(
                users,
                state,
                replace(
                    step, closes=True, settles=iteration == iterations[-1]
                ).of_users,
                num_blocks,
            )
        return state

    def _sums_are_smaller(
        self, encoded: DataFrame, num_pairs: int, num_equations: int
    ) -> bool:
        """Return whether ``num_equations`` item equations shuffle less data than the user vector replicas they replace."""
        size_in_vectors = num_equations * packed_equations_size(self.rank) / self.rank
        return (
            size_in_vectors < num_pairs
            and size_in_vectors
            < encoded.select("user", "item_block").distinct().count()
        )

    def _ridges(self, encoded: DataFrame) -> DataFrame:
        """Return one row per item with its ridge penalty, the only input needed besides the aggregated equations."""
        ridge = float(self.penalty) * (count("*") if self.penalty_per_pair else lit(1))
        return encoded.groupBy(
            col("item_block").alias("block"), col("item").alias("code")
        ).agg(ridge.alias("ridge"))

    def _placed(self, encoded: DataFrame, side: str, other_side: str) -> DataFrame:
        """Group pairs into one row per id of ``side`` (or per salted part), with the blocks that need its vector."""
        salt = random_int(col(f"{side}_parts"), self.seed, other_side)
        keys = [
            col(f"{side}_block").alias("block"),
            col(side).alias("code"),
            col(f"{side}_parts").alias("parts"),
        ]
        grouped = encoded.groupBy(*keys, salt).agg(
            sort_array(
                collect_list(struct(col(other_side).alias("partner"), "confidence"))
            ).alias("pairs"),
            collect_set(f"{other_side}_block").alias("to"),
        )
        penalty_scale = size("pairs") if self.penalty_per_pair else 1 / col("parts")
        array_exprs = [
            "pairs.partner AS partners",
            "pairs.confidence AS confidences",
            "IF(parts = 1, to, NULL) AS to",
        ]
        with_ridge = grouped.withColumn("ridge", float(self.penalty) * penalty_scale)
        return with_ridge.selectExpr("block", "code", "parts", "ridge", *array_exprs)

    def _start(self, users: DataFrame) -> DataFrame:
        def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from build_vector_messages(
                    batch["code"], to_matrix(batch["vec"]), batch["to"]
                ).to_batches()

        initial_vector = random_vector(
            self.rank, -(self.rank**-0.5), self.rank**-0.5, self.seed, "code"
        )
        return (
            users.select("code", "to")
            .distinct()
            .withColumn("vec", initial_vector)
            .mapInArrow(to_messages, MESSAGE_SCHEMA)
        )


def _solve_half_step(
    block_rows: DataFrame,
    state: DataFrame,
    step: HalfStep,
    num_blocks: int,
    has_parts: bool,
    checkpoint_fn: Store,
) -> DataFrame:
    """Route the messages in ``state`` to one side's blocks, solve that side, and return its outgoing messages."""
    step = replace(step, bundles=not has_parts and num_blocks <= GRAMS_PER_BLOCK)
    return _aggregate_partials(
        _process_messages(block_rows, state, step.of_block, num_blocks),
        step if has_parts else None,
        num_blocks,
        checkpoint_fn,
    )


def _process_messages(
    block_rows: DataFrame, state: DataFrame, work: Callable, num_blocks: int
) -> DataFrame:
    """Cogroup each block's rows with its incoming messages and apply ``work``."""
    explode_expr = (
        f"posexplode(coalesce(to, sequence(0, {num_blocks - 1}))) AS (copy, block)"
    )
    routed = state.selectExpr(
        explode_expr,
        "kind",
        "code",
        "vec",
        "IF(kind = 'loss', to, NULL) AS to",
        "packed",
    )
    cogrouped = block_rows.groupBy("block").cogroup(
        routed.repartitionById(num_blocks, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda rows, messages: work(rows, messages), MESSAGE_SCHEMA
    )


def _aggregate_partials(
    messages: DataFrame,
    parts_step: HalfStep | None,
    num_blocks: int,
    checkpoint_fn: Store,
) -> DataFrame:
    """Sum and solve the partial equations of salted ids, and sum the partial Gram matrices if there are many blocks."""
    if parts_step or num_blocks > GRAMS_PER_BLOCK:
        messages = checkpoint_fn(messages)
    if parts_step:
        summed = sum_arrays(messages.filter("kind = 'part'"), "code")
        solved = summed.mapInArrow(parts_step.of_summed_parts, MESSAGE_SCHEMA)
        messages = messages.filter("kind <> 'part'").union(
            checkpoint_fn(solved) if num_blocks > GRAMS_PER_BLOCK else solved
        )
    if num_blocks > GRAMS_PER_BLOCK:
        gram = sum_arrays(messages.filter("kind = 'gram'"), "code").selectExpr(
            "'gram' AS kind", "*"
        )
        messages = messages.filter("kind <> 'gram'").unionByName(
            gram, allowMissingColumns=True
        )
    return messages


def _save(
    state: DataFrame,
    iterations: range,
    metadata: dict,
    total_confidence: float,
    output: Folder,
    progress_table: CheckpointTable,
) -> DataFrame:
    """Checkpoint ``state`` after ``iterations`` and append their losses to the log in ``metadata``."""
    observation = Observation()
    loss_aggs = [
        expr(
            f"sum(IF(kind = 'loss' AND code = {iteration}, vec[{index}], 0D)) AS {term}_{iteration}"
        )
        for iteration in iterations
        for index, term in enumerate(LOSS_TERMS)
    ]

    def record_losses(_: DataFrame) -> dict:
        metrics = observation.get
        for iteration in iterations:
            terms = {term: metrics[f"{term}_{iteration}"] for term in LOSS_TERMS}
            loss = sum(terms.values()) / total_confidence
            metadata["log"].append(
                {**terms, "total_confidence": total_confidence, "loss": loss}
            )
            log.info("ImplicitALS: iteration %d, loss %.6g", iteration, loss)
        return metadata

    saved_state = progress_table.advance(
        state.observe(observation, *loss_aggs), record_losses
    )
    append_log(output, metadata["log"], len(metadata["log"]) - len(iterations))
    return saved_state
