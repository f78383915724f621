"""Distributed word2vec with negative sampling, trained on members' token sequences.

Follows Mikolov et al. (2013), with the prior odds from noise-contrastive estimation (Mnih and
Kavukcuoglu 2013). Adjacent positions share their negative samples, so a step reduces to a few matrix
products (Ji et al. 2016). Training runs in blocks, as described in ``models.blocks``. Frequent tokens
are subsampled again in every epoch, and every block samples its negatives from the full vocabulary.

MLlib's Word2Vec is not used because it collects and broadcasts the vectors of the entire vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    map_from_entries,
    sqrt,
    xxhash64,
)

from tasteloom.functions.draws import (
    DEFAULT_SEED,
    random_int,
    random_uniform,
    random_vector,
)
from tasteloom.functions.vectors import to_double_array
from tasteloom.models.blocks import (
    LocalVectors,
    partition_by_block,
    logistic_loss_derivatives,
    rowwise_dot,
    run_on_copies,
)
from tasteloom.models.noise import NoiseDistribution
from tasteloom.models.parcels import MESSAGE_SCHEMA, ReceivedVectors, VectorShard
from tasteloom.operators.joins import lookup
from tasteloom.operators.ordering import with_row_number
from tasteloom.operators.sentences import build_vocabulary
from tasteloom.session import (
    Store,
    choose_block_count,
    cached,
    checkpoint,
    get_total_cores,
    delete_checkpoint,
    materialize,
    scratch,
    taking_turns,
)
from tasteloom.sources.store import Folder, CheckpointTable

MIN_POSITIONS_PER_BLOCK = 5_000
MIN_POSITIONS_PER_TOKEN = 6
PLACES_PER_BLOCK = 500_000
PLACES_PER_PASSAGE = 500
WINDOWS_PER_MARGIN = 3
POSITIONS_PER_SPAN = 16
SPANS_PER_STEP = 32
EPOCHS_PER_SAVE = 2
# Vector elements shuffled per wave: 4 GB, plus another 4 GB for their updates.
ELEMENTS_PER_WAVE = 1_000_000_000
MAX_UPDATE_NORM = 1.0
SAMPLES_PER_REQUEST = 1_000_000

# Negatives are sampled in proportion to a token's frequency raised to this power.
NOISE_POWER = 0.75


@dataclass(frozen=True)
class Word2Vec:
    """Word2vec estimator. Uses skip-gram if ``skip_gram`` is set, and continuous bag of words (CBOW) otherwise.

    ``thinning`` is the subsampling threshold: tokens with a much higher relative frequency are downsampled; 1 disables it.
    """

    size: int = 100
    window: int = 5
    min_count: int = 5
    skip_gram: bool = False
    negatives: int = 5
    thinning: float = 1e-3
    epochs: int = 10
    learning_rate: float = 0.05
    seed: int = DEFAULT_SEED

    def fit(
        self, plays: DataFrame, token_column: str, output: Folder | None = None
    ) -> DataFrame:
        """Train and return ``(token, occurrences, vec)`` for tokens that occur at least ``min_count`` times.

        Each member's tokens form one sentence in ``row_id`` order, with rarer tokens removed. ``plays`` is
        read twice. Vectors are checkpointed to ``output`` every few epochs, and an interrupted fit resumes from there.
        """
        vocab = self._tokens(plays, token_column)
        checkpoint_table = output and CheckpointTable(output / "epochs")
        if output:
            output.pin_settings({"embedding": repr(self)})
        vectors, start_epoch = (
            (checkpoint_table.read(), checkpoint_table.notes()["done"])
            if checkpoint_table and checkpoint_table.exists()
            else (self._start(vocab), 0)
        )

        with scratch(plays.sparkSession) as store:
            corpus = store(_build_corpus(plays, vocab, token_column))
            # A block much smaller than the vocabulary would spend more on receiving vectors than on training them.
            min_block_size = max(
                MIN_POSITIONS_PER_BLOCK, MIN_POSITIONS_PER_TOKEN * vocab.count()
            )
            blocks = choose_block_count(
                corpus.count(), min_block_size, PLACES_PER_BLOCK
            )
            with cached(
                partition_by_block(self._passages(corpus, blocks), blocks)
            ) as passages:
                routes = store(
                    self._routes(passages, vocab, blocks, store).repartitionById(
                        blocks, "block"
                    )
                )
                num_waves = self._waves(routes, blocks)
                for epoch in range(start_epoch, self.epochs):
                    previous_vectors, vectors = vectors, self._epoch(
                        vectors, passages, routes, blocks, num_waves, epoch
                    )
                    if epoch > start_epoch:
                        delete_checkpoint(previous_vectors)
                    if (
                        checkpoint_table
                        and (self.epochs - 1 - epoch) % EPOCHS_PER_SAVE == 0
                    ):
                        checkpoint_table.advance(vectors, {"done": epoch + 1})
        return vocab.join(vectors.filter("side = 'input'"), "id").select(
            "token", "occurrences", to_double_array("vec")
        )

    def epoch_draws(
        self, plays: DataFrame, token_column: str, epoch: int = 0
    ) -> DataFrame:
        """Sample one epoch and return per-token counts of ``kept`` positions, training ``examples`` and ``noise_draws``.

        The positions, window sizes and noise distribution are the same as in ``fit``. Here each example
        samples its own negatives, whereas in ``fit`` the examples in a span share them.
        """
        spark = plays.sparkSession
        vocab = self._tokens(plays, token_column)
        with scratch(spark) as store:
            subsampled = store(
                self._thinned(_build_corpus(plays, vocab, token_column), epoch)
            )
            sentence_lengths = subsampled.groupBy("msno").count()
            numbered = lookup(
                with_row_number(subsampled, ["msno"], ["row_id"], stored=True),
                sentence_lengths,
                "msno",
            )
            context_size = expr(
                "least(reach, position - 1) + least(reach, count - position)"
            )
            num_examples = (
                F.sum(context_size) if self.skip_gram else count_if(context_size > 0)
            )
            example_counts = store(
                numbered.groupBy("id").agg(
                    count("*").alias("kept"), num_examples.alias("examples")
                )
            )

            total_negatives = self.negatives * (
                example_counts.agg(F.sum("examples")).first()[0] or 0
            )
            draws_expr = f"least({SAMPLES_PER_REQUEST}, {total_negatives} - id * {SAMPLES_PER_REQUEST}) AS draws"
            requests = spark.range(
                -(-total_negatives // SAMPLES_PER_REQUEST)
            ).selectExpr("id AS request", draws_expr)
            noise_samples = _build_noise_table(vocab, store).draw(requests, self.seed)
            noise_counts = noise_samples.groupBy("id").agg(
                F.sum("times").alias("noise_draws")
            )
            token_stats = (
                vocab.join(example_counts, "id", "left")
                .join(noise_counts, "id", "left")
                .drop("id", "log_odds")
            )
            return materialize(
                token_stats.fillna(0, ["kept", "examples", "noise_draws"])
            )

    def _tokens(self, plays: DataFrame, token_column: str) -> DataFrame:
        """Build the vocabulary, with each ``token``'s ``keep_probability`` and ``noise_share`` from corpus-wide counts.

        ``log_odds`` is the prior log odds that a token is a true target rather than a negative sample. Without
        this bias, all vectors would spend the first epochs learning one shared direction that encodes the prior.
        """
        vocab = materialize(
            build_vocabulary(plays, token_column, self.min_count).withColumnRenamed(
                token_column, "token"
            )
        )
        occurrences = col("occurrences")
        noise_weight = F.pow("occurrences", NOISE_POWER)
        corpus_size, total_weight = vocab.agg(
            F.sum(occurrences), F.sum(noise_weight)
        ).first()
        ratio = self.thinning / (occurrences / corpus_size)
        keep_prob = least(lit(1.0), sqrt(ratio) + ratio)
        (expected_kept,) = vocab.agg(F.sum(keep_prob * occurrences)).first()
        log_odds = log(
            keep_prob
            * occurrences
            / expected_kept
            / (self.negatives * noise_weight / total_weight)
        ).cast("float")
        return vocab.withColumns(
            {
                "keep_probability": keep_prob,
                "noise_share": noise_weight / total_weight,
                "log_odds": log_odds,
            }
        )

    def _thinned(self, corpus: DataFrame, epoch: int) -> DataFrame:
        """Subsample the corpus for one epoch. A random window size (``reach``) per position favours nearby context."""

        def hash_keys(salt: str) -> list[Column]:
            return [lit(f"{salt} {epoch}"), col("row_id")]

        subsampled = corpus.filter(
            random_uniform(self.seed, *hash_keys("stay")) < col("keep_probability")
        )
        return subsampled.withColumn(
            "reach", 1 + random_int(self.window, self.seed, *hash_keys("reach"))
        )

    def _passages(self, corpus: DataFrame, blocks: int) -> DataFrame:
        """Split sentences into passages of bounded length, so that a very long sentence is spread across blocks.

        Each passage has a context-only margin of several windows on either side. No context pairs are lost at the
        boundaries, including pairs created by subsampling, unless subsampling drops most of the margin.
        """
        length = PLACES_PER_PASSAGE
        margin = WINDOWS_PER_MARGIN * self.window
        parts_expr = f"sequence(greatest(position - {margin}, 0) DIV {length}, (position + {margin}) DIV {length})"
        exploded = with_row_number(
            corpus, ["msno"], ["row_id"], stored=True
        ).withColumn("part", explode(expr(parts_expr)))
        return exploded.select(
            random_int(blocks, self.seed, "msno", "part").cast("int").alias("block"),
            xxhash64("msno", "part").alias("passage"),
            col("id").alias("token_id"),
            expr(f"position DIV {length} = part AS central"),
            *exploded.drop("msno", "part", "id").columns,
        )

    def _start(self, vocab: DataFrame) -> DataFrame:
        """Initialize each token's input and output vectors to the same random values."""
        initial_vector = random_vector(
            self.size, -1 / self.size, 1 / self.size, self.seed, "id"
        ).cast("array<float>")
        return vocab.select(
            expr("explode(array('input', 'output')) AS side"),
            "id",
            initial_vector.alias("vec"),
        )

    def _routes(
        self, passages: DataFrame, vocab: DataFrame, blocks: int, store: Store
    ) -> DataFrame:
        """Build the routing table: per block and token, whether it ``occurs`` and its negative counts by epoch (``drawn``)."""
        draws_expr = f"ceil(count / {POSITIONS_PER_SPAN}) * {self.negatives} AS draws"
        request_expr = f"explode(sequence(bigint(block), {blocks * self.epochs - 1}, {blocks})) AS request"
        noise_samples = _build_noise_table(vocab, store).draw(
            passages.groupBy("block").count().selectExpr(request_expr, draws_expr),
            self.seed,
        )
        block_expr = f"int(request % {blocks})"
        epoch_expr = f"request DIV {blocks}"
        negative_tokens = noise_samples.selectExpr(
            f"{block_expr} AS block", "id", f"struct({epoch_expr}, times) AS draw"
        )
        block_tokens = store(passages.selectExpr("block", "token_id AS id").distinct())
        grouped = block_tokens.unionByName(
            negative_tokens, allowMissingColumns=True
        ).groupBy("block", "id")
        counts_by_epoch = map_from_entries(collect_list("draw"))
        routes = grouped.agg(
            bool_or(isnull("draw")).alias("occurs"), counts_by_epoch.alias("drawn")
        )
        return lookup(routes, vocab.select("id", "log_odds"), "id")

    def _waves(self, routes: DataFrame, blocks: int) -> int:
        """Return the number of waves (batches of blocks) that limits vector copies on disk while keeping all cores busy."""
        num_copies = routes.selectExpr("sum(IF(occurs, 2, 1))").first()[0] or 0
        if num_copies * self.size <= ELEMENTS_PER_WAVE:
            return 1
        max_blocks = blocks * ELEMENTS_PER_WAVE // (num_copies * self.size)
        num_cores = get_total_cores(routes.sparkSession)
        return math.ceil(blocks / (num_cores * max(1, max_blocks // num_cores)))

    def _epoch(
        self,
        vectors: DataFrame,
        passages: DataFrame,
        routes: DataFrame,
        blocks: int,
        num_waves: int,
        epoch: int,
    ) -> DataFrame:
        """Train one epoch and return the checkpointed vectors. All waves start from the same ``vectors``."""

        def partition_and_group(df: DataFrame, key: str = "to") -> GroupedData:
            return df.repartitionById(blocks, key).groupBy(key)

        def group_by_shard(df: DataFrame) -> GroupedData:
            # With as many shards as blocks, a shard sends about as many copies as a block receives.
            return partition_and_group(
                df.withColumn("shard", random_int(blocks, self.seed, "id").cast("int")),
                "shard",
            )

        def apply_per_shard(
            shard_fn: Callable[[VectorShard, pa.Table], pa.Table],
            grouped: GroupedData,
            schema: str,
        ) -> DataFrame:
            return (
                group_by_shard(vectors)
                .cogroup(grouped)
                .applyInArrow(
                    lambda shard, rows: shard_fn(VectorShard(shard), rows), schema
                )
            )

        epoch_routes = routes.withColumn(
            "times", expr(f"coalesce(drawn[{epoch}], 0)")
        ).filter("occurs OR times > 0")

        def compute_updates(wave: int) -> DataFrame:
            in_wave = col("block") % num_waves == wave
            copies = apply_per_shard(
                VectorShard.copies,
                group_by_shard(epoch_routes.filter(in_wave).drop("drawn")),
                MESSAGE_SCHEMA,
            )
            subsampled = self._thinned(passages.filter(in_wave), epoch)
            train_block = partial(self._work, epoch=epoch)
            return run_on_copies(
                subsampled,
                copies.withColumnRenamed("to", "block"),
                blocks,
                train_block,
                MESSAGE_SCHEMA,
            )

        # Clip the update norm: initial vectors are so small that the loss has too little curvature to bound early updates.
        final_step = (
            partial(VectorShard.stepped, longest_move=MAX_UPDATE_NORM),
            "side STRING, id BIGINT, vec ARRAY<FLOAT>",
        )
        # Each wave adds its updates to a running total, and the last wave applies it.
        accumulated = None
        with taking_turns() if num_waves > 1 else nullcontext():
            for wave in range(num_waves):
                shard_fn, schema = (
                    final_step
                    if wave == num_waves - 1
                    else (VectorShard.summed, MESSAGE_SCHEMA)
                )
                updates = (
                    compute_updates(wave).unionByName(accumulated)
                    if wave
                    else compute_updates(wave)
                )
                previous, accumulated = accumulated, checkpoint(
                    apply_per_shard(shard_fn, partition_and_group(updates), schema)
                )
                if wave:
                    delete_checkpoint(previous)
        return accumulated

    def _work(self, positions: pa.Table, messages: pa.Table, epoch: int) -> pa.Table:
        """Train one block for one epoch. The learning rate decays linearly to 0 over all epochs."""
        received = ReceivedVectors(messages, self.size)
        rng = np.random.default_rng([self.seed, epoch, received.block])
        block = CorpusBlock(
            positions, received.vectors, self.window, self.negatives, rng
        )
        span_starts = rng.permutation(
            np.arange(0, len(block.tokens), POSITIONS_PER_SPAN)
        )
        for offset in range(0, len(span_starts), SPANS_PER_STEP):
            learning_rate = self.learning_rate * (
                1 - (epoch + offset / len(span_starts)) / self.epochs
            )
            self._step(
                block,
                block.runs(span_starts[offset : offset + SPANS_PER_STEP]),
                learning_rate,
            )
        return received.answer(block.inputs, block.outputs)

    def _step(self, block: CorpusBlock, batch: SpanBatch, learning_rate: float) -> None:
        """Take a gradient step on the logistic loss, raising the scores of true targets and lowering those of negatives."""
        context_sizes = batch.near.sum(axis=2, keepdims=True)
        if self.skip_gram:
            input_rows = batch.centres
            positives = batch.spans
            positive_mask = batch.near
            hidden = block.inputs.values[input_rows]
        else:
            input_rows, positives = batch.spans, batch.centres
            positive_mask = np.eye(POSITIONS_PER_SPAN, dtype=np.float32) * (
                context_sizes > 0
            )
            hidden = (
                batch.near
                @ block.inputs.values[input_rows]
                / np.maximum(context_sizes, 1)
            )

        targets = np.concatenate([block.output_rows[positives], batch.drawn], axis=1)
        weights = np.concatenate(
            [
                positive_mask,
                positive_mask.sum(axis=2, keepdims=True).repeat(self.negatives, axis=2),
            ],
            axis=2,
        )
        signs = np.repeat(np.float32([1, -1]), [positives.shape[1], self.negatives])
        target_vectors = block.outputs.values[targets]
        gradients, curvatures = logistic_loss_derivatives(
            signs * (hidden @ target_vectors.mT + block.log_odds[targets][:, None, :])
        )
        gradients = learning_rate * weights * signs * gradients
        curvatures = learning_rate * weights * curvatures

        updates = gradients @ target_vectors
        curvature_sums = (
            curvatures @ rowwise_dot(target_vectors, target_vectors)[..., None]
        )
        if not self.skip_gram:
            updates = batch.near.mT @ updates
            curvature_sums = batch.near.mT @ curvature_sums
        block.inputs.step(
            input_rows.ravel(), updates.reshape(-1, self.size), curvature_sums.ravel()
        )
        updates = gradients.mT @ hidden
        curvature_sums = curvatures.mT @ rowwise_dot(hidden, hidden)[..., None]
        block.outputs.step(
            targets.ravel(), updates.reshape(-1, self.size), curvature_sums.ravel()
        )


class SpanBatch(NamedTuple):
    """A mini-batch of consecutive positions: ``centres``, ``spans`` (centres plus context) and negatives (``drawn``).

    ``near[span, centre, position]`` is 1 where that position of ``spans`` is in the centre's context window.
    """

    centres: np.ndarray
    spans: np.ndarray
    near: np.ndarray
    drawn: np.ndarray


class CorpusBlock:
    """Task-local data for one block: the input and output vectors, and the passages encoded as row indices into them."""

    def __init__(
        self,
        positions: pa.Table,
        vectors: pa.Table,
        window: int,
        negatives: int,
        rng: np.random.Generator,
    ):
        positions = positions.sort_by(
            [("passage", "ascending"), ("position", "ascending")]
        )
        self.window = window
        self.inputs = LocalVectors(vectors, "input")
        self.outputs = LocalVectors(vectors, "output")
        self.tokens = self.inputs.rows_of(positions["token_id"])
        self.passage, self.central, self.reach = (
            positions[name].to_numpy() for name in ("passage", "central", "reach")
        )
        # The output vectors also include tokens that appear only as negative samples.
        self.output_rows = np.searchsorted(self.outputs.ids, self.inputs.ids)
        sample_counts, self.log_odds = (
            self.outputs.received[name].to_numpy() for name in ("times", "log_odds")
        )
        self.drawn = rng.permutation(
            np.arange(len(sample_counts)).repeat(sample_counts)
        ).reshape(-1, negatives)

    def runs(self, starts: np.ndarray) -> SpanBatch:
        """Return the batch of spans that begin at ``starts``."""
        offsets = np.arange(-self.window, POSITIONS_PER_SPAN + self.window)
        centre_slice = slice(self.window, self.window + POSITIONS_PER_SPAN)
        raw_indices = starts[:, None] + offsets
        indices = raw_indices.clip(0, len(self.tokens) - 1)
        in_bounds = raw_indices == indices
        passage_ids = self.passage[indices]
        spans = self.tokens[indices]

        distance = np.abs(offsets[centre_slice, None] - offsets)
        context_mask = (distance > 0) & (
            distance <= self.reach[indices][:, centre_slice, None]
        )
        context_mask &= passage_ids[:, centre_slice, None] == passage_ids[:, None, :]
        context_mask &= (in_bounds & self.central[indices])[
            :, centre_slice, None
        ] & in_bounds[:, None, :]
        return SpanBatch(
            spans[:, centre_slice],
            spans,
            context_mask.astype(np.float32),
            self.drawn[starts // POSITIONS_PER_SPAN],
        )


def _build_corpus(plays: DataFrame, vocab: DataFrame, token_column: str) -> DataFrame:
    corpus = lookup(
        plays.select("msno", "row_id", col(token_column).alias("token")),
        vocab,
        "token",
        "inner",
    )
    return corpus.select("msno", "row_id", "id", "keep_probability")


def _build_noise_table(vocab: DataFrame, store: Store) -> NoiseDistribution:
    return NoiseDistribution.of(vocab.selectExpr("id", "noise_share AS weight"), store)
