"""Packs tokenised documents into as few fixed-capacity sequences as possible with an island-model genetic algorithm.

Pieces are randomly assigned to shards of bounded size, so each shard has the same length distribution as
the corpus. Several islands evolve packings of each shard, and after every epoch a shuffle migrates each
island's best packing to its neighbour. These shuffles carry piece lengths only, not token ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
)

from tasteloom.functions.draws import DEFAULT_SEED, random_int
from tasteloom.llm.bin_packing import Island
from tasteloom.llm.bpe import BYTES_PER_BATCH, BpeTokenizer
from tasteloom.llm.flat import (
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    to_binary_array,
)
from tasteloom.llm.workers import SMALL_ARROW_BATCH_CONF, tidy
from tasteloom.session import materialize, preferring, get_shuffle_partitions

SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
PACKING_SCHEMA = "shard BIGINT, island INT, lengths ARRAY<INT>, packing ARRAY<INT>, cost DOUBLE, elite BOOLEAN"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split documents over ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece``, ``start`` and ``length`` (in tokens), and ``ids`` as little-endian
    uint32 values. A null or empty text yields a single one-token piece. Every row is treated as a document,
    even if its id is null or duplicated. Other columns are ignored.
    """

    @tidy
    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches(batches, BYTES_PER_BATCH):
            encoded = encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            pieces = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(doc_lengths[rows] - pieces * capacity, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": pieces.astype(np.int32),
            }
            columns |= {
                "start": pieces * capacity,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).mapInArrow(chunk_batches, PIECE_SCHEMA)


@dataclass(frozen=True)
class GeneticPacker:
    """Sequence packer based on an island-model genetic algorithm.

    Each island evolves ``population`` packings for ``generations`` generations per epoch, and stops early
    if one is provably optimal.
    """

    capacity: int = SEQUENCE_LENGTH
    pieces_per_shard: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = DEFAULT_SEED

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length`` and any other columns).

        Offsets are contiguous, and pieces of equal length are placed in key order. Both columns are null if the
        length is null, not positive or above the capacity. Existing columns with those names are overwritten.
        """
        with preferring(pieces.sparkSession, SMALL_ARROW_BATCH_CONF):
            materialized = materialize(pieces.drop("sequence_id", "offset"))
        has_valid_length = coalesce(col("length").between(1, self.capacity), lit(False))
        num_shards = max(1, math.ceil(materialized.count() / self.pieces_per_shard))
        shard = random_int(num_shards, self.seed, "doc_id", "piece", "length").alias(
            "shard"
        )
        sharded = materialized.filter(has_valid_length).select(
            shard, "length", struct("*").alias("row")
        )

        longest_first = Window.partitionBy("shard").orderBy(
            desc("length"), "row.doc_id", "row.piece"
        )
        items = sharded.withColumn("item", row_number().over(longest_first))
        packings = self._best_packings(
            sharded,
            min(num_shards * self.islands, get_shuffle_partitions(pieces.sparkSession)),
        )
        binned = items.join(packings, "shard").withColumn(
            "bin", element_at("packing", col("item"))
        )
        sequence_id = (shiftleft("shard", 32) + col("bin")).alias("sequence_id")
        offset = F.sum("length").over(
            Window.partitionBy("shard", "bin").orderBy("item")
        ) - col("length")
        packed = binned.select("row.*", sequence_id, offset.alias("offset"))
        return packed.unionByName(
            materialized.filter(~has_valid_length), allowMissingColumns=True
        )

    def _best_packings(self, sharded: DataFrame, num_partitions: int) -> DataFrame:
        lengths = sort_array(collect_list(col("length").cast("int")), asc=False).alias(
            "lengths"
        )
        island_ids = explode(sequence(lit(0), lit(self.islands - 1)))
        populations = (
            sharded.groupBy("shard").agg(lengths).withColumn("island", island_ids)
        )
        neighbour = when(col("elite"), (col("island") + 1) % self.islands)
        for epoch in range(self.epochs):
            islands = populations.repartition(
                num_partitions, "shard", "island"
            ).groupBy("shard", "island")
            evolved = islands.applyInArrow(self._epoch(epoch), PACKING_SCHEMA)
            populations = evolved.withColumn(
                "island", explode(array_compact(array("island", neighbour)))
            )
        best = min_by("packing", struct("cost", "island")).alias("packing")
        return evolved.filter("elite").groupBy("shard").agg(best)

    def _epoch(self, epoch: int):
        def evolve(rows: pa.Table) -> pa.Table:
            shard = rows["shard"][0]
            island_id = rows["island"][0]
            lengths = rows["lengths"][0].values.to_numpy()
            rng = np.random.default_rng(
                [self.seed, shard.as_py(), island_id.as_py(), epoch]
            )
            island = Island(lengths.astype(np.int64), self.capacity, rng)
            if epoch:
                packings = (packing.values.to_numpy() for packing in rows["packing"])
                population = sorted(packings, key=np.ndarray.tobytes)
            else:
                population = island.founders(self.population)
            survivors = island.evolve(population, self.population, self.generations)
            return pa.table(
                {
                    "shard": pa.repeat(shard, len(survivors)),
                    "island": pa.repeat(island_id, len(survivors)),
                    "lengths": [lengths] * len(survivors),
                    "packing": [packing.astype(np.int32) for packing in survivors],
                    "cost": [island.cost(packing) for packing in survivors],
                    "elite": np.arange(len(survivors)) == 0,
                }
            )

        return evolve


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id`` in offset order, ready for a data loader."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(ids.alias("ids"))
    )
