"""Verifies candidate document pairs against their full shingle sets, one tile at a time.

Pairs are grouped by hub, the smallest neighbour of their lower document id. Each hub's documents are hashed
into blocks of bounded weight, and a tile is a pair of such blocks. A text is shuffled once to each tile that needs
it, regardless of how many of its pairs are in that tile.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    when,
    xxhash64,
)

from tasteloom.functions.draws import random_int
from tasteloom.llm.chosen_path import ChosenPathJoin
from tasteloom.llm.flat import split_batches
from tasteloom.llm.screening import bloom_semi_join
from tasteloom.llm.shingles import BYTES_PER_BATCH, shingle_sets
from tasteloom.operators.joins import lookup
from tasteloom.session import Store, get_shuffle_partitions

SHINGLES_PER_BLOCK = 1 << 19
# Fixed weight added to each document's shingle count. This bounds the documents per block, and so the pairs per tile.
DOCUMENT_OVERHEAD = 512


def confirmed(
    pairs: DataFrame, texts: DataFrame, path_join: ChosenPathJoin, store: Store
) -> DataFrame:
    """Return ``low`` and ``high`` of the ``pairs`` whose Jaccard similarity meets the threshold.

    The input column ``size`` is the size of the pair's larger shingle set.
    """

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= path_join.percent * (
            len(left) + len(right) - overlap
        )

    def verify_tile(tile_pairs: pa.Table, tile_texts: pa.Table) -> pa.Table:
        sets_by_doc = defaultdict(list)
        for batch in split_batches(tile_texts.to_batches(), BYTES_PER_BATCH):
            batch_sets = shingle_sets(batch["text"], path_join.words_per_shingle)
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), batch_sets):
                sets_by_doc[doc_id].append(shingles)
        id_pairs = zip(tile_pairs["low"].to_pylist(), tile_pairs["high"].to_pylist())
        mask = [
            any(
                meets_threshold(*sets)
                for sets in product(sets_by_doc[low], sets_by_doc[high])
            )
            for low, high in id_pairs
        ]
        return tile_pairs.select(["low", "high"]).filter(mask).combine_chunks()

    tiled_pairs, tiled_texts = tiles(pairs, texts, path_join.seed, store)
    return (
        tiled_pairs.groupBy("tile")
        .cogroup(tiled_texts.groupBy("tile"))
        .applyInArrow(verify_tile, "low BIGINT, high BIGINT")
    )


def tiles(
    pairs: DataFrame, texts: DataFrame, seed: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs with their ``tile``, and the texts replicated once per tile that references them.

    Small hubs share tiles.
    """
    min_neighbours = pairs.groupBy(col("high").alias("low")).agg(
        F.min(pairs["low"]).alias("hub")
    )
    hub_pairs = store(
        lookup(pairs, min_neighbours, "low").withColumn("hub", coalesce("hub", "low"))
    )
    members = hub_pairs.withColumn("doc_id", explode(array("low", "high"))).groupBy(
        "hub", "doc_id"
    )
    hubs = members.agg((F.max("size") + DOCUMENT_OVERHEAD).alias("weight")).groupBy(
        "hub"
    )
    hubs = store(hubs.agg((F.sum("weight") / SHINGLES_PER_BLOCK).alias("blocks")))
    (small_hub_blocks,) = hubs.filter("blocks <= 1").agg(ceil(F.sum("blocks"))).first()

    blocks = [random_int(ceil("blocks"), seed, side) for side in ("low", "high")]
    shared_tile = random_int(
        max(small_hub_blocks or 1, get_shuffle_partitions(pairs.sparkSession)),
        seed,
        "hub",
    )
    tile = when(col("blocks") <= 1, shared_tile).otherwise(
        xxhash64("hub", least(*blocks), greatest(*blocks))
    )
    tiled_pairs = store(
        lookup(hub_pairs, hubs, "hub").select(tile.alias("tile"), "low", "high")
    )
    tile_docs = tiled_pairs.select(
        col("tile").alias("tile"), explode(array("low", "high")).alias("doc_id")
    ).distinct()
    return tiled_pairs, lookup(
        tile_docs,
        bloom_semi_join(texts.filter("text IS NOT NULL"), tile_docs, "doc_id"),
        "doc_id",
        "inner",
    )
