"""Stratified SGD: run an epoch so that every gradient step uses up-to-date vectors (Gemulla et al. 2011).

Users are partitioned into bands, and movies into the same number of shards. Within a stratum each band is paired with
a different shard, so no two blocks share a vector and no updates need merging. After one stratum per band, every
band has been paired with every shard. The result equals a sequential pass in some order, at the cost of one shuffle
per stratum. When user vectors stay in their bands (``residents``), only the movie vectors are shuffled.

Movies are reassigned to shards every epoch, so a negative sampled from a block's shard can be any movie in the catalogue.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when

from tasteloom.functions.arrays import to_list_array
from tasteloom.functions.draws import random_int
from tasteloom.models.blocks import (
    VECTOR_KEY,
    BlockFunction,
    LocalVectors,
    run_on_copies,
)
from tasteloom.models.factor_training import USERS_PER_BLOCK, Block, BlockGrid
from tasteloom.models.residents import VECTOR_SCHEMA
from tasteloom.session import MIN_BLOCKS, checkpoint

STRATA_PER_CHECKPOINT = 8

# Runs SGD over a block's examples in place and returns the losses attributed to its users and to its movies.
DescentFunction = Callable[[Block], tuple[float, float]]


def build_square_grid(grid: BlockGrid, num_users: int) -> BlockGrid:
    """Return a grid with just enough bands that each band-shard pair is no larger than a block of ``grid``."""
    bands_for_examples = max(
        min(grid.blocks, MIN_BLOCKS), math.ceil(math.sqrt(grid.blocks))
    )
    return BlockGrid(
        max(bands_for_examples, grid.shards, math.ceil(num_users / USERS_PER_BLOCK)), 1
    )


def run_stratified_sgd(
    vectors: DataFrame,
    examples_df: DataFrame,
    grid: BlockGrid,
    descent_fn: DescentFunction,
    seed: int,
) -> DataFrame:
    """Run one epoch and return ``(side, id, vec, loss)``. ``examples_df`` must be assigned to the bands of ``grid``."""

    def band_for_movie(movie_column: str, stratum: int) -> Column:
        return pmod(
            random_int(grid.bands, seed, movie_column) + stratum, lit(grid.bands)
        ).cast("int")

    def make_block_fn(stratum: int) -> BlockFunction:
        block_offset = stratum * grid.bands

        def train_block(examples: pa.Table, block_vectors: pa.Table) -> pa.Table:
            block = Block(examples, block_vectors)
            block.number += block_offset
            losses = descent_fn(block) if len(examples) else (0.0, 0.0)
            return pa.concat_tables(
                map(_to_vector_table, (block.users, block.movies), losses)
            ).combine_chunks()

        return train_block

    if residents := grid.residents:
        for stratum in range(grid.bands):
            movies = (
                residents.passed_on()
                if stratum
                else residents.movies(vectors, band_for_movie("id", 0))
            )
            residents.step(
                movies,
                partial(
                    _train_stratum,
                    work=make_block_fn(stratum),
                    bands=grid.bands,
                    first=not stratum,
                ),
            )
        return residents.rows(residents.state, ["user", "sent"], VECTOR_SCHEMA)

    vectors = vectors.select(*VECTOR_KEY, "vec", lit(0.0).alias("loss"))
    for stratum in range(grid.bands):
        if stratum and stratum % STRATA_PER_CHECKPOINT == 0:
            vectors = checkpoint(vectors)
        band = when(col("side") == "user", expr(grid.band_start("id"))).otherwise(
            band_for_movie("id", stratum)
        )
        stratum_examples = examples_df.filter(
            col("block") == band_for_movie("movie_id", stratum)
        )
        routed_vectors = vectors.withColumn("block", band)
        vectors = run_on_copies(
            stratum_examples,
            routed_vectors,
            grid.bands,
            make_block_fn(stratum),
            VECTOR_SCHEMA,
        )
    return vectors


def _train_stratum(
    blocks: Iterator[tuple[pa.Table, pa.Table]],
    work: BlockFunction,
    bands: int,
    first: bool,
) -> Iterator[tuple]:
    """Train each band on the examples for its current movies, then send those movie vectors to the next band."""
    for examples, block_vectors in blocks:
        if first:
            block_vectors = block_vectors.drop_columns("loss").append_column(
                "loss", [np.zeros(len(block_vectors))]
            )
        band = block_vectors["block"][0].as_py()
        movie_ids = block_vectors["id"].filter(pc.equal(block_vectors["side"], "movie"))
        updated = work(
            examples.filter(pc.is_in(examples["movie_id"], movie_ids.combine_chunks())),
            block_vectors,
        )
        yield "user", band, updated.filter(pc.equal(updated["side"], "user"))
        yield "sent", (band + 1) % bands, updated.filter(
            pc.equal(updated["side"], "movie")
        )


def _to_vector_table(side: LocalVectors, loss: float) -> pa.Table:
    losses = side.received["loss"].to_numpy() + np.divide(loss, max(len(side.ids), 1))
    return pa.table(
        {
            "side": side.received["side"],
            "id": side.ids,
            "vec": to_list_array(side.values),
            "loss": losses,
        }
    )
