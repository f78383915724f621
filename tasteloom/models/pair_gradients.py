"""Per-row pairwise logistic loss and gradients, used to find misranked rows and to continue boosting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from tasteloom.models.blocks import partition_by_block
from tasteloom.models.pair_tiles import pair_sums
from tasteloom.models.ranking_losses import sigmoid, softplus
from tasteloom.operators.joins import lookup
from tasteloom.operators.metrics import SCORE_DECIMALS
from tasteloom.operators.ordering import with_row_number
from tasteloom.session import choose_block_count, materialize

ROWS_PER_PART = 4096
MIN_ROWS_PER_BLOCK = 20_000
ROWS_PER_BLOCK = 500_000
SUM_COLUMNS = ["loss", "gradient", "curvature", "position_gradient"]


def pair_gradients(scored: DataFrame, largest_group: int | None = None) -> DataFrame:
    """Return the per-member ``rank``, ``pairs`` count and pairwise sums for each ``(row_id, msno, target, score)`` row.

    A pair is one positive (target 1) and one negative (target 0) row. ``position_gradient`` weights each pair by the
    change in the member's NDCG if the two rows swapped ranks (Burges 2010). Large members are split into parts, with
    one tile per combination of a positive part and a negative part, so pairs are never materialized as rows.
    """
    order_by = [-F.round("score", SCORE_DECIMALS), "row_id"]
    projected = scored.select("row_id", "msno", "target", "score")
    ranked = materialize(
        with_row_number(
            projected, ["msno"], order_by, "rank", largest_group=largest_group
        )
    )
    member_stats = ranked.groupBy("msno").agg(
        count("*").alias("size"), expr("count_if(target = 1) AS positives")
    )
    ideal_dcg_expr = "aggregate(sequence(1, greatest(positives, 1)), 0D, (total, place) -> total + 1 / log2(1 + place))"
    member_stats = materialize(
        member_stats.selectExpr(
            "*", f"{ideal_dcg_expr} AS ideal", f"ceil(size / {ROWS_PER_PART}) AS parts"
        )
    )
    num_blocks = choose_block_count(
        member_stats.selectExpr("sum(size * parts)").first()[0] or 0,
        MIN_ROWS_PER_BLOCK,
        ROWS_PER_BLOCK,
    )

    replicated = lookup(ranked, member_stats, "msno").withColumn(
        "other", expr("explode(sequence(0, parts - 1))")
    )
    tile_expr = (
        "IF(target = 1, rank % parts * parts + other, other * parts + rank % parts)"
    )
    tiled = replicated.selectExpr(
        "*",
        f"{tile_expr} AS tile",
        f"int(pmod(xxhash64(msno, {tile_expr}), {num_blocks})) AS block",
    )
    tiled = tiled.withColumn(
        "pairs", expr("IF(target = 1, size - positives, positives)")
    )
    key_columns = ["row_id", "msno", "rank", "pairs"]
    schema = StructType(
        [
            *tiled.select(key_columns).schema,
            *StructType.fromDDL(" DOUBLE, ".join(SUM_COLUMNS) + " DOUBLE"),
        ]
    )

    def sum_tiles(rows: pa.Table) -> pa.Table:
        return pa.table(
            [*rows.select(key_columns).columns, *_sum_tile_gradients(rows)],
            key_columns + SUM_COLUMNS,
        )

    partial_sums = (
        partition_by_block(tiled, num_blocks)
        .groupBy("block")
        .applyInArrow(sum_tiles, schema)
    )
    totals = partial_sums.groupBy(key_columns).agg(
        *[F.sum(name).alias(name) for name in SUM_COLUMNS]
    )
    return totals.withColumn("rank", col("rank").cast("int"))


def _sum_tile_gradients(rows: pa.Table) -> list[np.ndarray]:
    def compute_pair_terms(
        positives: np.ndarray, negatives: np.ndarray
    ) -> list[np.ndarray]:
        score_diff, discount_diff = negatives - positives
        misrank_prob = sigmoid(score_diff)
        return [
            softplus(score_diff),
            misrank_prob,
            misrank_prob * (1 - misrank_prob),
            misrank_prob * np.abs(discount_diff),
        ]

    member_idx = pc.index_in(rows["msno"], pc.unique(rows["msno"])).to_numpy()
    _, tile_idx = np.unique(
        rows["tile"].to_numpy() * len(rows) + member_idx, return_inverse=True
    )
    labels = rows["target"].to_numpy() == 1
    values = [rows["score"].to_numpy(), 1 / np.log2(1 + rows["rank"].to_numpy())]
    loss, abs_gradient, curvature, weighted_gradient = pair_sums(
        compute_pair_terms, values, labels, tile_idx, np.ones(len(rows))
    )
    signs = np.where(labels, -1, 1)
    return [
        loss,
        signs * abs_gradient,
        curvature,
        signs * weighted_gradient / rows["ideal"].to_numpy(),
    ]
