"""Exact top-k by dot product that skips the items too short to matter (Teflioudi, Gemulla and Mykytiuk 2015).

The catalogue is cut into shards by falling norm, each twice as large as the one before. No product exceeds that
of the two norms, so a query stops at the first shard whose longest vector cannot reach its k-th best score.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from tasteloom.functions.vectors import norm
from tasteloom.operators.ordering import with_row_number
from tasteloom.operators.search import TopKSelector, best_of_tiles, merge_top_k
from tasteloom.session import materialize, scratch

log = logging.getLogger(__name__)

# Each shard takes jobs of its own, which cost more than skipping a smaller one would save.
FEWEST_ITEMS_PER_SHARD = 10_000
# A catalogue that would fill fewer shards is searched in one go.
MIN_SHARDS = 4
MAX_SHARDS = 8
# More than a norm or a product can be off by, as a share of it.
ROUNDING_TOLERANCE = 1e-9


def top_k_inner_products(
    queries: DataFrame,
    catalogue: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """The result of ``search.top_matches``, ties included, with scores that are not rounded."""
    ranking = TopKSelector(k, decimals, partial_products=True)
    size = catalogue.count()
    if size <= FEWEST_ITEMS_PER_SHARD * (2 ** (MIN_SHARDS - 1) - 1):
        return merge_top_k(
            best_of_tiles(queries, catalogue, excluded, ranking), k
        ).drop("compared")

    with scratch(queries.sparkSession) as store:
        measured = store(catalogue.withColumn("norm", norm("vec")))
        by_norm = with_row_number(measured, [], [-col("norm"), "id"], stored=True)
        smallest = max(FEWEST_ITEMS_PER_SHARD, size // (2**MAX_SHARDS - 1) + 1)
        shards = store(
            by_norm.withColumn(
                "shard", expr(f"length(bin((position - 1) DIV {smallest} + 1))")
            )
        )
        going, bans, best = store(queries), excluded and store(excluded), None
        for shard, longest in sorted(shards.groupBy("shard").max("norm").collect()):
            if best:
                going = store(_filter_unfinished_queries(going, best, longest, ranking))
            log.info(
                "shard %d is searched by %d queries", shard, visitors := going.count()
            )
            if best and not visitors:
                break
            found = best_of_tiles(
                going,
                shards.filter(col("shard") == shard).select("id", "vec"),
                bans,
                ranking,
            )
            best = store(
                merge_top_k(found.unionByName(best.drop("rank")) if best else found, k)
            )
        return materialize(best.drop("compared"))


def _filter_unfinished_queries(
    queries: DataFrame, best: DataFrame, longest: float, ranking: TopKSelector
) -> DataFrame:
    """The queries whose list is not full, or whose last entry a vector of norm ``longest`` could beat or tie."""
    bars = best.filter(col("rank") == ranking.k).selectExpr(
        "query AS id", "score AS bar"
    )
    offset = col("offset") if "offset" in queries.columns else lit(0.0)
    reach = (
        norm("vec") * (longest * (1 + ROUNDING_TOLERANCE))
        + offset
        + ROUNDING_TOLERANCE * F.abs(offset)
        + ranking.margin
    )
    return (
        queries.join(bars, "id", "left")
        .filter(isnull("bar") | (reach >= col("bar")))
        .drop("bar")
    )
