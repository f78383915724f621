"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from tasteloom.operators.joins import lookup
from tasteloom.session import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Rewrite edges (``low`` < ``high``) so that each vertex points to the smallest vertex in its component.

    That root vertex never appears as ``high``. Each iteration is materialised, and uses only partial aggregates
    and joins whose skewed keys can be split, so components can be arbitrarily large.
    """
    edges = store(edges)
    while not _is_star_forest(edges):
        min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = lookup(edges, min_neighbours, "low").select(
            coalesce("lowest", "low").alias("low"), "high"
        )
        edges_with_min = lookup(large_star, _min_neighbours(large_star), "high")
        small_star = edges_with_min.select(
            col("lowest").alias("low"), explode(array("low", "high")).alias("high")
        )
        edges = store(small_star.filter("low < high").distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "vertex"))
    vertex_stats = endpoints.groupBy("vertex").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return vertex_stats.filter("hangs = 1 AND degree > 1").count() == 0
