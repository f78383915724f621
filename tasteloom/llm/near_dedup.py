"""Groups near-duplicate documents using a chosen-path set similarity join on MinHash tokens.

1. Documents with identical shingle sets are collapsed into one. Each tree's root buckets them into nodes by two tokens.
2. A document that co-occurs with the same first member (smallest id) in several of these nodes is compared with it.
   This connects a group of near duplicates of any size with about one comparison per member.
3. Nodes that still contain multiple groups branch on selected tokens: across the cluster while they are
   large, and then within tasks. Small nodes compare all pairs of members from different groups.
4. Pairs that the sketches cannot rule out are verified on their full sets, then merged into connected components.

Texts are shuffled only for those pairs, and only once per tile. No node or candidate list is ever truncated.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tasteloom.functions.draws import random_int
from tasteloom.llm.chosen_path import ChosenPathJoin
from tasteloom.llm.components import connected_components
from tasteloom.llm.confirmation import confirmed
from tasteloom.llm.flat import split_batches
from tasteloom.llm.screening import bloom_semi_join, bloom_anti_join
from tasteloom.llm.shingles import BYTES_PER_BATCH, SKETCH_SCHEMA, compute_sketches
from tasteloom.llm.workers import SMALL_ARROW_BATCH_CONF, tidy
from tasteloom.operators.joins import lookup
from tasteloom.session import Store, materialize, preferring, scratch

log = logging.getLogger(__name__)

PAIR_SCHEMA = "low BIGINT, high BIGINT, size BIGINT"


def find_near_duplicates(
    docs: DataFrame, path_join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Map each row of ``docs`` (``doc_id``, ``text``) to the smallest id in its near-duplicate component.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, and ``kept``, which flags the row with that id. The
    similarity threshold is inclusive. Rows with a null id, a null text or no words never match other rows.
    Duplicate rows each get the same result. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    trees = path_join.trees()

    @tidy
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BYTES_PER_BATCH):
            yield compute_sketches(
                batch, path_join.words_per_shingle, trees, path_join.seed
            )

    with scratch(docs.sparkSession) as store, preferring(
        docs.sparkSession, SMALL_ARROW_BATCH_CONF
    ):
        sketched = store(texts.mapInArrow(sketch_partition, SKETCH_SCHEMA))
        eligible = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sketches = eligible.select(
            "doc_id", struct("n_shingles", "signature", "parity").alias("sketch")
        )
        duplicates = _filter_shared_keys(
            eligible.select("doc_id", "fingerprint"), "fingerprint", store
        ).filter("first < doc_id")
        distinct = bloom_anti_join(eligible, duplicates, "doc_id", "fingerprint")
        nodes = _filter_shared_keys(
            distinct.select("doc_id", explode("roots").alias("path")), "path", store
        )

        def verify_pairs(pairs: DataFrame, source: str) -> DataFrame:
            pairs = store(pairs)
            edges = (
                store(confirmed(pairs, texts, path_join, store))
                if (num_pairs := pairs.count())
                else pairs.drop("size")
            )
            log.info("%s gave %d pairs and %d links", source, num_pairs, edges.count())
            return edges

        pair_counts = nodes.groupBy(
            col("first").alias("low"), col("doc_id").alias("high")
        ).count()
        frequent_pairs = store(
            pair_counts.filter(
                f"low < high AND {path_join.least_meetings} BETWEEN 1 AND count"
            ).drop("count")
        )
        root_candidates = _join_pair_values(frequent_pairs, sketches).mapInArrow(
            path_join.screen, PAIR_SCHEMA
        )
        components = connected_components(
            verify_pairs(root_candidates, "the roots"), store
        )

        grouped = _map_to_component_id(
            nodes.drop("first").withColumn("group", col("doc_id")), "group", components
        )
        leaf_edges = verify_pairs(
            _generate_candidate_pairs(grouped, sketches, path_join, store), "the leaves"
        )
        if not leaf_edges.isEmpty():
            components = connected_components(components.union(leaf_edges), store)

        result = lookup(sketched, duplicates.distinct(), ["doc_id", "fingerprint"])
        result = result.select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component_id")
        )
        result = _map_to_component_id(result, "component_id", components)
        return materialize(result.withColumn("kept", expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, path_join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Keep only the smallest id in each group of near duplicates, preserving all columns of ``docs``."""
    duplicate_ids = (
        find_near_duplicates(docs, path_join).filter("NOT kept").select("doc_id")
    )
    keyed = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return bloom_anti_join(keyed, duplicate_ids, "doc_id").select("row.*")


def _filter_shared_keys(df: DataFrame, key: str, store: Store) -> DataFrame:
    """Return the rows whose ``key`` is shared by multiple documents, with the smallest of their ids as ``first``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = store(id_ranges.filter("first < last").drop("last"))
    return store(
        lookup(bloom_semi_join(df, shared_keys, key), shared_keys, key, "inner")
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the second column of ``values`` to both documents of each pair, as ``of_low`` and ``of_high``."""
    pair_values = bloom_semi_join(
        values, pairs.select(explode(array("low", "high")).alias("doc_id")), "doc_id"
    )
    for side in ("high", "low"):
        pairs = lookup(pairs, pair_values.toDF(side, f"of_{side}"), side, "inner")
    return pairs


def _map_to_component_id(df: DataFrame, vertex_col: str, stars: DataFrame) -> DataFrame:
    """Replace each id in ``vertex_col`` with the smallest id in its connected component."""
    joined = lookup(df, stars.withColumnRenamed("high", vertex_col), vertex_col)
    return joined.withColumn(vertex_col, coalesce("low", vertex_col)).drop("low")


def _generate_candidate_pairs(
    nodes: DataFrame, sketches: DataFrame, path_join: ChosenPathJoin, store: Store
) -> DataFrame:
    """Return cross-group candidate pairs from the leaves below ``nodes`` (``doc_id``, ``group``, ``path``)."""
    levels = []
    for depth in range(path_join.max_depth + 1):
        group_counts = nodes.groupBy("path", "group").count().groupBy("path")
        node_sizes = group_counts.agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "group")).alias("largest"),
        )
        mixed = store(
            lookup(nodes, node_sizes.filter("size > largest.count"), "path", "inner")
        )
        is_large = expr(f"size - largest.count > {path_join.block_size}") & lit(
            depth < path_join.max_depth
        )
        tiles = explode(_assign_tiles(path_join)).alias("tile")
        levels.append(
            mixed.filter(~is_large).select(
                "doc_id", "group", "path", lit(depth).alias("depth"), tiles
            )
        )
        if mixed.filter(is_large).isEmpty():
            break
        large = lookup(
            mixed.filter(is_large),
            bloom_semi_join(sketches, mixed.filter(is_large), "doc_id"),
            "doc_id",
            "inner",
        )
        nodes = store(
            large.mapInArrow(
                path_join.branch, "doc_id BIGINT, group BIGINT, path BIGINT"
            )
        )

    members = reduce(DataFrame.union, levels)
    tiled = lookup(
        members, bloom_semi_join(sketches, members, "doc_id"), "doc_id", "inner"
    )
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(path_join.descend, PAIR_SCHEMA)
        .distinct()
    )


def _assign_tiles(path_join: ChosenPathJoin) -> Column:
    """Return the tile ids for a node member, such that any two members of different groups share a tile.

    A tile is a pair of blocks. In a large node, the largest group gets dedicated blocks, which do not need to be
    paired with each other.
    """
    dedicated_size = when(
        col("size") > path_join.block_size, col("largest.count")
    ).otherwise(0)
    shared_blocks = ceil((col("size") - dedicated_size) / path_join.block_size)
    dedicated_blocks = ceil(dedicated_size / path_join.block_size)
    is_dedicated = (dedicated_size > 0) & (col("group") == col("largest.group"))
    block = when(
        is_dedicated,
        shared_blocks + random_int(dedicated_blocks, path_join.seed, "doc_id"),
    )
    block = block.otherwise(random_int(shared_blocks, path_join.seed, "doc_id"))
    paired_blocks = sequence(
        lit(0),
        when(is_dedicated, shared_blocks).otherwise(shared_blocks + dedicated_blocks)
        - 1,
    )
    return transform(
        paired_blocks,
        lambda other: xxhash64("path", least(block, other), greatest(block, other)),
    )
