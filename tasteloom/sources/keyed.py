"""Merge-on-read tables with one row per key, where upsert cost is roughly proportional to the size of the change."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftleft, xxhash64
from pyspark.sql.types import StructType

from tasteloom.operators.merging import latest_per_key
from tasteloom.session import cached, set_default_configs
from tasteloom.sources.store import VersionedTable

LAYERS_PER_COMPACTION = 16
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 1 << 16
BUCKET, PLACE = "key_bucket", "key_place"
# The sort key (PLACE) is the bucket id followed by this many hash bits, so bucket ranges never overlap.
HASH_BITS = 47
MOST_SOUGHT_KEYS = 8192
MAX_KEYS_PER_IN_FILTER = 128
# IN lists longer than this threshold are pushed down to Parquet only as a min/max range filter.
IN_FILTER_PUSHDOWN_CONFIG = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_KEYS_PER_IN_FILTER)
}


class Layer(NamedTuple):
    """An active table version. ``buckets`` is a power of two, and ``empty`` lists the buckets with no directory."""

    version: int
    rows: int
    buckets: int
    empty: list[int]


@dataclass(frozen=True)
class UpsertTable:
    """A table whose versions store only changed rows, partitioned by a hash bucket of the first key column.

    Reads take each key's row from the latest version containing it and prune the buckets they do not need.
    A version's bucket count scales with its size. When versions accumulate, the newest are compacted into one.
    An older version is included only if it is no larger than their total, so small upserts never rewrite a large table.

    A few hundred keys are enough to hit most buckets, so files are also sorted by hash, in pages of ``rows_per_page``.
    Lookups of up to ``MOST_SOUGHT_KEYS`` keys read only the matching pages. Use small pages for wide rows that are
    read often.
    """

    table: VersionedTable
    keys: Sequence[str]
    schema: StructType | str
    rows_per_page: int = 20_000

    @classmethod
    def open(cls, table: VersionedTable) -> UpsertTable:
        """Open an existing table, taking the keys and schema from its latest commit."""
        return cls(
            table, table.notes()["keys"], table.read().drop(BUCKET, PLACE).schema
        )

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``lookup_keys``, a DataFrame of leading key columns."""
        layers = self._layers()
        bucket_ids = None
        hashes = None
        if lookup_keys is not None:
            bucket_ids = hashes = self._few_hashes(lookup_keys, layers)
            if (
                hashes is None
                and (
                    max_bucket_count := max(
                        (layer.buckets for layer in layers), default=1
                    )
                )
                > 1
            ):
                bucket_ids = [
                    bucket
                    for (bucket,) in lookup_keys.select(self._bucket(max_bucket_count))
                    .distinct()
                    .collect()
                ]
        return self._merged(self._stored(layers, bucket_ids, hashes), lookup_keys)

    def written_since(self, version: int) -> DataFrame:
        """Return the distinct keys written after ``version``, a superset of the keys that changed."""
        newer_dfs = [
            self.table.read(number)
            for number in self.table.versions()
            if number > version
        ]
        return reduce(
            DataFrame.union,
            [df.select(*self.keys) for df in (self._merged([]), *newer_dfs)],
        ).distinct()

    def notes(self) -> dict:
        """Return the latest commit metadata, or an empty dict if nothing has been committed."""
        return self.table.notes() if self.table.exists() else {}

    def holds_batch(self, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed. Spark can replay the last batch after a restart."""
        return self.notes().get("batch", -1) >= batch_id

    def upsert(
        self, updates: DataFrame, batch_id: int = -1, notes: dict | None = None
    ) -> None:
        """Commit ``updates`` together with the micro-batch id. The input must have at most one row per key."""
        with cached(updates):
            retained, to_compact, row_count = self._layers(), [], updates.count()
            while len(retained) >= LAYERS_PER_COMPACTION or (
                to_compact and retained and retained[-1].rows <= row_count
            ):
                to_compact.insert(0, retained.pop())
                row_count += to_compact[0].rows
            buckets = min(
                MAX_BUCKETS,
                1 << math.ceil(math.log2(max(1, row_count / ROWS_PER_BUCKET))),
            )
            df = self._merged([*self._stored(to_compact), updates]).withColumn(
                BUCKET, self._bucket(buckets)
            )
            df = df.withColumn(
                PLACE, shiftleft(col(BUCKET).cast("long"), HASH_BITS) + self._hash()
            )

            def build_commit_metadata(written_df: DataFrame) -> dict:
                layers = (
                    [
                        *retained,
                        _build_layer(
                            written_df,
                            written_df.count() if to_compact else row_count,
                            buckets,
                        ),
                    ]
                    if row_count
                    else retained
                )
                return {
                    **(notes or {}),
                    "batch": batch_id,
                    "keys": list(self.keys),
                    "layers": layers,
                }

            # Range partitioning keeps a bucket's files from overlapping while still splitting a skewed first key.
            partitioned_df = (
                df.repartitionByRange(PLACE, *self.keys[1:])
                if buckets > 1
                else df.hint("rebalance", BUCKET)
            )
            self.table.write(partitioned_df, build_commit_metadata, save=self._save)

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.sortWithinPartitions(BUCKET, PLACE).write.partitionBy(BUCKET)
        writer.option("parquet.page.row.count.limit", self.rows_per_page).parquet(path)

    def _layers(self) -> list[Layer]:
        return [Layer(*layer) for layer in self.notes().get("layers", [])]

    def _hash(self) -> Column:
        return pmod(xxhash64(col(self.keys[0]).cast("string")), lit(1 << HASH_BITS))

    def _bucket(self, buckets: int) -> Column:
        return (self._hash() % buckets).cast("int")

    def _few_hashes(
        self, lookup_keys: DataFrame, layers: list[Layer]
    ) -> list[int] | None:
        """Collect the key hashes, or return None if there are too many for point lookups to beat a bucket scan."""
        max_hashes = min(
            MOST_SOUGHT_KEYS,
            sum(layer.rows for layer in layers) // (4 * self.rows_per_page),
        )
        if not max_hashes:
            return None
        hashes = [
            key_hash
            for (key_hash,) in lookup_keys.select(self._hash())
            .distinct()
            .take(max_hashes + 1)
        ]
        return hashes if len(hashes) <= max_hashes else None

    def _stored(
        self,
        layers: list[Layer],
        bucket_ids: list[int] | None = None,
        hashes: list[int] | None = None,
    ) -> list[DataFrame]:
        """Read the layers, optionally pruned to ``bucket_ids`` (modulo each layer's bucket count) and ``hashes``."""
        layer_dfs = []
        for layer in layers:
            buckets = {bucket % layer.buckets for bucket in bucket_ids or ()} - set(
                layer.empty
            )
            if buckets or bucket_ids is None:
                df = self.table.read(
                    layer.version, [f"{BUCKET}={bucket}" for bucket in buckets]
                )
                layer_dfs.append(
                    (
                        _filter_by_hashes(df, hashes, layer.buckets) if hashes else df
                    ).drop(BUCKET, PLACE)
                )
        return layer_dfs

    def _merged(
        self, dfs_oldest_first: list[DataFrame], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        if not dfs_oldest_first:
            return self.table.folder.spark.createDataFrame([], self.schema).limit(0)
        indexed_dfs = [
            layer_df.withColumn("_age", lit(i))
            for i, layer_df in enumerate(dfs_oldest_first)
        ]
        df = reduce(DataFrame.unionByName, indexed_dfs)
        if lookup_keys is not None:
            df = df.join(lookup_keys, lookup_keys.columns, "left_semi").select(
                df.columns
            )
        return (
            latest_per_key(df, self.keys, "_age") if len(indexed_dfs) > 1 else df
        ).drop("_age")


def _filter_by_hashes(df: DataFrame, hashes: list[int], buckets: int) -> DataFrame:
    """Filter to rows matching ``hashes``, using predicate pushdown so that Parquet skips all other pages."""
    set_default_configs(df.sparkSession, IN_FILTER_PUSHDOWN_CONFIG)
    sort_keys = [
        str((key_hash % buckets << HASH_BITS) + key_hash) for key_hash in hashes
    ]
    in_filters = [
        expr(f"{PLACE} IN ({', '.join(batch)})")
        for batch in batched(sort_keys, MAX_KEYS_PER_IN_FILTER)
    ]
    return df.filter(reduce(or_, in_filters))


def _build_layer(written_df: DataFrame, row_count: int, buckets: int) -> Layer:
    matches = [
        re.search(rf"=(\d+)/{BUCKET}=(\d+)/[^/]*$", file)
        for file in written_df.inputFiles()
    ]
    return Layer(
        int(matches[0][1]),
        row_count,
        buckets,
        sorted(set(range(buckets)) - {int(match[2]) for match in matches}),
    )
