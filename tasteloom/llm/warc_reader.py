"""Read WARC archives in parallel splits, accepting only records reachable from the start of the file.

A payload can contain arbitrary bytes, including complete WARC records, so a task that starts mid-file cannot
identify record boundaries on its own. The first pass therefore emits every candidate record with its successor's
offset. Pointer jumping, within each split and then across splits, finds the first real record in each split.
The second pass reads records sequentially from that offset. Only offsets are shuffled, never payloads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tasteloom.llm.warc_records import open_split, parse_record
from tasteloom.operators.joins import lookup
from tasteloom.session import Store, materialize, scratch, get_shuffle_partitions

SPLITS_PER_TASK = 16
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcReader:
    """Parallel WARC reader. A malformed record fails the job if ``strict``; otherwise the file is read up to it."""

    split_bytes: int = 8 << 20
    strict: bool = True

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return one row per WARC record in ``folder``, with the columns of ``RECORD_SCHEMA``.

        Keys in ``fields`` are lowercased. Empty files are skipped. Tasks open files through
        PyArrow, which supports mounted file systems, HDFS, S3 and GCS.
        """
        files = spark.read.format("binaryFile").load(folder).where("length > 0")
        split_ids = sequence(lit(0), expr(f"(length - 1) div {self.split_bytes}"))
        splits = files.select(
            col("_metadata.file_path").alias("file"), explode(split_ids).alias("split")
        )
        num_splits, max_hops = splits.agg(count("*"), F.max("split")).first()
        num_tasks = max(
            1,
            min(num_splits, get_shuffle_partitions(spark)),
            num_splits // SPLITS_PER_TASK,
        )
        with scratch(spark) as store:
            schema = "file STRING, offset BIGINT, successor BIGINT, exit BIGINT"
            candidates = store(
                splits.repartition(num_tasks).mapInArrow(self._candidates, schema)
            )
            start_offsets = splits.where("split = 0").select(
                "file", lit(0).cast("long").alias("offset")
            )
            entry_offsets = materialize(
                _find_reachable_offsets(start_offsets, candidates, max_hops or 0, store)
            )
        return entry_offsets.repartition(num_tasks).mapInArrow(
            self._records, from_arrow_schema(RECORD_SCHEMA)
        )

    def _candidates(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate records in each split.

        ``exit`` is the offset where a candidate's chain enters a later split, or null if it breaks or hits EOF first.
        """
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_split(row["file"], row["split"], self.split_bytes) as split:
                offsets, successors = (
                    np.array(split.candidates(), np.int64).reshape(-1, 2).T.copy()
                )
            exits = successors[_find_chain_ends(offsets, successors)]
            exits = pa.array(exits, mask=(exits < split.end) | (exits == split.size))
            uris = pa.repeat(row["file"], len(offsets))
            yield pa.record_batch(
                {
                    "file": uris,
                    "offset": offsets,
                    "successor": successors,
                    "exit": exits,
                }
            )

    def _records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            uri = row["file"]
            offset = row["offset"]
            records = []
            with open_split(uri, offset // self.split_bytes, self.split_bytes) as split:
                while offset is not None and offset < split.end:
                    record, successor = split.record_at(offset)
                    if successor:
                        records.append(
                            dict(
                                zip(
                                    RECORD_SCHEMA.names,
                                    (uri, offset, *parse_record(record)),
                                )
                            )
                        )
                    elif self.strict:
                        raise ValueError(
                            f"{uri} has no whole WARC record at byte {offset}"
                        )
                    offset = successor
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the index in the sorted ``offsets`` of the last candidate in its chain."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return pointers


def _find_reachable_offsets(
    start_offsets: DataFrame, candidates: DataFrame, max_hops: int, store: Store
) -> DataFrame:
    """Return the offsets reachable from ``start_offsets`` by following up to ``max_hops`` ``exit`` pointers.

    Uses pointer jumping: each iteration doubles the distance a pointer covers.
    """
    join_keys = ["file", "offset"]
    targets = (
        candidates.select("file", col("exit").alias("offset"))
        .union(start_offsets)
        .distinct()
    )
    reachable = start_offsets
    edges = candidates.where("exit IS NOT NULL").join(targets, join_keys, "left_semi")
    for _ in range(max_hops.bit_length()):
        edges = store(edges.select(*join_keys, "exit"))
        reachable = store(
            reachable.union(
                lookup(reachable, edges, join_keys, "inner").select("file", "exit")
            )
        )
        first_hops = edges.select(
            "file", col("offset").alias("origin"), col("exit").alias("offset")
        )
        edges = lookup(first_hops, edges, join_keys, "inner").select(
            "file", col("origin").alias("offset"), "exit"
        )
    return reachable
