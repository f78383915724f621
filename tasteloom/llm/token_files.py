"""Write a corpus as a single stream of token ids in compact binary shards, and read any range of it back.

Documents are range-partitioned by id, and each task streams its partition into ``token_shards`` of bounded
size. Shard names are unique, and a shard only becomes visible once it is listed in the manifest, a table that
Spark commits. A task retried after an executor loss therefore cannot corrupt or duplicate data.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, spark_partition_id, xxhash64

from tasteloom.llm.bpe import BYTES_PER_BATCH, IDS_PER_BATCH, BpeTokenizer
from tasteloom.llm.flat import split_batches, slice_by_size, to_binary_array
from tasteloom.llm.token_shards import ShardReader, ShardWriter
from tasteloom.llm.workers import SMALL_ARROW_BATCH_CONF, resolve_file_system, tidy
from tasteloom.operators.ordering import with_running_total
from tasteloom.session import (
    get_hadoop_fs_and_path,
    preferring,
    scratch,
    get_shuffle_partitions,
)
from tasteloom.sources.store import Folder

MANIFEST_TABLE = "manifest"
SHARD_SCHEMA = (
    "file STRING, nth INT, n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT"
)
# Per-document overhead in a shard's index, measured in tokens.
INDEX_ENTRY_OVERHEAD = 16

# Maps a partition's input batches to batches of ``doc_id`` and ``ids``.
BatchEncoder = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


class DocumentBatch(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class TokenWriter:
    """Writes token shards, appending ``end_id`` (unless None) to each document. ``percentile`` sets block bit widths.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by content hash. Duplicate rows are
    kept, other columns are ignored, and empty input produces no shards. A document never spans two shards.
    """

    end_id: int | None = 2
    percentile: float = 90.0
    tokens_per_shard: int = 1 << 25

    def write_texts(
        self, docs: DataFrame, tokenizer: BpeTokenizer, folder: Folder
    ) -> TokenFiles:
        """Tokenize and write each full ``text``, treating null as empty. Tokenization runs after the only shuffle."""

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = tokenizer.encoder()
            for batch in split_batches(batches, BYTES_PER_BATCH):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
                )

        return self._write(docs, col("text").cast("string"), encode_batches, folder)

    def write_ids(self, encoded: DataFrame, folder: Folder) -> TokenFiles:
        """Write each ``ids`` array. Null arrays count as empty, null ids are dropped, and ids over 32 bits fail."""
        return self._write(encoded, array_compact("ids").alias("ids"), iter, folder)

    def _write(
        self,
        df: DataFrame,
        content: Column,
        encode_batches: BatchEncoder,
        folder: Folder,
    ) -> TokenFiles:
        files = TokenFiles(folder)
        df = df.select(col("doc_id").cast("long"), content)
        root, sort_keys = files.uri(), ["doc_id", "tie"]

        @tidy
        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_batches = map(self._ended, encode_batches(batches))
            for shard_index, first_batch in enumerate(doc_batches):
                yield self._write_shard(
                    chain([first_batch], doc_batches), root, shard_index
                )

        with_tiebreaker = df.withColumn("tie", xxhash64(df.columns[1]))
        shards = (
            with_tiebreaker.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, SHARD_SCHEMA)
        )
        with scratch(folder.spark) as store, preferring(
            folder.spark, SMALL_ARROW_BATCH_CONF
        ):
            written = store(shards.withColumn("task", spark_partition_id()))
            with_offsets = with_running_total(
                written, [], ["task", "nth"], col("n_tokens"), "end", stored=True
            )
            manifest = with_offsets.selectExpr(
                "file",
                "`end` - n_tokens AS start",
                "n_documents",
                "n_tokens",
                "n_bytes",
            )
            folder.table(MANIFEST_TABLE).write(manifest, {"end_id": self.end_id})
        return files

    def _ended(self, batch: pa.RecordBatch) -> DocumentBatch:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        ids = batch["ids"].flatten().cast(pa.uint32()).to_numpy()
        if self.end_id is None:
            return DocumentBatch(batch["doc_id"], ids, lengths)
        return DocumentBatch(
            batch["doc_id"],
            np.insert(ids, np.cumsum(lengths), self.end_id),
            lengths + 1,
        )

    def _write_shard(
        self, doc_batches: Iterator[DocumentBatch], root: str, shard_index: int
    ) -> pa.RecordBatch:
        """Write from ``doc_batches`` until the shard is full or the input ends, and return the shard's metadata."""
        name = f"shards/{uuid.uuid4().hex}.tokens"
        file_system, path = resolve_file_system(f"{root}/{name}")
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(path) as file:
            shard = ShardWriter(file, self.percentile)
            for doc_batch in doc_batches:
                shard.add(*doc_batch)
                if (
                    shard.tokens + INDEX_ENTRY_OVERHEAD * shard.documents
                    >= self.tokens_per_shard
                ):
                    break
            shard.finish()
            stats = {
                "n_documents": [shard.documents],
                "n_tokens": [shard.tokens],
                "n_bytes": [file.tell()],
            }
        return pa.record_batch(
            {"file": [name], "nth": pa.array([shard_index], pa.int32()), **stats}
        )


@dataclass(frozen=True)
class TokenFiles:
    """A stored token stream. ``start`` is a token offset into it, and ``ids`` are little-endian 32-bit integers."""

    folder: Folder

    def uri(self) -> str:
        file_system, path = get_hadoop_fs_and_path(self.folder.spark, self.folder.path)
        return file_system.makeQualified(path).toUri().toASCIIString()

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start``, ``n_documents``, ``n_tokens`` and ``n_bytes``."""
        return self.folder.table(MANIFEST_TABLE).read()

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, including the end token."""

        def read_shard(shard: ShardReader, shard_offset: int) -> Iterator[dict]:
            for doc_slice in slice_by_size(np.diff(shard.bounds) + 1, IDS_PER_BATCH):
                bounds = shard.bounds[doc_slice.start : doc_slice.stop + 1]
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    **_read_span_columns(shard, shard_offset, bounds),
                }

        return self._read(
            self.manifest(),
            read_shard,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the ids in ``[start, stop)`` as rows of bounded length, reading only overlapping shards and blocks."""

        def read_shard(shard: ShardReader, shard_offset: int) -> Iterator[dict]:
            end = min(stop - shard_offset, shard.bounds[-1])
            for chunk_start in range(max(start - shard_offset, 0), end, IDS_PER_BATCH):
                yield _read_span_columns(
                    shard,
                    shard_offset,
                    np.array([chunk_start, min(chunk_start + IDS_PER_BATCH, end)]),
                )

        shards = self.manifest().filter(
            f"start < {stop} AND start + n_tokens > {start}"
        )
        return self._read(
            shards, read_shard, "start BIGINT, n_tokens BIGINT, ids BINARY"
        )

    def _read(
        self,
        shards: DataFrame,
        read_shard: Callable[[ShardReader, int], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        root = self.uri()

        @tidy
        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                file_system, path = resolve_file_system(f"{root}/{row['file']}")
                with file_system.open_input_file(path) as file:
                    yield from map(
                        pa.record_batch, read_shard(ShardReader(file), row["start"])
                    )

        n_partitions = max(
            1, min(shards.count(), get_shuffle_partitions(shards.sparkSession))
        )
        return shards.repartitionByRange(n_partitions, "start", "file").mapInArrow(
            read_partition, schema
        )


def _read_span_columns(
    shard: ShardReader, shard_offset: int, bounds: np.ndarray
) -> dict:
    ids = shard.ids(bounds[0], bounds[-1]).astype("<u4", copy=False)
    return {
        "start": shard_offset + bounds[:-1],
        "n_tokens": np.diff(bounds),
        "ids": to_binary_array(ids, bounds - bounds[0]),
    }
