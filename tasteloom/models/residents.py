"""Co-partitioned blocks that cache their examples and user vectors on the executors for the duration of a fit.

When each user belongs to a single block, only movie vectors need to be shuffled. All data is stored as serialized Arrow
batches in pair RDDs that share a partitioner, so their union needs no shuffle. Lost partitions are recomputed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from tasteloom.models.blocks import VECTOR_KEY, freeze_worker_gc
from tasteloom.session import get_hadoop_fs_and_path, ensure_checkpoint_dir
from tasteloom.sources.store import HIGH_COMPRESSION_CODEC

ROWS_PER_MESSAGE = 20_000
SERIALIZATION_BUFFER_BYTES = 32 << 20
STEPS_PER_CHECKPOINT = 48
ALL_BLOCKS = -1
VECTOR_SCHEMA = "side STRING, id BIGINT, vec ARRAY<DOUBLE>, loss DOUBLE"
VECTOR_ARROW_SCHEMA = pa.schema(
    {
        "side": pa.string(),
        "id": pa.int64(),
        "vec": pa.list_(pa.float64()),
        "loss": pa.float64(),
    }
)

# Maps the (examples, vectors) of each block in a task to (kind, block, table) outputs.
TaskFunction = Callable[
    [Iterator[tuple[pa.Table, pa.Table]]], Iterator[tuple[str, int, pa.Table]]
]


class CoPartitionedBlocks:
    """Training state stored as ``(task, (kind, block, bytes))`` messages, where ``task`` is ``block % num_tasks``.

    ``examples`` must have a ``block`` column but need not be partitioned by it. ``user_block_expr`` is a SQL expression
    mapping a user ``id`` to its block. User vectors are initialized by the first call to ``movies`` and then come from
    the previous step's ``user`` messages. That step's ``sent`` messages can be forwarded with ``passed_on``.
    """

    def __init__(
        self, examples: DataFrame, blocks: int, num_tasks: int, user_block_expr: str
    ):
        self.spark = examples.sparkSession
        self.blocks = blocks
        self.tasks = num_tasks
        self.home = user_block_expr
        self.no_examples = to_arrow_schema(examples.schema).empty_table()
        self.examples = self._dealt(
            _serialize_blocks(examples, "examples", HIGH_COMPRESSION_CODEC),
            HIGH_COMPRESSION_CODEC,
        )
        self.examples.persist(StorageLevel.MEMORY_AND_DISK)
        self.state = None
        self.steps = 0
        self.checkpoint = None

    def movies(self, vectors: DataFrame, block: Column | None = None) -> RDD:
        """Route the movie vectors to their ``block``, or by default replicate them once per task for all its blocks."""
        vectors = vectors.select(*VECTOR_KEY, "vec", lit(0.0).alias("loss"))
        if self.state is None:
            users = vectors.where("side = 'user'").withColumn("block", expr(self.home))
            self.state = self._dealt(_serialize_blocks(users, "user"))
        routed = vectors.where("side = 'movie'").withColumn(
            "block", lit(ALL_BLOCKS) if block is None else block
        )
        return self._dealt(_serialize_blocks(routed, "movie"))

    def passed_on(self) -> RDD:
        """Route the movie vectors sent by the previous step to their destination blocks."""
        return self._dealt(
            self.state.values()
            .filter(lambda msg: msg[0] == "sent")
            .map(lambda msg: ("movie", *msg[1:]))
        )

    def step(self, movies: RDD, work: TaskFunction) -> None:
        """Apply ``work`` to each block's examples, users and ``movies``, and replace the state with the result."""
        state = self.visit(movies, work).persist(StorageLevel.MEMORY_AND_DISK)
        self.steps += 1
        if should_checkpoint := self.steps % STEPS_PER_CHECKPOINT == 0:
            ensure_checkpoint_dir(self.spark)
            state.checkpoint()
        previous_state, self.state = self.state, state
        try:
            state.count()
        finally:
            previous_state.unpersist()
        if should_checkpoint:
            self._remove_checkpoint()
            self.checkpoint = state.getCheckpointFile()

    def visit(self, movies: RDD, work: TaskFunction) -> RDD:
        """Return the messages produced by ``work`` without updating the state."""
        blocks = self.blocks
        num_tasks = self.tasks
        empty_examples = self.no_examples

        def load_blocks(
            task: int, payloads_by_key: dict
        ) -> Iterator[tuple[pa.Table, pa.Table]]:
            for block in range(task, blocks, num_tasks):
                payloads = (
                    payloads_by_key.pop(("user", block), [])
                    + payloads_by_key.pop(("movie", block), [])
                    + payloads_by_key["movie", ALL_BLOCKS]
                )
                if payloads:
                    vectors = pa.concat_tables(
                        _deserialize_table(packed)
                        .select(VECTOR_ARROW_SCHEMA.names)
                        .cast(VECTOR_ARROW_SCHEMA)
                        for packed in payloads
                    )
                    vectors = vectors.append_column(
                        "block", [np.full(len(vectors), block, np.int32)]
                    )
                    replica_idx = pc.if_else(
                        pc.equal(vectors["side"], "user"), 0, block
                    )
                    examples = [
                        _deserialize_table(packed)
                        for packed in payloads_by_key.pop(("examples", block), [])
                    ]
                    yield pa.concat_tables(
                        examples or [empty_examples]
                    ), vectors.append_column("copy", replica_idx)

        def process_partition(messages: Iterable[tuple]) -> Iterator[tuple]:
            freeze_worker_gc()
            for task, payloads_by_key in _group_by_task(messages).items():
                for kind, block, table in work(load_blocks(task, payloads_by_key)):
                    yield from (
                        (task, (kind, block, packed))
                        for packed in _serialize_table(table)
                    )

        combined = self.spark.sparkContext.union([self.examples, self.state, movies])
        return combined.mapPartitions(process_partition, preservesPartitioning=True)

    def rows(self, messages: RDD, kinds: list[str], schema: str) -> DataFrame:
        """Deserialize the ``messages`` of the given ``kinds`` into a DataFrame without a shuffle."""

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for packed in (packed for batch in batches for packed in batch["packed"]):
                yield from _deserialize_table(packed.as_buffer()).to_batches()

        payloads = (
            messages.values()
            .filter(lambda msg: msg[0] in kinds)
            .map(lambda msg: msg[2:])
        )
        return self.spark.createDataFrame(payloads, "packed BINARY").mapInArrow(
            deserialize, schema
        )

    def close(self) -> None:
        for rdd in (self.examples, self.state):
            if rdd is not None:
                rdd.unpersist()
        self._remove_checkpoint()

    def _dealt(self, messages: RDD, codec: str | None = None) -> RDD:
        num_tasks = self.tasks

        def key_by_task(msg: tuple) -> list[tuple]:
            return [
                (task, msg)
                for task in (
                    range(num_tasks) if msg[1] == ALL_BLOCKS else [msg[1] % num_tasks]
                )
            ]

        def compact_messages(incoming: Iterable[tuple]) -> Iterator[tuple]:
            """Merge small messages from many senders into a few large ones, which deserialize faster."""
            for task, payloads_by_key in _group_by_task(incoming).items():
                for (kind, block), payloads in payloads_by_key.items():
                    table = pa.concat_tables(
                        map(_deserialize_table, payloads)
                    ).combine_chunks()
                    yield from (
                        (task, (kind, block, packed))
                        for packed in _serialize_table(table, codec)
                    )

        return (
            messages.flatMap(key_by_task)
            .partitionBy(num_tasks, int)
            .mapPartitions(compact_messages, preservesPartitioning=True)
        )

    def _remove_checkpoint(self) -> None:
        if self.checkpoint:
            fs, path = get_hadoop_fs_and_path(self.spark, self.checkpoint)
            fs.delete(path, True)


def _serialize_blocks(df: DataFrame, kind: str, codec: str | None = None) -> RDD:
    """Serialize a DataFrame with a ``block`` column into an RDD of ``(kind, block, bytes)``."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (
            coalesced.sort_by("block").combine_chunks()
            for coalesced in _coalesce_batches(batches)
        ):
            for block, start, count in zip(
                *np.unique(table["block"], return_index=True, return_counts=True)
            ):
                for packed in _serialize_table(table.slice(start, count), codec):
                    yield pa.record_batch(
                        {"block": np.int32([block]), "packed": [packed]}
                    )

    return df.mapInArrow(serialize, "block INT, packed BINARY").rdd.map(
        lambda row: (kind, row.block, bytes(row.packed))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= SERIALIZATION_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_by_task(
    messages: Iterable[tuple],
) -> dict[int, dict[tuple[str, int], list[bytes]]]:
    by_task = defaultdict(lambda: defaultdict(list))
    for task, (kind, block, packed) in messages:
        by_task[task][kind, block].append(packed)
    return by_task


def _serialize_table(table: pa.Table, codec: str | None = None) -> Iterator[bytes]:
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    for batch in table.to_batches(ROWS_PER_MESSAGE):
        if len(batch):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield sink.getvalue().to_pybytes()


def _deserialize_table(packed: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
