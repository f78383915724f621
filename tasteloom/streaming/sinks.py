"""Exactly-once sinks. Each call processes all available data, resuming from the checkpoint in its output folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tasteloom.session import preferring
from tasteloom.sources.keyed import UpsertTable
from tasteloom.sources.store import Folder
from tasteloom.sources.tables import stream_files

ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_until_caught_up(writer: DataStreamWriter, output: Folder) -> None:
    """Run a streaming query until all available data is processed, checkpointing under ``output``."""
    checkpointed_writer = writer.option(
        "checkpointLocation", (output / "progress").path
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def preaggregate_stream(
    stream_df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame], output: Folder
) -> DataFrame:
    """Apply ``aggregate_fn`` to each available micro-batch and stream the results as input for a stateful operator.

    A stateful stream can neither split a skewed join key nor pre-aggregate it before the state update. A batch can.
    """
    staging_folder = output / "batches"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not staging_folder.holds(name := f"batch-{batch_id}"):
            staging_folder.publish(name, aggregate_fn(batch_df))

    run_until_caught_up(stream_df.writeStream.foreachBatch(write_batch), output)
    schema = aggregate_fn(output.spark.createDataFrame([], stream_df.schema)).schema
    return stream_files(output.spark, staging_folder.path, "batch-*", schema)


def upsert_aggregates(
    aggregates_df: DataFrame, target: UpsertTable, output: Folder
) -> DataFrame:
    """Upsert the rows updated by a stateful stream into ``target`` and return the table's contents."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if target.holds_batch(batch_id):
            # A replayed batch must still be evaluated, because that is what commits the stream's state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            target.upsert(updates_df, batch_id)

    with preferring(output.spark, ROCKSDB_STATE_STORE_CONFIG):
        run_until_caught_up(
            aggregates_df.writeStream.outputMode("update").foreachBatch(write_batch),
            output,
        )
    return target.read()


def upsert_batches(
    stream_df: DataFrame,
    compute_updates: Callable[[DataFrame], DataFrame],
    target: UpsertTable,
    output: Folder,
) -> DataFrame:
    """Upsert the result of ``compute_updates`` for each micro-batch into ``target`` and return the table's contents.

    The target table is the only state. Unlike in a stateful stream, each micro-batch runs with adaptive query
    execution, so its joins split skewed keys.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not target.holds_batch(batch_id):
            target.upsert(compute_updates(batch_df), batch_id)

    run_until_caught_up(stream_df.writeStream.foreachBatch(write_batch), output)
    return target.read()


def append_or_quarantine(stream_df: DataFrame, output: Folder, name: str) -> DataFrame:
    """Append a stream to ``name/outcome=accepted``, or ``outcome=quarantined`` where it has a ``reason``.

    Both parts of a batch are committed together. Returns all rows accepted so far.
    """
    path = (output / name).path
    labeled_df = stream_df.withColumn(
        "outcome", expr("IF(reason IS NULL, 'accepted', 'quarantined')")
    )
    run_until_caught_up(
        labeled_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path),
        output,
    )
    stored_df = output.spark.read.schema(labeled_df.schema).parquet(path)
    return stored_df.filter("outcome = 'accepted'").drop("outcome", "reason")
