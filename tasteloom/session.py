"""Helpers for Spark session configuration, checkpointing and parallelism."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
MAX_CONCURRENT_JOBS = 5
MIN_BLOCKS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SQL_DEFAULTS = {
    # Use a low skew factor: Spark measures partitions in compressed bytes, and the rows of a hot key compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.25",
    # Allow the limit of 1023 rows per member to be pushed down before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
}

# In local mode tables are small, but vector and tree operations are often CPU-intensive per byte.
# Split partitions at a much lower threshold than the default, and coalesce small ones less aggressively.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


class _ActiveJobCounter:
    """A lock and a count of active jobs per SparkSession or SparkContext. Pickles as an empty counter."""

    def __init__(self) -> None:
        self.lock, self.jobs = threading.Lock(), Counter()

    def __reduce__(self) -> tuple:
        return _ActiveJobCounter, ()


_RELEASING_JOBS = _ActiveJobCounter()
_SHARING_JOBS = _ActiveJobCounter()
_FILLING_JOBS = _ActiveJobCounter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tasteloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_default_configs(spark, SQL_DEFAULTS)
    if _is_local(spark):
        set_default_configs(
            spark,
            {
                **LOCAL_DEFAULTS,
                "spark.sql.shuffle.partitions": str(get_total_cores(spark)),
            },
        )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, because
    files on one machine would be lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tasteloom-"))
    return sc.getCheckpointDir()


def set_default_configs(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Set SQL configs without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``set_default_configs`` temporarily, for jobs started inside the ``with`` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    set_default_configs(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the ``with`` block finishes.

    Otherwise shuffle files remain until the driver runs garbage collection, and accumulate in multi-step jobs.
    A value explicitly set on the session is not overridden.
    """
    with _RELEASING_JOBS.lock:
        if (
            manages_config := spark in _RELEASING_JOBS.jobs
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _RELEASING_JOBS.jobs[spark] += 1
    try:
        yield
    finally:
        if manages_config:
            with _RELEASING_JOBS.lock:
                _RELEASING_JOBS.jobs[spark] -= 1
                if not _RELEASING_JOBS.jobs[spark]:
                    del _RELEASING_JOBS.jobs[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides from ``settings``, which are isolated from concurrent jobs."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tasteloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back, so they survive executor loss.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    """
    return _write_and_read_back(
        rows, new_temp_path(rows.sparkSession), rows.sparkSession
    )


def _write_and_read_back(
    rows: DataFrame, path: str, reader_session: SparkSession
) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return reader_session.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits.

    The tables are read back with ``spark``, regardless of which session wrote them.
    """
    temp_dir = new_temp_path(spark)
    try:
        yield lambda rows: _write_and_read_back(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", spark
        )
    finally:
        fs, path = get_hadoop_fs_and_path(spark, temp_dir)
        fs.delete(path, True)


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no file system API of its own."""
    hadoop_path = getattr(spark._jvm, HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Skipping Parquet encoding makes this faster than ``materialize`` for vectors read in full."""
    ensure_checkpoint_dir(rows.sparkSession)
    with releasing_shuffles(rows.sparkSession):
        # A DataFrame captures the shuffle cleanup config at creation, so create a new one with select("*").
        return rows.select("*").checkpoint()


def delete_checkpoint(rows: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``checkpoint``. It must not be read afterwards."""
    fs, path = get_hadoop_fs_and_path(
        rows.sparkSession, rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    fs.delete(path, True)


@contextmanager
def scratch_checkpoints() -> Iterator[Store]:
    """Yield a function like ``checkpoint`` whose files are deleted when the ``with`` block exits."""
    checkpoints: list[DataFrame] = []

    def checkpoint_and_track(rows: DataFrame) -> DataFrame:
        checkpoints.append(checkpointed_df := checkpoint(rows))
        return checkpointed_df

    try:
        yield checkpoint_and_track
    finally:
        for rows in checkpoints:
            delete_checkpoint(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for a large shuffle, with at least one per core."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def sharing_cores(spark: SparkSession) -> Iterator[None]:
    """Register the ``with`` block as a loop of short jobs, so ``get_tasks_per_loop`` gives it a share of the cores."""
    with _SHARING_JOBS.lock:
        _SHARING_JOBS.jobs += Counter([spark.sparkContext])
    try:
        yield
    finally:
        with _SHARING_JOBS.lock:
            _SHARING_JOBS.jobs -= Counter([spark.sparkContext])


def get_tasks_per_loop(spark: SparkSession) -> int:
    """Return the task count for one loop: its share of the cores, oversubscribed 1.5x to use other loops' idle time."""
    active_loops = max(1, _SHARING_JOBS.jobs[spark.sparkContext])
    return math.ceil(get_total_cores(spark) * min(1, 1.5 / active_loops))


@contextmanager
def taking_turns() -> Iterator[None]:
    """Hold an exclusive lock for the ``with`` block. Use for disk-heavy work that saturates the cluster on its own."""
    with _FILLING_JOBS.lock:
        yield


def choose_block_count(rows: int, min_block_size: int, max_block_size: int) -> int:
    """Return the number of blocks to split ``rows`` into: at least ``MIN_BLOCKS`` if the block size limits allow.

    The count is independent of cluster size, so a given seed produces the same model on any cluster.
    """
    max_blocks = rows // min_block_size
    return max(
        1,
        math.ceil(rows / max_block_size),
        min(max_blocks, MIN_BLOCKS),
        math.isqrt(max_blocks),
    )


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer input files than cores. Use before compute-heavy steps."""
    num_cores = get_total_cores(rows.sparkSession)
    return rows.repartition(num_cores) if len(rows.inputFiles()) < num_cores else rows


def run_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run the independent Spark jobs of ``work(item)`` concurrently and return the results in input order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
