"""File system access and memory management for Python workers, which share their host's memory with a JVM."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem

ArrowBatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# By default, an Arrow batch of text can take 64 MB in the JVM's buffers and another 64 MB in the Python worker.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2000k"}


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators back to the operating system."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def tidy(task: ArrowBatchFunction) -> ArrowBatchFunction:
    """Wrap ``task`` to release unused memory when it finishes, since Spark keeps idle workers for later stages."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper
