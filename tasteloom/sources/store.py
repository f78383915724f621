"""Storage for job output: folders of versioned Parquet tables on any Hadoop file system.

Data is never overwritten. Each write goes to a new ``version=N`` folder, which is committed only once its
``_commit.json`` exists, so an interrupted job leaves the last committed version readable. Only ``CheckpointTable``
deletes data, and only outdated versions written by the same instance.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tasteloom.session import get_hadoop_fs_and_path, new_temp_path, releasing_shuffles

COMMIT_FILE = "_commit.json"
SETTINGS_FILE = "settings.json"
VERSION_PREFIX = "version="
RETAINED_CHECKPOINTS = 3
# For tables of long string ids or vectors, which compress poorly with the default codec.
HIGH_COMPRESSION_CODEC = "zstd"

CommitMetadata = dict | Callable[[DataFrame], dict]


@dataclass(frozen=True)
class Folder:
    """A folder of tables and small JSON documents. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self / name)

    def names(self) -> list[str]:
        """List the folder's entries, or return an empty list if it does not exist."""
        fs, path = self._locate()
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def holds(self, name: str) -> bool:
        fs, path = (self / name)._locate()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def publish(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` as Parquet to a temporary folder, then rename it to ``name`` once complete."""
        temp_folder = self / f"_draft-{uuid.uuid4().hex}"
        rows.write.parquet(temp_folder.path)
        temp_folder._rename(self / name)

    def read_json(self, name: str) -> dict:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: dict) -> None:
        """Atomically write a single-line JSON document. Fails if ``name`` already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        fs, path = temp_file._locate()
        stream = fs.create(path, False)
        try:
            stream.write(f"{json.dumps(document)}\n".encode())
        finally:
            stream.close()
        temp_file._rename(self / name)

    def pin_settings(self, settings: dict) -> None:
        """Persist a run's settings, or raise if resuming a run that was started with different settings."""
        if not self.holds(SETTINGS_FILE):
            self.write_json(SETTINGS_FILE, settings)
        elif (saved_settings := self.read_json(SETTINGS_FILE)) != json.loads(
            json.dumps(settings)
        ):
            raise ValueError(
                f"{self.path} holds a run with other settings: {saved_settings}"
            )

    def _rename(self, target: Folder) -> None:
        (fs, source_path), (_, target_path) = self._locate(), target._locate()
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(target.path)

    def _locate(self):
        return get_hadoop_fs_and_path(self.spark, self.path)


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table stored as numbered, immutable versions. Concurrent writers are not supported."""

    folder: Folder

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [
            number
            for number in self._begun()
            if self._version(number).holds(COMMIT_FILE)
        ]

    def latest(self) -> int | None:
        return next(
            (n for n in reversed(self._begun()) if self._version(n).holds(COMMIT_FILE)),
            None,
        )

    def exists(self) -> bool:
        return self.latest() is not None

    def read(
        self, version: int | None = None, partitions: Sequence[str] = ()
    ) -> DataFrame:
        """Read a version using the schema it was written with. Defaults to the latest committed version.

        If ``partitions`` is given, only those partition folders are listed and read.
        """
        version_folder = self._version(version)
        schema = StructType.fromJson(version_folder.read_json(COMMIT_FILE)["schema"])
        paths = [(version_folder / name).path for name in partitions] or [
            version_folder.path
        ]
        return (
            version_folder.spark.read.schema(schema)
            .option("basePath", version_folder.path)
            .parquet(*paths)
        )

    def notes(self, version: int | None = None) -> dict:
        """Return a version's commit metadata."""
        return self._version(version).read_json(COMMIT_FILE)["notes"]

    def location(self) -> str:
        """Return the fully qualified path of the latest committed version."""
        return self._version(None).qualified()

    def write(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        check_types: bool = False,
        partition_by: str | None = None,
        save: Callable[[DataFrame, str], None] | None = None,
    ) -> DataFrame:
        """Write ``rows`` as the next version and return a DataFrame that reads the written files.

        ``metadata`` may be a function of that DataFrame. It runs before the commit, so it can raise to keep
        an invalid version from becoming visible. ``check_types`` likewise aborts the commit if the files'
        schema differs from that of ``rows``. ``save`` overrides the default Parquet writer.
        """
        version_folder = self._version(max(self._begun(), default=0) + 1)
        with releasing_shuffles(rows.sparkSession):
            if save:
                save(rows, version_folder.qualified())
            else:
                rows.write.parquet(version_folder.path, partitionBy=partition_by)
        written_df = version_folder.spark.read.schema(rows.schema).parquet(
            version_folder.path
        )
        if (
            check_types
            and (
                actual_dtypes := version_folder.spark.read.parquet(
                    version_folder.path
                ).dtypes
            )
            != rows.dtypes
        ):
            raise RuntimeError(
                f"{version_folder.path} reads back as {actual_dtypes}, not {rows.dtypes}"
            )
        resolved_metadata = metadata(written_df) if callable(metadata) else metadata
        version_folder.write_json(
            COMMIT_FILE,
            {"schema": rows.schema.jsonValue(), "notes": resolved_metadata or {}},
        )
        return written_df

    def write_once(
        self, build: Callable[[], DataFrame], metadata: dict | None = None
    ) -> DataFrame:
        """Reuse the latest version if it exists and matches any given ``metadata``; otherwise build and write one."""
        is_up_to_date = self.exists() and (metadata is None or self.notes() == metadata)
        return self.read() if is_up_to_date else self.write(build(), metadata)

    def _begun(self) -> list[int]:
        """Return all version numbers, committed or not. The listing is cached, as streaming tables have thousands."""
        versions = self._listed
        while self.folder.holds(f"{VERSION_PREFIX}{max(versions, default=0) + 1}"):
            versions.append(max(versions, default=0) + 1)
        return versions

    @cached_property
    def _listed(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(VERSION_PREFIX))
            for name in names
            if name.startswith(VERSION_PREFIX)
        )

    def _version(self, number: int | None) -> Folder:
        number = number or self.latest()
        if number is None:
            raise FileNotFoundError(f"{self.folder.path} holds no complete version")
        return self.folder / f"{VERSION_PREFIX}{number}"


@dataclass(frozen=True)
class CheckpointTable(VersionedTable):
    """Checkpoints of a training run, which resumes from the latest one. Storage stays bounded however long it runs."""

    _made: list[Folder] = field(default_factory=list, init=False, compare=False)

    def advance(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        save: Callable[[DataFrame, str], None] | None = None,
    ) -> DataFrame:
        """Like ``write``, but retain only the last ``RETAINED_CHECKPOINTS`` versions written by this instance."""
        written_df = self.write(rows, metadata, save=save)
        self._made.append(self._version(None))
        while len(self._made) > RETAINED_CHECKPOINTS:
            expired_version = self._made.pop(0)
            # Delete the commit file first, so that a partially deleted version is never treated as committed.
            for target in (expired_version / COMMIT_FILE, expired_version):
                fs, path = get_hadoop_fs_and_path(target.spark, target.path)
                fs.delete(path, True)
        return written_df


def save_densely(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a new temporary folder on shared cluster storage."""
    return Folder(spark, str(path) if path else new_temp_path(spark))
