"""Directory and small-file operations on any Hadoop-compatible file system.

Output is written to a hidden staging directory and then renamed into place, so readers never see
partial results. Output from earlier runs is never deleted: it is archived in a subdirectory whose
leading underscore hides it from Spark's readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

REPLACED_MARKER = "_replaced"


class StoragePath:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str | PathLike | StoragePath):
        if not path:
            raise ValueError("the path is not set")
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def partitions(self, column: str) -> dict[str, StoragePath]:
        """Return the Hive-style partition directories for ``column``, keyed by partition value."""
        prefix = f"{column}="
        names = [name for name in self.names() if name.startswith(prefix)]
        return {name.removeprefix(prefix): self / name for name in names}

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: StoragePath) -> None:
        """Rename to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def set_aside(self, name: str, archive_dir: str = REPLACED_MARKER) -> None:
        """Archive the entry ``name``, if it exists, in the hidden subdirectory ``archive_dir``."""
        entry = self / name
        if entry.exists():
            entry.move_to(
                self / f"{archive_dir}/{name}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )

    def publish(self, staged_path: StoragePath, name: str) -> None:
        """Move ``staged_path`` into this directory as ``name``, archiving any existing entry."""
        self.set_aside(name)
        staged_path.move_to(self / name)

    def publish_partitions(
        self, staged_path: StoragePath, column: str, covered: Iterable[object]
    ) -> None:
        """Publish the partitions in ``staged_path`` and archive the remaining ``covered`` ones.

        Partitions that are neither staged nor listed in ``covered`` are left unchanged.
        """
        partitions = staged_path.partitions(column)
        for value in {str(value) for value in covered} - partitions.keys():
            self.set_aside(f"{column}={value}")
        for value, partition in partitions.items():
            self.publish(partition, f"{column}={value}")

    @contextmanager
    def staging(self) -> Iterator[StoragePath]:
        """Yield a new hidden staging directory, and delete it and any unpublished files on exit."""
        staging_dir = UniqueFolder(self, "_staging")
        try:
            yield staging_dir
        finally:
            staging_dir.discard()


class UniqueFolder(StoragePath):
    """A directory with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, parent: StoragePath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        self._files.delete(self._path, True)
