"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. `uri` is its fully qualified URI, as Spark formats it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = (
            self._system.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path `name`."""
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths matching the relative glob `pattern`."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._child(pattern)) or ()
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._system.getContentSummary(self._hadoop_path(self.uri)).getLength()

    def read_last(self, pattern: str) -> bytes | None:
        """Read the last file in sort order that matches `pattern`, or return None. Intended for small files."""
        statuses = self._system.globStatus(self._child(pattern))
        if not statuses:
            return None
        with closing(
            self._system.open(statuses[len(statuses) - 1].getPath())
        ) as stream:
            return bytes(stream.readAllBytes())

    def write_new(self, name: str, content: bytes) -> bool:
        """Atomically create a small file at `name`. Returns False if the path already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        target_path = self._child(name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory, yield its URI, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._child(name))
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path for Python tasks. Local files are memory-mapped."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
