"""File operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def list_names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names matching a glob pattern; empty if the directory is missing."""
        return [
            status.getPath().getName() for status in self._entries(directory, pattern)
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        directory, _, name = path.rpartition("/")
        temp_path = self._path(f"{directory}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_temporary_dir(self, path: str) -> None:
        """Create a directory that is deleted when the JVM exits; fail if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def release_temporary_dir(self, path: str) -> None:
        """Delete a directory created by ``make_temporary_dir`` early. No-op for other paths."""
        if self._fs.cancelDeleteOnExit(self._path(path)):
            self._fs.delete(self._path(path), True)

    def _entries(self, directory: str, pattern: str) -> Sequence[JavaObject]:
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
        return self._fs.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []
