"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, resolved the same way Spark resolves paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def remove(self, folder: str) -> None:
        self._fs.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)
