"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._system.makeQualified(path).toString()

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._hadoop_path(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(relative_path):
            return []
        statuses = self._system.listStatus(self._hadoop_path(relative_path))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, src: str, dst: str) -> None:
        """Move a file or directory, creating parents as needed; raise if ``dst`` exists."""
        if self.exists(dst):
            raise FileExistsError(self.path(dst))
        parent = posixpath.dirname(dst)
        if not self.exists(parent):
            self._system.mkdirs(self._hadoop_path(parent))
        if not self._system.rename(self._hadoop_path(src), self._hadoop_path(dst)):
            raise OSError(f"could not move {self.path(src)} to {self.path(dst)}")

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._hadoop_path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small file atomically; raise if it already exists."""
        temp_path = posixpath.join(posixpath.dirname(relative_path), f"_{uuid4().hex}")
        stream = self._system.create(self._hadoop_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def _hadoop_path(self, relative_path: str) -> JavaObject:
        return self._new_path(self.path(relative_path))
