"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._new_path(self / name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, in sorted order."""
        return [
            self._name(status)
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if there is no match."""
        matches = self._files.globStatus(self._path(pattern))
        return self._name(matches[len(matches) - 1]) if matches else None

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(self / "")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a small file atomically by renaming a temporary file. Return False if the target already exists."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid4().hex}.pending")
        if self._files.exists(target_path):
            return False
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.rename(temp_path, target_path)

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the Spark application exits, and return its location."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return self / name

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the location of a new subdirectory that is deleted when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(name))
        try:
            yield self / name
        finally:
            self._files.delete(self._path(name), True)
