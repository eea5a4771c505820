"""Small-file operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

import posixpath
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system that contains ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._statuses(pattern)]

    def greatest_number(self, folder: str, suffix: str) -> int:
        """Return the highest number among a folder's ``<zero-padded number><suffix>`` files, or 0 if there are none."""
        statuses = self._statuses(f"{folder}/[0-9]*{suffix}")
        return (
            int(statuses[len(statuses) - 1].getPath().getName().removesuffix(suffix))
            if statuses
            else 0
        )

    def _statuses(self, pattern: str) -> Sequence:
        """Return the file statuses that match a glob pattern. Hadoop sorts them by path."""
        return self._system.globStatus(self._path(pattern)) or ()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove_folder(self, path: str) -> None:
        self._system.delete(self._path(path), True)
