"""Basic file operations for any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from hashlib import sha256

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob, or an empty list if the directory is missing."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a small file, failing if it exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(content)

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def signature(self, paths: Iterable[str]) -> str:
        """Return a short hash of the path, size and mtime of every file at or under ``paths``."""
        file_stats = sorted(entry for path in paths for entry in self._walk(path))
        return sha256(repr(file_stats).encode()).hexdigest()[:16]

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, or into it if it is an existing directory."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _walk(self, path: str) -> Iterator[tuple[str, int, int]]:
        for status in self._files.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if status.isDirectory():
                yield from self._walk(entry_path)
            else:
                yield entry_path, status.getLen(), status.getModificationTime()
