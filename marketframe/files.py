"""File system utilities for any storage that Spark can access."""

from collections.abc import Container, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_claimed_paths: dict[str, set[str]] = {}


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def read_last(self, pattern: str) -> str | None:
        """Read the last file, by name, that matches a glob. Return None if there is no match."""
        return next(self.read_backwards(pattern), None)

    def read_backwards(self, pattern: str) -> Iterator[str]:
        """Yield the contents of the files that match a glob, in descending name order."""
        statuses = self._glob(pattern)
        for index in reversed(range(len(statuses))):
            stream = self._fs.open(statuses[index].getPath())
            try:
                text = bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
            yield text

    def claim_child(self) -> str:
        """Reserve a unique child path and register it for cleanup by `remove_claimed`."""
        child = f"{self.path}/{uuid4().hex}"
        _claimed_paths.setdefault(self.path, set()).add(child)
        return child

    def claimed(self) -> set[str]:
        return set(_claimed_paths.get(self.path, ()))

    def remove_claimed(self, but: Container[str]) -> None:
        """Delete only the child paths reserved by this application, except those in `but`."""
        for child in self.claimed():
            if child not in but:
                self._fs.delete(self._path_of(child), True)
                _claimed_paths[self.path].discard(child)

    def write_new(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def child_until_exit(self, prefix: str) -> str:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a unique temporary subdirectory that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
