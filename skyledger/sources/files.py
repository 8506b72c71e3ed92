"""File operations that Spark's API does not expose, for any Hadoop-compatible file system."""

import itertools
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_CONCURRENT_CALLS = 16


class Folder:
    """An append-only directory on a Hadoop file system. No method deletes or overwrites a file."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified absolute path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether anything exists at this path, which may be a glob pattern."""
        return bool(self._fs.globStatus(self._hadoop_path(self.path)))

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called `name` exists."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_name = self.draft_name()
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to, and rename it to `name` on success."""
        temp_name = self.draft_name()
        yield f"{self.path}/{temp_name}"
        self.publish(temp_name, name)

    def draft_name(self) -> str:
        """Return a unique temporary name that Spark's readers ignore."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, temp_name: str, name: str) -> None:
        """Rename `temp_name` to `name`, or raise `FileExistsError` if `name` already exists."""
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def date_in_order(self, names: Sequence[str], last_mtime: int) -> bool:
        """Set file mtimes one second apart, ending at `last_mtime`. Return False if unsupported."""

        def set_mtime(name: str, epoch_seconds: int) -> None:
            self._fs.setTimes(self._child(name), epoch_seconds * 1000, -1)

        set_mtime(names[0], 1)
        if self._fs.getFileStatus(self._child(names[0])).getModificationTime() != 1000:
            return False
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            list(
                pool.map(set_mtime, names, itertools.count(last_mtime - len(names) + 1))
            )
        return True

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
