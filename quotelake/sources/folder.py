"""Control-file operations through the Hadoop FileSystem API, using the same credentials as Spark's own I/O."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# URIs of the folders this process has allocated for its own writes.
_owned_folders: set[str] = set()


class Folder:
    """A folder identified by path or URI. Handles only metadata and small marker files, never table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(location)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._location.toString()

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or authority."""
        return self._location.toUri().getPath()

    def exists(self) -> bool:
        """Return whether the folder exists. Storage errors propagate instead of being treated as a missing folder."""
        return self._files.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if there is no match."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def create_own_child(self) -> str:
        """Generate a unique subfolder name, register it as owned by this process and return it."""
        name = uuid.uuid4().hex
        _owned_folders.add(self._child(name).toString())
        return name

    def remove_if_own(self) -> bool:
        """Delete the folder if it or its parent came from :meth:`create_own_child`; return whether it was deleted."""
        is_owned = not _owned_folders.isdisjoint(
            (self.uri, self._location.getParent().toString())
        )
        return is_owned and self._files.delete(self._location, True)

    def create_child_until_exit(self) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its URI."""
        child = self._create_unique_child()
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield the URI of a new, uniquely named subfolder that is deleted when the ``with`` block exits."""
        child = self._create_unique_child()
        try:
            yield child.toString()
        finally:
            self._files.delete(child, True)

    def _create_unique_child(self) -> JavaObject:
        child = self._child(f"quotelake-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        return child

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._location, name)

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._child(pattern)) or []
