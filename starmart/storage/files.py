"""Directory listings and small status files on any file system that Spark can write to."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API with the session's config."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory rather than a file or glob."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._fs.exists(self._path_class(self._path, name))

    def child_names(self) -> list[str]:
        """Return the names of this directory's children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def holds_data(self) -> bool:
        """Return whether the path contains anything besides the hidden files that Spark ignores."""
        return any(not name.startswith(("_", ".")) for name in self.child_names())

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this directory, which must not exist, and register it for deletion on exit.

        Returns a cleanup function that deletes it earlier.
        """
        if self.exists():
            raise FileExistsError(self.qualified())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

        return cleanup

    def move_to(self, path: str) -> None:
        """Rename to ``path``, which must not already exist."""
        target = self._path_class(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"cannot move {self.qualified()} to {path}")

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(content.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class Journal:
    """Durable job state stored as numbered JSON files, with the current state in the latest one.

    Entries are committed atomically by renaming a temporary file. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        seq_no = self._last_number()
        return (
            json.loads(Location(self._spark, self._file(seq_no)).read_text())
            if seq_no
            else {}
        )

    def record(self, **entry: Any) -> None:
        """Append ``entry`` to the journal."""
        temp_file = Location(self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft")
        temp_file.write_text(json.dumps(entry))
        temp_file.move_to(self._file(self._last_number() + 1))

    def _last_number(self) -> int:
        """Find the latest sequence number by binary search.

        The numbers are contiguous, and a streaming job writes too many entries to list.
        """
        directory = Location(self._spark, self._folder)

        def is_missing(seq_no: int) -> bool:
            return not directory.holds(self._name(seq_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _file(self, seq_no: int) -> str:
        return f"{self._folder}/{self._name(seq_no)}"

    @staticmethod
    def _name(seq_no: int) -> str:
        return f"{seq_no:08d}.json"
