"""File system operations that jobs need besides reading and writing DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories owned by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


class Location:
    """A path on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        if not str(path):
            raise ValueError("a path must not be empty")
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Location":
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} does not name an entry of {self.path}")
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return sorted(self._entries())

    def has_entry(self, prefix: str) -> bool:
        """Return whether any entry name in this directory starts with ``prefix``."""
        return any(name.startswith(prefix) for name in self._entries())

    def _entries(self) -> Iterator[str]:
        if self.exists():
            for status in self._file_system.listStatus(self._hadoop_path):
                yield status.getPath().getName()

    def mark(self) -> bool:
        """Create an empty marker file and return whether it was newly created.

        A marker stores all its information in its name, so it cannot be partially written.
        """
        return self._file_system.createNewFile(self._hadoop_path)

    def unused_subfolder(self, prefix: str = "") -> "Location":
        """Return a unique subdirectory path and register it as owned by this process, without creating it."""
        subdir = self / f"{prefix}{uuid4().hex}"
        _own_folders.add(subdir.path)
        return subdir

    def is_own(self) -> bool:
        """Return whether this path is, or is inside, a directory owned by this process."""
        parts = self.path.split("/")
        return ".." not in parts and any(
            "/".join(parts[:depth]) in _own_folders
            for depth in range(1, len(parts) + 1)
        )

    def remove(self) -> None:
        """Recursively delete this directory, which must be owned by this process."""
        if self.path not in _own_folders and not self.is_own():
            raise PermissionError(f"{self.path} was not made by this process")
        self._file_system.delete(self._hadoop_path, True)
        _own_folders.discard(self.path)

    @contextmanager
    def new_subfolder(self, prefix: str = "") -> Iterator["Location"]:
        """Create a unique temporary subdirectory and delete it if the block exits without an error."""
        subdir = self.unused_subfolder(prefix)
        subdir.make_folder()
        yield subdir
        subdir.remove()
