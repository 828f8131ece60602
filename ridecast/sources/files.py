"""Directory operations on any Hadoop-compatible file system. These helpers never handle row data."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on the local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and host."""
        return self._file_system.makeQualified(self._location).toString()

    def encoded_uri(self) -> str:
        """Return the percent-encoded URI, as expected by other libraries."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path, without the scheme or host."""
        return self._file_system.makeQualified(self._location).toUri().getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._location).isFile()

    def version(self) -> str:
        """Return a fingerprint of the file's size and modification time, used to detect replacement."""
        status = self._file_system.getFileStatus(self._location)
        return f"{status.getLen()}_{status.getModificationTime()}"

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._file_system.getContentSummary(self._location).getLength()

    def matches_any(self, pattern: str) -> bool:
        """Return whether a glob pattern matches any path on this directory's file system."""
        return bool(self._file_system.globStatus(Folder(self.spark, pattern)._location))

    def touch(self, name: str) -> None:
        """Create an empty marker file in the directory if it does not already exist."""
        self._file_system.createNewFile((self / name)._location)

    def write_bytes(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its URI. The file must not already exist."""
        file = self / name
        stream = self._file_system.create(file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.uri()

    def read_bytes(self, name: str) -> bytes:
        """Read the contents of a small file in the directory."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def make_new(self, name: str) -> Folder:
        """Create a subdirectory that ``discard`` is allowed to delete. It must not already exist."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child._made_here = True
        return child.create()

    def make_temporary(self, name: str) -> Folder:
        """Create a new subdirectory that is deleted when the application exits."""
        child = self.make_new(name)
        self._file_system.deleteOnExit(child._location)
        return child

    def discard(self) -> None:
        """Delete a directory returned by ``make_new``. Raise ``PermissionError`` for any other directory."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
