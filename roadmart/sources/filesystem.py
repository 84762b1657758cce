"""Lightweight metadata operations on any file system the Spark session can access."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        subfolder = copy.copy(self)
        subfolder._path = self._child(name)
        return subfolder

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def contains(self, name: str) -> bool:
        """Return whether the folder has an entry with this name."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for uniquely named entries created by the current run."""
        self._files.delete(self._child(name), True)

    def merge(self, name: str, destination: Folder) -> None:
        """Move an entry to `destination`, or move its files if a subfolder with that name already exists there."""
        if destination.contains(name):
            for file_name in (self / name).names():
                self.move(f"{name}/{file_name}", destination)
        else:
            self.move(name, destination)

    def move(self, name: str, destination: Folder, new_name: str | None = None) -> None:
        """Move an entry to a folder on the same file system without overwriting an existing entry."""
        target = destination._child(new_name or name)
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Could not move {name} to {target.toString()}")
