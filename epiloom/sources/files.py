"""Folder listings and small marker files, on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._new_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._fs.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        """Return whether a subfolder with the given name exists."""
        return self._fs.isDirectory(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._location):
            return []
        entries = self._fs.listStatus(self._location)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def file_sizes(self, suffix: str) -> list[int]:
        """Return the size in bytes of each file with the given suffix."""
        entries = self._fs.listStatus(self._location)
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(suffix)
        ]

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively. Callers must only pass folders they created."""
        self._fs.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Create a small text file atomically."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def create_temporary_folder(self) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        name = f"working-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_folder(self) -> Iterator[str]:
        """Yield the path of a new temporary subfolder that is deleted when the context exits."""
        name = f"passing-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self.remove(name)

    def _child(self, name: str):
        return self._new_path(self._location, name)
