"""File operations missing from the DataFrame API, implemented with Spark's Hadoop FileSystem."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._path_class(self.path)
        self._fs = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Location:
        return self._at(join_path(self.path, name))

    def _at(self, path: str) -> Location:
        """Return a Location for `path` that reuses this FileSystem handle, which is slow to look up."""
        location = copy.copy(self)
        location.path, location._hadoop_path = path, self._path_class(path)
        return location

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a directory."""
        return self._fs.getFileStatus(self._hadoop_path).isFile()

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file in place."""
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_file = self._at(f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file. Fails if `target` already exists."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a uniquely named subdirectory. Only that subdirectory is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._hadoop_path, True)
