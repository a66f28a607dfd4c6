"""File utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """File or folder metadata from a directory listing."""

    name: str
    is_folder: bool
    size: int
    modified: int


class StoragePath:
    """A file or folder path, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """List the sorted names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entries(self) -> list[FileStatus]:
        """List all entries sorted by name, including hidden ones. A file lists only itself."""
        return sorted(
            FileStatus(
                status.getPath().getName(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in (
                self._fs.listStatus(self._hadoop_path) if self.exists() else []
            )
        )

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._hadoop_path).depth()

    def make_folder(self) -> StoragePath:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: StoragePath) -> None:
        """Move this file or folder to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        if not self.exists():
            raise FileNotFoundError(f"no file {self.path}")
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file atomically, failing if the path already exists."""
        temp_path = StoragePath(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._hadoop_path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._hadoop_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path)


class TempFolder(StoragePath):
    """A uniquely named temporary folder, deleted when its ``with`` block or the process exits.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)
