"""Utilities for directories and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def encode_path_segment(text: str) -> str:
    """Escape a data value as a single safe path segment. Distinct inputs never collide."""
    return re.sub("[^a-z0-9-]", lambda match: f"_{ord(match[0]):x}_", f"id-{text}")


@dataclass(frozen=True)
class ParquetFolder:
    """A fully written directory of Parquet files."""

    path: str
    schema: StructType

    @classmethod
    def write(
        cls, df: DataFrame, path: str, partition_by: str | None = None
    ) -> ParquetFolder:
        """Write `df` to `path`, which must not already exist."""
        df.write.parquet(path, partitionBy=partition_by)
        return cls(path, df.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def only(self, columns: Sequence[str]) -> ParquetFolder:
        """Return a view of the same files projected to `columns`."""
        return ParquetFolder(
            self.path, StructType([self.schema[name] for name in columns])
        )


class FileSystem:
    """Wrapper for the Hadoop file system of `root`. `absolute` and `size` also accept paths on other file systems."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._settings)
            .makeQualified(hadoop_path)
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._settings)
            .getContentSummary(hadoop_path)
            .getLength()
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder(FileSystem):
    """A temporary directory under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{unique_name('scratch')}"
        self._own = self._path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def remove(self) -> None:
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)
