"""Binary file I/O from within tasks, for formats that have no Spark connector."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import FileSystem

MAX_FILE_TASKS = 100_000


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its absolute URI. Raise `FileExistsError` if it already exists."""
    filesystem = FileSystem(spark, path)
    if filesystem.exists(path):
        raise FileExistsError(path)
    filesystem.make_folder(path)
    return filesystem.absolute(path)


def repartition_by_file(df: DataFrame, file_count: int) -> DataFrame:
    """Repartition by `file`. The rows are tiny, so Spark would otherwise assign all the files to one task."""
    return df.repartition(min(max(file_count, 1), MAX_FILE_TASKS), "file")


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task leaves no visible partial file, and a retry overwrites its own earlier output.
    """
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for Arrow. Hadoop URIs are not percent-encoded and use their own S3 schemes."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe="/:@"))
