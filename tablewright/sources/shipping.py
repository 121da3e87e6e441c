"""Make the library importable in Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tablewright.sources.files import TemporaryFolder, unique_name
from tablewright.sources.scratch import get_shared_folder

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_turn = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per SparkContext, so it need not be installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    with _turn:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        zip_path = folder.absolute(f"{folder.path}/{unique_name(package_dir.name)}.zip")
        folder.write_bytes(zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_library.add(spark.sparkContext)
