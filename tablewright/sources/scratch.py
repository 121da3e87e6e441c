"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import is_local
from tablewright.sources.files import ParquetFolder, TemporaryFolder, unique_name


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return local_folder().name


@cache
def local_folder() -> TemporaryDirectory:
    """Return a temporary directory for local sessions only. It is deleted when the process exits."""
    return TemporaryDirectory(prefix="tablewright-", ignore_cleanup_errors=True)


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for use when the caller gives no output path."""
    return f"{get_shared_folder(spark)}/{unique_name(label)}"


class ScratchSpace:
    """Temporary storage for intermediate results, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and truncate their lineage.

        Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
        """
        return self.write(rows, partition_by).read(self._spark)

    def write(self, rows: DataFrame, partition_by: str | None = None) -> ParquetFolder:
        return ParquetFolder.write(
            rows, f"{self._folder.path}/{unique_name('rows')}", partition_by
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and store the result until the application exits."""
    return ScratchSpace(rows.sparkSession).keep(rows)


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `done` returns True. Each iteration's output is deleted once the next is written."""
    scratch = ScratchSpace(rows.sparkSession)
    rows = scratch.keep(rows)
    while not done(rows):
        previous_scratch = scratch
        scratch = ScratchSpace(rows.sparkSession)
        rows = scratch.keep(step(rows))
        previous_scratch.release()
    return rows
