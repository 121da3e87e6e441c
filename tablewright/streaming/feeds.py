"""Write streams to a `Database` and replay stored feeds as streams."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, least, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.creation import create_tables
from tablewright.schema import Tables
from tablewright.session import clone_session
from tablewright.sources.database import Database
from tablewright.sources.files import FileSystem, ParquetFolder
from tablewright.sources.scratch import new_output_folder

# Arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STATE_BYTES_PER_PARTITION = 256 * 2**20

# State that never expires is stored on disk rather than on the heap, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state partition, however small, preallocates disk space for its full write buffer.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Keep both sides of a stream-stream join in one state store instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Watermarks only evict state here. Eviction can wait for the next batch, but must not stall on an idle input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    # This check guards chained stateful operators against late rows, which these streams never have.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

# On a mounted disk, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def initialize_tables(database: Database, initial_tables: Tables) -> None:
    """Create a stream's target tables if they do not exist. Safe to call while other streams are running."""
    database.run_on_latest(lambda: create_tables(database, initial_tables))


def create_snapshot_stream(
    database: Database, name: str, df: DataFrame, kept_as: str | None = None
) -> DataFrame:
    """Snapshot `df` and return a stream that emits all its rows in the job's first micro-batch.

    This bootstraps the state store, so later batches can look rows up by key without reading any table.
    If given, the table `kept_as` is initialized with the same rows.
    """
    snapshot_table = f"opening_{name}"

    def get_or_create_snapshot() -> ParquetFolder:
        if snapshot_table not in database:
            database.publish(
                replace=dict.fromkeys(
                    [snapshot_table, kept_as or snapshot_table],
                    database.write(snapshot_table, df),
                )
            )
        return database.folder(snapshot_table)

    folder = database.run_on_latest(get_or_create_snapshot)
    return database.spark.readStream.schema(folder.schema).parquet(folder.path)


def start_exactly_once_stream(
    database: Database,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, dict[str, int]], None],
    trigger: Trigger,
    state_bytes: int | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the database exactly once.

    `apply_batch` receives the batch and a progress marker that it must publish along with its changes. After a
    failure Spark replays the last batch, and the marker shows whether it was already committed.
    For a stateful stream, pass the expected maximum state size as `state_bytes`.
    """
    last_batch_key = f"last_batch.{name}"

    def apply_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > database.value(last_batch_key, -1):
            apply_batch(batch_df, {last_batch_key: batch_id})
        else:
            # A stateful operator commits its state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        database.run_on_latest(lambda: apply_if_new(batch_df, batch_id))

    if state_bytes is not None:
        stream = _rebind_to_session(stream, create_state_session(database, state_bytes))
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{database.root}/streams/{name}")


def create_state_session(database: Database, state_bytes: int) -> SparkSession:
    """Create an isolated session, so a stream's state store settings do not affect other jobs.

    Every state partition writes files in every batch, and the first batch fixes the partition count, so the
    count is derived from the expected state size instead of Spark's constant default.
    """
    spark = database.spark
    num_partitions = max(
        spark.sparkContext.defaultParallelism, state_bytes // _STATE_BYTES_PER_PARTITION
    )
    defaults = {**_STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    defaults |= _MOUNTED_DISK_DEFAULTS if database.root.startswith("file:") else {}
    return clone_session(
        spark,
        {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        },
    )


def _rebind_to_session(stream: DataFrame, target_session: SparkSession) -> DataFrame:
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def replay_feed(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay stored rows to a streaming job through a file source, in chunks ordered by `arrival_column`.

    The job is started after each chunk lands and stops once it has caught up, like a scheduled stream, so
    every chunk after the first is processed by a restart from the checkpoint.
    """
    spark = df.sparkSession
    folder = new_output_folder(spark, "feed")
    fs = FileSystem(spark, folder)
    quantiles = [index / num_chunks for index in range(1, num_chunks + 1)]
    with_bounds_df = df.withColumn(
        "_ends", df.agg(percentile_approx(arrival_column, quantiles, 100)).scalar()
    )
    # The upper bounds are approximate, so rows above the final bound also go into the last chunk.
    chunk_id = least(
        array_size(F.filter("_ends", lambda bound: bound < col(arrival_column))),
        lit(num_chunks - 1),
    )
    with_bounds_df.withColumn("delivery", chunk_id).drop("_ends").write.parquet(
        f"{folder}/waiting", partitionBy="delivery"
    )

    fs.make_folder(f"{folder}/landed")
    stream = spark.readStream.schema(df.schema).parquet(
        f"{folder}/landed", recursiveFileLookup=True
    )
    for index in range(num_chunks):
        pending_path = f"{folder}/waiting/delivery={index}"
        if fs.exists(pending_path) and not fs.rename(
            pending_path, f"{folder}/landed/{index}"
        ):
            raise OSError(f"could not deliver {pending_path}")
        start_query(stream).awaitTermination()
