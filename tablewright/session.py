"""SparkSession configuration and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Config key and default for the maximum number of databases or changesets a job may collect to the driver.
COLLECT_LIMIT = "spark.tablewright.maxCollectedRows"
DEFAULT_COLLECT_LIMIT = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording a Python call site for every Column makes building a plan several times slower.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Streams and deployments rerun the same plans, and the default codegen cache holds only 100 entries.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Above 2000 partitions Spark records only average shuffle block sizes, which would hide data skew.
            "spark.shuffle.accurateBlockSkewedFactor": "5",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` to the clone only, so that concurrent jobs are unaffected."""
    new_session = spark.newSession()
    inherited = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in [*inherited, *settings.items()]:
        new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently to improve cluster utilization."""
    return list(imap_concurrently(spark, action, items))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def imap_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Like `map_concurrently`, but yield the results in input order as they become available."""
    items = list(items)
    if len(items) <= 1:
        yield from map(action, items)
        return
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrapping once per item gives each thread its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for future in futures:
            yield future.result()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so that reading it launches no tasks."""
    return spark.createDataFrame([], schema).where("false")


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of metadata rows as a local relation, so that reading it starts no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect metadata rows to the driver, raising ValueError instead of truncating if they exceed `limit`.

    `limit` defaults to the value of the `COLLECT_LIMIT` setting.
    """
    max_rows = limit or int(
        df.sparkSession.conf.get(COLLECT_LIMIT, str(DEFAULT_COLLECT_LIMIT))
    )
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows} {description}"
            + ("" if limit else f"; raise {COLLECT_LIMIT} to allow them")
        )
    return rows
