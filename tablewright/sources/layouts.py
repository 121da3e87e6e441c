"""File layouts that act as indexes by enabling data skipping or shuffle-free joins.

A new layout is written alongside the current one and published when complete, like an online index build.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, trunc

from tablewright.functions.times import moment, truncate_to_month
from tablewright.operators.indexes import (
    Comparison,
    build_deterministic_filter,
    sort_for_write,
)
from tablewright.session import map_concurrently
from tablewright.sources.database import Database
from tablewright.sources.files import ParquetFolder

# Spark appends the bucket ID to each file name, just before the extensions.
_BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.[^/]*$")


def partition_by_month(
    database: Database, table: str, time_col: str, month_col: str
) -> None:
    """Rewrite a table partitioned by the month of `time_col`, sorting each file by time descending, then by key."""
    df = database.read(table)
    sort_order = [desc(time_col), df.columns[0]]
    # Repartition by range rather than by month, so a skewed month is spread across multiple tasks.
    partitioned_df = df.repartitionByRange(*sort_order).withColumn(
        month_col, truncate_to_month(time_col)
    )
    folder = database.write(
        table,
        partitioned_df.sortWithinPartitions(month_col, *sort_order),
        partition_by=month_col,
    )
    database.publish(replace={table: folder})


def read_time_range(
    df: DataFrame, time_col: str, month_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter a month-partitioned table to `start <= time_col < end`, using partition pruning.

    Rows appended after the table was partitioned have a null month and are always scanned.
    """
    first_month, last_month = (
        trunc(moment(ts).cast("date"), "month")
        for ts in (start, end - timedelta(microseconds=1))
    )
    partition_filter = (
        col(month_col).between(first_month, last_month) | col(month_col).isNull()
    )
    return df.filter(
        partition_filter
        & (col(time_col) >= moment(start))
        & (col(time_col) < moment(end))
    )


def filter_and_sort(
    df: DataFrame, conditions: Sequence[Comparison], order_by: Sequence[str]
) -> DataFrame:
    """Filter by all conditions and sort for writing, nulls last. Conditions must not depend on the current time."""
    return sort_for_write(
        df.filter(build_deterministic_filter(df, conditions)),
        [asc_nulls_last(name) for name in order_by],
    )


def write_bucketed_tables(
    database: Database, sort_orders: Mapping[str, Sequence[str]], num_buckets: int
) -> None:
    """Rewrite each table into `num_buckets` buckets on its first sort column, and commit them atomically.

    Joins on that column then need no shuffle, and a point lookup reads a single bucket.
    """

    def write_table(table: str) -> ParquetFolder:
        df = database.read(table)
        sort_cols = sort_orders[table]
        path = database.new_path(table)
        # Rebalancing produces one file per bucket, but can split a skewed bucket across several tasks.
        writer = (
            df.hint("rebalance", num_buckets, sort_cols[0])
            .write.bucketBy(num_buckets, sort_cols[0])
            .sortBy(*sort_cols)
        )
        writer.saveAsTable(_catalog_name(table, path), format="parquet", path=path)
        return ParquetFolder(path, df.schema)

    staged = dict(
        zip(sort_orders, map_concurrently(database.spark, write_table, sort_orders))
    )
    bucket_specs = {
        f"{table}.buckets": {
            "count": num_buckets,
            "order": list(sort_orders[table]),
            "path": folder.path,
        }
        for table, folder in staged.items()
    }
    database.publish(rearrange=staged, values=bucket_specs)


def read_bucketed_table(database: Database, table: str) -> DataFrame:
    """Read a bucketed table through the catalog so Spark can use its bucketing metadata."""
    folder = database.folder(table)
    layout = database.value(f"{table}.buckets", {})
    if folder.path != layout.get("path"):
        raise LookupError(
            f"{table} is not laid out in buckets, or has been rewritten since"
        )
    name = _catalog_name(table, folder.path)
    database.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({folder.schema.toNullable().toDDL()}) USING parquet
        CLUSTERED BY ({layout["order"][0]}) SORTED BY ({", ".join(layout["order"])}) INTO {layout["count"]} BUCKETS
        LOCATION '{folder.path}'"""
    )
    return database.spark.table(name)


def scan_bucketed_table(database: Database, table: str) -> DataFrame:
    """Read a table for a full scan, using `read_bucketed_table` unless a hot key split a bucket across files.

    Spark reads each bucket in a single task, so a skewed table is better read as plain, splittable files.
    """
    unbucketed_df = database.read(table)
    bucket_ids = [
        bucket_id
        for path in unbucketed_df.inputFiles()
        for bucket_id in _BUCKET_ID_PATTERN.findall(path)
    ]
    return (
        unbucketed_df
        if len(bucket_ids) > len(set(bucket_ids))
        else read_bucketed_table(database, table)
    )


def _catalog_name(table: str, path: str) -> str:
    return f"{table}_{path.rsplit('-', 1)[-1]}"
