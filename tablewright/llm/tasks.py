"""Helpers for running vectorised Python on size-bounded batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.shipping import distribute_library

Columns = Mapping[str, Any]
Item = TypeVar("Item")

# Bytes of text per batch, small enough for good CPU cache locality.
BATCH_BYTES = 1 << 20

# Maximum number of shuffle partitions. Beyond this, each task processes several chunks sequentially.
MAX_TASKS = 1 << 15


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, which yields mappings of column name to values."""
    distribute_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each size-bounded batch."""
    return map_partitions(
        rows, lambda batches: map(func, split_batches(batches, max_bytes)), schema
    )


def score_column(
    spark: SparkSession,
    score_func: Callable[[pa.RecordBatch], Iterable],
    *inputs: Column,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Return a double column computed by applying `score_func` to size-bounded batches of the named `inputs`."""
    distribute_library(spark)

    def score_rows(rows: pa.Array) -> pa.Array:
        batches = split_batches([pa.RecordBatch.from_struct_array(rows)], max_bytes)
        return pa.array(
            [value for batch in batches for value in score_func(batch)], pa.float64()
        )

    return arrow_udf(score_rows, "double")(struct(*inputs))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the string data in each exceeds `max_bytes` by less than one row."""
    for batch in batches:
        row_sizes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        batch_ids = (np.cumsum(row_sizes) - row_sizes) // max_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def batch_by_size(
    items: Iterable[Item], size_func: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, flushing each once its total size reaches `target_size`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_func(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches):
        yield from batch.to_pylist()


def as_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
