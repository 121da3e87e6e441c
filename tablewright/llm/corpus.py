"""Helpers for reading corpus tables, keying documents and joining operator results back to them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from tablewright.operators.joins import lookup_join

KEY = "row_key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_cols: str) -> Column:
    """Build a 16-byte hash key from `doc_id`, `text` and `extra_cols`.

    Unlike the id alone, the key is never null and distinguishes different texts that share an id.
    """
    column_hashes = [xxhash64(name).cast("string") for name in ("text", *extra_cols)]
    return unhex(
        md5(concat_ws(" ", *column_hashes, col("doc_id").cast("string")))
    ).alias(KEY)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_on_row_key(docs: DataFrame, lookup: DataFrame, *extra_cols: str) -> DataFrame:
    """Left join `lookup`, which must have at most one row per `row_key(*extra_cols)`. Unmatched rows get nulls."""
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, row_key(*extra_cols)).drop(
        *(name for name in lookup.columns if name != KEY)
    )
    return lookup_join(
        keyed_docs, lookup.withColumnRenamed(KEY, join_key), join_key
    ).drop(join_key)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and, if `n_chars` exists, recompute it for rows whose text changed."""
    # Use a temporary column, or a lambda in `text` would read the new text instead of the old when computing the length.
    temp_col = temp_column_name()
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(
            col(temp_col).eqNullSafe(col("text")), col("n_chars")
        ).otherwise(length)
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    *input_cols: Column,
) -> DataFrame:
    """Sample up to `max_examples` rows by id hash, returning `doc_id`, `label` and the named `input_cols`.

    Only labels 0 and 1 are used, and ids with both are dropped. Rows are deduplicated by id, keeping the minimum inputs.
    """
    sampled_labels = (
        labels.select(doc_id(), col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select(doc_id(), struct(*input_cols).alias("inputs")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(
        F.min("inputs").alias("inputs")
    )
    return deduplicated.select("doc_id", "label", "inputs.*")
