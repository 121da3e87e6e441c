"""Compute and apply row-level diffs between two snapshots of a keyed table.

A diff has one row per key: the key column, plus the remaining columns in the structs `old` and `new`.
A struct is null if the row does not exist in that snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tablewright.functions.logic import first_matching_rule


def diff_schema(table_schema: StructType) -> StructType:
    """Return the diff schema for a table whose first column is its key."""
    key, *value_fields = table_schema.fields
    return StructType(
        [
            key,
            StructField("old", StructType(value_fields)),
            StructField("new", StructType(value_fields)),
        ]
    )


def pack_as_struct(df: DataFrame, key: str, struct_name: str) -> DataFrame:
    """Select the key and pack all other columns into a struct named `struct_name`."""
    return df.select(
        key,
        struct(*(column for column in df.columns if column != key)).alias(struct_name),
    )


def diff_tables(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the rows that differ between two snapshots, using null-safe equality."""
    joined_df = pack_as_struct(before, key, "old").join(
        pack_as_struct(after.select(before.columns), key, "new"), key, "full"
    )
    return drop_unchanged_rows(joined_df)


def drop_unchanged_rows(diff: DataFrame) -> DataFrame:
    return diff.filter(~col("old").eqNullSafe(col("new")))


def diff_op() -> Column:
    """Classify a diff row as 'insert', 'delete' or 'update'."""
    return first_matching_rule(
        {"insert": col("old").isNull(), "delete": col("new").isNull()}, "update"
    )


def apply_diff(table: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Apply the diff's upserts and deletes to the table. This operation is idempotent."""
    upserts_df = diff.filter(col("new").isNotNull()).select(key, "new.*")
    return (
        table.join(diff, key, "left_anti").unionByName(upserts_df).select(table.columns)
    )


def invert(diff: DataFrame) -> DataFrame:
    """Return the diff that reverts `diff` by swapping `old` and `new`."""
    return diff.withColumns({"old": col("new"), "new": col("old")})


def squash_diffs(diffs: DataFrame, key: str, order_col: str) -> DataFrame:
    """Combine diffs applied in ascending `order_col` order into a single net diff."""
    return drop_unchanged_rows(
        diffs.groupBy(key).agg(
            min_by("old", order_col).alias("old"), max_by("new", order_col).alias("new")
        )
    )


def differs(column: str) -> Column:
    return ~col(f"old.{column}").eqNullSafe(col(f"new.{column}"))


def flatten_diff(diff: DataFrame, key: str) -> DataFrame:
    """Flatten a diff for display into its key, `op`, and value columns prefixed with old_ and new_."""
    columns = diff.schema["old"].dataType.names
    values = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in columns
    ]
    return diff.select(key, diff_op().alias("op"), *values)


def changed_cells(diff: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per changed cell, with string values. An insert or delete yields one row for column '*'."""

    def build_entry(column_name: str, old: Column, new: Column) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            col("op"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )

    is_update = col("op") == "update"
    entries = [when(~is_update, build_entry("*", lit(None), lit(None)))]
    entries += [
        when(
            is_update & differs(name),
            build_entry(name, col(f"old.{name}"), col(f"new.{name}")),
        )
        for name in columns
    ]
    return diff.withColumn("op", diff_op()).select(
        col(key).alias("row_key"), inline(array_compact(array(*entries)))
    )
