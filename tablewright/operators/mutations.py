"""Join-based updates, upserts and column changes that return the new table state."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when
from pyspark.sql.types import TimestampNTZType

from tablewright.dialects import POSTGRES, Dialect
from tablewright.functions.logic import any_of, first_matching_rule
from tablewright.functions.times import moment, round_to_second
from tablewright.operators.diffs import differs, pack_as_struct
from tablewright.operators.joins import first_per_key, prefilter
from tablewright.schema import UPDATED_AT_COLUMN, TableSpec

# A column name and the expression to assign to it.
Hook = tuple[str, Column]


def sets(column: str) -> str:
    """Return the name of the optional flag column that indicates whether an update sets `column`."""
    return f"sets_{column}"


def update_rows(
    table: DataFrame,
    updates: DataFrame,
    spec: TableSpec,
    now: datetime,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Apply one update per key and add `matched` and `changed` flags. `changed` ignores the update timestamp.

    Every declared column present in `updates` is assigned, including nulls, unless its `sets(column)` flag
    is false. Unknown keys are ignored. The dialect determines which matched rows get a new update timestamp.
    """
    update_columns = set(updates.columns)
    matched = col("_update").isNotNull()

    def get_updated_value(column: str) -> Column:
        should_update = (
            col(f"_update.{sets(column)}")
            if sets(column) in update_columns
            else matched
        )
        return when(should_update, col(f"_update.{column}")).otherwise(col(column))

    assignments = {
        name: get_updated_value(name)
        for name in spec.columns[1:]
        if name in update_columns and name != UPDATED_AT_COLUMN
    }
    changed = any_of(
        ~value.eqNullSafe(col(name)) for name, value in assignments.items()
    )
    if spec.stamped:
        current_ts = moment(now, spec[UPDATED_AT_COLUMN].type)
        if dialect.stamps_only_changes:
            explicit_ts = (
                col(f"_update.{UPDATED_AT_COLUMN}")
                if UPDATED_AT_COLUMN in update_columns
                else lit(None)
            )
            assignments[UPDATED_AT_COLUMN] = coalesce(
                explicit_ts, when(changed, current_ts), UPDATED_AT_COLUMN
            )
        else:
            assignments[UPDATED_AT_COLUMN] = coalesce(
                when(matched, current_ts), UPDATED_AT_COLUMN
            )
    joined = table.join(pack_as_struct(updates, spec.key, "_update"), spec.key, "left")
    return joined.withColumns(
        {**assignments, "matched": matched, "changed": changed}
    ).drop("_update")


def upsert(
    table: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    update_columns: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Upsert `source` (one row per key) into the table and add an `action`: 'updated', 'inserted' or 'kept'.

    Matched rows update only `update_columns`; new rows are inserted in full. Both get `now` as their update timestamp.
    """
    old, new = col("old"), col("new")
    joined = pack_as_struct(table, spec.key, "old").join(
        pack_as_struct(source, spec.key, "new"), spec.key, "full"
    )
    return joined.select(
        spec.key,
        when(new.isNull(), old)
        .otherwise(merged_row(table, spec, update_columns, now))
        .alias("row"),
        first_matching_rule(
            {"kept": new.isNull(), "inserted": old.isNull()}, "updated"
        ).alias("action"),
    ).select(spec.key, "row.*", "action")


def merged_row(
    table: DataFrame, spec: TableSpec, update_columns: Sequence[str], now: datetime
) -> Column:
    """Merge `update_columns` of the `new` struct into the nullable `old` struct and set the update timestamp."""

    def get_merged_value(name: str) -> Column:
        if name == UPDATED_AT_COLUMN:
            return moment(now, spec[name].type)
        if name not in spec.columns:
            return col(f"old.{name}")
        if name in update_columns:
            return col(f"new.{name}")
        return when(col("old").isNull(), col(f"new.{name}")).otherwise(
            col(f"old.{name}")
        )

    return struct(
        *(
            get_merged_value(name).alias(name)
            for name in table.columns
            if name != spec.key
        )
    )


def find_new_or_changed_rows(
    table: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return source rows that are new or differ from the table in `columns`, as `old`, `new` and `changed_columns`."""
    joined = pack_as_struct(source, key, "new").join(
        pack_as_struct(table, key, "old"), key, "left"
    )
    changed_columns = concat_ws(",", *(when(differs(name), name) for name in columns))
    return joined.withColumn(
        "changed_columns", when(col("old").isNotNull(), changed_columns)
    ).filter(~col("changed_columns").eqNullSafe(""))


def find_absent_rows(
    table: DataFrame, source: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the first source row for each key missing from the table, for use in idempotent appends."""
    return first_per_key(source, key, order_by).join(
        prefilter(table.select(key), source, key), key, "left_anti"
    )


def apply_hooks(df: DataFrame, hooks: Iterable[Hook]) -> DataFrame:
    """Apply hooks in order, like row-level BEFORE triggers. Each hook sees the output of the previous ones."""
    for column, expression in hooks:
        df = df.withColumn(column, expression)
    return df


def apply_timestamp_precision(
    df: DataFrame, dialect: Dialect, unless: Column | None = None
) -> DataFrame:
    """Round timestamps to the dialect's precision, except in rows where `unless` is true."""
    if not dialect.whole_seconds:
        return df
    is_exempt = lit(False) if unless is None else unless
    ts_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return df.withColumns(
        {
            name: when(is_exempt, df[name]).otherwise(round_to_second(df[name]))
            for name in ts_columns
        }
    )
