"""Triggers that set a column on every row written to a table, regardless of which job writes it.

A trigger is a SQL expression over the row's columns and `written_at`, the job's timestamp. Triggers are stored
as database values, so they are published, restored and reloaded together with the tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, localtimestamp, struct, when

from tablewright.functions.times import moment
from tablewright.operators.mutations import apply_hooks
from tablewright.sources.database import Database

WRITTEN_AT = "written_at"


def triggers_value_name(table: str) -> str:
    """Return the name of the database value that maps a table's columns to their triggers, in firing order."""
    return f"triggers.{table}"


def fire_triggers(
    database: Database,
    table: str,
    df: DataFrame,
    now: datetime,
    condition: Column | None = None,
) -> DataFrame:
    """Apply the table's triggers to `df`. If `condition` is given, non-matching rows pass through unchanged."""
    return apply_triggers(
        database.value(triggers_value_name(table), {}), df, now, condition
    )


def apply_triggers(
    triggers: dict[str, str],
    df: DataFrame,
    now: datetime,
    condition: Column | None = None,
) -> DataFrame:
    if not triggers:
        return df
    hooks = [
        (
            column,
            (
                expr(sql)
                if condition is None
                else when(condition, expr(sql)).otherwise(col(column))
            ),
        )
        for column, sql in triggers.items()
    ]
    return apply_hooks(df.withColumn(WRITTEN_AT, moment(now)), hooks).drop(WRITTEN_AT)


def can_fire(triggers: dict[str, str], df: DataFrame) -> bool:
    """Return whether `df` has every column that the triggers reference. No data is read."""
    try:
        df.withColumn(WRITTEN_AT, localtimestamp()).selectExpr(*triggers.values())
    except AnalysisException:
        return False
    return True


def fire_triggers_on_diff(
    database: Database,
    table: str,
    diff: DataFrame,
    now: datetime,
    condition: Column | None = None,
) -> DataFrame:
    """Return the diff with the table's triggers applied to its `new` rows."""
    if not database.value(triggers_value_name(table)):
        return diff
    should_fire = (lit(True) if condition is None else condition).alias("_written")
    flattened = diff.select(
        struct("*").alias("_diff"), should_fire, diff.columns[0], "new.*"
    )
    updated = fire_triggers(database, table, flattened, now, col("_written"))
    new_struct = when(
        col("_diff.new").isNotNull(), struct(*diff.schema["new"].dataType.names)
    )
    return updated.select(
        col("_diff").withField("new", new_struct).alias("_diff")
    ).select("_diff.*")


def append_rows(database: Database, table: str, df: DataFrame, now: datetime) -> None:
    """Append typed rows to a table that has no declared constraints."""
    database.publish(append={table: fire_triggers(database, table, df, now)})
