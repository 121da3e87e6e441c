"""Upserts and deletes on a keyed table without declared constraints. Only changed rows are written."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tablewright.functions.logic import any_of
from tablewright.operators.diffs import differs, pack_as_struct
from tablewright.operators.joins import prefilter
from tablewright.plans.triggers import fire_triggers_on_diff
from tablewright.sources.database import Database


def merge_rows(
    database: Database, table: str, source: DataFrame, now: datetime
) -> None:
    """Upsert `source` (one row per key), setting only the columns it contains. Unchanged rows are skipped."""
    target = database.read(table)
    key, *columns = target.columns
    joined = pack_as_struct(source, key, "new").join(
        pack_as_struct(prefilter(target, source, key, distinct=False), key, "old"),
        key,
        "left",
    )
    changed = joined.filter(
        col("old").isNull()
        | any_of(differs(name) for name in columns if name in source.columns)
    )
    sides = {name: "new" if name in source.columns else "old" for name in columns}
    merged = (
        col(f"{side}.{name}").cast(target.schema[name].dataType).alias(name)
        for name, side in sides.items()
    )
    diff = changed.select(key, "old", struct(*merged).alias("new"))
    database.publish(patch={table: fire_triggers_on_diff(database, table, diff, now)})


def delete_rows(database: Database, table: str, condition: Column) -> None:
    """Delete the rows for which the condition is true."""
    target = database.read(table)
    rows_to_delete = pack_as_struct(target.filter(condition), target.columns[0], "old")
    database.publish(
        patch={table: rows_to_delete.withColumn("new", when(lit(False), col("old")))}
    )
