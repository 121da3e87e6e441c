"""Roll back the latest changeset of a database that may have received later writes.

A deploy stores an undo record with each changeset. A rollback uses only that record and the current
tables. It writes only the rows that it restores, and preserves changes made by other jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from tablewright.dialects import POSTGRES, Dialect
from tablewright.functions.logic import first_matching_rule
from tablewright.operators.diffs import differs, pack_as_struct, drop_unchanged_rows
from tablewright.operators.inserts import unique_comparison_key
from tablewright.operators.joins import lookup_join, prefilter, union_all
from tablewright.plans.indexing import index_removal_values
from tablewright.plans.numbering import last_issued
from tablewright.plans.triggers import can_fire, fire_triggers, triggers_value_name
from tablewright.plans.violations import require_no_violations
from tablewright.schema import UPDATED_AT_COLUMN, ForeignKey, Tables, TableSpec
from tablewright.session import create_literal_df, create_empty_df, map_concurrently
from tablewright.shop import SHOP
from tablewright.sources.database import INDEXES, Database
from tablewright.sources.files import ParquetFolder
from tablewright.sources.scratch import materialize

LEDGER = "ledger"

# Name of the database value that stores the undo record of the most recently recorded changeset.
UNDO_RECORD = "last_changeset_run"

RESTORED_SCHEMA = (
    "table_name string, row_key bigint, action string, updated_at timestamp_ntz"
)
VERDICTS_SCHEMA = (
    "table_name string, row_key bigint, column_name string, verdict string"
)
_DANGLING_SCHEMA = "parent string, parent_key bigint"


def build_undo_record(
    database: Database,
    changeset_no: int,
    ledger_entries: ParquetFolder,
    diffs: Mapping[str, ParquetFolder] | None = None,
    dangling: ParquetFolder | None = None,
    added_columns: Mapping[str, list[str]] | None = None,
    created: Sequence[str] = (),
) -> dict[str, Any]:
    """Build the undo record to publish for a changeset's `diffs`, added columns and `created` tables or indexes."""
    diffs = diffs or {}
    return {
        UNDO_RECORD: {
            "changeset_no": changeset_no,
            "version": database.version + 1,
            "ledger_entries": ledger_entries.path,
            "diffs": {
                table: [diff.path, diff.schema.jsonValue()]
                for table, diff in diffs.items()
            },
            "last_keys": {
                table: database.value(last_issued(diff.schema.names[0]))
                for table, diff in diffs.items()
            },
            "dangling": dangling and dangling.path,
            "added_columns": added_columns or {},
            "created": list(created),
        }
    }


def dangling_references(
    tables: Tables, specs: Sequence[TableSpec], diffs: Tables
) -> DataFrame:
    """Return the deleted rows' parent keys that were already missing, so they are not attributed to later writes."""
    missing_dfs = [
        create_empty_df(next(iter(tables.values())).sparkSession, _DANGLING_SCHEMA)
    ]
    for spec in specs:
        for fk in (fk for fk in spec.foreign_keys if fk.parent in specs):
            referenced = (
                _deleted_rows(diffs[spec.name])
                .select(col(fk.column).alias("parent_key"))
                .distinct()
            )
            existing = tables[fk.parent.name].select(
                col(fk.parent.key).alias("parent_key")
            )
            missing = referenced.join(
                existing.join(referenced, "parent_key", "left_semi"),
                "parent_key",
                "left_anti",
            )
            missing_dfs.append(missing.withColumn("parent", lit(fk.parent.name)))
    return union_all(missing_dfs)


class Rollback:
    """Rollback plan for the latest changeset, `changeset_no`. The database is not modified until `run` is called."""

    def __init__(
        self,
        database: Database,
        specs: Sequence[TableSpec] = SHOP,
        dialect: Dialect = POSTGRES,
    ):
        self._record = database.value(UNDO_RECORD)
        if not self._record:
            raise LookupError(
                f"{database.root} has no undo record for its latest changeset"
            )
        self.database = database
        self.specs = specs
        self.dialect = dialect
        self.changeset_no: int = self._record["changeset_no"]
        self._created: list[str] = self._record.get("created", [])
        self._diffs = {
            table: drop_unchanged_rows(
                ParquetFolder(path, StructType.fromJson(schema)).read(database.spark)
            )
            for table, (path, schema) in self._record["diffs"].items()
        }
        changed_specs = [spec for spec in specs if spec.name in self._diffs]
        self._states = dict(
            zip(
                changed_specs,
                map_concurrently(
                    database.spark, self._with_current_rows, changed_specs
                ),
            )
        )

    def verdicts(self) -> DataFrame:
        """Return a conflict verdict for each deleted row (column '*'), changed cell and added column (null key).

        The `verdict` is 'clear' unless a later write conflicts. A cell is 'overwritten' if it matches neither its
        old nor its new value. Reinserting a row is blocked by 'key_taken', a unique conflict with a new row (such as
        'email_taken'), or 'parent_deleted'. Dropping a column is blocked by 'read_by_trigger' or 'indexed'.
        Created tables and indexes are listed with a null key and column; dropping a table is blocked by 'has_rows'.
        """
        spark = self.database.spark
        verdict_dfs = [create_empty_df(spark, VERDICTS_SCHEMA)]
        for spec, states in self._states.items():
            checks = [
                self._judge_removed_rows(spec, states),
                *([_check_cell_conflicts(spec, states)] if spec.editable else []),
            ]
            verdict_dfs += [
                df.withColumn("table_name", lit(spec.name)) for df in checks
            ]
        for table, columns in self._record["added_columns"].items():
            verdict_dfs += [
                self._judge_added_column(table, column) for column in columns
            ]
        return union_all(
            [*verdict_dfs, *map(self._judge_creation, self._created)], fill_missing=True
        )

    def conflicts(self) -> DataFrame:
        return self.verdicts().filter(col("verdict") != "clear")

    def run(self, now: datetime | None = None) -> DataFrame:
        """Atomically restore the tables and delete the run's ledger entries. Return the restored rows.

        On a conflict, raise `ConstraintViolation` without changing anything. Triggers use `now` as the current time.
        """
        database = self.database
        spark = self.database.spark
        record = self._record
        existing_tables = [spec.name for spec in self.specs if spec.name in database]
        if (
            record["added_columns"]
            or self._created
            or not database.unchanged_since(record["version"], existing_tables)
        ):
            require_no_violations(
                self.conflicts(),
                f"later writes conflict with undoing changeset {self.changeset_no}",
            )
        now = now or datetime.now(timezone.utc)
        patches = database.write_all(
            {spec.name: self._patch(spec, now) for spec in self._states}
        )

        ledger_ids = spark.read.schema("ledger_id bigint").parquet(
            record["ledger_entries"]
        )
        tables = {
            LEDGER: database.read(LEDGER).join(ledger_ids, "ledger_id", "left_anti")
        }
        values = {UNDO_RECORD: database.as_of(record["version"] - 1).value(UNDO_RECORD)}
        for table, columns in record["added_columns"].items():
            tables[table] = database.read(table).drop(*columns)
            values[triggers_value_name(table)] = self._triggers_that_stay(table)
        dropped = [
            *self._created,
            *(index.name for name in self._created for index in database.indexes(name)),
        ]
        database.publish(
            replace=tables,
            patch=patches,
            values=values | index_removal_values(database, dropped),
            drop=dropped,
        )
        reports = [
            _build_restore_report(spec, patches[spec.name].read(spark))
            for spec in self._states
        ]
        return union_all([create_empty_df(spark, RESTORED_SCHEMA), *reports])

    def _with_current_rows(self, spec: TableSpec) -> DataFrame:
        """Return each changed row's state before the changeset (`old`), after it (`new`) and now (`current`)."""
        diff = self._diffs[spec.name].select(spec.key, "old", "new")
        current = pack_as_struct(
            self.database.fetch(spec.name, diff.select(spec.key)), spec.key, "current"
        )
        return materialize(diff.join(current, spec.key, "left"))

    def _triggers_that_stay(self, table: str) -> dict[str, str]:
        triggers = self.database.value(triggers_value_name(table), {})
        return {
            name: rule
            for name, rule in triggers.items()
            if name not in self._record["added_columns"][table]
        }

    def _judge_added_column(self, table: str, column: str) -> DataFrame:
        if not can_fire(
            self._triggers_that_stay(table), self.database.read(table).drop(column)
        ):
            return self._schema_verdict(table, column, "read_by_trigger")
        is_indexed = any(index.reads(column) for index in self.database.indexes(table))
        return self._schema_verdict(table, column, "indexed" if is_indexed else "clear")

    def _judge_creation(self, name: str) -> DataFrame:
        can_drop = (
            name in self.database.value(INDEXES, {})
            or self.database.read(name).isEmpty()
        )
        return self._schema_verdict(name, None, "clear" if can_drop else "has_rows")

    def _schema_verdict(
        self, table: str, column: str | None, verdict: str
    ) -> DataFrame:
        return create_literal_df(
            self.database.spark, VERDICTS_SCHEMA, [(table, None, column, verdict)]
        )

    def _judge_removed_rows(self, spec: TableSpec, states: DataFrame) -> DataFrame:
        df = _deleted_rows(states, "current")
        conflict_rules = {"key_taken": col("current").isNotNull()}
        last_key = self._record["last_keys"][spec.name]
        for column in spec.unique:
            value = unique_comparison_key(spec[column], self.dialect).alias("_value")
            new_rows = self.database.read(spec.name).filter(
                lit(last_key is None) | (col(spec.key) > last_key)
            )
            duplicates = prefilter(
                new_rows.select(value), df.select(value), "_value"
            ).distinct()
            df = lookup_join(
                df.withColumn("_value", value),
                duplicates.withColumn(f"_held_{column}", lit(True)),
                "_value",
            )
            conflict_rules[f"{column}_taken"] = col(f"_held_{column}")
        df = df.withColumn("_orphaned", lit(False))
        for fk in (fk for fk in spec.foreign_keys if fk.parent in self.specs):
            parent_keys = prefilter(
                self._accounted_parents(fk), _deleted_rows(states), fk.column
            ).distinct()
            is_orphaned = col(fk.column).isNotNull() & col("_found").isNull()
            df = lookup_join(df, parent_keys.withColumn("_found", lit(True)), fk.column)
            df = df.withColumn("_orphaned", col("_orphaned") | is_orphaned).drop(
                "_found"
            )
        verdict = first_matching_rule(
            {**conflict_rules, "parent_deleted": col("_orphaned")}, "clear"
        )
        return df.select(spec.key, lit("*"), verdict).toDF(
            "row_key", "column_name", "verdict"
        )

    def _accounted_parents(self, fk: ForeignKey) -> DataFrame:
        """Return the parent keys that exist, will be restored by the rollback, or were missing before the changeset."""
        parent = fk.parent
        dangling = self.database.spark.read.schema(_DANGLING_SCHEMA).parquet(
            self._record["dangling"]
        )
        key_dfs = [self.database.read(parent.name).select(parent.key)]
        key_dfs += [dangling.filter(col("parent") == parent.name).select("parent_key")]
        key_dfs += (
            [_deleted_rows(self._diffs[parent.name]).select(parent.key)]
            if parent.name in self._diffs
            else []
        )
        return union_all(df.toDF(fk.column) for df in key_dfs)

    def _patch(self, spec: TableSpec, now: datetime) -> DataFrame:
        states = self._states[spec]

        def restore_column(name: str) -> Column:
            old = col(f"old.{name}")
            current = col(f"current.{name}")
            if name == UPDATED_AT_COLUMN:
                return when(current.eqNullSafe(col(f"new.{name}")), old).otherwise(
                    current
                )
            return (
                when(differs(name), old).otherwise(current)
                if name in editable
                else current
            )

        editable = [field.name for field in spec.editable]
        columns = states.schema["current"].dataType.names
        updated = states.filter(col("new").isNotNull() & col("current").isNotNull())
        reverted = updated.select(
            spec.key, *(restore_column(name).alias(name) for name in columns)
        )
        actions = {"reverted": reverted, "reinserted": _deleted_rows(states)}
        restored = union_all(
            (df.withColumn("_action", lit(name)) for name, df in actions.items()),
            fill_missing=True,
        )
        restored = fire_triggers(self.database, spec.name, restored, now)
        return restored.select(
            spec.key, struct(*columns).alias("new"), col("_action").alias("action")
        )


def rollback(
    database: Database,
    specs: Sequence[TableSpec] = SHOP,
    now: datetime | None = None,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Roll back the most recently recorded changeset, making it pending again. Return the restored rows."""
    return Rollback(database, specs, dialect).run(now)


def _deleted_rows(diff: DataFrame, *extra_columns: str) -> DataFrame:
    return diff.filter(col("new").isNull()).select(
        diff.columns[0], "old.*", *extra_columns
    )


def _check_cell_conflicts(spec: TableSpec, states: DataFrame) -> DataFrame:
    """Return a verdict for each changed cell. A row deleted later has nothing to restore and is not a conflict."""

    def check_cell(name: str) -> Column:
        old, new, current = (
            col(f"{state}.{name}") for state in ("old", "new", "current")
        )
        is_overwritten = (
            col("current").isNotNull()
            & ~current.eqNullSafe(old)
            & ~current.eqNullSafe(new)
        )
        verdict = first_matching_rule({"overwritten": is_overwritten}, "clear")
        return when(
            differs(name),
            struct(lit(name).alias("column_name"), verdict.alias("verdict")),
        )

    cell_verdicts = array_compact(
        array(*(check_cell(field.name) for field in spec.editable))
    )
    return states.filter(col("new").isNotNull()).select(
        col(spec.key).alias("row_key"), inline(cell_verdicts)
    )


def _build_restore_report(spec: TableSpec, patch: DataFrame) -> DataFrame:
    updated_at = col(f"new.{UPDATED_AT_COLUMN}") if spec.stamped else lit(None)
    restored = patch.select(lit(spec.name), spec.key, "action", updated_at)
    return restored.toDF("table_name", "row_key", "action", UPDATED_AT_COLUMN)
