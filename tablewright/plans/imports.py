"""Import rows from another system, assigning new surrogate keys and remapping foreign keys to match.

A row's source key is only a `label`, which may be null or collide with an existing key. A key map records every
staged row with its source key and new key. It is published with the rows, so that later batches from the same system
can reference the source keys of earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tablewright.operators.constraints import conform_to_spec, faulty
from tablewright.operators.inserts import validate_inserts, mark_rejected
from tablewright.operators.joins import lookup_join, prefilter, union_all
from tablewright.plans.loading import LINEAGE_COLUMNS, Load, get_unprocessed_rows
from tablewright.schema import ForeignKey, TableSpec
from tablewright.session import create_empty_df
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace

KEY_MAP_SCHEMA = (
    "staged_id bigint, table_name string, label bigint, outcome string, new_key bigint"
)


def key_map_table_name(source_system: str) -> str:
    """Return the name of the table that maps a source system's keys to their assigned keys."""
    return f"keys_from_{source_system}"


class Import(Load):
    """A load that generates new keys for every table and remaps foreign keys.

    A foreign key is resolved through the key map if any source row of the parent table has that source key, even a
    rejected row. Otherwise it resolves to the row that was stored with that key before this load. A row whose source
    key has already been inserted is rejected as a 'duplicate'.
    """

    def __init__(
        self,
        database: Database,
        staged: DataFrame,
        specs: Sequence[TableSpec],
        now: datetime,
        source_system: str,
        scratch: ScratchSpace | None = None,
    ):
        table_name = key_map_table_name(source_system)
        self._earlier = (
            database.read(table_name)
            if table_name in database
            else create_empty_df(database.spark, KEY_MAP_SCHEMA)
        )
        super().__init__(
            database,
            staged,
            [replace(spec, issues_keys=True) for spec in specs],
            now,
            scratch=scratch,
        )

    @property
    def key_map(self) -> DataFrame:
        """Each staged row's source key (`label`) and `outcome`, and its `new_key` if it is inserted."""
        return union_all(map(self._keys, self.specs))

    def _keys(self, spec: TableSpec) -> DataFrame:
        id_columns = "staged_id", "table_name", "label"
        inserted = self.inserted[spec.name].selectExpr(
            *id_columns, "'inserted' AS outcome", f"{spec.key} AS new_key"
        )
        rejected = faulty(self.judged[spec.name]).selectExpr(
            *id_columns, "rule AS outcome"
        )
        return union_all([inserted, rejected], fill_missing=True)

    def _parents_loaded_first(self, spec: TableSpec) -> list[TableSpec]:
        return [
            parent
            for parent in self.specs
            if parent.name in [fk.parent.name for fk in spec.foreign_keys]
        ]

    def _judge(self, spec: TableSpec, staged: DataFrame) -> DataFrame:
        source_key = col(spec.key) if spec.key in staged.columns else lit(None)
        df = conform_to_spec(
            staged,
            spec,
            self.now,
            keep=[*LINEAGE_COLUMNS, source_key.cast("bigint").alias(spec.key)],
        )
        for fk in spec.foreign_keys:
            df = lookup_join(df, self._meanings(fk, staged), fk.column)
            df = mark_rejected(
                df, col(fk.column).isNotNull() & col("_meant").isNull(), "foreign_key"
            )
            df = df.withColumn(fk.column, col("_meant")).drop("_meant")

        # Check source keys for uniqueness like primary keys, but against earlier imports instead of the stored keys.
        imported_keys = (
            self._labels(spec)
            .filter("outcome = 'inserted'")
            .select(col("label").alias(spec.key))
        )
        existing = {
            spec.name: union_all(
                [imported_keys, self.stored(spec).select(*spec.unique)],
                fill_missing=True,
            )
        }
        validated = validate_inserts(
            df, replace(spec, issues_keys=False, foreign_keys=()), existing, "staged_id"
        )
        return validated.replace("primary_key", "duplicate", "rule").withColumnRenamed(
            spec.key, "label"
        )

    def _labels(self, spec: TableSpec) -> DataFrame:
        """Return one table's key map from earlier batches, plus this batch if the table is already processed."""
        current_key_maps = [
            self._keys(table)
            for table in self.specs
            if table.name == spec.name and table.name in self.inserted
        ]
        return union_all(
            [self._earlier.filter(col("table_name") == spec.name), *current_key_maps]
        )

    def _meanings(self, fk: ForeignKey, child_rows: DataFrame) -> DataFrame:
        """Map each candidate foreign key value to its resolved key (`_meant`), or null if the parent was rejected."""
        parent_key_map = self._labels(fk.parent).select(
            col("label").alias(fk.column), "new_key", "outcome"
        )
        stored_keys = self.stored(fk.parent).select(col(fk.parent.key).alias(fk.column))
        resolved_key = when(count("outcome") > 0, F.max("new_key")).otherwise(
            col(fk.column)
        )
        candidates = prefilter(
            union_all([parent_key_map, stored_keys], fill_missing=True),
            child_rows,
            fk.column,
        )
        return candidates.groupBy(fk.column).agg(resolved_key.alias("_meant"))


def import_delivery(
    database: Database,
    staged: DataFrame,
    specs: Sequence[TableSpec],
    now: datetime,
    source_system: str,
) -> bool:
    """Atomically publish the imported rows, their key map, the quarantined rows and the last generated keys.

    Returns whether anything was published. After a system's first batch, a batch with no unprocessed rows is skipped.
    """
    if (
        key_map_table_name(source_system) in database
        and get_unprocessed_rows(database, staged, specs).isEmpty()
    ):
        return False
    with ScratchSpace(database.spark) as scratch:
        batch = Import(database, staged, specs, now, source_system, scratch)
        batch.publish(append={key_map_table_name(source_system): batch.key_map})
    return True
