"""Cache the keys and unique values a streaming load needs in the state store, to avoid table scans in each batch.

The state holds only those values. It is built from the tables after the first batch, and rebuilt after a batch
that follows another job's write. While other jobs keep writing, batches read the tables and no state is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.operators.constraints import conform_to_spec
from tablewright.operators.inserts import unique_comparison_key
from tablewright.operators.joins import union_all
from tablewright.plans.loading import LoadRules
from tablewright.schema import Field, Tables, TableSpec
from tablewright.session import create_empty_df
from tablewright.sources.database import Database
from tablewright.streaming.side_streams import SideStream

# The state is rebuilt after this many batches, which evicts entries that are no longer needed.
MAX_STEPS = 2000

_VALUES_SCHEMA = "kind string, compared string, value string, asked boolean"


class KnownValues:
    """Cache of the keys and unique values in the target tables of the stream `name` and in their parent tables."""

    def __init__(
        self,
        database: Database,
        name: str,
        specs: Sequence[TableSpec],
        rules: LoadRules,
    ):
        self.database = database
        self.specs = specs
        self.rules = rules
        self.state = SideStream(
            database, f"{name}_values", _VALUES_SCHEMA, _find_existing_values, "update"
        )
        self._last_version = f"last_version.{name}"
        parent_tables = [
            foreign_key.parent for spec in specs for foreign_key in spec.foreign_keys
        ]
        self._tables = list(dict.fromkeys([*specs, *parent_tables]))
        key_lookup_tables = [
            table
            for table in self._tables
            if table in parent_tables or not table.issues_keys
        ]
        self._watched = [(table, table[table.key]) for table in key_lookup_tables]
        self._watched += [
            (spec, spec[column]) for spec in specs for column in spec.unique
        ]

    @property
    def is_undisturbed(self) -> bool:
        """True if no other job has written to the tables since the stream's last batch."""
        last_version = self.database.value(self._last_version, self.database.version)
        return self.database.unchanged_since(
            last_version, [table.name for table in self._tables]
        )

    @property
    def is_current(self) -> bool:
        return self.is_undisturbed and 0 < self.state.step <= MAX_STEPS

    def mentioned_in(self, staged_df: DataFrame, now: datetime) -> Tables | None:
        """Return each table's existing values that the staged rows contain or reference, or None if the cache is invalid."""
        if not self.is_current:
            return None
        lookup_dfs = []
        for spec in self.specs:
            conformed_df = conform_to_spec(
                staged_df.filter(col("table_name") == spec.name),
                spec,
                now,
                cells=self.rules.cells,
            )
            lookup_dfs += self._values({spec.name: conformed_df})
            for foreign_key in spec.foreign_keys:
                lookup_dfs += self._values(
                    {
                        foreign_key.parent.name: conformed_df.select(
                            col(foreign_key.column).alias(foreign_key.parent.key)
                        )
                    }
                )
        existing_df = self.state.ask(
            self._all(lookup_dfs).drop("value").withColumn("asked", lit(True))
        )
        return {table.name: self._as_rows(existing_df, table) for table in self._tables}

    def after(self, inserted: Tables) -> dict[str, Any]:
        """Update or invalidate the cache for a batch's inserts, and return the metadata to publish with the batch."""
        version_metadata = {self._last_version: self.database.version + 1}
        if not self.is_undisturbed or not self._watched:
            return version_metadata | self.state.forget()
        stored_tables = (
            {}
            if self.is_current
            else self.database.read_all(table.name for table in self._tables)
        )
        return version_metadata | self.state.remember(
            self._all(self._values(inserted) + self._values(stored_tables)),
            bool(stored_tables),
        )

    def _values(self, tables: Tables) -> list[DataFrame]:
        return [
            tables[table.name].select(
                lit(_qualified_column_name(table, field)).alias("kind"),
                unique_comparison_key(field, self.rules.dialect)
                .cast("string")
                .alias("compared"),
                col(field.name).cast("string").alias("value"),
            )
            for table, field in self._watched
            if table.name in tables and field.name in tables[table.name].columns
        ]

    def _all(self, values: list[DataFrame]) -> DataFrame:
        return union_all(
            [
                create_empty_df(self.database.spark, _VALUES_SCHEMA).drop("asked"),
                *values,
            ]
        ).dropna()

    def _as_rows(self, existing_df: DataFrame, table: TableSpec) -> DataFrame:
        """Return one row per existing value of the table, with that value in its column and null in the others."""

        def select_field_values(field: Field) -> DataFrame:
            field_df = existing_df.filter(
                col("kind") == _qualified_column_name(table, field)
            )
            return field_df.select(col("value").cast(field.type).alias(field.name))

        field_dfs = [
            select_field_values(field) for spec, field in self._watched if spec == table
        ]
        return union_all(
            [create_empty_df(self.database.spark, table.schema), *field_dfs],
            fill_missing=True,
        )


def _qualified_column_name(table: TableSpec, field: Field) -> str:
    return f"{table.name}.{field.name}"


def _find_existing_values(values: DataFrame) -> DataFrame:
    """Return the requested values that exist. Partial aggregation before the shuffle prevents skew from hot keys."""
    aggregated_df = values.groupBy("kind", "compared").agg(
        F.min("value").alias("value"), F.max("asked").alias("asked")
    )
    return aggregated_df.filter("asked AND value IS NOT NULL").select("kind", "value")
