"""Insert staged rows, applying the schema's defaults, checks, foreign keys, unique constraints and key generation.

Every validated staged row is recorded in a load log, which is published atomically with the inserted and
quarantined rows. Reruns skip logged rows, so no row is ever inserted or quarantined twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tablewright.dialects import POSTGRES, Dialect
from tablewright.functions.times import moment
from tablewright.operators.constraints import conform_to_spec, faulty, filter_valid_rows
from tablewright.operators.diffs import pack_as_struct
from tablewright.operators.inserts import INSERTED_AT, validate_inserts
from tablewright.operators.joins import lookup_join, prefilter, union_all
from tablewright.operators.mutations import apply_timestamp_precision
from tablewright.operators.ordered import number_rows
from tablewright.operators.totals import refresh_totals
from tablewright.plans.numbering import get_key_high_water_mark, last_issued
from tablewright.plans.triggers import fire_triggers
from tablewright.plans.violations import (
    OVERFLOWING_TOTALS,
    REJECTED_STAGED_ROWS,
    find_new_overflows,
    require_no_violations,
)
from tablewright.schema import UPDATED_AT_COLUMN, Tables, TableSpec
from tablewright.session import map_concurrently
from tablewright.shop import ORDER_ITEMS, ORDERS
from tablewright.sources.database import TableContents, Database
from tablewright.sources.scratch import ScratchSpace

LOAD_LOG = "load_log"

# The `rule` value for a valid row that is rejected only because another row in its batch is invalid.
BATCH_FAILED = "batch_failed"

# Columns that identify the origin of a staged row.
LINEAGE_COLUMNS = ("staged_id", "batch_id", "source_dialect", "table_name")


@dataclass(frozen=True)
class LoadRules:
    """Options that control how a load validates and inserts rows.

    By default, parent tables are loaded first. A staged row cannot reference a key generated by the same load,
    since its producer could not know that key, unless `sees_issued_keys` is set. With `in_arrival_order`, a row is
    validated against exactly the rows inserted before it. With `whole_batches`, one invalid row rejects all rows
    for the same table in its batch.

    The dialect determines how unique values are compared, whether timestamps are rounded and whether order items
    refresh order totals. If `cells` is false, rows hold plain values instead of exported text, so DEFAULT is
    treated as a literal string.
    """

    dialect: Dialect = POSTGRES
    sees_issued_keys: bool = False
    in_arrival_order: bool = False
    whole_batches: bool = False
    cells: bool = True


class Load:
    """Validation results for the unprocessed staged rows. The database is unchanged until `publish` is called.

    `judged` holds every row, conformed to the schema and with its `rule`, and `inserted` holds the accepted
    rows as they will be stored. Both are keyed by table name and include the lineage columns.

    A caller that tracks the stored keys and unique values can pass those referenced by the staged rows as
    `known`. In that case no table is read, and new keys continue from the saved high-water marks.
    """

    def __init__(
        self,
        database: Database,
        staged: DataFrame,
        specs: Sequence[TableSpec],
        now: datetime,
        rules: LoadRules = LoadRules(),
        scratch: ScratchSpace | None = None,
        known: Tables | None = None,
    ):
        self.database = database
        self.specs = specs
        self.now = now
        self.rules = rules
        self.known = known
        self.scratch = scratch or ScratchSpace(database.spark)
        self.staged = get_unprocessed_rows(database, staged, specs)
        self.judged: dict[str, DataFrame] = {}
        self.inserted: dict[str, DataFrame] = {}
        self.refreshed: DataFrame | None = None
        self.last_keys: dict[str, int] = {}

        pending = list(specs)
        while pending:
            ready = [
                spec
                for spec in pending
                if not set(self._parents_loaded_first(spec)) & set(pending)
            ]
            map_concurrently(database.spark, self._decide, ready)
            pending = [spec for spec in pending if spec not in ready]

    @property
    def log(self) -> DataFrame:
        """Each staged row's `outcome`: the rule it violated, or 'inserted'."""
        outcome = coalesce("rule", lit("inserted")).alias("outcome")
        return union_all(
            df.select(*LINEAGE_COLUMNS, outcome) for df in self.judged.values()
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows as they were staged, with the `rule` each one violated."""
        violations = union_all(
            faulty(df).select("staged_id", "rule") for df in self.judged.values()
        )
        return prefilter(self.staged, violations, "staged_id", distinct=False).join(
            violations, "staged_id"
        )

    def stored(self, spec: TableSpec) -> DataFrame:
        return self.known[spec.name] if self.known else self.database.read(spec.name)

    def table_after(self, spec: TableSpec) -> DataFrame:
        new_rows = (
            [self.inserted[spec.name].drop(*LINEAGE_COLUMNS)]
            if spec in self.specs
            else []
        )
        return union_all([self.database.read(spec.name), *new_rows], fill_missing=True)

    def commit(self, values: Mapping[str, Any] | None = None) -> None:
        """Publish the load, including the effects of the dialect's triggers.

        If the dialect maintains totals, `refreshed` is set to the orders with new items, with `overflow` flagging
        those whose new total is out of range. Only the orders in `refreshed` are rewritten.
        """
        database = self.database
        if not (self.rules.dialect.maintains_totals and ORDER_ITEMS in self.specs):
            return self.publish(values=values)
        new_items = filter_valid_rows(self.judged[ORDER_ITEMS.name])
        orders = self.table_after(ORDERS)
        order_items = union_all(
            [database.read(ORDER_ITEMS.name), new_items], fill_missing=True
        )
        affected_orders = orders.join(
            new_items.select(ORDERS.key).distinct(), ORDERS.key, "left_semi"
        )
        refreshed = refresh_totals(affected_orders, order_items, new_items, self.now)
        refreshed = fire_triggers(
            database, ORDERS.name, refreshed, self.now, ~col("overflow")
        )
        self.refreshed = self.scratch.keep(refreshed)
        self.publish(
            append={OVERFLOWING_TOTALS: find_new_overflows(database, self.refreshed)},
            patch={
                ORDERS.name: pack_as_struct(
                    self.refreshed.select(orders.columns), ORDERS.key, "new"
                )
            },
            values=values,
        )

    def publish(
        self,
        replace: TableContents | None = None,
        append: TableContents | None = None,
        patch: TableContents | None = None,
        values: Mapping[str, Any] | None = None,
    ) -> None:
        """Publish the new rows, load log, quarantined rows and key high-water marks, plus any changes passed in."""
        new_rows = {
            name: df
            for name, df in self.inserted.items()
            if name not in (replace or {})
        }
        appends = {
            **new_rows,
            LOAD_LOG: self.log,
            REJECTED_STAGED_ROWS: self.rejected,
            **(append or {}),
        }
        unwritten = {
            name: contents
            for name, contents in appends.items()
            if isinstance(contents, DataFrame)
        }
        written = self.database.write_all(unwritten)
        values = {**self.last_keys, **(values or {})}
        self.database.publish(
            replace=replace, append=appends | written, patch=patch, values=values
        )
        self.inserted |= {
            name: written[name].read(self.database.spark) for name in new_rows
        }

    def _parents_loaded_first(self, spec: TableSpec) -> list[TableSpec]:
        parents = [fk.parent for fk in spec.foreign_keys if fk.parent in self.specs]
        generated_keys_visible = (
            self.rules.in_arrival_order or self.rules.sees_issued_keys
        )
        return [
            parent
            for parent in parents
            if generated_keys_visible or not parent.issues_keys
        ]

    def _judge(self, spec: TableSpec, staged: DataFrame) -> DataFrame:
        tables = {
            table.name: self.stored(table)
            for table in (spec, *(fk.parent for fk in spec.foreign_keys))
        }
        for parent in self._parents_loaded_first(spec):
            arrival_columns = (
                [col("staged_id").alias(INSERTED_AT)]
                if self.rules.in_arrival_order
                else []
            )
            new_keys = self.inserted[parent.name].select(parent.key, *arrival_columns)
            tables[parent.name] = union_all(
                [tables[parent.name].select(parent.key), new_keys], fill_missing=True
            )
        conformed = conform_to_spec(
            staged, spec, self.now, keep=LINEAGE_COLUMNS, cells=self.rules.cells
        )
        return validate_inserts(
            conformed, spec, tables, "staged_id", self.rules.dialect
        )

    def _decide(self, spec: TableSpec) -> None:
        validated = self.scratch.keep(
            self._judge(spec, self.staged.filter(col("table_name") == spec.name))
        )
        if self.rules.whole_batches:
            validated = self.scratch.keep(_fail_whole_batches(validated))

        inserted = filter_valid_rows(validated)
        if spec.issues_keys:
            value_name = last_issued(spec.key)
            last_key = (
                self.database.value(value_name)
                if self.known
                else get_key_high_water_mark(self.database, spec)
            )
            inserted, self.last_keys[value_name] = number_rows(
                inserted, ["staged_id"], spec.key, last_key
            )
        if spec.stamped:
            inserted = inserted.withColumn(
                UPDATED_AT_COLUMN, moment(self.now, spec[UPDATED_AT_COLUMN].type)
            )
        inserted = fire_triggers(
            self.database,
            spec.name,
            apply_timestamp_precision(inserted, self.rules.dialect),
            self.now,
        )
        self.judged[spec.name], self.inserted[spec.name] = validated, inserted


def get_unprocessed_rows(
    database: Database, staged: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the staged rows for the given tables that are not yet in the load log."""
    candidates = staged.filter(col("table_name").isin([spec.name for spec in specs]))
    return database.unrecorded(LOAD_LOG, candidates, "staged_id")


def _fail_whole_batches(validated: DataFrame) -> DataFrame:
    failed = (
        faulty(validated)
        .select("batch_id", lit(BATCH_FAILED).alias("batch_rule"))
        .distinct()
    )
    return (
        lookup_join(validated, failed, "batch_id")
        .withColumn("rule", coalesce("rule", "batch_rule"))
        .drop("batch_rule")
    )


def load_staged(
    database: Database,
    staged: DataFrame,
    specs: Sequence[TableSpec],
    now: datetime,
    rules: LoadRules = LoadRules(),
    strict: bool = False,
) -> Load:
    """Load the staged rows for the given tables. Existing rows are unchanged, except for totals the dialect maintains.

    With `strict`, any rejected row raises `ConstraintViolation` and nothing is loaded.
    """
    load = Load(database, staged, specs, now, rules)
    if strict:
        require_no_violations(load.rejected, "some staged rows break a rule")
    load.commit()
    return load


def load_lines_with_totals(
    database: Database, staged: DataFrame, now: datetime
) -> DataFrame:
    """Load staged order items and atomically update the totals and timestamps of the affected orders.

    Returns those orders with `lines_added`, `first_item_id` and an `overflow` flag for out-of-range totals.
    """
    load = load_staged(
        database,
        staged,
        [ORDER_ITEMS],
        now,
        LoadRules(replace(POSTGRES, maintains_totals=True)),
    )
    added_per_order = load.inserted[ORDER_ITEMS.name].groupBy("order_id")
    added_per_order = added_per_order.agg(
        count("*").alias("lines_added"), F.min("order_item_id").alias("first_item_id")
    )
    return added_per_order.join(load.refreshed.drop("fresh_total"), "order_id")
