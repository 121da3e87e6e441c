"""Replay all of a database's change feeds, statement by statement, with the semantics of a given dialect.

The feeds have no global ordering, so they run sequentially, each in its own order:

1. staged rows, as inserts by `staged_id`;
2. the changelog's updates and deletes, by `edit_seq` (guards apply only to deploys and are skipped);
3. order item changes, by `change_seq`;
4. stock changes, as calls to the stock procedure by `changed_at`.

A statement that violates a constraint has no effect and is quarantined with the violated rule. Existing rows
that are invalid in the dialect are quarantined up front, so the four tables end up with
unique keys, unique emails and no orphans.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.dialects import Dialect
from tablewright.operators.cascades import mark_orphans
from tablewright.operators.constraints import faulty, filter_valid_rows
from tablewright.operators.joins import split_by_keys
from tablewright.operators.line_changes import OPS, filter_by_op
from tablewright.operators.mutations import apply_timestamp_precision
from tablewright.operators.statements import (
    fire_total_triggers,
    validate_line_changes,
    validate_stock_changes,
    order_deltas_from_changes,
    order_deltas_from_inserts,
    apply_edits,
    replay_line_changes,
)
from tablewright.operators.stock import adjust_stock
from tablewright.plans.deploy import validate
from tablewright.plans.loading import Load, LoadRules
from tablewright.plans.migrations import duplicate_customers
from tablewright.plans.numbering import max_across_frames, last_issued
from tablewright.plans.violations import (
    REJECTED_EDITS,
    REJECTED_LINE_CHANGES,
    REJECTED_STOCK_CHANGES,
    quarantine_table_name,
)
from tablewright.schema import Tables
from tablewright.session import run_concurrently
from tablewright.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHOP
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace

_STAGES_DONE = "replay.stages_done"


@dataclass(frozen=True)
class Replay:
    """Applies the four feeds to the `stored` tables and writes the results to `database`."""

    database: Database
    stored: Tables
    staged_rows: DataFrame
    edits: DataFrame
    line_changes: DataFrame
    stock_changes: DataFrame
    now: datetime
    dialect: Dialect

    def run(self) -> None:
        """Run the remaining stages, publishing each on completion so that an interrupted replay can resume."""
        stages = (
            self._admit_stored_rows,
            self._insert,
            self._edit,
            self._change_lines_and_stock,
        )
        for stage_no, stage in enumerate(stages, start=1):
            if stage_no > self.database.value(_STAGES_DONE, 0):
                with ScratchSpace(self.database.spark) as scratch:
                    stage(scratch, {_STAGES_DONE: stage_no})

    def _admit_stored_rows(self, scratch: ScratchSpace, progress: dict) -> None:
        customers = self.stored[CUSTOMERS.name]
        duplicates = scratch.keep(duplicate_customers(customers, self.dialect))
        deduplicated = {
            **self.stored,
            CUSTOMERS.name: customers.join(duplicates, CUSTOMERS.key, "left_anti"),
        }
        orphans, valid = self.database.write_split(
            mark_orphans(deduplicated, SHOP), col("orphaned")
        )
        quarantined = {
            name: folder.only(self.stored[name].columns)
            for name, folder in orphans.items()
        }
        quarantined[CUSTOMERS.name] = customers.join(
            duplicates, CUSTOMERS.key, "left_semi"
        )
        # Keys in the order item feed have already been issued, so newly loaded items must get higher ones.
        max_item_id = max_across_frames(
            ORDER_ITEMS.key,
            self.stored[ORDER_ITEMS.name],
            filter_by_op(self.line_changes, *OPS),
        )
        self.database.publish(
            replace={
                name: folder.only(self.stored[name].columns)
                for name, folder in valid.items()
            },
            append={
                quarantine_table_name(name): contents
                for name, contents in quarantined.items()
            },
            values={
                **progress,
                last_issued(CUSTOMERS.key): max_across_frames(CUSTOMERS.key, customers),
                last_issued(ORDER_ITEMS.key): max_item_id,
            },
        )

    def _insert(self, scratch: ScratchSpace, progress: dict) -> None:
        rules = LoadRules(self.dialect, in_arrival_order=True)
        load = Load(self.database, self.staged_rows, SHOP, self.now, rules, scratch)
        refreshed = {}
        if self.dialect.maintains_totals:
            deltas = scratch.keep(
                order_deltas_from_inserts(load.inserted[ORDER_ITEMS.name])
            )
            order_items = self.database.read(ORDER_ITEMS.name)
            refreshed[ORDERS.name] = fire_total_triggers(
                load.table_after(ORDERS), order_items, deltas, self.now
            )
        load.publish(replace=refreshed, values=progress)

    def _edit(self, scratch: ScratchSpace, progress: dict) -> None:
        changelog = validate(self.edits, self.now)
        tables = self.database.read_all(spec.name for spec in SHOP)
        edited = apply_edits(
            tables,
            SHOP,
            scratch.keep(changelog.statements),
            self.now,
            self.dialect,
            scratch,
        )
        self.database.publish(
            replace=self._stored_form(edited),
            append={REJECTED_EDITS: changelog.faults},
            values=progress,
        )

    def _change_lines_and_stock(self, scratch: ScratchSpace, progress: dict) -> None:
        """Apply the order item and stock feeds. Item changes never affect stock, so both are validated concurrently."""
        products, orders, order_items = (
            self.database.read(spec.name) for spec in (PRODUCTS, ORDERS, ORDER_ITEMS)
        )
        # Most order items are unchanged, so split them off to bypass the joins.
        affected_items, unchanged_items = split_by_keys(
            order_items, self.line_changes, ORDER_ITEMS.key, distinct=False
        )
        affected_items = scratch.keep(affected_items)
        item_changes, stock_changes = run_concurrently(
            self.database.spark,
            lambda: scratch.keep(
                validate_line_changes(
                    self.line_changes, affected_items, orders, products
                )
            ),
            lambda: scratch.keep(validate_stock_changes(self.stock_changes, products)),
        )
        tables = {
            ORDER_ITEMS.name: replay_line_changes(
                affected_items, filter_valid_rows(item_changes)
            ).unionByName(unchanged_items),
            PRODUCTS.name: adjust_stock(
                products, filter_valid_rows(stock_changes), self.now
            ).select(products.columns),
        }
        if self.dialect.maintains_totals:
            deltas = scratch.keep(
                order_deltas_from_changes(
                    affected_items, filter_valid_rows(item_changes)
                )
            )
            tables[ORDERS.name] = fire_total_triggers(
                orders, order_items, deltas, self.now
            )
        self.database.publish(
            replace=self._stored_form(tables),
            append={
                REJECTED_LINE_CHANGES: faulty(item_changes),
                REJECTED_STOCK_CHANGES: faulty(stock_changes),
            },
            values=progress,
        )

    def _stored_form(self, tables: Tables) -> dict[str, DataFrame]:
        return {
            name: apply_timestamp_precision(df, self.dialect)
            for name, df in tables.items()
        }
