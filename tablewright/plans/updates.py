"""Jobs that modify existing rows: keyed updates, order line changes, stock adjustments and order total repairs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.dialects import POSTGRES, Dialect
from tablewright.functions.logic import first_matching_rule
from tablewright.operators.changelog import (
    validate_edits,
    filter_table_edits,
    collapse_updates,
)
from tablewright.operators.constraints import faulty, filter_valid_rows
from tablewright.operators.diffs import apply_diff, pack_as_struct
from tablewright.operators.joins import lookup_join
from tablewright.operators.line_changes import line_diff, get_affected_orders
from tablewright.operators.mutations import update_rows
from tablewright.operators.stock import adjust_stock, clean_stock_changes
from tablewright.operators.totals import (
    refresh_totals,
    repair_totals,
    storable_recomputed_total,
)
from tablewright.plans.numbering import get_key_high_water_mark, last_issued
from tablewright.plans.triggers import fire_triggers, fire_triggers_on_diff
from tablewright.plans.violations import (
    OVERFLOWING_TOTALS,
    REJECTED_EDITS,
    REJECTED_STOCK_CHANGES,
    find_new_overflows,
)
from tablewright.schema import TableSpec
from tablewright.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace

SEEN_STOCK_CHANGES = "seen_stock_changes"
TOTAL_REPAIRS = "total_repairs"


def update_table(
    database: Database,
    spec: TableSpec,
    edits: DataFrame,
    now: datetime,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Apply a changelog's updates for one table as a single batch. Return the table with a `changed` flag per row."""
    validated = validate_edits(filter_table_edits(edits, spec, "update"), [spec], now)
    target = database.read(spec.name)
    rejected = database.unrecorded(
        REJECTED_EDITS, faulty(validated).select(*edits.columns, "rule"), "edit_seq"
    )
    updated = update_rows(
        target, collapse_updates(filter_valid_rows(validated), spec), spec, now, dialect
    )
    updated = fire_triggers(database, spec.name, updated, now, col("matched")).drop(
        "matched"
    )
    written = database.write_all({spec.name: updated, REJECTED_EDITS: rejected})
    database.publish(
        replace={spec.name: written[spec.name].only(target.columns)},
        append={REJECTED_EDITS: written[REJECTED_EDITS]},
    )
    return written[spec.name].read(database.spark)


def apply_line_changes(database: Database, changes: DataFrame, now: datetime) -> None:
    """Merge CDC records into the order lines, and refresh the totals of each changed line's old and new order."""
    spark = database.spark
    lines = database.read(ORDER_ITEMS.name)
    orders = database.read(ORDERS.name)
    with ScratchSpace(spark) as scratch:
        diff = scratch.keep(
            fire_triggers_on_diff(
                database, ORDER_ITEMS.name, line_diff(lines, changes), now
            )
        )
        merged = database.write(
            ORDER_ITEMS.name, apply_diff(lines, diff, ORDER_ITEMS.key)
        )
        refreshed = refresh_totals(
            orders, merged.read(spark), get_affected_orders(diff, "old", "new"), now
        )
        refreshed = fire_triggers(
            database,
            ORDERS.name,
            refreshed,
            now,
            storable_recomputed_total().isNotNull(),
        )
        written = database.write(ORDERS.name, refreshed)
        database.publish(
            replace={
                ORDER_ITEMS.name: merged,
                ORDERS.name: written.only(orders.columns),
            },
            append={
                OVERFLOWING_TOTALS: find_new_overflows(database, written.read(spark))
            },
            values={
                last_issued(ORDER_ITEMS.key): get_key_high_water_mark(
                    database, ORDER_ITEMS, diff
                )
            },
        )


def apply_stock_changes(
    database: Database, changes: DataFrame, now: datetime
) -> DataFrame:
    """Apply the stock changes that have not been processed yet. Return the products as `adjust_stock` does.

    Changes with a null quantity, and all changes for a product whose stock would overflow, are quarantined.
    """
    products = database.read(PRODUCTS.name)
    new_changes = database.unrecorded(SEEN_STOCK_CHANGES, changes, "change_id")
    updated = adjust_stock(products, clean_stock_changes(new_changes), now)
    written = database.write_all(
        {
            PRODUCTS.name: fire_triggers(
                database, PRODUCTS.name, updated, now, col("outcome") == "adjusted"
            ),
            SEEN_STOCK_CHANGES: new_changes.select("change_id").distinct(),
        }
    )
    result = written[PRODUCTS.name].read(database.spark)
    overflows = result.filter(col("outcome") == "overflow").select(
        "product_id", "outcome"
    )
    rule = first_matching_rule(
        {
            "not_null": col("quantity_change").isNull(),
            "range": col("outcome").isNotNull(),
        }
    )
    rejected = faulty(
        lookup_join(new_changes, overflows, "product_id").select(
            *changes.columns, rule.alias("rule")
        )
    )
    database.publish(
        replace={PRODUCTS.name: written[PRODUCTS.name].only(products.columns)},
        append={
            SEEN_STOCK_CHANGES: written[SEEN_STOCK_CHANGES],
            REJECTED_STOCK_CHANGES: rejected.distinct(),
        },
    )
    return result


def repair_stored_totals(
    database: Database, now: datetime, save_as: str = TOTAL_REPAIRS
) -> DataFrame:
    """Repair incorrect order totals, and return all orders as `repair_totals` does.

    The diff is saved under the name `save_as` so that `revert_saved_diff` can undo the repair. If
    there is nothing to repair, any previously saved diff is left unchanged.
    """
    orders = database.read(ORDERS.name)
    checked = repair_totals(orders, database.read(ORDER_ITEMS.name), now)
    is_repaired = col("outcome") == "repaired"
    written = database.write(
        ORDERS.name, fire_triggers(database, ORDERS.name, checked, now, is_repaired)
    )
    result = written.read(database.spark)
    repaired = result.filter(is_repaired).select(orders.columns)
    if not repaired.isEmpty():
        diff = pack_as_struct(orders, ORDERS.key, "old").join(
            pack_as_struct(repaired, ORDERS.key, "new"), ORDERS.key
        )
        database.publish(
            replace={ORDERS.name: written.only(orders.columns), save_as: diff}
        )
    return result
