"""Simulate sequential statement execution, with all constraints and triggers applied to each statement.

The other batch operators consider only the latest change per key. Here, a statement that fails or matches
no row leaves the state unchanged for the next one. This still needs no sequential replay across keys:
the state before each statement is derived per key using an aggregate or an ordered scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from tablewright.dialects import Dialect
from tablewright.functions.logic import first_matching_rule, or_false
from tablewright.functions.money import as_order_total, line_amount
from tablewright.functions.times import moment
from tablewright.operators.balances import compute_bounded_balance
from tablewright.operators.cascades import mark_removals, remaining, with_orphan_flag
from tablewright.operators.changelog import filter_table_edits, collapse_updates
from tablewright.operators.diffs import apply_diff
from tablewright.operators.joins import lookup_join, prefilter, split_by_keys
from tablewright.operators.line_changes import (
    LINE_KEY,
    deduplicate_and_order_changes,
    line_diff,
    filter_by_op,
    compute_order_deltas,
)
from tablewright.operators.mutations import update_rows
from tablewright.operators.ordered import SlicedWindow
from tablewright.operators.stock import (
    MAX_STOCK,
    MIN_STOCK,
    deduplicate_stock_changes,
    with_stock,
)
from tablewright.operators.totals import with_line_sums
from tablewright.schema import Tables, TableSpec
from tablewright.shop import ORDERS
from tablewright.sources.scratch import ScratchSpace


def apply_edits(
    tables: Tables,
    specs: Sequence[TableSpec],
    edits: DataFrame,
    now: datetime,
    dialect: Dialect,
    scratch: ScratchSpace,
) -> dict[str, DataFrame]:
    """Apply well-formed updates and deletes in ascending `edit_seq` order and return the resulting tables."""
    editable_specs = [spec for spec in specs if spec.editable]
    deletes = {
        spec.name: filter_table_edits(edits, spec, "delete")
        .select("row_key", "edit_seq")
        .toDF(spec.key, "step")
        for spec in editable_specs
    }
    result = {
        name: remaining(marked)
        for name, marked in mark_removals(tables, specs, deletes, scratch).items()
    }
    updates = edits.filter(col("op") == "update")
    if dialect.stamps_only_changes:
        cell_window = SlicedWindow(
            updates, ["edit_seq"], within=["table_name", "row_key", "column_name"]
        )
        updates = scratch.keep(
            cell_window.previous(updates, struct("value"), "earlier")
        )
    for spec in editable_specs:
        table_updates = filter_table_edits(updates, spec, "update")
        keys = table_updates.select(col("row_key").alias(spec.key))
        if dialect.stamps_only_changes:
            stored = prefilter(tables[spec.name], keys, spec.key, distinct=False)
            table_updates = _with_update_timestamps(table_updates, stored, spec, now)
        last_updated_at = max_by(
            "new_updated_at", when(col("new_updated_at").isNotNull(), col("edit_seq"))
        )
        collapsed_updates = collapse_updates(table_updates, spec, last_updated_at)
        affected, unaffected = split_by_keys(
            result[spec.name], keys, spec.key, distinct=False
        )
        updated = update_rows(affected, collapsed_updates, spec, now, dialect).drop(
            "matched", "changed"
        )
        result[spec.name] = updated.unionByName(unaffected)
    return result


def _with_update_timestamps(
    updates: DataFrame, table: DataFrame, spec: TableSpec, now: datetime
) -> DataFrame:
    """Default `new_updated_at` to `now` for updates that change the previous (`earlier` or stored) value."""
    values_by_column = map_from_arrays(
        lit([field.name for field in spec.editable]),
        array(*(col(field.name).cast("string") for field in spec.editable)),
    )
    previous_value = when(
        col("earlier").isNull(), col("stored")[col("column_name")]
    ).otherwise(col("earlier.value"))
    updated_at = coalesce(
        "new_updated_at", when(~previous_value.eqNullSafe(col("value")), moment(now))
    )
    stored = table.select(spec.key, values_by_column).toDF("row_key", "stored")
    return lookup_join(updates, stored, "row_key", "inner").withColumn(
        "new_updated_at", updated_at
    )


def validate_line_changes(
    changes: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate changes and set `rule` on those with no effect: 'primary_key', 'no_such_row' or 'foreign_key'.

    A line exists after any insert with valid foreign keys, whether it succeeded or hit a duplicate key,
    and never exists after a delete. Existence therefore does not depend on earlier validation results.
    """
    deduped_changes, line_window = deduplicate_and_order_changes(changes)
    parents = {
        key: table.select(key, lit(False))
        for key, table in (("order_id", orders), ("product_id", products))
    }
    flagged = with_orphan_flag(deduped_changes, parents, references=changes)

    op = col("op")
    has_valid_refs = expr(
        "NOT orphaned AND order_id IS NOT NULL AND product_id IS NOT NULL"
    )
    exists_after = when(op == "delete", False).when(
        (op == "insert") & has_valid_refs, True
    )
    exists_before = or_false(coalesce("left_present", "stored"))
    rule = first_matching_rule(
        {
            "primary_key": (op == "insert") & exists_before,
            "no_such_row": (op != "insert") & ~exists_before,
            "foreign_key": (op != "delete") & ~has_valid_refs,
        }
    )
    flagged = lookup_join(
        line_window.previous(flagged, exists_after, "left_present"),
        lines.selectExpr(LINE_KEY, "true AS stored"),
        LINE_KEY,
    )
    return flagged.select(*changes.columns, rule.alias("rule"))


def replay_line_changes(lines: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Apply the accepted changes to `lines`. Reinserting a line resets its `created_at`."""
    latest_inserts = (
        filter_by_op(accepted_changes, "insert")
        .groupBy(LINE_KEY)
        .agg(max_by("changed_at", "change_seq").alias("inserted_at"))
    )
    diff = line_diff(lines, accepted_changes).join(latest_inserts, LINE_KEY, "left")
    new_state = col("new").withField(
        "created_at", coalesce("inserted_at", "new.created_at")
    )
    return apply_diff(lines, diff.withColumn("new", new_state), LINE_KEY)


def order_deltas_from_inserts(new_lines: DataFrame) -> DataFrame:
    """Return order deltas, as in `compute_order_deltas`, for new lines inserted in ascending key order."""
    amounts = new_lines.withColumn("amount", line_amount())
    return amounts.selectExpr(
        f"{LINE_KEY} AS change_seq", "order_id", "amount", "true AS holds_line"
    )


def order_deltas_from_changes(
    lines: DataFrame, accepted_changes: DataFrame
) -> DataFrame:
    return compute_order_deltas(
        lines,
        accepted_changes,
        SlicedWindow(accepted_changes, ["change_seq"], within=[LINE_KEY]),
    )


def fire_total_triggers(
    orders: DataFrame, lines: DataFrame, deltas: DataFrame, now: datetime
) -> DataFrame:
    """Return the orders with totals refreshed for `deltas`, using `lines` as the initial state.

    The trigger refreshes only the order the line belongs to. A sum that overflows leaves the order
    unchanged, so each order ends with the last refreshed sum that was in range.
    """
    triggering_deltas = deltas.filter("holds_line")
    orders, unaffected = split_by_keys(
        orders, triggering_deltas, "order_id", distinct=False
    )
    lines = prefilter(lines, triggering_deltas, "order_id", distinct=False)
    order_window = SlicedWindow(deltas, ["change_seq"], within=["order_id"])
    refreshes = order_window.running_sum(deltas, col("amount"), "moved").filter(
        "holds_line"
    )
    totals = (
        lookup_join(
            refreshes,
            with_line_sums(orders.select("order_id"), lines),
            "order_id",
            "inner",
        )
        .withColumn(
            "total_amount", as_order_total(col("computed_total") + col("moved"))
        )
        .filter(col("total_amount").isNotNull())
        .groupBy("order_id")
        .agg(max_by("total_amount", "change_seq").alias("total_amount"))
    )
    return (
        update_rows(orders, totals, ORDERS, now)
        .drop("matched", "changed")
        .unionByName(unaffected)
    )


def validate_stock_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated changes for known products with `stock_after` and any violated `rule`: 'not_null', 'range'."""
    adjustments = with_stock(deduplicate_stock_changes(changes), products, "inner")
    adjustments = adjustments.withColumns(
        {"opening": col("stock_quantity"), "delta": col("quantity_change")}
    )
    balances = compute_bounded_balance(
        adjustments,
        "product_id",
        ["changed_at", "change_id"],
        MIN_STOCK,
        MAX_STOCK,
        cut_by=changes,
    )
    rule = first_matching_rule(
        {"not_null": col("delta").isNull(), "range": ~col("accepted")}
    )
    return balances.select(
        *changes.columns,
        col("balance").cast("int").alias("stock_after"),
        rule.alias("rule"),
    )
