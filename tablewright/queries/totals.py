"""Queries that compute, reconcile and repair order totals, and simulate the line triggers that maintain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tablewright.functions.money import as_order_total
from tablewright.operators import totals
from tablewright.operators.line_changes import (
    IMAGE_COLUMNS,
    LINE_KEY,
    line_diff,
    filter_by_op,
    get_affected_orders,
    build_total_history,
    simulate_trigger_totals,
    with_offsetting_lines,
)
from tablewright.plans.updates import repair_stored_totals
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.sources.scratch import materialize
from tablewright.sources.shop_data import ShopData

_LINE_COUNT = "(SELECT count(*) FROM shop_order_items l WHERE l.order_id = o.order_id)"
_LINE_EXISTS = "order_item_id IN (SELECT order_item_id FROM shop_order_items)"
_STORED_ORDER_IDS_OF_CHANGED_LINES = (
    "SELECT order_id FROM shop_order_items SEMI JOIN winners USING (order_item_id)"
)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's stored total and the total computed from its lines, which is null on overflow."""
    data = ShopData(spark, data_dir)
    return totals.with_line_sums(data["orders"], data["order_items"]).select(
        "order_id",
        col("total_amount").alias("stored_total"),
        as_order_total("computed_total").alias("order_total"),
        "line_count",
    )


ORDER_TOTALS_SQL = f"""
SELECT order_id, total_amount AS stored_total, {sql.try_line_sum("shop_order_items")} AS order_total,
       {_LINE_COUNT} AS line_count
FROM shop_orders o"""


def order_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose stored total differs from the sum of their lines."""
    data = ShopData(spark, data_dir)
    return totals.total_drift(data["orders"], data["order_items"])


ORDER_TOTAL_DRIFT_SQL = f"""
SELECT *, stored_total - computed_total AS drift
FROM (SELECT order_id, total_amount AS stored_total, {sql.line_sum("shop_order_items")} AS computed_total
      FROM shop_orders o)
WHERE stored_total <> computed_total"""


def repair_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix incorrect totals and set their `updated_at`. Returns one row per order, with its old total for rollback."""
    database = ShopData(spark, data_dir).working_copy("orders", "order_items")
    orders = repair_stored_totals(database, AS_OF)
    return orders.select(
        "order_id", "old_total", "total_amount", "updated_at", "outcome"
    )


REPAIR_ORDER_TOTALS_SQL = f"""
SELECT order_id, s.total_amount AS old_total, coalesce(fresh, s.total_amount) AS total_amount,
       if(fresh <> s.total_amount, {sql.NOW}, s.updated_at) AS updated_at,
       CASE WHEN fresh = s.total_amount THEN 'correct' WHEN fresh IS NULL THEN 'overflow' ELSE 'repaired' END AS outcome
FROM (SELECT *, {sql.try_line_sum("shop_order_items")} AS fresh FROM shop_orders o) s"""


def monthly_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts, customer counts and revenue (stored and computed from lines) by month and status."""
    data = ShopData(spark, data_dir)
    return totals.monthly_report(data["orders"], data["order_items"])


MONTHLY_ORDER_REPORT_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, status, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(total_amount) AS stored_total,
       sum(lines)::BIGINT AS line_count, sum(amount) AS computed_total
FROM (SELECT *, {_LINE_COUNT} AS lines, {sql.line_sum("shop_order_items")} AS amount FROM shop_orders o)
GROUP BY ALL"""


def _apply_changes_for_op(data: ShopData, op: str) -> tuple[DataFrame, DataFrame]:
    """Apply only the changes of type `op`, and return the diff and the lines to sum for the new totals.

    Inserts apply only to new lines; updates and deletes apply only to existing lines.
    """
    lines = data["order_items"].select(LINE_KEY, *IMAGE_COLUMNS)
    diff = line_diff(lines, filter_by_op(data["line_changes"], op))
    diff = materialize(
        diff.filter(col("old").isNull() if op == "insert" else col("old").isNotNull())
    )
    return diff, with_offsetting_lines(lines, diff)


def _recompute_totals_sql(affected_orders_sql: str) -> str:
    return f"""
    SELECT order_id, coalesce(fresh, s.total_amount) AS total_amount,
           if(fresh IS NULL, s.updated_at, {sql.NOW}) AS updated_at
    FROM (SELECT *, if(order_id IN ({affected_orders_sql}), {sql.try_line_sum("final_lines")}, NULL) AS fresh
          FROM shop_orders o) s"""


def totals_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders after applying the feed's inserts.

    The total and `updated_at` are refreshed only for orders with a new line.
    """
    data = ShopData(spark, data_dir)
    diff, lines = _apply_changes_for_op(data, "insert")
    orders = totals.refresh_totals(
        data["orders"], lines, get_affected_orders(diff, "new"), AS_OF
    )
    return orders.select("order_id", "total_amount", "updated_at")


TOTALS_AFTER_INSERT_SQL = f"""
WITH {sql.final_lines(f"op = 'insert' AND NOT {_LINE_EXISTS}")} {_recompute_totals_sql("SELECT order_id FROM winners")}"""


def totals_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders after applying the feed's updates to existing lines.

    The trigger refreshes only the order a line belongs to after the update, so moving a line leaves its
    previous order's total stale. `total_refreshing_old` is the total if that order is refreshed as well.
    """
    data = ShopData(spark, data_dir)
    diff, lines = _apply_changes_for_op(data, "update")
    triggered_orders = (
        get_affected_orders(diff, "new").distinct().withColumn("fired", lit(True))
    )
    orders = (
        totals.with_recomputed_totals(
            data["orders"], lines, get_affected_orders(diff, "old", "new")
        )
        .join(triggered_orders, "order_id", "left")
        .withColumn(
            "total_refreshing_old",
            coalesce(totals.storable_recomputed_total(), "total_amount"),
        )
        .withColumn("fresh_total", when(col("fired"), col("fresh_total")))
    )
    orders = totals.apply_recomputed_totals(orders, AS_OF)
    return orders.select(
        "order_id", "total_amount", "updated_at", "total_refreshing_old"
    )


TOTALS_AFTER_UPDATE_SQL = f"""
WITH {sql.final_lines(f"op = 'update' AND {_LINE_EXISTS}")}
SELECT new_only.*, with_old.total_amount AS total_refreshing_old
FROM ({_recompute_totals_sql("SELECT order_id FROM winners")}) new_only
JOIN ({_recompute_totals_sql(f"SELECT order_id FROM winners UNION {_STORED_ORDER_IDS_OF_CHANGED_LINES}")}) with_old USING (order_id)"""


def totals_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders after applying the feed's deletes.

    The total and `updated_at` are refreshed only for orders that had an existing line deleted.
    """
    data = ShopData(spark, data_dir)
    diff, lines = _apply_changes_for_op(data, "delete")
    orders = totals.refresh_totals(
        data["orders"], lines, get_affected_orders(diff, "old"), AS_OF
    )
    return orders.select("order_id", "total_amount", "updated_at")


TOTALS_AFTER_DELETE_SQL = f"""WITH {sql.final_lines("op = 'delete'")} {_recompute_totals_sql(_STORED_ORDER_IDS_OF_CHANGED_LINES)}"""


def replay_total_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate row-level triggers over the whole feed and return the resulting totals, including stale ones."""
    data = ShopData(spark, data_dir)
    return simulate_trigger_totals(
        data["orders"], data["order_items"], data["line_changes"]
    )


REPLAY_TOTAL_TRIGGERS_SQL = f"""
WITH {sql.LINE_CHANGES},
fired AS (
    SELECT order_id, count(*) AS n, max(change_seq) AS last_seq, arg_max(changed_at, change_seq) AS fired_at
    FROM changes GROUP BY order_id),
states AS (
    SELECT {sql.LINE_COLUMNS}, NULL AS change_seq FROM shop_order_items
    UNION ALL SELECT {sql.LINE_COLUMNS}, change_seq FROM changes WHERE op <> 'delete'),
seen AS (
    SELECT s.* FROM states s JOIN fired f USING (order_id)
    WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.order_item_id = s.order_item_id AND c.change_seq <= f.last_seq
                                                AND (s.change_seq IS NULL OR c.change_seq > s.change_seq)))
SELECT order_id, if(n IS NULL, o.total_amount, {sql.try_line_sum("seen")}) AS total_amount,
       coalesce(fired_at, o.updated_at) AS updated_at, coalesce(n, 0) AS refreshes
FROM shop_orders o LEFT JOIN fired USING (order_id)"""


def order_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of each order's computed total after every change to one of its lines."""
    data = ShopData(spark, data_dir)
    return build_total_history(data["order_items"], data["line_changes"])


ORDER_TOTAL_HISTORY_SQL = f"""
WITH {sql.LINE_CHANGES},
events AS (SELECT * FROM changes UNION ALL BY NAME SELECT *, 'stored' AS op FROM shop_order_items),
versions AS (
    SELECT order_id, quantity * unit_price::DECIMAL(28,2) AS amount, change_seq AS since,
           lead(change_seq) OVER (PARTITION BY order_item_id ORDER BY change_seq NULLS FIRST) AS until
    FROM events QUALIFY op <> 'delete'),
moves AS (SELECT order_id, unnest([since, until]) AS change_seq, unnest([amount, -amount]) AS moved FROM versions)
SELECT *, (SELECT coalesce(sum(amount), 0) FROM versions v
           WHERE v.order_id = m.order_id AND (since > change_seq OR until <= change_seq) IS NOT TRUE) AS total_after
FROM (SELECT order_id, change_seq, sum(moved) AS amount_change FROM moves WHERE change_seq IS NOT NULL GROUP BY ALL) m
"""
