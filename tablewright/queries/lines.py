"""Queries that preview, validate, apply and revert the order line change feed, and build history from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.times import moment
from tablewright.operators.constraints import faulty
from tablewright.operators.diffs import drop_unchanged_rows, flatten_diff
from tablewright.operators.line_changes import (
    IMAGE_COLUMNS,
    LINE_KEY,
    conflicts,
    build_line_history,
    line_diff,
)
from tablewright.operators.statements import validate_line_changes
from tablewright.plans.saved_diffs import apply_saved_diff, revert_saved_diff, save_diff
from tablewright.plans.updates import apply_line_changes
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.sources.shop_data import ShopData


def diff_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the change feed, returning the old and new values of each line it would insert, update or delete."""
    data = ShopData(spark, data_dir)
    diff = line_diff(
        data["order_items"].select(LINE_KEY, *IMAGE_COLUMNS), data["line_changes"]
    )
    return flatten_diff(drop_unchanged_rows(diff), LINE_KEY)


DIFF_ORDER_ITEMS_SQL = f"""
WITH {sql.final_lines()}
SELECT order_item_id,
       CASE WHEN b.order_id IS NULL THEN 'insert' WHEN a.order_id IS NULL THEN 'delete' ELSE 'update' END AS op,
       b.order_id AS old_order_id, b.product_id AS old_product_id, b.quantity AS old_quantity,
       b.unit_price AS old_unit_price, a.order_id AS new_order_id, a.product_id AS new_product_id,
       a.quantity AS new_quantity, a.unit_price AS new_unit_price
FROM shop_order_items b FULL JOIN final_lines a USING (order_item_id)
WHERE (a.order_id = b.order_id AND a.product_id = b.product_id AND a.quantity = b.quantity
       AND a.unit_price = b.unit_price) IS NOT TRUE"""


def change_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that conflict with their line's previous state, indicating events missing from the feed."""
    data = ShopData(spark, data_dir)
    return conflicts(data["order_items"], data["line_changes"])


CHANGE_FEED_CONFLICTS_SQL = f"""
WITH {sql.LINE_CHANGES},
events AS (SELECT * FROM changes UNION ALL BY NAME SELECT *, 'stored' AS op FROM shop_order_items),
chained AS (
    SELECT *, lag(change_seq) OVER per_line AS previous_seq,
           lag(if(op = 'delete', NULL, concat_ws('|', order_id, product_id, quantity, unit_price)))
           OVER per_line AS was,
           if(op = 'delete', concat_ws('|', order_id, product_id, quantity, unit_price),
              concat_ws('|', old_order_id, old_product_id, old_quantity, old_unit_price)) AS claimed
    FROM events WINDOW per_line AS (PARTITION BY order_item_id ORDER BY change_seq NULLS FIRST))
SELECT change_seq, order_item_id, op,
       CASE WHEN op = 'insert' THEN if(was IS NULL, NULL, 'already_exists')
            WHEN was IS NULL THEN 'missing_line' WHEN was <> claimed THEN 'stale_image' END AS conflict_kind,
       previous_seq
FROM chained WHERE op <> 'stored' AND conflict_kind IS NOT NULL"""


def refused_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that would violate a key constraint or match no row if run in order as SQL statements."""
    data = ShopData(spark, data_dir)
    validated = validate_line_changes(
        data["line_changes"], data["order_items"], data["orders"], data["products"]
    )
    return faulty(validated).select("change_seq", LINE_KEY, "op", "rule")


REFUSED_LINE_CHANGES_SQL = f"""
WITH RECURSIVE {sql.LINE_CHANGES},
queue AS (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY change_seq) AS place,
           order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM shop_products)
           AS has_parents
    FROM changes),
ran(change_seq, order_item_id, op, rule, present, place) AS (
    SELECT NULL::BIGINT, order_item_id, '', NULL::VARCHAR,
           order_item_id IN (SELECT order_item_id FROM shop_order_items), 0::BIGINT
    FROM queue WHERE place = 1
    UNION ALL
    SELECT q.change_seq, q.order_item_id, q.op,
           CASE WHEN q.op = 'insert' AND present THEN 'primary_key'
                WHEN q.op <> 'insert' AND NOT present THEN 'no_such_row'
                WHEN q.op <> 'delete' AND NOT has_parents THEN 'foreign_key' END AS refusal,
           if(refusal IS NULL, q.op <> 'delete', present), q.place
    FROM ran r JOIN queue q ON q.order_item_id = r.order_item_id AND q.place = r.place + 1)
SELECT change_seq, order_item_id, op, rule FROM ran WHERE rule IS NOT NULL"""


def apply_order_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the order lines, refresh the affected order totals and return the resulting lines."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("orders", "order_items")
    apply_line_changes(database, data["line_changes"], AS_OF)
    return database.read("order_items")


APPLY_ORDER_ITEM_CHANGES_SQL = f"""
WITH {sql.final_lines()},
first_seen AS (SELECT order_item_id, arg_min(changed_at, change_seq) AS changed_at FROM changes GROUP BY ALL)
SELECT final_lines.*, coalesce(s.created_at, changed_at) AS created_at
FROM final_lines LEFT JOIN shop_order_items s USING (order_item_id) LEFT JOIN first_seen USING (order_item_id)"""


def revert_order_item_diff(
    spark: SparkSession,
    data_dir: str,
    first_release_cutoff: datetime = datetime(2024, 1, 8),
) -> DataFrame:
    """Apply the changes before the cutoff, then all changes, and revert the second release from its saved diff alone."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("order_items")
    changes = data["line_changes"]
    releases = {
        "release_1": changes.filter(col("changed_at") < moment(first_release_cutoff)),
        "release_2": changes,
    }
    for name, release_changes in releases.items():
        save_diff(
            database,
            name,
            drop_unchanged_rows(
                line_diff(database.read("order_items"), release_changes)
            ),
        )
        apply_saved_diff(database, name, "order_items")
    database.compact("order_items")
    revert_saved_diff(database, "release_2", "order_items")
    database.compact("order_items")
    return database.read("order_items").select(LINE_KEY, *IMAGE_COLUMNS)


REVERT_ORDER_ITEM_DIFF_SQL = f"""
WITH {sql.final_lines("changed_at < TIMESTAMP '2024-01-08'")} SELECT * FROM final_lines"""


def order_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every order line version with its validity period (SCD Type 2), for audits and point-in-time reads."""
    data = ShopData(spark, data_dir)
    database = data.working_copy()
    database.publish(
        replace={
            "order_item_history": build_line_history(
                data["order_items"], data["line_changes"]
            )
        }
    )
    return database.read("order_item_history")


ORDER_ITEM_HISTORY_SQL = f"""
WITH {sql.LINE_CHANGES},
events AS (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY change_seq) AS version_no FROM changes
    UNION ALL BY NAME SELECT *, 0 AS version_no, 'stored' AS op, created_at AS changed_at FROM shop_order_items)
SELECT order_item_id, version_no, order_id, product_id, quantity, unit_price, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_item_id ORDER BY version_no) AS valid_to
FROM events QUALIFY op <> 'delete'"""
