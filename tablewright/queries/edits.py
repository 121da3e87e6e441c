"""Updates and deletes by key, applied as one batch per operation type regardless of changeset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.dialects import MYSQL, POSTGRES
from tablewright.operators.changelog import filter_table_edits
from tablewright.plans.deletes import delete_cascading, delete_unreferenced
from tablewright.plans.updates import update_table
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.shop import CUSTOMERS, ORDERS, PRODUCTS
from tablewright.sources.shop_data import ShopData


def _deletes_sql(table: str) -> str:
    return f"(SELECT * FROM changelog_edits WHERE op = 'delete' AND table_name = '{table}')"


def _latest_updates_sql(table: str) -> str:
    return f"""{sql.VALIDATED_EDITS},
    updates AS (
        SELECT * FROM checked_edits WHERE rule IS NULL AND op = 'update' AND table_name = '{table}'
        QUALIFY edit_seq = max(edit_seq) OVER (PARTITION BY row_key, column_name))"""


def update_customers_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customers, setting `updated_at` on every matched row even if unchanged (PostgreSQL and SQL Server)."""
    data = ShopData(spark, data_dir)
    return update_table(
        data.working_copy("customers"), CUSTOMERS, data["changelog"], AS_OF, POSTGRES
    ).drop("changed")


UPDATE_CUSTOMERS_STAMPED_SQL = f"""
WITH {_latest_updates_sql("customers")}
SELECT c.customer_id, coalesce(f.value, c.first_name) AS first_name, coalesce(l.value, c.last_name) AS last_name, email,
       if(p.row_key IS NULL, c.phone, p.value) AS phone, created_at,
       if(coalesce(f.row_key, l.row_key, p.row_key) IS NULL, c.updated_at, {sql.NOW}) AS updated_at
FROM shop_customers c
LEFT JOIN updates f ON f.row_key = c.customer_id AND f.column_name = 'first_name'
LEFT JOIN updates l ON l.row_key = c.customer_id AND l.column_name = 'last_name'
LEFT JOIN updates p ON p.row_key = c.customer_id AND p.column_name = 'phone'"""


def update_orders_if_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update orders, setting `updated_at` only on changed rows (MySQL). An explicit timestamp takes precedence."""
    data = ShopData(spark, data_dir)
    orders = update_table(
        data.working_copy("orders"), ORDERS, data["changelog"], AS_OF, MYSQL
    )
    return orders.select("order_id", "status", "updated_at", "changed")


UPDATE_ORDERS_IF_CHANGED_SQL = f"""
WITH {_latest_updates_sql("orders")}
SELECT o.order_id, coalesce(value, o.status) AS status,
       coalesce(new_updated_at, if(value <> o.status, {sql.NOW}, o.updated_at)) AS updated_at,
       (value <> o.status) IS TRUE AS changed
FROM shop_orders o LEFT JOIN updates ON row_key = o.order_id"""


def delete_customers_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers, cascading to their orders and order lines. Return one row per deleted row."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("customers", "orders", "order_items")
    deleted = delete_cascading(
        database, CUSTOMERS, filter_table_edits(data["changelog"], CUSTOMERS, "delete")
    )
    return deleted.withColumnRenamed("deleted_with", "customer_id")


DELETE_CUSTOMERS_CASCADE_SQL = f"""
WITH gone AS (SELECT customer_id FROM shop_customers SEMI JOIN {_deletes_sql("customers")} USING (customer_id)),
gone_orders AS (SELECT order_id, customer_id FROM shop_orders JOIN gone USING (customer_id))
SELECT 'customers' AS table_name, customer_id AS row_key, customer_id FROM gone
UNION ALL SELECT 'orders', order_id, customer_id FROM gone_orders
UNION ALL SELECT 'order_items', order_item_id, customer_id FROM shop_order_items JOIN gone_orders USING (order_id)"""


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders, cascading to their lines without restoring stock. Return the remaining order lines."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("orders", "order_items")
    delete_cascading(
        database, ORDERS, filter_table_edits(data["changelog"], ORDERS, "delete")
    )
    return database.read("order_items")


DELETE_ORDERS_CASCADE_SQL = f"""
SELECT * FROM shop_order_items
WHERE order_id NOT IN (SELECT order_id FROM shop_orders SEMI JOIN {_deletes_sql("orders")} USING (order_id))"""


def delete_products_restrict(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Delete products, rejecting any that an order line references. With `strict`, any rejection aborts the batch."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("products", "order_items")
    outcomes = delete_unreferenced(
        database,
        PRODUCTS,
        filter_table_edits(data["changelog"], PRODUCTS, "delete"),
        strict=strict,
    )
    return outcomes.withColumnRenamed("referenced_by", "referencing_lines")


DELETE_PRODUCTS_RESTRICT_SQL = f"""
SELECT product_id,
       CASE WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'not_found'
            WHEN count(order_item_id) > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       count(order_item_id) AS referencing_lines
FROM (SELECT DISTINCT product_id FROM {_deletes_sql("products")} WHERE product_id IS NOT NULL)
LEFT JOIN shop_order_items USING (product_id) GROUP BY product_id"""
