"""Streaming jobs that replay stored feeds. Each returns the state after the final micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.logic import first_matching_rule
from tablewright.operators.joins import union_all
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.queries.loads import VALIDATED_CUSTOMERS_CTES
from tablewright.shop import CUSTOMERS
from tablewright.sources.shop_data import ShopData
from tablewright.streaming.feeds import replay_feed
from tablewright.streaming.lines import (
    CURRENT_TOTALS_TABLE,
    REPLICA_TABLE,
    follow_replica,
    follow_totals,
)
from tablewright.streaming.loading import (
    RELEASED_LINES_TABLE,
    PENDING_LINES_TABLE,
    follow_lines_with_parents,
    start_staged_load_stream,
)
from tablewright.streaming.stock import (
    STOCK_LEVELS_TABLE,
    get_daily_refusals,
    follow_refusals,
    follow_stock_levels,
)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order totals from a stream of order line inserts, updates and deletes."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("orders", "order_items")
    replay_feed(
        data["line_changes"],
        "received_at",
        lambda changes: follow_totals(database, changes),
    )
    return database.read(CURRENT_TOTALS_TABLE).drop("line_sum")


STREAM_ORDER_TOTALS_SQL = f"""
WITH {sql.final_lines()},
named AS (
    SELECT order_id FROM changes UNION SELECT old_order_id FROM changes
    UNION SELECT order_id FROM shop_order_items SEMI JOIN changes USING (order_item_id))
SELECT o.order_id, if(named.order_id IS NULL, o.total_amount, {sql.try_line_sum("final_lines")}) AS total_amount,
       named.order_id IS NOT NULL AS touched
FROM shop_orders o LEFT JOIN named USING (order_id)"""


def stream_order_items_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the order lines from the CDC stream, with tombstones for deleted lines."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("order_items")
    replay_feed(
        data["line_changes"],
        "received_at",
        lambda changes: follow_replica(database, changes),
    )
    return database.read(REPLICA_TABLE)


STREAM_ORDER_ITEMS_REPLICA_SQL = f"""
WITH {sql.final_lines()}
SELECT {sql.LINE_COLUMNS}, op = 'delete' AS deleted, change_seq AS last_change_seq FROM winners
UNION ALL SELECT {sql.LINE_COLUMNS}, false, NULL FROM shop_order_items ANTI JOIN winners USING (order_item_id)"""


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's stock level from a stream of stock changes."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("products")
    replay_feed(
        data["stock_changes"],
        "received_at",
        lambda changes: follow_stock_levels(database, changes),
    )
    return database.read(STOCK_LEVELS_TABLE)


STREAM_STOCK_LEVELS_SQL = f"""
WITH {sql.DEDUPLICATED_STOCK_CHANGES}
SELECT product_id, (stock_quantity + coalesce(sum(quantity_change), 0))::BIGINT AS stock_level,
       count(change_id) AS change_count, max(changed_at) AS last_changed_at
FROM shop_products LEFT JOIN counted USING (product_id) GROUP BY product_id, stock_quantity"""


def stream_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert customers as they are staged, keeping emails unique and keys gapless across batches and restarts."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("customers")
    replay_feed(
        data.staged(CUSTOMERS),
        "staged_id",
        lambda df: start_staged_load_stream(database, df, [CUSTOMERS], AS_OF),
    )
    return database.read("customers")


STREAM_LOAD_CUSTOMERS_SQL = f"""
WITH {VALIDATED_CUSTOMERS_CTES}
SELECT * FROM shop_customers
UNION ALL SELECT customer_id, first_name, last_name, email, phone, created_at, {sql.NOW} FROM new_customers"""


def stream_lines_awaiting_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products, orders and lines as they are staged, buffering each line until its parent rows exist.

    Returns one row per valid line. `released_by` is the ID of the staged row that released the line. `state`
    is 'direct' if released on arrival, 'delayed' if released by a late-arriving parent, or 'waiting' if
    still buffered.
    """
    data = ShopData(spark, data_dir)
    database = data.working_copy("customers", "products", "orders", "order_items")
    staged = data["staged_rows"].filter(col("table_name") != CUSTOMERS.name)
    replay_feed(
        staged, "staged_id", lambda df: follow_lines_with_parents(database, df, AS_OF)
    )
    released_by = col("released_by")
    state = first_matching_rule(
        {"waiting": released_by.isNull(), "direct": released_by == col("staged_id")},
        "delayed",
    )
    pending_lines = database.read(PENDING_LINES_TABLE).drop("released_by")
    lines = union_all(
        [database.read(RELEASED_LINES_TABLE), pending_lines], fill_missing=True
    )
    return lines.select(
        "staged_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        released_by,
        state.alias("state"),
    )


STREAM_LINES_AWAITING_PARENTS_SQL = f"""
WITH {sql.TYPED_PRODUCTS}, {sql.TYPED_ORDERS}, {sql.TYPED_LINES},
products(product_id, since) AS (
    SELECT product_id, min(staged_id) FROM typed_products ANTI JOIN shop_products USING (product_id)
    WHERE rule IS NULL GROUP BY product_id
    UNION ALL SELECT product_id, NULL FROM shop_products),
orders(order_id, since) AS (
    SELECT order_id, min(staged_id)
    FROM typed_orders ANTI JOIN shop_orders USING (order_id) SEMI JOIN shop_customers USING (customer_id)
    WHERE rule IS NULL GROUP BY order_id
    UNION ALL SELECT order_id, NULL FROM shop_orders)
SELECT staged_id, l.order_id, l.product_id, quantity, unit_price,
       if(o.order_id IS NULL OR p.product_id IS NULL, NULL, greatest(staged_id, o.since, p.since)) AS released_by,
       CASE WHEN released_by IS NULL THEN 'waiting' WHEN released_by = staged_id THEN 'direct'
            ELSE 'delayed' END AS state
FROM typed_lines l LEFT JOIN orders o USING (order_id) LEFT JOIN products p USING (product_id) WHERE rule IS NULL"""


def stream_stock_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a stream of stock checks and maintain daily refusal counts per product."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("products")
    replay_feed(
        data.requests("stock_check"),
        "requested_at",
        lambda checks: follow_refusals(database, checks),
    )
    return get_daily_refusals(database)


STREAM_STOCK_REFUSALS_SQL = """
SELECT requested_at::DATE AS request_day, product_id, count(*) AS check_count,
       count(*) FILTER (refused) AS refused_count,
       coalesce(sum(quantity) FILTER (refused), 0)::BIGINT AS refused_units
FROM (SELECT *, (is_active AND stock_quantity >= quantity) IS NOT TRUE AS refused
      FROM app_requests LEFT JOIN shop_products USING (product_id))
WHERE kind = 'stock_check' AND product_id IS NOT NULL GROUP BY ALL"""
