"""Stock checks, adjustments, reservations and demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tablewright.dialects import MYSQL, POSTGRES
from tablewright.operators import forecast, stock
from tablewright.operators.statements import validate_stock_changes
from tablewright.plans.updates import apply_stock_changes
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.sources.scratch import materialize
from tablewright.sources.shop_data import ShopData


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stock check independently. The dialects differ only when the quantity is null."""
    data = ShopData(spark, data_dir)
    return stock.with_stock(data.requests("stock_check"), data["products"]).select(
        "request_id",
        "product_id",
        "quantity",
        stock.is_available(POSTGRES).alias("available_postgres"),
        stock.is_available(MYSQL).alias("available_others"),
    )


STOCK_AVAILABILITY_SQL = """
SELECT request_id, product_id, quantity, if(is_active, stock_quantity >= quantity, false) AS available_postgres,
       (is_active AND stock_quantity >= quantity) IS TRUE AS available_others
FROM app_requests LEFT JOIN shop_products USING (product_id) WHERE kind = 'stock_check'"""


def active_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock quantity of each active product referenced by a stock check."""
    data = ShopData(spark, data_dir)
    requested_product_ids = data.requests("stock_check").select("product_id").distinct()
    products = (
        data["products"]
        .filter("is_active")
        .join(requested_product_ids, "product_id", "left_semi")
    )
    return products.select("product_id", "stock_quantity")


ACTIVE_PRODUCT_STOCK_SQL = """
SELECT product_id, stock_quantity FROM shop_products
WHERE is_active AND product_id IN (SELECT product_id FROM app_requests WHERE kind = 'stock_check')"""


def adjust_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deduplicated stock deltas to the products and return one row per product."""
    data = ShopData(spark, data_dir)
    products = apply_stock_changes(
        data.working_copy("products"), data["stock_changes"], AS_OF
    )
    return products.select(
        "product_id", "stock_quantity", "updated_at", "change_count", "outcome"
    )


ADJUST_PRODUCT_STOCK_SQL = f"""
WITH {sql.DEDUPLICATED_STOCK_CHANGES}
SELECT product_id, coalesce(stock, p.stock_quantity) AS stock_quantity,
       if(stock IS NULL, p.updated_at, {sql.NOW}) AS updated_at, change_count,
       CASE WHEN change_count = 0 THEN 'untouched' WHEN stock IS NULL THEN 'overflow' ELSE 'adjusted' END AS outcome
FROM (SELECT product_id, stock_quantity, updated_at, count(change_id) AS change_count,
             try_cast(stock_quantity + sum(quantity_change) AS INTEGER) AS stock
      FROM shop_products LEFT JOIN counted USING (product_id) GROUP BY product_id, stock_quantity, updated_at) p"""


def stock_calls_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one stock procedure call per change to an existing product, in chronological order.

    Returns each call's outcome and resulting stock. Unlike in the batch adjustment, an overflow of the
    stock column fails only the call that causes it.
    """
    data = ShopData(spark, data_dir)
    calls = validate_stock_changes(data["stock_changes"], data["products"])
    return calls.select(
        "change_id",
        "product_id",
        coalesce("rule", lit("applied")).alias("outcome"),
        "stock_after",
    )


STOCK_CALLS_IN_ORDER_SQL = """
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS place
    FROM (SELECT DISTINCT * FROM stock_changes)),
made(change_id, product_id, outcome, stock_after, place) AS (
    SELECT NULL::BIGINT, product_id, '', stock_quantity, 0::BIGINT FROM shop_products
    UNION ALL
    SELECT q.change_id, q.product_id,
           CASE WHEN quantity_change IS NULL THEN 'not_null'
                WHEN try_cast(stock_after::BIGINT + quantity_change AS INTEGER) IS NULL THEN 'range' ELSE 'applied' END,
           coalesce(try_cast(stock_after::BIGINT + quantity_change AS INTEGER), stock_after), q.place
    FROM made m JOIN queue q ON q.product_id = m.product_id AND q.place = m.place + 1)
SELECT * EXCLUDE (place) FROM made WHERE place > 0"""


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's running stock balance, flagging the changes that take it below zero."""
    data = ShopData(spark, data_dir)
    return stock.running_balance(data["products"], data["stock_changes"])


STOCK_RUNNING_BALANCE_SQL = f"""
WITH {sql.DEDUPLICATED_STOCK_CHANGES}
SELECT *, balance < 0 AND balance - quantity_change >= 0 AS went_negative
FROM (SELECT change_id, product_id, changed_at, quantity_change,
             (stock_quantity + sum(quantity_change) OVER in_time)::BIGINT AS balance
      FROM counted JOIN shop_products USING (product_id)
      WINDOW in_time AS (PARTITION BY product_id ORDER BY changed_at, change_id))"""


def stock_check_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stock check against the stock level as of its request time."""
    data = ShopData(spark, data_dir)
    return stock.check_availability_as_of(
        data.requests("stock_check"), data["products"], data["stock_changes"]
    )


STOCK_CHECK_AS_OF_SQL = f"""
WITH {sql.DEDUPLICATED_STOCK_CHANGES}
SELECT request_id, stock_then, if(is_active, stock_then >= quantity, false) AS available
FROM (SELECT *, stock_quantity + (SELECT coalesce(sum(quantity_change), 0)::BIGINT FROM counted c
                                  WHERE c.product_id = r.product_id AND changed_at <= requested_at) AS stock_then
      FROM app_requests r LEFT JOIN shop_products USING (product_id) WHERE kind = 'stock_check')"""


def reserve_stock_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve stock for the stock checks in FIFO order. Each granted request reduces the remaining stock."""
    data = ShopData(spark, data_dir)
    return stock.reserve_stock(data.requests("stock_check"), data["products"])


RESERVE_STOCK_IN_ORDER_SQL = """
WITH RECURSIVE queue AS (
    SELECT request_id, product_id, if(is_active AND quantity > 0, quantity, NULL) AS wanted,
           row_number() OVER (PARTITION BY product_id ORDER BY requested_at, request_id) AS place
    FROM app_requests JOIN shop_products USING (product_id) WHERE kind = 'stock_check'),
served(request_id, product_id, place, granted, stock_left) AS (
    SELECT NULL::BIGINT, product_id, 0::BIGINT, false, stock_quantity FROM shop_products
    UNION ALL
    SELECT q.request_id, q.product_id, q.place, wanted <= stock_left, stock_left - if(wanted <= stock_left, wanted, 0)
    FROM served s JOIN queue q ON q.product_id = s.product_id AND q.place = s.place + 1)
SELECT request_id, r.product_id, granted IS TRUE AS granted, stock_left
FROM app_requests r LEFT JOIN served USING (request_id) WHERE kind = 'stock_check'"""


def _pending_orders(data: ShopData) -> DataFrame:
    return data["orders"].filter(col("status") == "pending")


def pending_order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pending order can be completely fulfilled from stock, ignoring other orders."""
    data = ShopData(spark, data_dir)
    return stock.check_fulfilment(
        _pending_orders(data), data["order_items"], data["products"]
    )


PENDING_ORDER_FULFILMENT_SQL = """
WITH needs AS (
    SELECT order_id, product_id, (is_active AND stock_quantity >= units) IS NOT TRUE AS short
    FROM (SELECT order_id, product_id, sum(quantity) AS units FROM shop_order_items GROUP BY ALL)
    LEFT JOIN shop_products USING (product_id))
SELECT order_id, count(product_id) AS product_count, count(*) FILTER (short) AS short_count,
       min(product_id) FILTER (short) AS first_short_product_id, count(*) FILTER (short) = 0 AS fulfillable
FROM shop_orders LEFT JOIN needs USING (order_id) WHERE status = 'pending' GROUP BY order_id"""


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active products whose total demand from pending orders exceeds their current stock."""
    data = ShopData(spark, data_dir)
    shortfalls = stock.shortfall(
        _pending_orders(data),
        data["order_items"],
        data["products"],
        data["stock_changes"],
    )
    return shortfalls.withColumnRenamed("order_count", "pending_orders")


STOCK_SHORTFALL_SQL = f"""
WITH {sql.DEDUPLICATED_STOCK_CHANGES},
net AS (SELECT product_id, sum(quantity_change) AS change FROM counted GROUP BY product_id),
wanted AS (
    SELECT product_id, sum(quantity) AS units, count(DISTINCT order_id) AS orders
    FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status = 'pending' GROUP BY product_id)
SELECT *, demand - current_stock AS shortfall
FROM (SELECT product_id, (stock_quantity + coalesce(change, 0))::BIGINT AS current_stock,
             coalesce(units, 0)::BIGINT AS demand, coalesce(orders, 0) AS pending_orders
      FROM shop_products LEFT JOIN net USING (product_id) LEFT JOIN wanted USING (product_id) WHERE is_active)
WHERE demand > current_stock"""


def forecast_product_demand(
    spark: SparkSession, data_dir: str, month: date = date(2023, 12, 1)
) -> DataFrame:
    """Return forecast and actual units sold per product in `month`. The forecast uses only earlier order lines."""
    data = ShopData(spark, data_dir)
    monthly_units = materialize(forecast.monthly_units(data["order_items"], month))
    return forecast.predict(
        data["products"], monthly_units, forecast.select_best_look_back(monthly_units)
    )
