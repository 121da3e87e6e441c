"""Batch queries for the application's lookups and SQL routine calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from tablewright.dialects import DIALECTS
from tablewright.functions.logic import or_zero
from tablewright.functions.money import line_amount
from tablewright.functions.routines import register_routines
from tablewright.functions.text import unicode_upper
from tablewright.operators import lookups
from tablewright.operators.joins import lookup_join
from tablewright.queries import shared_sql as sql
from tablewright.shop import PRICE
from tablewright.sources.shop_data import ShopData


def items_for_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the requested orders, filtered by product when a request specifies one."""
    data = ShopData(spark, data_dir)
    lines = data["order_items"].drop("created_at")
    return lookups.filter_requested_rows(
        lines, data.requests("order_lines"), "order_id", narrowed_by="product_id"
    )


ITEMS_FOR_ORDERS_SQL = f"""
SELECT {sql.LINE_COLUMNS} FROM shop_order_items l
WHERE EXISTS (SELECT 1 FROM app_requests r WHERE kind = 'order_lines' AND r.order_id = l.order_id
                                             AND coalesce(r.product_id = l.product_id, true))"""


def orders_by_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders of the requested customers, filtered by status when a request specifies one."""
    data = ShopData(spark, data_dir)
    orders = data["orders"].select(
        "order_id", "customer_id", "status", "order_date", "total_amount"
    )
    requests = data.requests("customer_orders").withColumnRenamed(
        "search_text", "status"
    )
    return lookups.filter_requested_rows(
        orders, requests, "customer_id", narrowed_by="status"
    )


ORDERS_BY_CUSTOMER_STATUS_SQL = """
SELECT order_id, customer_id, status, order_date, total_amount FROM shop_orders o
WHERE EXISTS (SELECT 1 FROM app_requests r WHERE kind = 'customer_orders' AND r.customer_id = o.customer_id
                                             AND coalesce(search_text = status, true))"""


def customer_matches_sql(column: str) -> str:
    return f"""{sql.explode_dialects("shop_customers")} c
    JOIN (SELECT *, {sql.compared("search_text")} AS wanted FROM {sql.explode_dialects("app_requests")}) USING (dialect)
    WHERE kind = '{column}' AND {sql.compared(column)} = wanted"""


def customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers matching the requested emails under each dialect's collation."""
    data = ShopData(spark, data_dir)
    matches = lookups.match_text(
        data["customers"], "email", data.requests("email"), list(DIALECTS.values())
    )
    return matches.select("dialect", "customer_id", "email", "request_count")


CUSTOMERS_BY_EMAIL_SQL = f"""
SELECT dialect, c.customer_id, email, count(*) AS request_count FROM {customer_matches_sql("email")} GROUP BY ALL"""


def customers_by_last_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers matching the requested last names under each dialect's collation."""
    data = ShopData(spark, data_dir)
    matches = lookups.match_text(
        data["customers"],
        "last_name",
        data.requests("last_name"),
        list(DIALECTS.values()),
    )
    return matches.select(
        "dialect", "customer_id", "first_name", "last_name", "first_request_id"
    )


CUSTOMERS_BY_LAST_NAME_SQL = f"""
SELECT dialect, c.customer_id, first_name, last_name, min(request_id) AS first_request_id
FROM {customer_matches_sql("last_name")} GROUP BY ALL"""


def products_by_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose name starts with a requested prefix, matched literally without wildcards."""
    data = ShopData(spark, data_dir)
    products = data["products"].select("product_id", "product_name")
    return lookups.match_prefixes(
        products, "product_id", "product_name", data.requests("product_name")
    )


PRODUCTS_BY_NAME_PREFIX_SQL = """
SELECT p.product_id, product_name, count(*) AS request_count, max(search_text) AS longest_prefix
FROM shop_products p JOIN app_requests ON kind = 'product_name' AND starts_with(product_name, search_text)
GROUP BY ALL"""


def orders_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 10, 1),
    end: datetime = datetime(2023, 12, 31),
) -> DataFrame:
    """Return orders from `start` (inclusive) to `end` (exclusive), ranked newest first."""
    orders = ShopData(spark, data_dir)["orders"]
    orders = orders.select(
        "order_id", "customer_id", "order_date", "status", "total_amount"
    )
    return lookups.orders_between(orders, start, end)


ORDERS_IN_DATE_RANGE_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount,
       row_number() OVER (ORDER BY order_date DESC, order_id) AS sort_rank
FROM shop_orders WHERE order_date >= TIMESTAMP '2023-10-01' AND order_date < TIMESTAMP '2023-12-31'"""


def latest_orders_by_status(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the latest `limit` orders for each status."""
    latest_orders = lookups.latest_orders_per_status(
        ShopData(spark, data_dir)["orders"], limit
    )
    return latest_orders.select(
        "status", "sort_rank", "order_id", "customer_id", "order_date", "total_amount"
    )


LATEST_ORDERS_BY_STATUS_SQL = """
SELECT status, row_number() OVER (PARTITION BY status ORDER BY order_date DESC, order_id)::INTEGER AS sort_rank,
       order_id, customer_id, order_date, total_amount
FROM shop_orders QUALIFY sort_rank <= 10"""


def active_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active products, ranked by name."""
    active_products = lookups.active_catalog(ShopData(spark, data_dir)["products"])
    return active_products.select(
        "product_id", "product_name", "price", "stock_quantity", "sort_rank"
    )


ACTIVE_PRODUCTS_BY_NAME_SQL = """
SELECT product_id, product_name, price, stock_quantity,
       row_number() OVER (ORDER BY product_name, product_id) AS sort_rank
FROM shop_products WHERE is_active"""


def sql_routine_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the application's order total and stock check requests by calling the routines from SQL.

    Calls are deduplicated by their arguments, so repeated requests are evaluated only once.
    """
    data = ShopData(spark, data_dir)
    register_routines(data["order_items"], data["products"], data["users"])

    def call_routine(kind: str, arg_columns: list[str], call_sql: str) -> DataFrame:
        requests = data.requests(kind)
        results = spark.sql(
            f"SELECT *, {call_sql} FROM {{calls}}",
            calls=requests.select(arg_columns).distinct(),
        )
        # Struct equality is null-safe for fields, so calls with null arguments still join to their results.
        join_key = struct(arg_columns).alias("question")
        results = results.select("*", join_key).drop(*arg_columns)
        return lookup_join(
            requests.select("request_id", "kind", join_key), results, "question"
        ).drop("question")

    totals = call_routine(
        "order_total", ["order_id"], "calculate_order_total(order_id) AS order_total"
    )
    stock_checks = call_routine(
        "stock_check",
        ["product_id", "quantity"],
        "check_stock_available(product_id, quantity) AS available",
    )
    return spark.sql(
        "SELECT *, get_user_count() AS user_count, get_constant() AS constant_text FROM {answered}",
        answered=totals.unionByName(stock_checks, allowMissingColumns=True),
    )


SQL_ROUTINE_CALLS_SQL = f"""
SELECT request_id, kind,
       if(kind = 'order_total', {sql.try_line_sum("shop_order_items", "r.order_id")}, NULL) AS order_total,
       if(kind = 'stock_check', if(is_active, stock_quantity >= quantity, false), NULL) AS available,
       (SELECT count(*)::INTEGER FROM app_users) AS user_count, 'constant_value' AS constant_text
FROM app_requests r LEFT JOIN shop_products USING (product_id) WHERE kind IN ('order_total', 'stock_check')"""


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users as a 32-bit integer, matching the routine's return type."""
    return ShopData(spark, data_dir)["users"].agg(
        count("*").cast("int").alias("user_count")
    )


USER_COUNT_SQL = "SELECT count(*)::INTEGER AS user_count FROM app_users"


def scalar_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the schema's scalar expressions for each line: exact amounts, stock arithmetic and three-valued logic."""
    data = ShopData(spark, data_dir)
    in_stock = col("is_active") & (col("stock_quantity") >= col("quantity"))
    products = data["products"].withColumn(
        "name_upper", unicode_upper(col("product_name"))
    )
    return lookup_join(data["order_items"], products, "product_id").select(
        "order_item_id",
        line_amount().alias("line_amount"),
        line_amount().cast("string").alias("amount_text"),
        (col("stock_quantity").cast("bigint") - col("quantity")).alias("stock_after"),
        in_stock.alias("in_stock"),
        "name_upper",
        when(in_stock, "available").otherwise("unavailable").alias("verdict"),
        or_zero("price").cast(PRICE).alias("list_price"),
    )


SCALAR_EXPRESSIONS_SQL = """
SELECT order_item_id, (quantity * unit_price::DECIMAL(28,2))::DECIMAL(21,2) AS line_amount,
       line_amount::VARCHAR AS amount_text, stock_quantity::BIGINT - quantity AS stock_after,
       is_active AND stock_quantity >= quantity AS in_stock, upper(product_name) AS name_upper,
       if(in_stock, 'available', 'unavailable') AS verdict, coalesce(price, 0)::DECIMAL(10,2) AS list_price
FROM shop_order_items LEFT JOIN shop_products USING (product_id)"""
