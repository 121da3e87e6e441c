"""The order database's stored routines, implemented as SQL UDFs.

Spark inlines a SQL UDF and rewrites its subquery as a join, so a statement that calls one on a
billion rows still scans the underlying table only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.dialects import POSTGRES, Dialect

_ORDER_TOTAL = """
    calculate_order_total(wanted_order BIGINT) RETURNS DECIMAL(12,2)
    COMMENT 'Sum of the lines of an order: 0.00 without lines, null if it does not fit'
    RETURN try_cast(
        coalesce((SELECT sum(quantity * unit_price) FROM routine_order_items WHERE order_id = wanted_order), 0)
        AS DECIMAL(12,2))
"""

_STOCK_COVERS = """
    stock_covers(stock INT, wanted_quantity INT) RETURNS BOOLEAN
    COMMENT 'Whether a stock level, null for a product that is not on sale, covers a quantity'
    RETURN stock IS NOT NULL AND coalesce(stock >= wanted_quantity, {null_quantity_answer})
"""

# There is one row per product, but without an aggregate Spark can only run this subquery by broadcasting the table.
_STOCK_CHECK = """
    check_stock_available(wanted_product BIGINT, wanted_quantity INT) RETURNS BOOLEAN
    COMMENT 'Whether a product is active and has at least this quantity in stock'
    RETURN stock_covers(
        (SELECT max(stock_quantity) FROM routine_products WHERE is_active AND product_id = wanted_product),
        wanted_quantity)
"""

_USER_COUNT = "get_user_count() RETURNS INT RETURN (SELECT cast(count(*) AS INT) FROM routine_users)"

_CONSTANT = "get_constant() RETURNS STRING RETURN 'constant_value'"


def register_routines(
    order_items_df: DataFrame,
    products_df: DataFrame,
    users_df: DataFrame,
    dialect: Dialect = POSTGRES,
) -> None:
    """Register the routines as temporary functions over these tables, replacing any existing definitions."""
    order_items_df.createOrReplaceTempView("routine_order_items")
    products_df.createOrReplaceTempView("routine_products")
    users_df.createOrReplaceTempView("routine_users")
    stock_covers_sql = _STOCK_COVERS.format(
        null_quantity_answer="NULL" if dialect.null_stock_answer else "false"
    )
    for definition in (
        _ORDER_TOTAL,
        stock_covers_sql,
        _STOCK_CHECK,
        _USER_COUNT,
        _CONSTANT,
    ):
        order_items_df.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}"
        )
