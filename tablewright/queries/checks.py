"""Read-only type conversions and constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.dialects import DIALECTS
from tablewright.operators import constraints
from tablewright.operators.joins import union_all
from tablewright.plans.catalog import parse_product_export
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.shop import CUSTOMERS, ORDERS, PRODUCTS, SHOP, USERS
from tablewright.sources.shop_data import ShopData


def _cells_sql(columns_by_table: dict[str, str]) -> str:
    """Build SQL that unpivots the listed columns of each staged table, casting the values to text as `cell`."""
    return " UNION ALL ".join(
        f"SELECT table_name, '{column}' AS column_name, staged_id AS row_key, {column}::VARCHAR AS cell "
        f"FROM {sql.staged(table)}"
        for table, columns in columns_by_table.items()
        for column in columns.split()
    )


_STAGED_CELLS = _cells_sql(
    {
        "customers": "first_name last_name email phone created_at",
        "products": "product_id product_name description price stock_quantity is_active created_at",
        "orders": "order_id customer_id order_date total_amount status created_at",
        "order_items": "order_id product_id quantity unit_price created_at",
    }
)


def conform_dialect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid product rows from the three dialects' text exports into a common typed schema."""
    return parse_product_export(ShopData(spark, data_dir).staged(PRODUCTS), AS_OF)


CONFORM_DIALECT_ROWS_SQL = f"""
WITH {sql.TYPED_PRODUCTS} SELECT * EXCLUDE (source_dialect, rule) FROM typed_products WHERE rule IS NULL"""


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill omitted values in staged orders and products with column defaults. Explicit nulls are preserved."""
    data = ShopData(spark, data_dir)
    passthrough_cols = ["staged_id", "table_name"]
    dfs = [
        constraints.fill_defaults(data.staged(spec), spec, AS_OF, passthrough_cols)
        for spec in (ORDERS, PRODUCTS)
    ]
    return union_all(dfs, fill_missing=True).select(
        *passthrough_cols,
        "status",
        "order_date",
        "stock_quantity",
        "is_active",
        "created_at",
        "defaults_used",
    )


APPLY_COLUMN_DEFAULTS_SQL = f"""
SELECT staged_id, table_name, {sql.text("s.status", "'pending'")} AS status,
       {sql.timestamp("s.order_date")} AS order_date,
       NULL::INTEGER AS stock_quantity, NULL::BOOLEAN AS is_active, {sql.timestamp("s.created_at")} AS created_at,
       len([c FOR c IN [s.status, s.order_date, s.created_at] IF c = 'DEFAULT'])::INTEGER AS defaults_used
FROM {sql.staged("orders")}
UNION ALL
SELECT staged_id, table_name, NULL, NULL, {sql.integer("stock_quantity", "0")}, {sql.boolean("is_active")},
       {sql.timestamp("created_at")},
       len([c FOR c IN [stock_quantity, is_active, created_at] IF c = 'DEFAULT'])::INTEGER
FROM {sql.staged("products")}"""


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NOT NULL violations in staged rows."""
    data = ShopData(spark, data_dir)
    return union_all(
        constraints.null_violations(data.staged(spec), spec, AS_OF, "staged_id")
        for spec in SHOP
    )


NULL_VIOLATIONS_SQL = f"""
SELECT table_name, 'not_null' AS rule, column_name, row_key FROM ({_STAGED_CELLS})
WHERE column_name NOT IN ('phone', 'description')
  AND (cell IS NULL
       OR cell = 'DEFAULT'
          AND column_name NOT IN ('status', 'stock_quantity', 'is_active', 'order_date', 'created_at'))"""


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged strings that exceed their column's maximum length."""
    data = ShopData(spark, data_dir)
    specs = (CUSTOMERS, PRODUCTS, ORDERS)
    return union_all(
        constraints.length_violations(data.staged(spec), spec, AS_OF, "staged_id")
        for spec in specs
    )


LENGTH_VIOLATIONS_SQL = f"""
WITH limits(column_name, max_length) AS (
    VALUES ('first_name', 100), ('last_name', 100), ('email', 320), ('phone', 20),
           ('product_name', 200), ('status', 20))
SELECT table_name, 'length' AS rule, column_name, row_key,
       length(rtrim(cell, ' '))::INTEGER AS actual_length, max_length
FROM ({_STAGED_CELLS}) JOIN limits USING (column_name) WHERE actual_length > max_length"""


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values that are malformed or out of range for their column's type."""
    data = ShopData(spark, data_dir)
    return union_all(
        constraints.type_violations(data.staged(spec), spec, AS_OF, "staged_id")
        for spec in SHOP
    )


TYPE_VIOLATIONS_SQL = f"""
SELECT table_name,
       CASE WHEN column_name IN ('quantity', 'stock_quantity') AND {sql.integer("cell")} IS NULL
                 THEN if(regexp_full_match(trim(cell, ' '), '{sql.INTEGER_PATTERN}'), 'range', 'format')
            WHEN column_name IN ('price', 'unit_price') AND {sql.decimal("cell")} IS NULL
                 OR column_name = 'total_amount' AND {sql.decimal("cell", 12)} IS NULL
                 THEN if(regexp_full_match(trim(cell, ' '), '{sql.DECIMAL_PATTERN}'), 'range', 'format')
            WHEN column_name = 'is_active' AND {sql.boolean("cell")} IS NULL
                 OR column_name IN ('order_date', 'created_at') AND {sql.timestamp("cell")} IS NULL
                 THEN 'format' END AS rule,
       column_name, row_key, cell AS raw_value
FROM ({_STAGED_CELLS}) WHERE cell <> 'DEFAULT' AND rule IS NOT NULL"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys in staged tables whose keys are not auto-generated."""
    data = ShopData(spark, data_dir)
    specs = [spec for spec in SHOP if not spec.issues_keys]
    return union_all(
        constraints.primary_key_violations(data.staged(spec), spec, "staged_id")
        for spec in specs
    )


PRIMARY_KEY_VIOLATIONS_SQL = f"""
SELECT table_name, if(cell IS NULL, 'null_key', 'duplicate_key') AS rule, column_name, row_key,
       cell::BIGINT AS key_value,
       nullif(count(cell) OVER (PARTITION BY table_name, cell), 0) AS copies
FROM ({_cells_sql({"orders": "order_id", "products": "product_id"})}) QUALIFY copies IS DISTINCT FROM 1"""


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored emails and usernames that are duplicates under each dialect's collation."""
    data = ShopData(spark, data_dir)
    duplicates = union_all(
        constraints.unique_violations(
            data[spec.name], spec.key, column, DIALECTS.values()
        ).withColumns({"table_name": lit(spec.name), "column_name": lit(column)})
        for spec in (CUSTOMERS, USERS)
        for column in spec.unique
    )
    return duplicates.select(
        "dialect", "table_name", "column_name", "row_key", "first_key", "copies"
    )


UNIQUE_VIOLATIONS_SQL = f"""
WITH cells(table_name, column_name, row_key, cell) AS (
    SELECT 'customers', 'email', customer_id, email FROM shop_customers
    UNION ALL SELECT 'users', 'username', user_id, username FROM app_users
    UNION ALL SELECT 'users', 'email', user_id, email FROM app_users)
SELECT dialect, table_name, column_name, row_key, min(row_key) OVER alike AS first_key, count(*) OVER alike AS copies
FROM {sql.explode_dialects("cells")}
WINDOW alike AS (PARTITION BY dialect, table_name, column_name, {sql.compared("cell")})
QUALIFY copies > 1"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned rows: stored rows with no stored parent, and staged rows with no stored or staged parent."""
    data = ShopData(spark, data_dir)
    dfs = []
    for spec in SHOP:
        for fk in spec.foreign_keys:
            parent = fk.parent
            stored_keys = data[parent.name].select(parent.key)
            all_keys = (
                stored_keys
                if parent.issues_keys
                else stored_keys.union(
                    data.staged(parent).select(parent.key).distinct()
                )
            )
            orphans_by_origin = {
                "stored": constraints.foreign_key_violations(
                    data[spec.name], fk.column, stored_keys, spec.key
                ),
                "staged": constraints.foreign_key_violations(
                    data.staged(spec), fk.column, all_keys, "staged_id"
                ),
            }
            for origin, orphans in orphans_by_origin.items():
                dfs.append(
                    orphans.select(
                        lit(origin).alias("origin"),
                        lit(spec.name).alias("table_name"),
                        "*",
                    )
                )
    return union_all(dfs)


FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH refs(origin, table_name, column_name, row_key, missing_key) AS (
    SELECT 'stored', 'orders', 'customer_id', order_id, customer_id FROM shop_orders
    UNION ALL SELECT 'stored', 'order_items', 'order_id', order_item_id, order_id FROM shop_order_items
    UNION ALL SELECT 'stored', 'order_items', 'product_id', order_item_id, product_id FROM shop_order_items
    UNION ALL SELECT 'staged', table_name, column_name, row_key, cell::BIGINT
              FROM ({_cells_sql({"orders": "customer_id", "order_items": "order_id product_id"})})),
parents(origin, column_name, id) AS (
    SELECT 'stored', 'customer_id', customer_id FROM shop_customers
    UNION ALL SELECT 'stored', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'stored', 'product_id', product_id FROM shop_products
    UNION ALL SELECT 'staged', 'order_id', order_id FROM {sql.staged("orders")}
    UNION ALL SELECT 'staged', 'product_id', product_id FROM {sql.staged("products")})
SELECT * FROM refs r
WHERE missing_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM parents p
    WHERE p.column_name = r.column_name AND id = missing_key AND p.origin IN ('stored', r.origin))"""


def key_update_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested customer key updates that would violate the primary key or orphan existing orders."""
    data = ShopData(spark, data_dir)
    key_updates = data.requests("rekey").select(
        "request_id", "customer_id", "new_customer_id"
    )
    violations = constraints.key_update_violations(
        key_updates,
        "customer_id",
        "new_customer_id",
        data["customers"],
        data["orders"].select("customer_id"),
    )
    return violations.withColumnRenamed("referenced_by", "referencing_orders")


KEY_UPDATE_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT request_id, customer_id, new_customer_id,
           CASE WHEN new_customer_id IS NULL THEN 'not_null'
                WHEN new_customer_id IN (SELECT customer_id FROM shop_customers) THEN 'primary_key'
                WHEN customer_id IN (SELECT customer_id FROM shop_orders) THEN 'foreign_key' END AS rule,
           (SELECT count(*) FROM shop_orders o WHERE o.customer_id = r.customer_id) AS referencing_orders
    FROM app_requests r SEMI JOIN shop_customers USING (customer_id)
    WHERE kind = 'rekey' AND customer_id IS DISTINCT FROM new_customer_id)
WHERE rule IS NOT NULL"""
