"""Strategies for ingesting a new export of the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.plans.catalog import (
    append_absent_products,
    catalog_changes,
    catalog_diff,
    merge_catalog,
)
from tablewright.plans.saved_diffs import apply_saved_diff, save_diff
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.shop import PRODUCTS
from tablewright.sources.shop_data import ShopData

_CATALOG_CTES = f"""{sql.TYPED_PRODUCTS},
latest AS (
    SELECT * FROM typed_products WHERE rule IS NULL QUALIFY staged_id = max(staged_id) OVER (PARTITION BY product_id)),
catalog AS (
    SELECT product_id, c.product_name, c.description, c.price, c.stock_quantity, c.is_active,
           coalesce(p.created_at, c.created_at) AS created_at, {sql.NOW} AS updated_at, staged_id,
           CASE WHEN p.product_id IS NOT NULL THEN concat_ws(',',
               if(c.product_name <> p.product_name, 'product_name', NULL),
               if(c.description IS DISTINCT FROM p.description, 'description', NULL),
               if(c.price <> p.price, 'price', NULL),
               if(c.stock_quantity <> p.stock_quantity, 'stock_quantity', NULL),
               if(c.is_active <> p.is_active, 'is_active', NULL)) END AS changed_columns
    FROM latest c LEFT JOIN shop_products p USING (product_id))"""


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the product table: update existing products and insert new ones, without deletes."""
    data = ShopData(spark, data_dir)
    return merge_catalog(data.working_copy("products"), data.staged(PRODUCTS), AS_OF)


UPSERT_PRODUCTS_SQL = f"""
WITH {_CATALOG_CTES}
SELECT *, 'kept' AS action FROM shop_products ANTI JOIN catalog USING (product_id)
UNION ALL
SELECT * EXCLUDE (staged_id, changed_columns), if(changed_columns IS NULL, 'inserted', 'updated') FROM catalog"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the exported products that do not exist yet. The append runs twice to demonstrate idempotency."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("products")
    appended = append_absent_products(database, data.staged(PRODUCTS), AS_OF)
    append_absent_products(database, data.staged(PRODUCTS), AS_OF)
    products = database.read("products").join(
        appended.select("product_id", "staged_id"), "product_id", "left"
    )
    return products.select(
        "product_id",
        "product_name",
        "price",
        "stock_quantity",
        "is_active",
        "staged_id",
    )


INSERT_IF_ABSENT_SQL = f"""
WITH {sql.TYPED_PRODUCTS}
SELECT product_id, product_name, price, stock_quantity, is_active, NULL::BIGINT AS staged_id FROM shop_products
UNION ALL
SELECT product_id, product_name, price, stock_quantity, is_active, staged_id
FROM typed_products ANTI JOIN shop_products USING (product_id)
WHERE rule IS NULL QUALIFY staged_id = min(staged_id) OVER (PARTITION BY product_id)"""


def changed_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported products that are new or changed and need reprocessing."""
    data = ShopData(spark, data_dir)
    change_kind = when(col("old").isNull(), "new").otherwise("altered")
    changes = catalog_changes(data["products"], data.staged(PRODUCTS), AS_OF)
    return changes.select(
        "product_id",
        "new.staged_id",
        change_kind.alias("change_kind"),
        "changed_columns",
    )


CHANGED_CATALOG_ROWS_SQL = f"""
WITH {_CATALOG_CTES}
SELECT product_id, staged_id, if(changed_columns IS NULL, 'new', 'altered') AS change_kind, changed_columns
FROM catalog WHERE changed_columns IS DISTINCT FROM ''"""


def apply_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the diff between the table and the export, then apply it twice to demonstrate idempotency."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("products")
    diff = catalog_diff(
        data["products"], data.staged(PRODUCTS), data["order_items"], AS_OF
    )
    save_diff(database, "catalog_diff", diff)
    apply_saved_diff(database, "catalog_diff", "products")
    apply_saved_diff(database, "catalog_diff", "products")
    database.compact("products")
    return database.read("products")


APPLY_CATALOG_DIFF_SQL = f"""
WITH {_CATALOG_CTES},
changed AS (SELECT * EXCLUDE (staged_id, changed_columns) FROM catalog WHERE changed_columns IS DISTINCT FROM '')
SELECT * FROM shop_products ANTI JOIN changed USING (product_id)
WHERE product_id IN (SELECT product_id FROM typed_products UNION SELECT product_id FROM shop_order_items)
UNION ALL SELECT * FROM changed"""
