"""Audits of keys and duplicates, and estimates for choosing data layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tablewright.operators import profiling
from tablewright.operators.duplicates import cluster_customers
from tablewright.operators.joins import union_all
from tablewright.queries import shared_sql as sql
from tablewright.schema import Field
from tablewright.shop import SHOP
from tablewright.sources.shop_data import ShopData


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each table's key sequence, caused by deletes and cached sequence values."""
    data = ShopData(spark, data_dir)
    keys = union_all(
        data[spec.name].select(lit(spec.name), spec.key).toDF("table_name", "key")
        for spec in SHOP
    )
    return profiling.key_gaps(keys)


KEY_GAPS_SQL = """
WITH ids(table_name, id) AS (
    SELECT 'customers', customer_id FROM shop_customers UNION ALL SELECT 'products', product_id FROM shop_products
    UNION ALL SELECT 'orders', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_item_id FROM shop_order_items)
SELECT table_name, before + 1 AS gap_start, id - 1 AS gap_end, id - before - 1 AS missing_count
FROM (SELECT *, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS before FROM ids) WHERE before + 1 < id"""


def profile_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and min/max to find columns that can be NOT NULL, unique or narrower."""
    data = ShopData(spark, data_dir)
    return union_all(
        profiling.profile_columns(data[spec.name]).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in SHOP
    )


def _column_profile_sql(table: str, field: Field) -> str:
    def column_if_type(*type_names: str) -> str:
        return field.name if field.type.typeName() in type_names else "NULL"

    name = field.name
    number = column_if_type("long", "integer", "decimal")
    time = column_if_type("timestamp_ntz")
    return f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count, count(DISTINCT {name}) = count({name}) AS can_be_unique,
       max(length(rtrim({column_if_type("string")}, ' ')))::INTEGER AS max_length,
       min({number})::DECIMAL(38,2) AS min_number, max({number})::DECIMAL(38,2) AS max_number,
       min({time})::TIMESTAMP AS min_time, max({time})::TIMESTAMP AS max_time
FROM shop_{table}"""


PROFILE_STORED_COLUMNS_SQL = "\nUNION ALL".join(
    _column_profile_sql(spec.name, field) for spec in SHOP for field in spec.fields
)


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers that are linked, directly or transitively, by a normalized email or a phone number."""
    return cluster_customers(ShopData(spark, data_dir)["customers"])


DUPLICATE_CUSTOMER_CLUSTERS_SQL = f"""
WITH RECURSIVE traits(customer_id, trait) AS (
    SELECT customer_id, 'email ' || {sql.lenient("email")} FROM shop_customers
    UNION ALL SELECT customer_id, 'phone ' || phone FROM shop_customers WHERE regexp_matches(phone, '[1-9]')),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT b.customer_id, origin FROM reached JOIN traits a USING (customer_id) JOIN traits b USING (trait)
    WHERE origin < b.customer_id)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id"""


def approx_index_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys in each declared index."""
    data = ShopData(spark, data_dir)
    return union_all(
        profiling.estimate_index_cardinality(data[spec.name], spec.indexes).select(
            lit(spec.name).alias("table_name"),
            "index_columns",
            "row_count",
            "distinct_keys",
        )
        for spec in SHOP
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find parent keys with a large enough share of child rows to skew a cascade, recomputation or data layout."""
    data = ShopData(spark, data_dir)
    return union_all(
        profiling.find_hot_keys(
            data[spec.name], [fk.column for fk in spec.foreign_keys], min_share
        )
        .withColumn("column_name", concat(lit(f"{spec.name}."), "column_name"))
        .withColumnRenamed("column_name", "foreign_key")
        for spec in SHOP
        if spec.foreign_keys
    )


def approx_range_bounds(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Estimate balanced range partition bounds for each order line key, for parallel extracts and sorted layouts."""
    lines = ShopData(spark, data_dir)["order_items"]
    return profiling.estimate_range_bounds(
        lines, ["order_item_id", "order_id", "product_id"], num_ranges
    )
