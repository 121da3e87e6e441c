"""Merge a newer export of the product catalog into the product table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tablewright.functions.times import moment
from tablewright.operators.constraints import conform_to_spec, faulty, filter_valid_rows
from tablewright.operators.diffs import pack_as_struct
from tablewright.operators.joins import latest_per_key
from tablewright.operators.mutations import (
    find_absent_rows,
    merged_row,
    find_new_or_changed_rows,
    upsert,
)
from tablewright.plans.triggers import fire_triggers
from tablewright.plans.violations import REJECTED_STAGED_ROWS
from tablewright.shop import PRODUCTS
from tablewright.sources.database import Database

# The product columns that an export can update. The key and timestamps are managed by the table.
CATALOG_COLUMNS = (
    "product_name",
    "description",
    "price",
    "stock_quantity",
    "is_active",
)


def parse_product_export(export: DataFrame, now: datetime) -> DataFrame:
    """Return the valid rows of a staged product export, cast to the table schema and with their `staged_id`."""
    return filter_valid_rows(conform_to_spec(export, PRODUCTS, now, keep=["staged_id"]))


def catalog_changes(products: DataFrame, export: DataFrame, now: datetime) -> DataFrame:
    """Return the new or changed products, based on each product's latest valid row in the export."""
    return find_new_or_changed_rows(
        products, _latest_export_rows(export, now), PRODUCTS.key, CATALOG_COLUMNS
    )


def catalog_diff(
    products: DataFrame, export: DataFrame, lines: DataFrame, now: datetime
) -> DataFrame:
    """Compute the diff that syncs the table with the export.

    A product is deleted only if no export row, valid or not, has its key and no order line references it.
    """
    key = PRODUCTS.key
    new_row = merged_row(products, PRODUCTS, CATALOG_COLUMNS, now).alias("new")
    retained_keys = export.select(key).union(lines.select(key)).distinct()
    deletes = pack_as_struct(products.join(retained_keys, key, "left_anti"), key, "old")
    upserts = catalog_changes(products, export, now).select(key, "old", new_row)
    return upserts.unionByName(deletes, allowMissingColumns=True)


def merge_catalog(database: Database, export: DataFrame, now: datetime) -> DataFrame:
    """Upsert the export into the product table, and return the merged table with each row's `action`."""
    products = database.read(PRODUCTS.name)
    merged = upsert(
        products, _latest_export_rows(export, now), PRODUCTS, CATALOG_COLUMNS, now
    )
    merged = fire_triggers(
        database, PRODUCTS.name, merged, now, col("action") != "kept"
    )
    rejected = faulty(
        conform_to_spec(export, PRODUCTS, now, keep=[struct("*").alias("raw")])
    ).select("raw.*", "rule")
    rejected = database.unrecorded(REJECTED_STAGED_ROWS, rejected, "staged_id")
    written = database.write_all(
        {PRODUCTS.name: merged, REJECTED_STAGED_ROWS: rejected}
    )
    database.publish(
        replace={PRODUCTS.name: written[PRODUCTS.name].only(products.columns)},
        append={REJECTED_STAGED_ROWS: written[REJECTED_STAGED_ROWS]},
    )
    return written[PRODUCTS.name].read(database.spark)


def append_absent_products(
    database: Database, export: DataFrame, now: datetime
) -> DataFrame:
    """Append the first valid row of each product not yet in the table, and return those rows with their `staged_id`."""
    new_products = find_absent_rows(
        database.read(PRODUCTS.name),
        parse_product_export(export, now),
        PRODUCTS.key,
        "staged_id",
    )
    timestamped = new_products.withColumn("updated_at", moment(now))
    written = database.write(
        PRODUCTS.name, fire_triggers(database, PRODUCTS.name, timestamped, now)
    )
    database.publish(append={PRODUCTS.name: written})
    return written.read(database.spark)


def _latest_export_rows(export: DataFrame, now: datetime) -> DataFrame:
    return latest_per_key(parse_product_export(export, now), PRODUCTS.key, "staged_id")
