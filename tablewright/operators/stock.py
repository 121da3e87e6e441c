"""Stock availability checks, stock adjustments and inventory reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from tablewright.dialects import POSTGRES, Dialect
from tablewright.functions.logic import first_matching_rule, or_false, or_zero
from tablewright.functions.times import moment
from tablewright.operators.balances import compute_bounded_balance
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordered import SlicedWindow

# The range of the 32-bit stock column.
MIN_STOCK, MAX_STOCK = -(2**31), 2**31 - 1


def with_stock(df: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Add the `stock_quantity` and `is_active` of each row's product."""
    return lookup_join(
        df,
        products.select("product_id", "stock_quantity", "is_active"),
        "product_id",
        how,
    )


def is_available(
    dialect: Dialect = POSTGRES, stock_column: str = "stock_quantity"
) -> Column:
    """Return whether the product is active and has enough stock for the requested `quantity`.

    Expects the columns added by `with_stock`. Unknown products are never available.
    """
    available = or_false("is_active") & (col(stock_column) >= col("quantity"))
    return available if dialect.null_stock_answer else or_false(available)


def deduplicate_stock_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate stock changes, which are assumed to be identical in every column.

    Including `product_id` in the deduplication key lets filters on it be pushed down to the scan.
    """
    return changes.dropDuplicates(["change_id", "product_id"])


def clean_stock_changes(changes: DataFrame) -> DataFrame:
    """Drop stock changes with a null product or quantity, and deduplicate the rest."""
    return deduplicate_stock_changes(
        changes.dropna(subset=["product_id", "quantity_change"])
    )


def net_changes(cleaned_changes: DataFrame) -> DataFrame:
    return cleaned_changes.groupBy("product_id").agg(
        F.sum("quantity_change").alias("net_change"),
        count("*").alias("change_count"),
        F.max("changed_at").alias("last_changed_at"),
    )


def adjust_stock(
    products: DataFrame, cleaned_changes: DataFrame, now: datetime
) -> DataFrame:
    """Apply stock changes and return all products with their `change_count` and `outcome`.

    The outcome is 'untouched', 'overflow' or 'adjusted'. Stock may go negative, and `updated_at` is set even if
    a product's changes net to zero.
    """
    new_stock = (col("stock_quantity") + col("net_change")).try_cast("int")
    outcome = first_matching_rule(
        {"untouched": col("net_change").isNull(), "overflow": new_stock.isNull()},
        "adjusted",
    )
    adjusted = products.join(
        net_changes(cleaned_changes), "product_id", "left"
    ).withColumns(
        {
            "stock_quantity": coalesce(new_stock, "stock_quantity"),
            "updated_at": when(new_stock.isNotNull(), moment(now)).otherwise(
                col("updated_at")
            ),
            "change_count": or_zero("change_count"),
            "outcome": outcome,
        }
    )
    return adjusted.select(*products.columns, "change_count", "outcome")


def running_balance(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each change to a known product with its running `balance` and whether it turned the balance negative."""
    window = SlicedWindow(changes, ["changed_at", "change_id"], within=["product_id"])
    running_totals = window.running_sum(
        clean_stock_changes(changes), col("quantity_change"), "net_change"
    )
    balance = col("stock_quantity") + col("net_change")
    return with_stock(running_totals, products, "inner").select(
        "change_id",
        "product_id",
        "changed_at",
        "quantity_change",
        balance.alias("balance"),
        ((balance < 0) & (balance - col("quantity_change") >= 0)).alias(
            "went_negative"
        ),
    )


def check_availability_as_of(
    requests: DataFrame,
    products: DataFrame,
    changes: DataFrame,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Check each request against `stock_then`, the stock level as of its `requested_at` (inclusive).

    Requests and changes are unioned into one timeline per product, which avoids a join between them.
    """

    def build_timeline(stock_changes: DataFrame) -> DataFrame:
        change_events = stock_changes.selectExpr(
            "product_id",
            "changed_at AS time",
            "false AS is_request",
            "change_id AS id",
            "quantity_change",
        )
        request_events = requests.selectExpr(
            "product_id",
            "requested_at AS time",
            "true AS is_request",
            "request_id AS id",
            "quantity",
        )
        return change_events.unionByName(request_events, allowMissingColumns=True)

    window = SlicedWindow(
        build_timeline(changes), ["time", "is_request", "id"], within=["product_id"]
    )
    running_totals = window.running_sum(
        build_timeline(clean_stock_changes(changes)),
        col("quantity_change"),
        "net_change",
    )
    return (
        with_stock(running_totals.filter("is_request"), products)
        .withColumn("stock_then", col("stock_quantity") + col("net_change"))
        .select(
            col("id").alias("request_id"),
            "stock_then",
            is_available(dialect, "stock_then").alias("available"),
        )
    )


def reserve_stock(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Reserve stock in FIFO order with no partial fills, returning `granted` and `stock_left` after each request."""
    requests_with_stock = with_stock(requests, products)
    delta = when(
        col("is_active") & (col("quantity") > 0), -col("quantity").cast("bigint")
    )
    movements = requests_with_stock.filter(col("stock_quantity").isNotNull()).select(
        "request_id",
        "product_id",
        "requested_at",
        col("stock_quantity").alias("opening"),
        delta.alias("delta"),
    )
    reservations = compute_bounded_balance(
        movements,
        "product_id",
        ["requested_at", "request_id"],
        floor=0,
        ceiling=MAX_STOCK,
    )
    reservations = reservations.selectExpr(
        "request_id",
        "product_id",
        "accepted AS granted",
        "CAST(balance AS INT) AS stock_left",
    )
    unmatched = requests_with_stock.filter(col("stock_quantity").isNull()).selectExpr(
        "request_id", "product_id", "false AS granted"
    )
    return reservations.unionByName(unmatched, allowMissingColumns=True)


def _demand(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the line `quantity` per order and product for the given orders."""
    order_lines = lookup_join(lines, orders.select("order_id"), "order_id", "left_semi")
    return order_lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )


def check_fulfilment(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """For each order independently, count its unavailable products and flag whether it can ship in full."""
    is_short = ~is_available()
    counts = (
        with_stock(_demand(orders, lines), products)
        .groupBy("order_id")
        .agg(
            count("*").alias("product_count"),
            count_if(is_short).alias("short_count"),
            F.min(when(is_short, col("product_id"))).alias("first_short_product_id"),
        )
    )
    return (
        orders.select("order_id")
        .join(counts, "order_id", "left")
        .fillna(0, ["product_count", "short_count"])
        .withColumn("fulfillable", col("short_count") == 0)
    )


def shortfall(
    orders: DataFrame, lines: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the active products whose stock after the changes is below the orders' combined demand."""
    demand = _demand(orders, lines).groupBy("product_id")
    demand = demand.agg(
        F.sum("quantity").alias("demand"), count("*").alias("order_count")
    )
    return (
        products.filter("is_active")
        .join(net_changes(clean_stock_changes(changes)), "product_id", "left")
        .join(demand, "product_id", "left")
        .fillna(0, ["net_change", "demand", "order_count"])
        .selectExpr(
            "product_id",
            "stock_quantity + net_change AS current_stock",
            "demand",
            "order_count",
        )
        .withColumn("shortfall", col("demand") - col("current_stock"))
        .filter(col("shortfall") > 0)
    )
