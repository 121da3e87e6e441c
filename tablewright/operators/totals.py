"""Compute order totals from order lines, detect drift and update the stored totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tablewright.functions.logic import first_matching_rule, or_zero
from tablewright.functions.money import exact_amount, line_amount
from tablewright.functions.times import moment, truncate_to_month
from tablewright.operators.joins import prefilter
from tablewright.shop import ORDER_TOTAL


def with_line_sums(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's `line_count` and exact `computed_total`, both 0 if it has no lines.

    Expects one row per order.
    """
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum(line_amount()).alias("computed_total")
    )
    return orders.join(line_totals, "order_id", "left").withColumns(
        {
            "line_count": or_zero("line_count"),
            "computed_total": exact_amount("computed_total"),
        }
    )


def total_drift(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders whose stored total differs from the sum of their lines, with the difference as `drift`."""
    stored = col("total_amount")
    computed = col("computed_total")
    return (
        with_line_sums(orders, lines)
        .filter(stored != computed)
        .select(
            "order_id",
            stored.alias("stored_total"),
            computed,
            exact_amount(stored - computed).alias("drift"),
        )
    )


def with_recomputed_totals(
    orders: DataFrame, lines: DataFrame, affected_orders: DataFrame
) -> DataFrame:
    """Add `fresh_total`: the exact sum of an order's lines if its `order_id` is in `affected_orders`, else null."""
    affected_orders = affected_orders.select("order_id").distinct()
    line_totals = (
        prefilter(lines, affected_orders, "order_id")
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("fresh_total"))
    )
    recomputed = affected_orders.join(line_totals, "order_id", "left").withColumn(
        "fresh_total", exact_amount("fresh_total")
    )
    return orders.join(recomputed, "order_id", "left")


def storable_recomputed_total() -> Column:
    """Cast `fresh_total` to the order total type, returning null if it is null or overflows."""
    return col("fresh_total").try_cast(ORDER_TOTAL)


def apply_recomputed_totals(orders: DataFrame, now: datetime) -> DataFrame:
    """Overwrite `total_amount` and set `updated_at` wherever `fresh_total` is non-null and in range.

    Orders whose `fresh_total` is out of range keep their values and are flagged with `overflow`.
    """
    total = storable_recomputed_total()
    return orders.withColumns(
        {
            "total_amount": coalesce(total, "total_amount"),
            "updated_at": when(total.isNotNull(), moment(now)).otherwise(
                col("updated_at")
            ),
            "overflow": col("fresh_total").isNotNull() & total.isNull(),
        }
    )


def refresh_totals(
    orders: DataFrame, lines: DataFrame, affected_orders: DataFrame, now: datetime
) -> DataFrame:
    """Return all orders, recomputing the total and setting `updated_at` on affected ones, as the line triggers do.

    The total is overwritten rather than incremented, so a refresh also corrects any existing drift.
    """
    return apply_recomputed_totals(
        with_recomputed_totals(orders, lines, affected_orders), now
    )


def repair_totals(orders: DataFrame, lines: DataFrame, now: datetime) -> DataFrame:
    """Return all orders with `old_total` and `outcome`. Only 'repaired' orders get a new total and `updated_at`."""
    has_drift = col("computed_total") != col("total_amount")
    compared = with_line_sums(orders, lines).select(
        *orders.columns,
        col("total_amount").alias("old_total"),
        when(has_drift, col("computed_total")).alias("fresh_total"),
    )
    outcome = first_matching_rule(
        {"correct": col("fresh_total").isNull(), "overflow": col("overflow")},
        "repaired",
    )
    return (
        apply_recomputed_totals(compared, now)
        .withColumn("outcome", outcome)
        .drop("fresh_total", "overflow")
    )


def monthly_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate order, customer and line counts, and stored and computed revenue, by month and status."""
    per_customer = (
        with_line_sums(orders, lines)
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            "status",
            "customer_id",
        )
        .agg(
            count("*").alias("order_count"),
            *(
                F.sum(name).alias(name)
                for name in ("total_amount", "line_count", "computed_total")
            ),
        )
    )
    return per_customer.groupBy("order_month", "status").agg(
        F.sum("order_count").alias("order_count"),
        count("customer_id").alias("customer_count"),
        exact_amount(F.sum("total_amount")).alias("stored_total"),
        F.sum("line_count").alias("line_count"),
        exact_amount(F.sum("computed_total")).alias("computed_total"),
    )
