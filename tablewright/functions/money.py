"""Exact decimal arithmetic on order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

from tablewright.shop import ORDER_TOTAL

# Enough precision for any sum of line amounts.
EXACT_SUM = DecimalType(38, 2)


def line_amount(struct_col: str | None = None) -> Column:
    """Multiply the line's quantity by its unit price, read from top-level columns or from `struct_col`."""
    prefix = f"{struct_col}." if struct_col else ""
    return col(f"{prefix}quantity") * col(f"{prefix}unit_price")


def exact_amount(amount: Column | str) -> Column:
    """Cast an amount to a full-precision decimal, replacing null (an empty sum) with 0.00."""
    return coalesce(amount, lit(0)).cast(EXACT_SUM)


def as_order_total(amount: Column | str) -> Column:
    """Cast an amount to the order total type, returning 0.00 for an empty sum and null on overflow."""
    return exact_amount(amount).try_cast(ORDER_TOTAL)
