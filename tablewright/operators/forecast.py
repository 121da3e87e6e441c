"""Forecast next month's unit sales per product from historical order lines.

The forecast is the median of the product's recent monthly sales, which minimises absolute error and is robust
to outliers such as one very large order. The look-back window is selected by backtesting on the last months
before the cut-off.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, expr, lit, year

# A look-back of 1 is the naive last-month forecast, so the selected window never backtests worse than that baseline.
LOOK_BACKS = (1, 3, 6, 12, 18)
TEST_MONTHS = 3


def monthly_units(order_lines: DataFrame, month: date) -> DataFrame:
    """Build a `units` array per product, where element n is the units sold n months before `month`, ignoring returns."""
    lags = range(max(LOOK_BACKS) + TEST_MONTHS + 1)
    history_start = add_months(lit(month.replace(day=1)), -lags[-1]).cast(
        "timestamp_ntz"
    )
    lag = (month.year - year("created_at")) * 12 + month.month - F.month("created_at")
    sales_df = order_lines.filter(
        (col("quantity") > 0) & (col("created_at") >= history_start)
    ).withColumn("age", lag)
    monthly_totals = [expr(f"sum(if(age = {n}, quantity, 0))") for n in lags]
    return sales_df.groupBy("product_id").agg(array(monthly_totals).alias("units"))


def select_best_look_back(units_df: DataFrame) -> int:
    """Return the look-back window with the lowest absolute backtest error. The forecast month is excluded."""
    test_lags = range(1, TEST_MONTHS + 1)
    errors = [
        F.sum(
            sum(
                F.abs(_median_before(lag, look_back) - col("units")[lag])
                for lag in test_lags
            )
        )
        for look_back in LOOK_BACKS
    ]
    return min(
        zip(units_df.agg(*errors).first(), LOOK_BACKS), key=lambda pair: pair[0] or 0
    )[1]


def predict(products: DataFrame, units_df: DataFrame, look_back: int) -> DataFrame:
    """Return `predicted_units`, `previous_units` and, once available, `actual_units` for each product."""
    predictions_df = units_df.select(
        "product_id",
        col("units")[1].alias("previous_units"),
        col("units")[0].alias("actual_units"),
        _median_before(0, look_back).alias("predicted_units"),
    )
    return (
        products.select("product_id")
        .join(predictions_df, "product_id", "left")
        .fillna(0)
    )


def _median_before(lag: int, look_back: int) -> Column:
    sorted_units = f"sort_array(slice(units, {lag + 2}, {look_back}))"
    return expr(
        f"({sorted_units}[{(look_back - 1) // 2}] + {sorted_units}[{look_back // 2}]) / 2"
    )
