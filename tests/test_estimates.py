"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

from datetime import datetime

import pytest

from tablewright.operators.profiling import estimate_range_bounds
from tablewright.queries.audits import (
    approx_hot_keys,
    approx_index_cardinality,
    approx_range_bounds,
)
from tablewright.queries.stock import forecast_product_demand
from tests.support import (
    collect_by_key,
    read_data_folder,
    records,
    run_sql,
    values,
    write_data_folder,
)


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_cardinality_estimates_are_within_five_percent(spark, folder):
    estimates = records(approx_index_cardinality(spark, folder))
    assert len(estimates) == 8
    for row in estimates:
        query = f"SELECT count(*), count(DISTINCT ({row['index_columns']})) FROM shop_{row['table_name']}"
        _, [(row_count, distinct_count)] = run_sql(folder, query)
        assert row["row_count"] == row_count
        assert abs(row["distinct_keys"] - distinct_count) <= 0.05 * distinct_count


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    hot_keys = records(approx_hot_keys(spark, folder))
    for name in (
        "orders.customer_id",
        "order_items.order_id",
        "order_items.product_id",
    ):
        table, column = name.split(".")
        counts = dict(
            run_sql(
                folder, f"SELECT {column}, count(*) FROM shop_{table} GROUP BY ALL"
            )[1]
        )
        total, reported = sum(counts.values()), {
            row["key_value"]: row for row in hot_keys if row["foreign_key"] == name
        }
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            reported
        )
        for key, row in reported.items():
            assert row["table_rows"] == total
            assert (
                counts[key] >= 0.005 * total >= abs(row["estimated_rows"] - counts[key])
            )


def test_range_bounds_partition_rows_evenly(spark, folder):
    bounds_df = approx_range_bounds(spark, folder)
    for column in ("order_item_id", "order_id", "product_id"):
        keys = [
            key
            for (key,) in run_sql(
                folder, f"SELECT {column} FROM shop_order_items ORDER BY ALL"
            )[1]
        ]
        bounds = collect_by_key(
            bounds_df.filter(bounds_df.column_name == column), "bound_no", "bound_value"
        )
        assert sorted(bounds) == (list(range(1, 16)) if keys else [])
        for bound_no, bound in bounds.items():
            rank = keys.index(bound)
            assert (
                rank / len(keys) - 0.005
                <= bound_no / 16
                <= (rank + keys.count(bound)) / len(keys) + 0.005
            )


def test_range_bounds_preserve_keys_beyond_double_precision(spark):
    keys_df = spark.range(2**62 + 1, 2**62 + 801, 2)
    assert values(estimate_range_bounds(keys_df, ["id"], 4), "bound_value") == [
        2**62 + 199,
        2**62 + 399,
        2**62 + 599,
    ]


def test_forecast_beats_naive_baseline_on_holdout_month(spark, larger_dir):
    rows = records(forecast_product_demand(spark, larger_dir))
    _, units_sold = run_sql(
        larger_dir,
        """SELECT product_id, coalesce(sum(quantity) FILTER (month = '2023-11'), 0),
                  coalesce(sum(quantity) FILTER (month = '2023-12'), 0)
           FROM shop_products LEFT JOIN (SELECT *, strftime(created_at, '%Y-%m') AS month FROM shop_order_items
                                         WHERE quantity > 0) USING (product_id) GROUP BY ALL""",
    )
    assert sorted(
        (row["product_id"], row["previous_units"], row["actual_units"]) for row in rows
    ) == sorted(units_sold)

    def total_absolute_error(column: str) -> float:
        return sum(abs(row[column] - row["actual_units"]) for row in rows)

    assert total_absolute_error("predicted_units") < 0.85 * total_absolute_error(
        "previous_units"
    )


def test_forecast_ignores_data_after_cutoff(spark, awkward_dir, tmp_path):
    tables = read_data_folder(awkward_dir)
    history = [
        line
        for line in tables["order_items"]
        if line["created_at"] < datetime(2023, 12, 1)
    ]
    future_lines = [line | {"created_at": datetime(2024, 2, 1)} for line in history]
    altered_dir = write_data_folder(
        tmp_path, products=tables["products"], order_items=future_lines + history[::-1]
    )

    predicted = collect_by_key(
        forecast_product_demand(spark, awkward_dir), "product_id", "predicted_units"
    )
    assert predicted == collect_by_key(
        forecast_product_demand(spark, altered_dir), "product_id", "predicted_units"
    )
    assert all(0 <= units < float("inf") for units in predicted.values())


@pytest.mark.parametrize(
    "units_by_month, expected",
    [
        pytest.param({}, 0, id="no history"),
        pytest.param({11: 7}, 7, id="one month"),
        pytest.param(dict.fromkeys(range(1, 12), 40), 40, id="steady"),
        pytest.param(
            dict.fromkeys(range(1, 12), 40) | {10: 2**31 - 1}, 40, id="one huge order"
        ),
        pytest.param(
            {month: 100 * month for month in range(1, 12)}, 1100, id="growing"
        ),
    ],
)
def test_forecast_adapts_to_sales_history(spark, tmp_path, units_by_month, expected):
    lines = [
        {"product_id": 1, "quantity": units, "created_at": datetime(2023, month, 28)}
        for month, units in units_by_month.items()
    ]
    folder = write_data_folder(
        tmp_path, products=[{"product_id": 1}, {"product_id": 2}], order_items=lines
    )
    predicted = collect_by_key(
        forecast_product_demand(spark, folder), "product_id", "predicted_units"
    )
    assert predicted == {1: expected, 2: 0}
