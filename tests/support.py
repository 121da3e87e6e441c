"""Test helpers for building small input datasets and inspecting results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.schema import TableSpec
from tablewright.shop import (
    CHANGELOG_SCHEMA,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAGED_ROWS_SCHEMA,
)
from tablewright.sources.shop_data import DATASETS

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 1, 15)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value or tuple of values, asserting that keys are unique."""
    rows = [tuple(record.values()) for record in records(df.select(key, *columns))]
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def values(df: DataFrame, column: str) -> list:
    return sorted(record[column] for record in records(df.select(column)))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def iter_executed_plan_nodes(df: DataFrame, class_name: str) -> Iterator:
    """Execute the DataFrame as a new query and yield its physical plan nodes of the given class."""
    df = df.select("*")
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_class = node.getClass().getSimpleName()
        if node_class == class_name:
            yield node
        stack += [node.executedPlan()] if node_class == "AdaptiveSparkPlanExec" else []
        stack += [node.plan()] if node_class.endswith("QueryStageExec") else []
        stack += [node.children().apply(i) for i in range(node.children().size())]


def get_scan_metrics(df: DataFrame, column: str) -> Counter:
    """Return the total `files` and `rows` read by the file scans that output the given column."""
    totals = Counter()
    for scan in iter_executed_plan_nodes(df, "FileSourceScanExec"):
        schema = StructType.fromDDL(scan.schema().toDDL())
        if column in schema.names and not isinstance(
            schema[column].dataType, StructType
        ):
            totals["files"] += scan.metrics().apply("numFiles").value()
            totals["rows"] += scan.metrics().apply("numOutputRows").value()
    assert totals["files"] and totals["rows"]
    return totals


def count_shuffled_rows(df: DataFrame) -> int:
    shuffles = iter_executed_plan_nodes(df, "ShuffleExchangeExec")
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet and return the folder path. Missing columns are null; missing tables are empty."""
    for table, (file_name, schema) in DATASETS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(table, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{file_name}.parquet")
    return str(folder)


def read_data_folder(folder: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for table, (name, _) in DATASETS.items()
    }


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, _ in DATASETS.values():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def create_sample_shop(spark: SparkSession) -> dict[str, DataFrame]:
    """Create shop tables small enough to verify results by hand. All customer data is synthetic."""

    def create_table(spec: TableSpec, *rows: tuple) -> DataFrame:
        return create_df(
            spark,
            spec.schema,
            [(*row, *[THEN] * (len(spec.fields) - len(row))) for row in rows],
        )

    return {
        "customers": create_table(
            CUSTOMERS,
            (1, "Rene", "Roy", "rene@example.com", None),
            (2, "Bo", "Berg", "bo@example.com", "555-2"),
            (3, "Cy", "Cole", "cy@example.com", "555-3"),
        ),
        "products": create_table(
            PRODUCTS,
            (10, "Mug", None, Decimal("5.00"), 5, True),
            (11, "Lamp", "Brass", Decimal("20.00"), 0, True),
            (12, "Rug", "", Decimal("7.50"), 100, False),
            (13, "Pin", None, Decimal("1.00"), 3, True),
        ),
        "orders": create_table(
            ORDERS,
            (100, 1, THEN, Decimal("29.97"), "pending"),
            (101, 1, THEN, Decimal("7.50"), "paid"),
            (102, 2, THEN, Decimal("50.00"), "paid"),
        ),
        "order_items": create_table(
            ORDER_ITEMS,
            (1000, 100, 10, 2, Decimal("4.99")),
            (1001, 100, 11, 1, Decimal("19.99")),
            (1002, 101, 12, 1, Decimal("7.50")),
        ),
    }


def staged(spark, *rows: dict):
    defaults = {"batch_id": 1, "source_dialect": "postgres", "created_at": "DEFAULT"}
    return create_df(
        spark,
        STAGED_ROWS_SCHEMA,
        [defaults | row | {"staged_id": i} for i, row in enumerate(rows, 1)],
    )


def customer(email: str | None) -> dict:
    """Build a staged row for a synthetic customer."""
    return {
        "table_name": "customers",
        "first_name": "Di",
        "last_name": "Dahl",
        "email": email,
    }


def product(label: int | None, price: str = "1") -> dict:
    fields = {
        "product_name": "Cap",
        "price": price,
        "stock_quantity": "0",
        "is_active": "t",
    }
    return {"table_name": "products", "product_id": label} | fields


def order(order_id: int, customer_id: int) -> dict:
    fields = {"total_amount": "0", "status": "DEFAULT", "order_date": "DEFAULT"}
    return {
        "table_name": "orders",
        "order_id": order_id,
        "customer_id": customer_id,
    } | fields


def line(
    order_id: int, quantity: str = "3", unit_price: str = "5.00", batch_id: int = 1
) -> dict:
    fields = {"quantity": quantity, "unit_price": unit_price}
    return {
        "table_name": "order_items",
        "batch_id": batch_id,
        "order_id": order_id,
        "product_id": 10,
    } | fields


def create_changelog(spark: SparkSession, *edits: tuple) -> DataFrame:
    """Create a changelog from (changeset, op, table, key) tuples, plus column and value if the op needs them."""
    rows = []
    for edit_seq, (changeset_no, op, table, key, *column_and_value) in enumerate(edits):
        edit = {
            "edit_seq": edit_seq,
            "changeset_no": changeset_no,
            "checksum": "c",
            "run_on_change": False,
        }
        edit |= {"op": op, "table_name": table, f"{table[:-1]}_id": key}
        rows.append(edit | dict(zip(("column_name", "edit_value"), column_and_value)))
    return create_df(spark, CHANGELOG_SCHEMA, rows).coalesce(1)
