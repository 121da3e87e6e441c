from __future__ import annotations

import uuid

import pytest

from tablewright.plans.named_loads import REJECTED_SUFFIX, load_named_table
from tablewright.shop import CUSTOMERS, ORDER_ITEMS
from tablewright.sources.named_tables import CatalogTable, create_namespace
from tests.support import (
    NOW,
    collect_by_key,
    customer,
    create_df,
    line,
    staged,
    create_sample_shop,
    values,
)


@pytest.fixture
def namespace(spark, tmp_path) -> str:
    name = f"shop_{uuid.uuid4().hex}"
    create_namespace(spark, name, str(tmp_path / "o'clock"))
    create_namespace(spark, name)
    return name


@pytest.fixture
def lines(spark, namespace) -> CatalogTable:
    table = CatalogTable(spark, namespace, "order_items")
    table.create(create_sample_shop(spark)["order_items"])
    table.create(spark.range(5))
    return table


def test_add_column_is_metadata_only_and_visible_in_sql(spark, lines, tmp_path):
    def snapshot_files() -> dict:
        return {
            path: (path.stat().st_mtime_ns, path.read_bytes())
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    before = snapshot_files()
    assert lines.add_column("note", "string") and lines.add_column(
        "rate", "int", default="19"
    )
    assert before and snapshot_files() == before

    lines.append(create_df(spark, "note string, order_item_id long", [("gift", 2000)]))
    assert (
        not lines.add_column("NOTE", "string")
        and snapshot_files().items() > before.items()
    )
    with pytest.raises(TypeError, match="as string"):
        lines.add_column("note", "int")
    actual = spark.sql(
        f"SELECT * FROM {lines.namespace}.order_items WHERE order_item_id > 1001"
    )
    assert collect_by_key(actual, "order_item_id", "note", "rate", "quantity") == {
        1002: (None, 19, 1),
        2000: ("gift", 19, None),
    }


def test_loads_populate_added_column_and_resume_after_failure(
    spark, lines, monkeypatch
):
    rows = [line(100), line(999), line(101), line(101, quantity="x"), line(102)]

    def load(row_count: int) -> None:
        load_named_table(
            lines,
            staged(spark, *rows[:row_count]),
            ORDER_ITEMS,
            create_sample_shop(spark),
            NOW,
        )

    load(2)
    lines.add_column("source_dialect", "string")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lines, "append", lambda _: 1 / 0)
        load(4)
    load(5)

    inserted = collect_by_key(
        lines.read().filter("order_item_id > 1002"),
        "order_item_id",
        "order_id",
        "source_dialect",
    )
    assert inserted == {
        1003: (100, None),
        1004: (101, "postgres"),
        1005: (102, "postgres"),
    }
    rejected = collect_by_key(
        lines.companion(REJECTED_SUFFIX).read(), "staged_id", "quantity", "rule"
    )
    assert rejected == {2: ("3", "foreign_key"), 4: ("x", "type")}


def test_named_table_load_enforces_unique_constraint(spark, namespace):
    customers = CatalogTable(spark, namespace, "customers")
    customers.create(create_sample_shop(spark)["customers"])
    load_named_table(
        customers,
        staged(spark, *map(customer, ["bo@example.com", "a", "a"])),
        CUSTOMERS,
        {},
        NOW,
    )
    assert collect_by_key(
        customers.read().filter("customer_id > 3"), "customer_id", "email", "updated_at"
    ) == {4: ("a", NOW)}
    assert values(customers.companion(REJECTED_SUFFIX).read(), "staged_id") == [1, 3]
