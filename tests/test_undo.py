"""Tests for rollbacks on live databases, schema changesets and triggers. Expected values are computed by hand."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tablewright import Database
from tablewright.dialects import MYSQL
from tablewright.plans.catalog import merge_catalog
from tablewright.plans.deletes import delete_cascading, delete_unreferenced
from tablewright.plans.deploy import deploy, validate
from tablewright.plans.loading import load_lines_with_totals, load_staged
from tablewright.plans.migrations import NewColumn, add_columns
from tablewright.plans.schema_changes import SchemaChangeset
from tablewright.plans.triggers import triggers_value_name
from tablewright.plans.undo import LEDGER, Rollback, rollback
from tablewright.plans.updates import (
    apply_line_changes,
    apply_stock_changes,
    repair_stored_totals,
    update_table,
)
from tablewright.plans.violations import ConstraintViolation
from tablewright.shop import (
    CUSTOMERS,
    LEDGER_SCHEMA,
    LINE_CHANGES_SCHEMA,
    PRODUCTS,
    SHOP,
    STOCK_CHANGES_SCHEMA,
)
from tests.support import (
    NOW,
    THEN,
    collect_multiset,
    collect_by_key,
    create_changelog,
    customer,
    create_df,
    line,
    staged,
    values,
)

LATER = NOW + timedelta(days=1)


def make_product(product_id: int, name: str, price: str) -> dict:
    fields = {
        "product_name": name,
        "price": price,
        "stock_quantity": "1",
        "is_active": "t",
    }
    return {"table_name": "products", "product_id": product_id} | fields


def deploy_changelog(database: Database, *changes: tuple) -> None:
    database.publish(replace={LEDGER: create_df(database.spark, LEDGER_SCHEMA, [])})
    deploy(
        database,
        "postgres-a",
        validate(create_changelog(database.spark, *changes), NOW).materialized(),
    )


def test_rollback_preserves_later_writes_after_compaction(spark, shop):
    # Line 1002 already has a dangling product reference, which must not prevent it from being restored.
    shop.publish(replace={"products": shop.read("products").filter("product_id != 12")})
    status_updates = [
        (1, "update", "orders", key, "status", "lost") for key in (100, 102)
    ]
    deploy_changelog(
        shop,
        *status_updates,
        (1, "delete", "orders", 101),
        (1, "update", "customers", 3, "phone", "x"),
    )
    load_lines_with_totals(shop, staged(spark, line(102)), LATER)
    delete_cascading(shop, CUSTOMERS, create_df(spark, "customer_id long", [(3,)]))
    shop.compact("orders")

    restored_df = rollback(Database(spark, shop.root))

    shop.refresh()
    assert collect_by_key(
        shop.read("orders"), "order_id", "status", "total_amount", "updated_at"
    ) == {
        100: ("pending", Decimal("29.97"), THEN),
        101: ("paid", Decimal("7.50"), THEN),
        102: ("paid", Decimal("15.00"), LATER),
    }
    assert values(shop.read("order_items"), "order_item_id") == [1000, 1001, 1002, 1003]
    assert values(shop.read("customers"), "customer_id") == [1, 2]
    assert (
        values(restored_df, "row_key") == [100, 101, 102, 1002]
        and shop.read(LEDGER).isEmpty()
    )


def test_rollback_reports_conflicts_and_aborts(spark, shop):
    updates = [
        (1, "update", "products", 10, *assignment)
        for assignment in (("product_name", "Cup"), ("price", "6"))
    ]
    deploy_changelog(
        shop, *updates, (1, "delete", "customers", 1), (1, "delete", "products", 13)
    )
    load_staged(shop, staged(spark, customer("rene@example.com")), [CUSTOMERS], LATER)
    merge_catalog(
        shop,
        staged(spark, make_product(10, "Mug", "7"), make_product(13, "Nail", "1")),
        LATER,
    )
    delete_unreferenced(shop, PRODUCTS, create_df(spark, "product_id long", [(11,)]))
    rollback_plan = Rollback(shop)
    version = shop.version

    with pytest.raises(ConstraintViolation) as exc_info:
        rollback_plan.run()

    assert collect_multiset(exc_info.value.rows) == Counter(
        [
            ("customers", 1, "*", "email_taken"),
            ("products", 13, "*", "key_taken"),
            ("products", 10, "price", "overwritten"),
            ("order_items", 1001, "*", "parent_deleted"),
        ]
    )
    assert values(rollback_plan.verdicts().filter("verdict = 'clear'"), "row_key") == [
        10,
        100,
        101,
        1000,
        1002,
    ]
    assert (rollback_plan.changeset_no, Database(spark, shop.root).version) == (
        1,
        version,
    )


def test_schema_changeset_is_previewed_recorded_and_rolled_back_before_earlier_data_changeset(
    spark, shop
):
    deploy_changelog(shop, (1, "delete", "customers", 3))
    changeset = SchemaChangeset(
        2, "customers", [NewColumn("initial", "string", trigger="left(first_name, 1)")]
    )
    version = shop.version
    assert values(changeset.preview(shop, "postgres-a", NOW), "initial") == ["B", "R"]
    assert (values(changeset.status(shop, "postgres-a"), "state"), shop.version) == (
        ["new"],
        version,
    )

    assert changeset.deploy(shop, "postgres-a", NOW) and not changeset.deploy(
        shop, "postgres-a", NOW
    )
    assert (
        shop.version,
        collect_by_key(shop.read(LEDGER), "ledger_id", "changeset_no"),
    ) == (version + 1, {1: 1, 2: 2})
    reopened_db = Database(spark, shop.root)
    load_staged(
        reopened_db, staged(spark, customer("di@example.com")), [CUSTOMERS], LATER
    )
    assert values(reopened_db.read("customers"), "initial") == ["B", "D", "R"]

    assert collect_multiset(Rollback(reopened_db).verdicts()) == Counter(
        [("customers", None, "initial", "clear")]
    )
    rollback(reopened_db)
    assert (
        reopened_db.read("customers").columns,
        reopened_db.value(triggers_value_name("customers")),
    ) == (CUSTOMERS.columns, {})
    assert changeset.is_pending(reopened_db, "postgres-a")
    rollback(reopened_db)
    assert values(reopened_db.read("customers"), "customer_id") == [1, 2, 3, 4]


def test_rollback_cannot_drop_column_referenced_by_later_trigger(spark, shop):
    shop.publish(replace={LEDGER: create_df(spark, LEDGER_SCHEMA, [])})
    columns = [
        NewColumn("net", "decimal(21,2)", trigger="quantity * unit_price"),
        NewColumn("note", "string"),
    ]
    SchemaChangeset(1, "order_items", columns).deploy(shop, "postgres-a", NOW)
    add_columns(
        shop,
        "order_items",
        [NewColumn("gross", "decimal(21,2)", trigger="net * 1.2")],
        LATER,
    )

    with pytest.raises(ConstraintViolation) as exc_info:
        rollback(shop)

    assert collect_multiset(exc_info.value.rows) == Counter(
        [("order_items", None, "net", "read_by_trigger")]
    )
    assert Database(spark, shop.root).read("order_items").columns[-3:] == [
        "net",
        "note",
        "gross",
    ]


def test_rollback_email_conflict_depends_on_dialect(spark, shop):
    deploy_changelog(shop, (1, "delete", "customers", 3))
    load_staged(shop, staged(spark, customer("CY@example.com")), [CUSTOMERS], LATER)
    with pytest.raises(ConstraintViolation):
        rollback(shop, dialect=MYSQL)
    assert values(rollback(shop), "row_key") == [3]


def test_trigger_fires_only_on_rows_written_by_each_job(spark, shop):
    def make_timestamp(day: int):
        return NOW.replace(day=day)

    for spec in SHOP:
        add_columns(
            shop,
            spec.name,
            [NewColumn("day", "int", trigger="day(written_at)")],
            make_timestamp(1),
        )
    row_image = {
        "order_id": 101,
        "product_id": 12,
        "quantity": 2,
        "unit_price": Decimal(1),
        "changed_at": NOW,
    }
    change = {"change_seq": 1, "op": "update", "order_item_id": 1002} | row_image

    update_table(
        shop,
        CUSTOMERS,
        create_changelog(spark, (1, "update", "customers", 1, "phone", "1")),
        make_timestamp(2),
    )
    merge_catalog(shop, staged(spark, make_product(10, "Cup", "1")), make_timestamp(3))
    apply_stock_changes(
        shop,
        create_df(spark, STOCK_CHANGES_SCHEMA, [(1, 11, 5, NOW, NOW)]),
        make_timestamp(4),
    )
    apply_line_changes(
        shop, create_df(spark, LINE_CHANGES_SCHEMA, [change]), make_timestamp(5)
    )
    repair_stored_totals(shop, make_timestamp(6))
    load_lines_with_totals(shop, staged(spark, line(100)), make_timestamp(7))
    deploy_changelog(
        shop, (1, "update", "customers", 2, "phone", "2"), (1, "delete", "products", 12)
    )

    write_days = {
        key: day
        for spec in SHOP
        for key, day in collect_by_key(shop.read(spec.name), spec.key, "day").items()
        if day != 1
    }
    assert write_days == {
        1: 2,
        10: 3,
        11: 4,
        1002: 5,
        101: 5,
        102: 6,
        1003: 7,
        100: 7,
        2: NOW.day,
    }
