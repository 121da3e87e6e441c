"""Test the database state after each job and after reruns. Expected values are calculated by hand."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, when

from tablewright import MYSQL, POSTGRES, Database
from tablewright.functions.json_values import json_text
from tablewright.operators import inserts
from tablewright.operators.constraints import conform_to_spec
from tablewright.operators.inserts import validate_inserts
from tablewright.operators.mutations import update_rows
from tablewright.plans import migrations, violations
from tablewright.plans.catalog import merge_catalog
from tablewright.plans.deletes import delete_cascading, delete_unreferenced
from tablewright.plans.loading import LoadRules, load_lines_with_totals, load_staged
from tablewright.plans.numbering import assign_sequence_numbers
from tablewright.plans.saved_diffs import revert_saved_diff
from tablewright.plans.updates import (
    TOTAL_REPAIRS,
    apply_line_changes,
    apply_stock_changes,
    repair_stored_totals,
    update_table,
)
from tablewright.plans.violations import ConstraintViolation
from tablewright.queries.migrations import port_users_to_mysql
from tablewright.shop import (
    CHANGELOG_SCHEMA,
    CUSTOMERS,
    INVOICE_NUMBERS,
    LINE_CHANGES_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP,
    STOCK_CHANGES_SCHEMA,
    USERS,
)
from tests.row_by_row import compared
from tests.support import (
    NOW,
    THEN,
    collect_multiset,
    collect_by_key,
    customer,
    create_df,
    line,
    read_data_folder,
    records,
    staged,
    create_sample_shop,
    values,
)


def keys(spark, spec, *key_values):
    return create_df(spark, f"{spec.key} bigint", [(key,) for key in key_values])


def totals(database) -> dict:
    return collect_by_key(
        database.read("orders"), "order_id", "total_amount", "updated_at"
    )


def assert_idempotent(database, job):
    def take_snapshot():
        reopened = Database(database.spark, database.root)
        return {
            table: sorted(map(str, records(reopened.read(table))))
            for table in reopened.table_names
        }

    before = take_snapshot()
    job(Database(database.spark, database.root))
    assert take_snapshot() == before


def test_load_timestamps_new_rows_quarantines_raw_values_and_is_idempotent(spark, shop):
    customers = map(customer, ["bo@example.com", "di@example.com", "DEFAULT"])
    staged_df = staged(spark, *customers, line(100), line(7))
    load_staged(shop, staged_df, SHOP, NOW)

    assert collect_by_key(shop.read("customers"), "customer_id", "updated_at") == {
        1: THEN,
        2: THEN,
        3: THEN,
        4: NOW,
    }
    assert values(shop.read("order_items"), "order_item_id") == [1000, 1001, 1002, 1003]
    assert totals(shop)[100] == (Decimal("29.97"), THEN)
    assert collect_by_key(
        shop.read(violations.REJECTED_STAGED_ROWS), "staged_id", "email", "rule"
    ) == {
        1: ("bo@example.com", "unique"),
        3: ("DEFAULT", "not_null"),
        5: (None, "foreign_key"),
    }
    assert_idempotent(
        shop, lambda database: load_staged(database, staged_df, SHOP, NOW)
    )


def test_strict_load_fails_atomically_on_duplicate_under_dialect_collation(spark, shop):
    staged_df = staged(spark, customer("di@example.com"), customer("RENÉ@example.com"))
    with pytest.raises(ConstraintViolation) as exc_info:
        load_staged(shop, staged_df, [CUSTOMERS], NOW, LoadRules(MYSQL), strict=True)
    assert collect_by_key(exc_info.value.rows, "staged_id", "rule") == {2: "unique"}
    assert Database(spark, shop.root).version == 1


def test_deleted_primary_key_is_not_reused(spark, shop):
    delete_cascading(shop, CUSTOMERS, keys(spark, CUSTOMERS, 3))
    load_staged(shop, staged(spark, customer("cy@example.com")), [CUSTOMERS], NOW)
    assert values(shop.read("customers"), "customer_id") == [1, 2, 4]


def test_failed_batch_inserts_no_rows_and_consumes_no_keys(spark, shop):
    staged_df = staged(spark, line(100), line(100, quantity="x"), line(101, batch_id=2))
    load_staged(shop, staged_df, [ORDER_ITEMS], NOW, LoadRules(whole_batches=True))
    assert collect_by_key(
        shop.read("order_items").filter("order_item_id > 1002"),
        "order_item_id",
        "order_id",
    ) == {1003: 101}
    assert collect_by_key(
        shop.read(violations.REJECTED_STAGED_ROWS), "staged_id", "rule"
    ) == {1: "batch_failed", 2: "type"}


def test_loading_lines_recomputes_order_total_unless_it_overflows(spark, shop):
    staged_df = staged(
        spark, line(102), line(101, quantity="101", unit_price="99999999.99")
    )
    load_lines_with_totals(shop, staged_df, NOW)
    assert totals(shop) == {
        100: (Decimal("29.97"), THEN),
        101: (Decimal("7.50"), THEN),
        102: (Decimal("15.00"), NOW),
    }
    assert collect_multiset(shop.read(violations.OVERFLOWING_TOTALS)) == Counter(
        [(101, Decimal("10100000006.49"))]
    )
    assert shop.read("order_items").count() == 5
    assert_idempotent(
        shop, lambda database: load_lines_with_totals(database, staged_df, NOW)
    )


def test_typed_rows_use_defaults_for_missing_columns_but_not_for_nulls(spark):
    schema = "order_id int, customer_id int, total_amount double"
    orders_df = create_df(spark, schema, [(1, 1, 1.5), (2, 1, 1e10), (3, None, 0.0)])
    conformed_df = conform_to_spec(orders_df, ORDERS, NOW, cells=False)
    assert collect_by_key(conformed_df, "order_id", "rule") == {
        1: None,
        2: "type",
        3: "not_null",
    }
    assert set(collect_multiset(conformed_df, "status", "order_date")) == {
        ("pending", NOW)
    }


def test_rejected_duplicate_does_not_reserve_its_other_unique_values(spark):
    # Synthetic users that form chains of conflicts: consecutive rows share a username or an email.
    users = [
        (1, "a", "x"),
        (2, "a", "y"),
        (3, "b", "y"),
        (4, "b", "z"),
        (5, "c", "z"),
        (6, "old", "w"),
        (7, "d", "w"),
    ]
    users_df = create_df(
        spark, "place int, username string, email string", users
    ).withColumn("password_hash", lit("-"))
    existing_df = create_df(spark, "username string, email string", [("old", "v")])
    validated_df = validate_inserts(
        conform_to_spec(users_df, USERS, NOW, keep=["place"]),
        USERS,
        {"users": existing_df},
        "place",
    )
    assert values(validated_df.filter("rule IS NULL"), "place") == [1, 3, 5, 7]


def test_only_conflicting_rows_are_revalidated_and_intermediate_files_are_deleted(
    spark, monkeypatch
):
    row_counts = []
    files = []
    original_iterate = inserts.iterate

    def record_and_check_done(df):
        row_counts.append(df.count())
        files.append(Path(urlparse(df.inputFiles()[0]).path))
        return not row_counts[-1]

    monkeypatch.setattr(
        inserts,
        "iterate",
        lambda rows, step, done: original_iterate(rows, step, record_and_check_done),
    )
    # Among the first 20 users, consecutive rows alternately share a username or an email. The rest have no conflicts.
    users_df = spark.range(100_020).selectExpr(
        "id",
        "string(if(id < 20, id DIV 2, id)) AS username",
        "string(if(id < 20, (id + 1) DIV 2, id)) AS email",
        "string(NULL) AS rule",
    )
    assert values(
        validate_inserts(users_df, USERS, {}, "id").filter("rule = 'unique'"), "id"
    ) == list(range(1, 20, 2))
    assert row_counts[0] == 2 * 100_020 and max(row_counts[1:]) < 2 * 20
    assert not any(file.exists() for file in files[:-1])


def test_mysql_load_rounds_new_timestamps_and_recomputes_existing_and_new_order_totals(
    spark, shop
):
    order = {
        "table_name": "orders",
        "order_id": 103,
        "customer_id": 4,
        "total_amount": "1",
        "status": "DEFAULT",
    }
    order["order_date"] = "2024-01-02 03:04:05.5"
    staged_df = staged(
        spark, customer("di@example.com"), order, line(103), line(102, quantity="1")
    )
    rules = LoadRules(MYSQL, sees_issued_keys=True)
    load_staged(shop, staged_df, SHOP, NOW, rules)
    assert totals(shop) == {
        100: (Decimal("29.97"), THEN),
        101: (Decimal("7.50"), THEN),
        102: (5, NOW),
        103: (15, NOW),
    }
    assert values(shop.read("orders"), "order_date")[-1] == datetime(
        2024, 1, 2, 3, 4, 6
    )
    assert_idempotent(
        shop, lambda database: load_staged(database, staged_df, SHOP, NOW, rules)
    )


@pytest.mark.parametrize(
    "dialect, stamp_of_unchanged", [(POSTGRES, NOW), (MYSQL, THEN)]
)
def test_noop_update_timestamp_depends_on_dialect(spark, dialect, stamp_of_unchanged):
    updates_df = create_df(
        spark,
        "customer_id bigint, phone string",
        [(2, "555-2"), (3, None), (9, "555-9")],
    )
    result_df = update_rows(
        create_sample_shop(spark)["customers"], updates_df, CUSTOMERS, NOW, dialect
    )
    expected = {1: (None, THEN), 2: ("555-2", stamp_of_unchanged), 3: (None, NOW)}
    assert collect_by_key(result_df, "customer_id", "phone", "updated_at") == expected


def test_invalid_updates_are_quarantined_once(spark, shop):
    edit = {
        "op": "update",
        "table_name": "orders",
        "order_id": 100,
        "column_name": "status",
    }
    edits_df = create_df(
        spark,
        CHANGELOG_SCHEMA,
        [edit | {"edit_seq": 1, "edit_value": "paid"}, edit | {"edit_seq": 2}],
    )
    update_table(shop, ORDERS, edits_df, NOW)
    assert shop.read("orders").columns == ORDERS.columns
    assert collect_by_key(shop.read(violations.REJECTED_EDITS), "edit_seq", "rule") == {
        2: "not_null"
    }
    assert_idempotent(
        shop, lambda database: update_table(database, ORDERS, edits_df, NOW)
    )


def test_catalog_merge_is_idempotent(spark, shop):
    product = {
        "table_name": "products",
        "product_name": "Cup",
        "stock_quantity": "DEFAULT",
        "is_active": "t",
    }
    prices = {10: "6", 14: "1", 11: "?"}
    catalog_df = staged(
        spark,
        *(
            product | {"product_id": key, "price": price}
            for key, price in prices.items()
        ),
    )
    merge_catalog(shop, catalog_df, NOW)
    assert collect_by_key(shop.read("products"), "product_id", "price") == {
        10: 6,
        11: 20,
        12: Decimal("7.5"),
        13: 1,
        14: 1,
    }
    assert collect_by_key(
        shop.read(violations.REJECTED_STAGED_ROWS), "price", "rule"
    ) == {"?": "type"}
    assert_idempotent(shop, lambda database: merge_catalog(database, catalog_df, NOW))


def test_line_changes_recompute_source_and_target_order_totals(spark, shop):
    after_image = {
        "product_id": 11,
        "quantity": 1,
        "unit_price": Decimal("19.99"),
        "changed_at": NOW,
    }
    move_change = {
        "change_seq": 1,
        "op": "update",
        "order_item_id": 1001,
        "order_id": 101,
    } | after_image
    apply_line_changes(shop, create_df(spark, LINE_CHANGES_SCHEMA, [move_change]), NOW)
    assert totals(shop) == {
        100: (Decimal("9.98"), NOW),
        101: (Decimal("27.49"), NOW),
        102: (Decimal("50.00"), THEN),
    }

    overflow_change = move_change | {
        "change_seq": 2,
        "order_id": 102,
        "quantity": 2**31 - 1,
    }
    delete_change = move_change | {
        "change_seq": 3,
        "op": "delete",
        "order_item_id": 1002,
    }
    changes_df = create_df(spark, LINE_CHANGES_SCHEMA, [overflow_change, delete_change])
    apply_line_changes(shop, changes_df, NOW)
    assert totals(shop) == {
        100: (Decimal("9.98"), NOW),
        101: (0, NOW),
        102: (Decimal("50.00"), THEN),
    }
    assert values(shop.read(violations.OVERFLOWING_TOTALS), "order_id") == [102]
    assert_idempotent(
        shop, lambda database: apply_line_changes(database, changes_df, NOW)
    )


def test_stock_changes_are_applied_or_quarantined_once(spark, shop):
    deltas = [(10, -7), (12, 2**31 - 1), (12, -1), (13, 0), (99, 5), (10, None)]
    rows = [
        (change_id, product_id, delta, THEN, THEN)
        for change_id, (product_id, delta) in enumerate(deltas)
    ]
    changes_df = create_df(spark, STOCK_CHANGES_SCHEMA, rows * 2)
    apply_stock_changes(shop, changes_df, NOW)
    stock = collect_by_key(
        shop.read("products"), "product_id", "stock_quantity", "updated_at"
    )
    assert stock == {10: (-2, NOW), 11: (0, THEN), 12: (100, THEN), 13: (3, NOW)}
    rejected_df = shop.read(violations.REJECTED_STOCK_CHANGES)
    assert collect_by_key(rejected_df, "change_id", "rule") == {
        1: "range",
        2: "range",
        5: "not_null",
    }
    assert_idempotent(
        shop, lambda database: apply_stock_changes(database, changes_df, NOW)
    )


def test_totals_repair_can_be_reverted_after_rerun(shop):
    original_totals = totals(shop)
    repair_stored_totals(shop, NOW)
    assert totals(shop) == original_totals | {102: (0, NOW)}
    assert_idempotent(shop, lambda database: repair_stored_totals(database, NOW))
    shop.refresh()
    revert_saved_diff(shop, TOTAL_REPAIRS, "orders")
    assert totals(shop) == original_totals


def test_cascading_delete_leaves_no_orphans_and_preserves_stock(spark, shop):
    keys_df = keys(spark, CUSTOMERS, 1, 1, 99, None)
    delete_cascading(shop, CUSTOMERS, keys_df)
    assert values(shop.read("customers"), "customer_id") == [2, 3]
    assert values(shop.read("orders"), "order_id") == [102]
    assert shop.read("order_items").isEmpty()
    assert shop.unchanged_since(1, ["products"])
    assert_idempotent(
        shop, lambda database: delete_cascading(database, CUSTOMERS, keys_df)
    )


def test_restricted_delete_aborts_other_deletes_only_in_strict_mode(spark, shop):
    keys_df = keys(spark, PRODUCTS, 10, 13)
    with pytest.raises(ValueError, match="can be refused"):
        delete_cascading(shop, PRODUCTS, keys_df)
    with pytest.raises(ConstraintViolation):
        delete_unreferenced(shop, PRODUCTS, keys_df, strict=True)
    assert shop.version == 1

    delete_unreferenced(shop, PRODUCTS, keys_df)
    assert values(shop.read("products"), "product_id") == [10, 11, 12]
    assert values(shop.read(violations.REFUSED_DELETES), "product_id") == [10]


def test_sequence_resumes_after_restart_and_numbers_each_row_once(spark, database):
    assign_sequence_numbers(
        database,
        INVOICE_NUMBERS,
        keys(spark, ORDERS, 102, 101),
        "order_id",
        ["order_id"],
    )
    reopened = Database(spark, database.root)
    numbered_df = assign_sequence_numbers(
        reopened,
        INVOICE_NUMBERS,
        keys(spark, ORDERS, 100, 101, 102),
        "order_id",
        ["order_id"],
    )
    assert collect_by_key(numbered_df, "order_id", "invoice_number", "run_no") == {
        101: (1000, 1),
        102: (1001, 1),
        100: (1002, 2),
    }


def test_add_columns_skips_existing_columns(shop):
    note_column = migrations.NewColumn("note", "string")
    assert migrations.add_columns(shop, "orders", [note_column]) == ["note"]
    version = shop.version
    assert (
        migrations.add_columns(
            shop, "orders", [note_column, migrations.NewColumn("STATUS", "int", lit(1))]
        )
        == []
    )
    assert shop.version == version


def test_subsequent_jobs_preserve_added_column_values(spark, shop):
    for table in ("products", "orders", "order_items"):
        migrations.add_columns(
            shop, table, [migrations.NewColumn("tier", "int", lit(7))]
        )
    product = {
        "product_id": 10,
        "product_name": "Cup",
        "price": "1",
        "stock_quantity": "1",
        "is_active": "t",
    }
    after_image = {
        "order_id": 100,
        "product_id": 10,
        "quantity": 9,
        "unit_price": Decimal(1),
        "changed_at": NOW,
    }
    change = {"change_seq": 1, "op": "update", "order_item_id": 1000} | after_image

    merge_catalog(shop, staged(spark, product), NOW)
    load_lines_with_totals(shop, staged(spark, line(102)), NOW)
    apply_line_changes(shop, create_df(spark, LINE_CHANGES_SCHEMA, [change]), NOW)

    assert (
        values(shop.read("products"), "tier") + values(shop.read("orders"), "tier")
        == [7] * 7
    )
    assert collect_by_key(shop.read("order_items"), "order_item_id", "tier") == {
        1000: 7,
        1001: 7,
        1002: 7,
        1003: None,
    }


def test_profile_migration_converts_valid_json_and_quarantines_invalid_text(
    spark, database
):
    variant_incompatible = [
        "1234567890" * 4 + "1",
        '{"a":1e999}',
        "[1e-400]",
        r'{"\ud800":1,"\ud801":2}',
    ]
    variant_incompatible += ["[" * 1500 + "]" * 1500]
    unchanged_profiles = dict(enumerate(variant_incompatible, start=3))
    profiles = {1: '{"a": 1, "a": 2}', 2: "{a}"} | unchanged_profiles
    users_df = create_df(
        spark,
        USERS.schema,
        [{"user_id": key, "profile": text} for key, text in profiles.items()],
    )
    database.publish(replace={"users": users_df})
    migrations.convert_profiles(database)
    migrations.convert_profiles(database)
    migrated_df = database.read("users")
    assert migrated_df.columns == USERS.columns
    actual = collect_by_key(
        migrated_df.withColumn("json", json_text(col("profile"))), "user_id", "json"
    )
    assert actual == {1: '{"a":2}', 2: None} | unchanged_profiles
    assert collect_multiset(database.read(violations.REJECTED_PROFILES)) == Counter(
        [(2, "{a}")]
    )


@pytest.fixture
def shop_with_a_duplicate(shop) -> Database:
    email = when(col("customer_id") == 2, "RENÉ@example.com ").otherwise(col("email"))
    migrations.rewrite_rows(shop, "customers", [("email", email)])
    return shop


def test_merging_duplicate_customers_preserves_all_orders(shop_with_a_duplicate):
    shop = shop_with_a_duplicate
    migrations.merge_customers(shop, NOW)
    assert values(shop.read("customers"), "customer_id") == [1, 3]
    orders_by_id = collect_by_key(
        shop.read("orders"), "order_id", "customer_id", "updated_at"
    )
    assert orders_by_id == {100: (1, THEN), 101: (1, THEN), 102: (1, NOW)}
    assert collect_multiset(shop.read(migrations.DUPLICATE_CUSTOMERS)) == Counter(
        [(2, 1)]
    )
    assert_idempotent(shop, lambda database: migrations.merge_customers(database, NOW))


def test_dialect_migration_quarantines_duplicate_customer_and_their_orders(
    shop_with_a_duplicate,
):
    shop = shop_with_a_duplicate
    migrations.port_to_dialect(shop, MYSQL)
    assert values(shop.read("orders"), "order_id") == [100, 101]
    assert collect_by_key(
        shop.read(violations.quarantine_table_name("orders")), "order_id", "held_with"
    ) == {102: 2}
    assert values(
        shop.read(violations.quarantine_table_name("customers")), "email"
    ) == ["RENÉ@example.com "]
    assert_idempotent(
        shop, lambda database: migrations.port_to_dialect(database, MYSQL)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_mysql_user_migration_matches_row_by_row_inserts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = {}
    existing_keys = set()
    for user in sorted(
        read_data_folder(folder)["users"], key=lambda user: user["user_id"]
    ):
        unique_keys = {(name, compared(user[name], MYSQL)) for name in USERS.unique}
        exceeds_max_length = any(
            len(user[name].rstrip(" ")) > USERS[name].limit for name in USERS.unique
        )
        expected[user["user_id"]] = (
            "length"
            if exceeds_max_length
            else "unique" if unique_keys & existing_keys else "ported"
        )
        if expected[user["user_id"]] == "ported":
            existing_keys |= unique_keys
    assert (
        collect_by_key(port_users_to_mysql(spark, folder), "user_id", "outcome")
        == expected
    )
