"""Check queries on a small shop dataset against hand-computed results. All personal data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tablewright.queries.listing import all_queries
from tablewright.shop import LINE_CHANGES_SCHEMA, SESSIONS_SCHEMA, STOCK_CHANGES_SCHEMA
from tests.support import (
    NOW,
    THEN,
    collect_multiset,
    create_changelog,
    customer,
    line,
    order,
    product,
    records,
    staged,
    create_sample_shop,
    write_data_folder,
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def exact(row: tuple) -> tuple:
    return tuple(
        Decimal(str(value)) if isinstance(value, float) else value for value in row
    )


def rows_to_dicts(columns: list[str], *rows: tuple) -> list[dict]:
    return [dict(zip(columns, exact(row))) for row in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    tables = {name: records(df) for name, df in create_sample_shop(spark).items()}
    tables["customers"] += rows_to_dicts(
        ["customer_id", "email"], (7, "RENÉ@example.com "), (8, "BO@example.com")
    )
    tables["orders"] += [
        tables["orders"][0] | {"order_id": 105, "customer_id": 99, "total_amount": 1}
    ]
    changes = rows_to_dicts(
        LINE_CHANGES_SCHEMA.names,
        *[(1, "insert", 1003, 102, 10, 3, 5.0)] * 2,
        (2, "update", 1001, 101, 11, 1, 19.99, 100, 11, 1, 19.99),
        (3, "delete", 1002, 101, 12, 2, 7.5),
        (4, "insert", 1000, 100, 10, 1, 1.0),
        (5, "update", 2000, 102, 13, 1, 1.0),
        (6, "truncate", 9000, 100, 10, 1, 1.0),
    )
    stock_checks = rows_to_dicts(
        ["request_id", "product_id", "quantity", "requested_at"],
        *[
            (1, 10, 5, day(1)),
            (2, 10, 2, day(2)),
            (3, 12, 1, day(2)),
            (4, 99, 1, day(2)),
            (5, 13, -2, day(3)),
        ],
    )
    key_updates = rows_to_dicts(
        ["request_id", "customer_id", "new_customer_id"],
        *[(6, 1, None), (7, 2, 3), (8, 2, 50), (9, 3, 50), (10, 1, 1), (11, 99, 1)],
    )
    staged_rows = [
        customer("DEFAULT")
        | {"first_name": None, "last_name": "x" * 101, "phone": "1" * 20 + "  "},
        *rows_to_dicts(
            [
                "table_name",
                "product_id",
                "product_name",
                "price",
                "stock_quantity",
                "is_active",
            ],
            ("products", 14, "", "99999999.995", "1.0", "DEFAULT"),
            ("products", 14, "Cap", ".5", "2147483647", "T"),
        ),
        {
            "table_name": "orders",
            "customer_id": 9,
            "total_amount": "1",
            "order_date": "2024-02-30 00:00:00",
        },
        line(100) | {"product_id": 14},
        line(7) | {"product_id": None},
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        **tables,
        line_changes=[
            change | {"changed_at": day(change["change_seq"] + 1)} for change in changes
        ],
        stock_changes=rows_to_dicts(
            STOCK_CHANGES_SCHEMA.names,
            *[(1, 10, -4, day(2))] * 2,
            (2, 11, None, day(2)),
            (3, 13, -5, day(3)),
        ),
        requests=[row | {"kind": "stock_check"} for row in stock_checks]
        + [row | {"kind": "rekey"} for row in key_updates],
        staged_rows=[
            row | {"staged_id": key, "created_at": "DEFAULT"}
            for key, row in enumerate(staged_rows, 1)
        ],
        users=[{"user_id": 1, "username": "di", "email": "di@example.com"}],
        user_sessions=rows_to_dicts(
            SESSIONS_SCHEMA.names,
            (1, 1, day(2)),
            *[(1, 1, day(3))] * 2,
            (2, 1, None),
            (3, 9, NOW),
            (4, None, NOW),
        ),
    )


EXPECTED_ROWS = {
    "null_violations": [
        ("customers", "not_null", "first_name", 1),
        ("customers", "not_null", "email", 1),
        ("orders", "not_null", "order_id", 4),
        ("orders", "not_null", "status", 4),
        ("order_items", "not_null", "product_id", 6),
    ],
    "length_violations": [("customers", "length", "last_name", 1, 101, 100)],
    "type_violations": [
        ("products", "range", "price", 2, "99999999.995"),
        ("products", "format", "stock_quantity", 2, "1.0"),
        ("orders", "format", "order_date", 4, "2024-02-30 00:00:00"),
    ],
    "primary_key_violations": [
        ("products", "duplicate_key", "product_id", 2, 14, 2),
        ("products", "duplicate_key", "product_id", 3, 14, 2),
        ("orders", "null_key", "order_id", 4, None, None),
    ],
    "unique_violations": [
        *(("sqlserver", "customers", "email", key, 2, 2) for key in (2, 8)),
        *(("mysql", "customers", "email", key, 2, 2) for key in (2, 8)),
        *(("mysql", "customers", "email", key, 1, 2) for key in (1, 7)),
    ],
    "foreign_key_violations": [
        ("stored", "orders", "customer_id", 105, 99),
        ("staged", "orders", "customer_id", 4, 9),
        ("staged", "order_items", "order_id", 6, 7),
    ],
    "key_update_violations": [
        (6, 1, None, "not_null", 2),
        (7, 2, 3, "primary_key", 1),
        (8, 2, 50, "foreign_key", 1),
    ],
    "assign_identity_keys": [(5, 2001), (6, 2002)],
    "key_gaps": [("customers", 4, 6, 3), ("orders", 103, 104, 2)],
    "totals_after_insert": [
        (100, 29.97, THEN),
        (101, 7.5, THEN),
        (102, 15, NOW),
        (105, 1, THEN),
    ],
    "totals_after_update": [
        (100, 29.97, THEN, 9.98),
        (101, 27.49, NOW, 27.49),
        (102, 50, THEN, 50),
        (105, 1, THEN, 1),
    ],
    "totals_after_delete": [
        (100, 29.97, THEN),
        (101, 0, NOW),
        (102, 50, THEN),
        (105, 1, THEN),
    ],
    "order_total_history": [
        (102, 1, 15, 15),
        (100, 2, -19.99, 9.98),
        (101, 2, 19.99, 27.49),
        (101, 3, -7.5, 19.99),
        (100, 4, -8.98, 1),
        (102, 5, 1, 16),
    ],
    "change_feed_conflicts": [
        (3, 1002, "delete", "stale_image", None),
        (4, 1000, "insert", "already_exists", None),
        (5, 2000, "update", "missing_line", None),
    ],
    "order_item_history": [
        (1000, 0, 100, 10, 2, 4.99, THEN, day(5)),
        (1000, 1, 100, 10, 1, 1, day(5), None),
        (1001, 0, 100, 11, 1, 19.99, THEN, day(3)),
        (1001, 1, 101, 11, 1, 19.99, day(3), None),
        (1002, 0, 101, 12, 1, 7.5, THEN, day(4)),
        (1003, 1, 102, 10, 3, 5, day(2), None),
        (2000, 1, 102, 13, 1, 1, day(6), None),
    ],
    "stock_check_as_of": [
        (1, 5, True),
        (2, 1, False),
        (3, 100, False),
        (4, None, False),
        (5, -2, True),
    ],
    "pending_order_fulfilment": [(100, 2, 1, 11, False), (105, 0, 0, None, True)],
    "stock_shortfall": [(10, 1, 2, 1, 1), (11, 0, 1, 1, 1), (13, -2, 0, 0, 2)],
    "add_session_keys": [(1, 1, day(3)), (2, 1, None)],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, folder, name):
    assert collect_multiset(all_queries()[name](spark, folder)) == Counter(
        map(exact, EXPECTED_ROWS[name])
    )


def test_replay_ignores_unknown_operations_when_assigning_keys(spark, folder):
    lines_df = all_queries()["replay_all_statements"](spark, folder).filter(
        "table_name = 'order_items'"
    )
    assert collect_multiset(lines_df.filter("product_id = 14"), "row_key") == Counter(
        [(2001,)]
    )


NOON = day(16).replace(hour=12)
FEBRUARY = datetime(2024, 2, 5)
SESSIONS = [
    (1, 1, day(14)),
    (1, 1, NOON),
    (2, 1, day(16)),
    (3, None, day(20)),
    (4, 2, None),
    (5, 2, FEBRUARY),
]


@pytest.fixture(scope="module")
def busy_folder(spark, tmp_path_factory) -> str:
    """Write the sample shop dataset with a changeset and staged rows that conflict with it."""
    changelog_df = create_changelog(
        spark,
        (1, "delete", "customers", 2),
        (1, "delete", "products", 13),
        (1, "update", "products", 10, "price", "6"),
        (1, "update", "products", 11, "price", "21"),
        (1, "update", "orders", 100, "status", "paid"),
    )
    staged_rows = [
        customer("bo@example.com"),
        customer("RENE@example.com"),
        line(103) | {"product_id": 14},
        product(13),
    ]
    staged_rows += [
        product(10, price="9"),
        order(103, 3),
        line(100),
        product(14),
        line(102),
        line(999),
    ]
    changes = rows_to_dicts(
        LINE_CHANGES_SCHEMA.names,
        (1, "update", 1001, 101, 11, 2, 19.99),
        (2, "delete", 1002, 101, 12, 1, 7.5),
        (3, "insert", 1010, 102, 13, 1, 1.0),
    )
    requests = rows_to_dicts(
        ["request_id", "kind", "search_text", "customer_id", "order_id", "product_id"],
        *[
            (1, "email", "bo@example.com"),
            (2, "email", "BO@example.com"),
            (3, "last_name", "Roy"),
        ],
        *[(4, "product_name", ""), (5, "product_name", "M%")],
        *[(6, "customer_orders", None, 1), (7, "customer_orders", "paid", 1)],
        *[(8, "order_lines", None, None, 100, 11), (9, "order_lines")],
    )
    return write_data_folder(
        tmp_path_factory.mktemp("busy"),
        **{name: records(df) for name, df in create_sample_shop(spark).items()},
        changelog=records(changelog_df),
        staged_rows=records(staged(spark, *staged_rows)),
        line_changes=[change | {"changed_at": day(2)} for change in changes],
        requests=requests,
        user_sessions=rows_to_dicts(SESSIONS_SCHEMA.names, *SESSIONS),
    )


EXPECTED_ROWS_WITH_ACTIVITY = {
    "changelog_rollback_conflicts": [
        ("customers", 2, "*", "email_taken"),
        ("orders", 102, "*", "clear"),
        ("orders", 100, "status", "clear"),
        ("products", 13, "*", "key_taken"),
        ("products", 10, "price", "overwritten"),
        ("products", 11, "price", "clear"),
    ],
    "changelog_rollback_in_use": [
        (100, 1, THEN, 44.97, "pending", THEN, day(16), 3, 44.97),
        (101, 1, THEN, 7.5, "paid", THEN, THEN, 1, 7.5),
        (102, 2, THEN, 50, "paid", THEN, THEN, 0, 0),
    ],
    "changelog_schema_lifecycle": [
        (stage, *session, flag, stage == "rolled_back")
        for stage, flags in [
            ("deployed", [False, True, True, True, None, True]),
            ("rolled_back", [None] * 6),
            ("redeployed", [False, False, False, True, None, True]),
        ]
        for session, flag in zip(SESSIONS, flags)
    ],
    "load_with_total_triggers": [
        ("products", 14, 8, None, None, NOW, NOW),
        ("orders", 100, None, THEN, 44.97, THEN, NOW),
        ("orders", 102, None, THEN, 15, THEN, NOW),
        ("orders", 103, 6, NOW, 15, NOW, NOW),
        *(
            ("order_items", key, staged_id, None, None, NOW, None)
            for key, staged_id in ((1003, 3), (1004, 7), (1005, 9))
        ),
    ],
    "maintain_derived_column": [
        (1000, 100, 10, 2, 4.99, 9.98, "backfill"),
        (1001, 101, 11, 2, 19.99, 39.98, "change"),
        (1010, 102, 13, 1, 1, 1, "change"),
        (1011, 100, 10, 3, 5, 15, "load"),
        (1012, 102, 10, 3, 5, 15, "load"),
    ],
    "stream_lines_awaiting_parents": [
        (3, 103, 14, 3, 5, 8, "delayed"),
        (7, 100, 10, 3, 5, 7, "direct"),
        (9, 102, 10, 3, 5, 9, "direct"),
        (10, 999, 10, 3, 5, None, "waiting"),
    ],
    "load_delivery_under_new_keys": [
        *(
            (staged_id, "products", "inserted", key, None, None)
            for staged_id, key in ((4, 14), (5, 15), (8, 16))
        ),
        (6, "orders", "inserted", 103, None, None),
        (3, "order_items", "inserted", 1003, 103, 16),
        (7, "order_items", "inserted", 1004, 100, 15),
        (9, "order_items", "inserted", 1005, 102, 15),
        (10, "order_items", "foreign_key", None, None, None),
    ],
    "already_stored_rows": [
        (1, "customers", "email", 2),
        (4, "products", "product_id", 13),
        (5, "products", "product_id", 10),
    ],
    "evolve_catalog_table": [
        (1000, 100, 10, 2, 4.99, THEN, None),
        (1001, 100, 11, 1, 19.99, THEN, None),
        (1002, 101, 12, 1, 7.5, THEN, None),
        (1003, 100, 10, 3, 5, NOW, "postgres"),
        (1004, 102, 10, 3, 5, NOW, "postgres"),
    ],
    "maintain_partial_index": [
        ("built", 1, 1, day(14), day(12)),
        *((stage, 2, 1, day(16), day(12)) for stage in ("built", "merged")),
        *(
            (stage, 3, None, day(20), day(12))
            for stage in ("built", "merged", "purged")
        ),
        *(
            (stage, *session, NOW)
            for stage in ("merged", "purged")
            for session in ((1, 1, NOON), (5, 2, FEBRUARY))
        ),
    ],
    "serve_indexed_lookups": [
        ("date_range", 0, 0, 0, None, None),
        ("email", 1, 1, 2, 2, 2),
        ("email", 2, 0, 0, None, None),
        ("last_name", 3, 1, 1, 1, 1),
        ("product_name", 4, 4, 46, 10, 13),
        ("product_name", 5, 0, 0, None, None),
        ("customer_orders", 6, 2, 201, 100, 101),
        ("customer_orders", 7, 1, 101, 101, 101),
        ("order_lines", 8, 1, 1001, 1001, 1001),
        ("order_lines", 9, 0, 0, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_WITH_ACTIVITY)
def test_query_returns_expected_rows_with_write_activity(spark, busy_folder, name):
    assert collect_multiset(all_queries()[name](spark, busy_folder)) == Counter(
        map(exact, EXPECTED_ROWS_WITH_ACTIVITY[name])
    )


def test_products_profile_matches_expected_statistics(spark, busy_folder):
    profile_df = all_queries()["profile_stored_columns"](spark, busy_folder).filter(
        "table_name = 'products'"
    )
    assert set(collect_multiset(profile_df.drop("table_name"))) == {
        ("product_id", 4, 0, 4, True, None, 10, 13, None, None),
        ("product_name", 4, 0, 4, True, 4, None, None, None, None),
        ("description", 4, 2, 2, True, 5, None, None, None, None),
        ("price", 4, 0, 4, True, None, 1, 20, None, None),
        ("stock_quantity", 4, 0, 4, True, None, 0, 100, None, None),
        ("is_active", 4, 0, 2, False, None, None, None, None, None),
        ("created_at", 4, 0, 1, False, None, None, None, THEN, THEN),
        ("updated_at", 4, 0, 1, False, None, None, None, THEN, THEN),
    }
