from __future__ import annotations

import pytest

from tablewright.plans.imports import import_delivery, key_map_table_name
from tablewright.plans.numbering import last_issued
from tablewright.plans.violations import REJECTED_STAGED_ROWS
from tablewright.queries.loads import load_users
from tablewright.shop import SHOP
from tests.support import (
    NOW,
    collect_by_key,
    customer,
    line,
    order,
    product,
    read_data_folder,
    staged,
    values,
)

DELIVERY = [
    line(100),
    product(10, price="x"),
    product(10),
    product(10),
    product(11, price="x"),
    product(None),
    product(None),
    order(100, 99),
    order(100, 2),
    line(101) | {"product_id": 12},
    line(101) | {"product_id": 11},
    line(103),
]


def test_import_remaps_foreign_keys_and_is_idempotent(spark, shop):
    assert (
        import_delivery(shop, staged(spark, *DELIVERY), SHOP[1:], NOW, "partner")
        and shop.version == 2
    )

    assert collect_by_key(
        shop.read(key_map_table_name("partner")),
        "staged_id",
        "label",
        "outcome",
        "new_key",
    ) == {
        1: (None, "inserted", 1003),
        2: (10, "type", None),
        3: (10, "inserted", 14),
        4: (10, "duplicate", None),
        5: (11, "type", None),
        6: (None, "inserted", 15),
        7: (None, "inserted", 16),
        8: (100, "foreign_key", None),
        9: (100, "inserted", 103),
        10: (None, "inserted", 1004),
        11: (None, "foreign_key", None),
        12: (None, "foreign_key", None),
    }
    new_lines_df = shop.read("order_items").filter("order_item_id > 1002")
    assert collect_by_key(new_lines_df, "order_item_id", "order_id", "product_id") == {
        1003: (103, 14),
        1004: (101, 12),
    }
    assert collect_by_key(
        shop.read(REJECTED_STAGED_ROWS), "staged_id", "price", "rule"
    )[2] == ("x", "type")
    assert [shop.value(last_issued(spec.key)) for spec in SHOP[1:]] == [16, 103, 1004]
    assert (
        not import_delivery(shop, staged(spark, *DELIVERY), SHOP[1:], NOW, "partner")
        and shop.version == 2
    )


def test_incremental_import_reuses_key_map_and_remaps_customer_keys(spark, shop):
    first_rows = [
        customer("bo@example.com") | {"customer_id": 1},
        customer("new") | {"customer_id": 1},
        order(100, 1),
    ]
    import_delivery(shop, staged(spark, *first_rows), SHOP, NOW, "partner")
    import_delivery(
        shop,
        staged(spark, *first_rows, order(100, 2), order(7, 1), line(100), line(7)),
        SHOP,
        NOW,
        "partner",
    )

    assert collect_by_key(
        shop.read("orders").filter("order_id > 102"), "order_id", "customer_id"
    ) == {103: 4, 104: 4}
    assert values(
        shop.read("order_items").filter("order_item_id > 1002"), "order_id"
    ) == [103, 104]
    assert collect_by_key(shop.read(REJECTED_STAGED_ROWS), "staged_id", "rule") == {
        1: "unique",
        4: "duplicate",
    }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_signup_validation_matches_row_by_row_inserts(spark, request, data):
    folder = request.getfixturevalue(data)
    tables, expected = read_data_folder(folder), {}
    existing_keys = {
        (column, user[column])
        for user in tables["users"]
        for column in ("username", "email")
    }
    last_user_id = max((user["user_id"] for user in tables["users"]), default=0)
    for row in sorted(tables["signups"], key=lambda row: row["signup_id"]):
        if None in (row["username"], row["email"], row["password_hash"]):
            expected[row["signup_id"]] = "not_null", None
        elif (
            len(row["username"].rstrip(" ")) > 255
            or len(row["email"].rstrip(" ")) > 320
        ):
            expected[row["signup_id"]] = "length", None
        elif existing_keys & (
            unique_keys := {
                ("username", row["username"][:255]),
                ("email", row["email"][:320]),
            }
        ):
            expected[row["signup_id"]] = "unique", None
        else:
            existing_keys = existing_keys | unique_keys
            last_user_id = last_user_id + 1
            expected[row["signup_id"]] = "inserted", last_user_id
    assert (
        collect_by_key(load_users(spark, folder), "signup_id", "outcome", "user_id")
        == expected
    )
