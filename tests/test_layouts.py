"""Lookups on indexed tables match a full scan, and scan metrics confirm that data is skipped."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import array, col, input_file_name, lit

from tablewright import Database
from tablewright.dialects import MYSQL, POSTGRES
from tablewright.functions.times import moment
from tablewright.operators.curves import with_hilbert_index
from tablewright.operators.lookups import (
    match_prefixes,
    match_text,
    orders_between,
    filter_requested_rows,
)
from tablewright.operators.zones import ZONE_COLUMN, Layout, overlapping_zones
from tablewright.plans.writes import delete_rows, merge_rows
from tablewright.shop import CUSTOMERS, ORDERS, PRODUCTS, SHOP, USERS
from tablewright.sources import indexed
from tablewright.sources.indexed import (
    IndexedTable,
    apply_index_layouts,
    refresh_layouts,
)
from tests.support import (
    NOW,
    collect_multiset,
    collect_by_key,
    get_executed_plan,
    create_df,
    get_scan_metrics,
    values,
)

ROWS, FILES = 64_000, 64


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Database:
    """A synthetic shop database in which one customer has a third of the orders. Version 1 has no index layouts."""

    def random_int_sql(salt: int, upper_bound: int) -> str:
        return f"pmod(xxhash64(id, {salt}), {upper_bound})"

    columns = {
        "customers": [
            "id AS customer_id",
            f"'N' || {random_int_sql(1, 9000)} AS last_name",
            "md5(string(id)) AS email",
        ],
        "products": [
            "id AS product_id",
            "md5(string(id)) AS product_name",
            "id % 3 > 0 AS is_active",
        ],
        "orders": [
            "id AS order_id",
            f"if(id % 3 = 0, 7000, {random_int_sql(2, 9000)}) AS customer_id",
            f"TIMESTAMP_NTZ '2022-01-01' + INTERVAL 1 HOUR * {random_int_sql(3, 17_000)} AS order_date",
            "if(id % 2 = 0, 'paid', 'pending') AS status",
        ],
        "order_items": [
            "id AS order_item_id",
            f"{random_int_sql(4, 20_000)} AS order_id",
            "id % 4 AS product_id",
        ],
    }
    database = Database(spark, str(tmp_path_factory.mktemp("large")))
    database.publish(
        replace={
            table: spark.range(ROWS).selectExpr(*columns[table]) for table in columns
        }
    )
    apply_index_layouts(
        database, {spec.name: Layout.of(spec) for spec in SHOP}, min_zones=FILES
    )
    return Database(spark, database.root)


@pytest.mark.parametrize("axes, bits", [("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    grid = create_df(
        spark, ", ".join(f"{axis} int" for axis in axes), cells
    ).withColumn("cell", array(*axes))
    path = collect_by_key(
        with_hilbert_index(grid, axes, bits, "place"), "place", "cell"
    )
    steps = pairwise(path[index] for index in range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in steps)


def test_overlapping_zones_match_brute_force(spark):
    rng = Random(0)
    zones = [
        (zone_id, low, low + rng.randrange(12))
        for zone_id, low in enumerate(rng.choices(range(300), k=90))
    ]
    ranges = [
        (low, low + rng.randrange(3)) for low in rng.choices(range(-10, 330), k=25)
    ]
    actual = overlapping_zones(
        create_df(
            spark, f"{ZONE_COLUMN} int, low int, high int", [*zones, (90, None, None)]
        ),
        91,
        create_df(spark, "low int, high int", [*ranges, (None, None)]),
    )
    expected = [
        zone_id
        for zone_id, low, high in zones
        if any(start <= high and low <= end for start, end in ranges)
    ]
    assert values(actual, ZONE_COLUMN) == expected and 20 < len(expected) < 70


def test_declared_indexes_map_to_sort_orders_and_bloom_filters():
    assert Layout.of(CUSTOMERS) == Layout([("last_name",)], ["customer_id", "email"])
    assert Layout.of(ORDERS).orders == [("customer_id", "status"), ("order_date",)]
    assert (Layout.of(PRODUCTS).orders, Layout.of(USERS).orders) == (
        [("product_name",)],
        [("user_id",)],
    )


def test_layout_keeps_one_unchanged_copy_in_evenly_sized_files(large):
    assert large.table_names == large.as_of(1).table_names and large.unchanged_since(
        1, large.table_names
    )
    assert collect_multiset(large.read("orders")) == collect_multiset(
        large.as_of(1).read("orders")
    )
    row_counts = values(
        large.read("orders").groupBy(input_file_name()).count(), "count"
    )
    assert len(row_counts) == FILES and row_counts[-1] < 2 * ROWS / FILES


@pytest.mark.parametrize(
    "column, metric, most",
    [("email", "rows", 4 * ROWS / FILES), ("last_name", "files", 6)],
)
def test_email_and_last_name_lookups_skip_most_customers(large, column, metric, most):
    unindexed = large.as_of(1).read("customers")
    search_terms = [
        *values(unindexed.filter("customer_id IN (5, 30000, 60000)"), column),
        "absent",
        None,
    ]
    requests = create_df(
        large.spark,
        "request_id long, search_text string",
        list(enumerate(search_terms)),
    )
    actual = IndexedTable(large, "customers").equal_to(column, requests, "search_text")
    assert get_scan_metrics(actual, column)[metric] <= most
    assert collect_multiset(
        match_text(actual, column, requests, [POSTGRES])
    ) == collect_multiset(match_text(unindexed, column, requests, [POSTGRES]))


def test_email_lookup_without_bloom_filter_scans_all_rows(large):
    requests = large.spark.range(5, 6).selectExpr("md5(string(id)) AS email")
    assert (
        get_scan_metrics(
            IndexedTable(large.as_of(1), "customers").equal_to("email", requests),
            "email",
        )["rows"]
        == ROWS
    )


def test_lenient_layout_skips_data_for_case_insensitive_dialect(spark, large, database):
    unindexed = large.as_of(1).read("customers")
    columns = ["email", "last_name"]
    database.publish(replace={"customers": large.as_of(1).folder("customers")})
    apply_index_layouts(database, {"customers": Layout.of(CUSTOMERS, lenient=columns)})
    lenient = IndexedTable(database, "customers")
    exact = IndexedTable(large, "customers")
    target = unindexed.filter("customer_id = 5").first()
    requests = create_df(
        spark,
        "email string, last_name string",
        [(f"{target.email.upper()} ", target.last_name.lower())],
    )
    for column in columns:
        actual, expected = (
            table.equal_to(column, requests, dialect=MYSQL)
            for table in (lenient, exact)
        )
        assert 5 in values(actual, "customer_id") and collect_multiset(
            actual
        ) == collect_multiset(expected)
        assert get_scan_metrics(actual, column)["rows"] < ROWS / 4
        assert lenient.equal_to(column, requests).isEmpty()


def test_single_orders_layout_skips_files_for_customer_and_date_range(large):
    unindexed = large.as_of(1).read("orders")
    orders = IndexedTable(large, "orders")
    requests = create_df(
        large.spark, "customer_id long, status string", [(1234, "paid"), (1235, None)]
    )
    customer_orders = filter_requested_rows(
        orders.equal_to("customer_id", requests), requests, "customer_id", "status"
    )
    assert collect_multiset(customer_orders) == collect_multiset(
        filter_requested_rows(unindexed, requests, "customer_id", "status")
    )

    week = datetime(2023, 3, 1), datetime(2023, 3, 8)
    week_orders = orders.between("order_date", *map(moment, week))
    assert collect_multiset(orders_between(week_orders, *week)) == collect_multiset(
        orders_between(unindexed, *week)
    )
    for df in (customer_orders, week_orders):
        assert get_scan_metrics(df, "order_date")["files"] <= FILES / 4


def test_large_request_batch_uses_dynamic_partition_pruning(large):
    requests = large.spark.range(9000).selectExpr(
        "id % 1500 AS order_id", "nullif(id % 5, 4) AS product_id"
    )
    requests = requests.union(requests.withColumn("order_id", lit(19_000)))
    order_items = IndexedTable(large, "order_items").equal_to("order_id", requests)
    assert (
        "dynamicpruningexpression" in get_executed_plan(order_items)
        and get_scan_metrics(order_items, "order_item_id")["files"] <= 8
    )
    actual, expected = (
        filter_requested_rows(df, requests, "order_id", "product_id")
        for df in (order_items, large.as_of(1).read("order_items"))
    )
    assert collect_multiset(actual) == collect_multiset(expected)


def test_selective_prefix_and_key_lookups_skip_most_products(large):
    products = IndexedTable(large, "products")
    requests = create_df(large.spark, "search_text string", [("ab",), (None,)])
    candidates = products.near_prefixes("product_name", requests, "search_text")
    actual, expected = (
        match_prefixes(df, "product_id", "product_name", requests)
        for df in (candidates, large.read("products"))
    )
    assert (
        collect_multiset(actual) == collect_multiset(expected)
        and get_scan_metrics(candidates, "product_id")["files"] <= 2
    )

    active = products.equal_to(
        "product_id", large.spark.range(30_000, 30_003), "id"
    ).filter("is_active")
    assert (
        values(active, "product_id") == [30_001, 30_002]
        and get_scan_metrics(active, "product_id")["rows"] < ROWS / 10
    )


def test_lookups_stay_correct_after_writes_with_multiple_files_per_zone(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(indexed, "MAX_ZONES", 2)
    apply_index_layouts(shop, {"customers": Layout.of(CUSTOMERS)}, min_zones=4)

    def find_customers_named_roy() -> list[int]:
        matches = IndexedTable(shop, "customers").equal_to(
            "last_name", create_df(spark, "last_name string", [("Roy",)])
        )
        return values(matches, "customer_id")

    assert find_customers_named_roy() == [1] and refresh_layouts(shop) == []
    shop.publish(
        append={
            "customers": create_df(
                spark, "customer_id long, last_name string", [(4, "Roy")]
            )
        }
    )
    merge_rows(
        shop,
        "customers",
        create_df(spark, "customer_id long, last_name string", [(2, "Roy")]),
        NOW,
    )
    delete_rows(shop, "customers", col("customer_id") == 1)
    assert find_customers_named_roy() == [2, 4]
    assert collect_by_key(
        shop.fetch("customers", spark.range(4).toDF("customer_id")),
        "customer_id",
        "last_name",
    ) == {
        2: "Roy",
        3: "Cole",
    }
    assert refresh_layouts(shop, stale_share=0.9) == []
    shop.compact("customers")
    assert find_customers_named_roy() == [2, 4]
    assert refresh_layouts(shop, stale_share=0.9) == [
        "customers"
    ] and find_customers_named_roy() == [2, 4]


def test_failed_layout_leaves_all_tables_unchanged(shop):
    files = shop.read("customers").inputFiles()
    with pytest.raises(Exception, match="no_such_column"):
        apply_index_layouts(
            shop,
            {"customers": Layout.of(CUSTOMERS), "orders": Layout([["no_such_column"]])},
        )
    assert Database(shop.spark, shop.root).read("customers").inputFiles() == files
