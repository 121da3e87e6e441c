from __future__ import annotations

from collections import Counter
from datetime import datetime
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from pyspark.sql.functions import col, expr, spark_partition_id, when, xxhash64

from tablewright import Database
from tablewright.operators.indexes import Comparison
from tablewright.session import temporary_settings
from tablewright.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHOP
from tablewright.sources import layouts
from tablewright.sources.jdbc import (
    SETTINGS_PREFIX,
    Connection,
    RemoteTable,
    connection_or_default,
    build_create_table_sql,
    embedded_database,
)
from tablewright.sources.shop_data import ShopData
from tests.support import THEN, collect_multiset, get_executed_plan, create_df, values

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        '"',
        '""',
        '" "',
        ' "a" ',
        '"a',
        'a"',
        "\\",
        '\\"',
        ",",
        "NULL",
        "\\N",
        "#",
        "🌿",
    ),
    *(
        "\n",
        "\r",
        "\r\n",
        "\n\r",
        "a\r",
        "\n\n",
        "\t",
        "\0",
        "a\0b",
        "\x1a",
        "\N{LINE SEPARATOR}",
        "\x85",
    ),
    "\N{ZERO WIDTH NO-BREAK SPACE}a",
]


def read_rows_per_file(df, *columns) -> list[list[tuple]]:
    """Return the rows of each input file in storage order."""
    tables = (
        pq.ParquetFile(unquote(urlparse(uri).path)).read(list(columns))
        for uri in df.inputFiles()
    )
    return [
        [tuple(row[name] for name in columns) for row in table.to_pylist()]
        for table in tables
    ]


HEADER = ",".join(ORDER_ITEMS.columns)
SAMPLE_TIMESTAMP = "2024-01-01T00:00:00.000000"


def test_monthly_partitions_are_sorted_newest_first_and_pruned_by_range(
    spark, database, awkward_dir
):
    orders = ShopData(spark, awkward_dir)["orders"]
    database.publish(replace={"orders": orders})
    layouts.partition_by_month(database, "orders", "order_date", "month")
    partitioned = database.read("orders")

    assert collect_multiset(partitioned.drop("month")) == collect_multiset(orders)
    for rows in read_rows_per_file(partitioned, "order_date", "order_id"):
        assert rows == sorted(rows, key=lambda row: (THEN - row[0], row[1]))

    appended = orders.withColumn("order_id", col("order_id") + 10**12)
    database.publish(append={"orders": appended})
    date_range = datetime(2023, 10, 1), datetime(2023, 12, 1)
    actual = layouts.read_time_range(
        database.read("orders"), "order_date", "month", *date_range
    )
    # Truncate the files of all other months to verify that the read never opens them.
    for uri in partitioned.inputFiles():
        if "2023-10" not in uri and "2023-11" not in uri:
            open(unquote(urlparse(uri).path), "w").close()
    expected = orders.union(appended).filter(
        "CAST(order_date AS STRING) RLIKE '^2023-1[01]'"
    )
    assert collect_multiset(actual.drop("month")) == collect_multiset(expected)


def test_buckets_are_sorted_pruned_and_joined_without_a_shuffle(spark, sample_dir):
    data = ShopData(spark, sample_dir)
    database = data.working_copy("orders", "order_items")
    layouts.write_bucketed_tables(
        database, {"orders": ["order_id"], "order_items": ["order_id", "product_id"]}, 4
    )
    for table in spark.catalog.listTables(pattern="order*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = Database(spark, database.root)
    orders, order_items = (
        layouts.scan_bucketed_table(reopened, name)
        for name in ("orders", "order_items")
    )

    assert collect_multiset(order_items) == collect_multiset(data["order_items"])
    assert all(
        rows == sorted(rows)
        for rows in read_rows_per_file(order_items, "order_id", "product_id")
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_executed_plan(
        order_items.filter("order_id = 7").groupBy("order_id").count()
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_executed_plan(orders.join(order_items, "order_id"))

    reopened.compact("orders")
    with pytest.raises(LookupError, match="rewritten"):
        layouts.read_bucketed_table(reopened, "orders")


def test_oversized_bucket_is_written_and_read_by_multiple_tasks(spark, database):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    database.publish(
        replace={
            "t": spark.range(0, 60_000, 1, 8).select(
                xxhash64("id").alias("id"), skewed_key.alias("key")
            )
        }
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        layouts.write_bucketed_tables(database, {"t": ["key"]}, 16)
    assert max(map(len, read_rows_per_file(database.read("t"), "key"))) < 15_000
    assert "Bucketed" not in get_executed_plan(
        layouts.scan_bucketed_table(database, "t").groupBy("key").count()
    )


def test_filter_and_sort_orders_nulls_last(spark, database, awkward_dir):
    sessions = ShopData(spark, awkward_dir)["user_sessions"]
    subset = layouts.filter_and_sort(
        sessions,
        [Comparison("expires_at", ">", datetime.min)],
        ["user_id", "expires_at"],
    )
    for rows in read_rows_per_file(
        database.write("subset", subset).read(spark), "user_id", "expires_at"
    ):
        assert rows == sorted(
            rows, key=lambda row: (row[0] is None, row[0] or 0, row[1])
        )


@pytest.mark.parametrize(
    "clock",
    [
        *(
            "current_timestamp",
            "now()",
            "localtimestamp()",
            "curdate()",
            "timestamp(unix_timestamp())",
        ),
        *(
            "timestamp(rand())",
            "(SELECT localtimestamp())",
            "TIMESTAMP 'now'",
            "now",
            "own_clock()",
        ),
    ],
)
def test_filter_and_sort_rejects_time_dependent_predicates(spark, clock):
    df = create_df(spark, "t timestamp_ntz", [])
    aliased_predicate = expr(f"t > {clock}").alias("hidden")
    comparisons = [[Comparison("t", ">", value)] for value in (expr(clock), clock)]
    for predicate in (
        f"t > {clock}",
        aliased_predicate,
        [aliased_predicate],
        *comparisons,
    ):
        with pytest.raises(ValueError, match="clock"):
            layouts.filter_and_sort(df, predicate, ["t"])


def test_filter_and_sort_allows_string_literals_resembling_time_functions(spark):
    df = create_df(
        spark,
        "t timestamp_ntz, note string",
        [(THEN, "now("), (THEN, "now"), (None, "now(")],
    )
    subset = layouts.filter_and_sort(
        df, [Comparison("note", "=", "now("), Comparison("t", "<=", THEN)], ["t"]
    )
    assert collect_multiset(subset) == Counter([(THEN, "now(")])


def test_jdbc_read_balances_partitions_despite_key_gaps(spark):
    keys = [-(2**63), *range(-15, 15), 2**63 - 1]
    with embedded_database(spark) as connection:
        remote = RemoteTable(spark, connection, CUSTOMERS)
        remote.create_if_absent()
        remote.load(
            create_df(
                spark,
                CUSTOMERS.schema,
                [(key, "", "", "", None, THEN, THEN) for key in keys],
            ),
            writers=2,
        )
        assert (
            values(remote.read(8).groupBy(spark_partition_id()).count(), "count")
            == [4] * 8
        )
        assert (
            values(remote.read(1), "customer_id")
            == values(remote.read(50), "customer_id")
            == keys
        )
        assert remote.key_sum() == sum(keys)


def test_jdbc_load_commits_in_batches_with_all_constraints_enabled(spark):
    rows = [
        (key, "", "", f"{key % 11}@example.com", None, THEN, THEN) for key in range(12)
    ]
    customers = create_df(spark, CUSTOMERS.schema, rows)
    settings = {
        f"{SETTINGS_PREFIX}writers": "1",
        f"{SETTINGS_PREFIX}rowsPerCommit": "4",
    }
    with embedded_database(spark) as embedded, temporary_settings(spark, settings):
        connection = Connection(
            embedded.url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
        )
        for spec in SHOP:
            RemoteTable(spark, connection, spec).create_if_absent(all_rules=True)
        remote = RemoteTable(spark, connection, CUSTOMERS)
        with pytest.raises(Exception, match="duplicate key"):
            remote.load(customers)
        assert values(remote.read(2), "customer_id") == list(range(8))


def test_jdbc_rejects_non_utc_jvm_time_zone(spark):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("Europe/London"))
    try:
        with pytest.raises(ValueError, match="UTC"):
            RemoteTable(spark, Connection("jdbc:derby:unused"), ORDERS)
    finally:
        time_zone_class.setDefault(original_zone)


def test_connection_uses_session_settings_and_hides_credentials(spark):
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.test/shop?password=made-up",
        "password": "made-up",
    }
    with temporary_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in settings.items()}
    ):
        with connection_or_default(spark) as connection:
            assert connection == Connection(settings["url"], {"password": "made-up"})
            assert "made-up" not in f"{connection} {connection!r}"


def test_create_table_sql_uses_dialect_specific_types():
    assert "is_active BIT NOT NULL" in build_create_table_sql(PRODUCTS, "sqlserver")
    assert "description TEXT, price DECIMAL(10,2) NOT NULL" in build_create_table_sql(
        PRODUCTS, "postgresql"
    )
    assert build_create_table_sql(ORDER_ITEMS, "mysql").endswith(
        "REFERENCES orders (order_id) ON DELETE CASCADE, FOREIGN KEY (product_id) REFERENCES products (product_id))"
    )
