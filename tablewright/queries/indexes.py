"""Queries that build and maintain table layouts and indexes, and use them to serve lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_diff, lit, struct

from tablewright.dialects import DIALECTS, MYSQL
from tablewright.functions.times import moment
from tablewright.operators import lookups
from tablewright.operators.indexes import Comparison, Index
from tablewright.operators.joins import union_all
from tablewright.operators.read_costs import cost_summary, file_ranges
from tablewright.operators.zones import Layout, prefix_upper_bound
from tablewright.plans.indexing import create_index
from tablewright.plans.migrations import NewColumn, add_columns
from tablewright.plans.schema_changes import (
    CreateIndex,
    CreateTable,
    SchemaChangelog,
    read_ledger,
)
from tablewright.plans.triggers import append_rows
from tablewright.plans.undo import rollback
from tablewright.plans.writes import delete_rows, merge_rows
from tablewright.queries import AS_OF
from tablewright.queries.changelog import PRODUCTION
from tablewright.queries.lookups import (
    ORDERS_BY_CUSTOMER_STATUS_SQL,
    ORDERS_IN_DATE_RANGE_SQL,
    customer_matches_sql,
)
from tablewright.session import (
    create_literal_df,
    create_empty_df,
    map_concurrently,
    run_concurrently,
)
from tablewright.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SESSIONS_SCHEMA,
    SHOP,
)
from tablewright.sources.database import Database
from tablewright.sources.indexed import IndexedTable, apply_index_layouts
from tablewright.sources.scratch import materialize, new_output_folder
from tablewright.sources.shop_data import ShopData

SHOP_TABLES = [
    CreateTable(number, spec)
    for number, spec in enumerate([CUSTOMERS, ORDERS, PRODUCTS, ORDER_ITEMS], 3)
]
SHOP_INDEXES = [
    CreateIndex(9, Index("customers_by_email", "customers", ["email"])),
    CreateIndex(10, Index("customers_by_last_name", "customers", ["last_name"])),
    CreateIndex(11, Index("orders_by_customer", "orders", ["customer_id", "status"])),
    CreateIndex(
        12, Index("orders_by_date", "orders", ["order_date"], descending=["order_date"])
    ),
    CreateIndex(13, Index("lines_by_order", "order_items", ["order_id", "product_id"])),
    CreateIndex(
        14, Index("products_by_activity", "products", ["is_active", "product_name"])
    ),
    CreateIndex(15, Index("products_by_name", "products", ["product_name"])),
]

# Maps each request kind served by a clustering column to its (table, column).
CLUSTERED_LOOKUPS = {
    "last_name": ("customers", "last_name"),
    "product_name": ("products", "product_name"),
    "customer_orders": ("orders", "customer_id"),
    "order_lines": ("order_items", "order_id"),
}


def _build_indexed_tables(
    data: ShopData, *table_names: str, lenient: Sequence[str] = ()
) -> list[IndexedTable]:
    database = data.working_copy(*table_names)
    apply_index_layouts(
        database,
        {
            spec.name: Layout.of(spec, lenient)
            for spec in SHOP
            if spec.name in table_names
        },
    )
    return [IndexedTable(database, name) for name in table_names]


def serve_indexed_lookups(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 12, 1),
    end: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Write each table once in its indexed layout and serve all application lookups from that copy.

    Return one row per request, with the match count and the sum, minimum and maximum of the matching keys.
    An additional 'date_range' request with ID 0 selects the orders from `start` (inclusive) to `end` (exclusive).
    """
    data = ShopData(spark, data_dir)
    customers, products, orders, lines = _build_indexed_tables(
        data, "customers", "products", "orders", "order_items"
    )

    def lookup_by_value(
        kind: str, table: IndexedTable, column: str, filter_column: str | None = None
    ) -> DataFrame:
        requests = data.requests(kind).withColumnRenamed(
            "search_text", "status" if filter_column else column
        )
        return lookups.summarize_equality_matches(
            table.equal_to(column, requests), requests, column, filter_column
        )

    def lookup_by_prefix() -> DataFrame:
        requests = data.requests("product_name")
        candidates = products.near_prefixes("product_name", requests, "search_text")
        return lookups.summarize_prefix_matches(candidates, requests, "product_name")

    def lookup_by_date() -> DataFrame:
        summary = lookups.summarize_all_rows(
            orders.between("order_date", moment(start), moment(end))
        )
        return summary.selectExpr("'date_range' AS kind", "0L AS request_id", "*")

    summaries = run_concurrently(
        spark,
        lambda: lookup_by_value("email", customers, "email"),
        lambda: lookup_by_value("last_name", customers, "last_name"),
        lambda: lookup_by_value("customer_orders", orders, "customer_id", "status"),
        lambda: lookup_by_value("order_lines", lines, "order_id", "product_id"),
        lookup_by_prefix,
        lookup_by_date,
    )
    return union_all(
        df.select("kind", "request_id", *lookups.MATCH_SUMMARY_COLUMNS)
        for df in summaries
    )


def _match_summary_sql(kind: str, table: str, key: str, join_condition: str) -> str:
    return f"""
SELECT kind, request_id, count(t.{key}) AS match_count, coalesce(sum(t.{key}), 0)::DECIMAL(38,0) AS key_sum,
       min(t.{key}) AS first_key, max(t.{key}) AS last_key
FROM (SELECT * FROM requests WHERE kind = '{kind}') r LEFT JOIN shop_{table} t ON {join_condition} GROUP BY ALL"""


SERVE_INDEXED_LOOKUPS_SQL = f"""
WITH requests AS (SELECT * FROM app_requests UNION ALL BY NAME SELECT 'date_range' AS kind, 0 AS request_id)
{_match_summary_sql("email", "customers", "customer_id", "email = search_text")}
UNION ALL {_match_summary_sql("last_name", "customers", "customer_id", "last_name = search_text")}
UNION ALL {_match_summary_sql("product_name", "products", "product_id", "starts_with(product_name, search_text)")}
UNION ALL {_match_summary_sql("customer_orders", "orders", "order_id",
                        "t.customer_id = r.customer_id AND coalesce(status = search_text, true)")}
UNION ALL {_match_summary_sql("order_lines", "order_items", "order_item_id",
                        "t.order_id = r.order_id AND coalesce(t.product_id = r.product_id, true)")}
UNION ALL {_match_summary_sql("date_range", "orders", "order_id", "date_trunc('month', order_date) = '2023-12-01'")}"""


def indexed_customer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve lookups in every dialect from one copy of customers, clustered by last name with a Bloom filter on email.

    Return the customers from `customers_by_email` and `customers_by_last_name`, with the lookup column in `found_by`.
    """
    data = ShopData(spark, data_dir)
    columns = ["email", "last_name"]
    (customers,) = _build_indexed_tables(data, "customers", lenient=columns)

    def lookup_by_column(column: str) -> DataFrame:
        requests = data.requests(column)
        candidates = customers.equal_to(column, requests, "search_text", MYSQL)
        matches = lookups.match_text(
            candidates, column, requests, list(DIALECTS.values())
        )
        metric_cols = "request_count", "first_request_id"
        return matches.select(
            lit(column).alias("found_by"),
            "dialect",
            "customer_id",
            *columns,
            *metric_cols,
        )

    return union_all(map(lookup_by_column, columns))


INDEXED_CUSTOMER_LOOKUPS_SQL = " UNION ALL ".join(
    f"""SELECT kind AS found_by, dialect, c.customer_id, email, last_name, count(*) AS request_count,
           min(request_id) AS first_request_id FROM {customer_matches_sql(column)} GROUP BY ALL"""
    for column in ("email", "last_name")
)


def indexed_order_lookups(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 10, 1),
    end: datetime = datetime(2023, 12, 31),
) -> DataFrame:
    """Serve customer and date lookups from one copy of orders, clustered on both with a space-filling curve.

    Return the rows of `orders_by_customer_status` and `orders_in_date_range`. Only the latter have a `sort_rank`.
    """
    data = ShopData(spark, data_dir)
    (orders,) = _build_indexed_tables(data, "orders")
    requests = data.requests("customer_orders").withColumnRenamed(
        "search_text", "status"
    )
    results = {
        "customer": lookups.filter_requested_rows(
            orders.equal_to("customer_id", requests), requests, "customer_id", "status"
        ),
        "date": lookups.orders_between(
            orders.between("order_date", moment(start), moment(end)), start, end
        ),
    }
    matches = union_all(
        (df.withColumn("found_by", lit(name)) for name, df in results.items()),
        fill_missing=True,
    )
    return matches.select(
        "found_by",
        "order_id",
        "customer_id",
        "status",
        "order_date",
        "total_amount",
        "sort_rank",
    )


INDEXED_ORDER_LOOKUPS_SQL = f"""
SELECT 'customer' AS found_by, * FROM ({ORDERS_BY_CUSTOMER_STATUS_SQL})
UNION ALL BY NAME SELECT 'date' AS found_by, * FROM ({ORDERS_IN_DATE_RANGE_SQL})"""


def lookup_costs_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the read cost of application requests under the 'stored' and 'indexed' layouts.

    Return one row per layout and request `kind` served by a clustering column, with the mean and maximum number of
    files read per request after min/max file skipping, and the mean fraction of the table's rows in those files.
    """
    data = ShopData(spark, data_dir)
    database = data.working_copy(*(spec.name for spec in SHOP))
    apply_index_layouts(database, {spec.name: Layout.of(spec) for spec in SHOP})
    layouts = {
        "stored": data.shop_tables(),
        "indexed": database.read_all(database.table_names),
    }

    def measure_read_cost(case: tuple[str, str]) -> DataFrame:
        kind, layout = case
        table, column = CLUSTERED_LOOKUPS[kind]
        requests = data.requests(kind)
        low = F.col(column if column in requests.columns else "search_text")
        ranges = requests.select(
            low, prefix_upper_bound(low) if kind == "product_name" else low
        ).toDF("low", "high")
        labels = {
            "kind": kind,
            "table_name": table,
            "column_name": column,
            "layout": layout,
        }
        summary = cost_summary(file_ranges(layouts[layout][table], column), ranges)
        return summary.select(
            *(lit(label).alias(name) for name, label in labels.items()), "*"
        )

    return union_all(
        map_concurrently(spark, measure_read_cost, product(CLUSTERED_LOOKUPS, layouts))
    )


def changelog_build_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a database by deploying the table changesets, loading the data and deploying the index changesets.

    The last index is then rolled back and redeployed. Return one row per stage and changeset with a `pending` flag.
    Applied changesets also report their deployment number and the row and distinct key counts of the table or index.
    """
    data = ShopData(spark, data_dir)
    database = Database(spark, new_output_folder(spark, "database"))
    preview_dir = new_output_folder(spark, "previews")
    versions = {}

    def deploy(changelog: SchemaChangelog, deploy_no: int) -> int:
        steps = (
            f"{number}: {description}\n"
            for number, description in changelog.preview(database, PRODUCTION).items()
        )
        database.files.write_text(f"{preview_dir}/{deploy_no}.txt", "".join(steps))
        changelog.deploy(database, PRODUCTION, AS_OF + timedelta(days=deploy_no))
        return database.version

    full_changelog = SchemaChangelog([*SHOP_TABLES, *SHOP_INDEXES])
    versions["created"] = deploy(SchemaChangelog(SHOP_TABLES), 1)
    database.publish(append=data.shop_tables())
    versions["indexed"] = deploy(full_changelog, 2)
    rollback(database)
    versions["rolled_back"] = database.version
    versions["redeployed"] = deploy(full_changelog, 3)
    return union_all(
        _schema_report(stage, database.as_of(version))
        for stage, version in versions.items()
    )


def _schema_report(stage: str, database: Database) -> DataFrame:
    targets = {
        ddl.changeset_no: (ddl.spec.name, ddl.spec.name, [ddl.spec.key])
        for ddl in SHOP_TABLES
    }
    targets |= {
        ddl.changeset_no: (ddl.index.table, ddl.index.name, ddl.index.columns)
        for ddl in SHOP_INDEXES
    }
    changeset_tables = [(number, table) for number, (table, _, _) in targets.items()]
    deploy_no = date_diff(
        F.col("executed_at").cast("date"), moment(AS_OF).cast("date")
    ).alias("deploy_no")
    report_dfs = [
        create_literal_df(
            database.spark, "changeset_no bigint, table_name string", changeset_tables
        )
    ]
    report_dfs.append(read_ledger(database).select("changeset_no", deploy_no))
    for number, (_, name, columns) in targets.items():
        if name in database:
            key_counts = database.read(name).groupBy(*columns).count()
            count_exprs = (
                "coalesce(sum(count), 0) AS row_count",
                "count(*) AS distinct_keys",
            )
            report_dfs.append(
                key_counts.selectExpr(f"{number}L AS changeset_no", *count_exprs)
            )
    metric_cols = "deploy_no", "row_count", "distinct_keys"
    agg_exprs = (F.max(name).alias(name) for name in ("table_name", *metric_cols))
    report = (
        union_all(report_dfs, fill_missing=True).groupBy("changeset_no").agg(*agg_exprs)
    )
    is_pending = F.col("deploy_no").isNull().alias("pending")
    return report.select(
        lit(stage).alias("stage"),
        "changeset_no",
        "table_name",
        is_pending,
        *metric_cols,
    )


CHANGELOG_BUILD_SCHEMA_SQL = """
WITH filled(changeset_no, table_name, row_count, distinct_keys) AS (
    SELECT 3::BIGINT, 'customers', count(*), count(DISTINCT customer_id) FROM shop_customers
    UNION ALL SELECT 4, 'orders', count(*), count(DISTINCT order_id) FROM shop_orders
    UNION ALL SELECT 5, 'products', count(*), count(DISTINCT product_id) FROM shop_products
    UNION ALL SELECT 6, 'order_items', count(*), count(DISTINCT order_item_id) FROM shop_order_items
    UNION ALL SELECT 9, 'customers', count(*), count(DISTINCT email) FROM shop_customers
    UNION ALL SELECT 10, 'customers', count(*), count(DISTINCT last_name) FROM shop_customers
    UNION ALL SELECT 11, 'orders', count(*), count(DISTINCT (customer_id, status)) FROM shop_orders
    UNION ALL SELECT 12, 'orders', count(*), count(DISTINCT order_date) FROM shop_orders
    UNION ALL SELECT 13, 'order_items', count(*), count(DISTINCT (order_id, product_id)) FROM shop_order_items
    UNION ALL SELECT 14, 'products', count(*), count(DISTINCT (is_active, product_name)) FROM shop_products
    UNION ALL SELECT 15, 'products', count(*), count(DISTINCT product_name) FROM shop_products)
SELECT stage, changeset_no, table_name,
       stage = 'created' AND changeset_no > 6 OR stage = 'rolled_back' AND changeset_no = 15 AS pending,
       CASE WHEN pending THEN NULL WHEN changeset_no <= 6 THEN 1
            WHEN stage = 'redeployed' AND changeset_no = 15 THEN 3 ELSE 2 END AS deploy_no,
       CASE WHEN pending THEN NULL WHEN stage = 'created' THEN 0 ELSE row_count END AS row_count,
       CASE WHEN pending THEN NULL WHEN stage = 'created' THEN 0 ELSE distinct_keys END AS distinct_keys
FROM (SELECT *, unnest(['created', 'indexed', 'rolled_back', 'redeployed']) AS stage FROM filled)"""


def maintain_partial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a partial index of active sessions through an upsert and a delete that do not reference the index.

    A trigger marks a session active if it has not expired at write time. The index is 'built' from each session's
    first state (written three days before `AS_OF`), 'merged' with its last state at `AS_OF`, and 'purged' of sessions
    that expire within a day. Return one row per stage and index entry, with the session's write time in `written_at`.
    """
    data = ShopData(spark, data_dir)
    table = "sessions"
    database, snapshots = data.working_copy(), []
    state = struct("expires_at", "user_id")
    expiry = F.col("expires_at")
    states = (
        data["user_sessions"]
        .groupBy("session_id")
        .agg(F.min(state).alias("first"), F.max(state).alias("last"))
    )
    states = materialize(states)
    first, last = (
        states.select("session_id", f"{col}.user_id", f"{col}.expires_at")
        for col in ("first", "last")
    )
    is_active = [Comparison("is_active", "=", True)]
    index = Index(
        "active_sessions",
        table,
        ["user_id", "expires_at"],
        included=["stamp"],
        conditions=is_active,
    )

    def reopen_and_snapshot(stage: str) -> Database:
        latest_database = Database(spark, database.root)
        snapshots.append(
            latest_database.read(index.name).select(lit(stage).alias("stage"), "*")
        )
        return latest_database

    database.publish(replace={table: create_empty_df(spark, SESSIONS_SCHEMA)})
    active_flag = NewColumn("is_active", "boolean", trigger="expires_at > written_at")
    add_columns(
        database,
        table,
        [active_flag, NewColumn("stamp", "timestamp_ntz", trigger="written_at")],
    )
    initial_sessions = first.filter(
        expiry.isNull() | (expiry < moment(datetime(2024, 2, 1)))
    )
    append_rows(database, table, initial_sessions, AS_OF - timedelta(days=3))
    create_index(database, index)
    merge_rows(reopen_and_snapshot("built"), table, last, AS_OF)
    delete_rows(
        reopen_and_snapshot("merged"),
        table,
        expiry <= moment(AS_OF + timedelta(days=1)),
    )
    reopen_and_snapshot("purged")
    return union_all(snapshots).withColumnRenamed("stamp", "written_at")


MAINTAIN_PARTIAL_INDEX_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY expires_at NULLS FIRST, user_id NULLS FIRST) AS place,
           count(*) OVER (PARTITION BY session_id) AS size
    FROM user_sessions),
built AS (
    SELECT session_id, user_id, expires_at, TIMESTAMP '2024-01-12' AS written_at
    FROM ranked WHERE place = 1 AND (expires_at >= TIMESTAMP '2024-02-01') IS NOT TRUE),
merged AS (
    SELECT r.session_id, r.user_id, r.expires_at, coalesce(written_at, TIMESTAMP '2024-01-15') AS written_at
    FROM ranked r LEFT JOIN built b ON b.session_id = r.session_id AND b.user_id IS NOT DISTINCT FROM r.user_id
                                       AND b.expires_at IS NOT DISTINCT FROM r.expires_at
    WHERE place = size)
SELECT * FROM (SELECT 'built' AS stage, * FROM built UNION ALL SELECT 'merged', * FROM merged
               UNION ALL SELECT 'purged', * FROM merged WHERE expires_at > TIMESTAMP '2024-01-16')
WHERE expires_at > written_at"""
