"""Queries that load staged rows and assign sequence numbers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when, xxhash64

from tablewright.dialects import MYSQL
from tablewright.functions.money import exact_amount, line_amount
from tablewright.functions.times import moment
from tablewright.operators.bloom import bloom_semi_join
from tablewright.operators.constraints import conform_to_spec, faulty, filter_valid_rows
from tablewright.operators.joins import lookup_join, union_all
from tablewright.operators.line_changes import OPS, filter_by_op
from tablewright.plans.imports import import_delivery, key_map_table_name
from tablewright.plans.loading import (
    BATCH_FAILED,
    Load,
    LoadRules,
    load_lines_with_totals,
    load_staged,
)
from tablewright.plans.numbering import get_key_high_water_mark, assign_sequence_numbers
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.schema import TableSpec
from tablewright.session import map_concurrently
from tablewright.shop import (
    CUSTOMERS,
    INVOICE_NUMBERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP,
    TRACKING_NUMBERS,
    USERS,
    NumberSequence,
)
from tablewright.sources.scratch import materialize
from tablewright.sources.shop_data import ShopData

VALIDATED_CUSTOMERS_CTES = f"""{sql.TYPED_CUSTOMERS},
judged_customers AS (
    SELECT *, coalesce(rule, if(email IN (SELECT email FROM shop_customers)
                                OR staged_id > min(staged_id) FILTER (rule IS NULL) OVER (PARTITION BY email),
                                'unique', 'inserted')) AS outcome
    FROM typed_customers),
new_customers AS (
    SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + row_number() OVER (ORDER BY staged_id)
           AS customer_id, *
    FROM judged_customers WHERE outcome = 'inserted')"""

_VALIDATED_ORDERS_CTES = f"""{sql.TYPED_ORDERS},
judged_orders AS (
    SELECT *, coalesce(fault, if(order_id IN (SELECT order_id FROM shop_orders)
                                 OR staged_id > min(staged_id) FILTER (fault IS NULL) OVER (PARTITION BY order_id),
                                 'primary_key', 'inserted')) AS outcome
    FROM (SELECT *, coalesce(rule, if(customer_id IN (SELECT customer_id FROM shop_customers), NULL, 'foreign_key'))
                    AS fault
          FROM typed_orders))"""

LOADABLE_LINE_PREDICATE = """rule IS NULL AND order_id IN (SELECT order_id FROM shop_orders)
    AND product_id IN (SELECT product_id FROM shop_products)"""


def _outcomes(
    load: Load, spec: TableSpec, common_columns: list[str], inserted_columns: list[str]
) -> DataFrame:
    inserted = load.inserted[spec.name].select(
        "staged_id",
        lit("inserted").alias("outcome"),
        *common_columns,
        *inserted_columns,
    )
    rejected = faulty(load.judged[spec.name]).select(
        "staged_id", col("rule").alias("outcome"), *common_columns
    )
    return inserted.unionByName(rejected, allowMissingColumns=True)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged customers with generated keys, enforcing unique emails. Return one row per staged customer."""
    data = ShopData(spark, data_dir)
    load = load_staged(
        data.working_copy("customers"), data["staged_rows"], [CUSTOMERS], AS_OF
    )
    return _outcomes(load, CUSTOMERS, [], ["customer_id", "email", "created_at"])


LOAD_CUSTOMERS_SQL = f"""
WITH {VALIDATED_CUSTOMERS_CTES}
SELECT staged_id, j.outcome, n.customer_id, n.email, n.created_at
FROM judged_customers j LEFT JOIN new_customers n USING (staged_id)"""


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged orders with their source keys, requiring an existing customer. Return one row per staged order."""
    data = ShopData(spark, data_dir)
    load = load_staged(
        data.working_copy("customers", "orders"), data["staged_rows"], [ORDERS], AS_OF
    )
    return _outcomes(
        load, ORDERS, ["order_id"], ["order_date", "total_amount", "status"]
    )


LOAD_ORDERS_SQL = f"""
WITH {_VALIDATED_ORDERS_CTES}
SELECT j.staged_id, j.outcome, j.order_id, n.order_date, n.total_amount, n.status
FROM judged_orders j LEFT JOIN judged_orders n ON n.staged_id = j.staged_id AND n.outcome = 'inserted'"""


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged order lines and recompute their orders' totals. Return one row per affected order."""
    data = ShopData(spark, data_dir)
    orders = load_lines_with_totals(
        data.working_copy("products", "orders", "order_items"),
        data["staged_rows"],
        AS_OF,
    )
    return orders.select(
        "order_id",
        "lines_added",
        "first_item_id",
        "total_amount",
        "updated_at",
        "overflow",
    )


LOAD_ORDER_ITEMS_SQL = f"""
WITH {sql.TYPED_LINES},
new_lines AS (
    SELECT (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items) + row_number() OVER (ORDER BY staged_id)
           AS order_item_id, *
    FROM typed_lines WHERE {LOADABLE_LINE_PREDICATE}),
all_lines AS (SELECT {sql.LINE_COLUMNS} FROM shop_order_items UNION ALL SELECT {sql.LINE_COLUMNS} FROM new_lines),
gains AS (SELECT order_id, count(*) AS lines_added, min(order_item_id) AS first_item_id FROM new_lines GROUP BY ALL)
SELECT gains.*, coalesce(fresh, s.total_amount) AS total_amount,
       if(fresh IS NULL, s.updated_at, {sql.NOW}) AS updated_at, fresh IS NULL AS overflow
FROM gains JOIN (SELECT *, {sql.try_line_sum("all_lines")} AS fresh FROM shop_orders o) s USING (order_id)"""


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert sign-ups as users with generated keys, enforcing unique usernames and emails as sequential inserts would.

    A sign-up rejected for one value does not reserve the other, so a later one can use it. Return one row per sign-up.
    """
    data = ShopData(spark, data_dir)
    metadata = (
        "signup_id AS staged_id",
        "0L AS batch_id",
        "'postgres' AS source_dialect",
        "'users' AS table_name",
    )
    staged = data["signups"].selectExpr(*metadata, "*")
    load = load_staged(
        data.working_copy("users"), staged, [USERS], AS_OF, LoadRules(cells=False)
    )
    return _outcomes(
        load, USERS, [], ["user_id", "username", "email"]
    ).withColumnRenamed("staged_id", "signup_id")


def already_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid staged rows whose key or email already exists in the target table, ahead of a large load.

    Each row includes the lowest conflicting `stored_key`. A Bloom filter built from the staged values
    prunes most non-matching stored rows before the shuffle.
    """
    data = ShopData(spark, data_dir)

    def find_conflicts(spec: TableSpec) -> DataFrame:
        join_key = spec.unique[0] if spec.issues_keys else spec.key
        staged = filter_valid_rows(
            conform_to_spec(data.staged(spec), spec, AS_OF, keep=["staged_id"])
        )
        staged = materialize(staged.select("staged_id", join_key))
        stored = data[spec.name].select(join_key, col(spec.key).alias("stored_key"))
        candidates = bloom_semi_join(
            stored,
            xxhash64(join_key),
            staged.select(xxhash64(join_key)),
            staged.count(),
        )
        metadata = lit(spec.name).alias("table_name"), lit(join_key).alias(
            "column_name"
        )
        stored_keys = candidates.groupBy(join_key).agg(
            F.min("stored_key").alias("stored_key")
        )
        return lookup_join(staged, stored_keys, join_key, "inner").select(
            "staged_id", *metadata, "stored_key"
        )

    return union_all(
        map_concurrently(spark, find_conflicts, [CUSTOMERS, PRODUCTS, ORDERS])
    )


ALREADY_STORED_ROWS_SQL = f"""
WITH {sql.TYPED_CUSTOMERS}, {sql.TYPED_PRODUCTS}, {sql.TYPED_ORDERS}
SELECT staged_id, 'customers' AS table_name, 'email' AS column_name, min(customer_id) AS stored_key
FROM typed_customers JOIN shop_customers USING (email) WHERE rule IS NULL GROUP BY ALL
UNION ALL SELECT staged_id, 'products', 'product_id', product_id
FROM typed_products JOIN shop_products USING (product_id) WHERE rule IS NULL
UNION ALL SELECT staged_id, 'orders', 'order_id', order_id
FROM typed_orders JOIN shop_orders USING (order_id) WHERE rule IS NULL"""


def load_delivery_under_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import another system's products, orders and lines with generated keys, remapping the lines' foreign keys.

    The import is idempotent, so the second run inserts nothing. Return one row per staged row with its `outcome`
    and `new_key`, plus the remapped foreign keys for inserted lines.
    """
    data = ShopData(spark, data_dir)
    specs = [PRODUCTS, ORDERS, ORDER_ITEMS]
    database = data.working_copy(*(spec.name for spec in SHOP))
    for _ in range(2):
        import_delivery(database, data["staged_rows"], specs, AS_OF, "partner")
    key_map = database.read(key_map_table_name("partner")).drop("label")
    is_line = col("table_name") == ORDER_ITEMS.name
    is_new_line = is_line & col("new_key").isNotNull()
    lines = database.read(ORDER_ITEMS.name).selectExpr(
        "order_item_id AS new_key", "order_id", "product_id"
    )
    new_lines = lines.filter(
        col("new_key") >= key_map.filter(is_line).agg(F.min("new_key")).scalar()
    )
    return union_all(
        [
            key_map.filter(~is_new_line),
            key_map.filter(is_new_line).join(new_lines, "new_key"),
        ],
        fill_missing=True,
    )


def _assign_new_keys_sql(table: str, key: str, source_sql: str) -> str:
    """Build a CTE that assigns new keys. `source_sql` must include `staged_id`, `label` and the first failed `rule`."""
    return f"""new_{table} AS (
    SELECT *, '{table}' AS table_name,
           CASE WHEN outcome = 'inserted' THEN (SELECT coalesce(max({key}), 0) FROM shop_{table})
                + count(*) FILTER (outcome = 'inserted') OVER (ORDER BY staged_id) END AS new_key
    FROM (SELECT *, coalesce(rule, if(label IS NOT NULL
                                      AND staged_id > min(staged_id) FILTER (rule IS NULL) OVER (PARTITION BY label),
                                      'duplicate', 'inserted')) AS outcome FROM ({source_sql})))"""


def _resolve_foreign_key_sql(table: str, key: str) -> str:
    return f"""if(l.{key} IN (SELECT label FROM new_{table}),
        (SELECT max(new_key) FROM new_{table} WHERE label = l.{key}),
        (SELECT max({key}) FROM shop_{table} s WHERE s.{key} = l.{key}))"""


_LABELLED_ORDERS = """SELECT staged_id, order_id AS label,
    coalesce(rule, if(customer_id IN (SELECT customer_id FROM shop_customers), NULL, 'foreign_key')) AS rule
    FROM typed_orders"""

_REMAPPED_LINES = f"""SELECT staged_id, NULL AS label, {_resolve_foreign_key_sql("orders", "order_id")} AS meant_order,
    {_resolve_foreign_key_sql("products", "product_id")} AS meant_product, l.rule AS fault FROM typed_lines l"""

_VALIDATED_LINES = f"""SELECT *,
    coalesce(fault, if(meant_order IS NULL OR meant_product IS NULL, 'foreign_key', NULL)) AS rule
    FROM ({_REMAPPED_LINES})"""

LOAD_DELIVERY_UNDER_NEW_KEYS_SQL = f"""
WITH {sql.TYPED_PRODUCTS.replace("product_id IS NULL OR", "")}, {sql.TYPED_ORDERS.replace("order_id IS NULL OR", "")},
{sql.TYPED_LINES},
{_assign_new_keys_sql("products", "product_id", "SELECT staged_id, product_id AS label, rule FROM typed_products")},
{_assign_new_keys_sql("orders", "order_id", _LABELLED_ORDERS)},
{_assign_new_keys_sql("order_items", "order_item_id", _VALIDATED_LINES)}
SELECT staged_id, table_name, outcome, new_key, if(outcome = 'inserted', meant_order, NULL) AS order_id,
       if(outcome = 'inserted', meant_product, NULL) AS product_id
FROM (FROM new_products UNION ALL BY NAME FROM new_orders UNION ALL BY NAME FROM new_order_items)"""


def load_all_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows into all four tables in dependency order, and count the outcomes per table and dialect."""
    data = ShopData(spark, data_dir)
    load = load_staged(
        data.working_copy(*(spec.name for spec in SHOP)),
        data["staged_rows"],
        SHOP,
        AS_OF,
    )
    return load.log.groupBy("table_name", "source_dialect", "outcome").agg(
        count("*").alias("row_count"), F.min("staged_id").alias("first_staged_id")
    )


LOAD_ALL_STAGED_TABLES_SQL = f"""
WITH {VALIDATED_CUSTOMERS_CTES}, {_VALIDATED_ORDERS_CTES}, {sql.TYPED_PRODUCTS}, {sql.TYPED_LINES},
judged_products AS (
    SELECT *, coalesce(rule, if(product_id IN (SELECT product_id FROM shop_products)
                                OR staged_id > min(staged_id) FILTER (rule IS NULL) OVER (PARTITION BY product_id),
                                'primary_key', 'inserted')) AS outcome
    FROM typed_products),
all_orders AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM judged_orders WHERE outcome = 'inserted'),
all_products AS (
    SELECT product_id FROM shop_products UNION SELECT product_id FROM judged_products WHERE outcome = 'inserted'),
outcomes AS (
    SELECT staged_id, outcome FROM judged_customers
    UNION ALL SELECT staged_id, outcome FROM judged_products
    UNION ALL SELECT staged_id, outcome FROM judged_orders
    UNION ALL SELECT staged_id, coalesce(rule, if(order_id IN (FROM all_orders) AND product_id IN (FROM all_products),
                                                  'inserted', 'foreign_key'))
              FROM typed_lines)
SELECT table_name, source_dialect, outcome, count(*) AS row_count, min(staged_id) AS first_staged_id
FROM staged_rows JOIN outcomes USING (staged_id) GROUP BY ALL"""


def load_with_total_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables using MySQL's email collation, second-precision timestamps and order total triggers.

    Return the stored values of each inserted row and of each existing order that has new lines.
    """
    data = ShopData(spark, data_dir)
    database = data.working_copy(*(spec.name for spec in SHOP))
    load = load_staged(
        database,
        data["staged_rows"],
        SHOP,
        AS_OF,
        LoadRules(MYSQL, sees_issued_keys=True),
    )
    new_orders = load.inserted[ORDERS.name].select("order_id", "staged_id")
    affected_orders = new_orders.join(
        load.refreshed.select("order_id"), "order_id", "full"
    )
    written = {
        **load.inserted,
        ORDERS.name: affected_orders.join(database.read(ORDERS.name), "order_id"),
    }
    tagged_dfs = [
        written[spec.name].withColumns(
            {"table_name": lit(spec.name), "row_key": col(spec.key)}
        )
        for spec in SHOP
    ]
    return union_all(tagged_dfs, fill_missing=True).select(
        "table_name",
        "row_key",
        "staged_id",
        "order_date",
        "total_amount",
        "created_at",
        "updated_at",
    )


LOAD_WITH_TOTAL_TRIGGERS_SQL = f"""
WITH {sql.TYPED_CUSTOMERS}, {sql.TYPED_PRODUCTS}, {sql.TYPED_ORDERS}, {sql.TYPED_LINES},
new_customers AS (
    SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + row_number() OVER (ORDER BY staged_id) AS id,
           staged_id
    FROM (SELECT min(staged_id) AS staged_id FROM typed_customers
          WHERE rule IS NULL AND {sql.lenient("email")} NOT IN (SELECT {sql.lenient("email")} FROM shop_customers)
          GROUP BY {sql.lenient("email")})),
new_products AS (
    SELECT product_id AS id, min(staged_id) AS staged_id FROM typed_products ANTI JOIN shop_products USING (product_id)
    WHERE rule IS NULL GROUP BY product_id),
new_orders AS (
    SELECT DISTINCT ON (order_id) order_id, staged_id, order_date, total_amount
    FROM typed_orders ANTI JOIN shop_orders USING (order_id)
    WHERE rule IS NULL AND customer_id IN (SELECT customer_id FROM shop_customers UNION SELECT id FROM new_customers)
    ORDER BY order_id, staged_id),
new_lines AS (
    SELECT (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items) + row_number() OVER (ORDER BY staged_id)
           AS id, *
    FROM typed_lines
    WHERE rule IS NULL AND order_id IN (SELECT order_id FROM shop_orders UNION SELECT order_id FROM new_orders)
      AND product_id IN (SELECT product_id FROM shop_products UNION SELECT id FROM new_products)),
all_lines AS (FROM shop_order_items UNION ALL BY NAME FROM new_lines),
totals AS (
    SELECT order_id, {sql.try_line_sum("all_lines")} AS total FROM (SELECT DISTINCT order_id FROM new_lines) o),
inserted(table_name, row_key, staged_id, order_date, total_amount) AS (
    SELECT 'orders', order_id, staged_id, order_date, coalesce(total, total_amount)
    FROM new_orders LEFT JOIN totals USING (order_id)
    UNION ALL SELECT 'customers', id, staged_id, NULL, NULL FROM new_customers
    UNION ALL SELECT 'products', id, staged_id, NULL, NULL FROM new_products
    UNION ALL SELECT 'order_items', id, staged_id, NULL, NULL FROM new_lines)
SELECT i.table_name, row_key, staged_id, date_trunc('second', i.order_date + INTERVAL 500 MILLISECOND) AS order_date,
       i.total_amount, date_trunc('second', {sql.timestamp("s.created_at")} + INTERVAL 500 MILLISECOND) AS created_at,
       if(i.table_name = 'order_items', NULL, {sql.NOW}) AS updated_at
FROM inserted i JOIN staged_rows s USING (staged_id)
UNION ALL
SELECT 'orders', order_id, NULL, order_date, coalesce(total, total_amount), created_at,
       if(total IS NULL, updated_at, {sql.NOW})
FROM shop_orders JOIN totals USING (order_id)"""


def load_batches_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged lines in atomic batches, where one invalid row fails its whole batch. Return one row per batch."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("products", "orders", "order_items")
    load = load_staged(
        database,
        data["staged_rows"],
        [ORDER_ITEMS],
        AS_OF,
        LoadRules(whole_batches=True),
    )
    is_inserted = col("rule").isNull()
    is_invalid = col("rule") != BATCH_FAILED
    return (
        load.judged[ORDER_ITEMS.name]
        .groupBy("batch_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_invalid).alias("bad_rows"),
            F.min(when(is_invalid, col("staged_id"))).alias("first_bad_id"),
            bool_and(is_inserted).alias("committed"),
            exact_amount(F.sum(when(is_inserted, line_amount()))).alias(
                "amount_inserted"
            ),
        )
    )


LOAD_BATCHES_ALL_OR_NOTHING_SQL = f"""
WITH {sql.TYPED_LINES}
SELECT batch_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows, min(staged_id) FILTER (bad) AS first_bad_id,
       NOT bool_or(bad) AS committed, if(bool_or(bad), 0, sum(quantity * unit_price::DECIMAL(28,2))) AS amount_inserted
FROM (SELECT *, ({LOADABLE_LINE_PREDICATE}) IS NOT TRUE AS bad FROM typed_lines) GROUP BY batch_id"""


def assign_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys to staged lines, starting after the high-water mark, which includes deleted lines."""
    data = ShopData(spark, data_dir)
    database = data.working_copy("order_items")
    high_water_mark = get_key_high_water_mark(
        database, ORDER_ITEMS, filter_by_op(data["line_changes"], *OPS)
    )
    identity = NumberSequence(ORDER_ITEMS.key, start=high_water_mark + 1)
    staged = data.staged(ORDER_ITEMS).select("staged_id")
    return assign_sequence_numbers(
        database, identity, staged, "staged_id", ["staged_id"]
    ).drop("run_no")


ASSIGN_IDENTITY_KEYS_SQL = f"""
WITH {sql.LINE_CHANGES},
issued AS (SELECT order_item_id FROM shop_order_items UNION ALL SELECT order_item_id FROM changes)
SELECT staged_id,
       (SELECT coalesce(max(order_item_id), 0) FROM issued) + row_number() OVER (ORDER BY staged_id) AS order_item_id
FROM {sql.staged("order_items")}"""


def assign_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential invoice numbers to all orders, oldest first."""
    data = ShopData(spark, data_dir)
    orders = data["orders"].select("order_id", "order_date")
    numbered = assign_sequence_numbers(
        data.working_copy(),
        INVOICE_NUMBERS,
        orders,
        "order_id",
        ["order_date", "order_id"],
    )
    return numbered.drop("run_no")


ASSIGN_INVOICE_NUMBERS_SQL = """
SELECT order_id, order_date, 999 + row_number() OVER (ORDER BY order_date, order_id) AS invoice_number
FROM shop_orders"""


def assign_tracking_numbers(
    spark: SparkSession,
    data_dir: str,
    first_run_cutoff: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Assign tracking numbers to dispatched orders in two runs: orders before the cutoff, then all of them."""
    data = ShopData(spark, data_dir)
    database = data.working_copy()
    dispatched = data["orders"].filter(col("status").isin("shipped", "delivered"))
    order_by = ["updated_at", "order_id"]
    for batch in (
        dispatched.filter(col("order_date") < moment(first_run_cutoff)),
        dispatched,
    ):
        numbered = assign_sequence_numbers(
            database, TRACKING_NUMBERS, batch.select(order_by), "order_id", order_by
        )
    return numbered.select("order_id", "tracking_number", "run_no")


ASSIGN_TRACKING_NUMBERS_SQL = """
SELECT order_id, 99999 + row_number() OVER (ORDER BY run_no, updated_at, order_id) AS tracking_number, run_no
FROM (SELECT *, if(order_date < TIMESTAMP '2023-01-01', 1, 2) AS run_no FROM shop_orders)
WHERE status IN ('shipped', 'delivered')"""
