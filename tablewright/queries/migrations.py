"""Schema migrations that add columns, change types and tighten constraints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import TimestampType

from tablewright.dialects import MYSQL
from tablewright.functions.json_values import describe_json
from tablewright.functions.logic import or_zero
from tablewright.functions.money import line_amount
from tablewright.functions.text import unicode_upper
from tablewright.functions.times import moment
from tablewright.operators.joins import lookup_join, union_all
from tablewright.operators.line_changes import latest_change_per_line
from tablewright.operators.mutations import Hook
from tablewright.plans import migrations
from tablewright.plans.loading import load_staged
from tablewright.plans.migrations import NewColumn
from tablewright.plans.named_loads import load_named_table
from tablewright.plans.numbering import last_issued
from tablewright.plans.schema_changes import SchemaChangeset
from tablewright.plans.triggers import append_rows
from tablewright.plans.undo import LEDGER, rollback
from tablewright.plans.updates import apply_line_changes
from tablewright.plans.violations import REJECTED_PROFILES, quarantine_table_name
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.queries.changelog import PRODUCTION
from tablewright.queries.loads import LOADABLE_LINE_PREDICATE
from tablewright.session import create_empty_df
from tablewright.shop import LEDGER_SCHEMA, ORDER_ITEMS
from tablewright.sources.files import unique_name
from tablewright.sources.named_tables import CatalogTable, create_namespace
from tablewright.sources.scratch import new_output_folder
from tablewright.sources.shop_data import ShopData

_DEDUPLICATED_CUSTOMERS = f"""kept AS (
    SELECT *, min(customer_id) OVER (PARTITION BY {sql.lenient("email")}) AS kept_customer_id FROM shop_customers)"""


def migrate_session_flag(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Add `is_active` to the sessions and backfill it from `expires_at`. A null expiry yields a null flag."""
    database = ShopData(spark, data_dir).working_copy("user_sessions")
    is_active = NewColumn(
        "is_active", "boolean", backfill=col("expires_at") > moment(now)
    )
    migrations.add_columns(database, "user_sessions", [is_active])
    return database.read("user_sessions")


MIGRATE_SESSION_FLAG_SQL = (
    f"SELECT *, expires_at > {sql.NOW} AS is_active FROM user_sessions"
)


def changelog_schema_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy, roll back and redeploy the session flag as a changeset. Return one row per `stage` and session.

    Renewals (rows expiring after their session's earliest expiry) are appended a day after the deploy, and
    the trigger sets their flag. The redeploy runs a day after that. A preview is written before the first deploy.
    """
    data = ShopData(spark, data_dir)
    day = timedelta(days=1)
    sessions = data["user_sessions"]
    database = data.working_copy()
    first_expiries = sessions.groupBy("session_id").agg(
        F.min("expires_at").alias("first_expiry")
    )
    renewals, originals = (
        folders["user_sessions"].only(sessions.columns)
        for folders in database.write_split(
            {"user_sessions": lookup_join(sessions, first_expiries, "session_id")},
            col("expires_at") > col("first_expiry"),
        )
    )
    database.publish(
        replace={
            "user_sessions": originals,
            LEDGER: create_empty_df(spark, LEDGER_SCHEMA),
        }
    )
    changeset = SchemaChangeset(
        1,
        "user_sessions",
        [NewColumn("is_active", "boolean", trigger="expires_at > written_at")],
    )

    def snapshot_sessions(stage: str) -> DataFrame:
        is_pending = lit(changeset.is_pending(database, PRODUCTION))
        return database.read("user_sessions").select(
            lit(stage).alias("stage"), "*", is_pending.alias("pending")
        )

    changeset.preview(database, PRODUCTION, AS_OF).write.parquet(
        new_output_folder(spark, "preview")
    )
    changeset.deploy(database, PRODUCTION, AS_OF)
    append_rows(database, "user_sessions", renewals.read(spark), AS_OF + day)
    changeset.deploy(database, PRODUCTION, AS_OF + day)
    deployed = snapshot_sessions("deployed")
    rollback(database)
    rolled_back = snapshot_sessions("rolled_back")
    changeset.deploy(database, PRODUCTION, AS_OF + 2 * day)
    return union_all(
        [deployed, rolled_back, snapshot_sessions("redeployed")], fill_missing=True
    )


CHANGELOG_SCHEMA_LIFECYCLE_SQL = f"""
SELECT 'deployed' AS stage, *,
       expires_at > {sql.NOW} + to_days(if(expires_at > min(expires_at) OVER (PARTITION BY session_id), 1, 0))
       AS is_active, false AS pending
FROM user_sessions
UNION ALL SELECT 'rolled_back', *, NULL, true FROM user_sessions
UNION ALL SELECT 'redeployed', *, expires_at > {sql.NOW} + to_days(2), false FROM user_sessions"""


def evolve_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `source_dialect` to a Spark catalog table of order lines without rewriting it, then append staged lines.

    Adding the column again is a no-op. Return all lines by querying the table by name in SQL:
    existing lines have a null dialect, and appended lines have their source dialect.
    """
    data = ShopData(spark, data_dir)
    namespace = unique_name("shop").replace("-", "_")
    create_namespace(spark, namespace, new_output_folder(spark, "catalog"))
    lines_table = CatalogTable(spark, namespace, ORDER_ITEMS.name)
    lines_table.create(data[ORDER_ITEMS.name])
    lines_table.add_column("source_dialect", "string")
    load_named_table(
        lines_table, data["staged_rows"], ORDER_ITEMS, data.shop_tables(), AS_OF
    )
    lines_table.add_column("source_dialect", "string")
    return spark.sql(f"SELECT * FROM {lines_table.name}")


EVOLVE_CATALOG_TABLE_SQL = f"""
WITH {sql.TYPED_LINES}
SELECT *, NULL AS source_dialect FROM shop_order_items
UNION ALL
SELECT (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items) + row_number() OVER (ORDER BY staged_id),
       order_id, product_id, quantity, unit_price, created_at, source_dialect
FROM typed_lines JOIN (SELECT staged_id, {sql.timestamp("s.created_at")} AS created_at FROM staged_rows s)
     USING (staged_id)
WHERE {LOADABLE_LINE_PREDICATE}"""


def add_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and orphaned sessions to satisfy primary and foreign keys. Return the remaining sessions."""
    database = ShopData(spark, data_dir).working_copy("users", "user_sessions")
    migrations.add_session_key_constraints(database)
    return database.read("user_sessions")


ADD_SESSION_KEYS_SQL = """
SELECT DISTINCT ON (session_id) * FROM user_sessions SEMI JOIN app_users USING (user_id)
ORDER BY session_id, expires_at DESC NULLS LAST, user_id DESC"""


def add_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null `note` column and a backfilled `line_amount` column to the order lines."""
    database = ShopData(spark, data_dir).working_copy("order_items")
    columns = [
        NewColumn("note", "string"),
        NewColumn("line_amount", "decimal(21,2)", backfill=line_amount()),
    ]
    migrations.add_columns(database, "order_items", columns)
    return database.read("order_items")


ADD_COLUMN_BACKFILL_SQL = """
SELECT *, NULL::VARCHAR AS note, (quantity * unit_price::DECIMAL(28,2))::DECIMAL(21,2) AS line_amount
FROM shop_order_items"""


def maintain_derived_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a trigger-maintained `line_amount`, then merge line changes and load staged lines that omit the column.

    Return one row per line with its stored amount and its `last_write`: backfill, change or load.
    """
    data = ShopData(spark, data_dir)
    database = data.working_copy("products", "orders", "order_items")
    amount_column = NewColumn(
        "line_amount", "decimal(21,2)", trigger="quantity * unit_price"
    )
    migrations.add_columns(database, "order_items", [amount_column], AS_OF)
    apply_line_changes(database, data["line_changes"], AS_OF)
    is_loaded = col(ORDER_ITEMS.key) > database.value(last_issued(ORDER_ITEMS.key))
    load_staged(database, data["staged_rows"], [ORDER_ITEMS], AS_OF)
    changed = latest_change_per_line(data["line_changes"]).select(
        ORDER_ITEMS.key, lit("change").alias("last_write")
    )
    lines = (
        database.read("order_items")
        .drop("created_at")
        .join(changed, ORDER_ITEMS.key, "left")
    )
    return lines.withColumn(
        "last_write", coalesce(when(is_loaded, "load"), "last_write", lit("backfill"))
    )


MAINTAIN_DERIVED_COLUMN_SQL = f"""
WITH {sql.final_lines()}, {sql.TYPED_LINES},
issued AS (SELECT order_item_id FROM shop_order_items UNION ALL SELECT order_item_id FROM changes),
written AS (
    SELECT *, if(order_item_id IN (SELECT order_item_id FROM changes), 'change', 'backfill') AS last_write
    FROM final_lines
    UNION ALL
    SELECT (SELECT coalesce(max(order_item_id), 0) FROM issued) + row_number() OVER (ORDER BY staged_id),
           order_id, product_id, quantity, unit_price, 'load'
    FROM typed_lines WHERE {LOADABLE_LINE_PREDICATE})
SELECT {sql.LINE_COLUMNS}, (quantity * unit_price::DECIMAL(28,2))::DECIMAL(21,2) AS line_amount, last_write
FROM written"""


def row_hooks(
    spark: SparkSession, data_dir: str, hooks: Sequence[Hook] | None = None
) -> DataFrame:
    """Rewrite users with row hooks. The defaults uppercase `username`, set `updated_at` and fill null `created_at`."""
    if hooks is None:
        hooks = [
            ("username", unicode_upper(col("username"))),
            ("updated_at", moment(AS_OF, TimestampType())),
            ("created_at", coalesce("created_at", "updated_at")),
        ]
    database = ShopData(spark, data_dir).working_copy("users")
    migrations.rewrite_rows(database, "users", hooks, AS_OF)
    return database.read("users").drop("password_hash", "profile")


ROW_HOOKS_SQL = """
SELECT user_id, upper(username) AS username, email, coalesce(created_at, stamp) AS created_at, stamp AS updated_at
FROM (SELECT *, TIMESTAMPTZ '2024-01-15 00:00:00+00' AS stamp FROM app_users)"""


def migrate_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert profiles from raw text to validated JSON, and return a summary of each user's profile."""
    database = ShopData(spark, data_dir).working_copy("users")
    migrations.convert_profiles(database)
    invalid = database.read(REJECTED_PROFILES).select(
        "user_id", lit("invalid").alias("rejected_as")
    )
    summaries = describe_json(database.read("users"), col("profile"), "locale").join(
        invalid, "user_id", "left"
    )
    profile_type = coalesce("json_type", "rejected_as", lit("missing"))
    return summaries.select(
        "user_id", profile_type.alias("profile_type"), "member_count", "locale"
    )


def narrow_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate users to the compact schema, which has a lower username length limit and a non-null `created_at`."""
    validated = migrations.build_compact_users(
        ShopData(spark, data_dir).working_copy("users"), AS_OF
    )
    columns = [
        when(col("rule").isNull(), col(name)).alias(name)
        for name in ("username", "email", "created_at")
    ]
    return validated.select(
        "user_id", coalesce("rule", lit("migrated")).alias("outcome"), *columns
    )


NARROW_USERS_TABLE_SQL = f"""
WITH checked AS (
    SELECT *, CASE WHEN created_at IS NULL THEN 'not_null'
                   WHEN {sql.exceeds_max_length("username", 100)} THEN 'length' END AS rule
    FROM app_users),
migrated AS (
    SELECT * FROM checked WHERE rule IS NULL QUALIFY user_id = min(user_id) OVER (PARTITION BY left(username, 100)))
SELECT user_id, coalesce(c.rule, if(m.user_id IS NULL, 'unique', 'migrated')) AS outcome,
       left(m.username, 100) AS username, m.email, m.created_at AT TIME ZONE 'UTC' AS created_at
FROM checked c LEFT JOIN migrated m USING (user_id)"""


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers whose emails differ only in case, accents or trailing spaces. Return the reassigned orders."""
    database = ShopData(spark, data_dir).working_copy("customers", "orders")
    reassigned_orders = migrations.merge_customers(database, AS_OF)
    return reassigned_orders.select(
        "order_id", "old_customer_id", "customer_id", "updated_at"
    )


MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH {_DEDUPLICATED_CUSTOMERS}
SELECT order_id, o.customer_id AS old_customer_id, kept_customer_id AS customer_id, {sql.NOW} AS updated_at
FROM shop_orders o JOIN kept USING (customer_id) WHERE o.customer_id <> kept_customer_id"""


def port_database_to_mysql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port tables to MySQL's email collation and second precision. Return one row per ported or quarantined customer."""
    database = ShopData(spark, data_dir).working_copy(
        "customers", "products", "orders", "order_items"
    )
    migrations.port_to_dialect(database, MYSQL)
    quarantined = database.read(migrations.DUPLICATE_CUSTOMERS)
    for table, count_column in (
        ("orders", "orders_held"),
        ("order_items", "lines_held"),
    ):
        counts = (
            database.read(quarantine_table_name(table))
            .groupBy("held_with")
            .count()
            .toDF("customer_id", count_column)
        )
        quarantined = quarantined.join(counts, "customer_id", "left")
    return union_all(
        [database.read("customers"), quarantined], fill_missing=True
    ).select(
        "customer_id",
        col("kept_customer_id").isNull().alias("ported"),
        coalesce("kept_customer_id", "customer_id").alias("kept_customer_id"),
        or_zero("orders_held").alias("orders_held"),
        or_zero("lines_held").alias("lines_held"),
        "created_at",
        "updated_at",
    )


PORT_DATABASE_TO_MYSQL_SQL = f"""
WITH {_DEDUPLICATED_CUSTOMERS},
held AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, count(order_item_id) AS lines
    FROM kept JOIN shop_orders USING (customer_id) LEFT JOIN shop_order_items USING (order_id)
    WHERE customer_id <> kept_customer_id GROUP BY customer_id)
SELECT customer_id, customer_id = kept_customer_id AS ported, kept_customer_id,
       coalesce(orders, 0) AS orders_held, coalesce(lines, 0) AS lines_held,
       if(ported, date_trunc('second', k.created_at + INTERVAL 500 MILLISECOND), NULL) AS created_at,
       if(ported, date_trunc('second', k.updated_at + INTERVAL 500 MILLISECOND), NULL) AS updated_at
FROM kept k LEFT JOIN held USING (customer_id)"""


def port_users_to_mysql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port users to MySQL, where both username and email must be unique under its collation."""
    validated = migrations.port_users(
        ShopData(spark, data_dir).working_copy("users"), MYSQL, AS_OF
    )
    return validated.select("user_id", coalesce("rule", lit("ported")).alias("outcome"))
