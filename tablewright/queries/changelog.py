"""Data changelog lifecycle: validation, status, preview, deploy, restart and rollback."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tablewright.dialects import MYSQL, Dialect
from tablewright.functions.times import moment
from tablewright.operators.changelog import (
    GUARD_KEY_COLUMNS,
    validate_edits,
    count_guard_matches,
    build_edit_queues,
    evaluate_guards,
    find_ineffective_updates,
)
from tablewright.operators.constraints import filter_valid_rows
from tablewright.operators.joins import union_all
from tablewright.operators.totals import with_line_sums
from tablewright.plans.catalog import merge_catalog
from tablewright.plans.deploy import deploy, validate
from tablewright.plans.fleet import Fleet
from tablewright.plans.loading import load_lines_with_totals, load_staged
from tablewright.plans.replay import Replay
from tablewright.plans.undo import (
    LEDGER,
    RESTORED_SCHEMA,
    UNDO_RECORD,
    VERDICTS_SCHEMA,
    Rollback,
    rollback,
)
from tablewright.queries import AS_OF
from tablewright.queries import shared_sql as sql
from tablewright.session import create_empty_df
from tablewright.shop import CUSTOMERS, LEDGER_SCHEMA, PRODUCTS, SHOP
from tablewright.sources.database import Database
from tablewright.sources.scratch import materialize, new_output_folder
from tablewright.sources.shop_data import ShopData

PRODUCTION = "postgres-prod-shop"


class _DeployInterrupted(Exception):
    pass


def _new_fleet(data: ShopData) -> Fleet:
    return Fleet(
        new_output_folder(data.spark, "fleet"), data.shop_tables(), data["ledger"]
    )


def changelog_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid edit with the first rule it violates. An empty result means the changelog is valid."""
    return validate(ShopData(spark, data_dir)["changelog"], AS_OF).faults.select(
        "edit_seq", "changeset_no", "rule"
    )


CHANGELOG_VALIDATE_SQL = f"""
WITH {sql.VALIDATED_EDITS} SELECT edit_seq, changeset_no, rule FROM checked_edits WHERE rule IS NOT NULL"""


def changelog_ineffective_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid updates that have no effect because of another edit in the changelog, for pre-deploy review."""
    return find_ineffective_updates(
        materialize(validate(ShopData(spark, data_dir)["changelog"], AS_OF).statements)
    )


CHANGELOG_INEFFECTIVE_UPDATES_SQL = f"""
WITH {sql.VALIDATED_EDITS},
sound AS (SELECT * FROM checked_edits WHERE rule IS NULL),
caused AS (
    SELECT u.edit_seq, u.changeset_no,
           first(c.edit_seq ORDER BY c.changeset_no, c.edit_seq) FILTER (c.op = 'delete') AS deleted_by,
           max(c.edit_seq) AS last_seq
    FROM sound u JOIN sound c USING (table_name, row_key)
    WHERE u.op = 'update'
      AND (c.op = 'delete' AND c.changeset_no <= u.changeset_no
           OR c.op = 'update' AND c.changeset_no = u.changeset_no AND c.column_name = u.column_name
              AND c.edit_seq > u.edit_seq)
    GROUP BY ALL)
SELECT edit_seq, changeset_no, if(deleted_by IS NULL, 'overwritten', 'row_deleted') AS reason,
       coalesce(deleted_by, last_seq) AS cause_seq
FROM caused"""


def changelog_status(
    spark: SparkSession, data_dir: str, target: str = "all"
) -> DataFrame:
    """Return each changeset's state (applied, new, altered or rerun) for all databases, a platform or one database."""
    data = ShopData(spark, data_dir)
    return _new_fleet(data).status(data["changelog"], target)


CHANGELOG_STATUS_SQL = """
WITH judged AS (
    SELECT database_id, changeset_no, run_on_change,
           (SELECT max(executed_at) FROM changeset_ledger l
            WHERE l.database_id = e.database_id AND l.changeset_no = e.changeset_no) AS ran_at,
           NOT EXISTS (SELECT 1 FROM changeset_ledger l WHERE l.database_id = e.database_id
                       AND l.changeset_no = e.changeset_no AND l.checksum = e.checksum) AS altered
    FROM (SELECT *, unnest((SELECT list(DISTINCT database_id) FROM changeset_ledger)) AS database_id
          FROM changelog_edits) e)
SELECT database_id, changeset_no,
       CASE WHEN max(ran_at) IS NULL THEN 'new' WHEN bool_or(altered AND run_on_change) THEN 'rerun'
            WHEN bool_or(altered) THEN 'altered' ELSE 'applied' END AS state,
       state IN ('new', 'rerun') AS pending, count(*) AS edit_count, max(ran_at) AS last_run
FROM judged GROUP BY database_id, changeset_no"""


def pending_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending edits for each database, ranked in changelog order."""
    edits = ShopData(spark, data_dir)["changelog"].select(
        "edit_seq", "changeset_no", "op"
    )
    return build_edit_queues(edits, changelog_status(spark, data_dir))


PENDING_EDITS_SQL = f"""
SELECT database_id, edit_seq, changeset_no, op,
       row_number() OVER (PARTITION BY database_id ORDER BY changeset_no, edit_seq) AS queue_rank
FROM ({CHANGELOG_STATUS_SQL}) JOIN changelog_edits USING (changeset_no) WHERE pending"""


def count_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid guard against the existing rows to show which changesets would be skipped."""
    data = ShopData(spark, data_dir)
    guards = filter_valid_rows(
        validate_edits(data["changelog"].filter(col("op") == "guard"), SHOP, AS_OF)
    )
    guards = materialize(guards.select("edit_seq", "changeset_no", *GUARD_KEY_COLUMNS))
    return evaluate_guards(
        materialize(count_guard_matches(guards, data.shop_tables(), SHOP))
    )


COUNT_PRECONDITIONS_SQL = f"""
WITH {sql.VALIDATED_EDITS},
cells(column_name, value) AS (
    SELECT unnest(['first_name', 'last_name', 'phone']),
           unnest([first_name, last_name, phone]) FROM shop_customers
    UNION ALL SELECT 'status', status FROM shop_orders
    UNION ALL SELECT unnest(['product_name', 'description', 'price', 'is_active']),
                     unnest([product_name, description, price::VARCHAR, is_active::VARCHAR]) FROM shop_products)
SELECT *, 0::BIGINT AS expected, actual = 0 AS passed,
       max(actual) OVER (PARTITION BY changeset_no) > 0 AS changeset_skipped
FROM (SELECT edit_seq, changeset_no,
             (SELECT count(*) FROM cells c WHERE c.column_name = g.column_name AND c.value = g.value) AS actual
      FROM checked_edits g WHERE op = 'guard' AND rule IS NULL)"""


def changelog_preview(
    spark: SparkSession, data_dir: str, database_id: str = PRODUCTION
) -> DataFrame:
    """Dry-run a deploy (test mode), returning the rows it would delete and the cells it would change."""
    data = ShopData(spark, data_dir)
    return (
        _new_fleet(data)
        .run(validate(data["changelog"], AS_OF), "test", target=database_id)
        .reports[database_id]
    )


def changelog_deploy(
    spark: SparkSession, data_dir: str, database_id: str = PRODUCTION
) -> DataFrame:
    """Deploy a database's pending changesets in order, subject to their guards. Return one row per changeset."""
    data = ShopData(spark, data_dir)
    return (
        _new_fleet(data)
        .run(validate(data["changelog"], AS_OF), "deploy", target=database_id)
        .reports[database_id]
    )


def changelog_deploy_resume(
    spark: SparkSession, data_dir: str, database_id: str = PRODUCTION
) -> DataFrame:
    """Simulate a failure before a deploy records its second changeset, then resume it and return the orders."""
    data = ShopData(spark, data_dir)
    fleet = _new_fleet(data)
    changelog = validate(data["changelog"], AS_OF).materialized()
    changeset_counter = count(1)

    def fail_on_second_changeset(changeset_no: int) -> None:
        if next(changeset_counter) == 2:
            raise _DeployInterrupted(changeset_no)

    with suppress(_DeployInterrupted):
        deploy(
            fleet.create(database_id),
            database_id,
            changelog,
            before_recording=fail_on_second_changeset,
        )
    reopened = fleet.create(database_id)
    deploy(reopened, database_id, changelog)
    return reopened.read("orders")


def changelog_deploy_all_databases(
    spark: SparkSession, data_dir: str, target: str = "all"
) -> DataFrame:
    """Deploy each database's pending changesets, then count total rows and rows updated at `AS_OF` per table."""
    data = ShopData(spark, data_dir)
    fleet = _new_fleet(data)
    counts = [
        create_empty_df(
            spark,
            "database_id string, table_name string, row_count bigint, stamped_count bigint",
        )
    ]
    for database_id in fleet.run(
        validate(data["changelog"], AS_OF), "deploy", target=target
    ).reports:
        database = fleet.database(database_id)
        for spec in SHOP:
            is_updated = (
                col("updated_at") == moment(AS_OF) if spec.stamped else lit(False)
            )
            df = database.read(spec.name)
            counts.append(
                df.select(
                    lit(database_id), lit(spec.name), F.count("*"), count_if(is_updated)
                )
            )
    return union_all(df.toDF(*counts[0].columns) for df in counts)


def changelog_rollback_last(
    spark: SparkSession, data_dir: str, database_id: str = PRODUCTION
) -> DataFrame:
    """Deploy, then roll back the last changeset, including its cascading deletes. Return one row per restored row."""
    data = ShopData(spark, data_dir)
    fleet = _new_fleet(data)
    fleet.run(validate(data["changelog"], AS_OF), "deploy", target=database_id)
    database = fleet.database(database_id)
    return (
        rollback(database)
        if database.value(UNDO_RECORD)
        else create_empty_df(spark, RESTORED_SCHEMA)
    )


def _deploy_latest_changeset(data: ShopData) -> Database:
    """Return a copy of the shop database with only the highest-numbered changeset deployed, ignoring its guards."""
    database = data.working_copy(*(spec.name for spec in SHOP))
    edits = data["changelog"]
    database.publish(replace={LEDGER: create_empty_df(data.spark, LEDGER_SCHEMA)})
    latest_edits = edits.filter(
        col("changeset_no") == edits.agg(F.max("changeset_no")).first()[0]
    )
    changelog = validate(latest_edits, AS_OF)
    deploy(
        database,
        PRODUCTION,
        replace(changelog, guards=changelog.guards.filter("false")).materialized(),
    )
    return database


def changelog_rollback_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a rollback of the latest changeset after subsequent customer and catalog loads.

    Return one row per deleted row and per changed cell, with a `verdict` that identifies any write conflict.
    """
    data = ShopData(spark, data_dir)
    database = _deploy_latest_changeset(data)
    load_staged(database, data["staged_rows"], [CUSTOMERS], AS_OF)
    merge_catalog(database, data.staged(PRODUCTS), AS_OF)
    return (
        Rollback(database).verdicts()
        if database.value(UNDO_RECORD)
        else create_empty_df(spark, VERDICTS_SCHEMA)
    )


_LATEST_CHANGESET_CTES = f"""{sql.VALIDATED_EDITS},
latest AS (
    SELECT * FROM checked_edits WHERE rule IS NULL AND changeset_no = (SELECT max(changeset_no) FROM changelog_edits)),
asked AS (SELECT table_name, row_key FROM latest WHERE op = 'delete'),
gone_customers AS (FROM shop_customers WHERE ('customers', customer_id) IN (FROM asked)),
gone_orders AS (
    FROM shop_orders
    WHERE ('orders', order_id) IN (FROM asked) OR customer_id IN (SELECT customer_id FROM gone_customers)),
lines_left AS (FROM shop_order_items ANTI JOIN gone_orders USING (order_id)),
gone_products AS (
    FROM shop_products ANTI JOIN lines_left USING (product_id) WHERE ('products', product_id) IN (FROM asked))"""

_PRODUCT_CELLS = """unnest(['product_name', 'description', 'price', 'is_active']),
           unnest([product_name, description, price::VARCHAR, is_active::VARCHAR])"""

CHANGELOG_ROLLBACK_CONFLICTS_SQL = f"""
WITH {_LATEST_CHANGESET_CTES}, {sql.TYPED_CUSTOMERS}, {sql.TYPED_PRODUCTS},
new_emails AS (
    SELECT email FROM typed_customers WHERE rule IS NULL
    EXCEPT SELECT email FROM shop_customers ANTI JOIN gone_customers USING (customer_id)),
catalog AS (
    SELECT DISTINCT ON (product_id) * FROM typed_products WHERE rule IS NULL ORDER BY product_id, staged_id DESC),
later(table_name, row_key, column_name, later_value) AS (SELECT 'products', product_id, {_PRODUCT_CELLS} FROM catalog),
stored(table_name, row_key, column_name, stored_value) AS (
    SELECT 'customers', customer_id, unnest(['first_name', 'last_name', 'phone']),
           unnest([first_name, last_name, phone])
    FROM shop_customers ANTI JOIN gone_customers USING (customer_id)
    UNION ALL SELECT 'orders', order_id, 'status', status FROM shop_orders ANTI JOIN gone_orders USING (order_id)
    UNION ALL SELECT 'products', product_id, {_PRODUCT_CELLS}
    FROM shop_products ANTI JOIN gone_products USING (product_id)),
deployed AS (
    SELECT table_name, row_key, column_name, last(value ORDER BY edit_seq) AS value
    FROM latest WHERE op = 'update' GROUP BY ALL)
SELECT table_name, row_key, column_name,
       if(later.row_key IS NOT NULL AND later_value IS DISTINCT FROM value
          AND later_value IS DISTINCT FROM stored_value, 'overwritten', 'clear') AS verdict
FROM deployed JOIN stored USING (table_name, row_key, column_name)
LEFT JOIN later USING (table_name, row_key, column_name) WHERE value IS DISTINCT FROM stored_value
UNION ALL SELECT 'customers', customer_id, '*', if(email IN (FROM new_emails), 'email_taken', 'clear')
          FROM gone_customers
UNION ALL SELECT 'products', product_id, '*', if(product_id IN (SELECT product_id FROM catalog), 'key_taken', 'clear')
          FROM gone_products
UNION ALL SELECT 'orders', order_id, '*', 'clear' FROM gone_orders
UNION ALL SELECT 'order_items', order_item_id, '*', 'clear'
          FROM shop_order_items SEMI JOIN gone_orders USING (order_id)"""


def changelog_rollback_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest changeset after loading the next day's order lines, preserving that load's writes.

    Return one row per order after the rollback, with the `line_count` and `line_sum` of its lines.
    """
    data = ShopData(spark, data_dir)
    next_day = AS_OF + timedelta(days=1)
    database = _deploy_latest_changeset(data)
    load_lines_with_totals(database, data["staged_rows"], next_day)
    if database.value(UNDO_RECORD):
        rollback(database, now=next_day)
    orders = with_line_sums(database.read("orders"), database.read("order_items"))
    return orders.withColumnRenamed("computed_total", "line_sum")


CHANGELOG_ROLLBACK_IN_USE_SQL = f"""
WITH {_LATEST_CHANGESET_CTES}, {sql.TYPED_LINES},
loaded AS (
    FROM typed_lines SEMI JOIN shop_orders USING (order_id) SEMI JOIN shop_products USING (product_id)
    ANTI JOIN gone_orders USING (order_id) ANTI JOIN gone_products USING (product_id) WHERE rule IS NULL),
sums AS (
    SELECT order_id, count(*) AS lines, sum(quantity * unit_price::DECIMAL(28,2)) AS amount,
           if(count(staged_id) > 0, try_cast(amount AS DECIMAL(12,2)), NULL) AS total
    FROM (FROM shop_order_items UNION ALL BY NAME FROM loaded) GROUP BY order_id)
SELECT o.* REPLACE (coalesce(total, total_amount) AS total_amount,
                    if(total IS NULL, updated_at, {sql.NOW} + INTERVAL 1 DAY) AS updated_at),
       coalesce(lines, 0) AS line_count, coalesce(amount, 0) AS line_sum
FROM shop_orders o LEFT JOIN sums USING (order_id)"""


def replay_all_statements(
    spark: SparkSession, data_dir: str, dialect: Dialect = MYSQL
) -> DataFrame:
    """Replay all four feeds statement by statement under one dialect's constraints, cascades and triggers.

    Return the union of the resulting tables. Each row is identified by `table_name` and `row_key`, and
    columns that belong to other tables are null.
    """
    data = ShopData(spark, data_dir)
    database = data.working_copy()
    feeds = [
        data[name]
        for name in ("staged_rows", "changelog", "line_changes", "stock_changes")
    ]
    Replay(database, data.shop_tables(), *feeds, now=AS_OF, dialect=dialect).run()
    tables = [
        database.read(spec.name).select(
            lit(spec.name).alias("table_name"), col(spec.key).alias("row_key"), "*"
        )
        for spec in SHOP
    ]
    return union_all(tables, fill_missing=True)
