"""Migrations that change a table's schema or constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tablewright.dialects import MYSQL, Dialect
from tablewright.functions.json_values import UNCHECKED_TEXT_SETTINGS, parse_json_column
from tablewright.functions.times import moment, to_utc_ntz
from tablewright.operators.cascades import REMOVED_AT, mark_removals
from tablewright.operators.constraints import conform_to_spec, faulty, filter_valid_rows
from tablewright.operators.duplicates import find_duplicate_edges
from tablewright.operators.inserts import unique_comparison_key, validate_inserts
from tablewright.operators.joins import lookup_join
from tablewright.operators.mutations import Hook, apply_hooks, apply_timestamp_precision
from tablewright.plans.numbering import last_keys
from tablewright.plans.triggers import (
    apply_triggers,
    fire_triggers,
    triggers_value_name,
)
from tablewright.plans.violations import (
    REJECTED_PROFILES,
    REJECTED_USERS,
    quarantine_table_name,
)
from tablewright.session import clone_session
from tablewright.shop import CUSTOMERS, ORDERS, SHOP, SHORT_USERS, USERS
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace, materialize

SESSIONS = "user_sessions"

# Maps each duplicate `customer_id` to the surviving `kept_customer_id` with a matching email.
DUPLICATE_CUSTOMERS = "duplicate_customers"


@dataclass(frozen=True)
class NewColumn:
    """A column to add. Existing rows get the value of `backfill`, or null.

    If a `trigger` is set (see `plans.triggers`), it populates existing rows instead and fires on all later writes.
    """

    name: str
    type: str
    backfill: Column | None = None
    trigger: str | None = None


class AddColumnsPlan(NamedTuple):
    """A table's `rows` with the `added` columns, and the database `values` that install their triggers."""

    added: list[str]
    rows: DataFrame
    values: dict[str, dict[str, str]]


def plan_add_columns(
    database: Database, table: str, columns: Sequence[NewColumn], now: datetime
) -> AddColumnsPlan:
    """Build a plan to add the columns that are missing from the table. Nothing is written."""
    df = database.read(table)
    existing_names = {name.lower() for name in df.columns}
    missing = [
        column for column in columns if column.name.lower() not in existing_names
    ]
    triggers = {
        column.name: f"CAST({column.trigger} AS {column.type})"
        for column in missing
        if column.trigger
    }
    df = apply_hooks(
        df,
        [(column.name, lit(column.backfill).cast(column.type)) for column in missing],
    )
    values = {
        triggers_value_name(table): database.value(triggers_value_name(table), {})
        | triggers
    }
    return AddColumnsPlan(
        [column.name for column in missing], apply_triggers(triggers, df, now), values
    )


def add_columns(
    database: Database,
    table: str,
    columns: Sequence[NewColumn],
    now: datetime | None = None,
) -> list[str]:
    """Add any missing columns and return their names. Use `SchemaChangeset` to also record a ledger entry."""
    plan = plan_add_columns(database, table, columns, now or datetime.now(timezone.utc))
    if plan.added:
        database.publish(replace={table: plan.rows}, values=plan.values)
    return plan.added


def rewrite_rows(
    database: Database, table: str, hooks: Sequence[Hook], now: datetime | None = None
) -> None:
    """Apply the hooks in order to every row, and overwrite the table with the result."""
    df = apply_hooks(database.read(table), hooks)
    database.publish(
        replace={
            table: fire_triggers(database, table, df, now or datetime.now(timezone.utc))
        }
    )


def convert_profiles(database: Database) -> None:
    """Parse the users' `profile` strings into JSON values. Malformed values are set to null and quarantined."""
    parsing_db = Database(
        clone_session(database.spark, UNCHECKED_TEXT_SETTINGS),
        database.root,
        database.version,
    )
    users = parsing_db.read(USERS.name)
    if dict(users.dtypes)["profile"] != "string":
        return
    parsed = parse_json_column(
        users.withColumnRenamed("profile", "profile_text"), "profile_text", "profile"
    )
    invalid_text = when(col("profile").isNull(), col("profile_text"))
    written = parsing_db.write(
        USERS.name, parsed.withColumn("profile_text", invalid_text)
    )
    database.publish(
        replace={USERS.name: written.only(users.columns)},
        append={
            REJECTED_PROFILES: written.only(["user_id", "profile_text"])
            .read(database.spark)
            .dropna()
        },
    )


def build_compact_users(database: Database, now: datetime) -> DataFrame:
    """Build the compact users table. Returns all users in that schema, with the violated `rule` on rejected rows."""
    users = database.read(USERS.name).select(SHORT_USERS.columns)
    users_ntz = users.withColumn("created_at", to_utc_ntz(col("created_at")))
    conformed = conform_to_spec(
        users_ntz, SHORT_USERS, now, keep=["user_id"], cells=False
    )
    validated = materialize(
        validate_inserts(conformed, SHORT_USERS, {}, position="user_id")
    )
    rejected = users.join(faulty(validated).select("user_id", "rule"), "user_id")
    database.publish(
        replace={
            SHORT_USERS.name: filter_valid_rows(validated),
            REJECTED_USERS: rejected,
        }
    )
    return validated


def duplicate_customers(customers: DataFrame, dialect: Dialect) -> DataFrame:
    """Map each duplicate customer to the surviving, lower-ID customer whose email compares equal in the dialect."""
    edges = find_duplicate_edges(
        customers, CUSTOMERS.key, [unique_comparison_key(CUSTOMERS["email"], dialect)]
    )
    return edges.toDF("customer_id", "kept_customer_id")


def merge_customers(
    database: Database, now: datetime, dialect: Dialect = MYSQL
) -> DataFrame:
    """Reassign the orders of duplicate customers to the surviving customer, then delete the duplicates.

    Returns the reassigned orders with their `old_customer_id`.
    """
    spark = database.spark
    customers = database.read(CUSTOMERS.name)
    orders = database.read(ORDERS.name)
    mapping = database.write(
        DUPLICATE_CUSTOMERS, duplicate_customers(customers, dialect)
    )
    is_reassigned = col("kept_customer_id").isNotNull()
    updated_orders = lookup_join(
        orders, mapping.read(spark), "customer_id"
    ).withColumns(
        {
            "old_customer_id": when(is_reassigned, col("customer_id")),
            "customer_id": coalesce("kept_customer_id", "customer_id"),
            "updated_at": when(is_reassigned, moment(now)).otherwise(col("updated_at")),
        }
    )
    updated_orders = fire_triggers(
        database, ORDERS.name, updated_orders, now, is_reassigned
    )
    deduplicated = customers.join(mapping.read(spark), "customer_id", "left_anti")
    written = database.write_all(
        {
            ORDERS.name: updated_orders.drop("kept_customer_id"),
            CUSTOMERS.name: deduplicated,
        }
    )
    database.publish(
        replace={**written, ORDERS.name: written[ORDERS.name].only(orders.columns)},
        append={DUPLICATE_CUSTOMERS: mapping},
        values=last_keys(database, [CUSTOMERS]),
    )
    return written[ORDERS.name].read(spark).filter(col("old_customer_id").isNotNull())


def port_to_dialect(database: Database, dialect: Dialect) -> None:
    """Convert the four shop tables so they are compatible with the target dialect.

    Customers whose email would be a duplicate in that dialect are quarantined with their orders and order items.
    Quarantined rows are stored unchanged, with the associated customer ID in `held_with`.
    """
    tables = database.read_all(spec.name for spec in SHOP)
    mapping = database.write(
        DUPLICATE_CUSTOMERS, duplicate_customers(tables[CUSTOMERS.name], dialect)
    )
    deletes = {
        CUSTOMERS.name: mapping.read(database.spark).withColumn(
            "step", col("customer_id")
        )
    }
    is_quarantined = col("held_with").isNotNull()
    with ScratchSpace(database.spark) as scratch:
        converted = {
            name: apply_timestamp_precision(
                df.withColumnRenamed(REMOVED_AT, "held_with"),
                dialect,
                unless=is_quarantined,
            )
            for name, df in mark_removals(tables, SHOP, deletes, scratch).items()
        }
        quarantined, ported = database.write_split(converted, is_quarantined)
    database.publish(
        replace={
            name: folder.only(tables[name].columns) for name, folder in ported.items()
        },
        append={
            quarantine_table_name(name): folder for name, folder in quarantined.items()
        }
        | {DUPLICATE_CUSTOMERS: mapping},
        values=last_keys(database, SHOP),
    )


def port_users(database: Database, dialect: Dialect, now: datetime) -> DataFrame:
    """Keep the users that the dialect accepts when inserted in ascending key order, and quarantine the rest.

    Returns each `user_id` with its `rule`. A quarantined user's name and email both remain available to other users.
    """
    users = database.read(USERS.name)
    conformed = conform_to_spec(
        users, USERS, now, keep=["user_id"], cells=False
    ).select("user_id", *USERS.unique, "rule")
    validated = validate_inserts(conformed, USERS, {}, "user_id", dialect).select(
        "user_id", "rule"
    )
    quarantined, ported = database.write_split(
        {USERS.name: users.join(validated, "user_id")}, col("rule").isNotNull()
    )
    database.publish(
        replace={USERS.name: ported[USERS.name].only(users.columns)},
        append={quarantine_table_name(USERS.name): quarantined[USERS.name]},
        values=last_keys(database, [USERS]),
    )
    return validated


def add_session_key_constraints(database: Database) -> None:
    """Make `session_id` a primary key and `user_id` a foreign key of the session table.

    Rows with a null or unknown `user_id` are quarantined. The rest are deduplicated by `session_id`, keeping the
    latest `expires_at`. A null expiry sorts earliest, and ties are broken by the highest `user_id`.
    """
    users = database.read(USERS.name).select("user_id", lit(True).alias("known"))
    sessions = database.read(SESSIONS)
    quarantined, valid = database.write_split(
        {SESSIONS: lookup_join(sessions, users, "user_id")}, col("known").isNull()
    )
    latest = F.max(struct("expires_at", "user_id")).alias("last")
    deduplicated = (
        valid[SESSIONS]
        .read(database.spark)
        .groupBy("session_id")
        .agg(latest)
        .select("session_id", "last.*")
    )
    database.publish(
        replace={SESSIONS: deduplicated.select(sessions.columns)},
        append={
            quarantine_table_name(SESSIONS): quarantined[SESSIONS].only(
                sessions.columns
            )
        },
    )
