"""Save changes as diffs of old and new values, then apply or revert them.

Applying and reverting a diff are both idempotent, and their cost scales with the size of the diff rather than
the table. `Database.compact` rewrites the resulting table in full.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tablewright.operators.diffs import invert
from tablewright.plans.triggers import fire_triggers_on_diff, triggers_value_name
from tablewright.sources.database import Database


def save_diff(database: Database, name: str, diff: DataFrame) -> None:
    """Save a diff as the table `name` for review. No other table is modified."""
    database.publish(replace={name: diff})


def apply_saved_diff(
    database: Database, name: str, table: str, now: datetime | None = None
) -> None:
    """Apply a saved diff to a table. If the table has no triggers, the saved files are reused without a rewrite."""
    if database.value(triggers_value_name(table)):
        _patch(database, table, database.read(name), now)
    else:
        database.publish(patch={table: database.folder(name)})


def revert_saved_diff(
    database: Database, name: str, table: str, now: datetime | None = None
) -> None:
    _patch(database, table, invert(database.read(name)), now)


def _patch(
    database: Database, table: str, diff: DataFrame, now: datetime | None
) -> None:
    database.publish(
        patch={
            table: fire_triggers_on_diff(
                database, table, diff, now or datetime.now(timezone.utc)
            )
        }
    )
