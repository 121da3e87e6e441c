"""Changesets that create tables, add columns and build indexes, recorded in the ledger like data changesets.

All of them can be rolled back with `plans.undo.rollback`.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.operators.changelog import changeset_status
from tablewright.operators.indexes import Index
from tablewright.plans.deploy import changeset_partition, ledger_entries
from tablewright.plans.indexing import index_declaration_values
from tablewright.plans.migrations import NewColumn, plan_add_columns
from tablewright.plans.undo import LEDGER, build_undo_record
from tablewright.schema import TableSpec
from tablewright.session import (
    imap_concurrently,
    collect_bounded,
    create_literal_df,
    create_empty_df,
)
from tablewright.shop import LEDGER_SCHEMA
from tablewright.sources.database import Database


class ChangesetEffect(NamedTuple):
    """The `tables` that a changeset writes in full, the database `values` it sets, and the columns it adds."""

    tables: dict[str, DataFrame]
    values: dict[str, Any]
    added_columns: dict[str, list[str]] | None = None


@dataclass(frozen=True)
class Changeset(ABC):
    """A schema change that runs once per database. Objects that already exist are left unchanged."""

    changeset_no: int

    @property
    @abstractmethod
    def wording(self) -> str:
        """A complete text description of the changeset."""

    @abstractmethod
    def effect(self, database: Database, now: datetime) -> ChangesetEffect:
        """Compute the changeset's effect without writing anything."""

    @property
    def checksum(self) -> str:
        return hashlib.sha256(self.wording.encode()).hexdigest()[:32]

    def status(self, database: Database, database_id: str) -> DataFrame:
        return SchemaChangelog([self]).status(database, database_id)

    def is_pending(self, database: Database, database_id: str) -> bool:
        return bool(SchemaChangelog([self]).pending(database, database_id))

    def deploy(self, database: Database, database_id: str, now: datetime) -> bool:
        """Deploy only this changeset, and return whether it was pending."""
        return bool(SchemaChangelog([self]).deploy(database, database_id, now))


@dataclass(frozen=True)
class CreateTable(Changeset):
    """Creates an empty table with the declared columns."""

    spec: TableSpec

    @property
    def wording(self) -> str:
        return f"create table {self.spec.name} ({self.spec.schema.simpleString()})"

    def effect(self, database: Database, now: datetime) -> ChangesetEffect:
        name = self.spec.name
        return ChangesetEffect(
            (
                {}
                if name in database
                else {name: create_empty_df(database.spark, self.spec.schema)}
            ),
            {},
        )


@dataclass(frozen=True)
class CreateIndex(Changeset):
    """Builds an index that is maintained on every later write. The table stays readable during the build."""

    index: Index

    @property
    def wording(self) -> str:
        return f"create {self.index}"

    def effect(self, database: Database, now: datetime) -> ChangesetEffect:
        index = self.index
        if index.name in database:
            return ChangesetEffect({}, {})
        return ChangesetEffect(
            {index.name: index.entries(database.read(index.table))},
            index_declaration_values(database, index),
        )


@dataclass(frozen=True)
class SchemaChangeset(Changeset):
    """Adds `columns` to a table, backfills them, and installs their triggers."""

    table: str
    columns: Sequence[NewColumn]

    @property
    def wording(self) -> str:
        return repr((self.table, list(self.columns)))

    def effect(self, database: Database, now: datetime) -> ChangesetEffect:
        plan = plan_add_columns(database, self.table, self.columns, now)
        return ChangesetEffect(
            {self.table: plan.rows} if plan.added else {},
            plan.values,
            {self.table: plan.added},
        )

    def preview(self, database: Database, database_id: str, now: datetime) -> DataFrame:
        """Return the table as it would be after a deploy at `now`."""
        columns = self.columns if self.is_pending(database, database_id) else []
        return plan_add_columns(database, self.table, columns, now).rows


class SchemaChangelog:
    """Changesets in execution order. The database and its ledger need not exist yet."""

    def __init__(self, changesets: Sequence[Changeset]):
        if len({changeset.changeset_no for changeset in changesets}) < len(changesets):
            raise ValueError("two changesets have the same number")
        self.changesets = list(changesets)

    def status(self, database: Database, database_id: str) -> DataFrame:
        """Return one status row per changeset, in the format that `changeset_status` uses for data changesets."""
        return changeset_status(
            self._as_edits(database), read_ledger(database), [database_id]
        )

    def pending(self, database: Database, database_id: str) -> list[Changeset]:
        pending_rows = collect_bounded(
            self.status(database, database_id).filter("pending").select("changeset_no"),
            "changesets",
        )
        return [
            changeset
            for changeset in self.changesets
            if (changeset.changeset_no,) in pending_rows
        ]

    def preview(self, database: Database, database_id: str) -> dict[int, str]:
        """Return the description of each pending changeset in execution order, without applying any."""
        return {
            changeset.changeset_no: changeset.wording
            for changeset in self.pending(database, database_id)
        }

    def deploy(self, database: Database, database_id: str, now: datetime) -> list[int]:
        """Run the pending changesets, and return their numbers.

        Each is published atomically with its ledger entry and undo record, so an interrupted deploy is
        completed by the next one.
        """
        pending = self.pending(database, database_id)
        if not pending:
            return []
        exec_types = {changeset.changeset_no: "EXECUTED" for changeset in pending}
        entries = ledger_entries(
            self._as_edits(database),
            read_ledger(database),
            database_id,
            exec_types,
            now,
        )
        ledger = database.write(
            LEDGER, entries.withColumn("changeset", col("changeset_no")), "changeset"
        )
        for group in _independent_groups(pending):
            tables = [changeset.effect(database, now).tables for changeset in group]
            for changeset, written in zip(
                group, imap_concurrently(database.spark, database.write_all, tables)
            ):
                # Recompute: an earlier changeset in the group may have set the same values or created the same object.
                effect, changeset_no = (
                    changeset.effect(database, now),
                    changeset.changeset_no,
                )
                entry = changeset_partition(ledger.only(entries.columns), changeset_no)
                created = [name for name in effect.tables if name not in database]
                undo_record = build_undo_record(
                    database,
                    changeset_no,
                    entry,
                    added_columns=effect.added_columns,
                    created=created,
                )
                replacements = {name: written[name] for name in effect.tables}
                database.publish(
                    replace=replacements,
                    append={LEDGER: entry},
                    values=effect.values | undo_record,
                )
        return list(exec_types)

    def _as_edits(self, database: Database) -> DataFrame:
        edits = [
            (changeset.changeset_no, changeset.checksum, False)
            for changeset in self.changesets
        ]
        return create_literal_df(
            database.spark,
            "changeset_no bigint, checksum string, run_on_change boolean",
            edits,
        )


def read_ledger(database: Database) -> DataFrame:
    return (
        database.read(LEDGER)
        if LEDGER in database
        else create_empty_df(database.spark, LEDGER_SCHEMA)
    )


def _independent_groups(changesets: Sequence[Changeset]) -> Iterator[list[Changeset]]:
    """Group consecutive table creations, or consecutive index builds, so they can be written concurrently.

    Changesets that add columns run one at a time, because a new column may depend on an earlier one.
    """
    for changeset_type, group in groupby(changesets, type):
        yield from (
            [list(group)]
            if changeset_type in (CreateTable, CreateIndex)
            else ([changeset] for changeset in group)
        )
