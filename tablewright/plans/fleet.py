"""Run one changelog against many databases: status, test mode and deploy mode."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.operators.changelog import changeset_status, select_databases
from tablewright.operators.joins import union_all
from tablewright.plans.creation import create_tables
from tablewright.plans.deploy import Changelog, deploy, preview
from tablewright.plans.undo import LEDGER
from tablewright.schema import Tables
from tablewright.session import map_concurrently, run_concurrently
from tablewright.sources.database import Database
from tablewright.sources.files import ParquetFolder, encode_path_segment, unique_name

ACTIONS = ("test", "deploy", "auto")
DEPLOY_BRANCH = "main"


@dataclass(frozen=True)
class RunResult:
    """A run's `mode`, its invalid edits (`faults`), and its preview or deploy `reports` keyed by database id."""

    mode: str
    faults: DataFrame
    reports: dict[str, DataFrame]


class Fleet:
    """The databases listed in a ledger, each stored in its own folder under `root`.

    A database that has not been created yet uses `tables` and its rows of `ledger` as its initial state. Once it
    exists, only its own tables and ledger are used.
    """

    def __init__(self, root: str, tables: Tables, ledger: DataFrame):
        self.spark = ledger.sparkSession
        self.root = root
        self.tables = tables
        self.ledger = ledger

    def database(self, database_id: str) -> Database:
        return Database(
            self.spark, f"{self.root}/databases/{encode_path_segment(database_id)}"
        )

    def create(self, database_id: str) -> Database:
        """Open a database, creating any missing tables."""
        database = self.database(database_id)
        create_tables(database, self._initial_state(database_id))
        return database

    def status(self, edits: DataFrame, target: str = "all") -> DataFrame:
        """Return each changeset's state per database. `target` selects all databases, one platform or one database."""
        database_ids = select_databases(self.ledger, target)
        existing = {
            name: database
            for name in database_ids
            if LEDGER in (database := self.database(name))
        }
        ledgers = [self.ledger.filter(~col("database_id").isin(list(existing)))]
        ledgers += [database.read(LEDGER) for database in existing.values()]
        return changeset_status(edits, union_all(ledgers), database_ids)

    def run(
        self,
        changelog: Changelog,
        action: str = "auto",
        branch: str | None = None,
        target: str = "all",
    ) -> RunResult:
        """Preview ('test') or deploy the changelog on the target databases concurrently.

        'auto' deploys from the main branch and previews from any other. A preview does not modify any database;
        it is written for review, together with the invalid edits, to a new folder under `root`/previews.
        """
        if action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, not {action!r}")
        should_deploy = action == "deploy" or (
            action == "auto" and branch == DEPLOY_BRANCH
        )
        database_ids = select_databases(self.ledger, target)
        create_tasks = [
            partial(self.create, database_id)
            for database_id in database_ids
            if should_deploy
        ]
        changelog, *_ = run_concurrently(
            self.spark, changelog.materialized, *create_tasks
        )

        def run_on_database(database_id: str) -> DataFrame:
            if should_deploy:
                return deploy(self.database(database_id), database_id, changelog)
            return self._write_preview(database_id, changelog)

        reports = dict(
            zip(
                database_ids,
                map_concurrently(self.spark, run_on_database, database_ids),
            )
        )
        return RunResult(
            "deploy" if should_deploy else "test", changelog.faults, reports
        )

    def _initial_state(self, database_id: str) -> dict[str, DataFrame]:
        return {
            **self.tables,
            LEDGER: self.ledger.filter(col("database_id") == database_id),
        }

    def _write_preview(self, database_id: str, changelog: Changelog) -> DataFrame:
        database = self.database(database_id)
        state = self._initial_state(database_id)
        state |= database.read_all(name for name in state if name in database)
        changes = preview(state, state[LEDGER], database_id, changelog)
        path = f"{self.root}/previews/{unique_name(encode_path_segment(database_id))}"
        ParquetFolder.write(changelog.faults, f"{path}/faulty_edits")
        return ParquetFolder.write(changes, f"{path}/changes").read(self.spark)
