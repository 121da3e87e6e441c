"""Validate, preview and deploy a data changelog for one database."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit

from tablewright.functions.logic import or_zero
from tablewright.functions.times import moment
from tablewright.operators.changelog import (
    GUARD_KEY_COLUMNS,
    changeset_status,
    validate_edits,
)
from tablewright.operators.changesets import changeset_counts, changeset_diffs
from tablewright.operators.constraints import faulty, filter_valid_rows
from tablewright.operators.diffs import changed_cells, squash_diffs
from tablewright.operators.guards import find_failing_changesets
from tablewright.operators.joins import union_all
from tablewright.operators.ordered import SlicedWindow
from tablewright.plans.numbering import last_keys
from tablewright.plans.triggers import fire_triggers_on_diff
from tablewright.plans.undo import LEDGER, dangling_references, build_undo_record
from tablewright.plans.violations import REJECTED_EDITS
from tablewright.schema import Tables, TableSpec
from tablewright.session import (
    collect_bounded,
    create_empty_df,
    map_concurrently,
    run_concurrently,
)
from tablewright.shop import SHOP
from tablewright.sources.database import Database
from tablewright.sources.files import ParquetFolder
from tablewright.sources.scratch import ScratchSpace

_REPORT_SCHEMA = "changeset_no bigint, exec_type string, rows_updated bigint, rows_deleted bigint, deletes_refused bigint"


@dataclass(frozen=True)
class Changelog:
    """A changelog's `edits`, split into invalid edits (`faults`), valid `statements` and distinct valid `guards`."""

    edits: DataFrame
    faults: DataFrame
    statements: DataFrame
    guards: DataFrame
    specs: Sequence[TableSpec]
    now: datetime

    @property
    def passed(self) -> bool:
        return self.faults.isEmpty()

    def materialized(self) -> Changelog:
        """Return a copy with the validation results materialized, for reuse across steps and databases."""
        spark = self.edits.sparkSession
        materialized_dfs = map_concurrently(
            spark, ScratchSpace(spark).keep, [self.faults, self.statements, self.guards]
        )
        return replace(
            self, **dict(zip(("faults", "statements", "guards"), materialized_dfs))
        )


def validate(
    edits: DataFrame, now: datetime, specs: Sequence[TableSpec] = SHOP
) -> Changelog:
    """Validate a changelog against the table specs. No database is needed."""
    validated = validate_edits(edits, specs, now)
    valid_edits = filter_valid_rows(validated)
    is_guard = col("op") == "guard"
    return Changelog(
        edits=edits,
        faults=faulty(validated).select(*edits.columns, "rule"),
        statements=valid_edits.filter(~is_guard).select(
            "edit_seq",
            "changeset_no",
            "op",
            "row_key",
            *GUARD_KEY_COLUMNS,
            "new_updated_at",
        ),
        guards=valid_edits.filter(is_guard)
        .select("changeset_no", *GUARD_KEY_COLUMNS)
        .distinct(),
        specs=specs,
        now=now,
    )


def pending_changesets(
    changelog: Changelog, ledger: DataFrame, database_id: str
) -> dict[int, str]:
    """Return the state, 'new' or 'rerun', of each pending changeset, in execution order."""
    pending = changeset_status(changelog.edits, ledger, [database_id]).filter("pending")
    return dict(
        sorted(
            collect_bounded(
                pending.select("changeset_no", "state"), "pending changesets"
            )
        )
    )


def preview(
    tables: Tables, ledger: DataFrame, database_id: str, changelog: Changelog
) -> DataFrame:
    """Return the net changes a deploy would make, one row per deleted row or changed cell.

    Audit timestamps are excluded.
    """
    pending = pending_changesets(changelog, ledger, database_id)
    runnable = pending.keys() - _find_skipped_changesets(tables, changelog, pending)
    diffs = _diffs(tables, changelog, runnable, ScratchSpace(ledger.sparkSession))
    return union_all(
        changed_cells(
            squash_diffs(diffs[spec.name], spec.key, "changeset_no"),
            spec.key,
            [field.name for field in spec.editable],
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec in changelog.specs
    )


def deploy(
    database: Database,
    database_id: str,
    changelog: Changelog,
    before_recording: Callable[[int], None] = lambda changeset_no: None,
) -> DataFrame:
    """Run the pending changesets in order, and return each one's `exec_type` and row counts.

    Invalid edits are quarantined first, even if nothing is pending. Each changeset's rows, ledger entries and
    undo record are then committed atomically, so an interrupted deploy can be resumed by running it again.
    `before_recording` is called just before each commit, after the changeset's data has been written.
    """
    spark = database.spark
    ledger = database.read(LEDGER)
    specs = changelog.specs
    now = changelog.now
    rejected_edits = database.unrecorded(REJECTED_EDITS, changelog.faults, "edit_seq")
    pending = pending_changesets(changelog, ledger, database_id)
    if not pending:
        if not rejected_edits.isEmpty():
            database.publish(append={REJECTED_EDITS: rejected_edits})
        return create_empty_df(spark, _REPORT_SCHEMA)

    tables = database.read_all(spec.name for spec in specs)
    skipped, _ = run_concurrently(
        spark,
        lambda: _find_skipped_changesets(tables, changelog, pending),
        lambda: database.publish(
            append={REJECTED_EDITS: rejected_edits}, values=last_keys(database, specs)
        ),
    )
    exec_types = {
        number: "RERAN" if state == "rerun" else "EXECUTED"
        for number, state in pending.items()
    }
    exec_types |= dict.fromkeys(skipped, "MARK_RAN")

    def write_partitioned(dfs: Tables) -> dict[str, ParquetFolder]:
        by_changeset = {
            name: rows.withColumn("changeset", col("changeset_no"))
            for name, rows in dfs.items()
        }
        return database.write_all(by_changeset, partition_by="changeset")

    def write_diffs() -> dict[str, ParquetFolder]:
        with ScratchSpace(spark) as scratch:
            planned_diffs = _diffs(tables, changelog, pending.keys() - skipped, scratch)
            is_updated = col("updated")
            return write_partitioned(
                {
                    name: fire_triggers_on_diff(
                        database, name, planned_diffs[name], now, is_updated
                    )
                    for name in planned_diffs
                }
            )

    def write_ledger_entries() -> ParquetFolder:
        return write_partitioned(
            {
                LEDGER: ledger_entries(
                    changelog.edits, ledger, database_id, exec_types, now
                )
            }
        )[LEDGER]

    diffs, entries = run_concurrently(spark, write_diffs, write_ledger_entries)
    changes = {name: diff.read(spark) for name, diff in diffs.items()}
    dangling_refs = database.write(
        "dangling_references", dangling_references(tables, specs, changes)
    )

    for changeset_no in pending:
        patches = {
            name: changeset_partition(diff, changeset_no)
            for name, diff in diffs.items()
        }
        patches = {
            name: patch
            for name, patch in patches.items()
            if database.files.exists(patch.path)
        }
        undo_record = build_undo_record(
            database,
            changeset_no,
            changeset_partition(entries, changeset_no),
            patches,
            dangling_refs,
        )
        before_recording(changeset_no)
        database.publish(
            patch=patches,
            append={LEDGER: changeset_partition(entries, changeset_no)},
            values=undo_record,
        )

    executions = entries.read(spark).select("changeset_no", "exec_type").distinct()
    return executions.join(changeset_counts(changes), "changeset_no", "left").fillna(0)


def ledger_entries(
    edits: DataFrame,
    ledger: DataFrame,
    database_id: str,
    exec_types: Mapping[int, str],
    now: datetime,
) -> DataFrame:
    """Build a new ledger row for each distinct checksum of the given changesets.

    `exec_types` maps each changeset number to its `exec_type`, in execution order.
    """
    changeset_no = col("changeset_no")
    last_id = or_zero(ledger.agg(F.max("ledger_id")).scalar())
    checksums = (
        _filter_by_changesets(edits, exec_types)
        .select(changeset_no, "checksum")
        .distinct()
    )
    # Ids follow execution order. Additional checksums are numbered after the first checksum of every changeset.
    checksums = SlicedWindow(
        checksums, ["checksum"], within=["changeset_no"]
    ).running_sum(checksums, lit(1), "wording_no")
    run_no = array_position(lit(list(exec_types)), changeset_no).cast("int")
    return checksums.select(
        (last_id + (col("wording_no") - 1) * len(exec_types) + run_no).alias(
            "ledger_id"
        ),
        lit(database_id).alias("database_id"),
        changeset_no,
        "checksum",
        element_at(lit(list(exec_types.values())), run_no).alias("exec_type"),
        moment(now).alias("executed_at"),
    )


def _filter_by_changesets(rows: DataFrame, changesets: Collection[int]) -> DataFrame:
    return rows.filter(col("changeset_no").isin(list(changesets)))


def _find_skipped_changesets(
    tables: Tables, changelog: Changelog, pending: Collection[int]
) -> set[int]:
    guards, statements = (
        _filter_by_changesets(rows, pending)
        for rows in (changelog.guards, changelog.statements)
    )
    return find_failing_changesets(tables, changelog.specs, guards, statements)


def _diffs(
    tables: Tables,
    changelog: Changelog,
    changesets: Collection[int],
    scratch: ScratchSpace,
) -> Tables:
    statements = _filter_by_changesets(changelog.statements, changesets)
    return changeset_diffs(tables, changelog.specs, statements, changelog.now, scratch)


def changeset_partition(folder: ParquetFolder, changeset_no: int) -> ParquetFolder:
    """Return one changeset's partition of a folder that is partitioned by `changeset`."""
    return ParquetFolder(f"{folder.path}/changeset={changeset_no}", folder.schema)
