"""Process a data changelog: validate edits, find pending changesets and evaluate guards.

A changeset is a numbered group of edits. An edit updates one cell, deletes one row, or is a guard: a
precondition that no row contains a given value. A ledger records the changesets applied to each database.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tablewright.functions.cells import TextValue, first_violation
from tablewright.functions.logic import prevent_inlining, first_matching_rule
from tablewright.operators.joins import lookup_join, prefilter, union_all
from tablewright.operators.mutations import sets
from tablewright.operators.ordered import SlicedWindow
from tablewright.schema import UPDATED_AT_COLUMN, Tables, TableSpec
from tablewright.session import collect_bounded, create_empty_df

OPS = ("update", "delete", "guard")

# Join key for guards, which count the rows matching a given table, column and value.
GUARD_KEY_COLUMNS = ["table_name", "column_name", "value"]


def validate_edits(
    edits_df: DataFrame, specs: Sequence[TableSpec], now: datetime
) -> DataFrame:
    """Add each edit's `row_key`, `value` and first violated `rule`, without reading any table.

    `value` is normalized by parsing it and casting it back to a string, so equal values have equal strings.
    """
    editable_specs = [spec for spec in specs if spec.editable]
    op, table_name = col("op"), col("table_name")

    def build_cell_struct(spec: TableSpec, cell: TextValue) -> Column:
        targets_column = (table_name == spec.name) & (
            col("column_name") == cell.field.name
        )
        return when(
            targets_column,
            struct(
                cell.value.cast("string").alias("value"),
                first_violation([cell]).alias("rule"),
            ),
        )

    cells = [
        build_cell_struct(spec, TextValue(field, now, col("edit_value")))
        for spec in editable_specs
        for field in spec.editable
    ]
    key_exprs = [
        when(table_name == spec.name, col(spec.key)) for spec in editable_specs
    ]
    structural_violation = first_matching_rule(
        {
            "unknown_op": ~op.isin(*OPS),
            "unknown_table": ~table_name.isin([spec.name for spec in editable_specs]),
            "missing_key": (op != "guard") & col("row_key").isNull(),
            "unknown_column": (op != "delete") & col("_cell").isNull(),
        }
    )
    cell = prevent_inlining(when(op != "delete", coalesce(*cells)))
    return (
        edits_df.select("*", coalesce(*key_exprs).alias("row_key"), cell.alias("_cell"))
        .withColumns(
            {
                "value": col("_cell.value"),
                "rule": coalesce(structural_violation, "_cell.rule"),
            }
        )
        .drop("_cell")
    )


def filter_table_edits(edits_df: DataFrame, spec: TableSpec, *ops: str) -> DataFrame:
    return edits_df.filter((col("table_name") == spec.name) & col("op").isin(*ops))


def collapse_updates(
    updates_df: DataFrame, spec: TableSpec, updated_at_agg: Column | None = None
) -> DataFrame:
    """Collapse a table's valid updates into one row per key for `update_rows`, keeping each cell's latest edit.

    The update timestamp is the aggregate `updated_at_agg`, defaulting to `new_updated_at` of the row's latest edit.
    """
    agg_exprs = [
        (
            max_by("new_updated_at", "edit_seq")
            if updated_at_agg is None
            else updated_at_agg
        ).alias(UPDATED_AT_COLUMN)
    ]
    for field in spec.editable:
        targets_column = col("column_name") == field.name
        agg_exprs.append(
            max_by("value", when(targets_column, col("edit_seq")))
            .cast(field.type)
            .alias(field.name)
        )
        agg_exprs.append(bool_or(targets_column).alias(sets(field.name)))
    return updates_df.groupBy(col("row_key").alias(spec.key)).agg(*agg_exprs)


def find_ineffective_updates(statements_df: DataFrame) -> DataFrame:
    """Find updates that have no effect even if every changeset runs, without reading any table.

    `reason` is 'row_deleted' if the same or an earlier changeset requests the row's deletion, otherwise
    'overwritten' if the same changeset updates the cell again. `cause_seq` identifies the responsible edit.
    """
    row_key_cols = ["table_name", "row_key"]
    cell_key_cols = [*row_key_cols, "changeset_no", "column_name"]
    updates_df, deletes_df = (
        statements_df.filter(col("op") == op) for op in ("update", "delete")
    )
    latest_updates_df = updates_df.groupBy(cell_key_cols).agg(
        F.max("edit_seq").alias("last_set")
    )
    first_deletes_df = deletes_df.groupBy(row_key_cols).agg(
        F.min(struct("changeset_no", "edit_seq")).alias("deleted_by")
    )
    is_deleted = col("deleted_by.changeset_no") <= col("changeset_no")
    reason = first_matching_rule(
        {"row_deleted": is_deleted, "overwritten": col("edit_seq") < col("last_set")}
    )
    cause_seq = when(is_deleted, col("deleted_by.edit_seq")).otherwise(col("last_set"))
    return (
        lookup_join(
            lookup_join(updates_df, latest_updates_df, cell_key_cols),
            first_deletes_df,
            row_key_cols,
        )
        .select(
            "edit_seq",
            "changeset_no",
            reason.alias("reason"),
            cause_seq.alias("cause_seq"),
        )
        .filter(col("reason").isNotNull())
    )


def select_databases(ledger_df: DataFrame, target: str = "all") -> list[str]:
    """Resolve `target` to database IDs: 'all' in the ledger, those on a platform such as 'mysql', or a single ID.

    IDs are prefixed with their platform and a hyphen. An explicit ID does not have to be in the ledger yet.
    """
    if "-" in target:
        return [target]
    known_ids = sorted(
        row.database_id
        for row in collect_bounded(
            ledger_df.select("database_id").distinct(), "databases"
        )
    )
    selected_ids = [
        database_id
        for database_id in known_ids
        if target in ("all", database_id.split("-")[0])
    ]
    if not selected_ids and target != "all":
        raise LookupError(f"the ledger has no database on the platform {target!r}")
    return selected_ids


def changeset_status(
    edits_df: DataFrame, ledger_df: DataFrame, database_ids: Sequence[str]
) -> DataFrame:
    """Return each changeset's `state` and `pending` flag for each database.

    A changeset is 'new' if it never ran and 'applied' if it ran with its current checksums. Otherwise it is
    'rerun' if any modified edit sets `run_on_change`, or 'altered' if none does.
    """
    key_cols = ["database_id", "changeset_no"]
    checksums_df = (
        edits_df.groupBy("changeset_no", "checksum")
        .agg(
            count("*").alias("edit_count"),
            bool_or("run_on_change").alias("run_on_change"),
        )
        .withColumn(
            "database_id", explode(lit(list(database_ids)).cast("array<string>"))
        )
    )
    runs_df = ledger_df.select(
        *key_cols, "checksum", col("executed_at").alias("last_run")
    )
    agg_exprs = [
        F.sum("edit_count").alias("edit_count"),
        F.max("last_run").alias("last_run"),
    ]
    never_ran = col("last_run").isNull()
    changesets_df = (
        union_all([checksums_df, runs_df], fill_missing=True)
        .groupBy(*key_cols, "checksum")
        .agg(*agg_exprs, bool_or("run_on_change").alias("run_on_change"))
        .groupBy(*key_cols)
        .agg(
            *agg_exprs,
            bool_or(never_ran).alias("altered"),
            bool_or(never_ran & col("run_on_change")).alias("rerun"),
        )
        .filter(col("edit_count").isNotNull())
    )
    state = first_matching_rule(
        {
            "new": col("last_run").isNull(),
            "rerun": col("rerun"),
            "altered": col("altered"),
        },
        "applied",
    )
    return changesets_df.select(
        *key_cols,
        state.alias("state"),
        state.isin("new", "rerun").alias("pending"),
        "edit_count",
        "last_run",
    )


def build_edit_queues(edits_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return the edits of each database's pending changesets, with their `queue_rank` in changelog order.

    Edits are ranked once within their changeset, regardless of how many databases it is pending in.
    """
    ranked_df = SlicedWindow(
        edits_df, ["edit_seq"], within=["changeset_no"]
    ).running_sum(edits_df, lit(1), "place")
    queue_offset_sql = "sum(edit_count) OVER (PARTITION BY database_id ORDER BY changeset_no) - edit_count AS ahead"
    pending_df = status_df.filter("pending").selectExpr(
        "database_id", "changeset_no", queue_offset_sql
    )
    return lookup_join(ranked_df, pending_df, "changeset_no", "inner").select(
        "database_id",
        *edits_df.columns,
        (col("ahead") + col("place")).alias("queue_rank"),
    )


def select_guarded_cells(
    guards_df: DataFrame, tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Unpivot the editable columns referenced by guards into rows of `row_key` and `GUARD_KEY_COLUMNS`."""
    guarded_cols = set(
        collect_bounded(
            guards_df.select("table_name", "column_name").distinct(), "guarded columns"
        )
    )
    cell_dfs = [
        create_empty_df(
            guards_df.sparkSession,
            "row_key bigint, table_name string, column_name string, value string",
        )
    ]
    for spec in specs:
        columns = [
            field.name
            for field in spec.editable
            if (spec.name, field.name) in guarded_cols
        ]
        stack_args = ", ".join(
            f"'{spec.name}', '{name}', CAST(`{name}` AS STRING)" for name in columns
        )
        if columns:
            stack_expr = expr(f"stack({len(columns)}, {stack_args})").alias(
                *GUARD_KEY_COLUMNS
            )
            cell_dfs.append(
                tables[spec.name].select(col(spec.key).alias("row_key"), stack_expr)
            )
    return union_all(cell_dfs)


def count_guard_matches(
    guards_df: DataFrame, tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Add `actual`, the number of rows matching each guard's value, using a single scan for all guards."""
    cells_df = select_guarded_cells(guards_df, tables, specs).drop("row_key")
    counts_df = (
        prefilter(cells_df, guards_df, GUARD_KEY_COLUMNS)
        .groupBy(GUARD_KEY_COLUMNS)
        .agg(count("*").alias("actual"))
    )
    return lookup_join(guards_df, counts_df, GUARD_KEY_COLUMNS).fillna(0, "actual")


def evaluate_guards(
    guard_counts_df: DataFrame, expected: Column | None = None
) -> DataFrame:
    """Compare each guard's match count with `expected` (default 0). Any failure skips the whole changeset."""
    expected = lit(0) if expected is None else expected
    results_df = guard_counts_df.select(
        "edit_seq",
        "changeset_no",
        "actual",
        expected.cast("bigint").alias("expected"),
        (col("actual") == expected).alias("passed"),
    )
    skip_flags_df = results_df.groupBy("changeset_no").agg(
        bool_or(~col("passed")).alias("changeset_skipped")
    )
    return lookup_join(results_df, skip_flags_df, "changeset_no")
