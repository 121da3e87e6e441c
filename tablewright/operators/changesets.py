"""Compute the table diffs for a sequence of changesets in a single pass.

Applying changesets sequentially would scan every table once per changeset. Once the skipped changesets are
known, however, a row's state depends only on its own edits and on the changeset that deletes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tablewright.functions.times import moment
from tablewright.operators.cascades import REMOVED_AT, mark_removals, removed
from tablewright.operators.changelog import filter_table_edits
from tablewright.operators.joins import union_all
from tablewright.schema import UPDATED_AT_COLUMN, Tables, TableSpec
from tablewright.sources.scratch import ScratchSpace


def changeset_diffs(
    tables: Tables,
    specs: Sequence[TableSpec],
    edits: DataFrame,
    now: datetime,
    scratch: ScratchSpace,
) -> dict[str, DataFrame]:
    """Return, per table, the diff of each `changeset_no` against the state after the preceding changesets.

    `edits` contains the valid edits of the changesets to apply. Within a changeset, updates are applied
    before deletes. Each diff row also flags whether the changeset `updated` the row and whether its delete
    was `refused`.
    """
    edits = edits.withColumnRenamed("changeset_no", "step")
    deletes = {
        spec.name: filter_table_edits(edits, spec, "delete").select(
            col("row_key").alias(spec.key), "step"
        )
        for spec in specs
        if spec.editable
    }
    marked_tables = mark_removals(tables, specs, deletes, scratch)
    return {
        spec.name: (
            _diff_edited_rows(marked_tables[spec.name], spec, edits, now)
            if spec.editable
            else _diff_removed_rows(marked_tables[spec.name], spec)
        )
        for spec in specs
    }


def _value_columns(marked_df: DataFrame, spec: TableSpec) -> list[str]:
    """List non-key data columns from the DataFrame, since a migration may have added some that `spec` lacks."""
    return [name for name in marked_df.columns if name not in (spec.key, REMOVED_AT)]


def _diff_removed_rows(marked_df: DataFrame, spec: TableSpec) -> DataFrame:
    stored_row = struct(*_value_columns(marked_df, spec))
    false_lit = lit(False)
    removed_df = removed(marked_df).withColumn("changeset_no", col(REMOVED_AT))
    return _as_diff(
        removed_df,
        spec,
        old=stored_row,
        new=when(false_lit, stored_row),
        updated=false_lit,
        refused=false_lit,
    )


def _diff_edited_rows(
    marked_df: DataFrame, spec: TableSpec, edits: DataFrame, now: datetime
) -> DataFrame:
    # Regardless of how many edits target a row, its list has at most one entry per changeset and column,
    # plus one entry with a null column for each changeset that deletes it.
    updated_col = when(col("op") == "update", col("column_name")).alias("column")
    edit_lists_df = (
        filter_table_edits(edits, spec, "update", "delete")
        .groupBy(col("row_key").alias(spec.key), "step", updated_col)
        .agg(max_by("value", "edit_seq").alias("value"))
        .groupBy(spec.key)
        .agg(sort_array(collect_list(struct("step", "column", "value"))).alias("edits"))
    )
    steps_sql = f"array_union(coalesce(edits.step, array()), array({REMOVED_AT}))"
    changes_df = (
        marked_df.join(edit_lists_df, spec.key, "left")
        .filter(f"edits IS NOT NULL OR {REMOVED_AT} IS NOT NULL")
        .selectExpr("*", f"explode({steps_sql}) AS changeset_no")
        .filter(f"changeset_no <= coalesce({REMOVED_AT}, changeset_no)")
        .selectExpr(
            "*",
            "filter(edits, e -> e.column IS NOT NULL AND e.step < changeset_no) AS updates_before",
            "filter(edits, e -> e.column IS NOT NULL AND e.step <= changeset_no) AS updates_after",
            "exists(edits, e -> e.column IS NOT NULL AND e.step = changeset_no) IS TRUE AS updated",
            "exists(edits, e -> e.column IS NULL AND e.step = changeset_no) IS TRUE AS wanted_gone",
            f"NOT changeset_no <=> {REMOVED_AT} AS survives",
        )
    )
    columns = _value_columns(marked_df, spec)
    return _as_diff(
        changes_df,
        spec,
        old=_row_after_updates("updates_before", columns, spec, now),
        new=when(
            col("survives"), _row_after_updates("updates_after", columns, spec, now)
        ),
        updated=col("updated"),
        refused=col("wanted_gone") & col("survives"),
    )


def _row_after_updates(
    updates_col: str, columns: list[str], spec: TableSpec, now: datetime
) -> Column:
    """Return the stored row as a struct after applying the ordered (column, value) array in `updates_col`."""
    editable_types = {field.name: field.type.simpleString() for field in spec.editable}

    def resolve_value(name: str) -> Column | str:
        if name == UPDATED_AT_COLUMN and spec.stamped:
            return coalesce(
                when(array_size(updates_col) > 0, moment(now, spec[name].type)), name
            ).alias(name)
        if name not in editable_types:
            return name
        last_update_sql = (
            f"try_element_at(filter({updates_col}, e -> e.column = '{name}'), -1)"
        )
        return expr(
            f"if({last_update_sql} IS NULL, `{name}`, CAST({last_update_sql}.value AS {editable_types[name]})) AS `{name}`"
        )

    return struct(*map(resolve_value, columns))


def _as_diff(df: DataFrame, spec: TableSpec, **columns: Column) -> DataFrame:
    return df.select(
        spec.key,
        *(value.alias(name) for name, value in columns.items()),
        "changeset_no",
    )


def changeset_counts(diffs: Tables) -> DataFrame:
    """Count `rows_updated`, `rows_deleted` and `deletes_refused` per changeset across all tables."""
    flags_df = union_all(
        diff_df.select(
            "changeset_no", "updated", col("new").isNull().alias("deleted"), "refused"
        )
        for diff_df in diffs.values()
    )
    return flags_df.groupBy("changeset_no").agg(
        count_if("updated").alias("rows_updated"),
        count_if("deleted").alias("rows_deleted"),
        count_if("refused").alias("deletes_refused"),
    )
