"""Evaluate guards to determine which changesets to skip, before any table is modified.

A guard fails if any row contains its value when its changeset is about to run. Only cells that already hold a
guarded value, or are updated to one, can cause a failure. Each such cell is reduced to a history: the guards
matching its stored value and each updated value, and the changesets that would delete its row. The histories
are deduplicated, and the guards are then evaluated against this small table alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    lit,
    max_by,
    sort_array,
    struct,
)

from tablewright.operators.changelog import (
    GUARD_KEY_COLUMNS,
    filter_table_edits,
    select_guarded_cells,
)
from tablewright.operators.joins import lookup_join, union_all
from tablewright.schema import Tables, TableSpec, find_referencing_tables
from tablewright.session import collect_bounded
from tablewright.sources.scratch import ScratchSpace

_CELL_KEY_COLUMNS = ["table_name", "column_name", "row_key"]


def find_failing_changesets(
    tables: Tables, specs: Sequence[TableSpec], guards: DataFrame, edits: DataFrame
) -> set[int]:
    """Return the changesets skipped when those in `guards` and the well-formed `edits` run in order.

    Each outcome depends only on earlier changesets, so every iteration resolves at least one more
    changeset and the fixed point is the correct result.
    """
    with ScratchSpace(guards.sparkSession) as scratch:
        cells = scratch.keep(_find_guard_relevant_cells(tables, specs, guards, edits))
        guarded_tables = {
            row.table_name
            for row in collect_bounded(cells.select("table_name").distinct(), "tables")
        }
        if not guarded_tables:
            return set()
        histories = [
            _build_cell_histories(cells, spec, tables, specs, edits)
            for spec in specs
            if spec.name in guarded_tables
        ]
        histories = scratch.keep(union_all(histories).distinct())
        skipped: set[int] = set()
        while (failing := _find_failing_given_skipped(histories, skipped)) != skipped:
            skipped = failing
        return skipped


def _find_guard_relevant_cells(
    tables: Tables, specs: Sequence[TableSpec], guards: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the cells that can cause a guard to fail.

    `watchers` lists the changesets guarding the stored value, and `sets` lists updates as (step, watchers).
    """
    guards_by_value = guards.groupBy(GUARD_KEY_COLUMNS).agg(
        sort_array(collect_set("changeset_no")).alias("watchers")
    )
    latest_values = (
        edits.filter(col("op") == "update")
        .groupBy(*_CELL_KEY_COLUMNS, col("changeset_no").alias("step"))
        .agg(max_by("value", "edit_seq").alias("value"))
    )
    updates = (
        lookup_join(latest_values, guards_by_value, GUARD_KEY_COLUMNS)
        .groupBy(_CELL_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("step", "watchers"))).alias("sets"))
    )
    cells = (
        lookup_join(
            select_guarded_cells(guards, tables, specs),
            guards_by_value,
            GUARD_KEY_COLUMNS,
        )
        .drop("value")
        .join(updates, _CELL_KEY_COLUMNS, "left")
    )
    return cells.filter(
        "watchers IS NOT NULL OR exists(sets, s -> s.watchers IS NOT NULL)"
    )


def _build_cell_histories(
    cells: DataFrame,
    spec: TableSpec,
    tables: Tables,
    specs: Sequence[TableSpec],
    edits: DataFrame,
) -> DataFrame:
    """Build the cell histories for one table.

    `steps` lists the changesets that delete the cell's row, and `blocks` lists the delete steps of each
    child row whose foreign key restricts that delete.
    """
    table_cells = cells.filter(col("table_name") == spec.name)
    table_cells = table_cells.join(
        _find_delete_steps(spec, tables, specs, edits), "row_key", "left"
    )
    delete_keys = (
        table_cells.filter(col("steps").isNotNull()).select("row_key").distinct()
    )
    empty_steps = array().cast("array<bigint>")
    reference_dfs = [table_cells.select("row_key", "steps").filter("false")]
    for child, foreign_key in find_referencing_tables(spec, specs):
        if not foreign_key.cascade:
            child_df = (
                tables[child.name]
                .select(foreign_key.column, child.key)
                .toDF("row_key", "child_key")
            )
            child_deletes = _find_delete_steps(child, tables, specs, edits).toDF(
                "child_key", "steps"
            )
            child_df = lookup_join(child_df, delete_keys, "row_key", "left_semi").join(
                child_deletes, "child_key", "left"
            )
            reference_dfs.append(
                child_df.select(
                    "row_key", coalesce("steps", empty_steps).alias("steps")
                )
            )
    blockers_df = (
        union_all(reference_dfs)
        .groupBy("row_key")
        .agg(sort_array(collect_set("steps")).alias("blocks"))
    )
    return table_cells.join(blockers_df, "row_key", "left").select(
        "watchers", "sets", "steps", "blocks"
    )


def _find_delete_steps(
    spec: TableSpec, tables: Tables, specs: Sequence[TableSpec], edits: DataFrame
) -> DataFrame:
    """Return the changesets (`steps`) that attempt to delete each existing `row_key`, directly or by cascade."""
    table = tables[spec.name].withColumnRenamed(spec.key, "row_key")
    direct_deletes = (
        filter_table_edits(edits, spec, "delete")
        .select("row_key", "changeset_no")
        .distinct()
    )
    delete_dfs = [
        direct_deletes.join(table, "row_key", "left_semi").filter(
            lit(bool(spec.editable))
        )
    ]
    for foreign_key in spec.foreign_keys:
        if foreign_key.cascade and foreign_key.parent in specs:
            parent_deletes = _find_delete_steps(
                foreign_key.parent, tables, specs, edits
            ).toDF(foreign_key.column, "steps")
            cascaded_deletes = lookup_join(
                table.select("row_key", foreign_key.column),
                parent_deletes,
                foreign_key.column,
                "inner",
            )
            delete_dfs.append(
                cascaded_deletes.select(
                    "row_key", explode("steps").alias("changeset_no")
                )
            )
    return (
        union_all(delete_dfs)
        .groupBy("row_key")
        .agg(sort_array(collect_set("changeset_no")).alias("steps"))
    )


def _find_failing_given_skipped(histories: DataFrame, skipped: set[int]) -> set[int]:
    """Return the changesets with a failing guard, assuming all earlier changesets run except those in `skipped`."""

    def was_applied(step: str) -> str:
        return f"{step} < guard AND NOT array_contains(skipped, {step})"

    can_delete = f"forall(blocks, others -> exists(others, other -> other <= step AND {was_applied('other')})) IS NOT FALSE"
    last_update = f"try_element_at(filter(sets, s -> {was_applied('s.step')}), -1)"
    all_guards = "flatten(array_compact(array_append(coalesce(sets.watchers, array()), watchers)))"
    matches = (
        histories.withColumn(
            "skipped", from_json(lit(str(sorted(skipped))), "array<bigint>")
        )
        .selectExpr("*", f"explode(array_distinct({all_guards})) AS guard")
        .filter(
            f"array_contains(if({last_update} IS NULL, watchers, {last_update}.watchers), guard)"
        )
        .filter(
            f"exists(steps, step -> {was_applied('step')} AND {can_delete}) IS NOT TRUE"
        )
    )
    return {
        row.guard
        for row in collect_bounded(matches.select("guard").distinct(), "changesets")
    }
