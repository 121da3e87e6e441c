"""Propagate deletes through foreign keys with CASCADE and RESTRICT semantics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, least, lit, when

from tablewright.functions.logic import or_false
from tablewright.operators.joins import lookup_join, lookup_join_sparse
from tablewright.schema import Tables, TableSpec, find_referencing_tables
from tablewright.sources.scratch import ScratchSpace, materialize

REMOVED_AT = "removed_at"


def mark_removals(
    tables: Tables, specs: Sequence[TableSpec], deletes: Tables, scratch: ScratchSpace
) -> dict[str, DataFrame]:
    """Add a `REMOVED_AT` column to each table in `specs`: the step that deletes the row, or null.

    `deletes` maps table names to DataFrames with that table's key and a `step`. Steps run in ascending
    order, so the whole sequence of deletes is resolved with one join per foreign key. A delete is rejected
    if a row that still exists after that step references the target through a non-cascading foreign key.
    Null, unknown and duplicate keys have no effect.

    Deleted keys are materialized in `scratch`, so each cascade level is computed once and the remaining
    rows are not shuffled.
    """
    table_names = {spec.name for spec in specs}
    for spec in specs:
        is_cascade_target = any(
            fk.cascade and fk.parent.name in table_names for fk in spec.foreign_keys
        )
        if is_cascade_target and any(
            not fk.cascade for _, fk in find_referencing_tables(spec, specs)
        ):
            raise ValueError(
                f"{spec.name} is both reached by a cascade and protected from deletes"
            )

    def get_allowed_deletes(spec: TableSpec) -> DataFrame:
        requests_df = deletes[spec.name].select(spec.key, col("step").cast("bigint"))
        for child, fk in find_referencing_tables(spec, specs):
            if not fk.cascade:
                references_df = (
                    mark_table(child)
                    .groupBy(col(fk.column).alias(spec.key))
                    .agg(
                        bool_or(col(REMOVED_AT).isNull()).alias("stay"),
                        F.max(REMOVED_AT).alias("until"),
                    )
                )
                is_restricted = or_false(col("stay") | (col("until") > col("step")))
                requests_df = (
                    lookup_join(requests_df, references_df, spec.key)
                    .filter(~is_restricted)
                    .select(spec.key, "step")
                )
        return requests_df.groupBy(spec.key).agg(F.min("step").alias("step"))

    @cache
    def mark_table(spec: TableSpec) -> DataFrame:
        df = tables[spec.name].withColumn(REMOVED_AT, lit(None).cast("bigint"))
        for fk in spec.foreign_keys:
            if fk.cascade and fk.parent.name in table_names:
                deleted_parents_df = (
                    removed(mark_table(fk.parent))
                    .select(fk.parent.key, REMOVED_AT)
                    .toDF(fk.column, "step")
                )
                df = _apply_earliest_removal_step(
                    lookup_join_sparse(df, scratch.keep(deleted_parents_df), fk.column)
                )
        if spec.name in deletes:
            df = _apply_earliest_removal_step(
                lookup_join_sparse(
                    df, scratch.keep(get_allowed_deletes(spec)), spec.key
                )
            )
        return df

    return {spec.name: mark_table(spec) for spec in specs}


def _apply_earliest_removal_step(df: DataFrame) -> DataFrame:
    return df.withColumn(REMOVED_AT, least(REMOVED_AT, "step")).drop("step")


def removed(marked_df: DataFrame) -> DataFrame:
    return marked_df.filter(col(REMOVED_AT).isNotNull())


def remaining(marked_df: DataFrame) -> DataFrame:
    return marked_df.filter(col(REMOVED_AT).isNull()).drop(REMOVED_AT)


def validate_restricted_deletes(
    keys_df: DataFrame, table_df: DataFrame, references: DataFrame
) -> DataFrame:
    """Return each distinct key's `referenced_by` count and `outcome`: 'not_found', 'refused' or 'deleted'.

    `keys_df` has only the table's key column. `references` has one foreign key column and one row per child row.
    """
    (key,) = keys_df.columns
    child_counts_df = (
        references.toDF(key).groupBy(key).agg(count("*").alias("referenced_by"))
    )
    joined_df = (
        keys_df.dropna()
        .distinct()
        .join(table_df.select(key, lit(True).alias("stored")), key, "left")
        .join(child_counts_df, key, "left")
        .fillna(0, "referenced_by")
    )
    outcome = when(col("stored").isNull(), "not_found").when(
        col("referenced_by") > 0, "refused"
    )
    return joined_df.select(
        key, outcome.otherwise("deleted").alias("outcome"), "referenced_by"
    )


def mark_orphans(tables: Tables, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """Add an `orphaned` flag to each table, true for rows with a missing or orphaned parent.

    `specs` must list parent tables before their children.
    """
    marked_tables = {}
    for spec in specs:
        parents = {
            fk.column: marked_tables[fk.parent.name].select(fk.parent.key, "orphaned")
            for fk in spec.foreign_keys
        }
        marked_tables[spec.name] = with_orphan_flag(tables[spec.name], parents)
    return marked_tables


def with_orphan_flag(
    df: DataFrame, parents: Tables, references: DataFrame | None = None
) -> DataFrame:
    """Add an `orphaned` flag. `parents` maps each foreign key column to the parent's keys and orphan flags.

    Only distinct foreign key values are joined to the parents, and rows with exactly one valid parent are not shuffled.
    `references` is an optional cheaper DataFrame with the same values in the foreign key columns.
    """
    marked_df = df.withColumn("orphaned", lit(False))
    for fk_col, parent_keys_df in parents.items():
        fk_values_df = (
            (df if references is None else references)
            .select(fk_col)
            .dropna()
            .distinct()
        )
        violations_df = (
            fk_values_df.join(parent_keys_df.toDF(fk_col, "_lost"), fk_col, "left")
            .fillna(True, "_lost")
            .withColumn("_parents", count("*").over(Window.partitionBy(fk_col)))
            .filter("_lost OR _parents > 1")
        )
        marked_df = lookup_join_sparse(
            marked_df, materialize(violations_df.drop("_parents")), fk_col
        )
        marked_df = marked_df.withColumn(
            "orphaned", col("orphaned") | or_false("_lost")
        ).drop("_lost")
    return marked_df
