"""Validate incoming rows against table constraints, as if they were inserted one at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, lit, posexplode, when
from pyspark.sql.types import StringType

from tablewright.dialects import POSTGRES, Dialect
from tablewright.functions.logic import or_false
from tablewright.functions.text import comparison_key
from tablewright.operators.constraints import filter_valid_rows
from tablewright.operators.joins import lookup_join, prefilter, union_all
from tablewright.schema import Field, Tables, TableSpec
from tablewright.sources.scratch import iterate, materialize

# Optional parent table column holding the position of the insert that created the row. Null for pre-existing rows.
INSERTED_AT = "inserted_at"


def validate_inserts(
    conformed_df: DataFrame,
    spec: TableSpec,
    tables: Tables,
    position: str,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Record 'foreign_key', 'primary_key' and 'unique' violations in the `rule` column, checking in that order.

    `tables` contains the parent tables and, unless it is new, the target table. Rows are processed in
    ascending `position` order, and a rejected row never blocks a later one.
    """
    candidates_df = _check_foreign_keys(conformed_df, spec, tables, position)
    unique_keys = [] if spec.issues_keys else [("primary_key", col(spec.key))]
    unique_keys += [
        ("unique", unique_comparison_key(spec[column], dialect))
        for column in spec.unique
    ]
    constraints = [
        _UniqueConstraint(rule, value, conformed_df, tables.get(spec.name))
        for rule, value in unique_keys
    ]

    def check_uniqueness(batch_df: DataFrame) -> DataFrame:
        checked_df = candidates_df
        for constraint in constraints:
            checked_df = constraint.check(checked_df, batch_df, position)
        return checked_df

    if len(constraints) <= 1:
        return check_uniqueness(candidates_df)
    # A row rejected by one constraint does not reserve its other unique values, so a later row may still use them.
    candidates_df = materialize(candidates_df)
    eligible_df = check_uniqueness(candidates_df.filter("false"))
    values = array(*(value.cast("string") for _, value in unique_keys))
    keys_df = filter_valid_rows(eligible_df).select(
        col(position).alias("row"), posexplode(values).alias("kind", "value")
    )
    return check_uniqueness(
        eligible_df.join(
            _find_conflicting_rows(keys_df.dropna()).toDF(position),
            position,
            "left_anti",
        )
    )


def _find_conflicting_rows(keys_df: DataFrame) -> DataFrame:
    """Return each `row` that shares a unique key (kind, value) with an earlier accepted row.

    Each iteration accepts the rows that come first for all their keys, rejects the rows that conflict with them,
    and passes the rest to the next iteration. Rows without conflicts are therefore processed only once.
    """
    key_cols = ["kind", "value"]
    rejected_dfs = [keys_df.select("row").filter("false")]

    def resolve_conflicts(pending_df: DataFrame) -> DataFrame:
        ranked_df = lookup_join(
            pending_df,
            pending_df.groupBy(key_cols).agg(F.min("row").alias("first")),
            key_cols,
        )
        conflicts_df = ranked_df.filter("row > first").select("row", "first")
        unresolved_df = conflicts_df.select(col("row").alias("first"))
        rejected_dfs.append(
            materialize(
                lookup_join(conflicts_df, unresolved_df, "first", "left_anti").select(
                    "row"
                )
            )
        )
        return pending_df.join(
            conflicts_df.join(rejected_dfs[-1], "row", "left_anti"), "row", "left_semi"
        )

    iterate(keys_df, resolve_conflicts, lambda pending_df: pending_df.isEmpty())
    return union_all(rejected_dfs)


def unique_comparison_key(field: Field, dialect: Dialect) -> Column:
    """Return the expression used to compare values of a unique column under `dialect`."""
    value = col(field.name)
    return (
        comparison_key(value, dialect) if isinstance(field.type, StringType) else value
    )


class _UniqueConstraint:
    """A unique constraint on `value`, with the `stored` values prefiltered to possible matches in `incoming_df`."""

    def __init__(
        self, rule: str, value: Column, incoming_df: DataFrame, stored: DataFrame | None
    ):
        self.rule = rule
        self.value = value.alias("_value")
        incoming_df = incoming_df.select(self.value)
        if stored is None:
            self.stored = incoming_df.filter("false")
        else:
            self.stored = prefilter(stored.select(self.value), incoming_df, "_value")

    def check(self, rows: DataFrame, batch_df: DataFrame, position: str) -> DataFrame:
        """Reject rows whose value already exists in the table or in an earlier valid row of `batch_df`."""
        value_dfs = [
            filter_valid_rows(batch_df).select(self.value, position),
            self.stored.withColumn("_stored", lit(True)),
        ]
        first_seen_df = (
            union_all(value_dfs, fill_missing=True)
            .groupBy("_value")
            .agg(F.min(position).alias("_first"), bool_or("_stored").alias("_stored"))
        )
        is_duplicate = col("_stored") | (col("_first") < col(position))
        return mark_rejected(
            lookup_join(rows.select("*", self.value), first_seen_df, "_value"),
            is_duplicate,
            self.rule,
        ).select(rows.columns)


def _check_foreign_keys(
    rows: DataFrame, spec: TableSpec, tables: Tables, position: str
) -> DataFrame:
    columns = rows.columns
    for foreign_key in spec.foreign_keys:
        parent_df = tables[foreign_key.parent.name]
        inserted_at = (
            col(INSERTED_AT)
            if INSERTED_AT in parent_df.columns
            else lit(None).cast("bigint")
        )
        parent_keys = parent_df.select(
            foreign_key.parent.key, lit(True), inserted_at
        ).toDF(foreign_key.column, "_found", "_since")
        is_missing = col("_found").isNull() | or_false(col("_since") > col(position))
        rows = mark_rejected(
            lookup_join(rows, parent_keys, foreign_key.column),
            col(foreign_key.column).isNotNull() & is_missing,
            "foreign_key",
        )
        rows = rows.select(columns)
    return rows


def mark_rejected(rows: DataFrame, condition: Column, rule: str) -> DataFrame:
    """Set `rule` on rows that match the condition, preserving any existing violation."""
    return rows.withColumn("rule", coalesce("rule", when(condition, rule)))
