"""Cast incoming rows to their declared types and report constraint violations.

Each check identifies rows by the `row_key` column. Every value-level check runs in a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import NumericType

from tablewright.dialects import Dialect
from tablewright.functions.cells import (
    TextValue,
    TypedValue,
    first_violation,
    default_value,
)
from tablewright.functions.logic import first_matching_rule, or_zero
from tablewright.functions.text import comparison_keys
from tablewright.operators.joins import lookup_join, lookup_join_exploded
from tablewright.schema import Field, TableSpec


def incoming_values(
    df: DataFrame, spec: TableSpec, now: datetime, cells: bool = True
) -> list[TypedValue]:
    """Return the input value for each supplied field, using its default if the column is missing from `df`.

    If `cells` is true, string columns are parsed as exported text cells. Otherwise they are treated as typed values.
    """
    dtypes = dict(df.dtypes)

    def resolve_value(field: Field) -> TypedValue:
        if field.name not in dtypes:
            return TypedValue(field, default_value(field, now))
        return (
            TextValue(field, now)
            if cells and dtypes[field.name] == "string"
            else TypedValue(field)
        )

    return [resolve_value(field) for field in spec.supplied]


def conform_to_spec(
    df: DataFrame,
    spec: TableSpec,
    now: datetime,
    keep: Sequence[str | Column] = (),
    cells: bool = True,
) -> DataFrame:
    """Return the `keep` columns, the declared columns cast to their types, and the first violated `rule` or null."""
    values = incoming_values(df, spec, now, cells)
    return df.select(
        *keep,
        *(v.value.alias(v.field.name) for v in values),
        first_violation(values).alias("rule"),
    )


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col("rule").isNull()).drop("rule")


def faulty(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col("rule").isNotNull())


def fill_defaults(
    df: DataFrame, spec: TableSpec, now: datetime, keep: Sequence[str]
) -> DataFrame:
    """Convert the columns that have a default, without validation, and count omitted values in `defaults_used`."""
    cells = [
        TextValue(field, now) for field in spec.supplied if field.default is not None
    ]
    return df.select(
        *keep,
        *(cell.converted.alias(cell.field.name) for cell in cells),
        sum((cell.omitted.cast("int") for cell in cells), lit(0)).alias(
            "defaults_used"
        ),
    )


def null_violations(
    df: DataFrame, spec: TableSpec, now: datetime, row_key: str
) -> DataFrame:
    """Report required values that are null, or omitted without a default."""
    checks = [
        _violation_struct(value, value.breaks_not_null, lit("not_null"))
        for value in incoming_values(df, spec, now)
        if value.field.required
    ]
    return _list_violations(df, spec, row_key, checks)


def length_violations(
    df: DataFrame, spec: TableSpec, now: datetime, row_key: str
) -> DataFrame:
    """Report strings that exceed their maximum length, ignoring trailing spaces."""
    checks = [
        _violation_struct(
            value,
            value.breaks_length,
            lit("length"),
            actual_length=value.length,
            max_length=lit(value.field.limit).cast("int"),
        )
        for value in incoming_values(df, spec, now)
    ]
    return _list_violations(df, spec, row_key, checks)


def type_violations(
    df: DataFrame, spec: TableSpec, now: datetime, row_key: str
) -> DataFrame:
    """Report values that are malformed for their type ('format') and numbers that overflow it ('range')."""

    def classify_violation(value: TypedValue) -> Column:
        if not isinstance(value.field.type, NumericType):
            return lit("format")
        return when(value.well_spelled, "range").otherwise("format")

    checks = [
        _violation_struct(
            value,
            value.breaks_type,
            classify_violation(value),
            raw_value=value.raw.cast("string"),
        )
        for value in incoming_values(df, spec, now)
    ]
    return _list_violations(df, spec, row_key, checks)


def _violation_struct(
    value: TypedValue, is_violated: Column, rule: Column, **details: Column
) -> Column:
    fields = {"rule": rule, "column_name": lit(value.field.name), **details}
    return when(
        is_violated, struct(*(expr.alias(name) for name, expr in fields.items()))
    )


def _list_violations(
    df: DataFrame, spec: TableSpec, row_key: str, checks: list[Column]
) -> DataFrame:
    checked_df = df.select(col(row_key).alias("row_key"), inline(array(*checks)))
    detail_cols = [
        name
        for name in checked_df.columns
        if name not in ("row_key", "rule", "column_name")
    ]
    return faulty(checked_df).select(
        lit(spec.name).alias("table_name"),
        "rule",
        "column_name",
        "row_key",
        *detail_cols,
    )


def primary_key_violations(df: DataFrame, spec: TableSpec, row_key: str) -> DataFrame:
    """Report every row with a null or duplicate primary key. `copies` is the row count of a duplicate key."""
    keys_df = df.select(col(row_key).alias("row_key"), col(spec.key).alias("key_value"))
    duplicates_df = (
        keys_df.groupBy("key_value")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    rule = first_matching_rule(
        {
            "null_key": col("key_value").isNull(),
            "duplicate_key": col("copies").isNotNull(),
        }
    )
    return faulty(
        lookup_join(keys_df, duplicates_df, "key_value").select(
            lit(spec.name).alias("table_name"),
            rule.alias("rule"),
            lit(spec.key).alias("column_name"),
            "row_key",
            "key_value",
            "copies",
        )
    )


def unique_violations(
    df: DataFrame, key: str, column: str, dialects: Iterable[Dialect]
) -> DataFrame:
    """Report rows with duplicate `column` values per dialect, with each group's lowest key and row count."""
    normalized_df = df.select(
        col(key).alias("row_key"), inline(comparison_keys(col(column), dialects))
    )
    duplicates_df = (
        normalized_df.groupBy("dialect", "compared")
        .agg(F.min("row_key").alias("first_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return lookup_join_exploded(
        normalized_df, duplicates_df, ["dialect", "compared"]
    ).drop("compared")


def foreign_key_violations(
    child_df: DataFrame, column: str, parent_keys: DataFrame, row_key: str
) -> DataFrame:
    """Report child rows whose non-null `column` has no match in the single-column `parent_keys`."""
    references_df = child_df.select(
        lit(column).alias("column_name"),
        col(row_key).alias("row_key"),
        col(column).alias("missing_key"),
    ).filter(col("missing_key").isNotNull())
    return lookup_join(
        references_df, parent_keys.toDF("missing_key"), "missing_key", "left_anti"
    )


def key_update_violations(
    changes: DataFrame, key: str, new_key: str, table: DataFrame, references: DataFrame
) -> DataFrame:
    """Report invalid updates of `key` to `new_key`, each checked independently, with `rule` and `referenced_by`.

    `references` has a single column and one row per child row. Key updates never cascade to foreign keys.
    """
    updates_df = lookup_join(
        changes.filter(~col(key).eqNullSafe(col(new_key))),
        table.select(key),
        key,
        "left_semi",
    )
    existing_keys = table.select(col(key).alias(new_key), lit(True).alias("taken"))
    reference_counts = (
        references.toDF(key).groupBy(key).agg(count("*").alias("referenced_by"))
    )
    rule = first_matching_rule(
        {
            "not_null": col(new_key).isNull(),
            "primary_key": col("taken"),
            "foreign_key": col("referenced_by") > 0,
        }
    )
    joined_df = lookup_join(
        lookup_join(updates_df, existing_keys, new_key), reference_counts, key
    )
    return faulty(
        joined_df.select(
            *changes.columns,
            rule.alias("rule"),
            or_zero("referenced_by").alias("referenced_by"),
        )
    )
