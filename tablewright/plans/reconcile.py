"""Reconcile a replica with its source, without a change feed and without shuffling key ranges that already match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tablewright.functions.logic import or_zero
from tablewright.operators.diffs import diff_op, diff_tables
from tablewright.operators.digests import (
    RANGE_COLUMN,
    compare_ranges,
    range_start,
    filter_to_ranges,
)
from tablewright.plans.violations import require_no_violations
from tablewright.sources.database import Database
from tablewright.sources.scratch import materialize

_MISMATCH_OPS = {
    "missing_rows": "insert",
    "extra_rows": "delete",
    "changed_rows": "update",
}


def repairs_table_name(table: str) -> str:
    """Return the name of the table storing the latest repair diff, with replica rows as `old` and source rows as `new`."""
    return f"repairs_of_{table}"


def reconcile(
    source: DataFrame, database: Database, table: str, range_bits: int = 8
) -> DataFrame:
    """Sync a table to the read-only `source` and verify that they match. Both are keyed by their first column.

    Rows are compared only within the ranges of 2 ** `range_bits` keys whose digests differ, and only mismatched
    rows are written. Source values are copied to the replica as is, so no triggers fire.

    Returns one row per `range_start` with data on either side: `source_rows` and `replica_rows` before the repair,
    `missing_rows`, `extra_rows` and `changed_rows` with their `first_bad_key`, and the final count, `rows_after`.
    """
    replica = database.read(table)
    key = replica.columns[0]
    comparison = verification = materialize(
        compare_ranges(replica, source, key, range_bits)
    )
    mismatched_ranges = comparison.filter("differs")
    filtered_dfs = (
        filter_to_ranges(df, key, mismatched_ranges, range_bits)
        for df in (replica, source)
    )
    repair = database.write(repairs_table_name(table), diff_tables(*filtered_dfs, key))
    if not mismatched_ranges.isEmpty():
        database.publish(
            patch={table: repair}, replace={repairs_table_name(table): repair}
        )
        verification = materialize(
            compare_ranges(
                source.select(replica.columns), database.read(table), key, range_bits
            )
        )
        require_no_violations(
            verification.filter("differs"),
            f"{table} still differs from its source after the repair",
        )

    mismatches_by_range = repair.read(database.spark).groupBy(
        range_start(replica, key, range_bits)
    )
    counts = (
        count_if(diff_op() == op).alias(name) for name, op in _MISMATCH_OPS.items()
    )
    return (
        comparison.selectExpr(
            RANGE_COLUMN, "rows_after AS source_rows", "rows_before AS replica_rows"
        )
        .join(
            mismatches_by_range.agg(*counts, F.min(key).alias("first_bad_key")),
            RANGE_COLUMN,
            "left",
        )
        .join(verification.select(RANGE_COLUMN, "rows_after"), RANGE_COLUMN, "left")
        .withColumns({name: or_zero(name) for name in [*_MISMATCH_OPS, "rows_after"]})
    )
