"""Measure data skipping on a table's current files for a lookup log, to see if the layout is effective or has degraded.

A reader can skip a file whose min/max range does not overlap the lookup range. The number of files to read is therefore
the number with min <= the lookup's upper bound, minus the number with max < its lower bound. Both are running sums over
the sorted endpoints of all files and lookups (a sweep line), which avoids a range join between lookups and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    input_file_name,
    lit,
    struct,
    try_divide,
)

from tablewright.functions.logic import or_zero
from tablewright.operators.joins import union_all
from tablewright.operators.ordered import SlicedWindow
from tablewright.sources.scratch import ScratchSpace, materialize

# Tie-break order for events at the same value: file starts, then lookups, then file ends.
_BEGINS, _ASKED, _ENDS = range(3)
_MEASURES = ("files", "rows")


def file_ranges(scan: DataFrame, column: str) -> DataFrame:
    """Return each non-empty file's row count and the min (`low`) and max (`high`) of `column`, null if all values are.

    `scan` must read directly from files, with no join or shuffle. Only `column` is read.
    """
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    values = scan.select(input_file_name().alias("file"), col(column).alias("value"))
    return values.groupBy("file").agg(count("*").alias("rows"), *bounds)


def read_costs(file_stats: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the `requests` count and the `files` and `rows` to scan per distinct inclusive range [`low`, `high`].

    `file_stats` is the output of `file_ranges`. Lookups with a null bound or with `low` > `high` read nothing
    and are excluded.
    """
    lookup_ranges = (
        lookups.filter("low <= high")
        .groupBy("low", "high")
        .agg(count("*").alias("requests"))
    )
    file_metrics = file_stats.dropna(subset="low").selectExpr(
        "low", "high", "1L AS files", "rows"
    )
    # Add the files that start at or before a lookup's upper bound; subtract those that end before its lower bound.
    endpoints = [
        _explode_range_endpoints(file_metrics, "low", _BEGINS, "high", _ENDS),
        _explode_range_endpoints(lookup_ranges, "high", _ASKED, "low", _ASKED),
    ]
    sort_columns = ["value", "turn", "low", "high"]
    sums = [F.sum(name).alias(name) for name in (*_MEASURES, "requests")]
    with ScratchSpace(file_stats.sparkSession) as scratch:
        events = scratch.keep(
            union_all(endpoints, fill_missing=True)
            .groupBy("sign", *sort_columns)
            .agg(*sums)
        )
        sliced_window = SlicedWindow(events, sort_columns, within=["sign"])
        for name in _MEASURES:
            events = sliced_window.running_sum(
                events, col("sign") * col(name), f"passed_{name}"
            )
        costs = (F.sum(f"passed_{name}").alias(name) for name in _MEASURES)
        return materialize(
            events.filter(col("turn") == _ASKED)
            .groupBy("low", "high", "requests")
            .agg(*costs)
        )


def cost_summary(file_stats: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return a single row with the table's `file_count`, the `request_count` and per-request read costs.

    The costs are `mean_files`, `max_files` and `mean_share` (fraction of rows read), all null if there are no requests.
    """
    file_stats = materialize(file_stats)
    weight = col("requests").cast("double")
    row_counts = file_stats.select(col("rows").alias("stored_rows"))
    mean_files, mean_rows = (
        try_divide(F.sum(weight * col(name)), F.sum(weight)) for name in _MEASURES
    )
    return union_all(
        [read_costs(file_stats, lookups), row_counts], fill_missing=True
    ).agg(
        count("stored_rows").alias("file_count"),
        or_zero(F.sum("requests")).alias("request_count"),
        mean_files.alias("mean_files"),
        F.max("files").alias("max_files"),
        try_divide(mean_rows, F.sum("stored_rows")).alias("mean_share"),
    )


def _explode_range_endpoints(
    ranges: DataFrame,
    add_column: str,
    add_priority: int,
    subtract_column: str,
    subtract_priority: int,
) -> DataFrame:
    endpoints = (
        struct(
            lit(sign).alias("sign"),
            col(column).alias("value"),
            lit(priority).alias("turn"),
        )
        for sign, column, priority in (
            (1, add_column, add_priority),
            (-1, subtract_column, subtract_priority),
        )
    )
    return ranges.select("*", inline(array(*endpoints)))
