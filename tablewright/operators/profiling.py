"""Key and index profiling for audits and for choosing table layouts.

Estimates use fixed-size sketches, so each needs a single scan and shuffles one sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    length,
    lit,
    posexplode,
    rtrim,
    shiftright,
    struct,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType

from tablewright.functions.money import EXACT_SUM
from tablewright.operators.ordered import SlicedWindow
from tablewright.sources.scratch import materialize

# Gap detection partitions keys into blocks of 2^15 consecutive integers.
_BLOCK_BITS = 15
# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.04% of the row count.
_QUANTILE_SKETCH_SIZE = 8_000
# Top-k counters per potential hot key. Keeps the count error to a few percent of the threshold.
_COUNTERS_PER_FREQUENT_VALUE = 100


def key_gaps(keys: DataFrame) -> DataFrame:
    """Return the ranges of missing integers between `key` values for each `table_name`.

    Keys are unique, so each block of consecutive integers is small enough for a standard window. Only
    the first key in a block needs to be compared with the last key of the previous block.
    """
    block_columns = ["table_name", "block"]
    keys = keys.withColumn("block", shiftright("key", _BLOCK_BITS))
    within_blocks = keys.withColumn(
        "previous", lag("key").over(Window.partitionBy(block_columns).orderBy("key"))
    )
    block_bounds = materialize(
        keys.groupBy(block_columns).agg(
            F.min("key").alias("key"), F.max("key").alias("last")
        )
    )
    between_blocks = SlicedWindow(
        block_bounds, ["block"], within=["table_name"]
    ).previous(block_bounds, col("last"), "previous")
    adjacent_keys = within_blocks.unionByName(between_blocks.drop("last"))
    gap_start = col("previous") + 1
    gap_end = col("key") - 1
    return adjacent_keys.filter(gap_start < col("key")).select(
        "table_name",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        try_subtract("key", gap_start).alias("missing_count"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact counts and min/max values per column, even for an empty table. Lengths exclude trailing spaces."""

    def build_column_stats(field: StructField) -> Column:
        def column_or_null(expected_type: type, null_type: str) -> Column:
            return (
                col(field.name)
                if isinstance(field.dataType, expected_type)
                else lit(None).cast(null_type)
            )

        numeric_value = column_or_null(NumericType, "int")
        timestamp_value = column_or_null(TimestampNTZType, "timestamp_ntz")
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            F.max(length(rtrim(column_or_null(StringType, "string")))).alias(
                "max_length"
            ),
            F.min(numeric_value).cast(EXACT_SUM).alias("min_number"),
            F.max(numeric_value).cast(EXACT_SUM).alias("max_number"),
            F.min(timestamp_value).alias("min_time"),
            F.max(timestamp_value).alias("max_time"),
        )

    stats = table.agg(
        array(*map(build_column_stats, table.schema)).alias("columns")
    ).select(inline("columns"))
    as_strings = table.select([col(name).cast("string") for name in table.columns])
    distinct_values = (
        as_strings.unpivot([], None, "column_name", "value").dropna().distinct()
    )
    distinct_count = coalesce("count", lit(0))
    return stats.join(
        distinct_values.groupBy("column_name").count(), "column_name", "left"
    ).select(
        *stats.columns[:3],
        distinct_count.alias("distinct_count"),
        (distinct_count == col("row_count") - col("null_count")).alias("can_be_unique"),
        *stats.columns[3:],
    )


def estimate_index_cardinality(
    table: DataFrame, indexes: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the exact `row_count` and estimated `distinct_keys` for each index, identified by `index_columns`."""
    estimates = {
        ",".join(columns): hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), _DISTINCT_SKETCH_BITS)
        )
        for columns in indexes
    }
    stats = table.agg(
        count("*").alias("row_count"),
        *(value.alias(name) for name, value in estimates.items()),
    )
    return stats.unpivot("row_count", None, "index_columns", "distinct_keys")


def find_hot_keys(
    table: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find hot keys in same-typed columns: all values in at least `min_share` of the rows, and none below half that."""
    top_k = int(2 / min_share)
    max_items_tracked = int(_COUNTERS_PER_FREQUENT_VALUE / min_share)
    sketches = [
        expr(f"approx_top_k(`{name}`, {top_k}, {max_items_tracked})").alias(name)
        for name in columns
    ]
    return (
        table.agg(count("*").alias("table_rows"), *sketches)
        .unpivot("table_rows", None, "column_name", "frequent")
        .select(
            "column_name",
            inline("frequent").alias("key_value", "estimated_rows"),
            "table_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("table_rows"))
    )


def estimate_range_bounds(
    table: DataFrame, columns: Sequence[str], num_ranges: int
) -> DataFrame:
    """Estimate the bounds that split each integer column into `num_ranges` ranges with similar row counts.

    Avoids `percentile_approx`, which converts to double and can return nonexistent values for large keys.
    """
    quantiles = lit([i / num_ranges for i in range(1, num_ranges)])
    sketches = [
        kll_sketch_agg_bigint(name, _QUANTILE_SKETCH_SIZE).alias(name)
        for name in columns
    ]
    bounds = when(
        col("row_count") > 0, kll_sketch_get_quantile_bigint("sketch", quantiles)
    )
    return (
        table.agg(count("*").alias("row_count"), *sketches)
        .unpivot("row_count", None, "column_name", "sketch")
        .select("column_name", posexplode(bounds).alias("index", "bound_value"))
        .select("column_name", (col("index") + 1).alias("bound_no"), "bound_value")
    )
