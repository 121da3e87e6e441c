"""Partition a table into zones by its indexed columns, and prune the zones that lookups cannot match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tablewright.dialects import MYSQL
from tablewright.functions.text import comparison_key
from tablewright.operators.curves import with_curve_index
from tablewright.operators.joins import union_all
from tablewright.operators.ordered import with_bucket_index
from tablewright.schema import TableSpec

ZONE_COLUMN = "layout_zone"

# Extra bits of resolution per axis for the space-filling curve, beyond what the file count requires.
# The resolution is capped to bound the sample size.
EXTRA_CURVE_BITS = 3
MAX_CURVE_BITS = 14


@dataclass(frozen=True)
class Layout:
    """A physical layout that lets one copy of a table support several indexes.

    Rows are clustered by all sort `orders` at once, which supports range, prefix and point lookups.
    With n orders, a lookup on one of them reads about files ** (1 - 1 / n) files, so keep n small.
    The `filtered` columns get Bloom filters, which support point lookups without affecting the clustering.

    A `lenient` text column is clustered or filtered by its `folded` hash, which is stored as a hidden column.
    This supports point lookups under every dialect's collation, but not range or prefix lookups.
    """

    orders: Sequence[Sequence[str]]
    filtered: Sequence[str] = ()
    lenient: Sequence[str] = ()

    @classmethod
    def of(cls, spec: TableSpec, lenient: Sequence[str] = ()) -> Layout:
        """Build a layout with Bloom filters on the key and unique columns, and a sort order for each other index.

        An index that only prepends a column to another index, such as a status before a date, reuses its sort order.
        """
        bloom_columns = [spec.key, *spec.unique]
        covered_indexes = {(column,) for column in bloom_columns} | {
            index for index in spec.indexes if index[1:] in spec.indexes
        }
        return cls(
            [index for index in spec.indexes if index not in covered_indexes]
            or [(spec.key,)],
            bloom_columns,
            lenient,
        )

    def in_files(self) -> Layout:
        """Return this layout with the physical column names used in the files."""

        def to_physical_names(names: Sequence[str]) -> list[str]:
            return [
                folded_column_name(name) if name in self.lenient else name
                for name in names
            ]

        return Layout(
            [to_physical_names(order) for order in self.orders],
            to_physical_names(self.filtered),
        )

    @property
    def leading_columns(self) -> list[str]:
        return list(dict.fromkeys(order[0] for order in self.orders))


def folded_column_name(column: str) -> str:
    return f"layout_folded_{column}"


def folded(column: str) -> Column:
    """Hash the normalized text so that strings that compare equal in any dialect get the same value."""
    return xxhash64(comparison_key(col(column), MYSQL)).alias(
        folded_column_name(column)
    )


def partition_into_zones(
    df: DataFrame,
    layout: Layout,
    row_count: int,
    zone_count: int,
    files_per_zone: int = 1,
) -> DataFrame:
    """Add `ZONE_COLUMN` and range-partition the rows into sorted, similarly sized partitions, one per output file.

    The first column is the key and breaks ties, so even a skewed value is spread over as many files as it needs.
    """
    key = df.columns[0]
    file_count = zone_count * files_per_zone
    columns = df.columns
    sort_columns = list(dict.fromkeys([*layout.orders[0], key]))
    if len(layout.orders) > 1:
        bits = min(
            file_count.bit_length() // len(layout.orders) + EXTRA_CURVE_BITS,
            MAX_CURVE_BITS,
            63 // len(layout.orders),
        )
        axes = [struct(*dict.fromkeys([*names, key])) for names in layout.orders]
        df = with_curve_index(df, axes, row_count, bits, "_curve")
        sort_columns = ["_curve", *sort_columns]
    zone_id = (spark_partition_id() / files_per_zone).cast("int")
    zoned_df = df.repartitionByRange(file_count, *sort_columns).withColumn(
        ZONE_COLUMN, zone_id
    )
    return zoned_df.sortWithinPartitions(ZONE_COLUMN, *sort_columns).select(
        *columns, ZONE_COLUMN
    )


def zone_map(zoned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the minimum (`low`) and maximum (`high`) of each column per zone."""
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in columns
    )
    return zoned_df.groupBy(ZONE_COLUMN).agg(*bounds)


def prefix_upper_bound(prefix: Column) -> Column:
    """Return a value that sorts after every string starting with the prefix, and before any greater string."""
    # The byte 0xFF never occurs in valid UTF-8.
    return concat(prefix.cast("binary"), lit(b"\xff")).cast("string")


def overlapping_zones(
    zones: DataFrame, zone_count: int, ranges: DataFrame
) -> DataFrame:
    """Return the zones that overlap at least one range. Both inputs have a `low` and an inclusive `high`.

    A zone overlaps a range if range.low <= zone.high and range.high >= zone.low. Each range is bucketed under the
    smallest zone `high` at or above its `low`, and only the maximum range `high` per bucket is kept, as `reach`.
    This avoids a range join, so it scales to any number of ranges.
    """
    zones = zones.dropna()
    ranges = ranges.dropna().withColumn(
        "ends", zones.agg(sort_array(collect_list("high"))).scalar()
    )
    bucketed_ranges = with_bucket_index(
        ranges, col("ends"), zone_count, col("low"), "place", inclusive=False
    )
    bucket_maxima = (
        bucketed_ranges.groupBy(get("ends", "place").alias("high"))
        .agg(F.max("high").alias("reach"))
        .dropna()
    )
    # There are at most two rows per zone, so the unpartitioned window stays small.
    combined = union_all([zones, bucket_maxima], fill_missing=True)
    return (
        combined.withColumn("reach", F.max("reach").over(Window.orderBy("high")))
        .filter("reach >= low")
        .select(ZONE_COLUMN)
    )
