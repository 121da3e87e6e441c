"""Row numbers, running sums and lag/lead values that avoid processing a whole table or skewed group in one task.

A standard window sorts each group in a single task. This module uses a bounded sample to find oversized
groups and range-partitions them into slices of consecutive rows. The window then runs per slice, and
state from preceding slices is carried over through one summary row per slice.

Slice boundaries are embedded in the query plan as literals, so slice assignment depends only on the row
and stays deterministic when a task is retried after executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tablewright.functions.logic import or_zero
from tablewright.functions.times import MICROSECOND_FORMATS
from tablewright.session import collect_bounded, get_shuffle_partitions

SLICE = "_slice"

# Slices are sized for the session's parallelism, within these bounds.
MIN_SLICES = 4
MAX_SLICES = 40_000
MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 5_000_000
SAMPLES_PER_SLICE = 20


class NumberedRows(NamedTuple):
    rows: DataFrame
    last_number: int


def number_rows(
    rows: DataFrame, order_by: Sequence[str | Column], name: str, after: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers from `after` + 1 by ascending `order_by`, which must have no ties."""
    sliced_window = SlicedWindow(rows, order_by)
    sliced = sliced_window.assign(rows)
    slice_sizes = dict(
        collect_bounded(
            sliced.groupBy(SLICE).count(), "slices", sliced_window.cut_count + 1
        )
    )
    offsets = list(
        accumulate(
            (slice_sizes.get(i, 0) for i in range(sliced_window.cut_count + 1)),
            initial=after,
        )
    )
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col(SLICE))
    return NumberedRows(
        sliced.withColumn(
            name, offset + row_number().over(sliced_window.window())
        ).drop(SLICE),
        offsets[-1],
    )


def with_bucket_index(
    rows: DataFrame,
    bounds: Column,
    max_bounds: int,
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add a bucket index: the number of `bounds` less than `value`, or less than or equal to it if `inclusive`.

    `bounds` must be a sorted array of at most `max_bounds` elements. The binary search is unrolled into one
    projection per step so that Spark can compile it.
    """
    result = rows.withColumns({name: lit(0), "_position": value})
    bucket_index = col(name)
    search_value = col("_position")
    for bit in reversed(range(max_bounds.bit_length())):
        candidate_index = bucket_index + (1 << bit)
        bound = try_element_at(bounds, candidate_index)
        should_advance = bound <= search_value if inclusive else bound < search_value
        result = result.withColumn(
            name, when(should_advance, candidate_index).otherwise(bucket_index)
        )
    return result.drop("_position")


class SlicedWindow:
    """An ascending window over groups of `rows` that splits large groups into slices to mitigate skew.

    `order_by` must have no ties within a group. Methods accept `rows` or any DataFrame with the same
    ordering columns; results are independent of the slice boundaries.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str | Column],
        within: Sequence[str] = (),
    ):
        self.within = list(within)
        self.order_by = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        self._group_hash = xxhash64(*self.within) if self.within else lit(0)
        sort_columns = [*map(col, self.within), *self.order_by]
        self._position = struct(
            *(
                sort_column.alias(f"part_{i}")
                for i, sort_column in enumerate(sort_columns)
            )
        )

        sort_keys = rows.select(
            self._group_hash.alias("group"), self._position.alias("position")
        )
        boundaries = _choose_slice_boundaries(sort_keys)
        self.cut_count = len(boundaries)
        self._cut_groups = {boundary.group for boundary in boundaries}
        # A single JSON literal is much cheaper to send and plan than one literal per value.
        boundaries_json = lit(
            f"[{','.join(boundary.position for boundary in boundaries)}]"
        )
        boundaries_type = ArrayType(sort_keys.schema["position"].dataType)
        self._cuts = sort_array(
            from_json(boundaries_json, boundaries_type, MICROSECOND_FORMATS)
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column: the number of slice boundaries at or before the row."""
        return with_bucket_index(
            rows, self._cuts, self.cut_count, self._position, SLICE
        )

    def in_cut_groups(self, rows: DataFrame) -> DataFrame:
        """Filter to rows in groups that span multiple slices."""
        return rows.filter(self._group_hash.isin(sorted(self._cut_groups)))

    def window(self, backwards: bool = False) -> WindowSpec:
        """Return an ordered window spec partitioned by group and slice."""
        sort_columns = (
            [column.desc() for column in self.order_by] if backwards else self.order_by
        )
        return Window.partitionBy(*self.within, SLICE).orderBy(*sort_columns)

    def running_sum(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running sum of `value` within each group, including the current row. Nulls count as 0."""
        slice_sum = F.sum(value).over(
            self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        with_carry, carry = self._carry(rows, F.sum(value), F.sum)
        return with_carry.withColumn(name, or_zero(slice_sum) + or_zero(carry)).drop(
            SLICE, "_carry"
        )

    def previous(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the previous non-null `value` in the group (lag, ignoring nulls)."""
        return self._nearest(rows, value, name, backwards=False)

    def following(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the next non-null `value` in the group (lead, ignoring nulls)."""
        return self._nearest(rows, value, name, backwards=True)

    def _nearest(
        self, rows: DataFrame, value: Column, name: str, backwards: bool
    ) -> DataFrame:
        def last_non_null(column: Column) -> Column:
            return last(column, ignorenulls=True)

        sort_key = self.order_by[0] if len(self.order_by) == 1 else self._position
        last_in_slice = (min_by if backwards else max_by)(
            value, when(value.isNotNull(), sort_key)
        )
        with_carry, carry = self._carry(rows, last_in_slice, last_non_null, backwards)
        nearest_in_slice = last_non_null(value).over(
            _rows_before(self.window(backwards))
        )
        return with_carry.withColumn(name, coalesce(nearest_in_slice, carry)).drop(
            SLICE, "_carry"
        )

    def _carry(
        self,
        rows: DataFrame,
        slice_aggregate: Column,
        combine: Callable[[Column], Column],
        backwards: bool = False,
    ) -> tuple[DataFrame, Column]:
        """Return the rows with slices assigned, and a column combining the aggregates of the group's preceding slices."""
        sliced = self.assign(rows)
        if not self.cut_count:
            return sliced, lit(None)
        keys = [*self.within, SLICE]
        group_window = Window.partitionBy(*self.within).orderBy(
            desc(SLICE) if backwards else SLICE
        )
        carry_by_slice = (
            self.assign(self.in_cut_groups(rows))
            .groupBy(keys)
            .agg(slice_aggregate.alias("_carry"))
            .withColumn(
                "_carry", combine(col("_carry")).over(_rows_before(group_window))
            )
            .withColumnsRenamed({key: f"_of_{key}" for key in keys})
        )
        join_conditions = [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
        # Safe to broadcast: only slices adjacent to a boundary have a row, so there are at most two per boundary.
        joined = sliced.join(broadcast(carry_by_slice), join_conditions, "left")
        return joined.drop(*(f"_of_{key}" for key in keys)), col("_carry")


def _rows_before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_count(row_count: int, num_partitions: int) -> int:
    # Slices are hash-partitioned, so using several per partition reduces skew from hash collisions.
    target_slices = min(4 * num_partitions, row_count // MIN_SLICE_ROWS)
    return min(max(MIN_SLICES, target_slices, row_count // MAX_SLICE_ROWS), MAX_SLICES)


def _choose_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return sampled sort keys as JSON, spaced about one slice apart in each group larger than a slice."""
    row_count = sort_keys.count()
    if not row_count:
        return []
    sample_size = SAMPLES_PER_SLICE * _slice_count(
        row_count, get_shuffle_partitions(sort_keys.sparkSession)
    )
    sample = (
        sort_keys.sample(fraction=min(1.0, sample_size / row_count), seed=0)
        .orderBy("position")
        .withColumn("position", to_json("position", MICROSECOND_FORMATS))
    )
    boundaries = []
    for _, group_rows in groupby(
        collect_bounded(sample, "sampled rows", 4 * sample_size),
        key=lambda row: row.group,
    ):
        boundaries += list(group_rows)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    return boundaries
