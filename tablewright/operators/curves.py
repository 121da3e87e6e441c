"""Hilbert curve ordering for clustering rows on multiple dimensions.

Each dimension is first mapped to a quantile bucket, so its type, range and skew do not matter. The buckets are
then used as coordinates on a Hilbert curve. Unlike Z-order, the curve has no jumps, so any contiguous segment
covers a narrow range in every dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    from_json,
    get,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from tablewright.functions.times import MICROSECOND_FORMATS
from tablewright.operators.ordered import with_bucket_index

SAMPLES_PER_RANK = 16


def with_curve_index(
    df: DataFrame,
    dimensions: Sequence[Column],
    row_count: int,
    bits: int,
    output_col: str,
) -> DataFrame:
    """Add a Hilbert index over 2 ** `bits` quantile buckets per dimension, estimated from a bounded sample."""
    axes = {f"_axis_{i}": expr for i, expr in enumerate(dimensions)}
    sample_df = df.sample(
        fraction=min(1.0, (SAMPLES_PER_RANK << bits) / max(row_count, 1)), seed=0
    )
    sorted_values = sample_df.agg(
        *(sort_array(collect_list(expr)).alias(axis) for axis, expr in axes.items())
    )
    quantiles = sorted_values.select(
        *(_quantile_boundaries(axis, 1 << bits).alias(axis) for axis in axes)
    )
    # Embed the quantiles in the plan as literals so that retried tasks use the same boundaries.
    quantiles_json = quantiles.select(
        *(to_json(axis, MICROSECOND_FORMATS) for axis in axes)
    ).first()
    for (axis, expr), bounds_json in zip(axes.items(), quantiles_json):
        bounds = from_json(
            lit(bounds_json), quantiles.schema[axis].dataType, MICROSECOND_FORMATS
        )
        df = with_bucket_index(df, bounds, (1 << bits) - 1, expr, axis)
    return with_hilbert_index(df, list(axes), bits, output_col)


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the coordinate columns `axes`, each `bits` bits wide, with their Hilbert curve index.

    Follows Skilling, "Programming the Hilbert curve" (2004): starting at the most significant bit, invert or swap
    the lower bits to match the curve's orientation. Interleaving the bits of all axes then gives the index's Gray code.
    """
    first_axis = col(axes[0])
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set, swap_mask = getbit(axis, lit(bit)) == 1, first_axis.bitwiseXOR(
                col(axis)
            ).bitwiseAND(low_mask)
            masks = {axis: when(is_set, 0), axes[0]: when(is_set, low_mask)}
            df = df.withColumns(
                {
                    name: col(name).bitwiseXOR(masks[name].otherwise(swap_mask))
                    for name in masks
                }
            )
    interleaved = [
        getbit(axis, lit(bit)).cast("long")
        for bit in range(bits)
        for axis in reversed(axes)
    ]
    df = df.withColumn(
        output_col,
        sum(shiftleft(digit, position) for position, digit in enumerate(interleaved)),
    )
    for step in range((len(interleaved) - 1).bit_length()):
        df = df.withColumn(
            output_col, col(output_col).bitwiseXOR(shiftright(output_col, 1 << step))
        )
    return df.drop(*axes)


def _quantile_boundaries(array_col: str, num_buckets: int) -> Column:
    """Return the elements that split a sorted array into `num_buckets` equal-sized buckets."""
    indices = sequence(lit(1), lit(num_buckets - 1))
    return transform(
        indices, lambda i: get(array_col, floor(i / num_buckets * size(array_col)))
    )
