"""Compare two large snapshots of a keyed table using key-range digests, joining only the ranges that differ.

A digest consists of the row count and the XOR of each row's 128-bit hash. It is independent of row order, so
tasks can partially aggregate digests before the shuffle. Unlike a sum of values, it also detects offsetting
changes. Keys must be unique and non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    shiftleft,
    shiftright,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StructType

from tablewright.functions.times import MICROSECOND_FORMATS
from tablewright.operators.diffs import diff_tables
from tablewright.operators.joins import prefilter, union_all
from tablewright.sources.scratch import materialize

RANGE_COLUMN = "range_start"

# Each level splits a range into at most 2 ** FAN_OUT_BITS subranges. Ranges of about LEAF_ROWS rows are not split.
FAN_OUT_BITS = 12
LEAF_ROWS = 64


def range_start(df: DataFrame, key: str, bits: int) -> Column:
    """Round the key down to a multiple of 2 ** `bits`. Non-integer keys are hashed first."""
    numeric_key = (
        col(key).cast("long")
        if isinstance(df.schema[key].dataType, IntegralType)
        else xxhash64(key)
    )
    return shiftleft(shiftright(numeric_key, bits), bits).alias(RANGE_COLUMN)


def compare_ranges(
    before: DataFrame, after: DataFrame, key: str, bits: int
) -> DataFrame:
    """Return `rows_before`, `rows_after` and a `differs` flag for each non-empty range of 2 ** `bits` keys.

    The keys in a range share all bits above the highest bit set in `varying_bits`.
    """
    hashes = [_row_hash(before, seed).alias(f"hash_{seed}") for seed in (0, 1)]
    numeric_key = range_start(before, key, 0).alias("place")
    hashed_df = union_all(
        snapshot.select(
            range_start(before, key, bits),
            numeric_key,
            *hashes,
            lit(is_after).alias("is_after"),
        )
        for snapshot, is_after in (
            (before, False),
            (_align_schema(before, after), True),
        )
    )
    # Rows that are identical in both snapshots cancel out in the XOR.
    hash_diff = bit_xor("hash_0").bitwiseOR(bit_xor("hash_1"))
    rows_before = count_if(~col("is_after"))
    rows_after = count_if("is_after")
    return hashed_df.groupBy(RANGE_COLUMN).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        ((hash_diff != 0) | (rows_before != rows_after)).alias("differs"),
        F.min("place").bitwiseXOR(F.max("place")).alias("varying_bits"),
    )


def filter_to_ranges(
    df: DataFrame, key: str, ranges: DataFrame, bits: int
) -> DataFrame:
    """Filter `df` to `ranges` without shuffling it. With many ranges, other whole ranges may pass as false positives."""
    row_range = range_start(df, key, bits).alias("_range")
    target_ranges = ranges.select(col(RANGE_COLUMN).alias("_range"))
    return prefilter(
        df.select("*", row_range), target_ranges, "_range", distinct=False
    ).drop("_range")


def narrow_to_differing_ranges(
    before: DataFrame, after: DataFrame, key: str
) -> list[DataFrame]:
    """Filter both snapshots down to small key ranges that differ.

    Each level scans the snapshots once and computes digests only within ranges that differed at the previous level.
    Ranges are sized from the observed keys, so sparse keys and outliers cost at most one extra level.
    """
    snapshots = [before, _align_schema(before, after)]
    filtered_snapshots, bits = snapshots, 63
    while True:
        ranges = materialize(
            compare_ranges(*filtered_snapshots, key, bits).filter("differs")
        )
        filtered_snapshots = [
            filter_to_ranges(snapshot, key, ranges, bits) for snapshot in snapshots
        ]
        size = greatest("rows_before", "rows_after")
        max_size, varying_bits = (
            ranges.filter(size > 2 * LEAF_ROWS)
            .agg(F.max(size), F.max("varying_bits"))
            .first()
        )
        if not varying_bits:
            return filtered_snapshots
        bits = max(
            varying_bits.bit_length()
            - min((max_size // LEAF_ROWS).bit_length(), FAN_OUT_BITS),
            0,
        )


def diff_by_digests(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compute the same result as `diff_tables` for snapshots that are mostly equal and too large to shuffle."""
    return diff_tables(*narrow_to_differing_ranges(before, after, key), key)


def _align_schema(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Cast `df` to the schema of `reference_df`, since equal values need matching types to hash the same."""
    return df.select(
        *(
            col(field.name).cast(field.dataType)
            for field in reference_df.schema.toNullable()
        )
    )


def _row_hash(df: DataFrame, seed: int) -> Column:
    """Hash a row null-safely. Spark's hashes skip nulls, even nested ones, so (1, null) and (null, 1) would collide."""
    nested_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, StructType))
    }
    values = [
        to_json(name, MICROSECOND_FORMATS) if name in nested_cols else name
        for name in df.columns
    ]
    return xxhash64(lit(seed), *values, *map(isnull, df.columns))
