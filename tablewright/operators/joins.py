"""Skew-tolerant joins, unions and per-key deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    inline,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tablewright.operators.bloom import bloom_split

MAX_BROADCAST_HASHES = 1_000_000
MAX_BROADCAST_MATCHES = 100_000


def as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. Grouping by the same key before or after
    the join would leave a hot key in a single task. To avoid this, the join uses a copy of the key that the
    optimizer cannot prove equal to the original. Spark still broadcasts a small table automatically.
    """
    keys = as_list(on)
    join_keys = {f"_on_{key}": greatest(key, key) for key in keys}
    return (
        rows.withColumns(join_keys)
        .join(table.withColumns(join_keys).drop(*keys), list(join_keys), how)
        .drop(*join_keys)
    )


def lookup_join_exploded(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Perform an inner `lookup_join` on rows produced by a generator such as `explode`.

    Spark's size estimate ignores the extra rows, so it might broadcast them. It cannot broadcast the
    preserved side of an outer join, so this uses a left join and then drops unmatched rows with a generator.
    A filter would let the optimizer rewrite it back into an inner join.
    """
    keys = as_list(on)
    packed_df = table.select(
        *keys,
        struct(*(name for name in table.columns if name not in keys)).alias("_match"),
    )
    matches = when(col("_match").isNotNull(), array("_match"))
    return lookup_join(rows, packed_df, keys).select(*rows.columns, inline(matches))


def lookup_join_sparse(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Perform a left `lookup_join` where most rows have no match and can skip the shuffle.

    The lookup table must have few columns and be cheap to read more than once.
    """
    if table.count() <= MAX_BROADCAST_MATCHES:
        return lookup_join(rows, broadcast(table), on)
    candidates_df, unmatched_df = split_by_keys(rows, table, on, distinct=False)
    return union_all(
        [lookup_join(candidates_df, table, on), unmatched_df], fill_missing=True
    )


def prefilter(
    table: DataFrame, keys_df: DataFrame, on: str | Sequence[str], distinct: bool = True
) -> DataFrame:
    """Drop most rows with no match in `keys_df` before a join or aggregation by `on`, without shuffling the table.

    Small key sets are broadcast as hashes, and larger ones as a bounded-size Bloom filter. Rows with the same
    key are kept or dropped together. False positives are possible, so the caller must still do the exact join.
    Pass `distinct=False` to skip deduplication if the keys are already unique.
    """
    return split_by_keys(table, keys_df, on, distinct)[0]


def split_by_keys(
    table: DataFrame, keys_df: DataFrame, on: str | Sequence[str], distinct: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split the table into the rows `prefilter` keeps and the rest, which cannot match `keys_df` and can skip a join."""
    dtypes = dict(table.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in as_list(on)))
    hashes = keys_df.select(key_hash.alias("_hash"))
    hashes = hashes.distinct() if distinct else hashes
    hash_count = hashes.count()
    if hash_count > MAX_BROADCAST_HASHES:
        return bloom_split(table, key_hash, hashes, hash_count)
    hashed_df = table.withColumn("_hash", key_hash)
    candidates_df, unmatched_df = (
        hashed_df.join(broadcast(hashes), "_hash", how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def join_stored_rows(
    changes: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left-join a small set of changes to a large table. Both must have one row per key.

    An outer join cannot broadcast its preserved side, so it would shuffle the whole table. Filtering
    the table with a semi join first lets Spark broadcast the changes whenever they are small enough.
    """
    keys = as_list(on)
    return changes.join(table.join(changes, keys, "left_semi"), keys, "left")


def filter_unprocessed(rows: DataFrame, processed_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `processed_df`, an ever-growing log of processed keys.

    The log is read only within the range of the incoming keys. Keys are mostly increasing, so Parquet
    min/max statistics let Spark skip nearly all of it.
    """
    min_key, max_key = (rows.agg(agg_func(key)).scalar() for agg_func in (F.min, F.max))
    return lookup_join(
        rows,
        processed_df.filter(col(key).between(min_key, max_key)).select(key),
        key,
        "left_anti",
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def latest_per_key(rows: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` per key. Rows with the same key and `order` must be identical."""
    return _pick_per_key(rows, as_list(key), order, max_by)


def first_per_key(rows: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest `order` per key. Rows with the same key and `order` must be identical."""
    return _pick_per_key(rows, as_list(key), order, min_by)


def _pick_per_key(
    rows: DataFrame, keys: list[str], order: str, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    # Unlike a window function, partial aggregation reduces a hot key to one row per task before the shuffle.
    return rows.groupBy(*keys).agg(
        *(
            agg_func(name, order).alias(name)
            for name in rows.columns
            if name not in keys
        )
    )
