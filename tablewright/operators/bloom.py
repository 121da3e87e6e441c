"""A semi join by Bloom filter, for more keys than can be broadcast. It is built from built-in functions alone.

Each key sets a few bits of one 64-bit word, so a row is tested with a single read. The words are combined by an
aggregation and broadcast in pages, and their number is bounded however many keys there are.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

MAX_FILTER_BYTES = 128 * 2**20
PAGE_WORDS = 256

# With the most bits, about one absent key in a hundred passes. With the least, one in four does.
MOST_BITS_PER_KEY = 13
LEAST_BITS_PER_KEY = 3


def bloom_semi_join(
    rows: DataFrame, row_hash: Column, hashes: DataFrame, count: int
) -> DataFrame:
    """All rows whose 64-bit hash is among `count` `hashes`, and a few others. The rows are not shuffled.

    If even the largest filter would let most others through, none is built and all rows stay.
    """
    return bloom_split(rows, row_hash, hashes, count)[0]


def bloom_split(
    rows: DataFrame, row_hash: Column, hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """The rows that `bloom_semi_join` keeps, and those that it drops."""
    if count * LEAST_BITS_PER_KEY > 8 * MAX_FILTER_BYTES:
        return rows, rows.filter("false")
    words = PAGE_WORDS * max(
        ceil(min(count * MOST_BITS_PER_KEY / 64, MAX_FILTER_BYTES / 8) / PAGE_WORDS), 1
    )
    marks = min(round(0.45 * 64 * words / max(count, 1)), 6)

    def mask(hashed: Column) -> Column:
        distances = (
            shiftright(xxhash64(hashed), 6 * mark).bitwiseAND(63).cast("int")
            for mark in range(marks)
        )
        return reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", lit(1).cast("long"), by) for by in distances),
        )

    def page(word: Column) -> Column:
        return call_function("div", word, lit(PAGE_WORDS))

    key_hash = col(hashes.columns[0])
    blank = rows.sparkSession.range(words).select(
        col("id").alias("word"), lit(0).cast("long").alias("bits")
    )
    pages = (
        blank.union(hashes.select(pmod(key_hash, words), mask(key_hash)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(page(col("word")).alias("_page"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words"))
    )
    word = pmod(row_hash, words)
    is_marked = get("_words", (word % PAGE_WORDS).cast("int")).bitwiseAND(
        mask(row_hash)
    ) == mask(row_hash)
    passes = (page(word) == col("_page")) & is_marked
    return rows.join(broadcast(pages), passes, "left_semi"), rows.join(
        broadcast(pages), passes, "left_anti"
    )
