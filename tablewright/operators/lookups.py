"""Batch equivalents of database index lookups.

Requests are reduced to one row per lookup key before being joined to the table, which avoids a
many-to-many join explosion when a key is frequent on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    row_number,
    sort_array,
    struct,
)

from tablewright.dialects import Dialect
from tablewright.functions.logic import or_zero
from tablewright.functions.text import comparison_keys
from tablewright.functions.times import moment
from tablewright.operators.joins import lookup_join, lookup_join_exploded, prefilter
from tablewright.operators.ordered import number_rows

# The number of rows matching a request, and the sum, min and max of their keys (the table's first column).
MATCH_SUMMARY_COLUMNS = ("match_count", "key_sum", "first_key", "last_key")


def filter_requested_rows(
    table: DataFrame, requests: DataFrame, column: str, narrowed_by: str
) -> DataFrame:
    """Return rows matching a request on `column` and `narrowed_by`. A request's null `narrowed_by` is a wildcard."""
    requested_keys = requests.groupBy(column).agg(
        bool_or(col(narrowed_by).isNull()).alias("_all")
    )
    requested_pairs = requests.select(
        column, narrowed_by, lit(True).alias("_named")
    ).distinct()
    candidates = lookup_join(
        lookup_join(table, requested_keys, column, "inner"),
        requested_pairs,
        [column, narrowed_by],
    )
    return candidates.filter(col("_all") | col("_named")).select(table.columns)


def match_text(
    table: DataFrame, column: str, requests: DataFrame, dialects: Sequence[Dialect]
) -> DataFrame:
    """Return rows where `column` equals a `search_text`, per `dialect`, with `request_count` and `first_request_id`."""
    search_terms = (
        requests.select(
            "request_id", inline(comparison_keys(col("search_text"), dialects))
        )
        .groupBy("dialect", "compared")
        .agg(
            count("*").alias("request_count"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    keyed_rows = table.select("*", inline(comparison_keys(col(column), dialects)))
    return lookup_join_exploded(keyed_rows, search_terms, ["dialect", "compared"]).drop(
        "compared"
    )


def match_prefixes(
    table: DataFrame, key: str, column: str, requests: DataFrame
) -> DataFrame:
    """Return rows where `column` starts with a `search_text`, with `request_count` and `longest_prefix`."""
    search_terms = requests.groupBy("search_text").agg(
        count("*").alias("request_count")
    )
    matches = (
        lookup_join_exploded(
            _explode_prefixes(table, key, column, requests), search_terms, "search_text"
        )
        .groupBy(key)
        .agg(
            F.sum("request_count").alias("request_count"),
            F.max("length").alias("length"),
        )
    )
    return (
        table.join(matches, key)
        .withColumn("longest_prefix", left(column, "length"))
        .drop("length")
    )


def _explode_prefixes(
    table: DataFrame, key: str, column: str, requests: DataFrame
) -> DataFrame:
    """Explode each string into one prefix per requested `length`, so a prefix search becomes an equi-join."""
    prefix_lengths = requests.agg(
        sort_array(collect_set(length("search_text")))
    ).scalar()
    return (
        table.select(
            key,
            column,
            length(column).alias("full_length"),
            prefix_lengths.alias("lengths"),
        )
        .withColumn("length", explode(F.slice("lengths", 1, col("full_length") + 1)))
        .filter("length <= full_length")
        .select(key, "length", left(column, "length").alias("search_text"))
    )


def summarize_equality_matches(
    table: DataFrame, requests: DataFrame, column: str, narrowed_by: str | None = None
) -> DataFrame:
    """Add `MATCH_SUMMARY_COLUMNS` per request, matching as in `filter_requested_rows`. A null `column` never matches."""
    filter_value = col(narrowed_by) if narrowed_by else lit(None).cast("int")
    # Each row matches both its own value and the null wildcard. Wrapping in a struct makes the join null-safe.
    match_values = explode(array_distinct(array(filter_value, lit(None)))).alias(
        "_value"
    )
    summaries = (
        table.select("*", match_values)
        .groupBy(column, "_value")
        .agg(*_match_aggregates(table.columns[0]))
    )
    keyed_requests = requests.withColumn("_value", filter_value)
    join_sides = (
        df.withColumn("_value", struct("_value")) for df in (keyed_requests, summaries)
    )
    return _fill_unmatched_with_zero(
        lookup_join(*join_sides, [column, "_value"]).drop("_value")
    )


def summarize_prefix_matches(
    table: DataFrame, requests: DataFrame, column: str
) -> DataFrame:
    """Add `MATCH_SUMMARY_COLUMNS` to each request for the rows where `column` starts with its `search_text`."""
    key = table.columns[0]
    search_terms = requests.select("search_text")
    prefixes = prefilter(
        _explode_prefixes(table, key, column, requests), search_terms, "search_text"
    )
    return _fill_unmatched_with_zero(
        lookup_join(
            requests,
            prefixes.groupBy("search_text").agg(*_match_aggregates(key)),
            "search_text",
        )
    )


def summarize_all_rows(table: DataFrame) -> DataFrame:
    """Return a single row of `MATCH_SUMMARY_COLUMNS` for the whole table."""
    return _fill_unmatched_with_zero(table.agg(*_match_aggregates(table.columns[0])))


def _match_aggregates(key: str) -> list[Column]:
    aggregates = (
        count("*"),
        F.sum(col(key).cast("decimal(38,0)")),
        F.min(key),
        F.max(key),
    )
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, MATCH_SUMMARY_COLUMNS)
    ]


def _fill_unmatched_with_zero(summaries: DataFrame) -> DataFrame:
    return summaries.withColumns(
        {name: or_zero(name) for name in ("match_count", "key_sum")}
    )


def orders_between(orders: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return orders from `start` (inclusive) to `end` (exclusive), with a newest-first `sort_rank`."""
    order_date = col("order_date")
    in_range = orders.filter((order_date >= moment(start)) & (order_date < moment(end)))
    age_seconds = (moment(end) - order_date).cast("decimal(18,6)")
    return number_rows(in_range, [age_seconds, "order_id"], "sort_rank").rows


def latest_orders_per_status(orders: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` orders for each status, with their `sort_rank`.

    Spark also applies the rank limit before the shuffle, so even a skewed status shuffles few rows.
    """
    newest_first = Window.partitionBy("status").orderBy(desc("order_date"), "order_id")
    return orders.withColumn("sort_rank", row_number().over(newest_first)).filter(
        col("sort_rank") <= limit
    )


def active_catalog(products: DataFrame) -> DataFrame:
    """Return active products with a `sort_rank` ordered by name."""
    return number_rows(
        products.filter("is_active"), ["product_name", "product_id"], "sort_rank"
    ).rows
