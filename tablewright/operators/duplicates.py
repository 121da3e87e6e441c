"""Find duplicate records that match under a dialect's comparison rules, either directly or transitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tablewright.dialects import MYSQL
from tablewright.functions.text import comparison_key
from tablewright.operators.joins import lookup_join, lookup_join_exploded
from tablewright.sources.scratch import iterate


def find_duplicate_edges(
    rows: DataFrame, key: str, match_keys: Sequence[Column]
) -> DataFrame:
    """For each match key, return edges from duplicate rows (`high`) to the matching row with the lowest key (`low`).

    All match keys must have the same type, and nulls never match. A group of n matching rows yields n - 1 edges.
    """
    exploded_df = rows.select(
        col(key).alias("high"), posexplode(array(*match_keys)).alias("trait", "value")
    ).dropna()
    duplicate_groups = (
        exploded_df.groupBy("trait", "value")
        .agg(F.min("high").alias("low"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return (
        lookup_join_exploded(exploded_df, duplicate_groups, ["trait", "value"])
        .filter("high > low")
        .select("high", "low")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) until each node points directly to the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in the path length, the
    edge count never increases, and no node's adjacency list is ever collected.
    """
    return iterate(
        links, lambda edges: _small_star(_large_star(edges)), _is_star_forest
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a lower one."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(links, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(links, min_neighbours, "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Return each customer's `cluster_id` and `cluster_size`, matching on normalized email or on phone.

    Phone numbers with no digit from 1 to 9 are treated as placeholders and never match.
    """
    phone = when(col("phone").rlike("[1-9]"), col("phone"))
    links = find_duplicate_edges(
        customers, "customer_id", [comparison_key(col("email"), MYSQL), phone]
    )
    members = connected_components(links).toDF("customer_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_df = customers.join(members, "customer_id", "left").select(
        "customer_id", coalesce("cluster_id", "customer_id").alias("cluster_id")
    )
    return lookup_join(clustered_df, cluster_sizes, "cluster_id").fillna(
        1, "cluster_size"
    )
