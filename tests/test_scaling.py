"""Execution properties that do not affect results but determine whether jobs scale to large, skewed tables."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from tablewright.operators import bloom, duplicates, joins
from tablewright.operators.cascades import mark_orphans, mark_removals, with_orphan_flag
from tablewright.operators.joins import (
    lookup_join,
    lookup_join_exploded,
    lookup_join_sparse,
)
from tablewright.operators.statements import fire_total_triggers
from tablewright.queries import lookups, totals
from tablewright.queries.listing import all_queries, get_reference_sql
from tablewright.session import temporary_settings
from tablewright.shop import ORDERS, SHOP
from tablewright.sources.scratch import ScratchSpace
from tests.support import (
    NOW,
    collect_multiset,
    collect_by_key,
    get_executed_plan,
    create_df,
    run_sql,
    count_shuffled_rows,
)

# Simulate large tables: disable automatic broadcasts and lower the partition size thresholds to a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}

# Queries that do most of their work in the returned DataFrame's plan rather than in an earlier write.
READ_ONLY_QUERIES = """
    active_product_stock active_products_by_name change_feed_conflicts changed_catalog_rows changelog_status
    count_preconditions customers_by_email diff_order_items foreign_key_violations items_for_orders key_gaps
    key_update_violations latest_orders_by_status monthly_order_report order_total_drift orders_in_date_range
    pending_edits pending_order_fulfilment primary_key_violations products_by_name_prefix replay_total_triggers
    scalar_expressions sql_routine_calls stock_availability stock_check_as_of stock_running_balance stock_shortfall
    totals_after_update unique_violations profile_stored_columns
""".split()

# These queries fall back to batched Python execution for rows that built-in functions cannot handle.
PYTHON_OPERATOR_BY_QUERY = {
    "migrate_user_profiles": "ArrowEvalPython",
    "reserve_stock_in_order": "MapInArrow",
    "stock_calls_in_order": "MapInArrow",
}


@pytest.mark.parametrize("name", [*READ_ONLY_QUERIES, *PYTHON_OPERATOR_BY_QUERY])
def test_plan_avoids_cross_joins_single_partition_sorts_and_unexpected_udfs(
    spark, awkward_dir, name
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = (
            all_queries()[name](spark, awkward_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .splitlines()
        )
    python_operators = set(
        re.findall(r"\w*(?:EvalPython|InArrow|InPandas)\w*", "\n".join(plan_lines))
    )
    assert python_operators == (
        {PYTHON_OPERATOR_BY_QUERY[name]} if name in PYTHON_OPERATOR_BY_QUERY else set()
    )
    for line, next_line in zip(plan_lines, plan_lines[1:]):
        assert not any(
            operator in line for operator in ("CartesianProduct", "NestedLoopJoin")
        )
        assert "SinglePartition" not in line or "partial_" in next_line


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        joined = lookup_join(
            df, df.where("key < 400").groupBy("key").count(), "key", how
        )
        assert "skew=true" in get_executed_plan(
            joined.groupBy("key").agg(F.sum(F.hash("*")))
        )


def test_exploded_rows_are_never_broadcast(spark):
    exploded_df = spark.range(10).select(
        explode(sequence("id", lit(5000))).alias("key")
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "id AS value")
    joined = lookup_join_exploded(exploded_df, lookup_df, "key").where("value > 1990")
    assert "LeftOuter, BuildRight" in get_executed_plan(joined)
    assert joined.count() == 40


def test_prefilter_broadcasts_keys_only_within_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 3)
    table = spark.range(100)
    assert (
        joins.prefilter(table, table.selectExpr("int(id % 3) AS id"), "id").count() == 3
    )
    assert "bit_or" in get_executed_plan(joins.prefilter(table, spark.range(4), "id"))


@pytest.mark.parametrize(
    "name", ["count_preconditions", "totals_after_update", "load_orders"]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    query = all_queries()[name]
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        assert collect_multiset(query(spark, awkward_dir)) == Counter(
            run_sql(awkward_dir, get_reference_sql(query))[1]
        )


@pytest.fixture
def too_many_keys_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_MATCHES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.usefixtures("too_many_keys_to_broadcast")
def test_orphan_checks_and_cascades_avoid_shuffling_unaffected_rows(spark):
    order_items = spark.range(100_000).selectExpr(
        "id AS order_item_id", "id div 100 AS order_id", "id % 10 AS product_id"
    )
    tables = {
        "customers": spark.range(1, 100).toDF("customer_id"),
        "products": spark.range(10).toDF("product_id"),
        "orders": spark.range(1000).selectExpr(
            "id AS order_id", "id % 100 AS customer_id"
        ),
        "order_items": order_items,
    }
    checked = mark_orphans(tables, SHOP)["order_items"]
    assert count_shuffled_rows(checked) < 10_000 and collect_multiset(
        checked, "orphaned"
    ) == {(True,): 1000, (False,): 99_000}

    deletes = {
        "customers": create_df(spark, "customer_id bigint, step bigint", [(7, 1)])
    }
    marked = mark_removals(tables, SHOP, deletes, ScratchSpace(spark))["order_items"]
    assert count_shuffled_rows(marked) < 10_000 and collect_multiset(
        marked, "removed_at"
    ) == {(1,): 1000, (None,): 99_000}


@pytest.mark.usefixtures("too_many_keys_to_broadcast")
def test_total_triggers_shuffle_only_affected_orders(spark):
    orders = spark.range(50_000).selectExpr(
        "id AS order_id", "decimal(0) AS total_amount"
    )
    orders = create_df(spark, ORDERS.schema, []).unionByName(
        orders, allowMissingColumns=True
    )
    order_items = orders.selectExpr(
        "order_id", "2 AS quantity", "decimal(1) AS unit_price"
    )
    deltas = spark.range(10).selectExpr(
        "id AS change_seq", "id AS order_id", "1 AS amount", "true AS holds_line"
    )
    refreshed = fire_total_triggers(orders, order_items, deltas, NOW)
    assert count_shuffled_rows(refreshed) < 5000 and collect_multiset(
        refreshed, "total_amount"
    ) == {(3,): 10, (0,): 49_990}


@pytest.mark.usefixtures("too_many_keys_to_broadcast")
@pytest.mark.parametrize("filter_bytes", [2048, 8], ids=["crowded filter", "no filter"])
def test_sparse_lookup_matches_regular_lookup_with_null_and_duplicate_keys(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    df = spark.range(30_000).selectExpr("nullif(id % 20000, 5) AS key", "id")
    lookup_df = spark.range(5000).selectExpr(
        "nullif(id % 4000, 6) AS key", "id AS value"
    )
    assert collect_multiset(
        lookup_join_sparse(df, lookup_df, "key")
    ) == collect_multiset(lookup_join(df, lookup_df, "key"))


def test_null_foreign_key_is_not_orphaned_and_duplicate_parents_fan_out(spark):
    children = create_df(spark, "key bigint", [(None,), (1,), (2,), (3,), (4,)])
    parents = create_df(
        spark,
        "id bigint, orphaned boolean",
        [(1, False), (2, False), (2, False), (3, True)],
    )
    expected = [(None, False), (1, False), (2, False), (2, False), (3, True), (4, True)]
    assert collect_multiset(with_orphan_flag(children, {"key": parents})) == Counter(
        expected
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(order_date,2023-10-01" in get_executed_plan(
            lookups.orders_in_date_range(spark, sample_dir)
        )
        plan = get_executed_plan(totals.order_totals(spark, sample_dir))
    assert (
        "ReadSchema: struct<order_id:bigint,quantity:int,unit_price:decimal(10,2)>"
        in plan
    )
    assert "partial_sum" in plan


def test_latest_orders_apply_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_executed_plan(
        lookups.latest_orders_by_status(spark, sample_dir)
    )


def test_connected_components_converge_quickly_on_long_chains(spark, monkeypatch):
    iterations = []
    large_star = duplicates._large_star
    monkeypatch.setattr(
        duplicates,
        "_large_star",
        lambda edges: iterations.append(1) or large_star(edges),
    )
    ascending = list(range(1000))
    shuffled = Random(0).sample(range(1000, 2000), 1000)
    edges = [
        (max(pair), min(pair))
        for chain in (ascending, shuffled)
        for pair in zip(chain, chain[1:])
    ]

    component_by_node = collect_by_key(
        duplicates.connected_components(
            create_df(spark, "high bigint, low bigint", edges)
        ),
        "high",
        "low",
    )

    assert component_by_node == {
        node: node // 1000 * 1000 for node in range(2000) if node % 1000
    }
    assert len(iterations) <= 12
