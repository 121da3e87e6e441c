"""Test that Bloom filters and range digests match plain join results while shuffling far fewer rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, xxhash64

from tablewright.operators import bloom, joins
from tablewright.operators.bloom import bloom_semi_join
from tablewright.operators.diffs import diff_tables
from tablewright.operators.digests import compare_ranges, diff_by_digests
from tablewright.operators.mutations import find_absent_rows
from tablewright.plans.reconcile import reconcile, repairs_table_name
from tablewright.session import temporary_settings
from tests.support import (
    collect_multiset,
    collect_by_key,
    create_df,
    count_shuffled_rows,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "filter_bytes, most_others", [(2**20, 0.02), (8192, 0.3), (2048, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, filter_bytes, most_others
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    result_df = bloom_semi_join(
        df, xxhash64("id"), keys_df.select(xxhash64("id")), 20_000
    )
    counts = collect_by_key(
        result_df.groupBy((col("id") % 10 == 0).alias("is_wanted")).count(),
        "is_wanted",
        "count",
    )
    assert counts[True] == 20_000 and counts[False] <= most_others * 180_000


def test_batch_over_broadcast_limit_matches_anti_join_with_less_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 1000)
    target_df = spark.range(0, 1_000_000, 2)
    batch_df = spark.range(0, 1_000_000, 201).withColumn("place", col("id"))
    with temporary_settings(spark, NO_BROADCASTS):
        actual = find_absent_rows(target_df, batch_df, "id", "place")
        baseline = batch_df.join(target_df, "id", "left_anti")
        assert count_shuffled_rows(actual) < count_shuffled_rows(
            baseline
        ) / 20 and collect_multiset(actual) == collect_multiset(baseline)


KEY_EXPRESSIONS = {
    "dense": "id - 50000",
    "sparse": f"if(id = 7, {2**63 - 1}, id * 1000003)",
    "text": "md5(string(id))",
}


@pytest.mark.parametrize("key", KEY_EXPRESSIONS.values(), ids=KEY_EXPRESSIONS)
def test_diff_by_digests_matches_full_join_with_less_shuffle(spark, key):
    before_df = (
        spark.range(100_000)
        .filter("id != 5")
        .selectExpr(f"{key} AS key", "id % 7 AS value")
    )
    changed_value_expr = "if(id % 9973 = 0, 9, id % 7) AS value"
    after_df = (
        spark.range(100_003)
        .filter("id != 70000")
        .selectExpr(f"{key} AS key", changed_value_expr)
    )
    with temporary_settings(spark, NO_BROADCASTS):
        actual = diff_by_digests(before_df, after_df, "key")
        baseline = diff_tables(before_df, after_df, "key")
        assert count_shuffled_rows(actual) < count_shuffled_rows(baseline) / 40
        assert collect_multiset(
            actual, "key", "old.value", "new.value"
        ) == collect_multiset(baseline, "key", "old.value", "new.value")


def test_digests_detect_offsetting_changes_and_moved_nulls(spark):
    schema = "key long, a int, b int, list array<int>"
    unchanged = [(-1, None, None, None), (9, 1, 1, [1])]
    before = [
        (0, 1, 0, []),
        (1, 2, 0, []),
        (2, None, 1, []),
        (4, 0, 0, [None, 1]),
        (6, 0, 0, []),
        *unchanged,
    ]
    after = [
        (0, 2, 0, []),
        (1, 1, 0, []),
        (2, 1, None, []),
        (4, 0, 0, [1, None]),
        (7, 0, 0, []),
        *unchanged,
    ]
    upcast_df = create_df(spark, schema, after).select(
        "list", "b", col("a").cast("long"), "key"
    )
    ranges_df = compare_ranges(create_df(spark, schema, before), upcast_df, "key", 1)
    assert collect_by_key(ranges_df, "range_start", "differs") == {
        -2: False,
        0: True,
        2: True,
        4: True,
        6: True,
        8: False,
    }
    assert diff_by_digests(upcast_df.limit(0), upcast_df.limit(0), "key").isEmpty()


def test_reconcile_repairs_mismatched_rows_and_is_idempotent(spark, database):
    source_df = create_df(
        spark, "id long, v int", [(-1, 1), (0, 1), (1, 2), (255, 3), (256, 1), (900, 1)]
    )
    replica_df = create_df(
        spark,
        "id long, v int",
        [(0, 2), (1, 1), (255, 3), (256, 1), (600, 1), (900, 1)],
    )
    database.publish(replace={"t": replica_df})

    assert sorted(collect_multiset(reconcile(source_df, database, "t"))) == [
        (-256, 1, 0, 1, 0, 0, -1, 1),
        (0, 3, 3, 0, 0, 2, 0, 3),
        (256, 1, 1, 0, 0, 0, None, 1),
        (512, 0, 1, 0, 1, 0, 600, 0),
        (768, 1, 1, 0, 0, 0, None, 1),
    ]
    assert collect_multiset(database.read("t")) == collect_multiset(source_df)
    repairs_df = database.read(repairs_table_name("t")).selectExpr(
        "id", "old.v AS was", "new.v AS is"
    )
    assert collect_by_key(repairs_df, "id", "was", "is") == {
        -1: (None, 1),
        0: (2, 1),
        1: (1, 2),
        600: (1, None),
    }
    assert (
        reconcile(source_df, database, "t")
        .filter("first_bad_key IS NOT NULL")
        .isEmpty()
        and database.version == 2
    )
