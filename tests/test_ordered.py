from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, last, lit

from tablewright.operators import balances, ordered
from tablewright.operators.balances import compute_bounded_balance
from tablewright.operators.lookups import orders_between
from tablewright.operators.ordered import SLICE, SlicedWindow, number_rows
from tablewright.session import temporary_settings
from tests.support import THEN, collect_multiset, collect_by_key, create_df


@pytest.fixture(autouse=True)
def many_slices(monkeypatch):
    """Lower the minimum slice size so that small test inputs are split like a large table."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 50)


@pytest.fixture(scope="module")
def events(spark):
    """Events with two hot keys (one null), many small groups, tied timestamps and long runs of null values."""
    rng = Random(0)
    rows = [
        (
            key,
            rng.choice([None, 'h"o\\t 🌿', f"g{rng.randrange(200)}"]),
            THEN + timedelta(microseconds=rng.randrange(3)),
            None if key % 1000 < 600 else rng.randint(-9, 9),
        )
        for key in range(-1500, 1500)
    ]
    return create_df(
        spark, "id bigint, grp string, time timestamp_ntz, value int", rows
    ).repartition(5)


def test_sliced_windows_match_native_windows(events):
    sliced_window = SlicedWindow(events, ["time", "id"], within=["grp"])
    value = col("value")
    native_window = Window.partitionBy("grp").orderBy("time", "id")
    last_non_null = last(value, ignorenulls=True)
    preceding_frame = (Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("grp").orderBy(desc("time"), desc("id"))

    def collect_expected(expr):
        return collect_multiset(events.withColumn("x", expr))

    assert collect_multiset(
        sliced_window.running_sum(events, value, "x")
    ) == collect_expected(coalesce(F.sum(value).over(native_window), lit(0)))
    assert collect_multiset(
        sliced_window.previous(events, value, "x")
    ) == collect_expected(
        last_non_null.over(native_window.rowsBetween(*preceding_frame))
    )
    assert collect_multiset(
        sliced_window.following(events, value, "x")
    ) == collect_expected(
        last_non_null.over(reverse_window.rowsBetween(*preceding_frame))
    )


def test_only_hot_keys_are_split_into_small_slices(events):
    slice_stats = collect_by_key(
        SlicedWindow(events, ["time", "id"], within=["grp"])
        .assign(events)
        .groupBy("grp", SLICE)
        .count()
        .groupBy("grp")
        .agg(count("*").alias("slices"), F.max("count").alias("largest")),
        "grp",
        "slices",
        "largest",
    )
    assert max(max_rows for _, max_rows in slice_stats.values()) < 3000 / 15
    assert {
        group for group, (slice_count, _) in slice_stats.items() if slice_count > 1
    } == {None, 'h"o\\t 🌿'}


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(events, partitions):
    numbered, last_number = number_rows(
        events.repartition(partitions), ["grp", -col("id")], "n", after=2**40
    )
    sorted_rows = sorted(
        collect_by_key(events, "id", "grp").items(),
        key=lambda item: (item[1] or "", -item[0]),
    )
    assert collect_by_key(numbered, "id", "n") == {
        key: 2**40 + rank for rank, (key, _) in enumerate(sorted_rows, start=1)
    }
    assert last_number == 2**40 + 3000


def test_numbering_empty_input_does_not_advance_sequence(events):
    numbered, last_number = number_rows(
        events.filter("id IS NULL"), ["id"], "n", after=7
    )
    assert (numbered.count(), last_number) == (0, 7)


@pytest.mark.parametrize(
    "opening, floor, ceiling, deltas",
    [
        pytest.param(
            2000, 0, 10**6, [-1, -2, -7, -300, None], id="stock runs out midway"
        ),
        pytest.param(-5, 0, 10**6, [-1, -2], id="opens below the floor"),
        pytest.param(
            0,
            -50,
            50,
            [-45, -3, 0, 1, 2, 40],
            id="refusals at both bounds all the time",
        ),
    ],
)
def test_bounded_balance_matches_sequential_reference(
    spark, opening, floor, ceiling, deltas
):
    rng = Random(1)
    accounts = [rng.choice([7, 8, rng.randrange(100)]) for _ in range(900)]
    transactions = [
        (step, account, opening, rng.choice(deltas))
        for step, account in enumerate(accounts)
    ]
    assert_balances_match_reference(spark, transactions, floor, ceiling)


def test_sparse_overflows_need_few_scans_and_skip_unaffected_accounts(
    spark, monkeypatch
):
    rng = Random(2)
    scanned_rows = Counter()
    original_walk = balances._BalanceScanner.walk

    def spy_walk(scanner, sliced, openings):
        scanned_rows.update(collect_multiset(sliced, "account", SLICE))
        return original_walk(scanner, sliced, openings)

    monkeypatch.setattr(balances._BalanceScanner, "walk", spy_walk)
    transactions = [
        (step, 7, 0, rng.randint(-9, 9) * (10**8 if rng.random() < 0.02 else 1))
        for step in range(6000)
    ]
    transactions += [(step, 8, 0, 1) for step in range(6000, 6100)]
    assert_balances_match_reference(spark, transactions, -(10**9), 10**9)
    assert len(scanned_rows) >= 30 and {account for account, _ in scanned_rows} == {7}
    assert scanned_rows.total() <= 4 * 6000


def assert_balances_match_reference(
    spark, transactions: list[tuple], floor: int, ceiling: int
) -> None:
    current, expected = {}, {}
    for step, account, opening, delta in transactions:
        accepted = (
            delta is not None
            and floor <= current.setdefault(account, opening) + delta <= ceiling
        )
        current[account] = current.get(account, opening) + (delta if accepted else 0)
        expected[step] = (accepted, current[account])

    df = create_df(
        spark, "step int, account bigint, opening int, delta int", transactions
    )
    assert (
        collect_by_key(
            compute_bounded_balance(df, "account", ["step"], floor, ceiling),
            "step",
            "accepted",
            "balance",
        )
        == expected
    )


def test_orders_are_ranked_by_wall_clock_time_across_dst_gap(spark):
    times = [
        datetime(2023, 10, 1, hour, minute)
        for hour, minute in [(3, 10), (2, 30), (1, 50)]
    ]
    orders = create_df(
        spark, "order_id int, order_date timestamp_ntz", list(enumerate(times))
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Australia/Sydney"}):
        assert collect_by_key(
            orders_between(orders, datetime.min, THEN), "order_id", "sort_rank"
        ) == {0: 1, 1: 2, 2: 3}
