"""Computed lookup costs match a brute-force calculation and actual scan metrics."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tablewright.operators.read_costs import cost_summary, file_ranges, read_costs
from tablewright.queries.indexes import lookup_costs_by_layout
from tests.support import collect_multiset, create_df, records, get_scan_metrics

FILES = "rows long, low int, high int"
LOOKUPS = "low int, high int"


def test_read_costs_match_brute_force_with_hot_key(spark):
    rng = Random(0)
    files = [
        (rng.randint(1, 99), low, low + rng.randrange(15))
        for low in rng.choices(range(100), k=200)
    ]
    files += [(7, 50, 50)] * 100
    lookups = [
        (low, low + rng.randrange(-1, 4)) for low in rng.choices(range(-9, 130), k=600)
    ] + [(50, 50)] * 300
    null_bound_files = [(5, None, None)]
    null_bound_lookups = [(None, 3), (3, None)]

    actual = read_costs(
        create_df(spark, FILES, files + null_bound_files),
        create_df(spark, LOOKUPS, lookups + null_bound_lookups),
    )

    expected = Counter()
    for (start, end), request_count in Counter(lookups).items():
        row_counts = [
            row_count for row_count, low, high in files if low <= end and start <= high
        ]
        expected[start, end, request_count, len(row_counts), sum(row_counts)] = int(
            start <= end
        )
    assert collect_multiset(actual) == expected


def test_summary_is_weighted_by_request_count_and_matches_scan_metrics(spark, tmp_path):
    spark.range(0, 1000, numPartitions=10).write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    lookups = create_df(spark, LOOKUPS, [(5, 5), (5, 5), (150, 420), (2000, 2000)])
    assert records(cost_summary(file_ranges(table, "id"), lookups)) == [
        {
            "file_count": 10,
            "request_count": 4,
            "mean_files": 1.5,
            "max_files": 4,
            "mean_share": 0.15,
        }
    ]
    assert get_scan_metrics(table.filter("id BETWEEN 150 AND 420"), "id")["rows"] == 400


@pytest.mark.parametrize(
    "files, lookups, expected",
    [([], [(1, 1)], (0, 1, 0.0, 0, None)), ([(3, 1, 2)], [], (1, 0, None, None, None))],
)
def test_summary_handles_empty_inputs(spark, files, lookups, expected):
    assert list(
        collect_multiset(
            cost_summary(
                create_df(spark, FILES, files), create_df(spark, LOOKUPS, lookups)
            )
        )
    ) == [expected]


def test_layouts_reduce_read_cost_for_every_request_kind(spark, sample_dir):
    report = {
        (row["kind"], row["layout"]): row
        for row in records(lookup_costs_by_layout(spark, sample_dir))
    }
    assert len(report) == 8
    for kind in ("last_name", "product_name", "customer_orders", "order_lines"):
        stored = report[kind, "stored"]
        indexed = report[kind, "indexed"]
        assert stored["request_count"] == indexed["request_count"] > 0
        assert indexed["mean_share"] < stored["mean_share"] / 2
