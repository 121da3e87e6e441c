from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tablewright.dialects import MYSQL, POSTGRES, SQLSERVER
from tablewright.plans.replay import Replay
from tablewright.queries.changelog import replay_all_statements
from tablewright.queries.totals import replay_total_triggers
from tablewright.sources.shop_data import ShopData
from tests import row_by_row
from tests.awkward_shop import generate_edge_case_tables
from tests.row_by_row import SPECS, table_to_multiset
from tests.support import (
    NOW,
    collect_multiset,
    collect_by_key,
    read_data_folder,
    write_data_folder,
)


def assert_replay_matches(spark, folder, dialect):
    expected = row_by_row.Replay(read_data_folder(folder), dialect).state
    result = replay_all_statements(spark, folder, dialect)
    for table, spec in SPECS.items():
        assert collect_multiset(
            result.filter(result.table_name == table), *spec.columns
        ) == table_to_multiset(expected, table)
        for foreign_key in spec.foreign_keys:
            assert {row[foreign_key.column] for row in expected[table].values()} <= set(
                expected[foreign_key.parent.name]
            )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_replay_matches_sequential_execution(spark, request, folder):
    assert_replay_matches(spark, request.getfixturevalue(folder), MYSQL)


@pytest.mark.parametrize("seed, dialect", [(3, MYSQL), (4, POSTGRES)])
def test_replay_follows_dialect_for_edge_cases(spark, tmp_path, seed, dialect):
    assert_replay_matches(
        spark, write_data_folder(tmp_path, **generate_edge_case_tables(seed)), dialect
    )


def test_failed_replay_resumes_without_repeating_stages(spark, database, tmp_path):
    folder = write_data_folder(tmp_path, **generate_edge_case_tables(seed=5))
    data = ShopData(spark, folder)
    feeds = [
        data[name]
        for name in ("staged_rows", "changelog", "line_changes", "stock_changes")
    ]
    replay = Replay(database, data.shop_tables(), *feeds, now=NOW, dialect=SQLSERVER)
    with pytest.raises(AnalysisException):
        replace(replay, stock_changes=replay.stock_changes.drop("change_id")).run()

    replay.run()
    replay.run()

    expected = row_by_row.Replay(read_data_folder(folder), SQLSERVER).state
    for table in SPECS:
        assert collect_multiset(database.read(table)) == table_to_multiset(
            expected, table
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_trigger_totals_match_recomputing_after_each_change(spark, request, folder):
    folder = request.getfixturevalue(folder)
    data = read_data_folder(folder)
    items_by_id = {item["order_item_id"]: item for item in data["order_items"]}
    expected = {
        order["order_id"]: (order["total_amount"], order["updated_at"], 0)
        for order in data["orders"]
    }
    changes = {
        row["change_seq"]: row
        for row in data["line_changes"]
        if row["op"] in ("insert", "update", "delete")
    }
    for _, change in sorted(changes.items()):
        items_by_id[change["order_item_id"]] = (
            None if change["op"] == "delete" else change
        )
        if (order_id := change["order_id"]) in expected:
            order_items = [
                item
                for item in items_by_id.values()
                if item and item["order_id"] == order_id
            ]
            total = sum(item["quantity"] * item["unit_price"] for item in order_items)
            expected[order_id] = (
                total if abs(total) < 10**10 else None,
                change["changed_at"],
                expected[order_id][2] + 1,
            )
    totals = replay_total_triggers(spark, folder)
    assert (
        collect_by_key(totals, "order_id", "total_amount", "updated_at", "refreshes")
        == expected
    )
