from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from tablewright.operators.changelog import count_guard_matches, evaluate_guards
from tablewright.operators.guards import find_failing_changesets
from tablewright.plans import deploy as deploy_module
from tablewright.plans.deploy import deploy, validate
from tablewright.plans.fleet import Fleet
from tablewright.plans.migrations import NewColumn, add_columns
from tablewright.plans.undo import LEDGER, rollback
from tablewright.plans.violations import REJECTED_EDITS
from tablewright.queries import changelog as queries
from tablewright.shop import CHANGELOG_SCHEMA, LEDGER_SCHEMA, SHOP
from tablewright.sources.shop_data import ShopData
from tests import row_by_row
from tests.awkward_shop import generate_edge_case_tables
from tests.row_by_row import SPECS, table_to_multiset
from tests.support import (
    NOW,
    THEN,
    collect_multiset,
    collect_by_key,
    create_changelog,
    create_df,
    read_data_folder,
    records,
    create_sample_shop,
    values,
    write_data_folder,
)

PRODUCTION = queries.PRODUCTION


@pytest.fixture(scope="module")
def expected(awkward_dir) -> row_by_row.Deployment:
    return row_by_row.deploy(read_data_folder(awkward_dir), PRODUCTION)


def assert_database_matches(database, state):
    for table in SPECS:
        assert collect_multiset(database.read(table)) == table_to_multiset(state, table)


def expected_restored_rows(before, after) -> Counter:
    return Counter(
        (
            table,
            key,
            "reverted" if key in after[table] else "reinserted",
            row.get("updated_at"),
        )
        for table, rows in before.items()
        for key, row in rows.items()
        if after[table].get(key) != row
    )


def test_deploy_report_matches_sequential_reference(spark, sample_dir):
    expected = row_by_row.deploy(read_data_folder(sample_dir), PRODUCTION)
    assert collect_multiset(queries.changelog_deploy(spark, sample_dir)) == Counter(
        expected.report
    )


def test_every_published_version_matches_sequential_reference(spark, tmp_path):
    folder = write_data_folder(tmp_path, **generate_edge_case_tables(seed=2))
    expected = row_by_row.deploy(read_data_folder(folder), PRODUCTION)
    data = ShopData(spark, folder)
    assert {row[1] for row in expected.report} == {"EXECUTED", "RERAN", "MARK_RAN"}
    database = Fleet(str(tmp_path), data.shop_tables(), data["ledger"]).create(
        PRODUCTION
    )

    report_df = deploy(
        database, PRODUCTION, validate(data["changelog"], NOW).materialized()
    )

    assert collect_multiset(report_df) == Counter(expected.report)
    for version_offset, state in enumerate(reversed(expected.states)):
        assert_database_matches(
            database.as_of(database.version - version_offset), state
        )
    for before, after in reversed(list(zip(expected.states, expected.states[1:]))):
        assert collect_multiset(rollback(database)) == expected_restored_rows(
            before, after
        )
    assert_database_matches(database, expected.states[0])
    assert collect_multiset(database.read(LEDGER)) == collect_multiset(
        data["ledger"].filter(f"database_id = '{PRODUCTION}'")
    )
    with pytest.raises(LookupError, match="no undo record"):
        rollback(database)


def test_preview_shows_net_changes(spark, awkward_dir, expected):
    def to_string(value):
        return (
            None
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    before = expected.states[0]
    after = expected.states[-1]
    expected_diff = Counter()
    for table, rows in before.items():
        for key, row in rows.items():
            if key not in after[table]:
                expected_diff[table, key, "*", "delete", None, None] += 1
            for column, value in after[table].get(key, {}).items():
                if column != "updated_at" and value != row[column]:
                    expected_diff[
                        table,
                        key,
                        column,
                        "update",
                        to_string(row[column]),
                        to_string(value),
                    ] += 1
    assert (
        collect_multiset(queries.changelog_preview(spark, awkward_dir)) == expected_diff
    )


def test_resumed_deploy_matches_uninterrupted_deploy(spark, awkward_dir, expected):
    assert collect_multiset(
        queries.changelog_deploy_resume(spark, awkward_dir)
    ) == table_to_multiset(expected.states[-1], "orders")


def test_rollback_restores_rows_changed_by_last_changeset(spark, sample_dir):
    *_, before, after = row_by_row.deploy(
        read_data_folder(sample_dir), PRODUCTION
    ).states
    assert before != after
    assert collect_multiset(
        queries.changelog_rollback_last(spark, sample_dir)
    ) == expected_restored_rows(before, after)


def test_deploy_applies_pending_changesets_per_database(spark, awkward_dir):
    data = read_data_folder(awkward_dir)
    expected_counts = Counter(
        (
            database_id,
            table,
            len(rows),
            sum(row.get("updated_at") == NOW for row in rows.values()),
        )
        for database_id in {run["database_id"] for run in data["ledger"]}
        for table, rows in row_by_row.deploy(data, database_id).states[-1].items()
    )
    assert (
        collect_multiset(queries.changelog_deploy_all_databases(spark, awkward_dir))
        == expected_counts
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.changelog_preview,
        queries.changelog_deploy,
        queries.changelog_deploy_resume,
        queries.changelog_deploy_all_databases,
        queries.changelog_rollback_last,
    ],
)
def test_empty_changelog_is_noop(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.fixture
def fleet(spark, tmp_path) -> Fleet:
    ledger_rows = [
        (1, "postgres-a", 0, "c", "EXECUTED", THEN),
        (2, "mysql-b", 1, "c", "EXECUTED", THEN),
    ]
    return Fleet(
        str(tmp_path),
        create_sample_shop(spark),
        create_df(spark, LEDGER_SCHEMA, ledger_rows),
    )


@pytest.fixture(scope="module")
def changelog(spark):
    """Build a changelog in which changeset 2 depends on changeset 1.

    Changeset 1 removes the only reference to product 12, which changeset 2 then deletes.
    The guard in changeset 2 fails on the initial data but passes after changeset 1.
    """
    edits = [
        {
            "changeset_no": 1,
            "op": "delete",
            "table_name": "customers",
            "customer_id": 1,
        },
        {
            "changeset_no": 2,
            "op": "guard",
            "table_name": "orders",
            "column_name": "status",
            "edit_value": "pending",
        },
        {"changeset_no": 2, "op": "delete", "table_name": "products", "product_id": 12},
        {
            "changeset_no": 3,
            "op": "update",
            "table_name": "customers",
            "customer_id": 2,
            "column_name": "phone",
        },
        {"changeset_no": 3, "op": "truncate", "table_name": "orders"},
    ]
    edits = [
        edit | {"edit_seq": seq, "checksum": "c", "run_on_change": False}
        for seq, edit in enumerate(edits)
    ]
    return validate(create_df(spark, CHANGELOG_SCHEMA, edits), NOW).materialized()


def test_interrupted_deploy_exposes_only_committed_changesets_and_resumes_idempotently(
    fleet, changelog
):
    def fail_on_second_changeset(changeset_no):
        if changeset_no == 2:
            raise OSError("stopped for the test")

    with pytest.raises(OSError):
        deploy(
            fleet.create("postgres-a"),
            "postgres-a",
            changelog,
            before_recording=fail_on_second_changeset,
        )
    database = fleet.database("postgres-a")
    assert values(database.read(LEDGER), "changeset_no") == [0, 1]
    assert values(database.read("orders"), "order_id") == [102]
    assert 12 in values(database.read("products"), "product_id")

    report_df = deploy(database, "postgres-a", changelog)
    assert collect_by_key(report_df, "changeset_no", "exec_type") == {
        2: "EXECUTED",
        3: "EXECUTED",
    }
    assert collect_by_key(database.read(LEDGER), "ledger_id", "changeset_no") == {
        1: 0,
        2: 1,
        3: 2,
        4: 3,
    }
    assert values(database.read("products"), "product_id") == [10, 11, 13]
    assert collect_by_key(database.read(REJECTED_EDITS), "op", "rule") == {
        "truncate": "unknown_op"
    }

    version = database.version
    assert deploy(database, "postgres-a", changelog).isEmpty()
    assert fleet.database("postgres-a").version == version


def test_invalid_edits_are_quarantined_once_even_without_pending_changesets(
    spark, fleet
):
    database = fleet.create("mysql-b")
    applied = validate(create_changelog(spark, (1, "truncate", "orders", 100)), NOW)
    assert deploy(database, "mysql-b", applied).isEmpty()
    assert collect_by_key(database.read(REJECTED_EDITS), "op", "rule") == {
        "truncate": "unknown_op"
    }
    version = database.version
    deploy(database, "mysql-b", applied)
    assert database.version == version


def test_guards_depending_on_previous_changeset_use_one_pass_and_leave_no_orphan_folders(
    spark, fleet, monkeypatch
):
    calls = []
    original_diffs = deploy_module.changeset_diffs
    monkeypatch.setattr(
        deploy_module,
        "changeset_diffs",
        lambda *args: calls.append(1) or original_diffs(*args),
    )
    statuses = ["absent", "pending", *"abcdef"]
    edits = [
        (number, "guard", "orders", None, "status", statuses[number - 1])
        for number in range(1, 7)
    ]
    edits += [
        (number, "update", "orders", 100, "status", statuses[number + 1])
        for number in range(1, 7)
    ]
    database = fleet.create("postgres-a")

    report_df = deploy(
        database,
        "postgres-a",
        validate(create_changelog(spark, *edits), NOW).materialized(),
    )

    assert values(report_df, "exec_type") == ["EXECUTED"] * 6 and len(calls) == 1
    assert len(list(Path(urlparse(database.root).path, "tables/orders").iterdir())) == 2


@pytest.mark.parametrize("seed", range(4))
def test_guard_results_match_sequential_reference(spark, seed):
    rng = Random(seed)
    shop = create_sample_shop(spark)
    edit_options = {
        "customers": ([1, 2, 3, 9], "last_name", ["Roy", "Berg", "x"]),
        "orders": ([100, 101, 102], "status", ["pending", "paid", "x"]),
        "products": ([10, 11, 12, 13], "product_name", ["Mug", "Lamp", "Rug", "Pin"]),
    }
    edits = []
    for number in range(1, 25):
        for op in ["guard"] * (rng.random() < 0.8) + rng.choices(
            ["update", "delete"], k=2
        ):
            (table,) = rng.choices(list(edit_options), weights=[1, 1, 4])
            keys, column, edit_values = edit_options[table]
            edits.append(
                (number, op, table, rng.choice(keys), column, rng.choice(edit_values))
            )
    changelog = validate(create_changelog(spark, *edits), NOW).materialized()
    data = {name: records(df) for name, df in shop.items()} | {
        "changelog": records(changelog.edits),
        "ledger": [],
    }

    skipped = {
        number
        for number, exec_type, *_ in row_by_row.deploy(data, PRODUCTION).report
        if exec_type == "MARK_RAN"
    }
    assert (
        find_failing_changesets(shop, SHOP, changelog.guards, changelog.statements)
        == skipped
    )


def test_count_guard_matches_prunes_unreferenced_columns(spark, sample_dir):
    guards_df = create_df(
        spark,
        "table_name string, column_name string, value string",
        [("products", "price", "1.00")],
    )
    counts_df = count_guard_matches(
        guards_df, ShopData(spark, sample_dir).shop_tables(), SHOP
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<price:decimal(10,2)>"]


def test_auto_deploys_only_from_main_branch_and_only_to_target(
    fleet, changelog, tmp_path
):
    assert not changelog.passed

    test_run = fleet.run(changelog, "auto", branch="feature/x", target="mysql")
    assert (test_run.mode, list(test_run.reports)) == ("test", ["mysql-b"])
    assert collect_multiset(test_run.reports["mysql-b"]) == Counter(
        [("customers", 2, "phone", "update", "555-2", None)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["previews"]

    deploy_run = fleet.run(changelog, "auto", branch="main", target="mysql")
    assert collect_by_key(
        deploy_run.reports["mysql-b"], "changeset_no", "exec_type"
    ) == {2: "MARK_RAN", 3: "EXECUTED"}
    assert fleet.database("postgres-a").version == 0
    assert (
        values(fleet.status(changelog.edits).filter("pending"), "database_id")
        == ["postgres-a"] * 3
    )

    rollback(fleet.database("mysql-b"))
    assert values(
        fleet.status(changelog.edits, "mysql-b").filter("pending"), "changeset_no"
    ) == [3]


def test_guards_support_nonzero_expected_count(spark):
    schema = "edit_seq int, changeset_no int, table_name string, column_name string, value string"
    guards_df = create_df(
        spark,
        schema,
        [(1, 1, "orders", "status", "paid"), (2, 2, "orders", "status", "lost")],
    )
    result_df = evaluate_guards(
        count_guard_matches(guards_df, create_sample_shop(spark), SHOP), expected=lit(2)
    )
    assert collect_by_key(result_df, "edit_seq", "actual", "changeset_skipped") == {
        1: (2, False),
        2: (0, True),
    }


def test_deploy_preserves_added_column_values(fleet, changelog):
    database = fleet.create("mysql-b")
    add_columns(database, "customers", [NewColumn("tier", "int", lit(7))])
    deploy(database, "mysql-b", changelog)
    assert collect_by_key(database.read("customers"), "customer_id", "phone", "tier")[
        2
    ] == (None, 7)


def test_rejects_unknown_action_or_platform(fleet, changelog):
    with pytest.raises(LookupError, match="platform"):
        fleet.status(changelog.edits, "postgress")
    with pytest.raises(ValueError, match="action"):
        fleet.run(changelog, "ship")
