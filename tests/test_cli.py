from __future__ import annotations

import pytest

from tablewright.cli import main
from tests.support import records, create_sample_shop, values, write_data_folder

EDIT = {
    "edit_seq": 1,
    "changeset_no": 1,
    "checksum": "c",
    "table_name": "orders",
    "order_id": 100,
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    tables = {name: records(df) for name, df in create_sample_shop(spark).items()}
    staged_rows = [{"staged_id": 1, "table_name": "orders"}]
    folder = write_data_folder(
        tmp_path, **tables, changelog=[EDIT | {"op": "delete"}], staged_rows=staged_rows
    )

    def run_command(*args: str) -> tuple[int, str]:
        exit_code = main([*args, "--data", folder], spark)
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize("op, status", [("delete", 0), ("drop", 1)])
def test_validate_exit_code_reflects_changelog_validity(spark, tmp_path, op, status):
    assert (
        main(
            [
                "validate",
                "--data",
                write_data_folder(tmp_path, changelog=[EDIT | {"op": op}]),
            ],
            spark,
        )
        == status
    )


def test_deploys_and_rolls_back_new_database(run, tmp_path):
    root = f"--root={tmp_path}/fleet"
    target = "--target=oracle-new-shop"
    assert (
        "|1|EXECUTED|0|3|0|"
        in run("run", root, target, "--branch=main", "--now=2024-02-03T04:05:06")[1]
    )
    assert "|applied|false|1|2024-02-0304:05:06|" in run("status", root, target)[1]

    run("load", root, "oracle-old-shop")
    exit_code, stdout = run(
        "compare", root, "orders", "oracle-old-shop", "oracle-new-shop"
    )
    assert exit_code == 1 and "|100|*|delete|" in stdout

    exit_code, stdout = run("rollback", root, "oracle-new-shop", "--dry-run")
    assert (
        exit_code == 0
        and "changeset1" in stdout
        and "|order_items|*|clear|2|" in stdout
    )
    assert "|order_items|reinserted|2|" in run("rollback", root, "oracle-new-shop")[1]
    assert "|new|true|" in run("status", root, target)[1]
    exit_code, stdout = run("rollback", root, "oracle-new-shop")
    assert exit_code == 1 and "noundorecord" in stdout


def test_add_column_applies_once_and_supports_dry_run_and_rollback(run, tmp_path):
    db_args = f"--root={tmp_path}/fleet", "postgres-new-shop"
    command = (
        "add-column",
        *db_args,
        "7",
        "order_items",
        "amount",
        "decimal(21,2)",
        "--backfill=quantity * unit_price",
    )
    assert run(*command, "--dry-run")[0] == 1 and not (tmp_path / "fleet").exists()
    exit_code, stdout = run(*command)
    assert exit_code == 0 and "|applied|false|1|" in stdout
    assert run(*command[:-1], "--trigger=quantity")[0] == 1

    assert run("rollback", *db_args)[0] == 0
    exit_code, stdout = run(*command, "--dry-run")
    assert exit_code == 0 and "|9.98|" in stdout and "|new|true|" in stdout


def test_find_uses_layout_and_index_and_reconcile_repairs_replica(run, tmp_path):
    root = f"--root={tmp_path}/fleet"
    assert run("lay-out", root, "mysql-copy-shop", "--table=orders")[0] == 0
    assert (
        "|applied|"
        in run(
            "create-index",
            root,
            "mysql-copy-shop",
            "9",
            "by_status",
            "orders",
            "status",
        )[1]
    )
    assert (
        "|100|"
        in run("find", root, "mysql-copy-shop", "orders", "customer_id", "1", "x")[1]
    )
    assert (
        run("find", root, "mysql-copy-shop", "by_status", "status", "pending")[0] == 0
    )

    run("run", root, "--target=mysql-new-shop", "--branch=main")
    assert (
        "|0|2|3|0|1|0|100|2|"
        in run("reconcile", root, "orders", "mysql-new-shop", "mysql-copy-shop")[1]
    )
    assert (
        run("find", root, "mysql-copy-shop", "by_status", "status", "pending")[0] == 1
    )


def test_load_fails_on_rejected_row_only_in_strict_mode(run, tmp_path):
    command = ("load", f"--root={tmp_path}/fleet", "mysql-new-shop")
    assert run(*command, "--strict")[0] == 1
    exit_code, stdout = run(*command)
    assert exit_code == 0 and "|orders|not_null|1|" in stdout


def test_query_writes_full_result(spark, run, tmp_path):
    run("query", "order_total_drift", f"--output={tmp_path}/drift")
    assert values(spark.read.parquet(f"{tmp_path}/drift"), "order_id") == [102]
