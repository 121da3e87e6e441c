from __future__ import annotations

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, current_timestamp, lit

from tablewright import Database
from tablewright.operators.diffs import pack_as_struct
from tablewright.operators.indexes import Comparison, Index
from tablewright.plans.deletes import delete_cascading
from tablewright.plans.indexing import create_index, drop_index
from tablewright.plans.loading import load_staged
from tablewright.plans.migrations import NewColumn
from tablewright.plans.schema_changes import (
    CreateIndex,
    CreateTable,
    SchemaChangelog,
    SchemaChangeset,
)
from tablewright.plans.undo import LEDGER, Rollback, rollback
from tablewright.plans.violations import ConstraintViolation
from tablewright.plans.writes import delete_rows, merge_rows
from tablewright.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.support import (
    NOW,
    collect_multiset,
    collect_by_key,
    create_df,
    line,
    get_scan_metrics,
    staged,
    create_sample_shop,
)

ROWS_SCHEMA = "id long, owner int, level int"
HIGH_LEVEL_INDEX = Index(
    "high", "t", ["owner"], included=["level"], conditions=[Comparison("level", ">", 1)]
)
TARGET = "postgres-test-shop"


def paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_partial_index_is_maintained_on_all_write_types_after_reopening_database(
    spark, database
):
    rng, expected_rows = Random(0), {}

    def generate_and_track_rows(keys: range) -> list[tuple]:
        rows = [
            (key, rng.choice([None, 1, 2]), rng.choice([None, 1, 2, 3]))
            for key in rng.sample(keys, 20)
        ]
        expected_rows.update({row[0]: row for row in rows})
        return rows

    def reopen_and_check_index() -> Database:
        reopened = Database(spark, database.root)
        assert collect_multiset(reopened.read("high")) == Counter(
            row for row in expected_rows.values() if (row[2] or 0) > 1
        )
        return reopened

    database.publish(
        replace={"t": create_df(spark, ROWS_SCHEMA, generate_and_track_rows(range(30)))}
    )
    assert create_index(database, HIGH_LEVEL_INDEX) and not create_index(
        database, HIGH_LEVEL_INDEX
    )
    reopen_and_check_index().publish(
        append={
            "t": create_df(spark, ROWS_SCHEMA, generate_and_track_rows(range(30, 60)))
        }
    )
    merge_rows(
        reopen_and_check_index(),
        "t",
        create_df(spark, ROWS_SCHEMA, generate_and_track_rows(range(70))),
        NOW,
    )
    delete_rows(reopen_and_check_index(), "t", col("owner") == 2)
    expected_rows = {key: row for key, row in expected_rows.items() if row[1] != 2}
    reopen_and_check_index().compact("t")
    reopened, expected_rows = reopen_and_check_index(), {}
    reopened.folder("high")
    reopened.publish(
        replace={"t": create_df(spark, ROWS_SCHEMA, generate_and_track_rows(range(30)))}
    )
    drop_index(reopen_and_check_index(), "high")
    database.refresh()
    database.publish(append={"t": create_df(spark, ROWS_SCHEMA, [(99, 1, 3)])})
    assert database.table_names == ["t"]


def test_index_updates_are_incremental_and_sorted(spark, database):
    database.publish(
        replace={
            "t": create_df(spark, ROWS_SCHEMA, [(key, -key, 2) for key in range(50)])
        }
    )
    create_index(database, HIGH_LEVEL_INDEX)
    index_files = paths(database.read("high"))
    assert pq.read_table(index_files[0])["owner"].to_pylist() == list(range(-49, 1))
    # Corrupt the existing files so that any attempt to reread them fails.
    for path in [*paths(database.read("t")), *index_files]:
        path.write_text("garbled for the test")

    database.publish(
        patch={
            "t": pack_as_struct(
                create_df(spark, ROWS_SCHEMA, [(1, 9, 2), (2, 8, 0), (60, 7, 3)]),
                "id",
                "new",
            )
        }
    )

    (new_file,) = set(paths(database.read("high"))) - set(index_files)
    assert pq.read_table(new_file)["id"].to_pylist() == [60, 2, 1]


def test_merge_writes_only_changed_rows_and_preserves_omitted_columns(spark, database):
    database.publish(
        replace={"t": create_df(spark, ROWS_SCHEMA, [(1, None, 5), (2, 2, 5)])}
    )
    files_before = set(paths(database.read("t")))
    merge_rows(
        database,
        "t",
        create_df(spark, "id long, owner int", [(1, None), (2, None), (3, None)]),
        NOW,
    )
    assert collect_by_key(database.read("t"), "id", "owner", "level") == {
        1: (None, 5),
        2: (None, 5),
        3: (None, None),
    }
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(paths(database.read("t"))) - files_before
        )
        == 2
    )


def test_index_lookup_skips_most_rows(spark, database):
    database.publish(
        replace={
            "t": spark.range(400_000).selectExpr(
                "id", "hash(id) % 5000 AS owner", "2 AS level"
            )
        }
    )
    create_index(database, HIGH_LEVEL_INDEX)
    delete_rows(database, "t", col("id") == 0)
    assert (
        get_scan_metrics(database.read("high").filter("owner = 77"), "owner")["rows"]
        <= 40_000
    )


def test_failed_index_write_leaves_table_unchanged(spark, database, monkeypatch):
    database.publish(replace={"t": create_df(spark, ROWS_SCHEMA, [(1, 1, 2)])})
    create_index(database, HIGH_LEVEL_INDEX)
    monkeypatch.setattr(
        Index,
        "changes",
        lambda _, diff: diff.filter("raise_error('stopped for the test') IS NULL"),
    )
    with pytest.raises(Exception, match="stopped for the test"):
        delete_rows(database, "t", lit(True))
    database.refresh()
    assert database.read("t").count() == database.read("high").count() == 1


def test_loads_and_cascading_deletes_update_index(spark, shop):
    create_index(shop, Index("by_order", "order_items", ["order_id"]))
    load_staged(shop, staged(spark, line(102)), [ORDER_ITEMS], NOW)
    delete_cascading(shop, CUSTOMERS, create_df(spark, "customer_id long", [(1,)]))
    assert collect_by_key(shop.read("by_order"), "order_item_id", "order_id") == {
        1003: 102
    }


def test_rejects_index_predicates_that_use_current_time(shop):
    now_col = current_timestamp()
    for condition in (
        Comparison("order_date", ">", "now"),
        Comparison("order_date", ">", now_col),
        "order_date > now()",
    ):
        with pytest.raises(ValueError, match="clock"):
            create_index(
                shop, Index("recent", "orders", ["order_date"], conditions=[condition])
            )
    assert shop.version == 1


def test_index_json_round_trip_preserves_predicate_value_types():
    literals = [True, 1, 0.1, Decimal("1.50"), NOW, date(2024, 1, 1), "True"]
    index = Index(
        "i", "t", ["a"], conditions=[Comparison("a", "=", value) for value in literals]
    )
    restored = Index.from_json(json.loads(json.dumps(index.to_json())))
    assert repr(restored.conditions) == repr(index.conditions)


BUILD_CHANGELOG = SchemaChangelog(
    [
        CreateTable(7, PRODUCTS),
        CreateTable(2, ORDERS),
        SchemaChangeset(
            3, "products", [NewColumn("loud", "string", trigger="upper(product_name)")]
        ),
        CreateIndex(4, Index("by_loud", "products", ["loud"], descending=["loud"])),
        CreateIndex(5, Index("by_price", "products", ["price"])),
    ]
)


def test_interrupted_schema_deploy_resumes_and_can_be_fully_rolled_back(
    spark, database
):
    class FailingDatabase(Database):
        def publish(self, **changes):
            if "by_price" in changes["replace"]:
                raise OSError("stopped for the test")
            super().publish(**changes)

    assert list(BUILD_CHANGELOG.preview(database, TARGET)) == [
        7,
        2,
        3,
        4,
        5,
    ] and not database.files.exists(database.root)
    with pytest.raises(OSError, match="stopped"):
        BUILD_CHANGELOG.deploy(FailingDatabase(spark, database.root), TARGET, NOW)
    database.refresh()
    assert "by_price" not in database
    assert [BUILD_CHANGELOG.deploy(database, TARGET, NOW) for _ in range(2)] == [
        [5],
        [],
    ]
    assert collect_by_key(database.read(LEDGER), "ledger_id", "changeset_no") == {
        1: 7,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }

    rollback(database)
    assert [index.name for index in database.indexes("products")] == [
        "by_loud"
    ] and "by_price" not in database
    for _ in range(4):
        rollback(database)
    assert database.table_names == [LEDGER] and database.read(LEDGER).isEmpty()


def test_rollback_does_not_drop_nonempty_tables_or_indexed_columns(spark, database):
    tables = create_sample_shop(spark)
    database.publish(replace={"products": tables["products"]})
    SchemaChangelog(BUILD_CHANGELOG.changesets[:3]).deploy(database, TARGET, NOW)
    database.publish(append={"orders": tables["orders"]})
    create_index(database, BUILD_CHANGELOG.changesets[3].index)
    assert collect_by_key(Rollback(database).verdicts(), "column_name", "verdict") == {
        "loud": "indexed"
    }

    drop_index(database, "by_loud")
    rollback(database)
    with pytest.raises(ConstraintViolation) as exc_info:
        rollback(database)
    assert collect_by_key(exc_info.value.rows, "table_name", "verdict") == {
        "orders": "has_rows"
    }

    delete_rows(database, "orders", lit(True))
    for _ in range(2):
        rollback(database)
    assert "orders" not in database and collect_multiset(
        database.read("products")
    ) == collect_multiset(tables["products"])
