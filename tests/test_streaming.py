from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name
from pyspark.sql.streaming import StreamingQuery

from tablewright import Database
from tablewright.plans.loading import load_staged
from tablewright.plans.numbering import last_issued
from tablewright.plans.violations import REJECTED_STAGED_ROWS, REJECTED_STOCK_CHANGES
from tablewright.plans.writes import delete_rows
from tablewright.queries import streams
from tablewright.session import temporary_settings
from tablewright.shop import (
    CUSTOMERS,
    LINE_CHANGES_SCHEMA,
    ORDERS,
    REQUESTS_SCHEMA,
    STAGED_ROWS_SCHEMA,
    STOCK_CHANGES_SCHEMA,
)
from tablewright.streaming.feeds import (
    AVAILABLE_NOW,
    start_exactly_once_stream,
    replay_feed,
)
from tablewright.streaming.lines import (
    LINES_PER_BUNDLE,
    CURRENT_TOTALS_TABLE,
    REPLICA_TABLE,
    _create_line_delta_processor,
    follow_replica,
    follow_totals,
)
from tablewright.streaming.loading import (
    RELEASED_LINES_TABLE,
    NUM_SALTS,
    PENDING_LINES_TABLE,
    follow_lines_with_parents,
    start_staged_load_stream,
)
from tablewright.streaming.side_streams import SideStream
from tablewright.streaming.stock import (
    STOCK_LEVELS_TABLE,
    get_daily_refusals,
    follow_refusals,
    follow_stock_levels,
)
from tests.support import (
    NOW,
    THEN,
    collect_multiset,
    collect_by_key,
    customer,
    create_df,
    line,
    order,
    product,
    records,
    run_sql,
    staged,
    create_sample_shop,
    values,
    write_data_folder,
)


class PublishFaultInjector(Database):
    """Raises before or after publishing a micro-batch so that Spark never commits it to the checkpoint."""

    publish_first = False

    def publish(self, **changes):
        is_batch = any(
            name.startswith("last_batch") for name in changes.get("values", ())
        )
        if self.publish_first or not is_batch:
            super().publish(**changes)
        if is_batch:
            raise OSError("stopped for the test")


@pytest.fixture
def deliver(spark, database, tmp_path):
    """Return a helper that runs a job on one batch three times: failing before publish, after it, then succeeding."""
    database.publish(replace=create_sample_shop(spark))

    def run_batch_with_failures(job, schema, rows) -> Database:
        create_df(spark, schema, rows).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
        for publish_first in (False, True):
            failing_db = PublishFaultInjector(spark, database.root)
            failing_db.publish_first = publish_first
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job(failing_db, stream).awaitTermination()
        job(Database(spark, database.root), stream).awaitTermination()
        return Database(spark, database.root)

    return run_batch_with_failures


def change(
    seq: int, op: str, order_item_id: int, order_id: int, quantity: int = 1
) -> dict:
    row_image = {
        "order_id": order_id,
        "product_id": 10,
        "quantity": quantity,
        "unit_price": Decimal("1.00"),
    }
    return {
        "change_seq": seq,
        "op": op,
        "order_item_id": order_item_id,
        "changed_at": NOW,
    } | row_image


EARLY_CHANGES = [
    change(5, "delete", 2000, 101),
    change(6, "update", 1001, 101, quantity=4),
]
LATE_CHANGES = [
    change(1, "insert", 2000, 102),
    change(2, "update", 1001, 100, quantity=9),
    EARLY_CHANGES[1],
]


def test_late_changes_do_not_overwrite_or_undelete_replica_rows(deliver):
    deliver(follow_replica, LINE_CHANGES_SCHEMA, EARLY_CHANGES)
    replica_df = deliver(follow_replica, LINE_CHANGES_SCHEMA, LATE_CHANGES).read(
        REPLICA_TABLE
    )
    assert collect_by_key(
        replica_df, "order_item_id", "quantity", "deleted", "last_change_seq"
    ) == {
        1000: (2, False, None),
        1001: (4, False, 6),
        1002: (1, False, None),
        2000: (1, True, 5),
    }


def test_totals_are_current_after_each_batch(deliver):
    def apply_and_collect_totals(changes):
        totals_df = deliver(follow_totals, LINE_CHANGES_SCHEMA, changes).read(
            CURRENT_TOTALS_TABLE
        )
        return collect_by_key(totals_df, "order_id", "total_amount", "touched")

    updated_totals = {100: (Decimal("9.98"), True), 101: (Decimal("11.50"), True)}
    assert apply_and_collect_totals(EARLY_CHANGES) == updated_totals | {
        102: (50, False)
    }
    assert apply_and_collect_totals(LATE_CHANGES) == updated_totals | {102: (0, True)}


def test_concurrent_streams_can_write_to_same_database(spark, database, tmp_path):
    database.publish(replace=create_sample_shop(spark))
    for changes in (EARLY_CHANGES, LATE_CHANGES):
        create_df(spark, LINE_CHANGES_SCHEMA, changes).coalesce(1).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
    stream = spark.readStream.load(
        str(tmp_path / "feed"), "parquet", LINE_CHANGES_SCHEMA, maxFilesPerTrigger=1
    )

    for query in [follow_totals(database, stream), follow_replica(database, stream)]:
        query.awaitTermination()

    reopened_db = Database(spark, database.root)
    assert values(reopened_db.read(CURRENT_TOTALS_TABLE), "total_amount") == [
        0,
        Decimal("9.98"),
        Decimal("11.50"),
    ]
    assert values(reopened_db.read(REPLICA_TABLE).where("NOT deleted"), "quantity") == [
        1,
        2,
        4,
    ]


def test_stock_changes_are_deduplicated_across_batches(deliver):
    first_batch = [(5, 10, -7, NOW, NOW), (6, 10, None, NOW, NOW)]
    deliver(follow_stock_levels, STOCK_CHANGES_SCHEMA, first_batch)
    database = deliver(
        follow_stock_levels, STOCK_CHANGES_SCHEMA, [*first_batch, (1, 10, 1, THEN, NOW)]
    )
    levels = collect_by_key(
        database.read(STOCK_LEVELS_TABLE),
        "product_id",
        "stock_level",
        "change_count",
        "last_changed_at",
    )
    assert levels == {
        10: (-1, 2, NOW),
        11: (0, 0, None),
        12: (100, 0, None),
        13: (3, 0, None),
    }
    assert values(database.read(REJECTED_STOCK_CHANGES), "change_id") == [6]


def test_refusal_counts_accumulate_across_batches(deliver):
    def make_stock_checks(*quantities):
        return [
            {"product_id": 10, "quantity": quantity, "requested_at": THEN}
            for quantity in quantities
        ]

    deliver(follow_refusals, REQUESTS_SCHEMA, make_stock_checks(5, 6))
    refusals_df = get_daily_refusals(
        deliver(follow_refusals, REQUESTS_SCHEMA, make_stock_checks(6, None))
    )
    counts_by_day = collect_by_key(
        refusals_df, "request_day", "check_count", "refused_count", "refused_units"
    )
    assert counts_by_day == {date(2024, 1, 1): (4, 3, 12)}


def test_keys_stay_contiguous_and_emails_unique_across_batches(deliver):
    def start_load(database, stream):
        return start_staged_load_stream(database, stream, [CUSTOMERS])

    def make_customers(emails_by_staged_id: dict) -> list[dict]:
        # Synthetic customer data.
        base_row = {
            "table_name": "customers",
            "first_name": "Di",
            "last_name": "Dahl",
            "created_at": "DEFAULT",
        }
        return [
            base_row | {"staged_id": key, "email": email}
            for key, email in emails_by_staged_id.items()
        ]

    deliver(start_load, STAGED_ROWS_SCHEMA, make_customers({1: None, 2: "a"}))
    database = deliver(
        start_load, STAGED_ROWS_SCHEMA, make_customers({2: "a", 3: "a", 4: "b"}) * 2
    )
    assert collect_by_key(
        database.read("customers").where("customer_id > 3"), "customer_id", "email"
    ) == {4: "a", 5: "b"}
    assert collect_by_key(database.read(REJECTED_STAGED_ROWS), "staged_id", "rule") == {
        1: "not_null",
        3: "unique",
    }


def load_customers(database, stream):
    return start_staged_load_stream(database, stream, [CUSTOMERS])


def assign_staged_ids(start_id: int, *rows: dict) -> list[dict]:
    return [
        row | {"staged_id": key, "created_at": "DEFAULT"}
        for key, row in enumerate(rows, start_id)
    ]


def test_line_is_buffered_until_its_order_is_inserted(deliver):
    first_batch = assign_staged_ids(
        1, line(103), line(100), order(103, 99), line(104), line(100, quantity="x")
    )
    database = deliver(follow_lines_with_parents, STAGED_ROWS_SCHEMA, first_batch)
    assert values(database.read("order_items"), "order_id") == [100, 100, 100, 101]

    second_batch = assign_staged_ids(6, order(103, 3), line(103), order(103, 3))
    database = deliver(follow_lines_with_parents, STAGED_ROWS_SCHEMA, second_batch)
    released = collect_by_key(
        database.read(RELEASED_LINES_TABLE), "staged_id", "released_by", "order_item_id"
    )
    assert released == {2: (2, 1003), 1: (6, 1004), 7: (7, 1005)}
    assert values(database.read(PENDING_LINES_TABLE), "staged_id") == [4]
    rejected = collect_by_key(database.read(REJECTED_STAGED_ROWS), "staged_id", "rule")
    assert rejected == {3: "foreign_key", 5: "type", 8: "primary_key"}


def run_batch(spark, database, job, schema, rows) -> StreamingQuery:
    feed_path = f"{database.root}/feed"
    create_df(spark, schema, rows).write.parquet(feed_path, mode="append")
    query = job(database, spark.readStream.schema(schema).parquet(feed_path))
    query.awaitTermination()
    return query


@pytest.mark.parametrize(
    "job, schema, first, second",
    [
        (
            follow_totals,
            LINE_CHANGES_SCHEMA,
            EARLY_CHANGES,
            [change(9, "update", 1000, 102)],
        ),
        (
            follow_stock_levels,
            STOCK_CHANGES_SCHEMA,
            [(1, 10, 1, NOW, NOW)],
            [(2, 11, 1, NOW, NOW)],
        ),
        (
            follow_refusals,
            REQUESTS_SCHEMA,
            *([{"product_id": key, "requested_at": NOW}] for key in (10, 11)),
        ),
        (
            load_customers,
            STAGED_ROWS_SCHEMA,
            assign_staged_ids(1, customer("a")),
            assign_staged_ids(2, customer("b")),
        ),
        (
            follow_lines_with_parents,
            STAGED_ROWS_SCHEMA,
            assign_staged_ids(1, line(103)),
            assign_staged_ids(2, order(103, 1)),
        ),
    ],
    ids=["totals", "stock levels", "refusals", "customers", "lines"],
)
def test_subsequent_batch_does_not_scan_or_shuffle_stored_tables(
    spark, shop, job, schema, first, second
):
    files = [uri for table in shop.table_names for uri in shop.read(table).inputFiles()]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_batch(spark, shop, job, schema, first)
        files += [
            uri
            for table in shop.table_names
            if "opening" in table
            for uri in shop.read(table).inputFiles()
        ]
        # Corrupt the data files so that any subsequent read fails.
        for uri in files:
            Path(urlparse(uri).path).write_text("garbled for the test")
        version = shop.version
        run_batch(spark, shop, job, schema, second)
    assert shop.version == version + 1


def corrupt_table_files(database: Database, *tables: str) -> None:
    """Corrupt the tables' current data files so that any subsequent read of those files fails."""
    for table in tables:
        for uri in database.read(table).inputFiles():
            Path(urlparse(uri).path).write_text("garbled for the test")


@pytest.fixture
def state_rows(monkeypatch) -> dict[str, int]:
    """Track each side stream's state store row count after its latest micro-batch."""
    row_counts, original_ask = {}, SideStream.ask

    def ask_and_record_state_size(side_stream: SideStream, requests):
        responses = original_ask(side_stream, requests)
        latest_progress = [
            progress
            for progress in side_stream._query.recentProgress
            if progress.stateOperators
        ][-1]
        row_counts[side_stream.name] = sum(
            operator.numRowsTotal for operator in latest_progress.stateOperators
        )
        return responses

    monkeypatch.setattr(SideStream, "ask", ask_and_record_state_size)
    return row_counts


def test_stream_rebuilds_state_after_external_write(spark, shop, state_rows):
    def load_batch(start_id: int, *emails: str | None) -> None:
        run_batch(
            spark,
            shop,
            load_customers,
            STAGED_ROWS_SCHEMA,
            assign_staged_ids(start_id, *map(customer, emails)),
        )

    load_batch(5, "a")
    load_staged(shop, staged(spark, customer("b")), [CUSTOMERS], NOW)
    delete_rows(shop, "customers", col("email") == "a")
    load_batch(6, "b", "c")
    load_batch(8, "d")
    shop.compact("customers")
    corrupt_table_files(shop, "customers")
    load_batch(9, "a", "b", "d", "d", None)

    rejected = collect_by_key(shop.read(REJECTED_STAGED_ROWS), "staged_id", "rule")
    assert rejected == {
        6: "unique",
        10: "unique",
        11: "unique",
        12: "unique",
        13: "not_null",
    }
    assert shop.value(last_issued("customer_id")) == 8
    assert list(state_rows.values()) == [3 + len("abcd")]


def test_multi_table_stream_reads_tables_only_in_first_batch(spark, shop, tmp_path):
    feed_path = tmp_path / "feed"
    feed_path.mkdir()
    stream = spark.readStream.schema(STAGED_ROWS_SCHEMA).parquet(str(feed_path))
    query = start_staged_load_stream(
        shop,
        stream,
        [CUSTOMERS, ORDERS],
        trigger={"processingTime": "100 milliseconds"},
    )
    for rows in (
        assign_staged_ids(1, customer("a")),
        assign_staged_ids(2, order(103, 4), order(104, 5)),
        assign_staged_ids(4, order(103, 1)),
    ):
        create_df(spark, STAGED_ROWS_SCHEMA, rows).coalesce(1).write.parquet(
            str(feed_path), mode="append"
        )
        query.processAllAvailable()
        corrupt_table_files(shop, "customers", "orders")
    query.stop()
    assert collect_by_key(shop.read(REJECTED_STAGED_ROWS), "staged_id", "rule") == {
        3: "foreign_key",
        4: "primary_key",
    }


def test_join_state_retains_pending_lines_and_evicts_parents(spark, shop, state_rows):
    def load_batch(start_id: int, *rows: dict) -> None:
        run_batch(
            spark,
            shop,
            follow_lines_with_parents,
            STAGED_ROWS_SCHEMA,
            assign_staged_ids(start_id, *rows),
        )

    load_batch(
        1, line(103) | {"product_id": 14}, line(104) | {"product_id": 15}, line(105)
    )
    corrupt_table_files(shop, PENDING_LINES_TABLE, "orders", "products")
    load_batch(
        4, product(14), order(104, 1), *(order(key, 1) for key in range(200, 210))
    )
    load_batch(20, order(103, 1), line(100) | {"product_id": 15})
    load_batch(40, product(15))
    load_batch(41, line(100, quantity="x"))

    assert state_rows[PENDING_LINES_TABLE] < 4 * NUM_SALTS
    assert collect_by_key(
        shop.read(RELEASED_LINES_TABLE), "staged_id", "released_by"
    ) == {1: 20, 2: 40, 21: 40}


def test_lines_are_released_regardless_of_arrival_order(spark, tmp_path):
    rng = Random(0)
    rows = [*(order(key, 1) for key in range(200, 230)), *map(product, range(20, 50))]
    rows += [
        line(rng.randrange(200, 232)) | {"product_id": rng.randrange(10, 52)}
        for _ in range(400)
    ]
    staged_rows = assign_staged_ids(1, *rng.sample(rows, len(rows)), *rows[:10])
    tables = {name: records(df) for name, df in create_sample_shop(spark).items()}
    folder = write_data_folder(tmp_path, **tables, staged_rows=staged_rows)
    expected = run_sql(folder, streams.STREAM_LINES_AWAITING_PARENTS_SQL)[1]
    assert collect_multiset(
        streams.stream_lines_awaiting_parents(spark, folder)
    ) == Counter(expected)


def test_pending_lines_with_skewed_parent_key_are_spread_across_tasks(spark, shop):
    for rows in (
        assign_staged_ids(1, *[line(103)] * 2000),
        assign_staged_ids(5000, order(103, 1)),
    ):
        run_batch(spark, shop, follow_lines_with_parents, STAGED_ROWS_SCHEMA, rows)
    output_df = spark.read.parquet(
        f"{shop.root}/streams/{PENDING_LINES_TABLE}-*/answers/0"
    )
    rows_per_task = values(output_df.groupBy(input_file_name()).count(), "count")
    assert (
        shop.read(RELEASED_LINES_TABLE).count() == sum(rows_per_task) == 2000
        and max(rows_per_task) < 700
    )
    assert shop.read(PENDING_LINES_TABLE).isEmpty()


def test_pending_lines_reflect_external_changes_to_parent_tables(spark, shop):
    def load_batch(start_id: int, *rows: dict) -> None:
        run_batch(
            spark,
            shop,
            follow_lines_with_parents,
            STAGED_ROWS_SCHEMA,
            assign_staged_ids(start_id, *rows),
        )

    load_batch(2, line(103) | {"product_id": 13}, line(104))
    delete_rows(shop, "products", col("product_id") == 13)
    load_staged(shop, staged(spark, order(104, 1)), [ORDERS], NOW)
    load_batch(4, order(103, 1))
    assert (
        values(shop.read(RELEASED_LINES_TABLE), "staged_id"),
        values(shop.read(PENDING_LINES_TABLE), "staged_id"),
    ) == ([3], [2])


@pytest.mark.parametrize("gap", [1, 1_000_003], ids=["dense", "sparse"])
def test_change_writes_state_only_for_affected_line(spark, shop, gap):
    columns = (
        f"id * {gap} AS order_item_id",
        "100L AS order_id",
        "1 AS quantity",
        "decimal(1) AS unit_price",
    )
    shop.publish(replace={"order_items": spark.range(20_000).selectExpr(*columns)})
    rows_updated = []
    for seq in (1, 2):
        changes = [
            change(seq, "update", index * gap, 101, quantity=seq)
            for index in range(0, 20_000, 2000)
        ]
        progress = run_batch(
            spark, shop, follow_totals, LINE_CHANGES_SCHEMA, changes
        ).lastProgress
        rows_updated += [
            state.numRowsUpdated
            for state in progress.stateOperators
            if "transform" in state.operatorName
        ]
    assert rows_updated == [20_000 // LINES_PER_BUNDLE + 10, 10]
    assert collect_by_key(
        shop.read(CURRENT_TOTALS_TABLE).where("touched"), "order_id", "total_amount"
    ) == {100: 19_990, 101: 20}


def test_large_change_batch_is_written_to_state_in_bundles(spark, shop):
    columns = (
        "id AS order_item_id",
        "100L AS order_id",
        "1 AS quantity",
        "decimal(1) AS unit_price",
    )
    shop.publish(replace={"order_items": spark.range(20_000).selectExpr(*columns)})

    def apply_changes(changes) -> tuple[int, dict]:
        operators = run_batch(
            spark, shop, follow_totals, LINE_CHANGES_SCHEMA, list(changes)
        ).lastProgress.stateOperators
        (rows_updated,) = (
            operator.numRowsUpdated
            for operator in operators
            if "transform" in operator.operatorName
        )
        return rows_updated, collect_by_key(
            shop.read(CURRENT_TOTALS_TABLE).where("touched"), "order_id", "total_amount"
        )

    rows_updated, totals = apply_changes(
        change(2**62 + 2 * key + 1, "update", key, 101, 2)
        for key in range(5000, 25_000)
    )
    assert rows_updated < 3 * 20_000 // LINES_PER_BUNDLE and totals == {
        100: 5000,
        101: 40_000,
    }

    stale_updates = [
        change(2**62 + 2 * key, "update", key, 102) for key in range(5000, 25_000)
    ]
    deletes = [
        change(2**62 + 100_000 + key, "delete", key, 101) for key in range(4990, 5010)
    ]
    assert apply_changes(stale_updates + deletes) == (
        20,
        {100: 4990, 101: 39_980, 102: 0},
    )


def test_superseded_versions_are_retracted_and_evicted_from_state():
    def make_mock_list_state(*_) -> Mock:
        state_entries = []

        def put(entries) -> None:
            state_entries[:] = entries

        return Mock(get=state_entries.copy, appendList=state_entries.extend, put=put)

    processor = _create_line_delta_processor()
    rng = Random(0)
    deltas_by_order = Counter()
    processor.init(Mock(getListState=make_mock_list_state))

    def process_versions(versions: list[list[int]], stored: bool) -> None:
        input_pdf = pd.DataFrame(
            {"versions": list(np.array(versions)), "stored": stored}
        )
        for deltas_pdf in processor.handleInputRows(
            (0,), iter([input_pdf[:1], input_pdf[1:]]), None
        ):
            for order_id, quantity, cents in deltas_pdf.to_numpy():
                deltas_by_order[order_id] += quantity * cents

    process_versions([[key, 0, 0, 1, 100] for key in range(200)], stored=True)
    feed = [
        [rng.randrange(300), seq, *rng.choices(range(9), k=3)]
        for seq in range(-2000, 2000)
    ]
    latest_by_line = {}
    for batch_size in [1, 5, 40, 400] * 10:
        batch = rng.choices(feed, k=batch_size)
        process_versions(batch, stored=False)
        for version in batch:
            latest_by_line[version[0]] = max(
                version, latest_by_line.get(version[0], version)
            )
        expected = Counter({0: -100 * sum(key < 200 for key in latest_by_line)})
        for _, _, order_id, quantity, cents in latest_by_line.values():
            expected[order_id] += quantity * cents
        assert deltas_by_order == expected and len(processor.changed.get()) < 70


def collect_replayed_batches(database, feed_df) -> list[list[int]]:
    batches = []

    def record_batch(batch_df, progress):
        batches.append(values(batch_df, "id"))
        database.publish(values=progress)

    replay_feed(
        feed_df,
        "id",
        lambda stream: start_exactly_once_stream(
            database, "ids", stream, record_batch, AVAILABLE_NOW
        ),
    )
    return batches


def test_replay_splits_feed_into_batches_in_arrival_order(spark, database):
    assert collect_replayed_batches(database, spark.range(30).repartition(4)) == [
        list(range(start, start + 10)) for start in (0, 10, 20)
    ]


def test_replay_keeps_all_rows_when_arrival_keys_exceed_double_precision(
    spark, database
):
    assert sum(
        collect_replayed_batches(database, spark.range(2**62, 2**62 + 30)), []
    ) == list(range(2**62, 2**62 + 30))
