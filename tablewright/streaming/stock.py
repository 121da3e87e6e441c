"""Streaming aggregations over stock changes and stock checks.

The stock snapshot is loaded into Spark's state store in the first batch, so later batches read no tables.
Partial aggregation before the shuffle mitigates skew from hot products. State never expires, so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tablewright.dialects import MYSQL
from tablewright.functions.logic import or_zero
from tablewright.operators.diffs import pack_as_struct
from tablewright.operators.joins import union_all
from tablewright.operators.stock import (
    deduplicate_stock_changes,
    is_available,
    with_stock,
)
from tablewright.plans.violations import REJECTED_STOCK_CHANGES
from tablewright.session import create_empty_df
from tablewright.shop import PRODUCTS
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace
from tablewright.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    start_exactly_once_stream,
    create_snapshot_stream,
    initialize_tables,
)

STOCK_LEVELS_TABLE = "stock_levels"
CHECK_COUNTS_TABLE = "stock_check_counts"

_CHECK_COUNTS_SCHEMA = """
    question struct<request_day: date, product_id: bigint, quantity: int>, check_count bigint, refused_count bigint
"""


def follow_stock_levels(
    database: Database, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `STOCK_LEVELS_TABLE`: each product's initial stock plus the sum of its deduplicated changes."""
    initial_levels = database.read(PRODUCTS.name).selectExpr(
        "product_id",
        "CAST(stock_quantity AS BIGINT) AS stock_level",
        "0L AS change_count",
        "CAST(NULL AS TIMESTAMP_NTZ) AS last_changed_at",
    )
    snapshot = create_snapshot_stream(
        database, STOCK_LEVELS_TABLE, initial_levels, kept_as=STOCK_LEVELS_TABLE
    ).withColumn("known", lit(True))
    # A change with a null quantity forms its own group, so it is quarantined without affecting the totals.
    deltas = deduplicate_stock_changes(changes).selectExpr(
        "product_id",
        "quantity_change AS stock_level",
        "1L AS change_count",
        "changed_at AS last_changed_at",
        "if(quantity_change IS NULL, struct(*), NULL) AS rejected",
    )
    sums = [F.sum(name).alias(name) for name in ("stock_level", "change_count")]
    levels = (
        union_all([snapshot, deltas], fill_missing=True)
        .groupBy("product_id", "rejected")
        .agg(*sums, *(F.max(name).alias(name) for name in ("last_changed_at", "known")))
    )

    def apply_batch(batch: DataFrame, progress: dict[str, int]) -> None:
        # Write both outputs in a single pass. Each is then read back with only its own columns.
        is_rejected = col("rejected").isNotNull()
        new_level = struct(*initial_levels.columns[1:]).alias("new")
        rejected_columns = [
            col("rejected")[name].alias(name)
            for name in changes.columns
            if name != "product_id"
        ]
        updates = batch.filter(is_rejected | (col("known") & (col("change_count") > 0)))
        updates = updates.select(
            "product_id",
            new_level,
            *rejected_columns,
            when(is_rejected, "not_null").alias("rule"),
        )
        rejected, patch = database.write_split(
            {STOCK_LEVELS_TABLE: updates}, col("rule").isNotNull()
        )
        quarantined = rejected[STOCK_LEVELS_TABLE].only([*changes.columns, "rule"])
        database.publish(
            append={REJECTED_STOCK_CHANGES: quarantined}, patch=patch, values=progress
        )

    return start_exactly_once_stream(
        database,
        STOCK_LEVELS_TABLE,
        levels,
        apply_batch,
        trigger,
        database.size(PRODUCTS.name),
    )


def follow_refusals(
    database: Database, checks: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `CHECK_COUNTS_TABLE`: total and refused check counts by day, product and quantity.

    Checks are evaluated against the stock snapshot taken when the stream first started.
    """
    initialize_tables(
        database,
        {CHECK_COUNTS_TABLE: create_empty_df(database.spark, _CHECK_COUNTS_SCHEMA)},
    )
    stock = database.read(PRODUCTS.name).select(
        "product_id", "stock_quantity", "is_active"
    )
    check_key = struct(
        col("requested_at").cast("date").alias("request_day"), "product_id", "quantity"
    )
    # Also count each check in its product-level group, so the aggregation emits that product's stock from state.
    keyed_checks = checks.filter(col("product_id").isNotNull()).select(
        "product_id",
        explode(array(check_key, lit(None))).alias("question"),
        lit(1).alias("check_count"),
    )
    counts = (
        union_all(
            [create_snapshot_stream(database, CHECK_COUNTS_TABLE, stock), keyed_checks],
            fill_missing=True,
        )
        .groupBy("product_id", "question")
        .agg(
            F.sum("check_count").alias("check_count"),
            *(F.max(name).alias(name) for name in stock.columns[1:]),
        )
    )

    def apply_batch(batch: DataFrame, progress: dict[str, int]) -> None:
        with ScratchSpace(database.spark) as scratch:
            updated_groups = scratch.keep(batch.filter("check_count > 0"))
            check_counts = updated_groups.filter("question IS NOT NULL").select(
                "question", "question.*", "check_count"
            )
            refused_count = (
                when(is_available(MYSQL), 0)
                .otherwise(col("check_count"))
                .alias("refused_count")
            )
            checks_with_stock = with_stock(
                check_counts, updated_groups.filter("question IS NULL")
            )
            patch = pack_as_struct(
                checks_with_stock.select("question", "check_count", refused_count),
                "question",
                "new",
            )
            database.publish(patch={CHECK_COUNTS_TABLE: patch}, values=progress)

    return start_exactly_once_stream(
        database,
        CHECK_COUNTS_TABLE,
        counts,
        apply_batch,
        trigger,
        database.size(PRODUCTS.name),
    )


def get_daily_refusals(database: Database) -> DataFrame:
    """Return the current totals of checks, refused checks and refused units by day and product."""
    return (
        database.read(CHECK_COUNTS_TABLE)
        .groupBy("question.request_day", "question.product_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("check_count", "refused_count")),
            F.sum(col("refused_count") * or_zero("question.quantity")).alias(
                "refused_units"
            ),
        )
    )
