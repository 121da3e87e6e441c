"""Consume the change data capture (CDC) stream of order lines.

For each line the highest `change_seq` wins, however late it arrives, so there is no watermark and no change is
dropped. A deleted line is kept as a tombstone, so an older update cannot restore it. Everything a micro-batch
needs is in the state store, so it reads no table and writes only the rows it changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ListState

from tablewright.functions.money import as_order_total, exact_amount
from tablewright.operators.diffs import pack_as_struct
from tablewright.operators.joins import union_all
from tablewright.operators.line_changes import (
    IMAGE_COLUMNS,
    LINE_KEY,
    OPS,
    latest_change_per_line,
    filter_by_op,
)
from tablewright.operators.totals import with_line_sums
from tablewright.session import get_shuffle_partitions
from tablewright.shop import ORDER_ITEMS, ORDERS
from tablewright.sources.database import Database
from tablewright.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    start_exactly_once_stream,
    create_snapshot_stream,
    initialize_tables,
)

REPLICA_TABLE = "order_items_replica"
CURRENT_TOTALS_TABLE = "current_order_totals"

_VERSION_COLUMNS = ["line", "change_seq", "order_id", "quantity", "cents"]

# Existing lines are loaded into state in bundles. Approximate lines per bundle and bundles per state key:
LINES_PER_BUNDLE = 64
BUNDLES_PER_GROUP = 128
# Each changed line gets its own entry. Entries are compacted into bundles once a key has more than this many.
MAX_UNCOMPACTED_ENTRIES = 64
_STATE_SHAPE_KEY = f"state_shape.{CURRENT_TOTALS_TABLE}"


def follow_replica(
    database: Database, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert changes into `REPLICA_TABLE`, which holds every line ever seen with `deleted` and `last_change_seq`."""
    cdc_defaults = "false AS deleted", "CAST(NULL AS BIGINT) AS last_change_seq"
    initialize_tables(
        database,
        {
            REPLICA_TABLE: database.read(ORDER_ITEMS.name).selectExpr(
                LINE_KEY, *IMAGE_COLUMNS, *cdc_defaults
            )
        },
    )

    def apply_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        database.publish(patch={REPLICA_TABLE: batch_df}, values=progress)

    latest_changes_df = pack_as_struct(
        latest_change_per_line(changes).drop("created_at"), LINE_KEY, "new"
    )
    return start_exactly_once_stream(
        database,
        REPLICA_TABLE,
        latest_changes_df,
        apply_batch,
        trigger,
        state_bytes=database.size(REPLICA_TABLE),
    )


def follow_totals(
    database: Database, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each order's exact `line_sum` in `CURRENT_TOTALS_TABLE`, and use it as the total of `touched` orders.

    Sums are updated incrementally from each batch's deltas, so even a very large order is never re-aggregated.
    """
    lines_df = database.read(ORDER_ITEMS.name)
    changes = filter_by_op(changes, *OPS)
    sums_df = with_line_sums(database.read(ORDERS.name), lines_df)
    initial_df = sums_df.selectExpr(
        "order_id", "total_amount", "false AS touched", "computed_total AS line_sum"
    )
    snapshot_df = create_snapshot_stream(
        database, CURRENT_TOTALS_TABLE, initial_df, kept_as=CURRENT_TOTALS_TABLE
    ).withColumn("known", lit(True))
    deltas_df = _stream_total_deltas(database, lines_df, changes)
    # Even a stale change marks the orders it references as touched.
    referenced_orders_df = changes.select(
        explode(F.array("order_id", "old_order_id")).alias("order_id")
    ).dropna()
    totals_df = (
        union_all(
            [
                snapshot_df,
                *(
                    df.withColumn("touched", lit(True))
                    for df in (deltas_df, referenced_orders_df)
                ),
            ],
            fill_missing=True,
        )
        .groupBy("order_id")
        .agg(
            F.sum("line_sum").alias("line_sum"),
            *(F.max(name).alias(name) for name in ("touched", "known")),
        )
    )

    def apply_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        amount_columns = {
            "total_amount": as_order_total("line_sum"),
            "line_sum": exact_amount("line_sum"),
        }
        updated_df = (
            batch_df.where("known AND touched")
            .withColumns(amount_columns)
            .select(initial_df.columns)
        )
        database.publish(
            patch={CURRENT_TOTALS_TABLE: pack_as_struct(updated_df, "order_id", "new")},
            values=progress,
        )

    return start_exactly_once_stream(
        database,
        CURRENT_TOTALS_TABLE,
        totals_df,
        apply_batch,
        trigger,
        database.size(ORDER_ITEMS.name),
    )


def _to_line_versions(
    df: DataFrame, change_seq_expr: str, quantity_expr: str
) -> DataFrame:
    exprs = LINE_KEY, change_seq_expr, "order_id", quantity_expr, "unit_price * 100"
    return df.selectExpr(*(f"CAST({expr} AS BIGINT)" for expr in exprs)).toDF(
        *_VERSION_COLUMNS
    )


def _stream_total_deltas(
    database: Database, lines_df: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return a stream of order total deltas, as `line_sum`, emitted when one version of a line replaces another.

    An aggregation could track each line's latest version, but would not expose the previous one. Lines are
    hash-partitioned into bundles and groups, so the density of their keys does not matter.
    """
    num_bundles, num_groups = database.run_on_latest(
        lambda: _get_or_init_state_shape(database, lines_df)
    )
    bundle_id = pmod(xxhash64("line"), num_bundles).alias("bundle")
    # A task holds few lines of any one bundle, so partial aggregation before the shuffle would only add work.
    partitioned_df = (
        _to_line_versions(lines_df, "0", "quantity")
        .select("*", bundle_id)
        .repartition("bundle")
    )
    bundled_df = partitioned_df.groupBy("bundle").agg(
        flatten(collect_list(F.array(*_VERSION_COLUMNS)))
    )
    snapshot_df = create_snapshot_stream(
        database, "counted_lines", bundled_df.toDF("bundle", "stored")
    )

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values("change_seq").drop_duplicates("line", keep="last")
            for pdf in batches
        )

    # Deduplicate each Arrow batch first, so a line with many changes does not skew its task.
    incoming_df = _to_line_versions(
        changes, "change_seq", "if(op = 'delete', 0, quantity)"
    )
    incoming_df = incoming_df.mapInPandas(
        deduplicate_batches, incoming_df.schema
    ).select(bundle_id, F.array(*_VERSION_COLUMNS), lit(False))
    versions_df = incoming_df.union(snapshot_df.select("*", lit(True))).toDF(
        "bundle", "versions", "stored"
    )
    grouped = versions_df.select(
        (col("bundle") % num_groups).alias("group"), "versions", "stored"
    ).groupBy("group")
    delta_schema = "order_id long, quantity long, cents long"
    deltas_df = grouped.transformWithStateInPandas(
        _create_line_delta_processor(), delta_schema, "Update", "None"
    )
    return deltas_df.selectExpr(
        "order_id", "quantity * CAST(cents AS DECIMAL(10, 0)) * 0.01 AS line_sum"
    )


def _get_or_init_state_shape(database: Database, lines_df: DataFrame) -> list[int]:
    """Return the bundle and group counts, which are computed on the first run and fixed afterwards."""
    if not database.value(_STATE_SHAPE_KEY):
        num_bundles = lines_df.count() // LINES_PER_BUNDLE
        num_groups = max(
            num_bundles // BUNDLES_PER_GROUP, 8 * get_shuffle_partitions(database.spark)
        )
        database.publish(
            values={_STATE_SHAPE_KEY: [max(num_bundles, num_groups), num_groups]}
        )
    return database.value(_STATE_SHAPE_KEY)


def _create_line_delta_processor() -> StatefulProcessor:
    """Define the processor locally so it is pickled by value: Spark also loads it where this library is not installed."""
    num_columns = len(_VERSION_COLUMNS)

    def stack_versions(arrays: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate arrays of versions into a matrix with one row per version."""
        return np.concatenate(
            [np.empty(0, np.int64), *arrays], axis=None, dtype=np.int64
        ).reshape(-1, num_columns)

    def read_entries(state: ListState) -> list[np.ndarray]:
        return [np.frombuffer(entry, np.int64) for (entry,) in state.get()]

    def serialize_entries(arrays: Iterable[np.ndarray]) -> list[tuple[bytes]]:
        return [(array.astype(np.int64, casting="safe").tobytes(),) for array in arrays]

    def get_latest_indices(versions: np.ndarray) -> np.ndarray:
        """Return the index of each line's version with the highest `change_seq`. Ties go to the first occurrence."""
        sort_order = np.lexsort((~versions[:, 1], versions[:, 0]))
        return sort_order[np.unique(versions[sort_order, 0], return_index=True)[1]]

    def get_latest_versions(versions: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
        matched = versions[np.isin(versions[:, 0], line_ids)]
        return matched[get_latest_indices(matched)]

    class LineDeltaProcessor(StatefulProcessor):
        """Emit deltas for changed lines. State access is batched per group, as each call is a round trip to the JVM."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.stored = handle.getListState("stored", "versions binary")
            self.changed = handle.getListState("changed", "versions binary")

        def handleInputRows(
            self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
        ) -> Iterator[pd.DataFrame]:
            incoming = stack_versions([])
            for pdf in rows:
                versions = pdf["versions"].to_numpy()
                is_snapshot = pdf["stored"].to_numpy(bool)
                if is_snapshot.any():
                    self.stored.appendList(serialize_entries(versions[is_snapshot]))
                incoming = stack_versions([incoming, *versions[~is_snapshot]])
                incoming = incoming[get_latest_indices(incoming)]
            if len(incoming):
                old_versions, new_versions = self.supersede(incoming)
                deltas = np.concatenate(
                    [old_versions[:, 2:] * (1, 1, -1), new_versions[:, 2:]]
                )
                yield pd.DataFrame(deltas, columns=["order_id", "quantity", "cents"])

        def supersede(self, incoming: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Save incoming versions to state, skipping stale ones. Return the replaced and the new versions."""
            state_entries = read_entries(self.changed)
            prior_changes = stack_versions(state_entries)
            combined = stack_versions([prior_changes, incoming])
            latest_indices = get_latest_indices(combined)
            new_versions = combined[
                latest_indices[latest_indices >= len(prior_changes)]
            ]
            bundle_offsets = range(0, len(latest_indices), LINES_PER_BUNDLE)
            if (
                len(state_entries) + len(new_versions)
                > len(bundle_offsets) + MAX_UNCOMPACTED_ENTRIES
            ):
                self.changed.put(
                    serialize_entries(
                        combined[latest_indices[offset : offset + LINES_PER_BUNDLE]]
                        for offset in bundle_offsets
                    )
                )
            elif len(new_versions):
                self.changed.appendList(serialize_entries(new_versions))
            old_versions = get_latest_versions(prior_changes, new_versions[:, 0])
            if len(
                newly_changed_ids := np.setdiff1d(
                    new_versions[:, 0], old_versions[:, 0]
                )
            ):
                old_versions = stack_versions(
                    [
                        old_versions,
                        get_latest_versions(
                            stack_versions(read_entries(self.stored)), newly_changed_ids
                        ),
                    ]
                )
            return old_versions, new_versions

    return LineDeltaProcessor()
