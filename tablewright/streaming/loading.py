"""Load staged rows from a stream. Rows must arrive in `staged_id` order, but may be delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.constraints import conform_to_spec, faulty, filter_valid_rows
from tablewright.operators.diffs import pack_as_struct
from tablewright.operators.joins import lookup_join, prefilter, union_all
from tablewright.operators.ordered import number_rows
from tablewright.plans.loading import Load, LoadRules
from tablewright.plans.numbering import get_key_high_water_mark, last_issued
from tablewright.plans.triggers import fire_triggers
from tablewright.plans.violations import REJECTED_STAGED_ROWS
from tablewright.schema import TableSpec
from tablewright.session import create_empty_df, run_concurrently
from tablewright.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace
from tablewright.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    start_exactly_once_stream,
    initialize_tables,
)
from tablewright.streaming.known_values import KnownValues
from tablewright.streaming.side_streams import (
    STEP_COLUMN,
    SideStream,
    attach_side_streams,
)

PENDING_LINES_TABLE = "waiting_lines"
RELEASED_LINES_TABLE = "released_lines"
_SEEN_LINES_TABLE = "seen_staged_lines"

# Salt the join key to spread one parent's pending lines across this many keys.
NUM_SALTS = 16

_PARENT_TABLES = [PRODUCTS, ORDERS]
_LINE_COLUMNS = [
    "staged_id",
    *(field.name for field in ORDER_ITEMS.supplied),
    "released_by",
]
_PARENT_FLAG_COLUMNS = {spec.name: f"has_{spec.key}" for spec in _PARENT_TABLES}

# Input schema of the join: pending lines, flagged with which parents already exist, and inserted parents.
_LINES_AND_PARENTS_SCHEMA = ", ".join(
    [
        *(
            f"{field.name} {field.type.simpleString()}"
            for field in ORDER_ITEMS.supplied
        ),
        *(f"{flag} boolean" for flag in _PARENT_FLAG_COLUMNS.values()),
        "staged_id bigint, released_by bigint, parent string, parent_key bigint, since bigint",
    ]
)


def start_staged_load_stream(
    database: Database,
    staged: DataFrame,
    specs: Sequence[TableSpec],
    now: datetime | None = None,
    rules: LoadRules = LoadRules(),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run the batch load on each micro-batch, enforcing checks, uniqueness and gapless keys across batches.

    If `now` is omitted, defaults and timestamps use the batch's processing time. Existing keys and unique values
    are looked up in `KnownValues`, so a batch reads no table unless its dialect maintains totals.
    """
    table_names = [spec.name for spec in specs]
    stream_name = "_".join(["load", *table_names])
    known_values = KnownValues(database, stream_name, specs, rules)

    def apply_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        with ScratchSpace(database.spark) as scratch:
            deduped_df = scratch.keep(batch_df.dropDuplicates(["staged_id"]))
            load_time = now or datetime.now(timezone.utc)
            load = Load(
                database,
                deduped_df,
                specs,
                load_time,
                rules,
                scratch,
                known_values.mentioned_in(deduped_df, load_time),
            )
            load.commit(progress | known_values.after(load.inserted))

    main_query = start_exactly_once_stream(
        database,
        stream_name,
        staged.filter(col("table_name").isin(table_names)),
        apply_batch,
        trigger,
    )
    return attach_side_streams(main_query, [known_values.state])


def follow_lines_with_parents(
    database: Database,
    staged: DataFrame,
    now: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load products and orders, and buffer each order line until both of its parent rows exist.

    A line is inserted no earlier than the commit of its last parent. `RELEASED_LINES_TABLE` records it with
    `released_by`, the highest `staged_id` among the line and the rows that inserted its parents.

    Pending lines are buffered in the state of a stream-stream join with the inserted parents. `PENDING_LINES_TABLE`
    mirrors them; batches update it incrementally and read it only when the state has to be rebuilt.
    """
    specs = [*_PARENT_TABLES, ORDER_ITEMS]
    empty_lines_df = create_empty_df(database.spark, _LINES_AND_PARENTS_SCHEMA).select(
        _LINE_COLUMNS
    )
    null_key = lit(None).cast("bigint").alias(ORDER_ITEMS.key)
    initialize_tables(
        database,
        {
            PENDING_LINES_TABLE: empty_lines_df,
            RELEASED_LINES_TABLE: empty_lines_df.select("*", null_key),
        },
    )
    known_values = KnownValues(database, RELEASED_LINES_TABLE, specs, LoadRules())
    pending_stream = SideStream(
        database,
        PENDING_LINES_TABLE,
        _LINES_AND_PARENTS_SCHEMA,
        _join_with_parents,
        "append",
    )

    def apply_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        with ScratchSpace(database.spark) as scratch:
            deduped_df = scratch.keep(batch_df.dropDuplicates(["staged_id"]))
            load_time = now or datetime.now(timezone.utc)
            parent_load = Load(
                database,
                deduped_df,
                _PARENT_TABLES,
                load_time,
                scratch=scratch,
                known=known_values.mentioned_in(deduped_df, load_time),
            )
            _release_lines(
                parent_load,
                deduped_df.filter(col("table_name") == ORDER_ITEMS.name),
                known_values,
                pending_stream,
                progress,
            )

    filtered_df = staged.filter(col("table_name").isin([spec.name for spec in specs]))
    return attach_side_streams(
        start_exactly_once_stream(
            database, RELEASED_LINES_TABLE, filtered_df, apply_batch, trigger
        ),
        [known_values.state, pending_stream],
    )


def _release_lines(
    parent_load: Load,
    staged: DataFrame,
    known_values: KnownValues,
    pending_stream: SideStream,
    progress: dict,
) -> None:
    """Publish a batch's parent rows together with the new and pending lines whose parents now both exist."""
    database = parent_load.database
    scratch = parent_load.scratch
    key_column = ORDER_ITEMS.key
    has_state = known_values.is_current
    inserted_dfs = (
        parent_load.inserted[spec.name].select(lit(spec.name), spec.key, "staged_id")
        for spec in _PARENT_TABLES
    )
    new_parents_df = union_all(
        df.toDF("parent", "parent_key", "since") for df in inserted_dfs
    )
    staged = database.unrecorded(_SEEN_LINES_TABLE, staged, "staged_id")
    conformed_df = scratch.keep(
        conform_to_spec(
            staged,
            ORDER_ITEMS,
            parent_load.now,
            keep=["staged_id", struct("*").alias("raw")],
        )
    )
    lines_df = (
        filter_valid_rows(conformed_df)
        .withColumn("released_by", col("staged_id"))
        .select(_LINE_COLUMNS)
    )
    if not has_state:
        lines_df = lines_df.union(
            database.read(PENDING_LINES_TABLE).select(_LINE_COLUMNS)
        )
    flagged_df, unblocked_df, metadata = run_concurrently(
        database.spark,
        lambda: scratch.keep(_add_parent_flags(lines_df, parent_load, new_parents_df)),
        lambda: (
            pending_stream.ask(new_parents_df).distinct()
            if has_state
            else lines_df.filter("false")
        ),
        lambda: progress | known_values.after(parent_load.inserted),
    )

    is_ready = expr(" AND ".join(_PARENT_FLAG_COLUMNS.values()))
    pending_df = flagged_df.filter(~is_ready)
    ready_df = flagged_df.filter(is_ready).select(_LINE_COLUMNS).union(unblocked_df)
    last_key = (
        database.value(last_issued(key_column))
        if has_state
        else get_key_high_water_mark(database, ORDER_ITEMS)
    )
    (released_lines, metadata[last_issued(key_column)]), side_stream_metadata = (
        run_concurrently(
            database.spark,
            lambda: number_rows(
                ready_df, ["released_by", "staged_id"], key_column, last_key
            ),
            lambda: (
                pending_stream.remember(pending_df, afresh=not has_state)
                if known_values.is_undisturbed
                else pending_stream.forget()
            ),
        )
    )
    released_lines = database.write(
        ORDER_ITEMS.name,
        fire_triggers(database, ORDER_ITEMS.name, released_lines, parent_load.now),
    )
    pending_changes = [
        pack_as_struct(pending_df.select(_LINE_COLUMNS), "staged_id", "new"),
        unblocked_df.select("staged_id"),
    ]
    parent_load.publish(
        replace=(
            {} if has_state else {PENDING_LINES_TABLE: pending_df.select(_LINE_COLUMNS)}
        ),
        patch=(
            {PENDING_LINES_TABLE: union_all(pending_changes, fill_missing=True)}
            if has_state
            else {}
        ),
        append={
            ORDER_ITEMS.name: released_lines,
            RELEASED_LINES_TABLE: released_lines,
            _SEEN_LINES_TABLE: conformed_df.select("staged_id"),
            REJECTED_STAGED_ROWS: parent_load.rejected.unionByName(
                faulty(conformed_df).select("raw.*", "rule")
            ),
        },
        values=metadata | side_stream_metadata,
    )


def _add_parent_flags(
    lines_df: DataFrame, parent_load: Load, new_parents_df: DataFrame
) -> DataFrame:
    """Add `_PARENT_FLAG_COLUMNS`, and advance `released_by` to the `staged_id` of any later parent in this batch."""
    flagged_df = lines_df
    for spec in _PARENT_TABLES:
        existing_keys_df = parent_load.stored(spec).select(spec.key)
        new_keys_df = new_parents_df.filter(col("parent") == spec.name).select(
            col("parent_key").alias(spec.key), "since"
        )
        parent_keys_df = union_all(
            [
                (
                    existing_keys_df
                    if parent_load.known
                    else prefilter(existing_keys_df, lines_df, spec.key)
                ),
                new_keys_df,
            ],
            fill_missing=True,
        )
        flagged_df = lookup_join(
            flagged_df, parent_keys_df.withColumn("found", lit(True)), spec.key
        )
        column_updates = {
            _PARENT_FLAG_COLUMNS[spec.name]: col("found").isNotNull(),
            "released_by": greatest("released_by", "since"),
        }
        flagged_df = flagged_df.withColumns(column_updates).drop("since", "found")
    return flagged_df


def _join_with_parents(arrivals: DataFrame) -> DataFrame:
    """Emit each pending line when its last parent arrives, using a separate stream-stream join per parent table.

    A parent only needs to match lines that arrived before it, so the watermark evicts it from the state.
    Lines have no such time bound and are buffered indefinitely.
    """
    arrivals = arrivals.withWatermark(STEP_COLUMN, "1 second")
    lines_df = arrivals.dropna(subset="staged_id").select(
        *_LINE_COLUMNS, *_PARENT_FLAG_COLUMNS.values(), STEP_COLUMN
    )
    all_salts = explode(sequence(lit(0), lit(NUM_SALTS - 1))).alias("salt")
    parent_step = col(STEP_COLUMN).alias("came")

    def join_with_parent(spec: TableSpec) -> DataFrame:
        parents_df = arrivals.filter(col("parent") == spec.name)
        parents_df = parents_df.select(
            col("parent_key").alias(spec.key), all_salts, "since", parent_step
        )
        pending_df = lines_df.filter(~col(_PARENT_FLAG_COLUMNS[spec.name])).withColumn(
            "salt", pmod(F.hash("staged_id"), NUM_SALTS)
        )
        matched_df = pending_df.join(parents_df, [spec.key, "salt"]).filter(
            col(STEP_COLUMN) <= col("came")
        )
        matched_df = matched_df.withColumn(
            "released_by", greatest("released_by", "since")
        )
        return (
            lines_df.filter(_PARENT_FLAG_COLUMNS[spec.name])
            .select(_LINE_COLUMNS)
            .union(matched_df.select(_LINE_COLUMNS))
        )

    with_product_df = join_with_parent(PRODUCTS).selectExpr(
        "staged_id", "released_by AS since"
    )
    with_both_parents_df = join_with_parent(ORDERS).join(with_product_df, "staged_id")
    return with_both_parents_df.withColumn(
        "released_by", greatest("released_by", "since")
    ).select(_LINE_COLUMNS)
