"""Change data capture (CDC) operators for order line inserts, updates and deletes.

Each change carries a row image: the after image for an insert or update, or the before image for a delete.
Changes to a line are ordered by ascending `change_seq`. Results are unaffected by duplicate or
out-of-order delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tablewright.functions.logic import first_matching_rule, or_zero
from tablewright.functions.money import as_order_total, exact_amount, line_amount
from tablewright.operators.diffs import pack_as_struct
from tablewright.operators.joins import lookup_join, union_all, join_stored_rows
from tablewright.operators.ordered import SlicedWindow
from tablewright.sources.scratch import materialize

LINE_KEY = "order_item_id"
IMAGE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price")
OPS = ("insert", "update", "delete")


def filter_by_op(changes: DataFrame, *ops: str) -> DataFrame:
    return changes.filter(col("op").isin(*ops))


def latest_change_per_line(changes: DataFrame) -> DataFrame:
    """Return the row image, `deleted` flag and `last_change_seq` of each line's latest change.

    `created_at` is the timestamp of the line's first change. Also supports streaming DataFrames.
    """
    return (
        filter_by_op(changes, *OPS)
        .groupBy(LINE_KEY)
        .agg(
            *(max_by(name, "change_seq").alias(name) for name in IMAGE_COLUMNS),
            max_by(col("op") == "delete", "change_seq").alias("deleted"),
            F.max("change_seq").alias("last_change_seq"),
            min_by("changed_at", "change_seq").alias("created_at"),
        )
    )


def line_diff(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored (`old`) and final (`new`) state of each line with a change, even if they are equal.

    Existing lines retain their values for columns outside the key and row image, such as `created_at`.
    """
    joined = join_stored_rows(
        latest_change_per_line(changes),
        pack_as_struct(lines, LINE_KEY, "old"),
        LINE_KEY,
    )
    overrides = {name: col(name) for name in IMAGE_COLUMNS} | {
        "created_at": coalesce("old.created_at", "created_at")
    }
    new_fields = [
        overrides.get(name, col(f"old.{name}")).alias(name)
        for name in lines.columns
        if name != LINE_KEY
    ]
    return joined.select(
        LINE_KEY, "old", when(~col("deleted"), struct(*new_fields)).alias("new")
    )


def get_affected_orders(diff: DataFrame, *sides: str) -> DataFrame:
    """Return the order IDs referenced by the given sides ('old', 'new') of a line diff."""
    order_ids = array(*(col(f"{side}.order_id") for side in sides))
    return diff.select(explode(order_ids).alias("order_id")).dropna()


def with_offsetting_lines(lines: DataFrame, diff: DataFrame) -> DataFrame:
    """Return rows whose per-order sums match those of `lines` with the diff applied, without a join.

    Instead of being removed, each old line is offset by a reversing entry with a negated price.
    """
    reversals = (
        diff.filter("old IS NOT NULL")
        .select("old.*")
        .withColumn("unit_price", -col("unit_price"))
    )
    additions = diff.filter("new IS NOT NULL").select("new.*")
    return union_all(df.select(*IMAGE_COLUMNS) for df in (lines, reversals, additions))


def deduplicate_and_order_changes(changes: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    """Return the deduplicated changes and a window that orders them by `change_seq` within each line."""
    valid_changes = filter_by_op(changes, *OPS)
    # Duplicates are identical in every column. Including the line key and op allows predicate pushdown on them.
    return valid_changes.dropDuplicates(["change_seq", LINE_KEY, "op"]), SlicedWindow(
        valid_changes, ["change_seq"], within=[LINE_KEY]
    )


def state_after() -> Column:
    """Return the line's state after a change: its row image, or null after a delete."""
    return when(col("op") != "delete", struct(*IMAGE_COLUMNS))


def with_state_before(
    changes: DataFrame, line_window: SlicedWindow, lines: DataFrame
) -> DataFrame:
    """Add `previous_seq` and `before`: the state after the previous change, or the stored state if there is none."""
    change_state = struct("change_seq", state_after().alias("state"))
    stored = lines.select(LINE_KEY, struct(*IMAGE_COLUMNS).alias("_stored"))
    joined = lookup_join(
        line_window.previous(changes, change_state, "_previous"), stored, LINE_KEY
    )
    before = when(col("_previous").isNull(), col("_stored")).otherwise(
        col("_previous.state")
    )
    return joined.select(
        *changes.columns,
        before.alias("before"),
        col("_previous.change_seq").alias("previous_seq"),
    )


def compute_order_deltas(
    lines: DataFrame, deduped_changes: DataFrame, line_window: SlicedWindow
) -> DataFrame:
    """Return each change's order total delta as `amount`: two rows if the line moves between orders, else one.

    `holds_line` is false for the order the line moved out of. Deleting a nonexistent line produces no row.
    """
    old_order_id = col("before.order_id")
    new_order_id = col("after.order_id")
    old_amount = or_zero(line_amount("before"))
    new_amount = or_zero(line_amount("after"))

    def build_delta(order_id: Column, amount: Column, holds_line: bool) -> Column:
        return struct(
            order_id.alias("order_id"),
            amount.alias("amount"),
            lit(holds_line).alias("holds_line"),
        )

    cross_order_deltas = array(
        build_delta(old_order_id, -old_amount, False),
        build_delta(new_order_id, new_amount, True),
    )
    same_order_deltas = array(
        build_delta(coalesce(new_order_id, old_order_id), new_amount - old_amount, True)
    )
    return (
        with_state_before(deduped_changes, line_window, lines)
        .withColumn("after", state_after())
        .select(
            "change_seq",
            inline(
                when(old_order_id != new_order_id, cross_order_deltas).otherwise(
                    same_order_deltas
                )
            ),
        )
        .filter(col("order_id").isNotNull())
    )


def build_total_history(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `amount_change` and exact running total (`total_after`) per change and affected order."""
    deltas = materialize(
        compute_order_deltas(lines, *deduplicate_and_order_changes(changes))
    )
    cumulative_deltas = SlicedWindow(
        deltas, ["change_seq"], within=["order_id"]
    ).running_sum(deltas, col("amount"), "moved")
    opening_totals = lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("opening")
    )
    return lookup_join(cumulative_deltas, opening_totals, "order_id").select(
        "order_id",
        "change_seq",
        exact_amount("amount").alias("amount_change"),
        exact_amount(or_zero("opening") + col("moved")).alias("total_after"),
    )


def conflicts(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes that conflict with the line's prior state, which indicates missing CDC events."""
    op, before = col("op"), col("before")
    expected_before = when(
        op == "update",
        struct(*(col(f"old_{name}").alias(name) for name in IMAGE_COLUMNS)),
    )
    conflict_kind = first_matching_rule(
        {
            "already_exists": (op == "insert") & before.isNotNull(),
            "missing_line": (op != "insert") & before.isNull(),
            "stale_image": (op != "insert")
            & ~expected_before.otherwise(struct(*IMAGE_COLUMNS)).eqNullSafe(before),
        }
    )
    return (
        with_state_before(*deduplicate_and_order_changes(changes), lines)
        .select(
            "change_seq",
            LINE_KEY,
            "op",
            conflict_kind.alias("conflict_kind"),
            "previous_seq",
        )
        .filter(col("conflict_kind").isNotNull())
    )


def build_line_history(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each line, with `valid_from` and `valid_to`. A stored line is version 0."""
    deduped_changes, line_window = deduplicate_and_order_changes(changes)
    numbered = line_window.running_sum(deduped_changes, lit(1), "version_no")
    versions = _build_line_versions(
        lines.withColumnRenamed("created_at", "changed_at"),
        numbered,
        line_window,
        changes,
    )
    return versions.select(
        LINE_KEY,
        or_zero("version_no").alias("version_no"),
        *IMAGE_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
    )


def simulate_trigger_totals(
    orders: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each order's total and `refreshes` count as if row-level triggers had fired for each change in turn.

    A trigger refreshes only the order referenced by its change, so a total still includes any line that
    moved to another order after the last refresh. Only that refresh matters, and it covers exactly the
    versions not yet superseded at that point, so no sequential replay is needed.
    """
    deduped_changes, line_window = deduplicate_and_order_changes(changes)
    refreshes = deduped_changes.groupBy("order_id").agg(
        count("*").alias("refreshes"),
        F.max("change_seq").alias("last_refresh"),
        max_by("changed_at", "change_seq").alias("refreshed_at"),
    )
    superseded_at = col("next.change_seq")
    line_sums = (
        lookup_join(
            _build_line_versions(lines, deduped_changes, line_window, changes),
            refreshes,
            "order_id",
            "inner",
        )
        .filter(superseded_at.isNull() | (superseded_at > col("last_refresh")))
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("line_sum"))
    )
    total = when(col("refreshes").isNull(), col("total_amount")).otherwise(
        as_order_total("line_sum")
    )
    return (
        orders.join(refreshes, "order_id", "left")
        .join(line_sums, "order_id", "left")
        .select(
            "order_id",
            total.alias("total_amount"),
            coalesce("refreshed_at", "updated_at").alias("updated_at"),
            or_zero("refreshes").alias("refreshes"),
        )
    )


def _build_line_versions(
    lines: DataFrame,
    deduped_changes: DataFrame,
    line_window: SlicedWindow,
    changes: DataFrame,
) -> DataFrame:
    """Union stored lines, inserts and updates, each with the line's `next` change (null if there is none)."""
    next_change = struct("change_seq", "changed_at")
    first_changes = (
        filter_by_op(changes, *OPS)
        .groupBy(LINE_KEY)
        .agg(
            F.min("change_seq").alias("change_seq"),
            min_by("changed_at", "change_seq").alias("changed_at"),
        )
        .select(LINE_KEY, next_change.alias("next"))
    )
    new_versions = filter_by_op(
        line_window.following(deduped_changes, next_change, "next"), "insert", "update"
    )
    return lines.join(first_changes, LINE_KEY, "left").unionByName(
        new_versions, allowMissingColumns=True
    )
