"""Compute a running balance, rejecting transactions that would take it out of bounds.

Most accounts never reach a bound and need only a running sum. For the rest, each rejection depends on earlier
rejections, which a window function cannot express, so their transactions are scanned sequentially. An account
too large for one task is split into slices. The slices are scanned in parallel from estimated opening
balances, and each reports the range of opening balances for which its accept/reject decisions remain valid.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tablewright.operators.joins import lookup_join
from tablewright.operators.ordered import MAX_SLICES, SLICE, SlicedWindow
from tablewright.session import collect_bounded
from tablewright.sources.scratch import ScratchSpace, materialize

# Balances keyed by (account, slice).
SliceBalances = dict[tuple[int, int], int]


class _SliceOutcome(NamedTuple):
    """A slice's net balance change (`gain`), valid for opening balances in [`lowest`, `highest`]."""

    gain: int
    lowest: float
    highest: float


def compute_bounded_balance(
    transactions_df: DataFrame,
    account_col: str,
    order_by: Sequence[str],
    floor: int,
    ceiling: int,
    cut_by: DataFrame | None = None,
) -> DataFrame:
    """Add an `accepted` flag and the `balance` after each transaction.

    Each transaction has its account's `opening` balance and a `delta`. It is rejected, leaving the balance
    unchanged, if its delta is null or would leave the balance below `floor` or above `ceiling`.
    `cut_by` is an optional cheaper DataFrame with the same account and ordering columns, used to choose the slices.
    """
    sliced_window = SlicedWindow(
        transactions_df if cut_by is None else cut_by, order_by, within=[account_col]
    )
    has_delta = col("delta").isNotNull()
    running_df = sliced_window.running_sum(
        transactions_df.withColumn("accepted", has_delta), col("delta"), "balance"
    )
    running_df = materialize(
        running_df.withColumn("balance", col("opening") + col("balance"))
    )
    out_of_bounds_df = (
        running_df.filter(has_delta & ~col("balance").between(floor, ceiling))
        .select(account_col)
        .distinct()
    )
    # Materialize so Spark knows the size and can broadcast a small account set before shuffling all transactions.
    out_of_bounds_df = materialize(out_of_bounds_df)
    to_scan_df = lookup_join(
        running_df.select(transactions_df.columns),
        out_of_bounds_df,
        account_col,
        "left_semi",
    )

    scanner = _BalanceScanner(account_col, order_by, floor, ceiling)
    opening_balances: SliceBalances = {}
    if sliced_window.cut_count:
        with ScratchSpace(transactions_df.sparkSession) as scratch:
            # Sort the files by slice so that a pass over a few slices can skip the rest.
            skewed_df = (
                sliced_window.assign(sliced_window.in_cut_groups(to_scan_df))
                .repartition(SLICE)
                .sortWithinPartitions(SLICE)
            )
            opening_balances = scanner.settle(scratch.keep(skewed_df))
    scanned_df = scanner.walk(sliced_window.assign(to_scan_df), opening_balances).drop(
        SLICE
    )
    return lookup_join(
        running_df, out_of_bounds_df, account_col, "left_anti"
    ).unionByName(scanned_df)


class _BalanceScanner:
    def __init__(
        self, account_col: str, order_by: Sequence[str], floor: int, ceiling: int
    ):
        self.account = account_col
        self.order_by = order_by
        self.floor = floor
        self.ceiling = ceiling

    def walk(self, sliced_df: DataFrame, opening_balances: SliceBalances) -> DataFrame:
        """Scan each slice in order from its entry in `opening_balances`, defaulting to the account's opening balance."""
        account_col = self.account
        floor = self.floor
        ceiling = self.ceiling
        input_cols = [account_col, SLICE, "opening", "delta"]

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_slice, balance = None, 0
            for batch in batches:
                accepted_flags, balances = [], []
                for account_id, slice_id, opening, delta in zip(
                    *(batch[name].to_pylist() for name in input_cols)
                ):
                    if (account_id, slice_id) != current_slice:
                        current_slice = (account_id, slice_id)
                        balance = opening_balances.get((account_id, slice_id), opening)
                    accepted = delta is not None and floor <= balance + delta <= ceiling
                    if accepted:
                        balance += delta
                    accepted_flags.append(accepted)
                    balances.append(balance)
                batch = batch.append_column(
                    "accepted", pa.array(accepted_flags, pa.bool_())
                )
                yield batch.append_column("balance", pa.array(balances, pa.int64()))

        added_fields = [
            StructField("accepted", BooleanType()),
            StructField("balance", LongType()),
        ]
        return (
            sliced_df.repartition(account_col, SLICE)
            .sortWithinPartitions(account_col, SLICE, *self.order_by)
            .mapInArrow(scan_partition, StructType([*sliced_df.schema, *added_fields]))
        )

    def settle(self, sliced_df: DataFrame) -> SliceBalances:
        """Iteratively compute the exact opening balance of every slice.

        After an initial full pass, a slice is rescanned only if its opening balance is outside its valid range.
        Each pass finalizes at least one more slice per account, and the next rescans at most twice as many as
        were finalized. This bounds total work at about three times the row count for any pattern of rejections.
        """
        outcomes: dict[int, dict[int, _SliceOutcome]] = defaultdict(dict)
        initial_balances = {}
        finalized_counts = defaultdict(int)
        opening_balances: SliceBalances = {}
        pending_df = sliced_df
        while True:
            for account_id, slice_id, initial_balance, outcome in self._outcomes(
                pending_df, opening_balances
            ):
                initial_balances[account_id], outcomes[account_id][slice_id] = (
                    initial_balance,
                    outcome,
                )
            to_rescan = []
            for account_id, slice_outcomes in outcomes.items():
                balance, stale_slices = initial_balances[account_id], []
                for position, (slice_id, outcome) in enumerate(
                    sorted(slice_outcomes.items())
                ):
                    opening_balances[account_id, slice_id] = balance
                    balance += outcome.gain
                    if (
                        not outcome.lowest
                        <= opening_balances[account_id, slice_id]
                        <= outcome.highest
                    ):
                        stale_slices.append((position, slice_id))
                        balance = min(max(balance, self.floor), self.ceiling)
                if stale_slices:
                    newly_finalized, finalized_counts[account_id] = (
                        stale_slices[0][0] - finalized_counts[account_id],
                        stale_slices[0][0],
                    )
                    to_rescan += [
                        (account_id, slice_id)
                        for _, slice_id in stale_slices[: 2 * newly_finalized]
                    ]
            if not to_rescan:
                return opening_balances
            slice_keys_sql = ", ".join(
                f"'{account_id} {slice_id}'" for account_id, slice_id in to_rescan
            )
            pending_df = sliced_df.filter(
                f"{SLICE} IN ({', '.join(str(slice_id) for _, slice_id in to_rescan)})"
            )
            pending_df = pending_df.filter(
                f"concat_ws(' ', `{self.account}`, {SLICE}) IN ({slice_keys_sql})"
            )

    def _outcomes(
        self, sliced_df: DataFrame, opening_balances: SliceBalances
    ) -> Iterator[tuple[int, int, int, _SliceOutcome]]:
        """Scan each slice and yield (account ID, slice ID, account opening balance, outcome)."""
        accepted = col("accepted")
        attempted_balance = when(accepted, col("balance")).otherwise(
            col("balance") + col("delta")
        )
        # How much the opening balance can decrease or increase without changing this accept/reject decision.
        lower_slack = when(accepted, attempted_balance - self.floor).when(
            attempted_balance > self.ceiling, attempted_balance - self.ceiling - 1
        )
        upper_slack = when(accepted, self.ceiling - attempted_balance).when(
            attempted_balance < self.floor, self.floor - attempted_balance - 1
        )
        summaries_df = (
            self.walk(sliced_df, opening_balances)
            .groupBy(self.account, SLICE)
            .agg(
                F.min("opening"),
                F.sum(when(accepted, col("delta")).otherwise(0)),
                F.min(lower_slack),
                F.min(upper_slack),
            )
        )
        for (
            account_id,
            slice_id,
            initial_balance,
            net_change,
            *slacks,
        ) in collect_bounded(summaries_df, "slices", 4 * MAX_SLICES):
            slice_opening = opening_balances.get(
                (account_id, slice_id), initial_balance
            )
            max_decrease, max_increase = (
                inf if slack is None else slack for slack in slacks
            )
            yield account_id, slice_id, initial_balance, _SliceOutcome(
                net_change, slice_opening - max_decrease, slice_opening + max_increase
            )
