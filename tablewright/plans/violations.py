"""Constraint violation handling: quarantine invalid rows or, in strict mode, fail as a SQL statement would."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.sources.database import Database

REJECTED_STAGED_ROWS = "rejected_staged_rows"
REJECTED_EDITS = "rejected_edits"
REJECTED_LINE_CHANGES = "rejected_line_changes"
REJECTED_STOCK_CHANGES = "rejected_stock_changes"
REJECTED_PROFILES = "rejected_profiles"
REJECTED_USERS = "rejected_users"
REFUSED_DELETES = "refused_deletes"
OVERFLOWING_TOTALS = "overflowing_totals"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for existing rows that violate a stricter schema of `table`."""
    return f"held_back_{table}"


def find_new_overflows(database: Database, refreshed_orders: DataFrame) -> DataFrame:
    """Return the order ID and recomputed total of each overflow that has not been reported yet."""
    overflows = refreshed_orders.filter("overflow").select("order_id", "fresh_total")
    return (
        overflows.subtract(database.read(OVERFLOWING_TOTALS))
        if OVERFLOWING_TOTALS in database
        else overflows
    )


class ConstraintViolation(ValueError):
    """Raised when a strict job finds violations and aborts without changes. `rows` holds all violating rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def require_no_violations(violations: DataFrame, message: str) -> None:
    if not violations.isEmpty():
        raise ConstraintViolation(message, violations)
