"""Behavioral differences between the supported database platforms."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dialect:
    name: str
    # String comparison. Case-insensitive dialects also ignore trailing spaces.
    ignores_case: bool = False
    ignores_accents: bool = False
    # A stock check for a null quantity returns null rather than false.
    null_stock_answer: bool = False
    # A no-op update keeps the row's timestamp, and an explicitly supplied timestamp is respected.
    stamps_only_changes: bool = False
    # Every change to a line item recomputes the order total.
    maintains_totals: bool = False
    # Timestamps are stored without fractional seconds.
    whole_seconds: bool = False


POSTGRES = Dialect("postgres", null_stock_answer=True)
SQLSERVER = Dialect("sqlserver", ignores_case=True)
MYSQL = Dialect(
    "mysql",
    ignores_case=True,
    ignores_accents=True,
    stamps_only_changes=True,
    maintains_totals=True,
    whole_seconds=True,
)

DIALECTS = {dialect.name: dialect for dialect in (POSTGRES, SQLSERVER, MYSQL)}
