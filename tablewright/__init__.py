"""Keep related tables consistent on Spark: constraints, cascades, keys, totals and data migrations."""

from tablewright.dialects import MYSQL, POSTGRES, SQLSERVER, Dialect
from tablewright.schema import NOW, Field, ForeignKey, TableSpec
from tablewright.session import build_session
from tablewright.sources.database import Database

__all__ = [
    "MYSQL",
    "NOW",
    "POSTGRES",
    "SQLSERVER",
    "Database",
    "Dialect",
    "Field",
    "ForeignKey",
    "TableSpec",
    "build_session",
]
