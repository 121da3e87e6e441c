"""Create and drop secondary indexes. While an index exists, every job that writes to its table maintains it."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from tablewright.operators.indexes import Index
from tablewright.sources.database import INDEXES, Database


def create_index(database: Database, index: Index) -> bool:
    """Build an index unless its name already exists, and return whether it was built.

    The table stays readable during the build. The index entries can be read as a table under the index's name.
    """
    if index.name in database:
        return False
    entries = index.entries(database.read(index.table))
    database.publish(
        replace={index.name: entries}, values=index_declaration_values(database, index)
    )
    return True


def drop_index(database: Database, name: str) -> None:
    """Drop an index. It remains available in earlier versions of the database."""
    if name not in database.value(INDEXES, {}):
        raise LookupError(f"{database.root} has no index {name!r}")
    database.publish(drop=[name], values=index_removal_values(database, [name]))


def index_declaration_values(database: Database, index: Index) -> dict[str, Any]:
    """Return the metadata that registers an index, to publish with its initial entries."""
    return {INDEXES: database.value(INDEXES, {}) | {index.name: index.to_json()}}


def index_removal_values(database: Database, names: Collection[str]) -> dict[str, Any]:
    """Return the metadata to publish when the named indexes are dropped."""
    return {
        INDEXES: {
            name: definition
            for name, definition in database.value(INDEXES, {}).items()
            if name not in names
        }
    }
