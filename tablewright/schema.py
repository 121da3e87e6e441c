"""Table specs. Parquet does not enforce constraints, so the operators read them from these specs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

Tables = Mapping[str, DataFrame]


class Clock(Enum):
    NOW = "now"


# Sentinel column default that resolves to the `now` timestamp passed to the job.
NOW = Clock.NOW

UPDATED_AT_COLUMN = "updated_at"


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    `limit` is the maximum length in code points. A changelog may only set `editable` columns.
    """

    name: str
    type: DataType
    required: bool = True
    limit: int | None = None
    default: object = None
    editable: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column referencing a parent's primary key. `cascade` selects ON DELETE CASCADE instead of RESTRICT."""

    column: str
    parent: TableSpec
    cascade: bool


@dataclass(frozen=True)
class TableSpec:
    """A table whose first field is its primary key. If `issues_keys` is set, the key is generated on load."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    indexes: tuple[tuple[str, ...], ...] = ()
    issues_keys: bool = False

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def stamped(self) -> bool:
        """Whether the table has an `updated_at` column."""
        return UPDATED_AT_COLUMN in self.columns

    @property
    def supplied(self) -> list[Field]:
        """The fields expected in an input row: all except a generated key and `updated_at`."""
        fields = self.fields[1:] if self.issues_keys else self.fields
        return [field for field in fields if field.name != UPDATED_AT_COLUMN]

    @property
    def editable(self) -> list[Field]:
        return [field for field in self.fields if field.editable]


def find_referencing_tables(
    parent: TableSpec, specs: Iterable[TableSpec]
) -> list[tuple[TableSpec, ForeignKey]]:
    """Return a (child table, foreign key) pair for each foreign key in `specs` that references `parent`."""
    return [
        (spec, fk)
        for spec in specs
        for fk in spec.foreign_keys
        if fk.parent.name == parent.name
    ]
