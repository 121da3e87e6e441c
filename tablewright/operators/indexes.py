"""Secondary indexes: sorted copies of some of a table's columns, for all of its rows or for those that meet conditions.

An index is keyed like its table, so a change to a row needs no look at the index or at any other row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from operator import and_, eq, ge, gt, le, lt, ne
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from tablewright.functions.times import moment

OPERATORS = {"=": eq, "!=": ne, "<": lt, "<=": le, ">": gt, ">=": ge}

# The types that a condition may compare with, subtypes first, and how each is read back from its text.
_VALUE_PARSERS = {
    bool: lambda text: text == "True",
    int: int,
    float: float,
    Decimal: Decimal,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    str: str,
}


class Comparison(NamedTuple):
    """A column, one of `OPERATORS`, and a plain Python value."""

    column: str
    operator: str
    value: object


@dataclass(frozen=True)
class Index:
    """The entries called `name`: the key, `columns` and `included` columns of the rows that meet all `conditions`.

    They are sorted by `columns`, nulls last, and rising unless the column is among the `descending` ones.
    """

    name: str
    table: str
    columns: Sequence[str]
    descending: Sequence[str] = ()
    included: Sequence[str] = ()
    conditions: Sequence[Comparison] = ()

    def entries(self, rows: DataFrame) -> DataFrame:
        """The entries for these rows of the table, arranged for writing."""
        covered = rows.filter(build_deterministic_filter(rows, self.conditions))
        return sort_for_write(
            covered.select(rows.columns[0], *self._beside(rows.columns[0])),
            self._order(),
        )

    def changes(self, diff: DataFrame) -> DataFrame:
        """The diff of the entries that goes with a diff of the table, arranged for writing.

        A row that is not covered gets its entry deleted whether or not it had one, so `old` need not be known.
        """
        key = diff.columns[0]
        rows = diff.select(key, "new.*", col("new").isNotNull().alias("_exists"))
        is_covered = col("_exists") & build_deterministic_filter(rows, self.conditions)
        entry = when(is_covered, struct(*self._beside(key))).alias("new")
        return sort_for_write(rows, self._order()).select(key, entry)

    def reads(self, column: str) -> bool:
        return column in [
            *self.columns,
            *self.included,
            *(condition.column for condition in self.conditions),
        ]

    def to_json(self) -> dict[str, Any]:
        def saved(column: str, operator: str, value: object) -> list[str]:
            return [
                column,
                operator,
                next(
                    kind.__name__ for kind in _VALUE_PARSERS if isinstance(value, kind)
                ),
                str(value),
            ]

        return asdict(self) | {
            "conditions": [saved(*condition) for condition in self.conditions]
        }

    @classmethod
    def from_json(cls, saved: dict[str, Any]) -> Index:
        readers = {kind.__name__: read for kind, read in _VALUE_PARSERS.items()}
        conditions = [
            Comparison(name, sign, readers[kind](text))
            for name, sign, kind, text in saved["conditions"]
        ]
        return cls(**saved | {"conditions": conditions})

    def _beside(self, key: str) -> list[str]:
        others = [
            name
            for name in dict.fromkeys([*self.columns, *self.included])
            if name != key
        ]
        if not others:
            raise ValueError(f"the index {self.name} needs a column besides the key")
        return others

    def _order(self) -> list[Column]:
        return [
            (desc_nulls_last if name in self.descending else asc_nulls_last)(name)
            for name in self.columns
        ]


def sort_for_write(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows arranged for writing: sorted, in files that do not overlap."""
    # The source partition breaks ties, so that even one endlessly repeated row is spread over tasks.
    spread = rows.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order, "_source"
    )
    return spread.drop("_source").sortWithinPartitions(*order)


def build_deterministic_filter(
    rows: DataFrame, conditions: Sequence[Comparison]
) -> Column:
    """Whether a row meets all conditions.

    A copy chosen by the clock would be wrong a moment later. An expression can hide the clock in a subquery,
    a function or a text such as 'now', so nothing is accepted but comparisons with explicit values.
    """
    listed = conditions if isinstance(conditions, (list, tuple)) else [conditions]
    return reduce(
        and_,
        (_build_deterministic_predicate(rows, condition) for condition in listed),
        lit(True),
    )


def _build_deterministic_predicate(rows: DataFrame, condition: object) -> Column:
    if isinstance(condition, Comparison):
        data_type = rows.schema[condition.column].dataType
        value = condition.value
        if isinstance(
            value,
            str if isinstance(data_type, StringType) else (int, float, Decimal, date),
        ):
            is_instant = isinstance(data_type, TimestampType)
            if isinstance(value, datetime):
                value = moment(value, data_type) if is_instant else moment(value)
            return OPERATORS[condition.operator](col(condition.column), value)
    raise ValueError(
        "a stored subset must not depend on the clock: compare columns with explicit values of their type"
    )
