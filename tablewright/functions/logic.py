"""Combinators for conditions and counts."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true. Null conditions are treated as false."""
    matches = [when(condition, name) for name, condition in rules.items()]
    return coalesce(*matches, lit(default).cast("string"))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive `select` expression so that downstream filters and joins do not re-evaluate it.

    The optimizer inlines a column's expression into every predicate that it pushes down, but it cannot
    push a predicate below the generator that produces the column.
    """
    return explode(array(expr))


def or_zero(count: Column | str) -> Column:
    return coalesce(count, lit(0))


def or_false(condition: Column | str) -> Column:
    return coalesce(condition, lit(False))
