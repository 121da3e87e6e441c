"""Cast incoming values to a column's declared type and report any constraint they violate.

A cell is a value exported as a string by any of the dialects. The string DEFAULT marks an omitted value.
These expressions never raise, regardless of the input or whether ANSI mode is enabled.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, rtrim, substring, trim, when
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.logic import any_of, first_matching_rule
from tablewright.functions.times import moment
from tablewright.schema import NOW, Field

OMITTED = "DEFAULT"

# Accepted string formats for each type. Spark's built-in casts are far more permissive.
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_BOOLEAN = r"(?i)true|t|1|false|f|0"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,7})?"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DecimalType: _DECIMAL,
    BooleanType: _BOOLEAN,
    TimestampNTZType: _TIMESTAMP,
    TimestampType: _TIMESTAMP,
}


def default_value(field: Field, now: datetime) -> Column:
    """Return the field's declared default, or null if it has none."""
    return (
        moment(now, field.type)
        if field.default is NOW
        else lit(field.default).cast(field.type)
    )


class TypedValue:
    """A typed input value for `field`, read by default from the column of the same name."""

    def __init__(self, field: Field, raw: Column | None = None):
        self.field = field
        self.raw = col(field.name) if raw is None else raw

    @property
    def is_text(self) -> bool:
        return isinstance(self.field.type, StringType)

    @cached_property
    def well_spelled(self) -> Column:
        """Whether the value has a valid format for its type. It may still be out of range."""
        return lit(True)

    @cached_property
    def converted(self) -> Column:
        """The value cast to the field's type without truncation, or null if the cast fails."""
        return self.raw.try_cast(self.field.type)

    @cached_property
    def value(self) -> Column:
        """The value to store if validation passes, in which case truncation only removes trailing spaces."""
        max_length = self.field.limit
        return (
            substring(self.converted, 1, max_length) if max_length else self.converted
        )

    @cached_property
    def length(self) -> Column:
        """The length in code points, excluding trailing spaces."""
        return F.length(rtrim(self.raw))

    @property
    def breaks_not_null(self) -> Column:
        return self.raw.isNull() if self.field.required else lit(False)

    @property
    def breaks_type(self) -> Column:
        return (
            lit(False)
            if self.is_text
            else self.raw.isNotNull() & self.converted.isNull()
        )

    @property
    def breaks_length(self) -> Column:
        return self.length > self.field.limit if self.field.limit else lit(False)


class TextValue(TypedValue):
    """A string input value to be parsed into the type of `field`."""

    def __init__(self, field: Field, now: datetime, raw: Column | None = None):
        super().__init__(field, raw)
        self.now = now
        self.omitted = self.raw.eqNullSafe(OMITTED)

    @cached_property
    def well_spelled(self) -> Column:
        return self.raw.rlike(rf"\A *({_TYPE_PATTERNS[type(self.field.type)]}) *\z")

    @cached_property
    def _parsed(self) -> Column:
        if self.is_text:
            return self.raw
        text = trim(self.raw)
        if isinstance(self.field.type, TimestampType):
            text = concat(text, lit("Z"))
        return when(self.well_spelled, text.try_cast(self.field.type))

    @cached_property
    def converted(self) -> Column:
        return when(self.omitted, default_value(self.field, self.now)).otherwise(
            self._parsed
        )

    @property
    def breaks_not_null(self) -> Column:
        if self.field.required and self.field.default is None:
            return self.raw.isNull() | self.omitted
        return super().breaks_not_null

    @property
    def breaks_type(self) -> Column:
        return (
            lit(False)
            if self.is_text
            else (self.raw != OMITTED) & self._parsed.isNull()
        )


def first_violation(values: Iterable[TypedValue]) -> Column:
    """Return the first of 'not_null', 'type' and 'length' that any of the values violates, or null."""
    values = list(values)
    return first_matching_rule(
        {
            "not_null": any_of(
                value.breaks_not_null for value in values if value.field.required
            ),
            "type": any_of(value.breaks_type for value in values if not value.is_text),
            "length": any_of(
                value.breaks_length for value in values if value.field.limit
            ),
        }
    )
