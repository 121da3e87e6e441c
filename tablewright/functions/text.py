"""Dialect-specific string comparison.

Values are normalized to a binary key rather than given a collation, so joins and aggregations on them
hash raw bytes and Unicode processing happens once per row instead of once per comparison.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collate,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rtrim,
    struct,
    translate,
    upper,
    when,
)

from tablewright.dialects import Dialect

_COMBINING_ACCENTS = r"[\u0300-\u036F]"
# Code points from the Latin-1 letters through Greek Extended, covering all accented Latin, Greek and Cyrillic.
_ALPHABETS = range(0x00C0, 0x2000)


def unicode_upper(text: Column) -> Column:
    """Convert to uppercase using Unicode rules. The built-in `upper` uses the JVM locale for non-ASCII text."""
    return when(_is_ascii(text), upper(text)).otherwise(
        _binary(upper(collate(text, "UNICODE")))
    )


def comparison_key(text: Column, dialect: Dialect) -> Column:
    """Return a normalized key that matches for two strings if and only if `dialect` considers them equal."""
    if not dialect.ignores_case:
        return text
    trimmed = rtrim(text)
    # Uppercasing first also normalizes letters with two lowercase forms, such as the Greek sigma.
    normalized = _binary(lower(upper(collate(trimmed, "UNICODE"))))
    if dialect.ignores_accents:
        normalized = regexp_replace(
            translate(normalized, *_build_accent_mapping()), _COMBINING_ACCENTS, ""
        )
    return when(_is_ascii(text), lower(trimmed)).otherwise(normalized)


def comparison_keys(text: Column, dialects: Iterable[Dialect]) -> Column:
    """Return an array with one (`dialect`, `compared`) struct per dialect, to compare under all in one pass."""
    return array(
        *(
            struct(
                lit(dialect.name).alias("dialect"),
                comparison_key(text, dialect).alias("compared"),
            )
            for dialect in dialects
        )
    )


def _is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


def _binary(text: Column) -> Column:
    return collate(text, "UTF8_BINARY")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    accented_to_base = {}
    for letter in map(chr, _ALPHABETS):
        base = re.sub(_COMBINING_ACCENTS, "", unicodedata.normalize("NFD", letter))
        if letter.islower() and base != letter and len(base) == 1:
            accented_to_base[letter] = base
    return "".join(accented_to_base), "".join(accented_to_base.values())
