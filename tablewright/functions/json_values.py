"""Strict validation and lossless storage for JSON values of any size.

Each value is a struct whose `parsed` field almost always holds a variant. If a variant cannot represent the
value, or would round a number or corrupt a key, the `text` field stores the validated string instead.
"""

from __future__ import annotations

import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    json_object_keys,
    left,
    lit,
    ltrim,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from tablewright.functions.logic import prevent_inlining, first_matching_rule, or_false
from tablewright.sources.shipping import distribute_library

# Session config for parsing unvalidated JSON and writing the result.
UNCHECKED_TEXT_SETTINGS = {
    # Allow duplicate object keys; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would infer columns from whichever keys happen to appear in the first rows.
    "spark.sql.variant.writeShredding.enabled": "false",
}

# Variants store numbers with an exponent or over 38 digits as doubles, and cannot represent unpaired surrogates.
_LOSSY_PARSE_PATTERN = r"(^|[\[,:\s])-?([0-9.]+[eE]|[0-9.]{39})|\\u[dD][89a-fA-F]"
_COMPLETE_ESCAPES = r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F].."

# RFC 8259 tokens: a string, another scalar, or any other single non-whitespace character.
_TOKEN = re.compile(
    r'("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|[^ \t\r\n]"
)


def parse_json_column(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Parse `text_col` into `out_col`, which is null unless the entire string is exactly one JSON value.

    Only strings that Spark's parser rejects or would alter fall back to Python for validation.
    """
    parsed_df = df.select(
        "*", prevent_inlining(_try_parse_lossless(col(text_col))).alias(out_col)
    )
    fallback = when(col(out_col).isNull(), col(text_col))
    is_valid = col(out_col).isNotNull() | _extract_members(df, fallback).isNotNull()
    return parsed_df.withColumn(
        out_col,
        when(is_valid, struct(col(out_col).alias("parsed"), fallback.alias("text"))),
    )


def json_text(value: Column) -> Column:
    return coalesce(value["text"], to_json(value["parsed"]))


def describe_json(df: DataFrame, value: Column, member_name: str) -> DataFrame:
    """Add `json_type` and, for objects, `member_count` and the value of `member_name` if it is a string."""
    first_char = left(ltrim(json_text(value), lit(" \t\r\n")), lit(1))
    prefixes = {
        "object": "{",
        "array": "[",
        "string": '"',
        "boolean": "tf",
        "null": "n",
        "number": "-0123456789",
    }
    member_value = try_variant_get(value["parsed"], f"$['{member_name}']", "variant")
    members = col("_members")
    is_text_object = or_false(value["text"].rlike(r"^\s*\{"))
    fallback_df = df.filter(is_text_object).withColumn(
        "_members", _extract_members(df, value["text"])
    )
    return (
        df.filter(~is_text_object)
        .unionByName(fallback_df, allowMissingColumns=True)
        .withColumn(
            "json_type",
            first_matching_rule(
                {kind: first_char.isin(*chars) for kind, chars in prefixes.items()}
            ),
        )
        .withColumns(
            {
                "member_count": array_size(
                    coalesce(
                        json_object_keys(to_json(value["parsed"])), map_keys(members)
                    )
                ),
                member_name: when(
                    schema_of_variant(member_value) == "STRING",
                    member_value.cast("string"),
                ).otherwise(try_element_at(members, lit(json.dumps(member_name)))),
            }
        )
        .drop("_members")
    )


def _try_parse_lossless(text: Column) -> Column:
    """Parse `text` as a variant, or return null unless the result is guaranteed to be lossless.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is also wrapped
    in an array followed by a sentinel, which is the second element only if the text is exactly one value.
    """
    sentinel = uuid.uuid4().hex
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{sentinel}"]')))
    is_lossless = ~regexp_replace(text, _COMPLETE_ESCAPES, "_").rlike(
        _LOSSY_PARSE_PATTERN
    )
    return when(
        is_lossless & (try_variant_get(wrapped, "$[1]", "string") == sentinel),
        try_parse_json(text),
    )


def _extract_members(df: DataFrame, text: Column) -> Column:
    """Apply `_parse_top_level_members` to a column of `df` using an Arrow UDF."""
    distribute_library(df.sparkSession)

    def parse_batch(texts: pa.Array) -> pa.Array:
        members = [
            _parse_top_level_members(text) if text else None
            for text in texts.to_pylist()
        ]
        return pa.array(members, pa.map_(pa.string(), pa.string()))

    return arrow_udf(parse_batch, "map<string, string>")(try_validate_utf8(text))


def _parse_top_level_members(text: str) -> dict[str, str | None] | None:
    """Return the top-level object members of `text`, or None if it is not valid JSON.

    Keys are encoded as ASCII JSON strings, and non-string values map to None.
    Brackets are matched with an explicit stack rather than recursion, so nesting depth is unlimited.
    """
    bracket_stack, members, key = [], {}, None
    expected, can_close = "value", False
    for match in _TOKEN.finditer(text):
        token = match[0]
        is_string = match[1]
        is_scalar = match[2]
        if can_close and bracket_stack and token == bracket_stack[-1]:
            bracket_stack.pop()
            expected = ","
        elif expected == "name" and is_string:
            key = json.dumps(json.loads(token)) if len(bracket_stack) == 1 else None
            expected, can_close = ":", False
        elif expected == "value" and (is_string or is_scalar or token in "[{"):
            if key:
                members[key] = (
                    json.loads(token).encode(errors="replace").decode()
                    if is_string
                    else None
                )
            bracket_stack += {"[": "]", "{": "}"}.get(token, "")
            expected = {"[": "value", "{": "name"}.get(token, ",")
            can_close = True
            key = None
        elif token == expected and bracket_stack:
            expected = "name" if token + bracket_stack[-1] == ",}" else "value"
            can_close = False
        else:
            return None
    return members if expected == "," and not bracket_stack else None
