from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tablewright.dialects import MYSQL, POSTGRES, SQLSERVER
from tablewright.functions.cells import TextValue, first_violation
from tablewright.functions.routines import register_routines
from tablewright.functions.text import comparison_key, unicode_upper
from tablewright.functions.times import moment
from tablewright.queries.migrations import migrate_user_profiles
from tablewright.session import temporary_settings
from tablewright.shop import CUSTOMERS, ORDERS, PRODUCTS, USERS
from tests.awkward_shop import CELLS_BY_COLUMN
from tests.row_by_row import ConstraintViolation, parse_cell
from tests.support import (
    NOW,
    collect_by_key,
    create_df,
    read_data_folder,
    records,
    create_sample_shop,
    write_data_folder,
)

LISTED_CELLS = [
    cell for valid, invalid in CELLS_BY_COLUMN.values() for cell in (*valid, *invalid)
]
NEAR_MISSES = st.one_of(
    st.text("0123456789+-. e", max_size=14),
    st.from_regex(
        r"[0-9]{4}-[01][0-9]-[0-3][0-9][ T][0-2][0-9]:[0-6][0-9]:[0-6][0-9](\.[0-9]{0,8})?",
        fullmatch=True,
    ),
    st.text(max_size=25),
)


def evaluate(spark, texts, **expressions) -> list:
    df = create_df(spark, "id int, text string", list(enumerate(texts))).withColumns(
        expressions
    )
    return [
        result for _, result in sorted(collect_by_key(df, "id", *expressions).items())
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "field",
    [
        *PRODUCTS.supplied[1:],
        ORDERS["status"],
        ORDERS["total_amount"],
        CUSTOMERS["phone"],
    ],
    ids=lambda field: field.name,
)
@examples(max_examples=3, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(NEAR_MISSES, min_size=40, max_size=60))
@example(texts=[None, *LISTED_CELLS])
def test_cell_parsing_matches_python_reference(spark, ansi, field, texts):
    def get_expected(text):
        try:
            return parse_cell(text, field), None
        except ConstraintViolation as exc:
            return None, str(exc)

    cell = TextValue(field, NOW, col("text"))
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            texts,
            value=when(first_violation([cell]).isNull(), cell.value),
            rule=first_violation([cell]),
        )
    assert actual == [get_expected(text) for text in texts]


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    cell = TextValue(USERS["created_at"], NOW, col("text"))
    expected_utc = [
        time.replace(tzinfo=timezone.utc)
        for time in (datetime(2023, 3, 12, 2, 30), NOW)
    ]
    assert (
        evaluate(spark, ["2023-03-12 02:30:00", "DEFAULT"], value=cell.value)
        == expected_utc
    )
    utc_plus_two = datetime(2024, 1, 15, 2, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, [""], value=moment(utc_plus_two)) == [NOW]


@pytest.mark.parametrize(
    "one, other, equal_in",
    [
        ("rene", "rene", {POSTGRES, SQLSERVER, MYSQL}),
        ("rene", "RENE  ", {SQLSERVER, MYSQL}),
        ("иванов", "ИВАНОВ", {SQLSERVER, MYSQL}),
        ("οδος", "ΟΔΟΣ", {SQLSERVER, MYSQL}),
        ("rene", "RENÉ", {MYSQL}),
        ("rene", "rene\N{COMBINING ACUTE ACCENT}", {MYSQL}),
        ("nguyen", "Nguyễn", {MYSQL}),
        ("rene", " rene", set()),
        ("rene", "rene\t", set()),
        ("🌿", "🌵", set()),
    ],
)
def test_comparison_key_follows_dialect_collation(spark, one, other, equal_in):
    dialects = (POSTGRES, SQLSERVER, MYSQL)
    left, right = evaluate(
        spark,
        [one, other],
        **{d.name: comparison_key(col("text"), d) for d in dialects},
    )
    assert {
        dialect for dialect, a, b in zip(dialects, left, right) if a == b
    } == equal_in


def test_case_conversion_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        text = col("text")
        actual = evaluate(
            spark,
            ["Iris é ß "],
            upper=unicode_upper(text),
            key=comparison_key(text, MYSQL),
        )
    finally:
        locale.setDefault(original_locale)
    assert actual == [("IRIS É SS ", "iris e ss")]


# The malformed profiles are synthetic test data.
PROFILE_JSON_CASES = [
    *(
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        "true",
        '"text"',
        "-0",
        "1.5e3",
        "1e999",
        "1" * 60,
        ' \t\r\n{"a": 1}\n',
    ),
    *(
        '{"locale": "sv", "locale": "de"}',
        '{"locale": "sv", "locale": 5}',
        '{"Locale": "sv"}',
        '{"locale": null}',
    ),
    *(
        '{"\\u006cocale": "a\\n\\u00e9", "b": 1}',
        '{"a": 1, "\\u0061": 2}',
        '{"a": {"locale": "sv"}}',
        '{"": null}',
    ),
    *(
        '[{"locale": "sv"}]',
        '{"locale": ["sv"]}',
        '{"locale": ""}',
        '"{\\"locale\\": \\"sv\\"}"',
    ),
    *('{"\\ud800": 1, "\\ud801": 2}', "[" * 200 + "]" * 200),
    *(
        f'{{"a": {value}, "locale": "s\\u0076", "a": 0}}'
        for value in ("[" * 1500 + "]" * 1500, "7" * 1001, "1e999")
    ),
    *(
        f' {{"{"n" * 50_001}": {{"locale": "de"}}, "locale": "sv"}}',
        "7" * 1001,
        "[" * 1500 + "]" * 1499,
        "[1e5,]",
    ),
    *(
        "{} x",
        "1 2",
        "1,2",
        "1]",
        "1}",
        '1,"a":2',
        "[1",
        '{"a":1',
        "[1,]",
        '{"a":1,}',
        "{'a': 1}",
        "{a: 1}",
    ),
    *(
        "NaN",
        "Infinity",
        "01",
        "+1",
        "1.",
        ".5",
        "True",
        "nul",
        "/**/1",
        '"a\tb"',
        '"\\x"',
        "\f1",
    ),
]


def describe_profile(profile: str | None) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    if profile is None:
        return "missing", None, None
    try:
        value = json.loads(profile, parse_constant=reject_constant)
    except ValueError:
        return "invalid", None, None
    if isinstance(value, dict):
        return (
            "object",
            len(value),
            value["locale"] if isinstance(value.get("locale"), str) else None,
        )
    return (
        {list: "array", str: "string", bool: "boolean", type(None): "null"}.get(
            type(value), "number"
        ),
        None,
        None,
    )


def test_profile_validation_matches_strict_json_parser(spark, tmp_path, sample_dir):
    rng = Random(0)
    tokens = [*"{}[]:, ", '"a"', '"locale"', '"locale":', "1e1", "-0.5", "null"]
    fuzzed = ["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(3000)]
    profiles = PROFILE_JSON_CASES + [
        template % text
        for text in fuzzed
        for template in ("%s", "[1e1,%s]", '{"e":1e1,%s}')
    ]
    profiles += [user["profile"] for user in read_data_folder(sample_dir)["users"]]
    folder = write_data_folder(
        tmp_path,
        users=[{"user_id": key, "profile": text} for key, text in enumerate(profiles)],
    )
    actual = collect_by_key(
        migrate_user_profiles(spark, folder),
        "user_id",
        "profile_type",
        "member_count",
        "locale",
    )
    assert {profiles[key]: result for key, result in actual.items()} == {
        text: describe_profile(text) for text in profiles
    }


def test_routines_are_callable_from_sql_and_can_be_redefined(spark):
    shop = create_sample_shop(spark)

    def call_routine(routine: str, arguments: str) -> list:
        result_df = spark.sql(
            f"SELECT {routine} AS answer FROM (SELECT posexplode(array({arguments}))) ORDER BY pos"
        )
        return [row["answer"] for row in records(result_df)]

    stock_check = "check_stock_available(col.col1, col.col2)"
    register_routines(shop["order_items"], shop["products"], shop["customers"])
    totals = call_routine("calculate_order_total(col)", "100, 101, 102, 999, NULL")
    assert totals == [Decimal("29.97"), Decimal("7.50"), 0, 0, 0]
    assert call_routine(stock_check, "(10, 5), (10, 6), (11, 0), (12, 1), (99, 1)") == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert call_routine(stock_check, "(10, int(NULL)), (12, NULL), (99, NULL)") == [
        None,
        False,
        False,
    ]
    assert call_routine("get_user_count() || get_constant()", "1") == [
        "3constant_value"
    ]

    register_routines(shop["order_items"], shop["products"], shop["customers"], MYSQL)
    assert call_routine(stock_check, "(10, int(NULL))") == [False]
