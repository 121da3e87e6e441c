"""Run the jobs on a synthetic lending library to check that they depend on table specs, not on the shop schema."""

from __future__ import annotations

from collections import Counter

import pytest

from tablewright import Database, Field, ForeignKey, TableSpec
from tablewright.plans.deletes import delete_unreferenced
from tablewright.plans.deploy import deploy, validate
from tablewright.plans.loading import load_staged
from tablewright.plans.undo import LEDGER, rollback
from tablewright.shop import ID, INT, LEDGER_SCHEMA, TEXT
from tests.support import NOW, collect_multiset, collect_by_key, create_df, values

AUTHORS = TableSpec(
    "authors",
    (Field("author_no", ID), Field("name", TEXT, limit=5, editable=True)),
    unique=("name",),
)
BOOKS = TableSpec(
    "books",
    (
        Field("book_no", ID),
        Field("written_by", ID, required=False),
        Field("copies", INT, default=1, editable=True),
    ),
    foreign_keys=(ForeignKey("written_by", AUTHORS, cascade=True),),
    issues_keys=True,
)
LOANS = TableSpec(
    "loans",
    (Field("loan_no", ID), Field("lent", ID)),
    foreign_keys=(ForeignKey("lent", BOOKS, cascade=False),),
)
CATALOG = (AUTHORS, BOOKS)

EDITS_SCHEMA = """
    edit_seq bigint, changeset_no bigint, checksum string, run_on_change boolean, op string, table_name string,
    author_no bigint, book_no bigint, column_name string, edit_value string, new_updated_at timestamp_ntz
"""


@pytest.fixture
def library(spark, database) -> Database:
    database.publish(
        replace={
            "authors": create_df(spark, AUTHORS.schema, [(1, "Ada"), (2, "Ben")]),
            "books": create_df(
                spark, BOOKS.schema, [(10, 1, 1), (11, 2, 1), (12, None, 1)]
            ),
            "loans": create_df(spark, LOANS.schema, [(100, 10)]),
            LEDGER: create_df(spark, LEDGER_SCHEMA, []),
        }
    )
    return database


@pytest.fixture
def edits(spark):
    changes = [
        {"op": "delete", "table_name": "authors", "author_no": 1},
        {
            "op": "update",
            "table_name": "books",
            "book_no": 12,
            "column_name": "copies",
            "edit_value": " +3",
        },
    ]
    return create_df(
        spark,
        EDITS_SCHEMA,
        [edit | {"edit_seq": n, "changeset_no": 1} for n, edit in enumerate(changes)],
    )


def test_load_enforces_key_and_unique_constraints_and_allows_null_foreign_key(
    spark, library
):
    schema = "staged_id int, table_name string, author_no bigint, name string, written_by bigint"
    rows = [
        (1, "authors", 3, "Ada", None),
        (2, "authors", 3, "Cy", None),
        (3, "authors", 3, "Di", None),
    ]
    rows += [
        (4, "books", None, None, 3),
        (5, "books", None, None, 4),
        (6, "books", None, None, None),
    ]
    staged = create_df(spark, schema, rows).selectExpr(
        "*", "1 AS batch_id", "'mysql' AS source_dialect"
    )

    outcomes = collect_by_key(
        load_staged(library, staged, CATALOG, NOW).log, "staged_id", "outcome"
    )

    assert outcomes == {
        1: "unique",
        2: "inserted",
        3: "primary_key",
        4: "inserted",
        5: "foreign_key",
        6: "inserted",
    }
    assert collect_multiset(library.read("books").filter("book_no > 12")) == Counter(
        [(13, 3, 1), (14, None, 1)]
    )


def test_changeset_cascades_and_rolls_back(library, edits):
    assert collect_multiset(
        deploy(library, "library", validate(edits, NOW, CATALOG))
    ) == Counter([(1, "EXECUTED", 1, 2, 0)])
    assert collect_by_key(library.read("books"), "book_no", "copies") == {11: 1, 12: 3}
    assert values(rollback(library, CATALOG), "row_key") == [1, 10, 12]


def test_deletes_reject_schema_that_allows_partial_cascade(spark, library, edits):
    with pytest.raises(ValueError, match="both"):
        deploy(library, "library", validate(edits, NOW, (*CATALOG, LOANS)))
    with pytest.raises(ValueError, match="cascade"):
        delete_unreferenced(library, AUTHORS, library.read("authors"), CATALOG)

    delete_unreferenced(library, BOOKS, library.read("books"), (*CATALOG, LOANS))
    assert values(library.read("books"), "book_no") == [10]
