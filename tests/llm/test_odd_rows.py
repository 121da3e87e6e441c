"""Contract tests for every operator that adds columns to a documents DataFrame."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.language_model import score_likelihood, train_language_model
from tablewright.llm.lexicon import Lexicon
from tablewright.llm.line_rules import judge_documents
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.quality_model import fit_quality_model, score_quality
from tablewright.llm.queries import STORAGE_TOKENIZER
from tablewright.llm.secret_scan import find_secrets
from tablewright.llm.token_rollups import count_tokens
from tablewright.llm.tokenizing import TokenizerFile
from tablewright.llm.toxicity import score_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, records


def quality(docs):
    labels_df = create_df(
        docs.sparkSession,
        "doc_id long, quality int",
        [(1, 0), (2, 0), (4, 1), (5, 1), (None, None)],
    )
    return score_quality(docs, fit_quality_model(docs, labels_df, ["n_chars", "lang"]))


def contamination(docs):
    return find_contamination(
        docs, docs.filter("doc_id = 5").select(col("doc_id").alias("item_id"), "text")
    )


# Maps a name to (operator, one of its output columns, that column's expected value for null or empty text).
OPERATORS = {
    "toxicity": (lambda docs: score_toxicity(docs, Lexicon({"ba": 1.0})), "score", 0),
    "quality": (quality, "score", pytest.approx(0, abs=0.2)),
    "near duplicates": (near_duplicate_groups, "n_shingles", 0),
    "likelihood": (
        lambda docs: score_likelihood(docs, train_language_model(docs, shares=1)),
        "n_tokens",
        1,
    ),
    "token counts": (
        lambda docs: count_tokens(docs, TokenizerFile.load(STORAGE_TOKENIZER)),
        "n_tokens",
        0,
    ),
    "line rules": (judge_documents, "kept", False),
    "contamination": (contamination, "n_hit", 0),
    "secrets": (
        lambda docs: find_secrets(docs.withColumn("secrets", lit("clash"))),
        "secrets",
        [],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_row_and_preserves_other_columns(spark, name):
    operator, output_column, empty_text_value = OPERATORS[name]
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8_df = spark.range(7, 8).selectExpr(
        "id AS doc_id", "CAST(X'61FF2062C3' AS STRING) AS text"
    )
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
        .unionByName(invalid_utf8_df, True)
        .coalesce(2)
    )

    result_df = operator(docs)

    passthrough_columns = ["doc_id", "source", "row_key", "count", "`a.b`"]
    assert collect_multiset(result_df, *passthrough_columns) == collect_multiset(
        docs, *passthrough_columns
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    rows = records(
        result_df.select("doc_id", length("text").alias("length"), output_column)
    )
    assert all(
        row[output_column] is not None and not isinstance(row[output_column], str)
        for row in rows
    )
    assert [row[output_column] for row in rows if not row["length"]] == [
        empty_text_value
    ] * 3
    assert sorted(
        Counter(repr(row) for row in rows if row["doc_id"] == 5).values()
    ) == [1, 2]
