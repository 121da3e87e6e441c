from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from math import ceil

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.queries.listing import get_reference_sql
from tests.llm.support import (
    reference_token_ids,
    make_edge_case_documents,
    read_corpus_table,
    run_corpus_sql,
    write_corpus,
)
from tests.support import collect_multiset, collect_by_key, records

WITH_SQL = [
    queries.near_duplicate_components,
    queries.hard_negative_triples,
    queries.line_rule_verdicts,
    queries.benchmark_contamination,
    queries.top_collocations,
]
QUERIES_WITHOUT_SQL = [
    queries.likelihood_scores,
    queries.packed_pieces,
    queries.stored_token_ids,
    queries.secret_spans,
]
CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 4, 2),
    (queries.quality_scores, "quality", 3, 1),
]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def is_held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def encode_documents(corpus_dir: str, tokenizer: str) -> dict[int, list[int]]:
    docs = sorted(
        read_corpus_table(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    )
    return {
        row["doc_id"]: [*ids, 0]
        for row, ids in zip(
            docs, reference_token_ids(tokenizer, [row["text"] for row in docs])
        )
    }


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected_columns, expected_rows = run_corpus_sql(
        sample_dir, get_reference_sql(query)
    )
    result_df = query(spark, sample_dir)
    assert (result_df.columns, collect_multiset(result_df)) == (
        expected_columns,
        Counter(expected_rows),
    )


@pytest.mark.parametrize("query", WITH_SQL[2:])
def test_query_matches_reference_sql_on_edge_case_rows(spark, tmp_path, query):
    benchmark_items = [
        {"item_id": row["doc_id"], "text": row["text"] and row["text"][:200]}
        for row in make_edge_case_documents()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_edge_case_documents()[:5] + make_edge_case_documents()[6:],
        benchmark=benchmark_items,
    )
    assert collect_multiset(query(spark, corpus_dir)) == Counter(
        run_corpus_sql(corpus_dir, get_reference_sql(query))[1]
    )


@pytest.mark.parametrize(
    "query", [*WITH_SQL, *(query for query, *_ in CLASSIFIERS), *QUERIES_WITHOUT_SQL]
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query, label, folds, fold", CLASSIFIERS)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, larger_dir, query, label, folds, fold
):
    predictions = collect_by_key(
        query(spark, larger_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == is_held_out(doc_id, folds, fold)
        for doc_id, (held_out, _) in predictions.items()
    )
    held_out_rows = [
        row
        for row in read_corpus_table(larger_dir, "labels")
        if predictions[row["doc_id"]][0]
    ]
    # Low-quality documents can still be labelled toxic after text corruption has removed every toxic word.
    reliably_labelled_rows = [
        row for row in held_out_rows if row["quality"] or not row["toxic"]
    ]
    for rows, min_recall in ((held_out_rows, 0.9), (reliably_labelled_rows, 0.98)):
        for true_class in (0, 1):
            assert (
                np.mean(
                    [
                        predictions[row["doc_id"]][1] == true_class
                        for row in rows
                        if row[label] == true_class
                    ]
                )
                > min_recall
            )


@pytest.mark.parametrize("query, label, folds, fold", CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    docs = [
        row | {"lang": "xx", "source": None}
        for row in read_corpus_table(sample_dir, "documents")
    ]
    labels = read_corpus_table(sample_dir, "labels")
    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"], folds, fold)}
        for row in labels
    ]
    result_df = query(
        spark, write_corpus(tmp_path, documents=docs[::-1], labels=flipped_labels)
    )
    assert collect_by_key(result_df, "doc_id", "score") == pytest.approx(
        collect_by_key(query(spark, sample_dir), "doc_id", "score")
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = records(queries.likelihood_scores(spark, sample_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"], 10, 0) for row in rows)
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.8
    )


def test_packed_pieces_cover_all_documents_with_near_optimal_sequence_count(
    spark, sample_dir
):
    ids_by_doc = encode_documents(sample_dir, queries.PACKING_TOKENIZER)
    chunks_df = queries.packed_pieces(spark, sample_dir)
    assert collect_multiset(
        chunks_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 2048)
    )
    assert len(collect_multiset(chunks_df, "sequence_id")) <= 1.02 * ceil(
        sum(map(len, ids_by_doc.values())) / 2048
    )


def test_stored_token_ids_match_tokenizers_library(spark, sample_dir):
    ids_by_doc = encode_documents(sample_dir, queries.STORAGE_TOKENIZER)
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = Counter(
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    )
    assert collect_multiset(queries.stored_token_ids(spark, sample_dir)) == expected
