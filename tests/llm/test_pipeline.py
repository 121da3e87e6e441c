from __future__ import annotations

from random import Random

import corpus_pipeline
from tablewright.llm.queries import PACKING_TOKENIZER
from tablewright.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, create_df, values


def test_each_stage_filters_its_target_documents_and_clean_documents_are_packed(
    spark, tmp_path
):
    rng = Random(0)
    clean_texts = [generate_text(rng, 80) for _ in range(200)]
    benchmark_text = generate_text(rng, 12)
    contaminated_text = f"{generate_text(rng, 70)} {benchmark_text}"
    # The toxic term is a placeholder for this test.
    toxic_texts = [
        " wretch ".join(generate_text(rng, 20) for _ in range(4)) for _ in range(15)
    ]
    rejected_texts = [
        "too short",
        "buy it now " * 40,
        clean_texts[50].upper(),
        f"{clean_texts[51]} more",
        contaminated_text,
    ]
    texts = (
        [f"Accept cookies\n{text}" for text in clean_texts[:10]]
        + clean_texts[10:]
        + toxic_texts
        + rejected_texts
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=[make_document(*id_and_text) for id_and_text in enumerate(texts)],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id >= 200)} for doc_id in range(212)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    packed = collect_by_key(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")

    expected = {
        doc_id: [*ids, 0]
        for doc_id, ids in enumerate(
            reference_token_ids(PACKING_TOKENIZER, clean_texts)
        )
    }
    assert {doc_id: unpack_token_ids(ids) for doc_id, ids in packed.items()} == expected


def test_drops_large_single_source_near_duplicate_groups_and_deduplicates_other_groups(
    spark, tmp_path
):
    rng = Random(0)
    duplicate_text, single_source_text, multi_source_text = (
        generate_text(rng, 100) for _ in range(3)
    )
    rows = [make_document(doc_id, duplicate_text) for doc_id in range(60)]
    rows += [
        make_document(doc_id, f"{single_source_text}\n{generate_text(rng, 3)}")
        for doc_id in range(100, 160)
    ]
    rows += [
        make_document(
            doc_id, f"{multi_source_text}\n{generate_text(rng, 3)}", str(doc_id)
        )
        for doc_id in range(200, 260)
    ]
    cleaned_df = materialize(
        corpus_pipeline.quality_rules(
            spark, create_df(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path)
        )
    )
    assert values(
        corpus_pipeline.near_duplicates(spark, cleaned_df, str(tmp_path)), "doc_id"
    ) == [0, 200]


def test_stages_handle_edge_case_rows_and_filters_preserve_schema(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=make_edge_case_documents())
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents()).coalesce(2)
    )
    *filtered_dfs, packed_df = (
        materialize(stage(spark, docs, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert [df.count() for df in filtered_dfs] == [6, 12, 11, 12]
    assert packed_df.filter("piece = 0").count() == 12


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
