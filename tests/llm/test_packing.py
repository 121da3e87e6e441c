from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from tablewright.llm import packing
from tablewright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    plan_slots,
)
from tablewright.llm.queries import PACKING_TOKENIZER
from tablewright.llm.tokenizing import TokenizerFile
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
)
from tests.support import collect_multiset, create_df, records


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    sequences: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]
        if candidates:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def reconstruct_sequences(placements: list[tuple[int, int, int]]) -> list[list[int]]:
    """Return each sequence's chunk lengths from (sequence_id, offset, length) tuples, asserting no gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


@pytest.mark.parametrize("capacity", [1, 7, 20, 64])
def test_plan_from_length_histogram_matches_best_fit_decreasing(capacity):
    rng = Random(capacity)
    for _ in range(100):
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(8)], k=rng.randrange(80)
        )
        placements = [
            (
                run.first_sequence + slot // run.each,
                run.first_offset + slot % run.each * run.length,
                run.length,
            )
            for run in plan_slots(Counter(lengths), capacity)
            for slot in range(run.count)
        ]
        assert reconstruct_sequences(placements) == best_fit_decreasing(
            lengths, capacity
        )


def test_plan_stays_small_for_trillions_of_chunks():
    rng = Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_pack_matches_best_fit_decreasing_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MIN_LANES", 5)
    rng = Random(0)
    lengths = [rng.choice([9, rng.randint(1, 32)]) for _ in range(600)]
    chunks_df = create_df(spark, "rank int, length int", list(enumerate(lengths)))
    placements = collect_multiset(
        pack(chunks_df, 32), "sequence_id", "offset", "length", "rank"
    )
    assert reconstruct_sequences(
        [placement[:3] for placement in placements]
    ) == best_fit_decreasing(lengths, 32)
    assert (
        collect_multiset(
            pack(chunks_df.repartition(7), 32),
            "sequence_id",
            "offset",
            "length",
            "rank",
        )
        == placements
    )


def test_assembled_sequences_preserve_token_ids_of_edge_case_rows(spark):
    rows = make_edge_case_documents()
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"ids": lit(1), "length": lit("x")}
    )
    expected = Counter()
    for row, ids in zip(
        rows, reference_token_ids(PACKING_TOKENIZER, [row["text"] for row in rows])
    ):
        expected.update(
            (row["doc_id"], *[*ids, 0][start : start + 500])
            for start in range(0, len(ids) + 1, 500)
        )

    actual = Counter()
    for sequence in records(
        assemble_sequences(
            pack(chunk_documents(docs, TokenizerFile.load(PACKING_TOKENIZER), 500), 500)
        )
    ):
        ids = unpack_token_ids(sequence["ids"])
        assert len(ids) == sum(sequence["lengths"]) <= 500
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            actual[doc_id, *ids[:length]] += 1
            del ids[:length]
    assert actual == expected


@pytest.mark.parametrize("length", [0, 33, None])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(create_df(spark, "length int", [(5,), (length,)]), 32)
