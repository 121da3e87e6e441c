"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from tablewright.llm import decontamination
from tablewright.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    lower_ascii,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    collect_by_key,
    get_executed_plan,
    create_df,
    values,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple[int, int, list[str]]:
    def tokenize(content: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(content))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        length = min(window_words, len(item_words))
        windows = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if length
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + length] in windows
        ):
            matched_positions.update(range(start, start + length))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("shortest, limit", [(1, 1000), (5, 12)])
def test_contamination_matches_brute_force_for_any_number_of_passes(
    spark, monkeypatch, shortest, limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", limit)
    rng = Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(5, 12))) for item_id in range(5, 15)]
    items += [
        items[0],
        (2, items[1][1]),
        (None, generate_text(7)),
        (3, None),
        (4, " ... "),
        (20, "x7 " * shortest),
    ]
    texts = [
        None,
        "",
        "X7-" * 5,
        *(generate_text(rng.randrange(300)) for _ in range(60)),
        *(item_text for _, item_text in items),
    ]

    actual = find_contamination(
        documents(spark, texts), create_df(spark, ITEMS_SCHEMA, items), window_words=6
    )

    expected = {
        doc_id: reference_contamination(text, items, 6)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_key(actual, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_removes_contaminated_spans_or_drops_documents(spark):
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "what is two plus two")])
    texts = [
        "(Quiz: What is two, plus TWO? Four!\nÜ is two plus",
        "what is two",
        "Is two more?",
        None,
    ]
    docs = documents(spark, texts)
    assert collect_by_key(
        remove_contaminated_spans(docs, benchmark, 3), "doc_id", "text", "n_chars"
    ) == {
        0: ("(Quiz: Four!\nÜ ", 15),
        1: ("", 0),
        2: ("Is two more?", 12),
        3: (None, None),
    }
    assert values(drop_contaminated(docs, benchmark, 3), "doc_id") == [2, 3]


def test_span_removal_handles_long_and_duplicate_rows_and_preserves_other_columns(
    spark,
):
    leaked_text = "Quiz question seven? "
    rows = make_edge_case_documents()
    contaminated_rows = [
        row
        | {"text": row["text"] and row["text"].replace("\n", f"\n{leaked_text}", 300)}
        for row in rows[5:6]
    ]
    contaminated_rows += [row | {"text": leaked_text + row["text"]} for row in rows[6:]]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows[:5] + contaminated_rows)
    )
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, leaked_text)])

    cleaned = remove_contaminated_spans(docs, benchmark)

    assert cleaned.dtypes == docs.dtypes and collect_multiset(
        cleaned
    ) == collect_multiset(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert remove_contaminated_spans(docs.limit(0), benchmark).isEmpty()


def test_scan_avoids_python_udfs_and_document_shuffles(spark):
    windows = create_df(spark, "window string, length int", [("a b", 2)])
    plan = get_executed_plan(
        decontamination._find_candidate_windows(
            documents(spark, ["a b c"]), windows, [2]
        )
    )
    assert plan.count("BroadcastHashJoin") == 2 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert all(
        "opening" in line for line in plan.splitlines() if "hashpartitioning" in line
    )


def test_single_word_item_does_not_weaken_prefix_filter_for_long_windows(spark):
    windows = create_df(
        spark,
        "window string, length int",
        [("the sum of two and two", 6), ("zebra", 1)],
    )
    docs = documents(
        spark,
        ["the cat and the dog " * 200 + "saw a zebra do the sum of two and three"],
    )
    candidates = decontamination._filter_windows_by_prefix(docs, windows, [1, 4])
    assert values(candidates, "window") == ["the sum of two and three", "zebra"]


def test_shared_instructions_are_looked_up_once_per_document(spark):
    instructions = " ".join(f"rule{i}" for i in range(40))
    items = [(item_id, f"{instructions} question{item_id}") for item_id in range(500)]
    texts = [
        f"{instructions} then " * 20,
        items[7][1],
        "rule31 " + items[8][1].split("rule31")[1],
        "nothing",
    ]
    docs = documents(spark, texts)
    benchmark = create_df(spark, ITEMS_SCHEMA, items)

    actual = collect_by_key(
        find_contamination(docs, benchmark), "doc_id", "n_hit", "item_ids"
    )
    pairs = decontamination._summarise_matches(
        docs,
        benchmark,
        10,
        lambda hits, members: hits.drop("start").distinct().join(members, "item_set"),
    )

    all_item_ids = sorted(str(item_id) for item_id, _ in items)
    assert actual == {
        0: (800, all_item_ids),
        1: (41, all_item_ids),
        2: (10, ["8"]),
        3: (0, []),
    }
    assert pairs.count() == 500 + 501 + 1
