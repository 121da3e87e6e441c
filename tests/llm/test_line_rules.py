from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

from tablewright.llm.line_rules import (
    STATISTICS,
    LineRules,
    apply_line_rules,
    judge_documents,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document,
    documents,
    generate_text,
    split_words,
)
from tests.support import collect_by_key, create_df


def statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng = Random(0)
    fragments = [*"aaab    \n\n\r\t\v\f#|Aé🌿\x1c", "\N{NO-BREAK SPACE}", "a b c "]
    texts = [None, "", "a a a", "a a a a"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(800)]
    actual = collect_by_key(
        judge_documents(documents(spark, texts)), "doc_id", *STATISTICS
    )
    assert actual == dict(enumerate(map(statistics, texts)))


def verdict(
    row: dict, rows: list[dict], rules: LineRules
) -> tuple[list[int], int, bool]:
    def normalize_lines(text: str | None) -> list[str]:
        lines = re.sub("[0-9]", "0", (text or "").lower()).split("\n")
        return [
            "".join(char for char in line if char.isalnum() or not char.isascii())
            for line in lines
        ]

    def is_frequent(normalized_line: str) -> bool:
        doc_freq = sum(normalized_line in normalize_lines(text) for text in host_texts)
        exceeds_host_percent = (
            doc_freq >= rules.min_documents
            and 100 * doc_freq > rules.max_host_percent * len(host_texts)
        )
        return bool(normalized_line) and (
            doc_freq > rules.max_documents or exceeds_host_percent
        )

    host_texts = {other["text"] for other in rows if other["source"] == row["source"]}
    removed_lines = [
        index
        for index, line in enumerate(normalize_lines(row["text"]))
        if is_frequent(line)
    ]
    n_words, *_, n_repeated = statistics(row["text"])
    n_words_left = n_words - sum(
        len(split_words(row["text"].split("\n")[index])) for index in removed_lines
    )
    passes_base_rules = (
        n_words >= rules.min_words
        and 100 * n_repeated <= rules.max_repeat_percent * n_words
    )
    too_few_words_left = (
        n_words_left < rules.min_words_left
        or 100 * n_words_left < rules.min_percent_left * n_words
    )
    return (
        removed_lines,
        n_words_left,
        passes_base_rules and not (removed_lines and too_few_words_left),
    )


def test_removed_lines_and_filter_results_match_brute_force_reference(spark):
    rng = Random(0)
    templates = [
        f"{generate_text(rng, rng.randint(1, 8))} é {{}}" for _ in range(25)
    ] + ["", "--"]

    def generate_line() -> str:
        boilerplate = rng.choice(templates[: rng.randint(1, 27)]).format(
            rng.randrange(30)
        )
        return rng.choice(
            [
                boilerplate,
                boilerplate.upper(),
                f" {boilerplate}!\r",
                generate_text(rng, 6),
                generate_text(rng, 3),
            ]
        )

    texts = [
        None,
        "",
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 7)))
            for _ in range(150)
        ),
    ]
    hosts = [*"a" * 10, *"bbb", "c", None]
    rows = [
        make_document(doc_id, rng.choice(texts), rng.choice(hosts))
        for doc_id in range(250)
    ]
    rules = LineRules(
        min_words=8,
        max_documents=12,
        max_host_percent=15,
        min_documents=3,
        min_words_left=6,
    )
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    expected = [verdict(row, rows, rules) for row in rows]

    actual = collect_by_key(
        judge_documents(docs, rules), "doc_id", "removed_lines", "n_words_left", "kept"
    )
    assert actual == dict(enumerate(expected))
    assert {
        (bool(removed_lines), is_kept) for removed_lines, _, is_kept in expected
    } == set(product([False, True], repeat=2))
    assert collect_by_key(apply_line_rules(docs, rules), "doc_id", "text") == {
        row["doc_id"]: "\n".join(
            line
            for index, line in enumerate(row["text"].split("\n"))
            if index not in removed_lines
        )
        for row, (removed_lines, _, is_kept) in zip(rows, expected)
        if is_kept
    }


def test_removes_only_lines_repeated_across_distinct_documents_of_same_host(spark):
    rng = Random(0)
    bodies = [generate_text(rng, 60) for _ in range(12)]
    footer = generate_text(rng, 55)
    headers = ["Page 1 of 9", "page 2 of 9!", "  PAGE  3 OF 9\r"]
    rows = [
        make_document(i, f"{headers[i]}\n\n---\n{bodies[i]}\n{footer}")
        for i in range(3)
    ]
    rows += [
        make_document(3, f"{footer}\nbarely anything"),
        make_document(4, f"{headers[0]}\n{bodies[4]}", "other"),
    ]
    rows += [make_document(i, bodies[5]) for i in (5, 6, 7)]
    rows += [
        make_document(8, f"again\nagain\nagain\n{bodies[8]}"),
        make_document(9, "too short"),
    ]
    rows += [
        make_document(10 + i, f"{headers[i]}\n{bodies[9 + i]}", None) for i in range(3)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    rules = LineRules(max_documents=2)

    expected = {i: f"\n---\n{bodies[i]}" for i in range(3)} | {
        10 + i: bodies[9 + i] for i in range(3)
    }
    expected |= {i: rows[i]["text"] for i in range(4, 9)}
    cleaned = collect_by_key(apply_line_rules(docs, rules), "doc_id", "text", "n_chars")
    assert cleaned == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    results = collect_by_key(
        judge_documents(docs, rules),
        "doc_id",
        "base_failed",
        "removed_lines",
        "n_words_left",
        "kept",
    )
    assert results[0] == (False, [0, 4], 61, True)
    assert (results[3], results[9]) == ((False, [0], 2, False), (True, [], 2, False))


def test_removes_lines_exceeding_max_host_percent_on_small_host(spark):
    rng = Random(0)
    rows = [
        make_document(
            host_size + i,
            ("Home\n" if i < 5 else "") + generate_text(rng, 5),
            f"{host_size} documents",
        )
        for host_size in (20, 250)
        for i in range(host_size)
    ]
    trimmed_df = judge_documents(create_df(spark, DOCUMENTS_SCHEMA, rows)).filter(
        "size(removed_lines) > 0"
    )
    assert collect_by_key(trimmed_df.groupBy("source").count(), "source", "count") == {
        "20 documents": 5
    }
