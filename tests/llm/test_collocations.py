from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import collocations, phrase_counts
from tablewright.llm.collocations import select_top_collocations, mine_collocations
from tablewright.llm.quotient_filter import (
    KeyCounts,
    QuotientFilter,
    merge,
    permute,
    unpermute,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document,
    documents,
    lower_ascii,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key, create_df

COLUMNS = "lang", "phrase", "count", "left_count", "right_count", "n_words", "score"


def build_quotient_filter(counts: dict[int, int], bits: int) -> QuotientFilter:
    keys = sorted(counts)
    return QuotientFilter.of(
        KeyCounts(np.array(keys, np.uint64), np.array([counts[key] for key in keys])),
        bits,
    )


@pytest.mark.parametrize("bits", [3, 9, 12, 45, 63])
def test_permutation_is_invertible_and_distributes_consecutive_keys_uniformly(bits):
    keys = np.arange(min(1 << bits, 1 << 14), dtype=np.uint64)
    permuted = permute(keys, bits)
    assert (unpermute(permuted, bits) == keys).all() and int(permuted.max()) < 1 << bits
    assert np.bincount((permuted >> np.uint64(bits - 2)).astype(int)) == pytest.approx(
        [len(keys) / 4] * 4, rel=0.1
    )


@settings(deadline=None, database=None)
@given(st.data(), st.integers(0, 63))
def test_merging_filters_sums_counts_exactly(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 2**60),
        min_size=1,
    )
    partial_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    merged = merge(build_quotient_filter(counts, bits) for counts in partial_counts)
    expected = sum(map(Counter, partial_counts), Counter())
    assert list(zip(merged.keys.tolist(), merged.counts.tolist())) == sorted(
        expected.items()
    )


def test_filter_uses_fewer_bytes_than_raw_keys():
    quotient_filter = build_quotient_filter(
        dict.fromkeys(permute(np.arange(100_000, dtype=np.uint64), 48).tolist(), 1), 48
    )
    assert sum(map(len, quotient_filter[1:])) < 4.4 * 100_000


def reference_collocations(rows: list[dict], min_count: int) -> Counter:
    ngram_counts, word_totals = Counter(), Counter()
    for row in rows:
        lang = "und" if row["lang"] is None else row["lang"]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(row["text"])):
            words = re.findall(r"[^\x20\x09]+", segment)
            word_totals[lang] += len(words)
            ngram_counts.update(
                (lang, *words[start : start + n])
                for n in (1, 2, 3)
                for start in range(len(words) - n + 1)
            )
    candidates = {
        phrase: count
        for phrase, count in ngram_counts.items()
        if len(phrase) > 2 and count >= min_count
    }
    result = Counter()
    for (lang, *words), count in candidates.items():
        split_counts = [
            (ngram_counts[lang, *words[:split]], ngram_counts[lang, *words[split:]])
            for split in range(1, len(words))
        ]
        left_count, right_count = min(
            split_counts, key=lambda pair: 10**6 * count**2 // (pair[0] * pair[1])
        )
        is_nested = any(
            other_lang == lang
            and len(ngram) == 3
            and words in (ngram[:2], ngram[1:])
            and 100 * other_count >= 50 * count
            for (other_lang, *ngram), other_count in candidates.items()
        )
        if not is_nested:
            result[
                lang,
                " ".join(words),
                count,
                left_count,
                right_count,
                word_totals[lang],
                10**6 * count**2 // (left_count * right_count),
            ] += 1
    return result


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    rng = Random(0)
    words = [
        "a",
        "B",
        "b",
        "é",
        "É",
        "🌿",
        "￿",
        "x\N{NO-BREAK SPACE}y",
        "new york",
        "w" * 80,
        "in New York city",
    ]
    separators = [*" " * 12, "  ", "\t", ". ", ",", "\n", "\x0b", "?"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(100)
    ]
    langs = ["en", "en", None, "und", "", "pt br"]
    return [
        make_document(doc_id, text, lang=rng.choice(langs))
        for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()


@pytest.mark.parametrize(
    "max_numbered_words, fan_out_bits", [(10**6, 10), (10**6, 1), (20, 10), (0, 10)]
)
def test_collocations_match_reference_for_any_vocabulary_limit_and_fan_out(
    spark, corpus, monkeypatch, max_numbered_words, fan_out_bits
):
    monkeypatch.setattr(phrase_counts, "FAN_OUT_BITS", fan_out_bits)
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, corpus)
    ).repartition(3)
    actual = mine_collocations(docs, min_count=4, max_numbered_words=max_numbered_words)
    assert collect_multiset(actual, *COLUMNS) == reference_collocations(corpus, 4)


def test_top_collocations_are_ranked_by_score_then_count_then_byte_order(spark):
    texts = (
        ["🌿 a"] * 10
        + ["￿ b"] * 10
        + ["z c"] * 11
        + ["d e"] * 30
        + ["d"]
        + ["f g"] * 9
        + ["h i. h"] * 10
    )
    top_collocations = select_top_collocations(
        mine_collocations(documents(spark, texts)), 4
    )
    assert collect_by_key(top_collocations, "rank", "phrase") == {
        1: "z c",
        2: "￿ b",
        3: "🌿 a",
        4: "d e",
    }


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = {"a": 10**14 + 1, "b": 10**14, "a b": 10**14}
    phrases = create_df(
        spark,
        "lang string, phrase string, count long",
        [("en", *entry) for entry in counts.items()],
    )
    assert collect_by_key(
        collocations._select_min_score_splits(collocations._cuts(phrases), phrases),
        "phrase",
        "score",
    ) == {"a b": 999_999}


def test_texts_without_words_have_no_collocations(spark):
    assert mine_collocations(documents(spark, [None, "", " . "] * 10)).isEmpty()
