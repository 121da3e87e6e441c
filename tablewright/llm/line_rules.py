"""Quality rules that remove per-host boilerplate lines and drop documents with too little content left.

A single pass over the texts computes statistics and hashes each line. Only the hashes are shuffled to
compute each line's document frequency per host.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.corpus import (
    KEY,
    row_key,
    temp_column_name,
    whole_text,
    join_on_row_key,
    with_text,
)
from tablewright.llm.tasks import Columns, to_list_array, map_batches
from tablewright.llm.words import (
    TokenizedTexts,
    byte_counts,
    mix64,
    run_start_mask,
    segment_sums,
)
from tablewright.operators.joins import lookup_join
from tablewright.sources.scratch import ScratchSpace, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lines are compared after lowercasing, mapping digits to 0, and stripping ASCII spaces, controls and punctuation.
_ZEROES = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class LineRules:
    """Quality filter thresholds. Words are split on ASCII whitespace and lines on line feeds.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated trigrams.

    A line is removed from a host's documents if it appears in more than `max_documents` of them, or in more
    than `max_host_percent` of them and at least `min_documents`. Exact duplicates count as one document, so
    duplication alone does not erase a text; choosing one copy is left to deduplication. Near duplicates do
    count separately: a group that exceeds these thresholds loses all its shared lines, even in the original.
    Deduplicate first to keep one document from such a group.

    A document is also dropped if line removal leaves fewer than `min_words_left` words or less than
    `min_percent_left` of its words.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_documents: int = 50
    max_host_percent: int = 2
    min_documents: int = 5
    min_words_left: int = 25
    min_percent_left: int = 25


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the `STATISTICS` columns, `base_failed`, `removed_lines` (zero-based indices), `n_words_left` and `kept`.

    Null or empty texts have no words and fail. Rows with a null host are grouped as one host. Lines with only
    ASCII whitespace and punctuation are never removed. Rows with null or duplicate ids are evaluated normally,
    and long texts are not truncated. Empty input gives empty output, and existing output columns are overwritten.
    """
    return join_on_row_key(docs, _evaluate_rules(docs, rules), rules.host)


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the documents that pass `judge_documents`, with the same columns and boilerplate lines removed."""
    removed_col = temp_column_name()
    passed = (
        _evaluate_rules(docs, rules)
        .filter("kept")
        .select(KEY, col("removed_lines").alias(removed_col))
    )
    valid_docs = join_on_row_key(docs, passed, rules.host).filter(
        col(removed_col).isNotNull()
    )
    return with_text(valid_docs, _remove_lines(col("text"), col(removed_col))).drop(
        removed_col
    )


def _evaluate_rules(docs: DataFrame, rules: LineRules) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        profiles = scratch.keep(
            _profile_documents(docs, rules.host).dropDuplicates([KEY])
        )
        lines = profiles.select(
            KEY,
            "host",
            posexplode(arrays_zip("hashes", "lengths")).alias("number", "entry"),
        )
        lines = lines.selectExpr(
            KEY, "host", "number", "entry.hashes AS line", "entry.lengths AS words"
        )
        removals = (
            lookup_join(
                lines.dropna(),
                _find_frequent_lines(profiles, rules),
                ["host", "line"],
                "left_semi",
            )
            .groupBy(KEY)
            .agg(
                sort_array(collect_list("number")).alias("removed"),
                F.sum("words").alias("lost"),
            )
        )
        n_words = col("n_words")
        n_left = n_words - coalesce("lost", lit(0))
        failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        too_short = (n_left < n_words) & (
            (n_left < rules.min_words_left)
            | (100 * n_left < rules.min_percent_left * n_words)
        )
        return materialize(
            profiles.join(removals, KEY, "left").select(
                KEY,
                *STATISTICS,
                failed.alias("base_failed"),
                coalesce("removed", array().cast("array<int>")).alias("removed_lines"),
                n_left.alias("n_words_left"),
                (~failed & ~too_short).alias("kept"),
            )
        )


def _find_frequent_lines(profiles: DataFrame, rules: LineRules) -> DataFrame:
    """Return the (`host`, `line`) pairs above a frequency threshold. Counts are pre-aggregated before the shuffle."""
    unique_docs = profiles.select(
        "host", "content", array_distinct("hashes").alias("hashes")
    ).distinct()
    counts = (
        unique_docs.select("host", explode("hashes").alias("line"))
        .dropna()
        .groupBy("host", "line")
        .count()
    )
    hosts = profiles.groupBy("host").agg(count_distinct("content").alias("documents"))
    doc_freq = col("count")
    is_common = (doc_freq >= rules.min_documents) & (
        100 * doc_freq > rules.max_host_percent * col("documents")
    )
    candidates = counts.filter(
        doc_freq >= min(rules.min_documents, rules.max_documents)
    )
    return (
        lookup_join(candidates, hosts, "host")
        .filter((doc_freq > rules.max_documents) | is_common)
        .select("host", "line")
    )


def _profile_documents(docs: DataFrame, host: str) -> DataFrame:
    """Compute each document's statistics, per-line `hashes` and per-line word counts (`lengths`)."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        line_counts = doc_lines.value_lengths().to_numpy()
        line_words = TokenizedTexts.of(lines)
        words = TokenizedTexts(
            line_words.vocabulary,
            line_words.ids,
            segment_sums(line_words.counts, line_counts),
        )
        return {
            **{name: batch[name] for name in (KEY, "host", "content")},
            "n_words": words.counts,
            "word_chars": segment_sums(
                pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.counts
            ),
            "n_symbols": byte_counts(batch["text"])[:, list(SYMBOLS)].sum(axis=1),
            "n_dup_lines": _count_repeated_lines(
                lines, line_counts, line_words.counts > 0
            ),
            "n_repeat_words": _count_repeated_words(words),
            "hashes": to_list_array(_hash_lines(lines), line_counts),
            "lengths": to_list_array(line_words.counts, line_counts),
        }

    rows = docs.select(
        row_key(host),
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
        whole_text(),
    )
    long_fields = ", ".join(f"{name} long" for name in ("host", "content", *STATISTICS))
    return map_batches(
        rows,
        profile_batch,
        f"{KEY} binary, {long_fields}, hashes array<long>, lengths array<long>",
    )


def _hash_lines(lines: pa.Array) -> pa.Array:
    """Hash each normalised line, returning null for lines that are empty after normalisation."""
    lowercased = (
        pc.utf8_lower(lines).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    normalised = (line.translate(_ZEROES, _IGNORED) for line in lowercased)
    hashes = [xxhash.xxh3_64_intdigest(line) if line else None for line in normalised]
    return pa.array(hashes, pa.uint64()).view(pa.int64())


def _count_repeated_lines(
    lines: pa.Array, line_counts: np.ndarray, has_words: np.ndarray
) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    line_keys = np.sort(
        (doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy())[
            has_words
        ]
    )
    return np.bincount(
        line_keys[~run_start_mask(line_keys)] // len(lines), minlength=len(line_counts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WORDS)
    ngram_hashes = words.owners[starts].astype(np.uint64) + np.uint64(1)
    for offset in range(REPEAT_WORDS):
        ngram_hashes = mix64(ngram_hashes) + words.ids[starts + offset].astype(
            np.uint64
        )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(ngram_hashes[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WORDS):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.counts)


def _remove_lines(text: Column, indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Wrap the lines in a single-element array so the text is split once rather than once per line.
    return when(
        size(indices) > 0, transform(array(split(text, "\n")), join_remaining)[0]
    ).otherwise(text)
