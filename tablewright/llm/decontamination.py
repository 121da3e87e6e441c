"""Detect benchmark contamination in training documents using only Spark built-in functions.

Hashes of the benchmark's windows (word n-grams) are broadcast, so documents are scanned without a shuffle. Only
windows with a matching hash are shuffled, to be verified against the benchmark text.

Many items can share a window, such as common instructions. Each hit therefore carries only a fingerprint of its
window's item set, and item ids are looked up once per document and fingerprint.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.corpus import (
    KEY,
    row_key,
    temp_column_name,
    whole_text,
    join_on_row_key,
    with_text,
)
from tablewright.operators.joins import lookup_join, union_all
from tablewright.sources.scratch import ScratchSpace, materialize

WINDOW_WORDS = 10

# Benchmarks with more windows than this are matched in multiple passes, each with its own broadcast.
MAX_BROADCAST_WINDOWS = 2_000_000

# Prefix length in words, capped at the window length. A full window is hashed only if its prefix matches a benchmark window's.
OPENING_WORDS = 4

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java's regex
# engine matches listed characters with one table lookup, but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` by matching against `benchmark` (item_id, text).

    A window is `window_words` consecutive words of an item, or the whole item if shorter, with A-Z lowercased.
    A document word is matched if it falls within any occurrence of a window. `spans` holds the runs of matched
    words as 0-based (start, end) pairs with an exclusive end. `item_ids` are distinct and sorted as strings.

    Null texts have no words in either input. Items with a null id match but are not listed, and duplicate items
    count once. Documents with null or duplicate ids are searched normally, and long texts are not truncated.
    An empty benchmark matches nothing, empty input gives an empty result, and existing output columns are overwritten.
    """
    match_summary = _summarise_matches(
        docs, benchmark, window_words, _collect_spans_and_items
    )
    annotated_docs = join_on_row_key(
        docs.withColumn("n_words", _count_words()), match_summary
    )
    return annotated_docs.withColumns(
        {
            "n_hit": coalesce("n_hit", lit(0)),
            "spans": coalesce("spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that have no benchmark match, unchanged."""
    join_key = temp_column_name()
    contaminated_keys = _summarise_matches(
        docs,
        benchmark,
        window_words,
        lambda hits, _: hits.select(KEY).distinct().toDF(join_key),
    )
    return lookup_join(
        docs.withColumn(join_key, row_key()), contaminated_keys, join_key, "left_anti"
    ).drop(join_key)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, preserving the rest verbatim.

    Null texts stay null, fully matched texts become empty, and long texts are processed in full. All rows are kept,
    including duplicates. No columns are added, and only `text` and `n_chars` change. Empty input gives an empty result.
    """
    spans_col = temp_column_name()
    spans = col(spans_col)

    def rebuild_text(parts: Column) -> Column:
        # Part 1 is the text before the first word, so word n is part n + 2.
        starts = concat(array(lit(1)), transform(spans, lambda span: span["end"] + 2))
        ends = concat(
            transform(spans, lambda span: span["start"] + 2), array(size(parts) + 1)
        )
        clean_slices = zip_with(
            starts, ends, lambda start, end: F.slice(parts, start, end - start)
        )
        return substr(array_join(flatten(clean_slices), ""), lit(2))

    # The leading space guarantees that part 1 exists, and the single-element array ensures the text is split only once.
    parts = regexp_extract_all(
        concat(lit(" "), whole_text()), lit(f"(?:^|{WORD})[{SEPARATORS}]*"), 0
    )
    clean_text = when(spans.isNull(), col("text")).otherwise(
        transform(array(parts), rebuild_text)[0]
    )
    match_summary = _summarise_matches(
        docs, benchmark, window_words, lambda hits, _: _merge_spans(hits)
    )
    return with_text(
        join_on_row_key(docs, match_summary.select(KEY, col("spans").alias(spans_col))),
        clean_text,
    ).drop(spans_col)


def _words() -> Column:
    text = col("text").cast("string")
    # For ASCII text, `lower` is equivalent to `translate` and many times faster.
    lowered = when(octet_length(text) == F.length(text), lower(text))
    lowered = lowered.otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(WORD), 0).alias("words")


def _count_words() -> Column:
    return regexp_count(whole_text(), lit(WORD)).cast("long")


def _explode_window_starts(length: Column | int) -> Column:
    """Generate one row per offset in `words` at which a window of `length` words fits."""
    last_start = size("words") - length
    return explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("start")


def _window_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "window"
    )


def _summarise_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    summarise: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `summarise` to the hits (key, start, length, item_set) and the item set members (item_set, item_id)."""
    with ScratchSpace(docs.sparkSession) as scratch:
        item_windows = scratch.keep(_item_windows(benchmark, window_words))
        windows = scratch.keep(
            item_windows.groupBy("window", "length").agg(_item_set_fingerprint())
        )
        num_windows, prefix_lengths = windows.agg(
            count("*"), collect_set(least("length", lit(OPENING_WORDS)))
        ).first()
        num_passes = max(ceil(num_windows / MAX_BROADCAST_WINDOWS), 1)
        shards = (
            windows.filter(pmod(xxhash64("window"), lit(num_passes)) == index)
            for index in range(num_passes)
        )
        candidates = union_all(
            [
                scratch.keep(
                    _find_candidate_windows(
                        docs, shard, prefix_lengths or [OPENING_WORDS]
                    )
                )
                for shard in shards
            ]
        )
        hits = lookup_join(candidates, windows, "window", "inner").drop("window")
        representatives = windows.groupBy("item_set").agg(
            F.min("window").alias("window")
        )
        return materialize(
            summarise(
                hits,
                lookup_join(item_windows, representatives, "window", "inner")[
                    "item_set", "item_id"
                ],
            )
        )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct `item_id` and `window`, with the window's `length` in words."""
    items = benchmark.select(col("item_id").cast("string"), _words()).filter(
        size("words") > 0
    )
    return (
        items.withColumn("length", least(size("words"), lit(window_words)))
        .select("*", _explode_window_starts(col("length")))
        .select("item_id", _window_text(), "length")
        .distinct()
    )


def _item_set_fingerprint() -> Column:
    """Aggregate any number of distinct item ids into a 128-bit fingerprint."""
    halves = (
        bit_xor(xxhash64(lit(half), "item_id")).alias(half) for half in ("high", "low")
    )
    return struct(*halves).alias("item_set")


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, prefix_lengths: Collection[int]
) -> DataFrame:
    """Return the `start` and text of each document `window` whose hash matches one of `windows`."""
    hashes = windows.select(xxhash64("window").alias("hash"))
    prefix_matches = _filter_windows_by_prefix(docs, windows, prefix_lengths)
    return prefix_matches.join(
        broadcast(hashes), xxhash64("window") == col("hash"), "left_semi"
    )


def _filter_windows_by_prefix(
    docs: DataFrame, windows: DataFrame, prefix_lengths: Collection[int]
) -> DataFrame:
    """Return document windows that share a prefix with one of `windows`. Short windows do not shorten other prefixes."""

    def hash_prefix(words: Column, start: Column, length: int) -> Column:
        # Positions past the last word are null and do not affect the hash.
        return xxhash64(*(get(words, start + offset) for offset in range(length)))

    benchmark_prefix = hash_prefix(split("window", " "), lit(0), OPENING_WORDS).alias(
        "opening"
    )
    doc_prefixes = [
        hash_prefix(col("words"), col("start"), length)
        for length in sorted(prefix_lengths)
    ]
    return (
        docs.select(row_key(), _words())
        .select("*", _explode_window_starts(min(prefix_lengths)))
        .withColumn(
            "opening",
            (
                doc_prefixes[0]
                if len(doc_prefixes) == 1
                else explode(array(*doc_prefixes))
            ),
        )
        .join(
            broadcast(windows.select(benchmark_prefix, "length").distinct()), "opening"
        )
        .filter(col("start") + col("length") <= size("words"))
        .select(KEY, "start", _window_text())
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent hits into `spans`. A row has at most one hit per start and length."""
    hits = hits.select(
        KEY, "start", (col("start") + col("length")).alias("end")
    ).distinct()
    window_spec = Window.partitionBy(KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_hits = hits.withColumn(
        "opens", col("start") > coalesce(prev_max_end, lit(-1))
    )
    return (
        flagged_hits.withColumn("span", count_if("opens").over(window_spec))
        .groupBy(KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(KEY)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _collect_spans_and_items(hits: DataFrame, members: DataFrame) -> DataFrame:
    matched_items = lookup_join(
        hits.select(KEY, "item_set").distinct(), members, "item_set"
    )
    item_ids_by_doc = matched_items.groupBy(KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return _merge_spans(hits).join(item_ids_by_doc, KEY)
