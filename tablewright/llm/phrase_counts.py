"""Exact counts of frequent bigrams and trigrams in a corpus, using counting quotient filters.

A phrase cannot be more frequent than any of its words, so the first pass counts words and assigns IDs to the
frequent ones. In the second pass, tasks pack each phrase's word IDs into a single key and count the keys in
one filter per shard of the key range. Only the filters are shuffled, costing a few bytes per distinct phrase
per batch. This avoids skew: a hot phrase is one entry per batch, and permuting the keys balances the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tablewright.llm.corpus import whole_text
from tablewright.llm.quotient_filter import (
    FILTER_COLUMNS,
    KeyCounts,
    QuotientFilter,
    merge,
    permute,
    unpermute,
)
from tablewright.llm.tasks import (
    MAX_TASKS,
    Columns,
    as_columns,
    iter_rows,
    map_batches,
    map_partitions,
    split_batches,
)
from tablewright.llm.words import TokenizedTexts, top_k_tokens, run_start_mask
from tablewright.operators.joins import union_all
from tablewright.session import get_shuffle_partitions
from tablewright.sources.scratch import ScratchSpace

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
BREAKS = r"[.,;:!?\x0A-\x0D]"

MAX_WORDS = 3

# Three word IDs must fit in one key, with 0 reserved for "no word". Together these limits bound the vocabulary size.
MAX_NUMBERED_WORDS = (1 << 21) - 1
MAX_TOKEN_BYTES = 64

# How much a task holds in memory at once: bytes of text when counting, and keys when merging.
COUNTED_BYTES = 1 << 22
SHARD_KEYS = 1 << 22

# Maximum number of shard bits added per shuffle. A higher fan-out would produce tiny filters.
FAN_OUT_BITS = 10

_FILTERS = f"shard long, {FILTER_COLUMNS}"
_PHRASES = "lang string, phrase string, count long"


class PhraseCounts(NamedTuple):
    """`phrases` holds (lang, phrase, count), including unigrams; `totals` holds `n_words` per language."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs_df: DataFrame,
    min_count: int,
    scratch: ScratchSpace,
    max_numbered_words: int = MAX_NUMBERED_WORDS,
) -> PhraseCounts:
    """Count phrases of up to three words that occur at least `min_count` times per `lang`, including overlaps.

    Text is split on spaces, tabs and `BREAKS`, with A-Z lowercased, and a phrase's words are joined by spaces.
    If a frequent word gets no ID because it is too long or exceeds the `max_numbered_words` limit, phrases that
    could contain it fall back to being grouped by text, which gives the same result.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE))
    texts = docs_df.select(lang.alias("lang"), whole_text())
    tokens_df = scratch.keep(_count_tokens(texts))
    word, lang = (F.split("token", " ", 2)[part] for part in (0, 1))
    words_df = tokens_df.select(lang.alias("lang"), word.alias("phrase"), "count")

    is_frequent = col("count") >= min_count
    is_short = octet_length("token") <= MAX_TOKEN_BYTES
    n_short, n_long = (
        tokens_df.filter(is_frequent)
        .agg(count_if(is_short), count_if(~is_short))
        .first()
    )
    vocab_size = min(n_short, max_numbered_words, MAX_NUMBERED_WORDS)
    vocab_tokens = top_k_tokens(tokens_df.filter(is_frequent & is_short), vocab_size)[
        "token"
    ].combine_chunks()
    vocabulary = _Vocabulary(vocab_tokens, has_all_short_words=vocab_size == n_short)

    totals_df = scratch.keep(
        words_df.groupBy("lang").agg(F.sum("count").alias("n_words"))
    )
    max_keys = (MAX_WORDS - 1) * (totals_df.agg(F.sum("n_words")).first()[0] or 0)
    count_dfs = [words_df, _count_in_filters(texts, vocabulary, max_keys, min_count)]
    if n_long or vocab_size < n_short:
        count_dfs.append(_count_by_text(texts, vocabulary))
    return PhraseCounts(
        scratch.keep(union_all(count_dfs).filter(is_frequent)), totals_df
    )


@dataclass(frozen=True)
class _Vocabulary:
    """A mapping from `tokens` to 1-based word IDs."""

    tokens: pa.Array
    has_all_short_words: bool

    @property
    def number_bits(self) -> int:
        return max(len(self.tokens).bit_length(), 1)

    @property
    def key_bits(self) -> int:
        return MAX_WORDS * self.number_bits

    def numbers(self, words: TokenizedTexts) -> np.ndarray:
        indices = pc.index_in(
            words.vocabulary, value_set=self.tokens.cast(words.vocabulary.type)
        )
        return (indices.fill_null(-1).to_numpy() + 1).astype(np.uint64)[words.ids]

    def keys(self, words: TokenizedTexts) -> np.ndarray:
        """Return one key per occurrence of a phrase whose words are all in the vocabulary."""
        word_ids, packed = self.numbers(words), []
        for size, starts in _phrase_starts(words, word_ids > 0):
            packed.append(
                sum(
                    word_ids[starts + i] << np.uint64(i * self.number_bits)
                    for i in range(size)
                )
            )
        return permute(np.concatenate(packed), self.key_bits)

    def spell(self, key_counts: KeyCounts) -> Iterator[Columns]:
        packed = unpermute(key_counts.keys, self.key_bits).astype(np.int64)
        word_ids = np.array(
            [packed >> i * self.number_bits for i in range(MAX_WORDS)]
        ) % (1 << self.number_bits)
        for size in range(2, MAX_WORDS + 1):
            mask = np.count_nonzero(word_ids, axis=0) == size
            yield _decode_phrases(self.tokens, word_ids[:size, mask] - 1) | {
                "count": key_counts.counts[mask]
            }


def _tokenize(batch: pa.RecordBatch) -> TokenizedTexts:
    """Split texts into segments on `BREAKS`, and each segment into tokens of the form "<word> <lang>"."""
    segments = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BREAKS)
    words = TokenizedTexts.of(segments.flatten())
    langs = batch["lang"].dictionary_encode()
    lang_ids = (
        langs.indices.to_numpy()
        .repeat(segments.value_lengths().to_numpy())
        .repeat(words.counts)
    )
    pairs = pa.array(
        words.ids.astype(np.int64) * len(langs.dictionary) + lang_ids
    ).dictionary_encode()
    word_ids, lang_ids = np.divmod(pairs.dictionary.to_numpy(), len(langs.dictionary))
    parts = words.vocabulary.take(word_ids), langs.dictionary.take(lang_ids)
    return TokenizedTexts(
        _join_with_spaces(*parts), pairs.indices.to_numpy(), words.counts
    )


def _join_with_spaces(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*(part.cast(pa.string()) for part in parts), " ")


def _decode_phrases(tokens: pa.Array, ids: np.ndarray) -> dict[str, pa.Array]:
    """Decode each column of token IDs into its `lang` and `phrase`."""
    split = [pc.split_pattern(tokens.take(row), " ", max_splits=1) for row in ids]
    return {
        "lang": pc.list_element(split[0], 1),
        "phrase": _join_with_spaces(*(pc.list_element(part, 0) for part in split)),
    }


def _phrase_starts(
    words: TokenizedTexts, is_eligible: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each phrase length with the start offsets of phrases that contain only eligible words."""
    starts = np.flatnonzero(is_eligible)
    remaining = words.remaining()
    for size in range(2, MAX_WORDS + 1):
        starts = starts[remaining[starts] >= size]
        starts = starts[is_eligible[starts + size - 1]]
        yield size, starts


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch)
        return {"token": words.vocabulary, "count": np.bincount(words.ids)}

    partial_counts_df = map_batches(
        texts, count_batch, "token string, count long", COUNTED_BYTES
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _count_in_filters(
    texts: DataFrame, vocabulary: _Vocabulary, max_keys: int, min_count: int
) -> DataFrame:
    """Count the frequent phrases whose words are all in the vocabulary.

    Keys are sharded by their leading bits. If the shard count exceeds one shuffle's fan-out, several shuffles
    are used. All but the last spread each shard over many buckets, each of which is merged and split further.
    """
    key_bits = vocabulary.key_bits
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    shard_bits = min(
        max(max_keys // SHARD_KEYS, n_partitions - 1, 1).bit_length(), key_bits
    )
    depths = [*range(FAN_OUT_BITS, shard_bits, FAN_OUT_BITS), shard_bits]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, COUNTED_BYTES):
            key_counts = KeyCounts(
                *np.unique(vocabulary.keys(_tokenize(batch)), return_counts=True)
            )
            yield from _build_filters(key_counts, key_bits - depths[0])

    def reshard(filters_df: DataFrame, depth: int, next_depth: int) -> DataFrame:
        def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for key_counts in _merged(batches, key_bits - depth):
                yield from _build_filters(key_counts, key_bits - next_depth)

        return map_partitions(
            _partition_shards(filters_df, depth, shard_bits), merge_and_split, _FILTERS
        )

    def decode_frequent_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, counts in _merged(batches, key_bits - shard_bits):
            yield from vocabulary.spell(
                KeyCounts(keys[counts >= min_count], counts[counts >= min_count])
            )

    filters_df = map_partitions(texts, count_partition, _FILTERS)
    for depth, next_depth in pairwise(depths):
        filters_df = reshard(filters_df, depth, next_depth)
    return map_partitions(
        _partition_shards(filters_df, shard_bits, shard_bits),
        decode_frequent_phrases,
        _PHRASES,
    )


def _build_filters(key_counts: KeyCounts, filter_bits: int) -> Iterator[Columns]:
    """Build one filter per non-empty shard from the low `filter_bits` bits of its keys."""
    shards, suffixes = np.divmod(key_counts.keys, np.uint64(1 << filter_bits))
    rows = []
    for start, end in pairwise([*np.flatnonzero(run_start_mask(shards)), len(shards)]):
        shard_filter = QuotientFilter.of(
            KeyCounts(suffixes[start:end], key_counts.counts[start:end]), filter_bits
        )
        rows.append({"shard": int(shards[start]), **shard_filter._asdict()})
    if rows:
        yield as_columns(rows)


def _partition_shards(filters_df: DataFrame, depth: int, shard_bits: int) -> DataFrame:
    """Salt shards with `depth`-bit prefixes into 2 ** `shard_bits` roughly equal buckets, each from a single shard."""
    n_salts = 1 << shard_bits - depth
    salted_df = filters_df.withColumn(
        "heap", (col("shard") * n_salts + pmod(xxhash64("slots"), n_salts)).cast("int")
    )
    return salted_df.repartitionById(
        min(1 << shard_bits, MAX_TASKS), "heap"
    ).sortWithinPartitions("heap")


def _merged(batches: Iterator[pa.RecordBatch], filter_bits: int) -> Iterator[KeyCounts]:
    """Merge the filters in each bucket (the `heap` column) and restore the shard prefix on the keys."""
    get_fields = itemgetter(*QuotientFilter._fields)
    for (_, shard), rows in groupby(iter_rows(batches), itemgetter("heap", "shard")):
        suffixes, counts = merge(QuotientFilter(*get_fields(row)) for row in rows)
        yield KeyCounts(suffixes | np.uint64(shard << filter_bits), counts)


def _count_by_text(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Count phrases that contain an out-of-vocabulary word that may still be frequent."""

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for words in map(_tokenize, split_batches(batches, COUNTED_BYTES)):
            in_vocab = vocabulary.numbers(words) > 0
            is_long = (
                pc.binary_length(words.vocabulary).to_numpy()[words.ids]
                > MAX_TOKEN_BYTES
            )
            for size, starts in _phrase_starts(
                words, in_vocab | is_long | (not vocabulary.has_all_short_words)
            ):
                positions = starts + np.arange(size)[:, None]
                ids = words.ids[positions[:, ~in_vocab[positions].all(axis=0)]]
                yield _decode_phrases(words.vocabulary, ids) | {
                    "count": np.ones(ids.shape[1], np.int64)
                }

    return (
        map_partitions(texts, emit_occurrences, _PHRASES)
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
    )
