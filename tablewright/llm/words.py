"""Vectorized tokenization and token utilities for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

# The shifts and multipliers of the SplitMix64 finaliser.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty tokens and the token count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return tokens if is_nonempty.all() else tokens.filter(is_nonempty), segment_sums(
        is_nonempty, token_lists.value_lengths().to_numpy()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's flattened tokens, encoded as `ids` into a `vocabulary`, with token `counts` per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens, counts = split_words(texts)
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, stable across batches."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.ids]

    def windows(self, width: int, before: int = 0) -> np.ndarray:
        """Hash the `width`-gram starting `before` positions before each token, zero-padded at text boundaries."""
        positions = np.arange(len(self.ids)) + self.owners * width
        padded = np.zeros(len(self.ids) + (len(self.counts) + 1) * width, np.uint64)
        padded[positions + before] = self.hashes
        window_hashes = padded[:-width].copy()
        for offset in range(1, width):
            window_hashes = mix64(window_hashes) + padded[offset : offset - width]
        return mix64(window_hashes[positions])

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.ids))


def top_k_tokens(counts_df: DataFrame, k: int) -> pa.Table:
    """Return the top `k` (token, count) rows, ordered by descending count and then by token.

    The minimum qualifying count is computed first, so that not every task sends its local top k to one reducer.
    """
    histogram = (
        counts_df.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(k)
        .toArrow()
    )
    top_counts = histogram["count"][
        : np.searchsorted(np.cumsum(histogram["words"].to_numpy()), k) + 1
    ].to_pylist()
    candidates_df = counts_df.filter(col("count") >= min(top_counts, default=0))
    return (
        candidates_df.orderBy(desc("count"), "token")
        .limit(k)
        .toArrow()
        .combine_chunks()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` with the given `lengths`. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[is_nonempty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a 256-bin histogram of byte values for each text."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    return np.array(
        [
            np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            for content in contents
        ]
    )
