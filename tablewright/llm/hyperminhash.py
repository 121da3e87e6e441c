"""HyperMinHash sketches (Yu and Weber, 2017) of word shingle sets, with LSH banding and Jaccard estimation.

Each shingle hashes to one of `BUCKETS` buckets. A 16-bit register encodes each bucket's minimum hash as the
position of its leading one bit and the next `MANTISSA_BITS` bits. An empty bucket holds 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.words import TokenizedTexts, mix64, run_start_mask, segment_sums

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER = np.dtype("<u2")

# Number of hash bits used after the bucket bits; a double represents them exactly.
VALUE_BITS = 53

# Four registers make one 64-bit band. Sets with a similarity of 0.8 share about 13 of the 32 bands.
BANDS = BUCKETS // 4

# Below this similarity, LSH banding would have a noticeable false negative rate.
LOWEST_PERCENT = 70

# A candidate pair is pruned only if its estimate is this many standard errors below the threshold.
SAFETY_MARGIN = 5.5

# For each bucket, a fixed probe sequence over all buckets for finding a non-empty one.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, BUCKETS**2 + 1)).reshape(BUCKETS, BUCKETS)
)


@dataclass(frozen=True)
class Similarity:
    """Texts match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent` per cent.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not LOWEST_PERCENT <= self.percent <= 100:
            raise ValueError(
                f"shingles need a word, and the similarity must be {LOWEST_PERCENT} to 100 per cent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return shingle_sets(texts, self.shingle_words)

    def links(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        overlaps = count_overlaps(shingles, candidates)
        union_sizes = (
            len(shingles)
            + np.array([len(candidate) for candidate in candidates])
            - overlaps
        )
        return 100 * overlaps >= self.percent * union_sizes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes. Fewer words form one shingle."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    windows = words.windows(width)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = np.cumsum(words.counts) - words.counts
    sorted_hashes = (
        np.sort(windows[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


def count_overlaps(
    shingles: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of the non-empty set `shingles` with each candidate set."""
    candidate_shingles = np.concatenate(candidates)
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return segment_sums(
        is_shared, np.array([len(candidate) for candidate in candidates])
    )


def sketch(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each set's HyperMinHash sketch as one row of registers."""
    hashes = np.concatenate(sets)
    row_offsets = np.repeat(
        np.arange(len(sets)) * BUCKETS, [len(shingles) for shingles in sets]
    )
    register_indices = row_offsets + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    is_min = run_start_mask(register_indices)
    values = hashes[is_min] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - VALUE_BITS
    ) | np.uint64(1)
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros(len(sets) * BUCKETS, REGISTER)
    registers[register_indices[is_min]] = (
        VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def from_bytes(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), REGISTER).reshape(-1, BUCKETS)


def bands(registers: np.ndarray) -> np.ndarray:
    """Return one row of LSH band keys per sketch.

    Sketches are densified first by filling empty buckets from others. Otherwise short texts would collide on them.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        fill_values = registers[rows, source_buckets[buckets]]
        densified[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return (mix64(densified.view("<u8")) + np.arange(BANDS, dtype=np.uint64)).view(
        np.int64
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the row-wise Jaccard similarity of non-empty sets, corrected for expected register collisions."""
    n_matches = np.count_nonzero((left == right) & (left != 0), axis=-1)
    return (
        n_matches - expected_collisions(left_sizes, right_sizes)
    ) / np.count_nonzero(left | right, axis=-1)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. The mantissa splits the range between consecutive
    powers of two into equal intervals, and two minima collide if they fall into the same interval.
    """
    left, right = (
        np.asarray(sizes)[..., None] / BUCKETS for sizes in (left_sizes, right_sizes)
    )
    lower_bounds = 0.5 ** np.arange(1, 33)
    tail_probs = np.exp(-(left + right) * lower_bounds)
    probs = (
        lower_bounds
        / (1 << MANTISSA_BITS)
        * left
        * right
        / (left + right)
        * tail_probs
        * (1 - tail_probs)
    )
    return BUCKETS * probs.sum(axis=-1)


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return whether each pair's similarity could reach `threshold`, given its set sizes and Jaccard estimate."""
    std_error = np.sqrt(
        threshold * (1 - threshold) / np.count_nonzero(left | right, axis=-1)
    )
    size_mask = np.minimum(left_sizes, right_sizes) + 1 > threshold * np.maximum(
        left_sizes, right_sizes
    )
    return size_mask & (
        estimate_jaccard(left, right, left_sizes, right_sizes)
        >= threshold - SAFETY_MARGIN * std_error
    )
