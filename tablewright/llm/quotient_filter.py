"""Counting quotient filters (Pandey et al., 2017) that store full keys, so counts are exact.

Keys are permuted rather than hashed. A key's high bits (the quotient) only set a bit in `occupied`; its low
bits (the remainder) are stored in a slot. Slots with the same quotient form a run, and the nth occupied quotient's
run ends at the nth set bit of `run_ends`. Counts above one are stored after the remainder in slots flagged in `digits`.
Filters are immutable and are built and merged in key order, so they need no empty slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tablewright.llm.words import run_start_mask

# The two multipliers of the SplitMix64 finaliser. Both are odd, so they are invertible modulo any power of two.
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

FILTER_COLUMNS = (
    "slot_bytes int, occupied binary, run_ends binary, digits binary, slots binary"
)


class KeyCounts(NamedTuple):
    """Distinct unsigned keys in ascending order, with their counts."""

    keys: np.ndarray
    counts: np.ndarray


def permute(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Apply a bijection that spreads keys uniformly over the `key_bits`-bit range."""
    return _scramble(keys, key_bits, MULTIPLIERS)


def unpermute(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Invert `permute` to recover the original keys."""
    return _scramble(
        keys,
        key_bits,
        [pow(multiplier, -1, 1 << 64) for multiplier in reversed(MULTIPLIERS)],
    )


def _scramble(
    keys: np.ndarray, key_bits: int, multipliers: Iterable[int]
) -> np.ndarray:
    # An xorshift by at least half the key width is its own inverse.
    shift = np.uint64((key_bits + 1) // 2)
    mask = np.uint64((1 << key_bits) - 1)
    keys = keys ^ keys >> shift
    for multiplier in multipliers:
        keys *= np.uint64(multiplier)
        keys &= mask
        keys ^= keys >> shift
    return keys


class QuotientFilter(NamedTuple):
    slot_bytes: int
    occupied: bytes
    run_ends: bytes
    digits: bytes
    slots: bytes

    @classmethod
    def of(cls, key_counts: KeyCounts, key_bits: int) -> QuotientFilter:
        """Build the smallest filter for `key_counts`. Requires at least one key and `key_bits` < 64."""
        keys = key_counts.keys
        extra_counts = (key_counts.counts - 1).astype(np.uint64)
        slot_bytes = min(
            range(1, 9),
            key=lambda size: 8 * size * len(keys) + 2 ** (key_bits - 8 * size),
        )
        slot_bits = 8 * slot_bytes
        quotients = (keys >> np.uint64(slot_bits)).astype(np.intp)
        digits = [
            extra_counts >> np.uint64(shift)
            for shift in range(0, int(extra_counts.max()).bit_length(), slot_bits)
        ]
        widths = sum((digit > 0 for digit in digits), np.ones(len(keys), np.intp))
        ends = np.cumsum(widths)
        starts = ends - widths

        slots = np.zeros(ends[-1], "<u8")
        slots[starts] = keys
        for offset, digit in enumerate(digits, 1):
            slots[starts[digit > 0] + offset] = digit[digit > 0]
        is_run_end = np.roll(run_start_mask(quotients), -1)
        return cls(
            slot_bytes,
            occupied=np.packbits(
                _positions_to_mask(quotients, quotients[-1] + 1)
            ).tobytes(),
            run_ends=np.packbits(
                _positions_to_mask(ends[is_run_end] - 1, len(slots))
            ).tobytes(),
            digits=np.packbits(~_positions_to_mask(starts, len(slots))).tobytes(),
            slots=slots.view(np.uint8).reshape(-1, 8)[:, :slot_bytes].tobytes(),
        )

    def items(self) -> KeyCounts:
        padded = np.zeros((len(self.slots) // self.slot_bytes, 8), np.uint8)
        padded[:, : self.slot_bytes] = np.frombuffer(self.slots, np.uint8).reshape(
            len(padded), -1
        )
        slots = padded.view("<u8").ravel()
        slot_bits = 8 * self.slot_bytes
        starts = np.flatnonzero(~_unpack_bits(self.digits)[: len(slots)])
        run_ends = _unpack_bits(self.run_ends)
        quotients = np.flatnonzero(_unpack_bits(self.occupied))[
            (np.cumsum(run_ends) - run_ends)[starts]
        ]
        widths = np.diff(starts, append=len(slots))
        counts = np.ones(len(starts), np.int64)
        for offset in range(1, widths.max()):
            counts[widths > offset] += slots[starts[widths > offset] + offset].astype(
                np.int64
            ) << slot_bits * (offset - 1)
        return KeyCounts(
            quotients.astype(np.uint64) << np.uint64(slot_bits) | slots[starts], counts
        )


def merge(filters: Iterable[QuotientFilter]) -> KeyCounts:
    """Sum counts by key across one or more filters. Each is already sorted, so the stable sort only merges runs."""
    keys, counts = map(
        np.concatenate, zip(*(quotient_filter.items() for quotient_filter in filters))
    )
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return KeyCounts(keys[order[starts]], np.add.reduceat(counts[order], starts))


def _positions_to_mask(positions: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[positions] = True
    return mask


def _unpack_bits(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
