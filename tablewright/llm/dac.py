"""Read and write token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are replaced by their frequency rank, and each rank is split into chunks, least significant bits first. Level k
stores the k-th chunk of every rank that has one, a continuation bitmap, and a directory with the number
of set bits before each bitmap block. Random access to an id therefore takes a few small reads, without decoding
its neighbours.

The file layout is `MAGIC`, a 4-byte header length, a JSON header, and then the sections at the offsets
listed in the header. Byte order and bit order are little-endian.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import cache
from itertools import accumulate
from typing import BinaryIO

import numpy as np

MAGIC = b"DAC1"
MAX_WIDTH = 8
BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8
WORD = np.dtype("<u4")

# Storage cost of a continuation flag in bits: one bitmap bit plus the amortised directory entry.
FLAG_BITS = 1 + 8 * WORD.itemsize / BLOCK_BITS


def write_codes(
    file: BinaryIO, ids: np.ndarray, extra_sections: Mapping[str, bytes]
) -> None:
    """Encode and write token ids along with any extra named sections. Requires 1 <= len(ids) < 2**32."""
    frequencies = np.bincount(ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    rank_by_id = np.zeros(
        len(frequencies), np.uint16 if len(symbols) <= 1 << 16 else np.uint32
    )
    rank_by_id[symbols] = np.arange(len(symbols))
    widths = find_optimal_widths(frequencies[symbols])

    sections = {**extra_sections, "symbols": symbols.astype(WORD).tobytes()}
    counts = []
    remaining = rank_by_id[ids]
    for level, width in enumerate(widths):
        counts.append(len(remaining))
        sections[f"chunks {level}"] = _pack(remaining & ((1 << width) - 1), width)
        if level + 1 < len(widths):
            remaining = remaining >> width
            has_next_chunk = remaining != 0
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            popcounts = np.add.reduceat(
                np.bitwise_count(bitmap),
                np.arange(0, len(bitmap), BLOCK_BYTES),
                dtype=np.int64,
            )
            sections[f"bitmap {level}"] = bitmap.tobytes()
            sections[f"directory {level}"] = (
                (np.cumsum(popcounts) - popcounts).astype(WORD).tobytes()
            )
            remaining = remaining.compress(has_next_chunk)

    offsets = accumulate(map(len, sections.values()), initial=0)
    section_index = {
        name: [offset, len(content)]
        for (name, content), offset in zip(sections.items(), offsets)
    }
    header = json.dumps(
        {"widths": widths, "counts": counts, "sections": section_index}
    ).encode()
    for part in (MAGIC, len(header).to_bytes(4, "little"), header, *sections.values()):
        file.write(part)


class DacReader:
    """Random-access reader for the token ids in an open DAC file."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        header = json.loads(file.read(int.from_bytes(file.read(4), "little")))
        self._file, self._origin = file, file.tell()
        self._widths = header["widths"]
        self._counts = header["counts"]
        self._sections = header["sections"]

    def __len__(self) -> int:
        return self._counts[0]

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(position)
        rank = shift = 0
        for level, width in enumerate(self._widths):
            byte_offset, bit_offset = divmod(position * width, 8)
            rank |= (
                self._number(f"chunks {level}", byte_offset, 2) >> bit_offset
                & ((1 << width) - 1)
            ) << shift
            shift += width
            block, flag_index = divmod(position, BLOCK_BITS)
            is_last_level = level + 1 == len(self._widths)
            flags = (
                0
                if is_last_level
                else self._number(f"bitmap {level}", block * BLOCK_BYTES, BLOCK_BYTES)
            )
            if not flags >> flag_index & 1:
                break
            prefix_count = self._number(
                f"directory {level}", block * WORD.itemsize, WORD.itemsize
            )
            position = prefix_count + (flags & ((1 << flag_index) - 1)).bit_count()
        return self._number("symbols", rank * WORD.itemsize, WORD.itemsize)

    def read_all(self) -> np.ndarray:
        high_bits = None
        for level in reversed(range(len(self._widths))):
            width = self._widths[level]
            count = self._counts[level]
            ranks = _unpack(self.section(f"chunks {level}"), width)[:count].astype(
                np.uint32
            )
            if high_bits is not None:
                bitmap = np.frombuffer(self.section(f"bitmap {level}"), np.uint8)
                ranks[
                    np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
                ] |= (high_bits << width)
            high_bits = ranks
        return np.frombuffer(self.section("symbols"), WORD)[high_bits]

    def section(self, name: str, offset: int = 0, limit: int | None = None) -> bytes:
        start, size = self._sections[name]
        read_size = size - offset if limit is None else min(limit, size - offset)
        self._file.seek(self._origin + start + offset)
        content = self._file.read(read_size)
        if len(content) < read_size:
            raise ValueError(f"the file ends within its section {name!r}")
        return content

    def _number(self, name: str, offset: int, size: int) -> int:
        return int.from_bytes(self.section(name, offset, size), "little")


def find_optimal_widths(frequencies: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size, given rank frequencies in descending order."""
    total_bits = max((len(frequencies) - 1).bit_length(), 1)

    @cache
    def minimise_cost(bit_offset: int) -> tuple[float, list[int]]:
        if bit_offset == total_bits:
            return 0, []
        num_chunks = int(frequencies[1 << bit_offset if bit_offset else 0 :].sum())
        candidates = []
        for width in range(1, min(MAX_WIDTH, total_bits - bit_offset) + 1):
            tail_cost, tail_widths = minimise_cost(bit_offset + width)
            candidates.append(
                (
                    num_chunks * (width + FLAG_BITS * bool(tail_widths)) + tail_cost,
                    [width, *tail_widths],
                )
            )
        return min(candidates)

    return minimise_cost(0)[1]


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack the chunks. Eight chunks fill exactly `width` bytes, so each group of eight is packed in one 64-bit word."""
    words = np.pad(chunks.astype(np.uint8), (0, -len(chunks) % 8)).view("<u8")
    return (
        _restride(words, width, 8, width)
        .view(np.uint8)
        .reshape(-1, 8)[:, :width]
        .tobytes()
    )


def _unpack(content: bytes, width: int) -> np.ndarray:
    words = (
        np.pad(
            np.frombuffer(content, np.uint8).reshape(-1, width),
            ((0, 0), (0, 8 - width)),
        )
        .ravel()
        .view("<u8")
    )
    return _restride(words, width, width, 8).view(np.uint8)


def _restride(
    words: np.ndarray, width: int, old_stride: int, new_stride: int
) -> np.ndarray:
    result = np.zeros_like(words)
    for chunk_index in range(8):
        result |= (
            words >> chunk_index * old_stride & ((1 << width) - 1)
        ) << chunk_index * new_stride
    return result
