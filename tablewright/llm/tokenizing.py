"""Token ids from a `tokenizers` file, with each task remembering the words that it has met."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Ids travel as one binary value per row, of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# Every batch is compared with all remembered words, so batches should have about this much text.
ENCODED_BYTES = 1 << 22
MAX_REMEMBERED_BYTES = 48 << 20
MAX_REMEMBERED_BATCHES = 512
WORDS_PER_CALL = 256

# The split pattern of BPE vocabularies that mark word ends and drop white space.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Steps of a tokenizer file under which a word's ids do not depend on its neighbours.
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
HARMLESS_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
SQUEEZE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's definition. It travels with the tasks, so executors need not have the file."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read the file `name` from `folder`, by default the one in the environment variable TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name and a digest of the content, so that an edited file counts as another tokenizer."""
        return f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"

    def encode(self, texts: pa.Array) -> pa.Array:
        """For each non-null text, exactly the ids that the library gives it without added special tokens."""
        return _encoder(self.definition)(texts.cast(pa.large_binary()))


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


class _Encoder:
    """Cuts texts into words, has the library encode each new word once, and gathers the ids."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_word_bounded(json.loads(definition))
        self._words: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._by_words:
            return self._by_library(texts)
        # Arrow's allocator would otherwise hold on to the working memory of many earlier batches.
        pa.default_memory_pool().release_unused()
        text_bounds = _bounds(texts)
        word_bounds = _word_bounds(
            np.frombuffer(texts.buffers()[2], np.uint8), text_bounds
        )
        words = _split_at_bounds(texts.buffers()[2], word_bounds).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return _split_at_bounds(
            ids.buffers()[2], _bounds(ids)[np.searchsorted(word_bounds, text_bounds)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        known_words, known_ids = (
            pa.chunked_array(parts, pa.large_binary())
            for parts in (self._words, self._ids)
        )
        wanted_as = pc.index_in(known_words, value_set=words)
        known = wanted_as.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), known)
        if (
            known_words.nbytes + known_ids.nbytes > MAX_REMEMBERED_BYTES
            or len(self._words) > MAX_REMEMBERED_BATCHES
        ):
            # Frequent words turn up early, so it is the later half that is forgotten.
            del self._words[len(self._words) // 2 :], self._ids[len(self._ids) // 2 :]
        self._words.append(words.take(new))
        self._ids.append(self._by_library(self._words[-1]))
        found = pa.concat_arrays(
            [*known_ids.filter(wanted_as.is_valid()).chunks, self._ids[-1]]
        )
        return found.take(np.argsort(np.concatenate([known, new])))

    def _by_library(self, texts: pa.Array) -> pa.Array:
        ids, bounds = array("I"), array("q", [0])
        for start in range(0, len(texts), WORDS_PER_CALL):
            strings = (
                texts.slice(start, WORDS_PER_CALL)
                .view(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            for encoding in self._tokenizer.encode_batch_fast(
                strings.tolist(), add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return _split_at_bounds(
            pa.py_buffer(np.array(ids, ID_TYPE)), ID_BYTES * np.array(bounds)
        )


_encoder = lru_cache(maxsize=1)(_Encoder)


def _word_bounds(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """The ends of the texts, and the places within their UTF-8 that no token of a word-bounded tokenizer spans."""
    own = content[text_bounds[0] : text_bounds[-1]]
    # White space beyond ASCII begins with one of the bytes C2 and E1 to E3.
    is_printed = (own > 0x20) & (own < 0x7F)
    opens_word = is_printed | (own > 0xC2) & (own < 0xE1) | (own > 0xE3)
    is_letter = (own | 0x20) - ord("a") < 26
    ends_line = is_printed[:-1] & (own[1:] == ord("\n"))

    cuts = np.zeros(len(own) + 1, bool)
    cuts[:-2] = (own[:-1] == ord(" ")) & opens_word[1:]
    cuts[1:-1] |= ends_line | is_letter[:-1] & (
        (own[1:] == ord(".")) | (own[1:] == ord(","))
    )
    cuts[2:-1] |= ends_line[:-1] & opens_word[2:]
    cuts[text_bounds - text_bounds[0]] = True
    return np.flatnonzero(cuts) + text_bounds[0]


def _bounds(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _split_at_bounds(content: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), content]
    )


def _is_word_bounded(definition: dict) -> bool:
    """Whether encoding word by word is known to give the same ids as encoding whole texts."""

    def steps(stage: dict | None, members: str) -> list[dict]:
        return stage.get(members, [stage]) if stage else []

    def among(step: dict, *kinds: dict) -> bool:
        return any(
            all(step.get(name) == value for name, value in kind.items())
            for kind in kinds
        )

    splitter, *later = steps(definition["pre_tokenizer"], "pretokenizers") or [{}]
    harmless = (
        [*HARMLESS_STEPS, SQUEEZE_SPACE]
        if splitter.get("type") == "Split"
        else HARMLESS_STEPS
    )
    return (
        among(splitter, *WORD_SPLITTERS)
        and all(
            among(step, *harmless)
            for step in [*steps(definition["normalizer"], "normalizers"), *later]
        )
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )
