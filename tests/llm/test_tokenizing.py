from __future__ import annotations

import json
from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm import tokenizing
from tablewright.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from tablewright.llm.tokenizing import TokenizerFile
from tests.llm.support import unpack_token_ids, reference_token_ids, generate_text

TEXT_FRAGMENTS = [
    *"    \n\n\t\r.,'!-aBzé1Σİ日🌿\0\x1c\x85",
    *(
        "\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{ZERO WIDTH SPACE}",
    ),
    *("'s", "'ll", "word", "The", "<|endoftext|>", "<|startoftext|>"),
]


def encode_texts(tokenizer: TokenizerFile, texts: list[str]) -> list[list[int]]:
    batches = pa.table({"text": texts}).to_batches(500)
    return [
        unpack_token_ids(ids)
        for batch in batches
        for ids in tokenizer.encode(batch["text"]).to_pylist()
    ]


def generate_random_texts(count: int) -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 50_000)
    tokenizer = TokenizerFile.load(name)
    texts = [*generate_random_texts(20_000), generate_text(Random(1), 3000)]
    assert tokenizing._is_word_bounded(json.loads(tokenizer.definition))
    assert encode_texts(tokenizer, texts) == reference_token_ids(name, texts)
    assert encode_texts(tokenizer, ["", ""]) == [[], []] and encode_texts(
        tokenizer, ["a"]
    ) == reference_token_ids(name, ["a"])


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    original = TokenizerFile.load(STORAGE_TOKENIZER)
    normalizer_override = {
        "normalizer": {"type": "Replace", "pattern": {"String": "a b"}, "content": "c"}
    }
    modified = replace(
        original,
        definition=json.dumps(json.loads(original.definition) | normalizer_override),
    )
    assert encode_texts(modified, ["a a b b"]) == [
        Tokenizer.from_str(modified.definition).encode("a a b b").ids
    ]
    assert modified.version != original.version
