"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}

_SYLLABLES = [consonant + vowel for consonant in "bdgkmnprvz" for vowel in "aeou"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "a",
    lang: str | None = "en",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(*id_and_text) for id_and_text in enumerate(texts)],
    )


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, blank and very long texts, duplicate rows and conflicting IDs."""
    rng = Random(0)
    duplicate_doc = make_document(5, generate_text(rng, 80))
    return [
        make_document(None, None, None, None),
        make_document(None, generate_text(rng, 70)),
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\r\n"),
        make_document(4, "\n".join(generate_text(rng, 60) for _ in range(400))),
        duplicate_doc,
        duplicate_doc,
        make_document(5, generate_text(rng, 90)),
        make_document(6, generate_text(rng, 60), None, None),
        make_document(-(2**63), "x" * 30_000),
        make_document(2**63 - 1, "Ünï 🌿 \0 İ \N{NO-BREAK SPACE}日本語"),
    ]


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_corpus_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_corpus_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def reference_token_ids(
    tokenizer_file: str, texts: Sequence[str | None]
) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = "score KEPT n_shingles n_tokens n_words n_hit spans row_key node count size label words start row host a.b"
    return docs.select("*", *(lit(name).alias(name) for name in names.split()))
