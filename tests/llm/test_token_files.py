from __future__ import annotations

import io
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablewright.llm.dac import DacReader, write_codes
from tablewright.llm.queries import STORAGE_TOKENIZER
from tablewright.llm.task_files import create_file
from tablewright.llm.token_files import TokenFiles
from tablewright.llm.tokenizing import TokenizerFile
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, create_df, records

SKEWED_TOKEN_IDS = np.random.default_rng(0).zipf(1.2, 200_000) % 50_000


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size: int) -> bytes:
        self.bytes_read += size
        return super().read(size)


def written(ids: np.ndarray) -> CountingFile:
    buffer = io.BytesIO()
    write_codes(buffer, ids.astype("<u4"), {})
    return CountingFile(buffer.getvalue())


@pytest.mark.parametrize(
    "ids",
    [
        np.array([7]),
        np.zeros(513),
        np.arange(70_001),
        SKEWED_TOKEN_IDS,
        SKEWED_TOKEN_IDS[:512],
        SKEWED_TOKEN_IDS[:1025],
    ],
    ids=len,
)
def test_ids_round_trip_through_bulk_read_and_random_access(ids):
    reader = DacReader(written(ids))
    positions = [
        *range(min(len(ids), 1100)),
        *Random(0).choices(range(len(ids)), k=1000),
        len(ids) - 1,
    ]
    assert reader.read_all().tolist() == ids.tolist()
    assert [reader[position] for position in positions] == ids[positions].tolist()
    with pytest.raises(IndexError):
        reader[len(ids)]


def test_skewed_ids_are_compressed_and_point_lookup_reads_few_bytes():
    file = written(SKEWED_TOKEN_IDS)
    reader = DacReader(file)
    file.bytes_read = 0
    assert reader[int(SKEWED_TOKEN_IDS.argmax())] == SKEWED_TOKEN_IDS.max()
    assert file.bytes_read < 600 and len(file.getvalue()) < 1.8 * len(SKEWED_TOKEN_IDS)


def test_rejects_truncated_or_non_dac_file():
    with pytest.raises(ValueError, match="ends within"):
        DacReader(io.BytesIO(written(SKEWED_TOKEN_IDS).getvalue()[:-1])).read_all()
    with pytest.raises(ValueError, match="not a file"):
        DacReader(io.BytesIO(b"PAR1"))


def test_failed_task_leaves_no_visible_file_and_retry_overwrites_output(tmp_path):
    with pytest.raises(OSError), create_file(f"file:{tmp_path}/shard") as file:
        file.write(b"half")
        raise OSError("lost for the test")
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with create_file(f"file:{tmp_path}/shard") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!_]*")] == [b"whole"]


def test_edge_case_corpus_is_stored_contiguously_in_doc_id_order(spark, tmp_path):
    rng = Random(0)
    rows = make_edge_case_documents() + [
        make_document(doc_id, generate_text(rng, 40))
        for doc_id in rng.sample(range(10, 9999), 200)
    ]
    docs = (
        create_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(4)
        .withColumns({"tie": lit("x"), "task": lit("y")})
    )
    TokenFiles.write(
        docs,
        TokenizerFile.load(STORAGE_TOKENIZER),
        str(tmp_path / "ids"),
        shard_ids=3000,
    )
    token_files = TokenFiles(
        spark, str((tmp_path / "ids").rename(tmp_path / "moved ids"))
    )

    stored_rows, token_stream = (
        sorted(records(token_files.documents()), key=lambda row: row["start"]),
        [],
    )
    for row in stored_rows:
        assert (row["start"], row["n_tokens"]) == (
            len(token_stream),
            len(unpack_token_ids(row["ids"])),
        )
        token_stream += unpack_token_ids(row["ids"])
    expected_ids = reference_token_ids(STORAGE_TOKENIZER, [row["text"] for row in rows])
    expected = Counter((row["doc_id"], *ids, 0) for row, ids in zip(rows, expected_ids))
    assert (
        Counter((row["doc_id"], *unpack_token_ids(row["ids"])) for row in stored_rows)
        == expected
    )
    assert [row["doc_id"] for row in stored_rows] == [
        None,
        None,
        *sorted(row["doc_id"] for row in rows[2:]),
    ]
    assert token_files.shards.count() > 5

    valid_positions = [
        0,
        len(token_stream) - 1,
        *rng.sample(range(len(token_stream)), 300),
    ]
    positions_df = create_df(
        spark,
        "position long",
        [
            (position,)
            for position in [*valid_positions, 0, -1, len(token_stream), None]
        ],
    )
    assert collect_by_key(token_files.ids_at(positions_df), "position", "token_id") == {
        position: token_stream[position] for position in valid_positions
    }
