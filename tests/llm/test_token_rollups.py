from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright import Database
from tablewright.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from tablewright.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    compute_deltas,
)
from tablewright.llm.tokenizing import TokenizerFile
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document,
    reference_token_ids,
    make_edge_case_documents,
)
from tests.support import collect_multiset, create_df, values

TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens long, n_bytes long"
)


def reference_rollup(rows: list[dict], tokenizer_name: str) -> Counter:
    totals = defaultdict(int)
    version = TokenizerFile.load(tokenizer_name).version
    for row, ids in zip(
        rows, reference_token_ids(tokenizer_name, [row["text"] for row in rows])
    ):
        totals[row["source"], row["lang"], version] += np.array(
            [1, len(ids), len((row["text"] or "").encode())]
        )
    return Counter(
        (*group_key, *measures.tolist()) for group_key, measures in totals.items()
    )


def test_totals_match_full_recount_after_inserts_deletes_and_updates(spark, tmp_path):
    def make_token_counts(rows: list[dict], tokenizer_name: str = STORAGE_TOKENIZER):
        return count_tokens(
            create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1),
            TokenizerFile.load(tokenizer_name),
        )

    unchanged_rows = make_edge_case_documents()
    deleted_rows = [make_document(20, "the only one of its source", "b")]
    original_rows = [make_document(21, "a draft", "c")]
    updated_rows = [make_document(21, "Der längere Text", "d", "de")]
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().isEmpty()

    rollup.commit(
        "load",
        inserted(make_token_counts(unchanged_rows + deleted_rows + original_rows)),
    )
    rollup.commit(
        "edit",
        deleted(make_token_counts(deleted_rows)).union(
            compute_deltas(
                make_token_counts(original_rows), make_token_counts(updated_rows)
            )
        ),
    )
    rollup.commit(
        "second tokenizer", inserted(make_token_counts(updated_rows, PACKING_TOKENIZER))
    )

    expected = reference_rollup(
        unchanged_rows + updated_rows, STORAGE_TOKENIZER
    ) + reference_rollup(updated_rows, PACKING_TOKENIZER)
    assert collect_multiset(TokenRollup(spark, str(tmp_path)).totals()) == expected


def test_batch_commit_is_idempotent_after_crash_and_across_writers(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*args, **kwargs):
        raise OSError("stopped for the test")

    deltas = inserted(create_df(spark, TOKEN_COUNTS_SCHEMA, [("a", "en", "v1", 5, 9)]))
    first_writer = TokenRollup(spark, str(tmp_path))
    second_writer = TokenRollup(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Database, "publish", fail_publish)
        first_writer.commit("one", deltas)
    assert [
        first_writer.commit("one", deltas),
        second_writer.commit("one", deltas),
        second_writer.commit("two", deltas),
    ] == [1, 0, 1]
    assert first_writer.commit("nothing", deltas.limit(0)) and values(
        first_writer.totals(), "n_tokens"
    ) == [10]


def test_rejects_negative_totals_and_distinguishes_null_keys_from_subtotals(
    spark, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(
        "load",
        inserted(
            create_df(
                spark,
                TOKEN_COUNTS_SCHEMA,
                [("a", "en", "v1", 5, 9), (None, "en", "v1", 2, None)],
            )
        ),
    )
    with pytest.raises(ValueError, match="never counted"):
        rollup.commit(
            "delete",
            deleted(create_df(spark, TOKEN_COUNTS_SCHEMA, [("a", "en", "v1", 6, 9)])),
        )
    by_source = collect_multiset(
        rollup.subtotals().filter("all_langs"), "source", "all_sources", "n_tokens"
    )
    assert by_source == Counter([("a", False, 5), (None, False, 2), (None, True, 7)])
