from __future__ import annotations

from collections import Counter
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm import hard_negatives
from tablewright.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tablewright.llm.multi_index import (
    HIGHEST,
    LOWEST,
    MultiIndex,
    Points,
    fit_codebooks,
    multi_sequence,
)
from tests.support import collect_multiset, create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_hard_negatives(rows: list[tuple], anchor_stride: int) -> Counter:
    points = {
        vec_id: (label, [floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and isfinite(x) for x in vector)
    }
    triplets = Counter()
    for anchor in (vec_id for vec_id in points if vec_id % anchor_stride == 0):
        label, anchor_vector = points[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (_, vector) in points.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negative_ids = [vec_id for vec_id in ranked_ids if points[vec_id][0] != label]
        for positive in [vec_id for vec_id in ranked_ids if points[vec_id][0] == label][
            :5
        ]:
            eligible_ids = [
                vec_id
                for vec_id in negative_ids
                if 80 * scores[positive]
                <= 100 * scores[vec_id]
                <= 100 * scores[positive]
            ]
            for rank, negative in enumerate(eligible_ids[:5], 1):
                triplets[
                    anchor, positive, rank, negative, scores[positive], scores[negative]
                ] += 1
    return triplets


def clustered(n_vectors: int, dim: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, dim))
    vectors = centroids[rng.integers(12, size=n_vectors)] + spread * rng.normal(
        size=(n_vectors, dim)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_hard_negatives(spark, rows: list[tuple], anchor_stride: int) -> Counter:
    conflicting_columns = {
        name: lit(name)
        for name in ("id", "row", "vector", "score", "tile", "rank", "is_anchor", "a.b")
    }
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        conflicting_columns
    )
    return collect_multiset(
        mine_hard_negatives(
            embeddings.repartition(3), col("vec_id") % anchor_stride == 0
        )
    )


def test_multi_sequence_yields_each_cell_once_in_descending_bound_order():
    first = np.array([3.0, 9, 9, -1])
    second = np.array([0.5, 7, 2])
    bounds, cells = zip(*multi_sequence(first, second))
    assert sorted(cells) == list(range(12)) and list(bounds) == sorted(
        bounds, reverse=True
    )
    assert list(bounds) == np.add.outer(first, second).ravel()[list(cells)].tolist()


@pytest.mark.parametrize("spread, most_scored", [(0.1, 0.25), (5, 1)])
def test_search_is_exact_and_stops_early_on_clustered_vectors(spread, most_scored):
    vectors = np.floor(256 * clustered(5000, 16, spread))
    points = Points(np.arange(5000), np.arange(5000) % 3, vectors)
    index = MultiIndex(points, fit_codebooks(vectors[:1000], 32))
    min_scores, max_scores = (
        np.tile(limits, (40, 1))
        for limits in ([LOWEST, 60_000, 1], [HIGHEST, 64_500, 0])
    )

    hits = index.search(
        points.take(slice(40)), min_scores, max_scores, 5, same_label=False
    )

    for window, (low, high) in enumerate(zip(min_scores.flat, max_scores.flat)):
        scores = vectors @ vectors[window // 3]
        eligible_ids = np.flatnonzero(
            (points.labels != window // 3 % 3) & (scores >= low) & (scores <= high)
        )
        assert (
            hits.ids[hits.windows == window].tolist()
            == sorted(eligible_ids, key=lambda vec_id: -scores[vec_id])[:5]
        )
    assert index.scored <= most_scored * 40 * 5000


def test_searches_all_rows_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 1000)
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 250)
    vectors = clustered(1500, 7, 0.5)
    vectors[::3] = vectors[0]
    rows = [(i - 500, vector, i % 4) for i, vector in enumerate(vectors.tolist())]
    expected = reference_hard_negatives(rows, 25)
    assert len(expected) > 1000 and collect_hard_negatives(spark, rows, 25) == expected


def test_edge_case_rows_match_reference(spark):
    rows = [
        (vec_id, [vec_id % 5 - 2, vec_id % 3 - 1.5, 0.25], vec_id % 2)
        for vec_id in range(30)
    ]
    rows += [
        (30, None, 0),
        (31, [1, 1, 1], None),
        (None, [1, 1, 1], 0),
        (32, [9, None, 9], 1),
        (33, [nan, 9, 9], 0),
    ]
    rows += [
        (34, [9, -inf, 9], 1),
        (35, [], 0),
        (36, [0, 0, 0], 1),
        (37, [2], 1),
        (38, [1, 1, 1, 1], 7),
        *rows[:5],
    ]
    rows += [
        (40, [1, 0, 0], 8),
        (41, [-1, 0, 0], 8),
        (2**63 - 1, [0, 0, 0], 0),
        (-(2**63), [0, 0, 0], 0),
    ]
    assert collect_hard_negatives(spark, rows, 1) == reference_hard_negatives(rows, 1)


def test_scores_stay_exact_beyond_double_precision(spark):
    rows = [(vec_id, [2.0**22, vec_id % 7 / 256], vec_id % 2) for vec_id in range(20)]
    assert collect_hard_negatives(spark, rows, 1) == reference_hard_negatives(rows, 1)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, None, None)]]
)
def test_returns_empty_result_without_anchors(spark, rows):
    assert not collect_hard_negatives(spark, rows, 100)


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="min_percent"):
        MiningConfig(min_percent=120)
