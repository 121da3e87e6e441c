from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tablewright.llm import bucket_tiles, hyperminhash
from tablewright.llm.near_duplicates import Similarity, near_duplicate_groups
from tests.llm.support import documents, lower_ascii, generate_text, split_words
from tests.support import collect_by_key


def reference_duplicate_groups(
    texts: list[str | None], width: int
) -> dict[int, tuple[int, int]]:
    """Map each text's index to its shingle count and the smallest index in its connected component."""
    tokenized = [split_words(lower_ascii(text)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    }


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def sketch_overlapping_sets(
    n_shared: int, n_exclusive: int, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    sides = hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:]
    return tuple(hyperminhash.sketch(list(np.sort(side))) for side in sides)


def test_register_stores_leading_one_position_and_mantissa_of_bucket_min_hash():
    bucket, mantissa = 5, 0b1011001110
    min_hash = bucket << 57 | 1 << 53 | mantissa << 43 | 12345
    (registers,) = hyperminhash.sketch(
        [np.array([min_hash, min_hash + (1 << 55)], np.uint64)]
    )
    assert registers[bucket] == 4 << 10 | mantissa and np.count_nonzero(registers) == 1


@pytest.mark.parametrize("shared, own", [(8, 1), (80, 10), (1600, 200)])
def test_jaccard_estimate_at_threshold_is_unbiased_with_no_false_negatives(shared, own):
    left, right = sketch_overlapping_sets(shared, own, 2000)
    sizes = np.full(2000, shared + own), np.full(2000, shared + own)
    assert hyperminhash.estimate_jaccard(left, right, *sizes).mean() == pytest.approx(
        0.8, abs=0.005
    )
    assert hyperminhash.may_reach_threshold(0.8, left, right, *sizes).all()
    assert (hyperminhash.bands(left) == hyperminhash.bands(right)).any(axis=1).all()


def test_disjoint_sets_collide_at_expected_rate_and_rarely_share_bands():
    left, right = sketch_overlapping_sets(0, 400, 8000)
    mean_collisions = np.count_nonzero((left == right) & (left != 0)) / 8000
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(400, 400), rel=0.15
    )
    for sketches in ((left, right), sketch_overlapping_sets(0, 3, 300)):
        assert np.mean(np.equal(*map(hyperminhash.bands, sketches))) < 0.001


def test_parity_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    hashes = np.random.default_rng(0).integers(0, 2**64, (300, 290), np.uint64)
    sides = hashes[:, :250], hashes[:, 20:]
    left, right = (
        bucket_tiles.fold_bitmaps(list(map(bucket_tiles.parity_bitmap, side)), 16)
        for side in sides
    )
    hamming_distances = np.bitwise_count(left ^ right).sum(axis=0)
    assert hamming_distances.max() == 60 and hamming_distances.mean() > 55


def generate_templated_pages(rng: Random, n_pages: int, values: int) -> list[str]:
    """Generate 200-word pages from a template with ten placeholders, each drawn from ``range(values)``."""
    template = [
        f"w{position}" if position % 20 != 10 else "{}" for position in range(200)
    ]
    return [
        " ".join(template).format(*rng.choices(range(values), k=10))
        for _ in range(n_pages)
    ]


@pytest.mark.parametrize("width, texts_per_node", [(4, 8), (5, 0.5)])
def test_groups_match_all_pairs_reference(spark, monkeypatch, width, texts_per_node):
    monkeypatch.setattr(bucket_tiles, "MAX_TILE_SHINGLES", 3000)
    monkeypatch.setattr(bucket_tiles, "TEXTS_PER_NODE", texts_per_node)
    rng = Random(0)
    original, absent_original, shared_passage = (
        generate_text(rng, 100) for _ in range(3)
    )
    sliding_window_words = generate_text(rng, 400).split()
    texts = [
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        original,
        original.upper(),
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(120)]
    texts += [apply_random_edits(rng, absent_original, 3) for _ in range(60)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randrange(8, 90))}"
        for _ in range(100)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        " ".join(f"w{position}" for position in range(length))
        for length in (63, 83, 103, 130, 140)
    ]
    texts += generate_templated_pages(rng, 150, values=6)
    rng.shuffle(texts)

    groups_df = near_duplicate_groups(
        documents(spark, texts).repartition(3), Similarity(shingle_words=width)
    )

    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_duplicate_groups(texts, width)


def spy_on_row_counts(monkeypatch, func_name: str) -> list[int]:
    row_counts = []
    original = getattr(bucket_tiles, func_name)
    monkeypatch.setattr(
        bucket_tiles,
        func_name,
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    return row_counts


def test_templated_pages_send_few_rows_to_verification(spark, monkeypatch):
    row_counts = spy_on_row_counts(monkeypatch, "_verify")
    groups_df = near_duplicate_groups(
        documents(spark, generate_templated_pages(Random(0), 2000, 20)),
        Similarity(shingle_words=4),
    )
    n_duplicates = groups_df.filter("NOT kept").count()
    assert n_duplicates > 100 and sum(row_counts) < 6 * n_duplicates


def test_duplicates_near_duplicates_and_shared_passages_need_only_pivot_comparisons(
    spark, monkeypatch
):
    rng = Random(0)
    row_counts = spy_on_row_counts(monkeypatch, "_screen")
    original = generate_text(rng, 200)
    shared_passage = generate_text(rng, 100)
    texts = [original] * 700 + [
        apply_random_edits(rng, original, 1) for _ in range(700)
    ]
    texts += [f"{shared_passage} {generate_text(rng, 40)}" for _ in range(700)]

    assert near_duplicate_groups(documents(spark, texts)).filter("kept").count() == 701
    assert sum(row_counts) == 0


def test_rejects_threshold_unsupported_by_lsh_bands():
    with pytest.raises(ValueError, match="per cent"):
        Similarity(percent=50)
