from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tablewright.llm.corpus import sample_labelled_docs, whole_text
from tablewright.llm.factorisation import FactorisationMachine, SparseFeatures
from tablewright.llm.quality_model import fit_quality_model, score_quality
from tests.llm.support import DOCUMENTS_SCHEMA, make_document, documents
from tests.support import collect_by_key, create_df, values

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def machine_and_matrix() -> tuple[FactorisationMachine, np.ndarray]:
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6, 9)) * (rng.random((6, 9)) < 0.5)
    matrix[2] = 0
    return (
        FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(3, 9))),
        matrix,
    )


def sparse(matrix: np.ndarray) -> SparseFeatures:
    return SparseFeatures(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


def test_linear_time_logits_match_explicit_pairwise_sum(machine_and_matrix):
    model, matrix = machine_and_matrix
    factors = model.factors.T
    interactions = [
        sum(
            factors[i] @ factors[j] * row[i] * row[j]
            for i, j in combinations(range(9), 2)
        )
        for row in matrix
    ]
    assert model.logits(sparse(matrix)) == pytest.approx(
        model.bias + matrix @ model.weights + interactions
    )


def test_logistic_loss_gradient_matches_finite_differences(machine_and_matrix):
    model, matrix = machine_and_matrix
    features = sparse(matrix)
    labels = np.arange(6) % 2

    def loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * model.logits(features)).mean()

    active_columns, _, gradients = model.gradient(features, labels)
    for parameters, gradient in zip([model.weights, *model.factors], gradients):
        for column, derivative in zip(active_columns, gradient):
            loss_before = loss()
            parameters[column] += 1e-7
            assert (loss() - loss_before) / 1e-7 == pytest.approx(derivative, abs=1e-4)


def test_model_learns_xor_interaction_between_word_and_metadata(spark):
    rng = Random(0)
    features = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(400)]
    rows = [
        make_document(doc_id, "aaa" if has_word else "bbb", "x" if has_host else None)
        for doc_id, (has_word, has_host) in enumerate(features)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    labels = {
        doc_id: has_word != has_host
        for doc_id, (has_word, has_host) in enumerate(features)
    }

    model = fit_quality_model(
        docs,
        create_df(
            spark,
            LABELS_SCHEMA,
            [(doc_id, int(labels[doc_id])) for doc_id in range(300)],
        ),
        ["source"],
    )

    scores = collect_by_key(score_quality(docs, model), "doc_id", "score")
    assert {doc_id: score >= 0.5 for doc_id, score in scores.items()} == labels


def test_scores_default_to_one_half_without_training_examples(spark):
    docs = documents(spark, ["some words", None])
    model = fit_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, [(0, None), (7, 1)]), ["n_chars"]
    )
    assert values(score_quality(docs, model), "score") == [0.5, 0.5]


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    docs = documents(spark, ["text"] * 50)
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(50)]
    )
    sampled_ids = values(
        sample_labelled_docs(docs, labels_df, "quality", 10, whole_text()), "doc_id"
    )
    resampled_df = sample_labelled_docs(
        docs.union(docs),
        labels_df.union(labels_df).repartition(5),
        "quality",
        10,
        whole_text(),
    )
    assert len(sampled_ids) == 10 and values(resampled_df, "doc_id") == sampled_ids
