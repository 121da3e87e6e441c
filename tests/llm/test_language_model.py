from __future__ import annotations

from collections import Counter
from dataclasses import replace
from math import log10
from random import Random

import numpy as np
import pytest

from tablewright.llm import gru, sharded_training
from tablewright.llm.gru import END, Network
from tablewright.llm.language_model import (
    FIRST_WORD,
    RARE,
    score_likelihood,
    train_language_model,
)
from tests.llm.support import documents, lower_ascii, generate_text, split_words
from tests.support import collect_by_key

VOCAB_SIZE = 40


@pytest.fixture(scope="module")
def network() -> Network:
    untrained = Network.from_counts(1000 / np.arange(1, VOCAB_SIZE + 1), units=3)
    return replace(
        untrained, weights=np.random.default_rng(0).normal(size=len(untrained.weights))
    )


def reference_token_distributions(network: Network, ids: list[int]) -> list[np.ndarray]:
    """Compute each token's distribution given the preceding tokens, using the standard GRU equations."""

    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    layers = network.layers(network.weights.astype(float))
    state = np.zeros(network.units)
    distributions = []
    for prev_token in [END, *ids[:-1]]:
        input_proj = np.split(
            layers.from_input @ layers.embedding[prev_token] + layers.gate_bias[:, 0], 3
        )
        state_proj = np.split(layers.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_probs = softmax(layers.classes @ state + layers.class_bias[:, 0])
        word_logits = np.split(
            layers.words @ state + layers.word_bias[:, 0], network.class_bounds[1:-1]
        )
        distributions.append(
            np.concatenate(
                [
                    prob * softmax(logits)
                    for prob, logits in zip(class_probs, word_logits)
                ]
            )
        )
    return distributions


def log_likelihood(network: Network, ids: list[int]) -> float:
    return sum(
        np.log(probs[token])
        for probs, token in zip(reference_token_distributions(network, ids), ids)
    )


@pytest.mark.parametrize("tokens_per_window", [1, 10, 10_000])
def test_log_likelihoods_match_reference_for_any_window_size(
    network, monkeypatch, tokens_per_window
):
    monkeypatch.setattr(gru, "SCORED_TOKENS_PER_WINDOW", tokens_per_window)
    rng = Random(0)
    sequences = [
        [*rng.choices(range(1, VOCAB_SIZE), k=length), END]
        for length in (0, 1, 50, 7, 30, 0, 44, 20)
    ]
    expected = [log_likelihood(network, ids) for ids in sequences]
    assert network.log_likelihoods(list(map(np.array, sequences))) == pytest.approx(
        expected
    )
    assert len(network.class_bounds) > 3 and reference_token_distributions(
        network, sequences[2]
    )[-1].sum() == pytest.approx(1)


def test_backpropagation_gradient_matches_finite_differences(network):
    sequences = [[5, 39, 5, END], [1, END], [20, 2, 9, END]]
    targets = np.array([sequences[0] + sequences[1], sequences[2] + [-1, -1]]).T
    gradient, _ = network.gradient(
        np.maximum(np.roll(targets, 1, axis=0), END), targets, np.ones((3, 2))
    )

    def loss(weights: np.ndarray) -> float:
        return (
            -sum(
                log_likelihood(replace(network, weights=weights), ids)
                for ids in sequences
            )
            / 10
        )

    steps = 1e-6 * np.eye(len(gradient))
    numerical_gradient = (
        np.array([loss(network.weights + step) for step in steps])
        - loss(network.weights)
    ) / 1e-6
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("max_shipped_words", [0, 10_000])
def test_scores_match_reference_for_both_count_lookup_strategies(
    spark, max_shipped_words
):
    rng = Random(0)
    train_texts = [None, "", *(generate_text(rng, 60) for _ in range(30))]
    eval_texts = [None, "Ba  ba\tUnseen É", *train_texts[2:4], generate_text(rng, 80)]
    docs = documents(spark, train_texts).repartition(3)
    model = train_language_model(
        docs, vocabulary=20, shares=2, max_shipped_words=max_shipped_words
    )

    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    vocab = dict(
        zip(model.frequent["token"].to_pylist(), range(FIRST_WORD, FIRST_WORD + 20))
    ) | {None: END}
    rare_mass = (
        sum(count + 0.1 for token, count in counts.items() if token not in vocab) + 0.1
    )
    scored_df = score_likelihood(documents(spark, eval_texts), model)
    actual = collect_by_key(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    for doc_id, text in enumerate(eval_texts):
        tokens = [*split_words(lower_ascii(text)), None]
        base_score = sum(
            log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        score = log_likelihood(
            model.network, [vocab.get(token, RARE) for token in tokens]
        ) / np.log(10)
        score += sum(
            log10((counts[token] + 0.1) / rare_mass)
            for token in tokens
            if token not in vocab
        )
        expected = (
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            score,
        )
        assert actual[doc_id] == pytest.approx(expected, rel=1e-5)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = Random(0)

    def generate_consecutive_words() -> list[str]:
        start = rng.randrange(30)
        return [f"w{(start + offset) % 30}" for offset in range(50)]

    model = train_language_model(
        documents(
            spark, [" ".join(generate_consecutive_words()) for _ in range(400)]
        ).repartition(2)
    )
    held_out_df = documents(
        spark,
        [
            " ".join(generate_consecutive_words()),
            " ".join(rng.sample(generate_consecutive_words(), 50)),
        ],
    )
    scores = collect_by_key(
        score_likelihood(held_out_df, model), "doc_id", "score", "base_score"
    )
    assert scores[0][0] > scores[0][1] / 3 and scores[1][0] < scores[1][1]


def test_training_uses_each_token_once_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    rng = Random(0)
    training_states = []
    original_train = sharded_training._train_and_average
    monkeypatch.setattr(sharded_training, "SHARD_TOKENS", 2000)
    monkeypatch.setattr(
        sharded_training,
        "_train_and_average",
        lambda *args: record_state(original_train(*args)),
    )

    def record_state(state: gru.TrainingState) -> gru.TrainingState:
        training_states.append(state)
        return state

    docs = documents(
        spark,
        [generate_text(rng, rng.randrange(100)) for _ in range(300)] + ["a copy"] * 100,
    )
    single_partition_model, multi_partition_model = (
        train_language_model(docs.repartition(n), shares=2) for n in (1, 16)
    )

    assert (
        single_partition_model.network.weights == multi_partition_model.network.weights
    ).all()
    assert (
        sum(state.tokens for state in training_states)
        == 2 * single_partition_model.n_tokens
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scored_df = score_likelihood(
        documents(spark, ["a b"]), train_language_model(documents(spark, []), shares=1)
    )
    assert collect_by_key(scored_df, "n_tokens", "n_known", "base_score", "score") == {
        3: pytest.approx((0, 0, 3 * log10(0.5)))
    }
