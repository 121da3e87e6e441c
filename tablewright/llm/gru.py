"""A gated recurrent unit (GRU) network over token ids, with a softmax factored by frequency class.

Token sequences are processed as a batch, one per lane (batch slot). Within the recurrence, arrays have shape
(step, unit, lane), so each operation is vectorised across all lanes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt, prod
from typing import NamedTuple

import numpy as np

# End-of-document token id. As an input, it starts the next document and resets the hidden state.
END = 0

MAX_LANES = 512
MIN_LANE_TOKENS = 1024
SCORED_TOKENS_PER_WINDOW = 16_384

# Adam's decay rates (beta1, beta2), and the maximum norm for gradient clipping.
MOMENTUM, SQUARES_DECAY = 0.9, 0.99
MAX_GRADIENT = 1.0


class Layers(NamedTuple):
    """Per-layer views into a flat vector of weights or gradients. Gates are ordered reset, update, new."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray


class TrainingState(NamedTuple):
    """The trained `weights`, Adam's second-moment estimate (`squares`) and the number of `tokens` trained on."""

    weights: np.ndarray
    squares: np.ndarray
    tokens: int


class _ForwardCache(NamedTuple):
    """Per-step activations cached for the backward pass."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """A GRU language model. Softmax class c covers the ids in [`class_bounds[c]`, `class_bounds[c + 1]`)."""

    units: int
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(cls, counts: Sequence[float], units: int) -> Network:
        """Initialise a network to the unigram distribution of `counts`, which should be positive and mostly descending.

        Classes are balanced by their sum of square-root frequencies, which keeps both softmaxes small.
        """
        counts = np.asarray(counts, np.float64)
        mass = np.cumsum(np.sqrt(counts))
        split_points = np.searchsorted(
            mass, np.linspace(0, mass[-1], isqrt(len(counts) // 2) + 1)[1:-1]
        )
        bounds = np.unique([0, *split_points, len(counts)])
        size = sum(map(prod, _layer_shapes(units, bounds)))
        network = cls(
            units,
            bounds,
            np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32),
        )
        layers = network.layers(network.weights)
        class_counts = np.add.reduceat(counts, bounds[:-1])
        layers.class_bias[:, 0] = np.log(class_counts / counts.sum())
        layers.word_bias[:, 0] = np.log(
            counts / np.repeat(class_counts, np.diff(bounds))
        )
        layers.classes[:] = layers.words[:] = 0
        # Spread the update gate biases so that initial timescales range from one token to a few dozen.
        layers.gate_bias[units : 2 * units, 0] = np.linspace(-2, 3, units)
        return network

    def layers(self, vector: np.ndarray) -> Layers:
        shapes = _layer_shapes(self.units, self.class_bounds)
        parts = np.split(vector, np.cumsum([prod(shape) for shape in shapes])[:-1])
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def trained(
        self,
        streams: Iterable[np.ndarray],
        window: int,
        lr: float,
        avg_sq_grad: np.ndarray | None,
    ) -> TrainingState:
        """Run one epoch of Adam over streams of whole documents, resuming from the second moment `avg_sq_grad`.

        Uses truncated backpropagation through time: the hidden state carries across windows, but gradients do not.
        """
        model = Network(self.units, self.class_bounds, self.weights.copy())
        avg_grad = np.zeros_like(self.weights)
        beta2_power = float(avg_sq_grad is None)
        avg_sq_grad = (
            np.zeros_like(self.weights) if avg_sq_grad is None else avg_sq_grad.copy()
        )
        n_updates = n_tokens = 0
        for stream in streams:
            n_lanes = min(max(len(stream) // MIN_LANE_TOKENS, 1), MAX_LANES)
            inputs = _pad_and_stack(np.array_split(np.roll(stream, 1), n_lanes), END)
            targets = _pad_and_stack(np.array_split(stream, n_lanes), -1)
            state = np.zeros((self.units, n_lanes), self.weights.dtype)
            for start in range(0, len(inputs), window):
                steps = slice(start, start + window)
                grads, state = model.gradient(inputs[steps], targets[steps], state)
                grads *= MAX_GRADIENT / max(float(np.linalg.norm(grads)), MAX_GRADIENT)
                n_updates += 1
                avg_grad += (1 - MOMENTUM) * (grads - avg_grad)
                avg_sq_grad += (1 - SQUARES_DECAY) * (grads * grads - avg_sq_grad)
                beta2_power *= SQUARES_DECAY
                step_size = lr * (1 - beta2_power) ** 0.5 / (1 - MOMENTUM**n_updates)
                model.weights[:] -= step_size * avg_grad / (np.sqrt(avg_sq_grad) + 1e-5)
            n_tokens += len(stream)
        return TrainingState(
            model.weights, avg_sq_grad / (1 - beta2_power or 1), n_tokens
        )

    def log_likelihoods(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Return the natural log probability of each document, given as token ids ending with `END`.

        Each document stays in one lane, and its hidden state carries across windows from its first token to its last.
        """
        lanes = _balance_lanes([len(document) for document in documents])
        targets = _pad_and_stack(
            [np.concatenate([documents[i] for i in lane]) for lane in lanes], -1
        )
        doc_indices = _pad_and_stack(
            [np.repeat(lane, [len(documents[i]) for i in lane]) for lane in lanes], 0
        )
        inputs = np.maximum(np.roll(targets, 1, axis=0), END)
        layers = self.layers(self.weights)
        totals = np.zeros(len(documents))
        state = np.zeros((self.units, len(lanes)), self.weights.dtype)
        window = max(SCORED_TOKENS_PER_WINDOW // len(lanes), 1)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            states = self._advance(layers, inputs[steps], state).after
            indices, outputs, ids = _sort_by_target(states, targets[steps])
            totals += np.bincount(
                doc_indices[steps].ravel()[indices],
                self._predict(layers, outputs, ids),
                len(documents),
            )
            state = states[-1]
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's mean loss and the final hidden state. A target of -1 is padding."""
        layers = self.layers(self.weights)
        flat_grads = np.zeros_like(self.weights)
        grads = self.layers(flat_grads)
        cache = self._advance(layers, inputs, state)
        indices, outputs, ids = _sort_by_target(cache.after, targets)
        d_outputs = np.zeros_like(outputs)
        self._predict(layers, outputs, ids, grads, d_outputs)
        d_states = np.zeros((inputs.size, self.units), flat_grads.dtype)
        d_states[indices] = d_outputs
        self._retrace(
            layers,
            grads,
            cache,
            inputs,
            d_states.reshape(*inputs.shape, -1).transpose(0, 2, 1),
        )
        return flat_grads / len(ids), cache.after[-1]

    def _advance(
        self, layers: Layers, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        units = self.units
        embedded = layers.embedding.take(inputs, axis=0)
        gates = layers.from_input @ embedded.transpose(0, 2, 1)
        gates += layers.gate_bias
        carry_mask = (inputs != END).astype(gates.dtype)
        prev_states, states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        state_projs = np.empty_like(gates)
        for step, (gate, state_proj) in enumerate(zip(gates, state_projs)):
            prev_state = np.multiply(state, carry_mask[step], out=prev_states[step])
            np.matmul(layers.from_state, prev_state, out=state_proj)
            reset_update = gate[: 2 * units]
            new = gate[2 * units :]
            reset_update += state_proj[: 2 * units]
            _sigmoid_in_place(reset_update)
            new += reset_update[:units] * state_proj[2 * units :]
            np.tanh(new, out=new)
            state = np.add(
                new, reset_update[units:] * (prev_state - new), out=states[step]
            )
        return _ForwardCache(
            embedded, carry_mask, prev_states, state_projs, gates, states
        )

    def _retrace(
        self,
        layers: Layers,
        grads: Layers,
        cache: _ForwardCache,
        inputs: np.ndarray,
        d_states: np.ndarray,
    ) -> None:
        """Backpropagate the per-step hidden state gradients `d_states` through the window, writing to `grads`."""
        units = self.units
        d_gates = np.empty_like(cache.gates)
        d_state_projs = np.empty_like(cache.gates)
        d_next = np.zeros_like(cache.after[0])
        for step in reversed(range(len(inputs))):
            reset, update, new = cache.gates[step].reshape(3, units, -1)
            d_reset, d_update, d_new = d_gates[step].reshape(3, units, -1)
            d_total = d_next + d_states[step]
            d_prev_state = d_total * update
            d_candidate = d_total - d_prev_state
            np.multiply(d_candidate, 1 - new * new, out=d_new)
            np.multiply(d_candidate, cache.after[step] - new, out=d_update)
            d_new_proj = np.multiply(d_new, reset, out=d_state_projs[step, 2 * units :])
            np.multiply(
                d_new_proj * (1 - reset), cache.recalled[step, 2 * units :], out=d_reset
            )
            d_state_projs[step, : 2 * units] = d_gates[step, : 2 * units]
            d_next = (
                layers.from_state.T @ d_state_projs[step] + d_prev_state
            ) * cache.carried[step]
        grads.from_state[:] = (d_state_projs @ cache.before.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.from_input[:] = (d_gates @ cache.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        ids = inputs.ravel().astype(np.intp)
        d_embedded = layers.from_input.T @ d_gates
        for unit in range(units):
            grads.embedding[:, unit] = np.bincount(
                ids, d_embedded[:, unit].ravel(), len(grads.embedding)
            )

    def _predict(
        self,
        layers: Layers,
        outputs: np.ndarray,
        ids: np.ndarray,
        grads: Layers | None = None,
        d_outputs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return log P(class) + log P(id | class) for ascending `ids`. Fills `grads` and `d_outputs` if given."""
        offsets = np.searchsorted(ids, self.class_bounds)
        classes = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        grad_buffers = grads and (grads.classes, grads.class_bias, d_outputs)
        log_probs = _log_softmax(
            layers.classes, layers.class_bias, outputs, classes, grad_buffers
        )
        for (start_id, end_id), (start, end) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(offsets.tolist())
        ):
            if end > start and end_id > start_id + 1:
                id_range = slice(start_id, end_id)
                rows = slice(start, end)
                grad_buffers = grads and (
                    grads.words[id_range],
                    grads.word_bias[id_range],
                    d_outputs[rows],
                )
                log_probs[rows] += _log_softmax(
                    layers.words[id_range],
                    layers.word_bias[id_range],
                    outputs[rows],
                    ids[rows] - start_id,
                    grad_buffers,
                )
        return log_probs


def _layer_shapes(units: int, class_bounds: np.ndarray) -> list[tuple[int, int]]:
    vocab_size = int(class_bounds[-1])
    n_classes = len(class_bounds) - 1
    gate_size = 3 * units
    recurrent_shapes = [
        (vocab_size, units),
        (gate_size, units),
        (gate_size, units),
        (gate_size, 1),
    ]
    return [
        *recurrent_shapes,
        (n_classes, units),
        (n_classes, 1),
        (vocab_size, units),
        (vocab_size, 1),
    ]


def _log_softmax(
    weights: np.ndarray,
    bias: np.ndarray,
    outputs: np.ndarray,
    targets: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return each target's log probability. Accumulates weight, bias and output gradients into `grads` if given."""
    target_indices = targets * len(targets) + np.arange(len(targets))
    scores = weights @ outputs.T
    scores += bias
    scores -= scores.max(axis=0)
    target_logits = scores.take(target_indices)
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if grads:
        d_weights, d_bias, d_outputs = grads
        scores *= 1 / sum_exp
        scores.ravel()[target_indices] -= 1
        d_weights += scores @ outputs
        d_bias += scores.sum(axis=1, keepdims=True)
        d_outputs += scores.T @ weights
    return target_logits - np.log(sum_exp)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _sort_by_target(
    states: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a window's flat indices, states and targets without padding, sorted so that each class is contiguous."""
    indices = np.argsort(targets, axis=None)[np.count_nonzero(targets < 0) :]
    flat_states = states.transpose(0, 2, 1).reshape(targets.size, -1)
    return (
        indices,
        flat_states.take(indices, axis=0),
        targets.take(indices).astype(np.intp),
    )


def _pad_and_stack(lanes: Sequence[np.ndarray], padding: int) -> np.ndarray:
    padded = np.full((len(lanes), max(map(len, lanes))), padding, np.int32)
    for row, lane in zip(padded, lanes):
        row[: len(lane)] = lane
    return np.ascontiguousarray(padded.T)


def _balance_lanes(lengths: Sequence[int]) -> list[list[int]]:
    """Balance lane lengths by greedily assigning each document, longest first, to the shortest lane."""
    lanes = [
        (0, lane_index, [])
        for lane_index in range(min(sum(lengths) // max(lengths), MAX_LANES))
    ]
    for doc_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, lane_index, doc_indices = lanes[0]
        doc_indices.append(doc_index)
        heapq.heapreplace(lanes, (length + lengths[doc_index], lane_index, doc_indices))
    return [doc_indices for _, _, doc_indices in lanes]
