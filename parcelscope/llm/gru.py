"""A bidirectional GRU for per-byte text classification (Cho et al., 2014).

Arrays have shape (position, direction, feature, window), so one step advances both directions of
a thousand windows with a few contiguous operations. Gates use the hard sigmoid, at a tenth of the
logistic sigmoid's cost. The first embedding channel is initialised to a constant as the bias input.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token used after the end of a text. It leaves the hidden state unchanged.
PADDING = 256

_EMBEDDING = 8


class Weights(NamedTuple):
    """Model parameters. The embedding is shared; all other weights are per direction."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray


class _Step(NamedTuple):
    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(
    num_labels: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights with gate biases of 0.5."""
    embedding = rng.normal(0, 0.3, (PADDING + 1, _EMBEDDING))
    embedding[:, 0] = 1
    w_input = rng.normal(0, 0.5, (2, 3 * hidden_size, _EMBEDDING))
    w_hidden = rng.normal(0, 0.5 / hidden_size**0.5, (2, 3 * hidden_size, hidden_size))
    w_input[:, : 2 * hidden_size] *= 0.2
    w_hidden[:, : 2 * hidden_size] *= 0.2
    w_input[:, :, 0] = np.repeat([0.5, 0.5, 0], hidden_size)
    w_output = rng.normal(0, 0.3, (2, num_labels, hidden_size))
    return Weights(
        *[w.astype(np.float32) for w in (embedding, w_input, w_hidden, w_output)]
    )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _forward_steps(weights: Weights, tokens: np.ndarray) -> Iterator[_Step]:
    hidden_size = weights.from_state.shape[2]
    state = np.zeros((2, hidden_size, tokens.shape[1]), weights.embedding.dtype)
    for step_tokens in _stack_bidirectional(tokens):
        inputs = weights.embedding.take(step_tokens, axis=0).mT
        x_proj = weights.from_input @ inputs
        h_proj = weights.from_state @ state
        gates = x_proj[:, : 2 * hidden_size]
        candidate = x_proj[:, 2 * hidden_size :]
        gates += h_proj[:, : 2 * hidden_size]
        gates.clip(0, 1, out=gates)
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        h_proj = h_proj[:, 2 * hidden_size :]
        update *= (step_tokens != PADDING)[:, None].astype(state.dtype)
        candidate += reset * h_proj
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= update
        next_state += state
        yield _Step(inputs, state, gates, h_proj, candidate, next_state)
        state = next_state


def _compute_probabilities(
    weights: Weights, tokens: np.ndarray, steps: Iterable[_Step]
) -> np.ndarray:
    seq_len, num_windows = tokens.shape
    scores = np.zeros(
        (seq_len, weights.to_label.shape[1], num_windows), weights.to_label.dtype
    )
    for position, step in enumerate(steps):
        forward, backward = weights.to_label @ step.state
        scores[position] += forward
        scores[seq_len - 1 - position] += backward
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probabilities(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return (position, label, window) probabilities for `tokens` of shape (position, window)."""
    return _compute_probabilities(weights, tokens, _forward_steps(weights, tokens))


def loss_and_gradient(
    weights: Weights, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the cross-entropy of all positions against their window's label, and its gradient.

    Windows are weighted equally regardless of length. Uses backpropagation through time.
    """
    steps = list(_forward_steps(weights, tokens))
    d_scores = _compute_probabilities(weights, tokens, steps)
    windows = np.arange(len(labels))
    valid_mask = tokens != PADDING
    loss_weights = (valid_mask / valid_mask.sum(axis=0) / len(labels)).astype(
        d_scores.dtype
    )
    loss = -float((loss_weights * np.log(d_scores[:, labels, windows] + 1e-30)).sum())
    d_scores[:, labels, windows] -= 1
    d_scores = _stack_bidirectional(d_scores * loss_weights[:, None])

    hidden_size = weights.from_state.shape[2]
    grads = Weights(*map(np.zeros_like, weights))
    d_state, d_inputs = 0, []
    for step, d_score in zip(reversed(steps), d_scores[::-1]):
        update = step.gates[:, :hidden_size]
        reset = step.gates[:, hidden_size:]
        d_state = d_state + weights.to_label.mT @ d_score
        d_candidate = d_state * update * (1 - step.candidate**2)
        d_gates = np.hstack(
            [d_state * (step.candidate - step.before), d_candidate * step.recalled]
        )
        d_gates *= (step.gates > 0) & (step.gates < 1)
        d_x_proj = np.hstack([d_gates, d_candidate])
        d_h_proj = np.hstack([d_gates, d_candidate * reset])
        grads.to_label[...] += d_score @ step.state.mT
        grads.from_input[...] += d_x_proj @ step.inputs.mT
        grads.from_state[...] += d_h_proj @ step.before.mT
        d_inputs.append(d_x_proj.mT @ weights.from_input)
        d_state = d_state * (1 - update) + weights.from_state.mT @ d_h_proj
    np.add.at(grads.embedding, _stack_bidirectional(tokens), np.array(d_inputs[::-1]))
    return loss, grads


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.02,
) -> Weights:
    """Run `steps` Adam updates, one per (tokens, labels) batch, with linear learning rate decay."""
    weights = Weights(*map(np.copy, weights))
    first_moments, second_moments = [
        list(map(np.zeros_like, weights)) for _ in range(2)
    ]
    for step, batch in zip(range(1, steps + 1), batches):
        _, grads = loss_and_gradient(weights, *batch)
        norm = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights
