"""A bidirectional gated recurrent unit (GRU) network that labels each byte of a window.

Direction is the first axis of every recurrent array, so both directions are computed in the same
calls. The batch of windows is the last axis, so each call operates on long contiguous rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256


class Network(NamedTuple):
    """GRU weights. Row order in `entry` and `recurrence` is update gate, reset gate, candidate."""

    embedding: np.ndarray  # (symbols, features)
    entry: (
        np.ndarray
    )  # Input weights: (directions, 3 * hidden, features + 1 for the bias)
    recurrence: np.ndarray  # Recurrent weights: (directions, 3 * hidden, hidden)
    readout: np.ndarray  # Output weights: (directions, classes, hidden)
    prior: np.ndarray  # Output bias: (classes, 1)


class _Step(NamedTuple):
    inputs: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def random_network(
    num_classes: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Network:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(
        init_weights(0.3, PADDING + 1, embedding_dim),
        init_weights(embedding_dim**-0.5, 2, 3 * hidden_size, embedding_dim + 1),
        init_weights(hidden_size**-0.5, 2, 3 * hidden_size, hidden_size),
        init_weights(hidden_size**-0.5, 2, num_classes, hidden_size),
        init_weights(0, num_classes, 1),
    )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _forward_pass(network: Network, windows: np.ndarray) -> Iterator[_Step]:
    """Process (position, window) symbols in both directions. Padding leaves the state unchanged."""
    hidden_size = network.recurrence.shape[2]
    embeddings = np.pad(network.embedding, [(0, 0), (0, 1)], constant_values=1)
    state = np.zeros((2, hidden_size, windows.shape[1]), embeddings.dtype)
    for symbols in _stack_bidirectional(windows):
        inputs = embeddings.take(symbols, axis=0)
        input_proj = network.entry @ inputs.mT
        hidden_proj = network.recurrence @ state

        gates = input_proj[:, : 2 * hidden_size]
        candidate = input_proj[:, 2 * hidden_size :]
        gates += hidden_proj[:, : 2 * hidden_size]
        # Compute sigmoid(2x) via tanh to avoid overflow.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        hidden_proj = hidden_proj[:, 2 * hidden_size :]
        update *= (symbols != PADDING).astype(embeddings.dtype)[:, None]
        candidate += reset * hidden_proj
        np.tanh(candidate, out=candidate)

        next_state = candidate - state
        next_state *= update
        next_state += state
        yield _Step(inputs, state, update, reset, hidden_proj, candidate, next_state)
        state = next_state


def _softmax(
    network: Network, windows: np.ndarray, steps: Iterator[_Step]
) -> np.ndarray:
    direction_logits = np.stack([network.readout @ step.after for step in steps])
    scores = direction_logits[:, 0] + direction_logits[::-1, 1]
    scores += network.prior
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def label_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by (position, class, window), with zeros for padding."""
    return _softmax(network, windows, _forward_pass(network, windows))


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    steps = list(_forward_pass(network, windows))
    valid_mask = windows != PADDING
    d_logits = _softmax(network, windows, iter(steps))
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= valid_mask.sum()

    grads = Network(*map(np.zeros_like, network))
    d_embedding, d_entry, d_recurrence, d_readout, d_prior = grads
    d_prior += d_logits.sum(axis=(0, 2))[:, None]
    d_state = np.zeros_like(steps[0].after)
    d_inputs = []
    for step, d_step_logits in zip(
        reversed(steps), _stack_bidirectional(d_logits)[::-1]
    ):
        d_readout += d_step_logits @ step.after.mT
        d_state += network.readout.mT @ d_step_logits
        d_candidate = d_state * step.update * (1 - step.candidate**2)
        d_update = (
            d_state
            * (step.candidate - step.before)
            * 2
            * step.update
            * (1 - step.update)
        )
        d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate(
            [d_update, d_reset, d_candidate * step.reset], axis=1
        )
        d_entry += d_input_proj @ step.inputs
        d_recurrence += d_hidden_proj @ step.before.mT
        d_inputs.append(d_input_proj.mT @ network.entry)
        d_state = d_state * (1 - step.update) + network.recurrence.mT @ d_hidden_proj

    symbols = _stack_bidirectional(windows)[::-1].ravel()
    for feature, grad in enumerate(np.reshape(d_inputs, (len(symbols), -1)).T[:-1]):
        d_embedding[:, feature] = np.bincount(symbols, grad, len(d_embedding))
    return grads


def train(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Train `network` in place using Adam with linear learning rate decay.

    Each call to `sample_batch` returns one batch of (windows, labels).
    """
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(network, *sample_batch())
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
