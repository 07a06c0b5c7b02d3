"""A small bidirectional gated recurrent unit (GRU) network that classifies each byte in a window."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING_SYMBOL = 256
_UPDATE, _RESET, _CANDIDATE = range(3)


class Weights(NamedTuple):
    """GRU parameters. The first axis is the direction, and the gates are ordered update, reset, candidate.

    One time step with hidden state h and input symbol x computes

        z = sigmoid(inputs[update, x] + h @ recurrent[update])
        r = sigmoid(inputs[reset, x] + h @ recurrent[reset])
        n = tanh(inputs[candidate, x] + r * (h @ recurrent[candidate]))
        h = z * h + (1 - z) * n
    """

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label


def init_weights(n_labels: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. Padding saturates the update gate, so it keeps the state and has no gradient."""
    shapes = (
        (2, 3, PADDING_SYMBOL + 1, units),
        (2, 3, units, units),
        (2, n_labels, units),
        (n_labels,),
    )
    weights = Weights(
        *(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
    )
    weights.inputs[:, _UPDATE] += np.linspace(-1, 3, units)
    weights.inputs[:, _UPDATE, PADDING_SYMBOL] = 1000
    return weights


def predict_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (label, position, window) for `symbols` of shape (position, window)."""
    return _softmax(
        weights, [_forward_pass(weights, direction, symbols) for direction in (0, 1)]
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update `weights` in place with one Adam step per batch of symbols and window labels."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, ((symbols, labels), lr) in enumerate(
        zip(batches, learning_rates), start=1
    ):
        _, gradients = loss_and_gradients(weights, symbols, labels)
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= lr * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy over non-padding positions and its gradients by backpropagation through time."""
    caches = ([], [])
    states = [
        _forward_pass(weights, direction, symbols, caches[direction])
        for direction in (0, 1)
    ]
    errors = _softmax(weights, states)
    loss_weights = (
        (symbols != PADDING_SYMBOL) / np.count_nonzero(symbols != PADDING_SYMBOL)
    ).astype(errors.dtype)
    target_index = (labels, slice(None), np.arange(len(labels)))
    loss = -np.sum(np.log(errors[target_index] + 1e-30).T * loss_weights)
    errors[target_index] -= 1
    errors *= loss_weights
    direction_grads = [
        _backpropagate(
            weights,
            direction,
            symbols,
            caches[direction],
            np.tensordot(errors, output_weights, (0, 0)),
        )
        for direction, output_weights in enumerate(weights.output)
    ]
    grad_inputs, grad_recurrent = map(np.stack, zip(*direction_grads))
    grad_output = np.stack([np.tensordot(errors, state, 2) for state in states])
    return float(loss), Weights(
        grad_inputs, grad_recurrent, grad_output, errors.sum(axis=(1, 2))
    )


def _forward_pass(
    weights: Weights, direction: int, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return one direction's hidden states (position, window, unit), saving activations for backprop in `cache`."""
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    states = np.empty((*symbols.shape, recurrent.shape[-1]), dtype=inputs.dtype)
    state = np.zeros_like(states[0])
    for position in range(len(symbols))[:: -1 if direction else 1]:
        gates = inputs.take(symbols[position], axis=1)
        hidden_proj = state @ recurrent
        update, reset, candidate = gates
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        if cache is not None:
            cache.append((position, state, gates, hidden_proj[_CANDIDATE]))
        state = np.add(candidate, update * (state - candidate), out=states[position])
    return states


def _backpropagate(
    weights: Weights,
    direction: int,
    symbols: np.ndarray,
    cache: list,
    upstream_grad: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from the gradients of its hidden states."""
    recurrent = weights.recurrent[direction]
    grad_recurrent = np.zeros_like(recurrent)
    grad_gates = np.empty((3, *upstream_grad.shape), dtype=recurrent.dtype)
    grad_state = np.zeros_like(upstream_grad[0])
    for position, prev_state, (update, reset, candidate), hidden_proj in reversed(
        cache
    ):
        grad_state = grad_state + upstream_grad[position]
        grad_step = grad_gates[:, position]
        grad_step[_CANDIDATE] = grad_state * (1 - update) * (1 - candidate**2)
        grad_step[_UPDATE] = (
            grad_state * (prev_state - candidate) * update * (1 - update)
        )
        grad_step[_RESET] = grad_step[_CANDIDATE] * hidden_proj * reset * (1 - reset)
        grad_hidden_proj = grad_step.copy()
        grad_hidden_proj[_CANDIDATE] *= reset
        grad_recurrent += prev_state.T @ grad_hidden_proj
        grad_state = grad_state * update + (
            grad_hidden_proj @ recurrent.transpose(0, 2, 1)
        ).sum(axis=0)
    grad_inputs = np.zeros_like(weights.inputs[direction])
    for gate, unit in np.ndindex(3, recurrent.shape[-1]):
        grad_inputs[gate, :, unit] = np.bincount(
            symbols.ravel(), grad_gates[gate, ..., unit].ravel(), PADDING_SYMBOL + 1
        )
    return grad_inputs, grad_recurrent


def _softmax(weights: Weights, states: list[np.ndarray]) -> np.ndarray:
    forward, backward = (
        output @ state.reshape(-1, state.shape[-1]).T
        for output, state in zip(weights.output, states)
    )
    scores = forward + backward + weights.bias[:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, *states[0].shape[:2])
