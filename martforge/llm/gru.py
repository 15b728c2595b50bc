"""A bidirectional GRU for per-byte classification, trained by backpropagation through time.

Sequences are batched as the columns of a byte matrix, so each time step is a few vectorized operations over
the batch. Sequences are padded with ``PAD``, which leaves the hidden state unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8.
PAD = 0xFF

_RESET, _UPDATE, _PROPOSAL = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_ADAM_DECAYS = (0.9, 0.99)


class Network(NamedTuple):
    """GRU weights, or their gradients."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        """Initialize a network with small random weights."""
        shapes = (
            (2, 3, 256, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, num_labels, hidden_size),
            (num_labels, 1),
        )
        network = cls(
            *(
                rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        # Give each unit a different initial timescale. The update gate for PAD is saturated, so it gets no gradient.
        network.inputs[:, _UPDATE] += np.linspace(-0.5, 1.5, hidden_size)
        network.inputs[:, _UPDATE, PAD] = 1e4
        return network


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def predict_label_probabilities(
    network: Network, sequences: np.ndarray, context: int = 0
) -> np.ndarray:
    """Return probabilities of shape (position, label, sequence) for bytes of shape (position, sequence).

    The first and last ``context`` positions are omitted: they only warm up the direction that starts there.
    """
    end = len(sequences) - context
    steps_by_direction = [
        islice(_run_direction(network, direction, sequences), context, end)
        for direction in (0, 1)
    ]
    return _compute_probabilities(network, sequences[context:end], steps_by_direction)


def compute_gradients(
    network: Network, sequences: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy loss over non-padding positions, given one label per position."""
    steps_by_direction = [
        list(_run_direction(network, direction, sequences)) for direction in (0, 1)
    ]
    logit_grads = _compute_probabilities(network, sequences, steps_by_direction)
    logit_grads -= labels[:, None] == np.arange(len(network.bias))[:, None]
    logit_grads *= ((sequences != PAD) / np.count_nonzero(sequences != PAD))[:, None]

    gradients = Network(*map(np.zeros_like, network))
    gradients.bias[:, 0] = logit_grads.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        prev_hidden, gates, hidden_projection, next_hidden = (
            np.stack(values, axis=-3)
            for values in zip(*steps_by_direction[direction], strict=True)
        )
        reset, update, candidate = gates
        # Partial derivatives of the new hidden state with respect to each gate's input and recurrent terms.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_projection * 2 * reset * (1 - reset)
        d_update = (prev_hidden - candidate) * 2 * update * (1 - update)
        d_input = np.stack([d_reset, d_update, d_candidate])
        d_recurrent = np.stack([d_reset, d_update, d_candidate * reset])

        hidden_grads = (
            logit_grads[order].transpose(0, 2, 1) @ network.outputs[direction]
        )
        recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1).copy()
        for t in range(len(sequences) - 1, 0, -1):
            grads_via_gates = (
                hidden_grads[t] * d_recurrent[:, t]
            ) @ recurrent_transposed
            hidden_grads[t - 1] += hidden_grads[t] * update[t] + grads_via_gates.sum(
                axis=0
            )

        hidden_size = hidden_grads.shape[-1]
        unique_bytes, byte_indices = np.unique(
            sequences[order].ravel(), return_inverse=True
        )
        one_hot = (byte_indices == np.arange(len(unique_bytes))[:, None]).astype(
            hidden_grads.dtype
        )
        gradients.inputs[direction][:, unique_bytes] = one_hot @ (
            d_input * hidden_grads
        ).reshape(3, -1, hidden_size)
        gradients.recurrent[direction] = prev_hidden.reshape(-1, hidden_size).T @ (
            d_recurrent * hidden_grads
        ).reshape(3, -1, hidden_size)
        gradients.outputs[direction] = (logit_grads[order] @ next_hidden).sum(axis=0)
    return gradients


def train(
    network: Network, batches: list[tuple[np.ndarray, np.ndarray]], learning_rate: float
) -> None:
    """Train in place with one Adam step per (sequences, labels) batch, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    beta1, beta2 = _ADAM_DECAYS
    for step, batch in enumerate(batches, start=1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network,
            compute_gradients(network, *batch),
            first_moments,
            second_moments,
            strict=True,
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)


def _run_direction(
    network: Network, direction: int, sequences: np.ndarray
) -> Iterator[_Step]:
    """Run the GRU in one direction. Gates use ``(1 + tanh) / 2``, a sigmoid that is fast to compute in place."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    hidden = np.zeros(
        (sequences.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for input_bytes in sequences[_DIRECTIONS[direction]]:
        gates = input_weights.take(input_bytes, axis=1, mode="clip")
        hidden_projection = hidden @ recurrent_weights
        sigmoid_gates = gates[:_PROPOSAL]
        candidate = gates[_PROPOSAL]
        sigmoid_gates += hidden_projection[:_PROPOSAL]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * hidden_projection[_PROPOSAL]
        np.tanh(candidate, out=candidate)
        next_hidden = hidden - candidate
        next_hidden *= gates[_UPDATE]
        next_hidden += candidate
        yield _Step(hidden, gates, hidden_projection[_PROPOSAL], next_hidden)
        hidden = next_hidden


def _compute_probabilities(
    network: Network, sequences: np.ndarray, steps_by_direction: list
) -> np.ndarray:
    logits = np.empty((2, *sequences.shape, len(network.bias)), network.bias.dtype)
    output_weights = network.outputs.transpose(0, 2, 1).copy()
    for direction_logits, weights, order, steps in zip(
        logits, output_weights, _DIRECTIONS, steps_by_direction, strict=True
    ):
        for step_logits, step in zip(direction_logits[order], steps, strict=True):
            np.matmul(step.after, weights, out=step_logits)
    scores = np.add(logits.sum(axis=0).transpose(0, 2, 1), network.bias, order="C")
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
