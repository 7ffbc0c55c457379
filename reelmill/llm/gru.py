"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

The cell follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014). Arrays have the
batch as their last axis, with one entry per window, and an axis of size two for the directions, so one time step
over a thousand windows takes two matrix multiplications.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Right-pads short windows. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_MAX_GRADIENT_NORM = 1.0
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Weights(NamedTuple):
    """Model parameters for H hidden units, E embedding dimensions and C classes."""

    embedding: np.ndarray  # 256 x E
    gates: (
        np.ndarray
    )  # 2 x 2H x (H + E + 1): update and reset gates from state, byte embedding and bias term
    candidate: (
        np.ndarray
    )  # 2 x H x (E + 1 + H): candidate state from byte embedding, bias term and reset state
    readout: np.ndarray  # 2 x C x H
    bias: np.ndarray  # C x 1


class _Step(NamedTuple):
    inputs: (
        np.ndarray
    )  # state, byte embedding, bias term and reset state, stacked so each matmul reads one slice
    gates: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(
    num_classes: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, with update gates biased towards keeping the previous state."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape)

    fan_in = hidden_size + embedding_dim + 1
    gates = init_layer(2, 2 * hidden_size, fan_in)
    gates[:, :hidden_size, -1] += 1
    embedding = rng.normal(0, 1, (256, embedding_dim))
    bias = np.zeros((num_classes, 1))
    weights = Weights(
        embedding,
        gates,
        init_layer(2, hidden_size, fan_in),
        init_layer(2, num_classes, hidden_size),
        bias,
    )
    return Weights(*(array.astype(np.float32) for array in weights))


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Map bytes of shape (positions, batch) to probabilities of shape (positions, classes, batch), 0 at padding."""
    return _output_probabilities(weights, windows, _forward_steps(weights, windows))


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time.

    ``labels`` has shape (positions, batch).
    """
    hidden_size = weights.candidate.shape[1]
    steps = list(_forward_steps(weights, windows))
    is_text = windows != PADDING
    one_hot = (labels[:, None, :] == np.arange(len(weights.bias))[:, None]) & is_text[
        :, None, :
    ]
    d_logits = (_output_probabilities(weights, windows, steps) - one_hot) / max(
        1, int(is_text.sum())
    )

    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    d_state, d_embeddings = 0, []
    for step, d_output in zip(reversed(steps), _stack_bidirectional(d_logits)[::-1]):
        prev_state = step.inputs[:, :hidden_size]
        update = step.gates[:, :hidden_size]
        reset = step.gates[:, hidden_size:]
        d_state = d_state + weights.readout.mT @ d_output
        d_candidate = d_state * (1 - update) * (1 - step.candidate**2)
        d_candidate_inputs = weights.candidate.mT @ d_candidate
        d_reset_state = d_candidate_inputs[:, -hidden_size:]
        d_gates = np.concatenate(
            [d_state * (prev_state - step.candidate), d_reset_state * prev_state],
            axis=1,
        )
        d_gates *= step.gates * (1 - step.gates)
        d_gate_inputs = weights.gates.mT @ d_gates

        grads.readout[:] += d_output @ step.state.mT
        grads.candidate[:] += d_candidate @ step.inputs[:, hidden_size:].mT
        grads.gates[:] += d_gates @ step.inputs[:, :-hidden_size].mT
        d_embeddings.append(
            d_gate_inputs[:, hidden_size:-1] + d_candidate_inputs[:, : -hidden_size - 1]
        )
        d_state = (
            d_state * update + d_reset_state * reset + d_gate_inputs[:, :hidden_size]
        )
    np.add.at(
        grads.embedding, _stack_bidirectional(windows)[::-1], np.stack(d_embeddings).mT
    )
    return grads


def train_weights(
    weights: Weights,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    lr: float,
) -> Weights:
    """Train on ``num_steps`` batches of windows and labels, and return the updated weights.

    Uses Adam with gradient clipping and a learning rate that decays linearly from ``lr`` towards 0.
    """
    weights = Weights(*map(np.copy, weights))
    first_moments = [*map(np.zeros_like, weights)]
    second_moments = [*map(np.zeros_like, weights)]
    for step in range(1, num_steps + 1):
        grads = compute_gradients(weights, *next(batches))
        clip_divisor = max(
            1,
            np.sqrt(sum(np.square(grad).sum() for grad in grads)) / _MAX_GRADIENT_NORM,
        )
        step_size = (
            lr
            * (1 - (step - 1) / num_steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad / clip_divisor - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (
                np.square(grad / clip_divisor) - second_moment
            )
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _forward_steps(weights: Weights, windows: np.ndarray) -> Iterator[_Step]:
    hidden_size = weights.candidate.shape[1]
    batch_size = windows.shape[1]
    state = np.zeros((2, hidden_size, batch_size), weights.gates.dtype)
    # Compute sigmoid(x) as (1 + tanh(x / 2)) / 2, which is faster and cannot overflow.
    halved_gates = weights.gates / 2
    for input_bytes in _stack_bidirectional(windows):
        inputs = np.empty(
            (2, weights.gates.shape[2] + hidden_size, batch_size), state.dtype
        )
        inputs[:, :hidden_size] = state
        inputs[:, hidden_size : -hidden_size - 1] = weights.embedding.take(
            input_bytes, axis=0
        ).mT
        inputs[:, -hidden_size - 1] = 1
        gates = halved_gates @ inputs[:, :-hidden_size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        np.multiply(gates[:, hidden_size:], state, out=inputs[:, -hidden_size:])
        candidate = np.tanh(weights.candidate @ inputs[:, hidden_size:])
        state = candidate + gates[:, :hidden_size] * (state - candidate)
        yield _Step(inputs, gates, candidate, state)


def _output_probabilities(
    weights: Weights, windows: np.ndarray, steps: Iterable[_Step]
) -> np.ndarray:
    outputs = np.stack([weights.readout @ step.state for step in steps])
    logits = outputs[:, 0] + outputs[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, None, :]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
