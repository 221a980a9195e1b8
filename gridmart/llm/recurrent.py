"""A NumPy bidirectional GRU with attention pooling, its backward pass and an Adam optimiser.

Arrays are laid out as (step, direction, feature, window), so every operation is vectorised over
a batch of windows and both directions.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Forward-pass activations cached for the backward pass."""

    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_dim, input_dim),
        "recurrent": sample_normal(2, 3 * hidden_dim, hidden_dim),
        "bias": np.zeros((2, 3 * hidden_dim, 1), np.float32),
        "attention": sample_normal(2 * hidden_dim),
        "output": sample_normal(2 * hidden_dim),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(weights: Weights, windows: np.ndarray) -> ForwardCache:
    """Run the forward pass on `windows` of shape (step, feature, window)."""
    num_steps, _, batch_size = windows.shape
    hidden_dim = weights["recurrent"].shape[-1]
    inputs = np.stack([windows, windows[::-1]], axis=1)
    states = np.zeros((num_steps + 1, 2, hidden_dim, batch_size), windows.dtype)
    gates = []
    for step in range(num_steps):
        x_proj = weights["input"] @ inputs[step] + weights["bias"]
        h_proj = weights["recurrent"] @ states[step]
        step_gates = sigmoid(x_proj[:, :-hidden_dim] + h_proj[:, :-hidden_dim])
        update = step_gates[:, :hidden_dim]
        reset = step_gates[:, hidden_dim:]
        h_term = h_proj[:, -hidden_dim:]
        candidate = np.tanh(x_proj[:, -hidden_dim:] + reset * h_term)
        states[step + 1] = states[step] + update * (candidate - states[step])
        gates.append((update, reset, h_term, candidate))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = weights["attention"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)
    logits = weights["output"] @ pooled + weights["offset"]
    return ForwardCache(inputs, states, gates, outputs, attention, pooled, logits)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate through time and return the gradients of the weights and input windows."""
    num_steps = len(cache.gates)
    hidden_dim = weights["recurrent"].shape[-1]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("fw,sfw->sw", d_pooled, cache.outputs)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_dim], d_outputs[::-1, hidden_dim:]], axis=1
    )
    d_x_proj = np.empty((num_steps, 2, 3 * hidden_dim, len(d_logits)), d_states.dtype)
    d_h_proj = np.empty_like(d_x_proj)
    d_state_next = 0
    for step in reversed(range(num_steps)):
        update, reset, h_term, candidate = cache.gates[step]
        d_state = d_states[step] + d_state_next
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - cache.states[step]) * update * (1 - update)
        d_reset = d_candidate * h_term * reset * (1 - reset)
        d_x_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_h_proj[step] = np.concatenate(
            [d_update, d_reset, d_candidate * reset], axis=1
        )
        d_state_next = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj[step]
    d_inputs = weights["input"].mT @ d_x_proj
    gradients = {
        "input": (d_x_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": (d_h_proj @ cache.states[:-1].mT).sum(axis=0),
        "bias": d_x_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,sfw->f", d_scores, cache.outputs),
        "output": cache.pooled @ d_logits,
        "offset": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
