"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features), where windows is the batch dimension. Both directions
are stacked on a leading axis and computed together. The batch is the last axis of the hidden state
so that each gate is contiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """The `logits` of a forward pass and the activations cached for the backward pass."""

    logits: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize weights for `hidden_size` units in each direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, for_training: bool = False
) -> ForwardCache:
    """Compute one logit per window, attending only to the steps where `mask` is true."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    step_cache = []
    for step in range(seq_len):
        x = inputs[[step, -1 - step]]
        x_proj = weights["input"] @ x.swapaxes(1, 2)
        x_proj += weights["bias"]
        h_proj = weights["recurrent"] @ state
        update, reset = np.split(
            sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size]), 2, axis=1
        )
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * h_proj[:, -hidden_size:])
        if for_training:
            step_cache.append(
                (x, state, update, reset, h_proj[:, -hidden_size:], candidate)
            )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    attention_scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied to each state before pooling.
    step_logits = weights["output"] @ states
    logits = (attention * step_logits).sum(axis=0) + weights["offset"]
    return ForwardCache(logits, step_cache, states, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the loss gradients for the weights and the inputs."""
    seq_len, _, batch_size = cache.states.shape
    hidden_size = weights["recurrent"].shape[-1]
    d_step_logits = cache.attention * d_logits
    d_attention_scores = d_step_logits * (
        cache.votes - (cache.logits - weights["offset"])
    )
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_attention_scores[:, None]
    )
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["offset"] += d_logits.sum()
    gradients["output"] += np.einsum("shw,sw->h", cache.states, d_step_logits)
    gradients["attention"] += np.einsum("shw,sw->h", cache.states, d_attention_scores)

    d_inputs = np.zeros(
        (seq_len, batch_size, weights["input"].shape[-1]), cache.states.dtype
    )
    d_state = np.zeros((2, hidden_size, batch_size), cache.states.dtype)
    for step in reversed(range(seq_len)):
        x, prev_state, update, reset, h_proj, candidate = cache.steps[step]
        d_state = d_state + np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * h_proj * reset * (1 - reset)
        d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_x_proj @ x
        gradients["bias"] += d_x_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_h_proj @ prev_state.swapaxes(1, 2)
        d_x_forward, d_x_reverse = d_x_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_x_forward
        d_inputs[-1 - step] += d_x_reverse
        d_state = (
            d_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ d_h_proj
        )
    return gradients, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with the default decay rates."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.means = dict.fromkeys(weights, 0.0)
        self.squares = dict.fromkeys(weights, 0.0)

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means[name] + 0.1 * gradient
            self.squares[name] = 0.999 * self.squares[name] + 0.001 * gradient**2
            self.weights[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
