"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, feature, window), so every operation is vectorized over the windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The three row blocks are for the reset gate, update gate and candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return each window's logit and a backward function mapping logit gradients to weight and input gradients.

    ``inputs`` has shape (step, feature, window). ``mask`` has shape (step, window) and is false at padded positions.
    """
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[2]), inputs.dtype)
    activations = []
    for step, state in enumerate(states[:-1]):
        x_proj = weights["input"] @ bidir_inputs[step] + weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
        reset, update, candidate_proj = (
            gates[:, :hidden_size],
            gates[:, hidden_size:] * bidir_mask[step],
            h_proj[:, -hidden_size:],
        )
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * candidate_proj)
        np.add(state, update * (candidate - state), out=states[step + 1])
        activations.append((reset, update, candidate_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - pooled)
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_x_proj, d_h_proj = np.empty(
            (2, len(activations), 2, 3 * hidden_size, len(d_logits)), inputs.dtype
        )
        d_state = 0
        for step, (reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            np.concatenate([d_reset, d_update, d_candidate], axis=1, out=d_x_proj[step])
            np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1, out=d_h_proj[step]
            )
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj[step]
        gradients = {
            "input": (d_x_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", outputs, d_attn_scores),
            "output": np.einsum("sfw,sw->f", outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = weights["input"].mT @ d_x_proj
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_lr = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
