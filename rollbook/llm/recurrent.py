"""A bidirectional GRU (Cho et al., 2014) with attention pooling and a single output logit.

Inputs have shape (step, feature, sequence). The mask has shape (step, sequence) and is 0 at padded positions. Both
directions are computed together along an extra axis.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "query": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return one logit per sequence and a backward function mapping logit gradients to weight and input gradients."""
    dim = weights["recurrent"].shape[-1]
    bi_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    bi_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((len(inputs) + 1, 2, dim, mask.shape[1]), inputs.dtype)
    cache = []
    for step, state in enumerate(states[:-1]):
        x_proj = weights["input"] @ bi_inputs[step] + weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, :-dim] + h_proj[:, :-dim])
        update, reset, recurrent_term = (
            gates[:, :dim] * bi_mask[step],
            gates[:, dim:],
            h_proj[:, -dim:],
        )
        candidate = np.tanh(x_proj[:, -dim:] + reset * recurrent_term)
        states[step + 1] = state + update * (candidate - state)
        cache.append((update, reset, recurrent_term, candidate))

    hidden = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["query"] @ hidden, -np.inf)
    values = weights["output"] @ hidden
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_values = (attention * grad_logits)[:, None]
        grad_scores = grad_values * (values - pooled)[:, None]
        grad_hidden = (
            weights["output"][:, None] * grad_values
            + weights["query"][:, None] * grad_scores
        )
        grad_states = np.stack([grad_hidden[:, :dim], grad_hidden[::-1, dim:]], axis=1)
        grad_x_proj, grad_h_proj = np.empty(
            (2, len(inputs), 2, 3 * dim, mask.shape[1]), inputs.dtype
        )
        grad_state = 0
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(cache))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - states[step]) * update * (1 - update)
            )
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1, out=grad_x_proj[step]
            )
            np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset],
                axis=1,
                out=grad_h_proj[step],
            )
            grad_state = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_h_proj[step]
            )
        grad_bi_inputs = weights["input"].mT @ grad_x_proj
        grad_weights = {
            "input": (grad_x_proj @ bi_inputs.mT).sum(axis=0),
            "recurrent": (grad_h_proj @ states[:-1].mT).sum(axis=0),
            "bias": grad_x_proj.sum(axis=(0, 3))[..., None],
            "query": (hidden * grad_scores).sum(axis=(0, 2)),
            "output": (hidden * grad_values).sum(axis=(0, 2)),
            "offset": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_bi_inputs[:, 0] + grad_bi_inputs[::-1, 1]

    return pooled + weights["offset"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
