"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Arrays have shape (step, feature, window), so each time step is a few large matrix operations batched over all windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))
# Lower exponents lead to subnormal floats, which are many times slower on the CPU.
MIN_EXPONENT = -25


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for ``hidden_size`` units per direction. Gate order is update, reset, candidate."""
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


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def window_logits(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window. ``attention_mask`` has shape (step, window) and is false for padding."""
    return _attention_pool(weights, _states(weights, inputs), attention_mask)[0]


def logits_and_backward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return the logits and a backward function that maps logit gradients to weight and input gradients."""
    tapes: tuple[list, list] = [], []
    states = _states(weights, inputs, tapes)
    logits, attention, values = _attention_pool(weights, states, attention_mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = d_logits * attention
        d_energy = d_values * (values - (attention * values).sum(axis=0))
        gradients = {name: np.zeros_like(array) for name, array in weights.items()}
        gradients["attention"] = np.einsum("tw,thw->h", d_energy, states)
        gradients["output"] = np.einsum("tw,thw->h", d_values, states)
        gradients["output_bias"] = d_logits.sum(keepdims=True)
        d_states = (
            d_energy[:, None] * weights["attention"][:, None]
            + d_values[:, None] * weights["output"][:, None]
        )
        d_inputs = np.zeros_like(inputs)
        for direction, (order, d_hidden) in enumerate(
            zip(_DIRECTION_SLICES, np.split(d_states, 2, axis=1))
        ):
            d_input_proj, gradients["recurrent"][direction] = _backprop_through_time(
                weights["recurrent"][direction], tapes[direction], d_hidden[order]
            )
            gradients["input"][direction] = np.tensordot(
                d_input_proj[order], inputs, axes=([0, 2], [0, 2])
            )
            gradients["bias"][direction] = d_input_proj.sum(axis=(0, 2))[:, None]
            d_inputs += weights["input"][direction].T @ d_input_proj[order]
        return gradients, d_inputs

    return logits, backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update the moment estimates and apply one bias-corrected step to the weights."""
        self._steps += 1
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _states(
    weights: Weights, inputs: np.ndarray, tapes: tuple[list, list] | None = None
) -> np.ndarray:
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((num_steps, 2, hidden_size, num_windows), inputs.dtype)
    for direction, order in enumerate(_DIRECTION_SLICES):
        state = np.zeros((hidden_size, num_windows), inputs.dtype)
        for step in range(num_steps)[order]:
            input_proj = (
                weights["input"][direction] @ inputs[step] + weights["bias"][direction]
            )
            hidden_proj = weights["recurrent"][direction] @ state
            update, reset = sigmoid(
                input_proj[:-hidden_size] + hidden_proj[:-hidden_size]
            ).reshape(2, hidden_size, num_windows)
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * hidden_proj[-hidden_size:]
            )
            if tapes:
                tapes[direction].append(
                    (state, update, reset, candidate, hidden_proj[-hidden_size:])
                )
            state = states[step, direction] = state + update * (candidate - state)
    return states.reshape(num_steps, 2 * hidden_size, num_windows)


def _attention_pool(
    weights: Weights, states: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, the attention weights and the per-step output values."""
    energy = np.where(attention_mask, weights["attention"] @ states, -np.inf)
    attention = (
        np.exp(np.maximum(energy - energy.max(axis=0), MIN_EXPONENT)) * attention_mask
    )
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    return (attention * values).sum(axis=0) + weights["output_bias"], attention, values


def _backprop_through_time(
    recurrent_weights: np.ndarray, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through one direction and return the gradients of its input projections and recurrent weights."""
    d_input_proj = []
    d_recurrent = np.zeros_like(recurrent_weights)
    d_state = 0
    for (prev_state, update, reset, candidate, hidden_proj), d_output in zip(
        tape[::-1], d_states[::-1]
    ):
        d_state = d_state + d_output
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate]))
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        d_recurrent += d_hidden_proj @ prev_state.T
        d_state = d_state * (1 - update) + recurrent_weights.T @ d_hidden_proj
    return np.stack(d_input_proj[::-1]), d_recurrent
