"""NumPy bidirectional recurrent layer and optimiser used by the two small sequence models.

Sequences have shape (time step, feature, batch), so each time step is a few operations on long contiguous rows. Each
forward pass also returns a closure that runs its backward pass.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class RecurrentCell(NamedTuple):
    """An RNN cell. `step` maps (input projection, recurrent projection, state) to (output, state, backward closure)."""

    gates: int
    step: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, Callable]
    ]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _gru_step(
    drive: np.ndarray, echo: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Callable]:
    size = state.shape[1]
    gates = sigmoid(drive[:, size:] + echo[:, size:])
    reset_gate = gates[:, :size]
    update_gate = gates[:, size:]
    candidate = np.tanh(drive[:, :size] + reset_gate * echo[:, :size])
    output = candidate + update_gate * (state - candidate)

    def backward(
        d_output: np.ndarray, d_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        d_h = d_output + d_state
        d_candidate = d_h * (1 - update_gate) * (1 - candidate**2)
        d_gates = (
            np.hstack([d_candidate * echo[:, :size], d_h * (state - candidate)])
            * gates
            * (1 - gates)
        )
        return (
            np.hstack([d_candidate, d_gates]),
            np.hstack([d_candidate * reset_gate, d_gates]),
            d_h * update_gate,
        )

    return output, output, backward


def _lstm_step(
    drive: np.ndarray, echo: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Callable]:
    size, preactivation = state.shape[1], drive + echo
    candidate = np.tanh(preactivation[:, :size])
    gates = sigmoid(preactivation[:, size:])
    input_gate = gates[:, :size]
    forget_gate = gates[:, size:-size]
    output_gate = gates[:, -size:]
    cell_state = forget_gate * state + input_gate * candidate
    cell_tanh = np.tanh(cell_state)

    def backward(
        d_output: np.ndarray, d_cell_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        d_c = d_cell_state + d_output * output_gate * (1 - cell_tanh**2)
        d_gates = (
            np.hstack([d_c * candidate, d_c * state, d_output * cell_tanh])
            * gates
            * (1 - gates)
        )
        d_preactivation = np.hstack([d_c * input_gate * (1 - candidate**2), d_gates])
        return d_preactivation, d_preactivation, d_c * forget_gate

    return output_gate * cell_tanh, cell_state, backward


GRU = RecurrentCell(3, _gru_step)
LSTM = RecurrentCell(4, _lstm_step)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Draw normally distributed initial weights, scaled by fan-in (the size of the last axis)."""
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


def init_recurrent_weights(
    cell: RecurrentCell, input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights for both directions of a layer."""
    return {
        "input": random_weights(rng, 2, cell.gates * hidden_size, input_size),
        "recurrent": random_weights(rng, 2, cell.gates * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, cell.gates * hidden_size, 1), np.float32),
    }


def run_bidirectional(
    cell: RecurrentCell,
    weights: Weights,
    inputs: np.ndarray,
    valid_mask: np.ndarray,
    training: bool = False,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, Weights]]]:
    """Return the outputs of both directions at each time step; `valid_mask` is false for trailing padding.

    When `training` is set, the second return value maps the output gradient to the input and weight gradients.
    """
    bi_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    masks = np.stack([valid_mask, valid_mask[::-1]], axis=1)[:, :, None].astype(
        inputs.dtype
    )
    hidden_size = weights["recurrent"].shape[2]
    outputs = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[2]), inputs.dtype)
    state, tape = outputs[0], []
    for t, mask in enumerate(masks):
        x_proj = weights["input"] @ bi_inputs[t] + weights["gate_bias"]
        output, state, step_backward = cell.step(
            x_proj, weights["recurrent"] @ outputs[t], state
        )
        outputs[t + 1], state = output * mask, state * mask
        if training:
            tape.append(step_backward)

    def backward(d_outputs: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_bi_outputs = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_x_proj, d_h_proj = np.empty(
            (2, len(inputs), 2, cell.gates * hidden_size, inputs.shape[2]), inputs.dtype
        )
        d_output = d_state = np.zeros_like(state)
        for t in reversed(range(len(inputs))):
            mask = masks[t]
            d_x_proj[t], d_h_proj[t], d_state = tape[t](
                (d_bi_outputs[t] + d_output) * mask, d_state * mask
            )
            d_output = weights["recurrent"].mT @ d_h_proj[t]
        d_inputs = weights["input"].mT @ d_x_proj
        return d_inputs[:, 0] + d_inputs[::-1, 1], {
            "input": (d_x_proj @ bi_inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ outputs[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
        }

    return np.hstack([outputs[1:, 0], outputs[:0:-1, 1]]), backward


def minimise_with_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], num_steps: int, rate: float
) -> None:
    """Update `weights` in place with Adam, decaying the learning rate linearly towards zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - step / (num_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
