"""LSTM forward and backward passes over one mini-batch, run inside a Spark task.

Weights are stored as a flat vector in ``WEIGHT_SHAPES`` order. Activations have one column per sample, so each
gate is a contiguous block and each time step takes a single matrix multiplication.
"""

import math
from collections.abc import Sequence

import numpy as np

from shelfcast.schemas import FEATURE_NAMES, HISTORY_ROWS, LSTM_UNITS, WEIGHT_SHAPES

N_WEIGHTS = sum(math.prod(shape) for shape in WEIGHT_SHAPES.values())

NamedWeights = dict[str, np.ndarray]

# Gate order is input, forget, candidate, output. Since sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, a single tanh call
# covers all four once the rows of the three sigmoid gates are halved.
_GATE_SLOPES = np.repeat(np.float32([0.5, 0.5, 1.0, 0.5]), LSTM_UNITS)[:, None]

# Each step's operand stacks its input, the previous hidden state, and a row of ones for the biases.
_INPUT = slice(0, -LSTM_UNITS - 1)
_HIDDEN = slice(-LSTM_UNITS - 1, -1)

_CACHE_LINE_BYTES = 64


def unflatten_weights(weights: np.ndarray) -> NamedWeights:
    """Split a flat weight vector into reshaped views, keyed by parameter name."""
    ends = np.cumsum([math.prod(shape) for shape in WEIGHT_SHAPES.values()])
    segments = np.split(weights, ends[:-1])
    return {
        name: segment.reshape(shape)
        for (name, shape), segment in zip(WEIGHT_SHAPES.items(), segments)
    }


def initialise_weights(rng: np.random.Generator) -> np.ndarray:
    """Return random initial weights chosen so that weekly seasonality is learned quickly.

    The lower layer starts as a nearly linear, orthogonal recurrence (Henaff et al. 2016), which keeps individual
    days distinguishable. The upper layer starts with a positive forget gate bias, and the output starts near zero.
    """
    weights = np.zeros(N_WEIGHTS, np.float32)
    params = unflatten_weights(weights)
    for name, view in params.items():
        if "weight" in name:
            view[...] = rng.normal(0.0, view.shape[-1] ** -0.5, view.shape)
    orthogonal, _ = np.linalg.qr(rng.normal(size=(LSTM_UNITS, LSTM_UNITS)))
    params["weight_hh_l0"][2 * LSTM_UNITS : 3 * LSTM_UNITS] = 1.15 * orthogonal
    params["bias_ih_l0"][...] = np.repeat([2.0, -2.0, 0.0, 2.0], LSTM_UNITS)
    params["bias_ih_l1"][...] = np.repeat([0.0, 1.0, 0.0, 0.0], LSTM_UNITS)
    params["output_weight"] *= 0.1
    return weights


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so wide SIMD loads and stores do not span two cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


class _InferenceLayer:
    """An LSTM layer that buffers only one time step, so its activations stay in the CPU cache."""

    def __init__(self, name: str, input_size: int, batch_size: int, dtype: np.dtype):
        self._name = name
        self._operand_shape = (input_size + LSTM_UNITS + 1, batch_size)
        self._gates = _aligned_zeros((4, LSTM_UNITS, batch_size), dtype)
        self._cell, self._spare = _aligned_zeros((2, LSTM_UNITS, batch_size), dtype)
        self._hold([_aligned_zeros(self._operand_shape, dtype)] * (HISTORY_ROWS + 1))
        self._gates_at, self._cells = [self._gates] * HISTORY_ROWS, [self._cell] * (
            HISTORY_ROWS + 1
        )

    def _hold(self, operands: Sequence[np.ndarray]) -> None:
        for operand in operands:
            operand[-1] = 1.0
        self._operands = operands
        self.inputs = [operand[_INPUT] for operand in operands[:-1]]
        self.outputs = [operand[_HIDDEN] for operand in operands[1:]]

    def _parts(self, params: NamedWeights) -> list[np.ndarray]:
        return [
            params[f"{prefix}_{self._name}"]
            for prefix in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        ]

    def begin(self, weights: NamedWeights) -> None:
        """Load the weights for a pass and reset the hidden and cell states to zero."""
        input_weight, hidden_weight, input_bias, hidden_bias = self._parts(weights)
        self._matrix = np.column_stack(
            [input_weight, hidden_weight, input_bias + hidden_bias]
        )
        self._sloped = self._matrix * _GATE_SLOPES
        self._operands[0][_HIDDEN] = self._cells[0][...] = 0.0

    def advance(self, step: int) -> None:
        """Run the forward pass for one time step."""
        gates = self._gates
        np.matmul(
            self._sloped, self._operands[step], out=gates.reshape(len(self._sloped), -1)
        )
        input_gate, forget_gate, candidate, output_gate = gates = np.tanh(
            gates, out=self._gates_at[step]
        )
        for sigmoid in (gates[:2], output_gate):
            sigmoid *= 0.5
            sigmoid += 0.5
        cell = np.multiply(forget_gate, self._cells[step], out=self._cells[step + 1])
        cell += np.multiply(input_gate, candidate, out=self._spare)
        np.multiply(output_gate, np.tanh(cell, out=self._spare), out=self.outputs[step])


class _TrainingLayer(_InferenceLayer):
    """An LSTM layer that stores all activations from its latest forward pass for backpropagation."""

    def __init__(self, name: str, input_size: int, batch_size: int, dtype: np.dtype):
        super().__init__(name, input_size, batch_size, dtype)
        self._hold(_aligned_zeros((HISTORY_ROWS + 1, *self._operand_shape), dtype))
        self._gates_at = _aligned_zeros((HISTORY_ROWS, *self._gates.shape), dtype)
        self._cells = _aligned_zeros((HISTORY_ROWS + 1, *self._cell.shape), dtype)
        self._d_operand = _aligned_zeros(self._operand_shape, dtype)
        self._d_matrix, self._d_of_step = _aligned_zeros(
            (2, 4 * LSTM_UNITS, len(self._d_operand)), dtype
        )
        self.d_input, self.d_output = self._d_operand[_INPUT], self._d_operand[_HIDDEN]

    def begin(self, weights: NamedWeights) -> None:
        super().begin(weights)
        self._d_matrix[...] = self._cell[...] = self.d_output[...] = 0.0

    def retreat(self, step: int) -> None:
        """Backpropagate ``d_output`` through one step to get its ``d_input`` and the previous step's ``d_output``."""
        (input_gate, forget_gate, candidate, output_gate), hidden = (
            self._gates_at[step],
            self.outputs[step],
        )
        d_input_gate, d_forget_gate, d_candidate, d_output_gate = self._gates
        d_hidden = self.d_output
        d_cell = self._cell
        scratch = self._spare
        np.multiply(hidden, np.tanh(self._cells[step + 1], out=scratch), out=scratch)
        d_cell += np.multiply(
            d_hidden, np.subtract(output_gate, scratch, out=scratch), out=scratch
        )
        np.multiply(d_hidden, hidden, out=d_output_gate)
        d_output_gate *= np.subtract(1, output_gate, out=scratch)
        np.multiply(
            np.multiply(d_cell, input_gate, out=d_candidate),
            candidate,
            out=d_input_gate,
        )
        d_input_gate *= np.subtract(1, input_gate, out=scratch)
        d_candidate *= np.subtract(1, np.square(candidate, out=scratch), out=scratch)
        d_cell *= forget_gate
        np.multiply(d_cell, self._cells[step], out=d_forget_gate)
        d_forget_gate *= np.subtract(1, forget_gate, out=scratch)
        d_preactivations = self._gates.reshape(len(self._matrix), -1)
        self._d_matrix += np.matmul(
            d_preactivations, self._operands[step].T, out=self._d_of_step
        )
        np.matmul(self._matrix.T[:-1], d_preactivations, out=self._d_operand[:-1])

    def write_gradient(self, gradient: NamedWeights) -> None:
        """Write this layer's gradients into ``gradient``. Call after backpropagating through all steps."""
        for param_gradient, columns in zip(
            self._parts(gradient), (_INPUT, _HIDDEN, -1, -1)
        ):
            param_gradient[...] = self._d_matrix[:, columns]


class Network:
    """Runs forward and backward passes in the weights' dtype, reusing buffers because allocation is expensive."""

    def __init__(self):
        self._allocate(_InferenceLayer, 0, np.dtype(np.float32))

    def _allocate(
        self, layer_cls: type[_InferenceLayer], batch_size: int, dtype: np.dtype
    ) -> None:
        self._allocated = layer_cls, batch_size, dtype
        self._lower = layer_cls("l0", len(FEATURE_NAMES), batch_size, dtype)
        self._upper = layer_cls("l1", LSTM_UNITS, batch_size, dtype)

    def _forward(
        self,
        layer_cls: type[_InferenceLayer],
        weights: NamedWeights,
        inputs: np.ndarray,
        masks: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        if (
            buffer_spec := (layer_cls, len(inputs), weights["output_bias"].dtype)
        ) != self._allocated:
            self._allocate(*buffer_spec)
        lower, upper = self._lower, self._upper
        lower.begin(weights)
        upper.begin(weights)
        for step, records in enumerate(
            inputs.T.reshape(HISTORY_ROWS, len(FEATURE_NAMES), len(inputs))
        ):
            lower.inputs[step][...] = records
            lower.advance(step)
            if masks is None:
                upper.inputs[step][...] = lower.outputs[step]
            else:
                np.multiply(lower.outputs[step], masks[step], out=upper.inputs[step])
            upper.advance(step)
        dense = np.maximum(
            weights["dense_weight"] @ upper.outputs[-1]
            + weights["dense_bias"][:, None],
            0,
        )
        return dense, weights["output_weight"] @ dense + weights["output_bias"]

    def _backward(
        self,
        d_last_hidden: np.ndarray,
        masks: np.ndarray | None,
        gradient: NamedWeights,
    ) -> None:
        lower, upper = self._lower, self._upper
        upper.d_output += d_last_hidden
        for step in reversed(range(HISTORY_ROWS)):
            upper.retreat(step)
            if masks is not None:
                upper.d_input *= masks[step]
            lower.d_output += upper.d_input
            lower.retreat(step)
        lower.write_gradient(gradient)
        upper.write_gradient(gradient)

    def outputs(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the network output for each standardised, flattened history in ``inputs``."""
        return self._forward(_InferenceLayer, unflatten_weights(weights), inputs)[1]

    def loss_and_gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Compute the batch's mean squared error and its gradient, applying ``dropout`` between the LSTM layers."""
        params = unflatten_weights(weights)
        flat_gradient = np.zeros_like(weights)
        masks = None
        gradient = unflatten_weights(flat_gradient)
        if dropout:
            keep_mask = (
                rng.random((HISTORY_ROWS, LSTM_UNITS, len(inputs)), np.float32)
                >= dropout
            )
            masks = keep_mask * weights.dtype.type(1 / (1 - dropout))
        dense, outputs = self._forward(_TrainingLayer, params, inputs, masks)

        errors = outputs - targets.astype(weights.dtype)
        d_outputs = errors * (2 / len(errors))
        d_dense = np.outer(params["output_weight"], d_outputs) * (dense > 0)
        gradient["output_weight"][...] = dense @ d_outputs
        gradient["output_bias"][...] = d_outputs.sum()
        gradient["dense_weight"][...] = d_dense @ self._upper.outputs[-1].T
        gradient["dense_bias"][...] = d_dense.sum(axis=1)
        self._backward(params["dense_weight"].T @ d_dense, masks, gradient)
        return float(np.mean(errors * errors)), flat_gradient
