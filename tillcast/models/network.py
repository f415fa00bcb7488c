"""Forward and backward passes of the demand network, run in Spark tasks on batches of windows.

The network is a 64-unit LSTM (Hochreiter and Schmidhuber 1997, with the forget gate of Gers
et al. 2000), a 32-unit ReLU layer and one linear output. Weights are passed as one flat
vector, and every function computes in that vector's dtype. Activations are laid out one
column per window, so that each gate is a contiguous block. Matrix products are split into blocks
small enough for BLAS to skip repacking its operands.
"""

import math
from collections.abc import Iterable
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 64
DENSE_UNITS = 32

# Tensor names and shapes, in the order they are stored in the flat vector.
TENSOR_SHAPES = {
    "lstm_kernel": (1, 4 * HIDDEN_UNITS),
    "lstm_recurrent": (HIDDEN_UNITS, 4 * HIDDEN_UNITS),
    "lstm_bias": (4 * HIDDEN_UNITS,),
    "dense_kernel": (HIDDEN_UNITS, DENSE_UNITS),
    "dense_bias": (DENSE_UNITS,),
    "out_kernel": (DENSE_UNITS, 1),
    "out_bias": (1,),
}
_TENSOR_BOUNDS = tuple(accumulate(map(math.prod, TENSOR_SHAPES.values()), initial=0))
WEIGHT_COUNT = _TENSOR_BOUNDS[-1]
_GATE_SHAPE = (4, HIDDEN_UNITS, HIDDEN_UNITS + 2)

# Windows per inference batch, sized so that the activations fit in the CPU cache.
_SCORING_BATCH_SIZE = 128
_CACHE_LINE_BYTES = 64


class Step(NamedTuple):
    """LSTM activations after one time step. ``inputs`` stacks x, ``hidden`` and a row of ones.

    ``by_gate`` and ``sigmoids`` are views of ``gates``. They are cached because creating a view
    costs about as much as a multiplication of this size.
    """

    inputs: np.ndarray
    hidden: np.ndarray
    cell: np.ndarray
    squashed_cell: np.ndarray
    gates: np.ndarray
    by_gate: tuple[np.ndarray, ...]
    sigmoids: tuple[np.ndarray, ...]

    @classmethod
    def blank(cls, batch_size: int, dtype: np.dtype) -> "Step":
        inputs = aligned_zeros((HIDDEN_UNITS + 2, batch_size), dtype)
        inputs[-1] = 1
        blocks = aligned_zeros((6, HIDDEN_UNITS, batch_size), dtype)
        gates = blocks[2:]
        return cls(
            inputs,
            inputs[1:-1],
            *blocks[:2],
            gates,
            tuple(gates),
            (gates[:2], gates[3]),
        )


class ActivationBuffers(NamedTuple):
    """Aligned buffers for a batch's activations and backward-pass intermediates."""

    steps: list[Step]
    slopes: Step
    spare: np.ndarray
    recurrent: np.ndarray
    inputs_by_window: np.ndarray
    gate_matrices: np.ndarray


def unpack_weights(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Return named tensor views into a flat weight vector."""
    views = (weights[start:stop] for start, stop in pairwise(_TENSOR_BOUNDS))
    return {
        name: v.reshape(shape) for (name, shape), v in zip(TENSOR_SHAPES.items(), views)
    }


def initialize_weights(seed: int) -> np.ndarray:
    """Initialize Glorot-uniform kernels, an orthogonal recurrent matrix and a unit forget bias."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(WEIGHT_COUNT, np.float32)
    params = unpack_weights(weights)
    for name in ("lstm_kernel", "dense_kernel", "out_kernel"):
        bound = math.sqrt(6 / sum(params[name].shape))
        params[name][:] = rng.uniform(-bound, bound, params[name].shape)
    q, r = np.linalg.qr(rng.standard_normal((4 * HIDDEN_UNITS, HIDDEN_UNITS)))
    params["lstm_recurrent"][:] = (q * np.sign(np.diag(r))).T
    params["lstm_bias"][HIDDEN_UNITS : 2 * HIDDEN_UNITS] = 1
    return weights


def predict_autoregressive(
    weights: np.ndarray, windows: np.ndarray, lower_bounds: np.ndarray, steps: int
) -> np.ndarray:
    """Predict ``steps`` scaled values per window, feeding each back as the next input.

    Fed-back values are clipped to ``lower_bounds``; the returned predictions are not.
    """
    params = unpack_weights(weights)
    gate_matrix = aligned_zeros(_GATE_SHAPE, weights.dtype)
    _fill_gate_matrix(weights, gate_matrix)
    predictions = np.empty((len(windows), steps))
    states = {}
    for start in range(0, len(windows), _SCORING_BATCH_SIZE):
        batch = slice(start, start + _SCORING_BATCH_SIZE)
        history = list(windows[batch].T)
        if (size := len(history[0])) not in states:
            states[size] = Step.blank(size, weights.dtype), Step.blank(
                size, weights.dtype
            )
        initial_state, state = states[size]
        for step in range(steps):
            _lstm_forward(
                gate_matrix, history, [initial_state, *[state] * len(history)]
            )
            predictions[batch, step] = _head_forward(params, state.hidden)[1]
            history = [
                *history[1:],
                np.maximum(predictions[batch, step], lower_bounds[batch]),
            ]
    return predictions


def allocate_buffers(windows: np.ndarray) -> ActivationBuffers:
    """Allocate reusable buffers for batches with the shape and dtype of ``windows``."""
    (batch_size, seq_len), dtype = windows.shape, windows.dtype
    *steps, grads = (Step.blank(batch_size, dtype) for _ in range(seq_len + 2))
    shapes = (
        (HIDDEN_UNITS, batch_size),
        (HIDDEN_UNITS, 4 * HIDDEN_UNITS),
        (batch_size, HIDDEN_UNITS + 2),
        (3, *_GATE_SHAPE),
    )
    return ActivationBuffers(
        steps, grads, *(aligned_zeros(shape, dtype) for shape in shapes)
    )


def loss_and_gradient(
    weights: np.ndarray,
    windows: np.ndarray,
    targets: np.ndarray,
    buffers: ActivationBuffers,
) -> tuple[float, np.ndarray]:
    """Compute a batch's mean squared error and its gradient by backpropagation through time."""
    params = unpack_weights(weights)
    gate_matrix = buffers.gate_matrices[0]
    _fill_gate_matrix(weights, gate_matrix)
    _lstm_forward(gate_matrix, windows.T, buffers.steps)
    hidden = buffers.steps[-1].hidden
    dense, outputs = _head_forward(params, hidden)
    errors = outputs - targets

    gradient = np.empty_like(weights)
    grads = unpack_weights(gradient)
    d_output = errors * (2 / len(errors))
    d_dense = params["out_kernel"] * d_output * (dense > 0)
    grads["out_kernel"][:, 0], grads["out_bias"][0] = dense @ d_output, d_output.sum()
    grads["dense_kernel"][:], grads["dense_bias"][:] = hidden @ d_dense.T, d_dense.sum(
        axis=1
    )

    np.matmul(params["dense_kernel"], d_dense, out=buffers.slopes.hidden)
    buffers.recurrent[:] = params["lstm_recurrent"]
    _stacked_lstm_weights(gradient)[:] = (
        _backpropagate(buffers).reshape(4 * HIDDEN_UNITS, -1).T
    )
    return float(errors @ errors) / len(errors), gradient


def _backpropagate(buffers: ActivationBuffers) -> np.ndarray:
    """Backpropagate the last hidden state's gradient, in ``buffers.slopes``, to the gate matrix."""
    (
        _,
        d_hidden,
        d_cell,
        tmp,
        d_gates,
        (d_in_gate, d_forget_gate, d_candidate, d_out_gate),
        _,
    ) = buffers.slopes
    _, d_matrix, d_step_matrix = buffers.gate_matrices
    scratch = buffers.spare
    inputs = buffers.inputs_by_window
    one = np.ones((), tmp.dtype)
    recurrent = _split_halves(buffers.recurrent)
    d_hidden_halves = _split_halves(d_hidden)
    d_stacked = d_gates.reshape(4 * HIDDEN_UNITS, -1)
    d_cell[:] = d_matrix[:] = 0
    for curr, prev in pairwise(reversed(buffers.steps)):
        in_gate, forget_gate, candidate, out_gate = curr.by_gate
        np.subtract(one, curr.gates, d_gates)
        d_out_gate *= np.multiply(curr.hidden, d_hidden, tmp)
        np.subtract(out_gate, np.multiply(curr.hidden, curr.squashed_cell, tmp), tmp)
        d_cell += np.multiply(tmp, d_hidden, tmp)
        d_cell_gated = np.multiply(d_cell, in_gate, tmp)
        d_in_gate *= np.multiply(d_cell_gated, candidate, scratch)
        d_candidate *= np.add(d_cell_gated, scratch, tmp)
        d_cell *= forget_gate
        d_forget_gate *= np.multiply(d_cell, prev.cell, tmp)
        inputs[:] = prev.inputs.T
        d_matrix += np.matmul(d_gates, inputs, d_step_matrix)
        if prev is not buffers.steps[0]:
            np.matmul(recurrent, d_stacked, d_hidden_halves)
    return d_matrix


def _stacked_lstm_weights(weights: np.ndarray) -> np.ndarray:
    """View the kernel, recurrent matrix and bias as one matrix that acts on ``Step.inputs``."""
    return weights[: (HIDDEN_UNITS + 2) * 4 * HIDDEN_UNITS].reshape(
        HIDDEN_UNITS + 2, 4 * HIDDEN_UNITS
    )


def _fill_gate_matrix(weights: np.ndarray, gate_matrix: np.ndarray) -> None:
    """Copy the weights into one matrix per gate, halving those of the sigmoid gates.

    Since sigmoid(a) = (1 + tanh(a / 2)) / 2, a single tanh call can then evaluate all four gates.
    """
    gate_matrix.reshape(4 * HIDDEN_UNITS, -1)[:] = _stacked_lstm_weights(weights).T
    gate_matrix[:2] *= 0.5
    gate_matrix[3] *= 0.5


def _lstm_forward(
    gate_matrix: np.ndarray, series: Iterable[np.ndarray], steps: list[Step]
) -> None:
    """Run the LSTM over ``series``, which holds one value per window for each time step.

    ``steps[0]`` is the zero initial state. The remaining entries may all be the same buffer.
    """
    half = np.array(0.5, gate_matrix.dtype)
    for values, (prev, curr) in zip(series, pairwise(steps)):
        (
            _,
            hidden,
            cell,
            tanh_cell,
            gates,
            (in_gate, forget_gate, candidate, out_gate),
            sigmoids,
        ) = curr
        prev.inputs[0] = values
        np.matmul(gate_matrix, prev.inputs, gates)
        np.tanh(gates, gates)
        for block in sigmoids:
            block *= half
            block += half
        np.multiply(forget_gate, prev.cell, cell)
        cell += np.multiply(in_gate, candidate, tanh_cell)
        np.tanh(cell, tanh_cell)
        np.multiply(out_gate, tanh_cell, hidden)


def _head_forward(
    params: dict[str, np.ndarray], hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    dense = np.maximum(
        params["dense_kernel"].T @ hidden + params["dense_bias"][:, None], 0
    )
    return dense, params["out_kernel"][:, 0] @ dense + params["out_bias"]


def _split_halves(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(2, len(matrix) // 2, -1)


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so that SIMD instructions run at full speed."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + n_bytes].view(dtype).reshape(shape)
