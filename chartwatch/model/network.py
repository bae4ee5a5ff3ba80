"""Forward and backward pass of a single-layer LSTM with a softmax output layer.

A flat weight vector stores, in row-major order, the gate matrix for the input ``[x, h, 1]`` (column
blocks: input, forget, candidate, output) followed by the readout matrix for ``[h, 1]``.

The last axis of every array is the batch axis, so one NumPy call computes a time step for all
series. The state buffer has five row blocks: the output, input and forget gates, the candidate and
the cell state. This keeps the sigmoid gates contiguous, and ``sigmoid(z) = (1 + tanh(z / 2)) / 2``
lets a single ``tanh`` call, which cannot overflow, compute all gate activations.
"""

import math
from functools import cache

import numpy as np

from chartwatch.domain import N_CLASSES

# Series per inference batch, sized so that the working buffers fit in the CPU cache.
_CHUNK_SIZE = 512
# Byte limit for the temporaries of one backward-pass span. A span has at least one time step.
_SPAN_BYTES = 1 << 18


def weight_count(n_units: int) -> int:
    """Return the length of the weight vector for a network with ``n_units`` LSTM units."""
    return (n_units + 2) * 4 * n_units + (n_units + 1) * N_CLASSES


def unit_count(n_weights: int) -> int:
    """Return the number of LSTM units for ``n_weights`` weights (inverse of `weight_count`)."""
    for n_units in range(1, math.isqrt(n_weights) + 1):
        if weight_count(n_units) == n_weights:
            return n_units
    raise ValueError(f"no network has {n_weights} weights")


def initial_weights(n_units: int, seed: int) -> np.ndarray:
    """Return Xavier weights (Glorot and Bengio 2010). Biases are 0, or 1 for the forget gate."""
    rng = np.random.default_rng(seed)
    gates = rng.normal(0, math.sqrt(2 / (1 + 2 * n_units)), (1 + n_units) * 4 * n_units)
    readout = rng.normal(0, math.sqrt(2 / (n_units + N_CLASSES)), n_units * N_CLASSES)
    return np.concatenate(
        [gates, np.repeat([0, 1, 0, 0], n_units), readout, np.zeros(N_CLASSES)]
    )


def log_softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Return class log-probabilities, which stay finite even if a probability underflows."""
    shifted = logits - logits.max(axis, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis, keepdims=True))


def forward(
    weights: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    every_step: bool = False,
) -> np.ndarray:
    """Compute log-probabilities for the standardized series concatenated in ``values``.

    Returns one row per series, taken at its final step, or one row per value if ``every_step`` is
    set. Series are processed longest first and dropped from the batch as they end.
    """
    gates, readout = _unpack_weights(weights)
    gates, n_units = _halve_sigmoid_rows(gates), len(gates) // 4
    starts = np.cumsum(lengths) - lengths
    logits = np.empty((len(values) if every_step else len(lengths), N_CLASSES))
    longest_first = np.argsort(-lengths, kind="stable")
    for offset in range(0, len(lengths), _CHUNK_SIZE):
        rows = longest_first[offset : offset + _CHUNK_SIZE]
        inputs = np.zeros((n_units + 2, len(rows)))
        state = np.zeros((5, n_units, len(rows)))
        inputs[-1], steps_done = 1, 0
        for length in np.unique(lengths[rows]):
            rows = rows[lengths[rows] >= length]
            inputs = inputs[:, : len(rows)].copy()
            state = state[..., : len(rows)].copy()
            update_cell = _make_cell_update(
                state, state[4], state[3], inputs[1:-1], state[1:3]
            )
            for positions in starts[rows] + np.arange(steps_done, length)[:, None]:
                inputs[0] = values[positions]
                np.matmul(gates, inputs, state[:4].reshape(len(gates), -1))
                update_cell()
                if every_step:
                    logits[positions] = inputs[1:].T @ readout.T
            if not every_step:
                logits[rows] = inputs[1:].T @ readout.T
            steps_done = length
    return log_softmax(logits)


class Backpropagation:
    """Compute final-step cross-entropy gradients for several independent networks at once.

    Each instance preallocates buffers for one batch ``shape``: (networks, series, steps).
    A network's result is bitwise identical regardless of the other networks in the call.

    Only activations are stored for every step, and the gate gradients overwrite them in place.
    Everything else is computed over short spans of steps so that it fits in the CPU cache.
    """

    def __init__(
        self, n_units: int, shape: tuple[int, int, int], dtype: type = np.float64
    ):
        _warm_up_blas()
        *batch, n_steps = shape
        self._inputs = np.zeros((n_steps + 1, n_units + 2, *batch), dtype)
        self._inputs[:, -1] = 1
        self._memory = state = np.zeros((n_steps + 1, 5, n_units, *batch), dtype)
        hidden = self._inputs[1:, 1:-1]
        tanh_cell = np.zeros_like(hidden)
        self._gates = state[:-1, :4].reshape(n_steps, -1, *batch).swapaxes(1, 2)
        products = np.zeros_like(state[0, :2])
        updates = [
            _make_cell_update(*arrays, products)
            for arrays in zip(state, state[1:, 4], tanh_cell, hidden)
        ]
        self._steps = list(zip(self._inputs.swapaxes(1, 2), self._gates, updates))

        self._terms = _allocate_span_buffer(
            n_steps, (batch[0], n_units + 2, 4 * n_units), dtype
        )
        derivs = _allocate_span_buffer(n_steps, (7, n_units, *batch), dtype)
        self._spans_back = []
        for start in reversed(range(0, n_steps, len(derivs))):
            span = slice(start, min(start + len(derivs), n_steps))
            states = state[span]
            partials = derivs[: span.stop - start]
            update_derivs = _make_derivative_update(
                states, tanh_cell[span], hidden[span], partials
            )
            steps = zip(
                partials[:, 0],
                partials[:, 1],
                partials[:, 2:6],
                states[:, 0],
                states[:, 1:],
                states[:, 4],
            )
            self._spans_back.append(
                (update_derivs, list(zip(steps, self._gates[span]))[::-1])
            )

    def __call__(
        self,
        weights: np.ndarray,
        series: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients (networks, weights) and log-probabilities (networks, series, classes).

        ``labels`` and ``sample_weights`` (per-series loss weights) have shape (networks, series).
        """
        dtype = self._inputs.dtype
        gates, readout = _unpack_weights(weights.astype(dtype))
        scaled_gates = _halve_sigmoid_rows(gates)
        self._inputs[:-1, 0], self._memory[0, 4] = series.transpose(2, 0, 1), 0
        for step_inputs, step_gates, update_cell in self._steps:
            np.matmul(scaled_gates, step_inputs, step_gates)
            update_cell()

        inputs = self._inputs.swapaxes(1, 2)
        log_p = log_softmax(readout @ inputs[-1, :, 1:], axis=1)
        targets = labels[:, None] == np.arange(N_CLASSES)[:, None]
        d_logits = (np.exp(log_p) - targets) * sample_weights[:, None].astype(dtype)

        recurrent = gates[:, :, 1:-1].swapaxes(1, 2).copy()
        d_hidden, d_cell = np.zeros_like(self._memory[0, :2])
        d_hidden_by_network = d_hidden.swapaxes(0, 1)
        np.matmul(readout[:, :, :-1].swapaxes(1, 2), d_logits, d_hidden_by_network)
        for update_derivs, steps in self._spans_back:
            update_derivs()
            for (
                dh_dc,
                dh_do,
                cell_derivs,
                d_output,
                d_cell_inputs,
                d_prev_cell,
            ), d_gates in steps:
                np.multiply(dh_do, d_hidden, d_output)
                dh_dc *= d_hidden
                d_cell += dh_dc
                np.multiply(cell_derivs, d_cell, d_cell_inputs)
                d_cell = d_prev_cell
                np.matmul(recurrent, d_gates, d_hidden_by_network)

        gate_grad = self._gate_gradient()
        readout_grad = inputs[-1, :, 1:] @ d_logits.swapaxes(1, 2)
        grads = np.roll(gate_grad, -len(d_hidden), axis=-1), readout_grad
        return np.hstack(
            [grad.reshape(len(weights), -1) for grad in grads]
        ), log_p.swapaxes(1, 2)

    def _gate_gradient(self) -> np.ndarray:
        """Sum the per-step gradients in time order, so the result is independent of span length."""
        inputs = self._inputs[:-1].swapaxes(1, 2)
        d_gates = self._gates.swapaxes(2, 3)
        total = np.zeros_like(self._terms[0])
        for start in range(0, len(inputs), len(self._terms)):
            span = slice(start, start + len(self._terms))
            terms = self._terms[: len(inputs) - start]
            for term in np.matmul(inputs[span], d_gates[span], terms):
                total += term
        return total


@cache
def _warm_up_blas() -> None:
    """Run one larger matrix multiplication per process to initialize the BLAS work buffer.

    Without this, OpenBLAS on ARM takes twice as long for some of the small per-step products.
    """
    np.matmul(*np.ones((2, 128, 128), np.float32))


def _allocate_span_buffer(
    n_steps: int, shape: tuple[int, ...], dtype: type
) -> np.ndarray:
    """Allocate a buffer with one array of ``shape`` per time step in a span."""
    max_steps = _SPAN_BYTES // (math.prod(shape) * np.dtype(dtype).itemsize)
    return np.zeros((max(min(max_steps, n_steps), 1), *shape), dtype)


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gate and readout matrices, one row per output, gates in state buffer order."""
    n_units = unit_count(weights.shape[-1])
    network_dims = weights.shape[:-1]
    n_gate_weights = (n_units + 2) * 4 * n_units
    gates = weights[..., :n_gate_weights].reshape(*network_dims, n_units + 2, -1)
    readout = weights[..., n_gate_weights:].reshape(*network_dims, n_units + 1, -1)
    return np.roll(gates, n_units, axis=-1).swapaxes(-1, -2), readout.swapaxes(-1, -2)


def _halve_sigmoid_rows(gates: np.ndarray) -> np.ndarray:
    scaled_gates = gates.copy()
    scaled_gates[..., : gates.shape[-2] // 4 * 3, :] *= 0.5
    return scaled_gates


def _make_cell_update(state, cell, tanh_cell, hidden, products):
    """Return a function that activates ``state`` and writes ``cell``, its tanh and ``hidden``.

    Views are created once up front because slicing costs as much as the math on a mini-batch.
    """
    gates = state[:4]
    sigmoids = state[:3]
    output_gate = state[0]
    cell_gates, cell_values, (input_term, forget_term) = state[1:3], state[3:], products
    half = np.array(0.5, state.dtype)

    def update_cell() -> None:
        np.tanh(gates, gates)
        np.multiply(sigmoids, half, sigmoids)
        np.add(sigmoids, half, sigmoids)
        np.multiply(cell_gates, cell_values, products)
        np.add(input_term, forget_term, cell)
        np.tanh(cell, tanh_cell)
        np.multiply(output_gate, tanh_cell, hidden)

    return update_cell


def _make_derivative_update(state, tanh_cell, hidden, derivs):
    """Return a function that precomputes a span's local derivatives, so backprop only multiplies.

    Blocks 0 and 1 of ``derivs`` hold the derivatives of the hidden state with respect to the cell
    state and the output gate. Blocks 2 to 5 hold those of the cell state with respect to the input
    gate, the forget gate, the candidate and the previous cell state. Blocks 5 and 6 are first used
    as scratch space for the input and forget terms of the cell update.
    """
    output_gate, input_gate, forget_gate, candidate, _ = state.swapaxes(0, 1)
    dh_dc, dh_do, _, _, dc_dcandidate, dc_dc_prev, _ = derivs.swapaxes(0, 1)
    sigmoids = state[:, :3]
    cell_gates = state[:, 1:3]
    cell_values = state[:, 3:]
    sigmoid_derivs = derivs[:, 1:4]
    dc_dgates = derivs[:, 2:4]
    products = derivs[:, 5:]
    input_term = products[:, 0]
    one = np.array(1, state.dtype)

    def update_derivs() -> None:
        np.multiply(hidden, tanh_cell, dh_dc)
        np.subtract(output_gate, dh_dc, dh_dc)
        np.multiply(cell_gates, cell_values, products)
        np.subtract(one, sigmoids, sigmoid_derivs)
        np.multiply(hidden, dh_do, dh_do)
        np.multiply(products, dc_dgates, dc_dgates)
        np.multiply(input_term, candidate, dc_dcandidate)
        np.subtract(input_gate, dc_dcandidate, dc_dcandidate)
        dc_dc_prev[...] = forget_gate

    return update_derivs
