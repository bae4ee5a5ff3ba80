"""Mini-batch gradient descent with Nadam (Dozat 2016), run by each task on its local examples.

The optimizer state is one flat vector: the weights, both moment estimates and the update count.
Averaging the states of parallel replicas is then a simple weighted sum.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from chartwatch.domain import N_CLASSES
from chartwatch.model.network import Backpropagation, unit_count

# Nadam's decay rates and numerical stability term.
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8

# Maximum cells (replicas x series x units) per vectorized step. Larger values give no further
# speedup; results do not depend on this limit.
_MAX_LOCKSTEP_CELLS = 6400
# Gates saturate well below this limit; it only keeps extreme outliers finite in float32.
_MAX_INPUT = 1e30


@dataclass(frozen=True)
class Settings:
    """Hyperparameters of a training run.

    In every epoch, each model replica trains sequentially on ``replica_size`` examples, and the
    replicas are then averaged. Larger replicas make more progress per epoch, while smaller ones can
    use more cores. A size above the number of examples gives plain sequential gradient descent.
    """

    n_units: int = 10
    learning_rate: float = 0.007
    batch_size: int = 10
    gradient_clip: float = 0.5
    seed: int = 123
    replica_size: int = 500

    def __post_init__(self):
        sizes = self.n_units, self.batch_size, self.replica_size
        if min(*sizes, self.learning_rate, self.gradient_clip) <= 0:
            raise ValueError(f"sizes, rate and clip must be positive: {self}")


def init_optimizer_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial optimizer state, with the moments and update count set to zero."""
    return np.concatenate([weights, np.zeros(2 * len(weights) + 1)])


def state_weights(state: np.ndarray) -> np.ndarray:
    """Return a view of the weights in one optimizer state or a stack of states."""
    return state[..., : state.shape[-1] // 3]


def nadam_step(state: np.ndarray, gradient: np.ndarray, settings: Settings) -> None:
    """Clip ``gradient`` element-wise and update one state, or a stack of states, in place."""
    size = gradient.shape[-1]
    weights, moment1, moment2, n_updates = (
        state[..., k * size : (k + 1) * size] for k in range(4)
    )
    gradient = gradient.clip(-settings.gradient_clip, settings.gradient_clip).astype(
        np.float64
    )
    scaled_grad = (1 - BETA1) * gradient
    n_updates += 1
    moment1[:] = BETA1 * moment1 + scaled_grad
    moment2[:] = BETA2 * moment2 + (1 - BETA2) * gradient**2
    direction = (BETA1 * moment1 + scaled_grad) / (
        np.sqrt(moment2 / (1 - BETA2**n_updates)) + EPSILON
    )
    weights -= settings.learning_rate / (1 - BETA1**n_updates) * direction


class EpochResult(NamedTuple):
    """A replica's optimizer state after one epoch, and the loss of each mini-batch."""

    state: np.ndarray
    losses: np.ndarray


def run_epoch(
    states: Sequence[np.ndarray],
    series: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    settings: Settings,
) -> list[EpochResult]:
    """Train each ``states[k]`` independently for one epoch on the standardized ``series[k]``."""
    results = [EpochResult(state, np.zeros(0)) for state in states]
    largest_first = sorted(range(len(states)), key=lambda k: -len(labels[k]))
    group_size = max(_MAX_LOCKSTEP_CELLS // (settings.batch_size * settings.n_units), 1)
    for group in batched((k for k in largest_first if len(labels[k])), group_size):
        inputs = [series[k].clip(-_MAX_INPUT, _MAX_INPUT) for k in group]
        initial_states = np.stack([states[k] for k in group])
        final_states, losses = _train_replicas(
            initial_states, inputs, [labels[k] for k in group], settings
        )
        for k, final_state, replica_losses in zip(group, final_states, losses):
            results[k] = EpochResult(final_state, replica_losses)
    return results


def _train_replicas(
    states: np.ndarray,
    series: list[np.ndarray],
    labels: list[np.ndarray],
    settings: Settings,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Train replicas batch by batch and return their states and losses.

    Replicas must be sorted by descending example count. They run in lockstep to amortize NumPy's
    per-call overhead, but remain independent. Gradients are float32 and states are float64.
    """
    size = settings.batch_size
    batches = _stack_minibatches(series, size, np.float32)
    targets = _stack_minibatches(labels, size, np.int64)
    mask = _stack_minibatches(
        [np.ones(len(replica_labels)) for replica_labels in labels], size, np.float64
    )
    sample_weights = mask / np.maximum(mask.sum(axis=2, keepdims=True), 1)
    is_active = mask.any(axis=2)
    log_p = np.zeros((*targets.shape, N_CLASSES))
    n_units = unit_count(state_weights(states).shape[-1])
    prev_n_active = 0
    for step, n_active in enumerate(is_active.sum(axis=1).tolist()):
        batch = (
            batches[step, :n_active],
            targets[step, :n_active],
            sample_weights[step, :n_active],
        )
        if n_active != prev_n_active:
            backpropagate = Backpropagation(n_units, batch[0].shape, np.float32)
            prev_n_active = n_active
        gradient, log_p[step, :n_active] = backpropagate(
            state_weights(states[:n_active]), *batch
        )
        nadam_step(states[:n_active], gradient, settings)
    losses = -(
        np.take_along_axis(log_p, targets[..., None], axis=3)[..., 0] * sample_weights
    ).sum(axis=2)
    return states, [
        replica_losses[step_mask]
        for replica_losses, step_mask in zip(losses.T, is_active.T)
    ]


def _stack_minibatches(
    arrays: Sequence[np.ndarray], batch_size: int, dtype: type
) -> np.ndarray:
    """Zero-pad and stack arrays, given longest first, into shape (step, replica, example, ...)."""
    n_steps = -(-len(arrays[0]) // batch_size)
    example_shape = arrays[0].shape[1:]
    padded = np.zeros((len(arrays), n_steps * batch_size, *example_shape), dtype)
    for row, array in zip(padded, arrays):
        row[: len(array)] = array
    return padded.reshape(len(arrays), n_steps, batch_size, *example_shape).swapaxes(
        0, 1
    )
