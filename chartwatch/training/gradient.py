"""Full-batch gradient descent, using the exact gradient of the mean loss over a split."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from chartwatch.model.classifier import PROBABILITY_FLOOR, Classifier
from chartwatch.model.descent import nadam_step
from chartwatch.model.network import Backpropagation
from chartwatch.training.runs import Run
from chartwatch.training.shards import Replica, Shards

# Series per backward pass, which keeps every step's activations in memory.
_CHUNK_SIZE = 128


@dataclass(frozen=True, eq=False)
class GradientResult:
    """The gradient of the unclipped mean loss, with the mean loss and accuracy at those weights."""

    gradient: np.ndarray
    loss: float
    accuracy: float


def compute_gradient(shards: Shards, model: Classifier) -> GradientResult | None:
    """Compute the gradient in one double-precision pass. Return None if there are no examples."""
    for total in shards.total(
        lambda replicas: [
            [_compute_replica_totals(replica, model) for replica in replicas]
        ]
    ):
        loss, accuracy = total[1:3] / total[0]
        return GradientResult(total[3:] / total[0], float(loss), float(accuracy))
    return None


def run_gradient_descent(
    shards: Shards, run: Run, n_steps: int
) -> Iterator[tuple[Run, GradientResult]]:
    """Yield the run and gradient initially and after each of ``n_steps`` full-batch Nadam steps."""
    for _ in range(n_steps + 1):
        result = compute_gradient(shards, run.model)
        if result is None:
            return
        yield run, result
        run = replace(run, state=run.state.copy(), iteration=run.iteration + 1)
        nadam_step(run.state, result.gradient, run.settings)


def _compute_replica_totals(replica: Replica, model: Classifier) -> np.ndarray:
    """Return a vector of example count, total loss, correct prediction count and total gradient."""
    total = np.zeros(3 + len(model.weights))
    shape = None
    for start in range(0, len(replica.labels), _CHUNK_SIZE):
        series = model.normalizer.apply(
            replica.series[None, start : start + _CHUNK_SIZE]
        )
        labels = replica.labels[None, start : start + _CHUNK_SIZE]
        if series.shape != shape:
            backpropagate = Backpropagation(model.n_units, series.shape)
            shape = series.shape
        gradient, log_p = backpropagate(
            model.weights[None], series, labels, np.ones(labels.shape)
        )
        losses = -np.take_along_axis(log_p, labels[..., None], 2).clip(
            math.log(PROBABILITY_FLOOR)
        )
        total[:3] += labels.size, losses.sum(), (log_p.argmax(axis=2) == labels).sum()
        total[3:] += gradient[0]
    return total
