"""Training by iterative parameter mixing (McDonald et al. 2010): one Spark job per epoch.

Every replica starts from the same state and runs standard mini-batch updates on its own examples.
At the end of each epoch, weights and optimizer moments are averaged across replicas, weighted by
example count. Tasks output only model-sized vectors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby, islice

import numpy as np

from chartwatch.domain import CLASS_NAMES, N_CLASSES
from chartwatch.model.classifier import PROBABILITY_FLOOR, Classifier, Normalizer
from chartwatch.model.descent import (
    Settings,
    init_optimizer_state,
    run_epoch,
    state_weights,
)
from chartwatch.model.network import initial_weights
from chartwatch.training.shards import Replica, Shards


@dataclass(frozen=True, eq=False)
class Run:
    """The full state of a training run between epochs.

    ``held_out`` is the fold to exclude from training, if any. ``losses`` holds the mini-batch loss
    for each iteration of the latest epoch, averaged across replicas.
    """

    settings: Settings
    normalizer: Normalizer
    state: np.ndarray
    held_out: int | None = None
    epoch: int = 0
    iteration: int = 0
    losses: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fresh(
        cls, settings: Settings, normalizer: Normalizer, held_out: int | None = None
    ) -> "Run":
        """Create a run with randomly initialized weights."""
        state = init_optimizer_state(initial_weights(settings.n_units, settings.seed))
        return cls(settings, round_normalizer(normalizer), state, held_out)

    @classmethod
    def continuing(cls, model: Classifier, settings: Settings) -> "Run":
        """Warm-start a run from a model's weights and normalizer, with new optimizer state."""
        settings = replace(settings, n_units=model.n_units)
        return cls(settings, model.normalizer, init_optimizer_state(model.weights))

    @property
    def model(self) -> Classifier:
        """The classifier with the current weights."""
        return Classifier(self.normalizer, state_weights(self.state))


@dataclass(frozen=True, eq=False)
class Evaluation:
    """A model's confusion matrix (rows are labels, columns are predictions) and total loss."""

    confusion: np.ndarray
    total_loss: float

    @property
    def n_examples(self) -> int:
        """The number of examples evaluated."""
        return int(self.confusion.sum())

    @property
    def loss(self) -> float | None:
        """The mean loss, or None if there are no examples."""
        return self.total_loss / self.n_examples if self.n_examples else None

    @property
    def accuracy(self) -> float | None:
        """The fraction of correct predictions, or None if there are no examples."""
        return (
            int(self.confusion.trace()) / self.n_examples if self.n_examples else None
        )

    def class_scores(self) -> list[dict]:
        """Return per-class counts, precision, recall and F1, followed by a ``macro`` average row.

        Undefined ratios (0/0) are null and excluded from the average.
        """
        actual = self.confusion.sum(axis=1)
        predicted = self.confusion.sum(axis=0)
        true_positives = self.confusion.diagonal()
        counts = {
            "support": actual,
            "n_predicted": predicted,
            "n_correct": true_positives,
        }
        columns = {
            name: [*values.tolist(), int(values.sum())]
            for name, values in counts.items()
        }
        denominators = {
            "precision": predicted,
            "recall": actual,
            "f1": (actual + predicted) / 2,
        }
        for name, denominator in denominators.items():
            ratios = np.ma.divide(true_positives, denominator)
            macro_avg = float(ratios.mean()) if denominator.any() else None
            columns[f"{name}_score"] = [*ratios.tolist(), macro_avg]
        columns = {"class_name": [*CLASS_NAMES, "macro"]} | columns
        return [dict(zip(columns, row)) for row in zip(*columns.values())]


def round_normalizer(normalizer: Normalizer) -> Normalizer:
    """Round off the low-order bits of the fitted statistics, which depend on row order.

    Both values change by less than a billionth of the standard deviation.
    """
    if not math.isfinite(normalizer.mean + normalizer.std):
        return normalizer
    step = math.ldexp(1, math.frexp(normalizer.std)[1] - 30)
    return Normalizer(
        *(x - math.remainder(x, step) for x in (normalizer.mean, normalizer.std))
    )


def train_epoch(shards: Shards, runs: Sequence[Run]) -> list[Run]:
    """Train all runs for one epoch in a single pass over the shards."""
    if any(run.settings.replica_size != shards.replica_size for run in runs):
        raise ValueError("the shards were dealt for another replica size")
    totals = shards.total(
        lambda replicas: train_replicas([(run, replicas) for run in runs])
    )
    runs = list(map(mix, runs, totals or [np.zeros(1)] * len(runs)))
    for run in runs:
        if not np.isfinite(run.state).all():
            raise ArithmeticError(
                f"training diverged in epoch {run.epoch} with {run.settings}"
            )
    return runs


def train(shards: Shards, runs: Sequence[Run], epochs: int) -> list[Run]:
    """Train all runs for the given number of epochs."""
    for _ in range(epochs):
        runs = train_epoch(shards, runs)
    return list(runs)


def evaluate(shards: Shards, runs: Sequence[Run]) -> list[Evaluation]:
    """Evaluate runs in one pass, each on its held-out fold or on all examples if it has none."""
    models = [(run.model, run.held_out) for run in runs]
    totals = shards.total(
        lambda replicas: [
            [_score_replica(replica, *model) for replica in replicas]
            for model in models
        ]
    )
    return [
        Evaluation(
            total[1:].astype(np.int64).reshape(N_CLASSES, N_CLASSES), float(total[0])
        )
        for total in totals or [np.zeros(1 + N_CLASSES**2)] * len(runs)
    ]


def train_replicas(
    run_replicas: Sequence[tuple[Run, list[Replica]]],
) -> list[list[np.ndarray]]:
    """Train each run's replicas for one epoch, returning one vector per replica to sum for `mix`.

    Vector layout: example count, state weighted by that count, then a (loss, 1) pair per iteration.
    """
    vectors = []
    for settings, group in groupby(run_replicas, lambda item: item[0].settings):
        pairs = [
            (run, replica.without(run.held_out))
            for run, replicas in group
            for replica in replicas
        ]
        states = [run.state for run, _ in pairs]
        labels = [replica.labels for _, replica in pairs]
        series = [run.normalizer.apply(replica.series) for run, replica in pairs]
        for n, result in zip(
            map(len, labels), run_epoch(states, series, labels, settings)
        ):
            loss_pairs = np.column_stack([result.losses, np.ones(len(result.losses))])
            vectors.append(np.concatenate([[n], n * result.state, loss_pairs.ravel()]))
    vector_iter = iter(vectors)
    return [list(islice(vector_iter, len(replicas))) for _, replicas in run_replicas]


def mix(run: Run, total: np.ndarray) -> Run:
    """Advance a run by one epoch by averaging its replicas, given the sum of their vectors."""
    (n_examples,), state_sum, loss_pairs = np.split(total, [1, 1 + len(run.state)])
    losses = loss_pairs[::2] / loss_pairs[1::2]
    state = state_sum / n_examples if n_examples else run.state
    iteration = run.iteration + len(losses)
    return replace(
        run, state=state, epoch=run.epoch + 1, iteration=iteration, losses=losses
    )


def _score_replica(replica: Replica, model: Classifier, fold: int | None) -> np.ndarray:
    series, labels, _ = (
        replica if fold is None else replica.where(replica.folds == fold)
    )
    log_p = model.log_probabilities(series.ravel(), np.full(*series.shape))
    losses = -log_p[np.arange(len(labels)), labels].clip(math.log(PROBABILITY_FLOOR))
    confusion = np.bincount(
        labels * N_CLASSES + log_p.argmax(axis=1), minlength=N_CLASSES**2
    )
    return np.concatenate([[losses.sum()], confusion])
