"""Train a single classifier from scratch, with a journal for tracking progress and resuming."""

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target

from chartwatch.model.classifier import Classifier, Normalizer
from chartwatch.model.descent import Settings
from chartwatch.operators.scaling import MIN_STD
from chartwatch.session import run_concurrently
from chartwatch.training.journal import LOSS_LOG_INTERVAL, TrainingJournal
from chartwatch.training.runs import Run, evaluate, train_epoch
from chartwatch.training.shards import Replica, Shards

log = logging.getLogger(__name__)

EPOCHS = 30


def fit_normalizers(
    examples: Shards, held_out_folds: Sequence[int | None] = (None,)
) -> list[tuple[int, Normalizer]]:
    """For each fold to leave out, the number of the other examples and their normalizer.

    A first pass finds the means, and a second the deviations from them.
    """

    def compute_moments(replica: Replica, center: float) -> np.ndarray:
        diffs = replica.series - center
        return np.array(
            [len(diffs), diffs.mean(axis=1).sum(), np.square(diffs).mean(axis=1).sum()]
        )

    def aggregate_moments(centers: Sequence[float]) -> list[np.ndarray]:
        totals = examples.total(
            lambda replicas: [
                [compute_moments(replica.without(fold), center) for replica in replicas]
                for fold, center in zip(held_out_folds, centers)
            ]
        )
        return totals or [np.zeros(3)] * len(held_out_folds)

    means = [
        float(total / (n or 1))
        for n, total, _ in aggregate_moments([0.0] * len(held_out_folds))
    ]
    return [
        (int(n), Normalizer(mean, max(math.sqrt(sum_squares / (n or 1)), MIN_STD)))
        for mean, (n, _, sum_squares) in zip(means, aggregate_moments(means))
    ]


def initialize_run(training: Shards, settings: Settings = Settings()) -> Run:
    """Fit the normalizer on the training examples and randomly initialize the weights."""
    ((_, normalizer),) = fit_normalizers(training)
    return Run.fresh(settings, normalizer)


def fit(
    training: Shards,
    validation: Shards,
    journal: TrainingJournal,
    settings: Settings = Settings(),
    epochs: int = EPOCHS,
    measure_train_loss: bool = False,
) -> Classifier:
    """Train for ``epochs`` epochs in total, resuming from the journal's latest checkpoint.

    Validation is only used for reporting, so it runs concurrently with the next epoch and uses the
    cores left idle by that epoch's last tasks. ``measure_train_loss`` adds a pass that evaluates
    each epoch's final weights on the full training split.
    """
    spark = training.rows.sparkSession

    def evaluate_and_record(run: Run) -> None:
        for iteration, loss in enumerate(run.losses, run.iteration - len(run.losses)):
            if iteration % LOSS_LOG_INTERVAL == 0:
                log.info("iteration %d: loss %.6f", iteration, loss)
        (val_metrics,), train_loss = run_concurrently(
            spark,
            lambda: evaluate(validation, [run]),
            lambda: evaluate(training, [run])[0].loss if measure_train_loss else None,
        )
        journal.record(
            run, training.fingerprint, training.n_examples, train_loss, val_metrics
        )
        macro_avg = val_metrics.class_scores()[-1]
        log.info(
            "epoch %d: validation accuracy %s, %s",
            run.epoch,
            val_metrics.accuracy,
            macro_avg,
        )

    run = journal.last_run(epochs) or initialize_run(training, settings)
    if run.epoch and (run.settings, journal.fingerprint) != (
        settings,
        training.fingerprint,
    ):
        raise ValueError("the journal belongs to a run with other examples or settings")
    evaluate_and_record = inheritable_thread_target(spark)(evaluate_and_record)
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = None
        while run.epoch < epochs:
            (run,) = train_epoch(training, [run])
            if future:
                future.result()
            future = pool.submit(evaluate_and_record, run)
        if future:
            future.result()
    return run.model
