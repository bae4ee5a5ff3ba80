"""Hyperparameter search and cross-validation. All candidates share each pass over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartwatch.model.descent import Settings
from chartwatch.sources.tables import create_small_df
from chartwatch.training.fitting import fit_normalizers, initialize_run
from chartwatch.training.runs import Evaluation, Run, evaluate, train
from chartwatch.training.shards import Shards

TRIAL_EPOCHS = 10

DEFAULT_GRID = tuple(
    Settings(n_units=n_units, learning_rate=learning_rate)
    for n_units in (5, 10, 20)
    for learning_rate in (0.001, 0.01)
)

_FOLD_SCHEMA = "fold INT, n_fit BIGINT, n_held_out BIGINT, norm_mean DOUBLE, norm_std DOUBLE, accuracy DOUBLE"


def run_grid_search(
    training: Shards,
    validation: Shards,
    grid: Sequence[Settings] = DEFAULT_GRID,
    epochs: int = TRIAL_EPOCHS,
) -> list[tuple[Run, Evaluation]]:
    """Train a model for each configuration in the grid and evaluate it on the validation split."""
    training.require_examples("training")
    validation.require_examples("validation")
    normalizer = initialize_run(training).normalizer
    runs = train(
        training, [Run.fresh(settings, normalizer) for settings in grid], epochs
    )
    return list(zip(runs, evaluate(validation, runs)))


def cross_validate_folds(
    examples: Shards,
    n_folds: int,
    settings: Settings = Settings(),
    epochs: int = TRIAL_EPOCHS,
) -> DataFrame:
    """Evaluate each fold using a normalizer and network fitted on the remaining folds.

    If a fold is empty or contains every example, its counts are reported but no model is trained.
    """
    n_fit, all_normalizers = zip(*fit_normalizers(examples, range(n_folds)))
    usable_folds = [fold for fold, n in enumerate(n_fit) if 0 < n < examples.n_examples]
    normalizers = {fold: all_normalizers[fold] for fold in usable_folds}
    runs = [
        Run.fresh(settings, normalizer, fold)
        for fold, normalizer in normalizers.items()
    ]
    scores = evaluate(examples, train(examples, runs, epochs)) if runs else []
    results_by_fold = {
        fold: (normalizer.mean, normalizer.std, score.accuracy)
        for (fold, normalizer), score in zip(normalizers.items(), scores)
    }
    rows = [
        (
            fold,
            n,
            examples.n_examples - n,
            *results_by_fold.get(fold, (None, None, None)),
        )
        for fold, n in enumerate(n_fit)
    ]
    return create_small_df(examples.rows.sparkSession, rows, _FOLD_SCHEMA)
