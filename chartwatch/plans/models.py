"""Model training jobs. Examples have ``split``, ``label``, ``series_text`` and a unique key."""

import hashlib
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.domain import TEST, TRAIN, VALIDATE
from chartwatch.functions.messages import to_utc_ntz
from chartwatch.model.classifier import Classifier
from chartwatch.model.descent import Settings
from chartwatch.operators.examples import NumberedFiles
from chartwatch.operators.metrics import (
    class_scores,
    confusion_counts,
    with_row_metrics,
    metric_aggregates,
    rank_models,
)
from chartwatch.operators.scoring import score, score_with_models
from chartwatch.session import truncate_lineage, run_concurrently
from chartwatch.sources.model_store import ModelStore, map_model_groups
from chartwatch.sources.outputs import write_table
from chartwatch.sources.tables import create_small_df
from chartwatch.training.fitting import EPOCHS, fit
from chartwatch.training.gradient import run_gradient_descent
from chartwatch.training.journal import TrainingJournal
from chartwatch.training.per_group import count_correct_per_group, fit_per_group
from chartwatch.training.runs import Run, train
from chartwatch.training.selection import DEFAULT_GRID, TRIAL_EPOCHS, run_grid_search
from chartwatch.training.shards import Shards

log = logging.getLogger(__name__)

FINE_TUNING_EPOCHS = 10
FULL_BATCH_SETTINGS = Settings(learning_rate=0.001)


class ModelDirectory:
    """Directory of training artifacts.

    ``versions`` is the model store used for serving. ``journals`` has a directory per combination of
    examples and settings, so a rerun resumes and a job on new data starts from scratch.
    ``tests`` has a directory per test run with its predictions, confusion counts and report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.store = ModelStore(spark, f"{path}/versions")

    def train(
        self,
        examples: DataFrame,
        key: Sequence[str],
        settings: Settings = Settings(),
        epochs: int = EPOCHS,
        measure_train_loss: bool = False,
    ) -> tuple[Classifier, TrainingJournal]:
        """Fit a model on the train split and save it. Returns the reloaded model and its journal."""
        train_shards, validation_shards = _shard_train_and_validation(
            examples, key, settings
        )
        train_shards.require_examples("training")
        journal_id = hashlib.sha256(
            f"{train_shards.fingerprint} {settings}".encode()
        ).hexdigest()[:16]
        journal = TrainingJournal(self.spark, f"{self.path}/journals/{journal_id}")
        model = fit(
            train_shards,
            validation_shards,
            journal,
            settings,
            epochs,
            measure_train_loss,
        )
        return self.store.load(self.store.save(model, settings).model_id), journal

    def test(
        self, examples: DataFrame, key: Sequence[str], model: Classifier
    ) -> DataFrame:
        """Score the test split, write and log its report, and return the stored predictions."""
        path = f"{self.path}/tests/version-{model.model_id}-at-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        scored = score(_filter_split(examples, TEST), model)
        columns = *key, "label", "prediction", "confidence"
        predictions = write_table(scored.select(*columns), f"{path}/predictions")
        counts = confusion_counts(predictions)
        tables = {"confusion": counts, "report": class_scores(counts)}
        writes = (
            partial(write_table, df, f"{path}/{name}") for name, df in tables.items()
        )
        _, report = run_concurrently(self.spark, *writes)
        for row in report.collect():
            log.info("test split: %s", row.asDict())
        return predictions


def record_learning_curve(
    examples: DataFrame,
    key: Sequence[str],
    path: str,
    settings: Settings = Settings(),
    epochs: int = EPOCHS,
    measure_train_loss: bool = True,
) -> TrainingJournal:
    """Train a model to record its learning curve. Only the journal at ``path`` is persisted."""
    journal = TrainingJournal(examples.sparkSession, path)
    fit(
        *_shard_train_and_validation(examples, key, settings),
        journal,
        settings,
        epochs,
        measure_train_loss,
    )
    return journal


def fine_tune(
    examples: DataFrame,
    key: Sequence[str],
    store: ModelStore,
    settings: Settings = Settings(),
    epochs: int = FINE_TUNING_EPOCHS,
) -> tuple[Classifier, Classifier]:
    """Fine-tune the current model and save it as a new version. Returns the base and new models."""
    base_model = store.load()
    (run,) = train(
        _shard_split(examples, key, TRAIN, settings),
        [Run.continuing(base_model, settings)],
        epochs,
    )
    return base_model, store.save(run.model, run.settings)


def train_full_batch(
    examples: DataFrame,
    key: Sequence[str],
    store: ModelStore,
    settings: Settings = FULL_BATCH_SETTINGS,
    n_updates: int = 10,
) -> DataFrame:
    """Update the current model with full-batch gradient descent and save it. Returns the loss curve."""
    initial_run = Run.continuing(store.load(), settings)
    history = list(
        run_gradient_descent(
            _shard_split(examples, key, TRAIN, settings), initial_run, n_updates
        )
    )
    if history:
        final_run, _ = history[-1]
        store.save(final_run.model, final_run.settings)
    curve = [
        (run.iteration, gradient.loss, gradient.accuracy) for run, gradient in history
    ]
    schema = "update_no INT, train_loss DOUBLE, train_accuracy DOUBLE"
    return create_small_df(store.spark, curve, schema)


def tune(
    examples: DataFrame,
    key: Sequence[str],
    store: ModelStore,
    grid: Sequence[Settings] = DEFAULT_GRID,
    epochs: int = TRIAL_EPOCHS,
) -> DataFrame:
    """Run a grid search and save the first model with the best validation accuracy."""
    trials = run_grid_search(
        *_shard_train_and_validation(examples, key, grid[0]), grid, epochs
    )
    best_run, _ = max(trials, key=lambda trial: trial[1].accuracy)
    store.save(best_run.model, best_run.settings)
    rows = [
        (trial_no, run.settings.n_units, run.settings.learning_rate)
        + (metrics.n_examples, metrics.accuracy, metrics.loss, run is best_run)
        for trial_no, (run, metrics) in enumerate(trials)
    ]
    schema = (
        "trial_no INT, n_units INT, learning_rate DOUBLE, n_validate BIGINT,"
        " validate_accuracy DOUBLE, validate_loss DOUBLE, is_best BOOLEAN"
    )
    return create_small_df(store.spark, rows, schema)


def promote_best_model(
    files: NumberedFiles, candidates: ModelStore, serving: ModelStore
) -> DataFrame:
    """Rank the candidates on the validation split and promote the best to current in ``serving``."""
    validation_files = files.only(VALIDATE)

    def evaluate_models(models: list[Classifier]) -> DataFrame:
        scored = validation_files.attach_labels(
            score_with_models(validation_files.series(), models)
        )
        return with_row_metrics(scored).groupBy("model_id").agg(*metric_aggregates())

    metrics = map_model_groups(candidates.history(), evaluate_models)
    ranking = truncate_lineage(rank_models(metrics, candidates.usable()))
    for best in ranking.where("model_rank = 1").collect():
        saved = serving.save(candidates.load(best.model_id), model_id=best.model_id)
        log.info("model %d now serves as version %d", best.model_id, saved.model_id)
    return ranking


def train_each_dataset(
    examples: DataFrame,
    path: str,
    settings: Settings = Settings(),
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train one model per dataset and return each model's metrics on its own test split.

    The models are written to a new store at ``path``, with the dataset ID as ``model_id``.
    """
    fitted = fit_per_group(
        _filter_split(examples, TRAIN), "dataset_id", "file_no", settings, epochs
    )
    metadata_cols = {
        "model_id": F.col("dataset_id"),
        "saved_at": to_utc_ntz("current_timestamp()"),
        "n_units": F.lit(settings.n_units),
    }
    models = write_table(fitted.withColumns(metadata_cols), path)
    test_counts = count_correct_per_group(
        _filter_split(examples, TEST), models, "dataset_id", "file_no"
    )
    return models.join(test_counts, "dataset_id", "left").selectExpr(
        "dataset_id",
        "n_train",
        "coalesce(n_examples, 0) AS n_test",
        "norm_mean",
        "norm_std",
        "coalesce(n_correct, 0) AS n_correct",
    )


def _filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.where(f"split = '{split}'")


def _shard_split(
    examples: DataFrame, key: Sequence[str], split: str, settings: Settings
) -> Shards:
    return Shards.deal(_filter_split(examples, split), key, settings.replica_size)


def _shard_train_and_validation(
    examples: DataFrame, key: Sequence[str], settings: Settings
) -> list[Shards]:
    shard_jobs = (
        partial(_shard_split, examples, key, split, settings)
        for split in (TRAIN, VALIDATE)
    )
    return run_concurrently(examples.sparkSession, *shard_jobs)
