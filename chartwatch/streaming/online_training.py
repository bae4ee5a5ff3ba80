"""Incrementally train the current model on a stream of examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartwatch.model.descent import Settings
from chartwatch.sources.commits import AppendTable
from chartwatch.sources.model_store import ModelStore
from chartwatch.streaming.job import MicroBatch, StreamJob, output_path
from chartwatch.training.journal import TrainingJournal
from chartwatch.training.runs import Run, evaluate, train
from chartwatch.training.shards import Shards

_SCHEMA = (
    "batch_no BIGINT, model_id BIGINT, n_examples BIGINT, accuracy_before DOUBLE,"
    " loss_before DOUBLE, loss_after DOUBLE"
)


def train_online(
    examples: DataFrame,
    key_cols: Sequence[str],
    store: ModelStore,
    folder: str,
    settings: Settings = Settings(),
    epochs_per_batch: int = 1,
) -> StreamJob:
    """Train on each micro-batch of examples and save a new model version to ``store``.

    The output table has one row per version. ``accuracy_before`` and ``loss_before`` use the model
    from before the batch, so they are measured on unseen examples. The optimizer state is
    journalled before any other write, so a retried batch is not trained on twice.
    """
    spark = examples.sparkSession
    initial_model = store.load()
    versions = AppendTable(spark, output_path(folder), _SCHEMA)
    journal = TrainingJournal(spark, f"{folder}/journal")

    def train_batch(batch: MicroBatch) -> None:
        run = journal.last_run() or Run.continuing(initial_model, settings)
        if journal.fingerprint != batch.token:
            shards = Shards.deal(batch.rows, key_cols, run.settings.replica_size)
            if not shards.n_examples:
                return
            (trained_run,) = train(shards, [run], epochs_per_batch)
            metrics_before, metrics_after = evaluate(shards, [run, trained_run])
            journal.record(
                trained_run,
                batch.token,
                shards.n_examples,
                metrics_after.loss,
                metrics_before,
            )
            run = trained_run
        version = journal.epochs(run.epoch).selectExpr(
            f"{batch.number}L AS batch_no",
            f"{store.save(run.model, run.settings).model_id}L AS model_id",
            "n_train AS n_examples",
            "validate_accuracy AS accuracy_before",
            "validate_loss AS loss_before",
            "train_loss AS loss_after",
        )
        versions.write(version, batch.token)

    return StreamJob(examples, train_batch, versions.read, folder)
