"""Training checkpoints and metrics, stored as one small JSON file per completed epoch.

Each file contains the epoch's metrics and the full state needed to resume. Files are written
atomically, and the directory can be queried as a table while training is in progress.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chartwatch.model.classifier import Normalizer
from chartwatch.model.descent import Settings
from chartwatch.sources.folder import Folder
from chartwatch.training.runs import Evaluation, Run

# Number of iterations between logged mini-batch losses.
LOSS_LOG_INTERVAL = 20

_SCHEMA = (
    "epoch INT, run_no INT, iteration BIGINT, n_train BIGINT, n_validate BIGINT, train_loss DOUBLE,"
    " validate_loss DOUBLE, validate_accuracy DOUBLE, losses ARRAY<DOUBLE>,"
    " validate_report ARRAY<STRUCT<class_name STRING, support BIGINT, n_predicted BIGINT,"
    " n_correct BIGINT, precision_score DOUBLE, recall_score DOUBLE, f1_score DOUBLE>>"
)


class TrainingJournal:
    """Per-epoch checkpoints and metrics in ``path``. Increments ``run_no`` if any already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()
        latest_file = self._folder.last_name("epoch-*.json")
        self._last = (
            json.loads(self._folder.read_text(latest_file)) if latest_file else None
        )
        self.run_no = self._last["run_no"] + 1 if self._last else 1

    @property
    def fingerprint(self) -> str | None:
        """The training data fingerprint from the latest checkpoint."""
        return self._last and self._last["fingerprint"]

    def last_run(self, max_epoch: int | None = None) -> Run | None:
        """Restore the latest checkpoint at or before ``max_epoch``. Return None if none exists."""
        entry = self._last
        if not entry:
            return None
        if max_epoch and entry["epoch"] > max_epoch:
            entry = json.loads(self._folder.read_text(_epoch_file_name(max_epoch)))
        return Run(
            Settings(**entry["settings"]),
            Normalizer(**entry["normalizer"]),
            np.array(entry["state"]),
            epoch=entry["epoch"],
            iteration=entry["iteration"],
        )

    def record(
        self,
        run: Run,
        fingerprint: str,
        n_train: int,
        train_loss: float | None,
        val_metrics: Evaluation,
    ) -> None:
        """Write the checkpoint and metrics for a completed epoch."""
        entry = {
            "epoch": run.epoch,
            "run_no": self.run_no,
            "iteration": run.iteration,
            "n_train": n_train,
            "n_validate": val_metrics.n_examples,
            "train_loss": train_loss,
            "validate_loss": val_metrics.loss,
            "validate_accuracy": val_metrics.accuracy,
            "validate_confusion": val_metrics.confusion.ravel().tolist(),
            "validate_report": val_metrics.class_scores(),
            "losses": run.losses.tolist(),
            "fingerprint": fingerprint,
            "settings": asdict(run.settings),
            "normalizer": asdict(run.normalizer),
            "state": run.state.tolist(),
        }
        self._folder.write_text(_epoch_file_name(run.epoch), json.dumps(entry) + "\n")
        self._last = entry

    def epochs(self, epoch: int | None = None) -> DataFrame:
        """Return the learning curve, one row per epoch, optionally limited to one ``epoch``."""
        return self._read(_epoch_file_name(epoch) if epoch else "").drop(
            "validate_report", "losses"
        )

    def loss_log(self, interval: int = LOSS_LOG_INTERVAL) -> DataFrame:
        """Return the mini-batch ``loss`` every ``interval`` iterations, starting at iteration 0."""
        steps_df = self._read().selectExpr(
            "epoch",
            "iteration - size(losses) AS first",
            "posexplode(losses) AS (step, loss)",
        )
        losses_df = steps_df.selectExpr("first + step AS iteration", "epoch", "loss")
        return losses_df.where(f"iteration % {interval} = 0")

    def validation_report(self) -> DataFrame:
        """Return precision, recall and F1 on the validation split for each epoch."""
        return self._read().selectExpr("epoch", "inline(validate_report)")

    def _read(self, name: str = "") -> DataFrame:
        return self._spark.read.schema(_SCHEMA).json(
            f"{self._folder.path}/{name}", mode="FAILFAST"
        )


def _epoch_file_name(epoch: int) -> str:
    return f"epoch-{epoch:010d}.json"
