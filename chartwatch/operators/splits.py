"""Assign ordered series to dataset splits and mini-batches of exact sizes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import TEST, TRAIN, VALIDATE
from chartwatch.functions.classes import last_step_mask, one_hot
from chartwatch.functions.series import series_steps
from chartwatch.model.descent import Settings
from chartwatch.operators.ordering import number_rows

SHUFFLE_SEED = 12345


@dataclass(frozen=True)
class Percentages:
    """Train and validation split sizes as percentages of the rows. The remainder is the test split."""

    train: int = 75
    validate: int = 15

    def __post_init__(self):
        if min(self.train, self.validate) < 0 or self.train + self.validate > 100:
            raise ValueError(f"not shares of a whole: {self}")

    def sizes(self, total_sql: str) -> tuple[str, str]:
        """Return SQL for the train and validation sizes, given SQL for the total row count."""
        return (
            f"({total_sql} * {self.train} DIV 100)",
            f"({total_sql} * {self.validate} DIV 100)",
        )


@dataclass(frozen=True)
class Counts:
    """Fixed train and validation split sizes, filled in that order. The remainder is the test split."""

    train: int = 450
    validate: int = 90

    def __post_init__(self):
        if min(self.train, self.validate) < 0:
            raise ValueError(f"negative size: {self}")

    def sizes(self, total_sql: str) -> tuple[str, str]:
        """Return the train and validation sizes as SQL literals, ignoring the total row count."""
        return f"{self.train}L", f"{self.validate}L"


def assign_splits(
    shuffled: DataFrame, sizes: Percentages | Counts = Percentages()
) -> DataFrame:
    """Replace ``position`` and ``group_size`` with ``split`` and a contiguous per-split ``split_idx``."""
    n_train, n_validate = sizes.sizes("group_size")
    test_start = f"({n_train} + {n_validate})"
    split_sql = f"""inline(array(CASE
        WHEN position < {n_train} THEN ('{TRAIN}' AS split, position AS split_idx)
        WHEN position < {test_start} THEN ('{VALIDATE}' AS split, position - {n_train} AS split_idx)
        ELSE ('{TEST}' AS split, position - {test_start} AS split_idx)
    END))"""
    return shuffled.selectExpr("*", split_sql).drop("position", "group_size")


def form_minibatches(
    series: DataFrame, order_cols: Sequence[str], batch_size: int = Settings.batch_size
) -> DataFrame:
    """Number each split's rows by ``order_cols`` and add ``split_idx``, ``batch_no`` and ``batch_size``."""
    return number_rows(series, ["split"], order_cols).selectExpr(
        *series.columns,
        "position AS split_idx",
        f"position DIV {batch_size} AS batch_no",
        f"int(least({batch_size}, group_size - position DIV {batch_size} * {batch_size})) AS batch_size",
    )


def align_targets(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode to one row per step, setting the label, one-hot ``target`` and mask only on the last step."""
    steps = series.select(*key, series_steps("series_text"), "label")
    masked = steps.withColumn("label_mask", last_step_mask("step_no"))
    aligned = masked.withColumn("label", F.expr("IF(label_mask = 1, label, NULL)"))
    return aligned.withColumn("target", one_hot("label"))
