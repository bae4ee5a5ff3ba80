"""A fitted classifier: the network weights and the normalizer used during training."""

import sys
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartwatch.model.network import forward, unit_count

# Lower bound on the predicted probability of the true class, which keeps the loss finite.
PROBABILITY_FLOOR = 1e-10


@dataclass(frozen=True)
class Normalizer:
    """A global mean and standard deviation, computed over all time steps of the training series."""

    mean: float
    std: float

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardize raw readings, clipping overflows to the finite float range."""
        with np.errstate(over="ignore"):
            return ((values - self.mean) / self.std).clip(
                -sys.float_info.max, sys.float_info.max
            )


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted model, small enough (a few kilobytes) to serialize with each task.

    ``model_id`` and ``saved_at`` are set by the model store.
    """

    normalizer: Normalizer
    weights: np.ndarray
    model_id: int | None = None
    saved_at: datetime | None = None

    @property
    def n_units(self) -> int:
        """Size of the LSTM layer."""
        return unit_count(len(self.weights))

    def log_probabilities(
        self, values: np.ndarray, lengths: np.ndarray, every_step: bool = False
    ) -> np.ndarray:
        """Return class log-probabilities for the raw series concatenated in ``values``."""
        with np.errstate(over="ignore"):
            return forward(
                self.weights, self.normalizer.apply(values), lengths, every_step
            )


def unpack_series(series: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a non-null column of arrays or validated CSV strings into readings and lengths."""
    if pa.types.is_string(series.type) or pa.types.is_large_string(series.type):
        series = pc.split_pattern(series, ",")
    values = pc.list_flatten(series).cast(pa.float64())
    return np.asarray(values), np.asarray(pc.list_value_length(series), np.int64)
