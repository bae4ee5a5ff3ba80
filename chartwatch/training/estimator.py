"""Expose the classifier as a ``pyspark.ml`` pipeline stage for tuning and persistence."""

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import N_CLASSES
from chartwatch.functions.series import format_series, parse_series
from chartwatch.model.classifier import Classifier, Normalizer
from chartwatch.model.descent import Settings
from chartwatch.operators.scoring import score
from chartwatch.training.fitting import EPOCHS, initialize_run
from chartwatch.training.runs import train
from chartwatch.training.shards import Shards


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _SeriesStageBase(
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    def _checked(self, dataset: DataFrame) -> DataFrame:
        """Return each input ``row`` with ``series_text`` parsed from a CSV string or an array."""
        features_col = self.getFeaturesCol()
        is_text = dict(dataset.dtypes)[features_col] == "string"
        text = F.col(features_col) if is_text else format_series(f"`{features_col}`")
        rows = dataset.select(F.struct("*").alias("row"), text.alias("text"))
        return rows.select("row", parse_series("text"))


class SeriesClassifier(
    Estimator, _SeriesStageBase, HasLabelCol, HasMaxIter, HasStepSize, HasSeed
):
    """Fits the normalizer and network on valid, labelled series for ``maxIter`` epochs."""

    keyCols = _make_param(
        "keyCols", "columns that identify a row", TypeConverters.toListString
    )
    numUnits = _make_param("numUnits", "size of the LSTM layer", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            maxIter=EPOCHS,
            stepSize=Settings.learning_rate,
            seed=Settings.seed,
            numUnits=Settings.n_units,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "SeriesClassifierModel":
        key_cols = [F.col("row")[name] for name in self.getOrDefault(self.keyCols)]
        label = F.col("row")[self.getLabelCol()].cast("int")
        examples = self._checked(dataset).select(
            F.struct(*key_cols).alias("key"), label.alias("label"), "series_text"
        )
        valid_df = examples.where(
            f"series_text IS NOT NULL AND label BETWEEN 0 AND {N_CLASSES - 1}"
        )
        shards = Shards.deal(valid_df, ["key"])
        shards.require_examples("training")
        settings = Settings(
            self.getOrDefault(self.numUnits), self.getStepSize(), seed=self.getSeed()
        )
        (run,) = train(shards, [initialize_run(shards, settings)], self.getMaxIter())
        model = SeriesClassifierModel(
            weights=run.model.weights, mean=run.normalizer.mean, std=run.normalizer.std
        )
        return self._copyValues(model)


class SeriesClassifierModel(Model, _SeriesStageBase):
    """Adds class probability and prediction columns, both null for invalid series."""

    weights = _make_param(
        "weights", "the network's flat weight vector", TypeConverters.toListFloat
    )
    mean = _make_param("mean", "the normalizer's mean", TypeConverters.toFloat)
    std = _make_param(
        "std", "the normalizer's standard deviation", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def classifier(self) -> Classifier:
        """The fitted model as a `Classifier`, for use with a model store and the serving jobs."""
        normalizer = Normalizer(
            self.getOrDefault(self.mean), self.getOrDefault(self.std)
        )
        return Classifier(normalizer, np.array(self.getOrDefault(self.weights)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(self._checked(dataset), self.classifier).select(
            "row.*",
            F.col("probabilities").alias(self.getProbabilityCol()),
            F.col("prediction").cast("double").alias(self.getPredictionCol()),
        )
