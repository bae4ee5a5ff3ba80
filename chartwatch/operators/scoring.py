"""Apply classifiers to batch and streaming DataFrames without a shuffle.

Only the recurrent network runs in Python, on Arrow batches. A series column holds either validated
wire-format text or arrays of doubles, of any length. A null series produces null scores.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.domain import CLASS_NAMES, N_CLASSES
from chartwatch.functions.classes import argmax, class_name
from chartwatch.functions.series import parse_series_sql
from chartwatch.model.classifier import Classifier, unpack_series


def score(
    df: DataFrame, model: Classifier, series_col: str = "series_text"
) -> DataFrame:
    """Add ``probabilities``, ``prediction``, ``confidence`` and ``class_name``."""

    def predict_probabilities(batch: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            np.exp(model.log_probabilities(*unpack_series(batch.drop_null()))), batch
        )

    return _decide(
        df.withColumn(
            "probabilities",
            _nondeterministic_udf(predict_probabilities, "ARRAY<DOUBLE>")(series_col),
        )
    )


def score_log_probabilities(
    df: DataFrame, model: Classifier, series_col: str = "series_text"
) -> DataFrame:
    """Add ``log_probabilities``, which stay accurate where probabilities would underflow."""

    def predict_log_probabilities(batch: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            model.log_probabilities(*unpack_series(batch.drop_null())), batch
        )

    return df.withColumn(
        "log_probabilities",
        _nondeterministic_udf(predict_log_probabilities, "ARRAY<DOUBLE>")(series_col),
    )


def score_steps(
    df: DataFrame, model: Classifier, series_col: str = "series_text"
) -> DataFrame:
    """Add ``step_probabilities``: the class probabilities at each step, as if the series ended there."""

    def predict_step_probabilities(batch: pa.Array) -> pa.Array:
        values, lengths = unpack_series(batch.drop_null())
        step_scores = _matrix_to_list_array(
            np.exp(model.log_probabilities(values, lengths, every_step=True))
        )
        return _build_list_array(step_scores, lengths, batch)

    scores = _nondeterministic_udf(predict_step_probabilities, "ARRAY<ARRAY<DOUBLE>>")(
        series_col
    )
    return df.withColumn("step_probabilities", scores)


def predict_steps(
    df: DataFrame, model: Classifier, series_col: str = "series_text"
) -> DataFrame:
    """Add ``step_predictions``: like `score_steps`, but only the predicted class, one byte per step."""

    def predict_step_classes(batch: pa.Array) -> pa.Array:
        values, lengths = unpack_series(batch.drop_null())
        scores = model.log_probabilities(values, lengths, every_step=True)
        return _build_list_array(
            pa.array(scores.argmax(axis=1), pa.int8()), lengths, batch
        )

    return df.withColumn(
        "step_predictions",
        _nondeterministic_udf(predict_step_classes, "ARRAY<TINYINT>")(series_col),
    )


def score_with_models(
    df: DataFrame, models: Sequence[Classifier], series_col: str = "series_text"
) -> DataFrame:
    """Like `score`, but return one row per ``model_id``, in a single pass over the data.

    Each row also has ``last_prediction``, the last model's prediction, for comparison.
    A null series produces no rows.
    """

    def predict_all_models(batch: pa.Array) -> pa.Array:
        values, lengths = unpack_series(batch.drop_null())
        scores = np.empty((len(lengths), len(models), N_CLASSES))
        for model_idx, model in enumerate(models):
            scores[:, model_idx] = np.exp(model.log_probabilities(values, lengths))
        return _build_list_array(
            _matrix_to_list_array(scores.reshape(-1, N_CLASSES)), len(models), batch
        )

    scored = df.withColumn(
        "_scores",
        _nondeterministic_udf(predict_all_models, "ARRAY<ARRAY<DOUBLE>>")(series_col),
    )
    scored = scored.withColumn("last_prediction", argmax("try_element_at(_scores, -1)"))
    scored = scored.selectExpr("*", "posexplode(_scores) AS (_place, probabilities)")
    return _decide(_with_model_id(scored.drop("_scores"), models))


def score_as_of(
    df: DataFrame,
    history: Sequence[Classifier],
    time_col: str,
    series_col: str = "series_text",
) -> DataFrame:
    """Like `score`, but use the latest model in ``history`` saved at or before each row's ``time_col``.

    Also adds ``model_id``. The ID and scores are null for rows that predate every model.
    """

    def predict_probabilities(batch: pa.Array, model_indices: pa.Array) -> pa.Array:
        series = batch.drop_null()
        model_indices = np.asarray(model_indices.filter(batch.is_valid()))
        scores = np.empty((len(series), N_CLASSES))
        for model_idx in np.unique(model_indices):
            model_inputs = unpack_series(series.filter(model_indices == model_idx))
            scores[model_indices == model_idx] = np.exp(
                history[model_idx].log_probabilities(*model_inputs)
            )
        return _matrix_to_list_array(scores, batch)

    save_times = ", ".join(f"TIMESTAMP_NTZ'{model.saved_at}'" for model in history)
    eligible_times = f"filter(CAST(array({save_times}) AS ARRAY<TIMESTAMP_NTZ>), saved -> saved <= {time_col})"
    indexed = df.withColumn("_place", F.expr(f"size({eligible_times}) - 1"))
    scorable_series = F.expr(f"IF(_place >= 0, {series_col}, NULL)")
    scores = _nondeterministic_udf(predict_probabilities, "ARRAY<DOUBLE>")(
        scorable_series, "_place"
    )
    return _decide(_with_model_id(indexed.withColumn("probabilities", scores), history))


def register_classifier(
    spark: SparkSession, model: Classifier, name: str = "classify_series"
) -> None:
    """Register a model as the SQL function ``name(text)``, returning the class name or null for invalid text."""

    def predict_class_names(batch: pa.Array) -> pa.Array:
        predictions = np.zeros(len(batch), np.int64)
        null_mask = np.asarray(batch.is_null())
        scores = model.log_probabilities(*unpack_series(batch.drop_null()))
        predictions[~null_mask] = np.exp(scores).argmax(axis=1)
        return pa.array(CLASS_NAMES).take(pa.array(predictions, mask=null_mask))

    spark.udf.register(f"{name}_unchecked", F.arrow_udf(predict_class_names, "STRING"))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING
        RETURN {name}_unchecked(({parse_series_sql("text")}).series_text)
    """)


def _nondeterministic_udf(func, return_type: str):
    """Create an Arrow UDF marked nondeterministic, so filter pushdown never evaluates it twice."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def _decide(scored: DataFrame) -> DataFrame:
    columns = {
        "confidence": F.array_max("probabilities"),
        "class_name": class_name("prediction"),
    }
    return scored.withColumn("prediction", argmax("probabilities")).withColumns(columns)


def _with_model_id(scored: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    ids = ", ".join(f"{model.model_id}L" for model in models)
    model_id = F.expr(f"get(CAST(array({ids}) AS ARRAY<BIGINT>), _place)")
    return scored.withColumn("model_id", model_id).drop("_place")


def _matrix_to_list_array(
    matrix: np.ndarray, nulls_from: pa.Array | None = None
) -> pa.Array:
    """Convert matrix rows to an Arrow list array, inserting a null wherever ``nulls_from`` is null."""
    nulls_from = pa.repeat(True, len(matrix)) if nulls_from is None else nulls_from
    return _build_list_array(pa.array(matrix.ravel()), matrix.shape[1], nulls_from)


def _build_list_array(
    values: pa.Array, lengths: np.ndarray | int, nulls_from: pa.Array
) -> pa.Array:
    offsets = np.zeros(len(nulls_from) + 1, np.int64)
    offsets[1:][np.asarray(nulls_from.is_valid())] = lengths
    offsets = pa.array(offsets.cumsum(), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=nulls_from.is_null())
