"""Track the served model's live accuracy as ground-truth labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.model.classifier import Classifier
from chartwatch.operators.examples import (
    EXAMPLE_KEY,
    NumberedFiles,
    validate_features,
    validate_labels,
)
from chartwatch.operators.metrics import with_row_metrics
from chartwatch.operators.scoring import score
from chartwatch.sources.commits import AppendTable, KeyedTable
from chartwatch.streaming.job import StreamJob, output_path
from chartwatch.streaming.pairing import pair_arrivals

_PREDICTION_COLUMNS = (*EXAMPLE_KEY, "landed_on", "prediction", "probabilities")
_PREDICTION_SCHEMA = (
    "dataset_id BIGINT, split STRING, file_no BIGINT, landed_on DATE, prediction INT,"
    " probabilities ARRAY<DOUBLE>"
)
_DAILY_TOTALS_SCHEMA = "landed_on DATE, n_answered BIGINT, n_labelled BIGINT, n_correct BIGINT, loss DOUBLE"
_VALID_FILE_FILTER = "is_valid AND split IS NOT NULL"


def track_live_accuracy(
    files: NumberedFiles, model: Classifier, folder: str
) -> StreamJob:
    """Score each series on arrival and update that day's metrics once its label is available.

    The features and labels in ``files`` must be streaming DataFrames. Only predictions are buffered
    while waiting for labels, not the full series.
    """
    spark = files.ranges.sparkSession
    predictions = open_live_prediction_table(spark, folder)
    daily_totals = KeyedTable(
        spark, output_path(folder), _DAILY_TOTALS_SCHEMA, ["landed_on"]
    )

    def write_predictions_and_totals(pairs: DataFrame, token: str) -> None:
        predictions.write(pairs.where("has_landed").select(*_PREDICTION_COLUMNS), token)
        increments = with_row_metrics(pairs.where("has_landed OR is_whole")).selectExpr(
            "landed_on",
            "bigint(has_landed) AS n_answered",
            "bigint(is_whole) AS n_labelled",
            "bigint(is_whole AND is_correct) AS n_correct",
            "IF(is_whole, loss, 0) AS loss",
        )
        combined = increments.unionByName(
            daily_totals.matching(increments.select("landed_on"))
        )
        sums = (F.sum(name).alias(name) for name in increments.columns[1:])
        daily_totals.write(combined.groupBy("landed_on").agg(*sums), token)

    def read_daily_metrics() -> DataFrame:
        return daily_totals.read().selectExpr(
            "landed_on",
            "n_answered",
            "n_labelled",
            "try_divide(n_correct, n_labelled) AS accuracy",
            "try_divide(loss, n_labelled) AS mean_loss",
        )

    series = validate_features(files.features).where(_VALID_FILE_FILTER)
    scored = score(series, model).withColumn("landed_on", F.expr("date(modified_at)"))
    labels = (
        validate_labels(files.labels)
        .where(_VALID_FILE_FILTER)
        .select(*EXAMPLE_KEY, "label")
    )
    arrivals = scored.select(*_PREDICTION_COLUMNS).unionByName(
        labels, allowMissingColumns=True
    )
    return StreamJob(
        arrivals,
        pair_arrivals(arrivals, files.ranges, folder, write_predictions_and_totals),
        read_daily_metrics,
        folder,
    )


def open_live_prediction_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the table of predictions written by the `track_live_accuracy` job in ``folder``."""
    return AppendTable(spark, f"{folder}/answers", _PREDICTION_SCHEMA)
