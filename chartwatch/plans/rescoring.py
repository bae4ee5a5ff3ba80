"""Keep a prediction table in sync with model changes by upserting only new or changed rows."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.model.classifier import Classifier
from chartwatch.operators.messages import MESSAGE_KEY, filter_valid_messages
from chartwatch.operators.scoring import score
from chartwatch.sources.commits import KeyedTable

_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, class_name STRING, model_id BIGINT,"
    " old_class_name STRING"
)


def open_prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds each message's prediction, model ID and previous prediction."""
    return KeyedTable(spark, path, _SCHEMA, MESSAGE_KEY)


def merge_predictions(
    table: KeyedTable, messages: DataFrame, model: Classifier
) -> None:
    """Score the valid messages with a saved model and upsert new or changed predictions.

    The write is one atomic commit: readers see the previous snapshot until it completes.
    """
    predictions = score(filter_valid_messages(messages), model).select(
        *MESSAGE_KEY, "class_name"
    )
    existing = table.read().selectExpr(*MESSAGE_KEY, "class_name AS old_class_name")
    changed = predictions.join(existing, list(MESSAGE_KEY), "left").where(
        "class_name IS DISTINCT FROM old_class_name"
    )
    model_id_expr = f"{model.model_id}L AS model_id"
    table.write(
        changed.selectExpr(*predictions.columns, model_id_expr, "old_class_name")
    )
