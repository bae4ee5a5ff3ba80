"""Streaming topic metrics. Tasks pre-aggregate their rows, and only changed totals are written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import CLASS_NAMES, NORMAL, SERIES_LENGTH
from chartwatch.functions.series import series_steps, standardize
from chartwatch.model.classifier import Classifier, Normalizer
from chartwatch.operators.messages import (
    MESSAGE_KEY,
    classify_messages,
    decode_messages,
    filter_valid_messages,
)
from chartwatch.operators.traffic import CREATED_ON_SQL
from chartwatch.streaming.job import StreamJob


def count_classes(messages: DataFrame, model: Classifier, folder: str) -> StreamJob:
    """Count messages by hour and predicted class. Invalid messages count as ``rejected``."""
    counts = (
        classify_messages(messages, model)
        .groupBy(
            F.window("created_at", "1 hour"),
            F.expr("coalesce(class_name, 'rejected') AS class_name"),
        )
        .count()
    )
    output_df = counts.selectExpr(
        "window.start AS hour_start", "class_name", "count AS n_messages"
    )
    return StreamJob.upserting(output_df, ["hour_start", "class_name"], folder)


def track_input_drift(
    messages: DataFrame, normalizer: Normalizer, folder: str
) -> StreamJob:
    """Compare the daily mean and standard deviation of readings with the training statistics."""
    readings = filter_valid_messages(messages).selectExpr(CREATED_ON_SQL, "series_text")
    daily_stats = (
        readings.select("created_on", series_steps("series_text"))
        .groupBy("created_on")
        .agg(
            F.expr(f"count(*) DIV {SERIES_LENGTH} AS n_messages"),
            F.expr("avg(reading) AS mean_reading"),
            F.expr("stddev_pop(reading) AS std_reading"),
        )
    )
    drift_cols = {
        "mean_shift": standardize("mean_reading", normalizer.mean, normalizer.std),
        "std_ratio": F.col("std_reading") / normalizer.std,
    }
    return StreamJob.upserting(
        daily_stats.withColumns(drift_cols), ["created_on"], folder
    )


def track_abnormal_rate(
    results: DataFrame,
    folder: str,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Track the abnormal prediction rate over sliding windows, deduplicating redeliveries."""
    is_normal = (
        f"IF(msg_value IN {CLASS_NAMES}, msg_value = '{NORMAL}', NULL) AS is_normal"
    )
    flagged = decode_messages(results).selectExpr(*MESSAGE_KEY, "created_at", is_normal)
    deduplicated = flagged.dropDuplicates(list(MESSAGE_KEY))
    window_counts = deduplicated.groupBy(
        F.window("created_at", window_duration, slide_duration)
    ).agg(
        F.expr("count_if(is_normal) AS n_normal"),
        F.expr("count_if(NOT is_normal) AS n_abnormal"),
        F.expr("count_if(is_normal IS NULL) AS n_unknown"),
    )
    rates = window_counts.selectExpr(
        "window.start AS period_start",
        "* EXCEPT (window)",
        "try_divide(n_abnormal, n_normal + n_abnormal) AS abnormal_rate",
    )
    return StreamJob.upserting(rates, ["period_start"], folder)
