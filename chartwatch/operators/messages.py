"""Encode, decode, validate and classify messages in batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import SERIES_LENGTH
from chartwatch.functions.messages import decode_text, strip_whitespace, format_time_key
from chartwatch.functions.series import parse_series
from chartwatch.model.classifier import Classifier
from chartwatch.operators.scoring import score

MESSAGE_KEY = ("partition_id", "msg_offset")


def encode_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with null text and add ``msg_key`` (the enqueue time) and ``msg_value``."""
    return lines.dropna(subset="line_text").withColumns(
        {
            "msg_key": format_time_key("queued_at"),
            "msg_value": strip_whitespace("line_text"),
        }
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the binary key and value to strings, or null if they cannot be decoded."""
    return messages.withColumns(
        {name: decode_text(name) for name in ("msg_key", "msg_value")}
    )


def check_messages(
    messages: DataFrame, length: int | None = SERIES_LENGTH
) -> DataFrame:
    """Parse each message value, adding ``status``, ``n_fields`` and ``series_text``."""
    return messages.select("*", parse_series("msg_value", length=length))


def filter_valid_messages(
    messages: DataFrame, length: int | None = SERIES_LENGTH
) -> DataFrame:
    """Parse messages and keep those that contain a valid series."""
    return check_messages(messages, length).where("status = 'valid'")


def classify_messages(
    messages: DataFrame, model: Classifier, strict: bool = False
) -> DataFrame:
    """Validate and score each message.

    Invalid messages are kept with a null prediction, or fail the query if ``strict`` is set.
    """
    validated = check_messages(messages)
    if strict:
        error = "raise_error('a message is not a valid series: ' || status)"
        validated = validated.withColumn(
            "series_text", F.expr(f"coalesce(series_text, {error})")
        )
    return score(validated, model)
