"""Producer jobs that publish lines of text to a topic from all executors in parallel."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions.messages import local_processing_time
from chartwatch.operators.messages import encode_lines
from chartwatch.sources.commits import AppendTable
from chartwatch.sources.topics import Topic

log = logging.getLogger(__name__)

# The default maximum message size of a Kafka broker, rounded down.
MAX_VALUE_BYTES = 1_000_000

_RECEIPT_SCHEMA = "feed_id BIGINT, line_no BIGINT, topic STRING, msg_key STRING, msg_value STRING, failure STRING"


class DeliveryError(RuntimeError):
    """Raised when one or more messages could not be delivered to the topic."""


def publish_lines(lines: DataFrame, topic: Topic) -> int:
    """Publish each non-null ``line_text`` without parsing it, keyed by its ``queued_at``."""
    return publish(encode_lines(lines), topic)


def publish(messages: DataFrame, topic: Topic, token: str | None = None) -> int:
    """Publish ``msg_key`` and ``msg_value``. Returns the message count once all are delivered."""
    observation = Observation()
    try:
        topic.write(messages.observe(observation, F.count("*").alias("n")), token)
    except (Py4JJavaError, PySparkException, OSError) as error:
        raise DeliveryError(
            f"could not deliver all messages to {topic}: {error}"
        ) from error
    n_delivered = observation.get.get("n", 0)
    log.info("delivered %d messages to %s", n_delivered, topic)
    return n_delivered


def publish_with_receipts(
    lines: DataFrame, topic: Topic, path: str, max_value_bytes: int = MAX_VALUE_BYTES
) -> DataFrame:
    """Publish numbered lines keyed by their send time, and return a delivery receipt for each.

    An oversized value fails without affecting other messages. Messages are timestamped when written
    to an outbox and published from there, so a retried task sends the key recorded in the receipt.
    The outbox is committed to the receipt table at ``path`` (see `open_receipt_table`) only after
    every message in it has been delivered or marked as failed.
    """
    receipts = open_receipt_table(lines.sparkSession, path)
    is_too_large = F.octet_length("msg_value") > max_value_bytes
    messages = encode_lines(
        lines.withColumn("queued_at", local_processing_time())
    ).select(
        "feed_id",
        "line_no",
        F.lit(topic.name).alias("topic"),
        "msg_key",
        F.when(~is_too_large, F.col("msg_value")).alias("msg_value"),
        F.when(is_too_large, f"value is larger than {max_value_bytes} bytes").alias(
            "failure"
        ),
    )
    part_no = receipts.next_number()
    with receipts.pending(messages) as outbox:
        n_delivered = publish(outbox.where("failure IS NULL"), topic)
        log.info("%d messages failed, see %s", outbox.count() - n_delivered, path)
    return receipts.read_part(part_no)


def open_receipt_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table recording each message's topic, key, and value or ``failure``, across all runs."""
    return AppendTable(spark, path, _RECEIPT_SCHEMA)


def build_delivery_report(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count input lines, delivered and failed messages, and delivered bytes for each feed."""
    outcomes = receipts.selectExpr(
        "feed_id", "failure", "octet_length(msg_value) AS n_bytes"
    )
    combined = outcomes.unionByName(
        lines.selectExpr("feed_id", "1 AS line"), allowMissingColumns=True
    )
    return combined.groupBy("feed_id").agg(
        F.expr("count(line) AS n_lines"),
        F.expr("count(n_bytes) AS n_delivered"),
        F.expr("count(failure) AS n_failed"),
        F.expr("coalesce(sum(n_bytes), 0) AS bytes_delivered"),
    )
