"""Consume result messages from a topic into a table."""

from pyspark.sql import SparkSession

from chartwatch.operators.messages import MESSAGE_KEY, decode_messages
from chartwatch.sources.topics import EARLIEST, Topic
from chartwatch.streaming.job import StreamJob, checkpoint_path


def land_results(spark: SparkSession, topic: Topic, folder: str) -> StreamJob:
    """Decode each message and append it exactly once, starting from the earliest offset.

    Spark reads broker offsets exactly once, so only delivery archives need stateful deduplication.
    """
    messages = topic.follow(spark, checkpoint_path(folder), EARLIEST)
    if topic.may_repeat_offsets:
        messages = messages.dropDuplicates(list(MESSAGE_KEY))
    return StreamJob.appending(decode_messages(messages), folder)
