"""Queries that encode, publish, consume and validate messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chartwatch.functions.classes import last_step_mask
from chartwatch.functions.messages import decode_text, parse_time_key
from chartwatch.functions.series import series_steps, standardize
from chartwatch.operators.messages import (
    MESSAGE_KEY,
    check_messages,
    decode_messages,
    encode_lines,
    filter_valid_messages,
)
from chartwatch.plans.publishing import (
    build_delivery_report,
    publish_lines,
    publish_with_receipts,
)
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import (
    load_current_model,
    open_stored_topic,
    read_valid_feed,
)
from chartwatch.session import create_temp_dir
from chartwatch.sources.tables import (
    read_spread,
    read_table,
    require_input,
    stream_table,
    table_path,
)
from chartwatch.sources.topics import FolderTopic
from chartwatch.streaming.job import StreamJob
from chartwatch.streaming.landing import land_results


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feed line as a message key and value, without publishing it."""
    encoded = encode_lines(read_table(spark, data_dir, "feed_lines"))
    return encoded.select("feed_id", "line_no", "msg_key", "msg_value")


_SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]+"
ENCODE_MESSAGE_SQL = f"""
SELECT feed_id, line_no, strftime(queued_at, {sql.KEY_FORMAT}) AS msg_key,
    regexp_replace(line_text, '^{_SPACE}|{_SPACE}$', '', 'g') AS msg_value
FROM feed_lines WHERE line_text IS NOT NULL"""


def publish_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer job: publish each feed line, keyed by timestamp, and read the topic back."""
    require_input(spark, table_path(data_dir, "feed_lines"))
    topic = FolderTopic(create_temp_dir(spark))
    publish_lines(read_table(spark, data_dir, "feed_lines"), topic)
    return decode_messages(topic.read(spark)).select("msg_key", "msg_value")


def write_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer: publish feed lines as files arrive and read the topic back."""
    temp_dir = create_temp_dir(spark)
    messages = encode_lines(stream_table(spark, data_dir, "feed_lines"))
    published = StreamJob.publishing(
        messages, FolderTopic(f"{temp_dir}/topic"), temp_dir
    ).drain()
    return decode_messages(published).select("msg_key", "msg_value")


PUBLISHED_MESSAGES_SQL = f"SELECT msg_key, msg_value FROM ({ENCODE_MESSAGE_SQL})"


def report_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with a 1,024-byte message size limit and summarize the delivery receipts per feed."""
    lines = read_table(spark, data_dir, "feed_lines")
    temp_dir = create_temp_dir(spark)
    topic = FolderTopic(f"{temp_dir}/topic")
    return build_delivery_report(
        lines, publish_with_receipts(lines, topic, f"{temp_dir}/receipts", 1024)
    )


REPORT_DELIVERIES_SQL = f"""
SELECT feed_id, count(*) AS n_lines, count(*) FILTER (strlen(msg_value) <= 1024) AS n_delivered,
    count(msg_value) - n_delivered AS n_failed,
    sum(if(strlen(msg_value) <= 1024, strlen(msg_value), 0))::BIGINT AS bytes_delivered
FROM feed_lines LEFT JOIN ({ENCODE_MESSAGE_SQL}) USING (feed_id, line_no) GROUP BY feed_id"""


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of each input message as text."""
    decoded = decode_messages(read_table(spark, data_dir, "input_messages"))
    return decoded.select("msg_key", "msg_value")


_DECODED = f"{sql.KEY} AS msg_key, {sql.VALUE} AS msg_value"
DECODE_MESSAGE_SQL = f"SELECT {_DECODED} FROM input_messages"


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the input topic from its earliest offset and archive the decoded messages."""
    topic = replace(
        open_stored_topic(spark, data_dir, "input_messages"), may_repeat_offsets=False
    )
    return land_results(spark, topic, create_temp_dir(spark)).drain()


READ_TOPIC_STREAM_SQL = f"SELECT * REPLACE ({_DECODED}) FROM input_messages"


def land_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer job: land decoded, deduplicated predictions from the output topic."""
    topic = open_stored_topic(spark, data_dir, "result_messages")
    return land_results(spark, topic, create_temp_dir(spark)).drain()


LAND_PREDICTIONS_SQL = f"WITH {sql.RESULTS} SELECT * REPLACE ({_DECODED}) FROM results"


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input message's key, parsed key timestamp and payload validation status."""
    return check_messages(read_spread(spark, data_dir, "input_messages")).select(
        *MESSAGE_KEY,
        decode_text("msg_key").alias("msg_key"),
        parse_time_key("msg_key").alias("key_time"),
        "status",
        "n_fields",
    )


VALIDATE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_id, msg_offset, {sql.KEY} AS msg_key, {sql.KEY_TIME} AS key_time, status,
    if(status = 'bad_bytes', NULL, len(fields))::INT AS n_fields
FROM messages"""


def parse_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid feed line into one row per reading."""
    return read_valid_feed(spark, data_dir).select(
        "feed_id", "line_no", series_steps("series_text")
    )


PARSE_SERIES_CSV_SQL = f"""
WITH {sql.FEED}
SELECT feed_id, line_no, step_no, reading FROM {sql.unnest_steps("feed WHERE status = 'valid'")}"""


def standardize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each valid message's readings with the current model's normalizer."""
    normalizer = load_current_model(spark, data_dir).normalizer
    messages = filter_valid_messages(read_spread(spark, data_dir, "input_messages"))
    steps = messages.select(*MESSAGE_KEY, series_steps("series_text"))
    z_score = standardize("reading", normalizer.mean, normalizer.std)
    return steps.select(*MESSAGE_KEY, "step_no", z_score.alias("z"))


STANDARDIZE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}, {sql.MODELS}
SELECT partition_id, msg_offset, step_no, (reading - norm_mean) / norm_std AS z
FROM {sql.unnest_steps("valid")} JOIN usable ON age = 1"""


def mask_last_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode numeric messages of any length into steps, with a mask that flags the last step."""
    messages = filter_valid_messages(
        read_spread(spark, data_dir, "input_messages"), length=None
    )
    steps = messages.select(*MESSAGE_KEY, "n_fields", series_steps("series_text"))
    return steps.withColumn("label_mask", last_step_mask("step_no", "n_fields")).drop(
        "n_fields"
    )


MASK_LAST_STEPS_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_id, msg_offset, step_no, reading, (step_no = len(series) - 1)::INT AS label_mask
FROM {sql.unnest_steps("messages WHERE status IN ('valid', 'bad_length')")}"""
