"""Queries that run the serving jobs until all stored traffic has been processed."""

import math

from pyspark.sql import DataFrame, SparkSession

from chartwatch.functions.messages import decode_text
from chartwatch.operators.messages import decode_messages
from chartwatch.plans.repair import backfill_predictions
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import (
    load_current_model,
    saved_models,
    open_stored_topic,
)
from chartwatch.session import create_temp_dir
from chartwatch.sources.tables import read_table
from chartwatch.sources.topics import EARLIEST, FolderTopic
from chartwatch.streaming.replay import replay_lines
from chartwatch.streaming.serving import (
    serve,
    serve_across_releases,
    serve_each_request_once,
)


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job and return its output topic: each valid input's key and class name."""
    return _run_serving_job(serve, spark, data_dir)


_SCORED = f"""WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid")}"""
STREAM_CLASSIFY_SQL = (
    f"{_SCORED} SELECT {sql.KEY} AS msg_key, class_name AS msg_value FROM scored"
)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job with resent messages deduplicated and return its output topic."""
    results = _run_serving_job(serve_each_request_once, spark, data_dir)
    return results.withColumnRenamed("msg_value", "class_name")


STREAM_DROP_RESENDS_SQL = f"""
{_SCORED}
SELECT {sql.KEY} AS msg_key, class_name
FROM (SELECT DISTINCT msg_key, msg_value, class_name FROM scored)"""


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid message with the model version that was active when it was sent."""
    store = saved_models(spark, data_dir)
    input_topic = open_stored_topic(spark, data_dir, "input_messages")
    return serve_across_releases(
        spark, store, input_topic, create_temp_dir(spark)
    ).drain()


STREAM_MODEL_ROLLOVER_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid", "m.saved_at <= s.created_at")}
SELECT partition_id, msg_offset, arg_min(model_id, age) AS model_id,
    arg_min(class_name, age) AS class_name
FROM valid LEFT JOIN scored USING (partition_id, msg_offset) GROUP BY ALL"""


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feed lines, with a batch size of one quarter of the total, rounded up."""
    lines = read_table(spark, data_dir, "feed_lines")
    model = load_current_model(spark, data_dir)
    lines_per_batch = max(math.ceil(lines.count() / 4), 1)
    return replay_lines(lines, model, lines_per_batch, create_temp_dir(spark)).drain()


STREAM_REPLAY_SQL = f"""
WITH RECURSIVE {sql.FEED}, {sql.build_scoring_ctes("feed WHERE status = 'valid'")}
SELECT feed_id, line_no, strftime(f.queued_at, {sql.KEY_FORMAT}) AS msg_key, class_name,
    (row_number() OVER (ORDER BY feed_id, line_no) - 1) // ((count(*) OVER () + 3) // 4) AS batch_no
FROM feed_lines f LEFT JOIN scored USING (feed_id, line_no)"""


def backfill_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return predictions for valid inputs that have no result in the output topic."""
    message_tables = (
        read_table(spark, data_dir, name)
        for name in ("input_messages", "result_messages")
    )
    model = load_current_model(spark, data_dir)
    temp_dir = create_temp_dir(spark)
    backfilled = backfill_predictions(
        *message_tables,
        model,
        FolderTopic(f"{temp_dir}/answers"),
        f"{temp_dir}/repaired",
    )
    return backfilled.withColumn("msg_key", decode_text("msg_key"))


BACKFILL_MISSING_ANSWERS_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.RESULTS},
asked AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY msg_key ORDER BY created_at, partition_id, msg_offset) AS place
    FROM valid),
told AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY created_at) AS place FROM results),
queue(msg_key, n_results, n_answered) AS (
    SELECT DISTINCT msg_key, 0, 0 FROM asked
    UNION ALL
    SELECT q.msg_key, n_results + 1, n_answered + coalesce(a.created_at <= t.created_at, false)::INT
    FROM queue q
    JOIN told t ON t.msg_key IS NOT DISTINCT FROM q.msg_key AND t.place = n_results + 1
    LEFT JOIN asked a ON a.msg_key IS NOT DISTINCT FROM q.msg_key AND a.place = n_answered + 1),
left_over AS (
    SELECT * FROM asked a WHERE place > (
        SELECT max(n_answered) FROM queue q WHERE q.msg_key IS NOT DISTINCT FROM a.msg_key)),
{sql.build_scoring_ctes("left_over")}
SELECT partition_id, msg_offset, {sql.KEY} AS msg_key, class_name FROM scored"""


def _run_serving_job(job, spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_current_model(spark, data_dir)
    temp_dir = create_temp_dir(spark)
    input_topic = open_stored_topic(spark, data_dir, "input_messages")
    output_topic = FolderTopic(f"{temp_dir}/answers")
    results = job(spark, model, input_topic, output_topic, temp_dir, EARLIEST).drain()
    return decode_messages(results).select("msg_key", "msg_value")
