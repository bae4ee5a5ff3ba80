"""Backfill: run stored lines through the classifier in batches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.functions.messages import format_time_key
from chartwatch.model.classifier import Classifier
from chartwatch.operators.messages import classify_messages
from chartwatch.operators.ordering import number_rows
from chartwatch.sources.commits import AppendTable
from chartwatch.sources.tables import stream_parquet
from chartwatch.streaming.job import MicroBatch, StreamJob, output_path

_LINE_SCHEMA = "feed_id BIGINT, line_no BIGINT, msg_key STRING"
_QUEUE_SCHEMA = f"{_LINE_SCHEMA}, msg_value STRING, batch_no BIGINT"
_PREDICTION_SCHEMA = f"{_LINE_SCHEMA}, class_name STRING, batch_no BIGINT"
_LINE_BLOCK_EXPR = "shiftright(line_no, 14) AS block"


def replay_lines(
    lines: DataFrame, model: Classifier, lines_per_batch: int, folder: str
) -> StreamJob:
    """Classify lines in feed order, at most ``lines_per_batch`` at a time.

    The lines are written once to a queue table partitioned by batch, which is reused on restart.
    The stream reads one marker file per trigger, and micro-batch n processes partition n. Markers
    are interchangeable, so ordering does not depend on file modification times. Set a trigger
    interval to turn the batch size into a rate limit.
    """
    if lines_per_batch < 1:
        raise ValueError("a batch must hold at least one line")
    spark = lines.sparkSession
    layout_token = f"{lines_per_batch}-lines"
    queue = AppendTable(spark, f"{folder}/queue", _QUEUE_SCHEMA, ["batch_no"])
    markers = AppendTable(spark, f"{folder}/tickets", "id BIGINT", ["ticket"])
    table = AppendTable(spark, output_path(folder), _PREDICTION_SCHEMA)
    if not queue.next_number():
        queue.write(_assign_batches(lines, lines_per_batch), layout_token)
    elif not queue.has(layout_token):
        raise ValueError(f"{folder} holds a replay with another batch size")
    if not markers.next_number():
        n_batches = math.ceil(queue.read().count() / lines_per_batch)
        markers.write(spark.range(n_batches).selectExpr("id", "id AS ticket"))

    def classify_batch(batch: MicroBatch) -> None:
        classified = classify_messages(
            queue.read_part(0, f"batch_no={batch.number}"), model
        )
        predictions = classified.select(
            "feed_id", "line_no", "msg_key", "class_name", "batch_no"
        )
        table.write(predictions, batch.token)

    marker_stream = stream_parquet(
        spark, markers.folder.path, markers.schema, maxFilesPerTrigger=1
    )
    return StreamJob(marker_stream, classify_batch, table.read, folder)


def _assign_batches(lines: DataFrame, lines_per_batch: int) -> DataFrame:
    """Convert lines to messages and assign each a ``batch_no``.

    Only the keys are numbered, so the text is shuffled at most once, to join it to its block's
    batch boundaries.
    """
    numbered = number_rows(
        lines.select("feed_id", "line_no"), [], ["feed_id", "line_no"]
    )
    boundaries = (
        numbered.selectExpr(
            "*", _LINE_BLOCK_EXPR, f"position DIV {lines_per_batch} AS number"
        )
        .groupBy("feed_id", "block", "number")
        .agg(F.expr("min(line_no) AS first"))
        .groupBy("feed_id", "block")
        .agg(
            F.expr("min(number) AS first_batch"),
            F.expr("collect_list(first) AS firsts"),
        )
    )
    return (
        lines.selectExpr("*", _LINE_BLOCK_EXPR)
        .join(boundaries, ["feed_id", "block"])
        .select(
            "feed_id",
            "line_no",
            format_time_key("queued_at").alias("msg_key"),
            F.col("line_text").alias("msg_value"),
            F.expr(
                "first_batch + size(filter(firsts, first -> first <= line_no)) - 1 AS batch_no"
            ),
        )
    )
