"""Serving: classify every series that arrives on a topic. Invalid messages never fail a job."""

from functools import partial
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions.messages import decode_text
from chartwatch.model.classifier import Classifier
from chartwatch.operators.messages import (
    MESSAGE_KEY,
    classify_messages,
    filter_valid_messages,
)
from chartwatch.operators.scoring import score, score_as_of
from chartwatch.session import cached
from chartwatch.sources.commits import AppendTable
from chartwatch.sources.folder import Folder
from chartwatch.sources.model_store import ModelStore, map_model_groups
from chartwatch.sources.tables import MESSAGE_SCHEMA
from chartwatch.sources.topics import EARLIEST, LATEST, Topic
from chartwatch.streaming.job import MicroBatch, StreamJob, checkpoint_path, output_path
from chartwatch.streaming.repeats import deduplicate_stream


def serve(
    spark: SparkSession,
    model: Classifier,
    inputs: Topic,
    outputs: Topic,
    folder: str,
    start: str = LATEST,
) -> StreamJob:
    """Publish the predicted class name for each valid message, preserving its key bytes.

    Invalid messages go to the reject table with their status (see `open_reject_table`). The job is
    stateless and needs no shuffle.
    """
    reject_table = open_reject_table(spark, folder)
    classified = classify_messages(
        inputs.follow(spark, checkpoint_path(folder), start), model
    )
    rejected_value = "IF(status = 'valid', NULL, msg_value) AS msg_value"
    projected = classified.selectExpr(
        *MESSAGE_KEY, "msg_key", rejected_value, "created_at", "status", "class_name"
    )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            outputs.write(
                _to_result_messages(batch_df.where("status = 'valid'")), batch.token
            )
            rejected = batch_df.where("status != 'valid'").drop("class_name")
            if not rejected.isEmpty():
                reject_table.write(rejected, batch.token)

    return StreamJob(projected, write_batch, lambda: outputs.read(spark), folder)


def open_reject_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the table of messages that the `serve` job in ``folder`` could not classify."""
    return AppendTable(spark, f"{folder}/rejects", f"{MESSAGE_SCHEMA}, status STRING")


def serve_each_request_once(
    spark: SparkSession,
    model: Classifier,
    inputs: Topic,
    outputs: Topic,
    folder: str,
    start: str = LATEST,
) -> StreamJob:
    """Publish predictions deduplicated by input key and value bytes, skipping invalid messages.

    Scoring runs first, so the shuffle and the state hold a SHA-256 digest instead of the series.
    """
    messages = filter_valid_messages(
        inputs.follow(spark, checkpoint_path(folder), start)
    )
    hashed = messages.withColumn("digest", F.expr("unhex(sha2(msg_value, 256))"))
    scored = score(hashed, model).select("msg_key", "digest", "class_name")
    results = _to_result_messages(deduplicate_stream(scored, ["msg_key", "digest"]))
    return StreamJob.publishing(results, outputs, folder)


def serve_into_table(
    spark: SparkSession,
    model: Classifier,
    inputs: Topic,
    folder: str,
    start: str = EARLIEST,
) -> StreamJob:
    """Append exactly one row per message, valid or not, tagged with the ``run_no`` that wrote it.

    Run numbers start at 1 and increment each time a job is created on ``folder``.
    """
    runs_folder = Folder(spark, f"{folder}/runs")
    run_no = int(runs_folder.last_name("[0-9]*") or 0) + 1
    runs_folder.write_text(f"{run_no:010d}", spark.sparkContext.applicationId)
    classified = classify_messages(
        inputs.follow(spark, checkpoint_path(folder), start), model
    )
    output_df = classified.withColumn("msg_key", decode_text("msg_key")).selectExpr(
        *MESSAGE_KEY, "msg_key", "class_name", f"{run_no} AS run_no"
    )
    return StreamJob.appending(output_df, folder)


def serve_across_releases(
    spark: SparkSession,
    store: ModelStore,
    inputs: Topic,
    folder: str,
    start: str = EARLIEST,
) -> StreamJob:
    """Classify each valid message with the model version that was active at its event time.

    The store is reread for every batch, so new versions take effect without a restart. For a large
    store, a batch loads only the versions that were active for its messages.
    """
    schema = (
        "partition_id BIGINT, msg_offset BIGINT, model_id BIGINT, class_name STRING"
    )
    table = AppendTable(spark, output_path(folder), schema)

    def classify_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            intervals = pairwise(
                chain([None], store.in_force(batch_df.select("created_at")), [None])
            )
            table.write(
                map_model_groups(
                    intervals, partial(_classify_by_active_model, batch_df)
                ),
                batch.token,
            )

    messages = filter_valid_messages(
        inputs.follow(spark, checkpoint_path(folder), start)
    )
    projected = messages.select(*MESSAGE_KEY, "created_at", "series_text")
    return StreamJob(projected, classify_batch, table.read, folder)


def _classify_by_active_model(messages: DataFrame, intervals: list[tuple]) -> DataFrame:
    """Classify the messages that fall within consecutive model validity intervals.

    Each interval is a ``(model, next_model)`` pair, where ``None`` marks an unbounded end.
    """
    (first_model, _), (_, next_model) = intervals[0], intervals[-1]
    for model, comparison in ((first_model, ">="), (next_model, "<")):
        if model:
            messages = messages.where(
                f"created_at {comparison} TIMESTAMP_NTZ'{model.saved_at}'"
            )
    scored = score_as_of(
        messages, [model for model, _ in intervals if model], "created_at"
    )
    return scored.select(*MESSAGE_KEY, "model_id", "class_name")


def _to_result_messages(classified: DataFrame) -> DataFrame:
    return classified.select("msg_key", F.col("class_name").alias("msg_value"))
