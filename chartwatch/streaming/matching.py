"""Match the input and result topics to find which inputs got a result within a timeout.

A stream-stream join would pair every input of a hot key with every nearby result, and needs a
watermark to emit unmatched inputs. Instead, events are grouped into time buckets (the ``cell``
column) as wide as the timeout, so a match falls in its input's bucket or the next. Keys and
timestamps are stored by time bucket, and each batch reads and reprocesses only the affected keys
and buckets. Event writes are idempotent, so batches are safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.operators.messages import MESSAGE_KEY, filter_valid_messages
from chartwatch.operators.ordering import running_max
from chartwatch.session import cached
from chartwatch.sources.commits import N_BUCKETS, KeyedTable
from chartwatch.streaming.job import MicroBatch, StreamJob, output_path

_MATCH_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, answered_at TIMESTAMP_NTZ"
_EVENT_KEY = ["msg_key", "created_at"]
_TIME_ORIGIN = "TIMESTAMP_NTZ'0001-01-01'"


def match_results(
    inputs: DataFrame, results: DataFrame, folder: str, timeout_minutes: int = 10
) -> StreamJob:
    """Upsert each valid input's ``answered_at``: its key's first result time within the timeout."""
    spark = inputs.sparkSession
    timeout = f"INTERVAL {int(timeout_minutes)} MINUTES"
    input_events = filter_valid_messages(inputs).selectExpr(
        *MESSAGE_KEY, *_EVENT_KEY, "false AS is_result"
    )
    result_events = results.dropna(subset="msg_key").selectExpr(
        *_EVENT_KEY, "true AS is_result"
    )
    time_bucket = F.expr(f"(created_at - {_TIME_ORIGIN}) DIV {timeout}")
    events = input_events.unionByName(
        result_events, allowMissingColumns=True
    ).withColumn("cell", time_bucket)
    key_cols = "cell", *_EVENT_KEY, *MESSAGE_KEY
    seen_table = KeyedTable(
        spark, f"{folder}/seen", events.schema.toDDL(), key_cols, N_BUCKETS
    )
    table = KeyedTable(spark, output_path(folder), _MATCH_SCHEMA, MESSAGE_KEY)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as new_df:
            candidates = (
                _with_related_events(new_df, seen_table)
                if seen_table.next_number()
                else new_df
            )
            table.write(_join_next_result(candidates, timeout), batch.token)
            seen_table.write(new_df.dropna(subset="msg_key").distinct(), batch.token)

    return StreamJob(events, process_batch, table.read, folder)


def _join_next_result(events: DataFrame, timeout: str) -> DataFrame:
    """Forward as-of join inputs to results by scanning each key's events in reverse time order."""
    with_age = events.selectExpr(
        "*", f"{_TIME_ORIGIN} - created_at AS age", "NOT is_result AS is_input"
    )
    result_age = "IF(is_result, age, NULL)"
    with_next_result = running_max(
        with_age, ["msg_key"], ["age", "is_input"], result_age, "result_age"
    )
    answered_at = f"IF(age - result_age <= {timeout}, {_TIME_ORIGIN} - result_age, NULL) AS answered_at"
    return with_next_result.where("is_input").selectExpr(*MESSAGE_KEY, answered_at)


def _with_related_events(new_df: DataFrame, seen_table: KeyedTable) -> DataFrame:
    """Union new events with the stored inputs they may affect and all candidate results."""
    lookup_keys = (
        new_df.selectExpr("msg_key", "cell AS own_cell")
        .selectExpr("*", "explode(sequence(own_cell - 1, own_cell + 1)) AS near")
        .groupBy(F.col("near").alias("cell"), "msg_key")
        .agg(F.expr("bool_or(near <= own_cell) AS inputs_affected"))
    )
    candidates = seen_table.matching(lookup_keys.drop("inputs_affected")).join(
        lookup_keys, ["cell", "msg_key"]
    )
    related_events = candidates.where("is_result OR inputs_affected")
    return new_df.unionByName(related_events.select(new_df.columns)).distinct()
