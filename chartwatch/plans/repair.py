"""Backfill the output topic after an outage by scoring inputs that have no result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.model.classifier import Classifier
from chartwatch.operators.lookup import lookup_join
from chartwatch.operators.messages import MESSAGE_KEY, filter_valid_messages
from chartwatch.operators.ordering import running_counts
from chartwatch.operators.scoring import score
from chartwatch.plans.publishing import publish
from chartwatch.session import materialize
from chartwatch.sources.commits import AppendTable
from chartwatch.sources.topics import Topic

_REPAIRED_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, msg_key BINARY, class_name STRING"
)


def backfill_predictions(
    inputs: DataFrame, results: DataFrame, model: Classifier, topic: Topic, path: str
) -> DataFrame:
    """Publish a prediction for each unmatched input and return all predictions backfilled so far.

    Backfilled inputs are recorded at ``path`` and skipped by later runs. If a run fails between
    publishing and committing, the retry publishes the same predictions with the same idempotency
    token, which a folder topic deduplicates.
    """
    backfill_table = AppendTable(inputs.sparkSession, path, _REPAIRED_SCHEMA)
    key_cols = list(MESSAGE_KEY)
    missing = materialize(
        find_unmatched_inputs(inputs, results).join(
            backfill_table.read(), key_cols, "left_anti"
        )
    )
    n_missing, digest = missing.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    if n_missing:
        scored = score(
            filter_valid_messages(inputs.join(missing, key_cols, "left_semi")), model
        )
        with backfill_table.pending(
            scored.select(*key_cols, "msg_key", "class_name")
        ) as predictions:
            messages = predictions.selectExpr("msg_key", "class_name AS msg_value")
            publish(messages, topic, f"repair-{n_missing}-{digest}")
    return backfill_table.read()


def find_unmatched_inputs(inputs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the valid inputs left unmatched after FIFO matching of results to inputs by key.

    A result is orphaned if its key has no pending input. The number of orphans per key is the
    maximum excess of the running result count over the running input count, and the remaining
    results match the oldest inputs. Matching therefore needs only running counts, which are
    distributed across tasks even for a hot key. Null keys are treated as equal.
    """
    key_expr = "coalesce(concat(X'01', msg_key), X'00') AS key"
    input_events = filter_valid_messages(inputs).selectExpr(
        *MESSAGE_KEY, key_expr, "created_at", "false AS is_result"
    )
    result_events = results.selectExpr(
        *MESSAGE_KEY, key_expr, "created_at", "true AS is_result"
    ).distinct()
    order_cols = "created_at", "is_result", *MESSAGE_KEY
    count_conditions = {"n_inputs": "NOT is_result", "n_results": "is_result"}
    event_counts = materialize(
        running_counts(
            input_events.union(result_events), ["key"], order_cols, count_conditions
        )
    )
    key_totals = event_counts.groupBy("key").agg(
        F.expr("max(n_results) - greatest(max(n_results - n_inputs), 0) AS n_answered"),
        F.expr("max(n_inputs) AS n_asked"),
    )
    incomplete_keys = materialize(key_totals.where("n_answered < n_asked"))
    ranked_inputs = lookup_join(
        event_counts.where("NOT is_result"), incomplete_keys, ["key"], "n_inputs"
    )
    return ranked_inputs.where("n_inputs > n_answered").select(*MESSAGE_KEY)
