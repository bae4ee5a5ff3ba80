"""Monitoring queries for live traffic: drift, lost and late messages, and missing results."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.model.classifier import Classifier
from chartwatch.operators import traffic
from chartwatch.operators.messages import filter_valid_messages
from chartwatch.operators.scoring import score, score_with_models
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import load_current_model, saved_models
from chartwatch.session import create_temp_dir
from chartwatch.sources.model_store import map_model_groups
from chartwatch.sources.numbered_files import stream_file_tables
from chartwatch.sources.tables import read_spread, read_table, stream_table
from chartwatch.streaming.accuracy import track_live_accuracy
from chartwatch.streaming.lateness import flag_late_messages
from chartwatch.streaming.matching import match_results
from chartwatch.streaming.monitors import (
    count_classes,
    track_abnormal_rate,
    track_input_drift,
)

_INPUTS = "input_messages"
_RESULTS = "result_messages"


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's predictions on live traffic with each earlier model's."""
    store = saved_models(spark, data_dir)
    current_model = store.load()
    messages = filter_valid_messages(read_spread(spark, data_dir, _INPUTS))

    def compare_with_current(earlier_models: list[Classifier]) -> DataFrame:
        scored = score_with_models(messages, [*earlier_models, current_model])
        return traffic.compare_model_predictions(scored, current_model.model_id)

    return map_model_groups(
        (m for m in store.history() if m.model_id != current_model.model_id),
        compare_with_current,
    )


MODEL_DISAGREEMENT_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid", "true")}
SELECT e.model_id, e.class_name, c.class_name AS current_class_name, count(*) AS n_messages
FROM scored e JOIN scored c USING (partition_id, msg_offset)
WHERE e.age > 1 AND c.age = 1 GROUP BY ALL"""


def class_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift (PSI) of each day's predicted class distribution from all prior days."""
    messages = filter_valid_messages(read_spread(spark, data_dir, _INPUTS))
    return traffic.compute_class_psi(
        score(messages, load_current_model(spark, data_dir))
    )


CLASS_MIX_DRIFT_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid")},
dated AS (SELECT created_at::DATE AS sent_on, prediction FROM scored),
shares AS (
    SELECT created_on, count(*) FILTER (sent_on = created_on) AS n_messages,
        count(*) FILTER (sent_on < created_on) AS n_before,
        (count(*) FILTER (sent_on = created_on AND prediction = k) + 1) / (n_messages + 6) AS a,
        (count(*) FILTER (sent_on < created_on AND prediction = k) + 1) / (n_before + 6) AS b
    FROM (SELECT DISTINCT sent_on AS created_on, unnest(range(6)) AS k FROM dated)
    JOIN dated ON sent_on <= created_on GROUP BY created_on, k)
SELECT created_on, n_messages, n_before, sum((a - b) * ln(a / b)) FILTER (n_before > 0) AS psi
FROM shares GROUP BY ALL"""


def reconcile_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per key, whether the output topic has one result for every valid input."""
    inputs = read_spread(spark, data_dir, _INPUTS)
    results = read_table(spark, data_dir, _RESULTS)
    return traffic.reconcile_message_counts(inputs, results)


RECONCILE_TOPICS_SQL = f"""
WITH {sql.MESSAGES}, {sql.RESULTS},
sent AS (
    SELECT {sql.KEY} AS name, count(*) AS n_all, count(*) FILTER (status = 'valid') AS n_good
    FROM messages GROUP BY ALL),
answered AS (SELECT {sql.KEY} AS name, count(*) AS n_answers FROM results GROUP BY ALL)
SELECT name AS msg_key, coalesce(n_all, 0) AS n_inputs, coalesce(n_good, 0) AS n_valid,
    coalesce(n_answers, 0) AS n_results,
    ['missing', 'balanced', 'surplus'][sign(n_results - n_valid) + 2] AS verdict
FROM sent FULL JOIN answered USING (name) WHERE name IS NOT NULL"""


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use offsets to count lost and redelivered messages in each partition of both topics."""
    inputs = read_table(spark, data_dir, _INPUTS).selectExpr("'input' AS topic", "*")
    results = read_table(spark, data_dir, _RESULTS).selectExpr("'result' AS topic", "*")
    return traffic.audit_offsets(inputs.unionByName(results), ["topic"])


AUDIT_TOPIC_OFFSETS_SQL = """
SELECT topic, partition_id, count(DISTINCT msg_offset) AS n_messages,
    count(*) - n_messages AS n_redelivered, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS n_gaps,
    sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(0, msg_offset - 1 - lag(msg_offset) OVER (
        PARTITION BY topic, partition_id ORDER BY msg_offset)) AS gap
    FROM (
        SELECT 'input' AS topic, * FROM input_messages
        UNION ALL SELECT 'result', * FROM result_messages))
GROUP BY topic, partition_id"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-step percentiles of live readings, as control limits robust to outliers."""
    return traffic.estimate_value_percentiles(read_spread(spark, data_dir, _INPUTS))


def approx_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys and values per day to detect key collisions and resent messages."""
    return traffic.estimate_daily_cardinality(read_table(spark, data_dir, _INPUTS))


def approx_result_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles, from the timestamp in a message's key to its result."""
    return traffic.estimate_latency_percentiles(read_table(spark, data_dir, _RESULTS))


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly counts of each predicted class and of rejected messages."""
    messages = stream_table(spark, data_dir, _INPUTS)
    return count_classes(
        messages, load_current_model(spark, data_dir), create_temp_dir(spark)
    ).drain()


STREAM_CLASS_COUNTS_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid")}
SELECT date_trunc('hour', m.created_at) AS hour_start,
    coalesce(class_name, 'rejected') AS class_name, count(*) AS n_messages
FROM messages m LEFT JOIN scored USING (partition_id, msg_offset) GROUP BY ALL"""


def stream_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily statistics of streamed readings with the current model's training data."""
    messages = stream_table(spark, data_dir, _INPUTS)
    model = load_current_model(spark, data_dir)
    return track_input_drift(messages, model.normalizer, create_temp_dir(spark)).drain()


STREAM_INPUT_DRIFT_SQL = f"""
WITH {sql.MESSAGES}, {sql.MODELS}
SELECT days.*, (mean_reading - norm_mean) / norm_std AS mean_shift,
    std_reading / norm_std AS std_ratio
FROM (
    SELECT created_at::DATE AS created_on, count(*) FILTER (step_no = 0) AS n_messages,
        avg(reading) AS mean_reading, stddev_pop(reading) AS std_reading
    FROM {sql.unnest_steps("valid")} GROUP BY ALL) days
JOIN usable ON age = 1"""


def stream_abnormal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the rate of abnormal results over a one-hour window that slides every 15 minutes."""
    results = stream_table(spark, data_dir, _RESULTS)
    return track_abnormal_rate(results, create_temp_dir(spark)).drain()


STREAM_ABNORMAL_RATE_SQL = f"""
WITH {sql.RESULTS}
SELECT period_start, count(*) FILTER (place = 1) AS n_normal,
    count(*) FILTER (place > 1) AS n_abnormal, count(*) FILTER (place IS NULL) AS n_unknown,
    n_abnormal / nullif(n_normal + n_abnormal, 0) AS abnormal_rate
FROM (
    SELECT list_position({sql.CLASS_NAMES}, {sql.VALUE}) AS place,
        time_bucket(INTERVAL 15 MINUTES, created_at)
            - to_minutes(15 * unnest(range(4))) AS period_start
    FROM results)
GROUP BY period_start"""


def stream_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each valid input got a result with its key within ten minutes."""
    inputs, results = (
        stream_table(spark, data_dir, name) for name in (_INPUTS, _RESULTS)
    )
    return match_results(inputs, results, create_temp_dir(spark)).drain()


STREAM_MATCH_RESULTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT m.partition_id, m.msg_offset, min(r.created_at) AS answered_at
FROM valid m LEFT JOIN result_messages r ON m.msg_key = r.msg_key
    AND r.created_at BETWEEN m.created_at AND m.created_at + INTERVAL 10 MINUTES
GROUP BY ALL"""


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input messages over ten minutes older than the latest seen so far in their partition."""
    return flag_late_messages(
        stream_table(spark, data_dir, _INPUTS), create_temp_dir(spark)
    ).drain()


STREAM_LATE_MESSAGES_SQL = """
SELECT partition_id, msg_offset, created_at,
    max(created_at) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS newest_before
FROM input_messages QUALIFY newest_before > created_at + INTERVAL 10 MINUTES"""


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current model's daily accuracy from series and labels that arrive in any order."""
    files = stream_file_tables(spark, data_dir)
    model = load_current_model(spark, data_dir)
    return track_live_accuracy(files, model, create_temp_dir(spark)).drain()


_LANDED = """(
    SELECT f.series, f.modified_at, m.label
    FROM features f LEFT JOIN marks m USING (dataset_id, split, file_no)
    WHERE f.in_range AND status = 'valid')"""
STREAM_LIVE_ACCURACY_SQL = f"""
WITH RECURSIVE {sql.EXAMPLES}, {sql.build_scoring_ctes(_LANDED)}
SELECT modified_at::DATE AS landed_on, count(*) AS n_answered, count(label) AS n_labelled,
    {sql.ACCURACY} AS accuracy, avg({sql.LOSS}) FILTER (label IS NOT NULL) AS mean_loss
FROM scored GROUP BY ALL"""
