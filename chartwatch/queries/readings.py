"""Batch and streaming queries that assemble individual readings into series and classify them."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.functions.series import format_series
from chartwatch.operators.readings import (
    split_log_into_series,
    build_sliding_windows,
    build_tumbling_windows,
    find_episodes,
)
from chartwatch.operators.scoring import score
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import load_current_model
from chartwatch.session import create_temp_dir
from chartwatch.sources.tables import read_table, stream_table
from chartwatch.streaming.readings import classify_windows, track_series_status


def format_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each complete window as the comma-separated text that the serving job accepts."""
    windows = build_tumbling_windows(read_table(spark, data_dir, "series_steps"))
    series_text = format_series("series").alias("series_text")
    return windows.select("series_id", "window_no", series_text, "ready_at")


def classify_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify 60-step sliding windows with a stride of 10 to find patterns wherever they start."""
    windows = build_sliding_windows(
        read_table(spark, data_dir, "series_steps"), stride=10
    )
    scored = score(windows, load_current_model(spark, data_dir), "series")
    return scored.select("series_id", "start_step", "class_name", "confidence")


CLASSIFY_SLIDING_WINDOWS_SQL = f"""
WITH RECURSIVE {sql.DEDUPLICATED_STEPS},
spans AS (
    SELECT series_id, step_no AS start_step, list(reading) OVER (
        PARTITION BY series_id ORDER BY step_no
        RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS series
    FROM settled QUALIFY start_step % 10 = 0 AND len(series) = 60),
{sql.build_scoring_ctes("spans")}
SELECT series_id, start_step, class_name, confidence FROM scored"""


def classify_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's time-ordered measurements into 60-step series and classify them."""
    blocks = split_log_into_series(
        read_table(spark, data_dir, "events"), "user_id", "ts", "value", ["event_id"]
    )
    scored = score(blocks, load_current_model(spark, data_dir), "series")
    return scored.select("user_id", "block_no", "end_ts", "class_name", "confidence")


CLASSIFY_EVENT_SERIES_SQL = f"""
WITH RECURSIVE
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value) - 1 AS place
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)),
blocks AS (
    SELECT user_id, place // 60 AS block_no, max(ts) AS end_ts, list(value ORDER BY place) AS series
    FROM ordered GROUP BY ALL HAVING count(*) = 60),
{sql.build_scoring_ctes("blocks")}
SELECT user_id, block_no, end_ts, class_name, confidence FROM scored"""


def abnormal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive windows in which a series has the same abnormal class."""
    windows = build_tumbling_windows(read_table(spark, data_dir, "series_steps"))
    return find_episodes(score(windows, load_current_model(spark, data_dir), "series"))


_SCORED_WINDOWS = (
    f"""WITH RECURSIVE {sql.DEDUPLICATED_STEPS}, {sql.build_scoring_ctes("windows")}"""
)
ABNORMAL_EPISODES_SQL = f"""
{_SCORED_WINDOWS}
SELECT series_id, min(window_no) AS first_window, max(window_no) AS last_window, class_name,
    avg(confidence) AS mean_confidence
FROM (
    SELECT *, window_no - row_number() OVER (
        PARTITION BY series_id, class_name ORDER BY window_no) AS island
    FROM scored WHERE class_name != 'Normal')
GROUP BY series_id, class_name, island"""


def stream_assemble_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble windows from a stream of readings and classify each as soon as it is complete."""
    steps = stream_table(spark, data_dir, "series_steps")
    return classify_windows(
        steps, load_current_model(spark, data_dir), create_temp_dir(spark)
    ).drain()


STREAM_ASSEMBLE_CLASSIFY_SQL = f"""
{_SCORED_WINDOWS} SELECT series_id, window_no, class_name, confidence FROM scored"""


def stream_series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table with the current class of each series, based on its latest 60 steps."""
    steps = stream_table(spark, data_dir, "series_steps")
    return track_series_status(
        steps, load_current_model(spark, data_dir), create_temp_dir(spark)
    ).drain()


STREAM_SERIES_STATUS_SQL = f"""
WITH RECURSIVE {sql.DEDUPLICATED_STEPS},
tails AS (
    SELECT series_id, max(step_no) AS last_step, count(*)::INT AS n_recent,
        list(reading ORDER BY step_no) AS series
    FROM (SELECT * FROM settled QUALIFY step_no > max(step_no) OVER (PARTITION BY series_id) - 60)
    GROUP BY ALL),
{sql.build_scoring_ctes("tails WHERE n_recent = 60")}
SELECT series_id, t.last_step, t.n_recent, class_name, confidence
FROM tails t LEFT JOIN scored USING (series_id)"""
