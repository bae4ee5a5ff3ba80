"""Batch scoring of stored series with the current model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions.classes import (
    argmax,
    class_name,
    to_class_columns,
    get_step_scores,
)
from chartwatch.operators.corpus import LINE_KEY
from chartwatch.operators.messages import (
    MESSAGE_KEY,
    classify_messages,
    decode_messages,
    filter_valid_messages,
)
from chartwatch.operators.scoring import register_classifier, score, score_steps
from chartwatch.plans.rescoring import merge_predictions, open_prediction_table
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import (
    load_current_model,
    read_labelled_lines,
    saved_models,
    read_valid_feed,
)
from chartwatch.session import create_temp_dir
from chartwatch.sources.tables import read_spread


def classify_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored message with its validation status and, if valid, its predicted class."""
    messages = read_spread(spark, data_dir, "input_messages")
    classified = decode_messages(
        classify_messages(messages, load_current_model(spark, data_dir))
    )
    return classified.select(
        *MESSAGE_KEY, "msg_key", "status", "class_name", "confidence"
    )


CLASSIFY_STORED_MESSAGES_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid")}
SELECT partition_id, msg_offset, {sql.KEY} AS msg_key, status, class_name, confidence
FROM messages LEFT JOIN (SELECT partition_id, msg_offset, class_name, confidence FROM scored)
    USING (partition_id, msg_offset)"""


def classify_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed line using the ``classify_series`` SQL function."""
    register_classifier(spark, load_current_model(spark, data_dir))
    return spark.sql(
        "SELECT feed_id, line_no, classify_series(line_text) AS class_name FROM {lines}",
        lines=read_spread(spark, data_dir, "feed_lines"),
    )


_SCORED_FEED = f"""WITH RECURSIVE {sql.FEED}, {sql.build_scoring_ctes("feed WHERE status = 'valid'")}"""
CLASSIFIED_FEED_SQL = f"""
{_SCORED_FEED}
SELECT feed_id, line_no, class_name FROM feed_lines LEFT JOIN scored USING (feed_id, line_no)"""


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities and prediction for each valid message."""
    columns = (
        *MESSAGE_KEY,
        *to_class_columns("probabilities", "p"),
        "prediction",
        "class_name",
    )
    messages = filter_valid_messages(read_spread(spark, data_dir, "input_messages"))
    return score(messages, load_current_model(spark, data_dir)).select(*columns)


SCORE_SEQUENCES_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid")}
SELECT partition_id, msg_offset, {sql.PROBABILITIES}, prediction, class_name FROM scored"""


def score_any_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each all-numeric message at its final step, regardless of series length."""
    messages = filter_valid_messages(
        read_spread(spark, data_dir, "input_messages"), length=None
    )
    scored = score(messages, load_current_model(spark, data_dir))
    return scored.selectExpr(
        *MESSAGE_KEY, "n_fields AS n_steps", "class_name", "confidence"
    )


SCORE_ANY_LENGTH_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("messages WHERE status IN ('valid', 'bad_length')")}
SELECT partition_id, msg_offset, len(series)::INT AS n_steps, class_name, confidence FROM scored"""


def score_every_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-step class probabilities for valid feed lines, showing when a pattern emerges."""
    step_scores = score_steps(
        read_valid_feed(spark, data_dir), load_current_model(spark, data_dir)
    ).selectExpr("feed_id", "line_no", "posexplode(step_probabilities) AS (step_no, p)")
    return step_scores.select(
        "*", *to_class_columns("p", "p"), argmax("p").alias("prediction")
    ).drop("p")


SCORE_EVERY_STEP_SQL = f"""
{_SCORED_FEED} SELECT feed_id, line_no, step_no, {sql.PROBABILITIES}, prediction FROM every_step"""


def final_step_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid feed lines at every step and return the final step's class probabilities."""
    scored = score_steps(
        read_valid_feed(spark, data_dir), load_current_model(spark, data_dir)
    )
    final_scores = scored.withColumn("p", get_step_scores("step_probabilities"))
    return final_scores.select("feed_id", "line_no", *to_class_columns("p", "p"))


FINAL_STEP_SCORES_SQL = (
    f"{_SCORED_FEED} SELECT feed_id, line_no, {sql.PROBABILITIES} FROM scored"
)


def likeliest_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and probability of the highest-scoring class for each valid feed line."""
    scored = score(
        read_valid_feed(spark, data_dir), load_current_model(spark, data_dir)
    )
    return scored.select("feed_id", "line_no", "prediction", "confidence")


LIKELIEST_CLASS_SQL = (
    f"{_SCORED_FEED} SELECT feed_id, line_no, prediction, confidence FROM scored"
)


def name_line_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each corpus line's label to its class name, or null for lines past the last block."""
    labelled = read_labelled_lines(spark, data_dir)
    return labelled.select(*LINE_KEY, class_name("label").alias("class_name"))


NAME_LINE_CLASSES_SQL = f"""
WITH {sql.LINES} SELECT corpus_id, line_no, {sql.CLASS_NAMES}[label + 1] AS class_name FROM labelled"""


def rescore_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the previous model's predictions, upsert the current model's, and return the table."""
    store = saved_models(spark, data_dir)
    latest_models = store.newest(2) or [store.load()]
    current_model = latest_models[0]
    previous_model = latest_models[-1]
    messages = read_spread(spark, data_dir, "input_messages")
    table = open_prediction_table(spark, create_temp_dir(spark))
    released_at = F.lit(str(current_model.saved_at)).cast("TIMESTAMP_NTZ")
    merge_predictions(
        table, messages.where(F.col("created_at") < released_at), previous_model
    )
    merge_predictions(table, messages, current_model)
    return table.read()


RESCORE_UPSERT_SQL = f"""
WITH RECURSIVE {sql.MESSAGES}, {sql.build_scoring_ctes("valid", "m.age <= 2")},
earlier AS (
    SELECT * FROM scored WHERE age = (SELECT least(count(*), 2) FROM usable)
        AND created_at < (SELECT saved_at FROM usable WHERE age = 1))
SELECT partition_id, msg_offset, n.class_name,
    if(e.class_name = n.class_name, e.model_id, n.model_id) AS model_id,
    nullif(e.class_name, n.class_name) AS old_class_name
FROM scored n LEFT JOIN earlier e USING (partition_id, msg_offset) WHERE n.age = 1"""
