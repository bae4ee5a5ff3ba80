"""Queries that save, load and promote model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.operators.scoring import score, score_with_models
from chartwatch.plans.models import promote_best_model
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import (
    load_current_model,
    load_numbered_files,
    saved_models,
    create_temp_model_store,
    read_valid_feed,
)
from chartwatch.sources.model_store import map_model_groups

_ANSWER = ("class_name", "confidence")


def save_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the usable models through a new store and return one row per weight."""
    store = create_temp_model_store(spark)
    store.copy_from(saved_models(spark, data_dir))
    is_current = F.col("model_id").isin([model.model_id for model in store.newest(1)])
    weights = F.posexplode("weights").alias("weight_no", "weight")
    return store.usable().select(
        "model_id", weights, "norm_mean", "norm_std", is_current.alias("is_current")
    )


SAVE_LOAD_MODELS_SQL = f"""
WITH {sql.MODELS}
SELECT model_id, unnest(range(546))::INT AS weight_no, unnest(weights) AS weight, norm_mean,
    norm_std, age = 1 AS is_current
FROM usable"""


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the current model, then score the feed with it as a release check."""
    model = load_current_model(spark, data_dir)
    store = create_temp_model_store(spark)
    saved_model = store.save(model, model_id=model.model_id)
    scored = score(read_valid_feed(spark, data_dir), store.load(saved_model.model_id))
    return scored.selectExpr(
        "feed_id", "line_no", f"{saved_model.model_id}L AS model_id", *_ANSWER
    )


_VALID_FEED = "feed WHERE status = 'valid'"
_ANSWERS = "SELECT feed_id, line_no, model_id, class_name, confidence FROM scored"
SAVE_MODEL_SQL = (
    f"WITH RECURSIVE {sql.FEED}, {sql.build_scoring_ctes(_VALID_FEED)} {_ANSWERS}"
)


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with every loadable model version, each using its own normalizer."""
    feed = read_valid_feed(spark, data_dir)
    store = saved_models(spark, data_dir)
    columns = "feed_id", "line_no", "model_id", *_ANSWER
    return map_model_groups(
        store.history(), lambda models: score_with_models(feed, models).select(*columns)
    )


LOAD_MODEL_SQL = f"""WITH RECURSIVE {sql.FEED}, {sql.build_scoring_ctes(_VALID_FEED, "true")} {_ANSWERS}"""


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the usable models on the validation split and promote the best one for serving."""
    serving_store = create_temp_model_store(spark)
    return promote_best_model(
        load_numbered_files(spark, data_dir),
        saved_models(spark, data_dir),
        serving_store,
    )


SELECT_BEST_MODEL_SQL = f"""
WITH RECURSIVE {sql.EXAMPLES}, {sql.build_scoring_ctes("examples WHERE split = 'validate'", "true")}
SELECT model_id, coalesce(n, 0) AS n_examples, accuracy, mean_loss,
    (row_number() OVER (ORDER BY accuracy DESC, age))::INT AS model_rank
FROM usable LEFT JOIN (
    SELECT model_id, count(*) AS n, {sql.ACCURACY} AS accuracy, avg({sql.LOSS}) AS mean_loss
    FROM scored GROUP BY ALL) USING (model_id)"""
