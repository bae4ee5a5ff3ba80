"""End-to-end pipeline from raw corpora to landed predictions, used as a release smoke test."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import TEST
from chartwatch.model.descent import Settings
from chartwatch.operators.corpus import LINE_KEY
from chartwatch.operators.splits import SHUFFLE_SEED
from chartwatch.plans.datasets import prepare_corpora
from chartwatch.plans.models import ModelDirectory
from chartwatch.plans.publishing import publish
from chartwatch.sources.topics import EARLIEST, FolderTopic
from chartwatch.streaming.landing import land_results
from chartwatch.streaming.serving import serve
from chartwatch.training.fitting import EPOCHS


def run_workflow(
    lines: DataFrame,
    corpora: DataFrame,
    output_dir: str,
    seed: int = SHUFFLE_SEED,
    settings: Settings = Settings(),
    epochs: int = EPOCHS,
) -> DataFrame:
    """Prepare data, train a model, run the test split through serving and land the predictions.

    Returns every prepared series with its predicted ``class_name``, if any. Each run uses isolated
    topics under ``output_dir/rehearsals``, so it never reads an earlier model's predictions.
    """
    spark = lines.sparkSession
    run_dir = f"{output_dir}/rehearsals/{uuid.uuid4().hex}"
    series = prepare_corpora(lines, corpora, f"{output_dir}/dataset", seed)
    models = ModelDirectory(spark, f"{output_dir}/model")
    models.train(series, LINE_KEY, settings, epochs)

    input_topic = FolderTopic(f"{run_dir}/inputs")
    output_topic = FolderTopic(f"{run_dir}/answers")
    keyed_series = series.withColumn("msg_key", F.concat_ws(":", *LINE_KEY))
    test_series = keyed_series.where(f"split = '{TEST}'")
    publish(test_series.selectExpr("msg_key", "series_text AS msg_value"), input_topic)
    serve(
        spark,
        models.store.load(),
        input_topic,
        output_topic,
        f"{run_dir}/serving",
        EARLIEST,
    ).drain()
    results = land_results(spark, output_topic, f"{run_dir}/landed").drain()

    predictions = results.selectExpr("msg_key", "msg_value AS class_name")
    return keyed_series.join(predictions, "msg_key", "left").select(
        *LINE_KEY, "label", "split", "class_name"
    )
