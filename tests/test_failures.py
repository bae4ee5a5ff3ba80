"""Test how jobs handle task failures, missing models and invalid input."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chartwatch.operators.corpus import LINE_KEY
from chartwatch.operators.messages import classify_messages
from chartwatch.operators.ordering import number_rows
from chartwatch.plans.datasets import prepare_corpora
from chartwatch.plans.models import ModelDirectory
from chartwatch.plans.publishing import publish_lines
from chartwatch.queries.catalog import all_queries
from chartwatch.queries.inputs import read_corpus_tables
from chartwatch.sources.model_store import NoUsableModel
from chartwatch.sources.tables import read_table
from chartwatch.sources.topics import FolderTopic
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_queries_against_sql import STATEMENTS


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def write_tables_with_models(tables, output_dir, model_ids) -> str:
    models = [row for row in tables["saved_models"] if row[0] in model_ids]
    return made_up.write_tables(output_dir, tables | {"saved_models": models})


def test_task_retries_do_not_change_dataset_or_model(spark, odd_dir, tmp_path):
    lines, corpora = read_corpus_tables(spark, odd_dir)
    baseline_df = prepare_corpora(lines, corpora, f"{tmp_path}/smooth")
    assert_same_rows(
        prepare_corpora(inject_task_failures(lines), corpora, f"{tmp_path}/rough"),
        baseline_df,
    )
    assert_same_rows(
        number_rows(inject_task_failures(lines), [], LINE_KEY),
        number_rows(lines, [], LINE_KEY),
    )
    baseline_model, _ = ModelDirectory(spark, f"{tmp_path}/first").train(
        baseline_df, LINE_KEY, epochs=1
    )
    retried_model, _ = ModelDirectory(spark, f"{tmp_path}/second").train(
        inject_task_failures(baseline_df), LINE_KEY, epochs=1
    )
    np.testing.assert_array_equal(baseline_model.weights, retried_model.weights)


def test_retried_tasks_publish_each_line_once(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "feed_lines")
    topic = FolderTopic(str(tmp_path))
    publish_lines(inject_task_failures(lines), topic)
    publish_lines(lines, topic)
    offsets = topic.read(spark).select("partition_id", "msg_offset").collect()
    assert len(offsets) == len(set(offsets)) == 2 * lines.dropna().count()


@pytest.mark.parametrize(
    "name",
    ["stream_classify", "confusion_matrix", "rescore_upsert", "model_disagreement"],
)
def test_job_requiring_current_model_raises_if_none_is_usable(
    spark, odd_tables, tmp_path, name
):
    with pytest.raises(NoUsableModel):
        all_queries()[name](spark, write_tables_with_models(odd_tables, tmp_path, [7]))


@pytest.mark.parametrize(
    ("name", "model_ids"),
    [
        ("classification_report", [7]),
        ("select_best_model", [7]),
        ("save_load_models", [7]),
        ("stream_model_rollover", []),
        ("model_disagreement", [3, 7]),
        ("rescore_upsert", [3, 7]),
    ],
)
def test_multi_model_queries_handle_zero_or_one_usable_model(
    spark, odd_tables, tmp_path, name, model_ids
):
    data_dir = write_tables_with_models(odd_tables, tmp_path, model_ids)
    assert_matches_sql(all_queries()[name](spark, data_dir), data_dir, STATEMENTS[name])


def test_strict_classification_raises_on_invalid_message(spark, odd_dir, model):
    with pytest.raises(Exception, match="not a valid series"):
        classify_messages(
            read_table(spark, odd_dir, "input_messages"), model, strict=True
        ).collect()
