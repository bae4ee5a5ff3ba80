"""Tests for commit-based tables, the model store and the shared directory."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from chartwatch.model.classifier import Classifier
from chartwatch.model.descent import Settings
from chartwatch.model.network import initial_weights
from chartwatch.plans.rescoring import merge_predictions, open_prediction_table
from chartwatch.queries.inputs import saved_models
from chartwatch.session import create_temp_dir, get_shared_dir
from chartwatch.sources.commits import AppendTable, KeyedTable
from chartwatch.sources.model_store import ModelStore, NoUsableModel
from chartwatch.sources.tables import read_table, create_small_df
from tests.compare import assert_same_rows, get_executed_plan


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().count() == 0
    for token in ("a-1", "a-1", "a-11", "1"):
        table.write(spark.range(2), token)
    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(80).selectExpr("IF(id < 79, id, raise_error('lost')) AS id"),
            "b",
        )
    assert not table.has("b")
    assert_same_rows(table.read(), [(0,), (1,)] * 3)
    assert spark.read.parquet(str(tmp_path)).count() == 6


@pytest.mark.parametrize(("n_buckets", "max_runs"), [(1, 16), (3, 1)])
def test_keyed_table_applies_latest_change_per_key(
    spark, tmp_path, n_buckets, max_runs
):
    table = KeyedTable(
        spark, str(tmp_path), "k INT, v STRING", ["k"], n_buckets, max_runs
    )
    for changes in (
        [(1, "a", None), (2, "b", None), (3, "c", None), (None, "d", None)],
        [(1, "e", None), (2, None, True)],
        [(3, None, True), (3, "f", False), (None, "g", None)],
        [(4, "h", None), (5, None, True)],
    ):
        table.write(
            create_small_df(spark, changes, "k INT, v STRING, is_deleted BOOLEAN")
        )
    expected = [(1, "e"), (3, "f"), (4, "h"), (None, "g")]
    assert_same_rows(KeyedTable.open(spark, str(tmp_path)).read(), expected)
    assert_same_rows(table.matching(spark.range(4).toDF("k")), expected[:2])
    table.compact()
    assert_same_rows(table.read(), expected)
    assert "Exchange" not in get_executed_plan(table.read())


def test_merging_unchanged_predictions_writes_no_rows(spark, odd_dir, model, tmp_path):
    table = open_prediction_table(spark, str(tmp_path))
    messages_df = read_table(spark, odd_dir, "input_messages")
    merge_predictions(table, messages_df, model)
    rows_before = table.read().collect()
    merge_predictions(table, messages_df, replace(model, model_id=99))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("commit", "bucket"), rows_before
    )


def test_model_store_round_trips_and_deduplicates_versions(spark, model, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/store")
    larger_model = Classifier(model.normalizer, initial_weights(20, 0))
    model_ids = [
        store.save(version, Settings(version.n_units)).model_id
        for version in (model, model, larger_model)
    ]
    assert model_ids == [1, 1, 2]
    assert store.load().n_units == 20
    assert '"n_units": 20' in store.rows().where("model_id = 2").first().settings
    assert store.load(1).normalizer == model.normalizer
    np.testing.assert_array_equal(store.load(1).weights, model.weights)


def test_invalid_models_are_rejected_and_logged(
    spark, odd_dir, model, tmp_path, caplog
):
    store = ModelStore(spark, f"{tmp_path}/store")
    with pytest.raises(NoUsableModel):
        store.load()
    with pytest.raises(ValueError, match="diverged"):
        store.save(replace(model, weights=model.weights * np.nan))
    for _ in range(2):
        store.copy_from(saved_models(spark, odd_dir))
    assert [version.model_id for version in store.history()] == [9, 2, 3]
    assert "refused model 7" in caplog.text and "wrong_size" in caplog.text
    with pytest.raises(NoUsableModel):
        saved_models(spark, odd_dir).load(7)


def test_temp_dir_is_created_under_shared_dir(spark):
    assert create_temp_dir(spark).startswith(get_shared_dir(spark))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
