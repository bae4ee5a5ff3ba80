"""Check that job cost scales with the current batch or load, not with accumulated history."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from chartwatch.plans.refresh import LatestSeries
from chartwatch.queries.catalog import all_queries
from chartwatch.queries.inputs import read_corpus_tables, saved_models
from chartwatch.sources.commits import AppendTable, KeyedTable
from chartwatch.sources.folder import Folder
from chartwatch.sources.model_store import ModelStore
from chartwatch.sources.numbered_files import stream_file_tables
from chartwatch.sources.tables import read_table
from chartwatch.sources.topics import EARLIEST
from chartwatch.streaming.importing import import_arriving_files
from chartwatch.streaming.lateness import flag_late_messages
from chartwatch.streaming.matching import match_results
from chartwatch.streaming.serving import serve
from tests.compare import assert_matches_sql, assert_same_rows, count_scanned_rows
from tests.made_up import timestamp_at, text, write_tables
from tests.scene import INPUTS, RESULTS
from tests.test_queries_against_sql import STATEMENTS


@pytest.fixture
def lookups(monkeypatch):
    """Record the matched row count, scanned row count and buckets of each ``KeyedTable`` lookup."""
    lookup_stats = []
    original_matching = KeyedTable.matching

    def record_lookup(table, keys_df):
        matched_df = original_matching(table, keys_df)
        buckets = set(re.findall(r"bucket=\d+", " ".join(matched_df.inputFiles())))
        lookup_stats.append(
            (matched_df.count(), count_scanned_rows(matched_df), buckets)
        )
        return matched_df

    monkeypatch.setattr(KeyedTable, "matching", record_lookup)
    return lookup_stats


def test_serving_does_not_list_large_commit_history(scene, monkeypatch):
    for commit_no in range(20_000):
        Path(scene.answers.path, f"commit={commit_no:010d}").mkdir(parents=True)
    scene.arrive(input_messages=[(0, 0, b"key", text(0, 0).encode(), timestamp_at())])
    calls = Counter()
    listed_names = []
    original_has = Folder.has
    original_names = Folder.names_descending
    monkeypatch.setattr(
        Folder, "has", lambda *args: calls.update(["has"]) or original_has(*args)
    )
    monkeypatch.setattr(
        Folder,
        "names_descending",
        lambda *args: listed_names.extend(original_names(*args))
        or original_names(*args),
    )
    job = serve(
        scene.spark,
        scene.model,
        scene.topic(INPUTS),
        scene.answers,
        scene.job,
        EARLIEST,
    )
    job.start().awaitTermination()
    assert not listed_names and calls["has"] < 100
    assert (
        scene.spark.read.parquet(f"{scene.answers.path}/commit=0000020000").count() == 1
    )
    assert not Path(scene.job, "rejects").exists()


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", lambda *_: None)
        table.write(spark.range(1), "stopped")
    table.write(spark.range(1, 2), "other")
    assert not table.has("stopped")
    table.write(spark.range(1), "stopped")
    assert_same_rows(table.read(), [(0,), (1,)])


def test_small_changes_are_compacted_without_rewriting_the_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, v BIGINT", ["id"], n_buckets=2, max_runs=3
    )
    table.write(spark.range(50_000).selectExpr("id", "xxhash64(id) AS v"))
    for n in range(8):
        table.write(
            spark.range(n, n + 2).selectExpr("id", "0L AS v", f"id = {n} AS is_deleted")
        )
    assert (
        table.read().count() == 49_992 and table.read().where("v = 0").first().id == 8
    )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 6
    assert spark.read.parquet(str(tmp_path)).count() < 50_100


def test_matching_reads_only_state_relevant_to_batch(scene, lookups):
    payload = text(0, 0).encode()
    for day, n_old in enumerate([100, 30_000]):
        old_results = [
            (1, 10**6 * day + n, b"key", None, timestamp_at(-100 - n / 30, day))
            for n in range(n_old)
        ]
        scene.arrive(
            input_messages=[(0, day, b"key", payload, timestamp_at(1440 * day))],
            result_messages=old_results,
        )
        match_results(scene.stream(INPUTS), scene.stream(RESULTS), scene.job).drain()
        scene.arrive(
            result_messages=[(0, day, b"key", None, timestamp_at(1440 * day + 1))]
        )
        matched_df = match_results(
            scene.stream(INPUTS), scene.stream(RESULTS), scene.job
        ).drain()
        n_matched, n_scanned, buckets = lookups[-1]
        assert n_matched == 1 and n_scanned < 5000 and len(buckets) <= 3
    assert_same_rows(matched_df, [(0, 0, timestamp_at(1)), (0, 1, timestamp_at(1441))])


def test_new_feature_file_joins_label_without_scanning_all_orphans(scene, lookups):
    scene.arrive(split_ranges=[(1, "train", 0, 10**9)], feature_files=[])
    for file_no, orphan_file_nos in enumerate([range(2, 100), range(10**4, 10**5)]):
        labels = [
            (1, f"train/labels/{n}.csv", "3", timestamp_at())
            for n in (file_no, *orphan_file_nos)
        ]
        scene.arrive(label_files=labels)
        import_arriving_files(
            stream_file_tables(scene.spark, scene.data), scene.job
        ).drain()
        scene.arrive(
            feature_files=[
                (1, f"train/features/{file_no}.csv", text(3, 0, "\n"), timestamp_at())
            ]
        )
        files = stream_file_tables(scene.spark, scene.data)
        imported_df = import_arriving_files(files, scene.job).drain()
        n_matched, n_scanned, buckets = lookups[-1]
        assert n_matched == 1 and n_scanned < 20_000 and len(buckets) == 1
    assert_same_rows(imported_df.select("file_no", "label"), [(0, 3), (1, 3)])


def test_lateness_check_reads_only_last_offset_block_for_ordered_input(scene, lookups):
    for offsets in (range(100_000), [100_000]):
        scene.arrive(
            input_messages=[
                (0, n, None, None, timestamp_at(n % 100_000)) for n in offsets
            ]
        )
        late_df = flag_late_messages(scene.stream(INPUTS), scene.job).drain()
    assert lookups[-1][0] == 100_000 % 2**14
    assert_same_rows(late_df, [(0, 100_000, timestamp_at(0), timestamp_at(99_999))])


def test_merge_reads_only_buckets_of_loaded_sources(
    spark, medium_dir, tmp_path, lookups
):
    lines, corpora = read_corpus_tables(spark, medium_dir)
    table = LatestSeries(spark, str(tmp_path))
    table.merge(lines, corpora)
    table.merge(lines, corpora.where(corpora.corpus_id == corpora.first().corpus_id))
    assert (
        len(lookups[-1][2])
        == 1
        < len(list(tmp_path.glob("commit=0000000000/bucket=*")))
    )


def test_model_store_reads_compacted_table_after_many_saves(
    spark, model, tmp_path, monkeypatch
):
    monkeypatch.setattr("chartwatch.sources.model_store._MOST_LISTED_COMMITS", 1)
    store = ModelStore(spark, str(tmp_path))
    for i in range(5):
        with monkeypatch.context() as patch:
            if i == 2:
                patch.setattr(KeyedTable, "write", lambda *_: None)
            store.save(replace(model, weights=model.weights + i))
    assert [version.model_id for version in store.history()] == [1, 2, 3, 4, 5]
    assert all("_compacted" in path for path in store.rows().inputFiles())


@pytest.fixture(scope="module")
def many_versions(tmp_path_factory):
    """Write 1,500 model versions, two per timestamp, and one series per input type."""
    weights = np.random.default_rng(0).normal(0, 0.5, (1500, 546)).tolist()
    paths = [f"{split}/{{}}/0.csv" for split in ("validate", "test")]
    tables = {
        "saved_models": [
            (n, timestamp_at(n // 2), 30.0, 10.0, model_weights)
            for n, model_weights in enumerate(weights)
        ],
        "input_messages": [(0, 0, None, text(0, 0).encode(), timestamp_at(300))],
        "feed_lines": [(0, 0, text(1, 0), timestamp_at())],
        "feature_files": [
            (1, path.format("features"), text(2, 0, "\n"), timestamp_at())
            for path in paths
        ],
        "label_files": [
            (1, path.format("labels"), "2", timestamp_at()) for path in paths
        ],
        "split_ranges": [(1, split, 0, 0) for split in ("validate", "test")],
    }
    return write_tables(tmp_path_factory.mktemp("versions"), tables)


@pytest.mark.parametrize(
    "name",
    ["load_model", "classification_report", "model_disagreement", "select_best_model"],
)
def test_queries_consider_all_versions_in_large_model_store(spark, many_versions, name):
    assert_matches_sql(
        all_queries()[name](spark, many_versions), many_versions, STATEMENTS[name]
    )


def test_rollover_loads_all_and_only_effective_model_versions(
    spark, many_versions, tmp_path
):
    timestamps_df = read_table(spark, many_versions, INPUTS).select("created_at")
    assert [
        model.model_id
        for model in saved_models(spark, many_versions).in_force(timestamps_df)
    ] == [601]

    minutes = range(-2, 800, 2)
    write_tables(
        tmp_path,
        {INPUTS: [(0, n, None, text(0, 0).encode(), timestamp_at(n)) for n in minutes]},
    )
    (tmp_path / "saved_models.parquet").symlink_to(
        f"{many_versions}/saved_models.parquet"
    )
    predictions_df = all_queries()["stream_model_rollover"](spark, str(tmp_path))
    expected = [(n, min(2 * n + 1, 1499) if n >= 0 else None) for n in minutes]
    assert_same_rows(predictions_df.select("msg_offset", "model_id"), expected)
