"""Tests that streaming output is unaffected by restarts, replayed batches and out-of-order data."""

import os
import random
import time
from pathlib import Path

import numpy as np
import pytest

from chartwatch.operators.examples import FILE_ORDER
from chartwatch.operators.messages import decode_messages
from chartwatch.operators.scoring import register_classifier
from chartwatch.queries import datasets, messages, monitoring, readings, scores
from chartwatch.queries import serving as serving_queries
from chartwatch.queries.inputs import saved_models
from chartwatch.sources.model_store import ModelStore
from chartwatch.sources.numbered_files import stream_file_tables
from chartwatch.sources.tables import (
    read_table,
    create_small_df,
    stream_table,
    table_path,
)
from chartwatch.sources.topics import EARLIEST, FolderTopic
from chartwatch.streaming import monitors, serving
from chartwatch.streaming.accuracy import (
    open_live_prediction_table,
    track_live_accuracy,
)
from chartwatch.streaming.importing import read_example_stream, import_arriving_files
from chartwatch.streaming.job import StreamJob
from chartwatch.streaming.landing import land_results
from chartwatch.streaming.lateness import flag_late_messages
from chartwatch.streaming.matching import match_results
from chartwatch.streaming.online_training import train_online
from chartwatch.streaming.readings import classify_windows, track_series_status
from chartwatch.streaming.replay import replay_lines
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    find_plan_nodes,
    fetch_sql_rows,
)
from tests.made_up import timestamp_at, make_control_chart, text
from tests.scene import INPUTS, RESULTS, STEPS, StreamHarness

JOBS = {
    "serve": (
        lambda s: serving.serve(
            s.spark, s.model, s.topic(INPUTS), s.answers, s.job, EARLIEST
        ),
        serving_queries.STREAM_CLASSIFY_SQL,
    ),
    "serve_once": (
        lambda s: serving.serve_each_request_once(
            s.spark, s.model, s.topic(INPUTS), s.answers, s.job, EARLIEST
        ),
        serving_queries.STREAM_DROP_RESENDS_SQL,
    ),
    "land": (
        lambda s: land_results(s.spark, s.topic(RESULTS), s.job),
        messages.LAND_PREDICTIONS_SQL,
    ),
    "class_counts": (
        lambda s: monitors.count_classes(s.stream(INPUTS), s.model, s.job),
        monitoring.STREAM_CLASS_COUNTS_SQL,
    ),
    "input_drift": (
        lambda s: monitors.track_input_drift(
            s.stream(INPUTS), s.model.normalizer, s.job
        ),
        monitoring.STREAM_INPUT_DRIFT_SQL,
    ),
    "abnormal_rate": (
        lambda s: monitors.track_abnormal_rate(s.stream(RESULTS), s.job),
        monitoring.STREAM_ABNORMAL_RATE_SQL,
    ),
    "match": (
        lambda s: match_results(s.stream(INPUTS), s.stream(RESULTS), s.job),
        monitoring.STREAM_MATCH_RESULTS_SQL,
    ),
    "windows": (
        lambda s: classify_windows(s.stream(STEPS), s.model, s.job),
        readings.STREAM_ASSEMBLE_CLASSIFY_SQL,
    ),
    "series_status": (
        lambda s: track_series_status(s.stream(STEPS), s.model, s.job),
        readings.STREAM_SERIES_STATUS_SQL,
    ),
    "import": (
        lambda s: import_arriving_files(stream_file_tables(s.spark, s.data), s.job),
        datasets.STREAM_IMPORT_FILES_SQL,
    ),
    "live_accuracy": (
        lambda s: track_live_accuracy(
            stream_file_tables(s.spark, s.data), s.model, s.job
        ),
        monitoring.STREAM_LIVE_ACCURACY_SQL,
    ),
    "lateness": (
        lambda s: flag_late_messages(s.stream(INPUTS), s.job),
        monitoring.STREAM_LATE_MESSAGES_SQL,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_after_out_of_order_batches_and_crash(
    scene, odd_tables, odd_dir, name
):
    build_job, expected_sql = JOBS[name]
    streamed_tables = INPUTS, RESULTS, STEPS, "feature_files", "label_files"
    shuffled = {
        t: random.Random(t).sample(odd_tables[t], len(odd_tables[t]))
        for t in streamed_tables
    }
    scene.arrive(split_ranges=odd_tables["split_ranges"])
    for batch_index in range(3):
        scene.arrive(
            **{table: rows[batch_index::3] for table, rows in shuffled.items()}
        )
        result_df = build_job(scene).drain()
        if batch_index == 1:
            scene.lose_last_commit()
    if name.startswith("serve"):
        result_df = decode_messages(result_df).select("msg_key", "msg_value")
    assert_same_rows(result_df, fetch_sql_rows(odd_dir, expected_sql))


def test_serving_starts_at_latest_offset_and_preserves_key_bytes(scene):
    def send(*rows):
        topic.write(
            create_small_df(scene.spark, rows, "msg_key BINARY, msg_value STRING")
        )

    topic = scene.topic(INPUTS)
    send((b"old", text(0, 0)))
    responses_df = serving.serve(
        scene.spark, scene.model, topic, scene.answers, scene.job
    ).drain()
    assert responses_df.isEmpty()
    # The non-UTF-8 key is synthetic test data.
    send((b"\xff", text(1, 0)), (None, text(2, 0)), (b"short", "1,2"))
    responses_df = serving.serve(
        scene.spark, scene.model, topic, scene.answers, scene.job
    ).drain()
    assert_same_rows(responses_df.select("msg_key"), [(b"\xff",), (None,)])
    rejected_df = serving.open_reject_table(scene.spark, scene.job).read()
    assert_same_rows(
        rejected_df.select("msg_key", "msg_value", "status"),
        [(b"short", b"1,2", "bad_length")],
    )


def test_backlog_is_served_in_bounded_batches(scene, odd_dir):
    topic = FolderTopic(table_path(odd_dir, INPUTS), {"maxFilesPerTrigger": "1"})
    job = serving.serve(
        scene.spark, scene.model, topic, scene.answers, scene.job, EARLIEST
    )
    responses_df = decode_messages(job.drain()).select("msg_key", "msg_value")
    assert_matches_sql(responses_df, odd_dir, serving_queries.STREAM_CLASSIFY_SQL)
    assert len(list(Path(scene.answers.path).glob("commit=*"))) == 3


def test_new_file_with_old_mtime_is_not_skipped(scene):
    for offset in range(2):
        scene.arrive(result_messages=[(0, offset, None, b"Normal", timestamp_at())])
        if offset:
            latest_file = max(
                Path(scene.topic(RESULTS).path).iterdir(), key=os.path.getmtime
            )
            os.utime(latest_file, (86400, 86400))
        landed_df = land_results(scene.spark, scene.topic(RESULTS), scene.job).drain()
    assert landed_df.count() == 2


def test_restart_writes_only_new_messages(scene, odd_tables):
    first_batch = odd_tables[INPUTS][:-5]
    second_batch = odd_tables[INPUTS][-5:]
    for rows in (first_batch, second_batch, []):
        scene.arrive(input_messages=rows)
        result_df = serving.serve_into_table(
            scene.spark, scene.model, scene.topic(INPUTS), scene.job
        ).drain()
        scene.lose_last_commit()
    expected = [
        (*row[:2], run)
        for run, rows in ((1, first_batch), (2, second_batch))
        for row in rows
    ]
    assert_same_rows(result_df.select("partition_id", "msg_offset", "run_no"), expected)


def test_running_stream_loads_new_model_versions(scene, odd_tables):
    def make_message(offset, minute):
        return 0, offset, None, text(0, 0).encode(), timestamp_at(minute)

    store = saved_models(scene.spark, scene.data)
    job = serving.serve_across_releases(
        scene.spark, store, scene.topic(INPUTS), scene.job
    )
    query = job.start("0 seconds")
    try:
        scene.arrive(input_messages=[make_message(0, 99)])
        query.processAllAvailable()
        scene.arrive(saved_models=odd_tables["saved_models"])
        scene.arrive(
            input_messages=[
                make_message(1, 99),
                make_message(2, 44),
                make_message(3, 9),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read().select("msg_offset", "model_id"),
        [(0, None), (1, 3), (2, 9), (3, None)],
    )


def test_window_is_classified_when_complete_and_reclassified_on_correction(scene):
    steps = [
        (1, step, reading, timestamp_at())
        for step, reading in enumerate(make_control_chart(1, 0))
    ]
    confidences = []
    for rows in (
        steps[1:],
        steps[:1],
        [(1, 59, 99.0, timestamp_at(-1))],
        [(1, 59, 0.0, timestamp_at(1))],
    ):
        scene.arrive(series_steps=rows)
        result_df = classify_windows(
            scene.stream(STEPS), scene.model, scene.job
        ).drain()
        confidences.append([row.confidence for row in result_df.collect()])
    assert list(map(len, confidences)) == [0, 1, 1, 1]
    assert confidences[1] == confidences[2] != confidences[3]


def test_lateness_is_independent_of_file_mtime_order(scene, odd_tables, odd_dir):
    rows = odd_tables[INPUTS]
    topic_dir = Path(scene.topic(INPUTS).path)
    for age, batch in enumerate([rows[:2], rows[2:50], rows[50:]]):
        scene.arrive(input_messages=batch)
        os.utime(max(topic_dir.iterdir(), key=os.path.getmtime), (10**9 - age,) * 2)
    backlog_df = FolderTopic(str(topic_dir), {"maxFilesPerTrigger": "1"}).follow(
        scene.spark, scene.job
    )
    late_df = flag_late_messages(backlog_df, scene.job).drain()
    assert_matches_sql(late_df, odd_dir, monitoring.STREAM_LATE_MESSAGES_SQL)


def test_series_is_classified_before_label_arrives(scene):
    scene.arrive(split_ranges=[(1, "test", 0, 9)], label_files=[])
    scene.arrive(
        feature_files=[(1, "test/features/3.csv", text(1, 0, "\n"), timestamp_at())]
    )
    files = stream_file_tables(scene.spark, scene.data)
    daily_accuracy_df = track_live_accuracy(files, scene.model, scene.job).drain()
    assert_same_rows(daily_accuracy_df, [(timestamp_at().date(), 1, 0, None, None)])
    assert (
        open_live_prediction_table(scene.spark, scene.job).read().first().file_no == 3
    )


def run_single_batch(job: StreamJob):
    """Run a job expected to have one micro-batch and return its progress and physical plan."""
    query = job.start()
    query.awaitTermination()
    (progress,) = query.recentProgress
    return progress, query._jsq.streamingQuery().lastExecution().executedPlan()


@pytest.mark.parametrize("may_repeat", [True, False])
def test_landing_avoids_python_and_uses_state_only_for_deduplication(
    scene, odd_dir, may_repeat
):
    topic = FolderTopic(table_path(odd_dir, INPUTS), may_repeat_offsets=may_repeat)
    progress, plan = run_single_batch(land_results(scene.spark, topic, scene.job))
    assert len(progress.stateOperators) == may_repeat and "Arrow" not in plan.toString()


def test_readings_are_preaggregated_per_key_before_state_update(scene):
    scene.arrive(
        series_steps=[(n % 2, n // 2, 1.0, timestamp_at()) for n in range(5000)]
    )
    _, plan = run_single_batch(
        track_series_status(scene.stream(STEPS), scene.model, scene.job)
    )
    (preaggregation_node,) = find_plan_nodes(plan, "MapIn")
    assert preaggregation_node.metrics().apply("pythonNumRowsReceived").value() == 2


def test_starting_at_latest_offset_does_not_open_existing_files(scene, odd_tables):
    scene.data += " with spaces"
    scene.arrive(input_messages=odd_tables[INPUTS])
    job = serving.serve(
        scene.spark, scene.model, scene.topic(INPUTS), scene.answers, scene.job
    )
    for existing_file in Path(scene.topic(INPUTS).path).iterdir():
        # Deliberately corrupted: opening it would fail the job.
        existing_file.write_text("no longer Parquet")
    assert job.drain().isEmpty()


def test_batch_size_limit_applies_with_other_source_options(
    scene, odd_dir, monkeypatch
):
    monkeypatch.setattr("chartwatch.sources.tables.BATCH_BYTES_PER_CORE", 1)
    topic = FolderTopic(table_path(odd_dir, INPUTS), {"latestFirst": "true"}, False)
    land_results(scene.spark, topic, scene.job).drain()
    assert len(list(Path(scene.job).glob("table/commit=*"))) == 3


def test_replay_preserves_batch_size_and_order_regardless_of_mtime(scene, odd_dir):
    lines_df = read_table(scene.spark, odd_dir, "feed_lines")
    job = replay_lines(lines_df, scene.model, 25, scene.job)
    for age, file in enumerate(sorted(Path(scene.job).rglob("*.parquet"))):
        os.utime(file, (10**9 - age,) * 2)
    job.drain()
    scene.lose_last_commit()
    result_df = replay_lines(lines_df, scene.model, 25, scene.job).drain()
    assert [row.batch_no for row in sorted(result_df.collect())] == [
        n // 25 for n in range(lines_df.count())
    ]
    assert_matches_sql(
        result_df.drop("msg_key", "batch_no"), odd_dir, scores.CLASSIFIED_FEED_SQL
    )
    with pytest.raises(ValueError, match="another batch size"):
        replay_lines(lines_df, scene.model, 5, scene.job)


def test_trigger_interval_rate_limits_replay(scene, odd_dir):
    job = replay_lines(
        read_table(scene.spark, odd_dir, "feed_lines"), scene.model, 25, scene.job
    )
    start_time = time.monotonic()
    assert job.drain("3 seconds").select("batch_no").distinct().count() == 3
    assert time.monotonic() - start_time > 3


def test_registered_classifier_udf_works_on_stream(scene, odd_dir):
    register_classifier(scene.spark, scene.model, "pattern_of")
    lines_df = stream_table(scene.spark, odd_dir, "feed_lines")
    classified_df = lines_df.selectExpr(
        "feed_id", "line_no", "pattern_of(line_text) AS class_name"
    )
    assert_matches_sql(
        StreamJob.appending(classified_df, scene.job).drain(),
        odd_dir,
        scores.CLASSIFIED_FEED_SQL,
    )


def test_online_training_applies_each_batch_exactly_once(spark, model, tmp_path):
    def run_online_training(harness, crash):
        store = ModelStore(spark, f"{harness.data}/store")
        store.save(model)
        harness.arrive(split_ranges=[(1, "train", 0, 999)])
        for file_numbers in (range(120), range(120, 300)):
            harness.arrive(
                feature_files=[
                    (1, f"train/features/{n}.csv", text(n % 6, n, "\n"), timestamp_at())
                    for n in file_numbers
                ],
                label_files=[
                    (1, f"train/labels/{n}.csv", str(n % 6), timestamp_at())
                    for n in file_numbers
                ],
            )
            import_arriving_files(
                stream_file_tables(spark, harness.data), f"{harness.data}/import"
            ).drain()
            examples_df = read_example_stream(spark, f"{harness.data}/import", "train")
            versions_df = train_online(
                examples_df, FILE_ORDER, store, harness.job
            ).drain()
            if crash:
                harness.lose_last_commit()
        return sorted(versions_df.collect()), store.load().weights

    versions, weights = run_online_training(
        StreamHarness(spark, model, tmp_path / "smooth"), crash=False
    )
    assert [row[:3] for row in versions] == [(0, 2, 120), (1, 3, 180)]
    assert all(row.loss_after < row.loss_before for row in versions)
    recovered_versions, recovered_weights = run_online_training(
        StreamHarness(spark, model, tmp_path / "crashing"), crash=True
    )
    assert recovered_versions == versions
    np.testing.assert_array_equal(recovered_weights, weights)


def test_job_leaves_session_config_unchanged(scene, odd_dir):
    conf_before = scene.spark.conf.getAll
    monitors.track_abnormal_rate(
        stream_table(scene.spark, odd_dir, RESULTS), scene.job
    ).drain()
    assert scene.spark.conf.getAll == conf_before
