"""Test line publishing, delivery receipts and backfilling of missing predictions."""

import random
import time
from collections import defaultdict, deque

import pytest

from chartwatch.operators.messages import decode_messages
from chartwatch.plans.publishing import (
    DeliveryError,
    build_delivery_report,
    publish_lines,
    publish_with_receipts,
    open_receipt_table,
)
from chartwatch.plans.repair import backfill_predictions, find_unmatched_inputs
from chartwatch.sources.inputs import open_feed
from chartwatch.sources.tables import MESSAGE_SCHEMA, read_table, create_small_df
from chartwatch.sources.topics import FolderTopic
from tests.compare import assert_same_rows
from tests.made_up import timestamp_at, text


def test_time_keys_advance_during_slow_publish(spark, tmp_path, caplog):
    (tmp_path / "feed.csv").write_text("1,2\n" * 25)
    sleep_expr = "reflect('java.lang.Thread', 'sleep', 100L) IS NOT NULL"
    topic = FolderTopic(f"{tmp_path}/topic")
    start_time = time.time()
    caplog.set_level("INFO", "chartwatch")
    assert (
        publish_lines(open_feed(spark, f"{tmp_path}/feed.csv").where(sleep_expr), topic)
        == 25
    )
    assert "delivered 25 messages" in caplog.text
    key_time_expr = "unix_timestamp(string(msg_key), 'dd-MM-yyyy HH:mm:ss')"
    send_times = {
        timestamp
        for (timestamp,) in topic.read(spark).selectExpr(key_time_expr).collect()
    }
    assert (
        len(send_times) >= 3
        and start_time - 1 <= min(send_times)
        and max(send_times) <= time.time()
    )


def test_published_messages_match_delivery_receipts(spark, tmp_path):
    (tmp_path / "7.txt").write_text("ééé\n 123456 \n1234567\n\nééé\n")
    lines = open_feed(spark, f"{tmp_path}/*.txt", numbered=True)
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        receipts_df = publish_with_receipts(
            lines, topic, f"{tmp_path}/receipts", max_value_bytes=6
        )
    assert_same_rows(
        build_delivery_report(lines, receipts_df).drop("feed_id"), [(5, 4, 1, 18)]
    )
    failed_df = receipts_df.dropna(subset="failure")
    assert_same_rows(failed_df.select("line_no", "topic"), [(2, topic.name)])
    delivered_df = (
        open_receipt_table(spark, f"{tmp_path}/receipts")
        .read()
        .where("failure IS NULL")
    )
    columns = "msg_key", "msg_value"
    published_df = decode_messages(topic.read(spark))
    assert_same_rows(published_df.select(*columns), delivered_df.select(*columns))


def test_delivery_error_writes_no_receipts(spark, odd_dir, tmp_path):
    (tmp_path / "file").touch()
    lines = read_table(spark, odd_dir, "feed_lines")
    topic = FolderTopic(f"{tmp_path}/file/topic")
    with pytest.raises(DeliveryError):
        publish_with_receipts(lines, topic, f"{tmp_path}/receipts")
    assert open_receipt_table(spark, f"{tmp_path}/receipts").read().isEmpty()


def test_find_unmatched_inputs_matches_per_key_fifo_reference(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    keys = [None, b"", b"\0", b"a", *[b"stuck"] * 6]
    inputs, results = (
        [
            (
                n % 3,
                n,
                rng.choice(keys),
                text(0, 0).encode(),
                timestamp_at(rng.randrange(90)),
            )
            for n in range(size)
        ]
        for size in (500, 480)
    )
    queues = defaultdict(deque)
    events = [(row[4], False, *row[:3]) for row in inputs]
    events += [(row[4], True, *row[:3]) for row in results]
    for _, is_result, partition, offset, key in sorted(events):
        if not is_result:
            queues[key].append((partition, offset))
        elif queues[key]:
            queues[key].popleft()
    topic_dfs = (
        create_small_df(spark, rows, MESSAGE_SCHEMA)
        for rows in (inputs, results + results[:40])
    )
    assert_same_rows(
        find_unmatched_inputs(*topic_dfs),
        [unmatched for queue in queues.values() for unmatched in queue],
    )


def test_backfill_is_idempotent_and_preserves_key_bytes(
    spark, odd_dir, model, tmp_path
):
    inputs_df = read_table(spark, odd_dir, "input_messages")
    results_df = read_table(spark, odd_dir, "result_messages")
    topic = FolderTopic(f"{tmp_path}/answers")
    for state_dir in ("lost", "kept", "kept"):
        backfilled_df = backfill_predictions(
            inputs_df, results_df, model, topic, f"{tmp_path}/{state_dir}"
        )
    published_df = topic.read(spark)
    predictions_df = published_df.selectExpr("msg_key", "string(msg_value)")
    assert_same_rows(predictions_df, backfilled_df.select("msg_key", "class_name"))
    assert (
        not backfilled_df.isEmpty()
        and find_unmatched_inputs(inputs_df, results_df.union(published_df)).isEmpty()
    )
