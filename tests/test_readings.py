"""Tests for sliding windows over readings: shuffle volume and edge-case correctness."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartwatch.operators.readings import build_sliding_windows, deduplicate_readings
from chartwatch.queries import readings
from chartwatch.sources.tables import SCHEMAS, read_table, create_small_df
from tests.compare import assert_same_rows, find_plan_nodes
from tests.made_up import timestamp_at


def series(series_id, step_numbers):
    return [
        (series_id, step, float(step % 97), timestamp_at(step % 89))
        for step in step_numbers
    ]


def make_steps_df(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["series_steps"])


def compute_expected_windows(rows, stride):
    valid_rows = [row for row in rows if None not in row[1:3] and math.isfinite(row[2])]
    sorted_rows = sorted(
        valid_rows, key=lambda row: (row[3] is not None, row[3], row[2])
    )
    latest_by_key = {row[:2]: row[2:] for row in sorted_rows}
    for series_id, start in latest_by_key:
        window = [latest_by_key.get((series_id, start + k)) for k in range(60)]
        if start % stride == 0 and None not in window:
            values, timestamps = zip(*window)
            yield series_id, start, list(values), max(
                filter(None, timestamps), default=None
            )


def collect_node_metrics(df, node_name, metric_name):
    """Execute the DataFrame and return the metric for each matching plan node, upstream first."""
    df.collect()
    nodes = find_plan_nodes(df._jdf.queryExecution().executedPlan(), node_name)
    return [node.metrics().apply(metric_name).value() for node in reversed(nodes)]


# Synthetic data: null keys and timestamps, extreme step numbers, duplicates, corrections and gaps.
EDGE_CASE_ROWS = [
    *series(1, range(-1400, 1400)),
    *series(None, range(130)),
    *series(2, range(2**63 - 200, 2**63)),
    *[(3, step, float(step), None) for step in range(70)],
    *series(4, [step for step in range(200) if step != 100]),
    *series(1, range(630, 660)),
    (1, -1, 500.0, timestamp_at(200)),
    (1, 0, 501.0, timestamp_at(0)),
    (1, 645, -502.0, timestamp_at(200)),
    (1, 646, 503.0, timestamp_at(-5)),
    (1, 647, 504.0, None),
    (1, 648, math.inf, timestamp_at(200)),
    (1, 649, None, timestamp_at(200)),
    (1, None, 505.0, timestamp_at(200)),
    (3, 69, -1.0, timestamp_at(1)),
    (4, 100, math.nan, timestamp_at(1)),
    (5, -(2**63), None, timestamp_at(1)),
    (None, None, None, None),
]


@pytest.mark.parametrize("stride", [7, 10, 60])
@pytest.mark.parametrize("copies", [0, 1, 2])
def test_sliding_windows_match_brute_force_on_edge_cases(spark, stride, copies):
    rows = EDGE_CASE_ROWS * copies
    assert_same_rows(
        build_sliding_windows(make_steps_df(spark, rows), stride),
        compute_expected_windows(rows, stride),
    )


def test_single_tile_series_is_not_replicated(spark):
    rows = series(1, range(60)) + series(2, range(600))
    windows_df = build_sliding_windows(make_steps_df(spark, rows), stride=10)
    assert collect_node_metrics(windows_df, "Generate", "numOutputRows")[0] == len(rows)


def test_deduplication_shuffles_one_flat_row_per_step_and_task(spark):
    steps_df = spark.range(4000, numPartitions=4).selectExpr(
        "id % 2 AS series_id",
        "id % 100 AS step_no",
        "double(id) AS reading",
        "TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(0, 0, 0, id) AS received_at",
    )
    deduplicated_df = deduplicate_readings(steps_df)
    assert collect_node_metrics(
        deduplicated_df, "Exchange", "shuffleRecordsWritten"
    ) == [400]
    # Eight bytes for each of the four columns, plus eight for the null bitmap.
    assert collect_node_metrics(deduplicated_df, "Exchange", "dataSize") == [400 * 40]


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (readings.format_series_csv, 1),
        (readings.classify_sliding_windows, 1),
        (readings.abnormal_episodes, 3),
    ],
)
def test_readings_are_shuffled_once(spark, medium_dir, query, n_shuffles):
    n_rows = read_table(spark, medium_dir, "series_steps").count()
    shuffle_sizes = collect_node_metrics(
        query(spark, medium_dir), "Exchange", "dataSize"
    )
    assert len(shuffle_sizes) == n_shuffles
    # A reading plus its tile key takes 48 bytes. Overlaps and episodes add a small overhead.
    assert sum(shuffle_sizes) < 1.1 * 48 * n_rows


@pytest.mark.parametrize("stride", [10, 60])
@pytest.mark.parametrize("step", [(1, 645), (None, 7), (1, None)])
def test_hot_key_is_deduplicated_before_shuffle(spark, stride, step):
    # Synthetic skew: a stuck producer repeatedly sends corrections for the same step.
    hot_key_rows = [
        (*step, float(n % 501), timestamp_at(n % 307)) for n in range(20_000)
    ]
    rows = EDGE_CASE_ROWS + hot_key_rows
    windows_df = build_sliding_windows(make_steps_df(spark, rows).coalesce(4), stride)
    assert max(
        collect_node_metrics(windows_df, "Exchange", "shuffleRecordsWritten")
    ) < 1.1 * len(EDGE_CASE_ROWS)
    assert_same_rows(windows_df, compute_expected_windows(rows, stride))


@pytest.mark.parametrize("stride", [1, 10, 60])
def test_long_series_is_split_across_tasks_with_low_replication(
    spark, configure, stride
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = series(1, range(12_000))
    partition_ids_df = build_sliding_windows(make_steps_df(spark, rows), stride).select(
        F.spark_partition_id()
    )
    assert sum(
        collect_node_metrics(partition_ids_df, "Exchange", "shuffleRecordsWritten")
    ) < 1.1 * len(rows)
    windows_per_task = Counter(partition_ids_df.collect())
    assert max(windows_per_task.values()) < windows_per_task.total() / 3
