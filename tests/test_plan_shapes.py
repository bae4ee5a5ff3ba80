"""Check the physical plan properties needed to scale to large inputs."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartwatch.queries import (
    corpora,
    datasets,
    evaluation,
    monitoring,
    readings,
    scores,
)
from chartwatch.sources.tables import read_spread
from tests.compare import get_executed_plan


@pytest.mark.parametrize(
    "query", [scores.score_sequences, scores.score_any_length, scores.score_every_step]
)
def test_scoring_uses_single_arrow_pass_without_shuffle(spark, small_dir, query):
    result = query(spark, small_dir)
    plan = get_executed_plan(result.dropna(subset=result.columns[-1]))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_sql_udf_uses_single_arrow_pass_and_works_in_aggregates(spark, small_dir):
    plan = get_executed_plan(scores.classify_sql(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    aggregate_sql = (
        "SELECT count(classify_series(repeat('30,', int(id)))) FROM range(58, 62)"
    )
    assert spark.sql(aggregate_sql).first()[0] == 1


@pytest.mark.parametrize(("row_group_size", "is_spread"), [(6000, True), (10, False)])
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, row_group_size, is_spread
):
    lines = pa.table({"line_text": [f"{n:0500d}" for n in range(6000)]})
    pq.write_table(
        lines, tmp_path / "feed_lines.parquet", row_group_size=row_group_size
    )
    plan = get_executed_plan(read_spread(spark, str(tmp_path), "feed_lines"))
    assert ("Exchange" in plan) == (
        is_spread and spark.sparkContext.defaultParallelism > 2
    )


def test_all_models_share_one_scan(spark, small_dir):
    plan = get_executed_plan(monitoring.model_disagreement(spark, small_dir))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_text_is_parsed_once_and_in_the_jvm(spark, small_dir):
    plan = get_executed_plan(corpora.series_to_steps(spark, small_dir))
    assert plan.count("bad_length") == 1 and "Python" not in plan


def test_split_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_executed_plan(evaluation.confusion_matrix(spark, small_dir))
    assert plan.count("StringStartsWith(file_path,test/)") == 2


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (monitoring.audit_topic_offsets, "msg_value"),
        (corpora.label_by_block, "line_text"),
        (datasets.select_split_range, "file_text"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, small_dir, query, unread):
    assert unread not in get_executed_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query", [evaluation.cross_entropy, evaluation.accuracy_by_step]
)
def test_series_are_scored_before_shuffle(spark, small_dir, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    downstream_plan, _ = get_executed_plan(query(spark, small_dir)).split(
        "ArrowEvalPython"
    )
    assert "SortMergeJoin" in downstream_plan and "series_text" not in downstream_plan


def test_worst_errors_uses_partial_window_group_limit(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(evaluation.worst_errors(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        corpora.split_fixed_counts,
        datasets.assign_minibatches,
        datasets.standardize_splits,
        evaluation.class_roc_auc,
        evaluation.classification_report,
        monitoring.reconcile_topics,
        readings.abnormal_episodes,
        readings.classify_event_series,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, small_dir, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_executed_plan(query(spark, small_dir)),
    )
