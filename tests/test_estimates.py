"""Check results that have no exact SQL equivalent against brute-force references."""

from collections import defaultdict

import numpy as np
import pytest

from chartwatch.model.network import log_softmax
from chartwatch.operators.bootstrap import bootstrap_intervals, count_block_draws
from chartwatch.operators.calibration import best_temperature
from chartwatch.operators.metrics import roc_auc
from chartwatch.operators.readings import build_sliding_windows, find_episodes
from chartwatch.queries import evaluation, monitoring, readings
from chartwatch.queries import sql_parts as sql
from chartwatch.sources.tables import read_table, create_small_df
from tests.compare import assert_same_rows, fetch_sql_rows

DATA_DIR_FIXTURES = ["medium_dir", "odd_dir", "empty_dir"]
READINGS_SQL = f"""
WITH {sql.MESSAGES} SELECT step_no, list(reading) FROM {sql.unnest_steps("valid")} GROUP BY ALL"""
LATENCIES_SQL = f"""
WITH {sql.RESULTS}
SELECT created_at::DATE, list(date_diff('microsecond', sent_at, created_at) / 1e6)
FROM (SELECT *, {sql.KEY_TIME} AS sent_at FROM results) WHERE sent_at IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (monitoring.approx_value_quantiles, READINGS_SQL),
        (monitoring.approx_result_delay, LATENCIES_SQL),
    ],
    ids=["readings", "delays"],
)
def test_percentile_rank_error_is_within_half_a_percent(
    spark, request, query, statement, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = dict(fetch_sql_rows(data_dir, statement))
    estimates = defaultdict(list)
    for group, pct, count, estimate in sorted(query(spark, data_dir).collect()):
        values = np.array(groups[group])
        assert count == len(values) and values.min() <= estimate <= values.max()
        assert 100 * (values < estimate).mean() <= pct + 0.5
        assert 100 * (values <= estimate).mean() >= pct - 0.5
        estimates[group].append(estimate)
    assert estimates.keys() == groups.keys()
    assert all(quantiles == sorted(quantiles) for quantiles in estimates.values())


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """SELECT created_at::DATE, count(*), count(DISTINCT msg_key), count(DISTINCT msg_value)
        FROM input_messages GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(monitoring.approx_traffic_counts(spark, data_dir).collect())
    for actual, expected in zip(
        estimates, fetch_sql_rows(data_dir, exact_sql), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], 0.05
        )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_windows_round_trip_through_csv(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parsed = [
        (series_id, window_no, [float(field) for field in text.split(",")], ready_at)
        for series_id, window_no, text, ready_at in readings.format_series_csv(
            spark, data_dir
        ).collect()
    ]
    assert sorted(parsed) == fetch_sql_rows(
        data_dir, f"WITH {sql.DEDUPLICATED_STEPS} FROM windows ORDER BY ALL"
    )


@pytest.mark.parametrize("stride", [1, 7, 60])
def test_sliding_windows_cross_bucket_boundaries(spark, odd_dir, stride):
    readings_by_step = {
        row[:2]: row[2]
        for row in fetch_sql_rows(
            odd_dir, f"WITH {sql.DEDUPLICATED_STEPS} FROM settled"
        )
    }
    windows = [
        (s, t, [readings_by_step.get((s, t + k)) for k in range(60)])
        for s, t in readings_by_step
        if t % stride == 0
    ]
    actual_df = build_sliding_windows(
        read_table(spark, odd_dir, "series_steps"), stride
    ).drop("ready_at")
    assert_same_rows(actual_df, [window for window in windows if None not in window[2]])


def test_episodes_cross_block_boundaries(spark):
    pattern = "CCCCCCCCCCUU UNNC CUUUUUCNCC"
    class_names = {"C": "Cyclic", "U": "Upward Shift", "N": "Normal"}
    windows = [
        (1, n, class_names[code], float(n))
        for n, code in enumerate(pattern)
        if code != " "
    ]
    schema = "series_id INT, window_no BIGINT, class_name STRING, confidence DOUBLE"
    episode_bounds = [
        (0, 9),
        (10, 11),
        (13, 13),
        (16, 16),
        (18, 18),
        (19, 23),
        (24, 24),
        (26, 27),
    ]
    expected = [
        (1, first, last, class_names[pattern[first]], (first + last) / 2)
        for first, last in episode_bounds
    ]
    assert_same_rows(
        find_episodes(create_small_df(spark, windows, schema), block_bits=2), expected
    )


def test_auc_equals_fraction_of_concordant_pairs(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 5, 200)
    scores = rng.integers(0, 30, (200, 6)) / 29
    df = create_small_df(
        spark, list(zip(labels, scores)), "label INT, probabilities ARRAY<DOUBLE>"
    )
    expected = [(5, 0, 200, None)]
    for k in range(5):
        score_diffs = scores[labels == k, k][:, None] - scores[labels != k, k]
        expected.append(
            (k, *score_diffs.shape, float(np.sign(score_diffs).mean() + 1) / 2)
        )
    assert_same_rows(roc_auc(df, n_bands=7), expected)


@pytest.mark.parametrize(
    ("skill", "noise"), [(2, 1), (3, 5), (0.01, 0), (-1, 1), (900, 900)]
)
def test_fitted_temperature_minimizes_loss(spark, skill, noise):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 6, 150)
    log_p = log_softmax(skill * np.eye(6)[labels] + noise * rng.normal(size=(150, 6)))

    def compute_loss(temperature):
        return -log_softmax(log_p / temperature)[range(150), labels].mean()

    df = create_small_df(
        spark, list(zip(labels, log_p)), "label INT, log_probabilities ARRAY<DOUBLE>"
    )
    n, best, loss_before, loss_after = best_temperature(df).first()
    assert (n, loss_before, loss_after) == pytest.approx(
        (150, compute_loss(1), compute_loss(best)), 1e-10
    )
    candidates = np.clip(
        [*np.geomspace(0.05, 20, 300), best * 0.99999, best * 1.00001], 0.05, 20
    )
    assert 0.05 <= best <= 20 and compute_loss(best) <= min(
        map(compute_loss, candidates)
    )


def test_fit_temperature_uses_validation_split(spark, small_dir):
    validation_ctes = sql.build_scoring_ctes("examples WHERE split = 'validate'")
    statement = (
        f"WITH RECURSIVE {sql.EXAMPLES}, {validation_ctes} SELECT label, p FROM scored"
    )
    labels, p = map(np.array, zip(*fetch_sql_rows(small_dir, statement)))
    n, best, *losses = evaluation.fit_temperature(spark, small_dir).first()
    expected = [
        -log_softmax(np.log(p) / t)[range(len(p)), labels].mean() for t in (1, best)
    ]
    assert (
        n == len(p)
        and losses == pytest.approx(expected, 1e-9)
        and losses[1] < losses[0]
    )


def test_temperature_scaling_handles_uniform_and_empty_input(spark, empty_dir):
    uniform_df = create_small_df(
        spark, [(2, [-np.log(6)] * 6)], "label INT, log_probabilities ARRAY<DOUBLE>"
    )
    assert_same_rows(best_temperature(uniform_df), [(1, 1.0, np.log(6), np.log(6))])
    assert_same_rows(
        evaluation.fit_temperature(spark, empty_dir), [(0, None, None, None)]
    )


def test_block_draws_sum_to_sample_size():
    draws = np.array(
        [count_block_draws(block, 10, 47, 4000, seed=0) for block in range(5)]
    )
    assert (draws.sum(axis=0) == 47).all()
    assert draws.mean(axis=1) == pytest.approx([10, 10, 10, 10, 7], abs=0.2)


@pytest.mark.parametrize("n", [1, 4, 500])
def test_bootstrap_intervals_match_naive_resampling(spark, n):
    rng = np.random.default_rng(n)
    labels = rng.integers(0, 5, n)
    losses = rng.exponential(size=n) ** 2
    predictions = np.where(rng.random(n) < 0.7, labels, rng.integers(0, 6, n))

    def compute_metrics(indices):
        y, p = labels[indices], predictions[indices]
        f1 = [
            2 * ((y == k) & (p == k)).sum() / ((y == k).sum() + (p == k).sum())
            for k in {*y, *p}
        ]
        return (y == p).mean(), np.mean(f1), losses[indices].mean()

    schema = "id INT, label INT, prediction INT, loss DOUBLE"
    scored_df = create_small_df(
        spark, list(zip(range(n), labels, predictions, losses)), schema
    )
    actual = sorted(bootstrap_intervals(scored_df, ["id"], block_size=64).collect())
    resampled = np.array(
        [compute_metrics(rng.integers(0, n, n)) for _ in range(4000)]
    ).T
    for row, exact, replicates in zip(
        actual, compute_metrics(np.arange(n)), resampled, strict=True
    ):
        assert row.estimate == pytest.approx(exact, 1e-9)
        assert row[2:] == pytest.approx(
            np.percentile(replicates, [2.5, 97.5]), abs=replicates.std() / 2 + 2 / n
        )
    repartitioned_result = bootstrap_intervals(
        scored_df.repartition(5), ["id"], block_size=64
    )
    assert sorted(repartitioned_result.collect()) == actual


def test_bootstrap_metrics_on_test_split(spark, odd_dir, empty_dir):
    ((accuracy, f1),) = fetch_sql_rows(
        odd_dir,
        f"SELECT accuracy, f1_score FROM ({evaluation.CLASSIFICATION_REPORT_SQL})"
        " WHERE model_id = 3 AND class_name = 'macro'",
    )
    estimates = {
        row.metric: row.estimate
        for row in evaluation.bootstrap_test_metrics(spark, odd_dir).collect()
    }
    assert (estimates["accuracy"], estimates["macro_f1"]) == pytest.approx(
        (accuracy, f1)
    )
    assert evaluation.bootstrap_test_metrics(spark, empty_dir).count() == 0
